"""Transformations from DataFrames to DataFrames or fitted models, independent of input paths.

All operators assume heavy skew: a single key, location, file or duplicate group may hold a third of the rows.
"""
