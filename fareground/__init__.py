"""Taxi trip analytics and complaint classification on Apache Spark.

The layers build on each other in this order:

* ``functions``: column expressions.
* ``sources``: reading and writing files and tables.
* ``operators``: transformations from DataFrames to DataFrames or to fitted models.
* ``plans`` and ``streaming``: end-to-end jobs, from input paths to results.
"""

__version__ = "0.1.0"
