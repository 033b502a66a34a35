"""End-to-end batch jobs that read input paths and return results.

Jobs that take ``data_dir`` read the tables in ``sources.schemas.TABLES`` from that directory; the others
take the paths of delivered files. Outputs without an explicit path go to the shared scratch directory.

A job module's ``NAME_sql`` counterpart contains reference queries in DuckDB SQL, written for clarity
rather than scale. The tests compare each job's results against these queries.
"""
