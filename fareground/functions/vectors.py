"""Column expressions that read MLlib sparse vectors without converting them to dense vectors."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sqrt, unwrap_udt

from fareground.functions import ColumnOrName


def size(vector: ColumnOrName) -> Column:
    """Return the number of dimensions."""
    return unwrap_udt(vector)["size"]


def indices(vector: ColumnOrName) -> Column:
    """Return the indices of the stored entries in ascending order."""
    return unwrap_udt(vector)["indices"]


def values(vector: ColumnOrName) -> Column:
    """Return the stored values in ``indices`` order, including explicit zeros."""
    return unwrap_udt(vector)["values"]


def vector_sum(vector: ColumnOrName) -> Column:
    """Return the sum of the entries."""
    return aggregate(values(vector), lit(0.0), lambda acc, value: acc + value)


def norm(vector: ColumnOrName) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(
        aggregate(values(vector), lit(0.0), lambda acc, value: acc + value * value)
    )
