"""Column expressions. All use Spark built-in functions, so no rows are serialized to Python workers."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column given either a Column or its name, like Spark's built-in functions accept."""
    return col(column) if isinstance(column, str) else column
