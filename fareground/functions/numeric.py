"""Numeric predicates and deterministic pseudo-random values."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, conv, lit, md5, substring, when

from fareground.functions import ColumnOrName, as_column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither infinite nor NaN (which Spark orders above infinity). Null returns null."""
    return F.abs(number) < math.inf


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), as_column(number))


def deterministic_uniform(key: ColumnOrName, seed: int) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the key and the seed.

    Unlike ``rand``, it is stable across repartitioning and task retries, and equal keys get the same value
    in different tables. It is derived from the first 32 bits of the MD5 of ``seed:key``, so other tools can
    reproduce it. A null key returns null.
    """
    digest = md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)
