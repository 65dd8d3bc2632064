"""Amount validation. Spark orders NaN above every number, so ``> 0`` alone would accept it."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import isnan

from cupel.functions.base import ColumnOrName, as_column


def is_positive(amount: ColumnOrName) -> Column:
    """Return whether the amount is greater than zero and not NaN."""
    return (as_column(amount) > 0) & ~isnan(amount)


def is_finite_positive(amount: ColumnOrName) -> Column:
    """Return whether the amount is finite and greater than zero."""
    return (as_column(amount) > 0) & (as_column(amount) < math.inf)
