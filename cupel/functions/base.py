"""Helpers for composing column expressions."""

from collections.abc import Callable
from functools import cache, wraps
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def built_once[Built](build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the expressions that ``build`` creates from column names for the lifetime of the SparkContext.

    Each operator in an expression requires a JVM call, and a streaming query rebuilds its plan for every micro-batch.
    """
    cache_by_context: WeakKeyDictionary[SparkContext, Callable[..., Built]] = (
        WeakKeyDictionary()
    )

    @wraps(build)
    def wrapper(*args: ColumnOrName, **kwargs: ColumnOrName) -> Built:
        if any(isinstance(value, Column) for value in (*args, *kwargs.values())):
            return build(*args, **kwargs)
        return cache_by_context.setdefault(SparkContext.getOrCreate(), cache(build))(
            *args, **kwargs
        )

    return wrapper


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it multiple times."""
    return transform(array(value), func)[0]


def fail_if_unparsed(parsed: Column, raw_text: ColumnOrName, label: str) -> Column:
    """Return ``parsed``, failing the job if a non-null ``raw_text`` value could not be parsed."""
    raw_text = as_column(raw_text)
    return coalesce(
        parsed,
        when(
            raw_text.isNotNull(),
            raise_error(concat(lit(f"Unreadable {label}: "), raw_text)),
        ),
    )
