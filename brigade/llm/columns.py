"""Helpers for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once a row, however often it is used.

    Inside the lambda of a higher-order function, an expression over the row's
    columns would be computed again for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def unused(df: DataFrame, name: str) -> str:
    """The name, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
