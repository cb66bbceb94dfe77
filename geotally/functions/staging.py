"""Columns worked out once per row, however often later expressions name them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Append ``value`` as ``name``, computed once per row.

    The optimizer puts the definition of a plain column into every later expression
    and filter that names it.  Inside a higher-order function it would then run again
    for each element, and a chain of such columns multiplies this.  It doesn't move
    definitions out of a one-row generator.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))
