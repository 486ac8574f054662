"""Aggregation helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 instead of null if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only bit ``position`` set. Use ``bit_or`` to aggregate small integers into a bitset."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def aggregate_per_candidate(
    df: DataFrame,
    param_name: str,
    candidates: Sequence[int],
    build_aggs: Callable[[int], Sequence[Column]],
) -> DataFrame:
    """Compute one row of aggregates per candidate parameter value in a single pass, even if ``df`` is empty."""
    agg_structs = [
        struct(lit(candidate).alias(param_name), *build_aggs(candidate))
        for candidate in candidates
    ]
    return df.agg(array(*agg_structs).alias("outcomes")).select(inline("outcomes"))
