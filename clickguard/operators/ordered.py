"""Order-dependent operators that avoid sorting all rows of a key in one task.

A plain ``Window.partitionBy(key)`` sends all rows of a hot key to one task. These operators range-partition
hot keys by their sort order, process the partitions in parallel, and carry one row across each boundary.
Split points are sampled from the data, so they handle both a busy day and one message sent a billion times.

``order`` is a list of non-null numeric or string columns, sorted ascending.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from clickguard.functions.clock import floor_div, floor_to
from clickguard.operators.sizing import find_split_points


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def _range_partition_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over one key within one range partition. Sorting is fastest with the key hash first."""
    return Window.partitionBy(_key_hash(keys), "_piece", *keys)


class _RangePartitions:
    """Range partitioning of a DataFrame. ``rows`` adds the sort key ``_position`` and the partition ID ``_piece``.

    Each split point in ``cuts`` is the sort key of an actual row, the last in its partition. There are at most
    ``MAX_CUTS`` split points.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[Column]
    ) -> None:
        fields = [
            _key_hash(keys).alias("key"),
            *[column.alias(f"order_{i}") for i, column in enumerate(order)],
        ]
        keyed = df.withColumn("_position", struct(*fields))
        self._type = ArrayType(keyed.schema["_position"].dataType)
        self.cuts = find_split_points(keyed.select("_position.*"))
        self.rows = self.with_cuts_passed(
            keyed, "_piece", lambda split_point: split_point < col("_position")
        )

    def _constant(self, split_points: Sequence[Row]) -> Column:
        return from_json(
            lit(json.dumps([split_point.asDict() for split_point in split_points])),
            self._type,
        )

    def with_cuts_passed(
        self, df: DataFrame, name: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Add ``name``, the number of leading split points that satisfy ``predicate``, by bitwise binary search."""
        df = df.withColumn(name, lit(0))
        index = col(name)
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoint = get(
                self._constant(self.cuts[2**bit - 1 :: 2 ** (bit + 1)]), index
            )
            df = df.withColumn(
                name, 2 * index + when(predicate(midpoint), 1).otherwise(0)
            )
        # A one-row generator blocks predicate pushdown, which would double the filter expression at each step.
        return df.withColumn(name, explode(array(index)))

    @property
    def closing_cut(self) -> Column:
        """The inclusive upper bound of a row's range partition; null after the last split point."""
        return get(self._constant(self.cuts), col("_piece"))


def with_running(
    df: DataFrame,
    name: str,
    aggregate: Callable[[str], Column],
    value: str,
    *,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Add ``name``: the ``aggregate`` (``F.max``, ``F.min`` or ``F.sum``) of ``value`` over the key's preceding rows.

    On a union of two tables where only one has the value, this is an as-of join.
    """
    partitions = _RangePartitions(df, keys, order)
    combined = partitions.rows.drop("_position").withColumn("_original", lit(True))
    if partitions.cuts:
        combined = combined.unionByName(
            _build_prefix_aggregates(partitions, aggregate, value, keys),
            allowMissingColumns=True,
        )
    preceding = (
        _range_partition_window(keys)
        .orderBy("_original", *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running = combined.repartition(*keys, "_piece").withColumn(
        name, aggregate(value).over(preceding)
    )
    return running.filter("_original").drop("_original", "_piece")


def _build_prefix_aggregates(
    partitions: _RangePartitions,
    aggregate: Callable[[str], Column],
    value: str,
    keys: Sequence[str],
) -> DataFrame:
    """For each partition after a split point, build a leading row that aggregates the key's preceding partitions."""
    key_hash = col("_position.key")
    key_window = Window.partitionBy("_key", *keys).orderBy("_piece")
    totals = (
        partitions.rows.filter(
            col(value).isNotNull() & (partitions.closing_cut["key"] == key_hash)
        )
        .groupBy(key_hash.alias("_key"), *keys, "_piece")
        .agg(aggregate(value).alias(value))
    )
    return (
        partitions.with_cuts_passed(
            totals, "_last", lambda split_point: split_point["key"] <= col("_key")
        )
        .withColumn(value, aggregate(value).over(key_window))
        .withColumn("_until", coalesce(lead("_piece").over(key_window), "_last"))
        .withColumn("_piece", explode(sequence(col("_piece") + 1, "_until")))
        .select(*keys, value, "_piece", lit(False).alias("_original"))
    )


def with_predecessor(
    df: DataFrame,
    values: Sequence[str],
    *,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Add the previous row's ``values`` as ``previous_<value>`` within each key, dropping the key's first row.

    ``order`` must be unique within a key, and values must not be null.
    """
    partitions = _RangePartitions(df, keys, order)
    part_id = col("_piece")
    # Boundary rows are copied into the next partition. The copy has no predecessor, so it isn't returned twice.
    at_split = partitions.closing_cut.eqNullSafe(col("_position"))
    overlapping = partitions.rows.withColumn(
        "_piece", explode(sequence(part_id, part_id + at_split.cast("int")))
    )
    lag_cols = {
        f"previous_{value}": lag(value).over(
            _range_partition_window(keys).orderBy(*order)
        )
        for value in values
    }
    lagged = (
        overlapping.drop("_position").repartition(*keys, "_piece").withColumns(lag_cols)
    )
    return lagged.dropna(subset=list(lag_cols)).drop("_piece")


def with_rank(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``, the 1-based global row number. ``order`` must be unique."""
    counted = with_running(
        df.withColumn("rank", lit(1)), "_before", F.sum, "rank", keys=[], order=order
    )
    return counted.withColumn("rank", coalesce("_before", lit(0)) + 1).drop("_before")


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    per_milles: Sequence[int],
    bucket_width: int,
) -> DataFrame:
    """Return ``total`` and the ``value`` at ascending rank ceil(total * per_mille / 1000), per key and ``per_mille``.

    ``histogram`` has one row per key and integer ``value`` with its ``weight``, and is read twice.
    Bucket totals identify the bucket containing each rank. Only those buckets are sorted, and each has
    at most ``bucket_width`` rows.
    """
    bucketed = histogram.withColumn("_bucket", floor_to(col("value"), bucket_width))
    key_window = Window.partitionBy(*keys)
    target_buckets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.sum("weight").alias("_size"))
        .withColumn("total", F.sum("_size").over(key_window))
        .withColumn(
            "_below", F.sum("_size").over(key_window.orderBy("_bucket")) - col("_size")
        )
        .withColumn("per_mille", explode(lit(list(per_milles))))
        .withColumn(
            "_rank",
            floor_div(col("total") * col("per_mille") + 999, 1000) - col("_below"),
        )
        .filter("_rank BETWEEN 1 AND _size")
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*keys, "per_mille").orderBy("value")
    )
    return (
        bucketed.join(target_buckets, [*keys, "_bucket"])
        .withColumn("_reached", cumulative_weight)
        .filter("_rank BETWEEN _reached - weight + 1 AND _reached")
        .select(*keys, "per_mille", "value", "total")
    )
