"""Joins that handle skewed keys.

Salts are hashes of a row's own values, so they stay deterministic when a task is recomputed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from clickguard.operators.sizing import find_split_points, fits_broadcast
from clickguard.storage.workspace import materialize


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Shuffle-join ``rows`` (inner or left) to a ``lookup`` that has few rows per key.

    Keys that exceed the per-task row limit are salted by ``spread_by`` into as many buckets as needed.
    Only the lookup rows for those hot keys are replicated.
    """
    key_hash = xxhash64(*keys)
    split_counts = Counter(
        split_point[0]
        for split_point in find_split_points(rows.select(key_hash.alias("key")))
    )
    hot_keys = {digest: count + 1 for digest, count in split_counts.items()}
    if not hot_keys:
        return rows.join(lookup.hint("merge"), list(keys), how)
    salt_counts = rows.sparkSession.createDataFrame(
        pa.table({"_key": [*hot_keys], "_parts": [*hot_keys.values()]})
    )
    n_salts = coalesce("_parts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        # The broadcast holds at most MAX_CUTS (key hash, salt count) pairs, regardless of the data size.
        joined = df.withColumn("_key", key_hash).join(
            broadcast(salt_counts), "_key", "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    replicated = add_salt(lookup, explode(sequence(lit(0), n_salts - 1))).hint("merge")
    return (
        add_salt(rows, pmod(xxhash64(*spread_by), n_salts))
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Materialize a typically small lookup and broadcast-join it if it fits, falling back to ``salted_join``."""
    return join_materialized_lookup(
        rows, materialize(lookup, "lookup"), keys, spread_by=spread_by, how=how
    )


def join_materialized_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup that is already materialized, using the same strategy as ``join_lookup``."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, spread_by=spread_by, how=how)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    *totals: Column,
    spread_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys`` but safe for groups of any size.

    Aggregates are replicated only to the salts present in their group. ``having`` filters groups on their
    aggregates before they are joined back. ``rows`` is read twice.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(*spread_by), lit(n_salts)).cast("int")
    )
    groups = salted.groupBy(*keys).agg(*totals, collect_set("_salt").alias("_salt"))
    if having is not None:
        groups = groups.filter(having)
    return salted.join(
        groups.withColumn("_salt", explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")
