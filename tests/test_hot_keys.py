"""Tests that skew-aware operators match reference implementations and split hot keys across partitions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from clickguard.operators import sizing
from clickguard.operators.ordered import (
    exact_quantiles,
    with_predecessor,
    with_rank,
    with_running,
)
from clickguard.operators.skew import join_lookup, salted_join, with_group_totals
from clickguard.storage.workspace import materialize
from tests.support import create_df, sort_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: half share the same key and time, and the values contain long runs of nulls."""
    rng = random.Random(2)
    key_times = [("hot", 50)] * 1000 + [
        (rng.choice(["hot", None, *"abcdefgh"]), rng.randrange(99)) for _ in range(1000)
    ]
    return sort_rows(
        (*key_time, i, rng.randrange(999) if i % 300 < 60 else None)
        for i, key_time in enumerate(key_times)
    )


@pytest.fixture
def uncoalesced(cramped):
    cramped.conf.set("spark.sql.adaptive.enabled", False)
    yield cramped
    cramped.conf.unset("spark.sql.adaptive.enabled")


def create_materialized_df(spark, rows):
    return materialize(
        create_df(spark, rows, "key string, time bigint, id bigint, value bigint"),
        "rows",
    )


def get_time_order_kwargs():
    return {"keys": ["key"], "order": [col("time"), col("id")]}


@pytest.mark.parametrize(
    ("aggregate", "plain"),
    [(F.max, max), (F.min, min), (F.sum, sum)],
    ids=["max", "min", "sum"],
)
def test_running_aggregates_carry_across_split_points(cramped, rows, aggregate, plain):
    expected, values_by_key = [], {}
    for row in rows:
        previous_values = values_by_key.setdefault(row[0], [])
        expected.append((*row, plain(previous_values) if previous_values else None))
        previous_values += [row[3]] if row[3] is not None else []
    assert (
        collect_sorted_rows(
            with_running(
                create_materialized_df(cramped, rows),
                "so_far",
                aggregate,
                "value",
                **get_time_order_kwargs(),
            )
        )
        == expected
    )


def test_predecessors_are_found_across_split_points(cramped, rows):
    expected = [
        (*row, previous_row[2])
        for previous_row, row in pairwise(rows)
        if previous_row[0] == row[0]
    ]
    assert (
        collect_sorted_rows(
            with_predecessor(
                create_materialized_df(cramped, rows), ["id"], **get_time_order_kwargs()
            )
        )
        == expected
    )


def test_split_points_are_not_parsed_per_row(cramped, rows, capsys):
    with_predecessor(
        create_materialized_df(cramped, rows), ["id"], **get_time_order_kwargs()
    ).explain()
    assert "from_json" not in capsys.readouterr().out


def test_rank_uses_numeric_and_code_point_order(cramped):
    names = [
        f"{prefix}{i}"
        for prefix in ('"', "a", "\uffff", "\U0001f916")
        for i in range(60)
    ]
    scored_rows = [(len(name) / 3, name) for name in names]
    ranked_df = with_rank(
        create_df(cramped, scored_rows, "score double, name string"),
        col("score"),
        col("name"),
    )
    assert collect_sorted_rows(ranked_df) == [
        (*row, rank) for rank, row in enumerate(sorted(scored_rows), 1)
    ]


def test_quantiles_are_exact(spark):
    rng = random.Random(4)
    values = sorted(rng.randrange(-50, 50) ** 3 for _ in range(777))
    histogram_df = create_df(
        spark,
        [("k", *value_count) for value_count in Counter(values).items()],
        "key string, value long, weight long",
    )
    quantiles_df = exact_quantiles(
        histogram_df, ["key"], [1, 500, 990, 1000], bucket_width=1000
    )
    assert collect_sorted_rows(quantiles_df, "value", "total") == [
        (values[rank - 1], 777) for rank in (1, 389, 770, 777)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_lookup_join_matches_standard_join(request, rows, session, how):
    spark = request.getfixturevalue(session)
    skewed_df = create_materialized_df(spark, rows)
    lookup_df = create_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), ("absent", 4), (None, 5)],
        "key string, extra int",
    )
    assert collect_sorted_rows(
        join_lookup(skewed_df, lookup_df, ["key"], spread_by=["id"], how=how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


def test_group_totals_are_added_to_all_rows_of_groups_matching_having(cramped, rows):
    group_sizes = Counter(row[1] for row in rows)
    skewed_df = create_materialized_df(cramped, rows)
    size_expr = count("*").alias("size")
    result_df = with_group_totals(
        skewed_df, ["time"], size_expr, spread_by=["id"], having=col("size") > 12
    )
    assert collect_sorted_rows(result_df, *skewed_df.columns, "size") == [
        (*row, group_sizes[row[1]]) for row in rows if group_sizes[row[1]] > 12
    ]


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_running(
            df, "so_far", F.max, "value", **get_time_order_kwargs()
        ).filter("so_far IS NOT NULL"),
        lambda df: with_predecessor(df, ["id"], **get_time_order_kwargs()),
        lambda df: salted_join(
            df, df.select("key").distinct(), ["key"], spread_by=["id"]
        ),
    ],
    ids=["with_running", "with_predecessor", "salted_join"],
)
def test_hot_key_is_split_across_partitions(uncoalesced, rows, operator):
    partition_sizes = Counter(
        collect_sorted_rows(
            operator(create_materialized_df(uncoalesced, rows)).select(
                spark_partition_id()
            )
        )
    )
    assert max(partition_sizes.values()) < 500


def test_broadcast_threshold_uses_uncompressed_size(spark):
    session = spark.newSession()
    session.conf.set(sizing.BROADCAST_BYTES, 50_000)
    assert sizing.fits_broadcast(session.range(100).withColumn("text", lit("x" * 100)))
    assert not sizing.fits_broadcast(
        session.range(100).withColumn("text", lit("x" * 1000))
    )


def test_split_point_count_is_capped_with_warning(cramped, monkeypatch, caplog):
    monkeypatch.setattr(sizing, "MAX_CUTS", 200)
    assert (
        190
        < len(
            sizing.find_split_points(
                cramped.range(100_000).select(lit("hot").alias("key"), "id")
            )
        )
        <= 200
    )
    assert "instead of 20" in caplog.text


def test_no_split_points_for_keys_that_fit_in_one_task(cramped):
    assert sizing.find_split_points(cramped.range(100_000)) == []
