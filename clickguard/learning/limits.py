"""Fitting the three rule limits to labelled addresses."""

from __future__ import annotations

import operator
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    create_map,
    desc,
    desc_nulls_first,
    inline,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from clickguard.functions.grids import SlidingGrid
from clickguard.functions.rules import Rules
from clickguard.functions.totals import sum_if
from clickguard.jobs.tuning import (
    compute_address_peaks,
    any_limit_exceeded,
    limit_exceeded_flags,
)
from clickguard.operators.activity import sum_aggs
from clickguard.settings import serialize_rules
from clickguard.storage.folders import FolderManager
from clickguard.storage.workspace import materialize

LIMITS_FILE = "limits.properties"

# Maps each limit to its peak column and rule flag.
_LIMIT_COLUMNS = {
    "max_events": ("peak_events", "by_rate"),
    "max_ratio": ("peak_ratio", "by_ratio"),
    "max_categories": ("peak_categories", "by_categories"),
}


def count_labels_by_peaks(
    events: DataFrame, labels: DataFrame, grid: SlidingGrid = SlidingGrid()
) -> DataFrame:
    """Count ``bots`` and ``people`` by peak values and ``held_out``. These counts are sufficient to fit the limits."""
    counts = (
        compute_address_peaks(events, grid)
        .join(labels, "ip")
        .groupBy(*(peak for peak, _ in _LIMIT_COLUMNS.values()), "held_out")
        .agg(
            count_if("is_bot").alias("bots"), count_if(~F.col("is_bot")).alias("people")
        )
    )
    return materialize(counts, "peaks")


def _f1_score(
    true_positives: Column, false_positives: Column, actual_positives: Column
) -> Column:
    return coalesce(
        try_divide(
            2 * true_positives, true_positives + false_positives + actual_positives
        ),
        lit(0.0),
    )


def _coordinate_ascent_step(peaks: DataFrame, rules: Rules) -> Rules:
    """Apply the single-limit change that most improves F1, or return the same rules if none does.

    F1 only changes at observed peak values, so cumulative sums over those give the F1 of every candidate limit.
    """
    rule_flags = limit_exceeded_flags(rules)
    stack_rows = []
    for limit, (peak, rule) in _LIMIT_COLUMNS.items():
        flagged_by_other_rules = reduce(
            operator.or_, (flag for name, flag in rule_flags.items() if name != rule)
        )
        # Null is treated as exceeding every limit. The two zero-count rows add 1 and the current limit as candidates.
        stack_rows.append(
            (
                limit,
                when(~flagged_by_other_rules, F.col(peak)),
                F.col("bots"),
                F.col("people"),
            )
        )
        stack_rows += [
            (limit, lit(value), lit(0), lit(0)) for value in (1, getattr(rules, limit))
        ]
    stack_args = [
        arg
        for limit, *cols in stack_rows
        for arg in (lit(limit), *(col.cast("long") for col in cols))
    ]
    limit_window = Window.partitionBy("limit")
    above_window = limit_window.orderBy(desc_nulls_first("value")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    current_limit = create_map(
        *(lit(item) for pair in asdict(rules).items() for item in pair)
    )[F.col("limit")]
    best = (
        peaks.select(
            stack(lit(len(stack_rows)), *stack_args).alias(
                "limit", "value", "bots", "people"
            )
        )
        .groupBy("limit", "value")
        .agg(*sum_aggs("bots", "people"))
        .withColumn(
            "f1",
            _f1_score(
                F.sum("bots").over(above_window),
                F.sum("people").over(above_window),
                F.sum("bots").over(limit_window),
            ),
        )
        .filter("value > 0")
        .orderBy(desc("f1"), F.abs(F.col("value") - current_limit), "limit", "value")
        .first()
    )
    return replace(rules, **{best["limit"]: best["value"]}) if best else rules


def fit_limits(peaks: DataFrame, initial_rules: Rules = Rules()) -> Rules:
    """Run coordinate ascent from ``initial_rules`` until no single-limit change improves the training F1."""
    train_peaks = peaks.filter("NOT held_out")
    rules = initial_rules
    while (next_rules := _coordinate_ascent_step(train_peaks, rules)) != rules:
        rules = next_rules
    return rules


def save_limits(spark: SparkSession, rules: Rules, folder: str) -> None:
    """Write the limits to ``limits.properties``, to be passed to a detector after its own settings file."""
    FolderManager(spark, folder).write_text(
        LIMITS_FILE, "".join(f"{line}\n" for line in serialize_rules(rules))
    )


def compare_limits(peaks: DataFrame, variants: dict[str, Rules]) -> DataFrame:
    """Return one row per named set of limits with its training and held-out F1."""

    def compute_f1(rules: Rules, in_split: Column) -> Column:
        flagged = in_split & any_limit_exceeded(rules)
        return _f1_score(
            sum_if(flagged, "bots"), sum_if(flagged, "people"), sum_if(in_split, "bots")
        )

    metric_structs = [
        struct(
            lit(variant).alias("variant"),
            *[
                lit(value).cast("long").alias(limit)
                for limit, value in asdict(rules).items()
            ],
            compute_f1(rules, ~F.col("held_out")).alias("train_f1"),
            compute_f1(rules, F.col("held_out")).alias("test_f1"),
        )
        for variant, rules in variants.items()
    ]
    return peaks.agg(array(*metric_structs).alias("outcomes")).select(
        inline("outcomes")
    )
