"""Boundary tests for the three detection rules."""

import pytest

from clickguard import Rules, SlidingGrid
from clickguard.jobs.detection import flagged_windows
from tests.support import MIDNIGHT, at, create_events_df, create_df, collect_sorted_rows

COUNTS_SCHEMA = "clicks bigint, views bigint, n_categories bigint"


@pytest.mark.parametrize(
    ("counts", "broken"),
    [
        ((500, 500, 1), set()),
        ((500, 501, 1), {"by_rate"}),
        ((5, 0, 1), set()),
        ((6, 0, 1), {"by_ratio"}),
        ((59, 10, 1), set()),
        ((60, 10, 1), {"by_ratio"}),
        ((85, 14, 1), {"by_ratio"}),
        ((2, 4, 5), set()),
        ((2, 4, 6), {"by_categories"}),
        ((6, 3, 8), {"by_categories"}),
        ((862, 143, 1), {"by_rate", "by_ratio"}),
        ((0, 0, 0), set()),
    ],
)
def test_rule_is_violated_only_above_its_limit(spark, counts, broken):
    rules = Rules()
    row = (
        create_df(spark, [counts], COUNTS_SCHEMA)
        .withColumns({**rules.verdicts, "bot": rules.broken})
        .first()
    )
    assert {rule for rule in rules.verdicts if row[rule]} == broken
    assert row.bot == rules.is_bot(*counts) == bool(broken)


def test_breakable_matches_counts_where_some_event_subset_violates_a_rule(spark):
    rules = Rules(max_events=9, max_ratio=2)
    counts = [(clicks, views, 1) for clicks in range(12) for views in range(12)]
    expected = [
        (clicks, views, 1)
        for clicks, views, _ in counts
        if any(
            rules.is_bot(subset_clicks, subset_views, 1)
            for subset_clicks in range(clicks + 1)
            for subset_views in range(views + 1)
        )
    ]
    assert (
        collect_sorted_rows(
            create_df(spark, counts, COUNTS_SCHEMA).filter(rules.breakable)
        )
        == expected
    )


def test_flags_only_windows_containing_all_contributing_events(spark):
    crawler_events = [
        (MIDNIGHT + 100 * category, category, "crawler", "view")
        for category in range(6)
    ]
    slow_reader_events = [
        (MIDNIGHT + 120 * category, category, "reader", "view") for category in range(6)
    ]
    flagged_df = flagged_windows(
        create_events_df(spark, crawler_events + slow_reader_events)
    )
    assert collect_sorted_rows(flagged_df, "ip", "window_start", "n_categories") == [
        ("crawler", at(-60), 6),
        ("crawler", at(0), 6),
    ]


@pytest.mark.parametrize(("length", "slide"), [(0, 60), (600, 0), (-1, 1)])
def test_sliding_grid_requires_positive_length_and_slide(length, slide):
    with pytest.raises(ValueError, match="positive"):
        SlidingGrid(length, slide)
