"""Tests for per-IP trailing counts with and without data skew."""

from __future__ import annotations

import pytest

from clickguard.jobs.detection import with_trailing_counts
from tests.support import MIDNIGHT, create_events_df, collect_sorted_rows

SECONDS = {
    "crowded": [*range(0, 3000, 20)] * 2,
    "ordinary": [0, 0, 599, 600, 600, 601, 1200, 1799, 5000],
}
TRAFFIC = [
    (MIDNIGHT + second, index % 3, ip, "click" if index % 2 else "view")
    for ip, seconds in SECONDS.items()
    for index, second in enumerate(seconds)
]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_trailing_counts_cover_last_ten_minutes_per_ip(request, session):
    expected = []
    for msg_id, (event_time, _, ip, _) in enumerate(TRAFFIC):
        _, categories, _, actions = zip(
            *(
                row
                for row in TRAFFIC
                if row[2] == ip and event_time - 600 < row[0] <= event_time
            )
        )
        expected.append(
            (
                msg_id,
                actions.count("click"),
                actions.count("view"),
                len(set(categories)),
            )
        )
    counts_df = with_trailing_counts(
        create_events_df(request.getfixturevalue(session), TRAFFIC)
    )
    assert (
        collect_sorted_rows(counts_df, "msg_id", "clicks", "views", "n_categories")
        == expected
    )


def test_non_skewed_ips_are_shuffled_once(spark, capsys):
    with_trailing_counts(create_events_df(spark, TRAFFIC)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
