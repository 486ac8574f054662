"""Tests for line-cleaning rules on hand-written pages, and for text metrics against a SQL reference."""

import duckdb

from clickguard.llm.line_cleaning import CleaningRules, clean_lines
from clickguard.llm.queries_sql import TEXT_MEASURES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_prose,
    corrupt_text,
)
from tests.support import difference

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Maps each line to its expected (punctuation, navigation, boilerplate) violation flags.
LINE_CASES = {
    "This is a sentence.": (0, 0, 0),
    "She said “fine.” and left": (0, 0, 0),
    "これは文です。": (0, 0, 0),
    "Why? No!": (0, 0, 0),
    "": (0, 0, 0),
    "A heading without an end": (1, 0, 0),
    "BUY!! NOW!! CHEAP!!": (1, 0, 0),
    "Win $$$ and ### today.": (1, 0, 0),
    "News | Sports | Weather.": (0, 1, 0),
    "Read more...": (0, 1, 0),
    "Home » Shop » Shoes": (1, 1, 0),
    "This site uses cookies.": (0, 0, 1),
    "A privacy policy " + "is long and " * 10 + "dull.": (0, 0, 0),
}


def test_flags_expected_rule_violations_per_line(spark):
    cleaned = clean_lines(documents(spark, LINE_CASES))
    assert collect_by_id(
        cleaned, "punctuation_lines", "navigation_lines", "boilerplate_lines"
    ) == [*LINE_CASES.values()]


def test_removes_failing_lines_and_preserves_layout(spark):
    body = make_prose(1, 80)
    page = f"Home | News | Shop\n{body}\n\nSee you.\nSee you.\n© 2020, all rights reserved."
    assert collect_by_id(
        clean_lines(documents(spark, [page, None])), "cleaned_text", "kept"
    ) == [
        (f"{body}\n\nSee you.", True),
        ("", False),
    ]


def test_removed_share_threshold_is_inclusive(spark):
    docs = documents(spark, ["Good.\nabcde", "Good.\nabcdef"])
    cleaned = clean_lines(docs, CleaningRules(min_words=1))
    assert collect_by_id(cleaned, "removed_share", "kept") == [
        (0.5, True),
        (6 / 11, False),
    ]


def test_metrics_match_hand_computed_values(spark):
    docs = documents(
        spark,
        [
            "a b c\na b c\n \n \nä😀 <b> a b",
            "x x x x",
            "x x x",
            make_prose(1, 49),
            make_prose(1, 50),
        ],
    )
    rows = collect_by_id(clean_lines(docs), *METRIC_COLUMNS)
    assert rows[:3] == [
        (0, 10, 13, 2, 1, 6, True),
        (1, 4, 4, 0, 0, 4, True),
        (2, 3, 3, 0, 0, 0, True),
    ]
    assert [row[-1] for row in rows[3:]] == [True, False]


def test_metrics_match_sql_reference_on_edge_case_texts(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS[:-1],
            *(corrupt_text(make_prose(kind), kind) for kind in range(4)),
            make_prose(1) * 2,
        ],
    )
    connection = duckdb.connect()
    connection.register("documents", docs.toArrow())
    assert (
        difference(
            clean_lines(docs).select(*METRIC_COLUMNS).toArrow(),
            connection,
            TEXT_MEASURES,
        )
        is None
    )
