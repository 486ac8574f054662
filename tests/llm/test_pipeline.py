"""End-to-end pipeline tests on a synthetic corpus with known cases."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from clickguard.llm.corpus import read_documents
from clickguard.storage.workspace import materialize
from tests.llm.support import (
    make_edge_case_rows,
    make_prose,
    corrupt_text,
    with_insult,
    split_words,
)
from tests.support import collect_sorted_rows

CLEAN = range(1000, 1400)
TOXIC = range(1400, 1480)
JUNK = range(1480, 1580)
COPIES = range(1580, 1620)


def make_synthetic_text(doc_id):
    if doc_id in COPIES:
        return make_prose(CLEAN[doc_id % 10]) + " Tari." * (doc_id % 2)
    text = make_prose(doc_id)
    return (
        with_insult(text, doc_id)
        if doc_id in TOXIC
        else corrupt_text(text, doc_id) if doc_id in JUNK else text
    )


@pytest.fixture(scope="module")
def stages(spark, corpus_dir):
    """Return the pipeline input and each stage's output, keyed by stage name."""
    doc_ids = range(CLEAN.start, COPIES.stop)
    rows = [
        (doc_id, make_synthetic_text(doc_id), "aa", f"s{doc_id % 3}", 0)
        for doc_id in doc_ids
    ]
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in doc_ids[::2]
    ]
    data_dir = corpus_dir(
        [*rows, *make_edge_case_rows()], [*labels, (None, 1, 1), (3, None, None)]
    )
    extra_columns = dict.fromkeys(
        ("row", "id", "quality", "toxicity", "size", "n_tokens"), lit("mine")
    )
    outputs = {
        "input": (docs := read_documents(spark, data_dir).withColumns(extra_columns))
    }
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = materialize(stage(spark, docs, data_dir), name)
    return outputs


def get_synthetic_doc_ids(docs):
    return [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            docs.filter(col("doc_id") >= CLEAN.start), "doc_id"
        )
    ]


def test_each_filter_removes_only_its_target_documents(stages):
    assert get_synthetic_doc_ids(stages["toxicity"]) == [*CLEAN, *JUNK, *COPIES]
    assert get_synthetic_doc_ids(stages["quality"]) == [*CLEAN, *COPIES]
    assert get_synthetic_doc_ids(stages["near_duplicates"]) == [*CLEAN]


def test_edge_case_rows_are_handled_as_documented(stages):
    assert [
        stages[name].filter("text IS NULL").count() for name in ("toxicity", "quality")
    ] == [2, 0]
    assert [
        stages[name].filter("doc_id = 100").count()
        for name in ("quality", "near_duplicates")
    ] == [3, 2]
    assert stages["mixing"].filter("doc_id IS NULL").count() == 3


def test_mixing_resamples_documents_and_preserves_corpus_size(stages):
    before, after = (
        collect_sorted_rows(stages[name], "text")
        for name in ("near_duplicates", "mixing")
    )
    assert set(after) < set(before)
    assert max(Counter(after).values()) == 3
    word_counts = [
        sum(len(split_words(text)) for (text,) in texts) for texts in (before, after)
    ]
    assert abs(word_counts[0] - word_counts[1]) < max(
        len(split_words(text)) for (text,) in before
    )


def test_schema_is_preserved_and_every_mixed_row_is_tokenized(stages):
    *upstream_dfs, tokens_df = stages.values()
    assert all(docs.dtypes == stages["input"].dtypes for docs in upstream_dfs)
    assert collect_sorted_rows(
        tokens_df.filter("length(token_ids) = 4 * n_tokens"), "doc_id"
    ) == collect_sorted_rows(stages["mixing"], "doc_id")


def test_empty_corpus_returns_no_rows(spark, corpus_dir):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, corpus_dir([], [])),
            "doc_id",
            "token_ids",
            "decoded",
        )
        == []
    )
