"""Contract tests for operators that add columns: edge-case rows, empty input and column name collisions."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from clickguard.llm.batches import iter_slices
from clickguard.llm.bpe import with_decoded_text, with_token_ids
from clickguard.llm.fingerprints import compute_rarity_ranks, with_fingerprint
from clickguard.llm.language import train_languages, with_language
from clickguard.llm.line_cleaning import clean_lines
from clickguard.llm.quality import train_quality, with_quality
from clickguard.llm.sampling import sample_texts
from clickguard.llm.token_counts import with_token_count
from clickguard.llm.toxicity import train_toxicity, with_toxicity
from tests.llm.support import DOCUMENT_SCHEMA, make_edge_case_rows
from tests.support import create_df, sort_rows, collect_sorted_rows

OPERATORS = {
    "toxicity": lambda docs, _: with_toxicity(
        docs, train_toxicity(docs, docs.withColumn("toxic", docs.doc_id % 2))
    ),
    "quality": lambda docs, _: with_quality(
        docs, train_quality(docs, docs.filter("doc_id > 10"))
    ),
    "kept": lambda docs, _: clean_lines(docs),
    "language": lambda docs, _: with_language(docs, train_languages(docs)),
    "fingerprint": lambda docs, _: with_fingerprint(docs, compute_rarity_ranks(docs)),
    "n_tokens": with_token_count,
    "decoded": lambda docs, vocabulary: with_decoded_text(
        with_token_ids(docs, vocabulary), vocabulary
    ),
}
PASSTHROUGH_COLUMNS = ("id", "label", "row", "count", "order", "_computed0", "a.b")


@pytest.mark.parametrize("result_column", OPERATORS)
def test_handles_edge_case_rows_and_preserves_input_columns(
    spark, vocabulary, result_column
):
    extra_cols = dict.fromkeys([*PASSTHROUGH_COLUMNS, result_column], lit("mine"))
    docs = create_df(spark, make_edge_case_rows(), DOCUMENT_SCHEMA).withColumns(
        extra_cols
    )
    result = OPERATORS[result_column](docs, vocabulary).toArrow()

    assert sort_rows(zip(*result.select(range(5)).to_pydict().values())) == sort_rows(
        make_edge_case_rows()
    )
    assert all(
        set(result[name].to_pylist()) == {"mine"} for name in PASSTHROUGH_COLUMNS
    )
    assert "mine" not in result[result_column].to_pylist()
    for name in result.column_names[5:]:
        assert result[name].null_count == 0
        if pa.types.is_floating(result[name].type):
            assert all(0 <= value <= 1 for value in result[name].to_pylist())


@pytest.mark.parametrize("result_column", OPERATORS)
def test_empty_input_returns_no_rows(spark, vocabulary, result_column):
    assert (
        collect_sorted_rows(
            OPERATORS[result_column](create_df(spark, [], DOCUMENT_SCHEMA), vocabulary),
            result_column,
        )
        == []
    )


def test_invalid_utf8_becomes_replacement_character(spark):
    docs = spark.range(1).select(lit(b"a\xffb.").cast("string").alias("text"))
    assert collect_sorted_rows(clean_lines(docs), "word_chars", "cleaned_text") == [
        (4, "a\ufffdb.")
    ]


def test_slices_preserve_rows_and_respect_soft_size_limit():
    texts = pa.array(["x" * length for length in (10, 5000, 10, 10, 900, 900, 0)])
    chunks = [chunk.to_pylist() for (chunk,) in iter_slices([texts], 1000)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(np.sum([*map(len, chunk[:-1])]) < 1000 for chunk in chunks)


def test_sampling_is_capped_per_class_and_deterministic(spark):
    base_df = spark.range(3000).select(
        "id", (col("id") < 20).alias("label"), col("id").cast("string").alias("text")
    )
    samples = [
        collect_sorted_rows(sample_texts(df.drop("label"), df.drop("text"), 50))
        for df in (base_df, base_df.union(base_df))
    ]
    assert samples[0] == samples[1]
    assert [label for label, _ in samples[0]] == [False] * 50 + [True] * 20
