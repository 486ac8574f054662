"""Tests for the built-in queries on an archived corpus against SQL, the ``tokenizers`` package and held-out labels."""

import hashlib
import os
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from clickguard.llm import queries, queries_sql
from clickguard.llm.corpus import VOCABULARY_FILE
from clickguard.llm.vocabulary import TOKENIZER_DIR_ENV_VAR
from tests.llm.support import make_prose, with_insult
from tests.support import difference, collect_sorted_rows


@pytest.fixture(scope="module")
def folder(archives):
    return str(archives / "sf0.01")


@pytest.fixture(scope="module")
def truth(folder):
    return pd.read_parquet(f"{folder}/documents.parquet").merge(
        pd.read_parquet(f"{folder}/labels.parquet"), how="left"
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.duplicate_classes, queries_sql.DUPLICATE_CLASSES),
        (queries.cleaning_verdicts, queries_sql.TEXT_MEASURES),
    ],
    ids=["duplicate_classes", "text_measures"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    assert (
        difference(
            query(spark, folder).select(connection.sql(sql).columns).toArrow(),
            connection,
            sql,
        )
        is None
    )


def test_tokens_match_reference_tokenizer(spark, folder, truth):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], VOCABULARY_FILE)
    )
    digests, counts = [], []
    for doc_id, text in sorted(zip(truth.doc_id, truth.text)):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        digests.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
        counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
    assert collect_sorted_rows(queries.compute_token_digests(spark, folder)) == digests
    assert collect_sorted_rows(queries.compute_token_counts(spark, folder)) == counts


@pytest.mark.parametrize(
    ("query", "prediction", "label", "accuracy"),
    [
        (queries.toxicity_scores, "predicted", "toxic", 0.94),
        (queries.quality_scores, "predicted", "quality", 0.97),
        (queries.languages, "lang_pred", "lang", 0.98),
    ],
)
def test_held_out_accuracy(spark, folder, truth, query, prediction, label, accuracy):
    predictions = query(spark, folder).toPandas().merge(truth)
    held_out = predictions[predictions.held_out].dropna(subset=label)
    assert len(predictions) == len(truth)
    assert (held_out[prediction] == held_out[label]).mean() >= accuracy


def test_cleaning_keeps_good_documents_and_rejects_bad_ones(spark, folder, truth):
    results = (
        queries.cleaning_verdicts(spark, folder)
        .toPandas()
        .merge(truth)
        .dropna(subset="quality")
    )
    long_docs = results[results.n_words >= 50]
    assert (long_docs.kept == long_docs.quality).mean() >= 0.99


def test_held_out_labels_do_not_leak_into_predictions(spark, corpus_dir):
    def write_corpus(lang, held_out_label):
        docs, labels = [], []
        for doc_id in range(120):
            checksum = zlib.crc32(str(doc_id).encode())
            true_lang = ("aa", "bb")[doc_id % 2]
            is_toxic = doc_id % 7 == 0
            text = (
                with_insult(make_prose(doc_id, 60, true_lang), doc_id)
                if is_toxic
                else make_prose(doc_id, 60, true_lang)
            )
            docs.append(
                (doc_id, text, lang if checksum % 4 == 2 else true_lang, lang, 0)
            )
            labels.append(
                (doc_id, held_out_label, held_out_label)
                if checksum % 5 == 0
                else (doc_id, doc_id % 2, int(is_toxic))
            )
        return corpus_dir(docs, labels)

    data_dirs = write_corpus("aa", 0), write_corpus("zz", 1)
    for query in (queries.toxicity_scores, queries.quality_scores, queries.languages):
        baseline, relabeled = (
            query(spark, data_dir).orderBy("doc_id").toPandas()
            for data_dir in data_dirs
        )
        pd.testing.assert_frame_equal(baseline, relabeled)
