"""Tests for the toxicity, quality and language classifiers on held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickguard.llm.language import train_languages, with_language
from clickguard.llm.ngrams import count_ngrams
from clickguard.llm.quality import (
    drop_low_quality,
    fit_quality,
    extract_text_features,
    train_quality,
    with_quality,
)
from clickguard.llm.toxicity import drop_toxic, train_toxicity, with_toxicity
from tests.llm.support import (
    collect_by_id,
    documents,
    make_prose,
    corrupt_text,
    with_insult,
)
from tests.support import create_df

LABEL_SCHEMA = "doc_id long, toxic int"


def test_ngrams_are_lowercased_and_respect_word_boundaries():
    actual = count_ngrams(pa.array(["Abab, ÄB-abab", "", "x"]), range(1, 5), 44)
    for row, words in enumerate([[" abab ", " äb ", " abab "], [], [" x "]]):
        expected = Counter(
            word[i : i + n]
            for word in words
            for n in range(1, 5)
            for i in range(len(word) - n + 1)
        )
        del expected[" "]
        assert sorted(actual.values[actual.rows == row]) == sorted(expected.values())


@pytest.fixture(scope="module")
def toxicity(spark):
    texts = [
        with_insult(make_prose(i), i) if i % 5 == 0 else make_prose(i)
        for i in range(400)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(400)]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (2, 0), (999, 1)]
    return train_toxicity(
        documents(spark, texts),
        create_df(spark, labels + edge_case_labels, LABEL_SCHEMA),
    )


def test_detects_insults_in_unseen_texts(spark, toxicity):
    texts = [
        with_insult(make_prose(-i), i) if i % 2 else make_prose(-i) for i in range(100)
    ]
    docs = documents(spark, texts)
    assert (
        collect_by_id(with_toxicity(docs, toxicity), "is_toxic") == [False, True] * 50
    )
    assert collect_by_id(drop_toxic(docs, toxicity), "doc_id") == list(range(0, 100, 2))


def test_toxicity_is_robust_to_text_length(spark, toxicity):
    long_text = make_prose("long", 80_000)
    docs = documents(spark, [long_text, f"{long_text} GLUMPOX", "", None])
    assert collect_by_id(with_toxicity(docs, toxicity), "is_toxic") == [
        False,
        True,
        False,
        False,
    ]


def test_toxicity_accounts_for_term_frequency(spark):
    def make_text(seed):
        n_repeats = 3 if seed % 5 == 0 else seed % 5 == 1
        return make_prose(seed) + " glumpox" * n_repeats

    labels = create_df(spark, [(i, int(i % 5 == 0)) for i in range(400)], LABEL_SCHEMA)
    model = train_toxicity(documents(spark, map(make_text, range(400))), labels)
    unseen_docs = documents(spark, map(make_text, range(1000, 1050)))
    assert (
        collect_by_id(with_toxicity(unseen_docs, model), "is_toxic")
        == [True, False, False, False, False] * 10
    )


def test_single_class_labels_yield_zero_toxicity(spark):
    docs = documents(spark, [make_prose(1), make_prose(2)])
    model = train_toxicity(docs, create_df(spark, [(0, 1), (1, 1)], LABEL_SCHEMA))
    assert collect_by_id(with_toxicity(docs, model), "toxicity") == [0, 0]


def test_quality_model_trains_without_negative_labels(spark):
    texts = [
        corrupt_text(make_prose(i), i // 4) if i % 4 == 0 else make_prose(i)
        for i in range(800)
    ]
    trusted_ids = create_df(spark, [(i,) for i in range(1, 800, 4)], "doc_id long")
    model = train_quality(documents(spark, texts), trusted_ids)

    unseen_texts = [
        corrupt_text(make_prose(-i), i // 2) if i % 2 else make_prose(-i)
        for i in range(100)
    ]
    docs = documents(spark, [*unseen_texts, "", None, " \n"])
    assert (
        collect_by_id(with_quality(docs, model), "is_good")
        == [True, False] * 50 + [False] * 3
    )
    assert collect_by_id(drop_low_quality(docs, model), "doc_id") == list(
        range(0, 100, 2)
    )


@pytest.mark.parametrize("prior", [0.2, 0.6, 0.9, 1.0])
def test_quality_model_estimates_class_prior(prior):
    is_good = np.arange(1000) < 1000 * prior
    unlabelled = pa.array(
        [
            make_prose(i) if good else corrupt_text(make_prose(i), i)
            for i, good in enumerate(is_good)
        ]
    )
    model = fit_quality(
        extract_text_features(pa.array([make_prose(-i) for i in range(400)])),
        extract_text_features(unlabelled),
    )
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert np.mean((model.scores(unlabelled) >= 0.3) == is_good) >= 0.99


def test_quality_accepts_any_text_with_words_when_trusted_set_is_empty(spark):
    docs = documents(spark, [make_prose(1), "$$$", None])
    assert collect_by_id(
        with_quality(docs, train_quality(docs, docs.limit(0))), "quality"
    ) == [1, 1, 0]


def test_language_detection_handles_multiple_scripts_and_unknown_or_empty_text(spark):
    label_by_lang = {"aa": "both", "cc": "both", "bb": "one"}
    rows = [
        (i, make_prose(i, 80, lang), label_by_lang[lang])
        for i, lang in enumerate([*label_by_lang] * 40)
    ]
    model = train_languages(
        create_df(
            spark, [*rows, (999, "qqq", None)], "doc_id long, text string, lang string"
        )
    )
    assert Counter(model.languages) == {"both": 4, "one": 4}

    texts = [
        *(make_prose("unseen", 60, lang) for lang in label_by_lang),
        "αβγ δεζ ηθι κλμ ta",
        "12 + 34",
        "",
        None,
    ]
    predictions = collect_by_id(
        with_language(documents(spark, texts), model),
        "language",
        "nearest_language",
        "language_score",
    )
    assert [row[:2] for row in predictions[:4]] == [
        ("both", "both"),
        ("both", "both"),
        ("one", "one"),
        ("und", "both"),
    ]
    assert min(score for _, _, score in predictions[:3]) > 0.85
    assert predictions[4:] == [("und", "und", 0)] * 3


def test_language_ties_are_broken_alphabetically(spark):
    docs = create_df(
        spark,
        [(0, make_prose(1), "zz"), (1, make_prose(1), "aa")],
        "doc_id long, text string, lang string",
    )
    assert collect_by_id(with_language(docs, train_languages(docs)), "language") == [
        "aa",
        "aa",
    ]
