"""Tests for token encoding, decoding and counting against the ``tokenizers`` package."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from clickguard.errors import SettingsError
from clickguard.llm import bpe
from clickguard.llm.bpe import (
    Decoder,
    Encoder,
    with_decoded_text,
    with_round_trip,
    with_token_ids,
)
from clickguard.llm.corpus import VOCABULARY_FILE
from clickguard.llm.token_counts import TokenCounter, merge_pairs, with_token_count
from clickguard.llm.vocabulary import TOKENIZER_DIR_ENV_VAR, NO_TOKEN, load_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, make_prose
from tests.support import create_df

LOSSLESS_TOKENIZER_FILE = "byte_bpe_50k.json"


def path_of(name):
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def generate_random_texts():
    rng = random.Random(1)
    parts = [
        *"aabeTHzÉßÿЯё.,'s!1 \n\t\r\xa0\x85\x1c\u0301\u2003Σİ語😀",
        " ",
        " ",
        "'ll",
        "<|endoftext|>",
        "ing",
        "aaaa",
    ]
    return ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(4000)]


@pytest.mark.parametrize("name", [VOCABULARY_FILE, LOSSLESS_TOKENIZER_FILE])
def test_ids_counts_and_decoded_texts_match_reference_tokenizer(name):
    code_point_texts = [
        f"a{chr(code_point)} {chr(code_point)}b" for code_point in range(0x3100)
    ]
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        *generate_random_texts(),
        *code_point_texts,
        make_prose(1, 3000, "cc"),
    ]
    tokenizer = Tokenizer.from_file(str(path_of(name)))
    vocabulary = load_vocabulary(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    ids = Encoder(vocabulary).encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert TokenCounter(vocabulary).count(pa.array(texts)).tolist() == [
        *map(len, expected)
    ]
    decoded = Decoder(vocabulary).decode(
        np.asarray(ids.values), np.asarray(ids.offsets)
    )
    assert decoded == [
        tokenizer.decode(row, skip_special_tokens=False) for row in expected
    ]


def test_piece_caching_and_eviction_do_not_change_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr("clickguard.llm.vocabulary._REMEMBERED_PIECES", 300)
    texts = [f"{make_prose(i)}<|endoftext|>" for i in range(20)]
    encoder = Encoder(vocabulary)
    unbatched_ids = [encoder.encode(pa.array([text]))[0].as_py() for text in texts]
    assert unbatched_ids == Encoder(vocabulary).encode(pa.array(texts)).to_pylist()


def test_tokens_are_compatible_iff_merging_reproduces_them(vocabulary):
    pair_by_token = {token: pair for pair, token in vocabulary.merges.items()}
    merges = vocabulary.merges_by_left()

    def expand_token(token):
        return (
            [symbol for child in pair_by_token[token] for symbol in expand_token(child)]
            if token in pair_by_token
            else [token]
        )

    def round_trips(left, right):
        merge_pairs(symbols := expand_token(left) + expand_token(right), merges)
        return [token for token in symbols if token != NO_TOKEN] == [left, right]

    non_final_ids = [
        token_id
        for token_id, token in enumerate(vocabulary.tokens[:6000])
        if not token.endswith("</w>")
    ]
    left, right = np.hstack(
        [
            np.random.default_rng(1).choice(non_final_ids, (2, 20_000)),
            [non_final_ids, non_final_ids],
        ]
    )
    expected = [*map(round_trips, left.tolist(), right.tolist())]
    assert Encoder(vocabulary).compatible(left, right).tolist() == expected
    assert 0.1 < np.mean(expected) < 0.9


def test_falls_back_to_merging_only_for_invalid_candidate_tokenizations(
    vocabulary, monkeypatch
):
    merged_lengths = []
    monkeypatch.setattr(
        bpe, "merge_pairs", lambda symbols, merges: merged_lengths.append(len(symbols))
    )
    Encoder(vocabulary).encode(
        pa.array(["The cat sat on the thingthethe windowsill, the Windowsill."])
    )
    assert merged_lengths == [len("windowsill")]


def test_lossless_vocabulary_round_trips_in_spark(spark):
    vocabulary = load_vocabulary(LOSSLESS_TOKENIZER_FILE)
    docs = documents(spark, EDGE_CASE_TEXTS)
    rows = collect_by_id(
        with_decoded_text(with_token_ids(docs, vocabulary), vocabulary),
        "decoded",
        "n_tokens",
        "token_ids",
    )
    assert [decoded for decoded, _, _ in rows] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert [count for _, count, _ in rows] == collect_by_id(
        with_token_count(docs, vocabulary), "n_tokens"
    )
    assert rows == collect_by_id(
        with_round_trip(docs, vocabulary), "decoded", "n_tokens", "token_ids"
    )
    assert rows[:2] == [("", 0, b"")] * 2
    assert rows[3] == ("a", 1, (64).to_bytes(4, "little"))


def test_decoding_null_unknown_and_partial_ids(spark):
    def decode(*values):
        df = create_df(spark, enumerate(values), "doc_id long, token_ids binary")
        return collect_by_id(
            with_decoded_text(df, load_vocabulary(LOSSLESS_TOKENIZER_FILE)), "decoded"
        )

    with_unknown_id, partial_character = (
        np.array(ids, "<u4").tobytes() for ids in ([64, 2**32 - 1, 65], [127])
    )
    assert decode(None, with_unknown_id, partial_character) == ["", "ab", "\ufffd"]
    with pytest.raises(PythonException, match="whole number"):
        decode(b"abc")


@pytest.mark.parametrize(
    ("section", "setting", "value"),
    [
        ("model", "dropout", 0.1),
        ("pre_tokenizer", "add_prefix_space", True),
        ("pre_tokenizer", "use_regex", False),
    ],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, section, setting, value):
    spec = json.loads(path_of(LOSSLESS_TOKENIZER_FILE).read_text("utf-8"))
    spec[section][setting] = value
    (tmp_path / "changed.json").write_text(json.dumps(spec))
    with pytest.raises(SettingsError, match="unsupported vocabulary"):
        load_vocabulary("changed.json", str(tmp_path))
