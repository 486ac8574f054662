"""Helpers for generating test documents. All languages, words and insults are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ta ri mo na lu ke so pa di ve no ga be fi".split(),
    "bb": "sch ung ber tz keit ach pf ü ein ver ö lich".split(),
    "cc": "ми ло ра ту же ны ко ва ще дю".split(),
}


def make_prose(seed: object, n_words: int = 120, lang: str = "aa") -> str:
    """Generate deterministic text with ten words per sentence and four sentences per line."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def replace_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with random strings."""
    rng = random.Random(str(seed))
    words = split_words(text)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "a",
    "12 34",
    "\x00 \x1c\x1f \x85\xa0\u2003\u3000 \ufeffx",
    "İSTANBUL ΟΔΟΣ ẞß Ａ ǅ e\u0301 a\u0323\u0307 \u0301x",
    "😀👩\u200d👩\u200d👧 𝔘𝔫𝔦 日本語の文章。 한국어 \U00010d50\ua7cb",
    "It's  we'LL they've''s 'd, x.y,z...\r\n\r\n end \n",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|> <|end",
    "ab" * 20_000,
    "again " * 500,
    make_prose("long", 60_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering edge-case texts, nulls in every column, duplicates and an id with two different texts."""
    rows = [
        (doc_id, text, "aa", f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (100, make_prose(100), "aa", "s0", 0)
    null_rows = [
        (None, make_prose(101), None, None, None),
        (None, None, None, None, None),
        (-7, make_prose(7), None, None, None),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (100, make_prose(102), "bb", "s1", 0),
        *null_rows,
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential ids starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id long, text string")


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect the columns ordered by ``doc_id``, as scalars for one column or tuples for several."""
    table = df.toArrow().sort_by("doc_id")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(values) == 1 else [*zip(*values)]


def with_insult(text: str, seed: int) -> str:
    words = text.split(" ")
    words.insert(seed % len(words), ("Zorkwit", "glumpox", "snarfhead!")[seed % 3])
    return " ".join(words)


def corrupt_text(text: str, kind: int) -> str:
    """Corrupt the text according to ``kind``: symbol noise, all caps, menu separators or a single repeated word."""
    words = split_words(text)
    return (
        "$$# ".join(words),
        "!! ".join(words).upper(),
        " | ".join(words),
        f"{words[0]} " * len(words),
    )[kind % 4]
