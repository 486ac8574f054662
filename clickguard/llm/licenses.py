"""Licence detection from a file's own text, falling back to the nearest licence file in its directory or an ancestor.

Passages are matched to templates by cosine similarity of sparse TF-IDF vectors over word unigrams and bigrams. IDF is
based on the number of licences that use a term, so a file's result doesn't depend on the rest of the corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from clickguard.errors import SettingsError
from clickguard.llm.batches import sanitise_text, with_computed_columns
from clickguard.llm.license_templates import PROPRIETARY, TEMPLATES
from clickguard.operators.skew import join_lookup
from clickguard.storage.workspace import materialize

UNRECOGNISED = "NOASSERTION"

# Patterns for licence file names and keywords. Every licence statement must contain at least one keyword.
LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)(-[a-z0-9-]+(\.\d+)?)?(\.(txt|md|rst|lesser|lib))?$"
)
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights\s+reserved|permission|redistribut|public\s+domain|released\s+under|\bcc0\b"

_TERM = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
# A line with no letters or digits, such as a blank comment line, ends a paragraph.
_PARAGRAPH_BREAK = re.compile(r"\n[^\w\n]*\n")
_SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s+(?=\D)")
_VERSION = re.compile(r"-(\d+\.\d+)$")


class _Match(NamedTuple):
    """A template match, ranked by field order: grants over proprietary notices, then version match, then evidence."""

    grants: bool
    version_agrees: bool
    evidence: float
    license: str
    cosine: float


def _count_terms(text: str) -> Counter[str]:
    words = _TERM.findall(text.lower().replace("licenc", "licens"))
    return Counter([*words, *map(" ".join, pairwise(words))])


def _version_terms(spdx: str, wording: Counter[str]) -> set[str]:
    """Return variants of the licence version, such as 2.0 and 2, or an empty set if the template omits it."""
    variants = {
        term
        for version in _VERSION.findall(spdx)
        for term in (version, version.removesuffix(".0"))
    }
    return set() if variants.isdisjoint(wording) else variants


def _iter_candidate_passages(text: str) -> Iterator[str]:
    """Yield the concatenated paragraphs with a licence keyword, then each paragraph, line and sentence with one."""
    has_keyword = re.compile(LICENSE_KEYWORD_PATTERN).search
    paragraphs = [*filter(has_keyword, _PARAGRAPH_BREAK.split(text))]
    yield "\n".join(paragraphs)
    for paragraph in paragraphs:
        yield from filter(
            has_keyword,
            (paragraph, *paragraph.split("\n"), *_SENTENCE_BREAK.split(paragraph)),
        )


class TemplateIndex:
    """An inverted index of L2-normalised TF-IDF vectors for (licence, template text) pairs."""

    def __init__(self, templates: Sequence[tuple[str, str]] = TEMPLATES) -> None:
        if not all(re.search(LICENSE_KEYWORD_PATTERN, text) for _, text in templates):
            raise SettingsError(
                f"every template needs a word that matches {LICENSE_KEYWORD_PATTERN}"
            )
        self._licenses = [spdx for spdx, _ in templates]
        term_counts = [_count_terms(text) for _, text in templates]
        self._versions = [*map(_version_terms, self._licenses, term_counts)]
        term_license_pairs = {
            (term, spdx)
            for spdx, terms in zip(self._licenses, term_counts)
            for term in terms
        }
        licenses_per_term = Counter(term for term, _ in term_license_pairs)
        n_licenses = len(set(self._licenses))
        self._idf = {
            term: 1 + math.log(n_licenses / count)
            for term, count in licenses_per_term.items()
        }
        self._postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for template_id, terms in enumerate(term_counts):
            vector = self._vector(terms)
            norm = math.hypot(*vector.values())
            for term, weight in vector.items():
                self._postings[term].append((template_id, weight / norm))

    def _vector(self, term_counts: Counter[str]) -> dict[str, float]:
        """Return TF-IDF weights. Out-of-vocabulary terms, such as names and years, get the minimum IDF of 1."""
        return {
            term: (1 + math.log(count)) * self._idf.get(term, 1.0)
            for term, count in term_counts.items()
        }

    def _nearest(self, passage: str) -> _Match | None:
        vector = self._vector(_count_terms(passage))
        dot_products = defaultdict(float)
        for term, weight in vector.items():
            for template_id, template_weight in self._postings.get(term, ()):
                dot_products[template_id] += weight * template_weight
        if not dot_products:
            return None
        dot_product, spdx, template_id = max(
            (score, self._licenses[i], i) for i, score in dot_products.items()
        )
        cosine = min(dot_product / math.hypot(*vector.values()), 1.0)
        versions = self._versions[template_id]
        version_agrees = not versions or not versions.isdisjoint(vector)
        return _Match(
            spdx != PROPRIETARY, version_agrees, dot_product * cosine, spdx, cosine
        )

    def identify(self, text: str, min_cosine: float) -> tuple[str | None, float | None]:
        """Return the best match's licence and cosine similarity, or ``(None, None)`` if none reaches ``min_cosine``.

        Licence versions differ in too few words for cosine similarity to distinguish them, so a passage that lacks
        its template's version number is reported as ``UNRECOGNISED`` with no score.
        """
        matches = map(self._nearest, {text, *_iter_candidate_passages(text)})
        best = max(
            (match for match in matches if match and match.cosine >= min_cosine),
            default=None,
        )
        if best is None:
            return None, None
        return (
            (best.license, best.cosine) if best.version_agrees else (UNRECOGNISED, None)
        )


def _directory(parts: Column, depth: Column) -> Column:
    return array_join(F.slice(parts, 1, depth), "/")


def _detect_file_licenses(
    files: DataFrame, index: TemplateIndex, min_cosine: float
) -> DataFrame:
    """Add each file's declared licence (``own``), its ``directory`` and whether it is a licence file (``governs``)."""

    def identify(texts: pa.Array) -> list:
        matches = [(None, None)] * len(texts)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, LICENSE_KEYWORD_PATTERN)
        ):
            matches[row] = index.identify(texts[row].as_py(), min_cosine)
        return [*zip(*matches)]

    parts = F.filter(split("path", r"[/\\]"), lambda part: ~part.isin("", "."))
    declared_license = coalesce("license", when(col("governs"), UNRECOGNISED))
    return (
        with_computed_columns(
            files, "license string, score double", identify, col("text")
        )
        .withColumn(
            "directory", when(size(parts) > 0, _directory(parts, size(parts) - 1))
        )
        .withColumn(
            "governs", try_element_at(parts, lit(-1)).rlike(LICENSE_FILE_PATTERN)
        )
        .withColumn(
            "own",
            when(
                declared_license.isNotNull(),
                struct("score", declared_license.alias("license"), "path"),
            ),
        )
        .select("row", "directory", "governs", "own")
    )


def _resolve_inherited_licenses(detections: DataFrame) -> DataFrame:
    """Return the nearest licence file's result as ``inherited`` for each ``directory`` with one in or above it."""
    directory_licenses = (
        detections.filter("governs")
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.max("own").alias("own"))
    )
    parts = array_remove(split("directory", "/"), "")
    ancestors = (
        detections.select("directory")
        .dropna()
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size(parts))))
        .withColumn("ancestor", _directory(parts, col("depth")))
    )
    candidates = join_lookup(
        ancestors, directory_licenses, ["ancestor"], spread_by=["directory"]
    )
    return candidates.groupBy("directory").agg(
        max_by("own", "depth").alias("inherited")
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    min_cosine: float = 0.8,
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Add ``license``, ``license_score``, ``license_path`` and ``inherited``, and drop the text column.

    A licence statement anywhere in a file takes precedence. Otherwise the file inherits from the nearest licence file
    in its directory or an ancestor; ``license_path`` is the source of the result. When scanning multiple repositories,
    prefix paths with the repository name. A licence file that matches no template yields ``NOASSERTION`` and a null
    score, so its subtree never inherits a licence from higher up. A statement that matches a template except for the
    version gets the same result. If a directory has multiple licence files, the highest score is used, with ties
    broken by the greatest identifier and then path.

    Null or empty text declares no licence. A file with a null or empty path neither inherits nor passes on a licence.
    A file with no licence has nulls in the first three added columns. The text column is never shuffled.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with these names are replaced.
    """
    passthrough_cols = struct("*").dropFields(f"`{text_col}`")
    prepared = files.select(
        passthrough_cols, col(path_col).cast("string"), sanitise_text(text_col)
    ).toDF("row", "path", "text")
    detections = _detect_file_licenses(prepared, TemplateIndex(templates), min_cosine)
    indexed = materialize(
        detections.withColumn("number", monotonically_increasing_id()), "licenses"
    )
    joined = join_lookup(
        indexed,
        _resolve_inherited_licenses(indexed),
        ["directory"],
        spread_by=["number"],
        how="left",
    )

    effective_license = coalesce("own", "inherited")
    row = (
        col("row")
        .withField("license", effective_license["license"])
        .withField("license_score", effective_license["score"])
        .withField("license_path", effective_license["path"])
        .withField("inherited", isnull("own") & isnotnull("inherited"))
    )
    return joined.select(inline(array(row)))
