"""Mix sources by target weight, interleaved so that any contiguous range approximates those weights too.

Each source's documents are randomly reordered once per pass and concatenated into a stream, which is split into
fixed-size blocks. The van der Corput sequence, mapped through the cumulative weights, assigns a source to each slot
of the mix, and a source's k-th slot gets its k-th block. Sizes are in words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    bround,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from clickguard.errors import SettingsError
from clickguard.functions.clock import floor_div
from clickguard.llm.arrays import lengths_to_offsets
from clickguard.llm.batches import sanitise_text
from clickguard.llm.words import WORD_PATTERN
from clickguard.operators.sizing import ROWS_PER_TASK, get_size_limit
from clickguard.storage.workspace import materialize

# One row per source is collected and broadcast, so exceeding this many sources raises an error.
MAX_SOURCES = 100_000

_SOURCE_SCHEMA = "source string, source_no long, source_size long, target double, passes long, piles long"

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``document`` is a struct of id and content hash; ``twin`` is the index among duplicate rows.

    ``segments`` defines the mix: ordered by ``slot`` and ``slot_offset``, each row selects ``n_words`` words starting
    at ``first_word`` from one ``document`` and ``twin``, in pass ``pass_no`` over its ``source``.
    """

    segments: DataFrame
    _sizes: DataFrame
    _rows: DataFrame
    _most_copies: int

    def usage(self) -> DataFrame:
        """Return each input row's id, ``size`` and words ``taken``, with its source's name, size and ``target``."""
        words_taken = self.segments.groupBy("document", "twin").agg(
            F.sum("n_words").alias("taken")
        )
        usage = self._sizes.join(words_taken, ["document", "twin"], "left").fillna(
            0, "taken"
        )
        return usage.select(
            "document.id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole, unordered input rows: one copy for each pass that uses at least half the row."""
        passes = self.segments.groupBy("document", "twin", "pass_no", "size").agg(
            F.sum("n_words").alias("taken")
        )
        copy_counts = (
            passes.filter("2 * taken >= size")
            .groupBy("document")
            .agg(F.count("*").alias("copies"))
        )
        # Materialized fields are nullable. Mismatched join key types would shuffle the texts a second time.
        rows = self._rows.withColumn(
            "document", col("document").cast(copy_counts.schema["document"].dataType)
        )
        # Spark also applies the row_number limit before the shuffle, so each task sends a duplicated row only once.
        row_number = F.row_number().over(
            Window.partitionBy("document").orderBy("source")
        )
        deduplicated = rows.select("document", "row", row_number.alias("place")).filter(
            "place = 1"
        )
        return _explode_copies(
            deduplicated.join(copy_counts, "document"), self._most_copies
        ).select("row.*")


def _explode_copies(documents: DataFrame, max_copies: int) -> DataFrame:
    """Replicate each row ``copies`` times, indexed by ``twin``. Repartition if copies can exceed the per-task limit."""
    rows_per_task = get_size_limit(documents, ROWS_PER_TASK)
    copy_index = col("twin")
    chunks = documents.withColumn(
        "twin", explode(sequence(lit(1), "copies", lit(rows_per_task)))
    )
    if max_copies > rows_per_task:
        # Without an explicit partition count, Spark coalesces these few rows back into a single task.
        chunks = chunks.repartition(
            int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "document",
            "twin",
        )
    return chunks.withColumn(
        "twin",
        explode(sequence(copy_index, least(copy_index + rows_per_task - 1, "copies"))),
    ).drop("copies")


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, max_passes: int
) -> list[Fraction]:
    """Allocate ``share`` of the total size by weight, redistributing any excess over ``max_passes`` per source."""
    weights = [*map(Fraction, weights)]
    if len(weights) != len(sizes) or min([*weights, share, max_passes]) < 0:
        raise SettingsError(
            "a mix needs one weight per source, and no negative weight, share or number of passes"
        )
    targets = [Fraction(0)] * len(sizes)
    words_left = Fraction(share) * sum(sizes)
    weight_left = sum(weights)
    for source in sorted(
        np.flatnonzero(weights), key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = min(
            words_left * weights[source] / weight_left,
            Fraction(max_passes * sizes[source]),
        )
        words_left = words_left - targets[source]
        weight_left = weight_left - weights[source]
    return targets


def _count_points_below(
    bounds: np.ndarray | int, indices: np.ndarray, points: np.ndarray, n_bits: int
) -> np.ndarray:
    """For each index, count the earlier van der Corput points that fall below the bound.

    Each set bit of an index corresponds to a range of earlier indices whose points are evenly spaced.
    """
    count = np.zeros_like(indices)
    for bit in range(n_bits):
        spacing = 1 << n_bits - bit
        count += (indices >> bit & 1) * -((points % (spacing // 2) - bounds) // spacing)
    return count


def schedule_blocks(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Assign each ``slot``, starting at 0, a ``source_no`` and that source's next ``block`` number.

    Every source gets exactly its block count, and its share of any contiguous slot range up to a logarithmic error.
    A slot's rank within its source is computed from the slot alone, so no sort or shuffle is needed.
    """
    bounds = lengths_to_offsets(block_counts)
    n_bits = int(bounds[-1]).bit_length()

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = batch["id"].to_numpy()
            points = sum(
                ((indices >> bit & 1) << n_bits - 1 - bit for bit in range(n_bits)),
                np.zeros_like(indices),
            )
            indices, points = indices[points < bounds[-1]], points[points < bounds[-1]]
            source = np.searchsorted(bounds, points, "right") - 1
            slot, lower, upper = (
                _count_points_below(bounds[i], indices, points, n_bits)
                for i in (-1, source, source + 1)
            )
            yield pa.record_batch(
                {"slot": slot, "source_no": source, "block": upper - lower}
            )

    return spark.range(1 << n_bits).mapInArrow(
        assign_slots, "slot long, source_no long, block long"
    )


def _collect_source_totals(copy_counts: DataFrame) -> list[Row]:
    """Collect ``words``, ``documents`` and ``most_copies`` per ``source``, sorted by code point with nulls last."""
    aggregates = F.sum(col("size") * col("copies")), F.sum("copies"), F.max("copies")
    totals = (
        copy_counts.groupBy("source")
        .agg(*aggregates)
        .toDF("source", "words", "documents", "most_copies")
    )
    rows = totals.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise SettingsError(
            f"a mix can weigh {MAX_SOURCES} sources at most; put them into groups first"
        )
    return rows


def _build_source_table(
    spark: SparkSession, totals: list[Row], targets: list[Fraction]
) -> DataFrame:
    columns = {
        "source": [total.source for total in totals],
        "source_no": range(len(totals)),
        "source_size": [total.words for total in totals],
        "target": [*map(float, targets)],
        "passes": [
            math.ceil(target / (total.words or 1))
            for total, target in zip(totals, targets)
        ],
        "piles": [math.isqrt(total.documents) for total in totals],
    }
    return spark.createDataFrame(pa.table(columns), _SOURCE_SCHEMA)


def _build_source_streams(sizes: DataFrame, seed: int) -> DataFrame:
    """Return one row per document and pass, with its ``start`` offset in the source's stream.

    A source's n documents are hashed into sqrt(n) buckets (``pile``), so that neither the running sum within a bucket
    nor the one across buckets sends many rows to a single task.
    """

    def exclusive_cumsum(column: str, *keys: str, order: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(column).over(window) - col(column)

    bucket_keys = ["source_no", "pass_no", "pile"]
    bucketed = (
        sizes.filter("size > 0 AND passes > 0")
        .withColumn("pass_no", explode(sequence(lit(1), "passes")))
        .withColumn("luck", xxhash64(lit(seed), "document", "twin", "pass_no"))
        .withColumn("pile", pmod("luck", "piles"))
    )
    bucket_sizes = bucketed.groupBy(*bucket_keys).agg(F.sum("size").alias("words"))
    bucket_offsets = bucket_sizes.select(
        *bucket_keys,
        exclusive_cumsum("words", "source_no", order=["pass_no", "pile"]).alias(
            "pile_start"
        ),
    )
    start = col("pile_start") + exclusive_cumsum(
        "size", *bucket_keys, order=["luck", "document", "twin"]
    )
    return bucketed.join(bucket_offsets, bucket_keys).withColumn("start", start)


def _split_into_blocks(streams: DataFrame, block_words: int) -> DataFrame:
    """Split each document into one segment per ``block``, truncating each source's stream at its target."""
    start = col("start")
    end = least(col("start") + col("size"), bround("target").cast("long"))
    block_start = col("block") * block_words
    seg_start = greatest(start, block_start)
    seg_end = least(end, block_start + block_words)
    blocks = sequence(floor_div(start, block_words), floor_div(end - 1, block_words))
    columns = {
        "slot_offset": seg_start - block_start,
        "first_word": seg_start - start,
        "n_words": seg_end - seg_start,
    }
    return (
        streams.filter(start < end)
        .withColumn("block", explode(blocks))
        .withColumns(columns)
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_passes: int = 3,
    block_words: int = 512,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix sized at ``share`` of the corpus's word count, with at most ``max_passes`` passes over any source.

    ``weights`` maps sources to weights (missing sources get 0), or is a function of the sorted list of sources. Each
    source contributes its target rounded to a whole word. The result is deterministic for the same rows and ``seed``,
    regardless of partitioning. Planning shuffles only sizes, never text.

    Null is treated as a separate source. Texts that are null or have no words are never selected. Duplicate rows
    count as separate documents, however many there are, and empty input yields an empty mix.
    """
    spark = docs.sparkSession
    text = sanitise_text(text_col)
    source = col(source_col).cast("string")
    document_key = struct(
        col(id_col).alias("id"), xxhash64(source, text).alias("content")
    )
    word_count = regexp_count(text, lit(WORD_PATTERN)).cast("long")
    rows = docs.select(document_key, source, word_count, struct("*")).toDF(
        "document", "source", "size", "row"
    )
    copy_counts = materialize(
        rows.groupBy("document", "source", "size").agg(F.count("*").alias("copies")),
        "sizes",
    )

    totals = _collect_source_totals(copy_counts)
    names = [total.source for total in totals]
    max_copies = max((total.most_copies for total in totals), default=0)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_capped_targets(
        [total.words for total in totals], source_weights, share, max_passes
    )
    sources = _build_source_table(spark, totals, targets).withColumnRenamed(
        "source", "name"
    )
    sizes = _explode_copies(copy_counts, max_copies).join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    )

    slots = schedule_blocks(
        spark, [math.ceil(round(float(target)) / block_words) for target in targets]
    )
    segments = _split_into_blocks(_build_source_streams(sizes, seed), block_words).join(
        slots, ["source_no", "block"]
    )
    columns = (
        "slot",
        "slot_offset",
        "source",
        "pass_no",
        "document",
        "twin",
        "size",
        "first_word",
        "n_words",
    )
    return MixPlan(segments.select(*columns), sizes, rows, max_copies * max_passes)
