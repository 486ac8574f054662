"""Pipeline that turns raw documents into a tokenized training mix.

Every stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output, and the corpus directory, from
which the two classifiers read their labels. All stages except the last preserve the schema of ``docs``. Each accepts
nulls in any column, duplicate rows and extra columns, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from clickguard.llm import corpus
from clickguard.llm.bpe import with_round_trip
from clickguard.llm.mixing import mix_sources
from clickguard.llm.near_duplicates import drop_near_duplicates
from clickguard.llm.quality import drop_low_quality
from clickguard.llm.toxicity import drop_toxic
from clickguard.llm.vocabulary import load_vocabulary
from clickguard.session import build_session
from clickguard.storage.workspace import materialize, scratch_space


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Documents with null or empty text are kept."""
    return drop_toxic(docs, corpus.build_toxicity_model(docs, sf_dir))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including those with no words."""
    return drop_low_quality(docs, corpus.build_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) to match the source weights. Documents with no words are dropped."""
    return mix_sources(docs, corpus.source_weights).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded`` (the text as a model will see it). Null text yields no tokens."""
    return with_round_trip(docs, load_vocabulary(corpus.VOCABULARY_FILE))


STAGES = [
    ("toxicity", filter_toxicity),
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Between stages they are stored under ``spark.checkpoint.dir``."""
    docs = corpus.read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line and clean up its intermediate tables."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    with scratch_space():
        run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
