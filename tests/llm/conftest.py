"""Shared fixtures for the vocabulary and corpus directories."""

from __future__ import annotations

import pytest

from clickguard.llm.corpus import VOCABULARY_FILE
from clickguard.llm.vocabulary import load_vocabulary
from tests.llm.support import DOCUMENT_SCHEMA
from tests.support import create_df


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary(VOCABULARY_FILE)


@pytest.fixture(scope="session")
def corpus_dir(spark, tmp_path_factory):
    """Return a factory that writes document and label rows to a new corpus directory."""

    def write_corpus(docs, labels):
        data_dir = tmp_path_factory.mktemp("corpus")
        create_df(spark, docs, DOCUMENT_SCHEMA).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        create_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
            f"{data_dir}/labels.parquet"
        )
        return str(data_dir)

    return write_corpus
