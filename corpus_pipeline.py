"""Preparing a corpus for training: five stages from raw documents to training sequences.

    from corpus_pipeline import run
    run(spark, "/path/to/tables").write.parquet(...)

Each stage reads what the one before it wrote. A stage takes the session, the
documents and the folder of the input tables and returns a DataFrame; all but
the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from houselift.llm.copies import distinct_documents
from houselift.llm.mixing import mixed
from houselift.llm.neighbours import without_near_copies
from houselift.llm.packing import pack
from houselift.llm.quality import good_documents
from houselift.llm.tables import stored, table
from houselift.llm.tokens import tokenizer_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; null and empty texts go too."""
    return good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the largest doc_id of equal texts."""
    return distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, ids included."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table `documents`; the result of each is stored before the next begins."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
