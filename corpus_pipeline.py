"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, written as a table and read back.
All but the last return documents with their columns as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.llm import mixing, packing, passages, quality, simhash
from accesslens.llm.jobs import SOURCE_WEIGHT
from accesslens.llm.tables import read
from accesslens.llm.tokens import vocabulary
from accesslens.session import new_run_dir, store


def keep_sound(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for poor text."""
    model = quality.train(read(spark, tables_dir, "documents"), quality.grades(read(spark, tables_dir, "labels")))
    return quality.select(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has."""
    return passages.without_repeated_passages(docs, size=50)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin documents until the sources have their target weights."""
    return mixing.mix(docs, SOURCE_WEIGHT, share=1.5, most=2.0)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and lay out all documents in training sequences."""
    return packing.pack_documents(docs, vocabulary())


STAGES = [
    ("quality classifier", keep_sound),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, tables_dir), folder, f"stage-{i}")
    return docs
