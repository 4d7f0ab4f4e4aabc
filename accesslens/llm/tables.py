"""The columns of a document table that the operators use, in one defined form.

Operators take any DataFrame with a ``doc_id`` and a ``text`` column; other
columns may have any name, as each operator selects what it needs first.  A
NULL text counts as an empty one.  A NULL ``doc_id`` counts as smaller than any
other; it is kept as ``NO_ID`` while an operator works and returned as NULL.
``digest`` tells apart rows that share a ``doc_id`` but not a text, so that
decisions can be joined back to the right rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.sources.tables import read_table

NO_ID = -(1 << 63)
KEY = ["doc_id", "digest"]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def id_or_null(name: str = "doc_id") -> Column:
    return F.nullif(F.col(name), F.lit(NO_ID)).alias(name)


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``digest``, ``text`` and the columns named in ``more``; only these may be NULL."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.xxhash64(text).alias("digest"), text.alias("text"), *more)


def whole_rows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``digest`` as in :func:`texts`, and ``row``: all columns as they came."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("digest"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
