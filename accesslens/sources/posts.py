"""The post catalogue as UTF-8 JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.schemas import POSTS


def write_posts(posts: DataFrame, path: str) -> None:
    """Replace the catalogue at ``path``; non-ASCII text is written as itself."""
    (posts.select("uid", "postnum", "postname", "views")
     .write.mode("overwrite").option("encoding", "UTF-8").json(path))


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POSTS).json(path)
