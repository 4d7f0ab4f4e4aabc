"""Small helpers shared by the expression builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column) -> Column:
    """``regexp_extract`` gives '' on a miss; turn that into NULL."""
    return F.when(c != F.lit(""), c)
