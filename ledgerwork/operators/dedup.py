"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, key: str, order_by: Sequence[str] = (),
                 drop_null_keys: bool = True) -> DataFrame:
    """One whole row per key.

    The surviving row is the first by ``order_by``, then by every other
    column ascending with NULLs last, so the choice is deterministic and
    independent of partitioning. Spark keeps only the first row per key and
    task before the shuffle, so a key repeated many times stays cheap.
    """
    if drop_null_keys:
        df = df.where(F.col(key).isNotNull())
    ordering = [F.col(c).asc_nulls_last() for c in order_by]
    ordering += [F.col(f"`{c}`").asc_nulls_last() for c in df.columns
                 if c != key and c not in order_by]
    w = Window.partitionBy(key).orderBy(*ordering)
    return (df.withColumn("_keep", F.row_number().over(w))
              .where(F.col("_keep") == 1)
              .drop("_keep"))


def keep_first(df: DataFrame, key: str | Sequence[str], position: str) -> DataFrame:
    """One row per key (NULL a key of its own): the one with the smallest position."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(position).asc_nulls_last())
    return (df.withColumn("_keep", F.row_number().over(w))
              .where(F.col("_keep") == 1)
              .drop("_keep"))
