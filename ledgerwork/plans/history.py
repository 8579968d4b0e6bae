"""Slowly changing customer history (type 2) across successive extracts.

Each extract is a full snapshot of the customers on its date. A version of a
customer ends when a later snapshot shows other attributes or no longer
shows the customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.functions.columns import strict_date
from ledgerwork.operators.dedup import keep_first
from ledgerwork.plans.loads import customers_from_staged
from ledgerwork.sources import specs
from ledgerwork.sources.extracts import stage

def row_hash(columns: Sequence[str]) -> F.Column:
    """A hash of the tracked attributes, NULLs distinguished from every value."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def customer_history(snapshots: DataFrame, key: str = "customer_id",
                     tracked: Sequence[str] | None = None,
                     date_column: str = "snapshot_date") -> DataFrame:
    """History built from a table of dated snapshots, all applied in one pass.

    A version starts where a key's attributes differ from its previous
    snapshot or the key was missing from it, and ends at the first snapshot
    that no longer shows it. Windows run per key over one row a snapshot;
    the order of the snapshots is a table with one row each.
    """
    tracked = list(tracked or [c for c in snapshots.columns if c not in (key, date_column)])
    following = snapshots.select(date_column).distinct().withColumn(
        "_next", F.lead(date_column).over(Window.orderBy(date_column)))
    rows = (snapshots.select(key, date_column, *tracked).withColumn("row_hash", row_hash(tracked))
            .join(F.broadcast(following), date_column))
    by_key = Window.partitionBy(key).orderBy(date_column)
    same = ((F.lag("_next").over(by_key) == F.col(date_column))
            & (F.lag("row_hash").over(by_key) == F.col("row_hash")))
    versions = (rows.withColumn("_starts", (~F.coalesce(same, F.lit(False))).cast("int"))
                .withColumn("_version", F.sum("_starts").over(by_key)))
    last = F.max(F.struct(date_column, "_next"))["_next"]
    return (versions.groupBy(key, "_version")
            .agg(*[F.first(c).alias(c) for c in tracked], F.min(date_column).alias("valid_from"),
                 last.alias("valid_to"), last.isNull().alias("is_current"),
                 F.first("row_hash").alias("row_hash"))
            .drop("_version"))


# Attributes whose changes open a new version of a customer.
TRACKED = ("full_name", "email", "phone", "segment", "job_segment", "city", "province", "branch_id",
           "is_active", "credit_score", "estimated_salary", "credit_score_segment",
           "salary_segment")


def customer_history_from_extracts(raw: DataFrame) -> DataFrame:
    """History of the customers over all their dated extracts, in extract order.

    Values are compared as loaded, so a flag or a blank that is only written
    differently opens no version. Of a customer sent twice in one extract the
    first row stays.
    """
    staged = stage(raw, specs.CUSTOMER_EXTRACTS).where(F.col("customer_id").isNotNull())
    once = keep_first(staged, ("customer_id", "extract_date"), "line_no")
    typed = customers_from_staged(once, also=("extract_date",)).withColumn(
        "extract_date", strict_date(F.col("extract_date")))
    return customer_history(typed, "customer_id", TRACKED, "extract_date")
