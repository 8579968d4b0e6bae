"""What changed between two published versions of the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.operators.dedup import keep_first
from ledgerwork.plans.loads import customers_from_staged
from ledgerwork.settings import DEFAULT_AS_OF, DEFAULT_LOAD_TIME
from ledgerwork.sources import specs
from ledgerwork.sources.extracts import stage
from ledgerwork.sources.tablestore import TableStore

COMPARED = sorted(c for c in specs.CUSTOMERS.names if c != "customer_id")


def customers_of(raw: DataFrame, extract_date: str) -> DataFrame:
    """The customer dimension as of one dated extract; of repeated ids the row delivered last counts."""
    rows = stage(raw, specs.CUSTOMER_EXTRACTS).where((F.col("extract_date") == extract_date) & F.col("customer_id").isNotNull())
    last = keep_first(rows.withColumn("_from_end", -F.col("line_no")), "customer_id", "_from_end")
    return customers_from_staged(last, DEFAULT_AS_OF, DEFAULT_LOAD_TIME)


def changed_rows(before: DataFrame, after: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key that was added, removed or changed, with the names of the columns that differ.

    NULLs are equal to each other. Keys must be unique in both tables.
    """
    old, new = (side.select(key, F.struct(*columns).alias(name)) for side, name in ((before, "old"), (after, "new")))
    differing = F.filter(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in columns)), F.isnotnull)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    names = F.when(change == "changed", differing).otherwise(F.array().cast("array<string>"))
    return (old.join(new, key, "full").select(key, change.alias("change"), names.alias("changed_columns"))
            .where((F.col("change") != "changed") | (F.size("changed_columns") > 0)))


def warehouse_version_changes(spark: SparkSession, raw: DataFrame, warehouse: str, before: str | None = None,
                              after: str | None = None) -> DataFrame:
    """Publish the customers of two dated extracts as versions of one table, then compare what was stored.

    By default these are the two latest extracts; if there is only one, nothing has changed.
    """
    dates = [r[0] for r in raw.select("extract_date").distinct().orderBy(F.desc("extract_date")).limit(2).collect()]
    after = after or next(iter(dates), None)
    before = before or (dates[1] if len(dates) > 1 else after)
    store = TableStore(spark, warehouse)
    for date in (before, after):
        store.publish("dim_customers", customers_of(raw, date or ""))
    older, newer = (store.read_version("dim_customers", v) for v in store.versions("dim_customers")[-2:])
    return changed_rows(older, newer, "customer_id", COMPARED)
