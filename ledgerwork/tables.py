"""Where jobs get their tables from.

``ExtractTables`` builds every warehouse table lazily from a folder of raw
extracts: each property is the load's DataFrame, not yet computed, so a
report reads only the extracts and columns it needs. ``PublishedTables``
reads the same tables from a published warehouse instead, which is what a
scheduled report at full scale should do: the loads' dedup shuffles then run
once per load, not once per report.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerwork.plans import loads as L
from ledgerwork.plans.history import customer_history_from_extracts
from ledgerwork.settings import DEFAULT_AS_OF, DEFAULT_LOAD_TIME
from ledgerwork.sources import specs
from ledgerwork.sources.extracts import read_extract
from ledgerwork.sources.tablestore import TableStore


class ExtractTables:
    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet",
                 as_of: _dt.date = DEFAULT_AS_OF, at: _dt.datetime = DEFAULT_LOAD_TIME,
                 calendar_start: str = "2023-01-01", calendar_end: str = "2025-12-31"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self.as_of = as_of
        self.at = at
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    def raw(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.folder, specs.ALL[name], self.fmt)

    @cached_property
    def customers(self) -> DataFrame:
        return L.dim_customers(self.raw("customers"), self.as_of, self.at)

    @cached_property
    def customer_history(self) -> DataFrame:
        return customer_history_from_extracts(
            read_extract(self.spark, self.folder, specs.CUSTOMER_EXTRACTS, self.fmt))

    @cached_property
    def accounts(self) -> DataFrame:
        return L.dim_accounts(self.raw("accounts"), self.as_of, self.at)

    @cached_property
    def branches(self) -> DataFrame:
        return L.dim_branches(self.raw("branches"), self.as_of, self.at)

    @cached_property
    def channels(self) -> DataFrame:
        return L.dim_channels(self.raw("channels"), self.at)

    @cached_property
    def calendar(self) -> DataFrame:
        return L.dim_date(self.spark, self.raw("holidays"), self.calendar_start,
                          self.calendar_end, self.at)

    @cached_property
    def fact(self) -> DataFrame:
        return L.fact_transactions(self.raw("bank_transactions"), self.at)

    @cached_property
    def fraud_labels(self) -> DataFrame:
        return L.dim_fraud_labels(self.raw("fraud_labels"), self.at)

    @cached_property
    def churn(self) -> DataFrame:
        return L.churn_clean(self.raw("churn_records"), self.at)

    @cached_property
    def trx_sample(self) -> DataFrame:
        return L.trx_sample(self.raw("trx_feed"), self.at)


# Published table name of each property.
TABLE_NAMES = {
    "customers": "dim_customers", "accounts": "dim_accounts", "branches": "dim_branches",
    "channels": "dim_channels", "calendar": "dim_date", "fact": "fact_transactions",
    "fraud_labels": "dim_fraud_labels", "churn": "churn_clean", "trx_sample": "trx_sample",
    "customer_history": "customer_history",
}


class PublishedTables:
    """The same tables, read from a warehouse published by ``load_warehouse``.

    Reports over published tables read only the columns they use: the
    deduplication that needs every column ran once, in the load.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.folder = warehouse
        self._store = TableStore(spark, warehouse)

    def __getattr__(self, item: str) -> DataFrame:
        if item not in TABLE_NAMES:
            raise AttributeError(item)
        return self._store.read(TABLE_NAMES[item])

    def raw(self, name: str) -> DataFrame:
        raise ValueError(f"{self.folder} is a published warehouse; raw extract {name} "
                         "needs the extract folder")


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    return TableStore(spark, folder).current_version("fact_transactions") is not None


def tables_for(spark: SparkSession, folder: str) -> ExtractTables | PublishedTables:
    """Published tables when ``folder`` is a warehouse, else tables built from extracts."""
    if is_warehouse(spark, folder):
        return PublishedTables(spark, folder)
    return ExtractTables(spark, folder)
