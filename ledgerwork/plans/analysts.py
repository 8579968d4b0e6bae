"""A copy of the warehouse for analysts that names no customer but joins and adds up like the original."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.sources.tablestore import TableStore

# Columns that name a customer or let one be looked up.
LEFT_OUT = ("customer_code", "full_name", "email", "phone", "account_no", "reference_no")
COPIES = "analyst_copy"
KEYS = "token_keys"


def token_keys(spark: SparkSession, secret: str) -> DataFrame:
    """One row with the two padded keys of HMAC-SHA256 for ``secret``."""
    if not secret:
        raise ValueError("tokens need a secret that is not empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    pads = tuple(bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C))
    return spark.createDataFrame([pads], "inner binary, outer binary")


def kept_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The keys of a random secret that is drawn once and kept in ``folder``, which analysts must not be able to read."""
    store = TableStore(spark, folder)
    if not store.versions(KEYS):
        store.publish(KEYS, token_keys(spark, secrets.token_hex(32)))
    return store.read_version(KEYS, store.versions(KEYS)[0])


def token(kind: str, value: Column, keys: DataFrame) -> Column:
    """HMAC-SHA256 of ``kind:value``; NULL stays NULL.

    The keys enter as scalar subqueries, so they stand in no plan and no event log.
    """
    message = F.concat(F.lit(f"{kind}:"), value.cast("string")).cast("binary")
    inner = F.unhex(F.sha2(F.concat(keys.select("inner").scalar(), message), 256))
    return F.sha2(F.concat(keys.select("outer").scalar(), inner), 256)


def without_names(df: DataFrame, keys: DataFrame) -> DataFrame:
    """``df`` with tokens for customer and account ids, birth years for birth dates and no naming columns."""
    changed = {
        "customer_id": lambda c: token("customer", c, keys).alias("customer_token"),
        "account_id": lambda c: token("account", c, keys).alias("account_token"),
        "birth_date": lambda c: F.year(c).alias("birth_year"),
    }
    return df.select(*(changed.get(name, lambda c: c)(F.col(name)) for name in df.columns if name not in LEFT_OUT))


def publish_analyst_copy(spark: SparkSession, tables: dict[str, DataFrame], keys: DataFrame, target: str) -> dict[str, DataFrame]:
    """Write a copy of each table without names under ``target`` and return the copies.

    All tables of a copy become current at once; until then readers see the previous copy.
    """
    store = TableStore(spark, target)
    store.publish_together(COPIES, {name: without_names(df, keys) for name, df in tables.items()})
    return {name: spark.read.parquet(f"{store.current_path(COPIES)}/{name}") for name in tables}
