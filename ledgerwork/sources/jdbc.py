"""Writing a table into a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

REQUIRED_SETTINGS = ("url", "user", "password", "database", "host")


class MissingSetting(ValueError):
    pass


def check_settings(options: dict[str, str | None]) -> None:
    """Fail before connecting, naming the first missing connection setting."""
    for name in REQUIRED_SETTINGS:
        if not options.get(name):
            raise MissingSetting(f"missing connection setting: {name}")


def jdbc_replace(df: DataFrame, table: str, options: dict[str, str],
                 batch_size: int = 1000) -> int:
    """Replace the rows of ``table`` with ``df`` and return the rows written.

    The table keeps its definition (TRUNCATE, not DROP), so a table created
    with its primary key stays keyed; an absent table is created from the
    DataFrame's types. Partitions insert in parallel, ``batch_size`` rows per
    statement batch, and the rows are counted as they are written. Truncate
    and insert are separate statements: readers may see the table empty
    while it is being reloaded.
    """
    check_settings(options)
    seen = Observation("jdbc_rows")
    (df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("jdbc")
       .option("url", options["url"]).option("dbtable", table)
       .option("user", options["user"]).option("password", options["password"])
       .option("truncate", "true").option("batchsize", str(batch_size))
       .mode("overwrite").save())
    return int(seen.get["rows"])
