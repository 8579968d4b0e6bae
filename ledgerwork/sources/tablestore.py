"""Versioned table folders with atomic publishing, on any Hadoop file system.

A table is a folder holding one sub-folder per written version
(``v000001``, ``v000002``, ...) and one empty commit marker per published
version (``_published_v000001``). Readers take the highest published
version. Publishing a version writes its files, lets the caller validate
them, then creates the marker: a single small file, created without
overwrite, so a reader sees either the old table or the new one, never a
partial write. A failed check or a job stopped part way leaves no marker,
and the previous version stays current.

Old versions are kept: this module removes nothing, so retention is a
separate, deliberate operation.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6})$")
_MARKER = re.compile(r"^_published_v(\d{6})$")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    def _list(self, folder: str) -> list[str]:
        p = self._Path(folder)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def _versions(self, table: str, pattern: re.Pattern) -> list[int]:
        return sorted(int(m.group(1)) for n in self._list(f"{self.root}/{table}")
                      if (m := pattern.match(n)))

    def current_version(self, table: str) -> int | None:
        published = self._versions(table, _MARKER)
        return published[-1] if published else None

    def path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v{version:06d}"

    def current_path(self, table: str) -> str | None:
        v = self.current_version(table)
        return None if v is None else self.path(table, v)

    def read(self, table: str, fmt: str = "parquet", schema: str | None = None,
             **options) -> DataFrame:
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"table {table} has no published version under {self.root}")
        reader = self.spark.read.format(fmt).options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)

    def versions(self, table: str) -> list[int]:
        """Published versions that can be read, the oldest first."""
        return self._versions(table, _MARKER)

    def read_version(self, table: str, version: int) -> DataFrame:
        """A published version, also when newer ones have been published since."""
        if version not in self.versions(table):
            raise FileNotFoundError(f"table {table} has no published version {version} under {self.root}")
        return self.spark.read.parquet(self.path(table, version))

    def publish(self, table: str, df: DataFrame, check: Callable[[str], None] | None = None,
                fmt: str = "parquet", **options) -> str:
        """Write ``df`` as a new version, run ``check`` on the written folder, then commit.

        ``check`` raises to refuse the version; the previous one stays current.
        Returns the published folder.
        """
        version = self._next_version(table)
        target = self.path(table, version)
        df.write.format(fmt).options(**options).mode("errorifexists").save(target)
        if check is not None:
            check(target)
        self._commit(table, version)
        return target

    def publish_together(self, name: str, tables: dict[str, DataFrame]) -> str:
        """Write several tables as sub-folders of one new version of ``name``, then commit them all at once."""
        version = self._next_version(name)
        target = self.path(name, version)
        for table, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{target}/{table}")
        self._commit(name, version)
        return target

    def _next_version(self, table: str) -> int:
        taken = self._versions(table, _VERSION) + self._versions(table, _MARKER)
        return (max(taken) if taken else 0) + 1

    def _commit(self, table: str, version: int) -> None:
        marker = self._Path(f"{self.root}/{table}/_published_v{version:06d}")
        self._fs.create(marker, False).close()
