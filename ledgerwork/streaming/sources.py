"""Extracts and sink tables as streams of new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwork.sources.extracts import extract_path
from ledgerwork.sources.specs import ExtractSpec


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_extract(spark: SparkSession, folder: str, spec: ExtractSpec,
                   max_files_per_trigger: int = 1000) -> DataFrame:
    """New files of an extract as a stream, up to a thousand per micro-batch by default.

    An extract is either a folder of Parquet part files, streamed as the
    files arrive, or a single Parquet file in ``folder``.
    """
    path = extract_path(folder, spec.name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{spec.name}.parquet").parquet(folder)


def stream_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet sink folder written by another stream, read as a stream of its new files.

    A batch takes all files there are: sink files are not in order of event
    time, so reading them in portions would move a watermark past rows not yet read.
    """
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).parquet(path)
