"""Session-level settings shared by every job."""

from __future__ import annotations

import datetime as _dt
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Reports and loads are reproducible: unless a caller passes its own dates,
# ages are measured to this date and every loaded row is stamped with this time.
DEFAULT_AS_OF = _dt.date(2026, 1, 1)
DEFAULT_LOAD_TIME = _dt.datetime(2026, 1, 1, 0, 0, 0)

# Text that an extract uses for "missing": the empty string plus these tokens.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and written tables.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``).
    Only a local-mode session without one gets a fresh private folder; a
    cluster session must name a shared folder, because a machine-local
    temporary folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerwork-"))
        else:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        current = sc.getCheckpointDir()
    return current


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def job_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared folder for one job's written tables and progress.

    Under a configured ``spark.checkpoint.dir`` it is the same in every
    session, so a stopped stream resumes where it was. Writers create it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/ledgerwork/{name}"


def scale_settings(input_bytes: int, total_cores: int,
                   target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for one run over ``input_bytes`` of extracts.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    (and at least three per core); adaptive execution then coalesces small
    partitions and splits skewed ones, and joins whose small side is under
    64 MiB at run time become broadcasts. Apply them when building the
    session, e.g. ``builder.config(map=scale_settings(...))``.
    """
    partitions = max(total_cores * 3, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
