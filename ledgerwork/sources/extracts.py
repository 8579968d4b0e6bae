"""Reading raw extracts and conforming them to their staging spec."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwork.settings import NA_TOKENS
from ledgerwork.sources.specs import ExtractSpec


def extract_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def extract_exists(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(extract_path(folder, name, fmt))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


# Stands for a quoted empty field while reading, as Spark reads it like a missing one.
_BLANK = "\u0001"


def read_extract(spark: SparkSession, folder: str, spec: ExtractSpec,
                 fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """Read one raw extract as delivered.

    Parquet extracts keep their stored types. CSV extracts are read as text
    with a header and never inferred, so codes such as phone and account
    numbers keep their leading zeros; an empty field is NULL and a quoted
    empty one blank text. With ``multi_line`` quoted fields may hold line
    breaks, and each file is then read by one task.
    """
    path = extract_path(folder, spec.name, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported extract format {fmt!r}")
    rows = spark.read.csv(path, header=True, escape='"', multiLine=multi_line, inferSchema=False,
                          emptyValue=_BLANK, enforceSchema=False)
    names = rows.columns
    if "line_no" in spec.names and "line_no" not in names:
        rows = with_line_numbers(rows)
    text = [F.when(F.col(f"`{c}`") == _BLANK, "").otherwise(F.col(f"`{c}`")).alias(c) for c in names]
    return rows.select(*text, *[c for c in rows.columns if c not in names])


def with_line_numbers(rows: DataFrame) -> DataFrame:
    """Add ``line_no``: increasing in file order, files in the order of their names.

    Numbers leave gaps. A split of a file is read in order by one task, so
    the splits (one small row each) are numbered and rows count on within.
    """
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.file_block_start").alias("_start"))
    splits = placed.select("_file", "_start").distinct().withColumn(
        "_split", F.row_number().over(Window.orderBy("_file", "_start")))
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.withColumn("_row", in_task).join(F.broadcast(splits), ["_file", "_start"])
            .select(*rows.columns, (F.col("_split") * F.lit(1 << 33) + F.col("_row")).alias("line_no")))


def missing_to_null(c: Column) -> Column:
    """Blank or an NA token (exact match) becomes NULL; other text is unchanged."""
    return F.when(~c.isin(*NA_TOKENS), c)


def stage(raw: DataFrame, spec: ExtractSpec) -> DataFrame:
    """Bind columns by name and cast them to the staging types.

    Source headers are renamed first. A spec column missing from the extract
    is staged as NULL; a column the spec does not know fails the load. In
    "tokens" mode blank and NA-token text becomes NULL before the cast; in
    "literal" mode text is kept as delivered. Casts are ANSI: text that does
    not fit a numeric staging type fails the load.
    """
    renamed = raw.withColumnsRenamed(
        {src: dst for src, dst in spec.renames.items() if src in raw.columns}
    )
    unknown = [c for c in renamed.columns if c not in spec.names]
    if unknown:
        raise ValueError(f"{spec.name}: unknown columns {unknown}")
    present = dict(renamed.dtypes)
    cols = []
    for name, typ in spec.columns:
        if name not in present:
            cols.append(F.lit(None).cast(typ).alias(name))
            continue
        c = F.col(f"`{name}`")
        if present[name] == "string" and spec.missing == "tokens":
            c = missing_to_null(c)
        if present[name] != typ:
            c = c.cast(typ)
        cols.append(c.alias(name))
    return renamed.select(*cols)

