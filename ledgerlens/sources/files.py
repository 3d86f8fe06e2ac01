"""File sources and sinks: newest snapshot in a folder, typed CSV reads, atomic
table replacement, dated CSV exports with a BOM, and the alert outbox.

Folder listing and renames use the Hadoop FileSystem of the path, so the same
code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

BOM = "﻿"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


# ---------------------------------------------------------------- sources


def latest_file(spark: SparkSession, prefix: str, suffixes: Sequence[str] = (".csv",)) -> str:
    """Newest file under ``prefix`` (recursive) whose name ends in a suffix, any case.

    Only path and modification time are read, never contents. A tie goes to
    the smallest path. Spark's listing skips empty files and names starting
    with ``_`` or ``.``. Raises when nothing qualifies.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(prefix)
        .select("path", "modificationTime")
    )
    cond = None
    for s in suffixes:
        c = F.lower(F.col("path")).endswith(s.lower())
        cond = c if cond is None else (cond | c)
    row = listing.where(cond).orderBy(F.col("modificationTime").desc(), F.col("path").asc()).select("path").first()
    if row is None:
        raise FileNotFoundError(f"no file ending in {', '.join(suffixes)} under {prefix}")
    return row["path"]


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed UTF-8 CSV (BOM or not) with every column as text, which keeps leading zeros."""
    raw = spark.read.option("header", "true").option("encoding", "UTF-8").option("escape", '"').csv(path)
    return raw.toDF(*[c.lstrip(BOM) for c in raw.columns])


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headed CSV cast by name to ``schema``.

    Columns missing from the file are left out so a schema guard can name
    them. Values that are not of the column's type become NULL.
    """
    return typed(read_text_csv(spark, path), schema)


def typed(text: DataFrame, schema: StructType) -> DataFrame:
    """Text columns cast by name; those that ``text`` lacks are left out."""
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields if f.name in text.columns])


def stream_path(folder: str, name: str) -> str:
    """Glob naming one ``<name>.parquet`` in ``folder``: file streams watch patterns or folders, not a bare file."""
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


# ---------------------------------------------------------------- table replacement


def _versions(spark: SparkSession, root: str) -> list[str]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(name)
    return sorted(out)


def replace_table(df: DataFrame, root: str, fmt: str = "parquet", published_at: dt.datetime | None = None) -> str:
    """Publishes ``df`` as the new whole content of the table at ``root``.

    Each refresh writes a new version folder; a version becomes visible only
    when its job commit has written ``_SUCCESS``, so readers see the old or the
    new table, never a mix, and a failed write leaves the current version in
    place. Old versions are kept for the table owner's retention policy.
    ``published_at`` (UTC, by default now) dates a version that is restored.
    """
    version = "v=" + (published_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    path = f"{root.rstrip('/')}/{version}"
    df.write.format(fmt).mode("errorifexists").save(path)
    return path


def read_current(spark: SparkSession, root: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Reads the newest committed version of a table written by ``replace_table``."""
    versions = _versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{root.rstrip('/')}/{versions[-1]}")


def read_as_of(spark: SparkSession, root: str, when: dt.datetime, fmt: str = "parquet") -> DataFrame:
    """The version of a ``replace_table`` table that was current at ``when`` (UTC).

    Version names start with their UTC publication time, so an invoice built
    on a given day can be traced to the exact table content it used.
    """
    stamp = "v=" + when.strftime("%Y%m%d%H%M%S%f")
    earlier = [v for v in _versions(spark, root) if v[: len(stamp)] <= stamp]
    if not earlier:
        raise FileNotFoundError(f"no version under {root} published before {when:%Y-%m-%d %H:%M:%S}")
    return spark.read.format(fmt).load(f"{root.rstrip('/')}/{earlier[-1]}")


# ---------------------------------------------------------------- CSV exports


def write_detail_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Writes ``df`` as one headed UTF-8 CSV whose first header carries a BOM.

    All tasks write their rows first; then one task copies them, in order, into
    the file, which appears under its name only when it is whole. No row passes
    through the driver. An existing file of that name is never replaced. An
    empty frame still gets a header.
    """
    spark = df.sparkSession
    fs, target = _fs(spark, f"{folder.rstrip('/')}/{file_name}")
    if fs.exists(target):
        raise FileExistsError(f"{target} already exists")
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    first, *others = df.columns
    rows = df.withColumn("_row", F.monotonically_increasing_id())
    rows.write.parquet(f"{staging}/rows")
    spark.read.schema(rows.schema).parquet(f"{staging}/rows").coalesce(1).sortWithinPartitions("_row").select(
        F.col(f"`{first}`").alias(BOM + first), *[F.col(f"`{c}`") for c in others]).write.option("header", "true").option(
        "escape", '"').csv(f"{staging}/file")
    _, staged = _fs(spark, f"{staging}/file")
    part, = [st.getPath() for st in fs.listStatus(staged) if st.getPath().getName().startswith("part-")]
    fs.rename(part, target)
    fs.delete(staged.getParent(), True)
    return target.toString()


def detail_file_name(period: str, run_date: dt.date, stem: str = "detalles_validacion_tarifas_",
                     scope_tag: str = "") -> str:
    """Export name: stem, period label ('diario' or 'MTD'), an optional scope tag
    (such as '_todos' for every merchant), then the run date as yyyyMMdd."""
    return f"{stem}{period}{scope_tag}_{run_date:%Y%m%d}.csv"


# ---------------------------------------------------------------- alert outbox

OUTBOX_SCHEMA = StructType(
    [
        StructField("run_date", DateType(), False),
        StructField("check_name", StringType(), False),
        StructField("section", StringType(), False),
        StructField("n_findings", LongType(), False),
    ]
)


def outbox_rows(findings: DataFrame, run_date: dt.date, check_name: str, section_col: str | None = None,
                always_sections: Sequence[str] = ()) -> DataFrame:
    """Finding counts of one check per section; sections in ``always_sections`` appear even at 0."""
    spark = findings.sparkSession
    section = F.col(section_col) if section_col else F.lit("all")
    counts = findings.groupBy(section.alias("section")).agg(F.count(F.lit(1)).alias("n_findings"))
    if always_sections:
        base = spark.createDataFrame([(s,) for s in always_sections], "section string")
        counts = base.join(counts, "section", "full").fillna(0, ["n_findings"])
    else:
        counts = counts.where(F.col("n_findings") > 0)
    return counts.select(
        F.lit(run_date).cast("date").alias("run_date"),
        F.lit(check_name).alias("check_name"),
        "section",
        F.col("n_findings").cast("bigint").alias("n_findings"),
    )


def with_markers(rows: DataFrame, run_dates: DataFrame, check_names: Sequence[str]) -> DataFrame:
    """``rows`` and, for every run date and check, one without a section that stands for the run itself."""
    runs = run_dates.select("run_date", F.explode(F.array(*map(F.lit, check_names))).alias("check_name"))
    return rows.unionByName(runs, allowMissingColumns=True)


def write_outbox(rows: DataFrame, root: str) -> None:
    """Writes outbox rows partitioned by run date and check, replacing only those partitions.

    Rerunning a run date overwrites its checks' rows instead of appending a
    second set. A row without a section stands for the check itself, so that
    one without findings replaces older ones; ``read_outbox`` leaves it out.
    """
    spark = rows.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.write.mode("overwrite").partitionBy("run_date", "check_name").parquet(root)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def read_outbox(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(OUTBOX_SCHEMA).parquet(root).where(F.col("section").isNotNull()).select(
        *OUTBOX_SCHEMA.fieldNames())


# ---------------------------------------------------------------- warehouse tables


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A warehouse table or query read in parallel ranges of ``partition_column``.

    A query is passed as ``(SELECT ...) AS q``. Errors propagate: a failed
    extract never turns into an empty table that could replace good data.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return reader.load()
