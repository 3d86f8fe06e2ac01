"""Generic DataFrame operators used by the jobs: schema guards, projections,
joins, aggregates, ordering and stacking.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from ledgerlens.functions.columns import ntz_literal
from ledgerlens.session import checkpoint_dir


class MissingColumnsError(ValueError):
    """An input lacks columns a job requires."""


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rejects an input that lacks any of ``names``, naming the missing ones."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df


def project_present(df: DataFrame, names: Sequence[str], renames: Mapping[str, str] | None = None) -> DataFrame:
    """Keeps the listed columns that exist, in the listed order, then renames them."""
    out = df.select(*[n for n in names if n in df.columns])
    return out.withColumnsRenamed(dict(renames)) if renames else out


def tag_rows(df: DataFrame, **constants: object) -> DataFrame:
    """Adds or overwrites constant columns."""
    return df.withColumns({k: F.lit(v) for k, v in constants.items()})


def first_present_column(df: DataFrame, out: str, candidates: Sequence[str], default: object = None) -> DataFrame:
    """``out`` is the first candidate column that exists in the frame, else a constant."""
    for c in candidates:
        if c in df.columns:
            return df.withColumn(out, F.col(c))
    return df.withColumn(out, F.lit(default))


def conform_schema(df: DataFrame, schema: StructType, fill: Mapping[str, object] | None = None) -> DataFrame:
    """Casts to ``schema``: absent columns become ``fill`` (else NULL), extras drop, order is fixed.

    Existing NULLs stay NULL.
    """
    fill = fill or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(fill.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def since(df: DataFrame, ts: str, start: dt.date | dt.datetime) -> DataFrame:
    """Rows at or after ``start`` (inclusive), as a literal so the scan can prune."""
    if not isinstance(start, dt.datetime):
        start = dt.datetime.combine(start, dt.time())
    return df.where(F.col(ts) >= ntz_literal(start))


def month_window(df: DataFrame, ts: str, year: int, month: int, as_of: dt.date | None = None) -> DataFrame:
    """Half-open month; when ``as_of`` falls inside it the window stops after that day."""
    lo = dt.date(year, month, 1)
    hi = dt.date(year + (month == 12), month % 12 + 1, 1)
    if as_of is not None and lo <= as_of < hi:
        hi = as_of + dt.timedelta(days=1)
    lo_ts = dt.datetime.combine(lo, dt.time())
    hi_ts = dt.datetime.combine(hi, dt.time())
    return df.where((F.col(ts) >= ntz_literal(lo_ts)) & (F.col(ts) < ntz_literal(hi_ts)))


def null_or_below(col: str | Column, threshold: object) -> Column:
    """Missing, or strictly below ``threshold``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c < F.lit(threshold))


def best_known_value(col: str, sentinel: str) -> Column:
    """Aggregate: greatest value other than NULL and ``sentinel``; the sentinel when none remains."""
    c = F.col(col)
    return F.coalesce(F.max(F.when(c != F.lit(sentinel), c)), F.lit(sentinel))


def with_grand_total(summary: DataFrame, key: str, label: str, measures: Sequence[str]) -> DataFrame:
    """Appends one total row (present even when ``summary`` is empty) summing every measure."""
    total = summary.agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures]).select(
        F.lit(label).alias(key), *measures
    )
    return summary.select(key, *measures).unionByName(total)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position", kind: str = "int") -> DataFrame:
    """Adds a 1-based ``position`` in ``order`` without moving all rows into one task.

    ``kind`` is its type; tables of billions of rows need a ``long``.

    The frame is range-sorted and checkpointed to the shared checkpoint folder
    (so both passes see the same partitions); partition row counts, one row
    per partition, give each partition its offset.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    ided = sorted_df.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    counts = ided.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
    )
    local_idx = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    out = ided.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_off") + local_idx + 1).cast(kind))
    return out.drop("_pid", "_mid", "_off")


def number_bounded_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Position over a frame whose row count has a fixed small bound (one row per
    member of a closed label set, for example). A single global window is then
    cheaper than the distributed numbering and moves only those few rows.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def order_findings(df: DataFrame, keys: Sequence[str], name: str = "position") -> DataFrame:
    """Ascending report order by ``keys`` (NULLs last) as a position column first.

    The remaining columns break ties, so the order is deterministic and the
    range partitioning of the sort spreads rows that share a key.
    """
    rest = [c for c in df.columns if c not in keys]
    out = number_rows(df, [F.col(k).asc_nulls_last() for k in [*keys, *rest]], name)
    return out.select(name, *df.columns)


def reconcile(built: DataFrame, original: DataFrame, keys: Sequence[str], measures: Sequence[str],
              built_suffix: str = "_creada", original_suffix: str = "_original",
              diff_prefix: str = "diferencia_") -> DataFrame:
    """Full outer join of two summaries: merged keys, zero-filled measures and original − built."""
    b = built.select(*keys, *[F.col(m).alias(m + built_suffix) for m in measures])
    o = original.select(*keys, *[F.col(m).alias(m + original_suffix) for m in measures])
    j = b.join(o, list(keys), "full")
    cols = list(keys)
    for m in measures:
        cols += [F.coalesce(F.col(m + built_suffix), F.lit(0)).alias(m + built_suffix)]
        cols += [F.coalesce(F.col(m + original_suffix), F.lit(0)).alias(m + original_suffix)]
    j = j.select(*cols)
    return j.withColumns({diff_prefix + m: F.col(m + original_suffix) - F.col(m + built_suffix) for m in measures})


def union_sources(frames_by_source: Mapping[str, DataFrame], label_col: str = "fuente") -> DataFrame:
    """UNION ALL of per-source frames, each labelled with its source name."""
    out = None
    for label, df in frames_by_source.items():
        tagged = df.withColumn(label_col, F.lit(label))
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        raise ValueError("no sources given")
    return out


def stack_feeds(frames: Sequence[DataFrame], schema: StructType, fill: Mapping[str, object] | None = None) -> DataFrame:
    """Conforms each feed to ``schema`` and concatenates them by name, keeping duplicates."""
    out = None
    for df in frames:
        c = conform_schema(df, schema, fill)
        out = c if out is None else out.unionByName(c)
    if out is None:
        raise ValueError("no feeds given")
    return out


def melt_measures(df: DataFrame, ids: Sequence[str], marker: str = "SUMA",
                  name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Wide sheet to long cells: one row per id row and column whose header contains ``marker``.

    NULL cells are kept as rows with a NULL value. Headers with dots or spaces
    are quoted so ``unpivot`` takes them literally.
    """
    measures = [c for c in df.columns if marker in c and c not in ids]
    if not measures:
        raise MissingColumnsError(f"no column header contains {marker!r}")
    quoted = [F.col(f"`{c}`").cast("double").alias(c) for c in measures]
    wide = df.select(*[F.col(f"`{c}`") for c in ids], *quoted)
    return wide.unpivot([F.col(f"`{c}`") for c in ids], [F.col(f"`{c}`") for c in measures], name_col, value_col)
