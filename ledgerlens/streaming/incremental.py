"""Structured Streaming jobs that keep day-partitioned result tables current.

Pattern shared by the jobs here: each micro-batch

1. lands its raw rows in a table partitioned by (day, batch id), overwriting
   only those partitions, so replaying a batch after a stop lands it again
   instead of twice;
2. recomputes the result for the days the batch touched, from every landed
   row of those days, with the same batch function the non-streaming job
   uses;
3. overwrites exactly those day partitions of the result table (an upsert
   keyed by day and, within it, by the result's group key).

Progress lives in the query's checkpoint; a restart resumes from the last
committed batch and a replayed batch is idempotent, so no row is lost or
counted twice. Late rows touch an older day, which is recomputed. Results are
exact, distinct counts included, because recomputation reads whole days
instead of merging partial state. A day can also lose its results, for example
when a missing target has come in since; every touched day therefore gets a
marker row, so that its partition is overwritten even if nothing is found.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.plans import checks, costs, fees, quality
from ledgerlens.session import checkpoint_dir
from ledgerlens.sources.files import stream_path
from ledgerlens.sources.tables import SCHEMAS, Tables

DAY = "_day"
BATCH = "_batch"
#: True in rows that only show that a day was recomputed.
MARKER = "_marker"


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Writes ``df`` replacing only the partitions it contains."""
    spark = df.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def _days(rows: DataFrame) -> list[dt.date]:
    """The days of ``rows``: calendar days, so few enough to prune partitions by."""
    return [r[0] for r in rows.where(F.col(DAY).isNotNull()).select(DAY).distinct().collect()]


def day_upsert(landed_root: str, result_root: str, day_of: Callable[[DataFrame], Column],
               compute: Callable[[DataFrame], DataFrame], result_day_col: str,
               input_columns: Sequence[str], slice_of: Mapping[str, str] | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: land the batch, recompute the touched days, overwrite their results.

    ``slice_of`` names further partition columns of the result table and the
    value that all results of this job have in each.
    """
    slice_of = slice_of or {}

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = batch.withColumn(DAY, day_of(batch)).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        overwrite_partitions(landed, landed_root, [DAY, BATCH])
        everything = spark.read.parquet(landed_root)
        days = _days(everything.where(F.col(BATCH) == batch_id))
        result = compute(everything.where(F.col(DAY).isin(days)).select(*input_columns)).withColumn(DAY, F.col(result_day_col))
        marks = spark.createDataFrame([(day, True) for day in days], f"{DAY} date, {MARKER} boolean").withColumns(
            {name: F.lit(value) for name, value in slice_of.items()})
        found = result.where(F.col(DAY).isin(days)).withColumn(MARKER, F.lit(False))
        overwrite_partitions(found.unionByName(marks, allowMissingColumns=True), result_root, [*slice_of, DAY])

    return run


def read_result(spark: SparkSession, result_root: str, columns: Sequence[str]) -> DataFrame:
    return spark.read.parquet(result_root).where(~F.col(MARKER)).select(*columns)


def _state_root(spark: SparkSession, name: str, state_root: str | None) -> str:
    if state_root:
        return state_root.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex[:12]}"


def start_day_upsert(stream: DataFrame, root: str, day_of: Callable[[DataFrame], Column],
                     compute: Callable[[DataFrame], DataFrame], result_day_col: str,
                     available_now: bool = True, processing_time: str | None = None,
                     result_root: str | None = None, slice_of: Mapping[str, str] | None = None) -> StreamingQuery:
    """Starts a day-upsert query; ``root`` holds its checkpoint and landed rows, and its
    results unless ``result_root`` names a table shared with other queries."""
    writer = stream.writeStream.foreachBatch(
        day_upsert(f"{root}/landed", result_root or f"{root}/result", day_of, compute, result_day_col,
                   stream.columns, slice_of)
    ).option("checkpointLocation", f"{root}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table folder's ``<name>.parquet`` (or a folder of such files) as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = stream_path(folder, name) if not folder.rstrip("/").endswith(name) else folder
    return reader.parquet(path).select(*SCHEMAS[name].fieldNames())


# ---------------------------------------------------------------- jobs


def settlement_dedup(spark: SparkSession, settlements: DataFrame, root: str,
                     processing_time: str | None = None) -> StreamingQuery:
    """Appends each distinct settlement row once to a clean table, whatever the arrival order.

    The clean table itself is the seen-row state: a batch keeps only rows not
    already present for their settlement day (null-safe on all columns), so a
    replay after a stop appends nothing twice.
    """
    cols = settlements.columns
    clean_root = f"{root}/result"

    def run(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        fresh = batch.dropDuplicates(cols).withColumn(DAY, F.to_date("settlement_date"))
        try:
            seen = s.read.parquet(clean_root)
            seen = seen.where(F.col(DAY).isin(_days(fresh)) | F.col(DAY).isNull())
            cond = [fresh[c].eqNullSafe(seen[c]) for c in cols] + [fresh[DAY].eqNullSafe(seen[DAY])]
            fresh = fresh.join(seen, cond, "left_anti")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
        fresh.write.mode("append").partitionBy(DAY).parquet(clean_root)

    writer = settlements.writeStream.foreachBatch(run).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def merchant_daily_totals(spark: SparkSession, settlements: DataFrame, root: str,
                          processing_time: str | None = None) -> StreamingQuery:
    """Per merchant and settlement day totals, exact distinct codes included.

    Runs until the input is drained, or continuously every ``processing_time``.
    """
    return start_day_upsert(settlements, root, lambda b: F.to_date(b["settlement_date"]),
                            quality.merchant_daily_totals, "settlement_day",
                            available_now=processing_time is None, processing_time=processing_time)


def fee_audit(spark: SparkSession, settlements: DataFrame, txn_fact: Callable[[], DataFrame],
              tariffs_prepared: Callable[[], DataFrame], root: str, processing_time: str | None = None) -> StreamingQuery:
    """Fee discrepancies of every merchant per settlement day, recomputed for days that receive rows.

    The side tables are opened anew for each batch, so files added since count.
    """
    return start_day_upsert(
        settlements, root, lambda b: F.to_date(b["settlement_date"]),
        lambda rows: fees.fee_discrepancies_history(rows, txn_fact(), tariffs_prepared(), prune_facts=True),
        "settlement_day", available_now=processing_time is None, processing_time=processing_time)


def target_alerts(spark: SparkSession, transacciones: DataFrame, objetivos: Callable[[], DataFrame], root: str,
                  processing_time: str | None = None) -> StreamingQuery:
    """Merchant-days with missing or low targets, over every movement streamed so far; each batch opens the targets anew."""

    def compute(rows: DataFrame) -> DataFrame:
        out = checks.invalid_targets(rows, objetivos(), year=None, month=None, as_of=None, merchants=None,
                                     numbered=False)
        return out.withColumn("_d", F.to_date("periodo"))

    return start_day_upsert(transacciones, root, lambda b: F.to_date(b["fecha_tx"]), compute, "_d",
                            available_now=processing_time is None, processing_time=processing_time)


def cost_feed(spark: SparkSession, feed: str, stream: DataFrame, liquidaciones: Callable[[], DataFrame], root: str,
              table_root: str, start=costs.DEFAULT_START, processing_time: str | None = None) -> StreamingQuery:
    """Keeps one feed's (source, day) slices of the consolidated cost table at ``table_root`` current.

    The table is partitioned by source and day, so each feed's query
    overwrites only its own slices and the three feeds share one table. Each
    batch opens the settlement headers anew.
    """
    ts = {"ADQ": "fecha_tx", "RECHAZOS": "tx_fecha_hora", "CHECKIN": "fecha_venta"}[feed]
    empty_like = {"ADQ": "costos_marcas", "RECHAZOS": "costos_rechazadas", "CHECKIN": "costos_checkin"}

    def compute(rows: DataFrame) -> DataFrame:
        blank = {k: rows.sparkSession.createDataFrame([], SCHEMAS[v]) for k, v in empty_like.items()}
        blank[feed] = rows
        out = costs.cost_consolidation(liquidaciones(), blank["ADQ"], blank["RECHAZOS"], blank["CHECKIN"], start)
        return out.where(F.col("fuente") == F.lit(feed))

    return start_day_upsert(stream, root, lambda b: F.to_date(b[ts]), compute, "fecha_tx",
                            available_now=processing_time is None, processing_time=processing_time,
                            result_root=table_root, slice_of={"fuente": feed})


def run_to_end(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# ---------------------------------------------------------------- runs over table folders


def run_settlement_dedup(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    root = _state_root(spark, "settlement_dedup", state_root)
    run_to_end([settlement_dedup(spark, read_stream(spark, folder, "settlements"), root)])
    return spark.read.parquet(f"{root}/result").select(*SCHEMAS["settlements"].fieldNames())


def run_merchant_daily_totals(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    root = _state_root(spark, "merchant_daily_totals", state_root)
    run_to_end([merchant_daily_totals(spark, read_stream(spark, folder, "settlements"), root)])
    return read_result(spark, f"{root}/result", ["merchant_id", "settlement_day", "n_rows", "n_codes", "gross_amount",
                                                 "commission_amount", "n_reversals"])


def run_fee_audit(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    root = _state_root(spark, "fee_audit", state_root)
    run_to_end([fee_audit(spark, read_stream(spark, folder, "settlements"), lambda: t.txn_fact,
                          lambda: fees.prepared_tariffs(t.tariffs), root)])
    return read_result(spark, f"{root}/result", ["settlement_day", *fees.DETAIL_COLUMNS])


def run_target_alerts(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    root = _state_root(spark, "target_alerts", state_root)
    run_to_end([target_alerts(spark, read_stream(spark, folder, "transacciones"), lambda: t.objetivos, root)])
    return read_result(spark, f"{root}/result", ["id_comercio", "periodo", "objetivo", "cantidad_tx", "section"])


def run_cost_consolidation(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    root = _state_root(spark, "cost_consolidation", state_root)
    table = f"{root}/result"
    feeds = {"ADQ": "costos_marcas", "RECHAZOS": "costos_rechazadas", "CHECKIN": "costos_checkin"}
    for label, name in feeds.items():
        run_to_end([cost_feed(spark, label, read_stream(spark, folder, name), lambda: t.liquidaciones, f"{root}/{label}",
                              table)])
    return read_result(spark, table, costs.CONSOLIDATED_COLUMNS)
