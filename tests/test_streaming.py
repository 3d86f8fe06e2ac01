"""Streaming jobs end in their batch results, across restarts and replays."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.plans import fees, quality
from ledgerlens.sources.tables import SCHEMAS, Tables
from ledgerlens.streaming import incremental as S
from tests.compare import rows_of_spark


def _split(spark, src_df, folder, name, parts):
    """Writes the table as several files, grouped by a hash so each file mixes days."""
    path = os.path.join(folder, name)
    keyed = src_df.withColumn("_p", F.pmod(F.xxhash64(*src_df.columns), F.lit(parts)))
    for p in range(parts):
        keyed.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(path)
    return path


def test_totals_survive_restart_and_late_files(spark, sf0001):
    t = Tables(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    src = os.path.join(work, "in")
    settlements = t.settlements
    first = settlements.where(F.col("settlement_date") < F.lit("2025-05-15").cast("timestamp_ntz"))
    later = settlements.where(~(F.col("settlement_date") < F.lit("2025-05-15").cast("timestamp_ntz")))
    _split(spark, first, src, "settlements", 2)
    root = os.path.join(work, "state")
    stream = spark.readStream.schema(SCHEMAS["settlements"]).option("maxFilesPerTrigger", 1).parquet(
        os.path.join(src, "settlements"))
    S.run_to_end([S.merchant_daily_totals(spark, stream, root)])
    # New files arrive, some rows settled on days already reported; the query restarts from its checkpoint.
    _split(spark, later, src, "settlements", 3)
    stream = spark.readStream.schema(SCHEMAS["settlements"]).option("maxFilesPerTrigger", 1).parquet(
        os.path.join(src, "settlements"))
    S.run_to_end([S.merchant_daily_totals(spark, stream, root)])
    got = S.read_result(spark, f"{root}/result", quality.merchant_daily_totals(settlements).columns)
    assert rows_of_spark(got) == rows_of_spark(quality.merchant_daily_totals(settlements))


def test_replayed_batch_is_idempotent(spark, sf0001):
    t = Tables(spark, sf0001)
    work = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    run = S.day_upsert(f"{work}/landed", f"{work}/result", lambda b: F.to_date(b["settlement_date"]),
                       quality.merchant_daily_totals, "settlement_day", t.settlements.columns)
    batch = t.settlements
    run(batch, 0)
    run(batch, 0)  # the same batch again, as after a stop before its commit
    got = S.read_result(spark, f"{work}/result", quality.merchant_daily_totals(batch).columns)
    assert rows_of_spark(got) == rows_of_spark(quality.merchant_daily_totals(batch))


def test_dedup_keeps_each_distinct_row_once(spark, sf0001):
    t = Tables(spark, sf0001)
    work = tempfile.mkdtemp(prefix="dedup-", dir="/tmp")
    src = os.path.join(work, "in")
    # The same rows arrive twice in different files, plus the table's own repeats.
    _split(spark, t.settlements, src, "settlements", 2)
    _split(spark, t.settlements, src, "settlements", 3)
    stream = spark.readStream.schema(SCHEMAS["settlements"]).option("maxFilesPerTrigger", 2).parquet(
        os.path.join(src, "settlements"))
    root = os.path.join(work, "state")
    S.run_to_end([S.settlement_dedup(spark, stream, root)])
    got = spark.read.parquet(f"{root}/result").select(*t.settlements.columns)
    assert rows_of_spark(got) == rows_of_spark(t.settlements.distinct())


def test_streaming_fee_audit_equals_history(spark, sf0001):
    t = Tables(spark, sf0001)
    got = S.run_fee_audit(spark, sf0001, tempfile.mkdtemp(prefix="fee-", dir="/tmp"))
    want = fees.fee_discrepancies_history(t.settlements, t.txn_fact, fees.prepared_tariffs(t.tariffs))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_each_batch_opens_the_side_table_anew(spark, sf0001):
    t = Tables(spark, sf0001)
    work = tempfile.mkdtemp(prefix="side-", dir="/tmp")
    src = _split(spark, t.transacciones.limit(200), work, "transacciones", 2)
    opened = []

    def targets():
        opened.append(1)
        return t.objetivos

    stream = spark.readStream.schema(SCHEMAS["transacciones"]).option("maxFilesPerTrigger", 1).parquet(src)
    S.run_to_end([S.target_alerts(spark, stream, targets, os.path.join(work, "state"))])
    assert len(opened) == 2


def test_a_target_that_came_in_since_removes_its_alert(spark):
    # Movements and targets made up for the test.
    work = tempfile.mkdtemp(prefix="cleared-", dir="/tmp")
    movement = lambda i, day: (i, "1-9", dt.datetime(2025, 6, day), "c", "VTA")
    batch = lambda *rows: spark.createDataFrame(rows, SCHEMAS["transacciones"]).coalesce(1).write.mode("append").parquet(f"{work}/in")
    targets = []

    def run():
        stream = spark.readStream.schema(SCHEMAS["transacciones"]).parquet(f"{work}/in")
        S.run_to_end([S.target_alerts(spark, stream, lambda: spark.createDataFrame(targets, SCHEMAS["objetivos"]), f"{work}/state")])
        found = S.read_result(spark, f"{work}/state/result", ["periodo", "cantidad_tx"]).collect()
        return sorted((str(r.periodo)[:10], r.cantidad_tx) for r in found)

    batch(movement(1, 3), movement(2, 4))
    assert run() == [("2025-06-03", 1), ("2025-06-04", 1)]
    targets += [(i, Decimal(5)) for i in (1, 3)]
    batch(movement(3, 3))
    assert run() == [("2025-06-04", 1)]
