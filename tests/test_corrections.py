"""Corrections per settlement, and past alert counts against one audit per day."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import alerts, checks, corrections, fees
from ledgerlens.sources import files
from ledgerlens.sources.tables import Tables
from tests.compare import rows_of_spark


def test_segments_do_not_overlap_and_hold_every_valid_fee(spark):
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(n)
    versions = [("k", 0, 10, 1, 2), ("k", 5, 7, 3, None), ("k", 5, 7, 3, None), ("k", 11, 11, 1, 2), ("j", 3, 1, 9, 9), (None, 0, 9, 9, 9), ("i", 0, 0, 4, 4)]
    schema = "join_key string, start_date date, end_date date, fee_card_present int, fee_card_not_present int"
    rows = [(k, day(a), day(b), p, q) for k, a, b, p, q in versions]
    found = corrections.tariff_segments(spark.createDataFrame(rows, schema)).collect()
    for key in "kji":
        for n in range(-1, 14):
            met = [r for r in found if r.join_key == key and r.segment_start <= day(n) < r.segment_end]
            valid = [(p, q) for k, a, b, p, q in versions if k == key and a <= n <= b]
            assert len(met) == bool(valid)
            if valid:
                assert set(met[0].present_fees) == {p for p, _ in valid} - {None}
                assert set(met[0].absent_fees) == {q for _, q in valid} - {None}


def test_repeated_rows_change_no_correction(spark, sf0001):
    t = Tables(spark, sf0001)
    tariffs = fees.prepared_tariffs(t.tariffs)
    twice = lambda df: df.unionByName(df)
    once = corrections.settlement_fee_corrections(t.settlements, t.txn_fact, tariffs)
    assert rows_of_spark(once) == rows_of_spark(
        corrections.settlement_fee_corrections(twice(t.settlements), twice(t.txn_fact), twice(tariffs)))


def test_history_equals_one_run_per_day(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    tariffs = fees.prepared_tariffs(t.tariffs).cache()
    got = {(r.run_date, r.check_name, r.section): r.n_findings for r in jobs.alert_history(spark, sf0001, str(tmp_path)).collect()}
    days = sorted({day for day, *_ in got})
    assert days == sorted(r[0] for r in t.settlements.select(F.to_date("settlement_date")).distinct().collect())
    for day in (days[0], days[40], days[-8], days[-1]):
        for period in ("day", "mtd"):
            rows = fees.discrepancies_for_period(t.settlements, t.txn_fact, tariffs, period, as_of=day)
            assert got[day, alerts.FEE_CHECK, period] == rows.count(), (day, period)
        targets = checks.invalid_targets(t.transacciones, t.objetivos, day.year, day.month, day, numbered=False)
        sections = Counter(r.section for r in targets.collect())
        assert {s: got[day, alerts.TARGET_CHECK, s] for s in ("null", "below") if (day, alerts.TARGET_CHECK, s) in got} == dict(sections)


def test_rerun_clears_findings_that_vanished(spark, tmp_path):
    run = spark.createDataFrame([(dt.date(2025, 1, 2),)], "run_date date")
    found = spark.createDataFrame([(dt.date(2025, 1, 2), "a", "null", 3), (dt.date(2025, 1, 2), "b", "day", 1)], files.OUTBOX_SCHEMA)
    for rows in (found, found.where("check_name = 'b'")):
        files.write_outbox(files.with_markers(rows, run, ("a", "b")), str(tmp_path / "outbox"))
    assert [(r.check_name, r.n_findings) for r in files.read_outbox(spark, str(tmp_path / "outbox")).collect()] == [("b", 1)]
