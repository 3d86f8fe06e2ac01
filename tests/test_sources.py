"""Sources and sinks: newest file, CSV round trip with BOM, table versions, outbox reruns."""

import csv
import datetime as dt
import os
import tempfile
import time

import pytest

from ledgerlens.plans import daily, fees
from ledgerlens.sources import files
from ledgerlens.sources.tables import SCHEMAS, Tables


def test_latest_file_picks_newest_csv_any_case(spark):
    d = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    os.makedirs(os.path.join(d, "2025", "07"))
    # Made-up snapshot files with chosen modification times.
    paths = {"old.csv": 100, "2025/07/new.CSV": 300, "backup.csv.bak": 500, "notes.txt": 600}
    for rel, mtime in paths.items():
        p = os.path.join(d, rel)
        with open(p, "w") as fh:
            fh.write("a,b\n1,2\n")
        os.utime(p, (mtime, mtime))
    assert files.latest_file(spark, d, (".csv",)).endswith("2025/07/new.CSV")
    with pytest.raises(FileNotFoundError):
        files.latest_file(spark, d, (".xlsx",))


def test_detail_csv_round_trip_with_bom(spark, sf0001):
    t = Tables(spark, sf0001)
    detail = fees.discrepancies_for_period(t.settlements, t.txn_fact, fees.prepared_tariffs(t.tariffs), "mtd")
    out = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    path = files.write_detail_csv(detail, out, files.detail_file_name("MTD", dt.date(2025, 6, 30)))
    assert path.endswith("detalles_validacion_tarifas_MTD_20250630.csv")
    with open(path, "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    back = spark.read.option("header", "true").csv(path)
    assert [c.lstrip("﻿") for c in back.columns] == detail.columns
    assert back.count() == detail.count()
    with pytest.raises(FileExistsError):
        files.write_detail_csv(detail, out, files.detail_file_name("MTD", dt.date(2025, 6, 30)))


def test_all_merchant_exports_are_tagged(spark, sf0001):
    from ledgerlens.plans import daily

    out = tempfile.mkdtemp(prefix="todos-", dir="/tmp")
    t = Tables(spark, sf0001)
    details = fees.discrepancies_by_period(t.settlements, t.txn_fact, fees.prepared_tariffs(t.tariffs), fees.ALL_MERCHANTS)
    written = daily.export_fee_details(details, out, dt.date(2025, 6, 30), "_todos")
    assert written["day_csv"].endswith("detalles_validacion_tarifas_diario_todos_20250630.csv")
    assert written["mtd_csv"].endswith("detalles_validacion_tarifas_MTD_todos_20250630.csv")
    assert os.path.exists(written["mtd_csv"])


def test_empty_export_has_header(spark, sf0001):
    t = Tables(spark, sf0001)
    empty = t.settlements.limit(0)
    out = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    path = files.write_detail_csv(empty, out, "empty.csv")
    with open(path, encoding="utf-8") as fh:
        assert fh.read().startswith("﻿transaction_code,")


def test_replace_table_publishes_whole_versions(spark, sf0001):
    t = Tables(spark, sf0001)
    root = os.path.join(tempfile.mkdtemp(prefix="tbl-", dir="/tmp"), "t")
    files.replace_table(t.liquidaciones, root)
    time.sleep(0.01)
    files.replace_table(t.liquidaciones.limit(5), root)
    assert files.read_current(spark, root).count() == 5
    # A write that fails leaves the published version in place.
    with pytest.raises(Exception):
        bad = t.liquidaciones.selectExpr("id", "assert_true(id < 0) AS boom")
        files.replace_table(bad, root)
    assert files.read_current(spark, root).count() == 5


def test_csv_reader_keeps_leading_zeros(spark):
    d = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    p = os.path.join(d, "t.csv")
    with open(p, "w", encoding="utf-8-sig") as fh:
        # A made-up tariff line with a leading-zero MCC.
        fh.write("merchant_identifier,mcc_code,fee_card_present\n76354120,0742,1.5\n")
    df = files.read_csv(spark, p, SCHEMAS["tariffs"])
    r = df.first()
    assert r["mcc_code"] == "0742" and r["merchant_identifier"] == "76354120"
    assert str(r["fee_card_present"]) == "1.500000"


def test_daily_run_rerun_leaves_one_row_set(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    daily.run_daily(spark, sf0001, out)
    first = sorted(map(tuple, files.read_outbox(spark, f"{out}/outbox").collect()))
    daily.run_daily(spark, sf0001, out)
    again = sorted(map(tuple, files.read_outbox(spark, f"{out}/outbox").collect()))
    assert first == again
    assert {r[1] for r in first} >= {"fee_validation"}
    assert sorted(r[2] for r in first if r[1] == "fee_validation") == ["day", "mtd"]


def test_cost_batches_merge_to_the_full_table_and_skip_reruns(spark, sf0001):
    from pyspark.sql import functions as F

    from ledgerlens.plans import costs
    from tests.compare import rows_of_spark

    t = Tables(spark, sf0001)
    feeds = {"ADQ": t.costos_marcas, "RECHAZOS": t.costos_rechazadas, "CHECKIN": t.costos_checkin}
    # Rows whose key hashes to 0 mod 3 play the part of rows that arrived after the first load.
    keys = {"ADQ": "id", "RECHAZOS": "tx_codigo", "CHECKIN": "tx_codigo"}
    late = {k: df.where(F.pmod(F.xxhash64(keys[k]), F.lit(3)) == 0) for k, df in feeds.items()}
    early = {k: df.where(F.pmod(F.xxhash64(keys[k]), F.lit(3)) != 0) for k, df in feeds.items()}
    root = os.path.join(tempfile.mkdtemp(prefix="costs-", dir="/tmp"), "consolidated")
    assert costs.merge_cost_batch(spark, root, 0, early, t.liquidaciones, *early.values()) is True
    args = (t.liquidaciones, t.costos_marcas, t.costos_rechazadas, t.costos_checkin)
    assert costs.merge_cost_batch(spark, root, 1, late, *args) is True
    assert costs.merge_cost_batch(spark, root, 1, late, *args) is False
    full = costs.cost_consolidation(*args)
    assert rows_of_spark(costs.merged_costs(spark, root)) == rows_of_spark(full)


def test_daily_run_resumes_after_a_stop(spark, sf0001):
    from ledgerlens.plans import daily

    out = tempfile.mkdtemp(prefix="resume-", dir="/tmp")
    run_date = dt.date(2025, 6, 30)
    # A run that stopped after finishing the exports and the target check.
    spark.createDataFrame([(run_date, "fee_exports", dt.datetime(2025, 7, 1)), (run_date, "invalid_targets", dt.datetime(2025, 7, 1))],
                          "run_date date, check_name string, finished_at timestamp").write.parquet(f"{out}/run_log")
    written = daily.run_daily(spark, sf0001, out, run_date)
    assert "day_csv" not in written and "consolidated" in written
    checks_done = {r["check_name"] for r in files.read_outbox(spark, f"{out}/outbox").collect()}
    assert "fee_validation" in checks_done and "invalid_targets" not in checks_done


def test_read_as_of_returns_the_version_current_then(spark, sf0001):
    t = Tables(spark, sf0001)
    root = os.path.join(tempfile.mkdtemp(prefix="asof-", dir="/tmp"), "t")
    files.replace_table(t.liquidaciones.limit(3), root)
    time.sleep(0.05)
    between = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    time.sleep(0.05)
    files.replace_table(t.liquidaciones.limit(7), root)
    assert files.read_as_of(spark, root, between).count() == 3
    assert files.read_current(spark, root).count() == 7
    with pytest.raises(FileNotFoundError):
        files.read_as_of(spark, root, dt.datetime(2000, 1, 1))


def test_many_parts_become_one_csv_in_order(spark):
    out = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    rows = spark.range(0, 1000, 1, 7).selectExpr("id", "concat('a \"b\", ', id) AS note")
    path = files.write_detail_csv(rows, out, "all.csv")
    assert os.listdir(out) == ["all.csv"] or sorted(os.listdir(out)) == [".all.csv.crc", "all.csv"]
    with open(path, encoding="utf-8-sig", newline="") as f:
        found = list(csv.reader(f))
    assert found == [["id", "note"], *([str(i), f'a "b", {i}'] for i in range(1000))]


def test_csv_values_of_another_type_become_null(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "t.csv")
    with open(path, "w") as f:
        f.write("merchant_identifier,fee_card_present\n076,N/D\n077,1.5\n")
    found = files.read_csv(spark, path, SCHEMAS["tariffs"]).orderBy("merchant_identifier").collect()
    assert [(r.merchant_identifier, r.fee_card_present and float(r.fee_card_present)) for r in found] == [("076", None), ("077", 1.5)]


def test_table_without_a_column_fails_by_name(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    spark.read.parquet(f"{sf0001}/tariffs.parquet").drop("fee_card_not_present").write.parquet(f"{folder}/tariffs.parquet")
    with pytest.raises(Exception, match="fee_card_not_present"):
        Tables(spark, folder).tariffs.count()


def test_daily_run_audits_its_own_date_and_replaces_vanished_findings(spark, sf0001):
    out, day = tempfile.mkdtemp(prefix="dated-", dir="/tmp"), dt.date(2025, 6, 15)
    stale = [(day, "misclassified_merchants", "all", 99), (day, "source_reconciliation", "all", 99)]
    files.write_outbox(spark.createDataFrame(stale, files.OUTBOX_SCHEMA), f"{out}/outbox")
    t = Tables(spark, sf0001)
    daily.run_daily(spark, sf0001, out, day)
    found = {(r.check_name, r.section): r.n_findings for r in files.read_outbox(spark, f"{out}/outbox").collect()}
    of_day, to_date = fees.discrepancies_day_and_mtd(t.settlements, t.txn_fact, fees.prepared_tariffs(t.tariffs), as_of=day)
    assert found["fee_validation", "day"] == of_day.count()
    assert found["fee_validation", "mtd"] == to_date.count()
    assert 99 not in found.values()
