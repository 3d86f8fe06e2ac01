"""What jobs write beside their results: exports, tables and alert rows."""

import datetime as dt
import glob
import os

import pytest

from ledgerlens import jobs
from ledgerlens.operators.frames import MissingColumnsError
from ledgerlens.plans import fees
from ledgerlens.sources import files, workbooks
from ledgerlens.sources.tables import Tables
from tests.compare import rows_of_spark
from tests.test_workbooks import _workbook


def outbox(spark, root):
    return {(r.run_date, r.check_name, r.section): r.n_findings for r in files.read_outbox(spark, f"{root}/outbox").collect()}


def test_fee_audit_exports_its_findings_and_reports_them(spark, sf0001, tmp_path):
    root, last = str(tmp_path), dt.date(2025, 6, 30)
    for _ in range(2):
        summary = jobs.fee_audit_report(spark, sf0001, root).collect()
    assert summary[-1].error_classification == fees.GRAND_TOTAL_LABEL
    t = Tables(spark, sf0001)
    for period, label in (("day", "diario"), ("mtd", "MTD")):
        rows = fees.discrepancies_for_period(t.settlements, t.txn_fact, fees.prepared_tariffs(t.tariffs), period).count()
        paths = glob.glob(f"{root}/exports/*/detalles_validacion_tarifas_{label}_20250630.csv")
        assert len(paths) == 2 and all(spark.read.option("header", True).csv(p).count() == rows for p in paths)
        assert outbox(spark, root)[last, "fee_validation", period] == rows


def test_checks_report_and_publish_their_findings(spark, sf0001, tmp_path):
    root, day = str(tmp_path), dt.date(2025, 6, 20)
    targets = jobs.invalid_targets(spark, sf0001, root, day)
    wrong = jobs.misclassified_merchants(spark, sf0001, root, day)
    assert jobs.source_reconciliation(spark, sf0001, root, day).count() == outbox(spark, root).get((day, "source_reconciliation", "all"), 0)
    assert outbox(spark, root)[day, "misclassified_merchants", "all"] == wrong.count() > 0
    assert sum(n for (_, check, _), n in outbox(spark, root).items() if check == "invalid_targets") == targets.count() > 0
    for job, table in ((jobs.cost_consolidation, "consolidated_costs"), (jobs.tariff_row_quarantine, "tariff_quarantine")):
        assert rows_of_spark(job(spark, sf0001, root)) == rows_of_spark(files.read_current(spark, f"{root}/{table}"))
    assert {check for _, check, _ in outbox(spark, root)} <= {"invalid_targets", "misclassified_merchants", "source_reconciliation"}


def test_audit_from_files_takes_the_newest_and_names_bad_rows(spark, sf0001, tmp_path):
    # A made-up store: an old file, a newer one with a fee that is no number, and a backup.
    store, root = tmp_path / "store", str(tmp_path / "out")
    os.makedirs(store / "2025")
    names = list(fees.REQUIRED_TARIFF_COLUMNS)
    line = dict(zip(names, ("76354120", "0742", "VISA", "CREDITO", "2025-01-01", "inf", "1.49", "1.79")))
    for name, at, rows in (("old.csv", 100, [line]), ("2025/new.CSV", 200, [line, line | {"fee_card_present": "N/D"}]), ("new.csv.bak", 300, [])):
        columns = names[::-1]
        (store / name).write_text("\n".join(",".join(r[c] for c in columns) for r in [dict(zip(names, names)), *rows]), "utf-8-sig")
        os.utime(store / name, (at, at))
    summary = jobs.fee_audit_from_tariff_files(spark, sf0001, str(store), root).collect()
    assert summary[-1].error_classification == fees.GRAND_TOTAL_LABEL
    bad = files.read_current(spark, f"{root}/tariff_quarantine").collect()
    assert [(r.mcc_code, r.reason, r.fee_card_present_text) for r in bad] == [("0742", "missing_fee", "N/D")]
    (store / "2025/new.CSV").write_text("merchant_identifier\n1\n")
    with pytest.raises(MissingColumnsError, match="fee_card_not_present"):
        jobs.fee_audit_from_tariff_files(spark, sf0001, str(store), str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()
    with pytest.raises(FileNotFoundError):
        jobs.fee_audit_from_tariff_files(spark, sf0001, f"{root}/fee_details", root)


def test_one_broken_workbook_stops_no_audit(spark, tmp_path):
    # Made-up exports: one with a wrong week, one without measures, one that is no workbook.
    head = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
    week = '<row r="2"><c r="A2"><v>2025</v></c><c r="B2"><v>24</v></c><c r="C2"><v>1.5</v></c></row>'
    _workbook(tmp_path / "wrong.xlsx", head + week, ["Año", "Semana", "SUMA Venta -1"])
    _workbook(tmp_path / "plain.xlsx", head + week, ["Año", "Semana", "Venta"])
    (tmp_path / "broken.xlsx").write_text("no workbook")
    root = str(tmp_path / "out")
    found = jobs.workbook_folder_audit(spark, workbooks.workbook_files(spark, str(tmp_path)), 26, root).collect()
    assert {os.path.basename(r.export_id): tuple(r)[1:] for r in found} == {
        "wrong.xlsx": (1, 0, 1, 0, False), "plain.xlsx": (0, 0, 0, 0, True), "broken.xlsx": (None, None, None, None, None)}
    broken = files.read_current(spark, f"{root}/unreadable_workbooks").collect()
    assert [os.path.basename(r.export_id) for r in broken] == ["broken.xlsx"] and "BadZipFile" in broken[0].problem
    assert files.read_current(spark, f"{root}/period_columns").count() == 1


def test_equal_snapshots_change_nothing(spark, sf0001):
    t = Tables(spark, sf0001)
    tariffs = fees.prepared_tariffs(t.tariffs)
    rows = fees.tariff_change_impact(fees.applied_fees(t.settlements, t.txn_fact, "mtd", fees.ALL_MERCHANTS),
                                     {"newest": tariffs, "previous": tariffs}).collect()
    assert rows and all(r.findings_newest == r.findings_previous and r.uncovered_newest == r.uncovered_previous and not r.error_change for r in rows)
