"""The daily back-office run: fee audit with its exports, cost refresh,
reconciliation, target and class checks, and one alert-outbox row set.

A run is keyed by its run date. Each check writes its outbox rows as soon as
it finishes and records itself in a run log. A run that was stopped goes on
with the checks not yet done; one that had finished is computed anew. Either
way the outbox keeps a single set of rows per run date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import checks, costs, fees, quality
from ledgerlens.sources import files
from ledgerlens.sources.tables import Tables

FEE_CHECK = "fee_validation"
CHECKS = (FEE_CHECK, "source_reconciliation", "invalid_targets", "misclassified_merchants")
#: Run log entry written when all steps of a run are done.
_FINISHED = "finished"


def check_outboxes(spark: SparkSession, folder: str, run_date: dt.date | None = None,
                   as_of: dt.date | None = None, target_day: dt.date | None = None,
                   cost_table: DataFrame | None = None,
                   fee_details: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """Outbox rows per check, as lazily built DataFrames keyed by check name.

    ``as_of`` is the audited settlement day, by default the last one up to
    ``run_date``. Targets are checked from the first of the month to
    ``target_day``, by default the run date. ``cost_table`` is the published
    cost table to reconcile and ``fee_details`` the saved fee findings;
    without them both are worked out from the feeds.
    """
    t = Tables(spark, folder)
    as_of = as_of or fees.last_settlement_day(t.settlements, run_date)
    run_date = run_date or as_of
    target_day = target_day or run_date

    def fee_rows() -> DataFrame:
        details = fee_details if fee_details is not None else fees.discrepancies_by_period(
            t.settlements, t.txn_fact, fees.prepared_tariffs(t.tariffs), as_of=as_of)
        return fee_alerts(details, run_date)

    def reconciliation_rows() -> DataFrame:
        consolidated = cost_table if cost_table is not None else costs.cost_consolidation(
            t.liquidaciones, t.costos_marcas, t.costos_rechazadas, t.costos_checkin)
        feeds = {"ADQ": t.costos_marcas, "RECHAZOS": t.costos_rechazadas, "CHECKIN": t.costos_checkin}
        findings = costs.reconciliation_control_totals(consolidated, feeds).where(F.col("diferencia_trx") != 0)
        return files.outbox_rows(findings, run_date, "source_reconciliation")

    def target_rows() -> DataFrame:
        findings = checks.invalid_targets(t.transacciones, t.objetivos, target_day.year, target_day.month, target_day,
                                          numbered=False)
        return files.outbox_rows(findings, run_date, "invalid_targets", "section")

    def class_rows() -> DataFrame:
        findings = checks.misclassified_merchants(t.segmentacion, t.lista_comercios)
        return files.outbox_rows(findings, run_date, "misclassified_merchants")

    return {
        FEE_CHECK: fee_rows,
        "source_reconciliation": reconciliation_rows,
        "invalid_targets": target_rows,
        "misclassified_merchants": class_rows,
    }


def alert_outbox(spark: SparkSession, folder: str, run_date: dt.date | None = None,
                 target_day: dt.date | None = None) -> DataFrame:
    """All outbox rows of one run, without writing anything."""
    out = None
    for build in check_outboxes(spark, folder, run_date, target_day=target_day).values():
        rows = build()
        out = rows if out is None else out.unionByName(rows)
    return out


def fee_alerts(details: DataFrame, run_date: dt.date) -> DataFrame:
    """Outbox rows of the fee check; both periods appear even without findings."""
    return files.outbox_rows(details, run_date, FEE_CHECK, "period", always_sections=("day", "mtd"))


def save(df: DataFrame, root: str) -> DataFrame:
    """Publishes ``df`` as the table at ``root`` and returns what was published."""
    return df.sparkSession.read.schema(df.schema).parquet(files.replace_table(df, root))


def save_findings(findings: DataFrame, out_root: str, run_date: dt.date, check_name: str, section: str | None = None) -> DataFrame:
    """Publishes a check's findings and writes their numbers to the outbox, replacing those of an earlier run of that date."""
    saved = save(findings, f"{out_root}/{check_name}")
    run = findings.sparkSession.createDataFrame([(run_date,)], "run_date date")
    files.write_outbox(files.with_markers(files.outbox_rows(saved, run_date, check_name, section), run, (check_name,)), f"{out_root}/outbox")
    return saved


def export_fee_details(details: DataFrame, out_root: str, run_date: dt.date, tag: str = "") -> dict[str, str]:
    """Writes the findings of each period as a dated CSV into a folder of this run; ``tag`` marks another scope."""
    folder = f"{out_root}/exports/{run_date:%Y%m%d}-{dt.datetime.now():%H%M%S%f}"
    return {name: files.write_detail_csv(details.where(F.col("period") == period).drop("period"), folder,
                                         files.detail_file_name(label, run_date, scope_tag=tag))
            for name, period, label in (("day_csv", "day", "diario"), ("mtd_csv", "mtd", "MTD"))}


def publish_fee_audit(settlements: DataFrame, txn_fact: DataFrame, tariffs_prepared: DataFrame, out_root: str,
                      scope: fees.FeeScope = fees.FeeScope(), as_of: dt.date | None = None, with_alerts: bool = True) -> DataFrame:
    """Audits the fees once; saves the findings, exports them, writes the outbox rows and returns the findings.

    The run date is the audited day, by default the last settlement day.
    Audits of every merchant mark their exports with ``_todos``.
    """
    as_of = as_of or fees.last_settlement_day(settlements)
    details = save(fees.discrepancies_by_period(settlements, txn_fact, tariffs_prepared, scope, as_of), f"{out_root}/fee_details")
    if as_of is not None:
        export_fee_details(details, out_root, as_of, "_todos" if scope.all_merchants else "")
        if with_alerts:
            files.write_outbox(fee_alerts(details, as_of), f"{out_root}/outbox")
    return details


def run_daily(spark: SparkSession, folder: str, out_root: str, run_date: dt.date | None = None) -> dict[str, str]:
    """Runs every check for ``run_date`` (default: last settlement day) and writes its outputs.

    Writes the two detail CSVs under ``exports/<run_date>/``, publishes new
    versions of the tariff quarantine side table and the consolidated cost
    table, which is then reconciled, and overwrites this run date's outbox
    partitions check by check. Steps that a stopped run of the same date has
    logged as done are skipped.
    """
    t = Tables(spark, folder)
    as_of = fees.last_settlement_day(t.settlements, run_date)
    run_date = run_date or as_of
    root = out_root.rstrip("/")
    log_root = f"{root}/run_log"
    done = set()
    try:
        log = spark.read.schema("run_date date, check_name string, finished_at timestamp").parquet(log_root)
        logged = {r["check_name"]: r["at"] for r in log.where(F.col("run_date") == F.lit(run_date)).groupBy("check_name").agg(
            F.max("finished_at").alias("at")).collect()}
        ended = logged.pop(_FINISHED, None)
        done = {check for check, at in logged.items() if ended is None or at > ended}
    except Exception as exc:  # first run: no log yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    written: dict[str, str] = {}

    def mark(check: str) -> None:
        spark.createDataFrame([(run_date, check, dt.datetime.now())],
                              "run_date date, check_name string, finished_at timestamp").write.mode("append").parquet(log_root)

    details = None
    if "fee_exports" not in done:
        details = save(fees.discrepancies_by_period(t.settlements, t.txn_fact, fees.prepared_tariffs(t.tariffs), as_of=as_of),
                       f"{root}/fee_details")
        written.update(export_fee_details(details, root, run_date))
        mark("fee_exports")
    if "tariff_quarantine" not in done:
        written["tariff_quarantine"] = files.replace_table(quality.tariff_row_quarantine(t.tariffs),
                                                           f"{root}/tariff_quarantine")
        mark("tariff_quarantine")
    if "cost_refresh" not in done:
        consolidated = costs.cost_consolidation(t.liquidaciones, t.costos_marcas, t.costos_rechazadas, t.costos_checkin)
        written["consolidated"] = files.replace_table(consolidated, f"{root}/consolidated_costs")
        mark("cost_refresh")
    cost_table = files.read_current(spark, f"{root}/consolidated_costs")
    for check, build in check_outboxes(spark, folder, run_date, as_of, cost_table=cost_table, fee_details=details).items():
        if check in done:
            continue
        nothing = spark.createDataFrame([(run_date, check, None, None)],
                                        "run_date date, check_name string, section string, n_findings bigint")
        files.write_outbox(build().unionByName(nothing), f"{root}/outbox")
        mark(check)
    mark(_FINISHED)
    written["outbox"] = f"{root}/outbox"
    return written

