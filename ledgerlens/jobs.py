"""Runnable jobs: each takes a session and the folder holding the tables and
returns its result DataFrame (nothing is collected).

Jobs with an ``out_root`` also write there what others pick up: exports, tables
and alert rows. By default that is a new folder in the shared checkpoint folder.

These are the entry points a scheduler calls. Defaults follow the back
office's standing configuration; every one is an argument of the underlying
plan functions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import alerts, causes, checks, corrections, costs, daily, estimates, families, fees, merchants, periods, quality
from ledgerlens.session import new_folder
from ledgerlens.sources import files, tariff_files
from ledgerlens.streaming import incremental
from ledgerlens.sources.tables import Tables
from ledgerlens.sources.workbooks import cells_of, decode_workbooks


# ---------------------------------------------------------------- fee audit


def latest_tariff_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    out = fees.latest_tariff_snapshot(t.tariffs)
    fees.latest_snapshot_path(t.tariffs)
    return out


def prepared_tariffs(spark: SparkSession, folder: str) -> DataFrame:
    return fees.prepared_tariffs(Tables(spark, folder).tariffs)


def fact_repair_maps(spark: SparkSession, folder: str) -> DataFrame:
    return fees.fact_repair_maps(Tables(spark, folder).txn_fact)


def settlement_fee_attributes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fees.settlement_fee_attributes(t.settlements, t.txn_fact)


def applied_fees_day(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fees.applied_fees(t.settlements, t.txn_fact, "day")


def applied_fees_mtd(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fees.applied_fees(t.settlements, t.txn_fact, "mtd")


def fee_discrepancies_day(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fees.discrepancies_for_period(t.settlements, t.txn_fact, fees.prepared_tariffs(t.tariffs), "day")


def fee_discrepancies_mtd(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fees.discrepancies_for_period(t.settlements, t.txn_fact, fees.prepared_tariffs(t.tariffs), "mtd")


def _tagged_details(spark: SparkSession, folder: str, scope: fees.FeeScope = fees.FeeScope()) -> DataFrame:
    t = Tables(spark, folder)
    return fees.discrepancies_by_period(t.settlements, t.txn_fact, fees.prepared_tariffs(t.tariffs), scope)


def _published_details(spark: SparkSession, folder: str, out_root: str | None, scope: fees.FeeScope = fees.FeeScope(),
                       with_alerts: bool = False) -> DataFrame:
    t = Tables(spark, folder)
    return daily.publish_fee_audit(t.settlements, t.txn_fact, fees.prepared_tariffs(t.tariffs), out_root or new_folder(spark, "fee-audit"),
                                   scope, with_alerts=with_alerts)


def fee_audit_report(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The fee summary; writes both detail exports and the outbox row."""
    return fees.fee_audit_summary_by_period(_published_details(spark, folder, out_root, with_alerts=True))


def fee_audit_report_all_merchants(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    return fees.fee_audit_summary_by_period(_published_details(spark, folder, out_root, fees.ALL_MERCHANTS))


def fee_audit_report_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """The fee summary of each store of the merchants that are audited by store."""
    t = Tables(spark, folder)
    return fees.fee_audit_by_store(t.settlements, t.txn_fact, fees.prepared_tariffs(t.tariffs), fees.FeeScope(merchants=()))


def fee_audit_from_tariff_files(spark: SparkSession, folder: str, tariff_folder: str, out_root: str | None = None) -> DataFrame:
    """The fee audit with the newest CSV file of a tariff store.

    Also writes the tariff rows that cannot take part to the table ``tariff_quarantine``.
    """
    t, root = Tables(spark, folder), out_root or new_folder(spark, "fee-audit")
    tariffs = tariff_files.read_newest(spark, tariff_folder, fees.REQUIRED_TARIFF_COLUMNS)
    files.replace_table(quality.tariff_row_quarantine(tariffs, tariff_files.FEE_TEXTS), f"{root}/tariff_quarantine")
    return fees.fee_audit_summary_by_period(daily.publish_fee_audit(t.settlements, t.txn_fact, fees.prepared_tariffs(tariffs), root))


def tariff_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What the newest tariff file changes in this month's audit, per merchant."""
    t = Tables(spark, folder)
    snapshots = quality.two_newest_snapshots(t.tariffs)
    none = {name: t.tariffs.limit(0) for name in ("newest", "previous")}
    prepared = {name: fees.prepare_tariffs(rows) for name, rows in (snapshots or none).items()}
    applied = fees.applied_fees(t.settlements if snapshots else t.settlements.limit(0), t.txn_fact, "mtd", fees.ALL_MERCHANTS)
    return fees.tariff_change_impact(applied, prepared)


def fee_report_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return fees.fee_report_date_range_by_period(_tagged_details(spark, folder))


def fee_report_formatted(spark: SparkSession, folder: str) -> DataFrame:
    return fees.format_summary(fees.fee_audit_summary_by_period(_tagged_details(spark, folder)))


def fee_detail_export(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The findings of both periods, written as dated CSV files."""
    return fees.detail_for_export(_published_details(spark, folder, out_root))


# ---------------------------------------------------------------- costs


def sales_cost_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return costs.sales_cost_daily(t.liquidaciones, t.costos_marcas)


def declined_cost_daily(spark: SparkSession, folder: str) -> DataFrame:
    return costs.declined_cost_daily(Tables(spark, folder).costos_rechazadas)


def checkin_cost_daily(spark: SparkSession, folder: str) -> DataFrame:
    return costs.checkin_cost_daily(Tables(spark, folder).costos_checkin)


def cost_consolidation(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The consolidated cost table, which replaces the published one."""
    return daily.save(_consolidated(spark, folder), f"{out_root or new_folder(spark, 'costs')}/consolidated_costs")


def _consolidated(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return costs.cost_consolidation(t.liquidaciones, t.costos_marcas, t.costos_rechazadas, t.costos_checkin)


def _feeds(t: Tables) -> dict[str, DataFrame]:
    return {"ADQ": t.costos_marcas, "RECHAZOS": t.costos_rechazadas, "CHECKIN": t.costos_checkin}


def reconciliation_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return costs.reconciliation_control_totals(_consolidated(spark, folder), _feeds(t))


def source_reconciliation(spark: SparkSession, folder: str, out_root: str | None = None, run_date: dt.date | None = None) -> DataFrame:
    """Months and sources that disagree, with their number in the outbox."""
    return daily.save_findings(costs.source_reconciliation(reconciliation_control_totals(spark, folder)),
                               out_root or new_folder(spark, "checks"), run_date or dt.date.today(), "source_reconciliation")


def published_cost_reconciliation(spark: SparkSession, folder: str, cost_root: str, as_of: dt.datetime, out_root: str | None = None) -> DataFrame:
    """Months and sources where the cost table published under ``cost_root``, as it stood at ``as_of``, disagrees with the feeds."""
    totals = costs.reconciliation_control_totals(files.read_as_of(spark, cost_root, as_of), _feeds(Tables(spark, folder)))
    return daily.save_findings(costs.source_reconciliation(totals), out_root or new_folder(spark, "checks"), as_of.date(),
                               "published_cost_reconciliation")


# ---------------------------------------------------------------- checks


def invalid_targets(spark: SparkSession, folder: str, out_root: str | None = None, as_of: dt.date = dt.date(2025, 6, 20)) -> DataFrame:
    """Merchant days without a usable target in the month of ``as_of`` up to it, with their numbers in the outbox."""
    t = Tables(spark, folder)
    return daily.save_findings(checks.invalid_targets(t.transacciones, t.objetivos, as_of.year, as_of.month, as_of),
                               out_root or new_folder(spark, "checks"), as_of, "invalid_targets", "section")


def misclassified_merchants(spark: SparkSession, folder: str, out_root: str | None = None, run_date: dt.date | None = None) -> DataFrame:
    """Listed merchants of another class than expected, with their number in the outbox."""
    t = Tables(spark, folder)
    return daily.save_findings(checks.misclassified_merchants(t.segmentacion, t.lista_comercios),
                               out_root or new_folder(spark, "checks"), run_date or dt.date.today(), "misclassified_merchants")


def period_column_audit(spark: SparkSession, folder: str) -> DataFrame:
    return periods.audit_period_columns(Tables(spark, folder).export_cells)


def workbook_folder_audit(spark: SparkSession, workbooks: DataFrame, week: int, out_root: str | None = None) -> DataFrame:
    """Which of the ``workbooks`` (path, content) have period columns with wrong weeks, one row each.

    The verdict on every column goes to the table ``period_columns``, and
    unreadable workbooks with what is wrong with them to ``unreadable_workbooks``.
    """
    root = out_root or new_folder(spark, "workbooks")
    decoded = daily.save(decode_workbooks(workbooks), f"{root}/cells")
    found = decoded.where("column_name IS NULL").select("export_id", "problem")
    files.replace_table(found.where("problem IS NOT NULL"), f"{root}/unreadable_workbooks")
    columns = daily.save(periods.audit_period_columns(cells_of(decoded), week), f"{root}/period_columns")
    return periods.workbook_verdicts(found, columns)


def export_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    return periods.export_failure_summary(period_column_audit(spark, folder))


# ---------------------------------------------------------------- fee history and analytics


def _history(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    t = Tables(spark, folder)
    return fees.fee_discrepancies_history(t.settlements, t.txn_fact, fees.prepared_tariffs(t.tariffs), grain)


def fee_discrepancies_history(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder)


def fee_error_by_merchant_month(spark: SparkSession, folder: str) -> DataFrame:
    return fees.fee_error_by_merchant_month(_history(spark, folder))


def fee_error_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return fees.fee_error_daily_trend(_history(spark, folder))


def _mtd_all(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fees.discrepancies_for_period(t.settlements, t.txn_fact, fees.prepared_tariffs(t.tariffs), "mtd",
                                         fees.ALL_MERCHANTS)


def top_merchants_fee_error_mtd(spark: SparkSession, folder: str) -> DataFrame:
    return fees.top_merchants_by_error(_mtd_all(spark, folder))


def fee_error_by_brand_category(spark: SparkSession, folder: str) -> DataFrame:
    return fees.fee_error_by_brand_category(_mtd_all(spark, folder))


def fee_audit_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fees.fee_audit_by_month(_history(spark, folder, "month"), fees.settlement_months(t.settlements))


def fee_error_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Which contracted fee was charged by mistake in the month-to-date findings of every merchant."""
    return causes.fee_error_causes(_mtd_all(spark, folder), Tables(spark, folder).tariffs)


def merchant_error_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return fees.merchant_error_streaks(_history(spark, folder))


def audit_sample_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    return fees.sample_per_class(_history(spark, folder), k=50, seed=7)


def uncovered_fee_groups(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fees.uncovered_fee_groups(fees.applied_fees(t.settlements, t.txn_fact, "mtd"), fees.prepared_tariffs(t.tariffs))


def tariff_coverage_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    applied = fees.applied_fees(t.settlements, t.txn_fact, "mtd", fees.ALL_MERCHANTS)
    return fees.tariff_coverage_by_merchant(applied, fees.prepared_tariffs(t.tariffs))


def fee_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fees.fee_rate_quantiles(t.settlements, t.txn_fact)


def settlement_fee_corrections(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return corrections.settlement_fee_corrections(t.settlements, t.txn_fact, fees.prepared_tariffs(t.tariffs))


# ---------------------------------------------------------------- data quality


def tariff_row_quarantine(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Tariff rows that cannot take part in matching, published for the owners of the tariffs."""
    return daily.save(quality.tariff_row_quarantine(Tables(spark, folder).tariffs), f"{out_root or new_folder(spark, 'tariffs')}/tariff_quarantine")


def overlapping_tariff_versions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.overlapping_tariff_versions(fees.prepared_tariffs(Tables(spark, folder).tariffs))


def tariff_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    return quality.tariff_snapshot_diff(Tables(spark, folder).tariffs)


def fact_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fact_code_conflicts(Tables(spark, folder).txn_fact)


def repeated_settlements(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_settlements(Tables(spark, folder).settlements)


def settlements_without_fact(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.settlements_without_fact(t.settlements, t.txn_fact)


def orphan_reversals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.orphan_reversals(t.settlements, t.txn_fact)


def settlement_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.settlement_lag_profile(Tables(spark, folder).settlements)


def merchant_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.merchant_daily_totals(Tables(spark, folder).settlements)


def approx_distinct_codes_by_merchant_month(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_codes_by_merchant_month(Tables(spark, folder).settlements)


def sales_cost_join_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.sales_cost_join_audit(t.liquidaciones, t.costos_marcas)


def target_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.target_id_conflicts(t.objetivos, t.transacciones)


def target_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.target_coverage_daily(t.transacciones, t.objetivos)


def watchlist_not_segmented(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.watchlist_not_segmented(t.lista_comercios, t.segmentacion)


def merchant_class_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.merchant_class_conflicts(Tables(spark, folder).segmentacion)


def invalid_targets_all_merchants(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return checks.invalid_targets(t.transacciones, t.objetivos, year=None, month=None, as_of=None, merchants=None,
                                  numbered=False)


def over_reversed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that gave back more than they sold, to claim the excess."""
    t = Tables(spark, folder)
    return merchants.over_reversed_transactions(t.settlements, t.txn_fact)


def merchant_register(spark: SparkSession, folder: str) -> DataFrame:
    """All merchants of all feeds by tax number: which feeds lack them, and which settlements no tariff can reach."""
    t = Tables(spark, folder)
    feeds = {"n_settlements": t.settlements.select("merchant_id"), "n_movements": t.transacciones.select("id_comercio"),
             "n_segments": t.segmentacion.select("rut_comercio"), "n_listed": t.lista_comercios.select("rut_comercio")}
    return merchants.merchant_register(feeds, "n_settlements", fees.prepared_tariffs(t.tariffs))


def merchant_margin_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """What each merchant leaves per month after the card schemes' costs."""
    t = Tables(spark, folder)
    return merchants.merchant_margin_monthly(t.settlements, _feeds(t))


def transaction_families(spark: SparkSession, folder: str) -> DataFrame:
    return families.transaction_families(Tables(spark, folder).txn_fact)


# ---------------------------------------------------------------- cost views


def cost_by_billing_week(spark: SparkSession, folder: str) -> DataFrame:
    return costs.cost_by_billing_week(_consolidated(spark, folder))


def cost_monthly_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return costs.cost_monthly_by_brand(_consolidated(spark, folder))


def scheme_cost_rate(spark: SparkSession, folder: str) -> DataFrame:
    return costs.scheme_cost_rate(_consolidated(spark, folder))


def reconciliation_by_day(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return costs.reconciliation_by_day(_consolidated(spark, folder), _feeds(t))


def cost_consolidation_history(spark: SparkSession, folder: str,
                               as_of: dt.datetime = dt.datetime(2025, 4, 6, 12)) -> DataFrame:
    t = Tables(spark, folder)
    return costs.cost_consolidation_as_of(t.liquidaciones, _feeds(t), t.cargas_ventas, t.cargas_rechazos_checkin, as_of)


def weekly_invoice_revisions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return costs.weekly_invoice_revisions(t.liquidaciones, _feeds(t), t.cargas_ventas, t.cargas_rechazos_checkin)


# ---------------------------------------------------------------- daily run


def alert_outbox(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """One run's alert rows as the outbox holds them; a rerun of the date replaces them."""
    root = out_root or new_folder(spark, "alerts")
    rows = daily.save(daily.alert_outbox(spark, folder, target_day=dt.date(2025, 6, 20)), f"{root}/alerts")
    files.write_outbox(files.with_markers(rows, rows.select("run_date").distinct(), daily.CHECKS), f"{root}/outbox")
    return files.read_outbox(spark, f"{root}/outbox")


def alert_history(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Counts of every past run, written to the outbox under ``out_root``; a rerun replaces those of its days."""
    t = Tables(spark, folder)
    outbox = f"{out_root or new_folder(spark, 'alert-history')}/outbox"
    rows = alerts.alert_history(t.settlements, t.txn_fact, fees.prepared_tariffs(t.tariffs), t.transacciones, t.objetivos)
    runs = t.settlements.select(F.to_date("settlement_date").alias("run_date")).distinct()
    files.write_outbox(files.with_markers(rows, runs, (alerts.FEE_CHECK, alerts.TARGET_CHECK)), outbox)
    return files.read_outbox(spark, outbox)


# ---------------------------------------------------------------- streaming


def streaming_settlement_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.run_settlement_dedup(spark, folder)


def streaming_merchant_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.run_merchant_daily_totals(spark, folder)


def streaming_fee_audit(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.run_fee_audit(spark, folder)


def streaming_target_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.run_target_alerts(spark, folder)


def streaming_cost_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.run_cost_consolidation(spark, folder)


# ---------------------------------------------------------------- estimates


def target_imputation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return estimates.target_imputation(t.transacciones, t.objetivos)


def daily_cost_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.daily_cost_forecast(_consolidated(spark, folder))


def settlement_fee_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return estimates.settlement_fee_anomalies(fees.applied_fees_history(t.settlements, t.txn_fact))


def merchant_class_model(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return estimates.merchant_class_model(t.segmentacion, t.lista_comercios, t.settlements, t.txn_fact)


def expiring_tariff_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.expiring_tariff_keys(fees.prepared_tariffs(t.tariffs), fees.last_settlement_day(t.settlements))


def chargeback_ratio_by_merchant_month(spark: SparkSession, folder: str) -> DataFrame:
    return quality.chargeback_ratio_by_merchant_month(Tables(spark, folder).settlements)
