"""Laws the results must keep: totals add up, repartitioning changes nothing, counts split exactly."""

from ledgerlens.plans import costs, fees, quality
from ledgerlens.sources.tables import Tables
from tests.compare import rows_of_spark


def test_summary_total_is_sum_of_classes(spark, sf001):
    t = Tables(spark, sf001)
    detail = fees.discrepancies_by_period(t.settlements, t.txn_fact, fees.prepared_tariffs(t.tariffs), fees.ALL_MERCHANTS)
    rows = fees.fee_audit_summary_by_period(detail).collect()
    total = [r for r in rows if r["error_classification"] == "TOTAL GENERAL"][0]
    assert total["position"] == len(rows)
    for m in fees.SUMMARY_MEASURES:
        assert total[m] == sum(r[m] for r in rows if r["error_classification"] != "TOTAL GENERAL")


def test_results_survive_repartitioning(spark, sf0001):
    t = Tables(spark, sf0001)
    tariffs = fees.prepared_tariffs(t.tariffs)
    a = fees.discrepancies_by_period(t.settlements, t.txn_fact, tariffs, fees.ALL_MERCHANTS)
    b = fees.discrepancies_by_period(t.settlements.repartition(7, "merchant_id"), t.txn_fact.repartition(3),
                                     tariffs.repartition(2), fees.ALL_MERCHANTS)
    assert rows_of_spark(a) == rows_of_spark(b)
    c1 = costs.cost_consolidation(t.liquidaciones, t.costos_marcas, t.costos_rechazadas, t.costos_checkin)
    c2 = costs.cost_consolidation(t.liquidaciones.repartition(5), t.costos_marcas.repartition(4),
                                  t.costos_rechazadas.repartition(3), t.costos_checkin.repartition(2))
    assert rows_of_spark(c1) == rows_of_spark(c2)


def test_lag_profile_counts_partition_rows(spark, sf001):
    t = Tables(spark, sf001)
    for r in quality.settlement_lag_profile(t.settlements).collect():
        parts = ("n_lag_0", "n_lag_1", "n_lag_2", "n_lag_3_7", "n_lag_over_7", "n_lag_negative", "n_lag_unknown")
        assert r["n_rows"] == sum(r[p] for p in parts)


def test_target_coverage_counts_partition_rows(spark, sf001):
    t = Tables(spark, sf001)
    for r in quality.target_coverage_daily(t.transacciones, t.objetivos).collect():
        assert r["n_rows"] == r["n_missing"] + r["n_below"] + r["n_ok"]


def test_daily_trend_adds_up_to_merchant_months(spark, sf0001):
    t = Tables(spark, sf0001)
    history = fees.fee_discrepancies_history(t.settlements, t.txn_fact, fees.prepared_tariffs(t.tariffs))
    by_month = {}
    for r in fees.fee_error_daily_trend(history).collect():
        k = (r["settlement_day"].strftime("%Y-%m"), r["error_classification"])
        by_month[k] = by_month.get(k, 0) + r["total_quantified_error"]
    merchant = {}
    for r in fees.fee_error_by_merchant_month(history).collect():
        k = (r["periodo"], r["error_classification"])
        merchant[k] = merchant.get(k, 0) + r["total_quantified_error"]
    assert by_month == merchant
