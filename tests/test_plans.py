"""Physical plans: filters reach the scans, no Python evaluation and no nested-loop joins in the jobs."""

import pytest

from ledgerlens import jobs
from ledgerlens.plans import quality

JOBS = [
    "applied_fees_day", "applied_fees_mtd", "fee_discrepancies_mtd", "fee_audit_report", "fee_discrepancies_history",
    "cost_consolidation", "reconciliation_control_totals", "invalid_targets", "misclassified_merchants",
    "period_column_audit", "overlapping_tariff_versions", "settlements_without_fact", "orphan_reversals",
    "fee_error_by_brand_category", "tariff_coverage_by_merchant", "uncovered_fee_groups",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_nested_loops(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert bad not in plan, bad
    if name != "period_column_audit":
        assert "BroadcastNestedLoopJoin" not in plan
    else:
        # The substring match of period tokens is a theta join against the eleven-row rule table.
        assert plan.count("BroadcastNestedLoopJoin") == 1


def test_period_filter_and_scope_reach_the_settlement_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(jobs.applied_fees_mtd(spark, sf0001))
    scan = [line for line in plan.splitlines() if "settlements.parquet" in line][0]
    pushed = scan.split("PushedFilters:")[1]
    assert "settlement_date" in pushed.split("]")[0]
    assert "In(merchant_id" in pushed
    assert "ReadSchema" in scan and "issuer_name" in scan and "variable_fee_rate" in scan


def test_tariff_scan_reads_one_snapshot(spark, sf0001):
    plan = _plan(jobs.prepared_tariffs(spark, sf0001))
    scan = [line for line in plan.splitlines() if "tariffs.parquet" in line][0]
    assert "EqualTo(source_file" in scan
    assert "file_modified" not in scan.split("ReadSchema:")[1]


def test_control_totals_reuse_the_daily_feed_aggregations(spark, sf0001):
    df = jobs.reconciliation_control_totals(spark, sf0001)
    df.collect()
    final = _plan(df)
    assert "isFinalPlan=true" in final
    assert final.count("ReusedExchange") >= 2


def test_codes_with_one_fact_row_leave_before_the_distinct_counts(spark):
    # Made-up facts: code a comes twice with two ids, b twice as a copy, c once.
    facts = spark.createDataFrame([("a", 1, "Si"), ("a", 2, "Si"), ("b", 3, None), ("b", 3, None), ("c", 4, "No")],
                                  "transaction_code string, transaction_id long, card_present_flag string")
    out = quality.fact_code_conflicts(facts)
    plan = _plan(out)
    assert plan.index("Expand") < plan.index("LeftSemi")
    assert sorted(map(tuple, out.collect())) == [("a", 2, 2, 2, True), ("b", 2, 1, 1, False)]
