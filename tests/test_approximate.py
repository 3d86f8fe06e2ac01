"""Approximate and formatted outputs checked against exact computations and their tolerances."""

import math
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

from ledgerlens import jobs
from ledgerlens.plans import fees, quality
from ledgerlens.sources.tables import Tables
from tests.compare import duck


def test_approx_distinct_codes_within_tolerance(spark, sf001):
    t = Tables(spark, sf001)
    got = {(r["merchant_id"], r["periodo"]): (r["n_rows"], r["approx_codes"])
           for r in quality.approx_distinct_codes_by_merchant_month(t.settlements).collect()}
    exact = duck(sf001).execute(
        "SELECT merchant_id, strftime(settlement_date, '%Y-%m'), COUNT(*), COUNT(DISTINCT transaction_code) "
        "FROM settlements GROUP BY 1, 2").fetchall()
    assert len(got) == len(exact)
    for m, p, n, d in exact:
        rows, approx = got[(m, p)]
        assert rows == n
        assert abs(approx - d) <= (2 if d < 40 else 0.05 * d)


def test_each_sketch_of_codes_exists_in_one_task_only(spark):
    # Made-up settlements: 30 merchants, each with two codes in every one of 4 partitions.
    rows = spark.range(0, 240, 1, 4).selectExpr("concat('m', id % 30) AS merchant_id", "cast(date_add(DATE '2025-01-05', cast(id % 2 AS int)) AS timestamp_ntz) AS settlement_date",
                                                "cast(id AS string) AS transaction_code")
    out = quality.approx_distinct_codes_by_merchant_month(rows, sketches_per_task=10)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_approx_count_distinct") < plan.index("Exchange")
    assert {(r["periodo"], r["n_rows"], r["approx_codes"]) for r in out.collect()} == {("2025-01", 8, 8)}


def test_fee_rate_quantiles_rank_tolerance(spark, sf001):
    t = Tables(spark, sf001)
    got = {(r["card_brand"], r["category"], r["card_present_flag"]): r for r in fees.fee_rate_quantiles(t.settlements, t.txn_fact).collect()}
    attrs = fees.settlement_fee_attributes(t.settlements, t.txn_fact)
    as_of = fees.last_settlement_day(t.settlements)
    lo, hi = fees.period_bounds(as_of, "mtd")
    values = defaultdict(list)
    for r in fees._in_period(attrs, lo, hi).where("applied_var_fee IS NOT NULL").select(
            "card_brand", "category", "card_present_flag", "applied_var_fee").collect():
        values[(r[0], r[1], r[2])].append(r[3])
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key]["n_rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[key][col]]
            assert ranks, (key, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9 or any(
                abs(r - target) <= 0.01 * n for r in range(ranks[0], ranks[-1] + 1))


def test_formatted_report_matches_half_even_dots(spark, sf001):
    raw = {r["error_classification"]: r for r in jobs.fee_audit_report(spark, sf001).collect()}
    shown = {r["error_classification"]: r for r in jobs.fee_report_formatted(spark, sf001).collect()}
    assert set(raw) == set(shown)
    for cls, r in raw.items():
        for c in fees.SUMMARY_MEASURES:
            whole = Decimal(r[c]).quantize(Decimal(1), rounding=ROUND_HALF_EVEN)
            text = f"{whole:,}".replace(",", ".")
            assert shown[cls][c] in (text, "-0" if text == "0" else text), (cls, c, shown[cls][c], text)
