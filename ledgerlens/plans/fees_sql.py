"""DuckDB SQL stating what the fee-audit jobs return, over the tables
registered as views under their own names. Tests compare the jobs with it.
"""

LATEST_SNAPSHOT_CTE = """
snap AS (
  SELECT source_file, file_modified, n_rows FROM (
    SELECT source_file, MAX(file_modified) AS file_modified, COUNT(*) AS n_rows
    FROM tariffs WHERE lower(source_file) LIKE '%.csv' GROUP BY source_file)
  ORDER BY file_modified DESC, source_file ASC LIMIT 1)
"""

PREPARED_TARIFFS_CTE = LATEST_SNAPSHOT_CTE + """,
prep AS (
  SELECT t.source_file, merchant_identifier, mcc_code, card_brand, product_category,
    CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(start_date AS DATE) END AS start_date,
    CASE WHEN end_date IN ('inf', 'infinity', 'Inf', 'Infinity') THEN DATE '2050-12-31'
         WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(end_date AS DATE) END AS end_date,
    fee_card_present, fee_card_not_present,
    merchant_identifier || '-' || mcc_code || '-' || card_brand || '-' || product_category AS join_key,
    t.start_date AS start_date_text, t.end_date AS end_date_text
  FROM tariffs t JOIN snap s ON t.source_file = s.source_file)
"""

LATEST_TARIFF_SNAPSHOT_SQL = "WITH " + LATEST_SNAPSHOT_CTE + " SELECT * FROM snap"

PREPARED_TARIFFS_SQL = "WITH " + PREPARED_TARIFFS_CTE + """
SELECT source_file, merchant_identifier, mcc_code, card_brand, product_category, start_date, end_date,
  fee_card_present, fee_card_not_present, join_key FROM prep
"""

REPAIR_MAPS_CTE = """
maps AS (
  SELECT transaction_id,
    COALESCE(MAX(CASE WHEN mcc_code <> '0' THEN mcc_code END), '0') AS mcc_fix,
    COALESCE(MAX(CASE WHEN transaction_origin <> '-' THEN transaction_origin END), '-') AS origin_fix,
    MAX(fee_percentage) AS fee_max
  FROM txn_fact GROUP BY transaction_id)
"""

FACT_REPAIR_MAPS_SQL = "WITH " + REPAIR_MAPS_CTE + " SELECT * FROM maps"

ATTRIBUTES_CTE = REPAIR_MAPS_CTE + """,
a0 AS (
  SELECT s.*, f.transaction_id, f.card_present_flag, f.mcc_code, f.transaction_origin AS fact_origin,
    m.mcc_fix, m.origin_fix, m.fee_max,
    COALESCE(starts_with(s.transaction_type, 'ANULACION'), false) AS rev,
    CASE WHEN s.card_brand = 'AMEX'
         THEN CASE WHEN s.issuer_name = '999999-BCO_GENERICO' THEN 'Internacional' ELSE 'Nacional' END
         ELSE f.transaction_origin END AS origin0
  FROM settlements s
  LEFT JOIN txn_fact f ON s.transaction_code = f.transaction_code
  LEFT JOIN maps m ON f.transaction_id = m.transaction_id),
a1 AS (
  SELECT *, CASE WHEN origin0 = '-' THEN origin_fix ELSE origin0 END AS origin,
    CASE WHEN rev THEN mcc_fix ELSE mcc_code END AS mcc_corr FROM a0),
attrs AS (
  SELECT transaction_code, settlement_date, CAST(transaction_date AS DATE) AS trx_date, merchant_id, store_id,
    transaction_type, card_brand, product_category, is_installment, gross_amount, commission_amount,
    CAST(variable_fee_rate * 100 AS DECIMAL(12,6)) AS applied_var_fee, fixed_fee_rate AS applied_fixed_fee,
    applied_exchange_rate, card_present_flag, mcc_corr AS mcc_code_corrected, origin AS transaction_origin,
    CASE WHEN origin = 'Internacional' THEN 'INTERNACIONAL' ELSE product_category END AS category,
    CASE WHEN rev AND variable_fee_rate <> 0 THEN fee_max END AS theoretical_fee_lookup,
    left(merchant_id, greatest(length(merchant_id) - 2, 0)) || '-' || mcc_corr || '-' || card_brand || '-'
      || CASE WHEN origin = 'Internacional' THEN 'INTERNACIONAL' ELSE product_category END AS join_key
  FROM a1)
"""

SETTLEMENT_FEE_ATTRIBUTES_SQL = "WITH " + ATTRIBUTES_CTE + " SELECT * FROM attrs"

SCOPE_PREDICATE = """(merchant_id IN ('76354120-7', '96812450-1', '77019384-2')
  OR (merchant_id = '99573210-6' AND store_id IN ('100001', '100002', '100003')))"""


def _applied_cte(name: str, period_filter: str, scope: str = SCOPE_PREDICATE) -> str:
    return f"""
{name} AS (
  SELECT card_present_flag, mcc_code_corrected, COUNT(DISTINCT transaction_code) AS trx_count,
    CAST(SUM(gross_amount) AS DECIMAL(28,2)) AS sales_volume,
    CAST(SUM(ROUND(commission_amount / 1.19, 0)) AS DECIMAL(28,0)) AS total_fee,
    applied_exchange_rate, merchant_id, trx_date, card_brand, transaction_origin, category, transaction_type,
    is_installment, applied_var_fee, applied_fixed_fee, theoretical_fee_lookup, join_key
  FROM attrs, (SELECT CAST(MAX(settlement_date) AS DATE) AS d FROM settlements) dd
  WHERE {period_filter} AND {scope}
  GROUP BY card_present_flag, mcc_code_corrected, applied_exchange_rate, merchant_id, trx_date, card_brand,
    transaction_origin, category, transaction_type, is_installment, applied_var_fee, applied_fixed_fee,
    theoretical_fee_lookup, join_key)
"""


DAY_FILTER = "CAST(settlement_date AS DATE) = dd.d"
MTD_FILTER = "CAST(settlement_date AS DATE) BETWEEN date_trunc('month', dd.d) AND dd.d"

APPLIED_FEES_DAY_SQL = "WITH " + ATTRIBUTES_CTE + "," + _applied_cte("applied", DAY_FILTER) + " SELECT * FROM applied"
APPLIED_FEES_MTD_SQL = "WITH " + ATTRIBUTES_CTE + "," + _applied_cte("applied", MTD_FILTER) + " SELECT * FROM applied"


def _discrepancy_cte(name: str, applied: str) -> str:
    return f"""
{name}_m AS (
  SELECT a.*, p.start_date, p.end_date, p.fee_card_present AS cp, p.fee_card_not_present AS cnp,
    COALESCE((a.card_present_flag = 'Si' AND a.applied_var_fee = p.fee_card_present)
          OR (a.card_present_flag = 'No' AND a.applied_var_fee = p.fee_card_not_present), false)
    OR COALESCE(a.theoretical_fee_lookup IS NOT NULL AND a.applied_var_fee = a.theoretical_fee_lookup, false) AS fee_comparison,
    CASE WHEN a.card_present_flag = 'Si' THEN p.fee_card_present ELSE p.fee_card_not_present END AS theoretical_fee
  FROM {applied} a JOIN prep p
    ON a.join_key = p.join_key AND p.start_date <= a.trx_date AND a.trx_date <= p.end_date),
{name} AS (
  SELECT merchant_id, mcc_code_corrected, card_brand, category, transaction_origin, transaction_type,
    card_present_flag, is_installment, trx_date, start_date, end_date, sales_volume, trx_count, total_fee,
    applied_var_fee AS applied_fee_var, applied_fixed_fee AS applied_fee_fixed, cp AS theoretical_fee_cp,
    cnp AS theoretical_fee_cnp, theoretical_fee_lookup, fee_comparison,
    CAST(CASE WHEN theoretical_fee_lookup IS NOT NULL THEN applied_var_fee - theoretical_fee_lookup
              ELSE applied_var_fee - theoretical_fee END AS DECIMAL(13,6)) AS fee_difference,
    theoretical_fee,
    CAST(CAST(CASE WHEN theoretical_fee_lookup IS NOT NULL THEN applied_var_fee - theoretical_fee_lookup
              ELSE applied_var_fee - theoretical_fee END AS DECIMAL(13,6)) * 0.01
         * CAST(sales_volume AS DECIMAL(22,2)) AS DECIMAL(38,10)) AS quantified_error,
    CASE WHEN mcc_code_corrected = '0' THEN 'Error 1: MCC en 0'
         WHEN applied_var_fee = 0 AND is_installment = 0 THEN 'Error 2: Tarifa en 0 sin cuotas'
         WHEN applied_var_fee = 0 AND is_installment = 1 THEN 'Error 3: Tarifa en 0 para Cuotas'
         WHEN applied_var_fee = 1 AND is_installment = 1 THEN 'Error 4: Cuotas con tarifa modificada'
         WHEN applied_var_fee > 1 AND is_installment = 1 THEN 'Error 5: Cuotas con tarifa internacional'
         ELSE 'No clasificados' END AS error_classification
  FROM {name}_m WHERE NOT fee_comparison)
"""


FEE_AUDIT_CTES = (
    "WITH " + PREPARED_TARIFFS_CTE + "," + ATTRIBUTES_CTE + ","
    + _applied_cte("applied_day", DAY_FILTER) + "," + _applied_cte("applied_mtd", MTD_FILTER) + ","
    + _discrepancy_cte("disc_day", "applied_day") + "," + _discrepancy_cte("disc_mtd", "applied_mtd")
)

FEE_DISCREPANCIES_DAY_SQL = FEE_AUDIT_CTES + " SELECT * FROM disc_day"
FEE_DISCREPANCIES_MTD_SQL = FEE_AUDIT_CTES + " SELECT * FROM disc_mtd"

FEE_AUDIT_REPORT_SQL = FEE_AUDIT_CTES + """,
d AS (SELECT error_classification, SUM(trx_count) AS t, SUM(sales_volume) AS s, SUM(quantified_error) AS e
      FROM disc_day GROUP BY 1),
m AS (SELECT error_classification, SUM(trx_count) AS t, SUM(sales_volume) AS s, SUM(quantified_error) AS e
      FROM disc_mtd GROUP BY 1),
j AS (
  SELECT COALESCE(d.error_classification, m.error_classification) AS error_classification,
    CAST(COALESCE(d.t, 0) AS BIGINT) AS affected_transactions, CAST(COALESCE(m.t, 0) AS BIGINT) AS affected_transactions_MTD,
    CAST(COALESCE(d.s, 0) AS DECIMAL(38,2)) AS affected_sales, CAST(COALESCE(m.s, 0) AS DECIMAL(38,2)) AS affected_sales_MTD,
    CAST(COALESCE(d.e, 0) AS DECIMAL(38,10)) AS total_quantified_error,
    CAST(COALESCE(m.e, 0) AS DECIMAL(38,10)) AS total_quantified_error_MTD
  FROM d FULL OUTER JOIN m ON d.error_classification = m.error_classification),
withtotal AS (
  SELECT *, 0 AS is_total FROM j
  UNION ALL
  SELECT 'TOTAL GENERAL', CAST(COALESCE(SUM(affected_transactions), 0) AS BIGINT),
    CAST(COALESCE(SUM(affected_transactions_MTD), 0) AS BIGINT),
    CAST(COALESCE(SUM(affected_sales), 0) AS DECIMAL(38,2)), CAST(COALESCE(SUM(affected_sales_MTD), 0) AS DECIMAL(38,2)),
    CAST(COALESCE(SUM(total_quantified_error), 0) AS DECIMAL(38,10)),
    CAST(COALESCE(SUM(total_quantified_error_MTD), 0) AS DECIMAL(38,10)), 1 FROM j)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY is_total, total_quantified_error DESC, error_classification) AS INTEGER) AS position,
  error_classification, affected_transactions, affected_transactions_MTD, affected_sales, affected_sales_MTD,
  total_quantified_error, total_quantified_error_MTD
FROM withtotal
"""

FEE_REPORT_DATE_RANGE_SQL = FEE_AUDIT_CTES + """
SELECT CASE WHEN (SELECT MIN(trx_date) FROM disc_mtd) IS NOT NULL THEN (SELECT MIN(trx_date) FROM disc_mtd)
            ELSE (SELECT MAX(trx_date) FROM disc_day) END AS date_from,
       CASE WHEN (SELECT MIN(trx_date) FROM disc_mtd) IS NOT NULL THEN (SELECT MAX(trx_date) FROM disc_mtd)
            ELSE (SELECT MAX(trx_date) FROM disc_day) END AS date_to
"""

FEE_DETAIL_EXPORT_SQL = FEE_AUDIT_CTES + """
SELECT 'diario' AS period, * FROM disc_day UNION ALL SELECT 'MTD' AS period, * FROM disc_mtd
"""

QUERIES = {
    "latest_tariff_snapshot": LATEST_TARIFF_SNAPSHOT_SQL,
    "prepared_tariffs": PREPARED_TARIFFS_SQL,
    "fact_repair_maps": FACT_REPAIR_MAPS_SQL,
    "settlement_fee_attributes": SETTLEMENT_FEE_ATTRIBUTES_SQL,
    "applied_fees_day": APPLIED_FEES_DAY_SQL,
    "applied_fees_mtd": APPLIED_FEES_MTD_SQL,
    "fee_discrepancies_day": FEE_DISCREPANCIES_DAY_SQL,
    "fee_discrepancies_mtd": FEE_DISCREPANCIES_MTD_SQL,
    "fee_audit_report": FEE_AUDIT_REPORT_SQL,
    "fee_report_date_range": FEE_REPORT_DATE_RANGE_SQL,
    "fee_detail_export": FEE_DETAIL_EXPORT_SQL,
}

# ---------------------------------------------------------------- history and analytics

ALL_SCOPE = "TRUE"


def _applied_history_cte(name: str, key_expr: str, key: str) -> str:
    return f"""
{name} AS (
  SELECT {key_expr} AS {key}, card_present_flag, mcc_code_corrected, COUNT(DISTINCT transaction_code) AS trx_count,
    CAST(SUM(gross_amount) AS DECIMAL(28,2)) AS sales_volume,
    CAST(SUM(ROUND(commission_amount / 1.19, 0)) AS DECIMAL(28,0)) AS total_fee,
    applied_exchange_rate, merchant_id, trx_date, card_brand, transaction_origin, category, transaction_type,
    is_installment, applied_var_fee, applied_fixed_fee, theoretical_fee_lookup, join_key
  FROM attrs
  GROUP BY ALL)
"""


def _discrepancy_history_cte(name: str, applied: str, key: str) -> str:
    inner = _discrepancy_cte(name, applied)
    return inner.replace("  SELECT merchant_id, mcc_code_corrected, card_brand,", f"  SELECT {key}, merchant_id, mcc_code_corrected, card_brand,")


HISTORY_CTES = (
    "WITH " + PREPARED_TARIFFS_CTE + "," + ATTRIBUTES_CTE + ","
    + _applied_history_cte("applied_hist", "CAST(settlement_date AS DATE)", "settlement_day") + ","
    + _discrepancy_history_cte("hist", "applied_hist", "settlement_day") + ","
    + _applied_history_cte("applied_month", "strftime(settlement_date, '%Y-%m')", "periodo") + ","
    + _discrepancy_history_cte("hist_month", "applied_month", "periodo") + ","
    + _applied_cte("applied_mtd_all", MTD_FILTER, ALL_SCOPE) + ","
    + _discrepancy_cte("mtd_all", "applied_mtd_all")
)

FEE_DISCREPANCIES_HISTORY_SQL = HISTORY_CTES + " SELECT * FROM hist"

_TOTALS = """COUNT(*) AS n_groups, CAST(COALESCE(SUM(trx_count), 0) AS BIGINT) AS affected_transactions,
  CAST(COALESCE(SUM(sales_volume), 0) AS DECIMAL(38,2)) AS affected_sales,
  CAST(COALESCE(SUM(quantified_error), 0) AS DECIMAL(38,10)) AS total_quantified_error"""

FEE_ERROR_BY_MERCHANT_MONTH_SQL = HISTORY_CTES + f"""
SELECT merchant_id, strftime(settlement_day, '%Y-%m') AS periodo, error_classification, {_TOTALS}
FROM hist GROUP BY 1, 2, 3
"""

FEE_ERROR_DAILY_TREND_SQL = HISTORY_CTES + f"""
SELECT settlement_day, error_classification, {_TOTALS} FROM hist GROUP BY 1, 2
"""

FEE_ERROR_BY_BRAND_CATEGORY_SQL = HISTORY_CTES + f"""
SELECT card_brand, category, card_present_flag, error_classification, {_TOTALS} FROM mtd_all GROUP BY 1, 2, 3, 4
"""

TOP_MERCHANTS_FEE_ERROR_MTD_SQL = HISTORY_CTES + """,
per AS (
  SELECT merchant_id, CAST(COALESCE(SUM(quantified_error), 0) AS DECIMAL(38,10)) AS total_quantified_error,
    CAST(COALESCE(SUM(sales_volume), 0) AS DECIMAL(38,2)) AS affected_sales, COUNT(*) AS n_groups
  FROM mtd_all GROUP BY 1),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY abs(total_quantified_error) DESC, merchant_id) AS INTEGER) AS rank, * FROM per)
SELECT * FROM r WHERE rank <= 20
"""

FEE_AUDIT_BY_MONTH_SQL = HISTORY_CTES + """,
c AS (
  SELECT periodo, error_classification, CAST(COALESCE(SUM(trx_count), 0) AS BIGINT) AS affected_transactions,
    CAST(COALESCE(SUM(sales_volume), 0) AS DECIMAL(38,2)) AS affected_sales,
    CAST(COALESCE(SUM(quantified_error), 0) AS DECIMAL(38,10)) AS total_quantified_error
  FROM hist_month GROUP BY 1, 2),
months AS (SELECT DISTINCT strftime(settlement_date, '%Y-%m') AS periodo FROM settlements)
SELECT * FROM c
UNION ALL
SELECT m.periodo, 'TOTAL GENERAL', CAST(COALESCE(SUM(c.affected_transactions), 0) AS BIGINT),
  CAST(COALESCE(SUM(c.affected_sales), 0) AS DECIMAL(38,2)), CAST(COALESCE(SUM(c.total_quantified_error), 0) AS DECIMAL(38,10))
FROM months m LEFT JOIN c ON m.periodo = c.periodo GROUP BY m.periodo
"""

MERCHANT_ERROR_STREAKS_SQL = HISTORY_CTES + """,
days AS (SELECT DISTINCT merchant_id, settlement_day FROM hist),
g AS (SELECT *, settlement_day - CAST(ROW_NUMBER() OVER (PARTITION BY merchant_id ORDER BY settlement_day) AS INTEGER) AS grp FROM days),
runs AS (SELECT merchant_id, MIN(settlement_day) AS streak_start, MAX(settlement_day) AS streak_end,
  CAST(COUNT(*) AS INTEGER) AS streak_days FROM g GROUP BY merchant_id, grp),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY merchant_id ORDER BY streak_days DESC, streak_start) AS rn,
  SUM(streak_days) OVER (PARTITION BY merchant_id) AS n_error_days FROM runs)
SELECT merchant_id, CAST(n_error_days AS BIGINT) AS n_error_days, streak_start, streak_end, streak_days FROM ranked WHERE rn = 1
"""

UNCOVERED_FEE_GROUPS_SQL = "WITH " + PREPARED_TARIFFS_CTE + "," + ATTRIBUTES_CTE + "," + _applied_cte("applied", MTD_FILTER) + """
SELECT a.*, CASE WHEN a.join_key IS NULL THEN 'no_join_key'
                 WHEN NOT EXISTS (SELECT 1 FROM prep p WHERE p.join_key = a.join_key) THEN 'no_tariff'
                 ELSE 'no_valid_version' END AS reason
FROM applied a
WHERE NOT EXISTS (SELECT 1 FROM prep p WHERE p.join_key = a.join_key AND p.start_date <= a.trx_date AND a.trx_date <= p.end_date)
"""

TARIFF_COVERAGE_BY_MERCHANT_SQL = "WITH " + PREPARED_TARIFFS_CTE + "," + ATTRIBUTES_CTE + "," + _applied_cte("applied", MTD_FILTER, ALL_SCOPE) + """,
f AS (SELECT a.merchant_id, a.sales_volume,
  EXISTS (SELECT 1 FROM prep p WHERE p.join_key = a.join_key AND p.start_date <= a.trx_date AND a.trx_date <= p.end_date) AS covered
  FROM applied a),
per AS (SELECT merchant_id, COUNT(*) AS n_groups, COUNT(*) FILTER (WHERE covered) AS n_covered_groups,
  CAST(COALESCE(SUM(sales_volume), 0) AS DECIMAL(38,2)) AS sales_volume,
  CAST(COALESCE(SUM(sales_volume) FILTER (WHERE covered), 0) AS DECIMAL(38,2)) AS covered_sales FROM f GROUP BY 1)
SELECT *, CASE WHEN sales_volume <> 0 THEN CAST(covered_sales AS DOUBLE) / CAST(sales_volume AS DOUBLE) END AS coverage_share FROM per
"""

QUERIES.update({
    "fee_discrepancies_history": FEE_DISCREPANCIES_HISTORY_SQL,
    "fee_error_by_merchant_month": FEE_ERROR_BY_MERCHANT_MONTH_SQL,
    "fee_error_daily_trend": FEE_ERROR_DAILY_TREND_SQL,
    "fee_error_by_brand_category": FEE_ERROR_BY_BRAND_CATEGORY_SQL,
    "top_merchants_fee_error_mtd": TOP_MERCHANTS_FEE_ERROR_MTD_SQL,
    "fee_audit_by_month": FEE_AUDIT_BY_MONTH_SQL,
    "merchant_error_streaks": MERCHANT_ERROR_STREAKS_SQL,
    "uncovered_fee_groups": UNCOVERED_FEE_GROUPS_SQL,
    "tariff_coverage_by_merchant": TARIFF_COVERAGE_BY_MERCHANT_SQL,
})


FEE_AUDIT_CTES_ALL = (
    "WITH " + PREPARED_TARIFFS_CTE + "," + ATTRIBUTES_CTE + ","
    + _applied_cte("applied_day", DAY_FILTER, ALL_SCOPE) + "," + _applied_cte("applied_mtd", MTD_FILTER, ALL_SCOPE) + ","
    + _discrepancy_cte("disc_day", "applied_day") + "," + _discrepancy_cte("disc_mtd", "applied_mtd")
)

FEE_AUDIT_REPORT_ALL_MERCHANTS_SQL = FEE_AUDIT_REPORT_SQL.replace(FEE_AUDIT_CTES, FEE_AUDIT_CTES_ALL)

QUERIES["fee_audit_report_all_merchants"] = FEE_AUDIT_REPORT_ALL_MERCHANTS_SQL

SETTLEMENT_FEE_CORRECTIONS_SQL = "WITH " + PREPARED_TARIFFS_CTE + "," + ATTRIBUTES_CTE.replace(
    "FROM settlements s", "FROM (SELECT *, ROW_NUMBER() OVER () AS row_number FROM (SELECT DISTINCT * FROM settlements)) s").replace(
    "SELECT transaction_code, settlement_date,", "SELECT row_number, transaction_code, settlement_date,") + """,
candidates AS (
  SELECT a.*, COALESCE(theoretical_fee_lookup, CASE WHEN card_present_flag = 'Si' THEN fee_card_present ELSE fee_card_not_present END) AS expected,
    COALESCE(card_present_flag = 'Si' AND applied_var_fee = fee_card_present, false)
    OR COALESCE(card_present_flag = 'No' AND applied_var_fee = fee_card_not_present, false)
    OR COALESCE(applied_var_fee = theoretical_fee_lookup, false) AS is_right
  FROM attrs a JOIN prep p ON a.join_key = p.join_key AND a.trx_date BETWEEN p.start_date AND p.end_date),
wrong AS (
  SELECT row_number, COUNT(DISTINCT expected) AS n_expected_fees, CASE WHEN COUNT(DISTINCT expected) = 1 THEN MAX(expected) END AS expected_fee
  FROM candidates GROUP BY row_number HAVING NOT bool_or(is_right))
SELECT transaction_code, settlement_date, trx_date, merchant_id, store_id, transaction_type, gross_amount, commission_amount,
  applied_var_fee AS applied_fee_var, n_expected_fees, expected_fee,
  CAST(applied_var_fee - expected_fee AS DECIMAL(13,6)) AS fee_difference,
  CAST(ROUND(CAST(applied_var_fee - expected_fee AS DECIMAL(13,6)) * gross_amount * 0.0119, 2) AS DECIMAL(38,2)) AS correction_amount
FROM wrong JOIN (SELECT DISTINCT ON (row_number) * FROM attrs) USING (row_number)
"""

QUERIES["settlement_fee_corrections"] = SETTLEMENT_FEE_CORRECTIONS_SQL

STORE_PREDICATE = "merchant_id = '99573210-6' AND store_id IN ('100001', '100002', '100003')"


def _by_store(cte: str) -> str:
    return cte.replace("merchant_id, trx_date", "merchant_id, store_id, trx_date").replace("SELECT merchant_id, mcc_code", "SELECT merchant_id, store_id, mcc_code")


FEE_AUDIT_REPORT_BY_STORE_SQL = (
    "WITH " + PREPARED_TARIFFS_CTE + "," + ATTRIBUTES_CTE + ","
    + _by_store(_applied_cte("applied_day", DAY_FILTER, STORE_PREDICATE)) + "," + _by_store(_applied_cte("applied_mtd", MTD_FILTER, STORE_PREDICATE)) + ","
    + _by_store(_discrepancy_cte("disc_day", "applied_day")) + "," + _by_store(_discrepancy_cte("disc_mtd", "applied_mtd")) + """,
rows AS (
  SELECT merchant_id, store_id, error_classification, trx_count AS t, 0 AS tm, sales_volume AS s, 0 AS sm, quantified_error AS e, 0 AS em FROM disc_day
  UNION ALL SELECT merchant_id, store_id, error_classification, 0, trx_count, 0, sales_volume, 0, quantified_error FROM disc_mtd),
labelled AS (
  SELECT * FROM rows UNION ALL SELECT * REPLACE ('TOTAL GENERAL' AS error_classification) FROM rows
  UNION ALL SELECT DISTINCT merchant_id, store_id, 'TOTAL GENERAL', 0, 0, 0, 0, 0, 0 FROM applied_mtd),
summed AS (
  SELECT merchant_id, store_id, error_classification, SUM(t)::BIGINT AS affected_transactions, SUM(tm)::BIGINT AS affected_transactions_MTD,
    COALESCE(SUM(s), 0)::DECIMAL(38,2) AS affected_sales, COALESCE(SUM(sm), 0)::DECIMAL(38,2) AS affected_sales_MTD,
    COALESCE(SUM(e), 0)::DECIMAL(38,10) AS total_quantified_error, COALESCE(SUM(em), 0)::DECIMAL(38,10) AS total_quantified_error_MTD
  FROM labelled GROUP BY ALL)
SELECT ROW_NUMBER() OVER (ORDER BY store_id, error_classification = 'TOTAL GENERAL', total_quantified_error DESC, error_classification)::INTEGER AS position, *
FROM summed
""")

_NEWEST_TWO = """
ranked AS (
  SELECT source_file, ROW_NUMBER() OVER (ORDER BY MAX(file_modified) DESC, source_file) AS place
  FROM tariffs WHERE lower(source_file) LIKE '%.csv' GROUP BY source_file)
"""


def _impact_of(side: str, place: int) -> str:
    prepared = PREPARED_TARIFFS_CTE.removeprefix(LATEST_SNAPSHOT_CTE).replace("prep AS", f"prep_{side} AS").replace(
        "JOIN snap s", f"JOIN (SELECT * FROM ranked WHERE place = {place}) s")
    return prepared + "," + _discrepancy_cte(side, "applied").replace("JOIN prep p", f"JOIN prep_{side} p")


TARIFF_CHANGE_IMPACT_SQL = "WITH " + ATTRIBUTES_CTE + "," + _applied_cte("applied", MTD_FILTER, ALL_SCOPE) + "," + _NEWEST_TWO + _impact_of(
    "newest", 1) + _impact_of("previous", 2) + """,
sides AS (
  SELECT merchant_id, 0 AS fp, 1 AS fn, 0 AS ep, quantified_error AS en, 0 AS up, 0 AS un FROM newest
  UNION ALL SELECT merchant_id, 1, 0, quantified_error, 0, 0, 0 FROM previous
  UNION ALL SELECT merchant_id, 0, 0, 0, 0,
    CAST(NOT EXISTS (SELECT 1 FROM prep_previous p WHERE p.join_key = a.join_key AND a.trx_date BETWEEN p.start_date AND p.end_date) AS INTEGER),
    CAST(NOT EXISTS (SELECT 1 FROM prep_newest p WHERE p.join_key = a.join_key AND a.trx_date BETWEEN p.start_date AND p.end_date) AS INTEGER)
  FROM applied a)
SELECT merchant_id, SUM(fp)::BIGINT AS findings_previous, SUM(fn)::BIGINT AS findings_newest,
  COALESCE(SUM(ep), 0)::DECIMAL(38,10) AS error_previous, COALESCE(SUM(en), 0)::DECIMAL(38,10) AS error_newest,
  (COALESCE(SUM(en), 0) - COALESCE(SUM(ep), 0))::DECIMAL(38,10) AS error_change,
  SUM(up)::BIGINT AS uncovered_previous, SUM(un)::BIGINT AS uncovered_newest
FROM sides WHERE (SELECT COUNT(*) FROM ranked) > 1 GROUP BY merchant_id
"""

QUERIES["fee_audit_report_by_store"] = FEE_AUDIT_REPORT_BY_STORE_SQL
QUERIES["tariff_change_impact"] = TARIFF_CHANGE_IMPACT_SQL

_SAME = {
    "mcc": "p.mcc_code = f.mcc_code_corrected", "brand": "p.card_brand = f.card_brand", "category": "p.product_category = f.category",
    "period": "COALESCE(f.trx_date BETWEEN p.start_date AND p.end_date, false)",
}


def _cause(name: str, fee: str = "right_fee", newest: bool = True) -> str:
    """Findings whose fee a tariff line holds that is the same but for ``name``."""
    same = " AND ".join(f"NOT ({cond})" if thing == name else cond for thing, cond in _SAME.items())
    right = "CASE WHEN f.card_present_flag = 'Si' THEN p.fee_card_present ELSE p.fee_card_not_present END"
    other = "CASE WHEN f.card_present_flag = 'Si' THEN p.fee_card_not_present ELSE p.fee_card_present END"
    return f"""SELECT f.fid, '{name}' AS cause FROM f JOIN every_file p ON p.merchant_identifier = f.merchant AND {same}
      AND f.applied_fee_var = {right if fee == "right_fee" else other}
      AND {"" if newest else "NOT "} p.source_file = (SELECT source_file FROM snap)
      GROUP BY f.fid HAVING COUNT(*) > {"MAX(CASE WHEN f.theoretical_fee = f.applied_fee_var THEN 1 ELSE 0 END)" if name == "overlap" else 0}"""


FEE_ERROR_CAUSES_SQL = (
    "WITH " + PREPARED_TARIFFS_CTE + "," + ATTRIBUTES_CTE + "," + _applied_cte("applied", MTD_FILTER, ALL_SCOPE) + ","
    + _discrepancy_cte("disc", "applied") + PREPARED_TARIFFS_CTE.removeprefix(LATEST_SNAPSHOT_CTE).replace(
        "prep AS", "every_file AS").replace("JOIN snap s ON t.source_file = s.source_file", "WHERE lower(t.source_file) LIKE '%.csv'")
    + """,
f AS (SELECT *, row_number() OVER () AS fid, left(merchant_id, greatest(length(merchant_id) - 2, 0)) AS merchant FROM disc),
c AS (""" + " UNION ALL ".join([_cause("presence", "other_fee"), *map(_cause, _SAME), _cause("old_file", newest=False), _cause("overlap")])
    + """)
SELECT merchant_id, error_classification, COALESCE(cause, 'unexplained') AS cause, COUNT(*) AS n_findings,
  CAST(COALESCE(SUM(sales_volume), 0) AS DECIMAL(38,2)) AS affected_sales,
  CAST(COALESCE(SUM(quantified_error), 0) AS DECIMAL(38,10)) AS total_quantified_error
FROM f LEFT JOIN c ON f.fid = c.fid GROUP BY ALL
""")

QUERIES["fee_error_causes"] = FEE_ERROR_CAUSES_SQL
