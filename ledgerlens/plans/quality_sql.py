"""DuckDB SQL stating what the data-quality findings return."""

from ledgerlens.plans.fees_sql import PREPARED_TARIFFS_CTE

TARIFF_ROW_QUARANTINE_SQL = "WITH " + PREPARED_TARIFFS_CTE + """,
q AS (SELECT merchant_identifier, mcc_code, card_brand, product_category, start_date_text, end_date_text,
  fee_card_present, fee_card_not_present,
  CASE WHEN join_key IS NULL THEN 'missing_key_part' WHEN start_date IS NULL THEN 'bad_start_date'
       WHEN end_date IS NULL THEN 'bad_end_date' WHEN start_date > end_date THEN 'start_after_end'
       WHEN fee_card_present IS NULL OR fee_card_not_present IS NULL THEN 'missing_fee' END AS reason
  FROM prep)
SELECT * FROM q WHERE reason IS NOT NULL
"""

OVERLAPPING_TARIFF_VERSIONS_SQL = "WITH " + PREPARED_TARIFFS_CTE + """,
r AS (SELECT join_key, start_date, end_date, ROW_NUMBER() OVER () AS rid FROM prep
      WHERE join_key IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL),
pairs AS (SELECT a.join_key, COUNT(*) AS n_overlapping_pairs FROM r a JOIN r b
  ON a.join_key = b.join_key AND a.rid < b.rid AND a.start_date <= b.end_date AND b.start_date <= a.end_date
  AND a.start_date <= a.end_date AND b.start_date <= b.end_date GROUP BY 1),
days AS (SELECT join_key, d FROM (SELECT join_key, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS d
  FROM r WHERE start_date <= end_date) GROUP BY join_key, d HAVING COUNT(*) >= 2),
span AS (SELECT join_key, CAST(MIN(d) AS DATE) AS first_overlap_day, CAST(MAX(d) AS DATE) AS last_overlap_day FROM days GROUP BY 1),
n AS (SELECT join_key, COUNT(*) AS n_rows FROM r GROUP BY 1)
SELECT p.join_key, n.n_rows, p.n_overlapping_pairs, s.first_overlap_day, s.last_overlap_day
FROM pairs p JOIN n ON p.join_key = n.join_key LEFT JOIN span s ON p.join_key = s.join_key
"""

TARIFF_SNAPSHOT_DIFF_SQL = """
WITH c AS (SELECT source_file, MAX(file_modified) AS fm FROM tariffs WHERE lower(source_file) LIKE '%.csv' GROUP BY 1),
o AS (SELECT source_file, ROW_NUMBER() OVER (ORDER BY fm DESC, source_file) AS rn FROM c),
cnt AS (SELECT merchant_identifier, mcc_code, card_brand, product_category, start_date, end_date,
  fee_card_present, fee_card_not_present,
  COUNT(*) FILTER (WHERE o.rn = 2) AS old_count, COUNT(*) FILTER (WHERE o.rn = 1) AS new_count
  FROM tariffs t JOIN o ON t.source_file = o.source_file WHERE o.rn <= 2 AND (SELECT COUNT(*) FROM o) >= 2
  GROUP BY ALL)
SELECT *, CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'removed' ELSE 'count_changed' END AS status
FROM cnt WHERE old_count <> new_count
"""

FACT_CODE_CONFLICTS_SQL = """
WITH d AS (SELECT transaction_code, COUNT(*) AS n FROM (SELECT DISTINCT * FROM txn_fact) GROUP BY 1)
SELECT f.transaction_code, COUNT(*) AS n_rows, ANY_VALUE(d.n) AS n_distinct_rows,
  COUNT(DISTINCT f.transaction_id) AS n_transaction_ids, ANY_VALUE(d.n) > 1 AS values_disagree
FROM txn_fact f JOIN d ON f.transaction_code = d.transaction_code GROUP BY f.transaction_code HAVING COUNT(*) > 1
"""

DISTINCT_SETTLEMENTS_SQL = "SELECT DISTINCT * FROM settlements"

REPEATED_SETTLEMENTS_SQL = "SELECT *, COUNT(*) AS copies FROM settlements GROUP BY ALL HAVING COUNT(*) >= 2"

SETTLEMENTS_WITHOUT_FACT_SQL = """
SELECT merchant_id, CAST(settlement_date AS DATE) AS settlement_day, COUNT(*) AS n_rows,
  COUNT(DISTINCT transaction_code) AS n_codes, CAST(SUM(gross_amount) AS DECIMAL(38,2)) AS gross_amount
FROM settlements s WHERE NOT EXISTS (SELECT 1 FROM txn_fact f WHERE f.transaction_code = s.transaction_code)
GROUP BY 1, 2
"""

SETTLEMENT_LAG_PROFILE_SQL = """
WITH r AS (SELECT CAST(settlement_date AS DATE) AS sd, CAST(transaction_date AS DATE) AS td,
  CAST(settlement_date AS DATE) - CAST(transaction_date AS DATE) AS lag FROM settlements)
SELECT sd AS settlement_day, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE lag = 0) AS n_lag_0,
  COUNT(*) FILTER (WHERE lag = 1) AS n_lag_1, COUNT(*) FILTER (WHERE lag = 2) AS n_lag_2,
  COUNT(*) FILTER (WHERE lag BETWEEN 3 AND 7) AS n_lag_3_7, COUNT(*) FILTER (WHERE lag > 7) AS n_lag_over_7,
  COUNT(*) FILTER (WHERE lag < 0) AS n_lag_negative, COUNT(*) FILTER (WHERE td IS NULL) AS n_lag_unknown,
  COUNT(*) FILTER (WHERE date_trunc('month', td) < date_trunc('month', sd)) AS n_prior_month
FROM r GROUP BY 1
"""

MERCHANT_DAILY_TOTALS_SQL = """
SELECT merchant_id, CAST(settlement_date AS DATE) AS settlement_day, COUNT(*) AS n_rows,
  COUNT(DISTINCT transaction_code) AS n_codes, CAST(SUM(gross_amount) AS DECIMAL(38,2)) AS gross_amount,
  CAST(SUM(commission_amount) AS DECIMAL(38,2)) AS commission_amount,
  COUNT(*) FILTER (WHERE starts_with(transaction_type, 'ANULACION')) AS n_reversals
FROM settlements GROUP BY 1, 2
"""

SALES_COST_JOIN_AUDIT_SQL = """
WITH h AS (SELECT id, COUNT(*) AS h FROM liquidaciones GROUP BY 1),
c AS (SELECT c.*, h.h FROM costos_marcas c LEFT JOIN h ON c.id = h.id WHERE c.fecha_tx >= TIMESTAMP '2025-01-01 00:00:00')
SELECT strftime(fecha_tx, '%Y-%m') AS periodo, COUNT(*) AS n_cost_rows, COUNT(*) FILTER (WHERE h IS NULL) AS n_unmatched,
  CAST(COALESCE(SUM(h), 0) AS BIGINT) AS n_joined, COUNT(*) FILTER (WHERE tx_codigo IS NULL) AS n_null_code
FROM c GROUP BY 1
"""

TARGET_ID_CONFLICTS_SQL = """
WITH d AS (SELECT id, COUNT(*) AS n_rows, COUNT(DISTINCT objetivo) AS n_distinct_values, MIN(objetivo) AS min_objetivo,
  MAX(objetivo) AS max_objetivo FROM objetivos GROUP BY 1 HAVING COUNT(*) > 1),
m AS (SELECT id, COUNT(*) AS n FROM transacciones GROUP BY 1)
SELECT d.*, CAST(COALESCE(m.n, 0) AS BIGINT) AS n_movements FROM d LEFT JOIN m ON d.id = m.id
"""

TARGET_COVERAGE_DAILY_SQL = """
SELECT t.id_comercio, CAST(t.fecha_tx AS DATE) AS dia, COUNT(*) AS n_rows,
  COUNT(*) FILTER (WHERE o.objetivo IS NULL) AS n_missing, COUNT(*) FILTER (WHERE o.objetivo < 1) AS n_below,
  COUNT(*) FILTER (WHERE o.objetivo >= 1) AS n_ok
FROM transacciones t LEFT JOIN objetivos o ON t.id = o.id GROUP BY 1, 2
"""

WATCHLIST_NOT_SEGMENTED_SQL = """
SELECT rut_comercio, COUNT(*) AS listed_times,
  EXISTS (SELECT 1 FROM segmentacion s WHERE s.rut_comercio = regexp_replace(l.rut_comercio, '^\\s+|\\s+$', '', 'g')) AS matches_after_trim
FROM lista_comercios l WHERE rut_comercio NOT IN (SELECT rut_comercio FROM segmentacion)
GROUP BY rut_comercio
"""

MERCHANT_CLASS_CONFLICTS_SQL = """
SELECT rut_comercio, COUNT(*) AS n_rows, COUNT(DISTINCT clasificacion_final) AS n_classes,
  array_to_string(list_sort(list_distinct(list(clasificacion_final))), ' | ') AS classes
FROM segmentacion GROUP BY 1 HAVING COUNT(DISTINCT clasificacion_final) >= 2
"""

INVALID_TARGETS_ALL_MERCHANTS_SQL = """
WITH r AS (
  SELECT t.id_comercio, strftime(t.fecha_tx, '%Y-%m-%d') AS periodo, o.objetivo, t.codigo_tx
  FROM transacciones t LEFT JOIN objetivos o ON t.id = o.id
  WHERE t.tipo_tx IS NOT NULL
    AND t.tipo_tx NOT IN ('ANULACION_TIPO_A', 'ANULACION_TIPO_B', 'REVERSA_TIPO_C', 'CONTRACARGO_TIPO_A', 'CONTRACARGO_TIPO_B')
    AND (o.objetivo IS NULL OR o.objetivo < 1))
SELECT id_comercio, periodo, CAST(SUM(objetivo) AS DECIMAL(38,4)) AS objetivo, COUNT(codigo_tx) AS cantidad_tx,
  CASE WHEN SUM(objetivo) IS NULL THEN 'null' ELSE 'below' END AS section
FROM r GROUP BY 1, 2
"""

ORPHAN_REVERSALS_SQL = """
WITH per AS (SELECT transaction_id, COUNT(DISTINCT transaction_code) AS nc,
  bool_or(COALESCE(mcc_code IS NOT NULL AND mcc_code <> '0', false)) AS known FROM txn_fact GROUP BY 1),
r AS (SELECT s.transaction_code, f.transaction_id, s.merchant_id, s.settlement_date, per.known
  FROM settlements s JOIN txn_fact f ON s.transaction_code = f.transaction_code
  JOIN per ON per.transaction_id = f.transaction_id
  WHERE starts_with(s.transaction_type, 'ANULACION') AND per.nc = 1)
SELECT transaction_code, transaction_id, arg_min(merchant_id, (settlement_date, merchant_id)) AS merchant_id,
  MIN(settlement_date) AS settlement_date, ANY_VALUE(known) AS mcc_code_known
FROM r GROUP BY 1, 2
"""

QUERIES = {
    "tariff_row_quarantine": TARIFF_ROW_QUARANTINE_SQL,
    "overlapping_tariff_versions": OVERLAPPING_TARIFF_VERSIONS_SQL,
    "tariff_snapshot_diff": TARIFF_SNAPSHOT_DIFF_SQL,
    "fact_code_conflicts": FACT_CODE_CONFLICTS_SQL,
    "repeated_settlements": REPEATED_SETTLEMENTS_SQL,
    "settlements_without_fact": SETTLEMENTS_WITHOUT_FACT_SQL,
    "settlement_lag_profile": SETTLEMENT_LAG_PROFILE_SQL,
    "merchant_daily_totals": MERCHANT_DAILY_TOTALS_SQL,
    "sales_cost_join_audit": SALES_COST_JOIN_AUDIT_SQL,
    "target_id_conflicts": TARGET_ID_CONFLICTS_SQL,
    "target_coverage_daily": TARGET_COVERAGE_DAILY_SQL,
    "watchlist_not_segmented": WATCHLIST_NOT_SEGMENTED_SQL,
    "merchant_class_conflicts": MERCHANT_CLASS_CONFLICTS_SQL,
    "invalid_targets_all_merchants": INVALID_TARGETS_ALL_MERCHANTS_SQL,
    "orphan_reversals": ORPHAN_REVERSALS_SQL,
}

EXPIRING_TARIFF_KEYS_SQL = "WITH " + PREPARED_TARIFFS_CTE + """,
v AS (SELECT join_key, MAX(end_date) AS last_end_date, COUNT(*) AS n_versions FROM prep
      WHERE join_key IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
      GROUP BY 1)
SELECT *, CAST(last_end_date - (SELECT CAST(MAX(settlement_date) AS DATE) FROM settlements) AS INTEGER) AS days_left
FROM v WHERE last_end_date - (SELECT CAST(MAX(settlement_date) AS DATE) FROM settlements) <= 30
"""

QUERIES["expiring_tariff_keys"] = EXPIRING_TARIFF_KEYS_SQL

CHARGEBACK_RATIO_BY_MERCHANT_MONTH_SQL = """
WITH a AS (
  SELECT merchant_id, strftime(settlement_date, '%Y-%m') AS periodo,
    COUNT(*) FILTER (WHERE transaction_type IN ('VENTA', 'VENTA_PROPINA')) AS n_sales,
    CAST(COALESCE(SUM(gross_amount) FILTER (WHERE transaction_type IN ('VENTA', 'VENTA_PROPINA')), 0) AS DECIMAL(38,2)) AS sales_volume,
    COUNT(*) FILTER (WHERE transaction_type = 'CONTRACARGO') AS n_chargebacks,
    CAST(COALESCE(SUM(abs(gross_amount)) FILTER (WHERE transaction_type = 'CONTRACARGO'), 0) AS DECIMAL(38,2)) AS chargeback_volume,
    COUNT(*) FILTER (WHERE starts_with(transaction_type, 'ANULACION')) AS n_reversals,
    CAST(COALESCE(SUM(abs(gross_amount)) FILTER (WHERE starts_with(transaction_type, 'ANULACION')), 0) AS DECIMAL(38,2)) AS reversal_volume
  FROM settlements GROUP BY 1, 2)
SELECT *, CASE WHEN n_sales > 0 THEN n_chargebacks / n_sales END AS chargeback_ratio,
  CASE WHEN sales_volume <> 0 THEN CAST(chargeback_volume AS DOUBLE) / CAST(sales_volume AS DOUBLE) END AS chargeback_volume_ratio
FROM a
"""

QUERIES["chargeback_ratio_by_merchant_month"] = CHARGEBACK_RATIO_BY_MERCHANT_MONTH_SQL

MERCHANT_REGISTER_SQL = "WITH " + PREPARED_TARIFFS_CTE + """,
ids AS (
  SELECT 'settlement' AS feed, merchant_id AS id FROM settlements UNION ALL SELECT 'movement', id_comercio FROM transacciones
  UNION ALL SELECT 'segment', rut_comercio FROM segmentacion UNION ALL SELECT 'listed', rut_comercio FROM lista_comercios
  UNION ALL SELECT 'tariff', merchant_identifier FROM prep)
SELECT ltrim(regexp_replace(split_part(id, '-', 1), '[^0-9]', '', 'g'), '0') AS tax_number,
  COUNT(*) FILTER (feed = 'settlement') AS n_settlements, COUNT(*) FILTER (feed = 'movement') AS n_movements,
  COUNT(*) FILTER (feed = 'segment') AS n_segments, COUNT(*) FILTER (feed = 'listed') AS n_listed,
  COUNT(*) FILTER (feed = 'tariff') AS n_tariffs, COUNT(DISTINCT id) FILTER (feed <> 'tariff') AS n_spellings,
  COUNT(DISTINCT upper(trim(id[instr(id, '-') + 1:]))) FILTER (feed <> 'tariff' AND contains(id, '-')) AS n_check_digits,
  COUNT(*) FILTER (feed = 'settlement' AND left(id, greatest(length(id) - 2, 0)) NOT IN (
    SELECT merchant_identifier FROM prep WHERE merchant_identifier IS NOT NULL)) AS n_unreachable
FROM ids GROUP BY 1
"""

QUERIES["merchant_register"] = MERCHANT_REGISTER_SQL

OVER_REVERSED_TRANSACTIONS_SQL = """
WITH s AS (
  SELECT f.transaction_id, trim(merchant_id) AS merchant_id, CAST(settlement_date AS DATE) AS day, gross_amount AS amount
  FROM (SELECT DISTINCT * FROM settlements) JOIN (SELECT DISTINCT transaction_code, transaction_id FROM txn_fact) f USING (transaction_code)),
t AS (
  SELECT transaction_id, MIN(merchant_id) AS merchant_id, CAST(SUM(greatest(amount, 0)) AS DECIMAL(38,2)) AS sold_amount,
    CAST(SUM(greatest(-amount, 0)) AS DECIMAL(38,2)) AS returned_amount FROM s GROUP BY 1),
balance AS (
  SELECT DISTINCT transaction_id, day, SUM(amount) OVER (PARTITION BY transaction_id ORDER BY day) AS left_over FROM s)
SELECT *, CAST(returned_amount - sold_amount AS DECIMAL(38,2)) AS excess_amount, (
  SELECT MIN(b.day) FROM balance b WHERE b.transaction_id = t.transaction_id AND b.day > COALESCE((
    SELECT MAX(g.day) FROM balance g WHERE g.transaction_id = t.transaction_id AND g.left_over >= 0), DATE '0001-01-01')) AS exceeded_since
FROM t WHERE sold_amount > 0 AND returned_amount > sold_amount
"""

QUERIES["over_reversed_transactions"] = OVER_REVERSED_TRANSACTIONS_SQL
