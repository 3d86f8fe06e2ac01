"""DuckDB SQL stating what the target, segmentation and export checks return."""

INVALID_TARGETS_SQL = """
WITH r AS (
  SELECT t.id_comercio, strftime(t.fecha_tx, '%Y-%m-%d') AS periodo, o.objetivo, t.codigo_tx
  FROM transacciones t LEFT JOIN objetivos o ON t.id = o.id
  WHERE t.id_comercio IN ('76354120-7', '96812450-1', '77019384-2', '99573210-6', '76880015-4')
    AND t.tipo_tx IS NOT NULL
    AND t.tipo_tx NOT IN ('ANULACION_TIPO_A', 'ANULACION_TIPO_B', 'REVERSA_TIPO_C', 'CONTRACARGO_TIPO_A', 'CONTRACARGO_TIPO_B')
    AND t.fecha_tx >= TIMESTAMP '2025-06-01 00:00:00' AND t.fecha_tx < TIMESTAMP '2025-06-21 00:00:00'
    AND (o.objetivo IS NULL OR o.objetivo < 1)),
g AS (
  SELECT id_comercio, periodo, CAST(SUM(objetivo) AS DECIMAL(38,4)) AS objetivo, COUNT(codigo_tx) AS cantidad_tx
  FROM r GROUP BY 1, 2)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY periodo, id_comercio) AS INTEGER) AS position, id_comercio, periodo, objetivo,
  cantidad_tx, CASE WHEN objetivo IS NULL THEN 'null' ELSE 'below' END AS section
FROM g
"""

MISCLASSIFIED_MERCHANTS_SQL = """
WITH d AS (
  SELECT DISTINCT rut_comercio, clasificacion_final, ceco_final, segmentacion_final, segmentacion_final_general
  FROM segmentacion
  WHERE rut_comercio IN (SELECT rut_comercio FROM lista_comercios)
    AND clasificacion_final <> 'Grandes Comercios')
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rut_comercio NULLS LAST, clasificacion_final NULLS LAST, ceco_final NULLS LAST,
    segmentacion_final NULLS LAST, segmentacion_final_general NULLS LAST) AS INTEGER) AS position,
  *, 'Grandes Comercios' AS expected_clasificacion, CAST(0 AS INTEGER) AS expected_ceco,
  'SEGMENTO X' AS expected_segmentacion, 'GENERAL' AS expected_segmentacion_general
FROM d
"""

PERIOD_COLUMN_AUDIT_SQL = """
WITH rules(token, expected_count, expected_week) AS (
  VALUES ('52', 52, 26), ('Semestre', 24, 26), ('12', 12, 26), ('Ult. 3', 3, 26), ('Ult. 4', 4, 26),
         ('Ult. 5', 5, 26), ('-1', 1, 25), ('-2', 1, 24), ('-3', 1, 23), ('YTD', 26, 26), ('Ult. año (n) v', 1, 26)),
cols AS (SELECT DISTINCT export_id, column_name FROM export_cells WHERE contains(column_name, 'SUMA')),
act AS (
  SELECT export_id, column_name, semana,
    ROW_NUMBER() OVER (PARTITION BY export_id, column_name ORDER BY row_idx) AS rk,
    COUNT(*) OVER (PARTITION BY export_id, column_name) AS n
  FROM export_cells WHERE contains(column_name, 'SUMA') AND (value IS NULL OR value <> 0)),
cnt AS (SELECT DISTINCT export_id, column_name, n FROM act)
SELECT c.export_id, c.column_name, r.token, CAST(r.expected_count AS INTEGER) AS expected_count,
  CAST(COALESCE(cnt.n, 0) AS BIGINT) AS active_count, COALESCE(cnt.n, 0) = r.expected_count AS count_ok,
  CAST(r.expected_week AS INTEGER) AS expected_week, CAST(a.semana AS INTEGER) AS nth_week,
  a.semana = r.expected_week AS week_ok
FROM cols c JOIN rules r ON contains(c.column_name, r.token)
LEFT JOIN cnt ON cnt.export_id = c.export_id AND cnt.column_name = c.column_name
LEFT JOIN act a ON a.export_id = c.export_id AND a.column_name = c.column_name AND a.rk = r.expected_count
"""

EXPORT_FAILURE_SUMMARY_SQL = "WITH audit AS (" + PERIOD_COLUMN_AUDIT_SQL + """)
SELECT token, COUNT(*) AS n_columns, COUNT(*) FILTER (WHERE NOT count_ok) AS n_count_fail,
  COUNT(*) FILTER (WHERE NOT week_ok) AS n_week_fail, COUNT(*) FILTER (WHERE week_ok IS NULL) AS n_week_unknown,
  COUNT(DISTINCT CASE WHEN NOT count_ok OR week_ok = false THEN export_id END) AS n_exports_failing
FROM audit GROUP BY token
"""

QUERIES = {
    "invalid_targets": INVALID_TARGETS_SQL,
    "misclassified_merchants": MISCLASSIFIED_MERCHANTS_SQL,
    "period_column_audit": PERIOD_COLUMN_AUDIT_SQL,
    "export_failure_summary": EXPORT_FAILURE_SUMMARY_SQL,
}


def _alert_outbox_sql() -> str:
    from ledgerlens.plans.costs_sql import COST_CTES
    from ledgerlens.plans.fees_sql import FEE_AUDIT_CTES

    fee = FEE_AUDIT_CTES + """,
    run AS (SELECT CAST(MAX(settlement_date) AS DATE) AS run_date FROM settlements)
    SELECT run.run_date, 'fee_validation' AS check_name, 'day' AS section, (SELECT COUNT(*) FROM disc_day) AS n_findings FROM run
    UNION ALL
    SELECT run.run_date, 'fee_validation', 'mtd', (SELECT COUNT(*) FROM disc_mtd) FROM run"""
    recon = "WITH " + COST_CTES + """
    SELECT (SELECT CAST(MAX(settlement_date) AS DATE) FROM settlements) AS run_date, 'source_reconciliation' AS check_name,
      'all' AS section, COUNT(*) AS n_findings FROM control WHERE diferencia_trx <> 0 HAVING COUNT(*) > 0"""
    targets = "WITH it AS (" + INVALID_TARGETS_SQL + """)
    SELECT (SELECT CAST(MAX(settlement_date) AS DATE) FROM settlements) AS run_date, 'invalid_targets' AS check_name,
      section, COUNT(*) AS n_findings FROM it GROUP BY section"""
    classes = "WITH mm AS (" + MISCLASSIFIED_MERCHANTS_SQL + """)
    SELECT (SELECT CAST(MAX(settlement_date) AS DATE) FROM settlements) AS run_date, 'misclassified_merchants' AS check_name,
      'all' AS section, COUNT(*) AS n_findings FROM mm HAVING COUNT(*) > 0"""
    return "\nUNION ALL\n".join(f"SELECT * FROM ({q})" for q in (fee, recon, targets, classes))


ALERT_OUTBOX_SQL = _alert_outbox_sql()

QUERIES["alert_outbox"] = ALERT_OUTBOX_SQL
