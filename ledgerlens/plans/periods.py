"""Period-column audit of BI exports.

Each measure column of an export (header containing ``SUMA``) names a period
through tokens in its header. A column is right when the number of active
weeks equals the token's count and the N-th active week, in sheet order, is
the expected week. A blank cell counts as active.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType
from pyspark.sql.window import Window

# Period tokens: (token, number of active weeks, offset of the expected end week from W).
PERIOD_RULES = (
    ("52", 52, 0),
    ("Semestre", 24, 0),
    ("12", 12, 0),
    ("Ult. 3", 3, 0),
    ("Ult. 4", 4, 0),
    ("Ult. 5", 5, 0),
    ("-1", 1, -1),
    ("-2", 1, -2),
    ("-3", 1, -3),
    ("YTD", None, 0),
    ("Ult. año (n) v", 1, 0),
)

RULE_SCHEMA = StructType(
    [
        StructField("token", StringType(), False),
        StructField("expected_count", IntegerType(), False),
        StructField("expected_week", IntegerType(), False),
    ]
)


def period_rules(spark: SparkSession, week: int, rules: Sequence[tuple] = PERIOD_RULES) -> DataFrame:
    """Rule table for week ``week``: YTD expects ``week`` active weeks."""
    rows = [(t, week if n is None else n, week + k) for t, n, k in rules]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def audit_period_columns(cells: DataFrame, week: int = 26, marker: str = "SUMA",
                         rules: DataFrame | None = None) -> DataFrame:
    """Count and end-week verdict per export, measure column and matching token.

    The rule table (eleven rows) is broadcast into a substring theta join.
    Only the active cells are then numbered within their (export, column,
    token) group, so each window partition holds one column's weeks.
    """
    spark = cells.sparkSession
    if rules is None:
        rules = period_rules(spark, week)
    measures = cells.where(F.col("column_name").contains(marker))
    columns = measures.select("export_id", "column_name").distinct()
    pairs = columns.join(F.broadcast(rules), F.col("column_name").contains(F.col("token")))
    active = measures.where(F.col("value").isNull() | (F.col("value") != 0)).select(
        "export_id", "column_name", "row_idx", "semana"
    )
    w = Window.partitionBy("export_id", "column_name").orderBy("row_idx")
    ranked = active.withColumn("_rank", F.row_number().over(w))
    counts = active.groupBy("export_id", "column_name").agg(F.count(F.lit(1)).alias("active_count"))
    nth = pairs.join(
        ranked.select("export_id", "column_name", F.col("_rank").alias("expected_count"), F.col("semana").alias("nth_week")),
        ["export_id", "column_name", "expected_count"],
        "left",
    )
    out = nth.join(counts, ["export_id", "column_name"], "left").select(
        "export_id",
        "column_name",
        "token",
        "expected_count",
        F.coalesce(F.col("active_count"), F.lit(0)).cast("bigint").alias("active_count"),
        (F.coalesce(F.col("active_count"), F.lit(0)) == F.col("expected_count")).alias("count_ok"),
        "expected_week",
        F.col("nth_week").cast("int").alias("nth_week"),
        (F.col("nth_week") == F.col("expected_week")).alias("week_ok"),
    )
    return out


def export_failure_summary(audit: DataFrame) -> DataFrame:
    """Per token: columns audited, count failures, end-week failures and unknowns, failing exports."""
    failing = ~F.col("count_ok") | ~F.coalesce(F.col("week_ok"), F.lit(True))
    return audit.groupBy("token").agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.count_if(~F.col("count_ok")).alias("n_count_fail"),
        F.count_if(~F.col("week_ok")).alias("n_week_fail"),
        F.count_if(F.col("week_ok").isNull()).alias("n_week_unknown"),
        F.count_distinct(F.when(failing, F.col("export_id"))).alias("n_exports_failing"),
    )


def workbook_verdicts(workbooks: DataFrame, audit: DataFrame) -> DataFrame:
    """One row per workbook (export_id, problem): its checks and failures; unreadable ones have NULLs, as nothing is known."""
    counts = audit.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("n_checks"),
        F.count_if(~F.col("count_ok")).alias("n_count_fail"),
        F.count_if(~F.col("week_ok")).alias("n_week_fail"),
        F.count_if(F.col("week_ok").isNull()).alias("n_week_unknown"),
    )
    names = ("n_checks", "n_count_fail", "n_week_fail", "n_week_unknown")
    readable = F.col("problem").isNull()
    return workbooks.join(counts, "export_id", "left").select(
        "export_id", *[F.when(readable, F.coalesce(n, F.lit(0))).alias(n) for n in names]).withColumn(
        "passed", (F.col("n_count_fail") == 0) & (F.col("n_week_fail") == 0))
