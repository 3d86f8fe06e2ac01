"""Why a wrong fee was charged: the contracted fee that was taken by mistake.

A wrong fee is often right for something else: another card presence, category,
merchant code, brand or period, or an older tariff file. Findings meet the tariff
lines of their merchant that hold the very fee charged, and only those that are
right except for one thing, so one join answers for all causes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.plans import fees

_LOOKED_UP = ("merchant_id", "error_classification", "mcc_code_corrected", "card_brand", "category", "card_present_flag",
              "trx_date", "applied_fee_var", "own_line_agrees")


def fee_error_causes(findings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Per merchant, error class and cause the findings it explains, with their sales and money error.

    ``findings`` are discrepancies as the audit lists them, ``tariffs`` all lines of
    the tariff store. Causes are presence, mcc, brand, category, period, old_file,
    overlap (another valid line allows the fee) and unexplained. A finding counts
    once under each of its causes.
    """
    newest = fees.latest_snapshot_path(tariffs)
    lines = fees.prepare_tariffs(tariffs.where(F.lower("source_file").endswith(".csv")))
    charged = lines.select(
        "merchant_identifier", "mcc_code", F.col("card_brand").alias("line_brand"), "product_category", "start_date", "end_date",
        (F.col("source_file") == newest).alias("in_force"),
        F.explode(F.array(F.struct(F.lit(True).alias("present"), F.col("fee_card_present").alias("fee")),
                          F.struct(F.lit(False).alias("present"), F.col("fee_card_not_present").alias("fee")))).alias("line"))

    own = C.true_or_false(F.col("theoretical_fee") == F.col("applied_fee_var")).cast("int")
    looked_up = findings.withColumn("own_line_agrees", own).groupBy(*_LOOKED_UP).agg(
        F.count("*").alias("n"), F.sum("sales_volume").alias("sales"), F.sum("quantified_error").alias("error"))
    differs = {
        "presence": F.col("line.present") != C.true_or_false(F.col("card_present_flag") == "Si"),
        "mcc": ~F.col("mcc_code").eqNullSafe(F.col("mcc_code_corrected")),
        "brand": ~F.col("line_brand").eqNullSafe(F.col("card_brand")),
        "category": ~F.col("product_category").eqNullSafe(F.col("category")),
        "period": ~C.true_or_false(F.col("trx_date").between(F.col("start_date"), F.col("end_date"))),
    }
    n_different = sum((cond.cast("int") for cond in differs.values()), F.lit(0))
    met = looked_up.join(charged, (C.strip_suffix("merchant_id", 2) == F.col("merchant_identifier"))
                         & (F.col("line.fee") == F.col("applied_fee_var")) & (n_different <= F.col("in_force").cast("int")), "left")
    cause = F.when(~F.col("in_force"), "old_file")
    for name, cond in differs.items():
        cause = cause.when(cond, name)
    cause = F.when(F.col("in_force").isNotNull(), cause.otherwise("overlap"))
    # The finding's own line is no other line.
    per_cause = met.groupBy(*_LOOKED_UP, "n", "sales", "error", cause.alias("cause")).agg(F.count("*").alias("n_lines"))
    holds = F.col("cause").isNotNull() & ((F.col("cause") != "overlap") | (F.col("n_lines") > F.col("own_line_agrees")))
    causes = per_cause.groupBy(*_LOOKED_UP, "n", "sales", "error").agg(F.collect_set(F.when(holds, F.col("cause"))).alias("causes"))
    named = F.when(F.size("causes") > 0, F.col("causes")).otherwise(F.array(F.lit("unexplained")))
    return causes.withColumn("cause", F.explode(named)).groupBy("merchant_id", "error_classification", "cause").agg(
        F.sum("n").alias("n_findings"), F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(38,2)").alias("affected_sales"),
        F.coalesce(F.sum("error"), F.lit(0)).cast("decimal(38,10)").alias("total_quantified_error"))
