"""Fee corrections per settlement: what to refund or collect for each one that was charged a wrong fee.

The audit compares groups; refunds are paid per settlement. A settlement can meet
several tariff versions, as their validity ranges overlap and fact rows differ.
The tariff book is first cut into segments that don't overlap, each with the set
of fees valid in it. A settlement then meets one segment for each distinct fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.plans import fees

#: Settlement columns that the audit's attributes leave out or replace; with the others they tell rows apart.
_REST = ("transaction_date", "issuer_name", "variable_fee_rate")
_KEPT = ("transaction_code", "settlement_date", "merchant_id", "store_id", "transaction_type", "card_brand", "product_category",
         "is_installment", "gross_amount", "commission_amount", "applied_fixed_fee", "applied_exchange_rate", *_REST)


def tariff_segments(tariffs: DataFrame) -> DataFrame:
    """join_key, segment_start, segment_end (exclusive), present_fees and absent_fees, the distinct fees valid in between.

    Segments of a key don't overlap. Versions without a key or a valid range cover nothing. NULL fees are left out of the sets.
    """
    versions = tariffs.where("join_key IS NOT NULL AND start_date <= end_date").select(
        "join_key", "start_date", F.date_add("end_date", 1).alias("stop_date"), "fee_card_present", "fee_card_not_present").distinct()
    bounds = versions.select("join_key", F.explode(F.array("start_date", "stop_date")).alias("segment_start")).distinct()
    after = F.lead("segment_start").over(Window.partitionBy("join_key").orderBy("segment_start"))
    segments = bounds.withColumn("segment_end", after).where("segment_end IS NOT NULL")
    covered = segments.join(versions, "join_key").where("start_date <= segment_start AND segment_start < stop_date")
    return covered.groupBy("join_key", "segment_start", "segment_end").agg(
        F.collect_set("fee_card_present").alias("present_fees"), F.collect_set("fee_card_not_present").alias("absent_fees"))


def correction(difference: Column, amount: Column, tax: str = "1.19") -> Column:
    """Fee difference (percentage points) of an amount with tax, rounded once, half away from zero."""
    per_cent = F.lit(tax).cast("decimal(3,2)") * F.lit("0.01").cast("decimal(2,2)")
    return F.round(difference * amount * per_cent.cast("decimal(4,4)"), 2).cast("decimal(38,2)")


def settlement_fee_corrections(settlements: DataFrame, txn_fact: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Distinct settlements that some tariff covers and whose fee none of them allows, with the fee due.

    ``n_expected_fees`` counts the fees that could be due. With exactly one,
    ``expected_fee``, ``fee_difference`` and ``correction_amount`` follow from it
    (positive: refund); otherwise they are NULL and a person has to settle it.
    Repeated rows in any input change nothing.

    Grouping by whole settlement rows needs no shuffle of its own, as they lie
    by transaction code since they met their facts.
    """
    rows = fees.settlement_fee_attributes(settlements, txn_fact, extra=_REST)
    segments = tariff_segments(tariffs).withColumnRenamed("join_key", "segment_key")
    met = rows.join(segments, (F.col("join_key") == F.col("segment_key")) & (F.col("segment_start") <= F.col("trx_date"))
                    & (F.col("trx_date") < F.col("segment_end")))
    fee, lookup = F.col("applied_var_fee"), F.col("theoretical_fee_lookup")
    contracted = F.when(F.col("card_present_flag") == "Si", F.col("present_fees")).otherwise(F.col("absent_fees"))
    flagged = F.col("card_present_flag").isNotNull() & (F.col("card_present_flag").isin("Si", "No"))
    is_right = C.true_or_false(flagged & F.array_contains(contracted, fee)) | C.true_or_false(fee == lookup)
    judged = met.groupBy(*_KEPT, "trx_date", "applied_var_fee").agg(
        F.bool_or(is_right).alias("is_right"),
        F.array_distinct(F.flatten(F.collect_set(F.when(lookup.isNotNull(), F.array(lookup)).otherwise(contracted)))).alias("expected"))
    one = F.when(F.size("expected") == 1, F.col("expected")[0])
    return judged.where("NOT is_right").withColumns({"n_expected_fees": F.size("expected").cast("long"), "expected_fee": one}).withColumn(
        "fee_difference", (fee - F.col("expected_fee")).cast("decimal(13,6)")).select(
        "transaction_code", "settlement_date", "trx_date", "merchant_id", "store_id", "transaction_type", "gross_amount",
        "commission_amount", fee.alias("applied_fee_var"), "n_expected_fees", "expected_fee", "fee_difference",
        correction(F.col("fee_difference"), F.col("gross_amount")).alias("correction_amount"))
