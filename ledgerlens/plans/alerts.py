"""What the daily fee and target checks report on each past day, without running them once a day.

Whether a fee group is a finding depends on its fee and the tariffs, not on its
sums. So a month-to-date count only grows, by the groups that appear for the
first time on a day. A merchant's target finding belongs to one day and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.plans import checks, fees

FEE_CHECK, TARGET_CHECK = "fee_validation", "invalid_targets"


def _fee_findings(settlements: DataFrame, txn_fact: DataFrame, tariffs: DataFrame, scope: fees.FeeScope) -> DataFrame:
    """day, section and n: findings of the day itself, and those that appear in its month for the first time."""
    picked = settlements.where(scope.predicate(F.col("merchant_id"), F.col("store_id")))
    grain = [*fees.FEE_GRAIN, "join_key"]
    groups = fees.settlement_fee_attributes(picked, txn_fact, prune_facts=True).select(
        F.to_date("settlement_date").alias("day"), *grain).distinct()
    found = fees.mismatched(groups, tariffs).groupBy("day", *grain).agg(F.count(F.lit(1)).alias("n"))
    # A group meets the same tariffs on each of its days, so its count is that of its first day.
    first = found.groupBy(F.trunc("day", "month"), *grain).agg(F.min("day").alias("day"), F.max("n").alias("n"))
    return found.select("day", F.lit("day").alias("section"), "n").unionByName(first.select("day", F.lit("mtd").alias("section"), "n"))


def alert_history(settlements: DataFrame, txn_fact: DataFrame, tariffs: DataFrame, transacciones: DataFrame,
                  objetivos: DataFrame, scope: fees.FeeScope = fees.FeeScope()) -> DataFrame:
    """run_date, check_name, section and n_findings for every day with settlements.

    Both fee sections appear each day, even at 0; target sections only with findings.
    """
    targets = checks.invalid_targets(transacciones, objetivos, year=None, month=None, numbered=False)
    found = _fee_findings(settlements, txn_fact, tariffs, scope).withColumn("check_name", F.lit(FEE_CHECK)).unionByName(
        targets.select(F.to_date("periodo").alias("day"), "section", F.lit(1).cast("long").alias("n"), F.lit(TARGET_CHECK).alias("check_name")))
    keys = ["check_name", "section"]
    sections = F.array(*[F.struct(F.lit(c).alias("check_name"), F.lit(s).alias("section")) for c, s in (
        (FEE_CHECK, "day"), (FEE_CHECK, "mtd"), (TARGET_CHECK, "null"), (TARGET_CHECK, "below"))])
    runs = settlements.select(F.to_date("settlement_date").alias("day")).distinct().select(
        "day", F.inline(sections), F.lit(0).cast("long").alias("n"), F.lit(True).alias("is_run"))
    days = found.groupBy("day", *keys).agg(F.sum("n").alias("n")).withColumn("is_run", F.lit(False)).unionByName(runs).groupBy(
        "day", *keys).agg(F.sum("n").alias("n"), F.bool_or("is_run").alias("is_run"))
    # One row per day of a month.
    so_far = F.sum("n").over(Window.partitionBy(*keys, F.trunc("day", "month")).orderBy("day"))
    return days.withColumn("n_findings", F.when(F.col("section") == "day", F.col("n")).otherwise(so_far)).where(
        F.col("is_run") & ((F.col("check_name") == FEE_CHECK) | (F.col("n_findings") > 0))).select(
        F.col("day").alias("run_date"), *keys, "n_findings")
