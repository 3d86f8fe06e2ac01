"""Merchants across all feeds: one register, what each one earns, and transactions that gave back more than they sold."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.operators.frames import since
from ledgerlens.plans import costs


def tax_number(merchant: Column) -> Column:
    """Digits before the first hyphen without leading zeros, so that spelling and check digit don't matter; '' if none."""
    digits = F.regexp_replace(F.substring_index(merchant, "-", 1), "[^0-9]", "")
    return F.coalesce(F.regexp_replace(digits, "^0+", ""), F.lit(""))


def merchant_register(feeds: Mapping[str, DataFrame], settlements: str, tariffs: DataFrame) -> DataFrame:
    """One row per tax number with its rows in each feed and in the tariff book.

    ``feeds`` maps a count column to the merchant ids (one column) of a feed;
    ``settlements`` names the one whose rows need a tariff: ``n_unreachable``
    counts those whose id, less hyphen and check digit, is not in the book as
    spelled there. ``n_check_digits`` above 1 hints at two merchants under one number.

    Rows are counted by spelling first, so a merchant with very many rows is one row from there on.
    """
    listed = tariffs.groupBy(F.col("merchant_identifier").alias("id")).agg(F.count("*").alias("rows"))
    spelled = [df.toDF("id").groupBy("id").agg(F.count("*").alias("rows")).withColumn("feed", F.lit(name)) for name, df in feeds.items()]
    everything = listed.withColumn("feed", F.lit("n_tariffs"))
    for part in spelled:
        everything = everything.unionByName(part)
    book = listed.select(F.col("id").alias("book_id")).where("id IS NOT NULL")
    reached = everything.join(book, C.strip_suffix("id", 2) == F.col("book_id"), "left")
    in_feed = F.col("feed") != "n_tariffs"
    check_digit = F.when(in_feed & F.contains("id", F.lit("-")), F.upper(F.trim(F.expr("substr(id, instr(id, '-') + 1)"))))
    rows = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("rows"))), F.lit(0))
    return reached.groupBy(tax_number(F.col("id")).alias("tax_number")).agg(
        *[rows(F.col("feed") == name).alias(name) for name in (*feeds, "n_tariffs")],
        F.countDistinct(F.when(in_feed, F.col("id"))).alias("n_spellings"),
        F.countDistinct(check_digit).alias("n_check_digits"),
        rows((F.col("feed") == settlements) & F.col("book_id").isNull()).alias("n_unreachable"))


def over_reversed_transactions(settlements: DataFrame, txn_fact: DataFrame) -> DataFrame:
    """Transactions of which more money was taken back than was sold, and since when without a break.

    The sign of an amount tells sales from returns. Repeated rows in either
    input change nothing. Amounts are summed by transaction and day before they
    are put in order, so even the busiest transaction has a row a day at most.
    """
    codes = txn_fact.where("transaction_id IS NOT NULL").select("transaction_code", "transaction_id").distinct()
    amount = F.col("gross_amount")
    total = lambda part: F.coalesce(F.sum(part), F.lit(0)).cast("decimal(38,2)")
    daily = settlements.distinct().join(codes, "transaction_code").groupBy(
        "transaction_id", F.to_date("settlement_date").alias("day")).agg(
        total(F.when(amount > 0, amount)).alias("sold"), total(F.when(amount < 0, -amount)).alias("returned"),
        F.min(F.trim("merchant_id")).alias("merchant_id"))
    excess = F.col("returned") - F.col("sold")
    so_far = F.sum(excess).over(Window.partitionBy("transaction_id").orderBy("day"))
    # The excess holds from the last day on which it came up.
    came_up = (F.col("so_far") > 0) & (F.col("so_far") - excess <= 0)
    return daily.withColumn("so_far", so_far).groupBy("transaction_id").agg(
        F.min("merchant_id").alias("merchant_id"), total(F.col("sold")).alias("sold_amount"),
        total(F.col("returned")).alias("returned_amount"), total(excess).alias("excess_amount"),
        F.max(F.when(came_up, F.col("day"))).alias("exceeded_since")).where("sold_amount > 0 AND excess_amount > 0")


def merchant_margin_monthly(settlements: DataFrame, cost_feeds: Mapping[str, DataFrame], start: dt.date = costs.DEFAULT_START,
                            tax: float = 1.19) -> DataFrame:
    """Per month and merchant the sales, commission without tax, share of the card schemes' cost, and what remains.

    Merchants share a brand's cost of a month by their sales in it. What brands
    without sales cost stands in a row without a merchant, so that a month's
    shares add up to its whole cost. ``cost_feeds`` are the three cost feeds by
    source label. Repeated settlement rows count once.
    """
    brand_of = lambda column: F.upper(F.trim(column)).alias("brand")
    month = lambda moment: F.date_format(moment, "yyyy-MM").alias("periodo")
    moment = F.coalesce("transaction_date", "settlement_date")
    sold = settlements.distinct().where(moment >= C.ntz_literal(start)).groupBy(
        month(moment), brand_of("card_brand"), F.trim("merchant_id").alias("merchant_id")).agg(
        F.coalesce(F.sum(F.when(F.col("gross_amount") > 0, F.col("gross_amount"))), F.lit(0)).cast(costs.AMOUNT).alias("sales"),
        F.coalesce(F.sum("commission_amount"), F.lit(0)).cast(costs.AMOUNT).alias("commission"))

    def billed(label: str, feed: DataFrame) -> DataFrame:
        amounts = [F.coalesce(F.col(c), F.lit(0)) for c in feed.columns if c.startswith("col_")]
        brand = "marca" if label == "ADQ" else "tx_codigo_mandante"
        return since(feed, costs.FEED_TIMESTAMP[label], start).select(
            month(costs.FEED_TIMESTAMP[label]), brand_of(brand), sum(amounts[1:], amounts[0]).cast(costs.AMOUNT).alias("cost"))

    bills = reduce(DataFrame.unionByName, (billed(*item) for item in cost_feeds.items()))
    bills = bills.groupBy("periodo", "brand").agg(F.sum("cost").cast("double").alias("cost"))
    totals = sold.groupBy("periodo", "brand").agg(F.sum("sales").cast("double").alias("total")).where("total > 0")
    same = lambda a, b: (a["periodo"] == b["periodo"]) & a["brand"].eqNullSafe(b["brand"])
    shared = bills.join(totals, same(bills, totals)).select(
        F.struct(bills["periodo"], bills["brand"]).alias("of"), (F.col("cost") / F.col("total")).alias("rate"))
    rate = F.coalesce("rate", F.lit(0.0))
    per_merchant = sold.join(shared, (F.col("periodo") == F.col("of.periodo")) & F.col("brand").eqNullSafe(F.col("of.brand")), "left").groupBy(
        "periodo", "merchant_id").agg(
        F.sum("sales").cast(costs.AMOUNT).alias("sales"), (F.sum("commission").cast("double") / tax).alias("commission"),
        F.sum(F.col("sales").cast("double") * rate).alias("scheme_cost"))
    unshared = bills.join(totals, same(bills, totals), "left_anti").groupBy("periodo").agg(F.sum("cost").alias("scheme_cost")).where(
        "scheme_cost <> 0").select("periodo", F.lit(None).cast("string").alias("merchant_id"), F.lit(0).cast(costs.AMOUNT).alias("sales"),
                                   F.lit(0.0).alias("commission"), "scheme_cost")
    return per_merchant.unionByName(unshared).withColumn("margin", F.col("commission") - F.col("scheme_cost"))
