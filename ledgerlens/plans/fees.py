"""Fee audit: charged fees against the contracted, effective-dated tariff book.

Flow per period (last settlement day, or month to date):

1. ``latest_tariff_snapshot`` / ``prepared_tariffs`` pick the newest CSV
   snapshot of the tariff book and key and date its rows.
2. ``fact_repair_maps`` gives every transaction id its best known MCC and
   origin and its greatest fee percentage, over all its fact rows.
3. ``settlement_fee_attributes`` attaches fact attributes and the repairs to
   each settlement row and derives the tariff join key.
4. ``applied_fees`` aggregates one period to audit grain.
5. ``fee_discrepancies`` matches each group with the tariff versions valid
   on its transaction date and keeps, classifies and costs the mismatches.
6. ``fee_audit_summary`` sums errors per class, day beside month to date,
   with a grand total row pinned last.

The period bounds are resolved once to literals so the settlement scan gets a
pushed-down range filter. The tariff join is an equi-join on the key with the
validity range as a residual; the optimizer broadcasts the tariff side only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions import columns as C
from ledgerlens.operators.frames import (
    best_known_value,
    number_bounded_rows,
    require_columns,
)

# Tariff columns the audit cannot run without.
REQUIRED_TARIFF_COLUMNS = (
    "merchant_identifier",
    "mcc_code",
    "card_brand",
    "product_category",
    "start_date",
    "end_date",
    "fee_card_present",
    "fee_card_not_present",
)

# Audit grain of charged fees.
FEE_GRAIN = (
    "card_present_flag",
    "mcc_code_corrected",
    "applied_exchange_rate",
    "merchant_id",
    "trx_date",
    "card_brand",
    "transaction_origin",
    "category",
    "transaction_type",
    "is_installment",
    "applied_var_fee",
    "applied_fixed_fee",
    "theoretical_fee_lookup",
)

APPLIED_COLUMNS = (
    "card_present_flag",
    "mcc_code_corrected",
    "trx_count",
    "sales_volume",
    "total_fee",
    "applied_exchange_rate",
    "merchant_id",
    "trx_date",
    "card_brand",
    "transaction_origin",
    "category",
    "transaction_type",
    "is_installment",
    "applied_var_fee",
    "applied_fixed_fee",
    "theoretical_fee_lookup",
    "join_key",
)

DETAIL_COLUMNS = (
    "merchant_id",
    "mcc_code_corrected",
    "card_brand",
    "category",
    "transaction_origin",
    "transaction_type",
    "card_present_flag",
    "is_installment",
    "trx_date",
    "start_date",
    "end_date",
    "sales_volume",
    "trx_count",
    "total_fee",
    "applied_fee_var",
    "applied_fee_fixed",
    "theoretical_fee_cp",
    "theoretical_fee_cnp",
    "theoretical_fee_lookup",
    "fee_comparison",
    "fee_difference",
    "theoretical_fee",
    "quantified_error",
    "error_classification",
)

# Error classes in the order they are tested; the first true one names the error.
ERROR_MCC_ZERO = "Error 1: MCC en 0"
ERROR_ZERO_NO_INSTALLMENTS = "Error 2: Tarifa en 0 sin cuotas"
ERROR_ZERO_INSTALLMENTS = "Error 3: Tarifa en 0 para Cuotas"
ERROR_INSTALLMENTS_MODIFIED = "Error 4: Cuotas con tarifa modificada"
ERROR_INSTALLMENTS_INTERNATIONAL = "Error 5: Cuotas con tarifa internacional"
UNCLASSIFIED = "No clasificados"
GRAND_TOTAL_LABEL = "TOTAL GENERAL"


@dataclass(frozen=True)
class FeeScope:
    """Merchants audited whole, plus chosen stores of other merchants (exact text)."""

    merchants: tuple[str, ...] = ("76354120-7", "96812450-1", "77019384-2")
    stores_by_merchant: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {"99573210-6": ("100001", "100002", "100003")}
    )
    all_merchants: bool = False

    def predicate(self, merchant: Column, store: Column) -> Column:
        if self.all_merchants:
            return F.lit(True)
        cond = merchant.isin(*self.merchants) if self.merchants else F.lit(False)
        for m, stores in self.stores_by_merchant.items():
            cond = cond | ((merchant == F.lit(m)) & store.isin(*stores))
        # Left as plain comparisons (a NULL id fails a filter anyway) so the
        # predicate reaches the Parquet scan as pushed In/EqualTo filters.
        return cond


ALL_MERCHANTS = FeeScope(merchants=(), stores_by_merchant={}, all_merchants=True)


# ---------------------------------------------------------------- tariffs


def latest_tariff_snapshot(tariffs: DataFrame, suffix: str = ".csv") -> DataFrame:
    """The newest CSV snapshot of the tariff book: one row, or a failure if none exists.

    Candidates end in ``suffix`` in any letter case; the newest modification time
    wins and a tie goes to the smallest path.
    """
    candidates = (
        tariffs.where(F.lower(F.col("source_file")).endswith(suffix.lower()))
        .groupBy("source_file")
        .agg(F.max("file_modified").alias("file_modified"), F.count(F.lit(1)).alias("n_rows"))
    )
    return candidates.orderBy(F.col("file_modified").desc(), F.col("source_file").asc()).limit(1)


def latest_snapshot_path(tariffs: DataFrame, suffix: str = ".csv") -> str:
    """Path of the newest snapshot; raises when the store holds no CSV snapshot."""
    row = latest_tariff_snapshot(tariffs, suffix).select("source_file").first()
    if row is None:
        raise FileNotFoundError("no CSV tariff snapshot found in the tariff store")
    return row["source_file"]


def prepare_tariffs(raw: DataFrame) -> DataFrame:
    """Validated, keyed and dated tariff rows (repeats kept).

    Raises before any output when a required column is missing.
    """
    require_columns(raw, REQUIRED_TARIFF_COLUMNS)
    src = F.col("source_file") if "source_file" in raw.columns else F.lit(None).cast("string")
    return raw.select(
        src.alias("source_file"),
        "merchant_identifier",
        "mcc_code",
        "card_brand",
        "product_category",
        C.parse_date("start_date").alias("start_date"),
        C.open_ended_date("end_date").alias("end_date"),
        F.col("fee_card_present").cast("decimal(9,6)").alias("fee_card_present"),
        F.col("fee_card_not_present").cast("decimal(9,6)").alias("fee_card_not_present"),
        C.tariff_key("merchant_identifier", "mcc_code", "card_brand", "product_category").alias("join_key"),
    )


def prepared_tariffs(tariffs: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Rows of the newest CSV snapshot only, prepared for matching."""
    require_columns(tariffs, REQUIRED_TARIFF_COLUMNS)
    path = latest_snapshot_path(tariffs, suffix)
    return prepare_tariffs(tariffs.where(F.col("source_file") == F.lit(path)))


# ---------------------------------------------------------------- facts


def fact_repair_maps(txn_fact: DataFrame) -> DataFrame:
    """Per transaction id: best MCC (not '0'), best origin (not '-'), greatest fee percentage."""
    return txn_fact.groupBy("transaction_id").agg(
        best_known_value("mcc_code", "0").alias("mcc_fix"),
        best_known_value("transaction_origin", "-").alias("origin_fix"),
        F.max("fee_percentage").alias("fee_max"),
    )


def _fact_with_repairs(txn_fact: DataFrame) -> DataFrame:
    """Fact rows carrying their transaction id's repair values.

    The repair maps are a partial (map-side combined) aggregation per id,
    joined back on the id. Unlike a window, the join lets adaptive execution
    split an id that carries an outsized share of the rows across tasks.
    """
    facts = txn_fact.select("transaction_code", "transaction_id", "card_present_flag", "mcc_code", "transaction_origin")
    return facts.join(fact_repair_maps(txn_fact), "transaction_id", "left")


def facts_for(settlements: DataFrame, txn_fact: DataFrame) -> DataFrame:
    """Every fact row of the transaction ids the given settlements reach.

    Repairs need all fact rows of a transaction id, not only those whose code
    was settled in the period, so the reduction goes code → id → all rows of
    the id. For a period of a few merchants this shrinks the fact side from
    the whole history to a sliver before the repair window shuffles it.
    """
    codes = settlements.select("transaction_code").distinct()
    ids = txn_fact.join(codes, "transaction_code", "left_semi").select("transaction_id").distinct()
    return txn_fact.join(ids, "transaction_id", "left_semi")


def settlement_fee_attributes(settlements: DataFrame, txn_fact: DataFrame,
                              amex_brand: str = "AMEX", foreign_issuer: str = "999999-BCO_GENERICO",
                              merchant_suffix_len: int = 2, prune_facts: bool = False,
                              extra: Sequence[str] = ()) -> DataFrame:
    """Settlement rows with fact attributes, repairs and the tariff join key (left joins, repeats kept).

    ``extra`` names further settlement columns to keep, after the others.
    ``prune_facts`` first narrows the fact table to the transaction ids these
    settlements reach (worth it when ``settlements`` is a small slice).
    """
    fact = _fact_with_repairs(facts_for(settlements, txn_fact) if prune_facts else txn_fact)
    rows = settlements.join(fact, "transaction_code", "left")
    reversal = C.is_reversal("transaction_type")
    origin = C.resolve_origin("card_brand", "issuer_name", "transaction_origin", "origin_fix",
                              amex_brand=amex_brand, foreign_issuer=foreign_issuer)
    rate_nonzero = F.coalesce(F.col("variable_fee_rate") != 0, F.lit(False))
    out = rows.select(
        "transaction_code",
        "settlement_date",
        F.to_date("transaction_date").alias("trx_date"),
        "merchant_id",
        "store_id",
        "transaction_type",
        "card_brand",
        "product_category",
        "is_installment",
        "gross_amount",
        "commission_amount",
        (F.col("variable_fee_rate") * F.lit(100).cast("decimal(3,0)")).cast("decimal(12,6)").alias("applied_var_fee"),
        F.col("fixed_fee_rate").alias("applied_fixed_fee"),
        "applied_exchange_rate",
        "card_present_flag",
        F.when(reversal, F.col("mcc_fix")).otherwise(F.col("mcc_code")).alias("mcc_code_corrected"),
        origin.alias("transaction_origin"),
        F.when(reversal & rate_nonzero, F.col("fee_max")).alias("theoretical_fee_lookup"),
        *extra,
    )
    out = out.withColumn("category", C.category_for_origin("transaction_origin", "product_category"))
    key = C.tariff_key(C.strip_suffix("merchant_id", merchant_suffix_len), "mcc_code_corrected", "card_brand", "category")
    cols = [
        "transaction_code", "settlement_date", "trx_date", "merchant_id", "store_id", "transaction_type",
        "card_brand", "product_category", "is_installment", "gross_amount", "commission_amount",
        "applied_var_fee", "applied_fixed_fee", "applied_exchange_rate", "card_present_flag",
        "mcc_code_corrected", "transaction_origin", "category", "theoretical_fee_lookup",
    ]
    return out.select(*cols, key.alias("join_key"), *extra)


# ---------------------------------------------------------------- periods


def last_settlement_day(settlements: DataFrame, until: dt.date | None = None) -> dt.date | None:
    """Greatest calendar date of ``settlement_date`` over the whole table, or up to the day ``until`` (one scalar)."""
    if until is not None:
        end = dt.datetime.combine(until + dt.timedelta(days=1), dt.time())
        settlements = settlements.where(F.col("settlement_date") < C.ntz_literal(end))
    row = settlements.agg(F.max("settlement_date").alias("m")).first()
    return None if row is None or row["m"] is None else row["m"].date()


def period_bounds(as_of: dt.date, period: str) -> tuple[dt.date, dt.date]:
    """Half-open date bounds of the last day or of month to date ending at ``as_of``."""
    end = as_of + dt.timedelta(days=1)
    if period == "day":
        return as_of, end
    if period == "mtd":
        return as_of.replace(day=1), end
    raise ValueError(f"unknown period {period!r}")


def _in_period(settlements: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    lo_ts = dt.datetime.combine(lo, dt.time())
    hi_ts = dt.datetime.combine(hi, dt.time())
    return settlements.where((F.col("settlement_date") >= C.ntz_literal(lo_ts))
                             & (F.col("settlement_date") < C.ntz_literal(hi_ts)))


def aggregate_fee_grain(attrs: DataFrame, tax_divisor: str = "1.19", extra_keys: Sequence[str] = ()) -> DataFrame:
    """Audit grain: distinct codes, gross sum and the sum of per-row rounded net fees.

    ``extra_keys`` (such as a settlement day) split the grain further and lead
    the output columns.
    """
    net_fee = F.round(F.col("commission_amount") / F.lit(tax_divisor).cast("decimal(3,2)"), 0)
    agg = attrs.groupBy(*extra_keys, *FEE_GRAIN, "join_key").agg(
        F.count_distinct("transaction_code").alias("trx_count"),
        F.sum("gross_amount").cast("decimal(28,2)").alias("sales_volume"),
        F.sum(net_fee).cast("decimal(28,0)").alias("total_fee"),
    )
    return agg.select(*extra_keys, *APPLIED_COLUMNS)


def applied_fees(settlements: DataFrame, txn_fact: DataFrame, period: str = "day",
                 scope: FeeScope = FeeScope(), as_of: dt.date | None = None,
                 prune_facts: bool = True) -> DataFrame:
    """Charged fees of in-scope settlements for ``period`` ('day' or 'mtd') at audit grain.

    ``as_of`` defaults to the table's last settlement day, found before any
    scope filter.
    """
    if as_of is None:
        as_of = last_settlement_day(settlements)
    if as_of is None:
        return _empty_applied(settlements, txn_fact)
    lo, hi = period_bounds(as_of, period)
    picked = _in_period(settlements, lo, hi)
    picked = picked.where(scope.predicate(F.col("merchant_id"), F.col("store_id")))
    return aggregate_fee_grain(settlement_fee_attributes(picked, txn_fact, prune_facts=prune_facts))


def applied_fees_day_and_mtd(settlements: DataFrame, txn_fact: DataFrame, scope: FeeScope = FeeScope(),
                             as_of: dt.date | None = None, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Both periods' audit-grain groups from one scan, one fact join and one aggregation.

    Month-to-date rows are tagged ``period='mtd'``; rows settled on the last
    day are also emitted once more as ``period='day'``. Grouping by the period
    as one more key keeps both distinct counts exact.
    """
    if as_of is None:
        as_of = last_settlement_day(settlements)
    if as_of is None:
        return _empty_applied(settlements, txn_fact).withColumns({k: F.lit(None).cast("string") for k in ("period", *extra_keys)})
    lo, hi = period_bounds(as_of, "mtd")
    picked = _in_period(settlements, lo, hi).where(scope.predicate(F.col("merchant_id"), F.col("store_id")))
    attrs = settlement_fee_attributes(picked, txn_fact, prune_facts=True)
    day_start = C.ntz_literal(as_of)
    periods = F.when(F.col("settlement_date") >= day_start, F.array(F.lit("day"), F.lit("mtd"))).otherwise(
        F.array(F.lit("mtd")))
    return aggregate_fee_grain(attrs.withColumn("period", F.explode(periods)), extra_keys=("period", *extra_keys))


def discrepancies_by_period(settlements: DataFrame, txn_fact: DataFrame, tariffs_prepared: DataFrame,
                            scope: FeeScope = FeeScope(), as_of: dt.date | None = None) -> DataFrame:
    """Day and month-to-date discrepancy details in one frame, tagged by ``period``."""
    return fee_discrepancies(applied_fees_day_and_mtd(settlements, txn_fact, scope, as_of), tariffs_prepared,
                             extra_keys=("period",))


def discrepancies_day_and_mtd(settlements: DataFrame, txn_fact: DataFrame, tariffs_prepared: DataFrame,
                              scope: FeeScope = FeeScope(), as_of: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """Day and month-to-date discrepancy details sharing one plan up to the split by period."""
    both = discrepancies_by_period(settlements, txn_fact, tariffs_prepared, scope, as_of)
    day = both.where(F.col("period") == "day").drop("period")
    mtd = both.where(F.col("period") == "mtd").drop("period")
    return day, mtd


def _empty_applied(settlements: DataFrame, txn_fact: DataFrame) -> DataFrame:
    return aggregate_fee_grain(settlement_fee_attributes(settlements.limit(0), txn_fact))


# ---------------------------------------------------------------- comparison


def match_tariffs(applied: DataFrame, tariffs: DataFrame, how: str = "inner") -> DataFrame:
    """Applied groups beside every tariff version valid on their transaction date.

    Inner by default: uncovered groups vanish and overlapping versions
    duplicate. ``how='left_anti'`` returns the uncovered groups instead.
    """
    t = tariffs.select(
        F.col("join_key").alias("t_join_key"),
        "start_date",
        "end_date",
        F.col("fee_card_present").alias("theoretical_fee_cp"),
        F.col("fee_card_not_present").alias("theoretical_fee_cnp"),
    )
    cond = (
        (applied["join_key"] == t["t_join_key"])
        & (t["start_date"] <= applied["trx_date"])
        & (applied["trx_date"] <= t["end_date"])
    )
    joined = applied.join(t, cond, how)
    return joined.drop("t_join_key") if how not in ("left_anti", "left_semi") else joined


def fee_is_right() -> Column:
    """Whether a matched group was charged the contracted fee or its transaction's own; missing operands count as false."""
    flag, fee, lookup = F.col("card_present_flag"), F.col("applied_var_fee"), F.col("theoretical_fee_lookup")
    contracted = ((flag == "Si") & (fee == F.col("theoretical_fee_cp"))) | ((flag == "No") & (fee == F.col("theoretical_fee_cnp")))
    return C.true_or_false(contracted) | C.true_or_false(fee == lookup)


def theoretical_fee() -> Column:
    """The contracted fee of a matched group by card presence."""
    return F.when(F.col("card_present_flag") == "Si", F.col("theoretical_fee_cp")).otherwise(F.col("theoretical_fee_cnp"))


def fee_gap() -> Column:
    """How far the fee charged lies above the one due, in percentage points."""
    due = F.when(F.col("theoretical_fee_lookup").isNotNull(), F.col("applied_var_fee") - F.col("theoretical_fee_lookup"))
    return due.otherwise(F.col("applied_var_fee") - theoretical_fee()).cast("decimal(13,6)")


def mismatched(applied: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Applied groups beside each covering tariff version whose fee is another, with ``fee_comparison`` (false)."""
    return match_tariffs(applied, tariffs).withColumn("fee_comparison", fee_is_right()).where(~F.col("fee_comparison"))


def fee_discrepancies(applied: DataFrame, tariffs: DataFrame,
                      suppress: Sequence[str] = ("NO Error 6: MCC 4511 – MD particular",),
                      extra_keys: Sequence[str] = ()) -> DataFrame:
    """Classified and costed fee mismatches (24 detail columns).

    ``suppress`` removes rows whose class is listed.
    """
    fee, inst = F.col("applied_var_fee"), F.col("is_installment")
    classification = (
        F.when(F.col("mcc_code_corrected") == "0", F.lit(ERROR_MCC_ZERO))
        .when((fee == 0) & (inst == 0), F.lit(ERROR_ZERO_NO_INSTALLMENTS))
        .when((fee == 0) & (inst == 1), F.lit(ERROR_ZERO_INSTALLMENTS))
        .when((fee == 1) & (inst == 1), F.lit(ERROR_INSTALLMENTS_MODIFIED))
        .when((fee > 1) & (inst == 1), F.lit(ERROR_INSTALLMENTS_INTERNATIONAL))
        .otherwise(F.lit(UNCLASSIFIED))
    )
    out = (
        mismatched(applied, tariffs)
        .select(
            *extra_keys,
            "merchant_id", "mcc_code_corrected", "card_brand", "category", "transaction_origin",
            "transaction_type", "card_present_flag", "is_installment", "trx_date", "start_date", "end_date",
            "sales_volume", "trx_count", "total_fee",
            F.col("applied_var_fee").alias("applied_fee_var"),
            F.col("applied_fixed_fee").alias("applied_fee_fixed"),
            "theoretical_fee_cp", "theoretical_fee_cnp", "theoretical_fee_lookup", "fee_comparison",
            fee_gap().alias("fee_difference"),
            theoretical_fee().cast("decimal(9,6)").alias("theoretical_fee"),
            money_error(fee_gap(), F.col("sales_volume")).alias("quantified_error"),
            classification.alias("error_classification"),
        )
    )
    if suppress:
        out = out.where(~F.col("error_classification").isin(*suppress))
    return out


def money_error(fee_difference: Column, sales_volume: Column) -> Column:
    """fee difference (percentage points) × sales / 100, exact at ten decimals."""
    product = fee_difference.cast("decimal(13,6)") * sales_volume.cast("decimal(24,2)")
    return (product.cast("decimal(38,10)") / F.lit(100).cast("decimal(3,0)")).cast("decimal(38,10)")


def discrepancies_for_period(settlements: DataFrame, txn_fact: DataFrame, tariffs_prepared: DataFrame,
                             period: str, scope: FeeScope = FeeScope(),
                             as_of: dt.date | None = None) -> DataFrame:
    return fee_discrepancies(applied_fees(settlements, txn_fact, period, scope, as_of), tariffs_prepared)


# ---------------------------------------------------------------- report


# Summary column: (summed detail column, period, type).
_SUMMED = {
    "affected_transactions": ("trx_count", "day", "bigint"),
    "affected_transactions_MTD": ("trx_count", "mtd", "bigint"),
    "affected_sales": ("sales_volume", "day", "decimal(38,2)"),
    "affected_sales_MTD": ("sales_volume", "mtd", "decimal(38,2)"),
    "total_quantified_error": ("quantified_error", "day", "decimal(38,10)"),
    "total_quantified_error_MTD": ("quantified_error", "mtd", "decimal(38,10)"),
}
SUMMARY_MEASURES = tuple(_SUMMED)


def fee_audit_summary(day_detail: DataFrame, mtd_detail: DataFrame) -> DataFrame:
    """Day beside month to date per class, zero-filled, with a grand total row last."""
    tagged = day_detail.withColumn("period", F.lit("day")).unionByName(mtd_detail.withColumn("period", F.lit("mtd")))
    return fee_audit_summary_by_period(tagged)


def fee_audit_summary_by_period(detail: DataFrame) -> DataFrame:
    """Summary from details tagged with ``period`` ('day' or 'mtd').

    One rollup over the classes gives the per-class rows and the grand total
    in a single pass; a zero total row is folded in so the total exists even
    with no findings. At most one row per error class (a closed set of six
    labels) plus the total reaches the numbering window.
    """
    spark = detail.sparkSession
    measures = [(name, *rest) for name, rest in _SUMMED.items()]
    rolled = detail.rollup("error_classification").agg(
        F.grouping("error_classification").alias("_is_total"),
        *[F.sum(F.when(F.col("period") == p, F.col(src))).alias(name) for name, src, p, _ in measures],
    )
    label = F.when(F.col("_is_total") == 1, F.lit(GRAND_TOTAL_LABEL)).otherwise(F.col("error_classification"))
    rows = rolled.select(label.alias("error_classification"), *[F.col(m[0]) for m in measures])
    zero = spark.createDataFrame([(GRAND_TOTAL_LABEL,)], "error_classification string").select(
        "error_classification", *[F.lit(0).cast(t).alias(name) for name, _, _, t in measures])
    folded = rows.unionByName(zero).groupBy("error_classification").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast(t).alias(name) for name, _, _, t in measures])
    ordered = number_bounded_rows(
        folded,
        [
            (F.col("error_classification") == F.lit(GRAND_TOTAL_LABEL)).asc(),
            F.col("total_quantified_error").desc_nulls_last(),
            F.col("error_classification").asc_nulls_last(),
        ],
    )
    return ordered.select("position", "error_classification", *SUMMARY_MEASURES)


def fee_audit_by_store(settlements: DataFrame, txn_fact: DataFrame, tariffs_prepared: DataFrame, scope: FeeScope,
                       as_of: dt.date | None = None) -> DataFrame:
    """The fee summary of each store in ``scope``, with a total row for every store that settled month to date.

    ``scope`` names its stores one by one, so the result has a few rows for
    each of them. A transaction found in two stores counts in both.
    """
    as_of = as_of or last_settlement_day(settlements)
    applied = applied_fees_day_and_mtd(settlements, txn_fact, scope, as_of, ("store_id",))
    detail = fee_discrepancies(applied, tariffs_prepared, extra_keys=("period", "store_id"))
    sums = [F.sum(F.when(F.col("period") == period, F.col(source))).alias(name) for name, (source, period, _) in _SUMMED.items()]
    keys = ["merchant_id", "store_id"]
    classes = detail.groupBy(*keys, "error_classification").agg(*sums)
    stores = settlements if as_of is None else _in_period(settlements, *period_bounds(as_of, "mtd"))
    stores = stores.where(scope.predicate(F.col("merchant_id"), F.col("store_id"))).select(*keys).distinct()
    totals = classes.drop("error_classification").unionByName(stores, allowMissingColumns=True).groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _SUMMED]).withColumn("error_classification", F.lit(GRAND_TOTAL_LABEL))
    rows = classes.unionByName(totals).select(*keys, "error_classification", *[
        F.coalesce(name, F.lit(0)).cast(kind).alias(name) for name, (_, _, kind) in _SUMMED.items()])
    order = [F.col("store_id"), F.col("error_classification") == GRAND_TOTAL_LABEL, F.col("total_quantified_error").desc(),
             F.col("error_classification")]
    return number_bounded_rows(rows, order).select("position", *rows.columns)


def fee_report_date_range(day_detail: DataFrame, mtd_detail: DataFrame) -> DataFrame:
    """Covered transaction dates: MTD min/max, else the day's max for both, else NULL."""
    tagged = mtd_detail.withColumn("period", F.lit("mtd")).unionByName(day_detail.withColumn("period", F.lit("day")))
    return fee_report_date_range_by_period(tagged)


def fee_report_date_range_by_period(detail: DataFrame) -> DataFrame:
    """Date range from details tagged with ``period``, in one aggregation."""
    tagged = detail.select("trx_date", (F.col("period") == "mtd").alias("_mtd"))
    both = tagged.agg(
        F.min(F.when(F.col("_mtd"), F.col("trx_date"))).alias("mtd_lo"),
        F.max(F.when(F.col("_mtd"), F.col("trx_date"))).alias("mtd_hi"),
        F.max(F.when(~F.col("_mtd"), F.col("trx_date"))).alias("day_hi"),
    )
    has_mtd = F.col("mtd_lo").isNotNull()
    return both.select(
        F.when(has_mtd, F.col("mtd_lo")).otherwise(F.col("day_hi")).alias("date_from"),
        F.when(has_mtd, F.col("mtd_hi")).otherwise(F.col("day_hi")).alias("date_to"),
    )


def format_summary(summary: DataFrame) -> DataFrame:
    """The summary as finance reads it: whole numbers with dot thousands separators."""
    return summary.select(
        "position",
        "error_classification",
        *[C.format_thousands(c).alias(c) for c in SUMMARY_MEASURES],
    )


def detail_for_export(detail: DataFrame) -> DataFrame:
    """Details tagged by ``period`` with the export's period labels ('diario', 'MTD') first."""
    label = F.when(F.col("period") == "day", F.lit("diario")).otherwise(F.lit("MTD"))
    return detail.select(label.alias("period"), *DETAIL_COLUMNS)

# ---------------------------------------------------------------- history


def applied_fees_history(settlements: DataFrame, txn_fact: DataFrame, grain: str = "day",
                         scope: FeeScope = ALL_MERCHANTS, prune_facts: bool = False) -> DataFrame:
    """Audit-grain groups of every settlement day (or month), each audited on its own.

    The period key (``settlement_day`` or ``periodo``) is one more grouping
    key, so the whole history is one aggregation instead of one job per day.
    """
    picked = settlements.where(scope.predicate(F.col("merchant_id"), F.col("store_id")))
    attrs = settlement_fee_attributes(picked, txn_fact, prune_facts=prune_facts)
    if grain == "day":
        key, expr = "settlement_day", F.to_date("settlement_date")
    elif grain == "month":
        key, expr = "periodo", C.period_label("settlement_date", "month")
    else:
        raise ValueError(f"unknown grain {grain!r}")
    return aggregate_fee_grain(attrs.withColumn(key, expr), extra_keys=(key,))


def fee_discrepancies_history(settlements: DataFrame, txn_fact: DataFrame, tariffs_prepared: DataFrame,
                              grain: str = "day", scope: FeeScope = ALL_MERCHANTS,
                              prune_facts: bool = False) -> DataFrame:
    """Fee discrepancies for every settlement day (or month) of the history.

    ``prune_facts`` suits a few days' settlements (such as a streaming batch):
    the fact table is first narrowed to the transaction ids they reach.
    """
    key = "settlement_day" if grain == "day" else "periodo"
    applied = applied_fees_history(settlements, txn_fact, grain, scope, prune_facts)
    return fee_discrepancies(applied, tariffs_prepared, extra_keys=(key,))


def error_totals(detail: DataFrame, keys: Sequence[str], with_groups: bool = True) -> DataFrame:
    """Per key: groups, transactions, sales and money error (all-NULL error sums are 0)."""
    aggs = [
        F.coalesce(F.sum("trx_count"), F.lit(0)).cast("bigint").alias("affected_transactions"),
        F.coalesce(F.sum("sales_volume"), F.lit(0)).cast("decimal(38,2)").alias("affected_sales"),
        F.coalesce(F.sum("quantified_error"), F.lit(0)).cast("decimal(38,10)").alias("total_quantified_error"),
    ]
    if with_groups:
        aggs.insert(0, F.count(F.lit(1)).alias("n_groups"))
    return detail.groupBy(*keys).agg(*aggs)


def fee_error_by_merchant_month(history: DataFrame) -> DataFrame:
    keyed = history.withColumn("periodo", C.period_label("settlement_day", "month"))
    return error_totals(keyed, ["merchant_id", "periodo", "error_classification"])


def fee_error_daily_trend(history: DataFrame) -> DataFrame:
    return error_totals(history, ["settlement_day", "error_classification"])


def fee_error_by_brand_category(mtd_detail: DataFrame) -> DataFrame:
    return error_totals(mtd_detail, ["card_brand", "category", "card_present_flag", "error_classification"])


def top_merchants_by_error(mtd_detail: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the largest absolute money error (a top-k report)."""
    per = mtd_detail.groupBy("merchant_id").agg(
        F.coalesce(F.sum("quantified_error"), F.lit(0)).cast("decimal(38,10)").alias("total_quantified_error"),
        F.coalesce(F.sum("sales_volume"), F.lit(0)).cast("decimal(38,2)").alias("affected_sales"),
        F.count(F.lit(1)).alias("n_groups"),
    )
    top = per.orderBy(F.abs("total_quantified_error").desc(), F.col("merchant_id").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.abs("total_quantified_error").desc(), F.col("merchant_id").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "merchant_id", "total_quantified_error",
                      "affected_sales", "n_groups")


def fee_audit_by_month(monthly_detail: DataFrame, months: DataFrame) -> DataFrame:
    """Per settlement month and class, with a zero-filled total row per month.

    ``months`` lists every month holding settlements, so a month without
    findings still gets its total row.
    """
    by_class = error_totals(monthly_detail, ["periodo", "error_classification"], with_groups=False)
    totals = months.join(
        by_class.groupBy("periodo").agg(
            F.sum("affected_transactions").alias("affected_transactions"),
            F.sum("affected_sales").alias("affected_sales"),
            F.sum("total_quantified_error").alias("total_quantified_error"),
        ),
        "periodo",
        "left",
    ).select(
        "periodo",
        F.lit(GRAND_TOTAL_LABEL).alias("error_classification"),
        F.coalesce(F.col("affected_transactions"), F.lit(0)).cast("bigint").alias("affected_transactions"),
        F.coalesce(F.col("affected_sales"), F.lit(0)).cast("decimal(38,2)").alias("affected_sales"),
        F.coalesce(F.col("total_quantified_error"), F.lit(0)).cast("decimal(38,10)").alias("total_quantified_error"),
    )
    return by_class.unionByName(totals)


def settlement_months(settlements: DataFrame) -> DataFrame:
    return settlements.select(C.period_label("settlement_date", "month").alias("periodo")).distinct()


def uncovered_fee_groups(applied: DataFrame, tariffs_prepared: DataFrame) -> DataFrame:
    """Applied groups no valid tariff version covers, with the reason."""
    uncovered = match_tariffs(applied, tariffs_prepared, how="left_anti")
    keys = tariffs_prepared.where(F.col("join_key").isNotNull()).select(
        F.col("join_key").alias("_k")).distinct().withColumn("_has_key", F.lit(True))
    tagged = uncovered.join(keys, uncovered["join_key"] == keys["_k"], "left")
    reason = (
        F.when(F.col("join_key").isNull(), F.lit("no_join_key"))
        .when(F.col("_has_key").isNull(), F.lit("no_tariff"))
        .otherwise(F.lit("no_valid_version"))
    )
    return tagged.select(*APPLIED_COLUMNS, reason.alias("reason"))


def tariff_coverage_by_merchant(applied: DataFrame, tariffs_prepared: DataFrame) -> DataFrame:
    """Share of each merchant's sales in groups that some valid tariff version covers."""
    covered = match_tariffs(applied, tariffs_prepared, how="left_semi").select(
        "merchant_id", "sales_volume", F.lit(True).alias("covered"))
    uncovered = match_tariffs(applied, tariffs_prepared, how="left_anti").select(
        "merchant_id", "sales_volume", F.lit(False).alias("covered"))
    flagged = covered.unionByName(uncovered)
    per = flagged.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.count_if(F.col("covered")).alias("n_covered_groups"),
        F.coalesce(F.sum("sales_volume"), F.lit(0)).cast("decimal(38,2)").alias("sales_volume"),
        F.coalesce(F.sum(F.when(F.col("covered"), F.col("sales_volume"))), F.lit(0)).cast("decimal(38,2)").alias("covered_sales"),
    )
    share = F.when(F.col("sales_volume") != 0, F.col("covered_sales").cast("double") / F.col("sales_volume").cast("double"))
    return per.withColumn("coverage_share", share)


def tariff_change_impact(applied: DataFrame, tariffs_by_snapshot: Mapping[str, DataFrame]) -> DataFrame:
    """Per merchant the findings, money error and uncovered groups under the ``previous`` and the ``newest`` tariffs.

    One join prices every group against both, as their rows carry the snapshot in the key.
    """
    names = ("previous", "newest")
    tariffs = None
    for name in names:
        rows = tariffs_by_snapshot[name].select(
            F.lit(name).alias("of"), F.col("join_key").alias("key"), "start_date", "end_date",
            F.col("fee_card_present").alias("theoretical_fee_cp"), F.col("fee_card_not_present").alias("theoretical_fee_cnp"))
        tariffs = rows if tariffs is None else tariffs.unionByName(rows)
    groups = applied.withColumn("snapshot", F.explode(F.array(*map(F.lit, names))))
    priced = groups.join(tariffs, (F.col("snapshot") == F.col("of")) & (F.col("join_key") == F.col("key"))
                         & (F.col("start_date") <= F.col("trx_date")) & (F.col("trx_date") <= F.col("end_date")), "left")
    covered, finding = F.col("of").isNotNull(), F.col("of").isNotNull() & ~fee_is_right()
    error = F.when(finding, money_error(fee_gap(), F.col("sales_volume")))
    on = {name: F.col("snapshot") == name for name in names}
    sums = priced.groupBy("merchant_id").agg(
        *[F.count_if(on[n] & finding).alias(f"findings_{n}") for n in names],
        *[F.coalesce(F.sum(F.when(on[n], error)), F.lit(0)).cast("decimal(38,10)").alias(f"error_{n}") for n in names],
        *[F.count_if(on[n] & ~covered).alias(f"uncovered_{n}") for n in names])
    change = (F.col("error_newest") - F.col("error_previous")).cast("decimal(38,10)").alias("error_change")
    return sums.select("merchant_id", "findings_previous", "findings_newest", "error_previous", "error_newest", change,
                       "uncovered_previous", "uncovered_newest")


def merchant_error_streaks(history: DataFrame) -> DataFrame:
    """Longest run of consecutive error days per merchant (earliest among equals).

    Gaps-and-islands: day minus its rank within the merchant is constant along
    a run. The window holds one merchant's distinct error days, at most one row
    per calendar day.
    """
    days = history.select("merchant_id", "settlement_day").distinct()
    w = Window.partitionBy("merchant_id").orderBy("settlement_day")
    runs = days.withColumn("_grp", F.date_sub(F.col("settlement_day"), F.row_number().over(w).cast("int")))
    per_run = runs.groupBy("merchant_id", "_grp").agg(
        F.min("settlement_day").alias("streak_start"),
        F.max("settlement_day").alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("streak_days"),
    )
    best = per_run.groupBy("merchant_id").agg(
        F.sum("streak_days").cast("bigint").alias("n_error_days"),
        F.min_by(F.struct("streak_start", "streak_end", "streak_days"),
                 F.struct((-F.col("streak_days")).alias("a"), F.col("streak_start").alias("b"))).alias("_best"),
    )
    return best.select("merchant_id", "n_error_days", "_best.streak_start", "_best.streak_end", "_best.streak_days")


def sample_per_class(detail: DataFrame, k: int = 50, seed: int = 7, class_col: str = "error_classification") -> DataFrame:
    """Exactly min(k, n) rows per class, uniformly without replacement, reproducible by seed.

    Copies of a row are first collapsed into one row with its multiplicity m
    (a map-side combined count), so a row repeated many times never lands in
    one task. Only its min(m, k) smallest occurrence keys can ever be drawn;
    they are generated directly as the order statistics of m uniform keys
    (exponential spacings over a seeded hash), which keeps every occurrence
    equally likely. The k smallest keys per class win. Only candidates under
    a per-class cut-off (sized for about 3k keys) reach the ranking window; a
    class whose candidates fall short of k (vanishingly rare) is ranked over
    all its keys, which keeps the sample exact.
    """
    cols = detail.columns
    two53 = float(2 ** 53)
    distinct = detail.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    distinct = distinct.withColumn("_rh", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    j = F.least(F.col("_m"), F.lit(k)).cast("int")
    idx = F.sequence(F.lit(1), j)

    def uniform(i):
        h = F.xxhash64(F.lit(seed), F.col("_rh"), i)
        return (F.pmod(h, F.lit(2 ** 53)).cast("double") + F.lit(0.5)) / F.lit(two53)

    spacings = F.transform(idx, lambda i: -F.log(uniform(i)) / (F.col("_m") - i + F.lit(1)).cast("double"))
    keyed = distinct.withColumn("_sp", spacings).withColumn(
        "_keys",
        F.transform(idx, lambda i: F.lit(1.0) - F.exp(-F.aggregate(F.slice("_sp", 1, i), F.lit(0.0), lambda a, x: a + x))),
    )
    occ = keyed.select(*cols, "_m", F.posexplode("_keys").alias("_occ", "_u"))
    sizes = distinct.groupBy(class_col).agg(F.sum("_m").alias("_n"))
    cutoffs = sizes.select(class_col, "_n", F.least(F.lit(1.0), (F.lit(3.0 * k + 100.0)) / F.col("_n")).alias("_f"))
    with_cut = occ.join(F.broadcast(cutoffs), occ[class_col].eqNullSafe(cutoffs[class_col])).drop(cutoffs[class_col])
    short = (
        with_cut.groupBy(class_col, "_n").agg(F.count_if(F.col("_u") <= F.col("_f")).alias("_c"))
        .where(F.col("_c") < F.least(F.col("_n"), F.lit(k)))
        .select(F.col(class_col).alias("_short_class"), F.lit(True).alias("_short"))
    )
    cand = with_cut.join(F.broadcast(short), with_cut[class_col].eqNullSafe(short["_short_class"]), "left")
    cand = cand.where((F.col("_u") <= F.col("_f")) | F.coalesce(F.col("_short"), F.lit(False)))
    w = Window.partitionBy(class_col).orderBy("_u", *[F.col(c).asc_nulls_first() for c in cols], "_occ")
    picked = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return picked.select(*cols)

def fee_rate_quantiles(settlements: DataFrame, txn_fact: DataFrame, as_of: dt.date | None = None,
                       accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of the applied fee rate per brand, category and presence, month to date.

    ``percentile_approx`` keeps a bounded sketch per group, so a large group
    never materialises its values; rank error is at most n/accuracy.
    """
    if as_of is None:
        as_of = last_settlement_day(settlements)
    lo, hi = period_bounds(as_of, "mtd")
    attrs = settlement_fee_attributes(_in_period(settlements, lo, hi), txn_fact).where(
        F.col("applied_var_fee").isNotNull())
    q = F.percentile_approx("applied_var_fee", [0.5, 0.9, 0.99], accuracy)
    agg = attrs.groupBy("card_brand", "category", "card_present_flag").agg(
        F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return agg.select(
        "card_brand", "category", "card_present_flag", "n_rows",
        *[F.col("_q")[i].cast("decimal(12,6)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )
