"""Data-quality findings about the inputs of the audits: tariff book defects,
duplicate and orphan facts, unmatched cost rows, conflicting targets and
segmentation gaps. Each returns the offending keys; empty means healthy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions import columns as C
from ledgerlens.operators.frames import require_columns, since
from ledgerlens.plans.fees import REQUIRED_TARIFF_COLUMNS

TARIFF_LINE = (
    "merchant_identifier",
    "mcc_code",
    "card_brand",
    "product_category",
    "start_date",
    "end_date",
    "fee_card_present",
    "fee_card_not_present",
)


# ---------------------------------------------------------------- tariff book


def _snapshot_paths(tariffs: DataFrame, n: int, suffix: str = ".csv") -> list[str]:
    """Paths of the ``n`` newest CSV snapshots, newest first (a handful of strings)."""
    candidates = (
        tariffs.where(F.lower(F.col("source_file")).endswith(suffix.lower()))
        .groupBy("source_file")
        .agg(F.max("file_modified").alias("file_modified"))
        .orderBy(F.col("file_modified").desc(), F.col("source_file").asc())
        .limit(n)
    )
    return [r["source_file"] for r in candidates.collect()]


def tariff_row_quarantine(tariffs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rows of the newest snapshot that cannot be matched, with the first failing reason and the ``extra`` columns."""
    require_columns(tariffs, REQUIRED_TARIFF_COLUMNS)
    paths = _snapshot_paths(tariffs, 1)
    if not paths:
        raise FileNotFoundError("no CSV tariff snapshot found in the tariff store")
    raw = tariffs.where(F.col("source_file") == F.lit(paths[0]))
    prepared = raw.select(
        "*",
        F.col("start_date").alias("start_date_text"),
        F.col("end_date").alias("end_date_text"),
        C.parse_date("start_date").alias("_start"),
        C.open_ended_date("end_date").alias("_end"),
        C.tariff_key("merchant_identifier", "mcc_code", "card_brand", "product_category").alias("_key"),
    )
    reason = (
        F.when(F.col("_key").isNull(), F.lit("missing_key_part"))
        .when(F.col("_start").isNull(), F.lit("bad_start_date"))
        .when(F.col("_end").isNull(), F.lit("bad_end_date"))
        .when(F.col("_start") > F.col("_end"), F.lit("start_after_end"))
        .when(F.col("fee_card_present").isNull() | F.col("fee_card_not_present").isNull(), F.lit("missing_fee"))
    )
    return prepared.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "merchant_identifier", "mcc_code", "card_brand", "product_category", "start_date_text", "end_date_text",
        "fee_card_present", "fee_card_not_present", "reason", *extra,
    )


def overlapping_tariff_versions(prepared: DataFrame) -> DataFrame:
    """Join keys whose validity ranges overlap, counted without pairing rows.

    A sweep over start and end events per key gives both the number of
    overlapping pairs (all pairs minus pairs where one ends before the other
    starts) and the days covered twice or more.
    """
    rows = prepared.where(F.col("join_key").isNotNull() & F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    n_rows = rows.groupBy("join_key").agg(F.count(F.lit(1)).alias("n_rows"))
    valid = rows.where(F.col("start_date") <= F.col("end_date")).select("join_key", "start_date", "end_date")

    # Pairs that do not overlap: (i, j) with end_i < start_j.
    starts = valid.groupBy("join_key", F.col("start_date").alias("d")).agg(F.count(F.lit(1)).alias("n_start"))
    ends = valid.groupBy("join_key", F.col("end_date").alias("d")).agg(F.count(F.lit(1)).alias("n_end"))
    ev = starts.join(ends, ["join_key", "d"], "full").fillna(0, ["n_start", "n_end"])
    w_before = Window.partitionBy("join_key").orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("_ends_before", F.coalesce(F.sum("n_end").over(w_before), F.lit(0)))
    disjoint = ev.groupBy("join_key").agg(
        F.sum(F.col("n_start") * F.col("_ends_before")).alias("_disjoint"),
        F.sum("n_start").alias("_m"),
    )
    pairs = disjoint.select(
        "join_key",
        ((F.col("_m") * (F.col("_m") - 1) / 2) - F.col("_disjoint")).cast("bigint").alias("n_overlapping_pairs"),
    )

    # Coverage sweep: +1 at start, -1 the day after end.
    deltas = valid.select("join_key", F.col("start_date").alias("d"), F.lit(1).alias("delta")).unionByName(
        valid.select("join_key", F.date_add("end_date", 1).alias("d"), F.lit(-1).alias("delta"))
    )
    per_day = deltas.groupBy("join_key", "d").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("join_key").orderBy("d")
    cover = per_day.withColumn("cov", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "next_d", F.lead("d").over(w)
    )
    double = cover.where(F.col("cov") >= 2).groupBy("join_key").agg(
        F.min("d").alias("first_overlap_day"), F.max(F.date_sub("next_d", 1)).alias("last_overlap_day")
    )
    return (
        pairs.where(F.col("n_overlapping_pairs") > 0)
        .join(n_rows, "join_key")
        .join(double, "join_key", "left")
        .select("join_key", "n_rows", "n_overlapping_pairs", "first_overlap_day", "last_overlap_day")
    )


def two_newest_snapshots(tariffs: DataFrame) -> dict[str, DataFrame] | None:
    """Rows of the ``newest`` and the ``previous`` CSV snapshot; None if there are fewer than two."""
    paths = _snapshot_paths(tariffs, 2)
    return {name: tariffs.where(F.col("source_file") == path) for name, path in zip(("newest", "previous"), paths)} if len(paths) == 2 else None


def tariff_snapshot_diff(tariffs: DataFrame) -> DataFrame:
    """Lines whose occurrence count differs between the previous and the newest snapshot."""
    paths = _snapshot_paths(tariffs, 2)
    if len(paths) < 2:
        return tariffs.limit(0).select(
            *TARIFF_LINE, F.lit(0).cast("bigint").alias("old_count"), F.lit(0).cast("bigint").alias("new_count"),
            F.lit(None).cast("string").alias("status"))
    new, old = paths
    both = tariffs.where(F.col("source_file").isin(new, old))
    counts = both.groupBy(*TARIFF_LINE).agg(
        F.count_if(F.col("source_file") == F.lit(old)).alias("old_count"),
        F.count_if(F.col("source_file") == F.lit(new)).alias("new_count"),
    )
    status = (
        F.when(F.col("old_count") == 0, F.lit("added"))
        .when(F.col("new_count") == 0, F.lit("removed"))
        .otherwise(F.lit("count_changed"))
    )
    return counts.where(F.col("old_count") != F.col("new_count")).withColumn("status", status)


# ---------------------------------------------------------------- facts and settlements


def _maybe_repeated(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``rows`` without most of those whose values in ``cols`` occur once.

    A first pass groups only a 64-bit hash of the values, so that a task never
    holds whole rows; a rare hash collision lets single rows through.
    """
    hashed = rows.withColumn("_h", F.xxhash64(*[F.col(c) for c in cols]))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h")
    return hashed.join(repeated, "_h", "left_semi").drop("_h")


def fact_code_conflicts(txn_fact: DataFrame) -> DataFrame:
    """Codes with several fact rows: rows, distinct rows (NULLs equal), ids, disagreement.

    Nearly every code has one row; those leave before the distinct counts,
    which hold each row three times.
    """
    cols = txn_fact.columns
    agg = _maybe_repeated(txn_fact, ["transaction_code"]).groupBy("transaction_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*cols)).alias("n_distinct_rows"),
        F.count_distinct("transaction_id").alias("n_transaction_ids"),
    )
    return agg.where(F.col("n_rows") > 1).withColumn("values_disagree", F.col("n_distinct_rows") > 1)


def repeated_settlements(settlements: DataFrame) -> DataFrame:
    """Distinct settlement rows occurring at least twice, with their copy count.

    Only rows whose hash occurs more than once go through the exact group-by
    on all columns, where NULLs compare equal.
    """
    cols = settlements.columns
    return _maybe_repeated(settlements, cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def settlements_without_fact(settlements: DataFrame, txn_fact: DataFrame) -> DataFrame:
    """Per merchant and settlement day: rows, codes and volume whose code has no fact row."""
    orphans = settlements.join(txn_fact.select("transaction_code"), "transaction_code", "left_anti")
    return orphans.groupBy("merchant_id", F.to_date("settlement_date").alias("settlement_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("transaction_code").alias("n_codes"),
        F.sum("gross_amount").cast("decimal(38,2)").alias("gross_amount"),
    )


def orphan_reversals(settlements: DataFrame, txn_fact: DataFrame) -> DataFrame:
    """Reversal settlements whose transaction id has no fact row with another code."""
    per_id = txn_fact.groupBy("transaction_id").agg(
        F.count_distinct("transaction_code").alias("_codes"),
        F.bool_or(F.coalesce(F.col("mcc_code").isNotNull() & (F.col("mcc_code") != "0"), F.lit(False))).alias(
            "mcc_code_known"),
    )
    # A plain prefix test (NULL fails the filter) is pushed to the scan.
    reversals = settlements.where(F.col("transaction_type").startswith("ANULACION")).select(
        "transaction_code", "merchant_id", "settlement_date")
    rows = reversals.join(txn_fact.select("transaction_code", "transaction_id"), "transaction_code").join(
        per_id.where(F.col("_codes") == 1), "transaction_id")
    return rows.groupBy("transaction_code", "transaction_id").agg(
        F.min_by("merchant_id", F.struct("settlement_date", "merchant_id")).alias("merchant_id"),
        F.min("settlement_date").alias("settlement_date"),
        F.first("mcc_code_known").alias("mcc_code_known"),
    )


def settlement_lag_profile(settlements: DataFrame) -> DataFrame:
    """Per settlement day: how many rows arrive 0, 1, 2, 3-7, >7 days late, early, unknown, or from earlier months."""
    sd = F.to_date("settlement_date")
    td = F.to_date("transaction_date")
    lag = F.datediff(sd, td)
    return settlements.groupBy(sd.alias("settlement_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lag == 0).alias("n_lag_0"),
        F.count_if(lag == 1).alias("n_lag_1"),
        F.count_if(lag == 2).alias("n_lag_2"),
        F.count_if(lag.between(3, 7)).alias("n_lag_3_7"),
        F.count_if(lag > 7).alias("n_lag_over_7"),
        F.count_if(lag < 0).alias("n_lag_negative"),
        F.count_if(td.isNull()).alias("n_lag_unknown"),
        F.count_if(F.trunc(td, "month") < F.trunc(sd, "month")).alias("n_prior_month"),
    )


def merchant_daily_totals(settlements: DataFrame) -> DataFrame:
    """Per merchant and settlement day: rows, distinct codes, gross, commissions and reversals."""
    return settlements.groupBy("merchant_id", F.to_date("settlement_date").alias("settlement_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("transaction_code").alias("n_codes"),
        F.sum("gross_amount").cast("decimal(38,2)").alias("gross_amount"),
        F.sum("commission_amount").cast("decimal(38,2)").alias("commission_amount"),
        F.count_if(C.is_reversal("transaction_type")).alias("n_reversals"),
    )


#: Sketches that one task may hold at a time; at the default precision they take about 100 MB.
SKETCHES_PER_TASK = 8192


def approx_distinct_codes_by_merchant_month(settlements: DataFrame, rsd: float = 0.01,
                                            sketches_per_task: int = SKETCHES_PER_TASK) -> DataFrame:
    """Exact row counts and HyperLogLog++ distinct-code estimates per merchant and month.

    A sketch has its full size however few codes it has seen. Where there are
    more of them than a task should hold, the rows are dealt by merchant and
    month first: each sketch then exists in one task only, and the number of
    tasks follows the number of sketches. A few sketches are combined instead.
    """
    rows = settlements.select("merchant_id", C.period_label("settlement_date", "month").alias("periodo"), "transaction_code")
    sketches = rows.agg(F.approx_count_distinct(F.struct("merchant_id", "periodo"))).first()[0]
    if sketches > sketches_per_task:
        tasks = max(sketches // sketches_per_task + 1, rows.sparkSession.sparkContext.defaultParallelism)
        rows = rows.repartition(tasks, "merchant_id", "periodo")
    return rows.groupBy("merchant_id", "periodo").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("transaction_code", rsd).alias("approx_codes"),
    )


# ---------------------------------------------------------------- cost feeds


def sales_cost_join_audit(liquidaciones: DataFrame, costos_marcas: DataFrame, start: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Per month: cost rows, rows without header, joined rows after header fan-out, NULL codes."""
    headers = liquidaciones.groupBy("id").agg(F.count(F.lit(1)).alias("_h"))
    rows = since(costos_marcas, "fecha_tx", start).join(headers, "id", "left")
    return rows.groupBy(C.period_label("fecha_tx", "month").alias("periodo")).agg(
        F.count(F.lit(1)).alias("n_cost_rows"),
        F.count_if(F.col("_h").isNull()).alias("n_unmatched"),
        F.coalesce(F.sum("_h"), F.lit(0)).cast("bigint").alias("n_joined"),
        F.count_if(F.col("tx_codigo").isNull()).alias("n_null_code"),
    )


# ---------------------------------------------------------------- targets and segmentation


def target_id_conflicts(objetivos: DataFrame, transacciones: DataFrame) -> DataFrame:
    """Target ids that occur more than once, with their value spread and movement count."""
    dup = objetivos.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("objetivo").alias("n_distinct_values"),
        F.min("objetivo").alias("min_objetivo"),
        F.max("objetivo").alias("max_objetivo"),
    ).where(F.col("n_rows") > 1)
    moves = transacciones.join(dup.select("id"), "id", "left_semi").groupBy("id").agg(
        F.count(F.lit(1)).alias("n_movements"))
    return dup.join(moves, "id", "left").withColumn("n_movements", F.coalesce(F.col("n_movements"), F.lit(0)).cast("bigint"))


def target_coverage_daily(transacciones: DataFrame, objetivos: DataFrame) -> DataFrame:
    """Per merchant and day: joined movement rows with no target, a low one (< 1) or a usable one."""
    rows = transacciones.select("id", "id_comercio", "fecha_tx").join(objetivos.select("id", "objetivo"), "id", "left")
    return rows.groupBy("id_comercio", F.to_date("fecha_tx").alias("dia")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("objetivo").isNull()).alias("n_missing"),
        F.count_if(F.col("objetivo") < 1).alias("n_below"),
        F.count_if(F.col("objetivo") >= 1).alias("n_ok"),
    )


def watchlist_not_segmented(lista_comercios: DataFrame, segmentacion: DataFrame) -> DataFrame:
    """Listed ids with no segmentation row (exact text), and whether trimming would match."""
    listed = lista_comercios.groupBy("rut_comercio").agg(F.count(F.lit(1)).alias("listed_times"))
    seg = segmentacion.select("rut_comercio").distinct()
    missing = listed.join(seg, "rut_comercio", "left_anti")
    trimmed = seg.select(F.col("rut_comercio").alias("_seg"), F.lit(True).alias("_hit"))
    out = missing.join(trimmed, F.regexp_replace(missing["rut_comercio"], r"^\s+|\s+$", "") == trimmed["_seg"], "left")
    return out.groupBy("rut_comercio", "listed_times").agg(
        F.coalesce(F.max("_hit"), F.lit(False)).alias("matches_after_trim"))


def merchant_class_conflicts(segmentacion: DataFrame) -> DataFrame:
    """Merchants with two or more distinct final classes (exact text), listed in code-point order."""
    agg = segmentacion.groupBy("rut_comercio").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("clasificacion_final").alias("n_classes"),
        F.array_join(F.array_sort(F.collect_set("clasificacion_final")), " | ").alias("classes"),
    )
    return agg.where(F.col("n_classes") >= 2)


def expiring_tariff_keys(prepared: DataFrame, as_of: dt.date, horizon_days: int = 30) -> DataFrame:
    """Tariff keys whose last valid version ends within ``horizon_days`` after ``as_of``.

    Sales under such a key stop matching any tariff after that day, so the
    audit would silently drop them (as uncovered groups) unless a new version
    is loaded. Keys already expired before ``as_of`` are listed too, with a
    negative ``days_left``. Rows with a missing key or bound take no part.
    """
    valid = prepared.where(F.col("join_key").isNotNull() & F.col("start_date").isNotNull()
                           & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date")))
    per_key = valid.groupBy("join_key").agg(
        F.max("end_date").alias("last_end_date"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    days_left = F.datediff(F.col("last_end_date"), F.lit(as_of))
    return per_key.withColumn("days_left", days_left).where(F.col("days_left") <= horizon_days)


SALE_TYPES = ("VENTA", "VENTA_PROPINA")
CHARGEBACK_TYPE = "CONTRACARGO"


def chargeback_ratio_by_merchant_month(settlements: DataFrame) -> DataFrame:
    """Chargebacks and reversals against sales per merchant and settlement month.

    Sales are the sale types; chargeback and reversal volumes are absolute
    gross amounts. Ratios are doubles, NULL when the month has no sales (or no
    sales volume). Card schemes watch the count ratio against fixed thresholds.
    """
    t = F.col("transaction_type")
    sale = t.isin(*SALE_TYPES)
    chargeback = t == F.lit(CHARGEBACK_TYPE)
    reversal = C.is_reversal(t)
    agg = settlements.groupBy("merchant_id", C.period_label("settlement_date", "month").alias("periodo")).agg(
        F.count_if(sale).alias("n_sales"),
        F.coalesce(F.sum(F.when(sale, F.col("gross_amount"))), F.lit(0)).cast("decimal(38,2)").alias("sales_volume"),
        F.count_if(chargeback).alias("n_chargebacks"),
        F.coalesce(F.sum(F.when(chargeback, F.abs("gross_amount"))), F.lit(0)).cast("decimal(38,2)").alias("chargeback_volume"),
        F.count_if(reversal).alias("n_reversals"),
        F.coalesce(F.sum(F.when(reversal, F.abs("gross_amount"))), F.lit(0)).cast("decimal(38,2)").alias("reversal_volume"),
    )
    return agg.withColumns({
        "chargeback_ratio": F.when(F.col("n_sales") > 0, F.col("n_chargebacks") / F.col("n_sales")),
        "chargeback_volume_ratio": F.when(F.col("sales_volume") != 0,
                                          F.col("chargeback_volume").cast("double") / F.col("sales_volume").cast("double")),
    })
