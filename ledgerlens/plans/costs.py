"""Scheme-cost consolidation and source reconciliation.

Three feeds (acquired sales with their settlement header, declined
authorisations and check-ins) are aggregated per day, conformed to one
22-column layout, stacked and stamped with billing and accounting dates. The
reconciliation compares monthly control totals of the consolidated table with
the original feeds.

Every aggregate is a plain ``groupBy`` with partial (map-side) aggregation,
so a shuffle carries one row per group and partition rather than raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from ledgerlens.functions import columns as C
from ledgerlens.operators.frames import order_findings, reconcile, since, stack_feeds, union_sources
from ledgerlens.sources import slices

DEFAULT_START = dt.date(2025, 1, 1)
# Issuer that marks a foreign card in the sales feed.
SALES_FOREIGN_ISSUER = "999999-BCO_X"
AMOUNT = DecimalType(38, 2)

# (tipo_tx, fuente) labels of the three feeds.
FEED_SALES = ("VENTA", "ADQ")
FEED_DECLINED = ("RECHAZOS", "RECHAZOS")
FEED_CHECKIN = ("CHECKIN", "CHECKIN")

CONSOLIDATED_SCHEMA = StructType(
    [
        StructField("tipo_tx", StringType()),
        StructField("nacionalidad_tx", StringType()),
        StructField("tarjeta_presente", StringType()),
        StructField("tx_codigo_mandante", StringType()),
        StructField("fecha_tx", DateType()),
        StructField("monto_venta", AMOUNT),
        StructField("cant_trx", LongType()),
        *[StructField(f"costo_{i}", AMOUNT) for i in range(1, 11)],
        StructField("fuente", StringType()),
    ]
)

#: The consolidated table: the stacked feeds with their billing and accounting dates.
CONSOLIDATED_TABLE = StructType([
    *CONSOLIDATED_SCHEMA.fields,
    StructField("billing_date", DateType()),
    StructField("fecha_contable", DateType()),
    StructField("fecha_visa", IntegerType()),
    StructField("billing_date_2", DateType()),
])
CONSOLIDATED_COLUMNS = CONSOLIDATED_TABLE.fieldNames()


def _rounded(c: Column, digits: int = 0) -> Column:
    return F.round(c, digits).cast(AMOUNT)


def _thousands(c: Column) -> Column:
    """Exact division by 1000 for decimal amounts."""
    return c.cast("decimal(38,2)") * F.lit("0.001").cast("decimal(4,3)")


def sales_cost_daily(liquidaciones: DataFrame, costos_marcas: DataFrame, start: dt.date = DEFAULT_START,
                     foreign_issuers: Sequence[str] = (SALES_FOREIGN_ISSUER,)) -> DataFrame:
    """Daily sales volume, count and ten cost sums by type, nationality, presence and brand.

    Costs since ``start`` are paired with their settlement headers (inner);
    repeated header ids multiply the cost rows, as the header table dictates.
    """
    costs = since(costos_marcas, "fecha_tx", start)
    joined = liquidaciones.select("id", "tipo_tx", "emisor").join(costs, "id", "inner")
    keyed = joined.select(
        "tipo_tx",
        C.issuer_nationality("emisor", foreign_issuers).alias("nacionalidad_tx"),
        "tarjeta_presente",
        "marca",
        F.to_date("fecha_tx").alias("fecha_tx"),
        "monto_total",
        "tx_codigo",
        *[f"col_{i}" for i in range(1, 11)],
    )
    return keyed.groupBy("tipo_tx", "nacionalidad_tx", "tarjeta_presente", "marca", "fecha_tx").agg(
        _rounded(F.sum("monto_total")).alias("monto_venta"),
        F.count("tx_codigo").alias("cant_trx"),
        *[F.sum(f"col_{i}").cast(AMOUNT).alias(f"costo_{i}") for i in range(1, 11)],
    )


FEED_KEYS = ("nacionalidad_tx", "tarjeta_presente", "tx_codigo_mandante", "fecha_tx")


def declined_daily_exact(costos_rechazadas: DataFrame, start: dt.date = DEFAULT_START) -> DataFrame:
    """Exact (unrounded) daily sums of the declined feed; both the daily table and the
    monthly control totals derive from it, so the feed is scanned and shuffled once."""
    rows = since(costos_rechazadas, "tx_fecha_hora", start).withColumn("fecha_tx", F.to_date("tx_fecha_hora"))
    return rows.groupBy(*FEED_KEYS).agg(
        F.sum("tx_monto").alias("_amount"),
        F.count("tx_codigo").alias("cant_trx"),
        F.sum(F.col("col_1") + F.col("col_2")).alias("_cost_1"),
        *[F.sum(f"col_{i + 1}").alias(f"_cost_{i}") for i in range(2, 7)],
    )


def checkin_daily_exact(costos_checkin: DataFrame, start: dt.date = DEFAULT_START) -> DataFrame:
    """Exact daily sums of the check-in feed (shared by the daily table and the control totals)."""
    rows = since(costos_checkin, "fecha_venta", start).withColumn("fecha_tx", F.to_date("fecha_venta"))
    return rows.groupBy(*FEED_KEYS).agg(
        F.sum("tx_monto").alias("_amount"),
        F.count("tx_codigo").alias("cant_trx"),
        *[F.sum(f"col_{i}").alias(f"_cost_{i}") for i in range(1, 7)],
    )


def declined_cost_daily(costos_rechazadas: DataFrame, start: dt.date = DEFAULT_START) -> DataFrame:
    """Daily declined volume in thousands, count and six rounded costs."""
    daily = declined_daily_exact(costos_rechazadas, start)
    return daily.select(
        *FEED_KEYS,
        _rounded(_thousands(F.col("_amount"))).alias("monto_venta"),
        "cant_trx",
        *[_rounded(F.col(f"_cost_{i}")).alias(f"costo_{i}") for i in range(1, 7)],
    )


def checkin_cost_daily(costos_checkin: DataFrame, start: dt.date = DEFAULT_START) -> DataFrame:
    """Daily check-in volume in thousands, count and six costs in thousands (2 decimals)."""
    daily = checkin_daily_exact(costos_checkin, start)
    return daily.select(
        *FEED_KEYS,
        _rounded(_thousands(F.col("_amount"))).alias("monto_venta"),
        "cant_trx",
        *[_rounded(_thousands(F.col(f"_cost_{i}")), 2).alias(f"costo_{i}") for i in range(1, 7)],
    )


def with_billing_dates(df: DataFrame) -> DataFrame:
    """Adds billing Sunday, accounting date, accounting month number and the cut-off billing Sunday."""
    return df.withColumns(
        {
            "billing_date": C.billing_sunday("fecha_tx"),
            "fecha_contable": F.col("fecha_tx"),
            "fecha_visa": F.month("fecha_tx").cast(IntegerType()),
            "billing_date_2": C.billing_after_cutoff("fecha_tx"),
        }
    )


def consolidate_costs(sales: DataFrame, declined: DataFrame, checkin: DataFrame) -> DataFrame:
    """Stacks the three daily feeds into the 22-column consolidated layout.

    Sales keep their rows even when the type overwrite makes keys repeat; the
    two thousands-scaled feeds get 0 for cost columns 7 to 10.
    """
    s = sales.withColumnRenamed("marca", "tx_codigo_mandante").withColumns(
        {"tipo_tx": F.lit(FEED_SALES[0]), "fuente": F.lit(FEED_SALES[1])}
    )
    d = declined.withColumns({"tipo_tx": F.lit(FEED_DECLINED[0]), "fuente": F.lit(FEED_DECLINED[1])})
    c = checkin.withColumns({"tipo_tx": F.lit(FEED_CHECKIN[0]), "fuente": F.lit(FEED_CHECKIN[1])})
    zero_fill = {f"costo_{i}": 0 for i in range(7, 11)}
    stacked = stack_feeds([s], CONSOLIDATED_SCHEMA).unionByName(
        stack_feeds([d, c], CONSOLIDATED_SCHEMA, zero_fill)
    )
    return with_billing_dates(stacked).select(*CONSOLIDATED_COLUMNS)


def cost_consolidation(liquidaciones: DataFrame, costos_marcas: DataFrame, costos_rechazadas: DataFrame,
                       costos_checkin: DataFrame, start: dt.date = DEFAULT_START) -> DataFrame:
    return consolidate_costs(
        sales_cost_daily(liquidaciones, costos_marcas, start),
        declined_cost_daily(costos_rechazadas, start),
        checkin_cost_daily(costos_checkin, start),
    )


# ---------------------------------------------------------------- reconciliation

# Original feed per source label: (table, id column, timestamp column, amount column).
SOURCE_FEEDS = {
    "ADQ": ("costos_marcas", "id", "fecha_tx", "monto_total"),
    "RECHAZOS": ("costos_rechazadas", "tx_codigo", "tx_fecha_hora", "tx_monto"),
    "CHECKIN": ("costos_checkin", "tx_codigo", "fecha_venta", "tx_monto"),
}


def created_totals(consolidated: DataFrame) -> DataFrame:
    """Monthly totals of the consolidated side: plain sums of volume and count."""
    return consolidated.groupBy(
        "fuente", C.period_label("fecha_tx", "month").alias("periodo")
    ).agg(F.sum("monto_venta").cast(AMOUNT).alias("venta"), F.sum("cant_trx").cast("bigint").alias("trx"))


def original_totals(feed: DataFrame, id_col: str, ts_col: str, amount_col: str, start: dt.date = DEFAULT_START) -> DataFrame:
    """Monthly totals of a raw feed: amount in thousands rounded, count of ids."""
    return since(feed, ts_col, start).groupBy(C.period_label(ts_col, "month").alias("periodo")).agg(
        _rounded(_thousands(F.sum(amount_col))).alias("venta"), F.count(id_col).alias("trx")
    )


def _original_by_month(label: str, df: DataFrame, start: dt.date) -> DataFrame:
    """Monthly original totals of one feed. Declines and check-ins reuse their exact
    daily sums, which the consolidated side computes too, so the plan shares that
    aggregation instead of scanning the feed again."""
    if label in ("RECHAZOS", "CHECKIN"):
        daily = declined_daily_exact(df, start) if label == "RECHAZOS" else checkin_daily_exact(df, start)
        return daily.groupBy(C.period_label("fecha_tx", "month").alias("periodo")).agg(
            _rounded(_thousands(F.sum("_amount"))).alias("venta"), F.sum("cant_trx").cast("bigint").alias("trx"))
    _, id_col, ts_col, amount_col = SOURCE_FEEDS[label]
    return original_totals(df, id_col, ts_col, amount_col, start)


def reconciliation_control_totals(consolidated: DataFrame, feeds: Mapping[str, DataFrame],
                                  start: dt.date = DEFAULT_START) -> DataFrame:
    """Month and source pairs from either side, with zero-filled totals and differences."""
    originals = union_sources({label: _original_by_month(label, df, start) for label, df in feeds.items()})
    out = reconcile(created_totals(consolidated), originals, ["periodo", "fuente"], ["venta", "trx"])
    return out.select(
        "periodo",
        "fuente",
        F.col("venta_creada").cast(AMOUNT).alias("venta_creada"),
        F.col("trx_creada").cast("bigint").alias("trx_creada"),
        F.col("venta_original").cast(AMOUNT).alias("venta_original"),
        F.col("trx_original").cast("bigint").alias("trx_original"),
        F.col("diferencia_venta").cast(AMOUNT).alias("diferencia_venta"),
        F.col("diferencia_trx").cast("bigint").alias("diferencia_trx"),
    )


def source_reconciliation(control_totals: DataFrame, compared: Sequence[str] = ("diferencia_trx",)) -> DataFrame:
    """Pairs whose compared measures differ, numbered by month then source."""
    cond = None
    for m in compared:
        c = F.col(m) != 0
        cond = c if cond is None else (cond | c)
    return order_findings(control_totals.where(cond), ["periodo", "fuente"])


# ---------------------------------------------------------------- views of the consolidated table


def cost_by_billing_week(consolidated: DataFrame) -> DataFrame:
    """Per billing Sunday and source: rows and sums of volume, count and the ten costs."""
    return consolidated.groupBy("billing_date", "fuente").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("monto_venta").cast(AMOUNT).alias("monto_venta"),
        F.sum("cant_trx").cast("bigint").alias("cant_trx"),
        *[F.sum(f"costo_{i}").cast(AMOUNT).alias(f"costo_{i}") for i in range(1, 11)],
    )


def _total_cost() -> Column:
    total = F.lit(0)
    for i in range(1, 11):
        total = total + F.coalesce(F.col(f"costo_{i}"), F.lit(0))
    return total


def cost_monthly_by_brand(consolidated: DataFrame) -> DataFrame:
    """Per month, source and brand: volume, count and total cost (NULL costs as 0)."""
    return consolidated.groupBy(
        C.period_label("fecha_tx", "month").alias("periodo"), "fuente", "tx_codigo_mandante"
    ).agg(
        F.sum("monto_venta").cast(AMOUNT).alias("monto_venta"),
        F.sum("cant_trx").cast("bigint").alias("cant_trx"),
        F.sum(_total_cost()).cast(AMOUNT).alias("total_cost"),
    )


def scheme_cost_rate(consolidated: DataFrame, fuente: str = FEED_SALES[1]) -> DataFrame:
    """Monthly scheme cost as a share of acquired volume, per brand."""
    rows = consolidated.where(F.col("fuente") == F.lit(fuente))
    agg = rows.groupBy(C.period_label("fecha_tx", "month").alias("periodo"), "tx_codigo_mandante").agg(
        F.sum("monto_venta").cast(AMOUNT).alias("monto_venta"),
        F.sum(_total_cost()).cast(AMOUNT).alias("total_cost"),
    )
    rate = F.when(F.col("monto_venta") != 0, F.col("total_cost").cast("double") / F.col("monto_venta").cast("double"))
    return agg.withColumn("cost_rate", rate)


def reconciliation_by_day(consolidated: DataFrame, feeds: Mapping[str, DataFrame], start: dt.date = DEFAULT_START) -> DataFrame:
    """Day and source pairs whose transaction counts differ between the two sides."""
    created = consolidated.groupBy("fuente", F.col("fecha_tx").alias("dia")).agg(
        F.sum("monto_venta").cast(AMOUNT).alias("venta"), F.sum("cant_trx").cast("bigint").alias("trx"))
    per_day = {}
    for label, df in feeds.items():
        _, id_col, ts_col, amount_col = SOURCE_FEEDS[label]
        per_day[label] = since(df, ts_col, start).groupBy(F.to_date(ts_col).alias("dia")).agg(
            _rounded(_thousands(F.sum(amount_col))).alias("venta"), F.count(id_col).alias("trx"))
    originals = union_sources(per_day)
    out = reconcile(created, originals, ["dia", "fuente"], ["venta", "trx"])
    out = out.select(
        "dia",
        "fuente",
        F.col("venta_creada").cast(AMOUNT).alias("venta_creada"),
        F.col("trx_creada").cast("bigint").alias("trx_creada"),
        F.col("venta_original").cast(AMOUNT).alias("venta_original"),
        F.col("trx_original").cast("bigint").alias("trx_original"),
        F.col("diferencia_venta").cast(AMOUNT).alias("diferencia_venta"),
        F.col("diferencia_trx").cast("bigint").alias("diferencia_trx"),
    )
    return out.where(F.col("diferencia_trx") != 0)


# ---------------------------------------------------------------- earlier states of the table


def loaded_feeds(feeds: Mapping[str, DataFrame], sales_log: DataFrame, other_log: DataFrame,
                 in_time: Callable[[Column, Column], Column]) -> dict[str, DataFrame]:
    """The feeds cut to rows for which ``in_time`` holds, given when a row was loaded and its event time.

    A sale counts from when both its cost row and its header were there. Rows
    that no log mentions count as loaded at their event time, and headers
    without a load time as always there.
    """
    cut = {}
    for label, df in feeds.items():
        _, id_col, ts_col, _ = SOURCE_FEEDS[label]
        log, own = (sales_log, "costo_cargado_en") if label == "ADQ" else (other_log, "cargado_en")
        header = F.min("cabecera_cargada_en") if label == "ADQ" else F.lit(None).cast("timestamp_ntz")
        times = log.groupBy(id_col).agg(F.min(own).alias("_own"), header.alias("_header"))
        loaded = F.greatest(F.coalesce("_own", ts_col), "_header")
        cut[label] = df.join(times, id_col, "left").where(in_time(loaded, F.col(ts_col))).select(*df.columns)
    return cut


def cost_consolidation_as_of(liquidaciones: DataFrame, feeds: Mapping[str, DataFrame], sales_log: DataFrame,
                             other_log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The consolidated table as the loads up to ``as_of`` made it."""
    cut = loaded_feeds(feeds, sales_log, other_log, lambda loaded, _: loaded <= C.ntz_literal(as_of))
    return cost_consolidation(liquidaciones, cut["ADQ"], cut["RECHAZOS"], cut["CHECKIN"])


def weekly_invoice_revisions(liquidaciones: DataFrame, feeds: Mapping[str, DataFrame], sales_log: DataFrame,
                             other_log: DataFrame) -> DataFrame:
    """Per billing Sunday and source what its invoice covered, what it would cover now, and the difference.

    An invoice is drawn up when its Sunday ends. All rows of an invoice share
    that moment, so one cut of the feeds gives every invoice its own version.
    """
    in_time = lambda loaded, event: loaded < F.date_add(C.billing_after_cutoff(F.to_date(event)), 1).cast("timestamp_ntz")
    cut = loaded_feeds(feeds, sales_log, other_log, in_time)
    versions = {"invoiced": cut, "current": feeds}
    tables = [cost_consolidation(liquidaciones, f["ADQ"], f["RECHAZOS"], f["CHECKIN"]).withColumn("_version", F.lit(name))
              for name, f in versions.items()]
    measures = {"trx": (F.col("cant_trx"), "bigint"), "sales": (F.col("monto_venta"), AMOUNT), "cost": (_total_cost(), AMOUNT)}
    sums = [F.coalesce(F.sum(F.when(F.col("_version") == v, value)), F.lit(0)).cast(kind).alias(f"{v}_{name}")
            for name, (value, kind) in measures.items() for v in versions]
    late = lambda name, kind: (F.col(f"current_{name}") - F.col(f"invoiced_{name}")).cast(kind).alias(f"late_{name}")
    return tables[0].unionByName(tables[1]).groupBy("billing_date_2", "fuente").agg(*sums).select(
        "billing_date_2", "fuente", "invoiced_trx", "current_trx", late("trx", "bigint"),
        "invoiced_sales", "current_sales", "invoiced_cost", "current_cost", late("cost", AMOUNT))


# ---------------------------------------------------------------- incremental refresh

#: What a refresh replaces as a whole.
SLICE = ("fuente", "fecha_tx")
FEED_TIMESTAMP = {"ADQ": "fecha_tx", "RECHAZOS": "tx_fecha_hora", "CHECKIN": "fecha_venta"}


def touched_slices(new_rows: Mapping[str, DataFrame], start: dt.date = DEFAULT_START) -> DataFrame:
    """Distinct (fuente, fecha_tx day) pairs that newly arrived feed rows touch."""
    out = None
    for label, df in new_rows.items():
        s = since(df, FEED_TIMESTAMP[label], start).select(
            F.lit(label).alias("fuente"), F.to_date(FEED_TIMESTAMP[label]).alias("fecha_tx")).distinct()
        out = s if out is None else out.unionByName(s)
    return out.distinct()


def rebuilt_slices(new_rows: Mapping[str, DataFrame], liquidaciones: DataFrame, all_marcas: DataFrame,
                   all_rechazadas: DataFrame, all_checkin: DataFrame, start: dt.date = DEFAULT_START,
                   new_headers: DataFrame | None = None) -> tuple[list[tuple[str, dt.date]], DataFrame]:
    """The (fuente, day) slices that new rows touch, and all rows of these slices built from the full feeds.

    ``new_headers`` are settlement headers that arrived with the batch; they
    touch the days of their sales, which may have been loaded long before.
    Slices are sources and calendar days, so their list is short. The feeds are
    read from the first to the last touched day only.
    """
    if new_headers is not None:
        completed = all_marcas.join(new_headers.select("id"), "id", "left_semi")
        new_rows = {**new_rows, "ADQ": new_rows["ADQ"].unionByName(completed) if "ADQ" in new_rows else completed}
    touched = [tuple(r) for r in touched_slices(new_rows, start).collect()] if new_rows else []

    def pruned(df: DataFrame, label: str) -> DataFrame:
        days, moment = sorted(day for source, day in touched if source == label), F.col(FEED_TIMESTAMP[label])
        if not days:
            return df.where(F.lit(False))
        span = (moment >= C.ntz_literal(days[0])) & (moment < C.ntz_literal(days[-1] + dt.timedelta(days=1)))
        return df.where(span & F.to_date(moment).isin(days))

    return touched, cost_consolidation(liquidaciones, pruned(all_marcas, "ADQ"), pruned(all_rechazadas, "RECHAZOS"),
                                       pruned(all_checkin, "CHECKIN"), start).select(*CONSOLIDATED_COLUMNS)


def merge_cost_batch(spark, target_root: str, batch_id: int, new_rows: Mapping[str, DataFrame],
                     liquidaciones: DataFrame, all_marcas: DataFrame, all_rechazadas: DataFrame,
                     all_checkin: DataFrame, start: dt.date = DEFAULT_START,
                     new_headers: DataFrame | None = None) -> bool:
    """Merges one batch of newly arrived feed rows into the cost table at ``target_root``; the first one creates it.

    Only the (fuente, day) slices that the batch touches are written. They are
    replaced whole, so rows are never appended twice, and become visible all at
    once; a failed run leaves the table as it was. A batch that the table
    already holds is skipped. Of two merges at a time both count, unless they
    touch the same slice: then the later one fails and has to be run again.
    Returns whether the batch was merged now.
    """
    base = slices.current_list(spark, target_root)
    if batch_id in base.batches:
        return False
    touched, rebuilt = rebuilt_slices(new_rows, liquidaciones, all_marcas, all_rechazadas, all_checkin, start, new_headers)
    slices.replace_slices(rebuilt, target_root, SLICE, [slices.slice_path(SLICE, s) for s in touched], base, batch_id)
    return True


def merged_costs(spark, target_root: str) -> DataFrame:
    """The cost table that ``merge_cost_batch`` keeps."""
    return slices.read_slices(spark, target_root, CONSOLIDATED_TABLE)
