"""Estimates drawn from the history: missing margin targets, next weeks' scheme
costs, unusual applied fees and proposed merchant classes.

Group statistics use ``percentile_approx`` (a bounded sketch per group) or count
equal values first, so a merchant holding a large share of the rows never
materialises its values in one place. The class model uses Spark ML, trained across the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.frames import saved

MEDIAN_ACCURACY = 10000


def _median(col: str) -> Column:
    return F.percentile_approx(col, 0.5, MEDIAN_ACCURACY)


# ---------------------------------------------------------------- margin targets


def target_imputation(transacciones: DataFrame, objetivos: DataFrame) -> DataFrame:
    """Estimated target for each movement without a usable one.

    The estimate weighs the median known targets of all movements, of the same
    type, of the merchant and of both together by how many there are. ``basis``
    names the narrowest of these that has any and ``n_basis`` tells how many. Movements whose id repeats are copies and count once.
    """
    moves = transacciones.dropDuplicates(["id"]).select("id", "id_comercio", "tipo_tx", "fecha_tx")
    known_ids = objetivos.where(F.col("objetivo").isNotNull()).select("id", "objetivo")
    known = moves.join(known_ids, "id")
    missing = moves.join(known_ids.select("id"), "id", "left_anti")
    return impute_from(known, missing)


#: Broader levels first; each is corrected by the next one.
TARGET_LEVELS = {"type": ("tipo_tx",), "merchant": ("id_comercio",), "merchant_type": ("id_comercio", "tipo_tx")}


def impute_from(known: DataFrame, missing: DataFrame, full_weight: int = 30) -> DataFrame:
    """Fills ``objetivo`` for ``missing`` movements from the targets of ``known`` ones.

    Starting with the median of all, each narrower level pulls the estimate
    towards its own median, the more so the more known targets it has, and
    wholly from ``full_weight`` on. One aggregation gives the medians of all levels.
    """
    sets = [*TARGET_LEVELS.values(), ()]
    keys = [F.col("id_comercio"), F.col("tipo_tx")]
    stats = known.groupingSets([[F.col(k) for k in keys_] for keys_ in sets], *keys).agg(
        F.grouping_id().alias("_level"), _median("objetivo").cast("double").alias("_median"), F.count(F.lit(1)).alias("_n"))
    level = {name: sum(bit for bit, key in ((2, "id_comercio"), (1, "tipo_tx")) if key not in used) for name, used in TARGET_LEVELS.items()}
    overall = stats.where(F.col("_level") == 3).select(
        F.col("_median").alias("_estimate"), F.col("_n").alias("_n_basis"), F.lit("global").alias("_basis"))
    out = missing.crossJoin(overall)
    for name, used in TARGET_LEVELS.items():
        own = stats.where(F.col("_level") == level[name]).select(*[F.col(k).alias(f"_k_{k}") for k in used], "_median", "_n")
        share = F.least(F.lit(1.0), F.col("_n") / full_weight)
        met = F.col("_n").isNotNull()
        out = out.join(own, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in used], "left").withColumns({
            "_estimate": F.when(met, share * F.col("_median") + (1 - share) * F.col("_estimate")).otherwise(F.col("_estimate")),
            "_basis": F.when(met, F.lit(name)).otherwise(F.col("_basis")),
            "_n_basis": F.coalesce("_n", "_n_basis")}).drop("_median", "_n", *[f"_k_{k}" for k in used])
    return out.select("id", "id_comercio", "tipo_tx", "fecha_tx", F.col("_estimate").cast("decimal(18,4)").alias("estimated_objetivo"),
                      F.col("_basis").alias("basis"), F.col("_n_basis").cast("bigint").alias("n_basis"))


# ---------------------------------------------------------------- cost forecast


def daily_cost_forecast(consolidated: DataFrame, horizon_days: int = 28, weeks: int = 8) -> DataFrame:
    """Next ``horizon_days`` of daily scheme cost and volume per source and brand.

    Each future day gets the mean of the same weekday over the last ``weeks``
    weeks of history, counting days without rows as zero. The history end is
    the last consolidated day. Every series emits exactly ``horizon_days`` rows.
    """
    total_cost = sum((F.coalesce(F.col(f"costo_{i}"), F.lit(0)) for i in range(1, 11)), F.lit(0))
    daily = consolidated.groupBy("fuente", "tx_codigo_mandante", "fecha_tx").agg(
        F.sum(total_cost).alias("cost"), F.sum(F.coalesce(F.col("monto_venta"), F.lit(0))).alias("volume"))
    end_day = consolidated.agg(F.max("fecha_tx").alias("m")).first()["m"]
    if end_day is None:
        end_day = dt.date(1970, 1, 1)
    end = F.lit(end_day)
    recent = daily.where(F.col("fecha_tx") >= F.lit(end_day - dt.timedelta(days=weeks * 7 - 1)))
    by_weekday = recent.groupBy("fuente", "tx_codigo_mandante", F.weekday("fecha_tx").alias("_wd")).agg(
        (F.sum("cost") / F.lit(weeks)).alias("forecast_cost"), (F.sum("volume") / F.lit(weeks)).alias("forecast_volume"))
    series = daily.select("fuente", "tx_codigo_mandante").distinct()
    future = series.select(
        "fuente", "tx_codigo_mandante",
        F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon_days))).alias("fecha_tx"),
    ).withColumn("_wd", F.weekday("fecha_tx"))
    keys = ["fuente", "tx_codigo_mandante", "_wd"]
    joined = future.join(by_weekday, [future[k].eqNullSafe(by_weekday[k]) for k in keys], "left").drop(
        *[by_weekday[k] for k in keys])
    return joined.select(
        "fuente", "tx_codigo_mandante", "fecha_tx",
        F.coalesce(F.col("forecast_cost"), F.lit(0)).cast("decimal(38,2)").alias("forecast_cost"),
        F.coalesce(F.col("forecast_volume"), F.lit(0)).cast("decimal(38,2)").alias("forecast_volume"),
    )


# ---------------------------------------------------------------- fee anomalies

PEER_KEYS = ("merchant_id", "mcc_code_corrected", "card_brand", "category", "card_present_flag")


#: Peers first, then the broader groups that stand in for missing peers.
FEE_LEVELS = (PEER_KEYS, ("merchant_id",), ("mcc_code_corrected", "card_brand"), ())


def _join_level(rows: DataFrame, stats: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``rows`` with the statistics of their group; NULL keys are a group, no keys mean one group of all."""
    if not keys:
        return rows.crossJoin(F.broadcast(stats))
    own = {k: f"_key_{k}" for k in keys}
    return rows.join(stats.withColumnsRenamed(own), [F.col(k).eqNullSafe(F.col(o)) for k, o in own.items()]).drop(*own.values())


def _counted_median(counts: DataFrame, keys: tuple[str, ...], value: str, name: str) -> DataFrame:
    """Lower median of ``value`` per group and the group's number of rows, where each value comes once with its count ``_n``."""
    group = Window.partitionBy(*keys)
    upto = F.sum("_n").over(group.orderBy(value))
    ranked = counts.select(*keys, value, upto.alias("_upto"), F.sum("_n").over(group).alias("_all"))
    return ranked.where(2 * F.col("_upto") >= F.col("_all")).groupBy(*keys).agg(F.min(value).alias(name), F.first("_all").alias("_rows"))


def settlement_fee_anomalies(applied_history: DataFrame, threshold: float = 3.5, full_weight: int = 5,
                             min_scale: float = 0.05) -> DataFrame:
    """Audit-grain groups whose applied fee sits far from their peers' median.

    Peers share merchant, MCC, brand, category and card presence. The score is
    the robust z value |fee − median| / (1.4826 · MAD), with the scale floored
    at ``min_scale`` percentage points so peers that all pay one fee do not
    flag every small deviation. Every group is scored: where there are fewer
    than ``full_weight`` peers, median and MAD are means weighted by row count,
    the missing rows counted from the merchant, then from MCC and brand, then
    from all groups. ``n_peers`` tells how many peers there were.

    The groups are computed once and saved. A score depends only on the peers
    and the fee, so medians and scores come from the number of groups per fee;
    a window holds each fee of a level's group once, however many rows pay it.
    """
    groups = saved(applied_history.where(F.col("applied_var_fee").isNotNull()).select(
        "settlement_day", *PEER_KEYS, "transaction_type", "is_installment", "trx_date", "applied_var_fee", "trx_count", "sales_volume"), "applied-fees")
    fees = saved(groups.groupBy(*PEER_KEYS, "applied_var_fee").agg(F.count(F.lit(1)).alias("_n")), "fee-counts")
    scored = fees.drop("_n")
    for i, keys in enumerate(FEE_LEVELS):
        counts = fees.groupBy(*keys, "applied_var_fee").agg(F.sum("_n").alias("_n")) if i else fees
        middle = _counted_median(counts, keys, "applied_var_fee", f"_median_{i}").withColumnRenamed("_rows", f"_n_{i}")
        apart = _join_level(counts, middle, keys).withColumn("_dev", F.abs(F.col("applied_var_fee") - F.col(f"_median_{i}")))
        spread = _counted_median(apart, keys, "_dev", f"_mad_{i}").drop("_rows")
        scored = _join_level(_join_level(scored, middle, keys), spread, keys)
    weights, missing = [], F.lit(full_weight)
    for i in range(len(FEE_LEVELS)):
        others = F.col(f"_n_{i}") - (F.col("_n_0") if i else F.lit(0))
        weights.append(missing if i == len(FEE_LEVELS) - 1 else F.least(others, missing))
        missing = missing - weights[-1]
    mean = lambda name: sum((w * F.col(f"_{name}_{i}").cast("double") for i, w in enumerate(weights)), F.lit(0.0)) / full_weight
    scored = scored.withColumns({"peer_median": mean("median"), "peer_mad": mean("mad")})
    scale = F.greatest(F.lit(1.4826) * F.col("peer_mad"), F.lit(float(min_scale)))
    score = F.abs(F.col("applied_var_fee").cast("double") - F.col("peer_median")) / scale
    unusual = scored.withColumn("anomaly_score", score).where(F.col("anomaly_score") > threshold).select(
        *PEER_KEYS, "applied_var_fee",
        F.col("peer_median").cast("decimal(12,6)").alias("peer_median"),
        F.col("peer_mad").cast("decimal(12,6)").alias("peer_mad"),
        F.col("_n_0").alias("n_peers"), "anomaly_score")
    return _join_level(groups, unusual, (*PEER_KEYS, "applied_var_fee")).select(
        "settlement_day", *PEER_KEYS, "transaction_type", "is_installment", "trx_date", "applied_var_fee",
        "peer_median", "peer_mad", "n_peers", "trx_count", "sales_volume", "anomaly_score")


# ---------------------------------------------------------------- merchant class model


def merchant_profiles(settlements: DataFrame, txn_fact: DataFrame) -> DataFrame:
    """Per merchant: scale, ticket size and mix of presence, origin, reversals, instalments and brands."""
    fact = txn_fact.dropDuplicates(["transaction_code"]).select("transaction_code", "card_present_flag",
                                                                 "transaction_origin")
    rows = settlements.join(fact, "transaction_code", "left")
    n = F.count(F.lit(1))
    return rows.groupBy("merchant_id").agg(
        F.log1p(n.cast("double")).alias("log_rows"),
        F.log1p(F.sum(F.abs(F.col("gross_amount"))).cast("double")).alias("log_volume"),
        F.log1p(F.avg(F.abs(F.col("gross_amount"))).cast("double")).alias("log_ticket"),
        (F.count_if(F.col("card_present_flag") == "Si") / n).alias("share_present"),
        (F.count_if(F.col("transaction_origin") == "Internacional") / n).alias("share_international"),
        (F.count_if(F.col("transaction_type").startswith("ANULACION")) / n).alias("share_reversal"),
        (F.count_if(F.col("is_installment") == 1) / n).alias("share_installment"),
        (F.count_if(F.col("product_category") == "CREDITO") / n).alias("share_credit"),
        F.log1p(F.count_distinct("store_id").cast("double")).alias("log_stores"),
        F.coalesce(F.avg(F.col("variable_fee_rate").cast("double")), F.lit(0.0)).alias("avg_rate"),
    )


FEATURES = ("log_rows", "log_volume", "log_ticket", "share_present", "share_international", "share_reversal",
            "share_installment", "share_credit", "log_stores", "avg_rate")


def merchant_class_model(segmentacion: DataFrame, lista_comercios: DataFrame, settlements: DataFrame,
                         txn_fact: DataFrame, seed: int = 7, holdout: float = 0.25) -> DataFrame:
    """Proposed class for listed or disputed merchants from a random forest over settlement profiles.

    Classes are compared after trimming and upper-casing. Merchants with one
    known class train the model (a held-out share measures its accuracy,
    reported on every row); merchants on the watch list or with conflicting
    classes get a proposal with its probability.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler

    norm = segmentacion.select(
        F.trim(F.col("rut_comercio")).alias("merchant_id"),
        F.upper(F.trim(F.col("clasificacion_final"))).alias("cls"),
    )
    classes = norm.where(F.col("cls").isNotNull()).groupBy("merchant_id").agg(
        F.count_distinct("cls").alias("n_classes"),
        F.array_join(F.array_sort(F.collect_set("cls")), " | ").alias("known_classes"),
        F.min("cls").alias("cls"),
    )
    profiles = merchant_profiles(settlements.withColumn("merchant_id", F.trim("merchant_id")), txn_fact)
    labelled = profiles.join(classes.where(F.col("n_classes") == 1).select("merchant_id", "cls"), "merchant_id")
    listed = lista_comercios.select(F.trim("rut_comercio").alias("merchant_id")).distinct()
    disputed = classes.where(F.col("n_classes") > 1).select("merchant_id")
    candidates = profiles.join(listed.unionByName(disputed).distinct(), "merchant_id", "left_semi")

    train, test = labelled.randomSplit([1 - holdout, holdout], seed)
    indexer = StringIndexer(inputCol="cls", outputCol="label", handleInvalid="keep").fit(labelled)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=50, maxDepth=6, seed=seed, labelCol="label", featuresCol="features")
    back = IndexToString(inputCol="prediction", outputCol="proposed_class", labels=indexer.labels)
    model = Pipeline(stages=[indexer, assembler, forest, back]).fit(train)
    scored_test = model.transform(test)
    accuracy = scored_test.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()["a"]
    predicted = model.stages[3].transform(model.stages[2].transform(assembler.transform(candidates)))
    from pyspark.ml.functions import vector_to_array

    return (
        predicted.join(classes.select("merchant_id", "known_classes"), "merchant_id", "left")
        .select(
            F.col("merchant_id").alias("rut_comercio"),
            "known_classes",
            "proposed_class",
            F.array_max(vector_to_array("probability")).alias("probability"),
            F.lit(accuracy).cast("double").alias("holdout_accuracy"),
        )
    )
