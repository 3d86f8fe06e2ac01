"""Estimates: held-out accuracy of imputed targets, forecast shape and backtest, anomaly scores by brute force."""

import datetime as dt
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.plans import estimates
from ledgerlens.sources.tables import Tables


def test_imputation_held_out_error_on_real_targets(spark, sf001):
    """The test tables carry little merchant or type signal, so the hierarchy must
    at least stay within 2% of the global median's held-out error."""
    t = Tables(spark, sf001)
    moves = t.transacciones.dropDuplicates(["id"])
    known = moves.join(t.objetivos.where(F.col("objetivo").isNotNull()).dropDuplicates(["id"]), "id")
    held = known.where(F.pmod(F.xxhash64("id"), F.lit(5)) == 0)
    train = known.join(held.select("id"), "id", "left_anti")
    est = estimates.impute_from(train, held.select("id", "id_comercio", "tipo_tx", "fecha_tx"))
    pairs = est.join(held.select("id", "objetivo"), "id").select("estimated_objetivo", "objetivo").collect()
    assert len(pairs) == held.count()
    err = statistics.mean(abs(float(a) - float(b)) for a, b in pairs)
    med = statistics.median(float(r["objetivo"]) for r in train.select("objetivo").collect())
    base = statistics.mean(abs(med - float(b)) for _, b in pairs)
    assert err <= base * 1.02


def test_imputation_recovers_merchant_levels(spark):
    # Made-up movements: merchant A's targets sit near 2.0, merchant B's near 0.5.
    rows = []
    for i in range(200):
        m = "A" if i % 2 == 0 else "B"
        level = 2.0 if m == "A" else 0.5
        rows.append((i, m, "VENTA", dt.datetime(2025, 1, 1), Decimal(str(round(level + (i % 7 - 3) * 0.01, 4)))))
    known = spark.createDataFrame(rows, "id long, id_comercio string, tipo_tx string, fecha_tx timestamp_ntz, objetivo decimal(18,4)")
    missing = spark.createDataFrame([(1000, "A", "VENTA", dt.datetime(2025, 2, 1)), (1001, "B", "CONTRACARGO", dt.datetime(2025, 2, 1)),
                                     (1002, "C", "VENTA", dt.datetime(2025, 2, 1))],
                                    "id long, id_comercio string, tipo_tx string, fecha_tx timestamp_ntz")
    got = {r["id"]: (float(r["estimated_objetivo"]), r["basis"]) for r in estimates.impute_from(known, missing).collect()}
    assert abs(got[1000][0] - 2.0) < 0.05 and got[1000][1] == "merchant_type"
    assert abs(got[1001][0] - 0.5) < 0.05 and got[1001][1] == "merchant"
    assert got[1002][1] == "type"


def test_every_missing_target_gets_an_estimate(spark, sf0001):
    t = Tables(spark, sf0001)
    out = estimates.target_imputation(t.transacciones, t.objetivos)
    ids_without = (t.transacciones.select("id").distinct()
                   .join(t.objetivos.where(F.col("objetivo").isNotNull()).select("id"), "id", "left_anti"))
    assert out.count() == ids_without.count()
    assert out.where(F.col("estimated_objetivo").isNull()).count() == 0


def test_forecast_horizon_and_weekday_means(spark):
    # Made-up consolidated rows: one series with cost 7 on Mondays, 0 otherwise, over 10 weeks.
    start = dt.date(2025, 1, 6)
    rows = []
    for d in range(70):
        day = start + dt.timedelta(days=d)
        if day.weekday() == 0:
            rows.append(("ADQ", "VISA", day, Decimal("100.00"), Decimal("7.00")))
    df = spark.createDataFrame(rows, "fuente string, tx_codigo_mandante string, fecha_tx date, monto_venta decimal(38,2), costo_1 decimal(38,2)")
    for i in range(2, 11):
        df = df.withColumn(f"costo_{i}", F.lit(None).cast("decimal(38,2)"))
    out = estimates.daily_cost_forecast(df, horizon_days=28, weeks=8).collect()
    assert len(out) == 28
    for r in out:
        assert r["forecast_cost"] == (Decimal("7.00") if r["fecha_tx"].weekday() == 0 else Decimal("0.00"))


def test_anomaly_scores_match_brute_force(spark):
    fees = [1.0, 1.0, 1.02, 0.98, 1.0, 1.01, 0.0, 3.0]
    rows = [(dt.date(2025, 1, 1 + i), "m", "5411", "VISA", "CREDITO", "Si", "VENTA", 0, dt.date(2025, 1, 1 + i),
             Decimal(str(f)), 1, Decimal("10.00")) for i, f in enumerate(fees)]
    schema = ("settlement_day date, merchant_id string, mcc_code_corrected string, card_brand string, category string, "
              "card_present_flag string, transaction_type string, is_installment int, trx_date date, "
              "applied_var_fee decimal(12,6), trx_count long, sales_volume decimal(28,2)")
    out = estimates.settlement_fee_anomalies(spark.createDataFrame(rows, schema)).collect()
    med = statistics.median(fees)
    mad = statistics.median(abs(f - med) for f in fees)
    scale = max(1.4826 * mad, 0.05)
    want = {f for f in fees if abs(f - med) / scale > 3.5}
    assert {float(r["applied_var_fee"]) for r in out} == want == {0.0, 3.0}



def test_a_lone_wrong_fee_is_scored_against_broader_groups(spark):
    # Made-up fees: shops a to f pay 1.0 for the same MCC and brand, shop g has one group only and pays 3.0.
    day = dt.date(2025, 1, 1)
    rows = [(day, m, "5411", "VISA", "CREDITO", "Si", "VENTA", 0, day, Decimal(fee), 1, Decimal("10.00"))
            for m, fee in [*((m, "1.0") for m in "abcdef"), ("g", "3.0")]]
    schema = ("settlement_day date, merchant_id string, mcc_code_corrected string, card_brand string, category string, "
              "card_present_flag string, transaction_type string, is_installment int, trx_date date, "
              "applied_var_fee decimal(12,6), trx_count long, sales_volume decimal(28,2)")
    out = estimates.settlement_fee_anomalies(spark.createDataFrame(rows, schema)).collect()
    assert [(r["merchant_id"], r["n_peers"]) for r in out] == [("g", 1)]


def test_anomalies_compute_the_fee_groups_once(spark):
    # Made-up fees: one shop with ten groups, one of them at another fee.
    day, read = dt.date(2025, 1, 1), spark.sparkContext.accumulator(0)
    rows = [(day, "a", "5411", None, "CREDITO", "Si", "VENTA", 0, day, Decimal(fee), 1, Decimal("10.00")) for fee in ["1.0"] * 9 + ["3.0"]]

    def counted(row):
        read.add(1)
        return row

    schema = ("settlement_day date, merchant_id string, mcc_code_corrected string, card_brand string, category string, "
              "card_present_flag string, transaction_type string, is_installment int, trx_date date, "
              "applied_var_fee decimal(12,6), trx_count long, sales_volume decimal(28,2)")
    groups = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), schema, verifySchema=False)
    out = estimates.settlement_fee_anomalies(groups).collect()
    assert [(float(r["applied_var_fee"]), float(r["peer_median"]), r["n_peers"]) for r in out] == [(3.0, 1.0, 10)]
    assert read.value == len(rows)


def test_class_model_proposes_for_listed_and_disputed(spark, sf001):
    t = Tables(spark, sf001)
    out = estimates.merchant_class_model(t.segmentacion, t.lista_comercios, t.settlements, t.txn_fact)
    listed = {r[0].strip() for r in t.lista_comercios.collect()}
    got = {r["rut_comercio"] for r in out.collect()}
    assert got <= listed | {r[0] for r in t.segmentacion.select(F.trim("rut_comercio")).collect()}
    assert out.where(F.col("proposed_class").isNull()).count() == 0
    assert 0.0 <= out.first()["holdout_accuracy"] <= 1.0
