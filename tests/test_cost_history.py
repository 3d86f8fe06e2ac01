"""Earlier states of the cost table, invoice revisions and late headers."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import costs
from ledgerlens.sources.tables import SCHEMAS, Tables
from tests.compare import rows_of_spark


def test_after_the_last_load_the_table_is_complete(spark, sf0001):
    late = jobs.cost_consolidation_history(spark, sf0001, dt.datetime(2026, 1, 1))
    assert rows_of_spark(late) == rows_of_spark(jobs.cost_consolidation(spark, sf0001))


def test_a_sale_counts_once_cost_and_header_are_loaded(spark):
    # Made-up sales: cost late, header late, both early, not logged.
    day = lambda d: dt.datetime(2025, 3, d)
    sales = spark.createDataFrame([(i, day(3)) for i in range(1, 5)], "id long, fecha_tx timestamp_ntz")
    log = spark.createDataFrame([(1, day(20), day(4)), (2, day(4), day(20)), (3, day(4), None)], SCHEMAS["cargas_ventas"])
    other = spark.createDataFrame([], SCHEMAS["cargas_rechazos_checkin"])
    cut = costs.loaded_feeds({"ADQ": sales}, log, other, lambda loaded, _: loaded <= F.lit(day(10)).cast("timestamp_ntz"))
    assert sorted(r.id for r in cut["ADQ"].collect()) == [3, 4]


def test_invoices_equal_the_table_of_their_own_sunday(spark, sf0001):
    found = {(r.billing_date_2, r.fuente): r for r in jobs.weekly_invoice_revisions(spark, sf0001).collect()}
    current = jobs.cost_consolidation(spark, sf0001).select("billing_date_2", "fuente").distinct().collect()
    assert set(found) == {tuple(r) for r in current}
    assert all(r.late_trx >= 0 for r in found.values()) and any(r.late_trx > 0 for r in found.values())
    sunday = dt.date(2025, 4, 6)
    then = jobs.cost_consolidation_history(spark, sf0001, dt.datetime(2025, 4, 6, 23, 59, 59, 999999)).where(
        F.col("billing_date_2") == F.lit(sunday)).groupBy("fuente").agg(F.sum("cant_trx").alias("trx"), F.sum("monto_venta").alias("sales"))
    for r in then.collect():
        assert (found[sunday, r.fuente].invoiced_trx, found[sunday, r.fuente].invoiced_sales) == (r.trx, r.sales)


def test_late_headers_complete_their_sales(spark, sf0001):
    t = Tables(spark, sf0001)
    late = F.coalesce(F.pmod(F.xxhash64("id"), F.lit(3)) == 0, F.lit(False))
    feeds = (t.costos_marcas, t.costos_rechazadas, t.costos_checkin)
    root = tempfile.mkdtemp(prefix="headers-", dir="/tmp")
    costs.merge_cost_batch(spark, root, 0, dict(zip(costs.FEED_TIMESTAMP, feeds)), t.liquidaciones.where(~late), *feeds)
    costs.merge_cost_batch(spark, root, 1, {}, t.liquidaciones, *feeds, new_headers=t.liquidaciones.where(late))
    assert rows_of_spark(costs.merged_costs(spark, root)) == rows_of_spark(costs.cost_consolidation(t.liquidaciones, *feeds))
