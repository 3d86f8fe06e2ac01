"""Generic operators: positions, totals, reconciliation, schema guards, sampling and families."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.frames import (
    MissingColumnsError,
    number_rows,
    reconcile,
    require_columns,
    with_grand_total,
)
from ledgerlens.plans.families import transaction_families
from ledgerlens.plans.fees import merchant_error_streaks, sample_per_class


def test_number_rows_is_dense_and_ordered(spark):
    rows = [(random.Random(3).randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, i int").repartition(7)
    out = number_rows(df, [F.col("k").asc(), F.col("i").asc()]).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(1, 501))
    assert [(r["k"], r["i"]) for r in out] == sorted(rows)


def test_grand_total_on_empty_input(spark):
    empty = spark.createDataFrame([], "c string, m long")
    out = with_grand_total(empty, "c", "TOTAL GENERAL", ["m"]).collect()
    assert [(r["c"], r["m"]) for r in out] == [("TOTAL GENERAL", 0)]


def test_reconcile_identical_sides_is_zero(spark):
    df = spark.createDataFrame([("2025-01", "A", 3), ("2025-02", "B", 5)], "p string, f string, trx long")
    out = reconcile(df, df, ["p", "f"], ["trx"]).collect()
    assert all(r["diferencia_trx"] == 0 for r in out) and len(out) == 2


def test_require_columns_names_missing(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(MissingColumnsError, match="b, c"):
        require_columns(df, ["a", "b", "c"])


def test_sample_per_class_exact_sizes_and_repeatable(spark):
    rows = [("big", i) for i in range(3000)] + [("small", i) for i in range(7)] + [("dup", 1)] * 60
    df = spark.createDataFrame(rows, "error_classification string, v int")
    a = sample_per_class(df, k=50, seed=11)
    b = sample_per_class(df.repartition(5), k=50, seed=11)
    counts = {r["error_classification"]: r["count"] for r in a.groupBy("error_classification").count().collect()}
    assert counts == {"big": 50, "small": 7, "dup": 50}
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.where("error_classification = 'big'").select("v").distinct().count() == 50


def test_transaction_families_against_brute_force(spark):
    edges = [("c1", 1), ("c2", 1), ("c2", 2), ("c3", 2), ("c4", 3), ("c5", 4), ("c5", 4), ("c6", None)]
    df = spark.createDataFrame(edges, "transaction_code string, transaction_id long")
    got = {r["transaction_code"]: (r["family_id"], r["family_size"], r["n_ids"]) for r in transaction_families(df).collect()}
    # brute-force union-find
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_id = {}
    for c, i in edges:
        find(c)
        if i is not None:
            by_id.setdefault(i, []).append(c)
    for cs in by_id.values():
        for c in cs[1:]:
            a, b = find(cs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    fams = {}
    for c in parent:
        fams.setdefault(find(c), set()).add(c)
    for root, members in fams.items():
        ids = {i for c, i in edges if c in members and i is not None}
        for c in members:
            assert got[c] == (min(members), len(members), len(ids))


def test_error_streaks_pick_earliest_longest(spark):
    d = dt.date
    rows = [("m", d(2025, 1, 1)), ("m", d(2025, 1, 2)), ("m", d(2025, 1, 5)), ("m", d(2025, 1, 6)),
            ("m", d(2025, 1, 6)), ("n", d(2025, 3, 1))]
    df = spark.createDataFrame(rows, "merchant_id string, settlement_day date")
    got = {r["merchant_id"]: tuple(r)[1:] for r in merchant_error_streaks(df).collect()}
    assert got["m"] == (4, d(2025, 1, 1), d(2025, 1, 2), 2)
    assert got["n"] == (1, d(2025, 3, 1), d(2025, 3, 1), 1)


def test_melt_measures_keeps_blank_cells(spark):
    wide = spark.createDataFrame(
        [(2025, 1, 10.0, None, 3.0), (2025, 2, 0.0, 5.0, 4.0)],
        "`Año` int, Semana int, `SUMA Venta Ult. 3` double, `SUMA Venta -1` double, `Otro` double")
    from ledgerlens.operators.frames import melt_measures

    long = melt_measures(wide, ["Año", "Semana"]).collect()
    assert len(long) == 4
    assert {(r["Semana"], r["column_name"], r["value"]) for r in long} == {
        (1, "SUMA Venta Ult. 3", 10.0), (1, "SUMA Venta -1", None),
        (2, "SUMA Venta Ult. 3", 0.0), (2, "SUMA Venta -1", 5.0)}


def test_fee_summary_without_findings_is_total_row_of_zeros(spark, sf0001):
    from ledgerlens.plans import fees
    from ledgerlens.sources.tables import Tables

    t = Tables(spark, sf0001)
    detail = fees.discrepancies_for_period(t.settlements, t.txn_fact, fees.prepared_tariffs(t.tariffs), "mtd").limit(0)
    rows = fees.fee_audit_summary(detail, detail).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["position"], r["error_classification"]) == (1, "TOTAL GENERAL")
    assert all(r[c] == 0 for c in fees.SUMMARY_MEASURES)


def test_families_on_real_facts_match_union_find(spark, sf0001):
    from ledgerlens.sources.tables import Tables

    t = Tables(spark, sf0001)
    got = {r[0]: tuple(r[1:]) for r in transaction_families(t.txn_fact).collect()}
    rows = {(r[0], r[1]) for r in t.txn_fact.select("transaction_code", "transaction_id").collect() if r[0] is not None}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    first = {}
    for c, i in rows:
        find(c)
        if i is None:
            continue
        if i in first:
            a, b = find(first[i]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[i] = c
    members, ids = {}, {}
    for c in parent:
        members.setdefault(find(c), set()).add(c)
    for c, i in rows:
        if i is not None:
            ids.setdefault(find(c), set()).add(i)
    for root, ms in members.items():
        for c in ms:
            assert got[c] == (min(ms), len(ms), len(ids.get(root, ())))
    assert len(got) == len(parent)


def test_history_sample_is_exact_per_class(spark, sf0001):
    from collections import Counter

    from ledgerlens import jobs

    history = jobs.fee_discrepancies_history(spark, sf0001)
    pop = Counter(tuple(r) for r in history.collect())
    sample = jobs.audit_sample_discrepancies(spark, sf0001).collect()
    per_class = Counter(r["error_classification"] for r in sample)
    sizes = Counter(r[-1] for r in pop.elements())
    assert per_class == Counter({c: min(50, n) for c, n in sizes.items()})
    assert not (Counter(tuple(r) for r in sample) - pop)


def test_sample_weights_copies_by_their_count(spark):
    # Made-up classes, each holding row "a" three times and row "b" once; one row is drawn per class.
    rows = []
    for c in range(400):
        rows += [(f"class{c}", "a")] * 3 + [(f"class{c}", "b")]
    df = spark.createDataFrame(rows, "error_classification string, v string")
    picked = sample_per_class(df, k=1, seed=3).collect()
    assert len(picked) == 400
    share_a = sum(r["v"] == "a" for r in picked) / 400
    assert 0.68 <= share_a <= 0.82


def test_projection_helpers(spark):
    from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

    from ledgerlens.operators.frames import (
        conform_schema,
        first_present_column,
        project_present,
        stack_feeds,
        tag_rows,
    )

    df = spark.createDataFrame([("x", 1, None)], "a string, b long, c string")
    assert project_present(df, ["c", "missing", "a"], {"a": "alpha"}).columns == ["c", "alpha"]
    assert tag_rows(df, b=7, d="k").select("b", "d").first() == (7, "k")
    assert first_present_column(df, "out", ["nope", "b", "a"]).first()["out"] == 1
    assert first_present_column(df, "out", ["nope"], "dflt").first()["out"] == "dflt"
    schema = StructType([StructField("a", StringType()), StructField("c", StringType()),
                         StructField("z", DecimalType(38, 2)), StructField("b", LongType())])
    conformed = conform_schema(df, schema, {"z": 0})
    assert conformed.columns == ["a", "c", "z", "b"]
    r = conformed.first()
    assert r["c"] is None and r["z"] == 0 and r["b"] == 1
    stacked = stack_feeds([df, df.drop("c")], schema, {"z": 0})
    assert stacked.count() == 2 and stacked.columns == ["a", "c", "z", "b"]


def test_prepared_tariffs_fail_on_missing_columns_and_snapshots(spark, sf0001):
    import pytest
    from pyspark.sql import functions as F

    from ledgerlens.operators.frames import MissingColumnsError
    from ledgerlens.plans import fees
    from ledgerlens.sources.tables import Tables

    t = Tables(spark, sf0001)
    with pytest.raises(MissingColumnsError, match="fee_card_not_present"):
        fees.prepared_tariffs(t.tariffs.drop("fee_card_not_present"))
    only_backups = t.tariffs.withColumn("source_file", F.concat(F.col("source_file"), F.lit(".bak")))
    with pytest.raises(FileNotFoundError):
        fees.prepared_tariffs(only_backups)


def test_latest_snapshot_tie_goes_to_smallest_path(spark):
    import datetime as dt

    from ledgerlens.plans import fees

    # Made-up tariff store listing: two snapshots with the same time, an upper-case suffix and a backup.
    when = dt.datetime(2025, 7, 1, 6, 30)
    rows = [("b/T.CSV", when), ("b/T.CSV", when), ("a/T.csv", when), ("z/T.csv.bak", dt.datetime(2026, 1, 1)),
            ("old.csv", dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "source_file string, file_modified timestamp_ntz")
    got = fees.latest_tariff_snapshot(df).collect()
    assert [(r["source_file"], r["n_rows"]) for r in got] == [("a/T.csv", 1)]


def test_overlapping_versions_against_brute_force(spark):
    import datetime as dt
    from itertools import combinations

    from ledgerlens.plans.quality import overlapping_tariff_versions

    d = dt.date
    # Made-up versions: a repeated line, a reversed range, a NULL bound and a key without overlaps.
    rows = [("k1", d(2025, 1, 1), d(2025, 3, 31)), ("k1", d(2025, 3, 1), d(2025, 6, 30)),
            ("k1", d(2025, 3, 1), d(2025, 6, 30)), ("k1", d(2025, 8, 1), d(2025, 7, 1)),
            ("k1", d(2025, 6, 30), d(2050, 12, 31)), ("k1", None, d(2025, 5, 1)),
            ("k2", d(2025, 1, 1), d(2025, 1, 31)), ("k2", d(2025, 2, 1), d(2025, 2, 28))]
    df = spark.createDataFrame(rows, "join_key string, start_date date, end_date date")
    got = {r["join_key"]: tuple(r)[1:] for r in overlapping_tariff_versions(df).collect()}
    want = {}
    for key in ("k1", "k2"):
        rs = [(s, e) for k, s, e in rows if k == key and s is not None and e is not None]
        pairs = sum(1 for (a, b), (c, e) in combinations(rs, 2) if max(a, c) <= min(b, e))
        days = {}
        for s, e in rs:
            x = s
            while x <= e:
                days[x] = days.get(x, 0) + 1
                x += dt.timedelta(days=1)
        twice = [x for x, n in days.items() if n >= 2]
        if pairs:
            want[key] = (len(rs), pairs, min(twice), max(twice))
    assert got == want


def test_month_window_stops_after_as_of_only_inside_the_month(spark):
    import datetime as dt

    from ledgerlens.operators.frames import month_window

    ts = [dt.datetime(2025, 5, 31, 23, 59), dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 20, 23, 59),
          dt.datetime(2025, 6, 21), dt.datetime(2025, 6, 30, 12), dt.datetime(2025, 7, 1)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    current = sorted(r["t"] for r in month_window(df, "t", 2025, 6, dt.date(2025, 6, 20)).collect())
    past = sorted(r["t"] for r in month_window(df, "t", 2025, 6, dt.date(2025, 8, 3)).collect())
    december = month_window(df, "t", 2024, 12).count()
    assert current == [dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 20, 23, 59)]
    assert past == [dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 20, 23, 59), dt.datetime(2025, 6, 21),
                    dt.datetime(2025, 6, 30, 12)]
    assert december == 0


def test_long_chain_of_ids_is_one_family(spark):
    from ledgerlens.plans.families import transaction_families

    rows = [(f"c{i + k:04d}", f"t{i:04d}") for i in range(1000) for k in (0, 1)]
    found = transaction_families(spark.createDataFrame(rows, "transaction_code string, transaction_id string")).collect()
    assert len(found) == 1001
    assert {(r.family_id, r.family_size, r.n_ids) for r in found} == {("c0000", 1001, 1000)}
