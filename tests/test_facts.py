"""Facts find the version valid at their time, also where versions overlap or share a start."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dimsmith.operators import facts
from dimsmith.plans import warehouse as w
from dimsmith.spec import CUSTOMER

from compare import diff, duck, rows_of_duck, rows_of_spark, same_multiset
from dimsmith.plans.warehouse_sql import BY_QUERY


def test_valid_versions_equal_a_search_of_all_versions(spark):
    rng = random.Random(3)

    def time(i):
        return None if i is None else dt.datetime(1969, 12, 31, 23, 59, 50) + dt.timedelta(microseconds=250_001 * i)

    versions = []
    for sid in range(400):
        start = rng.choice([None, *range(60)])
        end = rng.choice([None, *[(start or 0) + n for n in (-3, 0, 1, 2, 5, 9, 40)]])
        versions.append((sid, rng.choice([None, 1, 1, 1, 2, 3]), start, end))
    sales = [(i, rng.choice([None, 1, 1, 2, 3, 4]), rng.choice([None, *range(-2, 110)])) for i in range(600)]

    def found(key, at):
        valid = [(s, sid) for sid, k, s, e in versions
                 if None not in (key, at, s) and k == key and s <= at and (e is None or e > at)]
        return max(valid)[1] if valid else None

    rows = [(sid, k, f"n{sid}", None, None, time(s), time(e), e is None, None, None) for sid, k, s, e in versions]
    history = spark.createDataFrame(rows, CUSTOMER.type2_schema)
    sold = spark.createDataFrame([(i, k, time(at)) for i, k, at in sales], "sale_id int, customer_id long, sold_at timestamp_ntz")
    # Repeated facts stay repeated.
    got = facts.join_valid_versions(sold.union(sold), history, "sold_at").collect()
    assert sorted((r.sale_id, r.surrogate_id or -1) for r in got) == sorted(
        (i, found(k, at) or -1) for i, k, at in sales * 2
    )
    assert all(r.name == (None if r.surrogate_id is None else f"n{r.surrogate_id}") for r in got)
    assert facts.join_valid_versions(sold.limit(0), history, "sold_at").count() == 0
    assert facts.join_valid_versions(sold, history.limit(0), "sold_at").filter("surrogate_id IS NULL").count() == 600


@pytest.mark.parametrize("name", ["scd2_point_in_time_join", "sales_fact_load", "customer_month_snapshot", "erase_deleted_customers"])
def test_facts_and_erasure_on_odd_tables(spark, odd, name):
    got = getattr(w, name)(spark, odd)
    found, wanted = rows_of_spark(got, got.columns), rows_of_duck(duck(odd), BY_QUERY[name], got.columns)
    assert same_multiset(found, wanted), diff(found, wanted)


def test_months_of_versions_are_moved_and_sorted_once(spark):
    def at(*day):
        return dt.datetime(*day)

    # Overlapping versions, two with the same start, one within a month, one without a key and one without a start.
    periods = [
        (1, 7, at(2022, 11, 5), at(2023, 3, 1)), (2, 7, at(2023, 1, 9), None), (3, 7, at(2023, 1, 9), at(2023, 2, 28)),
        (4, 7, at(2023, 2, 1), at(2023, 2, 20)), (5, None, at(2023, 1, 1), None), (6, 8, None, None),
    ]
    versions = [(sid, key, None, None, None, start, end, end is None, None, None) for sid, key, start, end in periods]
    sales = [(7, at(2022, 10, 1), 5), (7, at(2023, 2, 3), None), (8, at(2023, 1, 1), 2), (None, at(2023, 1, 2), 3), (None, at(2023, 1, 3), 4)]
    history = spark.createDataFrame(versions, CUSTOMER.type2_schema)
    sold = spark.createDataFrame([*sales, (7, None, 9)], "customer_id long, sold_at timestamp_ntz, cents long")
    rows = facts.month_snapshots(sold, history, "sold_at", "cents", "2022-12-01", "2023-02-01")
    assert {(*r[1:], r[0].month) for r in rows.collect()} == {
        (7, 1, 0, 0, 5, 12), (7, 3, 0, 0, 5, 1), (7, 2, 1, 0, 5, 2), (8, None, 1, 2, 2, 1), (None, None, 2, 7, 7, 1),
    }
    after_months = rows._jdf.queryExecution().executedPlan().toString().split("Generate explode")[0]
    assert after_months.count("Exchange ") == 1 and after_months.count("Sort [") == 1


def test_placeholders_join_the_dimension_once(spark, sf001, tmp_path):
    spark.conf.set("dimsmith.store.dir", str(tmp_path))
    fact = w.sales_fact_load(spark, sf001)
    (root,) = tmp_path.iterdir()
    dimension = w.DimensionStore(spark, str(root)).read("type2")
    ids = dimension.groupBy("surrogate_id").count()
    assert ids.filter("count > 1").count() == 0
    assert fact.join(ids, "surrogate_id").count() == fact.count() == w.sales(spark, sf001).count()
    added = dimension.join(w.history(spark, sf001), "surrogate_id", "left_anti")
    assert added.count() == fact.filter("is_placeholder").select("surrogate_id").distinct().count() > 0
    assert added.filter("is_current OR effective_from IS NOT NULL").count() == 0


def test_erased_values_are_in_no_file_of_the_job(spark, sf001, tmp_path):
    spark.conf.set("dimsmith.store.dir", str(tmp_path))
    w.erase_deleted_customers(spark, sf001).count()
    (root,) = tmp_path.iterdir()
    deleted = spark.read.parquet(f"{root}/deleted")
    assert deleted.count() > 0
    files = [p for p in root.rglob("*.parquet") if p.is_file() and p.stat().st_size]
    for folder in {p.parent for p in files}:
        rows = spark.read.parquet(str(folder))
        if "email" in rows.columns:
            left = rows.join(deleted, "customer_id").filter(F.coalesce("name", "email", "city").isNotNull())
            assert left.count() == 0, folder
    changes = spark.read.parquet(f"{root}/changes")
    assert changes.count() == w.feed(spark, sf001).count()
