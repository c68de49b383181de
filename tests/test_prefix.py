"""Running sums per key, split over partitions, against a plain window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from dimsmith.operators.prefix import running_sum_by_key


def _expected(df, key, order, value, out):
    w = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.sum(value).over(w).cast("bigint"))


def test_hot_key_split_over_partitions_matches_window(spark):
    # One key holds most rows, so the range split puts it in several partitions;
    # a NULL key and single-row keys are mixed in.
    rows = [(1, i, int(i % 3 == 0)) for i in range(3000)]
    rows += [(k, 0, 1) for k in range(2, 60)]
    rows += [(None, i, 1) for i in range(5)]
    rows += [(7, i, 0) for i in range(1, 4)]
    df = spark.createDataFrame(rows, "k bigint, t int, v int")
    order = [F.col("t").asc()]
    got = running_sum_by_key(df, "k", order, "v", "s")
    want = _expected(df, "k", order, "v", "s")
    assert got.columns == want.columns
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_hot_key_really_spans_partitions(spark):
    from dimsmith.operators.keys import positioned

    # Adaptive execution would merge these small ranges into one partition; large
    # inputs keep them apart, which is the case under test.
    flag = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(flag)
    spark.conf.set(flag, "false")
    try:
        rows = [(1, i, 1) for i in range(4000)] + [(2, 0, 1)]
        df = spark.createDataFrame(rows, "k bigint, t int, v int")
        tagged = positioned(df, [F.col("k").asc(), F.col("t").asc()])
        parts = tagged.filter(F.col("k") == 1).select("__pid").distinct().count()
        assert parts > 1
        got = running_sum_by_key(df, "k", [F.col("t").asc()], "v", "s")
        assert got.filter(F.col("k") == 1).agg(F.max("s")).first()[0] == 4000
        assert got.filter((F.col("k") == 1) & (F.col("t") == 2500)).first()["s"] == 2501
        assert got.filter(F.col("k") == 2).first()["s"] == 1
    finally:
        spark.conf.set(flag, before)


def test_empty_input(spark):
    df = spark.createDataFrame([], "k bigint, t int, v int")
    assert running_sum_by_key(df, "k", [F.col("t").asc()], "v", "s").count() == 0


def test_exclusive_max_and_min_match_window(spark):
    from dimsmith.operators.prefix import running_by_key

    rows = [(1, i, (i * 7919) % 1000) for i in range(2500)] + [(2, 0, 5), (2, 1, 3), (None, 0, 9), (None, 1, 4)]
    df = spark.createDataFrame(rows, "k bigint, t int, v int")
    order = [F.col("t").asc()]
    before = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    for how, fn in (("max", F.max), ("min", F.min)):
        got = running_by_key(df, "k", order, "v", "r", how, exclusive=True)
        want = df.withColumn("r", fn("v").over(before))
        assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_following_value_crosses_pieces(spark):
    from dimsmith.operators.prefix import running_by_key

    flag = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(flag)
    spark.conf.set(flag, "false")
    try:
        rows = [(1, i, i * 10) for i in range(3000)] + [(2, 0, 1), (2, 1, None), (2, 2, 3), (None, 0, 4)]
        df = spark.createDataFrame(rows, "k bigint, t int, v int")
        got = running_by_key(df, "k", [F.col("t").asc()], "v", "r", "max", exclusive=True, following=("v", "nv"))
        w = Window.partitionBy("k").orderBy("t")
        want = df.withColumn("r", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1))).withColumn(
            "nv", F.lead("v").over(w)
        )
        assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    finally:
        spark.conf.set(flag, before)
