"""Every past state of knowledge can be read back from the bitemporal history."""

import datetime as dt
import random

import pytest

from dimsmith.operators.bitemporal import bitemporal
from dimsmith.plans import warehouse as w
from dimsmith.plans.warehouse_sql import BY_QUERY

from compare import diff, duck, rows_of_duck, rows_of_spark, same_multiset

SCHEMA = "customer_id long, name string, email string, city string, op string, change_ts timestamp_ntz, change_seq long, known timestamp_ntz"


@pytest.fixture
def many_pieces(spark):
    """Keeps small tables in several partitions, so that one customer's changes are spread."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def time(i):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)


def test_each_moment_of_knowledge_gives_the_changes_known_then(spark, many_pieces):
    rng = random.Random(5)
    changes = [
        (rng.choice([1, 1, 1, 1, 2, 3]), f"n{i}", None, None, rng.choice("IUUD"), time(rng.randrange(60)), i or None, time(rng.randrange(25)))
        for i in range(300)
    ]
    got = bitemporal(spark.createDataFrame(changes, SCHEMA)).collect()
    for moment in map(time, range(26)):
        want = []
        for key in (1, 2, 3):
            known = sorted((c for c in changes if c[0] == key and c[7] <= moment), key=lambda c: (c[5], c[6] or 0))
            ends = [c[5] for c in known[1:]] + [None]
            want += [(key, c[1], c[5], end) for c, end in zip(known, ends) if c[4] != "D" and c[5] != end]
        seen = [(r.customer_id, r.name, r.valid_from, r.valid_to) for r in got
                if r.known_from <= moment and (r.known_to is None or r.known_to > moment)]
        assert sorted(seen, key=str) == sorted(want, key=str)
    # Periods are as long as they can be: the same end never goes on in another row.
    assert len({(r.name, r.valid_to) for r in got}) == len(got)


def test_no_changes_give_no_rows(spark):
    assert bitemporal(spark.createDataFrame([], SCHEMA)).count() == 0


def test_odd_tables(spark, many_pieces, odd):
    got = w.bitemporal_history(spark, odd)
    found, wanted = rows_of_spark(got, got.columns), rows_of_duck(duck(odd), BY_QUERY["bitemporal_history"], got.columns)
    assert same_multiset(found, wanted), diff(found, wanted)
