"""Repairs, increments and hashed applies keep their promises, on delivered and on odd tables."""

import pytest
from pyspark.sql import functions as F

from dimsmith.operators import repair, type1, type2
from dimsmith.operators.history import integrity
from dimsmith.plans import warehouse as w
from dimsmith.spec import CUSTOMER

from compare import diff, rows_of_spark, same_multiset


def merged_one_by_one(rows: list) -> list[tuple]:
    """What compaction should return, found by walking along each customer's versions."""
    out, runs = [], {}
    usable = [r for r in rows if r.customer_id is not None and r.effective_from is not None
              and (r.effective_to is None or r.effective_to > r.effective_from)]
    out += [tuple(r) for r in rows if r not in usable]
    for r in sorted(usable, key=lambda r: (r.customer_id, r.effective_from, r.surrogate_id)):
        done = runs.setdefault(r.customer_id, [])
        last = done[-1] if done else None
        same = last and all(last[a] == r[a] for a in CUSTOMER.attributes)
        if same and (last["effective_to"] is None or r.effective_from <= last["effective_to"]):
            ends = (last["effective_to"], r.effective_to)
            last["effective_to"] = None if None in ends else max(ends)
            last["is_current"] = last["is_current"] or r.is_current
            last["updated_at"] = max((t for t in (last["updated_at"], r.updated_at) if t is not None), default=None)
        else:
            done.append(r.asDict())
    return out + [tuple(run[c] for c in CUSTOMER.type2_columns) for done in runs.values() for run in done]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_compaction_merges_runs_and_is_stable(spark, request, scale):
    root = request.getfixturevalue(scale)
    rows = w.history(spark, root).select(*CUSTOMER.type2_columns).collect()
    # Copies that continue a version, overlap it or follow after a gap, made up for the test.
    sample = [r for r in rows if r.effective_from and r.effective_to][:60]
    day = F.expr("INTERVAL 1 DAY")
    extra = spark.createDataFrame(sample, CUSTOMER.type2_schema)
    parts = [w.history(spark, root)]
    for i, shift in enumerate((F.col("effective_to"), F.col("effective_to") - day, F.col("effective_to") + day)):
        parts.append(extra.withColumns({"surrogate_id": F.col("surrogate_id") + 10_000_000 * (i + 1),
                                        "effective_from": shift, "effective_to": shift + day + day}))
    history = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    got = repair.compact(history).select(*CUSTOMER.type2_columns).cache()
    found, wanted = rows_of_spark(got), merged_one_by_one(history.select(*CUSTOMER.type2_columns).collect())
    assert same_multiset(found, wanted), diff(found, wanted)
    assert len(found) < history.count()
    assert same_multiset(rows_of_spark(repair.compact(got), got.columns), found)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_repaired_history_has_no_faults_and_is_stable(spark, request, scale):
    repaired = w.scd2_repair_history(spark, request.getfixturevalue(scale))
    assert integrity(repaired).count() == 0
    again = repair.without_overlaps(repaired)
    assert same_multiset(rows_of_spark(again), rows_of_spark(repaired, again.columns))


def test_history_and_increment_make_the_whole_dimension(spark, sf001):
    whole = w.scd2_apply_to_history(spark, sf001)
    joined = type2.with_increment(w.history(spark, sf001), w.scd2_apply_increment(spark, sf001))
    assert same_multiset(rows_of_spark(joined, whole.columns), rows_of_spark(whole))


def test_hashed_apply_changes_only_what_differs(spark, sf001):
    hashed, plain = w.scd1_apply_with_hash(spark, sf001), w.scd1_apply(spark, sf001)
    same = [c for c in plain.columns if c != "updated_at"]
    assert same_multiset(rows_of_spark(hashed, same), rows_of_spark(plain, same))
    again = type1.apply_changed(hashed, w.stage_changes(spark, sf001))
    assert same_multiset(rows_of_spark(again, hashed.columns), rows_of_spark(hashed))
    texts = [("a", "b", None), ("a", None, "b"), ("ab", "", None), ("a", "b", ""), ("a", "b", None)]
    made_up = type1.with_hash(spark.createDataFrame(texts, "name string, email string, city string"))
    hashes = [r.attr_hash for r in made_up.collect()]
    assert None not in hashes and len(set(hashes)) == 4 and hashes[0] == hashes[4]
