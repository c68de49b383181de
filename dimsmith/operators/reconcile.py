"""Dry runs, diffs and reconciliations between dimension states.

Comparisons group NULL keys as one group and compare text exactly, NULL equal to
NULL.  Each is a join of per-key aggregates, so no side holds more than one row
per key when it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.functions.columns import attributes_differ, is_op
from dimsmith.operators.type2 import current
from dimsmith.spec import CUSTOMER, DimensionSpec


def classify(stage: DataFrame, live: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Label each staged row with its transition and the Type 1 and Type 2 actions.

    ``live`` holds one row per live key with its attributes (the seeded snapshot).
    """
    key = spec.key
    s = stage.alias("s")
    t = live.select(key, *spec.attributes, F.lit(True).alias("__live")).alias("t")
    j = s.join(t, F.col(f"s.{key}") == F.col(f"t.{key}"), "left")
    is_live = F.col("t.__live").isNotNull()
    null_key = F.col(f"s.{key}").isNull()
    I, U, D = (is_op(c, spec, "s") for c in spec.op_codes)
    differs = attributes_differ("t", "s", spec)
    transition = (
        F.when(I & ~is_live, "I_not_live")
        .when(I, "I_live")
        .when(U & ~is_live, "U_not_live")
        .when(U & differs, "U_differs")
        .when(U, "U_equal")
        .when(D & is_live, "D_live")
        .when(D, "D_not_live")
        .otherwise("other")
    )
    labelled = j.select(
        F.col(f"s.{key}").alias(key),
        F.col(f"s.{spec.op}").alias(spec.op),
        transition.alias("transition"),
        ((I | U) & null_key).alias("__key_error"),
    )
    tr = F.col("transition")
    type1_action = (
        F.when(F.col("__key_error"), "key_error")
        .when(tr.isin("I_not_live", "U_not_live"), "insert")
        .when(tr.isin("I_live", "U_differs", "U_equal"), "overwrite")
        .when(tr == "D_live", "remove")
        .otherwise("none")
    )
    type2_action = (
        F.when(tr.isin("I_not_live", "U_not_live"), "open")
        .when(tr == "I_live", "open_second")
        .when(tr == "U_differs", "close_and_open")
        .when(tr == "D_live", "close")
        .otherwise("none")
    )
    return labelled.select(
        key, spec.op, "transition", type1_action.alias("type1_action"), type2_action.alias("type2_action")
    )


def transition_summary(classified: DataFrame) -> DataFrame:
    """Staged rows per transition class."""
    return classified.groupBy("transition").agg(F.count(F.lit(1)).alias("n_keys"))


def type1_diff(before: DataFrame, after: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """Keys added, removed or changed between two Type 1 states (all columns compared)."""
    cols = [c for c in spec.type1_columns if c != spec.key]
    b = before.select(spec.key, *cols, F.lit(True).alias("__b")).alias("b")
    a = after.select(spec.key, *cols, F.lit(True).alias("__a")).alias("a")
    j = b.join(a, F.col(f"b.{spec.key}") == F.col(f"a.{spec.key}"), "full_outer")
    in_b, in_a = F.col("b.__b").isNotNull(), F.col("a.__a").isNotNull()
    differs = None
    for c in cols:
        d = ~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
        differs = d if differs is None else differs | d
    change = (
        F.when(in_a & ~in_b, "added").when(in_b & ~in_a, "removed").when(differs, "changed")
    )
    return j.select(
        F.coalesce(F.col(f"a.{spec.key}"), F.col(f"b.{spec.key}")).alias(spec.key), change.alias("change")
    ).filter(F.col("change").isNotNull())


def _open_per_key(target: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per key (NULL keys as one group): number of open versions and, when there
    is exactly one, its attributes."""
    first = F.min(F.struct(*spec.attributes)).alias("__attrs")
    g = current(target, spec).groupBy(spec.key).agg(F.count(F.lit(1)).alias("__n"), first)
    return g.select(spec.key, "__n", *[F.col(f"__attrs.{a}").alias(a) for a in spec.attributes])


def reconcile_with_current(
    rows: DataFrame,
    target: DataFrame,
    labels: tuple[str, str, str, str],
    spec: DimensionSpec = CUSTOMER,
) -> DataFrame:
    """Compare one-row-per-key ``rows`` with the open versions of ``target``.

    ``labels`` name, in order of precedence: a key only in ``rows``, a key only
    open in ``target``, several open versions, and one open version whose
    attributes differ.  Keys that agree are not listed.
    """
    only_rows, only_target, several, differ = labels
    r = rows.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("__r"), F.min(F.struct(*spec.attributes)).alias("__attrs")
    ).select(spec.key, "__r", *[F.col(f"__attrs.{a}").alias(a) for a in spec.attributes]).alias("r")
    o = _open_per_key(target, spec).alias("o")
    j = r.join(o, F.col(f"r.{spec.key}").eqNullSafe(F.col(f"o.{spec.key}")), "full_outer")
    has_r, has_o = F.col("r.__r").isNotNull(), F.col("o.__n").isNotNull()
    issue = (
        F.when(has_r & ~has_o, only_rows)
        .when(has_o & ~has_r, only_target)
        .when(F.col("o.__n") > 1, several)
        .when(attributes_differ("r", "o", spec), differ)
    )
    key = F.when(has_r, F.col(f"r.{spec.key}")).otherwise(F.col(f"o.{spec.key}"))
    return j.select(key.alias(spec.key), issue.alias("issue")).filter(F.col("issue").isNotNull())


def amounts_then_and_now(facts: DataFrame, then: str, now: str, amount: str, out: str) -> DataFrame:
    """Rows and total ``amount`` per value of the columns ``then`` and ``now``, side by side.

    NULL is one value.  A side without rows or amounts has 0.
    """
    pairs = facts.groupBy(then, now).agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(amount), F.lit(0)).alias("total"))
    none = F.lit(0).cast("bigint")

    def side(value: str, n_then, amount_then, n_now, amount_now):
        return F.struct(
            F.col(value).alias(out), n_then.alias("n_then"), amount_then.alias("amount_then"),
            n_now.alias("n_now"), amount_now.alias("amount_now"),
        )

    n, total = F.col("n"), F.col("total")
    sides = pairs.select(F.explode(F.array(side(then, n, total, none, none), side(now, none, none, n, total))).alias("s"))
    sums = [F.sum(c).alias(c) for c in ("n_then", "amount_then", "n_now", "amount_now")]
    return sides.select("s.*").groupBy(out).agg(*sums)
