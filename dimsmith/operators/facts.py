"""Fact tables over a Type 2 history: events keyed by the version valid at their time.

Facts and versions of a key are lined up by time and each fact takes what stands just
before it, so the work grows with their number and not with their product, and a customer
with a large part of the sales is shared by several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.functions.columns import null_safe_key, ts_literal
from dimsmith.operators.keys import assign_ids, largest_id
from dimsmith.operators.prefix import running_by_key
from dimsmith.operators.repair import NO_END, has_period
from dimsmith.spec import CUSTOMER, DimensionSpec

#: Cells of 1, 2, 4, ... microseconds; the largest one is longer than any period up to the year 9999.
CELL_SIZES = 59


def _micros(time: Column) -> Column:
    """Microseconds from 1970 to a time without zone, whatever the session's zone."""
    seconds = F.hour(time) * 3600 + F.minute(time) * 60
    within = (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("bigint")
    return F.unix_date(F.to_date(time)).cast("bigint") * 86_400_000_000 + seconds.cast("bigint") * 1_000_000 + within


def _cell(micros: Column, size: Column) -> Column:
    return F.call_function("shiftright", micros, size)


def _cells_around(time: Column) -> Column:
    """The cell of each size that holds ``time``."""
    sizes = F.sequence(F.lit(0), F.lit(CELL_SIZES - 1))
    return F.transform(sizes, lambda b: F.struct(b.alias("size"), _cell(_micros(time), b).alias("cell")))


def _cells_within(start: Column, end: Column) -> Column:
    """Few cells, at most two of each size, that together make up the period from ``start`` to before ``end``."""

    def of_size(b: Column) -> Column:
        # Whole cells of this size inside the period; an odd one at either edge has no larger cell inside.
        first, after = -_cell(-_micros(start), b), _cell(_micros(end), b)
        at_start = F.when((first < after) & (first.bitwiseAND(F.lit(1)) == 1), first)
        at_end = F.when((first < after) & (after.bitwiseAND(F.lit(1)) == 1), after - 1)
        return F.transform(F.array_compact(F.array(at_start, at_end)), lambda c: F.struct(b.alias("size"), c.alias("cell")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(CELL_SIZES - 1)), of_size))


def standing_versions(history: DataFrame, columns: list[str], spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """When which version of a key counts: ``key, __time, __version``.

    From each time on the version counts until the next time or its own end.  It is the valid
    one that started last, then the one with the largest id.  ``__version`` is a struct of its
    start, id, end and ``columns``.

    A version counts from its start.  Where one ends inside an earlier one, which of them counts
    again is looked up: each overlapping period is cut into cells whose sizes are powers of two,
    each cell keeps its best version, and a moment lies in one cell of each size.
    """
    key, start, sid = spec.key, F.col(spec.effective_from), F.col(spec.surrogate_id)
    end = F.coalesce(F.col(spec.effective_to), ts_literal(NO_END))
    version = F.struct(start.alias("start"), sid.alias("id"), end.alias("end"), *(F.col(c).alias(f"v_{c}") for c in columns))
    periods = history.filter(has_period(spec)).select(key, start.alias("__time"), version.alias("__version"), end.alias("__end"))
    order = [F.col("__time").asc(), F.col("__version.id").asc()]
    lined_up = running_by_key(periods, key, order, "__end", "__reach", "max", exclusive=True, following=("__time", "__next"))

    inside_earlier = lined_up.filter(F.col("__reach") > F.col("__end")).select(key, F.col("__end").alias("__time")).distinct()
    overlapping = lined_up.filter((F.col("__reach") > F.col("__time")) | (F.col("__next") < F.col("__end")))
    cell = [key, "at.size", "at.cell"]
    best = (
        overlapping.select(key, "__version", F.explode(_cells_within(F.col("__time"), F.col("__end"))).alias("at"))
        .groupBy(*cell)
        .agg(F.max("__version").alias("__version"))
    )
    asked = inside_earlier.select(key, "__time", F.explode(_cells_around(F.col("__time"))).alias("at")).select(key, "__time", "at.*")
    again = asked.join(best, [key, "size", "cell"]).groupBy(key, "__time").agg(F.max("__version").alias("__version"))
    return lined_up.select(key, "__time", "__version").unionByName(again)


def join_valid_versions(
    facts: DataFrame, history: DataFrame, at: str, columns: list[str] | None = None, spec: DimensionSpec = CUSTOMER
) -> DataFrame:
    """Every fact with ``columns`` of the version of its key that was valid at the fact's time ``at``.

    A version is valid from ``effective_from`` on and before ``effective_to``.  Of several,
    the one that started last counts, then the one with the largest id.  Facts without a
    valid version, a key or a time keep NULLs.  By default the columns are the version's id
    and attributes.
    """
    columns = columns or [spec.surrogate_id, *spec.attributes]
    dated = F.col(spec.key).isNotNull() & F.col(at).isNotNull()
    standing = standing_versions(history, columns, spec).select(
        spec.key, "__time", F.struct("__time", "__version").alias("__standing")
    )
    moments = facts.filter(dated).select(spec.key, F.col(at).alias("__time"), F.struct(*facts.columns).alias("__fact"))
    together = standing.unionByName(moments, allowMissingColumns=True)
    # A version that starts at the very time of a fact comes first.
    order = [F.col("__time").asc(), F.col("__fact").isNotNull().asc()]
    lined_up = running_by_key(together, spec.key, order, "__standing", "__last", "max").filter(F.col("__fact").isNotNull())
    version = F.col("__last.__version")
    valid = version["end"] > F.col("__time")
    # A version without an end stays valid in the last microsecond that a time can have.
    valid = valid | (version["end"] == ts_literal(NO_END))
    found = lined_up.select("__fact.*", *(F.when(valid, version[f"v_{c}"]).alias(c) for c in columns))
    return found.unionByName(facts.filter(~dated), allowMissingColumns=True)


def placeholder_versions(facts: DataFrame, history: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """One version for each key of ``facts`` that have no ``surrogate_id``, NULL counting as a key.

    Ids follow the largest one of ``history`` in key order.  The versions are not current and
    have no period, so later changes and point-in-time reads pass them by.
    """
    keys = facts.filter(F.col(spec.surrogate_id).isNull()).select(spec.key).distinct()
    numbered = assign_ids(keys, [F.col(spec.key).asc_nulls_last()], largest_id(history, spec.surrogate_id) + 1, spec.surrogate_id)
    known = {spec.key: F.col(spec.key), spec.surrogate_id: F.col(spec.surrogate_id), spec.is_current: F.lit(False)}
    return numbered.select(*(known.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in spec.type2_schema))


def with_placeholders(facts: DataFrame, placeholders: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """``facts`` with the id of their key's placeholder where they have none, and ``is_placeholder``."""
    sid = spec.surrogate_id
    missing = F.col(sid).isNull()
    ids = placeholders.select(spec.key, sid)
    filled = facts.filter(missing).drop(sid).alias("f").join(ids.alias("p"), null_safe_key("f", "p", spec.key))
    filled = filled.select("f.*", f"p.{sid}", F.lit(True).alias("is_placeholder"))
    return facts.filter(~missing).withColumn("is_placeholder", F.lit(False)).unionByName(filled)


def month_snapshots(
    facts: DataFrame, history: DataFrame, at: str, amount: str, first: str, last: str, spec: DimensionSpec = CUSTOMER
) -> DataFrame:
    """One row per month from ``first`` to ``last`` and key with a version valid at its end or a fact in it.

    Months are given by their first day.  ``surrogate_id`` is the version valid in the month's
    last microsecond, chosen as in :func:`join_valid_versions`.  ``n_sales`` and ``amount_cents``
    cover the month, ``amount_to_date`` everything up to its end.  Facts without a time are left
    out; those without a key count as one key.
    """
    lo, hi, sid = F.lit(first).cast("date"), F.lit(last).cast("date"), spec.surrogate_id
    opened = F.greatest(F.trunc(spec.effective_from, "month"), lo)
    # A version that ends within a month is no longer valid at that month's end.
    closed = F.least(F.add_months(F.trunc(spec.effective_to, "month"), -1), hi)
    # A key has few different spans of months, however many versions it has.
    spans = (
        history.filter(has_period(spec) & (opened <= closed))
        .groupBy(spec.key, opened.alias("opened"), closed.alias("closed"))
        .agg(F.max(F.struct(spec.effective_from, sid)).alias("v"))
    )
    months = F.sequence("opened", "closed", F.expr("INTERVAL 1 MONTH"))
    valid = spans.select(spec.key, F.explode(months).alias("month"), "v")
    # Everything before the first month counts as one month more.
    month = F.greatest(F.trunc(at, "month"), F.add_months(lo, -1))
    sold = (
        facts.filter(F.col(at).isNotNull() & (F.trunc(at, "month") <= hi))
        .groupBy(spec.key, month.alias("month"))
        .agg(F.count(F.lit(1)).alias("n_sales"), F.coalesce(F.sum(amount), F.lit(0)).alias("amount_cents"))
    )
    # Placed by key, the rows are sorted once for both the months and the sums over them.
    both = valid.unionByName(sold, allowMissingColumns=True).repartition(spec.key).groupBy(spec.key, "month").agg(
        F.max("v")[sid].alias(sid),
        F.coalesce(F.sum("n_sales"), F.lit(0)).alias("n_sales"),
        F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("amount_cents"),
    )
    # At most one row per month and key, so no key is large here.
    so_far = Window.partitionBy(spec.key).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        both.withColumn("amount_to_date", F.sum("amount_cents").over(so_far))
        .filter(F.col("month") >= lo)
        .select("month", spec.key, sid, "n_sales", "amount_cents", "amount_to_date")
    )
