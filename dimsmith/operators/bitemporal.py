"""Bitemporal history: when each state was true, and when the warehouse knew of it.

A change holds until the next change of its key that is known.  Late changes therefore
alter the end of the state before them, but only from their landing on, so a report on any
past day can be made again with what was known then.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.operators.keys import positioned
from dimsmith.spec import CUSTOMER, DimensionSpec

_NEIGHBOURS = "position long, at timestamp_ntz, known timestamp_ntz, before long, next_at timestamp_ntz, open boolean"


def known_changes(
    feed: DataFrame, files: DataFrame, snapshot: DataFrame, snapshot_time: Column, spec: DimensionSpec = CUSTOMER
) -> DataFrame:
    """Every usable change once, with the time ``known`` at which it first landed.

    Changes of files that never landed are left out, then those without a key, an event time
    or a valid operation code.  Each snapshot row is an insert at its creation, known from
    ``snapshot_time``; it has no log position.
    """
    columns = [spec.key, *spec.attributes, spec.op, spec.event_time]
    landed = feed.join(files.select(F.col("source_file").alias(spec.source_file), "landed_at"), spec.source_file)
    first = F.min(F.struct(F.col("landed_at").alias("known"), spec.source_file, *columns)).alias("first")
    changes = landed.groupBy(spec.change_seq).agg(first).select("first.*", spec.change_seq).drop(spec.source_file)
    seeds = snapshot.select(
        snapshot_time.alias("known"), spec.key, *spec.attributes, F.lit(spec.insert_code).alias(spec.op),
        F.col(spec.created_at).alias(spec.event_time), F.lit(None).cast("long").alias(spec.change_seq),
    )
    usable = F.col(spec.key).isNotNull() & F.col(spec.event_time).isNotNull() & F.col(spec.op).isin(*spec.op_codes)
    return changes.unionByName(seeds).filter(usable)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows in order, the nearest ones before and after that were known no later.

    Rows still waiting for the one after them are known ever later, so there are at most as
    many as landings.  ``open`` marks rows whose neighbour may be in another partition.
    """
    key_type = first = key = None
    waiting: list[list] = []
    done: list[tuple] = []

    def finish(row: list, next_at: int | None, ended: bool = False) -> None:
        owner, position, at, known, before, found = row
        next_at = next_at if found is None else found
        done.append((owner, position, at, known, before, next_at, (before is None and owner == first) or (ended and next_at is None)))

    def table() -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [()] * 7
        done.clear()
        time, number = pa.timestamp("us"), pa.int64()
        kinds = [key_type, number, time, time, number, time, pa.bool_()]
        names = ["key", "position", "at", "known", "before", "next_at", "open"]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    for batch in batches:
        key_type = batch.schema.field("key").type
        times = {n: batch.column(n).cast(pa.int64()).to_pylist() for n in ("at", "known", "next_at")}
        numbers = {n: batch.column(n).to_pylist() for n in ("key", "position", "before")}
        for owner, position, at, known, before, next_at in zip(
            numbers["key"], numbers["position"], times["at"], times["known"], numbers["before"], times["next_at"], strict=True
        ):
            first = owner if first is None else first
            if owner != key:
                for row in waiting:
                    finish(row, None)
                key, waiting = owner, []
            while waiting and waiting[-1][3] > known:
                finish(waiting.pop(), at)
            if waiting:
                before = waiting[-1][1] if before is None else before
                if waiting[-1][3] == known:
                    finish(waiting.pop(), at)
            waiting.append([owner, position, at, known, before, next_at])
        yield table()
    if waiting:
        for row in waiting:
            finish(row, None, ended=True)
        yield table()


def bitemporal(changes: DataFrame, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """One row per state and longest period of knowledge in which its end stays the same.

    ``changes`` come from :func:`known_changes`.  ``valid_to`` is NULL while no later change is
    known, ``known_to`` while the row is still what the warehouse knows.  Changes of a key are
    ordered by event time, then log position, the snapshot first.  Deletes only end the state
    before them, and states of no length are left out.

    A key's changes may be spread over several partitions.  Each finds the neighbours of its
    own rows; only rows at its edges, at most two for each landing, are then lined up by key.
    """
    order = [F.col(spec.key).asc(), F.col(spec.event_time).asc(), F.col(spec.change_seq).asc_nulls_first()]
    position = F.shiftleft(F.col("__pid").cast("long"), 33) + F.col("__pos")
    lined_up = positioned(changes, order).withColumn("position", position)
    schema = f"key {changes.schema[spec.key].dataType.simpleString()}, {_NEIGHBOURS}"
    nothing = [F.lit(None).cast("long").alias("before"), F.lit(None).cast("timestamp_ntz").alias("next_at")]
    narrow = lined_up.select(F.col(spec.key).alias("key"), "position", F.col(spec.event_time).alias("at"), "known", *nothing)
    found = narrow.mapInArrow(_neighbours, schema).checkpoint()
    edges = found.filter("open").drop("open").repartition("key").sortWithinPartitions("key", "position")
    found = found.filter("NOT open").unionByName(edges.mapInArrow(_neighbours, schema))

    # A state's end is known with the state itself and again with each later landing just after it.
    own = found.select("position", F.col("next_at").alias("valid_to"), "known")
    later = found.filter("before IS NOT NULL").select(F.col("before").alias("position"), F.col("at").alias("valid_to"), "known")
    ends = own.unionByName(later).groupBy("position", "valid_to").agg(F.min("known").alias("known_from"))
    until = F.lead("known_from").over(Window.partitionBy("position").orderBy("known_from"))
    periods = ends.withColumn("known_to", until)
    states = lined_up.filter(F.col(spec.op) != spec.delete_code).withColumnRenamed(spec.event_time, "valid_from").drop("known")
    return (
        states.join(periods, "position")
        .filter(~F.col("valid_from").eqNullSafe(F.col("valid_to")))
        .select(spec.key, *spec.attributes, "valid_from", "valid_to", "known_from", "known_to")
    )
