"""Near-duplicate texts by order-respecting minimum hashing and alignment.

Each text is seen as its runs of five words, and a repeated run is labelled with its
occurrence so that all are distinct.  A sketch takes the few runs that hash lowest and
lists them in text order.  Two texts share a sketch only if they share those runs in the
same order, which follows edit similarity more closely than an unordered sketch.

Every text is first compared with the shortest text of its size in the smallest group that
shares one of its sketches.  That joins most copies, and groups whose texts are all in one
class by then need no more work.  In the groups left over, small ones are compared all with all.

A passage that many texts have makes crowded groups.  There a text's runs are taken from rare to
frequent: it is compared with a text of another class that shares its rarest run, again and
again as long as that joins texts.  Runs found in one class only cannot lead to others and drop
out, and so do texts that share too few runs to be similar to anything.  The rest are compared
where they have one of their rarest runs in common, and with some members of each of their groups.

A comparison aligns the runs of both texts within the band that the required similarity
leaves open.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.llm.components import connected_components
from dimsmith.llm.exact_dedup import find_duplicates
from dimsmith.llm.scratch import written

WORDS = 5
SIMILARITY = 0.8
#: Sketches per text and runs in each: texts at similarity 0.8 miss each other once in 30,000 times.
SKETCHES, RUNS = 20, 4
#: Texts with a sketch or a run in common that are compared all with all, at most.
CROWD = 16
#: Texts of a crowded group try another partner as long as this part of them found one.
WORTHWHILE = 0.05
#: Runs in a block of texts, about.
BLOCK_RUNS = 1 << 16
#: Values hashed at once for one text.
BLOCK = 1 << 18
MIX = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.random.default_rng(2014).integers(1, 1 << 63, SKETCHES, dtype=np.uint64)


def scramble(x: np.ndarray) -> np.ndarray:
    """Mixes the bits of 64-bit numbers, in place."""
    x ^= x >> np.uint64(32)
    x *= MIX
    x ^= x >> np.uint64(29)
    x *= MIX
    x ^= x >> np.uint64(32)
    return x


def word_runs(text: str | None, words: int = WORDS) -> np.ndarray:
    """Hashes of a text's runs of words, in order.

    A text of fewer words is one run; a text without words has none.
    """
    parts = (text or "").encode("utf-8", "replace").split()
    if not parts:
        return np.zeros(0, np.uint64)
    hashes = hash_array(np.array(parts, dtype=object), categorize=False)
    words = min(words, len(hashes))
    count = len(hashes) - words + 1
    runs = np.zeros(count, np.uint64)
    for i in range(words):
        runs = scramble(runs + hashes[i : i + count])
    return runs


def labelled(runs: np.ndarray) -> np.ndarray:
    """``runs`` with the number of earlier equal ones hashed in, so that all differ."""
    order = np.argsort(runs, kind="stable")
    arranged = runs[order]
    first = np.concatenate([[True], arranged[1:] != arranged[:-1]])[: len(runs)]
    if first.all():
        return runs
    place = np.arange(len(runs))
    earlier = place - np.maximum.accumulate(np.where(first, place, 0))
    out = runs.copy()
    again = earlier > 0
    out[order[again]] = scramble(arranged[again] + earlier[again].astype(np.uint64) * MIX)
    return out


def sketch(runs: np.ndarray) -> np.ndarray:
    """One number per sketch; equal numbers mean the same lowest runs in the same order."""
    take = min(RUNS, len(runs))
    out = []
    step = max(1, BLOCK // len(runs))
    for at in range(0, SKETCHES, step):
        mixed = scramble(runs[None, :] ^ SEEDS[at : at + step, None])
        lowest = np.argpartition(mixed, take - 1, axis=1)[:, :take] if take < len(runs) else np.tile(np.arange(take), (len(mixed), 1))
        lowest.sort(axis=1)
        value = SEEDS[at : at + step].copy()
        for i in range(take):
            value = scramble(value + runs[lowest[:, i]])
        out.append(value)
    return np.concatenate(out).view(np.int64)


def longest_rise(numbers: np.ndarray) -> int:
    """Length of the longest increasing subsequence."""
    ends: list[int] = []
    for n in numbers.tolist():
        at = bisect_left(ends, n)
        ends[at : at + 1] = [n]
    return len(ends)


def aligned(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Most equal runs that can be aligned in order, none further than ``band`` from its place.

    One row of the alignment table is kept, as wide as the band: entry ``k`` of row ``i``
    stands for position ``i + k - band`` of ``b``.  ``band`` is at least the difference in length.
    """
    codes = np.unique(np.concatenate([a, b]), return_inverse=True)[1]
    other = np.full(max(len(a), len(b)) + 2 * band, -1)
    other[band : band + len(b)] = codes[len(a) :]
    row = np.zeros(2 * band + 1, np.int64)
    for i, code in enumerate(codes[: len(a)]):
        best = row + (other[i : i + 2 * band + 1] == code)
        np.maximum(best[:-1], row[1:], out=best[:-1])
        row = np.maximum.accumulate(best)
    return int(row[-1])


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Aligned runs over all runs of two texts, from 0 to 1; values below ``least`` may be bounds.

    Order counts: runs that both texts have, but in another order, are not aligned.  At a
    similarity of ``least`` so few runs are left over that no aligned pair can be further
    apart than the band.  Texts whose common runs are all in order need no alignment table.
    """
    total = len(a) + len(b)
    if not total:
        return 1.0
    _, in_a, in_b = np.intersect1d(labelled(a), labelled(b), assume_unique=True, return_indices=True)
    common = len(in_a)
    if common / (total - common) < least:
        return common / (total - common)
    places = in_b[np.argsort(in_a)]
    if (np.diff(places) < 0).any():
        common = longest_rise(places)
        if common / (total - common) < least:
            common = aligned(a, b, int(total * (1 - least) / (1 + least)) + 1)
    return common / (total - common)


def sketch_texts(docs: DataFrame) -> DataFrame:
    """``key``, number of ``runs`` and ``sketches`` of each row of ``key, text`` that has words."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts, sketches = [], [], []
            for key, text in zip(*batch.columns, strict=True):
                runs = word_runs(text.as_py())
                if len(runs):
                    keys.append(key.as_py())
                    counts.append(len(runs))
                    sketches.append(sketch(labelled(runs)))
            values = pa.array(np.concatenate(sketches) if sketches else [], pa.int64())
            offsets = pa.array(np.arange(len(keys) + 1) * SKETCHES, pa.int32())
            yield pa.record_batch(
                [pa.array(keys, pa.int64()), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(offsets, values)],
                names=["key", "runs", "sketches"],
            )

    return docs.mapInArrow(task, "key long, runs long, sketches array<long>")


def text_runs(docs: DataFrame) -> DataFrame:
    """``key``, number of ``runs`` and each labelled ``run`` of the rows of ``key, text``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(*batch.columns, strict=True):
                runs = labelled(word_runs(text.as_py())).view(np.int64)
                same = np.full(len(runs), key.as_py(), np.int64), np.full(len(runs), len(runs), np.int64)
                yield pa.record_batch([pa.array(c) for c in (*same, runs)], names=["key", "runs", "run"])

    return docs.mapInArrow(task, "key long, runs long, run long")


def alike(a: Column, b: Column, least: float) -> Column:
    """Whether the numbers of runs of two texts leave a similarity of ``least`` open."""
    return F.least(a["runs"], b["runs"]) >= least * F.greatest(a["runs"], b["runs"])


def pairs_within(rows: DataFrame, by: list[str], least: float, new=lambda a, b: F.lit(True)) -> DataFrame:
    """Pairs ``a, b`` of keys in each small group of ``text`` structs, of two classes and able to reach ``least``.

    ``new`` tells whether a pair of structs is to be built in this group.
    """
    groups = rows.groupBy(*by).agg(F.collect_list("text").alias("texts"))
    partner = lambda b: (b["root"] < F.col("a.root")) & alike(F.col("a"), b, least) & new(F.col("a"), b)
    pairs = groups.select(*by, "texts", F.explode("texts").alias("a")).select("a", F.explode(F.filter("texts", partner)).alias("b"))
    return pairs.select(F.col("a.key").alias("a"), F.col("b.key").alias("b"))


def pairs_by_sketch(groups: DataFrame, least: float) -> DataFrame:
    """Pairs ``a, b`` within small groups, each built only in the first group that both texts are in."""
    own = F.sort_array(F.collect_list(F.struct("place", "value"))).alias("own")
    rows = groups.groupBy("text").agg(own).select("text", "own", F.posexplode("own").alias("at", "group"))
    before = F.slice("own", F.lit(1), F.col("at")).alias("before")
    rows = rows.select("group", F.struct("text.*", before).alias("text"))
    return pairs_within(rows, ["group"], least, lambda a, b: ~F.arrays_overlap(a["before"], b["before"]))


def nearest_pairs(sketches: DataFrame, least: float) -> DataFrame:
    """Each text with the shortest one of its size in the smallest group that it shares a sketch with."""
    size = F.floor(F.log("runs") / -math.log(least)).alias("size")
    rows = sketches.select("key", "runs", size, F.posexplode("sketches").alias("place", "value"))
    group = ["place", "value", "size"]
    groups = rows.groupBy(*group).agg(F.count("*").alias("texts"), F.min(F.struct("runs", "key"))["key"].alias("first"))
    met = rows.join(groups.filter("texts > 1"), group).filter("key != first")
    return met.groupBy("key").agg(F.min(F.struct("texts", "first"))["first"].alias("b")).select(F.col("key").alias("a"), "b")


def mixed_groups(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """``text, place, value, texts``: the texts of each group that shares a sketch but not a class."""
    rows = sketches.join(classes, "key").select(F.struct("key", "runs", "root").alias("text"), F.posexplode("sketches").alias("place", "value"))
    groups = rows.groupBy("place", "value").agg(
        F.count("*").alias("texts"), F.min("text.root").alias("low"), F.max("text.root").alias("high")
    )
    return rows.join(groups.filter("low < high").drop("low", "high"), ["place", "value"])


def pairs_by_rarest_run(runs: DataFrame, turn: int, least: float) -> DataFrame:
    """Pairs ``a, b``: texts of ``key, runs, root, run``, and one of another class that shares their rarest run."""
    drawn = F.struct("root", F.xxhash64("key", F.lit(turn)), "key", "runs")
    shared = runs.groupBy("run").agg(F.count("*").alias("met"), F.min(drawn).alias("other"), F.max("root").alias("high"))
    met = runs.join(shared.filter("other.root < high"), "run").filter("other.root < root")
    met = met.filter(alike(F.struct("runs"), F.col("other"), least))
    return met.groupBy("key").agg(F.min(F.struct("met", "other.key"))["key"].alias("b")).select(F.col("key").alias("a"), "b")


def shared_runs(runs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """The rows of ``runs`` that texts of several classes have, with the number of these ``texts``.

    Texts that share too few of their runs to reach ``least`` with any other class are left out.
    """
    counts = runs.join(classes, "key").groupBy("run").agg(F.count("*").alias("texts"), F.min("root").alias("low"), F.max("root").alias("high"))
    shared = written(runs.join(counts.filter("low < high").select("run", "texts"), "run"), "shared-runs")
    enough = shared.groupBy("key", "runs").agg(F.count("*").alias("shared")).filter(F.col("shared") >= least * F.col("runs") - 1e-6)
    return shared.join(enough.select("key", "shared"), "key")


def rarest_runs(runs: DataFrame, least: float) -> DataFrame:
    """The ``runs`` of each text that it must share one of with every text similar to it.

    A text has so many shared runs that each partner has one of its rarest too, in any order of
    the runs that is the same for all texts.
    """
    rarest = Window.partitionBy("key").orderBy("texts", "run")
    ranked = runs.withColumn("rank", F.row_number().over(rarest))
    return ranked.filter(F.col("rank") <= F.col("shared") - least * F.col("runs") + 1 + 1e-6).drop("rank")


def pairs_by_rare_runs(rarest: DataFrame, least: float) -> DataFrame:
    """Pairs ``a, b`` of keys of two classes that have a run of few texts in common and may reach ``least``.

    :func:`links_in_crowds` compares the texts that have more frequent runs in common.
    """
    text = F.struct("key", "runs", "root").alias("text")
    return pairs_within(rarest.filter(F.col("texts") <= CROWD).select("run", text), ["run"], least)


def block_links(block: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links ``a, b`` that join the classes of similar texts, one on the ``low`` side and one on the ``high`` side.

    Common runs are counted for all texts at once; only texts with enough of them are aligned.
    """
    runs = [word_runs(text) for text in block["text"]]
    sizes = np.array([len(r) for r in runs])
    codes = np.unique(np.concatenate([labelled(r) for r in runs]), return_inverse=True)[1]
    owner, ends = np.repeat(np.arange(len(runs)), sizes), np.cumsum(sizes)
    high = np.flatnonzero(block["high"].to_numpy()[owner])
    high = high[np.argsort(codes[high], kind="stable")]
    starts = np.searchsorted(codes[high], np.arange(codes.max() + 2))
    holders, keys, roots, links = owner[high], block["key"].to_numpy(), block["root"].to_numpy().copy(), []
    for a in np.flatnonzero(block["low"]):
        met = [holders[starts[c] : starts[c + 1]] for c in codes[ends[a] - sizes[a] : ends[a]]]
        common = np.bincount(np.concatenate(met), minlength=len(runs))
        for b in np.flatnonzero((common / (sizes[a] + sizes - common) >= least) & (roots != roots[a])):
            if roots[a] != roots[b] and similarity(runs[a], runs[b], least) >= least:
                links.append((keys[a], keys[b]))
                roots[roots == roots[b]] = roots[a]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def links_in_crowds(rarest: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Links ``a, b`` between classes of texts that have one of their rarest runs in common with many texts.

    Texts that such runs connect are one crowd.  Its texts are dealt into blocks by size, so that
    a task holds two blocks at a time, and blocks too different in size are not compared.
    """
    frequent = rarest.filter(F.col("texts") > CROWD)
    held = frequent.groupBy("run").agg(F.min("key").alias("first"), F.min("root").alias("low"), F.max("root").alias("high"))
    tied = frequent.join(held.filter("low < high"), "run").select("first", "key", "runs", "root")
    tied = written(tied.distinct(), "crowds")
    crowds = connected_components(tied, "first", "key").toDF("key", "crowd")
    size = F.floor(F.log("runs") / -math.log(least)).alias("size")
    texts = tied.select("key", "runs", "root", size).distinct().join(crowds, "key", "left")
    texts = written(texts.withColumn("crowd", F.coalesce("crowd", "key")), "crowds")

    blocks = texts.groupBy("crowd", "size").agg(F.ceil(F.sum("runs") / BLOCK_RUNS).alias("blocks"))
    larger = blocks.select("crowd", (F.col("size") - 1).alias("size"), F.col("blocks").alias("larger"))
    smaller = blocks.select("crowd", (F.col("size") + 1).alias("size"), F.col("blocks").alias("smaller"))
    texts = texts.join(blocks, ["crowd", "size"]).join(larger, ["crowd", "size"], "left").join(smaller, ["crowd", "size"], "left")
    texts = texts.withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))

    def meetings(count: str, place) -> Column:
        """Each block out of ``count`` that a text meets, as the two blocks and the sides that the text is on."""
        others = F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
        return F.coalesce(F.transform(others, place), F.array())

    def meeting(size: Column, low: Column, high: Column, is_low: Column, is_high: Column) -> Column:
        return F.struct(size.alias("at"), low.alias("one"), high.alias("two"), is_low.alias("low"), is_high.alias("high"))

    own, at, yes, no = F.col("block"), F.col("size") * 2, F.lit(True), F.lit(False)
    met = F.concat(
        meetings("blocks", lambda b: meeting(at, F.least(own, b), F.greatest(own, b), own <= b, own >= b)),
        meetings("larger", lambda b: meeting(at + 1, own, b, yes, no)),
        meetings("smaller", lambda b: meeting(at - 1, b, own, no, yes)),
    )
    dealt = texts.select("key", "root", "crowd", F.explode(met).alias("met")).select("key", "root", "crowd", "met.*")
    dealt = dealt.join(docs, "key")
    return dealt.groupBy("crowd", "at", "one", "two").applyInPandas(lambda block: block_links(block, least), "a long, b long")


def confirmed(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` whose texts align to a similarity of ``least`` or more."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                similarity(word_runs(x.as_py()), word_runs(y.as_py()), least) >= least
                for x, y in zip(batch.column(2), batch.column(3), strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = (
        pairs.join(docs.toDF("b", "text_b"), "b")
        .join(docs.toDF("a", "text_a"), "a")
        .select("a", "b", "text_a", "text_b")
    )
    return texts.mapInArrow(task, "a long, b long")


def joined(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (``key, root``) with those that a link ``a, b`` connects made one, named by its smallest key."""
    ends = links.join(classes.toDF("a", "root_a"), "a").join(classes.toDF("b", "root_b"), "b")
    roots = connected_components(ends, "root_a", "root_b").toDF("root", "new")
    return written(classes.join(roots, "root", "left").select("key", F.coalesce("new", "root").alias("root")), "classes")


def join_crowded(runs: DataFrame, classes: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """``classes`` after texts with ``runs`` (``key, runs, run``) were compared along their rarest runs."""
    turn = 0
    while True:
        pairs = written(pairs_by_rarest_run(runs.join(classes, "key"), turn, least), "pairs")
        links = written(confirmed(pairs, docs, least), "near-links")
        found, tried = links.count(), pairs.count()
        if found:
            classes = joined(classes, links)
        if found <= WORTHWHILE * tried:
            return classes
        turn += 1


def find_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """One row per document: ``key``, ``class_id`` and ``kept``.

    A class holds all texts joined by links of similarity ``least`` or more, and its id is
    its smallest key, the document that stays.  Equal texts are joined first and compared as
    one.  ``key`` is a whole number that identifies rows; rows without one have no class and
    stay.  Empty and null texts are equal to one another and near to nothing else.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    copies = written(find_duplicates(docs, "key").select("key", "keep_id", "kept"), "copies")
    single = copies.filter("kept AND key IS NOT NULL").select("key")
    sketches = written(sketch_texts(docs).join(single, "key", "left_semi"), "sketches")
    classes = sketches.select("key", F.col("key").alias("root"))
    pairs = written(nearest_pairs(sketches, least), "pairs")
    paired = docs.join(pairs.select(F.explode(F.array("a", "b")).alias("key")), "key", "left_semi")
    classes = joined(classes, written(confirmed(pairs, paired, least), "near-links"))

    groups = written(mixed_groups(sketches, classes), "groups")
    # Only texts of these groups are compared from here on.  Their keys are written first, so that
    # Spark knows how few they are before it decides whether to move all texts to them.
    still_open = written(groups.select("text.key").distinct(), "open-keys")
    docs = written(docs.join(still_open, "key", "left_semi"), "open-texts")
    runs = written(shared_runs(written(text_runs(docs), "runs"), classes, least), "open-runs")
    classes = join_crowded(runs, classes, docs, least)
    groups = groups.select(F.col("text.key").alias("key"), "text.runs", "place", "value", "texts").join(classes, "key")
    groups = groups.join(runs.select("key").distinct(), "key", "left_semi")
    groups = written(groups.select(F.struct("key", "runs", "root").alias("text"), "place", "value", "texts"), "groups")
    few, crowded = groups.filter(F.col("texts") <= CROWD), groups.filter(F.col("texts") > CROWD)
    of_crowded = runs.join(crowded.select("text.key").distinct(), "key", "left_semi")
    rarest = written(rarest_runs(of_crowded, least), "rarest-runs")
    pairs = pairs_by_sketch(few, least).union(pairs_by_rare_runs(rarest.join(classes, "key"), least))
    pairs = written(pairs.toDF("a", "b").distinct(), "pairs")

    # One pair of each text first: what it joins saves comparing most of the others.
    first = pairs.groupBy("a").agg(F.min("b").alias("b"))
    for some in (first, pairs.join(first, ["a", "b"], "left_anti")):
        open_pairs = some.join(classes.toDF("a", "root_a"), "a").join(classes.toDF("b", "root_b"), "b").filter("root_a != root_b")
        classes = joined(classes, written(confirmed(open_pairs.select("a", "b"), docs, least), "near-links"))
    classes = joined(classes, written(links_in_crowds(rarest.join(classes, "key"), docs, least), "near-links"))

    return copies.join(classes.toDF("keep_id", "root"), "keep_id", "left").select(
        F.col("key").alias(key),
        F.coalesce("root", "keep_id").alias("class_id"),
        F.coalesce(F.col("key") == F.coalesce("root", "keep_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near-duplicates; rows without a key stay."""
    dropped = find_near_duplicates(docs, key, text).filter(~F.col("kept")).select(key)
    return docs.join(dropped, key, "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every row of ``documents``, and the row that stays of each."""
    return find_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
