"""Periodic runs: stretches of words that repeat with a fixed period, as loops in a text do.

The words of many texts are sorted by their suffixes at once; suffixes of different texts
never count as equal.  Adjacent suffixes and the length that they share (LCP) give the
places where suffixes part.  Where they part after ``d`` words, each suffix ``i`` on the
smaller side asks the inverse suffix array whether ``i + d`` or ``i - d`` is on the other
side.  If so, two equal stretches of ``d`` words stand side by side and no word to the right
goes on with the period.  Such a square is moved to the left as long as the words agree, and
squares that fill the same stretch make one run, of the smallest of their periods.

No tree is built: the two sides of a place are ranges of the suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH, LEAST_EXPONENT = 6, 4
#: Bytes of text sorted at once, and suffixes tested at once.
GROUP_BYTES, BLOCK = 4 << 20, 1 << 20


def sorted_ranks(words: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two are equal.

    ``ends`` is the end of each word's text.  Suffixes have equal ranks only if both have
    that many words before their ends and all are equal.  Each round sorts only what the
    round before left equal.
    """
    count = len(words)
    order = np.argsort(words, kind="stable")
    rank = np.empty(count, np.int32)
    rank[order] = run_starts(words[order])
    levels, open_ = [rank], order
    while True:
        group = levels[-1][open_]
        same = np.zeros(len(open_), bool)
        same[1:] = group[1:] == group[:-1]
        same[:-1] |= same[1:]
        open_, group = open_[same], group[same].astype(np.int64)
        if not len(open_):
            return levels
        after = open_ + (1 << (len(levels) - 1))
        value = np.where(after < ends[open_], levels[-1][np.minimum(after, count - 1)] + 1, 0)
        order = np.argsort(group * (count + 1) + value, kind="stable")
        open_, group, value = open_[order], group[order], value[order]
        rank = levels[-1].copy()
        rank[open_] = group + run_starts(group * (count + 1) + value) - run_starts(group)
        levels.append(rank)


def run_starts(values: np.ndarray) -> np.ndarray:
    """For each entry the first place of its stretch of equal values."""
    place = np.arange(len(values))
    place[1:][values[1:] == values[:-1]] = 0
    return np.maximum.accumulate(place)


def shared(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """Number of equal words from ``a`` and ``b`` on, or right before them if ``back``."""
    length = np.zeros(len(a), np.int64)
    last = len(levels[0]) - 1
    for level in reversed(range(len(levels))):
        step = -(length + (1 << level)) if back else length
        x, y = a + step, b + step
        inside = (x >= 0) & (y >= 0) & (x <= last) & (y <= last)
        length[inside] += (levels[level][x[inside]] == levels[level][y[inside]]).astype(np.int64) << level
    return length


def sides(common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place with ``common > 0`` the place, and the first and the end row of its range.

    ``common[r]`` is what the suffixes at rows ``r - 1`` and ``r`` share.  To the left the range
    reaches as far as suffixes share as much, to the right as far as they share more.
    """
    places = np.flatnonzero(common)
    depth = common[places]
    gaps = np.diff(np.flatnonzero(common == 0), append=len(common))
    tables = [common]
    for level in range(1, int(gaps.max(initial=1)).bit_length()):
        half, before = 1 << (level - 1), tables[-1]
        table = np.zeros_like(before)
        table[:-half] = np.minimum(before[:-half], before[half:])
        tables.append(table)
    first, end = places.copy(), places + 1
    for level in reversed(range(len(tables))):
        at = np.maximum(first - (1 << level), 0)
        first = np.where(tables[level][at] >= depth, at, first)
        at = np.minimum(end, len(common) - 1)
        end = np.where((tables[level][at] > depth) & (end < len(common)), end + (1 << level), end)
    return places, first - 1, end


def squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of all squares that the word after them ends."""
    row = levels[-1]
    suffix = np.empty(len(row), np.int64)
    suffix[row] = np.arange(len(row))
    common = np.zeros(len(row), np.int64)
    near = np.flatnonzero(levels[0][suffix[1:]] == levels[0][suffix[:-1]]) + 1
    common[near] = shared(levels, suffix[near - 1], suffix[near])
    places, first, end = sides(common)
    left = places - first <= end - places
    size = np.where(left, places - first, end - places)
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    done = np.cumsum(size)
    cuts = np.searchsorted(done, np.arange(BLOCK, int(done[-1]) if len(done) else 0, BLOCK))
    for at in np.split(np.arange(len(places)), cuts):
        which = np.repeat(at, size[at])
        offset = np.arange(len(which)) - np.repeat(np.cumsum(size[at]) - size[at], size[at])
        asked = suffix[np.where(left[which], first[which], places[which]) + offset]
        low = np.where(left[which], places[which], first[which])
        high = np.where(left[which], end[which], places[which])
        period = common[places[which]]
        for other, start in ((asked + period, asked), (asked - period, asked - period)):
            inside = (other >= 0) & (other < len(row))
            at_row = row[np.where(inside, other, 0)]
            found = inside & (at_row >= low) & (at_row < high)
            starts.append(start[found])
            periods.append(period[found])
    return np.concatenate(starts), np.concatenate(periods)


def periodic_runs(words: np.ndarray, ends: np.ndarray, least_length: int, least_exponent: int) -> np.ndarray:
    """Rows ``start, length, period`` of the runs in texts that lie one after the other, in order."""
    if not len(words):
        return np.zeros((0, 3), np.int64)
    levels = sorted_ranks(words, ends)
    start, period = squares(levels)
    end = start + 2 * period
    start = start - shared(levels, start, start + period, back=True)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    wanted = new & (end - start >= np.maximum(least_length, least_exponent * period))
    runs = np.stack([start, end - start, period], axis=1)[wanted]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[bytes], least_length: int, least_exponent: int) -> tuple[list, list]:
    """For each text its runs as ``start, length, period``, and the text without their repeats."""
    split = [text.split() for text in texts]
    lengths = np.array([len(words) for words in split], np.int64)
    coded = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode()
    ends = np.cumsum(lengths)
    text = np.repeat(np.arange(len(texts)), lengths)
    codes = text * len(coded.dictionary) + coded.indices.to_numpy()
    found: list[list] = [[] for _ in texts]
    kept = [b" ".join(words) for words in split]
    runs = periodic_runs(codes, np.repeat(ends, lengths), least_length, least_exponent)
    owner = text[runs[:, 0]]
    for i in np.unique(owner):
        mine = runs[owner == i] - [ends[i] - lengths[i], 0, 0]
        keep = np.ones(lengths[i], bool)
        for start, length, period in mine:
            keep[start + period : start + length] = False
        found[i] = mine.tolist()
        kept[i] = b" ".join([split[i][word] for word in np.flatnonzero(keep)])
    return found, kept


def find_runs(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT
) -> DataFrame:
    """One row per document: ``key``, its ``runs`` and the text ``collapsed`` to one period of each.

    A run is a stretch of at least ``least_length`` words and ``least_exponent`` periods that no
    neighbouring word extends, with its smallest period; ``runs`` lists ``start`` (word number
    from 0), ``length`` and ``period`` by start, then period.  ``collapsed`` holds the words that no
    run repeats, joined by single spaces.  Null and empty texts have no runs.  Keys may be null or
    repeat.  A text is searched whole in one task, in memory of about 200 bytes a word.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    key_type = docs.schema[key].dataType
    arrow_key = to_arrow_type(key_type)
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = 0
            group: list[bytes] = []
            first = 0
            for at, text in enumerate(batch.column(1), 1):
                group.append(text.as_py())
                size += len(group[-1])
                if size >= GROUP_BYTES or at == len(batch):
                    yield searched(batch.column(0).slice(first, at - first), group)
                    group, size, first = [], 0, at

    def searched(keys: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        found, kept = runs_of_texts(texts, least_length, least_exponent)
        runs = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in mine] for mine in found]
        columns = [keys.cast(arrow_key), pa.array(runs, run_type), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.record_batch(columns, names=["key", "runs", "collapsed"])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary"))
    schema = f"key {key_type.simpleString()}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(task, schema).withColumnRenamed("key", key)


def summarise_runs(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """``found`` by :func:`find_runs` as numbers: the count, the longest run and digests of the rest."""
    by_length = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.col("longest")
    return found.withColumn("longest", F.array_max(by_length)).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        (-longest["start"]).alias("start"),
        longest["length"].alias("length"),
        (-longest["period"]).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
