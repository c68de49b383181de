"""Log-probabilities of texts from an n-gram trie in memory-mapped Elias-Fano levels.

The first level holds the distinct words by hash, and a word's id is its place there.  An
entry of a later level is a pointer to its context, an entry of the level above, followed by
a word id.  Read as one number these pairs increase, so Elias-Fano coding stores them in a few
bytes, and a word is found among the successors of its context alone.

Each level is counted from the whole corpus: tasks count what they read, send sorted blocks
of entries and counts to the part of the level that they belong to, and each part is written
as files of its own.  The number of parts grows with the corpus, so that each stays small.

The probability of a word interpolates all orders: the discounted share after the longest
context plus that context's remainder times the probability after the next shorter one.  The
files lie in the shared folder; where that is a plain path they are memory-mapped, so a
worker holds only the pages that it needs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.elias_fano import Monotone
from dimsmith.llm.labels import held_out
from dimsmith.llm.scratch import file_system, new_folder, written

ORDER = 3
DISCOUNT = 0.6
#: Added to each word's count, and to that of all unseen words together.
ADDED = 0.1
#: Steps of stored probabilities per power of ten.
STEPS = 8_000
UNKNOWN = 0xFFFFFFFF
#: Characters of text, or entries, that a task handles at once.
GROUP_CHARS, GROUP_ENTRIES = 1 << 22, 1 << 21
#: Tokens of the corpus for each part of a level, about and at most.
PART_TOKENS = 1 << 23
HELD_OUT = (10, 0)
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BLOCKS = "part long, numbers binary, counts binary"
FILES = "part long, path string, entries long, total long"


def stored(shares: np.ndarray) -> np.ndarray:
    """Shares between 0 and 1 as 16-bit steps of their logarithm; 0 becomes the last step."""
    with np.errstate(divide="ignore"):
        return np.minimum(np.round(-np.log10(shares) * STEPS), 65_535).astype(np.uint16)


#: The share that each stored step stands for.
SHARES = np.append(10.0 ** (np.arange(65_535) / -STEPS), 0.0)


def save(folder: str, name: str, **arrays: np.ndarray) -> str:
    """Writes arrays as ``.npy`` files below a shared folder; returns what their paths begin with."""
    files, root = file_system(folder)
    name = f"{name}-{uuid.uuid4().hex[:8]}"
    for kind, array in arrays.items():
        with files.open_output_stream(f"{root}/{name}.{kind}.npy") as out:
            np.save(out, array)
    return f"{folder}/{name}"


_OPEN: dict[str, np.ndarray | Monotone] = {}


def load(path: str, kind: str) -> np.ndarray:
    """An array saved by :func:`save`: mapped from a plain path, else read; kept open by the worker."""
    name = f"{path}.{kind}.npy"
    if name not in _OPEN:
        from pyarrow import fs

        files, place = file_system(name)
        if isinstance(files, fs.LocalFileSystem):
            _OPEN[name] = np.load(place, mmap_mode="r").view(np.ndarray)
        else:
            with files.open_input_file(place) as source:
                _OPEN[name] = np.load(source)
    return _OPEN[name]


def coded(path: str) -> Monotone:
    """The numbers of one part, kept open by the worker."""
    if path not in _OPEN:
        _OPEN[path] = Monotone(*(load(path, kind) for kind in ("low", "high", "zeros")))
    return _OPEN[path]


@dataclass(frozen=True)
class Level:
    """One level of the trie in parts.  ``bounds[p]`` is the first context, or word hash, of part p."""

    paths: list[str | None]
    starts: np.ndarray
    bounds: np.ndarray
    size: int
    total: int

    def look_up(self, numbers: np.ndarray) -> np.ndarray:
        """Place in the level of each number, or -1."""
        out = np.full(len(numbers), -1, np.int64)
        order = np.argsort(numbers)
        numbers = numbers[order]
        for part, rows in self._parts(numbers, self.bounds):
            place = coded(self.paths[part]).find(numbers[rows])
            out[order[rows]] = np.where(place >= 0, place + self.starts[part], -1)
        return out

    def counts(self, places: np.ndarray) -> np.ndarray:
        """How often the entries at ``places`` were counted."""
        out = np.zeros(len(places), np.int64)
        order = np.argsort(places)
        places = places[order]
        for part, rows in self._parts(places, self.starts):
            out[order[rows]] = load(self.paths[part], "count")[places[rows] - int(self.starts[part])]
        return out

    def follow(self, contexts: np.ndarray, words: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For words after contexts: place or -1, stored share, and what the context leaves to shorter ones.

        A level has the successors of a context, and its remainder, in the same part.
        """
        numbers = contexts.astype(np.uint64) * np.uint64(stride) + words.astype(np.uint64)
        order = np.argsort(numbers)
        numbers, contexts = numbers[order], contexts[order]
        places, shares, rests = np.full(len(order), -1, np.int64), np.zeros(len(order)), np.ones(len(order))
        for part, rows in self._parts(contexts, self.bounds):
            path, at = self.paths[part], order[rows]
            place = coded(path).find(numbers[rows])
            found = np.flatnonzero(place >= 0)
            places[at[found]] = place[found] + self.starts[part]
            shares[at[found]] = SHARES[load(path, "share")[place[found]]]
            rests[at] = SHARES[load(path, "rest")[contexts[rows] - int(self.bounds[part])]]
        return places, shares, rests

    def _parts(self, ordered: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Parts that hold some of ``ordered``, each with the slice that it holds."""
        edges = [*np.searchsorted(ordered, starts.astype(ordered.dtype)).tolist(), len(ordered)]
        for part, path in enumerate(self.paths):
            if path is not None and edges[part] < edges[part + 1]:
                yield part, slice(edges[part], edges[part + 1])


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of the batches in groups of bounded text length; a longer text is a group of its own."""
    rows, held = [], 0
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            rows.append(tuple(v.as_py() for v in row))
            held += len(rows[-1][-1] or "") + 64
            if held >= GROUP_CHARS:
                yield rows
                rows, held = [], 0
    if rows:
        yield rows


def token_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens and the number per text: its words, A-Z lower-cased, and an end mark."""
    tokens: list[bytes] = []
    ends = []
    for text in texts:
        tokens += (text or "").encode("utf-8", "replace").translate(LOWER).split()
        tokens.append(b"")
        ends.append(len(tokens))
    return hash_array(np.array(tokens, dtype=object), categorize=False), np.diff(ends, prepend=0)


def summed(numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers in order, with their counts added up."""
    order = np.argsort(numbers, kind="stable")
    numbers = numbers[order]
    first = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]])) if len(numbers) else np.zeros(0, int)
    return numbers[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def counted(groups: Iterator[np.ndarray], bounds: np.ndarray, stride: int = 1) -> Iterator[pa.RecordBatch]:
    """Counts numbers as they come; yields blocks for the parts that their owners belong to.

    ``stride`` divides a number to its owner.
    """

    def blocks(numbers: np.ndarray) -> pa.RecordBatch:
        numbers = np.sort(numbers)
        first = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]]))
        counts = np.diff(first, append=len(numbers)).astype(np.uint32)
        numbers = numbers[first]
        edges = np.append(np.searchsorted(numbers, bounds.astype(np.uint64) * np.uint64(stride)), len(numbers))
        parts = [p for p in range(len(bounds)) if edges[p] < edges[p + 1]]
        cut = [slice(edges[p], edges[p + 1]) for p in parts]
        columns = [parts, [numbers[c].tobytes() for c in cut], [counts[c].tobytes() for c in cut]]
        return pa.record_batch(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)],
            names=["part", "numbers", "counts"],
        )

    held, size = [], 0
    for group in groups:
        held.append(group)
        size += len(group)
        if size >= GROUP_ENTRIES:
            yield blocks(np.concatenate(held))
            held, size = [], 0
    if size:
        yield blocks(np.concatenate(held))


def write_level(blocks: DataFrame, folder: str, bounds: np.ndarray, contexts: int | None, stride: int) -> Level:
    """Adds up the blocks of each part and writes it; ``contexts`` is None for the level of words."""

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows.part.iloc[0])
        numbers = np.concatenate([np.frombuffer(b, np.uint64) for b in rows.numbers])
        counts = np.concatenate([np.frombuffer(b, np.uint32) for b in rows.counts]).astype(np.int64)
        numbers, counts = summed(numbers, counts)
        total, values = int(counts.sum()), {"count": counts}
        if contexts is not None:
            first = int(bounds[part])
            after = int(bounds[part + 1]) if part + 1 < len(bounds) else contexts
            context = (numbers // np.uint64(stride)).astype(np.int64) - first
            sums = np.bincount(context, counts, after - first)
            share = (counts - DISCOUNT) / sums[context]
            rest = 1 - np.bincount(context, share, after - first)
            values = {"share": stored(share), "rest": stored(np.clip(rest, 1e-8, 1))}
        entries, numbers = len(numbers), Monotone.of(numbers)
        path = save(folder, f"part-{part}", low=numbers.low, high=numbers.high, zeros=numbers.zeros, **values)
        return pd.DataFrame({"part": [part], "path": [path], "entries": [entries], "total": [total]})

    files = {r["part"]: r for r in written(blocks.groupBy("part").applyInPandas(write, FILES), "level").collect()}
    sizes = [files[p]["entries"] if p in files else 0 for p in range(len(bounds))]
    return Level(
        [files[p]["path"] if p in files else None for p in range(len(bounds))],
        np.cumsum(sizes) - sizes,
        bounds,
        sum(sizes),
        sum(r["total"] for r in files.values()),
    )


@dataclass(frozen=True)
class Trie:
    """Levels of the trie, the words first."""

    levels: list[Level]

    @property
    def stride(self) -> int:
        """Words that may follow a context, one number for all unknown ones included."""
        return self.levels[0].size + 1

    def contexts(self, places: np.ndarray, lengths: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens that follow a known context of ``order`` - 1 tokens, and these contexts.

        ``places`` are those of the n-grams, one token shorter, that end at each token.
        """
        within = np.arange(len(places)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        at = np.flatnonzero((places[:-1] >= 0) & (within[1:] >= order - 1)) + 1
        return at, places[at - 1]

    def walk(self, ids: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Level by level: the tokens reached, their shares and remainders, and all places."""
        words, places = np.where(ids < 0, self.stride - 1, ids), ids
        for order, level in enumerate(self.levels[1:], 2):
            at, contexts = self.contexts(places, lengths, order)
            places = np.full(len(ids), -1, np.int64)
            places[at], shares, rests = level.follow(contexts, words[at], self.stride)
            yield at, shares, rests, places

    def extensions(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Entries that a further level would have for these texts, as numbers."""
        places = ids
        for *_, places in self.walk(ids, lengths):
            pass
        at, contexts = self.contexts(places, lengths, len(self.levels) + 1)
        at, contexts = at[ids[at] >= 0], contexts[ids[at] >= 0]
        return contexts.astype(np.uint64) * np.uint64(self.stride) + ids[at].astype(np.uint64)

    def score(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Base-10 logarithms of each token's probability, by words alone and by the whole model."""
        words = self.levels[0]
        known = np.flatnonzero(ids >= 0)
        counts = np.zeros(len(ids))
        counts[known] = words.counts(ids[known])
        alone = (counts + ADDED) / (words.total + ADDED * (words.size + 1))
        probability = alone.copy()
        for at, shares, rests, _ in self.walk(ids, lengths):
            probability[at] = shares + rests * probability[at]
        return np.log10(alone), np.log10(probability)


def even_bounds(size: int, parts: int) -> np.ndarray:
    """First of ``size`` contexts in each of at most ``parts`` parts of nearly equal length."""
    return np.unique(np.arange(parts) * max(size, 1) // parts).astype(np.int64)


def build_trie(docs: DataFrame, order: int = ORDER) -> tuple[Trie, DataFrame]:
    """Trie of the rows of ``key, learn, text`` with ``learn`` set, and all rows as word ids."""
    spark = docs.sparkSession
    folder = new_folder(spark, "ngrams")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hash_bounds = (np.arange(parts, dtype=object) * (1 << 64) // parts).astype(np.uint64)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = (token_hashes([r[0] for r in rows])[0] for rows in text_groups(batches))
        return counted(hashes, hash_bounds)

    blocks = docs.filter("learn").select("text").mapInArrow(count_words, BLOCKS)
    trie = Trie([write_level(blocks, folder, hash_bounds, None, 0)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_groups(batches):
            hashes, lengths = token_hashes([r[2] for r in rows])
            codes, distinct = pd.factorize(hashes)
            ids = trie.levels[0].look_up(distinct)
            ids = np.where(ids < 0, UNKNOWN, ids).astype(np.uint32)[codes]
            texts = [t.tobytes() for t in np.split(ids, np.cumsum(lengths)[:-1])]
            columns = [[r[0] for r in rows], [r[1] for r in rows], texts]
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.bool_(), pa.binary()), strict=True)],
                names=["key", "learn", "ids"],
            )

    coded = written(docs.select("key", "learn", "text").mapInArrow(encode, "key long, learn boolean, ids binary"), "word-ids")
    while len(trie.levels) < order:
        contexts = trie.levels[-1].size
        if contexts * trie.stride >= 1 << 64:
            raise ValueError(f"{contexts} contexts of {trie.stride} words each do not fit into 64-bit numbers")
        bounds = even_bounds(contexts, max(parts, trie.levels[0].total // PART_TOKENS))

        def count_entries(batches: Iterator[pa.RecordBatch], trie=trie, bounds=bounds) -> Iterator[pa.RecordBatch]:
            return counted((trie.extensions(i, n) for _, i, n in id_groups(batches)), bounds, trie.stride)

        blocks = coded.filter("learn").select("key", "ids").mapInArrow(count_entries, BLOCKS)
        trie = Trie([*trie.levels, write_level(blocks, folder, bounds, contexts, trie.stride)])
    return trie, coded


def id_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Keys, word ids (-1 for unknown words) and lengths of rows of ``key, ids``, in bounded groups."""
    keys, texts, held = [], [], 0

    def group() -> tuple[list, np.ndarray, np.ndarray]:
        ids = np.frombuffer(b"".join(texts), np.uint32).astype(np.int64)
        return keys, np.where(ids == UNKNOWN, -1, ids), np.array([len(t) // 4 for t in texts])

    for batch in batches:
        for key, ids in zip(*batch.columns, strict=True):
            keys.append(key.as_py())
            texts.append(ids.as_py())
            held += len(texts[-1]) // 4
            if held >= GROUP_ENTRIES // 2:
                yield group()
                keys, texts, held = [], [], 0
    if keys:
        yield group()


def score_texts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Scores every row of ``key, learn, text`` by a model of those with ``learn`` set.

    Returns ``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (words alone)
    and ``score``, both as base-10 logarithms.  A null or empty text is its end mark.  Keys are
    whole numbers that may be null or repeat.  Without any row to learn from all words are unknown.
    """
    trie, coded = build_trie(docs, order)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, lengths in id_groups(batches):
            base, model = trie.score(ids, lengths)
            first = np.cumsum(lengths) - lengths
            columns = [
                pa.array(keys, pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.array(np.add.reduceat((ids >= 0).astype(np.int64), first)),
                pa.array(np.full(len(keys), trie.levels[0].total)),
                pa.array(np.add.reduceat(base, first)),
                pa.array(np.add.reduceat(model, first)),
            ]
            yield pa.record_batch(columns, names=["key", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return coded.select("key", "ids").mapInArrow(
        score, "key long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every text in ``documents`` under a model of nine tenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    apart = held_out("doc_id", *HELD_OUT)
    scores = score_texts(docs.select(F.col("doc_id").cast("long").alias("key"), (~apart).alias("learn"), "text"))
    return scores.withColumnRenamed("key", "doc_id").select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
