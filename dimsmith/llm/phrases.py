"""Collocations: phrases whose words stand together far more often than each on its own.

Texts are cut at punctuation, and an FM-index over word numbers is built for every shard of
texts of one language.  Its suffixes are sorted by as many words as the longest phrase has,
which is all that phrases need.  From the rows of the phrases of one length follow those of
the next: a step back through the Burrows-Wheeler transform puts a word in front of a phrase,
and the row reached lies among those of the phrase that the new one begins with.  So each
phrase is known by its first words, its last words and its count, and counts are summed over
shards.

Most phrases are too rare to matter.  Hashes of all phrases of a length are counted first;
a bit table of fixed size then holds those that may be frequent, and only phrases whose
beginning and end are both in it are spelled out and counted exactly.  A full table lets
more phrases through, but never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.llm.scratch import written

LONGEST, LEAST, BEST = 3, 10, 2_000
#: A phrase is dropped if a longer one that holds it occurs at least this often, in percent.
SHARE = 50
SCALE = 1_000_000
#: Bytes of text that make a shard, and bits of the table of phrases that may be frequent.
SHARD_BYTES, TABLE_BITS = 3 << 20, 1 << 27

STOP = b"."
#: Cuts between pieces of text: punctuation and line ends.
CUTS = b".,;:!?\n\x0b\x0c\r"
TO_STOP = bytes.maketrans(CUTS, STOP * len(CUTS))
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Phrases:
    """Phrases of one length in a shard.

    ``row`` gives the phrase at each row of the index, or -1.  ``head`` and ``rest`` are the
    phrase's number among those one word shorter without its last and without its first word.
    """

    row: np.ndarray
    head: np.ndarray
    rest: np.ndarray
    last: np.ndarray
    count: np.ndarray
    hash: np.ndarray


def word_numbers(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Number of each word of the texts in a row, 0 between pieces, and the words by number."""
    data = STOP.join(texts).lower().translate(TO_STOP).replace(STOP, b" . ")
    coded = pa.array([STOP, *data.split(), STOP], pa.binary()).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def transform(numbers: np.ndarray, depth: int) -> np.ndarray:
    """The word before each suffix, with the suffixes sorted by their first ``depth`` words."""
    width = int(numbers.max()) + 1
    at_once = max(1, int(62 / np.log2(width + 1)))
    order = None
    for start in reversed(range(0, depth, at_once)):
        value = np.zeros(len(numbers), np.int64)
        for k in range(start, min(start + at_once, depth)):
            value = value * width + np.roll(numbers, -k)
        order = np.argsort(value) if order is None else order[np.argsort(value[order], kind="stable")]
    return np.roll(numbers, 1)[order]


class PhraseIndex:
    """FM-index of one shard for phrases up to the depth that its transform was sorted by."""

    def __init__(self, lang: str, words: pa.Array, before: np.ndarray):
        self.lang, self.words = lang, words
        #: For each row the row of the suffix that starts one word later, and the row's first word.
        self.next = np.argsort(before, kind="stable").astype(np.int32)
        self.first = before[self.next]

    def single(self) -> Phrases:
        """The words, as phrases of length one."""
        count = np.bincount(self.first, minlength=len(self.words))
        count[0] = 0
        number = np.arange(len(self.words))
        hashes = hash_array(np.array([self.lang, *self.words.to_pylist()], dtype=object), categorize=False)
        return Phrases(np.where(self.first > 0, self.first, -1), number, number, number, count, hashes[1:] ^ hashes[0])

    def longer(self, phrases: Phrases, wanted: np.ndarray) -> Phrases:
        """All phrases one word longer whose beginning and end are ``wanted``."""
        row = np.where((phrases.row >= 0) & wanted[phrases.row], phrases.row, -1)
        at = np.flatnonzero((self.first > 0) & (row >= 0) & (row[self.next] >= 0))
        first, rest = self.first[at], row[self.next[at]]
        new = np.ones(len(at), bool)
        new[1:] = (first[1:] != first[:-1]) | (rest[1:] != rest[:-1])
        start = np.flatnonzero(new)
        found = np.full(len(row), -1, np.int32)
        found[at] = np.cumsum(new) - 1
        head, rest = row[at[start]], rest[start]
        mixed = (phrases.hash[head] ^ (phrases.hash[rest] >> np.uint64(31))) * MIX + phrases.hash[rest]
        return Phrases(found, head, rest, phrases.last[rest], np.diff(np.append(start, len(at))), mixed ^ (mixed >> np.uint64(29)))


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set."""
    bit = hashes & np.uint64(len(table) * 64 - 1)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def index_texts(lang: str, texts: list[bytes], depth: int) -> PhraseIndex:
    """Index of the texts of one shard for phrases of up to ``depth`` words."""
    numbers, words = word_numbers(texts)
    return PhraseIndex(lang, words, transform(numbers, depth))


def indexed_shards(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[PhraseIndex]:
    """Indexes over shards of ``lang, text``, each of one language."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            body = text.as_py()
            waiting.setdefault(lang, []).append(body)
            sizes[lang] = sizes.get(lang, 0) + len(body)
            if sizes[lang] >= SHARD_BYTES:
                yield index_texts(lang, waiting.pop(lang), depth)
                sizes[lang] = 0
    for lang in list(waiting):
        yield index_texts(lang, waiting.pop(lang), depth)


def shard_phrases(batches: Iterator[pa.RecordBatch], tables: list, longest: int) -> Iterator[tuple]:
    """The index of each shard with its phrases of 1, 2, ... ``longest`` words."""
    for index in indexed_shards(batches, longest):
        levels = [index.single()]
        while len(levels) < longest:
            last = levels[-1]
            wanted = in_table(tables[len(levels) - 2].value, last.hash) if len(levels) > 1 else last.count > 0
            levels.append(index.longer(last, wanted))
        yield index, levels


def frequent_table(docs: DataFrame, tables: list, length: int, least: int) -> np.ndarray:
    """Bit table of the hashes of phrases of ``length`` words that may occur ``least`` times or more."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, levels in shard_phrases(batches, tables, length):
            yield pa.record_batch([pa.array(levels[-1].hash.view(np.int64)), pa.array(levels[-1].count)], names=["hash", "n"])

    counts = docs.mapInArrow(task, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    bit = F.col("hash").bitwiseAND(F.lit(TABLE_BITS - 1))
    entries = (
        counts.groupBy(F.shiftright(bit, 6).alias("place"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(hash & 63L))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(TABLE_BITS // 64, np.uint64)
    table[entries["place"].to_numpy()] = entries["bits"].to_numpy().view(np.uint64)
    return table


def count_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang, length, phrase, n`` of the words and phrases of ``docs`` that occur ``least`` times or more.

    A row of length 0 holds the number of all words of the language.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")), F.coalesce("text", F.lit("")).cast("binary"))
    tables: list = []
    for length in range(2, longest):
        tables.append(spark.sparkContext.broadcast(frequent_table(docs, tables, length, least)))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, levels in shard_phrases(batches, tables, longest):
            text = index.words
            for length, phrases in enumerate(levels, 1):
                if length == 1:
                    rows = np.flatnonzero(phrases.count)
                    yield counted(index.lang, 0, pa.array([b""]), np.array([phrases.count.sum()]))
                else:
                    text = pc.binary_join_element_wise(text.take(pa.array(phrases.head)), index.words.take(pa.array(phrases.last)), b" ")
                    rows = np.flatnonzero(in_table(tables[length - 2].value, phrases.hash)) if length < longest else np.arange(len(text))
                yield counted(index.lang, length, text.take(pa.array(rows)), phrases.count[rows])

    def counted(lang: str, length: int, text: pa.Array, count: np.ndarray) -> pa.RecordBatch:
        same = pa.array(np.full(len(text), length, np.int32))
        return pa.record_batch([pa.repeat(lang, len(text)), same, text.cast(pa.string()), pa.array(count)], names=["lang", "length", "phrase", "n"])

    counts = docs.mapInArrow(task, "lang string, length int, phrase string, n long")
    return counts.groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("length") == 0))


def find_collocations(
    docs: DataFrame, longest: int = LONGEST, least: int = LEAST, best: int = BEST, share: int = SHARE
) -> DataFrame:
    """The ``best`` collocations of each language in ``docs`` (columns ``lang`` and ``text``).

    A phrase of 2 to ``longest`` words that occurs ``a >= least`` times is cut in two at each
    place; with ``l`` and ``r`` occurrences of the parts it scores ``a * a / (l * r)`` in
    millionths, and the lowest cut counts.  Phrases inside a longer one that occurs at least
    ``share`` percent as often are left out.  Returns ``lang, rank, phrase, a, l, r, n, score``
    with ``n`` the words of the language.  Letters A to Z are lower-cased.  A null language is
    ``und``; null and empty texts have no words, and an empty table gives no rows.
    """
    counts = written(count_phrases(docs, longest, least), "phrase-counts")
    phrases = counts.filter("length > 1").withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    parts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    for part, name in (("first", "l"), ("rest", "r")):
        parts = parts.join(counts.filter("length > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    # Products of counts may pass 64 bits.
    wide = {c: F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r")}
    parts = parts.select("*", (wide["a"] * wide["a"] * F.lit(SCALE)).alias("joint"), (wide["l"] * wide["r"]).alias("apart"))
    lowest = F.min(F.struct(F.expr("joint div apart").alias("score"), "cut", "l", "r")).alias("lowest")
    scored = parts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")

    ends = F.array(F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring(phrase, locate(' ', phrase) + 1)"))
    inside = phrases.filter("length > 2").select("lang", F.explode(ends).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = scored.join(inside, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= best)
    words = counts.filter("length = 0").select("lang", "n")
    return ranked.join(F.broadcast(words), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of two and three words in ``documents``, by language."""
    return find_collocations(spark.read.parquet(f"{folder}/documents.parquet"))
