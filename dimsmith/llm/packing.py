"""Harmonic packing of tokenised documents into training sequences.

A piece of at most capacity/k tokens, but of more than capacity/(k + 1), belongs to class
k, and a sequence of class k takes exactly k such pieces.  No search for room is needed, so
every task fills sequences of its own in one pass and nothing is shuffled.  Documents are
cut so that their pieces suit the classes: into whole sequences, then halves, quarters and
so on down to ``SMALLEST_CUT``, which fill a sequence exactly; only the short ends leave a
little room.  What stands in unfilled sequences at the end of a task is strung together
and cut again, so a task leaves one padded sequence at most.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITY = 2048
#: Ends of documents shorter than this are not cut further.
SMALLEST_CUT = 64
END_ID = 1
#: Words whose ids a worker remembers.
KNOWN_WORDS = 500_000
TOKEN_BYTES = 4
#: New words are looked for in so many characters of text at once.
GROUP_CHARACTERS = 1 << 22
#: Letters whose lower case is one letter and that have no second spelling.
LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]"
#: Marks that may follow the letters of a word; the apostrophe is left out, as it may belong to them.
PUNCTUATION = r"[!-&(-/:-@\[-`{-~]"
#: Characters that Arrow takes for white space, but the tokenizer does not.
UNSURE_SPACE = "[\x1c-\x1f]"
SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordIds:
    """Ids of single words as little-endian 32-bit numbers, for a vocabulary that ends at white space.

    The tokenizer parts letters from the punctuation after them and ignores case, so most
    words are put together from known letters and punctuation.  New words of many texts are
    encoded together, which costs a third of one call for each text.
    """

    BETWEEN = "€"

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.known: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        marks = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Texts with white space that Arrow sees otherwise, or with a mark like an end of text, are encoded whole.
        self.whole = "|".join([UNSURE_SPACE, *marks])
        between = self.encode(self.BETWEEN)
        self.between = between[0] if len(between) == 1 else None
        # For lower-case words of one kind of character, which need no rules to part them.
        self.simple = Tokenizer.from_file(tokenizer_path)
        self.simple.normalizer = normalizers.Sequence([])
        self.simple.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        suffix = self.simple.model.end_of_word_suffix
        vocabulary = self.simple.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def of_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each of the different ``words`` with its ids, in any order."""
        table = pa.array(words, pa.string())
        simple = pc.match_substring_regex(table, f"^{LETTERS}*{PUNCTUATION}*$")
        yield from self._of_simple(table.filter(simple))
        yield from self._of_others(table.filter(pc.invert(simple)).to_pylist())

    def _of_simple(self, words: pa.Array) -> Iterator[tuple[str, bytes]]:
        """Words of letters, then punctuation; the ids that end a part tell them apart."""
        lower = pc.utf8_lower(words)
        parted = pc.replace_substring_regex(lower, f"^({LETTERS}+)({PUNCTUATION}+)$", r"\1 \2")
        text = " ".join(parted.to_pylist())
        ids = np.array(self.simple.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        parts = 1 + pc.subtract(pc.binary_length(parted), pc.binary_length(lower)).to_numpy(zero_copy_only=False)
        part_ends = np.flatnonzero(self.ends_word[ids]) + 1
        ends = np.zeros(len(words) + 1, np.int32)
        ends[1:] = part_ends[np.cumsum(parts) - 1] * TOKEN_BYTES
        found = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
        return zip(words.to_pylist(), found.to_pylist(), strict=True)

    def _of_others(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Any words, with a word of a single id between them."""
        together = []
        for word in words:
            if self.between is None or self.BETWEEN in word:
                yield word, self.encode(word).tobytes()
            else:
                together.append(word)
        if together:
            ids = self.encode(f" {self.BETWEEN} ".join(together))
            data, start = ids.tobytes(), 0
            gaps = (np.flatnonzero(ids == self.between) * TOKEN_BYTES).tolist()
            for word, end in zip(together, [*gaps, len(data)], strict=True):
                yield word, data[start:end]
                start = end + TOKEN_BYTES

    def of_texts(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of whole texts, in order."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARACTERS:
                yield from self._of_group(group)
                group, size = [], 0
        yield from self._of_group(group)

    def _of_group(self, texts: list[str]) -> Iterator[bytes]:
        table = pa.array(texts, pa.string())
        whole = pc.match_substring_regex(table, self.whole, ignore_case=True)
        split = pc.utf8_split_whitespace(pc.if_else(whole, "", table))
        unsure = whole.to_pylist()
        places = split.flatten().dictionary_encode()
        words = places.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known = self.known
        known[""] = b""
        known.update(self.of_words([w for w in words if w not in known]))
        # The ids of all words in a row; those of a text reach from its first word to its last.
        ids = pa.array([known[w] for w in words], pa.large_binary()).take(places.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64, len(ids) + 1)[split.offsets.to_numpy()].tolist() if len(ids) else []
        row = memoryview(data or b"")
        for i, text in enumerate(texts):
            yield self.encode(text).tobytes() if unsure[i] else bytes(row[ends[i] : ends[i + 1]])


_WORD_IDS: dict[str, WordIds] = {}


def word_ids(tokenizer_path: str) -> WordIds:
    """The worker's own memory for a tokenizer, kept between tasks."""
    if tokenizer_path not in _WORD_IDS:
        _WORD_IDS[tokenizer_path] = WordIds(tokenizer_path)
    return _WORD_IDS[tokenizer_path]


def cuts(length: int, capacity: int, smallest: int = SMALLEST_CUT) -> Iterator[int]:
    """Lengths of the pieces that a document of ``length`` tokens is cut into."""
    size = capacity
    while length and size >= smallest:
        yield from [size] * (length // size)
        length %= size
        size //= 2
    if length:
        yield length


def pack_pieces(pieces: Iterable[tuple], capacity: int) -> Iterator[tuple]:
    """Places pieces ``(document, start, ids)``; yields them with sequence number and offset."""
    open_bins: dict[int, list] = defaultdict(list)
    sequence = 0

    def placed(members: list) -> Iterator[tuple]:
        offset = 0
        for document, start, ids in members:
            yield document, start, ids, sequence, offset
            offset += len(ids) // TOKEN_BYTES

    for piece in pieces:
        count = capacity // (len(piece[2]) // TOKEN_BYTES)
        members = open_bins[count]
        members.append(piece)
        if len(members) == count:
            yield from placed(open_bins.pop(count))
            sequence += 1

    members, room = [], capacity
    for document, start, ids in (p for k in sorted(open_bins) for p in open_bins[k]):
        while ids:
            head, ids = ids[: room * TOKEN_BYTES], ids[room * TOKEN_BYTES :]
            members.append((document, start, head))
            start += len(head) // TOKEN_BYTES
            room -= len(head) // TOKEN_BYTES
            if not room:
                yield from placed(members)
                sequence, members, room = sequence + 1, [], capacity
    yield from placed(members)


def pack(
    docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Every token of ``docs`` in sequences of at most ``capacity`` tokens, one row per piece.

    Returns the key, ``start`` (the document's ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.  Each
    document ends with ``END_ID``, so a null or empty text is one token.  Keys may be null or
    repeat: rows are never joined.  An empty table gives no rows.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = word_ids(tokenizer_path)
        first = TaskContext.get().partitionId() << 36
        end = END_ID.to_bytes(TOKEN_BYTES, "little")

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                texts = (body.as_py() or "" for body in batch.column(1))
                for document, ids in zip(batch.column(0), vocabulary.of_texts(texts), strict=True):
                    ids += end
                    start, total = 0, len(ids) // TOKEN_BYTES
                    for length in cuts(total, capacity):
                        yield (document, total), start, ids[start * TOKEN_BYTES : (start + length) * TOKEN_BYTES]
                        start += length

        def table(rows: list[tuple]) -> pa.RecordBatch:
            owners, starts, ids, sequences, offsets = zip(*rows, strict=True)
            return pa.record_batch(
                [
                    pa.array([d.as_py() for d, _ in owners], key_type),
                    pa.array(starts, pa.int64()),
                    pa.array([len(i) // TOKEN_BYTES for i in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([n for _, n in owners], pa.int64()),
                    pa.array([first + s for s in sequences], pa.int64()),
                    pa.array(offsets, pa.int64()),
                ],
                names=["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        rows: list[tuple] = []
        for row in pack_pieces(pieces(), capacity):
            rows.append(row)
            if len(rows) == 4096:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    from pyspark.sql.pandas.types import to_arrow_type

    key_type = to_arrow_type(docs.schema[key].dataType)
    packed = docs.select(F.col(key).alias("key"), F.col(text).cast("string")).mapInArrow(
        task, f"key {docs.schema[key].dataType.simpleString()}, {SCHEMA}"
    )
    return packed.withColumnRenamed("key", key)


def default_tokenizer() -> str:
    """Path of the word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens, the ids given by their CRC-32."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = pack(docs, tokenizer_path or default_tokenizer())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
