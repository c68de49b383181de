"""Sharding, mixing, packing and archives of small made-up tables."""

import base64
import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dimsmith.llm import mixing, packing, sharding, warc
from dimsmith.llm.scratch import new_folder


def test_a_further_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000).select("id", *[sharding.jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 7, 8, 40, 41)])
    rows = keys.collect()
    for few, many in ((7, 8), (40, 41)):
        moved = [r for r in rows if r[f"s{few}"] != r[f"s{many}"]]
        assert {r[f"s{many}"] for r in moved} == {few}
        assert abs(len(moved) / len(rows) - 1 / many) < 0.01
    assert {r.s1 for r in rows} == {0} and set(Counter(r.s40 for r in rows)) == set(range(40))


def test_shards_are_numbered_without_gaps(spark):
    rows = [(i, "é" * (i % 5), 1) for i in range(300)] + [(None, None, 1)] * 3 + [(5, "again", 1)] * 4
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    slots = defaultdict(list)
    found = sharding.assign_shards(docs).collect()
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(found) == len(rows)
    want = Counter((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t, _ in rows)
    assert Counter((r["size"], r.text_crc32) for r in found) == want
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_mix_meets_its_weights(spark):
    rows = [(i, "big", 10, 0) for i in range(4000)] + [(9000 + i, "small", 10, 0) for i in range(200)]
    rows += [(9900 + i, None, 10, 0) for i in range(200)] + [(9999, "big", None, 0), (None, "void", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long, mix_block int")
    mixed = mixing.mix(docs, entropy=1.0, repeats=4.0)
    assert mixed.columns == [*docs.columns, "mix_repeat", "mix_block_", "mix_place"]
    found = mixed.collect()
    tokens = Counter()
    for r in found:
        tokens[r.source] += r.n_tokens or 0
    # Equal weights would repeat the small sources seven times; the limit stops at four.
    assert abs(tokens["small"] - 8000) < 100 and abs(tokens[None] - 8000) < 100
    assert abs(sum(tokens.values()) - 44_000) < 100
    copies = Counter(r.doc_id for r in found if r.source == "small")
    assert max(copies.values()) - min(copies.values()) <= 1
    even = mixing.mix(docs, entropy=0.0)
    assert even.count() == 4401
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mixed_documents_come_in_mixed_order(spark):
    rows = [(i, "some words " * 5, "abc"[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sources = [r.source for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    changes = sum(a != b for a, b in zip(sources, sources[1:]))
    assert abs(changes / len(sources) - 2 / 3) < 0.05


def test_pieces_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Hi there!!! it's 5€ now", "a\x1cb  c\x85d", "long words " * 3000, "x" * 5000, "a<|endoftext|>b <|StartOfText|> <|startoftext|>"] + ["some text %d" % i for i in range(200)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no key", 1)], "doc_id long, text string, start int")
    pieces = packing.pack(docs.coalesce(1), path).collect()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    parts, sequences = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        parts[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id][p.offset] = p.length
    for i, text in [*enumerate(texts), (None, "no key")]:
        ids = [n for start in sorted(parts[i]) for n in parts[i][start]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    for held in sequences.values():
        ends = np.cumsum([held[o] for o in sorted(held)])
        assert sorted(held) == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY
    assert sum(sum(h.values()) < packing.CAPACITY for h in sequences.values()) <= 1 + len(sequences) // 20
    assert packing.pack(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("chunk", [1 << 20, 1000])
def test_archives_give_back_every_payload(spark, monkeypatch, chunk):
    monkeypatch.setattr(warc, "CHUNK_BYTES", chunk)
    bodies = ["<p>é</p>", None, "", "<p>é</p>", "line\r\n\r\nWARC/1.1\r\n" * 400, "y" * 30_000, "<p>é</p>"]
    rows = [(i, None if i == 2 else f"http://x/{i}\r\nInjected: 1", b, "extra") for i, b in enumerate(bodies)]
    pages = spark.createDataFrame([*rows, (None, "u", "lone", "")], "page_id long, url string, html string, record_type string")
    archives = warc.write_archives(warc.mark_revisits(pages, "page_id", "html"), new_folder(spark, "warc-test"))
    chunks = warc.read_chunks(archives).withColumn("page", warc.page_of("record_id")).collect()
    whole, last = defaultdict(dict), {}
    for c in chunks:
        whole[c.page][c.chunk_no] = bytes(c.data)
        last |= {c.page: c} if c.is_last else {}
    first = {}
    for i, body in enumerate(bodies):
        data = (body or "").encode()
        original = first.setdefault(data, i)
        assert last[i].payload_bytes == len(data)
        assert last[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert last[i].record_type == ("response" if original == i else "revisit")
        if original == i:
            assert b"".join(whole[i][n] for n in sorted(whole[i])) == data
        else:
            assert last[i].refers_to == f"<urn:page:{original}>"
    assert last[None].record_type == "response" and len(last) == len(bodies) + 1
    assert warc.read_chunks(archives.limit(0)).count() == 0
