"""Periodic runs against a plain search."""

import random

import pytest

from dimsmith.llm import repeats


def plain_runs(words, least_length, least_exponent):
    n, taken, out = len(words), set(), []
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i >= q and (i, j + q) not in taken:
                taken.add((i, j + q))
                if j + q - i >= max(least_length, least_exponent * q):
                    out.append([i, j + q - i, q])
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("least_length, least_exponent", [(6, 4), (2, 2), (5, 3)])
def test_runs_equal_a_plain_search(least_length, least_exponent, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 50)
    rng = random.Random(least_length)
    texts = [b"", b" \t\n", b"a", b"a a", b"a " * 50, b"a b " * 30 + b"a", b"a b a b a b a b c " * 9]
    for _ in range(400):
        words = [rng.choice("abcdefgh"[: rng.randrange(1, 9)]) for _ in range(rng.randrange(70))]
        if rng.random() < 0.5 and words:
            cut = rng.randrange(len(words))
            words = words[:cut] + words[cut : cut + rng.randrange(1, 8)] * rng.randrange(1, 9) + words[cut:]
        texts.append(rng.choice([" ", "  ", "\r\n"]).join(words).encode())
    found, kept = repeats.runs_of_texts(texts, least_length, least_exponent)
    for text, runs, rest in zip(texts, found, kept, strict=True):
        words = text.decode().split()
        assert runs == plain_runs(words, least_length, least_exponent), text
        assert rest.decode() == plain_collapse(words, runs)


def test_a_long_loop_and_odd_rows(spark):
    loop = " ".join(f"w{i % 700}" for i in range(60_000))
    rows = [(1, None, "x"), (1, "", "x"), (None, "go go go go go go now", "x"), (2, loop, "x")]
    found = repeats.find_runs(spark.createDataFrame(rows, "doc_id int, text string, runs string"))
    got = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in repeats.summarise_runs(found).collect()}
    assert got == {(1, 0, None, None, None, None), (None, 1, 0, 6, 1, 6000), (2, 1, 0, 60_000, 700, 85_714)}
    assert found.filter("doc_id IS NULL").first().collapsed == "go now"
    assert repeats.find_runs(spark.createDataFrame([], "doc_id int, text string")).count() == 0
