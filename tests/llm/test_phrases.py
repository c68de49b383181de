"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from dimsmith.llm import phrases


def plain(rows, longest, least, best, share):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            parts = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(parts)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(parts[i : i + size])) for i in range(len(parts) - size + 1))
    found = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    hidden = set()
    for (lang, long), a in found.items():
        for size in range(2, len(long)):
            for i in range(len(long) - size + 1):
                if 100 * a >= share * found[lang, long[i : i + size]]:
                    hidden.add((lang, long[i : i + size]))
    out = []
    for (lang, p), a in found.items():
        if (lang, p) not in hidden:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            out.append((lang, -score, -a, " ".join(p).encode(), left, right))
    result = []
    for lang in {r[0] for r in out}:
        mine = sorted(r for r in out if r[0] == lang)[:best]
        result += [(lang, i, p.decode(), -a, x, y, words[lang], -s) for i, (_, s, a, p, x, y) in enumerate(mine, 1)]
    return sorted(result)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_a_plain_count(spark, monkeypatch, longest):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 3_000)
    rng = random.Random(longest)
    words = ["New", "york", "city", "the", "of", "É", "é", "x y", "a-b", "hot", "dog"]
    rows = [(None, None), ("en", ""), ("en", " .,;  \t\n"), (None, "hot dog " * 40), ("de", "hot dog hot dog")]
    for i in range(120):
        text = "".join(rng.choice(words[: 4 + i % 8]) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\r\n", ","]) for _ in range(rng.randrange(90)))
        rows.append((rng.choice(["en", "en", "en", "de", None]), text))
    docs = spark.createDataFrame([(lang, text, "made up") for lang, text in rows], "lang string, text string, phrase string")
    got = phrases.find_collocations(docs.repartition(3), longest, least=5, best=25)
    assert sorted(map(tuple, got.collect())) == plain(rows, longest, 5, 25, phrases.SHARE)


def test_a_full_table_loses_no_phrase(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TABLE_BITS", 64)
    rows = [("en", f"w{i % 7} w{i % 5} w{i % 3}. w{i}") for i in range(300)]
    got = phrases.find_collocations(spark.createDataFrame(rows, "lang string, text string"))
    assert sorted(map(tuple, got.collect())) == plain(rows, 3, phrases.LEAST, phrases.BEST, phrases.SHARE)


def test_an_empty_table_has_no_collocations(spark):
    assert phrases.find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
