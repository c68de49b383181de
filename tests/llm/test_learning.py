"""Classifiers and the language model on small made-up texts."""

import math
import random
from collections import Counter

import numpy as np

from dimsmith.llm import language_model, quality
from dimsmith.llm.elias_fano import Monotone


def prose(rng, n, extra=()):
    text = [rng.choice("abcdefgh") * 2 + str(rng.randrange(50)).translate(str.maketrans("0123456789", "klmnopqrst")) for _ in range(n)]
    for word in extra:
        text[rng.randrange(n)] = word
    return " ".join(text)


def test_quality_ranks_held_out_texts(spark):
    rng = random.Random(2)
    good = [prose(rng, rng.randrange(20, 200)).capitalize() + "." for _ in range(120)]
    poor = [prose(rng, 60).upper().replace(" ", "!! ") if i % 2 else "buy " * 50 for i in range(60)]
    rows = [(i, t, int(i < 120)) for i, t in enumerate(good + poor)]
    learn = spark.createDataFrame([r for r in rows if r[0] % 3], "doc_id long, text string, label int")
    ranking = quality.learn_ranking(learn)
    tests = [(i, t, label, 1.0) for i, t, label in rows if i % 3 == 0] + [(900, None, 0, 0.0), (901, "", 0, 0.0)]
    docs = spark.createDataFrame(tests, "doc_id long, text string, label int, score double")
    scored = docs.select("doc_id", "label", quality.score_quality(docs, ranking).alias("value")).collect()
    assert all(0 <= r.value <= 1 for r in scored)
    assert np.mean([(r.value >= quality.CUT) == bool(r.label) for r in scored if r.doc_id < 900]) > 0.95
    assert quality.learn_ranking(learn.limit(0)).scores(np.zeros((1, len(quality.FEATURES))))[0] >= quality.CUT


def test_quality_cut_keeps_the_share_of_poor_labels_in_a_sample(spark, tmp_path):
    # Made-up texts whose share of capitals overlaps between good and poor ones.
    rng = random.Random(6)
    rows = []
    for i in range(4000):
        good = int(i % 10 != 0)
        capitals = rng.gauss(0.4 if good else 0.5, 0.1)
        rows.append((i, "".join(c.upper() if rng.random() < capitals else c for c in prose(rng, 60)), "en", good))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    docs.drop("quality").write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    passed = quality.document_quality(spark, str(tmp_path)).filter("predicted = 1").count()
    assert abs(passed / len(rows) - 0.9) < 0.05


def test_quality_learns_from_every_label(spark):
    # Made-up features: one poor row in 25,000 alone shows that digits are bad.
    rows = spark.range(50_000).selectExpr("int(id % 25000 != 7) AS good", "id % 100 / 100D AS upper", "int(id % 25000 = 7) / 2D AS digits")
    rows = rows.selectExpr("good", "array(upper, digits, 0D, 0D, 0D, 0D, 0D, 0D) AS x").cache()
    scores = quality.fit_ranking(rows).scores(np.array([[0.07, 0.5] + [0] * 6, [0.07, 0] + [0] * 6]))
    assert scores[0] < quality.CUT < scores[1]

    # The loss over levels of worth is that of all pairs, and so is its slope.
    some = rows.filter("good = 0").union(rows.filter("good = 1").limit(300))
    x, good = np.array([r.x for r in some.collect()]), np.array([r.good for r in some.collect()])
    weights, one = np.array([1.5, -0.5] + [0.0] * 6), np.ones(8)
    ahead = (x[good == 1] @ weights)[:, None] - (x[good == 0] @ weights)[None, :]
    loss, slope, _ = quality.compare_all(some, weights, one, 0.0)
    assert abs(loss - np.log1p(np.exp(-ahead)).mean() - quality.PULL / 2 * weights @ weights) < 1e-3
    apart = x[good == 1][:, None] - x[good == 0][None, :]
    want = -(apart / (1 + np.exp(ahead))[:, :, None]).mean((0, 1)) + quality.PULL * weights
    assert np.abs(slope - want).max() < 1e-3


def test_monotone_numbers_are_found_where_they_are():
    rng = np.random.default_rng(0)
    for count, top in ((0, 9), (1, 1), (1, 1 << 63), (1000, 3000), (50_000, 1 << 20), (20_000, 1 << 62)):
        numbers = np.unique(rng.integers(0, top, count, dtype=np.uint64))
        dense = np.unique(np.concatenate([numbers, np.arange(min(count, 500), dtype=np.uint64)]))
        places = {int(n): i for i, n in enumerate(dense)}
        asked = np.concatenate([dense, rng.integers(0, 1 << 63, 500, dtype=np.uint64)])
        assert Monotone.of(dense).find(asked).tolist() == [places.get(int(n), -1) for n in asked]


def test_text_scores_add_up_and_gain_from_context(spark):
    rng = random.Random(9)
    phrase = prose(rng, 30)
    texts = [phrase + " " + prose(rng, 20) for _ in range(40)] + [None, "", "  ", "Unseen WORD\x0b" + phrase.upper()]
    rows = [(i, i % 4 != 3, t, 5) for i, t in enumerate(texts)] + [(None, False, "x", 5)]
    docs = spark.createDataFrame(rows, "key long, learn boolean, text string, score int")
    tokens = [[w for w in (r[2] or "").lower().replace("\x0b", " ").split(" ") if w] + [None] for r in rows]
    counts = Counter(w for r, t in zip(rows, tokens) if r[1] for w in t)
    total = sum(counts.values())
    found = {r.key: r for r in language_model.score_texts(docs).collect()}
    for (key, *_), text in zip(rows, tokens):
        row = found[key]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in text)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(text), sum(w in counts for w in text), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    assert all(found[i].score > found[i].base_score + 10 for i in range(3, 40, 4))
    assert language_model.score_texts(docs.limit(0)).count() == 0


def test_text_scores_equal_a_plain_model(spark):
    texts = ["a b c a b", "a b d", "c a b c", "", "b b b b", "a x b c a", "d a b"]
    learn = [i % 7 < 5 for i in range(len(texts))]
    counts = [Counter() for _ in range(3)]
    for text, known in zip(texts, learn):
        tokens = [*text.split(), ""]
        for n in range(3):
            counts[n].update(tuple(tokens[i : i + n + 1]) for i in range(len(tokens) - n) if known)
    total = sum(counts[0].values())

    def probability(gram):
        if len(gram) == 1:
            return (counts[0][gram] + language_model.ADDED) / (total + language_model.ADDED * (len(counts[0]) + 1))
        after = {g: n for g, n in counts[len(gram) - 1].items() if g[:-1] == gram[:-1]}
        if not after:
            return probability(gram[1:])
        discounted = max(after.get(gram, 0) - language_model.DISCOUNT, 0)
        return (discounted + language_model.DISCOUNT * len(after) * probability(gram[1:])) / sum(after.values())

    docs = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(zip(learn, texts))], "key long, learn boolean, text string")
    for row in language_model.score_texts(docs).collect():
        tokens = [*texts[row.key].split(), ""]
        want = sum(math.log10(probability(tuple(tokens[max(0, i - 2) : i + 1]))) for i in range(len(tokens)))
        assert abs(row.score - want) < 2e-3 * len(tokens)


def test_probabilities_after_a_context_sum_to_one(spark):
    docs = spark.createDataFrame([(i, True, t) for i, t in enumerate(["a b c", "a b d", "a b c", "b a"])], "key long, learn boolean, text string")
    trie, _ = language_model.build_trie(docs)
    first = language_model.token_hashes(["a b"])[0][:2]
    context = trie.levels[0].look_up(first)
    total = 0.0
    for word in range(-1, trie.levels[0].size):
        total += 10 ** trie.score(np.append(context, word), np.array([3]))[1][-1]
    assert abs(total - 1) < 1e-3
