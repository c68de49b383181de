"""Document quality learnt from preference pairs (Bradley-Terry).

A document's worth is a weighted sum of features of its text.  The chance that one document
is preferred to another is the logistic function of the difference of their worths, so the
weights come from logistic loss on feature differences over pairs of a good and a poor
document.  Every good document is compared with every poor one: worths are rounded to narrow
levels, and sums over the documents of each level give the loss of all pairs at once.
Worths have no zero of their own: the cut is the quantile of the training worths
that equals the share of poor labels, and scores are scaled so that it lies at ``CUT``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.labels import held_out, usable_labels
from dimsmith.llm.scratch import written

#: Score at the learnt quantile.
CUT = 0.3
#: Parts of the labelled rows by hash, and the part kept for tests.
HELD_OUT = (5, 0)
#: Newton steps at most, and the pull of the weights towards zero.
STEPS, PULL = 20, 1e-4
#: Levels to one unit of worth, and levels on either side of the mean; worths beyond count in the last one.
FINE, LEVELS = 8, 512
#: Levels over the whole range of worths when the cut is set.
CUT_LEVELS = 1 << 16
SYMBOLS = b"*$#&%|!@^~=<>{}[]\\_"


def _byte_classes() -> np.ndarray:
    """Class of each byte: 0 other, 1 lower case, 2 upper case, 3 digit, 4 symbol, 5 white space."""
    table = np.zeros(256, np.uint8)
    table[ord("a") : ord("z") + 1] = 1
    table[ord("A") : ord("Z") + 1] = 2
    table[ord("0") : ord("9") + 1] = 3
    table[list(SYMBOLS)] = 4
    table[[32, *range(9, 14)]] = 5
    return table


CLASSES = _byte_classes()
FEATURES = ("upper", "digits", "symbols", "spaces", "repeated_words", "distinct_words", "repeated_lines", "length")


def features(text: str | None) -> np.ndarray:
    """Features of a whole text, all between 0 and 1; a null text is an empty one."""
    data = (text or "").encode("utf-8", "replace")
    if not data.strip():
        return np.zeros(len(FEATURES))
    kinds = np.bincount(CLASSES[np.frombuffer(data, np.uint8)], minlength=6)
    letters = max(kinds[0] + kinds[1] + kinds[2], 1)
    words = data.split()
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    lines = data.split(b"\n")
    return np.array(
        [
            kinds[2] / letters,
            kinds[3] / len(data),
            min(1.0, 8 * kinds[4] / len(data)),
            kinds[5] / len(data),
            repeats / len(words),
            len(set(words)) / len(words),
            1 - len(set(lines)) / len(lines),
            min(1.0, np.log10(len(words) + 1) / 6),
        ]
    )


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the shift and slope that turn a worth into a score."""

    weights: np.ndarray
    shift: float
    slope: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        at_cut = np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(self.slope * (x @ self.weights - self.shift) + at_cut, -30, 30)))


def worth(weights: np.ndarray) -> Column:
    """Weighted sum of the features ``x``."""
    return sum((F.col("x")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))


def compare_all(rows: DataFrame, weights: np.ndarray, scale: np.ndarray, centre: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss over all pairs of a good and a poor row, with its first and second derivatives.

    ``weights`` are those of features divided by ``scale``.
    """
    size = len(weights)
    level = F.greatest(F.lit(-LEVELS), F.least(F.lit(LEVELS), F.round((worth(weights / scale) - centre) * FINE)))
    upper = list(zip(*np.triu_indices(size)))
    x = [F.col("x")[i] / float(scale[i]) for i in range(size)]
    sums = rows.groupBy("good", level.cast("int").alias("level")).agg(
        F.count("*").alias("rows"), *[F.sum(c) for c in x], *[F.sum(x[i] * x[j]) for i, j in upper]
    )
    table = np.array([[float(v) for v in row] for row in sums.collect()])
    parts = []
    for good in (1, 0):
        part = table[table[:, 0] == good, 2:]
        squares = np.zeros((len(part), size, size))
        for at, (i, j) in enumerate(upper):
            squares[:, i, j] = squares[:, j, i] = part[:, 1 + size + at]
        parts.append((part[:, 0], part[:, 1 : 1 + size], squares))
    (n, a, aa), (m, b, bb) = parts
    ahead = (a @ weights / n)[:, None] - (b @ weights / m)[None, :]
    lost = 1 / (1 + np.exp(np.clip(ahead, -500, 500)))
    bend = lost * (1 - lost)
    pairs = n.sum() * m.sum()
    loss = n @ np.logaddexp(0, -ahead) @ m / pairs + PULL / 2 * weights @ weights
    slope = ((lost.T @ n) @ b - (lost @ m) @ a) / pairs + PULL * weights
    across = a.T @ bend @ b
    curve = np.tensordot(bend @ m, aa, 1) + np.tensordot(n @ bend, bb, 1) - across - across.T
    return float(loss), slope, curve / pairs + PULL * np.eye(size)


def fit_ranking(rows: DataFrame) -> Ranking:
    """Learns from all ``rows`` of ``good`` (0 or 1) and the features ``x``, which are read many times.

    With labels of one kind only, every score is alike; without any rows every text scores above the cut.
    """
    size = len(FEATURES)
    x = [F.col("x")[i] for i in range(size)]
    known = {
        r["good"]: np.array(r[1:], float)
        for r in rows.groupBy("good").agg(F.count("*"), *map(F.avg, x), *map(F.var_pop, x)).collect()
    }
    if len(known) < 2:
        return Ranking(np.zeros(size), 1.0 if 0 in known else -1.0, 3.0)
    poor, good = known[0], known[1]
    scale = np.maximum(np.sqrt(poor[1 + size :] + good[1 + size :]), 1e-6)
    share = poor[0] / (poor[0] + good[0])
    mean = share * poor[1 : 1 + size] + (1 - share) * good[1 : 1 + size]

    weights, step, least = np.zeros(size), np.zeros(size), np.inf
    for _ in range(STEPS):
        loss, slope, curve = compare_all(rows, weights + step, scale, float(mean @ ((weights + step) / scale)))
        if loss > least + 1e-9:
            step = step / 2
            continue
        weights, done, least = weights + step, least - loss < 1e-5, loss
        if done:
            break
        step = -np.linalg.solve(curve, slope)
    return with_cut(rows, weights / scale, share)


def with_cut(rows: DataFrame, weights: np.ndarray, share: float) -> Ranking:
    """The ranking whose cut leaves the ``share`` of poor labels below it, counted over all ``rows``."""
    low, high = np.minimum(weights, 0).sum(), np.maximum(weights, 0).sum()
    width = max(high - low, 1e-6) / CUT_LEVELS
    level = F.floor((worth(weights) - float(low)) / float(width)).alias("level")
    counts = rows.groupBy(level).agg(F.count_if(F.col("good") == 0), F.count_if(F.col("good") == 1)).orderBy("level").collect()
    levels, poor, good = np.array(counts, float).T
    middle = low + (levels + 0.5) * width

    def quantile(count: np.ndarray, parts: list[float]) -> np.ndarray:
        return np.interp(parts, (np.cumsum(count) - count / 2) / count.sum(), middle)

    cut = quantile(poor + good, [share - 0.002, share + 0.002]).mean()
    gap = quantile(good, [0.5])[0] - quantile(poor, [0.5])[0]
    return Ranking(weights, float(cut), float(8 / max(gap, 1e-6)))


def learn_ranking(labelled: DataFrame, text: str = "text") -> Ranking:
    """Learns from all rows with a 0/1 ``label``.

    Executors compute the features and sum them up; only sums by level of worth reach the driver.
    """
    rows = labelled.select((F.col("label") == 1).cast("int").alias("good"), text_features(text).alias("x"))
    return fit_ranking(written(rows, "features"))


def text_features(text: str) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], dtype=object)

    return of(F.col(text))


def score_quality(docs: DataFrame, ranking: Ranking, text: str = "text") -> Column:
    """Score from 0 to 1 of a text column; higher is better, and ``CUT`` parts good from poor."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.stack([features(t) for t in texts]) if len(texts) else np.zeros((0, len(FEATURES)))
            yield pd.Series(ranking.scores(x))

    return score(docs[text])


def learn_from_folder(spark: SparkSession, folder: str) -> Ranking:
    """Ranking learnt from all labels of ``folder`` but the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter(~held_out("doc_id", *HELD_OUT))
    labels = usable_labels(spark, folder, "quality", *HELD_OUT)
    # The few numbers of a text are joined to its label, not the text.
    rows = docs.select("doc_id", text_features("text").alias("x")).join(labels, "doc_id")
    return fit_ranking(written(rows.select((F.col("label") == 1).cast("int").alias("good"), "x"), "features"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every text in ``documents``, and whether it passes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    score = score_quality(docs, learn_from_folder(spark, folder))
    return docs.select("doc_id", held_out("doc_id", *HELD_OUT).alias("held_out"), score.alias("score")).select(
        "*", (F.col("score") >= CUT).cast("int").alias("predicted")
    )
