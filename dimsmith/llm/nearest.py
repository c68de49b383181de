"""Nearest neighbours by largest inner product, searched in vantage-point trees.

Scaling all vectors by the longest one and adding one component brings them to length 1
and turns the largest inner product into the smallest distance.  There the triangle
inequality holds, on which vantage-point trees rest: a tree splits its vectors by their
distance to one of them, and a search leaves out the far side if the ball around the query
that holds its best rows so far does not reach across.

Vectors are sharded by their nearest centre, and each shard builds its own tree.  A query
searches its home shard first.  The distance of its worst hit then tells, by the same
inequality, which other shards can hold a nearer row.

``reach`` scales the ball in every such test.  At 1 the search is exact; a smaller value
leaves out sides and shards that the ball only just touches, where hits are rare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.llm.embedding_dedup import choose_centres
from dimsmith.llm.scratch import written

NEAREST, QUERY_STEP = 20, 20
REACH = 0.5
#: Vectors per shard and per leaf of a tree; queries searched at once.
SHARD_ROWS, LEAF_ROWS, QUERY_ROWS = 4_096, 128, 8_192
#: Centres, at most, and the sample that they are chosen from.  Larger shards are split by chance.
MOST_CENTRES, SAMPLE_ROWS = 2_000, 20_000
#: Rows kept beyond those asked for, until their exact inner products are known.
SPARE = 12


class VantageTree:
    """Vectors of length 1, split by their distance to vantage points."""

    def __init__(self, x: np.ndarray, leaf: int = LEAF_ROWS):
        self.x, self.leaf = x, leaf
        self.root = self._build(np.arange(len(x)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            return rows
        x = self.x[rows]
        point = x[np.argmin(x @ x.mean(0))]
        far = distance(x @ point)
        radius = np.median(far)
        inner = far < radius
        if not inner.any():
            return rows
        return point, radius, self._build(rows[inner]), self._build(rows[~inner])

    def search(self, queries: np.ndarray, count: int, within: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the ``count`` best inner products of each query, and those products.

        Only rows nearer than ``within`` are of interest.  Places without a row hold -1.
        """
        best = np.full((len(queries), count), -1)
        like = np.full((len(queries), count), -np.inf)

        def visit(node, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                new = queries[asked] @ self.x[node].T
                better = (new >= like[asked, -1:]).any(1)
                asked, new = asked[better], new[better]
                all_like = np.concatenate([like[asked], new], axis=1)
                all_rows = np.concatenate([best[asked], np.broadcast_to(node, (len(asked), len(node)))], axis=1)
                order = np.lexsort((all_rows, -all_like), axis=1)[:, :count]
                like[asked] = np.take_along_axis(all_like, order, 1)
                best[asked] = np.take_along_axis(all_rows, order, 1)
                return
            point, radius, inner, outer = node
            gap = distance(queries[asked] @ point) - radius
            visit(inner, asked[gap < 0])
            visit(outer, asked[gap >= 0])
            ball = np.minimum(distance(like[asked, -1]), within[asked])
            crosses = np.abs(gap) <= reach * ball
            visit(outer, asked[crosses & (gap < 0)])
            visit(inner, asked[crosses & (gap >= 0)])

        visit(self.root, np.arange(len(queries)))
        return best, like


def distance(like: np.ndarray) -> np.ndarray:
    """Distance of two vectors of length 1 by their inner product."""
    return np.sqrt(np.maximum(2 - 2 * like, 0))


def matrix(vectors) -> np.ndarray:
    return np.array([np.asarray(v, np.float64) for v in vectors])


def lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors scaled by the ``longest`` length, with a component that brings them to length 1."""
    x = x / longest
    return np.column_stack([x, np.sqrt(np.maximum(1 - (x * x).sum(1), 0))])


def directions(x: np.ndarray) -> np.ndarray:
    """Queries at length 1, with a last component of 0."""
    return np.column_stack([x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros(len(x))])


def search_shard(rows: pd.DataFrame, queries: pd.DataFrame, longest: float, count: int, reach: float) -> pd.DataFrame:
    """The ``count`` best keys of one shard for each query, with their exact inner products."""
    found = []
    if len(rows) and len(queries):
        rows = rows.sort_values("node", ignore_index=True)
        x, asked = matrix(rows.vector), matrix(queries.vector)
        tree = VantageTree(lifted(x, longest))
        best, _ = tree.search(directions(asked), min(count + SPARE, len(x)), queries.within.to_numpy(), reach)
        at, place = np.nonzero(best >= 0)
        hit = best[at, place]
        hits = pd.DataFrame({"query": queries["query"].to_numpy()[at], "score": (asked[at] * x[hit]).sum(1), "key": rows["keys"].to_numpy()[hit]})
        hits = hits.explode("key").sort_values(["query", "score", "key"], ascending=[True, False, True])
        found.append(hits.groupby("query").head(count))
    return pd.concat(found) if found else pd.DataFrame({"query": [], "score": [], "key": []})


def usable(vector: str) -> Column:
    """Whether a vector can take part: not null or zero, and all components finite."""
    sound = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda v: v != 0), F.lit(False))


def best_rows(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best rows of each query, with their ``rank``."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def distinct_vectors(rows: DataFrame, count: int) -> DataFrame:
    """Each vector once, with its smallest key as ``node`` and its ``count`` smallest ``keys``.

    Ties go to smaller keys, so further copies of a vector can never be among the best.
    """
    first = F.row_number().over(Window.partitionBy("vector").orderBy("key"))
    few = rows.withColumn("copy", first).filter(F.col("copy") <= count)
    return few.groupBy("vector").agg(F.sort_array(F.collect_list("key")).alias("keys")).withColumn("node", F.col("keys")[0])


class Shards:
    """Vectors by nearest centre, with what a query needs to know to leave a shard out."""

    def __init__(self, nodes: DataFrame):
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))
        stats = nodes.groupBy(F.size("vector").alias("size")).agg(F.max(length).alias("longest"), F.count("*").alias("rows")).collect()
        self.longest = {r["size"]: r.longest for r in stats}
        total = sum(r["rows"] for r in stats)
        part = F.pmod(F.xxhash64("node", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
        sample = nodes.filter(part < SAMPLE_ROWS / max(total, SAMPLE_ROWS)).select("vector").toPandas().vector
        self.centres = {}
        for row in stats:
            size = row["size"]
            mine = [v for v in sample if len(v) == size]
            wanted = min(-(-row["rows"] // SHARD_ROWS), MOST_CENTRES)
            x = lifted(matrix(mine), self.longest[size]) if mine else np.eye(1, size + 1)
            self.centres[size] = choose_centres(x, wanted)
        self.rows = written(self._placed(nodes), "vector-shards")
        by_shard = self.rows.groupBy("size", "shard").agg(F.min("far").alias("low"), F.max("far").alias("high"), F.count("*").alias("rows"))
        self.ranges = by_shard.toPandas()
        self.ranges["parts"] = -(-self.ranges["rows"] // SHARD_ROWS)

    def _placed(self, nodes: DataFrame) -> DataFrame:
        centres, longest = self.centres, self.longest

        def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for size, rows in batch.groupby(batch.vector.map(len)):
                    like = lifted(matrix(rows.vector), longest[size]) @ centres[size].T
                    yield rows.assign(size=size, shard=like.argmax(1), far=distance(like.max(1)))

        return nodes.select("node", "keys", "vector").mapInPandas(
            task, "node long, keys array<long>, vector array<double>, size int, shard int, far double"
        )

    def asked(self, queries: DataFrame, reach: float, home: bool) -> DataFrame:
        """``queries`` once for each shard that they search: the home shard, or the others in reach."""
        centres, ranges = self.centres, self.ranges

        def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for size, rows in batch.groupby(batch.vector.map(len)):
                    if size not in centres:
                        continue
                    shards = ranges[ranges["size"] == size]
                    far = distance(directions(matrix(rows.vector)) @ centres[size][shards.shard].T)
                    at_home = np.arange(len(shards)) == far.argmin(1)[:, None]
                    gap = np.maximum(far - shards.high.to_numpy(), shards.low.to_numpy() - far)
                    row, at = np.nonzero(at_home if home else ~at_home & (gap <= reach * rows.within.to_numpy()[:, None]))
                    yield rows.iloc[row].assign(size=size, shard=shards.shard.to_numpy()[at])

        return queries.select("query", "vector", "within").mapInPandas(
            task, "query long, vector array<double>, within double, size int, shard int"
        )

    def search(self, queries: DataFrame, count: int, reach: float, home: bool) -> DataFrame:
        """``query, key, score`` of the best rows in the shards that each query searches.

        Shards are searched in parts of bounded size by blocks of queries of bounded size.
        """
        shard = ["size", "shard"]
        asked = written(self.asked(queries, reach, home), "asked-shards")
        blocks = asked.groupBy(*shard).agg(F.ceil(F.count("*") / QUERY_ROWS).alias("blocks"))
        spark = asked.sparkSession
        parts = F.broadcast(spark.createDataFrame(self.ranges[[*shard, "parts"]], "size int, shard int, parts long"))
        blocks = F.broadcast(blocks.join(parts, shard))

        def one_of(count: str) -> Column:
            return F.pmod(F.xxhash64("id", F.lit(count)), F.col(count))

        def each_of(count: str) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

        rows = self.rows.withColumn("id", F.col("node")).join(blocks, shard)
        rows = rows.withColumn("part", one_of("parts")).withColumn("block", each_of("blocks"))
        asked = asked.withColumn("id", F.col("query")).join(blocks, shard)
        asked = asked.withColumn("block", one_of("blocks")).withColumn("part", each_of("parts"))
        group, longest = [*shard, "part", "block"], self.longest

        def task(key: tuple, rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
            return search_shard(rows, queries, longest[key[0]], count, reach)

        both = rows.select(*group, "node", "keys", "vector").groupBy(*group).cogroup(
            asked.select(*group, "query", "vector", "within").groupBy(*group)
        )
        return both.applyInPandas(task, "query long, score double, key long")


def find_nearest(
    vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = NEAREST, reach: float = REACH
) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, the found ``key`` and its ``score``, an inner product
    in double precision; equal scores go to the smaller key.  A row is never its own neighbour:
    rows of both tables with the same key count as the same.  Keys are whole numbers.  Vectors that
    are null, zero or not finite take no part, nor do rows without a key, and only vectors of equal
    length are compared.  With ``reach`` 1 the result is exact.  Without vectors or queries there
    are no rows.
    """

    def sound(rows: DataFrame) -> DataFrame:
        chosen = rows.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
        return chosen.filter(usable("vector") & F.col("key").isNotNull())

    # One more than asked for, since a query's own row is found too.
    most = count + 1
    shards = Shards(written(distinct_vectors(sound(vectors), most), "vectors"))
    queries = written(sound(queries), "queries")
    asked = queries.groupBy("vector").agg(F.min("key").alias("query"))
    near = written(best_rows(shards.search(asked.withColumn("within", F.lit(2.0)), most, reach, home=True), most), "near")
    found = near.drop("rank")
    if len(shards.ranges) > 1:
        worst = near.filter(F.col("rank") == most).select("query", "score")
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))
        longest = F.create_map(*[F.lit(v) for pair in shards.longest.items() for v in pair])
        like = F.col("score") / length / longest[F.size("vector")]
        within = F.coalesce(F.sqrt(F.greatest(2 - 2 * like, F.lit(0.0))), F.lit(2.0))
        bounded = asked.join(worst, "query", "left").withColumn("within", within)
        found = found.unionByName(shards.search(bounded, most, reach, home=False))
    best = best_rows(found, most).groupBy("query").agg(F.sort_array(F.collect_list(F.struct("rank", "key", "score"))).alias("best"))
    own = queries.join(asked, "vector").join(best, "query")
    others = F.slice(F.filter("best", lambda b: b["key"] != F.col("key")), 1, count)
    return own.select(F.col("key").alias("query_id"), F.posexplode(others).alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.key").alias(key), "hit.score"
    )


def neighbours_of_every_twentieth(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of each whose key is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return find_nearest(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))
