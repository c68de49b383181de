"""Near-duplicate embeddings found by searching robust-pruned neighbour graphs.

Vectors are spread over clusters that overlap: each one is at home in the nearest cluster
and a guest in others that are almost as near.  Every cluster builds a flat graph in which
each vector keeps few neighbours, none of them hidden behind a nearer one (robust pruning).
The lists that a vector got in different clusters are united, so each cluster's graph also
holds what the others found out.

Each vector then asks its home cluster and every other one that may hold vectors near enough.
A search walks the cluster's graph from the medoid and widens as long as it keeps finding
vectors within the wanted range.  It counts those at home in the cluster, so every link is
counted once, by its cosine in double precision.  A stated set of vectors is compared with all
others; if the searches found too small a part of its links, they are run again wider, at last
over every cluster that geometry cannot rule out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.components import connected_components
from dimsmith.llm.scratch import written

COSINE = 0.93
#: Vectors per cluster on average, and the sample that the centres are chosen from.
CLUSTER_ROWS, SAMPLE_ROWS = 1_000, 20_000
#: Other clusters whose graphs a vector joins, at most.
MOST_GUESTS = 4
#: Searches in turn, until one finds enough links: how far beyond its border a vector asks other
#: clusters, as a part of the largest distance between linked vectors, and the rows that it expands.
#: At a reach of 1 no cluster with a link is left out, and the last search expands every row.
SEARCHES = ((0.1, 32), (0.5, 64), (1.0, 1 << 30))
LEAST_RECALL = 0.95
#: Vectors that ask one cluster in the same task.
ASKING_ROWS = 4_000
#: Neighbours kept per vector; how much nearer a neighbour must be to hide another.
DEGREE, PRUNING = 16, 1.2
#: Vectors, about, that are compared with all others to measure recall.
AUDITED = 500
#: Similarities held at once, which bounds a task's memory.
BLOCK = 1 << 22


def unit_rows(vectors: list) -> np.ndarray:
    """Vectors at length 1 in double precision."""
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def choose_centres(sample: np.ndarray, count: int, seed: int = 0) -> np.ndarray:
    """Centres of ``count`` clusters by a few rounds of spherical k-means."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(5):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def prune(x: np.ndarray, node: int, near: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` neighbours from ``near``, nearest first, leaving out those that a kept one hides."""
    far = 1 - x[near] @ x[node]
    order = np.argsort(far, kind="stable")
    near, far = near[order], far[order]
    kept: list[int] = []
    visible = np.ones(len(near), bool)
    while visible.any() and len(kept) < DEGREE:
        at = int(visible.argmax())
        kept.append(int(near[at]))
        visible &= PRUNING * (1 - x[near] @ x[near[at]]) > far
        visible[at] = False
    return np.array(kept, np.int64)


def build_graph(x: np.ndarray) -> list[np.ndarray]:
    """Pruned neighbours of each row of ``x``, chosen among its nearest and a few random rows.

    The random rows tie groups of near vectors to the rest, and every link also leads back,
    or rows that nobody counts among their nearest could not be reached.
    """
    count = min(3 * DEGREE, len(x) - 1)
    if count < 1:
        return [np.zeros(0, np.int64)] * len(x)
    chance = np.random.default_rng(len(x)).integers(0, len(x), (len(x), DEGREE))
    lists, back = [], [[] for _ in x]
    step = max(1, BLOCK // len(x))
    for at in range(0, len(x), step):
        like = x[at : at + step] @ x.T
        like[np.arange(len(like)), np.arange(at, at + len(like))] = -np.inf
        nearest = np.argpartition(-like, count - 1, axis=1)[:, :count]
        for node, near in enumerate(nearest, at):
            others = np.unique(np.concatenate([near, chance[node]]))
            lists.append(prune(x, node, others[others != node]))
            for other in lists[-1]:
                back[other].append(node)
    return [np.union1d(near, np.array(more, np.int64)) for near, more in zip(lists, back, strict=True)]


def search_range(
    x: np.ndarray, graph: list[np.ndarray], asking: np.ndarray, own: np.ndarray, least: float, beam: int
) -> np.ndarray:
    """For each vector of ``asking`` a row of flags: which rows of ``x`` it meets with a cosine of ``least`` or more.

    All of them walk at once, from the medoid and from their own place ``own`` in ``x``, if not -1.  Each
    expands its best ``beam`` rows so far and everything within the range, until nothing new turns up.
    """
    medoid = int((x @ x.mean(0)).argmax())
    like = np.full((len(asking), len(x)), -np.inf)
    like[:, medoid] = asking @ x[medoid]
    like[np.flatnonzero(own >= 0), own[own >= 0]] = 1.0
    expanded = np.zeros(like.shape, bool)
    width = min(beam, len(x))
    degree = np.array([len(near) for near in graph])
    first, neighbours = np.cumsum(degree) - degree, np.concatenate(graph)
    step = BLOCK // x.shape[1]
    while True:
        bound = np.minimum(np.partition(like, len(x) - width, axis=1)[:, len(x) - width], least)
        query, row = np.nonzero(~expanded & (like >= bound[:, None]) & np.isfinite(like))
        if not len(row):
            return like >= least
        expanded[query, row] = True
        wanted = np.zeros(like.shape, bool)
        for at in range(0, len(row), step):
            q, r = query[at : at + step], row[at : at + step]
            count = degree[r]
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            wanted[np.repeat(q, count), neighbours[np.repeat(first[r], count) + place]] = True
        query, row = np.nonzero(wanted & np.isneginf(like))
        for at in range(0, len(row), step):
            q, r = query[at : at + step], row[at : at + step]
            like[q, r] = np.einsum("ij,ij->i", asking[q], x[r])


def local_roots(links: np.ndarray, asking: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each asking vector, and each row, reaches by ``links`` between the two."""
    query, row = np.nonzero(links)
    roots, found = asking.copy(), ids.copy()
    while True:
        before = roots.copy(), found.copy()
        np.minimum.at(roots, query, found[row])
        np.minimum.at(found, row, roots[query])
        if (roots == before[0]).all() and (found == before[1]).all():
            return roots, found


def usable(vector: str, label: str):
    """Whether a row can have links: a label, and a finite vector that is not null or zero."""
    values = F.col(vector)
    sound = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce(F.col(label).isNotNull() & sound & F.exists(values, lambda v: v != 0), F.lit(False))


def cluster_centres(nodes: DataFrame) -> dict[int, np.ndarray]:
    """Centres for each length of vectors, from a bounded sample; none where one cluster is enough."""
    sizes = nodes.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    count = -(-(sizes[0] or 1) // CLUSTER_ROWS)
    share = SAMPLE_ROWS / max(sizes[1] or 1, SAMPLE_ROWS)
    part = F.pmod(F.xxhash64("node", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = [r[0] for r in nodes.filter(part < share).select("vector").collect()] if count > 1 else []
    return {size: choose_centres(unit_rows([v for v in sample if len(v) == size]), count) for size in {len(v) for v in sample}}


def spread_over_clusters(nodes: DataFrame, centres: dict[int, np.ndarray], least: float, reach: float) -> DataFrame:
    """Rows of ``nodes`` once for each cluster that they ask.

    ``home`` marks the cluster of the nearest centre and ``member`` those whose graph the row joins.
    Vectors on the far side of the border between two centres are at least as far away as the border,
    so a cluster whose border is farther than linked vectors can be holds no link.
    """
    farthest = reach * np.sqrt(max(2 - 2 * least, 0)) + 1e-9

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, alike in batch.groupby(batch.vector.map(len)):
                middle = centres.get(size, np.zeros((1, size)))
                step = max(1, BLOCK // len(middle))
                for at in range(0, len(alike), step):
                    rows = alike.iloc[at : at + step]
                    like = unit_rows(rows.vector.tolist()) @ middle.T
                    order = np.argsort(-like, axis=1, kind="stable")
                    like = np.take_along_axis(like, order, 1)
                    home = middle[order[:, 0]]
                    apart = (home**2).sum(1)[:, None] + (middle**2).sum(1) - 2 * home @ middle.T
                    apart = np.sqrt(np.maximum(np.take_along_axis(apart, order, 1), 0))
                    asks = like[:, :1] - like <= farthest * apart
                    asks[:, 0] = True
                    row, place = np.nonzero(asks)
                    joins = np.cumsum(asks, axis=1)[row, place] <= MOST_GUESTS + 1
                    yield rows.iloc[row].assign(cluster=order[row, place] * 100_000 + size, home=place == 0, member=joins)

    return nodes.mapInPandas(task, f"{nodes._jdf.schema().toDDL()}, cluster long, home boolean, member boolean")


def cluster_graph(rows: pd.DataFrame) -> pd.DataFrame:
    """Neighbour lists, by id, of one cluster's vectors."""
    ids = rows.node.to_numpy()
    lists = build_graph(unit_rows(rows.vector.tolist()))
    return pd.DataFrame({"node": ids, "neighbours": [ids[near] for near in lists]})


def cluster_links(asking: pd.DataFrame, rows: pd.DataFrame, least: float, beam: int) -> pd.DataFrame:
    """Links of the ``asking`` vectors to those at home in one cluster, and the smallest id that each reaches there."""
    rows = rows.sort_values("node", ignore_index=True)
    x, ids = unit_rows(rows.vector.tolist()), rows.node.to_numpy()
    copies, home = rows.copies.to_numpy(), rows.home.to_numpy(bool)

    def places(nodes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(ids, nodes), len(ids) - 1)
        return np.where(ids[at] == nodes, at, -1)

    lists = [near[near >= 0] for near in (places(np.asarray(near, np.int64)) for near in rows.neighbours)]
    out = []
    step = max(1, BLOCK // len(ids))
    for at in range(0, len(asking), step):
        block = asking.iloc[at : at + step]
        nodes = block.node.to_numpy()
        own = places(nodes)
        links = search_range(x, lists, unit_rows(block.vector.tolist()), own, least, beam)
        links[np.flatnonzero(own >= 0), own[own >= 0]] = True
        links &= home
        roots, reached = local_roots(links, nodes, ids)
        joined = reached < ids
        out.append(pd.DataFrame({"node": nodes, "found": links @ copies, "root": roots}))
        out.append(pd.DataFrame({"node": ids[joined], "found": 0, "root": reached[joined]}))
    return pd.concat(out)


def search_clusters(placed: DataFrame, least: float, beam: int) -> DataFrame:
    """Links found by all rows of ``placed`` in the clusters that they ask: ``node, found, root``.

    A cluster that many vectors ask is searched by several tasks, each for a part of them.
    """
    cluster = ["label", "cluster"]
    members = placed.filter("member")
    graph = (
        members.groupBy(*cluster)
        .applyInPandas(cluster_graph, "node long, neighbours array<long>")
        .groupBy("node")
        .agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    )
    tasks = placed.groupBy(*cluster).agg(F.ceil(F.count("*") / ASKING_ROWS).alias("tasks"))
    asking = placed.join(tasks, cluster).select(
        *cluster, F.pmod(F.xxhash64("node"), "tasks").alias("task"), "node", "vector"
    ).toDF("label", "cluster", "task", "node", "vector")
    searched = members.join(graph, "node").join(tasks, cluster).select(
        *cluster, F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task"),
        "node", "vector", "copies", "home", "neighbours",
    )
    together, out = [*cluster, "task"], "node long, found long, root long"

    def task(asks: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asks.empty or rows.empty:
            return pd.DataFrame({"node": [], "found": [], "root": []}, dtype=np.int64)
        return cluster_links(asks, rows, least, beam)

    return asking.groupBy(*together).cogroup(searched.groupBy(*together)).applyInPandas(task, out)


def find_similar(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = COSINE
) -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id``, ``kept`` and ``recall``.

    Vectors of the same label are linked at a cosine of ``least`` or more; ``n_links`` counts
    the other vectors linked directly, and ``component_id`` is the smallest key that links lead
    to.  Vectors that are null, zero or not finite, and those without a label, have no links.
    Equal vectors are searched as one.  Only vectors of equal length are compared.  Keys are
    whole numbers that identify rows; a row without one has no links either.  ``recall`` is
    the part of the audited vectors' links that the search found; below ``LEAST_RECALL`` the search
    is run again, wider.
    """
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    sound = usable("vector", "label") & F.col("key").isNotNull()
    nodes = written(
        rows.filter(sound).groupBy("label", "vector").agg(F.min("key").alias("node"), F.count("*").alias("copies")), "vectors"
    )
    centres = cluster_centres(nodes)
    for reach, beam in SEARCHES:
        placed = written(spread_over_clusters(nodes, centres, least, reach), "clusters")
        found = written(search_clusters(placed, least, beam), "cluster-links")
        counts = written(
            nodes.join(found.groupBy("node").agg(F.sum("found").alias("found")), "node"), "linked-vectors"
        )
        recall = audit_recall(counts, least)
        if recall >= LEAST_RECALL:
            break
    roots = connected_components(found, "node", "root").toDF("node", "component")
    per_node = counts.join(roots, "node", "left")
    groups = per_node.select("label", "vector", "found", F.coalesce("component", "node").alias("component"))
    linked = rows.filter(sound).join(groups, ["label", "vector"]).select("key", (F.col("found") - 1).alias("n_links"), "component")
    alone = rows.filter(~sound).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component"))
    return linked.union(alone).select(
        F.col("key").alias(key),
        "n_links",
        F.col("component").alias("component_id"),
        F.coalesce(F.col("key") == F.col("component"), F.lit(True)).alias("kept"),
        F.lit(recall).alias("recall"),
    )


def audit_recall(linked: DataFrame, least: float, queries: int = AUDITED) -> float:
    """Part of the true links that ``linked`` counts for about ``queries`` vectors, each compared with all."""
    total = linked.count()
    part = F.pmod(F.xxhash64("node", F.lit("audit")), F.lit(1 << 30)) / float(1 << 30)
    asked = linked.filter(part < queries / max(total, 1)).select("label", "vector", "found").toPandas()
    if asked.empty:
        return 1.0
    groups = {
        key: (unit_rows(rows.vector.tolist()), rows.index.to_numpy())
        for key, rows in asked.groupby([asked.label, asked.vector.map(len)])
    }

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        true = np.zeros(len(asked), np.int64)
        for batch in batches:
            for key, rows in batch.groupby([batch.label, batch.vector.map(len)]):
                if key in groups:
                    x, at = groups[key]
                    true[at] += (x @ unit_rows(rows.vector.tolist()).T >= least) @ rows.copies.to_numpy()
        yield pd.DataFrame({"query": np.arange(len(true)), "links": true})

    true = linked.select("label", "vector", "copies").mapInPandas(task, "query long, links long")
    links = true.agg(F.sum("links")).first()[0]
    return float(asked.found.sum() / links)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of the near-duplicates in ``embeddings``."""
    return find_similar(spark.read.parquet(f"{folder}/embeddings.parquet"))
