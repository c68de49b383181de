"""Connected components of a link table, by joins and minimum aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.llm.scratch import written


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every node of ``links`` but the smallest of each component, with that smallest: ``node, root``.

    Alternates large-star and small-star steps (Kiveris et al. 2014): nodes hand their
    neighbours on to the smallest one they know until only stars around roots are left,
    which takes a number of rounds that grows with the logarithm of a component's size.
    Links with a null end and links of a node to itself are ignored.
    """

    def pairs(high, low) -> list:
        return [F.greatest(high, low).alias("node"), F.least(high, low).alias("root")]

    edges = written(
        links.filter(F.col(a) != F.col(b)).select(*pairs(F.col(a), F.col(b))).distinct(), "links"
    )
    while _tangled(edges):
        both = edges.union(edges.select("root", "node")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(least, "node").filter("next > node").select(F.col("next").alias("node"), F.col("low").alias("root"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node").select(
            F.explode(F.array(F.struct("node", "low"), F.struct(F.col("root").alias("node"), "low"))).alias("e")
        )
        edges = written(
            small.select(F.col("e.node").alias("node"), F.col("e.low").alias("root")).filter("node != root").distinct(),
            "links",
        )
    return edges


def _tangled(edges: DataFrame) -> bool:
    """Whether some node has several roots or is a root itself."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("node").alias("id"), F.lit(1).alias("roots"), F.lit(0).alias("is_root")),
                F.struct(F.col("root").alias("id"), F.lit(0).alias("roots"), F.lit(1).alias("is_root")),
            )
        ).alias("end")
    ).select("end.*")
    each = ends.groupBy("id").agg(F.sum("roots").alias("roots"), F.max("is_root").alias("is_root"))
    return bool(each.filter("roots > 1 OR (roots = 1 AND is_root = 1)").select("id").head(1))
