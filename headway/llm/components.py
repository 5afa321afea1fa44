"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.session import new_work_dir


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _pointed_at_smallest(links: DataFrame) -> DataFrame:
    """Point every node and all its neighbours at the smallest of them."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for each node of ``links (a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: each node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Every step is
    one aggregate and one join on the node, so a node with very many links is
    combined before the shuffle and split by adaptive execution.  Each round's
    links are written to the shared folder, which keeps the plan short and
    lets a lost executor reread them.  Links with a null end are ignored.
    """
    work = new_work_dir(links.sparkSession, "components")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    ).distinct()
    links = _stored(links, f"{work}/round-0")
    before, turn = None, 0
    while True:
        turn += 1
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        passed_up = (
            _pointed_at_smallest(both).where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        )
        smallest = passed_up.groupBy("a").agg(F.min("b").alias("root"))
        passed_down = passed_up.join(smallest, "a").select(
            F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b"))))
            .alias("link")
        ).select("link.a", "link.b").where(F.col("a") != F.col("b")).distinct()
        links = _stored(passed_down, f"{work}/round-{turn}")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
