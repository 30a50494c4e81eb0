"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_work_path


def stored(df: DataFrame, kind: str, compression: str = "snappy") -> DataFrame:
    """Write a table to the shared work folder and read it back, which cuts its lineage."""
    path = new_work_path(df.sparkSession, kind)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b; both bigint).

    Each pass moves every node to its smallest neighbour and keeps only the
    edges that still lead elsewhere, so the graph shrinks until none is left.
    Node ids should be hashes: with random ids a chain shrinks by a fraction in
    each pass, not by one step.  The minimum is combined before each shuffle and
    the joins have one unique side, so a node with very many edges is split by
    adaptive execution.  Null and self edges are ignored.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "edges")
    moves = []
    while edges.head(1):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                      .select("node", F.least("node", "low").alias("component")), "moves")
        moves.append(move)
        to_a, to_b = (move.select(F.col("node").alias(c), F.col("component").alias(f"new_{c}")) for c in "ab")
        edges = stored(edges.join(to_a, "a").join(to_b, "b").where("new_a != new_b")
                       .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                       .distinct(), "edges")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    result = moves.pop()
    while moves:
        later = result.select(F.col("node").alias("component"), F.col("component").alias("final"))
        result = (moves.pop().join(later, "component", "left")
                  .select("node", F.coalesce("final", "component").alias("component")))
    return result
