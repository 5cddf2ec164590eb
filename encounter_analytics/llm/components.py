"""Connected components of a graph that is too large for one machine.

Every node takes the smallest neighbour as its parent, parents are followed to the roots, and the
graph shrinks to one node per tree. This repeats until no edge is left, which takes few rounds.
Each round is written to the shared checkpoint folder, so a lost executor costs no more than
that round, and no plan grows with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encounter_analytics.workspace import new_run_dir


def written(df: DataFrame, path: str) -> DataFrame:
    """The rows of a DataFrame, written to a new folder and read from there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of a link.

    ``links`` holds undirected edges in two long columns ``a`` and ``b``.
    """
    folder = new_run_dir(links.sparkSession, "components")
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = written(both.where("a != b").distinct(), f"{folder}/edges-0")
    labels, turn = None, 0
    while not edges.isEmpty():
        turn += 1
        parents = edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("root"))
        parents, jump, moved = written(parents, f"{folder}/parents-{turn}"), 0, True
        while moved:
            jump += 1
            above = parents.select(F.col("a").alias("root"), F.col("root").alias("next"))
            moves = (F.col("next") != F.col("root")).alias("moved")
            nearer = parents.join(above, "root").select("a", F.col("next").alias("root"), moves)
            nearer = written(nearer, f"{folder}/parents-{turn}-{jump}")
            moved = not nearer.where("moved").isEmpty()
            parents = nearer.select("a", "root")
        if labels is None:
            labels = parents.select(F.col("a").alias("node"), "root")
        else:
            above = parents.select(F.col("root").alias("next"), F.col("a").alias("root"))
            merged = labels.join(above, "root", "left")
            labels = written(merged.select("node", F.coalesce("next", "root").alias("root")), f"{folder}/labels-{turn}")
        near = edges.join(parents, "a").select(F.col("root").alias("from"), F.col("b").alias("a"))
        far = near.join(parents, "a").select(F.col("from").alias("a"), F.col("root").alias("b"))
        edges = written(far.where("a != b").distinct(), f"{folder}/edges-{turn}")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels
