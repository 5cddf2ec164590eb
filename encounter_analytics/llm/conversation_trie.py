"""The prefix trie of conversations, with totals of every subtree.

Each distinct sequence of first turns is a node; its parent lacks the last turn. A trie shows how much
of a chat corpus repeats the same openings, and what a shared prefix cache would save.

Subtree totals come from a centroid decomposition of the parent edges. A component's centroid is
the deepest node with at least half of its mass below it. Removing it leaves components of at most
half the mass: one under each child, and the rest above. What the centroid held below itself is
added to every node on the path from it to the component's top. This repeats on all large
components at once, so even a very deep or very lopsided trie takes few rounds; components that fit
in one task are then summed there. The mass of a node is the number of conversations through it.
Subtree masses are known from one count over turns, so finding centroids needs no walk of the trie.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encounter_analytics.workspace import new_run_dir

from .components import written

# Nodes of a component that one task sums by itself.
TASK_NODES = 10_000


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns (conv_id, depth, turn_key) with the digests of the prefixes that end there and one turn before."""
    conversation, prefix = None, b""
    for batch in batches:
        nodes, parents = [], []
        for conv, key in zip(batch.column("conv_id").to_pylist(), batch.column("turn_key").to_pylist()):
            if conv != conversation:
                conversation, prefix = conv, b""
            parents.append(prefix)
            prefix = hashlib.blake2b(prefix + key, digest_size=16).digest()
            nodes.append(prefix)
        kept = [batch.column(c) for c in ("conv_id", "depth", "size", "below")]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(nodes, pa.binary()), pa.array(parents, pa.binary())], ["conv_id", "depth", "size", "below", "node", "parent"]
        )


def prefix_rows(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and prefix of it, the empty one included.

    ``below`` counts the prefixes from this one to the whole conversation. ``node`` and ``parent``
    are digests of the prefix and of the one before; the empty prefix has an empty digest.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    conversation = Window.partitionBy("conv_id")
    placed = turns.select(
        "conv_id",
        F.row_number().over(conversation.orderBy(F.asc_nulls_first("turn"), role, text)).alias("depth"),
        F.octet_length(text).cast("long").alias("size"),
        F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text), 256)).alias("turn_key"),
    )
    counted = placed.withColumn("below", F.count("*").over(conversation) - F.col("depth") + 1)
    schema = "conv_id long, depth int, size long, below long, node binary, parent binary"
    chained = counted.sortWithinPartitions("conv_id", "depth").mapInArrow(_prefixes, schema)
    lengths = turns.groupBy("conv_id").agg(F.count("*").alias("turns"))
    roots = conversations.select("conv_id").distinct().join(lengths, "conv_id", "left").select(
        "conv_id",
        F.lit(0).alias("depth"),
        F.lit(0).cast("long").alias("size"),
        (F.coalesce("turns", F.lit(0)) + 1).alias("below"),
        F.lit(b"").alias("node"),
        F.lit(None).cast("binary").alias("parent"),
    )
    return chained.union(roots)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by node and conv_id as one digest of the joined conv_ids per node."""
    node, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for now, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if now == node:
                digest.update(f",{conv}".encode())
                continue
            if node is not None:
                nodes.append(node)
                digests.append(digest.hexdigest())
            node, digest = now, hashlib.sha256(str(conv).encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([node], pa.binary()), pa.array([digest.hexdigest()], pa.string())], ["node", "ends_sha256"]
        )


def _sum_components(nodes: pd.DataFrame) -> pd.DataFrame:
    """Subtree totals of whole small components, from the deepest nodes up."""
    nodes = nodes.sort_values("depth", ascending=False, ignore_index=True)
    place = {node: i for i, node in enumerate(nodes["node"])}
    own = nodes["component"].to_numpy()
    above = np.array([-1 if node == top else place[parent] for node, top, parent in zip(nodes["node"], own, nodes["parent"])])
    depths = nodes["depth"].to_numpy()
    starts = np.flatnonzero(np.diff(depths, prepend=np.inf))
    for name in ("leaves", "saved"):
        total = nodes[name].to_numpy().copy()
        for low, high in zip(starts, [*starts[1:], len(nodes)]):
            level = above[low:high]
            np.add.at(total, level[level >= 0], total[low:high][level >= 0])
        nodes[name] = total + nodes[f"more_{name}"]
    return nodes[["node", "leaves", "saved"]]


def subtree_totals(nodes: DataFrame, rows: DataFrame, task_nodes: int = TASK_NODES) -> DataFrame:
    """``node``, ``leaves`` and ``saved``, summed over each node's subtree.

    ``nodes`` has node, parent, conv_id (of any conversation through it), depth, mass (of its subtree),
    leaves and saved; ``rows`` tells the node of every conversation at every depth.
    """
    folder = new_run_dir(nodes.sparkSession, "subtrees")
    zero = F.lit(0).cast("long")
    everything = nodes.select("*", F.lit(b"").alias("component"), zero.alias("more_leaves"), zero.alias("more_saved"))
    open_nodes, small, turn = written(everything, f"{folder}/nodes"), [], 0
    columns = open_nodes.columns
    while True:
        sizes = open_nodes.groupBy("component").agg(F.count("*").alias("n"), F.max("mass").alias("whole"))
        sized = open_nodes.join(sizes, "component")
        small.append(sized.where(F.col("n") <= task_nodes).select(columns))
        large = sized.where(F.col("n") > task_nodes)
        if large.isEmpty():
            break
        turn += 1
        heavy = large.where(2 * F.col("mass") >= F.col("whole"))
        centroids = written(
            heavy.groupBy("component").agg(F.max_by(F.struct("node", "conv_id", "depth", "mass"), "depth").alias("centroid")),
            f"{folder}/centroids-{turn}",
        )
        # A node below the centroid moves to the component of the centroid's child above it.
        steps = rows.select("conv_id", F.col("depth").alias("step"), F.col("node").alias("child"), F.col("parent").alias("over"))
        placed = large.join(centroids, "component").withColumn("step", F.col("centroid.depth") + 1)
        lower = placed.where("depth >= step").join(steps, ["conv_id", "step"]).where("over = centroid.node")
        lower = lower.select("node", F.col("child").alias("moved"))
        moved = placed.join(lower, "node", "left").withColumn(
            "moved", F.coalesce("moved", F.when(F.col("node") == F.col("centroid.node"), F.col("node")))
        )
        moved = written(moved.select(*columns, "centroid", "moved"), f"{folder}/moved-{turn}")
        # Its total goes to the centroid and to all nodes on the path up to the component's top.
        held = moved.where("moved is not null").groupBy("component").agg(
            F.sum("leaves").alias("held_leaves"), F.sum("saved").alias("held_saved")
        )
        chain = centroids.select("component", F.col("centroid.conv_id").alias("conv_id"), F.col("centroid.depth").alias("end"))
        path = chain.join(rows.select("conv_id", "depth", "node"), "conv_id").where("depth <= end")
        gains = path.join(held, "component").select("component", "node", "held_leaves", "held_saved")
        at_centroid = F.col("node") == F.col("centroid.node")
        gained = moved.join(gains, ["component", "node"], "left")
        more = [
            (
                F.col(f"more_{name}") + F.coalesce(f"held_{name}", zero) - F.when(at_centroid, F.col(name)).otherwise(0)
            ).alias(f"more_{name}")
            for name in ("leaves", "saved")
        ]
        # The centroid is a component by itself; the path above it has lost the centroid's mass.
        mass = F.when(F.col("held_leaves").isNotNull() & ~at_centroid, F.col("mass") - F.col("centroid.mass")).otherwise(F.col("mass"))
        component = F.coalesce("moved", "component").alias("component")
        same = [c for c in columns if c not in ("mass", "component", "more_leaves", "more_saved")]
        renewed = gained.select(*same, mass.alias("mass"), component, *more).select(columns)
        open_nodes = written(renewed, f"{folder}/nodes-{turn}")
    settled = small[0]
    for part in small[1:]:
        settled = settled.union(part)
    tasks = max(1, math.ceil(nodes.count() / task_nodes))
    dealt = settled.withColumn("task", F.pmod(F.xxhash64("component"), F.lit(tasks)))
    return dealt.groupBy("task").applyInPandas(_sum_components, "node binary, leaves long, saved long")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, task_nodes: int = TASK_NODES) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) of the conversations.

    Columns: ``conv_id``, the smallest id of a conversation that starts with it; ``depth``, its turns;
    ``parent_conv_id``, the parent's conv_id (null for the empty sequence); ``n_convs``; ``n_children``;
    ``n_leaves``, the childless nodes of its subtree; ``saved_tokens``, the bytes that one copy of each last
    text would save in its subtree; ``ends_sha256``, the digest of the ids of conversations that end here.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. ``conversations`` lists all conv_ids,
    for those without turns; by default those of ``turns``. Turns are ordered by turn, null first; turns of the
    same number by role and text. A null role or text is an empty one. An empty table gives no rows.
    """
    folder = new_run_dir(turns.sparkSession, "trie")
    rows = written(prefix_rows(turns, turns if conversations is None else conversations), f"{folder}/rows")
    shared = rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"),
        F.sum("below").alias("mass"),
        F.first("size").alias("size"),
    )
    children = shared.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(shared.join(children, "node", "left").fillna(0, ["n_children"]), f"{folder}/nodes")
    totals = subtree_totals(
        nodes.select(
            "node", "parent", "conv_id", "depth", "mass",
            (F.col("n_children") == 0).cast("long").alias("leaves"),
            ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
        ),
        rows,
        task_nodes,
    )
    last = rows.where("below = 1").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    ends = last.mapInArrow(_ends, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    joined = nodes.join(totals, "node").join(ends, "node", "left").join(parents, "parent", "left")
    return joined.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
