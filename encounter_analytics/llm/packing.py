"""Best-fit packing of documents into training sequences, with conflicts.

A sequence (bin) has a fixed capacity in words. No bin holds two documents of one source or of
one duplicate cluster, so a training step never sees the same material twice. Longest pieces
go first. Bins are ordered by the room they have left; the search starts at the smallest room
that fits and moves on to the next larger one until a bin without a conflict is found. That
is the tightest compatible bin.

Packing shuffles only ids and lengths, never texts. Documents are dealt at random to tasks of a
bounded size, and every task packs its own bins.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .jaccard_join import sized_near_duplicates

CAPACITY = 2048
DOCUMENTS_PER_TASK = 5_000

PLAN = "doc_id long, piece int, start long, length long, bin_id string, bin_room long"


class OpenBins:
    """Bins by the room they have left, with a bitmap of sources and one of clusters for each.

    Bitmaps are plain integers. Bit r of ``rooms`` says that some bin has r words of room. Bit r of
    ``full[s]`` says that every bin with that room is known to hold source s, so a frequent source
    does not visit the same unsuitable bins again and again.
    """

    def __init__(self) -> None:
        self.groups: dict[int, dict[int, list[tuple[int, int]]]] = {}
        self.rooms = 0
        self.full: dict[int, int] = {}

    def add(self, room: int, sources: int, clusters: int, number: int) -> None:
        self.groups.setdefault(room, {}).setdefault(sources, []).append((clusters, number))
        self.rooms |= 1 << room
        for source, rooms in self.full.items():
            if not sources & source and rooms >> room & 1:
                self.full[source] = rooms & ~(1 << room)

    def take(self, length: int, source: int, cluster: int) -> tuple[int, int, int, int] | None:
        """Remove and return the tightest compatible bin: room, sources, clusters, number."""
        left = (self.rooms & ~self.full.get(source, 0)) >> length << length
        while left:
            room = (left & -left).bit_length() - 1
            suitable = [sources for sources in self.groups[room] if not sources & source]
            if not suitable:
                self.full[source] = self.full.get(source, 0) | 1 << room
            for sources in suitable:
                bins = self.groups[room][sources]
                at = next((i for i in range(len(bins) - 1, -1, -1) if not bins[i][0] & cluster), None)
                if at is not None:
                    clusters, number = bins.pop(at)
                    if not bins:
                        del self.groups[room][sources]
                    if not self.groups[room]:
                        self.rooms &= ~(1 << room)
                    return room, sources, clusters, number
            left &= left - 1
        return None


def pack(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack one task's documents (doc_id, source, cluster, length); one row per piece.

    A document longer than a bin is cut; its full pieces fill bins of their own and the rest is
    packed like any other document. A document without words is listed without a bin.
    """
    task = str(rows["task"].iloc[0])
    source_bit = {s: 1 << i for i, s in enumerate(sorted(rows["source"].dropna().unique()))}
    copies = rows["cluster"].dropna().value_counts()
    cluster_bit = {c: 1 << i for i, c in enumerate(sorted(copies[copies > 1].index))}
    plan, rests, n_bins = [], [], 0
    for doc, source, cluster, length in zip(rows["doc_id"], rows["source"], rows["cluster"], rows["length"]):
        whole, rest = divmod(int(length), capacity)
        for piece in range(whole):
            plan.append((doc, piece, piece * capacity, capacity, n_bins))
            n_bins += 1
        if rest:
            rests.append((-rest, doc, whole, source_bit.get(source, 0), cluster_bit.get(cluster, 0)))
        elif not whole:
            plan.append((doc, 0, 0, 0, None))
    bins, room_left = OpenBins(), {}
    for minus, doc, piece, source, cluster in sorted(rests):
        length = -minus
        found = bins.take(length, source, cluster)
        if found is None:
            found = (capacity, 0, 0, n_bins)
            n_bins += 1
        room, sources, clusters, number = found
        room_left[number] = room - length
        bins.add(room - length, sources | source, clusters | cluster, number)
        plan.append((doc, piece, piece * capacity, length, number))
    return pd.DataFrame(
        [
            (d, p, start, n, None if b is None else f"{task}-{b}", None if b is None else room_left.get(b, 0))
            for d, p, start, n, b in plan
        ],
        columns=["doc_id", "piece", "start", "length", "bin_id", "bin_room"],
    ).astype({"bin_room": "Int64"})


def pack_documents(
    documents: DataFrame,
    length: Column,
    cluster: Column,
    capacity: int = CAPACITY,
    documents_per_task: int = DOCUMENTS_PER_TASK,
) -> DataFrame:
    """The packing plan: one row per piece of a document.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` and ``length`` in the units of ``length``,
    ``bin_id``, and ``bin_room``, the room the finished bin has left. ``documents`` needs doc_id and
    source; ``length`` and ``cluster`` are expressions over it. Null sources and clusters conflict
    with nothing. Documents of no or null length have a null ``bin_id``. Repeated rows are packed
    as separate documents.
    """
    tasks = max(1, math.ceil(documents.count() / documents_per_task))
    rows = documents.select(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        cluster.cast("string").alias("cluster"),
        F.coalesce(length.cast("long"), F.lit(0)).alias("length"),
        F.pmod(F.xxhash64("doc_id", F.lit("deal")), F.lit(tasks)).alias("task"),
    )
    return rows.groupBy("task").applyInPandas(lambda rows: pack(rows, capacity), PLAN)


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document of the documents table into sequences of 2,048 words."""
    return pack_table(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def pack_table(documents: DataFrame) -> DataFrame:
    """Pack documents by their number of words; near duplicates form a cluster."""
    found = sized_near_duplicates(documents, F.col("source"), words=5, percent=80)
    cluster = F.min("component_id").over(Window.partitionBy("doc_id")).alias("cluster")
    sized = found.select("doc_id", F.col("label").alias("source"), "n_words", cluster)
    return pack_documents(sized, F.col("n_words"), F.col("cluster"))
