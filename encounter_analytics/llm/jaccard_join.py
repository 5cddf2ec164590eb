"""Exact Jaccard join of documents on word shingles, as a join in metric space.

1. **Candidate regions.** Shingles are ordered from rare to frequent. Two linked sets always share
   one of their first shingles, about as many as they may differ in, so every such shingle names a
   region. Regions hold sets of similar size only, and most hold one set and are done.
2. **Cells.** Regions with the same pivot, their smallest point, are pooled into one cell.
3. **Voronoi regions.** Each set has a sketch: the parity of the number of its shingles in each of
   many hash classes. The number of classes in which two sketches differ is a metric and never exceeds
   the number of shingles in which the sets differ, so it rules out pairs without an error. Large
   cells are divided among several pivots, each point going to its nearest. By the triangle
   inequality, a link can cross a border only within twice the link distance, so points that near
   to a border are copied across it. Regions are divided again until they are small.
4. **Exact join.** Texts are read only for the few points that still have a possible partner.

Documents with equal sets are one point of the metric space, so copies cost nothing. Sets,
shingles and regions are told apart by 64-bit hashes.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encounter_analytics.workspace import new_run_dir

from .components import connected_components, written
from .shingle_sets import mixed, shingle_sets

WORDS = 3
PERCENT = 90
# Shingles are counted in this many hash classes; the most frequent classes are sent to all tasks.
COUNTERS = 1 << 22
MOST_FREQUENT = 1 << 17
# Voronoi regions of up to this many points are compared point by point.
SMALL_REGION = 64
PIVOTS = 8
# Cells of more points are dealt into blocks of about this many.
BLOCK = 1_000
# Rows of small cells that one call compares together.
ROWS_AT_ONCE = 20_000
TOKENS_AT_ONCE = 4_096

PROFILE = "doc_id long, label string, n_words long, n_shingles long, point long, sketch binary, regions array<long>"

U = np.uint64


def count_shingles(words: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The classes of shingles that are frequent in one partition, with their number of documents."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype="int64")
        for batch in batches:
            found = [sets for sets, _, _ in shingle_sets(batch["text"], words)]
            if found:
                counts += np.bincount((np.concatenate(found) % U(COUNTERS)).view("int64"), minlength=COUNTERS)
        frequent = np.flatnonzero(counts > max(4, 4 * counts.sum() // COUNTERS, counts.sum() // MOST_FREQUENT))
        yield pa.RecordBatch.from_pydict({"class": frequent.astype("int32"), "n": counts[frequent]})

    return rows


def frequent_classes(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent classes of shingles, ``MOST_FREQUENT`` at most, and the logarithm of their counts.

    They only set the order of shingles. Any order gives the same links; this one keeps regions small.
    """
    counts = texts.select("text").mapInArrow(count_shingles(words), "class int, n long").groupBy("class").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "class").limit(MOST_FREQUENT).toPandas()
    return top["class"].to_numpy("int64"), np.log2(top["n"].to_numpy("float64")).astype("uint8")


def regions_of(hashes: np.ndarray, bounds: np.ndarray, percent: int, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed names of the regions of each set, and how many it has; linked but unequal sets always share one.

    The last six bits of a name are its size class, the binary logarithm of the larger set's size.
    """
    n = np.diff(bounds)
    first = n - -(-percent * n // 100) + 1
    first[100 * n < percent * (n + 1)] = 0  # one shingle more or less is already too much
    level = levels[(hashes % U(COUNTERS)).view("int64")]
    sets = zip(bounds[:-1].tolist(), bounds[1:].tolist(), first.tolist())
    rare = [low + np.argsort(level[low:high], kind="stable")[:most] for low, high, most in sets if most]
    rare = hashes[np.concatenate(rare)] if rare else hashes[:0]
    # For whole numbers, frexp gives the number of bits.
    smallest, largest = np.frexp(n)[1] - 1, np.frexp(n * 100 // percent)[1] - 1
    classes = np.repeat(largest - smallest + 1, first)
    before = np.cumsum(classes) - classes
    size_class = np.arange(classes.sum()) + np.repeat(np.repeat(smallest, first) - before, classes)
    size_class = size_class.astype(U)
    return mixed(np.repeat(rare, classes) + size_class) & ~U(63) | size_class, first * (largest - smallest + 1)


def sketch_of(hashes: np.ndarray, percent: int) -> bytes:
    """For each of many hash classes, whether it holds an odd number of shingles.

    Unrelated sets differ in about half of the classes. There are as many classes, 64 at least, as it
    takes for that to rule out a link: about one a shingle for 80 %, fewer for higher percentages.
    """
    needed = 16 * (100 - percent) / (100 + percent)
    largest = len(hashes) * 100 // percent
    classes = max(64, (1 << largest.bit_length() >> 1) << max(0, math.ceil(math.log2(max(needed, 1)))))
    counts = np.bincount((hashes % U(classes)).astype("int64"), minlength=classes)
    return np.packbits((counts & 1).astype("uint8")).tobytes()


def points_of(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each whole set; 0 for an empty one."""
    sums = np.r_[U(0), np.cumsum(mixed(hashes))][bounds]
    return np.where(bounds[1:] > bounds[:-1], mixed(sums[1:] - sums[:-1]), U(0))


def profile(words: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size, hash (``point``), sketch and regions of every document's shingle set."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = np.zeros(COUNTERS, dtype="uint8")
        levels[frequent[0]] = frequent[1]
        for batch in batches:
            at = 0
            for hashes, bounds, n_words in shingle_sets(batch["text"], words):
                regions, counts = regions_of(hashes, bounds, percent, levels)
                sketches = [sketch_of(hashes[a:b], percent) for a, b in itertools.pairwise(bounds.tolist())]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(at, len(counts)),
                        "label": batch["label"].slice(at, len(counts)),
                        "n_words": n_words,
                        "n_shingles": np.diff(bounds),
                        "point": points_of(hashes, bounds).view("int64"),
                        "sketch": pa.array(sketches, pa.binary()),
                        "regions": pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype("int32"), regions.view("int64")),
                    }
                )
                at += len(counts)

    return rows


def stacked(sketches: Iterable[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit words, longer ones folded to the length of the shortest.

    The parity of two classes taken together is the exclusive or of their parities.
    """
    words = [np.frombuffer(s, dtype="uint64") for s in sketches]
    shortest = min(map(len, words))
    return np.stack([np.bitwise_xor.reduce(w.reshape(-1, shortest), axis=0) for w in words])


def apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many classes sketches differ."""
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype="int64")


def voronoi_regions(sketches: np.ndarray, members: np.ndarray, reach: float) -> list[np.ndarray]:
    """Divide members among pivots until regions are small; points up to ``reach`` apart share a region.

    Points far from all pivots are about equally far from each, so no border could separate them.
    They form a region of their own, which gets other pivots.
    """
    if len(members) <= SMALL_REGION:
        return [members]
    pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype("int64")]
    distances = np.stack([apart(sketches[members], sketches[p]) for p in pivots])
    nearest, radius = distances.min(axis=0), 4 * reach
    held = np.vstack([(distances <= nearest + 2 * reach) & (nearest <= radius), nearest > radius - reach])
    if 2 * (held.sum(axis=1) ** 2).sum() > len(members) ** 2:
        return [members]  # nearly all points lie at borders: dividing them would not save work
    return [part for row in held for part in voronoi_regions(sketches, members[row], reach)]


def possible_links(cells: np.ndarray, sketches: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row numbers in one cell whose sketches and sizes allow a link; rows are sorted by cell."""
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1], True])
    parts = []
    for low, high in zip(starts[:-1], starts[1:]):
        reach = 2 * sizes[low:high].max() * (100 - percent) / (100 + percent)
        parts += voronoi_regions(sketches, np.arange(low, high), reach)
    member = np.concatenate(parts)
    part = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    found, left = [], np.arange(len(member))
    for step in range(1, max(map(len, parts))):
        left = left[left + step < len(member)]
        left = left[part[left] == part[left + step]]
        a, b = member[left], member[left + step]
        near = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
        a, b = a[near], b[near]
        both, differ = sizes[a] + sizes[b], apart(sketches[a], sketches[b])
        near = 100 * (both - differ) >= percent * (both + differ)
        found.append((a[near], b[near]))
    if not found:
        return member[:0], member[:0]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def likely_groups(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Groups of points in one cell that chains of possible links connect; all other points are left out."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, same in rows.groupby("level"):
            same = same.sort_values(["cell", "size"], kind="stable")
            cells, roots = same["cell"].to_numpy(), same["root"].to_numpy()
            a, b = possible_links(cells, stacked(same["sketch"]), same["size"].to_numpy(), percent)
            new = roots[a] != roots[b]
            a, b = a[new], b[new]
            label, before = np.arange(len(same)), None
            while before is None or (label != before).any():
                before = label.copy()
                np.minimum.at(label, a, before[b])
                np.minimum.at(label, b, before[a])
                label = label[label]
            kept = np.unique(np.concatenate([a, b]))
            # Groups are named for their points, so that a group found in several cells is joined once.
            points, names = same["point"].to_numpy()[kept], np.zeros(len(same), dtype="uint64")
            np.add.at(names, label[kept], mixed(points.view("uint64")))
            out.append(pd.DataFrame({"group": names[label[kept]].view("int64"), "point": points, "root": roots[kept]}))
        return pd.concat(out)

    return compare


def new_links(words: int, percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Finds links between components inside one group; links that add nothing are left out."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("point")
        sets = list(shingle_sets(pa.array(rows["text"], pa.large_string()), words))
        points, sizes = rows["point"].to_numpy(), np.concatenate([np.diff(bounds) for _, bounds, _ in sets])
        _, inverse, counts = np.unique(np.concatenate([s for s, _, _ in sets]), return_inverse=True, return_counts=True)
        owner, common = np.repeat(np.arange(len(rows)), sizes), counts[inverse] > 1
        column = (np.cumsum(counts > 1) - 1)[inverse[common]]
        owner = owner[common]
        shared = np.zeros((len(rows), len(rows)), dtype="float32")
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, TOKENS_AT_ONCE):
            first, last = np.searchsorted(column, (low, low + TOKENS_AT_ONCE))
            held = np.zeros((len(rows), TOKENS_AT_ONCE), dtype="float32")
            held[owner[first:last], column[first:last] - low] = 1
            shared += held @ held.T
        total = sizes[:, None] + sizes[None, :] - shared
        parent = {r: r for r in rows["root"]}

        def top(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        found, of = [], rows["root"].to_numpy()
        linked = np.triu(100 * shared.astype(float) >= percent * total, 1) & (of[:, None] != of[None, :])
        for i, j in np.argwhere(linked):
            a, b = top(of[i]), top(of[j])
            if a != b:
                parent[a] = b
                found.append((points[i], points[j]))
        return pd.DataFrame(found, columns=["a", "b"])

    return compare


def cells_of(full: DataFrame) -> DataFrame:
    """``pivot``, ``level`` (size class) and ``point`` of all regions that hold at least two points."""
    placed = full.select("point", F.explode("regions").alias("region"))
    crowded = placed.groupBy("region").agg(F.min("point").alias("pivot"), F.max("point").alias("most"))
    members = placed.join(crowded.where("pivot < most").select("region", "pivot"), "region")
    return members.select("pivot", F.col("region").bitwiseAND(63).cast("int").alias("level"), "point").distinct()


def links_within(blocks: DataFrame, points: DataFrame, texts: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """Links (a, b) between points of one block that have different roots.

    ``blocks`` has cell, level, point and root; ``points`` has each point's size, sketch and one doc_id.
    """
    blocks = written(blocks, f"{folder}/blocks")
    tasks = max(1, math.ceil(blocks.count() / ROWS_AT_ONCE))
    sketched = blocks.join(points.select("point", "size", "sketch"), "point")
    task = F.pmod(F.xxhash64("cell", F.lit("task")), F.lit(tasks)).alias("task")
    groups = sketched.groupBy(task).applyInPandas(likely_groups(percent), "group long, point long, root long")
    groups = written(groups.distinct(), f"{folder}/groups")
    wanted = written(points.join(groups.select("point").distinct(), "point", "left_semi").select("point", "doc_id"), f"{folder}/wanted")
    read = groups.join(texts.join(wanted, "doc_id").select("point", "text"), "point")
    return written(read.groupBy("group").applyInPandas(new_links(words, percent), "a long, b long"), f"{folder}/links")


def block_of(parts: Column) -> Column:
    """The block, from 0, that a point of a large cell is dealt to."""
    return F.pmod(F.xxhash64("point"), parts).cast("int")


def near_duplicates(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if their sets of ``words``-word shingles overlap in at least ``percent``
    hundredths of their union. ``component_id`` is the smallest doc_id that links lead to. A text
    with fewer words is one shingle. Null texts and texts without words are linked with nothing. An
    empty table gives no rows. ``documents`` needs doc_id and text; other columns are ignored, and
    repeated rows are copies of one document.
    """
    return sized_near_duplicates(documents, F.lit(None), words, percent).select("doc_id", "n_shingles", "component_id")


def sized_near_duplicates(documents: DataFrame, label: Column, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``near_duplicates`` with ``n_words``, the text's number of words, and ``label``, an expression over it.

    The words are counted where the text is read for the join, so it need not be read for that again.
    """
    folder = new_run_dir(documents.sparkSession, "jaccard-join")
    texts = documents.select("doc_id", "text")
    labelled = documents.select("doc_id", "text", label.cast("string").alias("label"))
    profiles = labelled.mapInArrow(profile(words, percent, frequent_classes(texts, words)), PROFILE)
    profiles = written(profiles, f"{folder}/profiles")
    full = profiles.where("n_shingles > 0")
    cells = written(cells_of(full), f"{folder}/cells")
    points = full.select("point", F.col("n_shingles").alias("size"), "sketch", "doc_id")
    points = points.join(cells.select("point").distinct(), "point", "left_semi").dropDuplicates(["point"])
    points = written(points, f"{folder}/points")

    # Every cell is joined by itself. Large ones are first joined block by block, each with the pivot.
    large = cells.groupBy("pivot", "level").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")).where("parts > 1")
    large = written(large, f"{folder}/large")
    dealt = cells.join(large, ["pivot", "level"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    block = F.explode(F.when(F.col("point") == F.col("pivot"), everywhere).otherwise(F.array(block_of(F.col("parts")))))
    dealt = dealt.select("pivot", "level", "point", block.alias("block"))
    blocks = dealt.select(F.xxhash64("pivot", "level", "block").alias("cell"), "level", "point", F.col("point").alias("root"))
    links = links_within(blocks, points, texts, words, percent, f"{folder}/first")
    roots = connected_components(links)

    if not large.isEmpty():
        # Where that leaves a large cell unconnected, every two of its blocks meet.
        known = cells.join(large, ["pivot", "level"]).join(roots.withColumnRenamed("node", "point"), "point", "left")
        known = known.withColumn("root", F.coalesce("root", "point"))
        still_open = known.groupBy("pivot", "level").agg(F.min("root").alias("low"), F.max("root").alias("high"))
        known = known.join(still_open.where("low < high").select("pivot", "level"), ["pivot", "level"])
        known = known.withColumns({"own": block_of(F.col("parts")), "other": F.explode(everywhere)})
        pair = F.xxhash64("pivot", "level", F.least("own", "other"), F.greatest("own", "other"))
        more = links_within(known.select(pair.alias("cell"), "level", "point", "root"), points, texts, words, percent, f"{folder}/second")
        roots = connected_components(links.union(more))

    result = full.select("doc_id", "label", "n_words", "n_shingles", "point")
    result = result.join(roots.withColumnRenamed("node", "point"), "point", "left")
    result = result.withColumn("point", F.coalesce("root", "point"))
    smallest = result.groupBy("point").agg(F.min("doc_id").alias("component_id"))
    grouped = result.join(smallest, "point").select("doc_id", "label", "n_words", "n_shingles", "component_id")
    alone = profiles.where("n_shingles = 0").withColumn("component_id", F.col("doc_id")).select(*grouped.columns)
    return grouped.union(alone)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents in the documents table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
