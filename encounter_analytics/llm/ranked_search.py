"""Ranked lexical search of a batch of queries over all documents.

A document's score for a query sums, over the terms they share, the term's weight times its impact
in the document. Impacts grow with the term's occurrences and shrink with the document's length.

Every document is folded into a sketch: terms are hashed to coordinates, and a coordinate keeps the
largest impact among its terms. A query looks its terms up there; as no term can have more than
its coordinate holds, the sum is an upper bound of the score. One matrix product gives the bounds
of a block of documents for the whole batch. Exact scores are then computed in order of descending
bound, until the bound falls below the worst score still in the running.

Each task keeps only its best documents for each query, so no text and no posting list is shuffled,
and a frequent term costs no more than a rare one.
"""

from __future__ import annotations

import itertools
import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Coordinates of a sketch.
WIDTH = 4096
# Documents whose bounds are computed together, and the words after which a block is closed early.
BLOCK, BLOCK_WORDS = 1024, 2_000_000
# Queries answered in one pass over the documents, which bounds what each task holds.
BATCH = 1_000

# Bytes of UTF-8 text: A-Z become small letters, ASCII without letters and digits becomes space.
_FOLDED = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of letters, digits and non-ASCII characters."""
    return text.translate(_FOLDED).split()


def term_weight(documents: int, holders: int) -> int:
    """Weight of a term that ``holders`` of the ``documents`` with terms hold; thousandths."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def length_norm(terms: int, documents: int, all_terms: int) -> int:
    """Length of a document relative to the average, damped; 100 for an average one."""
    return 10 + 90 * terms * documents // all_terms


def impact(occurrences, norm):
    """What one term adds to a score before weighting, in millionths; numbers or arrays."""
    return 1_000_000_000 * occurrences // (1000 * occurrences + 8 * norm)


def corpus_counts(documents: DataFrame, wanted: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with terms, terms in all of them, and the documents that hold each wanted term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, filled, total = Counter(), 0, 0
        for batch in batches:
            for text in batch.column("text"):
                terms = terms_of(text.as_py())
                filled += bool(terms)
                total += len(terms)
                holders.update(wanted.intersection(terms))
        rows = [(None, filled, total), *((term, n, 0) for term, n in holders.items())]
        term, n, total = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(term, pa.binary()), pa.array(n, pa.int64()), pa.array(total, pa.int64())], ["term", "holders", "terms"]
        )

    parts = documents.mapInArrow(count, "term binary, holders long, terms long")
    sums = {
        None if term is None else bytes(term): (n, total)
        for term, n, total in parts.groupBy("term").agg(F.sum("holders"), F.sum("terms")).collect()
    }
    filled, total = sums.pop(None, (0, 0))
    return filled, total, {term: n for term, (n, _) in sums.items()}


class Best:
    """The k best documents of one query so far; ties go to the smaller doc_id."""

    def __init__(self, k: int) -> None:
        self.k, self.rows = k, []

    @property
    def least(self) -> int:
        """The score that a document needs at least to be considered."""
        return -self.rows[-1][0] if len(self.rows) == self.k else 1

    def offer(self, score: int, doc: int) -> None:
        if score > 0:
            insort(self.rows, (-score, doc))
            del self.rows[self.k :]


def _search(queries: list[dict[bytes, int]], documents: int, all_terms: int, k: int, width: int):
    """Arrow batches of (doc_id, text) as the k best documents of the task for each query."""
    used = sorted({crc32(term) % width for query in queries for term in query})
    column = {coordinate: i for i, coordinate in enumerate(used)}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = np.zeros((len(used), len(queries)))
        for q, query in enumerate(queries):
            for term, weight in query.items():
                lookup[column[crc32(term) % width], q] += weight
        place: dict[bytes, int] = {}
        best = [Best(k) for _ in queries]

        def close(block: list[tuple[int, int, Counter]]) -> None:
            sketches = np.zeros((len(block), len(used)))
            for row, (_, norm, counts) in enumerate(block):
                if len(place) > 1_000_000:
                    place.clear()
                for term in counts:
                    if term not in place:
                        place[term] = column.get(crc32(term) % width, -1)
                coordinates = np.fromiter((place[term] for term in counts), np.int64, len(counts))
                occurrences = np.fromiter(counts.values(), np.int64, len(counts))
                np.maximum.at(sketches[row], coordinates[coordinates >= 0], impact(occurrences, norm)[coordinates >= 0])
            bounds = sketches @ lookup  # whole numbers below 2^53, so exact
            for q, query in enumerate(queries):
                hopeful = np.flatnonzero(bounds[:, q] >= best[q].least)
                for row in hopeful[np.argsort(-bounds[hopeful, q], kind="stable")]:
                    if bounds[row, q] < best[q].least:
                        break
                    doc, norm, counts = block[row]
                    best[q].offer(sum(w * impact(counts[t], norm) for t, w in query.items() if t in counts), doc)

        block, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                terms = terms_of(text.as_py())
                if terms:
                    block.append((doc.as_py(), length_norm(len(terms), documents, all_terms), Counter(terms)))
                    size += len(terms)
                if len(block) == BLOCK or size > BLOCK_WORDS:
                    close(block)
                    block, size = [], 0
        if block:
            close(block)
        rows = [(q, doc, -score) for q, found in enumerate(best) for score, doc in found.rows]
        columns = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["number", "doc_id", "score"])

    return search


def ranked_search(documents: DataFrame, queries: DataFrame, k: int = 10, width: int = WIDTH, batch: int = BATCH) -> DataFrame:
    """The k documents with the highest score above 0 for each query, best first.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores rank by doc_id.
    ``documents`` needs doc_id and text, ``queries`` item_id and text; other columns are ignored. Each row
    is a document or query of its own, also if ids repeat. Null and empty texts have no terms: such
    documents are never found and such queries find nothing. Empty tables give no rows.

    Queries are read in batches of a bounded size; each batch takes two passes over the documents.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    items = queries.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows, found = items.toLocalIterator(), []
    while part := list(itertools.islice(rows, batch)):
        terms = [set(terms_of(bytes(row["text"]))) for row in part]
        documents_with_terms, all_terms, holders = corpus_counts(texts, set().union(*terms))
        weights = [{t: term_weight(documents_with_terms, holders[t]) for t in some if t in holders} for some in terms]
        hits = texts.mapInArrow(_search(weights, documents_with_terms, all_terms, k, width), "number long, doc_id long, score long")
        order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
        ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(part)], f"number long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(ranked.join(names, "number").select("item_id", "rank", "doc_id", "score"))
    if not found:
        found = [items.join(texts.select("doc_id"), F.lit(False)).select("item_id", F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def run_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item, to find benchmark text in the corpus."""
    return ranked_search(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
