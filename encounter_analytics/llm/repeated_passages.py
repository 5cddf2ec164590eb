"""Removing long passages that an earlier document already holds.

A window is a fixed number of consecutive words (50 by default). A word goes if one of the
windows that cover it starts, word for word, in a document with a smaller doc_id as well.

Every window is named by its minimiser: the least hash among its sequences of eight words. Equal
windows have equal minimisers, and neighbouring windows mostly share theirs, so a run of them
travels as one packed string to the bucket of its minimiser. There the single windows are sorted
and counted.

Three steps keep the shuffles small. Equal texts are represented by the first of them. Minimisers
that a single document holds cannot hide a repetition, so their runs never travel. A minimiser
that very many documents hold would crowd its bucket; its equal runs are merged before the shuffle,
and only the windows of different runs are compared, each dealt out by its own digest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encounter_analytics.workspace import new_run_dir

from .components import written
from .words import WORD

WINDOW = 50
# Words in a minimiser. Fewer would often be shared by chance, more would cut the runs short.
SEED = 8
# Most windows in a run: their marks fill one 64-bit integer.
RUN = 60
# A minimiser of more documents than this has its windows compared one by one.
CROWD = 10_000
# Bytes of text hashed at a time.
CHUNK = 4_000_000

_RUNS = "array<struct<key:long,start:int,windows:int>>"


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class WordHashes:
    """64-bit hashes of all words in a buffer of UTF-8 texts, without a loop over words."""

    BASE = 0x5851F42D4C957F2D

    def __init__(self) -> None:
        self.separator = np.zeros(256, bool)
        self.separator[[0x20, *range(0x09, 0x0E)]] = True
        self.code = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words, and for each text the number of its first word (one more at the end)."""
        if len(data) > len(self.up):
            self.up = _powers(self.BASE, len(data))
            self.down = _powers(pow(self.BASE, -1, 1 << 64), len(data))
        word = ~self.separator[data]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        begins = offsets[:-1][offsets[:-1] < offsets[1:]]
        first[begins] = word[begins]
        last[begins[1:] - 1] = word[begins[1:] - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        values = self.code[data] * self.up[: len(data)]
        sums = np.cumsum(values, dtype=np.uint64)
        hashes = _mixed((sums[ends] - sums[starts] + values[starts]) * self.down[starts])
        return hashes, np.searchsorted(starts, offsets)


def window_runs(hashes: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one minimiser: text number, key, first word, windows."""
    seed = min(SEED, window)
    least, width = hashes, 1
    while width < seed:  # hashes of sequences of `seed` words
        step = min(width, seed - width)
        least = _mixed(least[:-step] * np.uint64(0xBF58476D1CE4E5B9) + least[step:])
        width += step
    places, width = window - seed + 1, 1
    while width < places:  # the least of them in each window
        step = min(width, places - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), np.maximum(counts - window + 1, 0))
    empty = np.zeros(0, np.int64)
    if not len(text):
        return empty, empty, empty, empty
    ends = np.cumsum(np.maximum(counts - window + 1, 0))
    start = np.arange(len(text)) - np.repeat(ends - np.maximum(counts - window + 1, 0), np.maximum(counts - window + 1, 0))
    key = least[bounds[:-1][text] + start].view(np.int64)
    new = np.ones(len(text), bool)
    new[1:] = (key[1:] != key[:-1]) | (start[1:] == 0)
    begin = np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
    new |= (np.arange(len(text)) - begin) % RUN == 0
    at = np.flatnonzero(new)
    return text[at], key[at], start[at], np.diff(np.append(at, len(text)))


def _with_runs(window: int):
    """Arrow batches of (doc_id, text_key, digest, text) with the text replaced by its runs."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            low = 0
            while low < len(texts):
                high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + CHUNK, "right")) - 1)
                data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[low] : offsets[high]]
                text, key, start, windows = (
                    window_runs(*words.of(data, offsets[low : high + 1] - offsets[low]), window)
                    if len(data)
                    else [np.zeros(0, np.int64)] * 4
                )
                runs = pa.StructArray.from_arrays(
                    [pa.array(key), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))],
                    ["key", "start", "windows"],
                )
                places = np.searchsorted(text, np.arange(high - low + 1)).astype(np.int32)
                kept = [batch.column(c).slice(low, high - low) for c in ("doc_id", "text_key", "digest")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.ListArray.from_arrays(pa.array(places), runs)], ["doc_id", "text_key", "digest", "runs"]
                )
                low = high

    return find


def _packed(window: int):
    """Arrow batches of (doc_id, text_key, text, runs) as one packed string for each run."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text_key", pa.int64()), ("key", pa.int64()), ("start", pa.int32()), ("words", pa.string())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(WORD).findall
        for batch in batches:
            for row in range(batch.num_rows):
                doc, text_key, text, runs = (batch.column(c)[row].as_py() for c in ("doc_id", "text_key", "text", "runs"))
                words = find(text)
                rows = [
                    (doc, text_key, r["key"], r["start"], " ".join(words[r["start"] : r["start"] + r["windows"] + window - 1]))
                    for r in runs
                ]
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return pack


def _single_windows(packed: DataFrame, window: int) -> DataFrame:
    """Each window of the packed runs, as its place in the run and the digest of its words."""
    kept = [c for c in packed.columns if c != "words"]
    one = F.explode(
        F.transform(
            F.sequence(F.lit(0), F.size("list") - window),
            lambda i: F.struct(i.alias("place"), F.unhex(F.md5(F.array_join(F.slice("list", i + 1, window), " "))).alias("digest")),
        )
    )
    split = packed.select(*kept, F.split("words", " ").alias("list"))
    return split.select(*kept, one.alias("window")).select(*kept, "window.place", "window.digest")


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _marks_in_buckets(packed: DataFrame, window: int) -> DataFrame:
    """``doc_id, text_key, start, bits``: the windows of each run that an earlier document holds."""
    windows = _single_windows(packed.repartition("key"), window)
    first = F.min("doc_id").over(Window.partitionBy("key", "digest"))
    repeated = windows.withColumn("first", first).where("doc_id > first")
    marks = repeated.groupBy("key", "doc_id", "text_key", "start").agg(F.bit_or(_bit(F.col("place"))).alias("bits"))
    return marks.drop("key")


def _marks_of_crowds(packed: DataFrame, window: int) -> DataFrame:
    """The same for minimisers of very many documents, where most runs are equal.

    A run's first holder keeps the windows that no earlier run has; all later holders lose the whole run.
    """
    named = packed.withColumn("run", F.unhex(F.md5("words")))
    runs = named.groupBy("run").agg(F.min("doc_id").alias("holder"), F.first("words").alias("words"))
    windows = _single_windows(runs, window)
    firsts = windows.groupBy("digest").agg(F.min("holder").alias("first"))
    older = windows.join(firsts, "digest").where("holder > first")
    older = older.groupBy("run").agg(F.bit_or(_bit(F.col("place"))).alias("bits"))
    judged = named.join(runs.select("run", "holder").join(older, "run", "left"), "run")
    whole = _bit(F.size(F.split("words", " ")) - window + 1) - 1
    bits = F.when(F.col("doc_id") > F.col("holder"), whole).otherwise(F.col("bits")).alias("bits")
    return judged.select("doc_id", "text_key", "start", bits).where("bits is not null")


def _without_passages(window: int):
    """Arrow batches of (doc_id, text, marks, copy) as the words kept and their numbers."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(WORD).findall
        for batch in batches:
            docs, totals, removed, kept = [], [], [], []
            columns = (batch.column(c) for c in ("doc_id", "text", "marks", "copy"))
            for doc, text, marks, copy in zip(*columns):
                words = find(text.as_py())
                gone = np.zeros(len(words) + 1, np.int32)
                if copy.as_py() and len(words) >= window:
                    gone[0] = 1
                for mark in marks.as_py() or ():
                    places = mark["start"] + np.flatnonzero([mark["bits"] >> i & 1 for i in range(RUN)])
                    gone[places] += 1
                    gone[places + window] -= 1
                docs.append(doc.as_py())
                totals.append(len(words))
                covered = np.cumsum(gone[:-1]) > 0
                removed.append(int(covered.sum()))
                kept.append(" ".join([w for w, c in zip(words, covered.tolist()) if not c] if removed[-1] else words))
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return remove


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, crowd: int = CROWD) -> DataFrame:
    """Documents without the passages that a document with a smaller doc_id holds.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by single
    spaces. ``documents`` needs doc_id and text; other columns are ignored. A null text has no words.
    Texts shorter than a window are kept whole, as is the first document of equal ones. Rows of one
    doc_id are judged separately and never against each other. An empty table gives no rows.
    """
    folder = new_run_dir(documents.sparkSession, "passages")
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    found = texts.withColumn("digest", F.unhex(F.sha2("text", 256))).select("doc_id", "text_key", "digest", "text")
    runs = written(
        found.mapInArrow(_with_runs(window), f"doc_id long, text_key long, digest binary, runs {_RUNS}"), f"{folder}/runs"
    )
    firsts = runs.groupBy("digest").agg(F.min("doc_id").alias("first"))
    judged = runs.join(firsts, "digest")
    copies = judged.where("doc_id > first").select("doc_id", "text_key").distinct()

    single = judged.where("doc_id = first").select("doc_id", "text_key", F.inline("runs"))
    holders = single.groupBy("key").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.count("*") > crowd).alias("crowded")
    )
    shared = written(single.join(holders.where("low < high").select("key", "crowded"), "key"), f"{folder}/shared")
    by_text = texts.repartition("doc_id", "text_key")

    def packed(crowded: Column) -> DataFrame:
        wanted = shared.where(crowded).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("key", "start", "windows")).alias("runs"))
        rows = by_text.join(wanted, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "runs")
        return rows.mapInArrow(_packed(window), "doc_id long, text_key long, key long, start int, words string")

    marks = _marks_in_buckets(packed(~F.col("crowded")), window).union(_marks_of_crowds(packed(F.col("crowded")), window))
    by_document = marks.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "bits")).alias("marks"))
    copied = copies.withColumn("copy", F.lit(True))
    result = by_text.join(by_document, ["doc_id", "text_key"], "left").join(copied, ["doc_id", "text_key"], "left")
    return result.select("doc_id", "text", "marks", "copy").mapInArrow(
        _without_passages(window), "doc_id long, n_words long, n_removed long, kept string"
    )


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take passages of 50 words that earlier documents hold out of the documents table; digests of what is left."""
    left = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
