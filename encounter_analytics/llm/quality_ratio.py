"""Quality filter: how much more a document resembles trusted text than the raw corpus.

Words and pairs of neighbouring words are hashed into a fixed number of buckets. Two multinomials over the
buckets are counted, one over trusted documents and one over the whole corpus. A document's
score is the mean log ratio of the two over its n-grams, so length does not matter, and
every document is judged by the same fixed threshold. Plain rules (too short, too
repetitive) come first.

Everything runs as native column expressions. The only data that passes through the
driver is the ratio table, one number per bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encounter_analytics.workspace import new_run_dir

from .components import written
from .words import WORD, double_array, let, plain_spaces, words_of

BUCKETS = 1 << 16
THRESHOLD = -0.1
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = r"[#*$%&|<>]+"


def word_hashes(text: Column) -> Column:
    """The 64-bit hash of every word; n-grams are then hashed from these instead of from text."""
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def pair_hashes(words: Column) -> Column:
    """A hash for every word with its successor; the last word is paired with none."""
    return F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds at least twice.

    ``words`` are word hashes, and windows are compared by 64-bit hashes of three of them. A text
    without a repeated window never reaches the sort that locates the repeats.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.coalesce(F.least(F.lit(3), F.get(places, i + 1) - p), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(ordered: Column) -> Column:
        same = F.filter(
            ordered,
            lambda e, i: F.coalesce(e["h"] == F.get(ordered, i - 1)["h"], F.lit(False))
            | F.coalesce(e["h"] == F.get(ordered, i + 1)["h"], F.lit(False)),
        )
        return let(F.sort_array(F.transform(same, lambda e: e["at"])), covered)

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(ordered, repeats))

    return let(windows, count).cast("long")


def trusted_ids(labels: DataFrame) -> DataFrame:
    """``doc_id`` of all documents labelled good and not toxic."""
    good = (F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0) & F.col("doc_id").isNotNull()
    return labels.where(good).select("doc_id").distinct()


def id_bitmaps(ids: DataFrame) -> DataFrame:
    """The set of doc_ids as one bitmap for every range of 32,768 ids: ``range`` and ``bits``.

    With one bit for an id, Spark can broadcast the set up to some eighty million documents; only
    beyond that a join with it has to shuffle their texts.
    """
    return ids.groupBy(F.bitmap_bucket_number("doc_id").alias("range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("doc_id")).alias("bits")
    )


def has_bit(bits: Column, doc_id: Column) -> Column:
    """1 if the bitmap of the document's range has its bit, else 0."""
    place = F.bitmap_bit_position(doc_id)
    byte = F.conv(F.hex(F.substring(bits, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (place % 8).cast("int")).cast("int"), F.lit(0))


def bucket_log_ratios(documents: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Log of trusted over raw probability for every bucket, from one pass over all documents.

    ``trusted`` holds the distinct ids of the trusted documents. Their counts are smoothed towards the raw
    distribution, so a bucket that trusted text says little about counts for little. Without trusted
    text every ratio is 0.
    """
    ranged = documents.select("doc_id", "text", F.bitmap_bucket_number("doc_id").alias("range"))
    # As a written table its size is known when the join is planned, so texts are not shuffled in advance.
    bitmaps = written(id_bitmaps(trusted), f"{new_run_dir(documents.sparkSession, 'trusted')}/bitmaps")
    marked = ranged.join(bitmaps, "range", "left")
    counts = (
        marked.select(has_bit(F.col("bits"), F.col("doc_id")).alias("trusted"), word_hashes(F.col("text")).alias("words"))
        .select("trusted", F.explode(F.concat("words", pair_hashes(F.col("words")))).alias("ngram"))
        .groupBy(F.pmod("ngram", F.lit(buckets)).alias("bucket"))
        .agg(F.count("*").alias("raw"), F.sum("trusted").alias("good"))
        .collect()
    )
    all_raw, all_good = sum(r["raw"] for r in counts), sum(r["good"] for r in counts)
    ratios = [0.0] * buckets
    for r in counts:
        p_raw = r["raw"] / all_raw
        ratios[r["bucket"]] = math.log((r["good"] + buckets * p_raw) / (all_good + buckets) / p_raw)
    return ratios


def judge_quality(
    documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, buckets: int = BUCKETS
) -> DataFrame:
    """One row per document: the rule counts, ``base_failed``, the ``score`` and ``kept``.

    ``documents`` needs doc_id and text, ``labels`` doc_id, quality and toxic; other columns are
    ignored. A null or empty text has no words and fails the base rules. An empty table gives
    an empty result. Repeated rows are each judged. ``score`` is null for a text without words.
    """
    ratios = double_array(bucket_log_ratios(documents, trusted_ids(labels), buckets))
    words, text = F.col("words"), F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def ratio(ngram: Column) -> Column:
        return F.get(ratios, F.pmod(ngram, F.lit(buckets)))

    both = F.transform(words, lambda w, i: ratio(w) + ratio(F.xxhash64(w, F.get(words, i + 1))))
    score = F.aggregate(both, F.lit(0.0), lambda total, r: total + r) / (2 * F.size(words))
    counted = documents.select("doc_id", "text", word_hashes(F.col("text")).alias("words")).select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.replace(plain_spaces(text), F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        F.when(F.size(words) > 0, score).alias("score"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return counted.withColumn("base_failed", failed).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("score") >= threshold)).alias("kept"),
        "score",
    )


def run_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document of the documents table against the documents labelled as good."""
    return judge_quality(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet")
    )
