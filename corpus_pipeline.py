"""Clean a table of documents and pack it into training sequences.

Five stages run in order. Each reads what the one before it has written, so a lost executor or a
stopped job costs at most one stage:

1. language identification: documents without a recognisable main language go
2. line dedup: lines that repeat an earlier line, exactly or nearly, go
3. near duplicates: one document of each group stays
4. secret scan: secrets are replaced by a mark
5. packing: a plan that fills fixed-length sequences

``run(spark, tables_dir)`` returns the packing plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encounter_analytics.llm import jaccard_join, language_mix, line_dedup, packing, secrets
from encounter_analytics.llm.words import words_of
from encounter_analytics.workspace import new_run_dir

# The least share of a text that its main language must have.
MIN_MAIN_SHARE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or without a main language; fill in missing ``lang`` values."""
    models = language_mix.learn_languages(docs.where(~language_mix.held_out()))
    judged = docs.select(
        F.struct(*docs.columns).alias("doc"), language_mix.predict_language(F.col("text"), models).alias("found")
    )
    known = judged.where((F.col("found.lang_pred") != language_mix.UNKNOWN) & (F.col("found.score") >= MIN_MAIN_SHARE))
    lang = F.coalesce("doc.lang", "found.lang_pred").alias("lang")
    return known.select(*(lang if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first of all lines that say the same; null texts and texts without words stay."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; null and empty texts are no duplicates."""
    groups = jaccard_join.near_duplicates(docs, words=5, percent=80)
    return docs.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; null texts stay null."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The packing plan of all documents that are left.

    They hold no near duplicates any more, so only documents of one source are kept apart. A
    document without words is listed without a sequence.
    """
    return packing.pack_documents(docs, F.size(words_of(F.col("text"))), F.lit(None))


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
