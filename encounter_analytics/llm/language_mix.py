"""Language identification for documents that may mix languages.

A document is modelled as a mixture: each of its letter trigrams was drawn from one of the known
languages. Expectation-maximisation estimates the share of each language, and a penalised
likelihood (as in the Bayesian information criterion) decides how many languages the document
really has. The trigram models are counted on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 10_000
BUCKETS = 1 << 15
UNKNOWN = "und"
HAS_LETTER = r"\p{L}"
MOST_LANGUAGES = 4
# Neighbouring trigrams overlap, so they count as fewer independent observations.
DEPENDENCE = 3.0

PREDICTION = "lang_pred string, score double, languages array<string>, shares array<double>"

# ASCII that is not a letter becomes a space; bytes of other scripts and accented letters stay.
LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint32)


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of the whole lower-cased text in UTF-8: the buckets that occur and how often."""
    codes = LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)]
    mixed = (codes[:-2] * np.uint32(0x10000) + codes[1:-1] * np.uint32(0x100) + codes[2:]) * np.uint32(2654435761)
    counts = np.bincount(mixed >> np.uint32(17), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(float)


def count_languages(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigram counts of one task's labelled documents, by language."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            found, counts = trigram_counts(text)
            totals.setdefault(lang, np.zeros(BUCKETS))[found] += counts
    for lang, counts in totals.items():
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "bucket": found, "n": counts[found].astype(int)})


class LanguageModels:
    """Trigram probabilities of the known languages, one row each."""

    def __init__(self, counts: dict[str, np.ndarray]) -> None:
        self.languages = sorted(counts)
        rows = np.array([counts[lang] for lang in self.languages]).reshape(len(counts), BUCKETS)
        smooth = rows + 0.5
        self.probabilities = smooth / smooth.sum(axis=1, keepdims=True)

    def predict(self, text: str) -> tuple[str, float, list[str], list[float]]:
        """The main language, its share, and all languages found with their shares, largest first."""
        found, counts = trigram_counts(text)
        likelihood, total = self.probabilities[:, found], counts.sum()
        shares, _ = mixture(likelihood, counts, total)
        order = np.argsort(-shares, kind="stable")
        best = None
        for k in range(1, min(MOST_LANGUAGES, len(order)) + 1):
            chosen = order[:k]
            part, fit = mixture(likelihood[chosen], counts, total)
            cost = -2 * fit / DEPENDENCE + (k - 1) * np.log(total)
            if best is not None and cost >= best[0]:
                break
            best = cost, chosen, part
        _, chosen, part = best
        ranked = sorted(zip(-part, chosen))
        names = [self.languages[i] for _, i in ranked]
        return names[0], min(1.0, float(-ranked[0][0])), names, [float(-s) for s, _ in ranked]


def mixture(likelihood: np.ndarray, counts: np.ndarray, total: float) -> tuple[np.ndarray, float]:
    """Shares of the languages by expectation-maximisation, and the log likelihood they reach."""
    shares = np.full(len(likelihood), 1 / len(likelihood))
    for _ in range(50 if len(likelihood) > 1 else 0):
        updated = shares * (likelihood @ (counts / (shares @ likelihood))) / total
        moved = np.abs(updated - shares).max()
        shares = updated
        if moved < 1e-3:
            break
    return shares, float(counts @ np.log(shares @ likelihood))


def learn_languages(labelled: DataFrame, most: int = SAMPLE_DOCUMENTS) -> LanguageModels:
    """Trigram models from the text and lang of at most ``most`` labelled documents.

    All languages have an equal part in the sample, as far as they have documents, so a rare one is learned
    from a large table too. Within a language, documents are chosen by a hash.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(HAS_LETTER))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ranked = usable.select("doc_id", "lang").distinct().withColumn("turn", turn).where(F.col("turn") <= most)
    chosen = ranked.orderBy("turn", F.xxhash64("doc_id"), "doc_id", "lang").limit(most).select("doc_id", "lang")
    rows = usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
    counted = rows.select("lang", "text").mapInPandas(count_languages, "lang string, bucket int, n long")
    counts: dict[str, np.ndarray] = {}
    for r in counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect():
        counts.setdefault(r["lang"], np.zeros(BUCKETS))[r["bucket"]] = r["n"]
    return LanguageModels(counts)


def predict_language(text: Column, models: LanguageModels) -> Column:
    """``struct(lang_pred, score, languages, shares)`` of a whole text.

    ``score`` is the share of the main language. A null text, one without letters, or any text while
    no language is known gives ``und`` with score 0 and no languages.
    """

    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = [models.predict(t) if t else (UNKNOWN, 0.0, [], []) for t in texts]
        return pd.DataFrame(rows, columns=["lang_pred", "score", "languages", "shares"])

    known = text.rlike(HAS_LETTER) if models.languages else F.lit(False)
    return predict(F.when(known, text).otherwise(""))


def held_out() -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def run_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; the models never see a held-out document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    models = learn_languages(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), predict_language(F.col("text"), models).alias("p"))
    return found.select("doc_id", "held_out", "p.*")
