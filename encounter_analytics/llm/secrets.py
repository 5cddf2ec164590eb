"""Secret scan: key assignments, access keys, hex runs, and strings of high entropy.

Three patterns find the usual shapes. Beyond them, every long token is a candidate: a window
slides over it, the counts of the characters in the window are updated as one enters and one
leaves, and the highest Shannon entropy of any window is held against the limit for the
token's character class. Tokens that an allow-list pattern matches are left alone.

Everything runs as native column expressions, on whole texts and without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import double_array, let

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run of 18 (or 16) and more is the same as a whole run that is long enough.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
MIN_ASSIGNED = 12

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Least entropy, in bits a character, of a 20-character window. Random tokens reach these, words do not.
MIN_HEX_ENTROPY = 3.0
MIN_MIXED_ENTROPY = 3.9
MIN_LETTER_ENTROPY = 4.05
# UUIDs, alphabets in order, placeholders, and plain numbers or dates.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"(?i)0123456789|abcdefghij|example|placeholder|xxxx",
    r"^[0-9+/_=-]+$",
)
REDACTED = "[secret]"


def located(text: Column, pattern: str) -> Column:
    """``struct(start, end, found)`` of every match, leftmost first and without overlap.

    Offsets count code points from 0; ``end`` is exclusive. The texts between matches give the
    offsets. Texts without a match cost one search.
    """
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def place(both: Column) -> Column:
        def step(done: Column, pair: Column) -> Column:
            start = done["at"] + pair["gap"]
            end = start + F.char_length(pair["found"])
            span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        pairs = F.transform(
            both["matches"],
            lambda m, i: F.struct(F.char_length(F.get(both["gaps"], i)).alias("gap"), m.alias("found")),
        )
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda done: done["spans"])

    both = F.struct(matches.alias("matches"), gaps.alias("gaps"))
    return F.when(text.rlike(pattern), let(both, place)).otherwise(empty)


def peak_entropy(token: Column) -> Column:
    """The highest Shannon entropy of any window of the token, in bits a character.

    The sum of c * log2(c) over the window's character counts changes only by the character that
    enters and the one that leaves.
    """
    weight = double_array([0.0, *(c * math.log2(c) for c in range(1, WINDOW + 2))])
    symbols = F.transform(
        F.slice(F.split(token, ""), 1, F.char_length(token)), lambda c: F.instr(F.lit(ALPHABET), c) - 1
    )

    def slide(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            enters, leaves = F.get(codes, i), F.when(i >= WINDOW, F.get(codes, i - WINDOW)).otherwise(F.lit(-1))
            old = F.get(state["counts"], leaves)
            fewer = F.when(leaves >= 0, F.get(weight, old) - F.get(weight, old - 1)).otherwise(F.lit(0.0))
            new = F.get(state["counts"], enters) - F.when(enters == leaves, 1).otherwise(0)
            total = state["total"] - fewer + F.get(weight, new + 1) - F.get(weight, new)
            counts = F.transform(
                state["counts"],
                lambda c, k: c + F.when(k == enters, 1).otherwise(0) - F.when(k == leaves, 1).otherwise(0),
            )
            entropy = F.when(i >= WINDOW - 1, F.lit(math.log2(WINDOW)) - total / WINDOW).otherwise(F.lit(0.0))
            return F.struct(
                counts.alias("counts"), total.alias("total"), F.greatest(state["peak"], entropy).alias("peak")
            )

        start = F.struct(
            F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("peak")
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda state: state["peak"])

    return let(symbols, slide)


def looks_random(token: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Whether a token's peak entropy reaches its character class's limit and nothing allows it."""
    limit = (
        F.when(token.rlike(r"^[0-9a-fA-F]+$"), MIN_HEX_ENTROPY)
        .when(token.rlike(r"[0-9]"), MIN_MIXED_ENTROPY)
        .otherwise(MIN_LETTER_ENTROPY)
    )
    known = F.lit(False)
    for pattern in allowed:
        known = known | token.rlike(pattern)
    return F.when(known, F.lit(False)).otherwise(peak_entropy(token) >= limit)


def find_secrets(documents: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the columns named in ``keep``, and ``spans``: all spans by start, then kind.

    A span is ``struct(start, kind, end)``; ``kind`` is a position in ``KINDS``. High-entropy spans
    that touch one of the three patterns' spans are left out. A null text has none. Each row is
    scanned by itself, so repeated rows repeat their spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def as_kind(spans: Column, kind: int) -> Column:
        return F.transform(
            spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"))
        )

    assigned = F.filter(
        located(text, ASSIGN),
        lambda s: F.char_length(F.regexp_extract(s["found"], ASSIGN, 1)) >= MIN_ASSIGNED,
    )
    base = F.concat(as_kind(assigned, 0), as_kind(located(text, ACCESS), 1), as_kind(located(text, HEX), 2))

    def with_entropy(base: Column) -> Column:
        more = F.filter(
            located(text, CANDIDATE),
            lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
            & looks_random(s["found"]),
        )
        return F.array_sort(F.concat(base, as_kind(more, 3)))

    return documents.select("doc_id", *keep, let(base, with_entropy).alias("spans"))


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by a fixed mark.

    Overlapping spans share one mark. A null text stays null.
    """
    text = F.col("text")

    def cut(state: Column, span: Column) -> Column:
        piece = F.concat(state["done"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(REDACTED))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], piece).otherwise(state["done"]).alias("done"),
        )

    def rest(state: Column) -> Column:
        return F.concat(state["done"], F.substring(text, state["at"] + 1, F.char_length(text)))

    names = documents.columns
    found = find_secrets(documents.select("doc_id", "text", F.struct(*names).alias("row")), "text", "row")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    clean = F.when(F.size("spans") == 0, text).otherwise(F.aggregate("spans", start, cut, rest))
    return found.select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in names])


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts per kind, a hash over the pattern spans, and all spans written as ``kind:start:end``."""
    names = F.array(*map(F.lit, KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
        )

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document of the documents table holds secrets."""
    return secret_digest(find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet")))
