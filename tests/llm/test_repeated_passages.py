"""Passages that earlier documents hold are found word for word."""

import re

import pytest
from pyspark.sql import functions as F

from encounter_analytics.llm import repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(documents, window):
    """The same rule over all windows, without buckets."""
    words = {doc: WORD.findall(text or "") for doc, text in documents}
    first = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - window + 1):
            first.setdefault(tuple(words[doc][i : i + window]), doc)
    result = {}
    for doc, own in words.items():
        gone = {j for i in range(len(own) - window + 1) if first[tuple(own[i : i + window])] < doc for j in range(i, i + window)}
        result[doc] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return result


@pytest.mark.parametrize("crowd", [1, 10_000])
def test_passages_equal_brute_force(spark, crowd):
    # Made-up texts: shared passages of around the window's length, copies, repetition, and odd white space.
    passage = [f"p{i}" for i in range(23)]
    texts = [" ".join([f"a{i}" for i in range(9)] + passage), " ".join(passage[:10]), " ".join(passage[:9]), None, "", " \n\t"]
    texts += [" ".join([*passage[3:], "Ä", *passage[:12], "x"]), "\x0b".join(passage) + "\n", "same " * 300, "same " * 90]
    texts += [texts[0], texts[0], "é " * 40, " ".join(["new", *passage, "end"]), "  ".join(["other", *passage])]
    documents = [(3 * i % 17, text) for i, text in enumerate(texts)]
    table = spark.createDataFrame(documents, "doc_id long, text string").withColumns({"key": F.lit("x"), "runs": F.lit(1)})
    got = repeated_passages.remove_repeated_passages(table, window=10, crowd=crowd)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == expected(documents, 10)


def test_rows_of_one_document_are_not_held_against_each_other(spark):
    text = " ".join(f"w{i}" for i in range(30))
    table = spark.createDataFrame([(1, text), (1, text), (1, "start " + text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_words, r.n_removed) for r in repeated_passages.remove_repeated_passages(table, window=10).collect())
    assert got == [(1, 30, 0), (1, 30, 0), (1, 31, 0), (2, 30, 30)]
    assert repeated_passages.remove_repeated_passages(table.where("false")).count() == 0
