"""Ranked search returns the documents with the highest exact scores."""

import random
from collections import Counter

from encounter_analytics.llm import ranked_search as search


def expected(documents, queries, k):
    """Every document scored for every query."""
    counts = [(doc, Counter(search.terms_of((text or "").encode()))) for doc, text in documents]
    filled, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    found = set()
    for item, text in queries:
        scores = []
        for doc, c in counts:
            norm = search.length_norm(sum(c.values()), filled, total)
            terms = set(search.terms_of((text or "").encode()))
            score = sum(search.term_weight(filled, holders[t]) * search.impact(c[t], norm) for t in terms if t in c)
            scores += [(-score, doc)] if score else []
        found |= {(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])}
    return found


def test_terms():
    assert search.terms_of("Ab-c1 É_é x\n2".encode()) == ["ab".encode(), b"c1", "É".encode(), "é x".encode(), b"2"]


def test_search_equals_scoring_everything(spark):
    # Made-up texts over a small vocabulary, with ties, repeated rows, empty texts and a very long one.
    draw = random.Random(5)
    documents = [(i, " ".join(draw.choices("abcdefghij", k=draw.randint(0, 30)))) for i in range(300)]
    documents += [(400, None), (401, "..."), (402, "a " * 50_000), (403, "zz a b"), (404, "zz a b")]
    queries = [(1, "a B c"), (2, "zz"), (3, None), (4, "unknown words"), (5, "j j j i!"), (6, "a b c d e f g h i j zz")]
    docs = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 rank", "2 score").repartition(7)
    items = spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "0 doc_id")
    # Sketches of three coordinates collide all the time; batches of four queries need two passes.
    for width, batch in ((search.WIDTH, 1000), (3, 4)):
        got = search.ranked_search(docs, items, k=5, width=width, batch=batch)
        assert {tuple(r) for r in got.collect()} == expected(documents, queries, 5)
    assert search.ranked_search(docs.where("false"), items).count() == 0
    assert search.ranked_search(docs, items.where("false")).count() == 0
