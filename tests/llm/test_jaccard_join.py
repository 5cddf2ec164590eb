"""Near duplicates against a brute-force join, with large cells and Voronoi regions."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from encounter_analytics.llm import jaccard_join
from encounter_analytics.llm.shingle_sets import shingle_sets


def near_copies(rng, groups, copies, length, changes):
    """Made-up texts: groups of copies of one text, each with some words changed, behind one common passage."""
    passage = [f"shared{i}" for i in range(30)]
    for g in range(groups):
        base = [f"w{rng.randrange(3000)}" for _ in range(length)]
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randrange(changes)):
                copy[rng.randrange(length)] = f"new{rng.randrange(50)}"
            yield " ".join(passage + copy)


def components(texts, words, percent):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("words, percent, block", [(3, 90, 1000), (5, 80, 1000), (5, 80, 10)])
def test_equal_to_brute_force(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rng = random.Random(words)
    texts = [None, "", " \n", "one", "One", "one two", *near_copies(rng, 5, 40, 150, 9), *near_copies(rng, 20, 4, 12, 2)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-3:], "doc_id long, text string, point string, region string")
    got = jaccard_join.near_duplicates(docs, words, percent).distinct().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(texts, words, percent)


def test_shingle_sets_of_texts_in_one_block():
    texts = ["a b c", "c", "", None, "A\tb\nc ", " a b", "ab c a b c a b c", "é è é", "c b a", "x " * 100_000 + "y"]
    expected = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for t in texts]
    found, n_words = [], []
    # Texts next to each other share no word and no shingle, wherever an array begins.
    for hashes, bounds, n in shingle_sets(pa.array(["before", *texts]).slice(1), 3):
        found += [set(hashes[a:b].tolist()) for a, b in itertools.pairwise(bounds)]
        n_words += n.tolist()
    assert n_words == [len((t or "").split()) for t in texts]
    for (a, one), (b, two) in itertools.product(zip(expected, found), repeat=2):
        assert len(a) == len(one) and len(a & b) == len(one & two)


def test_empty_table(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_voronoi_regions_keep_close_points_together():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, (12, 16), dtype="uint64")
    points = np.repeat(centres, 60, axis=0)
    for row in points:
        for bit in rng.integers(0, 1024, 12):
            row[bit // 64] ^= np.uint64(1) << np.uint64(bit % 64)
    regions = jaccard_join.voronoi_regions(points, np.arange(len(points)), 25)
    assert len(regions) > 1
    together = np.zeros((len(points), len(points)), dtype=bool)
    for region in regions:
        together[np.ix_(region, region)] = True
    close = np.stack([jaccard_join.apart(points, p) for p in points]) <= 25
    assert close.sum() > len(points) and together[close].all()
