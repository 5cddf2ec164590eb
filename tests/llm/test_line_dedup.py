"""Fuzzy line dedup on made-up lines, against brute force over all pairs."""

import random

import pytest

from encounter_analytics.llm import line_dedup


def shingles(line):
    return {line[i : i + 5] for i in range(max(1, len(line) - 4))}


def similar(a, b):
    a, b = shingles(a), shingles(b)
    return 100 * len(a & b) >= 80 * len(a | b)


def line_of(rng, size, spaced):
    letters = "abcdefghijklmnopqrstuvwxyz"
    text = "".join(rng.choices(letters, k=size))
    return "".join(" " if spaced and i % 7 == 6 else c for i, c in enumerate(text))


@pytest.mark.parametrize("spaced", [True, False])
@pytest.mark.parametrize("size", [20, 60, 95, 300])
def test_most_similar_pairs_are_found(spark, size, spaced):
    rng, texts, expected = random.Random(size), [], set()
    while len(expected) < 200:
        line = line_of(rng, size, spaced)
        copy = list(line)
        for _ in range(rng.randint(1, max(1, size // 45))):
            copy[rng.randrange(size)] = "#"
        if similar(line, "".join(copy)):
            expected.add(len(texts) + 1)
            texts += [line, "".join(copy)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id for r in line_dedup.repeated_lines(docs).collect()}
    assert found <= expected and len(found) >= 0.9 * len(expected)


def test_empty_table_null_texts_and_repeated_rows(spark):
    schema = "doc_id long, text string, line string, key int"
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, "said once here", "x", 1), (1, "said once here", "x", 1), (2, None, None, None), (3, "", "y", 2)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, schema))
    assert sorted(got.collect()) == sorted(map(tuple, rows))


@pytest.mark.parametrize("block", [20, 500])
def test_lines_of_one_band_meet_as_text(spark, monkeypatch, block):
    monkeypatch.setattr(line_dedup, "BLOCK", block)
    # Made-up copies of two unlike lines, each with a number of its own, that all share a band.
    lines = [f"{text} {i:03d}" for text in ("the quick brown fox jumps over the lazy dog", "pack my box with five dozen jugs") for i in range(40)]
    texts = spark.createDataFrame(list(enumerate(lines)), "key long, line string")
    members = texts.selectExpr("7L as band", "key", "-1L as low")
    roots = spark.createDataFrame([], "node long, root long")
    links = line_dedup.other_links(members, texts, roots, 80)
    expected = {(a, b) for b in range(80) for a in range(b) if similar(lines[a], lines[b])}
    assert {(r.a, r.b) for r in links.collect()} == expected
    # Shingle sets are many times as large as their lines, so no shuffle may carry them.
    plan = links._jdf.queryExecution().optimizedPlan().toString().split("\n")
    shuffled = [plan[i + 1] for i, step in enumerate(plan) if "RepartitionByExpression" in step]
    assert len(shuffled) == 2 and not any("shingles" in step for step in shuffled)


@pytest.mark.parametrize("block", [20, 500])
def test_copies_of_one_band_need_few_links(spark, monkeypatch, block):
    monkeypatch.setattr(line_dedup, "BLOCK", block)
    # Made-up copies of two unlike lines, none of which is like the line of lowest key in their band.
    lines = [f"{text} {i:03d}" for text in ("the quick brown fox jumps over the lazy dog", "pack my box with five dozen jugs") for i in range(60)]
    texts = spark.createDataFrame(list(enumerate(lines)), "key long, line string")
    members = texts.selectExpr("7L as band", "key", "-1L as low")
    apart = line_dedup.unconnected(members, spark.createDataFrame([], "node long, root long")).cache()
    found = line_dedup.pivot_links(apart, texts, 80).cache()
    pivots = {r.key for r in apart.collect() if r.rank <= line_dedup.PIVOTS}
    expected = {frozenset((a, b)) for a in pivots for b in range(120) if a != b and similar(lines[a], lines[b])}
    assert {frozenset((r.a, r.b)) for r in found.collect()} == expected and len(expected) < 120 * line_dedup.PIVOTS
    # Every copy is connected with the others of its line by now, so none is left to be compared in pairs.
    roots = line_dedup.connected_components(found)
    groups = {}
    for r in roots.collect():
        groups.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(60)), list(range(60, 120))]
    assert line_dedup.other_links(members, texts, roots, 80).isEmpty()
