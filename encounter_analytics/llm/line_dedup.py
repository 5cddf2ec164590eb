"""Fuzzy line deduplication across all documents.

Lines are the parts of a text between line ends. Each distinct line gets a MinHash signature of its
character shingles, cut into bands. Lines that agree in a band are candidates, and every candidate
is verified by the exact Jaccard similarity of all character shingles. Union-find over the links
gives groups of lines that say the same, and the first line of each group in the corpus stays.

Two lines are linked if they share a band and are similar enough, however many others share that
band. Each line of a band is first compared with one line of it, which connects nearly all groups of
copies at a cost that grows with their number only. Where a band still holds lines that nothing
connects, a few of them are compared with all others, which does the same for copies that are near
each other but not the first line. Only what is then left unconnected in a band of many lines is
compared with each other, in blocks of a bounded size.

Everything runs as DataFrame operations, and equal lines are one line throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encounter_analytics.workspace import new_run_dir

from .components import connected_components, written
from .words import WORD, let

SIMILAR_PERCENT = 80
# A band holds the first few hashes of a line's shingles from a start of its own on, going on with the smallest
# after the largest: the minimum of the hashes turned by that start. Lines with a similarity of 0.8 agree in all
# values of a band with a probability of 0.4 or so, and at least one of eight bands finds nearly all of them.
BANDS = 8
STARTS = [-(2**63) + i * (2**64 // BANDS) + 1 for i in range(BANDS)]
# So many of the lines of a band that nothing connects are first compared with all others.
PIVOTS = 8
# Lines that nothing connects are compared in pairs of blocks of about this many.
BLOCK = 500
SHINGLES = r"(?s)(?=(.{5}))"
# Signatures of prose only use the shingles that start a word, which are longer and a sixth as many. Lines
# that are short or have few words use all shingles. Similar lines may lie on either side of these bounds,
# so lines between them have both signatures.
WORD_STARTS = r"(?s)(?=(\S.{7}))\S++"
PROSE_FROM, PROSE_CERTAIN = 80, 110
CHARACTERS_A_WORD, MOST_CHARACTERS_A_WORD = 10, 16
# Values in a band of either signature; the longer shingles are rarer, so fewer tell lines apart.
KINDS = {"prose": 3, "every": 4}


def with_bands(lines: DataFrame) -> DataFrame:
    """Adds ``bands``, the bands of each line's signatures as hashes; a line of under five characters has none.

    Built in steps, so that each array is made once.
    """

    def hashes(found: Column) -> Column:
        return F.sort_array(F.array_distinct(F.transform(found, lambda s: F.xxhash64(s))))

    size, words = F.char_length("line"), F.size("starts")
    prose = (size >= PROSE_FROM) & (words * MOST_CHARACTERS_A_WORD >= size)
    certain = (size >= PROSE_CERTAIN) & (words * CHARACTERS_A_WORD >= size)
    found = lines.withColumn("starts", F.regexp_extract_all("line", F.lit(WORD_STARTS), F.lit(1)))
    found = found.withColumns({"prose": F.when(prose, F.col("starts")), "every": ~certain & (size >= 5)}).drop("starts")
    found = found.withColumn("every", F.when(F.col("every"), F.regexp_extract_all("line", F.lit(SHINGLES), F.lit(1))))
    found = found.withColumns({kind: hashes(F.col(kind)) for kind in KINDS})
    starts = F.array(*map(F.lit, STARTS))
    found = found.withColumns({f"{kind}_marked": F.sort_array(F.concat(kind, starts)) for kind in KINDS})
    found = found.withColumns({kind: F.concat(kind, F.slice(kind, 1, values)) for kind, values in KINDS.items()})

    def bands(kind: str) -> Column:
        def cut(start: Column, i: Column) -> Column:
            first = F.array_position(f"{kind}_marked", start).cast("int") - i
            return F.xxhash64(F.slice(kind, first, KINDS[kind]), F.lit(kind))

        return F.when(F.col(kind).isNotNull(), F.transform(starts, cut)).otherwise(F.array().cast("array<bigint>"))

    return found.select(*lines.columns, F.array_distinct(F.concat(*map(bands, KINDS))).alias("bands"))


def shingle_set(line: Column) -> Column:
    """Hashes of all distinct five-character shingles of a line; a shorter line is one shingle."""
    found = F.regexp_extract_all(line, F.lit(SHINGLES), F.lit(1))
    hashes = F.array_distinct(F.transform(found, lambda s: F.xxhash64(s)))
    return F.when(F.char_length(line) < 5, F.array(F.xxhash64(line))).otherwise(hashes)


def lines_of(documents: DataFrame) -> DataFrame:
    """doc_id, line_no (from 0), line and its hash ``key``, of every line that holds a word."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(WORD)).withColumn("key", F.xxhash64("line"))


def similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two shingle sets overlap in at least ``percent`` hundredths of their union."""
    possible = 100 * F.least(F.size(a), F.size(b)) >= percent * F.greatest(F.size(a), F.size(b))
    # The union is both sizes less the overlap, which is found only once this way.
    return possible & ((100 + percent) * F.size(F.array_intersect(a, b)) >= percent * (F.size(a) + F.size(b)))


def first_links(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the line of lowest key in each band and the others of that band.

    Lines travel as text, which is far smaller than their shingle sets.
    """
    pairs = members.where("key != low").select(F.col("low").alias("a"), F.col("key").alias("b")).distinct()
    both = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    sets = F.struct(shingle_set(F.col("line_a")).alias("a"), shingle_set(F.col("line_b")).alias("b"))
    return both.where(let(sets, lambda of: similar(of["a"], of["b"], percent))).select("a", "b")


def unconnected(members: DataFrame, roots: DataFrame) -> DataFrame:
    """band, key, root and ``rank`` in the band, of the lines of each band that is not connected so far.

    The line of lowest key is left out, as the others were compared with it. Ranks are in random order.
    """
    known = members.where("key != low").join(roots.withColumnRenamed("node", "key"), "key", "left")
    known = known.select("band", "key", F.coalesce("root", "key").alias("root"))
    bands = known.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most"))
    rank = F.row_number().over(Window.partitionBy("band").orderBy(F.xxhash64("key"), "key"))
    return known.join(bands.where("least < most").select("band"), "band").withColumn("rank", rank)


def pivot_links(lines: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the first few lines of each band and all others that they are not connected with.

    Lines are dealt into blocks, and the first few of their band go to each. ``lines`` are those of ``unconnected``.
    """
    dealt = lines.withColumn("block", F.floor(F.col("rank") / BLOCK).cast("int")).join(texts, "key")
    sizes = lines.groupBy("band").agg(F.floor(F.max("rank") / BLOCK).cast("int").alias("last"))
    pivots = lines.where(F.col("rank") <= PIVOTS).join(sizes, "band").join(texts, "key")
    pivots = pivots.withColumn("block", F.explode(F.sequence(F.lit(0), "last")))

    def side(rows: DataFrame) -> DataFrame:
        met = rows.select("band", "block", "rank", "key", "root", "line").repartition("band", "block")
        return met.select("band", "block", "rank", "key", "root", shingle_set(F.col("line")).alias("shingles"))

    one, two = side(pivots).alias("one"), side(dealt).alias("two")
    met = F.expr("one.band = two.band and one.block = two.block and one.rank < two.rank and one.root != two.root")
    links = one.join(two, met & similar(F.col("one.shingles"), F.col("two.shingles"), percent))
    return links.select(F.col("one.key").alias("a"), F.col("two.key").alias("b")).distinct()


def other_links(members: DataFrame, texts: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between lines of one band that are not connected so far.

    Each band is dealt into blocks, and every two blocks meet in one group of bounded size. Lines travel
    as text, and their shingle sets are made where they meet.
    """
    known = members.where("key != low").join(roots.withColumnRenamed("node", "key"), "key", "left")
    known = known.select("band", "key", F.coalesce("root", "key").alias("root"))
    bands = known.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("n"))
    parts = F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")
    dealt = known.join(bands.where("least < most").select("band", parts), "band").join(texts, "key")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("key"), "parts").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))

    def side(i: Column, j: Column) -> DataFrame:
        met = dealt.select("band", i.alias("i"), j.alias("j"), "key", "root", "line").repartition("band", "i", "j")
        return met.select("band", "i", "j", "key", "root", shingle_set(F.col("line")).alias("shingles"))

    one, two = side(F.col("own"), every).alias("one"), side(every, F.col("own")).alias("two")
    met = F.expr("one.band = two.band and one.i = two.i and one.j = two.j and one.root < two.root")
    links = one.join(two, met & similar(F.col("one.shingles"), F.col("two.shingles"), percent))
    return links.select(F.col("one.key").alias("a"), F.col("two.key").alias("b")).distinct()


def repeated_lines(documents: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id`` and ``line_no`` of every line that repeats an earlier one, exactly or nearly.

    Earlier means in a document of smaller doc_id, or higher up in the same one. Lines without a word
    are never listed, and a table without lines gives no rows. Lines are told apart by 64-bit hashes.
    """
    folder = new_run_dir(documents.sparkSession, "line-dedup")
    lines, place = lines_of(documents), F.struct("doc_id", "line_no")
    signed = with_bands(lines).select("key", place.alias("place"), "bands")
    firsts = signed.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("n"), F.first("bands").alias("bands"))
    firsts = written(firsts, f"{folder}/lines")

    bands = firsts.select("key", F.explode("bands").alias("band"))
    band = Window.partitionBy("band")
    shared = bands.withColumns({"low": F.min("key").over(band), "high": F.max("key").over(band)}).where("low < high")
    members = written(shared.select("band", "key", "low"), f"{folder}/members")

    # The first occurrence of a line stands for all of them.
    wanted = firsts.join(members.select("key").distinct(), "key", "left_semi").select("first.doc_id", "first.line_no", "key")
    texts = lines.join(wanted, ["doc_id", "line_no", "key"], "left_semi").select("key", "line").dropDuplicates(["key"])
    texts = written(texts, f"{folder}/texts")
    links = written(first_links(members, texts, percent), f"{folder}/links")
    roots = connected_components(links)
    apart = written(unconnected(members, roots), f"{folder}/apart")
    more = written(pivot_links(apart, texts, percent), f"{folder}/pivot-links")
    if not more.isEmpty():
        links = links.union(more)
        roots = connected_components(links)
    # The pivots have met all lines of their band.
    left = apart.where(F.col("rank") > PIVOTS).join(members, ["band", "key"]).select("band", "key", "low")
    more = written(other_links(left, texts, roots, percent), f"{folder}/other-links")
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    grouped = firsts.select("key", "first", "n").join(roots.withColumnRenamed("node", "key"), "key", "left")
    in_groups = grouped.where("root is not null")
    kept = in_groups.groupBy("root").agg(F.min("first").alias("first"))
    known = in_groups.select("key", "root").join(kept, "root").select("key", "first")
    alone = grouped.where("root is null and n > 1").select("key", "first")
    repeats = lines.select("key", "doc_id", "line_no").join(known.union(alone), "key")
    return repeats.where(place != F.col("first")).select("doc_id", "line_no")


def drop_repeated_lines(documents: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents, with all their columns, without lines that repeat an earlier one.

    A document that loses all its words this way is left out, as all it says stands elsewhere.
    Documents that had no words to begin with, and null texts, stay as they are. Rows that share a
    doc_id count as one document.
    """
    repeats = repeated_lines(documents, percent).distinct()
    repeats = repeats.groupBy("doc_id").agg(F.collect_list("line_no").alias("repeats"))
    keys = F.col("doc_id"), F.struct(*documents.columns).alias("row")
    joined = documents.select(*keys).join(repeats, "doc_id", "left")
    lines = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("repeats", i))
    text = F.when(F.col("repeats").isNull(), F.col("row.text")).otherwise(F.array_join(lines, "\n"))
    cleaned = joined.select("row", text.alias("cleaned"), F.col("repeats").isNotNull().alias("changed"))
    cleaned = cleaned.where(~F.col("changed") | F.col("cleaned").rlike(WORD))
    columns = [F.col("cleaned").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns]
    return cleaned.select(*columns)


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table without repeated lines."""
    return drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
