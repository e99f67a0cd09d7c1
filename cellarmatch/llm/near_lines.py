"""Remove lines that repeat, word for word or nearly, anywhere in a corpus.

A line's shingles are the runs of up to ``SHINGLE`` characters that begin with a
word, lower-cased. In a word longer than that, which may be a link, a key or a whole
line of Chinese, there is also one at each character. As a word has about ``LETTERS``
characters, a shingle at its beginning counts as much as that many inner ones.

Lines with equal text are one node. Each node's signature is its ``SKETCH`` smallest
shingle hashes, with one in ``LETTERS`` of the inner shingles, and its bands are the
pairs among them: two lines with 80 % of their shingles in common share such a pair
in 998 of 1000 cases, or a little less often if they are mostly long words. The largest
hashes are a second such sample, and lines must meet in both.
In short bands all pairs are compared, on their whole shingle sets. Long bands are divided
by the pairs among the largest hashes, which parts lines that only share frequent words.
Those that stay long are mostly copies: each line is first compared with a central one,
and the similar ones are joined into components. Two lines that this leaves apart can only
be similar if they differ from the band's typical line in the same way. They are looked up
by these differences, the rarest first, so that a large group of edited copies costs few
comparisons. The first line of a component stays, by document id and position; the others
are cut out of their documents.

Signatures are made before equal lines are gathered, so that no shuffle carries the text
of all lines. Only lines that may have a like are read again to compare their shingle sets.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarmatch.llm.components import components
from cellarmatch.llm.crowds import LETTERS, SHORT_LIST, connect_crowds, open_members, similar_pairs
from cellarmatch.llm.lists import close_pairs, first_pairs, in_company, shared_lists
from cellarmatch.session import Stages
from cellarmatch.sources.tables import read_table

SHINGLE = 10
SKETCH = 5
PERCENT = 80
WORD_BEGINNINGS = rf"(?s)(?=(\S.{{0,{SHINGLE - 1}}}))\S+"
LONG_WORDS = rf"(\S{{{SHINGLE + 1},}})"
EVERYWHERE = rf"(?s)(?=(.{{1,{SHINGLE}}}))"
# Each word's beginning, and all whole runs of SHINGLE + 1 characters within longer words.
SAMPLED = rf"(?s)(?=((?<!\S)\S.{{0,{SHINGLE - 1}}}|\S{{{SHINGLE + 1}}}))(?:(?<!\S)\S{{1,{SHINGLE + 1}}}(?!\S)|\S)"


def _hashes(runs: Column) -> Column:
    return F.array_distinct(F.transform(runs, lambda run: F.xxhash64(run)))


def shingles(line: Column) -> Column:
    """Distinct hashes of the character runs that begin at a word."""
    return _hashes(F.regexp_extract_all(F.lower(line), F.lit(WORD_BEGINNINGS), F.lit(1)))


def inner_shingles(line: Column) -> Column:
    """Distinct hashes of the character runs at every place of the long words."""
    words = F.regexp_extract_all(F.lower(line), F.lit(LONG_WORDS), F.lit(1))
    return _hashes(F.flatten(F.transform(words, lambda word: F.regexp_extract_all(word, F.lit(EVERYWHERE), F.lit(1)))))


def sketch(line: Column) -> Column:
    """The smallest and the largest hashes of a line's shingles, in order."""
    # Runs within long words have one character more, which tells them apart.
    runs = F.filter(F.regexp_extract_all(F.lower(line), F.lit(SAMPLED), F.lit(1)), lambda run: (
        (F.length(run) <= SHINGLE) | (F.pmod(F.hash(run), F.lit(LETTERS)) == 0)))
    ordered = F.array_distinct(F.sort_array(F.transform(runs, lambda run: F.xxhash64(run))))
    return F.transform(F.array(ordered), lambda found: F.struct(
        F.slice(found, 1, SKETCH).alias("lowest"),
        F.reverse(F.slice(found, F.greatest(F.size(found) - SKETCH + 1, F.lit(1)), F.lit(SKETCH))).alias("highest")))[0]


def may_overlap(one: Column, other: Column) -> Column:
    """Whether two lines, given their largest hashes, share some of them.

    The largest hashes are a second sample: similar lines share two of them as surely
    as they share two of the smallest, and unrelated lines hardly ever do both.
    """
    return F.size(F.array_intersect(one, other)) >= F.least(F.size(one), F.size(other), F.lit(2))


def bands(sketch: Column) -> Column:
    """Keys of the pairs in a sketch; a lone hash is a key itself."""
    pairs = [F.when(F.size(sketch) > j, F.xxhash64(sketch[i], F.get(sketch, F.lit(j))))
             for i, j in combinations(range(SKETCH), 2)]
    return F.array_compact(F.array(F.when(F.size(sketch) == 1, sketch[0]), *pairs))


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with at least one word: the document's id, a hash of its text, the
    line's place and text, and a hash of that as node."""
    # Split first, or each line would carry the whole text along.
    split = docs.select("id", F.xxhash64("text").alias("body"), F.split("text", "\n").alias("lines"))
    return (split.select("id", "body", F.posexplode("lines").alias("place", "line"))
            .where(F.col("line").rlike(r"\S")).withColumn("node", F.xxhash64("line")))


def _texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The line of each node, cut out of the first document that has it."""
    places = nodes.select("node", "first.*").groupBy(F.col("id").alias("of"), "body").agg(F.collect_list("place").alias("places"))
    # The array of one array keeps the text from being split again for every place.
    cut = F.transform(F.array(F.split("text", "\n")), lambda lines: F.transform("places", lambda place: F.get(lines, place)))
    return (docs.withColumn("body", F.xxhash64("text")).join(places, "body").where(F.col("id").eqNullSafe(F.col("of")))
            .select(F.explode(cut[0]).alias("line")).select(F.xxhash64("line").alias("node"), "line")
            .groupBy("node").agg(F.first("line").alias("line")))


def near_lines(docs: DataFrame, stages: Stages) -> DataFrame:
    """Occurrences of repeated lines in ``docs`` (id, text): id, body, place and
    whether this one is kept. Lines without a like are not listed."""
    lines = _lines(docs)
    nodes = stages.write(
        lines.select("node", F.struct("id", "body", "place").alias("at"), sketch(F.col("line")).alias("sketch"))
        .groupBy("node").agg(F.min("at").alias("first"), F.count("*").alias("n"), F.first("sketch").alias("sketch")))
    posts = stages.write(in_company(nodes.select(F.explode(bands(F.col("sketch.lowest"))).alias("list"), "node")))
    known = posts.join(nodes.select("node", F.col("sketch.highest").alias("trait")), "node")
    finer = stages.write(in_company(
        known.where(F.col("members") > SHORT_LIST).select("list", "node", F.explode(bands(F.col("trait"))).alias("band"))
        .select(F.xxhash64("list", "band").alias("list"), "node")))
    short = F.col("members") <= SHORT_LIST
    close = stages.write(close_pairs(known.where(short), may_overlap).unionAll(close_pairs(finer.where(short))).distinct())
    crowds = shared_lists(finer.where(~short), stages)

    line = F.col("line")
    compared = close.select(F.explode(F.array("a", "b")).alias("node")).unionAll(crowds.select("node")).distinct()
    texts = stages.write(_texts(docs, nodes.join(compared, "node", "left_semi"))
                         .select("node", shingles(line).alias("shingles"), inner_shingles(line).alias("inner")))
    links = stages.write(similar_pairs(close.unionAll(first_pairs(crowds)).distinct(), texts, PERCENT))
    parts = components(links, stages)
    more = stages.write(connect_crowds(open_members(crowds, parts), links, texts, PERCENT, stages))
    if not more.isEmpty():
        parts = components(links.unionAll(more), stages)

    members = parts.select("node", "root").unionAll(parts.select("root", "root").distinct())
    rooted = (nodes.select("node", "n", "first").join(members, "node", "left").where("n > 1 or root is not null")
              .select("node", "n", "first", F.coalesce("root", "node").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first").alias("keeper"), F.sum("n").alias("total")).where("total > 1")
    repeated = rooted.join(groups, "root").select("node", "keeper")
    return lines.select("id", "body", "place", "node").join(repeated, "node").select(
        "id", "body", "place", F.struct("id", "body", "place").eqNullSafe(F.col("keeper")).alias("kept"))


def drop_near_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``docs`` in ``row``, and in ``found`` the text without repeated
    lines, the number of lines and the number removed.

    Blank lines stay. A null text stays null and has no lines. Rows with equal id
    and text count as one document and keep the same lines; a null id comes first.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    row_id, row_text = F.col("row")[doc_id], F.col("row")[text]
    with Stages(docs.sparkSession) as stages:
        removed = stages.result(
            near_lines(docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text")), stages).where("not kept")
            .groupBy(F.col("id").alias("of"), F.col("body").alias("of_body")).agg(F.collect_set("place").alias("removed")))
    lines = F.split(row_text, "\n")
    left = F.filter(lines, lambda line, place: ~F.array_contains("removed", place))
    return (whole.join(removed, row_id.eqNullSafe(F.col("of")) & (F.xxhash64(row_text) == F.col("of_body")), "left")
            .select("row", F.struct(
                F.when(F.col("removed").isNull(), row_text).otherwise(F.array_join(left, "\n")).alias("text"),
                F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
                F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed")).alias("found")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that an earlier one has: doc_id, text, n_lines, n_removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_near_lines(docs).select("row.doc_id", "found.*")
