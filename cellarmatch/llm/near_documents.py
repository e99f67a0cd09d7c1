"""Find near-duplicate documents by the overlap of their word shingles.

1. A document's shingles are hashed, and each signature coordinate condenses three
   minimum hashes. Documents with equal shingle sets become one class.
2. An inverted index posts every class under its coordinates. Similar documents
   agree in many: at 85 % overlap fewer than one pair in 100,000 shares less than
   ``MATCHES`` of ``COORDINATES``. A pair that agrees in ``MATCHES`` of them meets in
   any ``COORDINATES - MATCHES + 1`` lists, so only this prefix is posted.
3. In each list everybody is first compared with the list's centre alone.
   Lists whose members then all hang together are skipped. In the other short ones,
   members outside the largest connected part are compared with all that they are not
   yet connected to. In long ones they are looked up by how they differ from what is
   typical. So large groups of copies cost a few comparisons a member, and no pair that
   could connect two components is left out.
4. Pairs that agree in enough coordinates are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from cellarmatch.llm.components import components
from cellarmatch.llm.crowds import SHORT_LIST, connect_crowds, open_members
from cellarmatch.llm.lists import first_pairs, in_company, open_pairs, shared_lists
from cellarmatch.llm.rows import annotate
from cellarmatch.llm.words import Words, mix, split_words
from cellarmatch.session import Stages
from cellarmatch.sources.tables import read_table

COORDINATES, MATCHES = 16, 2
HASHES = 3            # minimum hashes in a coordinate
NO_WORD = r"\A[\x20\x09-\x0D]*\z"
MEMBERS = 2000        # documents compared with one centre in one group
_FACTORS = np.random.default_rng(7).integers(1, 2**63, size=(COORDINATES * HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOUND = (StructType().add("n_shingles", LongType()).add("shingle_set", LongType())
         .add("signature", ArrayType(LongType())))
SET = StructType().add("shingle_set", LongType()).add("shingles", ArrayType(LongType()))


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The distinct hashes of each text's runs of ``size`` words, in order; a text
    with fewer words is one shingle, one without words has none."""
    runs = words.runs(size)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        elif b > a:
            yield words.runs(int(b - a))[a:a + 1] if b - a > 1 else words.hash[a:b]
        else:
            yield np.zeros(0, dtype=np.uint64)


def set_hash(shingles: np.ndarray) -> int:
    """One number for the set, as a signed 64-bit integer."""
    return int(mix(shingles * np.uint64(3)).sum(dtype=np.uint64).astype(np.int64))


def signature(shingles: np.ndarray) -> np.ndarray:
    lowest = np.full(COORDINATES * HASHES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1 << 14):  # bounded memory for very long texts
        np.minimum(lowest, (shingles[at:at + (1 << 14)] * _FACTORS).min(axis=1), out=lowest)
    parts = lowest.reshape(COORDINATES, HASHES)
    value = np.zeros(COORDINATES, dtype=np.uint64)
    for k in range(HASHES):
        value = mix(value * np.uint64(5) + parts[:, k])
    return value.view(np.int64)


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return shared > 0 and 100 * shared >= percent * (len(one) + len(other) - shared)


def _profiles(docs: DataFrame, size: int, fold: bool) -> DataFrame:
    def work(texts: pa.Array) -> pa.StructArray:
        number, whole, signs = [], [], []
        for _, words in split_words(texts, fold=fold):
            for shingles in shingle_sets(words, size):
                number.append(len(shingles))
                whole.append(set_hash(shingles))
                signs.append(signature(shingles))
        ends = np.arange(0, COORDINATES * len(signs) + 1, COORDINATES, dtype=np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(number, pa.int64()), pa.array(whole, pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(signs)))], names=FOUND.names)

    return annotate(docs, "text", work, FOUND, ["id", "body"]).select("row.*", "found.*")


def _confirm(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, fold: bool, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose texts are similar enough.

    Texts travel to the group of b, sorted so that b's own comes first; it is held
    while the others stream past. A centre with many partners has several groups.
    """
    groups = pairs.groupBy("b").agg(F.ceil(F.count("*") / MEMBERS).alias("groups"))
    members = pairs.join(groups, "b").select(
        "b", F.pmod(F.xxhash64("a"), "groups").alias("group"), F.col("a").alias("shingle_set"))
    centres = members.select("b", "group", F.col("b").alias("shingle_set")).distinct()
    wanted = (members.unionAll(centres).join(classes.select("shingle_set", "id"), "shingle_set")
              .withColumnRenamed("id", "of"))
    texts = (docs.join(wanted, docs["id"].eqNullSafe(wanted["of"]))
             .select("b", "group", "shingle_set", "text", (F.col("b") != F.col("shingle_set")).alias("member"))
             .repartition("b", "group").sortWithinPartitions("b", "group", "member"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, held = None, np.zeros(0, dtype=np.uint64)
        for batch in batches:
            bs, wants = (batch.column(c).to_pylist() for c in ("b", "shingle_set"))
            found = []
            for lo, words in split_words(batch.column("text"), fold=fold):
                for i, shingles in enumerate(shingle_sets(words, size), lo):
                    if set_hash(shingles) != wants[i]:
                        continue  # another text under the same id
                    if wants[i] == bs[i]:
                        centre, held = bs[i], shingles
                    elif centre == bs[i] and similar(shingles, held, percent):
                        found.append((wants[i], bs[i]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return texts.mapInArrow(compare, "a long, b long")


def _sets(nodes: DataFrame, classes: DataFrame, docs: DataFrame, size: int, fold: bool) -> DataFrame:
    """The whole shingle set of each node, from one document that has it: node, shingles and inner, which is empty."""
    wanted = nodes.join(classes.select(F.col("shingle_set").alias("node"), F.col("id").alias("of")), "node")
    texts = docs.join(wanted, docs["id"].eqNullSafe(wanted["of"])).select("node", "text")

    def work(texts: pa.Array) -> pa.StructArray:
        found = [(set_hash(x), x.view(np.int64)) for _, words in split_words(texts, fold=fold) for x in shingle_sets(words, size)]
        ends = np.cumsum([0, *(len(x) for _, x in found)])
        return pa.StructArray.from_arrays(
            [pa.array([k for k, _ in found], pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([x for _, x in found])))], names=SET.names)

    # Another text may have the same id.
    return (annotate(texts, "text", work, SET, ["node"]).where("row.node = found.shingle_set")
            .select("row.node", "found.shingles", F.array().cast("array<bigint>").alias("inner")).dropDuplicates(["node"]))


def _may_overlap(percent: int) -> Callable[[Column, Column], Column]:
    """Whether two classes have sizes that allow the overlap, and agree in enough coordinates."""

    def alike(one: Column, other: Column) -> Column:
        agreeing = F.aggregate(F.zip_with(one["signature"], other["signature"], lambda x, y: (x == y).cast("int")),
                               F.lit(0), lambda n, x: n + x)
        return ((F.least(one["size"], other["size"]) * 100 >= F.greatest(one["size"], other["size"]) * percent)
                & (agreeing >= MATCHES))

    return alike


def near_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   size: int = 5, percent: int = 80, fold: bool = True) -> DataFrame:
    """Group documents that share ``percent`` % or more of their distinct shingles
    of ``size`` words, directly or through others.

    Returns a row for every row of ``docs``: id, body (a hash of the text), n_shingles,
    group (a number that linked documents share), component_id (the smallest id in the
    group) and kept (true for that id). Texts without words are linked with nothing and
    have no group. Rows with a null id take part; a group of only such rows has a null
    component_id and is kept. Repeated rows are copies of each other. ``fold`` treats
    A-Z as a-z.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("body"), F.col(text).alias("text"))
    alike = _may_overlap(percent)
    with Stages(docs.sparkSession) as stages:
        profiles = stages.write(_profiles(docs, size, fold))
        classes = stages.write(profiles.where("n_shingles > 0").groupBy("shingle_set").agg(
            F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")))
        nodes = classes.withColumnRenamed("shingle_set", "node")
        shared = stages.write(in_company(
            nodes.select("node", F.posexplode(F.slice("signature", 1, COORDINATES - MATCHES + 1)).alias("place", "value"))
            .select(F.xxhash64("place", "value").alias("list"), "node")))
        posts = shared_lists(shared, stages, nodes.select(
            "node", F.struct(F.col("n_shingles").alias("size"), "signature").alias("trait")))
        links = stages.write(_confirm(first_pairs(posts, alike), classes, docs, size, fold, percent))
        parts = components(links, stages)
        long = stages.write(shared.where(F.col("members") > SHORT_LIST).select("list").distinct())
        short = stages.write(open_pairs(posts.join(long, "list", "left_anti"), parts, alike))
        opened = stages.write(open_members(posts.join(long, "list", "left_semi"), parts))
        sets = stages.write(_sets(opened.select("node").distinct(), classes, docs, size, fold))
        more = stages.write(_confirm(short, classes, docs, size, fold, percent).unionAll(
            connect_crowds(opened, links, sets, percent, stages)))
        if not more.isEmpty():
            parts = components(links.unionAll(more), stages)
        rooted = classes.join(parts.withColumnRenamed("node", "shingle_set"), "shingle_set", "left").select(
            "shingle_set", "id", F.coalesce("root", "shingle_set").alias("group"))
        smallest = rooted.groupBy("group").agg(F.min("id").alias("component_id"))
        named = rooted.join(smallest, "group").select("shingle_set", "group", "component_id")
        component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
        return stages.result(
            profiles.join(named, "shingle_set", "left").withColumn("component_id", component)
            .select("id", "body", "n_shingles", "group", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest id
    stays, once. Texts without words all stay."""
    groups = near_documents(docs, doc_id, text)
    first = (groups.where("group is not null").groupBy("group").agg(F.min(F.struct("id", "body")).alias("keeper"))
             .select(F.col("keeper.id").alias("kept_id"), F.col("keeper.body").alias("kept_body")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).alias("id"),
                       F.xxhash64(text).alias("body"), F.coalesce(text, F.lit("")).rlike(NO_WORD).alias("empty"))
    found = rows.join(first, (F.col("body") == F.col("kept_body")) & F.col("id").eqNullSafe(F.col("kept_id")))
    return (found.dropDuplicates(["kept_id", "kept_body"]).select("row")
            .unionAll(rows.where("empty").select("row")).select("row.*"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with 85 % or more of their three-word shingles in common."""
    groups = near_documents(read_table(spark, data_dir, "documents"), size=3, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")
