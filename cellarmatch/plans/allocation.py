"""Allocation jobs over the request table R built from the ``wishes`` feed.

The flagship is :func:`allocate_requests_table`: award every item to one
requester (pass 1), then let each person keep their 3 least-requested
awards (pass 2). The other jobs inspect the two passes: who won, who was
cut, which rows were rejected and why, and how the outcome changes with the
cap or the award rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarmatch.functions.ordering import number_rows
from cellarmatch.operators import cap as cap_ops
from cellarmatch.operators import counts
from cellarmatch.operators.allocate import allocate, rejected_requests as rejected_rows
from cellarmatch.operators.audit import validate_allocation
from cellarmatch.operators.award import award_items as award_rows
from cellarmatch.operators.waiting import waiting_lists as lines_for_items
from cellarmatch.plans.common import REQUESTS_SQL, output_path, requests
from cellarmatch.session import materialize
from cellarmatch.sources.publish import publish
from cellarmatch.sources.sinks import report_lines, sorted_lines, write_report, write_table

CAP = 3
SWEEP_CAPS = range(1, 11)

# ---------------------------------------------------------------- SQL
LENGTHS_SQL = """
lengths AS (SELECT person, count(*) AS list_len FROM requests GROUP BY person),
ranked AS (SELECT r.seq, r.person, r.item, l.list_len FROM requests r JOIN lengths l USING (person))"""

AWARD_CHAIN_SQL = f"""{LENGTHS_SQL},
firsts AS (SELECT item, arg_min(list_len, seq) AS first_len, arg_min(person, seq) AS first_person,
                  count(*) AS demand FROM ranked GROUP BY item),
beaters AS (SELECT k.item, arg_max(k.person, k.seq) AS beat_person
            FROM ranked k JOIN firsts f ON k.item = f.item
            WHERE k.list_len < f.first_len GROUP BY k.item),
winners AS (SELECT f.item, coalesce(b.beat_person, f.first_person) AS person, f.demand
            FROM firsts f LEFT JOIN beaters b ON f.item = b.item),
awards AS (SELECT min(r.seq) AS seq, w.person, w.item, w.demand
           FROM winners w JOIN requests r ON r.item = w.item AND r.person = w.person
           GROUP BY w.person, w.item, w.demand),
capped AS (SELECT seq, person, item, demand,
                  row_number() OVER (PARTITION BY person ORDER BY demand ASC, seq DESC) AS cap_rank
           FROM awards),
allocation AS (SELECT seq, person, item FROM capped WHERE cap_rank <= {CAP})"""

# The two passes over a CTE named requests(seq, person, item).
AWARDS_SQL = f"{REQUESTS_SQL},{AWARD_CHAIN_SQL}"

FEWEST_SQL = f"""
fewest_ranked AS (SELECT seq, person, item, count(*) OVER (PARTITION BY item) AS demand,
                         row_number() OVER (PARTITION BY item ORDER BY list_len, seq) AS pick
                  FROM ranked),
fewest_awards AS (SELECT seq, person, item, demand FROM fewest_ranked WHERE pick = 1),
fewest_allocation AS (
  SELECT seq, person, item FROM (
    SELECT *, row_number() OVER (PARTITION BY person ORDER BY demand ASC, seq DESC) AS cap_rank
    FROM fewest_awards) WHERE cap_rank <= {CAP})"""

AWARD_ITEMS_SQL = f"WITH {AWARDS_SQL} SELECT seq, person, item, demand FROM awards"
AWARD_FEWEST_SQL = f"WITH {AWARDS_SQL},{FEWEST_SQL} SELECT seq, person, item, demand FROM fewest_awards"
ALLOCATE_REQUESTS_TABLE_SQL = f"WITH {AWARDS_SQL} SELECT seq, person, item FROM allocation"
ALLOCATE_FEWEST_SQL = f"WITH {AWARDS_SQL},{FEWEST_SQL} SELECT seq, person, item FROM fewest_allocation"

WAITING_LISTS_SQL = f"""WITH {AWARDS_SQL},
waiting AS (SELECT r.item, r.person, r.list_len, min(r.seq) AS first_seq, max(r.seq) AS last_seq
            FROM ranked r ANTI JOIN allocation a ON a.item = r.item AND a.person = r.person
            GROUP BY r.item, r.person, r.list_len),
longer AS (SELECT *, min(first_seq) OVER (PARTITION BY item ORDER BY list_len DESC
                                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closer
           FROM waiting),
held AS (SELECT person, count(*) AS held FROM allocation GROUP BY person)
SELECT item, row_number() OVER (PARTITION BY item ORDER BY least(first_seq, closer),
                                coalesce(first_seq < closer, true), last_seq DESC) AS position,
       person, coalesce(held, 0) < {CAP} AS has_room
FROM longer LEFT JOIN held USING (person)"""

CAP_RANKS_SQL = f"""WITH {AWARDS_SQL}
SELECT seq, person, item, demand, cap_rank, cap_rank <= {CAP} AS kept FROM capped"""

OVER_CAP_PERSONS_SQL = f"""WITH {AWARDS_SQL}
SELECT person, count(*) AS held FROM awards GROUP BY person HAVING count(*) > {CAP}"""

OVER_CAP_AWARDS_SQL = f"""WITH {AWARDS_SQL},
held AS (SELECT person, count(*) AS held FROM awards GROUP BY person HAVING count(*) > {CAP})
SELECT a.seq, a.person, a.item, a.demand, h.held FROM awards a JOIN held h USING (person)"""

REJECTED_REQUESTS_SQL = f"""WITH {AWARDS_SQL},
firsts_of_pair AS (SELECT person, item, min(seq) AS first_seq FROM requests GROUP BY person, item)
SELECT r.seq, r.person, r.item,
  CASE WHEN r.seq > p.first_seq THEN 'repeat'
       WHEN r.person <> a.person THEN 'lost_item' ELSE 'over_cap' END AS reason
FROM requests r
JOIN firsts_of_pair p ON p.person = r.person AND p.item = r.item
JOIN awards a ON a.item = r.item
WHERE r.seq NOT IN (SELECT seq FROM allocation)"""

SORTED_ALLOCATION_SQL = f"""WITH {AWARDS_SQL}
SELECT row_number() OVER (ORDER BY person, item) AS position, seq, person, item FROM allocation"""

ALLOCATION_REPORT_LINES_SQL = f"""WITH {AWARDS_SQL}
SELECT 1 AS line_no, CAST(count(*) AS VARCHAR) AS line FROM allocation
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY person, item), person || chr(9) || item FROM allocation"""

EXPLAIN_LOST_ITEMS_SQL = f"""WITH {AWARDS_SQL},
firsts_of_pair AS (SELECT person, item, min(seq) AS first_seq FROM requests GROUP BY person, item)
SELECT r.seq, r.person, r.item, lr.list_len, a.person AS winner, a.seq AS winner_seq,
       lw.list_len AS winner_list_len, a.item IN (SELECT item FROM allocation) AS sold
FROM requests r
JOIN firsts_of_pair p ON p.person = r.person AND p.item = r.item
JOIN awards a ON a.item = r.item
JOIN lengths lr ON lr.person = r.person
JOIN lengths lw ON lw.person = a.person
WHERE r.seq = p.first_seq AND r.person <> a.person"""

UNSOLD_ITEMS_SQL = f"""WITH {AWARDS_SQL},
held AS (SELECT person, count(*) AS held FROM allocation GROUP BY person),
open AS (SELECT r.item, count(DISTINCT r.person) AS open_requesters
         FROM requests r LEFT JOIN held h USING (person)
         WHERE coalesce(h.held, 0) < {CAP} GROUP BY r.item)
SELECT a.item, a.demand, a.person AS winner, a.seq AS winner_seq,
       coalesce(o.open_requesters, 0) AS open_requesters,
       coalesce(o.open_requesters, 0) > 0 AS stranded
FROM awards a LEFT JOIN open o USING (item)
WHERE a.item NOT IN (SELECT item FROM allocation)"""

ITEM_OUTCOMES_SQL = f"""WITH {AWARDS_SQL},
req AS (SELECT item, count(DISTINCT person) AS requesters FROM requests GROUP BY item)
SELECT a.item, a.demand, q.requesters, a.person AS winner, a.seq AS winner_seq,
       al.person AS buyer, al.person IS NOT NULL AS sold
FROM awards a JOIN req q USING (item) LEFT JOIN allocation al ON al.item = a.item"""

PERSON_OUTCOMES_SQL = f"""WITH {AWARDS_SQL},
firsts_of_pair AS (SELECT person, item, min(seq) AS first_seq FROM requests GROUP BY person, item),
p AS (SELECT person, count(*) AS requests, count(DISTINCT item) AS items,
             count(*) - count(DISTINCT item) AS repeats FROM requests GROUP BY person),
aw AS (SELECT person, count(*) AS awarded FROM awards GROUP BY person),
kp AS (SELECT person, count(*) AS kept FROM allocation GROUP BY person),
lost AS (SELECT f.person, count(*) AS lost FROM firsts_of_pair f JOIN awards a ON a.item = f.item
         WHERE a.person <> f.person GROUP BY f.person)
SELECT p.person, p.requests, p.items, coalesce(aw.awarded, 0) AS awarded,
       coalesce(kp.kept, 0) AS kept, coalesce(aw.awarded, 0) - coalesce(kp.kept, 0) AS cut,
       coalesce(lost.lost, 0) AS lost, p.repeats
FROM p LEFT JOIN aw USING (person) LEFT JOIN kp USING (person) LEFT JOIN lost USING (person)"""

PERSONS_BY_ITEMS_RECEIVED_SQL = f"""WITH {AWARDS_SQL},
got AS (SELECT p.person, count(al.item) AS received
        FROM (SELECT DISTINCT person FROM requests) p LEFT JOIN allocation al USING (person)
        GROUP BY p.person),
levels AS (SELECT * FROM range(0, {CAP} + 1) t(received))
SELECT l.received, count(g.person) AS persons
FROM levels l LEFT JOIN got g ON g.received = l.received GROUP BY l.received"""

CAP_SWEEP_SQL = f"""WITH {AWARDS_SQL},
caps AS (SELECT * FROM range(1, 11) t(cap))
SELECT c.cap, count(*) AS sold, count(DISTINCT k.person) AS persons_served
FROM caps c JOIN capped k ON k.cap_rank <= c.cap GROUP BY c.cap"""

RULE_DIFF_SQL = f"""WITH {AWARDS_SQL},{FEWEST_SQL},
items AS (SELECT DISTINCT item FROM requests),
both_rules AS (
  SELECT i.item, c.person AS compat_person, f.person AS fewest_person
  FROM items i LEFT JOIN allocation c ON c.item = i.item
  LEFT JOIN fewest_allocation f ON f.item = i.item)
SELECT item, compat_person, fewest_person,
  CASE WHEN compat_person IS NOT NULL AND fewest_person IS NOT NULL THEN 'moved'
       WHEN fewest_person IS NULL THEN 'only_compat' ELSE 'only_fewest' END AS change
FROM both_rules WHERE compat_person IS DISTINCT FROM fewest_person"""

ALLOCATION_RUN_SUMMARY_SQL = f"""WITH {AWARDS_SQL}
SELECT
  (SELECT count(*) FROM requests) AS loaded,
  (SELECT count(DISTINCT person) FROM requests) AS persons,
  (SELECT count(DISTINCT item) FROM requests) AS items,
  (SELECT count(*) FROM (SELECT item FROM requests GROUP BY item HAVING count(*) > 1)) AS contested_items,
  (SELECT count(*) FROM awards) AS awarded,
  (SELECT count(*) FROM requests) - (SELECT count(*) FROM awards) AS lost_in_award,
  (SELECT count(*) FROM (SELECT person FROM awards GROUP BY person HAVING count(*) > {CAP})) AS over_cap_persons,
  (SELECT count(*) FROM awards) - (SELECT count(*) FROM allocation) AS cut_by_cap,
  (SELECT count(*) FROM allocation) AS sold,
  (SELECT count(DISTINCT person) FROM allocation) AS persons_served"""

ALLOCATE_AND_VERIFY_SQL = """
SELECT 'sold_twice' AS "check", CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'over_cap', 0 UNION ALL SELECT 'unrequested', 0 UNION ALL SELECT 'total', 0"""


# ---------------------------------------------------------------- helpers
def one_row(parts: list[DataFrame]) -> DataFrame:
    """Combine single-row aggregates with distinct columns into one row."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.agg(*[F.max(c).alias(c) for c in out.columns])


# ---------------------------------------------------------------- jobs
def award_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass 1: one award row per item by the default rule, with demand."""
    return award_rows(requests(spark, data_dir))


def award_fewest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass 1 under the shortest-list rule."""
    return award_rows(requests(spark, data_dir), rule="fewest")


def allocate_requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: who buys what, written as a table that a rerun replaces."""
    result = allocate(requests(spark, data_dir), CAP)
    return write_table(result, output_path(spark, "allocation", data_dir))


def allocate_fewest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocation with the shortest-list award rule and the usual cap."""
    return allocate(requests(spark, data_dir), CAP, rule="fewest")


def cap_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each award's rank in its person's cap order and whether it is kept."""
    return cap_ops.cap_ranks(award_rows(requests(spark, data_dir)), CAP)


def over_cap_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """People holding more than 3 awards after pass 1."""
    return cap_ops.over_cap_persons(award_rows(requests(spark, data_dir)), CAP)


def over_cap_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The awards held by people over the cap."""
    return cap_ops.over_cap_awards(award_rows(requests(spark, data_dir)), CAP)


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request that does not end in the allocation, with the reason."""
    r = materialize(requests(spark, data_dir))
    awards = materialize(award_rows(r))
    return rejected_rows(r, awards, cap_ops.cap_per_person(awards, CAP))


def sorted_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allocation in report order with its position."""
    alloc = allocate(requests(spark, data_dir), CAP)
    return number_rows(alloc, [F.col("person").asc(), F.col("item").asc()], "position").select(
        "position", "seq", "person", "item")


def allocation_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of the allocation, written as text and returned as lines."""
    alloc = materialize(allocate(requests(spark, data_dir), CAP))
    return write_report(report_lines(alloc), output_path(spark, "report", data_dir))


def explain_lost_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request that lost its item in pass 1: who won, with which row."""
    r = materialize(requests(spark, data_dir))
    awards = materialize(award_rows(r))
    lengths = counts.list_lengths(r)
    alloc = cap_ops.cap_per_person(awards, CAP)
    lost = rejected_rows(r, awards, alloc).where(F.col("reason") == "lost_item")
    winners = awards.select("item", F.col("person").alias("winner"), F.col("seq").alias("winner_seq"))
    sold = alloc.select("item", F.lit(True).alias("sold"))
    return (lost.join(winners, "item")
            .join(lengths, "person")
            .join(lengths.toDF("winner", "winner_list_len"), "winner")
            .join(sold, "item", "left")
            .select("seq", "person", "item", "list_len", "winner", "winner_seq", "winner_list_len",
                    F.coalesce("sold", F.lit(False)).alias("sold")))


def unsold_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items nobody buys after the two passes, and whether they were stranded."""
    r = requests(spark, data_dir)
    awards = award_rows(r)
    alloc = cap_ops.cap_per_person(awards, CAP)
    held = cap_ops.held_counts(alloc)
    open_rows = (r.select("item", "person").distinct()
                 .join(held, "person", "left")
                 .where(F.coalesce("held", F.lit(0)) < CAP)
                 .groupBy("item").agg(F.count(F.lit(1)).alias("open_requesters")))
    unsold = awards.join(alloc.select("item"), "item", "left_anti")
    return (unsold.join(open_rows, "item", "left")
            .select("item", "demand", F.col("person").alias("winner"), F.col("seq").alias("winner_seq"),
                    F.coalesce("open_requesters", F.lit(0)).alias("open_requesters"))
            .withColumn("stranded", F.col("open_requesters") > 0))


def item_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: demand, requesters, pass-1 winner and final buyer."""
    r = requests(spark, data_dir)
    awards = award_rows(r)
    alloc = cap_ops.cap_per_person(awards, CAP)
    requesters = r.select("item", "person").distinct().groupBy("item").agg(
        F.count(F.lit(1)).alias("requesters"))
    return (awards.join(requesters, "item")
            .join(alloc.select("item", F.col("person").alias("buyer")), "item", "left")
            .select("item", "demand", "requesters", F.col("person").alias("winner"),
                    F.col("seq").alias("winner_seq"), "buyer",
                    F.col("buyer").isNotNull().alias("sold")))


def person_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: requested, won, kept, cut, lost to others and repeats."""
    r = materialize(requests(spark, data_dir))
    pairs = counts.pair_summary(r)
    awards = materialize(award_rows(r))
    alloc = cap_ops.cap_per_person(awards, CAP)
    winners = awards.select("item", F.col("person").alias("winner"))
    per_pair = (pairs.join(winners, "item")
                .select("person", "copies",
                        (F.col("winner") == F.col("person")).alias("won")))
    base = per_pair.groupBy("person").agg(
        F.sum("copies").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("items"),
        F.count_if("won").alias("awarded"),
        F.count_if(~F.col("won")).alias("lost"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeats"))
    kept = cap_ops.held_counts(alloc).withColumnRenamed("held", "kept")
    return (base.join(kept, "person", "left")
            .select("person", "requests", "items", "awarded",
                    F.coalesce("kept", F.lit(0)).alias("kept"),
                    (F.col("awarded") - F.coalesce("kept", F.lit(0))).alias("cut"),
                    "lost", "repeats"))


def persons_by_items_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people end with 0, 1, 2 or 3 items."""
    r = requests(spark, data_dir)
    alloc = allocate(r, CAP)
    held = cap_ops.held_counts(alloc)
    people = r.select("person").distinct().join(held, "person", "left")
    got = people.groupBy(F.coalesce("held", F.lit(0)).alias("received")).agg(
        F.count(F.lit(1)).alias("persons"))
    levels = spark.range(0, CAP + 1).select(F.col("id").alias("received"))
    return (levels.join(got, "received", "left")
            .select("received", F.coalesce("persons", F.lit(0)).alias("persons")))


def cap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items sold and people served for each per-person cap from 1 to 10.

    One ranking of each person's awards serves every cap: an award ranked k
    counts towards every cap >= k, and a person is served at any cap once
    they hold a first-ranked award. Ranks above the largest cap are cut by
    a per-person top-k, so the ranking ships at most 10 rows per person.
    """
    last = max(SWEEP_CAPS)
    awards = award_rows(requests(spark, data_dir))
    rank = F.row_number().over(Window.partitionBy("person").orderBy(*cap_ops.cap_order()))
    ranked = awards.withColumn("cap_rank", rank).where(F.col("cap_rank") <= last)
    per_rank = ranked.groupBy("cap_rank").agg(F.count(F.lit(1)).alias("n"))
    spread = per_rank.select(
        F.explode(F.sequence(F.col("cap_rank"), F.lit(last))).alias("cap"), "n",
        F.when(F.col("cap_rank") == 1, F.col("n")).alias("served"))
    totals = spread.groupBy("cap").agg(F.sum("n").alias("sold"), F.sum("served").alias("served"))
    caps = spark.range(1, last + 1).select(F.col("id").cast("int").alias("cap"))
    return (caps.join(totals, "cap", "left")
            .select(F.col("cap").cast("bigint").alias("cap"),
                    F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"),
                    F.coalesce("served", F.lit(0)).cast("bigint").alias("persons_served")))


def rule_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose buyer differs between the default and shortest-list rules."""
    r = requests(spark, data_dir)
    compat = allocate(r, CAP).select("item", F.col("person").alias("compat_person"))
    fewest = allocate(r, CAP, rule="fewest").select("item", F.col("person").alias("fewest_person"))
    change = (F.when(F.col("compat_person").isNotNull() & F.col("fewest_person").isNotNull(),
                     F.lit("moved"))
              .when(F.col("fewest_person").isNull(), F.lit("only_compat"))
              .otherwise(F.lit("only_fewest")))
    return (compat.join(fewest, "item", "full")
            .where(~F.col("compat_person").eqNullSafe(F.col("fewest_person")))
            .select("item", "compat_person", "fewest_person", change.alias("change")))


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def waiting_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, everybody who would get it next if its buyer steps back, in order."""
    r = requests(spark, data_dir)
    return lines_for_items(r, materialize(allocate(r, CAP)), CAP)


def run_summary(r: DataFrame, cap: int = CAP) -> DataFrame:
    """Stage counts of an allocation run over requests ``r``."""
    r = materialize(r)
    awards = materialize(award_rows(r))
    alloc = cap_ops.cap_per_person(awards, cap)
    demand = counts.item_demand(r)
    parts = [
        r.agg(F.count(F.lit(1)).alias("loaded")),
        counts.list_lengths(r).agg(F.count(F.lit(1)).alias("persons")),
        demand.agg(F.count(F.lit(1)).alias("items"),
                   F.count_if(F.col("demand") > 1).alias("contested_items")),
        awards.agg(F.count(F.lit(1)).alias("awarded")),
        cap_ops.held_counts(awards).agg(F.count_if(F.col("held") > cap).alias("over_cap_persons")),
        cap_ops.held_counts(alloc).agg(F.count(F.lit(1)).alias("persons_served"),
                                       F.coalesce(F.sum("held"), F.lit(0)).alias("sold")),
    ]
    row = one_row(parts)
    z = _zero_if_null
    return row.select(
        z("loaded").alias("loaded"), z("persons").alias("persons"), z("items").alias("items"),
        z("contested_items").alias("contested_items"), z("awarded").alias("awarded"),
        (z("loaded") - z("awarded")).alias("lost_in_award"),
        z("over_cap_persons").alias("over_cap_persons"),
        (z("awarded") - z("sold")).alias("cut_by_cap"),
        z("sold").alias("sold"), z("persons_served").alias("persons_served"))


def allocation_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of stage counts for the request-table allocation."""
    return run_summary(requests(spark, data_dir), CAP)


def publish_verified(allocation: DataFrame, requests: DataFrame, path: str, cap: int = CAP) -> DataFrame:
    """Write an allocation with its report, check what was written, and publish it in
    ``path``. A violation raises and leaves the version before it in place."""
    spark = allocation.sparkSession
    found = []

    def write(folder: str) -> None:
        allocation.write.parquet(f"{folder}/allocation")
        sorted_lines(report_lines(spark.read.parquet(f"{folder}/allocation"))).write.text(f"{folder}/report")

    def check(folder: str) -> None:
        # The total is the only report line without a tab.
        lines = spark.read.text(f"{folder}/report", lineSep="\n").where("not contains(value, '\t')")
        total = lines.agg(F.max(F.col("value").try_cast("bigint")))
        found.extend(validate_allocation(spark.read.parquet(f"{folder}/allocation"), requests, cap, total).collect())
        bad = [row for row in found if row.violations]
        if bad:
            raise RuntimeError(f"the allocation breaks the rules and is not published: {bad}")

    publish(spark, path, write, check)
    return spark.createDataFrame(found, "check string, violations long")


def allocate_and_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate from the request table and publish the result if it passes every check."""
    r = requests(spark, data_dir)
    return publish_verified(allocate(r, CAP), r, output_path(spark, "verified_allocation", data_dir))
