"""Profiles of the request table: demand, list lengths, repeats, rankings.

Every job reads the ``wishes`` feed, builds R (one row per request id with
both ids present) and aggregates it. All aggregations combine map-side
before shuffling, so a hot item or a long list costs no more than its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarmatch.functions.ordering import number_rows
from cellarmatch.operators import counts
from cellarmatch.plans.common import REQUESTS_SQL, requests
from cellarmatch.sources import feeds
from cellarmatch.sources.tables import read_table

LONG_LIST_LIMIT = 10
TOP_ITEMS = 100

CLEAN_REQUESTS_SQL = f"WITH {REQUESTS_SQL} SELECT seq, person, item FROM requests"

NULL_ID_ROWS_SQL = """
SELECT DISTINCT seq, person, item, received_at,
  CASE WHEN person IS NULL AND item IS NULL THEN 'both'
       WHEN person IS NULL THEN 'person' ELSE 'item' END AS missing
FROM wishes WHERE person IS NULL OR item IS NULL
"""

REDELIVERED_REQUESTS_SQL = """
SELECT seq, count(*) AS copies FROM wishes GROUP BY seq HAVING count(*) >= 2
"""

ITEM_DEMAND_SQL = f"""WITH {REQUESTS_SQL}
SELECT item, count(*) AS demand FROM requests GROUP BY item"""

CONTESTED_ITEMS_SQL = f"""WITH {REQUESTS_SQL}
SELECT item, count(*) AS demand FROM requests GROUP BY item HAVING count(*) > 1"""

CONTESTED_REQUESTS_SQL = f"""WITH {REQUESTS_SQL},
demand AS (SELECT item, count(*) AS demand FROM requests GROUP BY item)
SELECT r.seq, r.person, r.item, d.demand FROM requests r JOIN demand d USING (item)
WHERE d.demand > 1"""

PERSON_LIST_LENGTH_SQL = f"""WITH {REQUESTS_SQL}
SELECT seq, person, item, count(*) OVER (PARTITION BY person) AS list_len FROM requests"""

MARK_REPEATS_SQL = f"""WITH {REQUESTS_SQL},
marked AS (SELECT seq, person, item, min(seq) OVER (PARTITION BY person, item) AS first_seq
           FROM requests)
SELECT seq, person, item, first_seq, seq > first_seq AS is_repeat FROM marked"""

REPEATED_PAIRS_SQL = f"""WITH {REQUESTS_SQL}
SELECT person, item, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM requests GROUP BY person, item HAVING count(*) >= 2"""

LONG_LISTS_SQL = f"""WITH {REQUESTS_SQL}
SELECT person, count(DISTINCT item) AS n_items, count(*) AS n_requests
FROM requests GROUP BY person HAVING count(DISTINCT item) > {LONG_LIST_LIMIT}"""

REQUEST_COUNTS_BY_ITEM_SQL = f"""WITH {REQUESTS_SQL},
c AS (SELECT item, count(*) AS n FROM requests GROUP BY item)
SELECT row_number() OVER (ORDER BY n DESC, item COLLATE "C" ASC) AS rank, item, n FROM c"""

REQUEST_COUNTS_BY_PERSON_SQL = f"""WITH {REQUESTS_SQL},
c AS (SELECT person, count(*) AS n FROM requests GROUP BY person)
SELECT row_number() OVER (ORDER BY n DESC, person COLLATE "C" ASC) AS rank, person, n FROM c"""

DEMAND_HISTOGRAM_SQL = f"""WITH {REQUESTS_SQL},
d AS (SELECT item, count(*) AS demand FROM requests GROUP BY item)
SELECT demand, count(*) AS items, count(*) * demand AS requests FROM d GROUP BY demand"""

LIST_LENGTH_HISTOGRAM_SQL = f"""WITH {REQUESTS_SQL},
l AS (SELECT person, count(*) AS list_len FROM requests GROUP BY person)
SELECT list_len, count(*) AS persons, count(*) * list_len AS requests FROM l GROUP BY list_len"""

TOP_DEMANDED_ITEMS_SQL = f"""WITH {REQUESTS_SQL},
d AS (SELECT item, count(*) AS demand, count(DISTINCT person) AS requesters
      FROM requests GROUP BY item),
r AS (SELECT row_number() OVER (ORDER BY demand DESC, item COLLATE "C" ASC) AS rank,
             item, demand, requesters FROM d)
SELECT rank, item, demand, requesters FROM r WHERE rank <= {TOP_ITEMS}"""


def clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request table R: one row per request id with both ids present."""
    return requests(spark, data_dir)


def null_id_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that cannot be requests: person or item missing."""
    return feeds.null_id_rows(read_table(spark, data_dir, "wishes"))


def redelivered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids delivered more than once."""
    return feeds.redelivered_requests(read_table(spark, data_dir, "wishes"))


def item_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of every requested item, repeats included."""
    return counts.item_demand(requests(spark, data_dir))


def contested_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items requested more than once."""
    return counts.contested_items(requests(spark, data_dir))


def contested_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request rows of contested items, with the item's demand."""
    r = requests(spark, data_dir)
    return counts.with_demand(r, counts.contested_items(r))


def person_list_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with its person's list length."""
    return counts.with_list_length(requests(spark, data_dir))


def mark_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request flagged when it repeats an earlier (person, item) pair."""
    return counts.mark_repeats(requests(spark, data_dir))


def repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs requested more than once, with copies, first and last seq."""
    return (counts.pairs_of_persons(requests(spark, data_dir))
            .where(F.col("copies") >= 2)
            .select("person", "item", "copies", "first_seq", "last_seq"))


def long_lists(spark: SparkSession, data_dir: str, limit: int = LONG_LIST_LIMIT) -> DataFrame:
    """People listing more than ``limit`` distinct items (reported only)."""
    pairs = counts.pair_summary(requests(spark, data_dir))
    return (pairs.groupBy("person")
            .agg(F.count(F.lit(1)).alias("n_items"), F.sum("copies").alias("n_requests"))
            .where(F.col("n_items") > limit)
            .select("person", "n_items", F.col("n_requests").cast("bigint")))


def _ranked_counts(df: DataFrame, key: str) -> DataFrame:
    c = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return number_rows(c, [F.col("n").desc(), F.col(key).asc()], "rank").select("rank", key, "n")


def request_counts_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per item ranked largest first, the work-queue order."""
    return _ranked_counts(requests(spark, data_dir), "item")


def request_counts_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per person ranked largest first."""
    return _ranked_counts(requests(spark, data_dir), "person")


def demand_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per demand level."""
    d = counts.item_demand(requests(spark, data_dir))
    return (d.groupBy("demand").agg(F.count(F.lit(1)).alias("items"))
            .select("demand", "items", (F.col("items") * F.col("demand")).alias("requests")))


def list_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per list length."""
    lengths = counts.list_lengths(requests(spark, data_dir))
    return (lengths.groupBy("list_len").agg(F.count(F.lit(1)).alias("persons"))
            .select("list_len", "persons", (F.col("persons") * F.col("list_len")).alias("requests")))


def item_profile(r: DataFrame) -> DataFrame:
    """``item, demand, requesters`` from the pair summary."""
    return (counts.pair_summary(r).groupBy("item")
            .agg(F.sum("copies").cast("bigint").alias("demand"),
                 F.count(F.lit(1)).alias("requesters")))


def top_demanded_items(spark: SparkSession, data_dir: str, k: int = TOP_ITEMS) -> DataFrame:
    """The ``k`` most requested items with demand and distinct requesters."""
    top = (item_profile(requests(spark, data_dir))
           .orderBy(F.col("demand").desc(), F.col("item").asc())
           .limit(k))
    # The top-k is at most k rows, so numbering them in one partition is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("demand").desc(), F.col("item").asc()))
    return top.withColumn("rank", rank.cast("bigint")).select("rank", "item", "demand", "requesters")


def suspect_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ids that collide with another after width, padding and case
    folding; the allocation never folds them, so they count as different."""
    from cellarmatch.functions.normalize import normal_form_udf

    r = requests(spark, data_dir)
    values = (r.groupBy("person").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit("person").alias("kind"), F.col("person").alias("value"), "rows")
              .unionByName(r.groupBy("item").agg(F.count(F.lit(1)).alias("rows"))
                           .select(F.lit("item").alias("kind"), F.col("item").alias("value"), "rows")))
    normal = values.withColumn("normal", normal_form_udf("value"))
    shared = (normal.groupBy("kind", "normal").agg(F.count(F.lit(1)).alias("variants"))
              .where(F.col("variants") >= 2))
    return normal.join(shared, ["kind", "normal"]).select(
        "kind", "value", "normal", "rows", "variants")
