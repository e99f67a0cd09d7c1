"""Writers: request and allocation tables, and the text report.

Each write publishes a new version of the output, which replaces the earlier one for
readers only once it is complete (see :mod:`cellarmatch.sources.publish`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarmatch.functions.ordering import number_rows
from cellarmatch.sources.publish import publish


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as parquet in ``path`` and read it back."""
    return df.sparkSession.read.parquet(publish(df.sparkSession, path, df.write.parquet))


def report_lines(allocation: DataFrame) -> DataFrame:
    """``line_no, line`` of the report of an allocation ``(person, item)``.

    Line 1 is the number sold; then one ``person<TAB>item`` line per sale,
    sorted by person, then item, in binary string order. Ids are written as
    stored, without quoting. An empty allocation gives the single line 0.
    """
    body = number_rows(allocation.select("person", "item"),
                       [F.col("person").asc(), F.col("item").asc()], "position")
    body = body.select((F.col("position") + 1).alias("line_no"),
                       F.concat(F.col("person"), F.lit("\t"), F.col("item")).alias("line"))
    total = (allocation.agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit(1).cast("bigint").alias("line_no"),
                     F.col("n").cast("string").alias("line")))
    return total.unionByName(body)


def write_report(lines: DataFrame, path: str) -> DataFrame:
    """Publish report lines as text in ``path``, and return them. Part files in name
    order hold the lines in order: range partitions by ``line_no`` become part-00000,
    part-00001 and so on, each sorted within itself."""
    publish(lines.sparkSession, path, sorted_lines(lines).write.text)
    return lines


def sorted_lines(lines: DataFrame) -> DataFrame:
    """Report lines, ready to be written as text."""
    return lines.repartitionByRange("line_no").sortWithinPartitions("line_no").select("line")
