"""Which dataset feeds which, derived from the lineage log rather than kept by hand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.session import fresh_dir, use_utc
from atelier.sources import tables


def lineage_edges(log: DataFrame) -> DataFrame:
    """Distinct (domain, job_name, input, output) edges: every input of a record paired with every output.

    ``domain`` is the record's ``extra['domain']`` tag, NULL when absent. Text
    is kept exactly. Records with no inputs or no outputs give no edge.
    """
    pairs = log.select(
        F.col("extra").getItem("domain").alias("domain"),
        "job_name",
        F.explode("inputs").alias("input"),
        "outputs",
    ).select("domain", "job_name", "input", F.explode("outputs").alias("output"))
    return pairs.distinct()


def lineage_edges_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return lineage_edges(tables.read_table(spark, root, tables.LINEAGE_LOG))


def _read_as(dataset: str) -> Column:
    """The names under which a dataset is read: its own, and those of all folders above it."""
    text = F.col(dataset)
    slashes = F.filter(F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))), lambda i: F.substring(text, i, F.lit(1)) == "/")
    return F.array_union(F.array(text), F.transform(slashes, lambda i: F.substring(text, F.lit(1), i - 1)))


def lineage_impact(log: DataFrame) -> DataFrame:
    """Every dataset that each source's data reached, over any number of jobs, and since when.

    A record reads its inputs and all that lies beneath them. It passes on what
    reached these before its own time, so a job that ran before the faulty data
    came is not blamed. Each round follows the data one job further from where it
    newly arrived, or arrived earlier than known, and stores what it found, until
    there is nothing new. NULL names are ignored.
    """
    spark = log.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    read = log.select("event_time", F.explode("inputs").alias("input"), "outputs")
    steps = read.select("event_time", "input", F.explode("outputs").alias("output"))
    steps = stored(steps.where("input IS NOT NULL AND output IS NOT NULL").distinct(), "lineage-steps")

    def follow(data: DataFrame) -> DataFrame:
        """Where the data of ``data`` (source, dataset, since) went next; without ``since`` it was always there."""
        names = data.select("source", "since", F.explode(_read_as("dataset")).alias("input"))
        later = names.join(steps, "input").where("since IS NULL OR event_time > since")
        return later.groupBy("source", F.col("output").alias("dataset")).agg(F.min("event_time").alias("since"))

    sources = read.where("input IS NOT NULL").select(F.col("input").alias("source"), F.col("input").alias("dataset")).distinct()
    never = F.lit(None).cast("timestamp")
    reached = stored(follow(sources.withColumn("since", never)).withColumn("known", never), "lineage-reached")
    while True:
        new = reached.where("since < known OR (known IS NULL AND since IS NOT NULL)")
        if new.isEmpty():
            break
        both = reached.select("source", "dataset", "since", F.col("since").alias("known")).unionByName(follow(new).withColumn("known", never))
        reached = stored(both.groupBy("source", "dataset").agg(F.min("since").alias("since"), F.min("known").alias("known")), "lineage-reached")
    return reached.select(
        F.col("source").alias("source_dataset"), F.col("dataset").alias("reached_dataset"), F.col("since").alias("first_reached_at")
    )


def lineage_impact_job(spark: SparkSession, root: str) -> DataFrame:
    return lineage_impact(tables.read_table(use_utc(spark), root, tables.LINEAGE_LOG))


LINEAGE_EDGES_SQL = """
SELECT DISTINCT extra['domain'] AS domain, job_name, i AS input, o AS output
FROM lineage_log, unnest(inputs) AS t1(i), unnest(outputs) AS t2(o)"""


LINEAGE_IMPACT_SQL = """
WITH RECURSIVE steps AS (
  SELECT DISTINCT event_time, i AS input, o AS output
  FROM lineage_log, unnest(inputs) AS t1(i), unnest(outputs) AS t2(o) WHERE i IS NOT NULL AND o IS NOT NULL
), sources AS (
  SELECT DISTINCT i AS source FROM lineage_log, unnest(inputs) AS t(i) WHERE i IS NOT NULL
), reached AS (
  SELECT source, output AS dataset, event_time FROM sources JOIN steps ON source = input OR starts_with(source, input || '/')
  UNION
  SELECT source, output, s.event_time FROM reached r JOIN steps s
    ON (dataset = input OR starts_with(dataset, input || '/')) AND s.event_time > r.event_time
)
SELECT source AS source_dataset, dataset AS reached_dataset, min(event_time) AS first_reached_at
FROM reached GROUP BY source, dataset"""
