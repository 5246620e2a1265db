"""Delete passages of whole lines that occurred before, in the same or another document.

The lines of all documents form sequences of line ids. Prefix doubling names
every run of 1, 2, 4, 8, ... lines by its first occurrence, as it does to sort a
suffix array; runs of one name share that prefix. Two overlapping runs of a
power of two name a run of any length, so the suffixes that share a prefix of at
least ``min_words`` words, the intervals of the longest-common-prefix array at
that depth, fall into one group. Each group keeps its first occurrence and the
later ones are deleted. Overlapping deletions add up to maximal repeated runs.

Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from atelier.llm.components import stored

MIN_WORDS = 50


def _lines() -> Column:
    return F.split("text", "\n", -1)


def _positions(docs: DataFrame) -> DataFrame:
    """A row per line with words: its place ``at`` among them, its number in the text, its words and its id."""
    lines = F.filter(F.transform(_lines(), lambda x, i: F.struct(i.alias("line"), x.alias("content"))), lambda x: F.trim(x["content"]) != "")
    content = F.col("x.content")
    return docs.select("doc_id", F.posexplode(lines).alias("at", "x")).select(
        "doc_id",
        "at",
        F.col("x.line").alias("line"),
        F.greatest(F.regexp_count(content, F.lit(r"\S+")), F.lit(1)).alias("words"),
        F.xxhash64(content).alias("id"),
        F.xxhash64(F.lit("second"), content).alias("id2"),
    )


def _named(runs: DataFrame, *ids: str) -> DataFrame:
    """Runs that occur more than once, with their first occurrence as their name."""
    firsts = runs.groupBy(*ids).agg(F.min(F.struct("doc_id", "at")).alias("name"), F.count("*").alias("n"))
    return runs.join(firsts.where("n > 1").drop("n"), list(ids)).drop(*ids)


def _doubled(names: DataFrame, half: int) -> DataFrame:
    """Names of runs of ``2 * half`` lines, from those of their two halves."""
    behind = names.select("doc_id", (F.col("at") - half).alias("at"), F.col("name").alias("second"))
    return _named(names.withColumnRenamed("name", "first").join(behind, ["doc_id", "at"]), "first", "second")


def _lines_needed(lines: Column, step: int, min_words: int) -> Column:
    """How many adjacent lines of an array reach ``min_words``, 0 if it has too few."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("n"), (lines[0]["at"] - step).alias("last"))

    def add(done: Column, x: Column) -> Column:
        more = (done["words"] < min_words) & (x["at"] == done["last"] + step)
        longer = F.struct((done["words"] + x["words"]).alias("words"), (done["n"] + 1).alias("n"), x["at"].alias("last"))
        return F.when(more, longer).otherwise(done)

    return F.aggregate(lines, start, add, lambda done: F.when(done["words"] >= min_words, done["n"]).otherwise(0))


def _runs(repeated: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of repeated lines with ``min_words``, from each line on and up to each line."""
    line = F.struct("at", "line", "words")
    own = W.partitionBy("doc_id").orderBy("at")
    ahead = F.collect_list(line).over(own.rowsBetween(0, min_words - 1))
    back = F.reverse(F.collect_list(line).over(own.rowsBetween(1 - min_words, 0)))
    rows = repeated.select("doc_id", "at", ahead.alias("ahead"), back.alias("back")).select(
        "doc_id", "at", "ahead", "back",
        _lines_needed(F.col("ahead"), 1, min_words).alias("on"),
        _lines_needed(F.col("back"), -1, min_words).alias("up"),
    )
    onward = rows.where("`on` > 0").select(
        "doc_id", "at", F.col("on").alias("n"), F.expr("ahead[0].line").alias("from"), F.expr("ahead[`on` - 1].line").alias("to")
    )
    upward = rows.where("up > 0").select(
        "doc_id", F.expr("at - up + 1"), "up", F.expr("back[up - 1].line"), F.expr("back[0].line")
    )
    return onward.union(upward).distinct()


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id and spans (from, to) of line numbers, counted from 0, that repeat earlier lines.

    ``docs`` has unique doc_ids and text. Documents come in the order of their
    ids. Lines count as equal if all their characters are; lines of white space
    only are passed over, and deleted within a passage. A passage is a run of
    lines with at least ``min_words`` words. Only documents with such spans are
    returned: null and empty texts have none.
    """
    positions = _positions(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    repeated = stored(_named(positions, "id", "id2"), "lines")
    runs = stored(_runs(repeated, min_words), "runs")
    longest = runs.agg(F.max("n")).first()[0] or 0
    names, size = repeated.select("doc_id", "at", "name"), 1
    every = names.withColumn("size", F.lit(1))
    while 2 * size <= longest:
        names, size = stored(_doubled(names, size), "runs-of-lines"), 2 * size
        every = every.unionByName(names.withColumn("size", F.lit(size)))
    # a run of n lines is named by its first and its last `size` lines, the largest power of two within n
    power = F.expr("CAST(power(2, length(bin(n)) - 1) AS INT)")
    tails = every.select("size", "doc_id", (F.col("at") + F.col("size")).alias("end"), F.col("name").alias("tail"))
    ends = runs.withColumn("size", power).withColumn("end", F.col("at") + F.col("n"))
    named = ends.join(every, ["size", "doc_id", "at"]).join(tails, ["size", "doc_id", "end"])
    firsts = named.groupBy("n", "name", "tail").agg(F.min(F.struct("doc_id", "at")).alias("kept"))
    again = named.join(firsts, ["n", "name", "tail"]).where(F.struct("doc_id", "at") > F.col("kept"))
    later = stored(again.select("doc_id", "from", "to"), "repeated-runs")
    before = W.partitionBy("doc_id").orderBy("from", "to").rowsBetween(W.unboundedPreceding, -1)
    fresh = F.coalesce((F.col("from") > F.max("to").over(before) + 1).cast("int"), F.lit(1))
    island = F.sum("fresh").over(W.partitionBy("doc_id").orderBy("from", "to"))
    joined = later.withColumn("fresh", fresh).withColumn("island", island).groupBy("doc_id", "island")
    spans = joined.agg(F.min("from").alias("from"), F.max("to").alias("to")).groupBy("doc_id")
    return spans.agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("spans"))


def delete_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from text, and n_lines and n_deleted counting its lines before and those cut.

    Other columns stay as they are, but for columns named n_lines or n_deleted,
    which are replaced. Null texts stay null and count no lines.
    """
    spans = repeated_passages(docs, min_words).select("doc_id", F.struct("spans").alias("_repeated"))
    found = F.coalesce(F.col("_repeated.spans"), F.array())
    starts = F.concat(F.transform(found, lambda x: x["from"]), F.array(F.size(_lines())))
    ends = F.concat(F.array(F.lit(-1)), F.transform(found, lambda x: x["to"]))
    gaps = F.zip_with(ends, starts, lambda end, start: F.slice(_lines(), end + 2, start - end - 1))
    cut = F.aggregate(found, F.lit(0), lambda n, x: n + x["to"] - x["from"] + 1)
    kept = F.when(F.size(found) > 0, F.array_join(F.flatten(gaps), "\n")).otherwise(F.col("text"))
    counted = {"n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(_lines())), "n_deleted": cut, "text": kept}
    others = [c for c in docs.columns if c not in ("n_lines", "n_deleted")]
    return docs.select(others).join(spans, "doc_id", "left").withColumns(counted).select(*others, "n_lines", "n_deleted")


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document under ``root`` without the passages that occurred before."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return delete_repeated_passages(docs)
