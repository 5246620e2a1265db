"""Score documents by how much better a target language model predicts them than a background one.

Both models predict a text byte by byte from the four bytes before, so they share
one vocabulary whatever the language. The background model counts every document,
the target model those of a target set. A document's score is its mean loss per
byte under the target model less that under the background model: the lower, the
more it reads like the target.

The counts are exact and form a distributed table. It grows far more slowly than
the corpus, as most n-grams of so few bytes soon recur. Documents are dealt by
their ids into groups of a few megabytes; each group looks up its distinct n-grams
once, so a frequent one costs a row per group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from atelier.llm.components import stored

#: Bytes of an n-gram, the last of which is predicted.
ORDER = 5
#: Weights of the prediction from four bytes, of that from two, and of even odds for all bytes.
LONG_WEIGHT, SHORT_WEIGHT, EVEN_WEIGHT = 0.7, 0.25, 0.05

#: Mean size of the groups that documents are counted and scored in.
GROUP_BYTES = 8 << 20

_COUNTS = "part long, key long, n long, n_target long"
_SCORES = "doc_id long, n_bytes long, target_loss double, background_loss double, score double"


def _table(columns: list, schema: str) -> pa.Table:
    return pa.table(columns, [field.split()[0] for field in schema.split(", ")])


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of the texts, as a number, and the texts' lengths in bytes.

    A-Z count as a-z, and zero bytes stand before every text.
    """
    coded = [(t or "").encode().lower() for t in texts]
    lengths = np.array([len(c) for c in coded], np.int64)
    data = np.frombuffer(bytes(ORDER - 1).join([b"", *coded]), np.uint8)
    keys = np.zeros(len(data) - ORDER + 1, np.int64)
    for j in range(ORDER):
        keys <<= 8
        keys |= data[j : j + len(keys)]
    marks = np.full(len(lengths), ORDER - 1)
    in_text = np.repeat(np.tile([True, False], len(lengths)), np.column_stack((lengths, marks)).ravel())
    return keys[in_text[: len(keys)]], lengths


def _count(part: tuple, docs: pa.Table, target: pa.Table) -> pa.Table:
    """The distinct n-grams of a group of documents, with their occurrences in all of them and in the target's."""
    found, lengths = ngrams(docs["text"].to_pylist())
    keys, n = np.unique(found, return_counts=True)
    wanted = pc.is_in(docs["doc_id"], value_set=target["doc_id"].combine_chunks(), skip_nulls=True).to_numpy()
    own, n_own = np.unique(found[np.repeat(wanted, lengths)], return_counts=True)
    n_target = np.zeros(len(keys), np.int64)
    n_target[np.searchsorted(keys, own)] = n_own
    return _table([np.full(len(keys), part[0].as_py(), np.int64), keys, n, n_target], _COUNTS)


def ngram_losses(counts: DataFrame) -> DataFrame:
    """key, target_loss and background_loss: the negative log probability of each n-gram's last byte after the others.

    After four bytes that a model has never seen it goes by the last two alone,
    and after two unseen bytes all next bytes have even odds, so the
    probabilities of the next byte always sum to one.
    """

    def share(n: str, context: str, unseen: Column) -> Column:
        """A count's share of all with the same context, which has at most 256 of them."""
        return F.coalesce(F.try_divide(F.col(n), F.sum(n).over(W.partitionBy(context))), unseen)

    def loss(n: str) -> Column:
        short = F.col(f"short_{n}")
        return -F.log(LONG_WEIGHT * share(n, "context", short) + SHORT_WEIGHT * short + EVEN_WEIGHT / 256)

    short = F.col("key").bitwiseAND(0xFFFFFF).alias("short")
    trigrams = counts.groupBy(short).agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target"))
    trigrams = trigrams.withColumn("context", F.shiftright("short", 8))
    trigrams = trigrams.select("short", *(share(n, "context", F.lit(1 / 256)).alias(f"short_{n}") for n in ("n", "n_target")))
    known = counts.select("*", short, F.shiftright("key", 8).alias("context")).join(trigrams, "short")
    return known.select("key", loss("n_target").cast("float").alias("target_loss"), loss("n").cast("float").alias("background_loss"))


def _score(found: pa.Table, docs: pa.Table) -> pa.Table:
    """Mean losses of a group's documents, from the losses of its distinct n-grams."""
    found = found.sort_by("key")
    known = found["key"].to_numpy()
    losses = np.column_stack([found[c].to_numpy() for c in ("target_loss", "background_loss")])
    n, means = np.zeros(len(docs), np.int64), np.zeros((len(docs), 2))
    for row, text in enumerate(docs["text"]):
        keys, _ = ngrams([text.as_py()])
        if len(keys):
            n[row], means[row] = len(keys), losses[np.searchsorted(known, keys)].mean(axis=0, dtype=np.float64)
    return _table([docs["doc_id"], n, means[:, 0], means[:, 1], means[:, 0] - means[:, 1]], _SCORES)


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, both mean losses, and their difference as score.

    ``docs`` has doc_id and text, ``target`` the doc_ids of the target set;
    other columns are ignored. Every document is counted and scored whole. Null
    and empty texts score 0. With an empty target set its model gives all bytes
    even odds.
    """
    n_parts = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1

    def dealt(rows: DataFrame, other: Column, *columns: str) -> GroupedData:
        """Rows in groups by doc_id, those without one by ``other``."""
        doc_id = F.col("doc_id").cast("long")
        part = F.pmod(F.xxhash64(F.coalesce(doc_id, other)), F.lit(n_parts)).alias("part")
        return rows.select(part, doc_id.alias("doc_id"), *columns).groupBy("part")

    texts, chosen = dealt(docs, F.xxhash64("text"), "text"), dealt(target.select("doc_id").distinct(), F.lit(0))
    ngrams_of_parts = stored(texts.cogroup(chosen).applyInArrow(_count, _COUNTS), "ngrams-of-groups")
    counts = ngrams_of_parts.groupBy("key").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target"))
    losses = ngram_losses(stored(counts, "ngram-counts"))
    found = ngrams_of_parts.select("part", "key").join(losses, "key")
    return found.groupBy("part").cogroup(texts).applyInArrow(_score, _SCORES)


def lm_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document under ``root`` against those labelled as of good quality."""
    good = spark.read.parquet(f"{root}/labels.parquet").where("quality = 1")
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"), good)
