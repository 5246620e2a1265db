"""Rank all documents for each item by weighted term frequency, scoring equal bags of words once.

Documents are first restricted to the items' vocabulary. Those left with the same
term frequencies and the same length factor get the same score for every item, so
they form one class: classes are scored once and then expanded to their members
in ascending doc_id order. Scores are whole numbers, so equal bags tie exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from atelier.llm.components import stored
from atelier.llm.words import split_words

TOP = 20

#: Items are searched in groups of about so many pairs of an item and a term, which every task holds.
GROUP_PAIRS = 2_000_000
#: Products of a class's term with an item's that are added up at once.
CHUNK = 1 << 20

_BAG = "doc_id long, n_words long, terms binary"
_FOUND = "item_id long, doc_id long, score long"


def _counted(owner: np.ndarray, term: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of an owner and a term, in order, and how often each occurs."""
    pairs, counts = np.unique(owner * n_terms + term, return_counts=True)
    return pairs // n_terms, pairs % n_terms, counts


class Items:
    """The items' ids, their vocabulary, and for each of its terms the items holding it."""

    def __init__(self, table: pa.Table):
        self.ids = table.column("item_id").combine_chunks().unique()
        number = {item: i for i, item in enumerate(self.ids.to_pylist())}
        rows = np.array([number[item] for item in table.column("item_id").to_pylist()], np.int64)
        hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for row, end, words in split_words(table.column("text")):
            hashes.append(words.hashes)
            owners.append(np.repeat(rows[row:end], np.diff(words.offsets)))
        self.vocabulary, term = np.unique(np.concatenate(hashes), return_inverse=True)
        term, self.items, self.counts = _counted(term, np.concatenate(owners), max(1, len(self.ids)))
        self.bounds = np.searchsorted(term, np.arange(len(self.vocabulary) + 1))


def _bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of words, and its terms of the vocabulary followed by their frequencies."""

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        for batch in batches:
            n_words, bags = [], []
            for row, end, words in split_words(batch.column(1)):
                at = np.searchsorted(known, words.hashes)
                at[at == len(known)] = 0
                hit = np.flatnonzero(known[at] == words.hashes)
                text = np.searchsorted(words.offsets, hit, "right") - 1
                text, term, tf = _counted(text, at[hit], len(known))
                n_words.append(np.diff(words.offsets))
                bounds = np.searchsorted(text, np.arange(end - row + 1)).tolist()
                term, tf = term.astype("<u4"), tf.astype("<u4")
                bags += [term[a:b].tobytes() + tf[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            if bags:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.concatenate(n_words)), pa.array(bags, pa.binary())],
                    ["doc_id", "n_words", "terms"],
                )

    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(restrict, _BAG)


def _bag(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(data, "<u4").astype(np.int64)
    return values[: len(values) // 2], values[len(values) // 2 :]


def _document_frequencies(bags: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64)
        for batch in batches:
            terms = np.concatenate([np.zeros(0, np.int64), *(_bag(b)[0] for b in batch.column(0).to_pylist())])
            more = np.bincount(terms, minlength=len(held))
            more[: len(held)] += held
            held = more
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(held[terms])], ["term", "texts"])

    return bags.select("terms").mapInArrow(count, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("df"))


def _classes(bags: DataFrame, n_docs: int, n_words: int, top: int) -> DataFrame:
    """Documents of equal terms, frequencies and length factor ``m``; of each class the first ``top`` doc_ids.

    Rows are dealt and sorted by a hash of the bag, and equal hashes are told apart by the bag itself.
    """
    m = F.expr(f"100 - 25 + (25 * n_words * {n_docs}L) div {max(1, n_words)}L").alias("m")
    rows = bags.where(F.length("terms") > 0).select("doc_id", m, "terms", F.xxhash64("terms").alias("hash"))
    key = ["hash", "m", "terms"]
    place = F.row_number().over(W.partitionBy(*key).orderBy(F.col("doc_id").asc_nulls_last()))
    # Spark keeps the first rows of each class before it shuffles, so a class of any size costs little.
    first = rows.withColumn("place", place).where(F.col("place") <= top)
    members = F.sort_array(F.collect_list(F.struct("place", "doc_id"))).getField("doc_id")
    return first.groupBy(*key).agg(members.alias("members")).select("m", "terms", "members")


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> np.ndarray:
    """Which rows are among the ``top`` of their item: highest score first, then smallest doc_id."""
    order = np.lexsort((doc, -score, item))
    first = np.searchsorted(item[order], item[order])
    return order[np.arange(len(order)) - first < top]


def _scored(classes: DataFrame, items: Items, weights: np.ndarray, top: int) -> DataFrame:
    """The best ``top`` documents of every item in each partition of ``classes``."""
    none = np.iinfo(np.int64).max  # a missing doc_id comes last

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        its, weight = shipped.value
        n_items, sizes = len(its.ids), np.diff(its.bounds)
        best = [np.zeros(0, np.int64)] * 3  # item, score, doc_id
        floor = np.ones(n_items, np.int64)  # the least score that still matters
        for batch in batches:
            bags = [_bag(b) for b in batch.column(1).to_pylist()]
            lengths = np.array([len(terms) for terms, _ in bags])
            terms, tf = (np.concatenate(side) for side in zip(*bags))
            owner = np.repeat(np.arange(len(bags)), lengths)
            m = batch.column(0).to_numpy()[owner]
            value = weight[terms] * ((1_000_000_000 * tf) // (1000 * tf + 12 * m))
            work = np.cumsum(np.bincount(owner, sizes[terms], len(bags)).astype(np.int64) + n_items)
            members = batch.column(2).to_pylist()
            row = 0
            while row < len(bags):
                end = max(row + 1, int(np.searchsorted(work, (work[row - 1] if row else 0) + CHUNK, "right")))
                a, b = np.searchsorted(owner, [row, end])
                n = sizes[terms[a:b]]
                at = np.repeat(its.bounds[terms[a:b]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                cell = np.repeat(owner[a:b] - row, n) * n_items + its.items[at]
                total = np.zeros((end - row) * n_items, np.int64)
                np.add.at(total, cell, np.repeat(value[a:b], n) * its.counts[at])
                total = total.reshape(end - row, n_items)
                group, item = np.nonzero(total >= floor)
                if len(group):
                    docs = [members[row + g] for g in group.tolist()]
                    copies = np.array([len(d) for d in docs])
                    docs = np.array([none if d is None else d for some in docs for d in some], np.int64)
                    new = [np.repeat(item, copies), np.repeat(total[group, item], copies), docs]
                    best = [np.concatenate(c) for c in zip(best, new)]
                    keep = _best(*best, top)
                    best = [c[keep] for c in best]
                    full = np.flatnonzero(np.bincount(best[0], minlength=n_items) >= top)
                    last = np.searchsorted(best[0], full, "right") - 1
                    floor[full] = np.maximum(floor[full], best[1][last])
                row = end
        item, points, doc = best
        columns = [its.ids.take(pa.array(item)).cast(pa.int64()), pa.array(doc, mask=doc == none), pa.array(points)]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    shipped = classes.sparkSession.sparkContext.broadcast((items, weights))
    return classes.mapInArrow(score, _FOUND)


def _search(docs: DataFrame, items: Items, top: int) -> DataFrame:
    if not len(items.vocabulary):
        return docs.sparkSession.createDataFrame([], _FOUND)
    bags = stored(_bags(docs, items.vocabulary), "bags")
    sizes = bags.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    held = _document_frequencies(bags).toArrow()  # at most one row a term of the items
    df = np.zeros(len(items.vocabulary), np.int64)
    df[held.column("term").to_numpy()] = held.column("df").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * sizes[0] + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    return _scored(_classes(bags, *sizes, top), items, weights, top)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of every item with a score above 0: item_id, rank, doc_id, score.

    Terms are longest runs of digits, ASCII letters (A-Z as a-z) and non-ASCII
    characters. Equal scores rank by ascending doc_id, a missing doc_id last.
    ``docs`` has doc_id and text and ``items`` item_id and text; other columns are
    ignored. Null and empty texts have no terms and are never found. Repeated
    documents are ranked each; repeated items count once, and different texts
    under one item_id make up one item.
    """
    items = stored(items.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct(), "items")
    words = items.select(F.coalesce(F.sum(F.size(F.split("text", "[^0-9A-Za-z\\x{80}-\\x{10FFFF}]+"))), F.lit(0))).first()[0]
    groups = -(-words // GROUP_PAIRS)
    found = None
    for group in range(max(1, groups)):
        mine = items.where(F.pmod(F.xxhash64("item_id"), F.lit(max(1, groups))) == group)
        part = _search(docs, Items(mine.toArrow()), top)
        found = part if found is None else found.unionByName(part)
    order = W.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def lexical_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The best documents under ``root`` for every benchmark item."""
    docs, items = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(docs, items)
