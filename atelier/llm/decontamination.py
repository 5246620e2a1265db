"""Find and remove benchmark passages in training documents.

Every benchmark item is cut into windows of ``n`` words (an item of fewer words
is one window). A hash set of the windows is broadcast, every document's words
are scanned against it, and each hit is confirmed word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.components import stored
from atelier.llm.words import split_words

NGRAM = 10
#: Most windows broadcast at once; a larger benchmark is scanned for in several passes.
WINDOWS_PER_PASS = 500_000

#: What a scan adds to a document: its words, the word spans hit, and the items they come from.
FOUND = "_contamination"
_FOUND = "n_words long, spans array<struct<first:long,last:long>>, items array<long>"
_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def _item_windows(n: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for row, end, words in split_words(batch.column(1)):
                out = []
                for item, a, b in zip(ids[row:end], words.offsets, words.offsets[1:]):
                    size = min(n, int(b - a))
                    out += [(item, size, words.phrase(i, size)) for i in range(a, b - size + 1) if size]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[k] for x in out], t) for k, t in enumerate((pa.int64(), pa.int32(), pa.binary()))],
                    ["item_id", "size", "phrase"],
                )

    return windows


def _phrase_hashes(phrases: list[bytes], size: int) -> np.ndarray:
    found = [words.windows(size)[0] for _, _, words in split_words(pa.array([p.decode() for p in phrases]))]
    return np.concatenate(found)


def _index(rows: list) -> dict[int, tuple[np.ndarray, dict[bytes, list[int]]]]:
    """By window size: the sorted hashes, and the items of each phrase."""
    sizes: dict[int, dict[bytes, list[int]]] = {}
    for size, phrase, items in rows:
        sizes.setdefault(size, {})[bytes(phrase)] = items
    return {size: (np.unique(_phrase_hashes(list(x), size)), x) for size, x in sizes.items()}


def _scan(index, text: int):
    """Add the hits of one broadcast ``index`` to those found before, which the last column holds; ``text`` is a column."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = batch.column(batch.num_columns - 1).to_pylist()
            n_words, spans, all_items = [], [], []
            for row, end, words in split_words(batch.column(text)):
                hit_words = np.zeros(len(words.hashes) + 1, np.int64)
                items: dict[int, set[int]] = {}
                for doc, found in enumerate(before[row:end]):
                    for span in found["spans"]:
                        hit_words[words.offsets[doc] + span["first"]] += 1
                        hit_words[words.offsets[doc] + span["last"] + 1] -= 1
                        items.setdefault(doc, set()).update(found["items"])
                for size, (known, phrases) in index.value.items():
                    hashes, first = words.windows(size)
                    at = np.searchsorted(known, hashes)
                    at[at == len(known)] = 0
                    hits = first[known[at] == hashes]
                    docs = np.searchsorted(words.offsets, hits, "right") - 1
                    for word, doc in zip(hits.tolist(), docs.tolist()):
                        found = phrases.get(words.phrase(word, size))
                        if found is not None:
                            hit_words[word] += 1
                            hit_words[word + size] -= 1
                            items.setdefault(doc, set()).update(found)
                covered = np.cumsum(hit_words)[:-1] > 0
                for doc in range(end - row):
                    a, b = words.offsets[doc], words.offsets[doc + 1]
                    if doc not in items:
                        spans.append([])
                        continue
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], covered[a:b], [0])).astype(np.int8)))
                    spans.append([{"first": f, "last": t - 1} for f, t in edges.reshape(-1, 2).tolist()])
                n_words += np.diff(words.offsets).tolist()
                all_items += [sorted(items.get(d, ())) for d in range(end - row)]
            found = [pa.array(n_words, pa.int64()), pa.array(spans, _SPANS), pa.array(all_items, pa.list_(pa.int64()))]
            found = pa.StructArray.from_arrays(found, ["n_words", "spans", "items"])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], batch.schema.names)

    return scan


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, n: int = NGRAM, windows_per_pass: int = WINDOWS_PER_PASS
) -> DataFrame:
    """``docs`` with one more column, ``FOUND``: n_words, the spans of words that occur in the benchmark, and their items.

    ``docs`` needs a text and ``benchmark`` item_id and text. A null text has no
    words. Repeated benchmark rows count once, items without an id mark spans but
    are not listed, and an empty benchmark marks nothing. Each row of ``docs`` is
    marked by itself, whatever its other columns hold.

    A benchmark of more than ``windows_per_pass`` windows is scanned for slice by
    slice, so that what is broadcast stays bounded; every pass adds to the rows as
    the one before stored them.
    """
    windows = (
        benchmark.select(F.col("item_id").cast("long"), F.col("text"))
        .mapInArrow(_item_windows(n), "item_id long, size int, phrase binary")
        .groupBy("size", "phrase")
        .agg(F.collect_set("item_id").alias("items"))
    )
    passes = max(1, -(-windows.count() // windows_per_pass))
    nothing = F.from_json(F.lit('{"n_words": 0, "spans": [], "items": []}'), _FOUND)
    rows = docs.withColumn(FOUND, nothing)
    for k in range(passes):
        known = windows.where(F.pmod(F.xxhash64("phrase"), F.lit(passes)) == k).collect()
        index = docs.sparkSession.sparkContext.broadcast(_index([tuple(r) for r in known]))
        rows = (stored(rows, "marked") if k else rows).mapInArrow(_scan(index, docs.columns.index("text")), rows.schema)
    return rows


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, n: int = NGRAM, windows_per_pass: int = WINDOWS_PER_PASS
) -> DataFrame:
    """The doc_id of every document and what :func:`mark_contamination` finds in it, as columns."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return mark_contamination(texts, benchmark, n, windows_per_pass).select("doc_id", f"{FOUND}.*")


def contamination_report(docs: DataFrame, benchmark: DataFrame, n: int = NGRAM) -> DataFrame:
    """Counts per document of ``find_contamination``, with a digest of the items found."""
    ids = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda s, x: s + x["last"] - x["first"] + 1)
    return find_contamination(docs, benchmark, n).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def _cut(text: int):
    """Cut the spans found, which the last column holds, out of the column ``text``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f["spans"] for f in batch.column(batch.num_columns - 1).to_pylist()]
            out = batch.column(text).to_pylist()
            for row, end, words in split_words(batch.column(text)):
                for doc in range(row, end):
                    if not found[doc]:
                        continue
                    first, at, raw, kept = words.offsets[doc - row], 0, out[doc].encode(), []
                    start = words.text_starts[doc - row]
                    for span in found[doc]:
                        kept.append(raw[at : words.starts[first + span["first"]] - start])
                        at = words.ends[first + span["last"]] - start
                    out[doc] = b"".join([*kept, raw[at:]]).decode()
            columns = list(batch.columns)
            columns[text] = pa.array(out, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return cut


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = NGRAM,
    remove: str = "documents",
    windows_per_pass: int = WINDOWS_PER_PASS,
) -> DataFrame:
    """``docs`` without its benchmark passages.

    ``remove="documents"`` drops every row with a hit, ``remove="spans"`` keeps it
    and cuts the hit words out of its text. Other columns stay as they are. Rows
    are judged one by one, so repeated and missing doc_ids make no difference.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    marked = mark_contamination(docs, benchmark, n, windows_per_pass)
    if remove == "documents":
        return marked.where(F.size(f"{FOUND}.spans") == 0).select(docs.columns)
    return marked.mapInArrow(_cut(docs.columns.index("text")), marked.schema).select(docs.columns)


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document of the tables under ``root``."""
    return contamination_report(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    )
