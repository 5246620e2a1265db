"""Join documents whose word 5-grams have a Jaccard similarity of at least 0.8.

Documents with the same set of 5-grams are one text from the start. Texts that
share a band of MinHash values are candidates; blocks of candidate texts are then
compared value by value. After every few values a pair is dropped if the
posterior probability that its similarity reaches the threshold is below a
tolerance. The pairs left are verified on their full 5-gram sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.components import connected_components, stored
from atelier.llm.words import Words, split_words

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: A pair at the threshold shares none of 32 bands of 4 values with a probability of 5e-8.
BANDS, BAND_VALUES = 32, 4
VALUES = BANDS * BAND_VALUES
STEP = 16
TOLERANCE = 1e-7
BLOCK_TEXTS = 256

_rng = np.random.default_rng(5)
_FACTORS = _rng.integers(0, 1 << 31, VALUES).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _rng.integers(0, 1 << 32, VALUES).astype(np.uint32)
_BAND_FACTORS = _rng.integers(0, 1 << 62, (BANDS, BAND_VALUES)).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(words: Words, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's word n-grams, and where each text's begin; a text of fewer words is one n-gram."""
    hashes, first = words.windows(n)
    lengths = np.diff(words.offsets)
    for size in range(1, n):
        whole = words.offsets[:-1][lengths == size]
        own, at = words.windows(size)
        keep = np.searchsorted(at, whole)
        hashes, first = np.concatenate((hashes, own[keep])), np.concatenate((first, whole))
    order = np.argsort(first, kind="stable")
    return hashes[order], np.searchsorted(first[order], words.offsets)


def minhashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of ``VALUES`` MinHash values for each non-empty run of ``hashes``."""
    low = hashes.astype(np.uint32)
    starts = bounds[:-1]
    out = np.empty((len(starts), VALUES), np.uint32)
    for k in range(VALUES):
        out[:, k] = np.minimum.reduceat((low ^ _OFFSETS[k]) * _FACTORS[k], starts)
    return out


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, words in split_words(batch.column(1)):
            hashes, bounds = shingles(words)
            full = np.flatnonzero(np.diff(bounds))
            text, values, bands = ([None] * (end - row) for _ in range(3))
            if len(full):
                rows = minhashes(hashes, np.append(bounds[full], len(hashes)))
                keys = (rows.reshape(-1, BANDS, BAND_VALUES) * _BAND_FACTORS).sum(axis=2)
                keys = ((keys ^ (keys >> np.uint64(31))) * _BAND_FACTORS[:, 0]).view(np.int64)
                for k, doc in enumerate(full):
                    own = np.unique(hashes[bounds[doc] : bounds[doc + 1]])
                    text[doc] = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                    values[doc], bands[doc] = rows[k].tobytes(), keys[k]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row), pa.array(text, pa.binary()), pa.array(values, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_id", "minhash", "bands"],
            )


def least_matches(similarity: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """By values compared so far, the fewest equal ones with which a pair stays a candidate.

    With a uniform prior, the probability that the similarity reaches the
    threshold after m of n matches is that of at most m successes in n + 1 trials.
    """
    least = {}
    for n in range(STEP, VALUES + 1, STEP):
        below = np.cumsum([comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m) for m in range(n + 1)])
        least[n] = int(np.searchsorted(below, tolerance))
    return least


def candidate_pairs(left: np.ndarray, right: np.ndarray, least: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two MinHash tables that survive the comparison of all values."""
    a, b = np.divmod(np.arange(len(left) * len(right)), len(right))
    matches = np.zeros(len(a), np.int16)
    for n, fewest in least.items():
        for k in range(n - STEP, n):
            matches += left[a, k] == right[b, k]
        stay = matches >= fewest
        a, b, matches = a[stay], b[stay], matches[stay]
    return a, b


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, from slices of their incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n[column] > 1
    owner, column = owner[shared], (np.cumsum(n > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total


def _verify(similarity: float):
    least = least_matches(similarity)

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        """Links within a block, or between two: per text, the documents it is linked to and a text it leads to."""
        group = group.sort_values(["second", "doc_id"]).reset_index(drop=True)
        values = np.frombuffer(b"".join(group["minhash"]), np.uint32).reshape(-1, VALUES)
        second = int(group["second"].sum())
        cut = len(group) - second
        a, b = candidate_pairs(values[:cut], values[cut:] if second else values, least)
        b = b + cut if second else b
        a, b = a[a < b], b[a < b]
        used, at = np.unique(np.concatenate((a, b)), return_inverse=True)
        links, root = np.zeros(len(group), np.int64), np.arange(len(group))
        if len(used):
            sets = []
            for _, _, words in split_words(pa.array(group["text"].iloc[used], pa.large_string())):
                hashes, bounds = shingles(words)
                sets += [np.unique(hashes[i:j]) for i, j in zip(bounds, bounds[1:])]
            size = np.array([len(s) for s in sets])
            i, j = at[: len(a)], at[len(a) :]
            both = overlaps(sets)[i, j].astype(np.float64)
            near = both >= similarity * (size[i] + size[j] - both) - 1e-9
            a, b = a[near], b[near]
            copies = group["copies"].to_numpy()
            links += np.bincount(a, copies[b], len(group)).astype(np.int64) + np.bincount(b, copies[a], len(group)).astype(np.int64)
            while True:  # every text takes the least root among its neighbours until none changes
                low = np.minimum(root[a], root[b])
                new = root.copy()
                np.minimum.at(new, a, low)
                np.minimum.at(new, b, low)
                new = new[new]
                if (new == root).all():
                    break
                root = new
        ids = group["doc_id"].to_numpy()
        linked = links > 0
        return pd.DataFrame({"doc_id": ids[linked], "links": links[linked], "root": ids[root[linked]]})

    return verify


def _candidate_blocks(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidate texts in blocks of about ``BLOCK_TEXTS``, and the pairs of blocks that share a band.

    Texts go to blocks by the least text they reach over two bands, so a group of
    near copies fills few blocks and most groups one.
    """
    members = texts.select("doc_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n"), F.min("doc_id").alias("least")).where("n > 1")
    members = stored(members.join(shared.select("band", "least"), "band"), "band-members")
    near = members.groupBy("doc_id").agg(F.min("least").alias("least"))
    further = members.select("doc_id", "band").join(near, "doc_id").groupBy("band").agg(F.min("least").alias("least"))
    label = members.select("doc_id", "band").join(further, "band").groupBy("doc_id").agg(F.min("least").alias("label"))
    sizes = label.groupBy("label").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    blocks = stored(label.join(sizes, "label").select("doc_id", F.xxhash64("label", part).alias("block")), "blocks")
    reach = members.select("doc_id", "band").join(blocks, "doc_id").select("band", "block").distinct()
    pairs = reach.join(reach.withColumnRenamed("block", "other"), "band").where("block <= other")
    return blocks, pairs.select("block", "other").distinct()


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    ``docs`` has unique doc_ids and text; other columns are ignored. n_links
    counts the other documents of at least ``similarity``; documents connected by
    links form a class, named by its least doc_id. Texts of fewer than five words
    match only texts of the same words. Null texts and texts without words are
    linked to nothing and are classes of their own.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = docs.mapInArrow(_signatures, "doc_id long, text_id binary, minhash binary, bands array<long>")
    signed = stored(signed, "minhashes")
    groups = signed.where("text_id IS NOT NULL").groupBy("text_id")
    copies = stored(groups.agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "copies")
    texts = signed.join(copies.select(F.col("first").alias("doc_id"), "copies"), "doc_id")
    blocks, pairs = _candidate_blocks(texts)
    sides = pairs.select("block", "other", F.col("block").alias("own"), F.lit(0).alias("second")).union(
        pairs.where("block <> other").select("block", "other", "other", F.lit(1))
    )
    texts = texts.select("doc_id", "copies", "minhash").join(blocks, "doc_id").withColumnRenamed("block", "own")
    found = stored(
        sides.join(texts.join(docs, "doc_id"), "own")
        .select("block", "other", "second", "doc_id", "copies", "minhash", "text")
        .groupBy("block", "other")
        .applyInPandas(_verify(similarity), "doc_id long, links long, root long"),
        "links",
    )
    links = found.groupBy(F.col("doc_id").alias("first")).agg(F.sum("links").alias("links"))
    classes = connected_components(spark, found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    known = (
        copies.join(links, "first", "left")
        .join(classes.withColumnRenamed("node", "first"), "first", "left")
        .select(
            "text_id",
            F.coalesce("component", "first").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    return signed.select("doc_id", "text_id").join(known, "text_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with only the document of the least doc_id of every class.

    Documents without a doc_id all stay, even copies, as nothing tells them apart.
    """
    others = near_duplicates(docs, similarity).where("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of every document of the tables under ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
