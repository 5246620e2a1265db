"""Tokenize documents and store their ids in packed, ordered token files.

A token file is a Parquet file whose rows are segments of whole documents in
ascending doc_id order: the documents' ids and lengths, the words of their
Simple-8b coded tokens, the word offset of every block, and escaped ids. Files
and segments follow each other in the same order, so the dataset is one long
token stream.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from atelier.llm import simple8b
from atelier.llm.parts import PARTS, PartCache, byte_values, read_model
from atelier.session import fresh_dir

MODEL = "byte_bpe_50k.json"
END_ID = 0
SEGMENT_TOKENS = 1 << 20

#: A word of Latin letters, perhaps after a line end and before punctuation, which the model splits off.
PLAIN_WORD = re.compile("(\n?)([ ]?[A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\\[-`{-~]*)")

_SEGMENT = "file int, segment int, n_tokens long, doc_ids array<long>, lengths array<long>, words binary, blocks binary, escapes binary"
_SEGMENT_TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
_SEGMENT_NAMES = [field.split()[0] for field in _SEGMENT.split(", ")]


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PartCache:
    """A part's ids as little-endian unsigned 32-bit integers, kept by the worker across tasks."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(model)
    byte_names = {b: c for c, b in byte_values().items()}

    def encode(part: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(part)
        if plain and plain[2] != part:
            return b"".join(parts[p] for p in plain.groups() if p)
        if plain:  # one word for the merges, with a character for each byte
            ids = [t.id for t in tokenizer.model.tokenize(part.encode().decode("latin-1").translate(byte_names))]
        else:
            ids = tokenizer.encode(part, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    parts = PartCache(encode)
    return parts


def _segment(file: int, number: int, docs: list, tokens: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(tokens), "<u4")
    words, blocks, escapes = simple8b.encode(ids)
    row = [file, number, len(ids), docs, [len(t) // 4 for t in tokens]]
    row += [words.astype("<u8").tobytes(), blocks.astype("<u4").tobytes(), escapes.astype("<u8").tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _SEGMENT_TYPES)], _SEGMENT_NAMES)


def write_token_files(docs: DataFrame, path: str, model: bytes, end_id: int = END_ID) -> None:
    """Encode every whole text with a tokenizers ``model`` and write token files to the new folder ``path``.

    ``docs`` has doc_id and text, other columns are ignored. Each document ends
    with ``end_id``, so a null or empty text has that id alone. Rows with equal
    doc_ids are stored next to each other; a null doc_id comes first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, end = _encoder(shipped.value), np.array([end_id], "<u4").tobytes()
        file, number, ids, tokens, held = 0, 0, [], [], 0
        for batch in batches:
            for file, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(doc)
                tokens.append(b"".join([*map(parts.__getitem__, PARTS.findall(text or "")), end]))
                held += len(tokens[-1]) // 4
                if held >= SEGMENT_TOKENS:
                    yield _segment(file, number, ids, tokens)
                    number, ids, tokens, held = number + 1, [], [], 0
        if ids:
            yield _segment(file, number, ids, tokens)

    shipped = docs.sparkSession.sparkContext.broadcast(model)
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select(F.spark_partition_id(), "doc_id", "text")
        .mapInArrow(encode, _SEGMENT)
        .write.option("compression", "none")
        .parquet(path)
    )


def _with_starts(segments: DataFrame) -> DataFrame:
    """Add each segment's position in the whole token stream: sums over files first, then within each file."""
    sizes = segments.select("file", "segment", "n_tokens")
    files = sizes.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = W.orderBy("file").rowsBetween(W.unboundedPreceding, -1)
    within = W.partitionBy("file").orderBy("segment").rowsBetween(W.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before_file")
    starts = sizes.select("file", "segment", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("before"))
    starts = starts.join(files.select("file", offset), "file")
    return segments.join(
        starts.select("file", "segment", (F.col("before_file") + F.col("before")).alias("start")), ["file", "segment"]
    )


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
    """doc_id, start and ids of each document of a batch of segments."""
    for row in batch.to_pylist():
        ids = simple8b.decode(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["escapes"], "<u8"))
        at = 0
        for doc, length in zip(row["doc_ids"], row["lengths"]):
            yield doc, row["start"] + at, ids[at : at + length].astype("<u4")
            at += length


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files under ``path``: doc_id, start in the stream, and its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, start, ids in _documents(batch):
                yield pa.RecordBatch.from_pylist([{"doc_id": doc, "start": start, "ids": ids.astype(np.int64)}], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.list_(pa.int64()))])
    return _with_starts(spark.read.parquet(path)).mapInArrow(read, "doc_id long, start long, ids array<long>")


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """Start, length and CRC-32 of every document's ids as read back from the token files."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, start, len(ids), zlib.crc32(ids.tobytes())) for doc, start, ids in _documents(batch)]
            columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _with_starts(spark.read.parquet(path)).mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents under ``root`` to token files in the shared folder and describe what reads back."""
    path = fresh_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path, read_model(MODEL))
    return token_file_digests(spark, path)
