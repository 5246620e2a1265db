"""Encode text into SentencePiece ids by a streaming Viterbi search, and decode ids exactly.

The search finds the segmentation of the highest total piece score. It keeps
only the stretch since the last boundary that every surviving path passes; as
soon as the paths from the last ``longest piece`` positions meet on a later
boundary, the pieces before it are final and their ids are committed.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.parts import MAX_PART_CHARS, PARTS, PartCache, read_model

MODEL = "piece_bpe_32k.model"
UNKNOWN_PENALTY = 10.0


@dataclass
class Vocabulary:
    """Pieces with spaces in place of word marks. Characters without a piece fall back to their bytes."""

    pieces: dict[str, tuple[float, int]]
    byte_ids: list[int]
    longest: int
    unknown: float
    joined: set[str]  # every two characters that some piece holds side by side

    @classmethod
    def load(cls, model: bytes) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        m = SentencePieceProcessor(model_proto=model)
        normal = [i for i in range(m.vocab_size()) if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i))]
        pieces = {m.id_to_piece(i).replace("▁", " "): (m.get_score(i), i) for i in normal}
        byte_ids = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        joined = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}
        return cls(pieces, byte_ids, max(map(len, pieces)), min(s for s, _ in pieces.values()) - UNKNOWN_PENALTY, joined)


def stream_ids(text: str, vocabulary: Vocabulary) -> Iterator[int]:
    """Yield the ids of the best segmentation of ``text`` as soon as they are final."""
    pieces, longest = vocabulary.pieces, vocabulary.longest
    base, scores, back = 0, [0.0], [0]  # scores[i], back[i]: of position base + i

    def commit(to: int) -> Iterator[int]:
        cuts = [to]
        while cuts[-1] > base:
            cuts.append(back[cuts[-1] - base])
        for end, start in zip(cuts[-2::-1], cuts[:0:-1]):
            known = pieces.get(text[start:end])
            yield from [known[1]] if known else [vocabulary.byte_ids[b] for b in text[start:end].encode()]

    for end in range(1, len(text) + 1):
        best, origin = scores[end - 1 - base] + vocabulary.unknown, end - 1
        for start in range(max(base, end - longest), end):
            if (span := text[start:end]) in pieces and (score := scores[start - base] + pieces[span][0]) > best:
                best, origin = score, start
        scores.append(best)
        back.append(origin)
        if end - base >= 2 * longest and end % longest == 0:
            alive = set(range(end - longest + 1, end + 1))
            while len(alive) > 1:  # the furthest path steps back until all stand on one boundary
                furthest = max(alive)
                alive.remove(furthest)
                alive.add(back[furthest - base])
            boundary = alive.pop()
            if boundary > base:
                yield from commit(boundary)
                scores, back, base = scores[boundary - base :], back[boundary - base :], boundary
    yield from commit(len(text))


@lru_cache(maxsize=2)
def _codec(model: bytes) -> tuple[PartCache, list[bytes]]:
    """A cache of ids per part, kept by the worker across tasks, and the bytes each id stands for."""
    vocabulary = Vocabulary.load(model)
    table = {i: piece.encode() for piece, (_, i) in vocabulary.pieces.items()}
    table |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}

    def encode(part: str) -> bytes:
        short = len(part) <= MAX_PART_CHARS
        for cut in range(len(part) - 1, max(0, len(part) - 4), -1):
            if short and part[cut - 1 : cut + 1] not in vocabulary.joined:  # every path passes here, as before punctuation
                return parts[part[:cut]] + parts[part[cut:]]
        return array("i", stream_ids(part, vocabulary)).tobytes()

    parts = PartCache(encode)
    return parts, [table.get(i, b"") for i in range(max(table) + 1)]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: its ids, their number, and whether they decode to exactly its text.

    ``docs`` has doc_id and text, other columns are ignored. A text is encoded
    behind one leading space, as SentencePiece does; null and empty texts have no
    ids. The parts between word boundaries, which no piece crosses, are searched
    once and remembered.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, table = _codec(shipped.value)
        for batch in batches:
            ids, exact = [], []
            for text in batch.column(1).to_pylist():
                own = b"".join(map(parts.__getitem__, PARTS.findall(" " + text))) if text else b""
                ids.append(np.frombuffer(own, "<i4"))
                exact.append(b"".join(map(table.__getitem__, ids[-1].tolist()))[1:] == (text or "").encode())
            n = np.array([len(x) for x in ids], np.int32)
            flat = np.concatenate([np.zeros(0, np.int32), *ids])
            lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(n))).astype(np.int32), flat)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(exact), lists], ["doc_id", "n_tokens", "exact", "ids"]
            )

    shipped = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, n_tokens int, exact boolean, ids array<int>"
    )


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id and text of rows with doc_id and ids; a null list decodes to an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = _codec(shipped.value)
        for batch in batches:
            texts = [b"".join(map(table.__getitem__, ids or []))[1:].decode() for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    shipped = encoded.sparkSession.sparkContext.broadcast(model)
    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, text string")


def encoding_job(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece ids of every document of the tables under ``root``."""
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"), read_model(MODEL))
