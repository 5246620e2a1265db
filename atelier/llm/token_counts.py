"""Count the tokens of texts by byte-pair merging, without producing their ids.

A text starts as one symbol per character in a linked list. The adjacent pair
of the best merge is popped from a heap and joined until none is left: the count
is the number of symbols less the number of merges. Characters that the
vocabulary lacks count one token per UTF-8 byte.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.parts import PartCache, read_model

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

#: Cuts normalised text before every run of word marks, which no piece crosses from the left, and around line ends.
PARTS = re.compile("▁*[^▁\n]+|▁+|\n").findall


def count_merged(symbols: str, costs: dict[str, float]) -> int:
    """Tokens left after merging ``symbols``; of equal costs the leftmost pair merges first."""
    n = len(symbols)
    pieces: list[str | None] = list(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [
        (costs[pair], i, 2) for i in range(n - 1) if (pair := symbols[i : i + 2]) in costs
    ]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, left, size = heapq.heappop(heap)
        right = after[left] if pieces[left] else n
        if right >= n or len(pieces[left]) + len(pieces[right]) != size:
            continue  # one side has merged otherwise since
        pieces[left] += pieces[right]
        pieces[right] = None
        after[left] = after[right]
        if after[left] < n:
            before[after[left]] = left
        merges += 1
        for i in (before[left], left):
            if i >= 0 and after[i] < n and (pair := pieces[i] + pieces[after[i]]) in costs:
                heapq.heappush(heap, (costs[pair], i, len(pair)))
    unknown = (p for p in pieces if p and p not in costs)
    return n - merges + sum(len(p.encode()) - 1 for p in unknown)


@lru_cache(maxsize=2)
def _counter(model: bytes):
    """The model's normaliser, and a cache of counts per part, kept by the worker across tasks."""
    from sentencepiece import SentencePieceProcessor

    m = SentencePieceProcessor(model_proto=model)
    normal = [i for i in range(m.vocab_size()) if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i))]
    costs = {m.id_to_piece(i): -m.get_score(i) for i in normal}
    return m.normalize, PartCache(lambda part: count_merged(part, costs))


def count_tokens(docs: DataFrame, model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document: UTF-8 bytes, tokens under a SentencePiece BPE ``model``, and whether they exceed ``limit``.

    ``docs`` has doc_id and text, other columns are ignored. A null or empty text
    has no bytes and no tokens. Repeated rows are counted each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalize, counts = _counter(shipped.value)
        for batch in batches:
            n = [sum(map(counts.__getitem__, PARTS(normalize(t)))) if t else 0 for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    shipped = docs.sparkSession.sparkContext.broadcast(model)
    text = F.coalesce("text", F.lit(""))
    return (
        docs.select(F.col("doc_id").cast("long"), text, F.octet_length(text).cast("long"))
        .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document of the tables under ``root``."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), read_model(MODEL))
