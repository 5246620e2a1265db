"""Align the tokens of two tokenizers over the same texts, and learn which tokens stand for each other.

Tokens are compared by the byte at which they end. Where both tokenizers cut the
same way, whole runs of end arrays agree at one index shift, and doubling probes
jump over them; only groups cut differently are walked token by token, after
which the shift is updated. Tokens that end together are linked, and the counts
of such links over the whole corpus tell which partner of a token is its best.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from atelier.llm.components import stored
from atelier.llm.parts import byte_values, read_model

BYTE_MODEL = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

#: How the byte-level model splits a text before it merges.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words of such length merge in quadratic time in the faster of the byte-level encoders.
LONG_WORD = re.compile(r"\s(?:\S{1000}|\s{1000})")
#: Where a long text may be cut, so that no token crosses.
CUT = re.compile(r"(?<=\S)(?=[ \n])")
STRETCH_CHARS = 1 << 19

#: So many linked pairs are sent to the tasks at once; more are looked up in further passes.
MAX_PAIRS = 2_000_000


def unaligned(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """The tokens of either side whose end is no end of the other; ``a`` and ``b`` are ends in order and close together."""
    inner_a, inner_b = [], []
    i, j, n = 0, 0, len(a)
    while i < n:
        step = 1
        while a[i : i + step] == b[j : j + step] and i < n:
            i += step
            j += step
            step *= 2
        if i >= n:
            break
        while step > 1:  # the run ends within the last probe
            step //= 2
            if a[i : i + step] == b[j : j + step]:
                i += step
                j += step
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                inner_a.append(i)
                i += 1
                x = a[i]
            else:
                inner_b.append(j)
                j += 1
                y = b[j]
        i += 1
        j += 1
    return inner_a, inner_b


class Tokens:
    """The tokens of one tokenizer as bytes."""

    def __init__(self, tokens: list[bytes], last: bytes):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        #: Each id as text with what follows it: a comma inside a group, else ``last``.
        self.names = np.array([b"%d%c" % (i, c) for c in (b",", last) for i in range(len(tokens))], object)

    def ends(self, ids: np.ndarray, text: bytes, lossless: bool = False) -> np.ndarray | None:
        """The byte after each token, or None if the tokens joined are not ``text``.

        The tokens of a ``lossless`` tokenizer differ from the text only where they miss some of it.
        """
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        if len(ids) == 0 or ends[-1] != len(text):
            return None
        if lossless:
            return ends
        at = np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(len(text))
        return ends if self.data[at].tobytes() == text else None


class TokenPair:
    """A byte-level and a SentencePiece tokenizer over the same texts."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.byte_level = Tokenizer.from_buffer(byte_model)
        self.byte_level.encode_special_tokens = True
        values = byte_values()
        vocabulary = self.byte_level.get_vocab(with_added_tokens=False)
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(values.get(c, 0) for c in token)
        special = {t.content for t in self.byte_level.get_added_tokens_decoder().values()}
        ranks = {tokens[i]: i for token, i in vocabulary.items() if token not in special}
        self.fast = Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.a = Tokens(tokens, b"|")
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        names = map(self.pieces.id_to_piece, range(self.pieces.vocab_size()))
        to_bytes = lambda i, p: bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
        self.b = Tokens([to_bytes(i, p) for i, p in enumerate(names)], b";")
        self.mark = self.pieces.piece_to_id("▁")

    def encode(self, part: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a part of a text that starts with white space."""
        if LONG_WORD.search(part):
            a = np.array(self.byte_level.encode(part, add_special_tokens=False).ids, np.int64)
        else:
            a = self.fast.encode_to_numpy(part, disallowed_special=()).astype(np.int64)
        if part == " ":
            b = [self.mark]
        elif part[0] == " ":  # the tokenizer puts this space before the text itself
            b = self.pieces.encode(part[1:])
        else:
            b = self.pieces.encode("\n" + part)[2:]
        return a, np.array(b, np.int64)

    def align(self, text: str) -> tuple[int, int, int, str, bytes]:
        """Tokens of either side, groups, their digest, and the pair of ids linked at the end of each group."""
        if not text:
            return _NOTHING
        text, at, n_a, n_b, links, digest = " " + text, 0, 0, 0, [], hashlib.sha256()
        while at < len(text):
            cut = CUT.search(text, at + STRETCH_CHARS)
            end = cut.start() if cut else len(text)
            part = text[at:end]
            a, b = self.encode(part)
            raw = part.encode()
            ends_a, ends_b = self.a.ends(a, raw, lossless=True), self.b.ends(b, raw)
            if ends_a is None or ends_b is None:
                return _NOTHING
            last_a, last_b = np.ones(len(a), bool), np.ones(len(b), bool)
            inner_a, inner_b = unaligned(ends_a.tolist(), ends_b.tolist())
            last_a[inner_a] = last_b[inner_b] = False
            links.append(a[last_a] * len(self.b.tokens) + b[last_b])
            # Groups follow each other, the first tokenizer's ids before the second's.
            before_b = np.append(0, np.flatnonzero(last_b) + 1)[np.cumsum(last_a) - last_a]
            until_a = (np.flatnonzero(last_a) + 1)[np.cumsum(last_b) - last_b]
            written = np.empty(len(a) + len(b), object)
            written[np.arange(len(a)) + before_b] = self.a.names[a + last_a * len(self.a.tokens)]
            written[np.arange(len(b)) + until_a] = self.b.names[b + last_b * len(self.b.tokens)]
            written = b"".join(written.tolist())
            digest.update(written if end < len(text) else written[:-1])
            n_a, n_b, at = n_a + len(a), n_b + len(b), end
        links = np.concatenate(links)
        return n_a, n_b, len(links), digest.hexdigest(), links.astype("<u4").tobytes()


_NOTHING = (0, 0, 0, "", b"")


@lru_cache(maxsize=1)
def _token_pair(byte_model: bytes, piece_model: bytes) -> TokenPair:
    return TokenPair(byte_model, piece_model)


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
_SCORED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary, n_best long, count_sum long"


def _aligned(docs: DataFrame, byte_model: bytes, piece_model: bytes) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _token_pair(*shipped.value)
        types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
        names = [field.split()[0] for field in _ALIGNED.split(", ")]
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                rows = zip(*(pair.align(t) for t in some.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([some.column(0), *map(pa.array, rows, types)], names)

    shipped = docs.sparkSession.sparkContext.broadcast((byte_model, piece_model))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _ALIGNED)


def link_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: columns pair and links. ``links`` holds the packed pairs of each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 2
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, len(b), 1000)):
            new = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), return_counts=True)
            both = np.concatenate([held[0], new[0].astype(np.int64)])
            pairs, at = np.unique(both, return_inverse=True)
            counts = np.bincount(at, np.concatenate([held[1], new[1]]), len(pairs)).astype(np.int64)
            held = [pairs, counts]
            if len(pairs) > MAX_PAIRS:
                yield pa.RecordBatch.from_arrays([*map(pa.array, held)], ["pair", "links"])
                held = [np.zeros(0, np.int64)] * 2
        yield pa.RecordBatch.from_arrays([*map(pa.array, held)], ["pair", "links"])

    return links.select("links").mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def _add_counts(rows: DataFrame, counts: pa.Table) -> DataFrame:
    """Add what the pairs in ``counts`` contribute to each document's sums."""
    order = np.argsort(pairs := counts.column("pair").to_numpy())
    table = pairs[order].astype(np.uint32), counts.column("links").to_numpy()[order], counts.column("best").to_numpy()[order]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = shipped.value
        for batch in batches:
            sums = []
            for packed in batch.column("links"):
                mine = np.frombuffer(packed.as_buffer(), "<u4")
                at = np.minimum(np.searchsorted(pairs, mine), len(pairs) - 1)
                known = pairs[at] == mine
                sums.append((np.count_nonzero(best[at] & known), links[at] @ known))
            columns = list(batch.columns)
            for k, more in zip((-2, -1), np.array(sums, np.int64).reshape(-1, 2).T):
                columns[k] = pa.array(columns[k].to_numpy() + more)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    shipped = rows.sparkSession.sparkContext.broadcast(table)
    return rows.mapInArrow(add, _SCORED)


def align_tokenizers(docs: DataFrame, byte_model: bytes, piece_model: bytes) -> DataFrame:
    """Groups and links of two tokenizers' tokens in every whole text.

    The byte-level model encodes a space and the text, the SentencePiece model
    the text, before which it puts a space itself. Returns doc_id, n_a and n_b
    (tokens of either), n_groups, n_links, n_best (links to a token's most
    frequent partner in all ``docs``, ties included), count_sum (how often each
    link occurs in all ``docs``, summed) and groups_sha256.

    ``docs`` has doc_id and text; other columns are ignored. Texts that are null,
    empty or not given back by both tokenizers have zeros and an empty digest.
    Repeated rows are aligned, and their links counted, each.
    """
    aligned = stored(_aligned(docs, byte_model, piece_model), "aligned")
    most = F.max("links").over(W.partitionBy(F.col("pair") % _pieces(piece_model)))
    counts = stored(link_counts(aligned).withColumn("best", F.col("links") == most), "links")
    rows = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    passes = -(-counts.count() // MAX_PAIRS)
    for k in range(passes):
        some = counts.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == k)
        rows = _add_counts(stored(rows, "counted") if k else rows, some.toArrow())
    columns = ["doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"]
    return rows.select(columns)


def _pieces(model: bytes) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model).vocab_size()


def alignment_job(spark: SparkSession, root: str) -> DataFrame:
    """Align both tokenizers over the documents under ``root``."""
    return align_tokenizers(spark.read.parquet(f"{root}/documents.parquet"), read_model(BYTE_MODEL), read_model(PIECE_MODEL))
