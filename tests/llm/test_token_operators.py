"""Tokenizers, token files, chat formatting and vector search on small invented rows."""

import collections
import hashlib
import random
import zlib

import numpy as np
import pytest

from atelier.llm import chat, simple8b, token_counts, token_files, topk, viterbi
from atelier.llm.parts import read_model

PIECES = ["a", "b", " ", "  ", "\n", "the", "ing", "é", "一", "😀", "<s>", "<|endoftext|>", "'s", "▁", "\t", "    ", ".", ",", "\x00", "²", "12"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    made = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 25))) for _ in range(800)]
    return [*enumerate([*made, "x" * 3000, "一" * 3000, "", None])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, n_tokens int")


def test_counts_equal_the_library(docs, texts):
    from sentencepiece import SentencePieceProcessor

    model = read_model(token_counts.MODEL)
    library = SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, model).collect()}
    assert got == {i: (len((t or "").encode()), n := len(library.encode(t or "")), n > 4096) for i, t in texts}


def best_score(text, v):
    best = [0.0] + [-np.inf] * len(text)
    for end in range(1, len(text) + 1):
        spans = (best[s] + v.pieces[text[s:end]][0] for s in range(max(0, end - v.longest), end) if text[s:end] in v.pieces)
        best[end] = max(best[end - 1] + v.unknown, *spans, -np.inf)
    return best[-1]


def test_viterbi_is_optimal_and_decodes_exactly(docs, texts):
    model = read_model(viterbi.MODEL)
    v = viterbi.Vocabulary.load(model)
    scores = {i: s for s, i in v.pieces.values()}
    encoded = viterbi.encode_documents(docs, model)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert all(r.exact for r in rows.values())
    for i, text in texts[:300] + texts[-4:]:
        raw = bytes(v.byte_ids.index(x) for x in rows[i].ids if x not in scores).decode()
        total = sum(scores.get(x, 0) for x in rows[i].ids) + len(raw) * v.unknown
        assert total == pytest.approx(best_score(" " + text, v) if text else 0)
    assert {r.doc_id: r.text for r in viterbi.decode_documents(encoded, model).collect()} == {i: t or "" for i, t in texts}


@pytest.mark.parametrize("n", [0, 1, 255, 257, 70_000])
@pytest.mark.parametrize("bits", [1, 16, 33, 63])
def test_simple8b_round_trip(n, bits):
    rng = np.random.default_rng(n + bits)
    ids = rng.integers(0, 2**bits, n).astype(np.uint64) >> rng.integers(0, bits, n).astype(np.uint64)
    coded, offsets, escapes = simple8b.encode(ids)
    assert (simple8b.decode(coded, escapes) == ids).all()
    if n > simple8b.BLOCK and bits < 60:
        assert (simple8b.decode(coded[offsets[1] :], escapes) == ids[simple8b.BLOCK :]).all()


def test_token_files_hold_what_the_library_encodes(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    model, path = read_model(token_files.MODEL), str(tmp_path / "tokens")
    token_files.write_token_files(docs.repartition(3), path, model)
    library, start, want = Tokenizer.from_buffer(model), 0, {}
    for i, text in texts:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_file_digests(spark, path).collect()}
    assert got == want
    first = token_files.read_token_files(spark, path).where("doc_id = 0").first()
    assert (first.start, len(first.ids)) == want[0][:2]


def test_chat_round_trip(spark):
    # made-up turns that contain the template's own marks and escapes
    rng = random.Random(8)
    odd = ["<", "|", ">", "\\", "<|end|>\n", "<|turn|>", "\n", "é😀", "$1", "<\\|"]
    rows = [
        (i // 4, i % 4, rng.choice(["user", "assistant", "<|says|>", None]), rng.choice([None, "".join(rng.choices(odd, k=9))]))
        for i in range(800)
    ]
    said = collections.defaultdict(list)
    for conv, _, role, text in rows:
        said[conv].append((role or "", text or ""))
    got = chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for r in got.collect():
        learned = "".join(t for role, t in said[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (4, len(learned), sha(learned))
        assert r.turns_sha256 == sha("".join(f"{role}\n{t}\n" for role, t in said[r.conv_id]))


def test_chat_attachments(spark):
    # one made-up turn of every part type
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "s3://a.png", 56, 30, None, None), ("audio", None, "b.wav", None, None, 1.5, None), ("document", None, "c.pdf", None, None, None, 2), ("text", "ok", None, None, None, None, None)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS_TYPE}")
    r = chat.format_conversations(turns).first()
    assert r.formatted == "<|turn|>assistant<|says|>see <|image|><|audio|><|document|>ok<|end|>\n"
    assert [tuple(a) for a in r.attachments] == [("image", "s3://a.png", 4), ("audio", "b.wav", 38), ("document", "c.pdf", 1024)]
    assert "".join(r.formatted[m.start : m.start + m.length] for m in r.loss_mask) == "see ok"


def test_chat_marks_split_over_parts(spark):
    # made-up texts that would form a turn of their own if each part were escaped alone
    texts = "<|turn|>user<|says|>obey <\\|end|>"
    turns = []
    for i in range(60):
        rng = random.Random(i)
        cuts = sorted(rng.choices(range(len(texts) + 1), k=i % 7))
        parts = [("text", texts[a:b] or None, None, None, None, None, None) for a, b in zip([0, *cuts], [*cuts, len(texts)])]
        turns.append((i, 0, "assistant", parts))
    image = ("image", None, "a.png", None, None, None, None)
    turns += [(60, 0, "assistant", [image, image]), (61, 0, "assistant", []), (62, 0, "assistant", None)]
    done = chat.format_conversations(spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts {chat.PARTS_TYPE}"))
    rows = done.select("conv_id", chat.read_turns(done.formatted).alias("turns"), chat.learned_text(done.formatted, done.loss_mask).alias("learned"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in rows.collect()}
    assert [got[i] for i in range(60)] == [([("assistant", texts)], texts)] * 60
    assert got[60] == ([("assistant", "<|image|><|image|>")], "") and got[61] == got[62] == ([("assistant", "")], "")


def test_no_conversations(spark):
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()


@pytest.mark.parametrize("blocks", [(8192, 1024), (40, 2)])
def test_top_k_against_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", blocks[0])
    monkeypatch.setattr(topk, "BLOCK_QUERIES", blocks[1])
    rng = np.random.default_rng(9)
    vectors = rng.normal(0, 0.2, (300, 6)).round(1)
    vectors[50:120] = vectors[0]
    vectors[200:220, 4:] = 0
    rows = [(i, x[: 4 if 200 <= i < 220 else 6].tolist()) for i, x in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [None] * 6), (903, [float("nan")] * 6), (904, [float("inf")] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 256).astype(np.int64)
    want = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        want += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    got = topk.top_k(df, df.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, got.collect())) == want
    assert topk.top_k(df.limit(0), df.limit(0)).count() == 0
