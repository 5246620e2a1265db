"""Lexical search, tokenizer alignment and licence scans against brute-force versions, on small invented rows."""

import bisect
import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from atelier.llm import alignment, lexical_search, licenses
from atelier.llm.parts import read_model

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def frame(spark, texts, clashing="n_words int"):
    """Texts under their numbers, with one more column that results name too."""
    rows = [(i, t, -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {clashing}").repartition(3)


def ranked(docs, items, top):
    """Every document scored for every item; docs are (doc_id, text)."""
    bags = [(d, Counter(words(t))) for d, t in docs]
    n = sum(bool(b) for _, b in bags)
    total = sum(sum(b.values()) for _, b in bags)
    held = Counter(w for _, b in bags for w in b)
    weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for w, df in held.items()}
    out = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            m = 75 + (25 * sum(bag.values()) * n) // max(1, total)
            score = sum(weight[w] * (10**9 * bag[w] // (1000 * bag[w] + 12 * m)) for w in words(text) if w in bag)
            scores += [(-score, doc is None, doc)] if score else []
        out += [(item, r + 1, doc, -s) for r, (s, _, doc) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


@pytest.mark.parametrize("pairs, chunk", [(2_000_000, 1 << 20), (60, 100)])
def test_search_equals_scoring_everything(spark, monkeypatch, pairs, chunk):
    monkeypatch.setattr(lexical_search, "GROUP_PAIRS", pairs)
    monkeypatch.setattr(lexical_search, "CHUNK", chunk)
    rng = random.Random(3)
    made = lambda n: " ".join(rng.choice("ant Bee cow DOG eel é 42 fox, gnu. hen".split()) for _ in range(n))
    texts = [*[made(rng.randint(1, 12)) for _ in range(150)], *["cow dog"] * 40, None, "", "!?", "only other words"]
    docs = frame(spark, texts, "score int").unionByName(spark.createDataFrame([(None, "cow dog", 0)], "doc_id long, text string, score int"))
    items = [(i, made(rng.randint(1, 30))) for i in range(20)] + [(20, "unheard of"), (21, None), (22, ""), (23, "?")]
    table = spark.createDataFrame([(i, t, 1) for i, t in items + items[:3]], "item_id long, text string, rank int")
    got = lexical_search.rank_documents(docs, table, 7)
    assert sorted(map(tuple, got.collect()), key=str) == ranked([*enumerate(texts), (None, "cow dog")], items, 7)


def test_search_without_documents_or_items(spark):
    docs = frame(spark, ["a b"])
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.rank_documents(docs, items.withColumn("text", items.text.substr(5, 1))).count() == 0


PIECES = ["a", "b", " ", "  ", "\n", "the", "ing", "é", "一", "😀", "<s>", "<|endoftext|>", "'s", "▁", "\t", ".", ",", "\x00", "²", "12", "\r", ";\r", "}", "\x1c", "\x85", "<0x41>", "İ"]


def aligned(pair, texts):
    """Groups and links by comparing all ends, and counts over all texts."""
    found, counts = [], Counter()
    for text in texts:
        a = pair.byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pair.pieces.encode(text) if text else []
        tokens = [pair.a.tokens[i] for i in a], [pair.b.tokens[i] for i in b]
        ends = [list(accumulate(map(len, own))) for own in tokens]
        joined = {b"".join(own) for own in tokens}
        if not text or joined != {(" " + text).encode()}:
            found.append(None)
            continue
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [(defaultdict(list)) for _ in range(2)]
        for side, own, ids in zip(groups, ends, (a, b)):
            for end, i in zip(own, ids):
                side[bisect.bisect_left(cuts, end)].append(str(i))
        written = ";".join(",".join(groups[0][g]) + "|" + ",".join(groups[1][g]) for g in range(len(cuts)))
        partner = dict(zip(ends[1], b))
        links = [(i, partner[end]) for end, i in zip(ends[0], a) if end in partner]
        counts.update(links)
        found.append((len(a), len(b), len(cuts), links, hashlib.sha256(written.encode()).hexdigest()))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for f in found:
        if f is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            n_best = sum(counts[x] == best[x[1]] for x in f[3])
            yield *f[:3], len(f[3]), n_best, sum(counts[x] for x in f[3]), f[4]


@pytest.mark.parametrize("stretch, pairs", [(1 << 19, 2_000_000), (40, 200)])
def test_alignment_equals_comparing_all_ends(spark, monkeypatch, stretch, pairs):
    monkeypatch.setattr(alignment, "STRETCH_CHARS", stretch)
    monkeypatch.setattr(alignment, "MAX_PAIRS", pairs)
    rng = random.Random(5)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 25))) for _ in range(1500)]
    texts += ["the same"] * 3 + ["x" * 3000, "one two three four " * 50, None, "", " ", "\n"]
    models = read_model(alignment.BYTE_MODEL), read_model(alignment.PIECE_MODEL)
    got = alignment.align_tokenizers(frame(spark, texts, "n_a int"), *models).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == list(aligned(alignment.TokenPair(*models), texts))
    assert alignment.align_tokenizers(frame(spark, texts).limit(0), *models).count() == 0


def test_unaligned_tokens_of_random_ends():
    rng = random.Random(1)
    for n in (0, 1, 5, 40, 300):
        for share in (0.1, 0.6, 0.98):
            a, b = ([e for e in range(1, n) if rng.random() < share] + [n] * (n > 0) for _ in range(2))
            want = [i for i, e in enumerate(a) if e not in b], [i for i, e in enumerate(b) if e not in a]
            assert alignment.unaligned(a, b) == want


def test_license_places_equal_a_plain_scan(spark):
    rng = random.Random(2)
    some = "MIT mit License license, Apache General Public general LICENSE the é\n. 7".split(" ")
    texts = [" ".join(rng.choice(some) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    texts += [None, "", "...", "MIT License " * 3000, "licensemit license"]
    got = licenses.scan_licenses(frame(spark, texts)).collect()
    phrases = [(n.label, n.text.split()) for n in licenses.PHRASES]
    for row, text in zip(sorted(got, key=lambda r: r.doc_id), texts):
        own = words(text)
        places = [(i, label) for label, p in phrases for i in range(len(own)) if own[i : i + len(p)] == p]
        starts = [i for i, _ in places]
        want = len(own), len(places), min(starts, default=None), max(starts, default=None)
        assert tuple(row)[1:5] == want
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= {*row.labels.split(","), ""}
        assert row.score == (1 if places else 0) or row.labels != row.base_labels
    assert licenses.scan_licenses(frame(spark, texts).limit(0)).count() == 0


def test_notices_are_found_also_when_edited(spark):
    bsd = next(n.text for n in licenses.NOTICES if n.label == "bsd")
    texts = [
        f"Some code. {bsd}: more.",
        bsd.upper().replace("MODIFICATION", "CHANGES"),
        bsd.replace("source and binary", "source or binary"),  # lacks the key phrase
        "redistribution and use of these forms, source code and binary files",
        "Licensed under CC BY-NC 4.0.",
    ]
    got = {r.doc_id: r for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert [got[i].labels for i in range(5)] == ["bsd", "bsd", "", "", "cc-by,cc-by-nc"]
    assert got[0].score == 1 and 0.5 < got[1].score < 1 and got[3].score == 0
