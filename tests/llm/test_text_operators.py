"""Small invented texts with awkward rows: nulls, empty and repeated texts, extra columns with clashing names."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from atelier.llm import decontamination, line_dedup, lm_scoring, near_duplicates, toxicity
from atelier.llm.words import split_words

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, lang string, root string, n_deleted int"


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def frame(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "en", "clash", 0) for i, t in texts], schema)


def test_split_words_agree_with_the_pattern():
    rng = random.Random(1)
    texts = ["".join(rng.choice("abAB é-, \n0Zß") for _ in range(rng.randint(0, 60))) for _ in range(400)] + [None, "", "a"]
    seen = {}
    for row, end, found in split_words(pa.array(texts)[3:]):
        for text, a, b in zip(texts[3 + row : 3 + end], found.offsets, found.offsets[1:]):
            own = words(text)
            assert len(own) == b - a
            assert all(seen.setdefault(w, h) == h for w, h in zip(own, found.hashes[a:b]))
    assert len(set(seen.values())) == len(seen)


def contaminated(docs, items, n):
    windows = {}
    for item, text in items:
        w = words(text)
        size = min(n, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for i, size in itertools.product(range(len(w)), {len(k) for k in windows}):
            if tuple(w[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found |= windows[tuple(w[i : i + size])]
        out[doc] = (len(w), len(hit), len(found))
    return out


@pytest.mark.parametrize("windows_per_pass", [1_000_000, 5])
def test_contamination_against_brute_force(spark, windows_per_pass):
    rng = random.Random(2)
    make = lambda n: " ".join(rng.choice(["a", "B", "c,", "é", "d-e"]) for _ in range(n))
    docs = [(i, make(rng.randint(0, 30))) for i in range(60)] + [(90, None), (91, "")]
    items = [(i, make(rng.randint(3, 9))) for i in range(8)] + [(8, "unseen"), (9, None), (9, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contamination(frame(spark, docs), benchmark, 4, windows_per_pass).collect()
    got = {r.doc_id: (r.n_words, sum(s.last - s.first + 1 for s in r.spans), len(r["items"])) for r in found}
    assert got == contaminated(docs, items, 4)


def test_remove_contamination(spark):
    docs = frame(spark, [(1, "keep this. ONE two, three! And this"), (2, "clean"), (3, None)])
    benchmark = spark.createDataFrame([(7, "one two three")], "item_id long, text string")
    whole = decontamination.remove_contamination(docs, benchmark)
    assert whole.columns == docs.columns
    assert {r.doc_id for r in whole.collect()} == {2, 3}
    cut = {r.doc_id: r.text for r in decontamination.remove_contamination(docs, benchmark, remove="spans").collect()}
    assert cut == {1: "keep this. ! And this", 2: "clean", 3: None}
    assert decontamination.contamination_report(docs, benchmark.limit(0)).where("contaminated").count() == 0


@pytest.mark.parametrize("windows_per_pass", [500_000, 3])
def test_rows_without_or_with_repeated_ids_are_judged_each(spark, windows_per_pass):
    benchmark = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    rows = [(None, "one two three four", 1), (None, "clean", 2), (7, "three four five six", 3), (7, "clean too", 4), (7, "clean too", 4), (8, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items int").repartition(2)
    keep = lambda how: decontamination.remove_contamination(docs, benchmark, 4, how, windows_per_pass).collect()
    assert sorted(r["items"] for r in keep("documents")) == [2, 4, 4, 5]
    assert sorted((r["items"], r.text) for r in keep("spans") if r.text is not None) == [(1, ""), (2, "clean"), (3, ""), (4, "clean too"), (4, "clean too")]
    assert decontamination.find_contamination(docs, benchmark, 4, windows_per_pass).count() == 6


def without_passages(docs, min_words):
    """Every line covered by a long enough run of lines that begins at an earlier place too."""
    texts = [(d, t, [] if t is None else t.split("\n")) for d, t in sorted(docs)]
    rows = [[i for i, x in enumerate(lines) if x.strip(" ")] for _, _, lines in texts]
    out = {}
    for a, (doc, text, lines) in enumerate(texts):
        gone = set()
        for i in range(len(rows[a])):
            best = 0
            for b in range(a + 1):
                for j in range(i if b == a else len(rows[b])):
                    n = 0
                    while i + n < len(rows[a]) and j + n < len(rows[b]) and lines[rows[a][i + n]] == texts[b][2][rows[b][j + n]]:
                        n += 1
                    best = max(best, n)
            run = rows[a][i : i + best]
            if run and sum(len(lines[k].split()) for k in run) >= min_words:
                gone |= set(range(run[0], run[-1] + 1))
        out[doc] = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_line_dedup_against_brute_force(spark):
    rng = random.Random(3)
    lines = ["a", "b b", "c c c", "a", "", "  ", "d d d d d d d"]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 14)))) for i in range(40)] + [(99, None), (100, "")]
    df = line_dedup.delete_repeated_passages(frame(spark, docs), 6)
    assert {r.doc_id: r.text for r in df.collect()} == without_passages(docs, 6)
    assert line_dedup.delete_repeated_passages(frame(spark, docs).limit(0)).count() == 0


def test_near_duplicates_against_brute_force(spark):
    rng = random.Random(4)
    base = [[f"w{rng.randint(0, 999)}" for _ in range(60)] for _ in range(6)]
    docs = []
    for i in range(70):
        own = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            own[rng.randrange(60)] = f"x{i}"
        docs.append((i, " ".join(own)))
    docs += [(70, None), (71, ""), (72, "two words"), (73, "Two words!"), (74, "...")]
    sets = {d: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for d, t in docs}
    links, root = dict.fromkeys(sets, 0), {d: d for d in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((root[a], root[b]))
            root = {d: low if r == high else r for d, r in root.items()}
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(frame(spark, docs)).collect()}
    assert got == {d: (root[d], links[d]) for d in sets}
    assert near_duplicates.keep_one_of_each(frame(spark, docs)).count() == len(set(root.values()))


def test_posterior_keeps_pairs_at_the_threshold():
    least = near_duplicates.least_matches(0.8)
    assert least[16] < 16 * 0.5 and least[128] < 128 * 0.8
    assert all(b >= a for a, b in itertools.pairwise(least.values()))


def test_documents_without_id_stay(spark):
    text = "one two three four five six seven"
    docs = frame(spark, [(1, text), (2, text), (None, text), (None, "eight nine ten"), (None, None)])
    kept = near_duplicates.keep_one_of_each(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, "eight nine ten"), (0, text), (1, text)]


def toxic_corpus(n=600):
    """Invented prose in which one word in toxic texts is an insult made up for the test."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        text = [f"w{rng.randint(0, 300)}" for _ in range(rng.randint(5, 80))]
        if toxic := int(i % 4 == 0):
            text[rng.randrange(len(text))] = rng.choice(["blorgh", "snarfle"]) + rng.choice(["", "ed", "ing"])
        rows.append((i, " ".join(text), toxic))
    return rows


def test_toxicity_on_held_out_documents(spark):
    rows = toxic_corpus()
    docs = frame(spark, [(i, t) for i, t, _ in rows] + [(9000, None), (9001, "")])
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(9001, None)], "doc_id long, toxic int")
    network, _ = toxicity.fit(docs, labels.where(~toxicity.held_out()))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, network).collect()}
    held = {r.doc_id for r in docs.where(toxicity.held_out()).collect()}
    right = [(scores[i] >= 0.7) == bool(y) for i, _, y in rows if i in held]
    assert np.mean(right) > 0.95
    assert scores[9000] == scores[9001] and 0 <= scores[9000] < 0.7
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and 400 < kept.count() < 500
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()
    # Documents without a doc_id, and repeated ones, are judged by their texts.
    worst, best = (next(t for i, t, y in rows if y == kind and i in held) for kind in (1, 0))
    more = docs.unionByName(
        spark.createDataFrame([(None, worst), (None, best), (None, best)], "doc_id long, text string"), allowMissingColumns=True
    )
    without_id = toxicity.drop_toxic(more, labels).where("doc_id IS NULL").collect()
    assert [r.text for r in without_id] == [best, best]


def test_toxicity_thresholds_follow_the_mix_of_all_labels(spark, monkeypatch):
    """Training on as many toxic as clean texts must not make a word look worse that is mostly used in clean ones."""
    monkeypatch.setattr(toxicity, "TOXIC_SAMPLE", 100)
    monkeypatch.setattr(toxicity, "CLEAN_SAMPLE", 100)
    rng = random.Random(8)
    rows = []
    for i in range(6000):  # invented prose; "blorgh" is an insult made up for the test, "grumf" a rude word
        toxic = int(i % 20 == 0)
        word = ("blorgh" if i % 40 else "grumf") if toxic else "grumf" if i % 10 == 1 else "plain"
        rows.append((i, " ".join([*(f"w{rng.randint(0, 50)}" for _ in range(8)), word]), toxic))
    docs = frame(spark, [(i, t) for i, t, _ in rows])
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, labels).collect()}
    share = {w: np.mean([i in kept for i, t, _ in rows if t.endswith(w)]) for w in ("blorgh", "grumf", "plain")}
    assert share["blorgh"] < 0.05 and share["grumf"] > 0.9 and share["plain"] > 0.99


def mean_losses(texts, chosen):
    """Mean loss per byte of each text under a model that counts the texts ``chosen``."""
    begun = [bytes(4) + (t or "").encode().lower() for t in texts]
    counts = {n: Counter(t[i - n + 1 : i + 1] for t in (begun[k] for k in chosen) for i in range(4, len(t))) for n in (3, 5)}
    contexts = {n: Counter() for n in counts}
    for n, own in counts.items():
        for gram, count in own.items():
            contexts[n][gram[:-1]] += count

    def loss(gram):
        short = counts[3][gram[-3:]] / contexts[3][gram[-3:-1]] if contexts[3][gram[-3:-1]] else 1 / 256
        long = counts[5][gram] / contexts[5][gram[:-1]] if contexts[5][gram[:-1]] else short
        return -math.log(lm_scoring.LONG_WEIGHT * long + lm_scoring.SHORT_WEIGHT * short + lm_scoring.EVEN_WEIGHT / 256)

    return [sum(loss(t[i - 4 : i + 1]) for i in range(4, len(t))) / max(len(t) - 4, 1) for t in begun]


@pytest.mark.parametrize("group_bytes", [lm_scoring.GROUP_BYTES, 50_000])
def test_lm_scores_against_brute_force(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(lm_scoring, "GROUP_BYTES", group_bytes)
    rng = random.Random(6)
    good = [" ".join(rng.choice(["red green", "Green blue"]) for _ in range(30)) for _ in range(30)]
    bad = [" ".join(rng.choice(["salt", "stone", "green"]) for _ in range(60)) for _ in range(30)]
    texts = [*good, *bad, None, "", "red", "Größe 緑 " * 20_000, *good[:3]]
    target = spark.createDataFrame([(i,) for i in [*range(15), 3, 999]], "doc_id long")
    docs = frame(spark, enumerate(texts)).repartition(3)
    rows = {r.doc_id: r for r in lm_scoring.score_documents(docs, target).collect()}
    assert [rows[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert [rows[i].target_loss for i in range(len(texts))] == pytest.approx(mean_losses(texts, range(15)))
    assert [rows[i].background_loss for i in range(len(texts))] == pytest.approx(mean_losses(texts, range(len(texts))))
    assert max(rows[i].score for i in range(30)) < min(rows[i].score for i in range(30, 60))
    assert rows[60].score == rows[61].score == 0


def test_lm_probabilities_sum_to_one(spark):
    # The target model has seen the first context, the last two bytes of the second, and nothing of the third.
    contexts = [b"abcd", b"xycd", b"zzzz"]
    rows = [(int.from_bytes(c + bytes([b]), "big"), 1 + b % 3, b % 2 if c == contexts[0] else 0) for c in contexts for b in range(256)]
    found = lm_scoring.ngram_losses(spark.createDataFrame(rows, "key long, n long, n_target long")).collect()
    assert len(found) == len(rows)
    for context in contexts:
        own = [r for r in found if r.key >> 8 == int.from_bytes(context, "big")]
        for loss in ("target_loss", "background_loss"):
            assert sum(math.exp(-r[loss]) for r in own) == pytest.approx(1, abs=1e-5)
    assert all(r.target_loss == pytest.approx(math.log(256)) for r in own)


def test_lm_scores_of_no_documents_and_no_target(spark):
    none = spark.createDataFrame([], "doc_id long")
    assert lm_scoring.score_documents(frame(spark, [], SCHEMA), none).count() == 0
    rows = lm_scoring.score_documents(frame(spark, [(1, "a b"), (None, None), (1, "a b")]), none).collect()
    assert sorted((r.doc_id or 0, r.n_bytes) for r in rows) == [(0, 0), (1, 3), (1, 3)]
    assert {round(r.target_loss, 4) for r in rows} == {0, round(math.log(256), 4)}
