"""Find licence notices and names in documents with a positional index of rare words.

The index lists where each word stands in every known notice. A document's
rarest licence words (by inverse document frequency over the whole corpus) are
looked up, and each occurrence votes for the place where its notice would have
to begin. Where the votes agree, the words around must spell the notice's key
phrase. A short phrase such as "MIT License" is a notice that is all key phrase,
so every place where it stands is found.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.words import Words, split_words


@dataclass(frozen=True)
class Notice:
    label: str
    text: str
    key: str = ""  # must stand whole at its place in the text; by default the whole text


#: Names of licences as documents give them; each place counts.
PHRASES = [
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
]

#: The sentences by which common licences are granted.
NOTICES = [
    Notice(
        "mit-terms",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to deal in the Software without restriction",
        "to any person obtaining a copy",
    ),
    Notice(
        "apache-terms",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "except in compliance with the license",
    ),
    Notice(
        "gpl-terms",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation",
        "redistribute it and or modify it under the terms",
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice",
        "for any purpose with or without fee",
    ),
    Notice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "mozilla public license",
    ),
    Notice("lgpl", "GNU Lesser General Public License", "lesser general public license"),
    Notice("agpl", "GNU Affero General Public License", "affero general public license"),
    Notice("public-domain", "This is free and unencumbered software released into the public domain"),
    Notice("cc-by", "Licensed under CC BY", "cc by"),
    Notice("cc-by", "Licensed under a Creative Commons Attribution", "creative commons attribution"),
    Notice("cc-by-sa", "Licensed under CC BY-SA", "cc by sa"),
    Notice("cc-by-nc", "Licensed under CC BY-NC", "cc by nc"),
    Notice("cc-by-nd", "Licensed under CC BY-ND", "cc by nd"),
]

#: So many of a notice's rarest words that a document holds are looked up, and so many must agree on a place.
LOOKED_UP, AGREEING = 3, 2


def _hashes(text: str) -> np.ndarray:
    ((_, _, words),) = split_words(pa.array([text]))
    return words.hashes


class NoticeIndex:
    """Word positions of all notices, over a sorted vocabulary of word hashes."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = list(notices)
        hashed = [_hashes(n.text) for n in notices]
        self.vocabulary = np.unique(np.concatenate(hashed))
        self.words = [np.searchsorted(self.vocabulary, h) for h in hashed]
        self.keys = []  # (place in the notice, number of words, the phrase's normal form)
        for notice, own in zip(notices, hashed):
            key = _hashes(notice.key or notice.text)
            n = len(key)
            (at,) = [i for i in range(len(own) - n + 1) if (own[i : i + n] == key).all()][:1]
            ((_, _, words),) = split_words(pa.array([notice.key or notice.text]))
            self.keys.append((at, n, words.phrase(0, n)))

    def look_up(self, words: Words) -> np.ndarray:
        """Each word's number in the vocabulary, -1 for words of no notice."""
        at = np.searchsorted(self.vocabulary, words.hashes)
        at[at == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[at] == words.hashes, at, -1)

    def held(self, words: Words, found: np.ndarray) -> np.ndarray:
        """Texts x vocabulary: which text holds which word."""
        at = np.flatnonzero(found >= 0)
        held = np.zeros((len(words.offsets) - 1, len(self.vocabulary)), bool)
        held[np.searchsorted(words.offsets, at, "right") - 1, found[at]] = True
        return held

    def places(self, words: Words, rarity: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text, notice, first word in the text, share of the notice's rarity that stands in place)."""
        found = self.look_up(words)
        held = self.held(words, found)
        by_word = np.argsort(found, kind="stable")
        bounds = np.searchsorted(found[by_word], np.arange(len(self.vocabulary) + 1))
        for k, own in enumerate(self.words):
            key_at, key_length, phrase = self.keys[k]
            texts = held[:, own[key_at : key_at + key_length]].all(1)
            if not texts.any():
                continue
            rarest = np.unique(own)
            rarest = rarest[np.argsort(-rarity[rarest], kind="stable")]
            chosen = np.zeros_like(held)
            mine = held[:, rarest]
            chosen[:, rarest] = mine & (np.cumsum(mine, 1) <= LOOKED_UP) & texts[:, None]
            begins = []
            for place, word in enumerate(own):
                at = by_word[bounds[word] : bounds[word + 1]]
                text = np.searchsorted(words.offsets, at, "right") - 1
                keep = chosen[text, word] & (at - place >= words.offsets[text])
                begins.append(at[keep] - place)
            begins, votes = np.unique(np.concatenate(begins), return_counts=True)
            for first in begins[votes >= min(AGREEING, len(own))].tolist():
                text = int(np.searchsorted(words.offsets, first, "right")) - 1
                end = int(words.offsets[text + 1])
                if first + key_at + key_length <= end and words.phrase(first + key_at, key_length) == phrase:
                    there = found[first : min(first + len(own), end)]
                    weights = rarity[own]
                    share = weights[: len(there)][there == own[: len(there)]].sum() / weights.sum()
                    yield text, k, int(first - words.offsets[text]), float(share)


def word_rarity(docs: DataFrame, index: NoticeIndex) -> np.ndarray:
    """Inverse document frequency of every licence word over all ``docs``; one number a word reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = 0, np.zeros(len(index.vocabulary), np.int64)
        for batch in batches:
            for row, end, words in split_words(batch.column(0)):
                texts += end - row
                held += index.held(words, index.look_up(words)).sum(0)
        numbers = np.arange(-1, len(held))
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(np.append(texts, held))], ["word", "texts"])

    counts = docs.select("text").mapInArrow(count, "word long, texts long").groupBy("word").agg(F.sum("texts"))
    counts = {word: n for word, n in counts.collect()}
    total = counts.get(-1, 0)
    return np.array([np.log((total + 2) / (counts.get(w, 0) + 1)) for w in range(len(index.vocabulary))])


_RESULT = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,"
    " score double"
)


def scan_licenses(docs: DataFrame, phrases: Sequence[Notice] = PHRASES, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Licence phrases and notices of every whole text.

    ``docs`` has doc_id and text, other columns are ignored. Returns one row per
    row of ``docs``: its words, the places of ``phrases`` (number, first and last
    word, labels), the labels of phrases and ``notices`` together, and as score
    the best match, 1 being a notice or phrase found whole and 0 none. A null or
    empty text has no words and no labels. Repeated rows are scanned each, and a
    document without a doc_id keeps a null one.
    """
    index = NoticeIndex([*phrases, *notices])
    rarity = word_rarity(docs, index)
    n_phrases = len(phrases)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, end, words in split_words(batch.column(1)):
                found: list[list] = [[] for _ in range(row, end)]
                for text, k, first, share in index.places(words, rarity):
                    found[text].append((k, first, share))
                for n, places in zip(np.diff(words.offsets).tolist(), found):
                    base = [(k, first) for k, first, _ in places if k < n_phrases]
                    starts = [first for _, first in base]
                    labels = [
                        ",".join(sorted({index.notices[k].label for k, *_ in some})) for some in (base, places)
                    ]
                    score = min(1.0, max((share for *_, share in places), default=0.0))
                    rows.append((n, len(base), min(starts, default=None), max(starts, default=None), *labels, score))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()])]
            if rows:
                names = [field.split()[0] for field in _RESULT.split(", ")]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, _RESULT)


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of the documents under ``root``."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
