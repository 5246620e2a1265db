"""Score the toxicity of texts with a small convolutional network over hashed words.

The hashes of a word and of its first bytes pick embeddings, whose sum stands for
the word, so unseen forms of a known stem are recognised; filters over one, two and three words are
max-pooled over the whole text and feed a logistic output. The network is
trained in numpy on a bounded sample of labelled documents. All other labelled
documents scale its output to probabilities and set a decision threshold for
every language, with toxic and clean texts weighed as they occur among all labels.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.components import stored
from atelier.llm.words import Words, split_words

BUCKET_BITS = 18
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
#: Lengths in bytes of the word beginnings that have embeddings besides the whole word.
PREFIXES = (5, 6, 7, 8)
FEATURES = 1 + len(PREFIXES)
#: Documents that a word's first log-odds are smoothed with.
PRIOR = 4
#: Most labelled documents of each kind to train on.
TOXIC_SAMPLE, CLEAN_SAMPLE = 2000, 6000
#: Steps per unit of the network's output that labelled documents are counted in.
STEPS = 50
THRESHOLD = 0.7
SLOPE = 1.5

_PAD = 1 << BUCKET_BITS
_GAP = max(WIDTHS)


@dataclass
class Network:
    embeddings: np.ndarray  # one row per bucket and a zero row for padding
    filters: list[np.ndarray]  # (width, dimensions, filters)
    bias: np.ndarray
    output: np.ndarray
    intercept: float
    scale: tuple[float, float] = (1.0, 0.0)

    def responses(self, words: np.ndarray) -> np.ndarray:
        """Every filter's response at every position of padded word buckets."""
        x = self.embeddings[words[:, 0]]
        for k in range(1, FEATURES):
            x += self.embeddings[words[:, k]]
        found = []
        for kernel in self.filters:
            z = x @ kernel[0]
            for j in range(1, len(kernel)):
                z[:-j] += (x @ kernel[j])[j:]
            found.append(z)
        return np.concatenate(found, axis=1)

    def pooled(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Responses, and their maximum over each text; positions that reach into the next text don't count."""
        z = self.responses(words)
        ends = np.append(starts[1:], len(words))
        for k in range(1, _GAP):
            z[ends - k] = -np.inf
        return z, np.maximum.reduceat(z, starts, axis=0)

    def margins(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The output for each text before it is scaled to a probability."""
        _, top = self.pooled(words, starts)
        return np.clip(np.tanh(top + self.bias) @ self.output + self.intercept, -30, 30)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _padded(buckets: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after another with ``_GAP`` padding positions behind each, and where each starts."""
    starts = np.concatenate(([0], np.cumsum(lengths + _GAP)[:-1]))
    words = np.full((int(lengths.sum()) + _GAP * len(lengths), FEATURES), _PAD, np.int32)
    words[np.arange(len(buckets)) + _GAP * np.repeat(np.arange(len(lengths)), lengths)] = buckets
    return words, starts


def _buckets(words: Words) -> np.ndarray:
    """A row per word: the buckets of the word and of its beginnings; a shorter word stands for itself."""
    whole = (words.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    out = np.repeat(whole[:, None], FEATURES, axis=1)
    for k, size in enumerate(PREFIXES, 1):
        hashes, long = words.prefixes(size)
        out[long, k] = hashes >> np.uint64(64 - BUCKET_BITS)
    return out


def train(texts: list[np.ndarray], toxic: np.ndarray, epochs: int = 4, batch: int = 64, rate: float = 0.02) -> Network:
    """Fit a network to texts given as word buckets.

    The first embedding dimension starts as the smoothed log-odds of a word's
    bucket in toxic texts, so training begins from informative words; buckets
    never seen stay at zero.
    """
    rng = np.random.default_rng(11)
    seen = np.zeros((2, _PAD + 1))
    for text, label in zip(texts, toxic):
        seen[label, np.unique(text)] += 1
    share = toxic.mean()
    odds = np.log(seen[1] + PRIOR * share) - np.log(seen[0] + PRIOR * (1 - share)) - np.log(share / (1 - share))
    known = (seen.sum(axis=0) > 0)[:, None]
    embeddings = rng.normal(0, 0.05, (_PAD + 1, DIMENSIONS)) * known
    embeddings[:, 0] = np.where(known[:, 0], odds / (2 * FEATURES), 0)
    embeddings[_PAD] = 0
    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)) for w in WIDTHS]
    for kernel in filters:
        kernel[:, 0] = 0.5 / len(kernel)
    net = Network(embeddings.astype(np.float32), [k.astype(np.float32) for k in filters], np.zeros(FILTERS * len(WIDTHS)), np.full(FILTERS * len(WIDTHS), 0.2), -1.0)
    weight = np.where(toxic == 1, (len(toxic) - toxic.sum()) / max(1, toxic.sum()), 1.0)
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            lengths = np.array([len(texts[i]) for i in rows])
            words, starts = _padded(np.concatenate([texts[i] for i in rows]), lengths)
            z, top = net.pooled(words, starts)
            hidden = np.tanh(top + net.bias)
            error = (_sigmoid(hidden @ net.output + net.intercept) - toxic[rows]) * weight[rows] / len(rows)
            inner = error[:, None] * net.output * (1 - hidden**2)
            net.output -= step * 10 * (hidden.T @ error)
            net.intercept -= step * 10 * error.sum()
            net.bias -= step * 10 * inner.sum(axis=0)
            position, unit = np.nonzero(z == np.repeat(top, lengths + _GAP, axis=0))
            text = np.searchsorted(starts, position, "right") - 1
            ties = np.zeros(top.shape)
            np.add.at(ties, (text, unit), 1)
            flow = inner[text, unit] / ties[text, unit]
            for k, kernel in enumerate(net.filters):
                own = unit // FILTERS == k
                p, u, g = position[own], unit[own] % FILTERS, flow[own][:, None].astype(np.float32)
                for j in range(len(kernel)):
                    features, w = words[p + j], kernel[j].T[u]
                    x = net.embeddings[features].sum(axis=1)
                    grad = np.zeros((FILTERS, DIMENSIONS), np.float32)
                    np.add.at(grad, u, g * x)
                    np.add.at(net.embeddings, features, (-step * 10 * g * w)[:, None])
                    kernel[j] -= step * grad.T
                net.embeddings[_PAD] = 0
    return net


def _scale(margins: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that put the cut of the best F1 at a score of ``THRESHOLD``.

    ``clean`` and ``toxic`` count the texts at each margin. The cut lies midway in
    the gap it falls into. It is sturdier than a fit of probabilities when some
    labels are wrong.
    """
    levels, at = np.unique(-margins, return_inverse=True)
    found, wrong = (np.cumsum(np.bincount(at, n, len(levels))) for n in (toxic, clean))
    cut = np.log(THRESHOLD / (1 - THRESHOLD))
    if toxic.any():
        best = int(np.argmax(2 * found / (found + wrong + toxic.sum())))
        cut = -levels[best : best + 2].mean()
    return SLOPE, float(np.log(THRESHOLD / (1 - THRESHOLD)) - SLOPE * cut)


def _best_threshold(scores: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold of the best F1; of equals the one nearest to ``THRESHOLD``, which also stands in for no toxic text."""
    if not toxic.any():
        return THRESHOLD
    grid = np.round(np.arange(0.3, 0.96, 0.05), 2)
    f1 = [2 * toxic[scores >= t].sum() / ((clean + toxic)[scores >= t].sum() + toxic.sum()) for t in grid]
    return float(min(zip(f1, grid), key=lambda x: (-x[0], abs(x[1] - THRESHOLD)))[1])


def _sample(docs: DataFrame, labels: DataFrame, toxic: int, size: int) -> DataFrame:
    """At most ``size`` documents of a label to train on; a fifth of all labels, fixed by doc_id, is never taken."""
    rows = labels.where(F.col("toxic") == toxic).select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
    rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(5)) < 4)
    chosen = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``size`` ids


def _training_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, words in split_words(batch.column(0)):
            own = pa.ListArray.from_arrays((words.offsets * FEATURES).astype(np.int32), _buckets(words).ravel())
            rest = [batch.column(k).slice(row, end - row) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays([own, *rest], ["words", "toxic", "doc_id"])


def _train_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The network, and the doc_ids and labels it was trained on. Yields nothing if a kind of label is missing."""
    batches = list(batches)
    if not batches:
        return
    sample = pa.Table.from_batches(batches).sort_by("doc_id")
    toxic = sample["toxic"].to_numpy().astype(np.int64)
    if len(set(toxic)) < 2:
        return
    network = train([np.asarray(x.values).reshape(-1, FEATURES) for x in sample["words"]], toxic)
    trained = pickle.dumps((network, sample["doc_id"].to_numpy(), toxic))
    yield pa.RecordBatch.from_arrays([pa.array([trained], pa.binary())], ["trained"])


def _margins(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with the network's margin of every whole text in place of the text, which comes last."""
    rest = docs.columns[:-1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in split_words(batch.column(len(rest))):
                padded = _padded(_buckets(words), np.diff(words.offsets))
                margins = pa.array(shipped.value.margins(*padded), pa.float64())
                own = [batch.column(k).slice(row, end - row) for k in range(len(rest))]
                yield pa.RecordBatch.from_arrays([*own, margins], [*rest, "margin"])

    shipped = docs.sparkSession.sparkContext.broadcast(network)
    return docs.mapInArrow(score, docs.select(*rest, F.lit(0.0).alias("margin")).schema)


def _score(scale: tuple[float, float]) -> Column:
    """The probability that a margin stands for."""
    return (1 / (1 + F.exp(-(F.col("margin") * scale[0] + scale[1])))).alias("score")


def _calibrate(margins: DataFrame, labels: DataFrame, trained: np.ndarray, kinds: np.ndarray) -> tuple[tuple[float, float], dict[str, float]]:
    """Scale and thresholds per language, from all labelled documents but the ``trained`` ones.

    Training takes more of one label than of the other, so the documents left of
    each are weighed up to all of that label.
    """
    used = margins.sparkSession.createDataFrame(pa.table({"doc_id": trained}))
    counts = (
        margins.join(labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic"), "doc_id")
        .join(F.broadcast(used), "doc_id", "left_anti")
        .groupBy(F.coalesce("lang", F.lit("")).alias("lang"), F.floor(F.col("margin") * STEPS).alias("step"))
        .agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic"))
        .collect()  # one row per language and step
    )
    langs = np.array([r.lang for r in counts], object)
    middle = (np.array([r.step for r in counts], float) + 0.5) / STEPS
    n = np.array([(r.clean, r.toxic) for r in counts], float).reshape(-1, 2)
    clean, toxic = (n * (1 + np.bincount(kinds, minlength=2) / np.maximum(n.sum(axis=0), 1))).T
    scale = _scale(middle, clean, toxic)
    scores = _sigmoid(scale[0] * middle + scale[1])
    return scale, {x: _best_threshold(*(v[langs == x] for v in (scores, clean, toxic))) for x in sorted(set(langs))}


def _fit_and_score(
    docs: DataFrame, labels: DataFrame, keep: bool = False
) -> tuple[Network | None, dict[str, float], DataFrame]:
    """What ``fit`` returns, and doc_id, lang and score of every document, each scored once.

    With ``keep`` the whole document comes along, as the struct ``row``.
    """
    kept = [F.struct(*docs.columns).alias("row")] if keep else []
    docs = docs.select(*kept, F.col("doc_id").cast("long").alias("doc_id"), "lang", "text")
    kept = ["row"] * keep
    rows = _sample(docs, labels, 1, TOXIC_SAMPLE).union(_sample(docs, labels, 0, CLEAN_SAMPLE))
    rows = rows.select("text", F.col("toxic").cast("int"), "doc_id").mapInArrow(
        _training_words, "words array<int>, toxic int, doc_id long"
    )
    found = rows.repartition(1).mapInArrow(_train_sample, "trained binary").collect()
    if not found:
        return None, {}, docs.select(*kept, "doc_id", "lang", F.lit(0.0).alias("score"))
    network, trained, kinds = pickle.loads(found[0]["trained"])
    margins = stored(_margins(docs, network), "toxicity-margins")
    network.scale, thresholds = _calibrate(margins, labels, trained, kinds)
    return network, thresholds, margins.select(*kept, "doc_id", "lang", _score(network.scale))


def fit(docs: DataFrame, labels: DataFrame) -> tuple[Network | None, dict[str, float]]:
    """Train on at most ``TOXIC_SAMPLE`` + ``CLEAN_SAMPLE`` labelled documents, in one task, and calibrate on all others.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id and toxic (0, 1 or
    null). Returns the network and a threshold per language; no network if
    either kind of label is missing.
    """
    return _fit_and_score(docs, labels)[:2]


def score_toxicity(docs: DataFrame, network: Network | None) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text; null texts score as empty ones. Without a network all score 0."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if network is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    return _margins(docs, network).select("doc_id", _score(network.scale))


def held_out(doc_id="doc_id"):
    """A third of all documents, fixed by doc_id, whose labels are kept for measuring."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def flag_toxic(docs: DataFrame, labels: DataFrame, keep: bool = False) -> DataFrame:
    """Each document's score and rejected: whether it reaches the threshold of the document's language.

    Only labels outside the held-out third are learned from. Neither labels nor
    language, source or doc_id enter a score. A language without labelled toxic
    documents gets the threshold 0.7. With ``keep`` the whole document comes
    along, as the struct ``row``.
    """
    _, thresholds, scored = _fit_and_score(docs, labels.where(~held_out()), keep)
    limit = F.lit(THRESHOLD)
    for lang, threshold in thresholds.items():
        limit = F.when(F.coalesce("lang", F.lit("")) == lang, threshold).otherwise(limit)
    scored = scored.select(*["row"] * keep, "doc_id", "score", limit.alias("threshold"))
    return scored.withColumn("rejected", F.col("score") >= F.col("threshold"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows rejected as toxic, each judged by its own text, with or without a doc_id."""
    return flag_toxic(docs, labels, keep=True).where("NOT rejected").select("row.*")


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of every document of the tables under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    _, _, scored = _fit_and_score(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out()))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
