"""Find toxic spans and score documents with a linear-chain conditional random field.

Each word is toxic or not. The field scores a word by its features (itself, and the beginnings
of longer words, since insults are inflected and compounded) and each pair of neighbouring
labels; the forward-backward algorithm gives every word's probability of being toxic given the
whole text. Words over one half make up the reported spans, and the expected number of toxic
words and the surest of them give the document's score.

The field learns from labelled words. Where only documents are labelled, the words of toxic
documents are labelled by their features: toxic if one of them occurs in several toxic
documents and in hardly any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.llm.text import documents
from kobo.llm.word_hashes import BYTE_VALUES, Words, hash_words, mix, pieces
from kobo.session import ship_package

#: Labelled documents of each class that the model is fitted on, at most.
FIT_DOCUMENTS = 2000
#: Features are hashed into so many weights.
WEIGHTS = 1 << 20
#: Share of toxic documents in which a feature must occur to tell them from others.
COMMON = 0.015
#: How much more common it must be in toxic documents than in others.
CONTRAST = 50
#: Bytes of a longer word's beginning that make a feature.
BEGINNINGS = range(4, 13)
#: Windows of words that the field is trained on.
WINDOW = 32
#: Texts whose features are counted at a time.
TEXTS_AT_A_TIME = 256

_APART = np.ones(256, bool)
_APART[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass(frozen=True)
class ToxicityModel:
    """``odds[a, b]`` weighs label b after a; ``document`` holds bias and two weights."""

    features: np.ndarray
    odds: np.ndarray
    document: np.ndarray


def word_features(words: Words) -> np.ndarray:
    """A row of weight numbers for each word; 0 stands for no feature."""
    out = np.zeros((len(words.start), 1 + len(BEGINNINGS)), np.int32)
    if not len(out):
        return out
    out[:, 0] = words.hashes % np.uint64(WEIGHTS - 1) + np.uint64(1)
    begun = np.zeros(len(words.start), np.uint64)
    last = len(words.data) - 1
    for k in range(BEGINNINGS[-1]):
        begun = begun * np.uint64(0x9E3779B97F4A7C15) + BYTE_VALUES[words.data[np.minimum(words.start + k, last)]]
        if k + 1 in BEGINNINGS:
            number = (mix(begun + np.uint64(k)) % np.uint64(WEIGHTS - 1) + np.uint64(1)).astype(np.int32)
            out[:, k + 2 - BEGINNINGS[0]] = np.where(words.length > k + 1, number, 0)
    return out


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each distinct word, each word's row in them, and where each text begins.

    Texts repeat most of their words, so this is far smaller than a row of features for every word.
    """
    hashes, features, rows, first, known = [], [], [], [np.zeros(1, int)], 0
    for begin, end in pieces(texts):
        words = hash_words(texts.slice(begin, end - begin), _APART)
        found, at, row = np.unique(words.hashes, return_index=True, return_inverse=True)
        hashes.append(found)
        features.append(word_features(replace(words, start=words.start[at], length=words.length[at], hashes=found)))
        rows.append((row + known).astype(np.int32))
        first.append(words.first[1:] + first[-1][-1])
        known += len(found)
    _, at, row = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    return np.concatenate(features)[at], row.astype(np.int32)[np.concatenate(rows)], np.concatenate(first)


def messages(scores: np.ndarray, first: np.ndarray, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of all texts, which ``first`` delimits, side by side.

    With two labels a message is the ratio of its two values. A text begins as if after a word
    that isn't toxic. The forward message holds the word's own score, the backward one doesn't.
    """
    weight = np.exp(np.clip(scores, -30, 30))
    (a00, a01), (a10, a11) = np.exp(odds)
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, end = first[:-1][order], first[1:][order] - 1
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    forward, backward = weight * (a01 / a00), np.ones_like(weight)
    for t, n in enumerate(active[1:], 1):
        at = begin[:n] + t
        before = forward[at - 1]
        forward[at] = weight[at] * (a01 + a11 * before) / (a00 + a10 * before)
        at = end[:n] - t
        after = weight[at + 1] * backward[at + 1]
        backward[at] = (a10 + a11 * after) / (a00 + a01 * after)
    return forward, backward


def toxic_chances(scores: np.ndarray, first: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Each word's probability of being toxic, given its whole text."""
    forward, backward = messages(scores, first, odds)
    return forward * backward / (1 + forward * backward)


def _summary(chances: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text: 1, the logarithm of expected toxic words, and the highest chance."""
    full = np.diff(first) > 0
    out = np.zeros((len(full), 3))
    out[:, 0] = 1
    if full.any():
        out[full, 1] = np.log1p(np.add.reduceat(chances, first[:-1][full]))
        out[full, 2] = np.maximum.reduceat(chances, first[:-1][full])
    return out


def _ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam on a concave function."""
    x, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x += rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return x


def label_words(features: np.ndarray, words: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Labels words of toxic documents by what their features say about documents.

    ``words`` are rows of ``features``.
    """
    text = np.repeat(np.arange(len(toxic)), np.diff(first))
    bad, good = np.zeros(WEIGHTS, int), np.zeros(WEIGHTS, int)
    for begin in range(0, len(toxic), TEXTS_AT_A_TIME):
        some = slice(first[begin], first[min(begin + TEXTS_AT_A_TIME, len(toxic))])
        seen = np.unique(text[some, None] * WEIGHTS + features[words[some]])
        number, inside = seen % WEIGHTS, toxic[seen // WEIGHTS]
        bad += np.bincount(number[inside], minlength=WEIGHTS)
        good += np.bincount(number[~inside], minlength=WEIGHTS)
    # Classes may be sampled at different rates, so shares are compared.
    # A passage that a few toxic documents share would make all its words suspicious.
    telling = (bad >= np.maximum(3, COMMON * toxic.sum())) & (bad / max(1, toxic.sum()) 
                                       > CONTRAST * (good + 0.5) / max(1, (~toxic).sum()))
    telling[0] = False
    return toxic[text] & telling[features].any(axis=1)[words]


def fit_field(features: np.ndarray, words: np.ndarray, labels: np.ndarray, first: np.ndarray,
              steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and label-pair weights of greatest penalised likelihood.

    ``words`` are rows of ``features``. Texts are cut into windows. All windows with a toxic word count, and as many others.
    """
    begins = np.concatenate([np.arange(a, b, WINDOW) for a, b in zip(first[:-1], first[1:])] or [np.zeros(0, int)])
    ends = np.minimum(begins + WINDOW, np.append(begins[1:], first[-1]))
    counts = np.concatenate([[0], np.cumsum(labels)])
    marked = counts[ends] > counts[begins]
    others = np.flatnonzero(~marked)
    others = others[:: max(1, len(others) // max(10_000, 4 * int(marked.sum())))]
    chosen = np.sort(np.concatenate([np.flatnonzero(marked), others]))
    places = np.concatenate([np.arange(begins[i], ends[i]) for i in chosen])
    edges = np.concatenate([[0], np.cumsum(ends[chosen] - begins[chosen])])
    present, words = np.unique(words[places], return_inverse=True)
    used, numbers = np.unique(features[present], return_inverse=True)
    numbers, truth, real = numbers.reshape(len(present), -1), labels[places].astype(int), used > 0
    previous = np.concatenate([[0], truth[:-1]])
    starts = edges[:-1]
    previous[starts] = 0
    true_pairs = np.bincount(2 * previous + truth, minlength=4)

    def gradient(x: np.ndarray) -> np.ndarray:
        odds = x[-4:].reshape(2, 2)
        scores = (x[:-4] * real)[numbers].sum(axis=1)[words]
        forward, backward = messages(scores, edges, odds)
        chance = forward * backward / (1 + forward * backward)
        missing = np.bincount(words, truth - chance, len(present))
        up = np.bincount(numbers.ravel(), np.repeat(missing, numbers.shape[1]), len(used))
        before = np.concatenate([[0.0], forward[:-1]])
        before[starts] = 0
        after = np.exp(np.clip(scores, -30, 30)) * backward
        (a00, a01), (a10, a11) = np.exp(odds)
        joint = np.stack([np.full(len(after), a00), a01 * after, a10 * before, a11 * before * after])
        return np.concatenate([up - 0.05 * x[:-4], true_pairs - (joint / joint.sum(axis=0)).sum(axis=1) - x[-4:]])

    found = _ascend(gradient, np.zeros(len(used) + 4), steps, 0.2)
    table = np.zeros(WEIGHTS, np.float32)
    table[used] = found[:-4] * real
    return table, found[-4:].reshape(2, 2)


def fit_model(texts: pa.Array, toxic: np.ndarray, toxic_share: float) -> ToxicityModel:
    """Fits the field on two thirds of the texts and the document score on the rest.

    ``toxic_share`` is the true share of toxic documents, from which ``texts`` may differ. With
    one class only, every document scores that share.
    """
    share = min(max(toxic_share, 1e-4), 1 - 1e-4)
    prior = np.array([np.log(share / (1 - share)), 0.0, 0.0])
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(WEIGHTS, np.float32), np.zeros((2, 2)), prior)
    features, words, first = distinct_words(texts)

    for_field = np.arange(len(toxic)) % 3 != 2
    text = np.repeat(np.arange(len(toxic)), np.diff(first))
    own = for_field[text]
    own_first = np.concatenate([[0], np.cumsum(np.diff(first)[for_field])])
    labels = label_words(features, words[own], own_first, toxic[for_field])
    if not labels.any():
        return ToxicityModel(np.zeros(WEIGHTS, np.float32), np.zeros((2, 2)), prior)
    table, odds = fit_field(features, words[own], labels, own_first)

    seen = _summary(toxic_chances(table[features].sum(axis=1)[words], first, odds), first)[~for_field]
    truth = toxic[~for_field].astype(float)
    rate = min(max(truth.mean(), 1e-4), 1 - 1e-4)
    importance = np.where(truth == 1, share / rate, (1 - share) / (1 - rate))
    scale = len(truth)

    def gradient(x: np.ndarray) -> np.ndarray:
        chance = 1 / (1 + np.exp(-np.clip(seen @ x, -30, 30)))
        return seen.T @ (importance * (truth - chance)) / scale - 1e-3 * x * [0, 1, 1]

    return ToxicityModel(table, odds, _ascend(gradient, prior, 1000, 0.05))


def train(docs: DataFrame, labels: DataFrame, limit: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Learns from ``labels`` (doc_id, toxic 0/1) of ``docs`` (doc_id, text).

    At most ``limit`` documents of each class are used, chosen by a hash of their ids; that
    bound is what the driver holds. Null labels are left out.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("toxic").orderBy(*order).limit(limit).unionByName(known.where("not toxic").orderBy(*order).limit(limit))
    # No more rows than twice the limit.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow()
    # Copies of one text would count as evidence again and again.
    rows = rows.group_by("text").aggregate([("doc_id", "min"), ("toxic", "max")]).sort_by("doc_id_min")
    return fit_model(pa.concat_arrays(rows["text"].chunks) if len(rows) else pa.array([], pa.string()),
                     rows["toxic_max"].to_numpy().astype(bool), share)


_SCORED = "doc_id long, score double, toxic_words double, spans array<struct<start:long,end:long>>"


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, toxic_words, spans) for every row of ``docs`` (doc_id, text).

    ``toxic_words`` is the expected number of toxic words. ``spans`` are the places of those more likely
    toxic than not, neighbours joined, in code points with the end exclusive. Null and empty texts get the score of a
    text without toxic words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch in batches:
            texts = batch.column("text")
            for begin, end in pieces(texts):
                words = hash_words(texts.slice(begin, end - begin), _APART)
                chances = toxic_chances(field.features[word_features(words)].sum(axis=1), words.first, field.odds)
                seen = _summary(chances, words.first)
                scores = 1 / (1 + np.exp(-np.clip(seen @ field.document, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, end - begin).cast(pa.int64()), pa.array(scores),
                     pa.array(np.expm1(seen[:, 1])), toxic_spans(words, chances > 0.5)],
                    names=["doc_id", "score", "toxic_words", "spans"])

    return docs.select("doc_id", "text").mapInArrow(score, _SCORED)


def toxic_spans(words: Words, toxic: np.ndarray) -> pa.Array:
    """Runs of toxic words for each text, in code points."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    hits = np.flatnonzero(toxic)
    joined = (np.diff(hits, prepend=-2) == 1) & (text[hits] == np.concatenate([[-1], text[hits][:-1]]))
    heads = np.flatnonzero(~joined)
    tails = np.append(heads[1:], len(hits)) - 1 if len(hits) else heads
    # A code point begins at every byte that doesn't continue one.
    points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    of = text[hits[heads]]
    base = points[words.offsets[of]]
    start = points[words.start[hits[heads]]] - base
    last = hits[tails]
    stop = points[words.start[last] + words.length[last]] - base
    ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(words.first) - 1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(start), pa.array(stop)], ["start", "end"]))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of the ids."""
    docs = documents(spark, tables)
    held_out: Column = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out)
    return score_documents(docs, train(docs, labels)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic_words", "spans")
