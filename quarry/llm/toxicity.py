"""Toxic documents and sentences, learned from document labels alone.

Multiple-instance learning: each sentence has a probability from a logistic model of its
words, and a document is toxic unless all of its sentences are clean (noisy-or).  Training
fits the sentence model to the document labels, so it also tells which sentences offend.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import id_remainder, text_bytes
from quarry.sources.files import source_table

#: Documents to train on at most, chosen by a hash of their id.
MAX_TRAINING_DOCUMENTS = 5000
MAX_FEATURES = 3000
THRESHOLD = 0.3

#: Bytes to sentence text of the same length: small letters, blanks, and line ends between sentences.
SENTENCE_BYTES = bytes(10 if c in b".!?\n" else c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                       for c in range(256))


def features_of(word: bytes) -> list[int]:
    """Hashes of the word itself, and of its beginnings and ends of 3 to 6 bytes."""
    sizes = range(3, min(7, len(word)))
    return [crc32(word), *(crc32(word[:n], 1) for n in sizes), *(crc32(word[-n:], 2) for n in sizes)]


def sentences_of(text: bytes) -> list[bytes]:
    return text.translate(SENTENCE_BYTES).split(b"\n")


@dataclass
class SentenceModel:
    weights: dict[int, float]
    bias: float

    def scorer(self):
        """Log-odds of a sentence; the sums of single words are remembered."""
        known: dict[bytes, float] = {}

        def weight(word: bytes) -> float:
            if len(known) > 200_000:
                known.clear()
            known[word] = found = sum(self.weights.get(f, 0.0) for f in features_of(word))
            return found

        def score(sentence: bytes) -> float:
            return self.bias + sum([known[w] if w in known else weight(w) for w in set(sentence.split())])
        return score


def _telling_features(documents: Iterable[np.ndarray], toxic: np.ndarray) -> dict[int, int]:
    """Features whose share among toxic documents differs most from that among clean ones, numbered."""
    found = [np.zeros(0, np.uint32)], [np.zeros(0, np.uint32)]
    for features, label in zip(documents, toxic):
        found[int(label)].append(np.unique(features))
    (clean, in_clean), (bad, in_toxic) = (np.unique(np.concatenate(f), return_counts=True) for f in found)
    every = np.union1d(clean, bad)
    no, yes = np.zeros(len(every)), np.zeros(len(every))
    no[np.searchsorted(every, clean)], yes[np.searchsorted(every, bad)] = in_clean, in_toxic
    p, q = (yes + 0.5) / (toxic.sum() + 1), (no + 0.5) / ((~toxic).sum() + 1)
    strength = np.where(yes + no >= 3, np.abs(p - q) * np.abs(np.log(p / q)), 0)
    best = np.argsort(-strength, kind="stable")[:MAX_FEATURES]
    return {int(f): i for i, f in enumerate(every[best[strength[best] > 0]])}


def train(texts: list[bytes], toxic: np.ndarray, rounds: int = 300, decay: float = 1e-4) -> SentenceModel:
    """Fit the sentence model to document labels by gradient descent (Adam) on the noisy-or likelihood."""
    toxic = np.asarray(toxic, bool)
    if not toxic.any():
        return SentenceModel({}, -10.0)
    word_number: dict[bytes, int] = {}
    split = [[np.array([word_number.setdefault(w, len(word_number)) for w in set(s.split())], np.int32) for s in sentences_of(t)] for t in texts]
    of_word = [np.array(features_of(w), np.uint32) for w in word_number]
    none = np.zeros(0, np.uint32)
    number = _telling_features((np.concatenate([none, *(of_word[w] for w in np.unique(np.concatenate(d)))]) for d in split), toxic)
    kept = {w: found for w, fs in enumerate(of_word) if (found := [number[f] for f in fs.tolist() if f in number])}
    del of_word, word_number
    first = np.cumsum([0, *(len(d) for d in split)])[:-1]
    at, feature = [], []
    for i, sentence in enumerate(s for d in split for s in d):
        found = [f for w in sentence.tolist() if w in kept for f in kept[w]]
        feature.extend(found)
        at.extend([i] * len(found))
    at, feature, n = np.array(at, np.int64), np.array(feature, np.int64), int(sum(map(len, split)))
    of_document = np.repeat(np.arange(len(split)), [len(d) for d in split])
    # Documents of both labels weigh as they are, so that scores are probabilities.
    w, bias = np.zeros(len(number) + 1), -math.log(max(2.0, n / toxic.sum()))
    w[-1] = bias
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        z = np.clip(w[-1] + np.bincount(at, w[feature], n), -30, 30)
        p = 1 / (1 + np.exp(-z))
        clean = np.exp(np.add.reduceat(np.log1p(-p), first))
        pull = np.where(toxic, -clean / np.maximum(1 - clean, 1e-9), 1.0)[of_document] * p / len(split)
        slope = np.append(np.bincount(feature, pull[at], len(number)), pull.sum())
        slope[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return SentenceModel({f: float(w[i]) for f, i in number.items()}, float(w[-1]))


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
        max_documents: int = MAX_TRAINING_DOCUMENTS) -> SentenceModel:
    """Train on at most ``max_documents`` labelled documents; rows with a null id, text or label are left out.

    Without a document labelled 1 every score is near 0.
    """
    chosen = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("id"), (F.col(label_column) == 1).alias("label"))
              .orderBy(F.xxhash64("id"), "label").limit(max_documents))
    # At most max_documents short rows, so they can go to every task.
    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("content"))
            .join(F.broadcast(chosen), "id").where(F.col("content").isNotNull()).orderBy("id", "content").limit(2 * max_documents).collect())
    return train([bytes(r.content) for r in rows], np.array([r.label for r in rows], bool))


def toxicity(text: Column, model: SentenceModel, sentence_score: float = THRESHOLD) -> Column:
    """``struct<score, sentences>`` for a binary text column: the document's probability of being toxic, and the
    sentences that alone score at least ``sentence_score``.  An empty text counts as one empty sentence."""

    @F.arrow_udf("struct<score:double,sentences:array<string>>")
    def judge(texts: pa.Array) -> pa.Array:
        score, scores, offending = model.scorer(), [], []
        for text in texts:
            raw = text.as_py()
            clean, at, found = 1.0, 0, []
            for sentence in sentences_of(raw):
                p = 1 / (1 + math.exp(-max(-500.0, min(500.0, score(sentence)))))
                clean *= 1 - p
                if p >= sentence_score:
                    found.append(raw[at:at + len(sentence)].decode().strip())
                at += len(sentence) + 1
            scores.append(1 - clean)
            offending.append(found)
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(offending, pa.list_(pa.string()))], ["score", "sentences"])

    return judge(text)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; labels of the held-out quarter of ids are not learned from."""
    docs, labels = source_table(spark, sf_dir, "documents"), source_table(spark, sf_dir, "labels")
    model = fit(docs, labels.where(id_remainder("doc_id", 4) != 2))
    found = docs.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), toxicity(text_bytes("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
                        F.col("found.sentences").alias("toxic_sentences"))
