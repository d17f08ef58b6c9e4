"""Mix documents so that domains make up wanted shares of the tokens.

A classifier trained on a table of labels gives each document a probability for every domain.
Documents then get a rate, the expected number of times that they are used, such that the expected
tokens of each domain match the target: a least-squares problem over rates from 0 up.  It is solved by projected
gradient steps from rates of 1.  A step needs only sums over all documents, which Spark adds up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import stored, text_bytes
from quarry.sources.files import source_table

#: Documents to train on at most, chosen by a hash of their id.
MAX_TRAINING_DOCUMENTS = 6000
PAIR_BINS = 512
#: No bound on how often a document is used.  With one, a domain with too little text stays below its share.
MAX_RATE = float("inf")
#: Steps end when all shares are this close, or when a step no longer brings the squared distance down by this part.
TOLERANCE = 1e-3
LEAST_GAIN = 1e-3
MAX_STEPS = 60
#: Texts whose features a task holds at a time.
SLICE = 256

#: Token shares wanted of documents labelled low (0) and high (1) in quality.
QUALITY_SHARES = {"0": 0.05, "1": 0.95}


def byte_features(text: bytes) -> np.ndarray:
    """Square roots of the shares of single bytes and of hashed byte pairs: a text's look, whatever its language."""
    data = np.frombuffer(text, np.uint8)
    out = np.zeros(256 + PAIR_BINS, np.float32)
    for start in range(0, len(data), 1 << 20):
        part = data[start:start + (1 << 20) + 1]
        out[:256] += np.bincount(part[:1 << 20], minlength=256)
        pairs = part[:-1].astype(np.uint16) * np.uint16(31) + part[1:]
        out[256:] += np.bincount(pairs % PAIR_BINS, minlength=PAIR_BINS)
    return np.sqrt(out / max(1, len(data)))


@dataclass
class DomainModel:
    """``weights`` has a column for each domain, and -inf as the last weight of those that no label named."""
    domains: list[str]
    weights: np.ndarray

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        z = features @ self.weights[:-1] + self.weights[-1]
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def train(features: np.ndarray, labels: np.ndarray, domains: list[str], rounds: int = 400, decay: float = 1e-5) -> DomainModel:
    """Multinomial logistic regression by gradient descent (Adam); ``labels`` number the domains."""
    model = DomainModel(domains, np.zeros((256 + PAIR_BINS + 1, len(domains))))
    truth = np.eye(len(domains))[labels]
    model.weights[-1] = np.log(truth.sum(axis=0) + 1)
    if len(labels):
        model.weights[-1, truth.sum(axis=0) == 0] = -np.inf
    mean, square = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, rounds * bool(len(labels)) + 1):
        error = (model.posteriors(features) - truth) / len(labels)
        slope = np.vstack([features.T @ error + decay * model.weights[:-1], error.sum(axis=0)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        model.weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def fit_domains(docs: DataFrame, labels: DataFrame, domains: list[str], id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", max_documents: int = MAX_TRAINING_DOCUMENTS) -> DomainModel:
    """Train on at most ``max_documents`` labelled documents.  Null ids, and labels that name no domain, are left out.

    A domain that none of them names has probability 0.  Without any, all documents get the same for each domain.
    """
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("string").alias("label"))
              .where(F.col("id").isNotNull() & F.col("label").isin(domains)).orderBy(F.xxhash64("id"), "label").limit(max_documents))

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([byte_features(t.as_py()).tobytes() for t in texts], pa.binary())

    # At most max_documents short rows, so they can go to every task.
    rows = (docs.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("content")).join(F.broadcast(chosen), "id")
            .select("id", "label", features("content").alias("f")).orderBy("id", "f").limit(2 * max_documents).collect())
    seen = np.frombuffer(b"".join(r.f for r in rows), np.float32).reshape(-1, 256 + PAIR_BINS)
    return train(seen, np.array([domains.index(r.label) for r in rows], int), domains)


def posteriors(text: Column, model: DomainModel) -> Column:
    """Probability of each domain for a binary text column, in the model's order."""

    @F.arrow_udf("array<double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.posteriors(np.stack([byte_features(t.as_py()) for t in texts[i:i + SLICE]])) for i in range(0, len(texts), SLICE)]
        return pa.array([p for part in found for p in part], pa.list_(pa.float64()))

    return predict(text)


#: Candidate lengths of a gradient step, and how much of the step before is added to it.
STEP_SIZES = 2.0 ** np.arange(-2, 13)
MOMENTA = (0.0, 0.5, 1.0, 2.0)


def _stepped(rate: np.ndarray, before: np.ndarray, slope: np.ndarray, size: float, momentum: float, max_rate: float) -> np.ndarray:
    """One gradient step with momentum, projected onto the allowed rates."""
    return np.clip(rate - size * slope + momentum * (rate - before), 0, max_rate)


def _replayed(posterior: np.ndarray, steps: list[tuple], max_rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Rates after all steps so far and before the last one.  They depend on nothing else of the other documents."""
    rate = before = np.ones(len(posterior))
    for gap, size, momentum in steps:
        rate, before = _stepped(rate, before, posterior @ gap, size, momentum, max_rate), rate
    return rate, before


def _rates(posterior: np.ndarray, steps: list[tuple], max_rate: float = MAX_RATE) -> np.ndarray:
    return _replayed(posterior, steps, max_rate)[0]


def _among(posterior: np.ndarray, present: list[int]) -> np.ndarray:
    """Probabilities among the present domains only."""
    part = posterior[:, present]
    return part / np.maximum(part.sum(axis=1, keepdims=True), 1e-300)


def rate(posterior: Column, present: list[int], steps: list[tuple], max_rate: float = MAX_RATE) -> Column:
    """Rate of each document, from its probabilities for all domains."""

    @F.arrow_udf("double")
    def rates(values: pa.Array) -> pa.Array:
        return pa.array(_rates(_among(values.flatten().to_numpy().reshape(len(values), -1), present), steps, max_rate))
    return rates(posterior)


def _tried(posterior: np.ndarray, tokens: np.ndarray, steps: list[tuple], gap: np.ndarray, max_rate: float) -> np.ndarray:
    """Tokens of each domain after every candidate for the next step, a row for each candidate."""
    now, before = _replayed(posterior, steps, max_rate)
    slope = posterior @ gap
    return np.array([(tokens * _stepped(now, before, slope, size, m, max_rate)) @ posterior for size in STEP_SIZES for m in MOMENTA])


def _totals(sized: DataFrame, of: Callable[[np.ndarray, np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """Sum over all documents of ``of(posterior, tokens)``, ``n`` numbers for each batch."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n)
        for batch in batches:
            if len(batch):
                total += of(batch["posterior"].flatten().to_numpy().reshape(len(batch), -1), batch["tokens"].to_numpy()).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["sums"])

    sums = sized.select("tokens", "posterior").mapInArrow(add, "sums array<double>").select(F.posexplode("sums").alias("place", "value"))
    out = np.zeros(n)
    for place, value in sums.groupBy("place").agg(F.sum("value")).collect():  # n rows
        out[place] = value
    return out


def present_domains(sized: DataFrame, n: int) -> list[int]:
    """Numbers of the domains that at least one document is likelier to belong to than to any other."""

    def likeliest(posterior: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        top = posterior == posterior.max(axis=1, keepdims=True)
        return top[top.sum(axis=1) == 1].sum(axis=0)
    return [int(i) for i in np.flatnonzero(_totals(sized, likeliest, n))]


def fit_rates(sized: DataFrame, shares: list[float], max_rate: float = MAX_RATE, present: list[int] | None = None) -> tuple[list[tuple], np.ndarray]:
    """Steps from rates of 1 that bring the domains' tokens in ``sized(tokens, posterior)`` to ``shares`` of all tokens.

    Each pass over the documents tries several lengths and momenta of the next projected gradient step and keeps
    the one with the least squared distance to the targets.  Where no rates reach the targets, the
    steps end near the least distance.  Also returns the share that each domain reached.
    """
    present = list(range(len(shares))) if present is None else present
    n = len(present)
    if not n:
        return [], np.zeros(0)
    target = np.array([shares[i] for i in present], float)
    target /= target.sum()
    first = _totals(sized, lambda p, tokens: tokens @ _among(p, present), n)
    whole = first.sum()
    if not whole:
        return [], np.zeros(n)
    steps, used = [], first / whole
    while np.abs(used - target).max() > TOLERANCE and len(steps) < MAX_STEPS:
        gap = used - target
        tried = _totals(sized, lambda p, tokens: _tried(_among(p, present), tokens, steps, gap, max_rate), n * len(STEP_SIZES) * len(MOMENTA))
        tried = tried.reshape(-1, n) / whole
        distance = ((tried - target) ** 2).sum(axis=1)
        best = int(distance.argmin())
        if distance[best] >= (gap ** 2).sum() * (1 - LEAST_GAIN):
            break
        steps.append((gap, float(STEP_SIZES[best // len(MOMENTA)]), MOMENTA[best % len(MOMENTA)]))
        used = tried[best]
    return steps, used / used.sum()


def mix(docs: DataFrame, labels: DataFrame, shares: dict[str, float], id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "quality", max_rate: float = MAX_RATE) -> DataFrame:
    """``(row, tokens, posterior, rate, copies, wanted, reached)`` for each document row, as a struct.

    ``tokens`` counts words and an end.  ``copies`` is a whole number with ``rate`` as its mean, drawn by a hash
    of the id and text, so it is the same in every run.  Null texts count as empty.

    A domain is left out, and the shares of the others grow in proportion, if no labelled document names it or no
    document most likely belongs to it.  ``wanted`` and ``reached`` hold each domain's share of the
    tokens, null for those left out.  With no or one domain left, all rates are 1.
    """
    domains = list(shares)
    model = fit_domains(docs, labels, domains, id_column, text_column, label_column)
    row = docs.select(F.struct("*").alias("row"))
    text = f"row.`{text_column}`"
    # Words: places where a visible character follows white space or the start.
    tokens = (F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1).alias("tokens")
    seen = row.select("row", tokens, posteriors(text_bytes(text), model).alias("posterior"))
    sized = stored(seen.select("tokens", "posterior"), "domain-tokens")
    present = present_domains(sized, len(domains))
    steps, found = fit_rates(sized, list(shares.values()), max_rate, present)
    total = sum(shares[domains[i]] for i in present)
    wanted = F.array(*(F.lit(shares[d] / total if i in present else None).cast("double") for i, d in enumerate(domains)))
    reached = F.array(*(F.lit(float(found[present.index(i)]) if i in present else None).cast("double") for i in range(len(domains))))
    drawn = F.pmod(F.xxhash64(F.col(f"row.`{id_column}`"), F.col(text)), F.lit(1 << 30)) / F.lit(1 << 30)
    return (seen.select("*", rate(F.col("posterior"), present, steps, max_rate).alias("rate"))
            .select("*", F.floor(F.col("rate") + drawn).cast("int").alias("copies"), wanted.alias("wanted"), reached.alias("reached")))


def document_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rates for all documents that bring low- and high-quality text to their wanted shares of tokens."""
    found = mix(source_table(spark, sf_dir, "documents").select("doc_id", "text"), source_table(spark, sf_dir, "labels"), QUALITY_SHARES)
    return found.select("row.doc_id", "tokens", *(F.get("posterior", F.lit(i)).alias(f"quality_{d}") for i, d in enumerate(QUALITY_SHARES)),
                        "rate", "copies", *(F.get(share, F.lit(i)).alias(f"{share}_{d}") for share in ("wanted", "reached") for i, d in enumerate(QUALITY_SHARES)))
