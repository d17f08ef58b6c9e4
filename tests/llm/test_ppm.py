"""PPM scores against a direct trie walk with symbol exclusion."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import quarry.llm.ppm as ppm
from quarry.llm.ppm import PpmModel, count_grams


def plain_score(training, text, order):
    after = defaultdict(Counter)
    for t in training:
        t = b"\xff" * order + t + b"\xff"
        for i in range(order, len(t)):
            for k in range(order + 1):
                after[t[i - k:i]][t[i]] += 1
    total, t = 0.0, b"\xff" * order + text + b"\xff"
    for i in range(order, len(t)):
        excluded = set()
        for k in range(order, -1, -1):
            counts = {s: n for s, n in after.get(t[i - k:i], {}).items() if s not in excluded}
            if not counts:
                continue
            whole = sum(counts.values()) + len(counts)
            if t[i] in counts:
                total += math.log10(counts[t[i]] / whole)
                break
            total += math.log10(len(counts) / whole)
            excluded |= set(counts)
        else:
            total -= math.log10(256 - len(excluded))
    return total


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_equal_a_trie_walk(order, monkeypatch):
    monkeypatch.setattr(ppm, "CHUNK_BYTES", 37)  # texts span chunks
    rng = random.Random(order)
    training = [bytes(rng.choices(b"abcd e", k=rng.randint(0, 60))) for _ in range(40)] + ["été".encode(), b""]
    model = PpmModel(*count_grams(training, order), order)
    texts = [b"", b"abba", b"zzz", "é".encode(), *(bytes(rng.choices(b"abcd exyz", k=n)) for n in (1, 36, 37, 38, 150))]
    assert np.allclose(model.score(texts), [plain_score(training, t, order) for t in texts], atol=1e-4)


def test_without_training_every_byte_is_equally_likely():
    assert np.allclose(PpmModel(*count_grams([], 3), 3).score([b"abc", b""]), [-4 * math.log10(256), -math.log10(256)])
