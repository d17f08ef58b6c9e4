"""Token files: exact round trips against the plain tokenizer."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import quarry.llm.token_files as tf
from quarry.session import new_run_dir


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("bits", [1, 3, 7, 8, 11, 16, 17, 31, 32])
def test_any_run_of_packed_ids(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 301)
    packed = tf.pack(ids, bits)
    assert len(packed) == 38 * bits
    for start, count in ((0, 301), (0, 0), (5, 3), (8, 8), (299, 2), (301, 0)):
        assert tf.unpack(packed, bits, start, count).tolist() == ids[start:start + count].tolist()


ODD = ["", " ", "  ", "a  b", "a\n b", "a \n b\n", " lead", "trail ", "it's we'll", "x  y", "a\x1c b", "a\x1c\x1c  b", "!\x1f b", "　 z", "a\t b\r\n  c",
       "<|endoftext|> x", "a<|endoftext|>b  c<|endoftext|>", "<|endoftext |>", "< |endoftext|>", "é ñ 漢字 🙂 x", "12 345,6 7", "word " * 20_000, "  q \x85 r", "tab\tb  \t c",
       "one, two. three!? four... five's, six', (seven) eight### é, ñandú. Straße; x-y a1, 漢字, naïve-", "a, a. a b, b c.. ."]


def test_words_encode_like_whole_texts(tokenizer):
    plain = Tokenizer.from_str(tokenizer)
    encoder = tf.WordEncoder(tokenizer)
    for _ in range(2):  # the second time from memory
        for text, got in zip(ODD, encoder.encode(ODD), strict=True):
            assert got.tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)
    assert encoder.encode(["<|endoftext|>"])[0].tolist() == [50256]


def test_round_trip(spark, make_docs, prose, tokenizer, monkeypatch):
    monkeypatch.setattr(tf, "BLOCK_IDS", 500)
    plain = Tokenizer.from_str(tokenizer)
    rows = [(i * 7 % 101, prose(i, i)) for i in range(101)] + [(200, None), (201, ""), (202, ODD[-5]), (203, "one <|endoftext|> two")]
    path = new_run_dir(spark, "test-token-files")
    tf.write_token_files(make_docs([(*r, 1) for r in rows], "doc_id long, text string, part int").repartition(3), path, tokenizer)
    want, start = [], 0
    for i, t in sorted(rows):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(tuple(r) for r in tf.token_index(spark, path).collect()) == want
    assert [a.tolist() for a in tf.read_document(spark, path, 49)] == [[*plain.encode(dict(rows)[49], add_special_tokens=False).ids, 0]]

    path = new_run_dir(spark, "test-token-files")
    tf.write_token_files(make_docs([(None, "x"), (3, "b"), (3, "a")]), path, tokenizer)
    assert [len(a) for a in tf.read_document(spark, path, 3)] == [2, 2]
    path = new_run_dir(spark, "test-token-files")
    tf.write_token_files(make_docs([]), path, tokenizer)
    assert tf.token_index(spark, path).count() == 0
