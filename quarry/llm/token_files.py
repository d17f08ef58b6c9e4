"""Tokenize documents into files of bit-packed token ids.

Every id takes as many bits as the vocabulary needs.  A file holds blocks of whole documents; each
block lists where its documents start, so one document can be unpacked without the others, and
numpy unpacks any run of ids at once.  Files are Parquet tables of blocks: Spark commits them, and a
reader skips blocks by their first and last document id.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.session import new_run_dir
from quarry.sources.files import source_table

BLOCK_IDS = 1 << 16
END_ID = 0
#: Remembered words of one worker, about 200 bytes each.
MAX_KNOWN_WORDS = 500_000
MAX_KNOWN_TAILS = 10_000
DOCUMENTS_AT_ONCE = 1000
#: Characters that never join a letter before them.
PUNCTUATION = ",.;:!?()[]{}#$%&*+-/<=>@|~"

BLOCKS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()),
                    ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
                    ("packed", pa.binary())])
BLOCKS_DDL = ("part int, block int, ids_before bigint, n_ids bigint, bits int, first_doc bigint, last_doc bigint, "
              "doc_ids array<bigint>, starts array<bigint>, packed binary")


def bits_for(vocabulary: int) -> int:
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each (1 to 32), lowest bit first; eight ids fill ``bits`` bytes."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(rows), bits), np.uint8)
    for i in range(8):
        byte, shift = divmod(i * bits, 8)
        value = rows[:, i] << np.uint64(shift)
        for k in range((shift + bits + 7) // 8):
            out[:, byte + k] |= ((value >> np.uint64(8 * k)) & np.uint64(255)).astype(np.uint8)
    return out.tobytes()


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from the ``start``-th on; reads only the bytes that hold them."""
    first, last = start // 8, -(-(start + count) // 8)
    rows = np.frombuffer(packed, np.uint8, (last - first) * bits, first * bits).reshape(-1, bits)
    out = np.empty((len(rows), 8), np.uint32)
    for i in range(8):
        byte, shift = divmod(i * bits, 8)
        value = np.zeros(len(rows), np.uint64)
        for k in range((shift + bits + 7) // 8):
            value |= rows[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, i] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[start - 8 * first:start - 8 * first + count]


def _byte_characters() -> dict[int, int]:
    """The characters that stand for bytes in byte-level vocabularies: visible ones for themselves, the rest from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + i for i, b in enumerate(hidden)}


class WordEncoder:
    """A byte-level BPE tokenizer that encodes each word once.

    Such tokenizers never merge across a space that follows a visible character, nor between a letter and
    punctuation.  A text is encoded in pieces cut there, and the ids of words are remembered.  Texts that hold a
    name of an added token are encoded whole.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        #: Names such as <|endoftext|> that the tokenizer reads as one id wherever they stand.
        self.names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.bits = bits_for(self.tokenizer.get_vocab_size())
        self.merge, self.characters = self.tokenizer.model.tokenize, _byte_characters()
        self.known: dict[str, bytes] = {}
        self.first: dict[str, bytes] = {}  # words without a space before them
        self.tails: dict[str, bytes] = {}
        self.line_end = self._plain(["\n"])[0]

    def _plain(self, pieces: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _word(self, word: str, lead: str) -> bytes:
        """Ids of letters after ``lead``, a space or nothing: one piece for the merges of the vocabulary."""
        known = self.known if lead else self.first
        ids = known.get(word)
        if ids is None:
            seen = (lead + word).encode().decode("latin-1").translate(self.characters)
            ids = array("I", [t.id for t in self.merge(seen)]).tobytes()
            if len(known) < (MAX_KNOWN_WORDS if lead else MAX_KNOWN_WORDS // 10):
                known[word] = ids
        return ids

    def _piece(self, piece: str, lead: str = " ") -> bytes:
        """Ids of ``lead`` and ``piece``; words are remembered, and the first pieces whole."""
        word = piece.rstrip(PUNCTUATION)
        if word.isalpha():
            ids = self._word(word, lead)
            if len(word) < len(piece):
                tail = piece[len(word):]
                if tail not in self.tails:
                    if len(self.tails) >= MAX_KNOWN_TAILS:
                        self.tails.clear()
                    self.tails[tail] = self._plain([tail])[0]
                ids += self.tails[tail]
        elif "\n" in piece and (lines := piece.split("\n")) == piece.split():  # single line ends between visible characters
            ids = self.line_end.join([self._piece(lines[0], lead), *(self._piece(line, "") for line in lines[1:])])
        else:
            ids = self._plain([lead + piece])[0]
        if lead and len(self.known) < MAX_KNOWN_WORDS // 4:
            self.known[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        odd = re.compile(r"\s ")
        cut = [re.split(r"(?<=\S) ", t) if odd.search(t) else t.split(" ") for t in texts]
        out = []
        for text, pieces in zip(texts, cut):
            if any(name in text for name in self.names):
                out.append(np.frombuffer(self._plain([text])[0], np.uint32))
                continue
            ids = list(map(self.known.get, pieces))
            ids[0] = self._piece(pieces[0], "")
            if None in ids:
                ids = [self._piece(p) if i is None else i for p, i in zip(pieces, ids)]
            out.append(np.frombuffer(b"".join(ids), np.uint32))
        return out


_ENCODERS: dict[int, WordEncoder] = {}


def encoder_for(tokenizer: str) -> WordEncoder:
    """The worker's encoder: later tasks go on with the words it knows."""
    key = zlib.crc32(tokenizer.encode())
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(tokenizer)
    return _ENCODERS[key]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the ids of every text, in ascending order of id, each text followed by ``END_ID``.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer.  Null texts are empty.  Null ids come first;
    rows that share an id are ordered by text.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written, block = encoder_for(tokenizer), TaskContext.get().partitionId(), 0, 0
        ids, arrays, size = [], [], 0

        def close() -> pa.RecordBatch:
            whole = np.concatenate(arrays)
            starts = np.cumsum([0, *map(len, arrays)])
            row = [part, block, written, len(whole), encoder.bits, ids[0], ids[-1], ids, starts, pack(whole, encoder.bits)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCKS)], schema=BLOCKS)

        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS_AT_ONCE):
                some = batch.slice(at, DOCUMENTS_AT_ONCE)
                for doc, encoded in zip(some.column(0).to_pylist(), encoder.encode([t or "" for t in some.column(1).to_pylist()])):
                    ids.append(doc)
                    arrays.append(np.append(encoded, np.uint32(END_ID)))
                    size += len(arrays[-1])
                    if size >= BLOCK_IDS:
                        yield close()
                        written, block = written + size, block + 1
                        ids, arrays, size = [], [], 0
        if ids:
            yield close()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(blocks, BLOCKS_DDL).write.parquet(path)


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document (of each, if several rows had its id), without those of others."""
    near = spark.read.schema(BLOCKS_DDL).parquet(path).where(
        (F.col("last_doc") >= doc_id) & (F.col("first_doc").isNull() | (F.col("first_doc") <= doc_id)))
    return [unpack(r.packed, r.bits, a, b - a) for r in near.orderBy("part", "block").collect()
            for doc, a, b in zip(r.doc_ids, r.starts, r.starts[1:]) if doc == doc_id]


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files, from their unpacked ids.

    ``start`` counts the ids of all documents before it; the checksum is over 32-bit little-endian ids.
    """
    blocks = spark.read.schema(BLOCKS_DDL).parquet(path)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, starts = unpack(row["packed"], row["bits"], 0, row["n_ids"]).astype("<u4"), row["starts"]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(row["doc_ids"]), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array([row["ids_before"] + s for s in starts[:-1]], pa.int64()), pa.array(np.diff(starts), pa.int64()),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, starts[1:])], pa.int64())], ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each file
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ids_before_part"))
    documents = blocks.mapInArrow(unpacked, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return documents.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("ids_before_part")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids with the tokenizer in ``$TOKENIZER_DIR``, and read the files back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = new_run_dir(spark, "token-files")
    write_token_files(source_table(spark, sf_dir, "documents"), path, tokenizer)
    return token_index(spark, path)
