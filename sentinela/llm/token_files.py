"""Token ids of a corpus as compact files, in the order of the documents.

A file holds blocks of about a million ids.  A block ranks its distinct ids by
frequency and stores each id's rank in as few whole bytes as it needs, so that
frequent ids take one.  The number of bytes is kept apart, two bits per id:
four ids share a control byte, and a table over all control bytes tells the
reader where the bytes belong.

Documents are range-partitioned by id, and every partition writes one file.  The
files in the order of their names hold the documents in ascending order.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sentinela.llm.common import WORD_CACHE, prepare_session
from sentinela.session import fresh_folder
from sentinela.sources.tables import read_table

END_OF_DOCUMENT = 2
# Ids in one block, at least (but for a file's last one); documents are never cut.
BLOCK_IDS = 1 << 20
# Bytes of text whose ids go into one file, about.
FILE_BYTES = 32 << 20
BLOCKS = (
    "part int, start bigint, docs array<bigint>, lengths array<bigint>, ids bigint, ranked binary, control binary, data binary"
)
# For each control byte: which of the four bytes of its four ids are stored.
STORED_BYTES = np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]

# The tokenizer starts anew before the last space ahead of a word, and where
# letters end and marks begin (but for an apostrophe), so texts are cut there:
# into words, runs of marks, anything else up to white space, and white space.
LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
MARKS = r"!-&(-/:-@\[-`{-~"
PIECES = re.compile(
    rf" ?[{LETTERS}]++(?=[{MARKS} \t-\r]|\Z)|[{MARKS}]++(?=[ \t-\r]|\Z)| ?[^ \t-\r]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]"
)
WORD = re.compile(f" ?[{LETTERS}]+")
# White space beyond ASCII, and strings that may be special tokens.
UNCUTTABLE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u2064\u3000\ufeff]|<\\|")
# Byte-level models write a byte as the character of that number if it can be
# seen, and the others as characters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_WRITTEN = {b: 256 + k for k, b in enumerate(_HIDDEN)}
WRITTEN = {c: c.encode().decode("latin-1").translate(_WRITTEN) for c in map(chr, range(0x250))}


class PieceTokens(dict):
    """Token ids of a piece of text, as little-endian 32-bit integers, for a
    byte-level tokenizer.  The number of remembered pieces is bounded."""

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= WORD_CACHE:
            self.clear()
        if WORD.fullmatch(piece):  # the tokenizer would not split it
            written = piece.replace(" ", WRITTEN[" "]) if piece.isascii() else "".join(map(WRITTEN.__getitem__, piece))
            ids = array("I", [token.id for token in self.model.tokenize(written)]).tobytes()
        else:
            ids = self.encode(piece)
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def of_text(self, text: str) -> bytes:
        if UNCUTTABLE.search(text):
            return self.encode(text)
        return b"".join(map(self.__getitem__, PIECES.findall(text)))


@lru_cache(maxsize=2)
def piece_tokens(tokenizer: str) -> PieceTokens:
    return PieceTokens(tokenizer)


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The distinct ids by falling frequency, the control bytes and the bytes of
    each id's rank."""
    counts = np.bincount(ids)
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), "<u4")
    rank[order] = np.arange(len(order))
    ranks = rank[ids]
    sizes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)  # bytes beyond the first
    for bits in (8, 16, 24):
        sizes[: len(ids)] += ranks >= 1 << bits
    control = (sizes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = STORED_BYTES[control].reshape(-1, 4)[: len(ids)]
    return order.astype("<u4").tobytes(), control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ids(ranked: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    used = STORED_BYTES[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:count]
    ranks = np.zeros((count, 4), np.uint8)
    ranks[used] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranked, "<u4")[ranks.view("<u4")[:, 0]]


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end: int = END_OF_DOCUMENT) -> None:
    """Writes the token ids of all ``docs`` (doc_id, text) to the new folder
    ``path``, in ascending order of ``doc_id``.

    ``tokenizer_file`` is a byte-level tokenizer.  Every document ends with the
    id ``end``; a NULL or empty text is this id alone.  Rows without a
    ``doc_id`` come first, and rows that repeat one are separate documents.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()  # travels with the tasks; executors need no copy
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(spark.sparkContext.defaultParallelism, -(-size // FILE_BYTES))
    last = np.array([end], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, start = piece_tokens(tokenizer), TaskContext.get().partitionId(), 0
        names, texts, held = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            row = [part, start, names, [len(t) // 4 for t in texts], len(ids), *encode_ids(ids)]
            types = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), *[pa.binary()] * 3)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], [c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(doc)
                texts.append(known.of_text(text.as_py() or "") + last)
                held += len(texts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    names, texts, held, start = [], [], 0, start + held
        if names:
            yield block()

    # The second key splits a large group of rows with one id.
    keyed = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.monotonically_increasing_id().alias("row"))
    ordered = keyed.repartitionByRange(files, "doc_id", "row").sortWithinPartitions("doc_id", "row")
    ordered.select("doc_id", "text").mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files: its ids as
    little-endian 32-bit integers, and the number of ids before it."""
    prepare_session(spark)
    stored = spark.read.schema(BLOCKS).parquet(path)
    files = stored.groupBy("part").agg(F.sum("ids").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_ids(row["ranked"], row["control"], row["data"], row["ids"])
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                columns = {
                    "part": pa.array(np.full(len(ends), row["part"], np.int32)), "doc_id": pa.array(row["docs"], pa.int64()),
                    "start": pa.array(row["start"] + ends - lengths), "n_tokens": pa.array(lengths),
                    "ids": pa.array([ids[e - n : e].tobytes() for e, n in zip(ends, lengths)], pa.binary()),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    read = stored.mapInArrow(documents, "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    # One row per file: small, however long the files are.
    return read.join(F.broadcast(files), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def document_tokens(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Place, number and check sum of the token ids of each stored document, as
    read from the files that hold them."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    path = fresh_folder(spark, "token_files")
    write_token_files(read_table(spark, tables, "documents", spread=False), os.path.join(folder, "byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
