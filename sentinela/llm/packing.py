"""Packing tokenized documents into training sequences by vector best-fit.

Documents are cut into pieces that fit into one sequence.  A sequence has three
capacities: tokens, pieces and attention cost (the sum of squared lengths).
The longest pieces come first, and each goes to the open sequence that fits it
under every constraint and is left with the smallest weighted norm of what
remains of the capacities.

Pieces are packed in random groups of bounded size, one task each.  A group
leaves about one sequence partly filled, whatever the size of the corpus.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sentinela.llm.common import WORD_CACHE, map_texts, prepare_session
from sentinela.llm.token_files import LETTERS, MARKS, WRITTEN
from sentinela.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Weights of the capacities (tokens, pieces, attention) in the norm.
WEIGHTS = (1.0, 0.001, 0.001)
# Pieces packed by one task, about.
GROUP_PIECES = 8192
# The tokenizer does not split Latin letters, and takes the marks after them
# (but for an apostrophe) as one piece.
LETTERS_AND_MARKS = re.compile(f"([{LETTERS}]+)([{MARKS}]*)")


class WordTokens(dict):
    """Token ids of a word, as little-endian 32-bit integers.

    The tokenizer splits at white space, so a text's ids are those of its
    words.  The number of remembered words is bounded.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORD_CACHE:
            self.clear()
        parts = LETTERS_AND_MARKS.fullmatch(word) if word.islower() else None  # nothing to normalize
        if parts and parts[2]:
            ids = self[parts[1]] + self[parts[2]]
        elif parts:
            written = word if word.isascii() else "".join(map(WRITTEN.__getitem__, word))
            ids = array("I", [token.id for token in self.model.tokenize(written)]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids


@lru_cache(maxsize=2)
def word_tokens(tokenizer: str) -> WordTokens:
    return WordTokens(tokenizer)


def fit_sequences(lengths: np.ndarray, capacities: np.ndarray, weights: tuple[float, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by vector best-fit."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    left = np.zeros((3, len(lengths)))  # residual capacities of the open sequences
    numbers = np.zeros(len(lengths), np.int64)
    scale = np.array(weights)[:, None] / np.square(capacities)[:, None]
    shortest, opened, total = lengths.min(), 0, 0
    for piece in order:
        need = np.array([lengths[piece], 1.0, float(lengths[piece]) ** 2])[:, None]
        rest = left[:, :opened] - need
        norms = np.where((rest >= 0).all(axis=0), (scale * rest * rest).sum(axis=0), np.inf)
        best = int(norms.argmin()) if opened else 0
        if not opened or norms[best] == np.inf:
            best = opened
            left[:, best], numbers[best] = capacities, total
            opened, total = opened + 1, total + 1
        sequence[piece], offset[piece] = numbers[best], capacities[0] - left[0, best]
        left[:, best] -= need[:, 0]
        if left[0, best] < shortest or left[1, best] < 1:  # full: the last open one takes its place
            opened -= 1
            left[:, best], numbers[best] = left[:, opened], numbers[opened]
    return sequence, offset


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    tokens: int = SEQUENCE_TOKENS,
    most_pieces: int | None = None,
    most_attention: float | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document: ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset`` and, on request, ``input_ids``.

    A document is its token ids and an end mark; a NULL or blank text is the
    mark alone.  ``start`` counts the document's ids before the piece, and
    ``offset`` is the piece's place in its sequence.  ``most_pieces`` and
    ``most_attention`` limit a sequence further; by default only its tokens do.
    Pieces are short enough for a sequence's attention, too.
    Rows that repeat an id are packed as separate documents.
    """
    prepare_session(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()  # travels with the tasks; executors need no copy
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    limits = np.array([tokens, most_pieces or tokens, most_attention or float(tokens) ** 2], float)
    longest = min(tokens, math.isqrt(int(limits[2])))
    if longest < 1:
        raise ValueError("most_attention must admit a piece of one token")
    width = 4 * longest

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = word_tokens(tokenizer)
        ids, pieces, data = [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            text = text or ""
            # The tokenizer lower-cases each letter by itself; only of a capital
            # sigma does Python's result depend on its neighbours.
            text = text if "Σ" in text or "<|" in text else text.lower()
            stream = b"".join(map(known.__getitem__, text.replace("\n", " ").split(" "))) + end
            parts = [stream[i : i + width] for i in range(0, len(stream), width)]
            ids += [doc] * len(parts)
            pieces += range(len(parts))
            data += parts
        columns = [
            pa.array(ids, pa.int64()), pa.array(pieces, pa.int32()), pa.array([len(d) // 4 for d in data], pa.int64()),
            pa.array([zlib.crc32(d) for d in data], pa.int64()), pa.array(data if with_ids else [None] * len(data), pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "length", "ids_crc32", "ids"])

    # A text has no more ids than bytes, which bounds the number of pieces.
    size = docs.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    groups = 1 + (size.n + (size.bytes or 0) // longest) // GROUP_PIECES

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"])
        sequence, offset = fit_sequences(group["length"].to_numpy(), limits, WEIGHTS)
        group["sequence_id"], group["offset"] = group["group"] * (1 << 32) + sequence, offset
        return group.drop(columns="group")

    schema = "doc_id bigint, piece int, length bigint, ids_crc32 bigint, ids binary"
    pieces = map_texts(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), cut, schema)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    packed = dealt.groupBy("group").applyInPandas(pack, schema + ", sequence_id bigint, offset bigint")
    columns = ["doc_id", "piece", (F.col("piece").cast("bigint") * longest).alias("start"), "length", "ids_crc32", "sequence_id", "offset"]
    return packed.select(*columns, *([F.col("ids").alias("input_ids")] if with_ids else []))


def packed_documents(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables, "documents", spread=False)
    return pack_documents(docs, os.path.join(folder, "word_bpe_49k.json"), with_ids=False)
