"""Removal of passages that occur earlier in the corpus.

A passage is repeated where ``window`` consecutive words of a document also
start earlier: in a document with a smaller id, or before in the same one.

1. *Seeds.*  Every window picks its anchor, the run of ``GRAM`` words with the
   smallest hash in it (winnowing), so that equal windows share an anchor.
   Documents are joined on the anchors that they share.
2. *Extension.*  The words beside a shared anchor are compared with those beside
   its first occurrence in the corpus, one by one to both sides as far as they
   match.  Matches that reach the length of a window are repeats.
3. *Other neighbours.*  Windows that do not match the anchor's first occurrence may
   still equal each other.  They are grouped by anchor and remaining words.
4. *Removal* of the words under all repeats.

Groups only need a minimum or a count, which every task computes for its own
rows first, so a passage found in a third of all documents is no hot spot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.common import hash_runs, hash_words, map_texts, mix, stored
from sentinela.sources.tables import read_table

WINDOW = 20
GRAM = 8


def window_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``GRAM`` words, and for each window the position
    of its anchor among them."""
    grams = hash_runs(words, GRAM)
    if len(words) < window:
        return grams, np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, window - GRAM + 1)
    return grams, views.argmin(axis=1) + np.arange(len(views))


def neighbours(words: np.ndarray, places: np.ndarray, side: int) -> np.ndarray:
    """32 bits of the hash of each of the ``side`` words before and after the runs
    at ``places``; 0 beyond the text, which no word has."""
    short = np.pad((words >> np.uint64(32)).astype(np.uint32) | np.uint32(1), side)
    offsets = np.concatenate([np.arange(side), np.arange(side) + side + GRAM])
    return short[places[:, None] + offsets]


def extend_matches(own: np.ndarray, first: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of words that match without a gap before and after each anchor."""
    same = own == first
    before = np.logical_and.accumulate(same[:, :side][:, ::-1], axis=1).sum(axis=1)
    return before, np.logical_and.accumulate(same[:, side:], axis=1).sum(axis=1)


def as_words(column: pa.Array, side: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, 2 * side)


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """``id, version, starts, stops``: ranges of the windows of each text that a
    document with a smaller id also holds, by the window's first word."""
    side = window - GRAM
    texts = texts.where("id IS NOT NULL")

    def anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for text in batch.column(1).to_pylist():
            grams, places = window_anchors(hash_words((text or b"").split()), window)
            found.append(np.unique(grams[np.unique(places)]).view(np.int64))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "anchors"])

    seeds = stored(map_texts(texts.select("id", "text"), anchors, "id bigint, anchors array<bigint>"), "passage_seeds")
    single = seeds.select("id", F.explode("anchors").alias("anchor"))
    shared = single.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    seeded = single.join(shared.hint("merge"), "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    seeded = stored(seeded, "passage_anchors")

    def surround(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Each shared anchor with its neighbours and the range of its windows.
        Windows that repeat an earlier one of the same text are left out."""
        columns: list[list] = [[] for _ in range(7)]
        for doc, version, text, wanted in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3), strict=True):
            words = hash_words((text or b"").split())
            grams, places = window_anchors(words, window)
            starts = np.sort(np.unique(hash_runs(words, window), return_index=True)[1])
            starts = starts[np.isin(grams[places[starts]], wanted.values.to_numpy().view(np.uint64))]
            at, low = np.unique(places[starts], return_index=True)
            high = np.append(low[1:], len(starts)) - 1 if len(at) else low
            around = neighbours(words, at, side)
            values = (np.full(len(at), doc), np.full(len(at), version), grams[at].view(np.int64), at, starts[low], starts[high])
            for column, value in zip(columns, values):
                column.append(value.astype(np.int64))
            columns[6] += [row.tobytes() for row in around]
        arrays = [pa.array(np.concatenate(c)) for c in columns[:6]] + [pa.array(columns[6], pa.binary())]
        return pa.RecordBatch.from_arrays(arrays, ["id", "version", "anchor", "place", "low", "high", "around"])

    # Both sides grow with the corpus, so neither is to be broadcast.
    joined = texts.join(seeded.hint("merge"), "id").select("id", "version", "text", "anchors")
    schema = "id bigint, version bigint, anchor bigint, place bigint, low bigint, high bigint, around binary"
    seen = stored(map_texts(joined, surround, schema), "passage_neighbours")
    first = seen.groupBy("anchor").agg(F.min(F.struct("id", "place", "around")).alias("first"), F.max("id").alias("last"))
    first = first.where("first.id < last").select("anchor", F.col("first.id").alias("first_id"), F.col("first.around").alias("first_around"))

    def extend(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, versions, grams, places, lows, highs, firsts = (batch.column(i).to_numpy() for i in range(7))
        own = as_words(batch.column(7), side)
        before, after = extend_matches(own, as_words(batch.column(8), side), side)
        start, stop = np.maximum(lows, places - before), np.minimum(highs, places - side + after) + 1
        none = start >= stop
        start[none] = stop[none] = lows[none]
        repeated = np.flatnonzero((ids > firsts) & ~none)
        # Windows before and after the match, one row each.
        counts = start - lows + highs + 1 - stop
        row = np.repeat(np.arange(len(ids)), counts)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = lows[row] + nth
        begin += np.where(begin >= start[row], (stop - start)[row], 0)
        offsets = side - (places[row] - begin)
        rest = mix(offsets.astype(np.uint64))
        for k in range(side):
            rest = mix(rest ^ own[row, offsets + k])
        both = np.append(repeated, row)
        return pa.RecordBatch.from_arrays([
            pa.array(ids[both]), pa.array(versions[both]), pa.array(np.append(start[repeated], begin)), pa.array(np.append(stop[repeated], begin + 1)),
            pa.array(grams[both]), pa.array(np.append(np.zeros(len(repeated), np.int64), rest.view(np.int64)), mask=np.arange(len(both)) < len(repeated)),
        ], ["id", "version", "start", "stop", "anchor", "rest"])

    compared = seen.join(first.hint("merge"), "anchor").select("id", "version", "anchor", "place", "low", "high", "first_id", "around", "first_around")
    ranges = map_texts(compared, extend, "id bigint, version bigint, start bigint, stop bigint, anchor bigint, rest bigint")
    ranges = stored(ranges, "passage_matches")
    left = ranges.where("rest IS NOT NULL")
    again = left.groupBy("anchor", "rest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    later = left.join(again.drop("last").hint("merge"), ["anchor", "rest"]).where("id > first")
    found = ranges.where("rest IS NULL").select("id", "version", "start", "stop").unionByName(later.select("id", "version", "start", "stop"))
    found = found.groupBy("id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    return stored(found.select("id", "version", F.col("ranges.start").alias("starts"), F.col("ranges.stop").alias("stops")), "repeated_passages")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: every document's words that no
    repeated passage covers, joined by single spaces.

    Words are separated by ASCII white space.  NULL texts have none.  A
    document without an id is only compared with itself, and rows that repeat
    an id are not compared with each other.
    """
    # Rows may repeat an id, so a text is known by its id and its hash.
    text = F.col("text").cast("binary")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    repeats = repeated_windows(texts, window)

    def remove(batch: pa.RecordBatch) -> pa.RecordBatch:
        totals, removed, kept = [], [], []
        for text, starts, stops in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3), strict=True):
            words = (text or b"").split()
            runs = hash_runs(hash_words(words), window)
            again = np.ones(len(runs), bool)
            again[np.unique(runs, return_index=True)[1]] = False
            if starts.is_valid:
                changes = np.zeros(len(runs) + 1, np.int64)
                np.add.at(changes, starts.values.to_numpy(), 1)
                np.add.at(changes, stops.values.to_numpy(), -1)
                again |= np.cumsum(changes[:-1]) > 0
            edges = np.zeros(len(words) + 1, np.int64)
            hits = np.flatnonzero(again)
            edges[hits] += 1
            edges[hits + window] -= 1
            covered = np.cumsum(edges[:-1]) > 0
            totals.append(len(words))
            removed.append(int(covered.sum()))
            kept.append(b" ".join([words[i] for i in np.flatnonzero(~covered)] if removed[-1] else words))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )

    joined = texts.join(repeats.hint("merge"), ["id", "version"], "left").select("id", "text", "starts", "stops")
    return map_texts(joined, remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages of twenty words or more
    that occur earlier."""
    kept = remove_repeats(read_table(spark, tables, "documents", spread=False))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
