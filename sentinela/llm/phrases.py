"""Phrases of words that occur together more often than their parts suggest.

Counting every run of words as text would shuffle the corpus several times
over, though few runs are frequent.  So runs are counted as Rabin-Karp
fingerprints first:

1. *Count.*  Prefix polynomials over the words' hashes give the fingerprint of
   every run.  Each block of texts counts its own runs and sends, per
   fingerprint, the count, a check sum and a pointer to one occurrence.
2. *Verify and materialize.*  Only runs whose fingerprint is frequent are read
   from the text at their pointer.  Where the check sums under one fingerprint
   differ, different runs have collided: then each block's occurrence is read,
   and the counts are divided by the text found there.
3. *Score.*  The frequent phrases are a small table; scores, containment and
   ranks are joins and grouped aggregates over it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.llm.common import WORD_CACHE, map_texts, mix, prepare_session, stored
from sentinela.operators.ranking import top_k_per_group
from sentinela.sources.tables import read_table

# Characters that end a piece of text; no phrase reaches over them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
BREAK = b"."
# Words whose runs are counted together before they are sent.
BLOCK_WORDS = 2_000_000
# Bytes of text whose runs are merged by one task, about.
PART_BYTES = 32 << 20
UNKNOWN = "und"
# What a block sends for each of its fingerprints: its occurrences, and the
# document and word number of the first.
ENTRY = np.dtype([("run", "<u8"), ("check", "<u4"), ("count", "<u4"), ("doc", "<i8"), ("place", "<u4")])
NO_ID = -(1 << 63)  # stands for a missing document id

_TO_BREAK = bytes.maketrans(BREAKS, BREAK * len(BREAKS))
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


class WordDigests(dict):
    """128-bit digest of each word; remembers a bounded number of words."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= WORD_CACHE:
            self.clear()
        value = self[word] = xxhash.xxh3_128_digest(word)
        return value


_BREAK_DIGEST = np.frombuffer(xxhash.xxh3_128_digest(BREAK), "<u8")


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a text, A-Z lower-cased, with a ``BREAK`` between pieces."""
    return (text or b"").lower().translate(_TO_BREAK).replace(BREAK, b" . ").split()


def word_digests(words: list[bytes], known: WordDigests) -> np.ndarray:
    return np.frombuffer(b"".join(map(known.__getitem__, words)), "<u8").reshape(-1, 2)


def fingerprints(digests: np.ndarray, words: int, bits: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the runs of ``words`` words within pieces, their fingerprints
    (of ``bits`` bits) and independent check sums.

    With B an odd base, the sum of w[j] * B**j up to each place is taken once;
    the difference of two such sums, divided by a power of B, is the run's
    polynomial, whatever its length."""
    if len(digests) < words:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    ends = np.concatenate([[0], np.cumsum(digests[:, 0] == _BREAK_DIGEST[0])])
    places = np.flatnonzero(ends[words:] == ends[:-words])
    hashed = []
    for column, base in enumerate(_BASES):
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        powers = np.full(len(digests), base)
        powers[0] = 1
        prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(digests[:, column] * np.cumprod(powers))])
        powers[1:] = inverse
        hashed.append(mix((prefix[words:] - prefix[:-words])[places] * np.cumprod(powers)[places]))
    return places, hashed[0] >> np.uint64(64 - bits) << np.uint64(64 - bits), (hashed[1] >> np.uint64(32)).astype(np.uint32)


def count_runs(digests: np.ndarray, docs: np.ndarray, starts: np.ndarray, words: int, bits: int) -> np.ndarray:
    """One ``ENTRY`` per distinct run, ordered by fingerprint.  ``starts`` holds
    the place of each document's first word."""
    places, runs, checks = fingerprints(digests, words, bits)
    order = np.argsort(runs, kind="stable")
    runs, checks = runs[order], checks[order]
    first = np.flatnonzero(np.concatenate([[True], (runs[1:] != runs[:-1]) | (checks[1:] != checks[:-1])])) if len(runs) else order
    found = np.zeros(len(first), ENTRY)
    at = places[order[first]]
    doc = np.searchsorted(starts, at, "right") - 1
    found["run"], found["check"], found["count"] = runs[first], checks[first], np.diff(first, append=len(runs))
    found["doc"], found["place"] = docs[doc], at - starts[doc]
    return found


def pack(entries: np.ndarray) -> bytes:
    """Entries as compressed bytes: fingerprints as differences, equal bytes of
    all entries side by side."""
    entries = entries.copy()
    entries["run"] = np.diff(entries["run"], prepend=np.uint64(0))
    flat = entries.view(np.uint8).reshape(len(entries), ENTRY.itemsize).T.tobytes()
    return len(entries).to_bytes(8, "little") + pa.compress(flat, codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    flat = pa.decompress(data[8:], decompressed_size=size * ENTRY.itemsize, codec="zstd", asbytes=True)
    entries = np.frombuffer(flat, np.uint8).reshape(ENTRY.itemsize, size).T.copy().view(ENTRY)[:, 0]
    entries["run"] = np.cumsum(entries["run"])
    return entries


def frequent_runs(entries: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The entries to be read from the text and the occurrences each stands for:
    one per fingerprint that occurs ``least`` times, or every one where different
    runs collide."""
    entries = entries[np.argsort(entries["run"], kind="stable")]
    first = np.flatnonzero(np.diff(entries["run"], prepend=~entries["run"][:1]))
    total = np.add.reduceat(entries["count"].astype(np.int64), first)
    sizes = np.diff(first, append=len(entries))
    kept = np.repeat(total >= least, sizes)
    entries, total, sizes = entries[kept], total[total >= least], sizes[total >= least]
    if not len(entries):
        return entries, total
    first = np.cumsum(sizes) - sizes
    same = np.minimum.reduceat(entries["check"], first) == np.maximum.reduceat(entries["check"], first)
    # The pointer with the smallest id stays, so that few documents are read again.
    number = np.repeat(np.arange(len(first)), sizes)
    ordered = np.lexsort((entries["place"], entries["doc"], number))
    alone, collided = entries[ordered[first[same]]], entries[~np.repeat(same, sizes)]
    return np.concatenate([alone, collided]), np.concatenate([total[same], collided["count"]])


def phrase_counts(docs: DataFrame, longest: int, least: int, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """``lang, words, phrase, f`` of every run of up to ``longest`` words that
    occurs ``least`` times in its language, and ``lang, n`` with the number of
    all words."""
    texts = docs.select(
        F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc"),
        F.col("text").cast("binary").alias("text"),
    )
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES

    def block(texts: dict[str, list[tuple[int, np.ndarray]]]) -> pa.RecordBatch:
        rows = []
        for lang, held in texts.items():
            starts = np.cumsum([0, *[len(d) for _, d in held]])[:-1]
            docs, digests = np.array([doc for doc, _ in held]), np.concatenate([d for _, d in held])
            for words in range(1, longest + 1):
                entries = count_runs(digests, docs, starts, words, bits)
                part = ((entries["run"] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                places = np.flatnonzero(np.diff(part, prepend=~part[:1]))
                rows += [(lang, words, int(part[i]), pack(entries[i:j])) for i, j in zip(places, [*places[1:], len(part)])]
        columns = zip(*rows) if rows else ([],) * 4
        types = (pa.string(), pa.int32(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "words", "part", "entries"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size = WordDigests(), defaultdict(list), 0
        for batch in batches:
            for lang, doc, text in zip(*batch.columns):
                digests = word_digests([*split_words(text.as_py()), BREAK], known)
                held[lang.as_py()].append((doc.as_py(), digests))
                size += len(digests)
                if size >= BLOCK_WORDS:
                    yield block(held)
                    held, size = defaultdict(list), 0
        if held:
            yield block(held)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        words = int(group["words"].iloc[0])
        entries = np.concatenate([unpack(e) for e in group["entries"]])
        everything = int(entries["count"].sum()) if words == 1 else 0
        runs, counts = frequent_runs(entries, least)
        found = pd.DataFrame({"words": words, "run": runs["run"].view(np.int64), "doc": runs["doc"], "place": runs["place"].astype(np.int64), "f": counts})
        if everything:  # the part's share of all words, as a row without a pointer
            found.loc[len(found)] = (0, 0, 0, 0, everything)
        return found.assign(lang=group["lang"].iloc[0])

    schema = "lang string, words int, part bigint, entries binary"
    prepare_session(docs.sparkSession)
    counted = texts.mapInArrow(count, schema).groupBy("lang", "words", "part")
    merged = stored(counted.applyInPandas(merge, "lang string, words int, run bigint, doc bigint, place bigint, f bigint"), "phrase_runs")

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        known, rows = WordDigests(), []
        for lang, doc, text, pointers in zip(*(c.to_pylist() for c in batch.columns)):
            words = split_words(text)
            digests = word_digests(words, known)
            for length in {p["words"] for p in pointers}:
                places, runs, _ = fingerprints(digests, length, bits)
                runs = dict(zip(places.tolist(), runs.view(np.int64).tolist()))
                for p in pointers:
                    # Another text under the same id does not have the run there.
                    if p["words"] == length and runs.get(p["place"]) == p["run"]:
                        phrase = b" ".join(words[p["place"] : p["place"] + length]).decode()
                        rows.append((lang, length, phrase, doc, p["place"], p["f"]))
        columns = zip(*rows) if rows else ([],) * 6
        types = (pa.string(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "words", "phrase", "doc", "place", "f"])

    pointers = merged.where("words > 0").groupBy("lang", "doc").agg(F.collect_list(F.struct("words", "run", "place", "f")).alias("pointers"))
    pointed = texts.join(pointers, ["lang", "doc"]).select("lang", "doc", "text", "pointers")
    found = map_texts(pointed, read, "lang string, words int, phrase string, doc bigint, place bigint, f bigint")
    # Texts repeated under one id give the same occurrence again.
    once = found.groupBy("lang", "words", "phrase", "doc", "place").agg(F.max("f").alias("f"))
    phrases = once.groupBy("lang", "words", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    return stored(phrases, "phrase_counts"), merged.where("words = 0").groupBy("lang").agg(F.sum("f").alias("n"))


def parts_of(phrase: Column, places: Sequence[tuple[int, int]]) -> Column:
    """Runs of words within a phrase, given as (first word from 0, length)."""
    words = F.split(phrase, " ")
    return F.array(*[F.array_join(F.slice(words, start + 1, length), " ") for start, length in places])


def collocations(
    docs: DataFrame, most: int = 2000, longest: int = 3, least: int = 10, contained_percent: int = 50, bits: int = 64
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``most``
    phrases of 2 to ``longest`` words with the highest scores.

    ``a`` is the phrase's number of occurrences, at least ``least``.  Cut in
    two, its parts occur ``l`` and ``r`` times; the score is 1,000,000 a*a/(l*r),
    rounded down, at the cut where it is lowest.  ``n`` counts the language's
    words.  Phrases that a longer one of at least ``contained_percent`` of their
    occurrences contains are left out.

    A missing language counts as ``und``; a NULL, empty or blank text has no
    words.  Repeated rows count as often as they stand there.
    """
    counts, totals = phrase_counts(docs, longest, least, bits)
    cuts = F.lit(None)
    for words in range(2, longest + 1):
        at = [F.struct(F.lit(k).alias("k"), parts_of(F.col("phrase"), [(0, k), (k, words - k)]).alias("parts")) for k in range(1, words)]
        cuts = F.when(F.col("words") == words, F.array(*at)).otherwise(cuts)
    candidates = counts.where("words > 1").withColumnRenamed("f", "a")
    cut = candidates.select("lang", "words", "phrase", "a", F.explode(cuts).alias("cut"))
    cut = cut.select("lang", "words", "phrase", "a", "cut.k", F.col("cut.parts")[0].alias("first"), F.col("cut.parts")[1].alias("rest"))
    known = counts.select("lang", F.col("phrase").alias("part"), "f")
    for part, count in (("first", "l"), ("rest", "r")):
        cut = cut.join(known.select("lang", F.col("part").alias(part), F.col("f").alias(count)), ["lang", part])
    # Decimals of up to 38 digits: the products pass 64 bits.
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    cut = cut.select("*", (exact["a"] * exact["a"] * 1_000_000).alias("_above"), (exact["l"] * exact["r"]).alias("_below"))
    score = F.expr("_above div _below")
    scored = cut.withColumn("score", score).groupBy("lang", "words", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("low"))

    inner = F.lit(None)
    for words in range(3, longest + 1):
        within = [(start, length) for length in range(2, words) for start in range(words - length + 1)]
        inner = F.when(F.col("words") == words, parts_of(F.col("phrase"), within)).otherwise(inner)
    longer = candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < contained_percent * F.col("a"), F.lit(True)))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    top = top_k_per_group(kept.select("lang", "phrase", "a", "low.l", "low.r", "low.score"), ["lang"], most, order, ["phrase"])
    return top.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language of the stored documents."""
    return collocations(read_table(spark, tables, "documents", spread=False))
