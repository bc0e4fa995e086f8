"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents are linked when their sets of word shingles reach a threshold.  The
join runs in three steps:

1. *Blocks.*  Documents with equal sets are one class.  Every class cuts the
   hash range into regions and hashes the shingles that fall into each.  Two
   sets over the threshold differ in fewer shingles than there are regions,
   so they agree on some region.  Classes that agree on a region meet in the
   block of the smallest id that has it.
2. *T-occurrence search.*  A block builds an inverted index.  For every set,
   short lists are merged and counted, long lists are only probed for the
   candidates that remain (DivideSkip), and sets that reach the required
   overlap are linked.
3. *Components* of the links.

A common shingle alone never brings documents together, because a region's
hash covers all of its shingles.

A block over a size limit is searched in two passes, so that no task grows with
it.  First it is cut into parts, and the block's first set joins each of them;
this links nearly all members of a group of near copies.  Then only sets that
are still outside the block's largest group are compared with the other parts.
"""

from __future__ import annotations

import math
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.common import connected_components, hash_runs, hash_words, map_texts, mix, stored
from sentinela.operators.lookup import keyed_join
from sentinela.sources.tables import read_table

# Region hashes per document and size class, at least; low thresholds need more.
LEAST_REGIONS = 64
# Chance that a pair at the threshold agrees on none of its regions.
MISSED = 1e-9
# Sizes of sets are divided into classes whose bounds grow by this factor.
CLASS_FACTOR = 1.5
# A block is searched by one task up to this many sets and shingles.
BLOCK_SETS, BLOCK_SHINGLES = 4_000, 4_000_000
# Weight of DivideSkip's choice between merging and probing lists.
SKIP_WEIGHT = 0.01


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words in ``text``, A-Z
    lower-cased; a shorter text is one run; none without a word."""
    hashes = hash_words((text or b"").lower().split())
    if 0 < len(hashes) < words:
        return hash_runs(hashes, len(hashes))
    return np.unique(hash_runs(hashes, words))


def region_count(percent: int) -> int:
    """Region hashes that leave a pair at the threshold unmet with a chance below
    ``MISSED``, also for a set with half as many, as some small ones have."""
    share, apart = percent / 100, max(1 - percent / 100, 1e-9)
    # A region must hold common shingles and no other, with the smaller set
    # inside the larger one and the most regions of the class.
    agrees = math.exp(-share / CLASS_FACTOR) * -math.expm1(-share * share / (CLASS_FACTOR * apart))
    return max(LEAST_REGIONS, math.ceil(2 * math.log(MISSED) / math.log1p(-agrees)))


def region_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the regions of a set; see the module's first step.

    A region without shingles has no hash.  Small sets have few regions, so
    they are cut up repeatedly, each time with the shingles scrambled anew."""
    size, keys, most = len(shingles), [], region_count(percent)
    # From the class of the set itself to that of the largest set it may link to.
    first, last = (int(math.log(n) / math.log(CLASS_FACTOR) + 1e-9) for n in (size, size * 100 // percent))
    for number in range(first, last + 1):
        regions = int(CLASS_FACTOR ** (number + 1) * (100 - percent) / percent) + 1
        used = min(regions, most)
        bounds = np.array([i * (1 << 64) // regions for i in range(1, used + 1)][: regions - 1], np.uint64)
        for cutting in range(most // used if regions > 1 else 1):
            values = np.sort(mix(shingles + np.uint64(cutting))) if cutting else shingles
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values), dtype=np.uint64)])
            cuts = np.concatenate([[0], np.searchsorted(values, bounds), [size] * (used == regions)]).astype(np.int64)
            place = np.arange(used, dtype=np.uint64) + np.uint64((number << 16) + (cutting << 8))
            content = mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(place))
            keys.append(content[cuts[1:] > cuts[:-1]])
    return np.concatenate(keys).view(np.int64)


def signatures(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """``id, n_shingles, digest, keys`` of every row."""

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, digests, keys = [], [], []
        for text in batch.column(1).to_pylist():
            shingles = shingle_set(text, words)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            keys.append(region_keys(shingles, percent) if len(shingles) else None)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["id", "n_shingles", "digest", "keys"],
        )

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return map_texts(texts, sign, "id bigint, n_shingles bigint, digest binary, keys array<bigint>")


def probe(sorted_tokens: np.ndarray, wanted: np.ndarray) -> int:
    """How many of ``wanted`` a set holds, by binary search for each."""
    places = np.searchsorted(sorted_tokens, wanted)
    return int((sorted_tokens[np.minimum(places, len(sorted_tokens) - 1)] == wanted).sum())


class Links:
    """Union of numbered sets, by a label per set; equal labels are linked."""

    def __init__(self, labels: np.ndarray):
        self.labels = labels.copy()

    def join(self, one: int, other: int) -> None:
        a, b = sorted((self.labels[one], self.labels[other]))
        self.labels[self.labels == b] = a


def search_block(
    ids: np.ndarray, sets: list[np.ndarray], percent: int, labels: np.ndarray, queries: int
) -> list[tuple[int, int]]:
    """Links of the first ``queries`` of ``sets`` with any others that join all
    that are connected by pairs with ``100 * intersection >= percent * union``.

    Pairs that equal ``labels`` or earlier links already connect are not examined."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owners = np.repeat(np.arange(len(sets)), sizes)
    by_token = owners[np.argsort(tokens, kind="stable")]
    lengths = np.bincount(tokens)
    ends = np.cumsum(lengths)
    links, state = [], Links(labels)

    def merged(lists: np.ndarray) -> np.ndarray:
        """How many of ``lists`` hold each set."""
        parts = [by_token[ends[t] - lengths[t] : ends[t]] for t in lists]
        return np.bincount(np.concatenate(parts), minlength=len(sets)) if parts else np.zeros(len(sets), np.int64)

    for query in range(queries):
        own = tokens[starts[query] : starts[query + 1]]
        own = own[lengths[own] > 1]
        size = sizes[query]
        needed = -(-percent * size // 100)
        if len(own) < needed:
            continue
        own = own[np.argsort(lengths[own], kind="stable")]
        skipped = min(int(needed / (SKIP_WEIGHT * math.log2(lengths[own[-1]] + 1) + 1)), needed - 1)
        short, long = own[: len(own) - skipped], np.sort(own[len(own) - skipped :])
        counts = merged(short)
        found = counts >= max(1, needed - skipped)
        found &= (100 * sizes >= percent * size) & (100 * size >= percent * sizes) & (state.labels != state.labels[query])
        found[: query + 1] = False  # those pairs were examined from the other side
        candidates = np.flatnonzero(found)
        if len(candidates) * 50 > lengths[long].sum() / max(len(long), 1):
            counts = counts + merged(long)
            probed = counts[candidates]
        else:
            probed = np.array(
                [counts[c] + probe(tokens[starts[c] : starts[c + 1]], long) for c in candidates],
                np.int64,
            )
        overlap = 100 * probed >= percent * (size + sizes[candidates] - probed)
        for other in candidates[overlap]:
            if state.labels[other] != state.labels[query]:
                state.join(query, other)
                links.append((int(ids[query]), int(ids[other])))
    return links


def part_count(sets: Column, shingles: Column) -> Column:
    """Parts of so many sets and shingles in all, of which any two fit in one task."""
    return F.greatest(F.ceil(2 * F.greatest(sets / BLOCK_SETS, shingles / BLOCK_SHINGLES)), F.lit(1)).cast("int")


def own_part(parts: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")


def every_part(parts: str) -> Column:
    return F.sequence(F.lit(0), F.col(parts) - 1)


def place(part: Column, other: Column) -> Column:
    """The task that a set is sent to, and whether it only waits there for others."""
    return F.struct(F.struct("block", part.alias("part"), other.alias("other")).alias("task"), "settled")


def first_places(members: DataFrame, large: DataFrame) -> DataFrame:
    """``id, label, place``: each block in one task; a large one in parts, with
    its first set in all of them."""
    rows = keyed_join(members, large, "block", "large", salt_by=[F.col("id")]).withColumn("settled", F.lit(False))
    own = F.coalesce(own_part("parts"), F.lit(0))
    parts = F.when(F.col("parts").isNotNull() & (F.col("id") == F.col("block")), every_part("parts")).otherwise(F.array(own))
    return rows.select("id", F.col("id").alias("label"), F.explode(F.transform(parts, lambda p: place(p, p))).alias("place"))


def further_places(members: DataFrame, large: DataFrame, components: DataFrame) -> DataFrame:
    """``id, label, place`` for the sets of ``large`` blocks in which some are
    not in the largest group: these meet all sets of their block."""
    rows = keyed_join(members, large, "block", "large", how="inner", salt_by=[F.col("id")])
    rows = rows.join(components.hint("merge"), "id", "left").withColumn("label", F.coalesce("component", "id"))
    groups = rows.groupBy("block", "label").agg(F.count(F.lit(1)).alias("sets"), F.sum("n_shingles").alias("shingles"))
    main = F.max(F.struct("sets", "label", "shingles"))
    rest = groups.groupBy("block").agg(main.alias("main"), F.sum("sets").alias("sets"), F.sum("shingles").alias("shingles"))
    rest = rest.where(F.col("sets") > F.col("main.sets")).select(
        F.col("block").alias("open"),
        F.col("main.label").alias("main"),
        part_count(F.col("sets") - F.col("main.sets"), F.col("shingles") - F.col("main.shingles")).alias("rest_parts"),
    )
    rows = keyed_join(rows, stored(rest, "open_blocks"), "block", "open", how="inner", salt_by=[F.col("id")])
    rows = rows.withColumn("settled", F.col("label") == F.col("main"))
    waits = F.transform(every_part("rest_parts"), lambda p: place(p, own_part("parts")))
    asks = F.transform(every_part("parts"), lambda p: place(own_part("rest_parts"), p))
    places = F.when(F.col("settled"), waits).otherwise(F.array_union(waits, asks))
    return rows.select("id", "label", F.explode(places).alias("place"))


def find_links(texts: DataFrame, places: DataFrame, words: int, percent: int) -> DataFrame:
    """``a, b``: links between the sets that ``places`` brings together."""
    placed = places.groupBy("id", "label").agg(F.collect_list("place").alias("places"))

    def expand(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(text, words).view(np.int64) for text in batch.column("text").to_pylist()]
        columns = [batch.column("id"), batch.column("label"), pa.array(sets, pa.list_(pa.int64())), batch.column("places")]
        return pa.RecordBatch.from_arrays(columns, ["id", "label", "shingles", "places"])

    def search(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("id").sort_values(["settled", "id"])
        sets = [np.asarray(s).view(np.uint64) for s in block["shingles"]]
        found = search_block(block["id"].to_numpy(), sets, percent, block["label"].to_numpy(), int((~block["settled"]).sum()))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    place_type = placed.schema["places"].dataType.simpleString()
    # The ids grow with the corpus, so they are not to be broadcast.
    sets = map_texts(
        texts.join(placed.hint("merge"), "id"), expand, f"id bigint, label bigint, shingles array<bigint>, places {place_type}"
    )
    dealt = sets.select("id", "label", "shingles", F.explode("places").alias("place"))
    dealt = dealt.select("id", "label", "shingles", "place.task", "place.settled")
    return dealt.groupBy("task").applyInPandas(search, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``id, n_shingles, component`` for every row of ``docs``.

    ``component`` is the smallest id that links reach from the row, itself
    included.  NULL, empty and blank texts have no shingles and link with
    nothing.  Rows without an id have no component.  Rows that repeat an id
    count as equal documents of that id and stay separate rows.
    """
    signed = stored(signatures(docs, id_col, text_col, words, percent), "shingle_signatures")
    usable = signed.where("n_shingles > 0 AND id IS NOT NULL")
    classes = stored(usable.groupBy("digest").agg(F.min("id").alias("leader")), "shingle_classes")
    leaders = usable.join(classes, (usable.digest == classes.digest) & (usable.id == classes.leader), "left_semi")

    keyed = leaders.select("id", "n_shingles", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("block"), F.max("id").alias("last")).where("block < last")
    members = stored(keyed.join(shared, "key").select("block", "id", "n_shingles").distinct(), "shingle_blocks")
    sizes = members.groupBy(F.col("block").alias("large")).agg(
        F.count(F.lit(1)).alias("sets"), F.sum("n_shingles").alias("shingles")
    )
    large = sizes.where((F.col("sets") > BLOCK_SETS) | (F.col("shingles") > BLOCK_SHINGLES))
    large = stored(large.select("large", part_count(F.col("sets"), F.col("shingles")).alias("parts")), "large_blocks")

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    components = connected_components(find_links(texts, first_places(members, large), words, percent), "a", "b")
    if not large.isEmpty():
        places = stored(further_places(members, large, components), "further_places")
        if not places.isEmpty():
            links = find_links(texts, places, words, percent)
            known = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
            components = connected_components(links.unionByName(known), "a", "b")
    components = components.withColumnRenamed("id", "leader")
    grouped = classes.join(components, "leader", "left").select("digest", F.coalesce("component", "leader").alias("component"))
    return signed.join(grouped, "digest", "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")
    )


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller
    ``doc_id``.  Rows without an id, and texts without words, stay."""
    dropped = near_duplicates(docs, words=words, percent=percent).where("component < id").select(F.col("id").alias("doc_id"))
    return docs.join(stored(dropped.distinct(), "near_duplicates"), "doc_id", "left_anti").select(*docs.columns)


def document_links(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = read_table(spark, tables, "documents", spread=False)
    return near_duplicates(docs, words=3, percent=90).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id")
    )
