"""Document fingerprints by one-permutation MinHash.

Every word shingle is hashed once.  The upper bits of the hash name one of
``BINS`` bins, and each bin keeps its smallest hash.  An empty bin takes over
the value of another bin, which it finds by its own fixed pseudo-random order
of the bins (optimal densification), so that two texts borrow alike.  Of each
value only ``VALUE_BITS`` low-order bits are kept, packed into a string, and
the likeness of two strings is corrected for bits that agree by chance.

All of it is column expressions on the text of one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.llm.common import WHITE_SPACE, let, prepare_session
from sentinela.sources.tables import read_table

BINS = 256
VALUE_BITS = 4  # one hexadecimal digit
SHINGLE_WORDS = 5
# Bins that an empty bin tries in turn before it ranks all filled ones.
PROBES = 6
# Blocks of consecutive ids per shuffle partition; see with_next.
BLOCKS_PER_PARTITION = 8


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """A hash of each run of ``words`` words; a shorter text is one run."""
    hashes = F.transform(F.filter(F.split(text, WHITE_SPACE), lambda w: w != ""), lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0)))
        # Positions past the end are NULL, which the hash passes over.
        hashed = F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(words)]))
        return F.when(F.size(h) > 0, hashed).otherwise(F.array().cast("array<bigint>"))

    return let(hashes, runs)


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of ``text``: ``BINS`` hexadecimal digits, or an empty
    string for a text without words."""
    shift = 64 - int(math.log2(BINS))
    rest = (1 << shift) - 1
    # The largest value of every bin marks its end among the sorted hashes.
    # Hashes are made even, so that none equals a mark.
    marks = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)), lambda b: F.shiftleft(b.cast("bigint"), shift).bitwiseOR(F.lit(rest)))
    hashes = F.transform(shingle_hashes(text, words), lambda h: h.bitwiseAND(F.lit(-2)))
    all_bins = F.sequence(F.lit(0), F.lit(BINS - 1))

    def is_mark(value: Column) -> Column:
        return value.bitwiseAND(F.lit(1)) == 1

    def minima(ordered: Column) -> Column:
        """Of each bin its first value: a hash, or its own mark if it is empty."""
        return F.filter(ordered, lambda v, i: (i == 0) | is_mark(F.get(ordered, i - 1)))

    def densified(bins: Column) -> Column:
        filled = F.filter(all_bins, lambda b: ~is_mark(F.get(bins, b)))

        def value(b: Column, filled: Column) -> Column:
            # An odd factor permutes the bins, so each step reaches another one.
            tries = [F.get(bins, (b * (2 * k + 1) + 37 * k) % BINS) for k in range(PROBES)]
            ranked = F.array_min(F.transform(filled, lambda o: F.hash(b, o).cast("bigint") * BINS + o))
            found = F.coalesce(*[F.when(~is_mark(t), t) for t in tries], F.get(bins, F.pmod(ranked, F.lit(BINS)).cast("int")))
            # Hashed with the bin, or all bins that borrow a value would agree at once.
            return F.hash(found, b).bitwiseAND(F.lit((1 << VALUE_BITS) - 1))

        return let(filled, lambda f: F.transform(all_bins, lambda b: value(b, f)))

    def packed(values: Column) -> Column:
        digits = F.array(*[F.lit(d) for d in "0123456789abcdef"])
        return F.array_join(F.transform(values, lambda v: F.get(digits, v)), "")

    def of(hashed: Column) -> Column:
        bins = let(F.sort_array(F.concat(hashed, marks)), minima)
        return F.when(F.size(hashed) > 0, packed(let(bins, densified))).otherwise("")

    return let(hashes, of)


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of the shingles behind two fingerprints,
    0 to 1.  Two texts without words are alike; one without is unlike others."""
    same = F.aggregate(F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    chance = 1 / (1 << VALUE_BITS)
    estimate = F.greatest((same / BINS - chance) / (1 - chance), F.lit(0.0))
    return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(estimate)


def with_next(df: DataFrame, id_col: str, columns: dict[str, str], ties: str) -> DataFrame:
    """``df`` and, of the row with the next larger ``id_col``, the columns
    ``columns`` (new name: column).  The last row is followed by the first.

    Rows are dealt out in blocks of consecutive ids, cut at quantiles.  A
    block also gets the first row of the one after it.  Rows with equal ids
    follow each other in the order of ``ties``; those without an id come first.
    """
    spark = df.sparkSession
    wanted = BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(1 << 63)))
    cuts = [i / wanted for i in range(wanted)]
    quantiles = df.select(key.alias("k")).agg(
        F.min("k").alias("first"), F.percentile_approx("k", cuts, max(10_000, 4 * wanted)).alias("starts")
    ).first()
    starts = sorted({quantiles.first, *(quantiles.starts or [])}) if quantiles.first is not None else [0]
    # Two steps find a block: among the heads of groups, then inside the group.
    width = math.isqrt(len(starts)) + 1
    groups = [starts[i : i + width] for i in range(0, len(starts), width)]
    longs = lambda values: F.array(*[F.lit(v).cast("bigint") for v in values])
    heads, members = longs([g[0] for g in groups]), F.array(*[longs(g) for g in groups])
    head = F.size(F.filter(heads, lambda h: h <= F.col("_key"))) - 1
    place = let(head, lambda g: g * width + F.size(F.filter(F.get(members, g), lambda s: s <= F.col("_key"))) - 1)

    blocks = df.withColumn("_key", key).withColumn("_block", place)
    is_start = F.array_contains(F.get(members, F.floor(F.col("_block") / width).cast("int")), F.col("_key"))
    before = F.pmod(F.col("_block") - 1, F.lit(len(starts)))
    rows = F.when(is_start, F.array(F.struct(F.col("_block").alias("b"), F.lit(False).alias("copy")), F.struct(before.alias("b"), F.lit(True).alias("copy"))))
    rows = rows.otherwise(F.array(F.struct(F.col("_block").alias("b"), F.lit(False).alias("copy"))))
    dealt = blocks.withColumn("_row", F.explode(rows)).withColumn("_block", F.col("_row.b")).withColumn("_copy", F.col("_row.copy"))
    order = Window.partitionBy("_block").orderBy("_copy", "_key", ties)
    followed = dealt.select("*", *[F.lead(c).over(order).alias(n) for n, c in columns.items()]).where("NOT _copy")
    return followed.select(*df.columns, *columns)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, in which the
    next document's beginning replaces the second half.

    A NULL text counts as empty.  Every row of ``docs`` gives one row.
    """
    prepare_session(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = texts.withColumn("fingerprint", fingerprint(F.col("text")))
    paired = with_next(printed, "doc_id", {"next_text": "text", "next_fingerprint": "fingerprint"}, "text")
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    result = paired.select(
        "doc_id", size.cast("bigint").alias("n_chars"), edited.alias("edited"), "fingerprint",
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
    result = result.withColumn("edited_sha256", F.sha2(F.col("edited"), 256)).withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return result.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"), "near_next",
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """How far fingerprints recognize edited documents."""
    return edited_fingerprints(read_table(spark, tables, "documents", spread=False))
