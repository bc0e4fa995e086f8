"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target number of words.  All its documents start with the
same expected number of copies, a whole part and a fraction.  The fractions
are rounded in pairs: words are moved at random from one document to the
other until one of the two holds a whole copy or none, without bias and
without changing the source's sum.  The other one goes on to the next pair.

Pairs are formed in groups of bounded size, whose remainders meet in groups of
the next level, so a source of any size is rounded by many tasks.  The single
remainder of a source takes a part of its document, which meets the target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.llm.common import WHITE_SPACE, let, prepare_session, stored, unused_name
from sentinela.sources.tables import read_table

WEIGHTS = (3, 1, 2)  # of the sources in the order of their names, repeating
SHARE = 1.5  # words of the mix per word of the corpus
MOST_COPIES = 2
GROUP = 200  # documents rounded together


def word_count(text: Column) -> Column:
    return F.coalesce(F.size(F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> DataFrame:
    """``source, source_size, documents, target``.

    Targets share out the mix by weight, but none exceeds ``most_copies`` times
    its source.  The others get the excess by weight.  The windows rank one row
    per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    name = Window.orderBy(F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    place = (F.row_number().over(name) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place))
    weighted = weighted.withColumn("limit", most_copies * F.col("source_size")).withColumn("mix", share * F.sum("source_size").over(whole))
    # Sources reach their limit in this order.  If all before it are at theirs,
    # a source gets `level` for each unit of weight; the largest level is final.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = weighted.withColumn("level", (F.col("mix") - before) / left)
    target = F.least("limit", F.max("level").over(whole) * F.col("weight"))
    return level.select("source", "source_size", "documents", target.alias("target"))


def round_pair(state: Column, item: Column, seed: int) -> Column:
    """Moves words between the group's remainder and the next document."""
    rest = state["rest"]
    to_rest = F.least(rest["size"] - rest["words"], item["words"])
    to_item = F.least(item["size"] - item["words"], rest["words"])
    chance = F.pmod(F.xxhash64(rest["key"], item["key"], F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    # Each direction has the chance that keeps the expected words of both.
    moved = let(F.struct(to_rest.alias("a"), to_item.alias("b")), lambda m: F.when(chance * (m["a"] + m["b"]) < m["b"], m["a"]).otherwise(-m["b"]))

    def settle(pair: Column) -> Column:
        one, other = pair["one"], pair["other"]
        is_whole = lambda d: (d["words"] < 1e-6) | (d["words"] > d["size"] - 1e-6)
        done = F.when(is_whole(other), other).otherwise(one)
        taken = F.when(done["words"] > done["size"] / 2, F.array(done["row"])).otherwise(F.array().cast("array<bigint>"))
        return F.struct(F.when(is_whole(other), one).otherwise(other).alias("rest"), F.concat(state["taken"], taken).alias("taken"))

    def with_words(document: Column, words: Column) -> Column:
        return F.struct(document["key"].alias("key"), document["row"].alias("row"), document["size"].alias("size"), words.alias("words"))

    return let(moved, lambda m: let(
        F.struct(with_words(rest, rest["words"] + m).alias("one"), with_words(item, item["words"] - m).alias("other")), settle))


def round_fractions(documents: DataFrame, largest: int, seed: int) -> DataFrame:
    """``row, words``: the words taken of documents (``row, key, source,
    documents, size, words``) beyond whole copies.  ``largest``: documents of a
    source.  Only keys decide, which do not depend on how files are split."""
    results, level = [], 0
    while True:
        groups = F.greatest(F.ceil(F.col("documents") / GROUP ** (level + 1)), F.lit(1))
        grouped = documents.groupBy("source", "documents", F.pmod(F.xxhash64("key", F.lit(seed + level)), groups).alias("part"))
        items = F.sort_array(F.collect_list(F.struct("key", "size", "words", "row")))
        first = lambda a: F.struct(*[F.element_at(a, 1)[c].alias(c) for c in ("key", "row", "size", "words")])
        start = lambda a: F.struct(first(a).alias("rest"), F.array().cast("array<bigint>").alias("taken"))
        rounded = grouped.agg(items.alias("items")).select(
            "source", "documents",
            F.aggregate(F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0))), start(F.col("items")), lambda s, x: round_pair(s, x, seed)).alias("state"),
        )
        rounded = stored(rounded, "rounded_fractions")
        # Whole copies: the size of a taken document is its own.
        results.append(rounded.select(F.explode("state.taken").alias("row"), F.lit(None).cast("double").alias("words")))
        documents = rounded.select("source", "documents", "state.rest.*")
        level += 1
        if largest <= GROUP**level:
            results.append(documents.select("row", "words"))
            break
    extra = results[0]
    for part in results[1:]:
        extra = extra.unionByName(part)
    return extra


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_copies: float = MOST_COPIES, seed: int = 7
) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row.

    ``taken`` is the number of the document's words in the mix, repeats
    counted: whole copies, and for one document of a source also a part.
    NULL and blank texts have no words, and none are taken.  Rows without a
    source form a source of their own, the last one.  Reruns agree, however the
    files are split: chance depends on a document's id and text only.
    """
    prepare_session(docs.sparkSession)
    sizes = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source",
        F.xxhash64("doc_id", "text").alias("key"), word_count(F.col("text")).alias("size"))
    sizes = stored(sizes, "mix_sizes")
    targets = stored(source_targets(sizes, weights, share, most_copies), "mix_targets")
    largest = targets.agg(F.max("documents")).first()[0] or 0
    joined = sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(copies + 1e-9)
    joined = joined.withColumn("whole", whole * F.col("size")).withColumn("words", F.greatest(copies - whole, F.lit(0.0)) * F.col("size"))
    fractions = joined.where("words > 0").select("row", "key", "source", "documents", F.col("size").cast("double").alias("size"), "words")
    extra = round_fractions(fractions, largest, seed).withColumn("rounded", F.lit(True))
    planned = joined.drop("words").join(extra.hint("merge"), "row", "left")
    taken = F.col("whole") + F.when(F.col("rounded"), F.coalesce(F.round("words").cast("bigint"), "size")).otherwise(0)
    return planned.select("doc_id", "source", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it.

    A last, partial copy has the document's first words.  Rows that repeat an
    id, or have none, are taken alike.
    """
    mix, key, count = (unused_name(docs, c) for c in ("mix", "mixed_id", "mixed_words"))
    plan = plan_mix(docs, **settings).groupBy(F.col("doc_id").alias(key)).agg(F.max_by(F.struct("taken", "size"), F.col("taken")).alias(mix))
    plan = stored(plan.where(F.col(mix)["taken"] > 0), "mix_plan")
    taken, size = F.col(mix)["taken"], F.col(mix)["size"]
    mixed = docs.join(plan.hint("merge"), F.col("doc_id").eqNullSafe(F.col(key)))
    copies = F.sequence(F.lit(0), F.ceil(taken / size).cast("int") - 1)
    mixed = mixed.withColumn(count, F.explode(F.transform(copies, lambda i: taken - i * size)))
    words = F.filter(F.split("text", WHITE_SPACE), lambda w: w != "")
    part = F.array_join(F.slice(words, F.lit(1), F.greatest(count, F.lit(0)).cast("int")), " ")
    text = F.when(F.col(count) >= size, F.col("text")).otherwise(part)
    changed = {"text": text.alias("text"), "n_chars": F.length(text).cast("bigint").alias("n_chars")}
    return mixed.select(*[changed.get(c, F.col(f"`{c}`")) for c in docs.columns])


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of each document."""
    return plan_mix(read_table(spark, tables, "documents", spread=False)).select("doc_id", "size", "source_size", "target", "taken")
