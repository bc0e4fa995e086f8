"""Reports over word-level annotations and corpus word counts.

The annotation pairs each word occurrence with every matching polarity row
(or one NULL row) and every matching affect row (or one NULL row).  Reports
that only count or average those pairs never materialize them: occurrences
are first counted per (group, word) — a hash aggregate with a map-side
partial step, so frequent words and large groups are reduced in every task
before any shuffle — and then joined with per-word lexicon statistics.  For
an occurrence of word w the annotation holds ``P(w) * A(w)`` pairs, where
``P`` and ``A`` are the numbers of polarity and affect rows of w (at least
one each), so every count and sum of the row-level annotation follows exactly
from ``occurrences * per-word statistics``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sentinela.functions.dates import publication_day
from sentinela.functions.text import clean_label, counted, fold_accents, letter_tokens, whitespace_tokens, without_words
from sentinela.operators.lookup import drop_listed, keyed_join
from sentinela.operators.ranking import top_k, top_k_per_group
from sentinela.plans.annotation import load_stop_words
from sentinela.sources.tables import read_lookup, read_table, with_row_key


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def polarity_word_stats(polarity: DataFrame) -> DataFrame:
    """Per polarity word: rows, and sums and counts of non-NULL scores."""
    return polarity.groupBy(F.col("word").alias("_pw")).agg(
        F.count(F.lit(1)).alias("p_rows"),
        F.sum(_d("positive")).alias("pos_sum"),
        F.count("positive").alias("pos_n"),
        F.sum(_d("negative")).alias("neg_sum"),
        F.count("negative").alias("neg_n"),
    )


def affect_word_stats(affect: DataFrame) -> DataFrame:
    """Per affect word: rows, and sum and count of non-NULL valence."""
    return affect.groupBy(F.col("word").alias("_aw")).agg(
        F.count(F.lit(1)).alias("a_rows"),
        F.sum(_d("valence_mean")).alias("v_sum"),
        F.count("valence_mean").alias("v_rows"),
    )


def word_occurrences(
    df: DataFrame, tokens: Column, groups: Sequence[str] = (), stops: Sequence[str] | DataFrame = ()
) -> DataFrame:
    """``groups..., word, occ``: occurrences of each token per group.  A stop
    list kept as a table is applied to the counts."""
    counts = (
        df.select(*groups, F.explode(tokens).alias("word"))
        .groupBy(*groups, "word")
        .agg(F.count(F.lit(1)).alias("occ"))
    )
    return drop_listed(counts, "word", stops)


def with_lexicon_stats(occurrences: DataFrame, polarity: DataFrame, affect: DataFrame) -> DataFrame:
    """Occurrence counts joined with per-word lexicon statistics (left joins;
    both statistics tables are lexicon-sized and broadcast when proven small)."""
    joined = keyed_join(occurrences, polarity_word_stats(polarity), "word", "_pw", "left")
    return keyed_join(joined, affect_word_stats(affect), "word", "_aw", "left")


def pair_measures() -> dict[str, Column]:
    """Aggregates over occurrences-with-statistics that equal the counts and
    sums over the row-level annotation pairs."""
    occ = F.col("occ")
    p = F.coalesce(F.col("p_rows"), F.lit(1))
    a = F.coalesce(F.col("a_rows"), F.lit(1))
    valence_rows = F.sum(occ * p * F.coalesce(F.col("v_rows"), F.lit(0)))
    valence_sum = F.sum(occ * p * F.col("v_sum"))
    return {
        "token_rows": F.sum(occ * p * a).cast("bigint"),
        "valence_rows": valence_rows.cast("bigint"),
        "avg_valence": F.when(valence_rows > 0, valence_sum / valence_rows),
        "sum_positive": F.sum(occ * a * F.col("pos_sum")),
        "sum_negative": F.sum(occ * a * F.col("neg_sum")),
        "avg_positive": F.sum(occ * a * F.col("pos_sum")) / F.sum(occ * a * F.col("pos_n")),
        "avg_negative": F.sum(occ * a * F.col("neg_sum")) / F.sum(occ * a * F.col("neg_n")),
    }


def service_tokens(text: Column, stops: Sequence[str] | DataFrame) -> Column:
    """Tokens of the streaming service: letter runs of 3+, case kept, stop
    words dropped ignoring case."""
    return without_words(letter_tokens(text, 3), stops)


def batch_tokens(text: Column, stops: Sequence[str] | DataFrame) -> Column:
    """Tokens of the batch job: letter runs of any length, case kept, stop
    words dropped ignoring case."""
    return without_words(letter_tokens(text, 1), stops)


def corpus_tokens(text: Column, stops: Sequence[str] | DataFrame) -> Column:
    """Lower-cased letter runs of 3+ for corpus statistics, stop words dropped."""
    return without_words(F.transform(letter_tokens(text, 3), F.lower), stops)


# ---------------------------------------------------------------------------
# Group summaries of the service annotation.


def sentiment_by_group(
    rows: DataFrame,
    group: Column,
    text: Column,
    polarity: DataFrame,
    affect: DataFrame,
    stops: Sequence[str] | DataFrame,
    measures: Sequence[str],
) -> DataFrame:
    """``group, measures...`` over the annotation pairs of each group's rows;
    groups without pairs are absent."""
    keyed = rows.select(group.alias("_g"), text.alias("_text"))
    occ = word_occurrences(keyed, service_tokens(F.col("_text"), stops), ["_g"], stops=stops)
    stats = with_lexicon_stats(occ, polarity, affect)
    m = pair_measures()
    return stats.groupBy("_g").agg(*[m[name].alias(name) for name in measures])


def clipping_sentiment_summary(clippings: DataFrame, polarity: DataFrame, affect: DataFrame, stops: Sequence[str] | DataFrame) -> DataFrame:
    rows = clippings.where(F.col("doc_id").isNotNull())
    out = sentiment_by_group(
        rows, F.col("doc_id"), F.col("text"), polarity, affect, stops,
        ["token_rows", "valence_rows", "avg_valence", "sum_positive", "sum_negative"],
    )
    return out.withColumnRenamed("_g", "doc_id").where(F.col("token_rows") > 0)


def _with_row_counts(summary: DataFrame, rows: DataFrame, group: Column, name: str) -> DataFrame:
    """Adds the number of input rows per group; groups with rows but no
    pairs get zero counts."""
    counted = rows.groupBy(group.alias("_g")).agg(F.count(F.lit(1)).alias(name))
    joined = counted.join(summary, counted["_g"].eqNullSafe(summary["_g"]), "left").drop(summary["_g"])
    fill = {c: 0 for c in ("token_rows", "valence_rows") if c in summary.columns}
    return joined.fillna(fill)


def category_sentiment(clippings: DataFrame, polarity: DataFrame, affect: DataFrame, stops: Sequence[str] | DataFrame) -> DataFrame:
    category = clean_label("cat")
    summary = sentiment_by_group(
        clippings, category, F.col("text"), polarity, affect, stops, ["token_rows", "valence_rows", "avg_valence"]
    )
    out = _with_row_counts(summary, clippings, category, "clippings")
    return out.select(F.col("_g").alias("category"), "clippings", "token_rows", "valence_rows", "avg_valence")


def daily_valence_trend(clippings: DataFrame, polarity: DataFrame, affect: DataFrame, stops: Sequence[str] | DataFrame) -> DataFrame:
    dated = clippings.withColumn("_day", publication_day(F.col("date"))).where(F.col("_day").isNotNull())
    summary = sentiment_by_group(
        dated, F.col("_day"), F.col("text"), polarity, affect, stops, ["valence_rows", "avg_valence"]
    )
    out = _with_row_counts(summary, dated, F.col("_day"), "clippings")
    return out.select(F.col("_g").alias("day"), "clippings", "valence_rows", "avg_valence")


def outlet_sentiment(packets: DataFrame, polarity: DataFrame, affect: DataFrame, stops: Sequence[str] | DataFrame) -> DataFrame:
    outlet = F.col("attributes").getItem("nomePeriodico")
    description = fold_accents(F.col("attributes").getItem("descricao"))
    out = sentiment_by_group(
        packets, outlet, description, polarity, affect, stops,
        ["token_rows", "valence_rows", "avg_valence", "avg_positive", "avg_negative"],
    )
    return out.withColumnRenamed("_g", "outlet").where(F.col("token_rows") > 0)


# ---------------------------------------------------------------------------
# Scored words of the batch annotation.


def scored_tokens(clippings: DataFrame, polarity: DataFrame, affect: DataFrame, stops: Sequence[str] | DataFrame) -> DataFrame:
    """``word, valence_mean`` for every annotation row with a valence."""
    tokens = clippings.select(F.posexplode(batch_tokens(F.col("text"), stops)).alias("_pos", "word"))
    tokens = drop_listed(tokens, "word", stops)
    pol = polarity.select("word")
    aff = affect.select("word", "valence_mean").where(F.col("valence_mean").isNotNull())
    with_pol = keyed_join(tokens, pol.withColumnRenamed("word", "_lex_word"), "word", "_lex_word", "left",
                          salt_by=[F.col("_pos"), F.col("word")])
    scored = keyed_join(with_pol, aff.withColumnRenamed("word", "_lex_word"), "word", "_lex_word", "inner",
                        salt_by=[F.col("_pos"), F.col("word")])
    return scored.select("word", "valence_mean")


def valence_word_counts(clippings: DataFrame, polarity: DataFrame, affect: DataFrame, stops: Sequence[str] | DataFrame) -> DataFrame:
    """``word, valence_mean, n``: annotation rows per scored (word, valence)."""
    occ = word_occurrences(clippings, batch_tokens(F.col("text"), stops), stops=stops)
    pol = polarity.groupBy(F.col("word").alias("_pw")).agg(F.count(F.lit(1)).alias("p_rows"))
    aff = (
        affect.where(F.col("valence_mean").isNotNull())
        .groupBy(F.col("word").alias("_aw"), "valence_mean")
        .agg(F.count(F.lit(1)).alias("a_rows"))
    )
    joined = keyed_join(keyed_join(occ, aff, "word", "_aw", "inner"), pol, "word", "_pw", "left")
    return joined.select(
        "word", "valence_mean", (F.col("occ") * F.coalesce(F.col("p_rows"), F.lit(1)) * F.col("a_rows")).alias("n")
    )


def valence_vocabulary(clippings: DataFrame, affect: DataFrame, stops: Sequence[str] | DataFrame) -> DataFrame:
    """Distinct scored (word, valence) pairs; the count is taken after
    removing repeats, so it is always one."""
    words = clippings.select(F.explode(batch_tokens(F.col("text"), stops)).alias("word")).distinct()
    words = drop_listed(words, "word", stops)
    aff = affect.where(F.col("valence_mean").isNotNull()).select(F.col("word").alias("_aw"), "valence_mean").distinct()
    pairs = keyed_join(words, aff, "word", "_aw", "inner")
    return pairs.select("word", "valence_mean", F.lit(1).cast("bigint").alias("n"))


def least_frequent_valence_words(counts: DataFrame, k: int = 1000) -> DataFrame:
    ranked = top_k(counts, k, [F.col("n").asc(), F.col("word").asc(), F.col("valence_mean").asc()])
    return ranked.select("rank", "word", "valence_mean", "n")


# ---------------------------------------------------------------------------
# Whitespace tokens against the polarity lexicon.


def matched_word_counts(clippings: DataFrame, polarity: DataFrame) -> DataFrame:
    """``word, n``: pairs of whitespace-token occurrences and polarity rows."""
    occ = word_occurrences(clippings, whitespace_tokens("text"))
    rows = polarity.groupBy(F.col("word").alias("_pw")).agg(F.count(F.lit(1)).alias("p_rows"))
    return keyed_join(occ, rows, "word", "_pw", "inner").select("word", (F.col("occ") * F.col("p_rows")).alias("n"))


def top_matched_words(counts: DataFrame, k: int = 20) -> DataFrame:
    return top_k(counts, k, [F.col("n").desc(), F.col("word").asc()]).select("rank", "word", "n")


# ---------------------------------------------------------------------------
# Vocabulary coverage and corpus statistics.


def _lexicon_words(polarity: DataFrame, affect: DataFrame) -> DataFrame:
    p = polarity.select("word").distinct().withColumn("in_pol", F.lit(True))
    a = affect.select("word").distinct().withColumn("in_aff", F.lit(True))
    return p.join(a, "word", "full").select(
        F.col("word").alias("_lw"),
        F.coalesce("in_pol", F.lit(False)).alias("in_pol"),
        F.coalesce("in_aff", F.lit(False)).alias("in_aff"),
    )


def _occurrences_with_coverage(clippings: DataFrame, polarity: DataFrame, affect: DataFrame, stops: Sequence[str] | DataFrame) -> DataFrame:
    occ = word_occurrences(clippings, service_tokens(F.col("text"), stops), stops=stops)
    joined = keyed_join(occ, _lexicon_words(polarity, affect), "word", "_lw", "left")
    return joined.fillna({"in_pol": False, "in_aff": False})


def lexicon_coverage(clippings: DataFrame, polarity: DataFrame, affect: DataFrame, stops: Sequence[str] | DataFrame) -> DataFrame:
    cov = _occurrences_with_coverage(clippings, polarity, affect, stops)
    hit = F.col("in_pol") | F.col("in_aff")
    occ = F.col("occ")
    zero = F.lit(0).cast("bigint")
    return cov.agg(
        F.coalesce(F.sum(occ), zero).alias("tokens"),
        F.coalesce(F.sum(F.when(F.col("in_pol"), occ).otherwise(0)), zero).alias("polarity_hits"),
        F.coalesce(F.sum(F.when(F.col("in_aff"), occ).otherwise(0)), zero).alias("affect_hits"),
        F.coalesce(F.sum(F.when(hit, occ).otherwise(0)), zero).alias("any_hits"),
        F.count(F.lit(1)).alias("distinct_tokens"),
        F.count_if(hit).alias("distinct_hits"),
    )


def unmatched_token_counts(clippings: DataFrame, polarity: DataFrame, affect: DataFrame, stops: Sequence[str] | DataFrame) -> DataFrame:
    cov = _occurrences_with_coverage(clippings, polarity, affect, stops)
    return cov.where(~(F.col("in_pol") | F.col("in_aff"))).select("word", F.col("occ").alias("n"))


def word_frequencies(clippings: DataFrame, stops: Sequence[str] | DataFrame) -> DataFrame:
    """``word, n, docs`` over lower-cased corpus tokens; every clippings row
    is its own document, repeats included."""
    per_row = clippings.select(F.inline(counted(corpus_tokens(F.col("text"), stops))).alias("word", "occ"))
    words = per_row.groupBy("word").agg(F.sum("occ").alias("n"), F.count(F.lit(1)).alias("docs"))
    return drop_listed(words, "word", stops)


def name_sentiment(clippings: DataFrame, polarity: DataFrame, stops: Sequence[str] | DataFrame) -> DataFrame:
    """How the press speaks of each name: ``name, clippings, sentences,
    avg_negative, avg_positive``.

    Texts are folded and cut into sentences at ``.``, ``!``, ``?`` and line feeds.
    A name is a word of three or more letters, one capital and then small ones,
    that does not begin its sentence.  The averages are over the polarity
    scores of the other words in the sentences that mention it, stop words
    left out.  Rows repeated whole count once.

    A sentence's scores are added up before its names are paired with them, so
    words are never paired with names.
    """
    sentences = F.split(fold_accents("text"), "[.!?\\n]")
    rows = clippings.distinct().select(F.monotonically_increasing_id().alias("row"), sentences.alias("all"))
    words = rows.select("row", F.posexplode("all").alias("number", "sentence")).select("row", "number", letter_tokens("sentence").alias("words"))
    names = lambda w, i: (i > 0) & w.rlike("^[A-Z][a-z]{2,}$")
    # Names are marked by a word that is no word, so that they score nothing.
    marked = F.transform("words", lambda w, i: F.struct(F.when(names(w, i), w).alias("name"), F.when(~names(w, i), F.lower(w)).alias("word")))
    with_names = words.where(F.exists("words", lambda w: w.rlike("^[A-Z][a-z]{2,}$"))).select("row", "number", F.explode(marked).alias("part"))
    parts = with_names.select("row", "number", "part.name", "part.word")
    if isinstance(stops, DataFrame):
        listed = stops.select(F.col("w").alias("word"), F.lit(True).alias("stop"))
        parts = parts.join(listed, "word", "left").withColumn("word", F.when(F.col("stop").isNull(), F.col("word")))
    elif stops:
        parts = parts.withColumn("word", F.when(~F.col("word").isin(*stops), F.col("word")))
    scored = keyed_join(parts, polarity_word_stats(polarity), "word", "_pw", "left", salt_by=[F.col("row"), F.col("number")])
    sums = [F.sum(c).alias(c) for c in ("neg_sum", "neg_n", "pos_sum", "pos_n")]
    by_sentence = scored.groupBy("row", "number").agg(F.collect_set("name").alias("names"), *sums)
    by_row = by_sentence.withColumn("name", F.explode("names")).groupBy("name", "row").agg(F.count(F.lit(1)).alias("sentences"), *sums)
    mean = lambda c: F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n"))
    return by_row.groupBy("name").agg(
        F.count(F.lit(1)).alias("clippings"), F.sum("sentences").alias("sentences"), mean("neg").alias("avg_negative"), mean("pos").alias("avg_positive")
    )


def trending_words(clippings: DataFrame, stops: Sequence[str] | DataFrame, k: int = 20) -> DataFrame:
    """Per week (its Monday) the ``k`` words whose clippings grew most against
    the week before: ``growth = (docs + 1) / (previous_docs + 1)``, then more
    docs, then the word.  Rows repeated whole count once, rows without a
    publication day not at all."""
    dated = clippings.distinct().withColumn("_day", publication_day(F.col("date"))).where(F.col("_day").isNotNull())
    tokens = without_words(letter_tokens(F.lower(fold_accents("text")), 3), stops)
    words = dated.select(F.trunc("_day", "week").alias("week"), F.explode(F.array_distinct(tokens)).alias("word"))
    docs = drop_listed(words.groupBy("week", "word").agg(F.count(F.lit(1)).alias("docs")), "word", stops)
    # One row per week and word is left, so a word's weeks are few.
    last = Window.partitionBy("word").orderBy("week")
    follows = F.date_add(F.lag("week").over(last), 7) == F.col("week")
    previous = F.when(follows, F.lag("docs").over(last)).otherwise(F.lit(0)).cast("bigint")
    grown = docs.withColumn("previous_docs", previous).withColumn("growth", (F.col("docs") + 1) / (F.col("previous_docs") + 1))
    order = [F.col("growth").desc(), F.col("docs").desc(), F.col("word").asc()]
    ranked = top_k_per_group(grown, ["week"], k, order, split_by=["word"])
    return ranked.select("week", "rank", "word", "docs", "previous_docs", "growth")


def top_words_per_category(clippings: DataFrame, stops: Sequence[str] | DataFrame, k: int = 10) -> DataFrame:
    rows = clippings.select(clean_label("cat").alias("category"), "text")
    counts = word_occurrences(rows, corpus_tokens(F.col("text"), stops), ["category"], stops=stops).withColumnRenamed("occ", "n")
    ranked = top_k_per_group(
        counts, ["category"], k, [F.col("n").desc(), F.col("word").asc()], split_by=["word"]
    )
    return ranked.select("category", "rank", "word", "n")


def vocabulary_size_estimate(clippings: DataFrame, rsd: float = 0.0075) -> DataFrame:
    """HyperLogLog++ estimate of distinct lower-cased letter tokens.

    ``rsd`` 0.0075 gives 2^15 registers, a standard error near 0.6%, so a 2%
    bound holds with a wide margin; every task sends one fixed-size sketch,
    however large the vocabulary."""
    words = clippings.select(F.explode(F.transform(letter_tokens("text", 1), F.lower)).alias("w"))
    return words.agg(F.approx_count_distinct("w", rsd).cast("double").alias("distinct_words_estimate"))


def frequent_words(clippings: DataFrame, stops: Sequence[str] | DataFrame, share: float = 0.005) -> DataFrame:
    """Words making up at least ``share`` of all corpus tokens, with their
    counts.  Counts are exact (a partial-aggregated word count, whose size is
    the vocabulary); the total is a scalar subquery over the same counts."""
    counts = word_occurrences(clippings, corpus_tokens(F.col("text"), stops), stops=stops)
    total = counts.agg(F.sum("occ")).scalar()
    return counts.where(F.col("occ") >= F.lit(share) * total).select(
        "word", F.col("occ").cast("double").alias("n_estimate")
    )


def lexicon_key_conflicts(polarity: DataFrame, affect: DataFrame) -> DataFrame:
    """Lexicon words with two or more rows, and how many distinct score
    tuples they carry (NULL equal to NULL)."""

    def conflicts(lex: DataFrame, name: str, scores: Sequence[str]) -> DataFrame:
        return (
            lex.groupBy("word")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*scores)).alias("variants"))
            .where(F.col("rows") >= 2)
            .select(F.lit(name).alias("lexicon"), "word", "rows", "variants")
        )

    return conflicts(polarity, "polarity", ["negative", "positive"]).unionByName(
        conflicts(affect, "affect", ["valence_mean", "valence_sd", "arousal_mean", "arousal_sd"])
    )


def lexicon_label_agreement(sentences: DataFrame, polarity: DataFrame, stops: Sequence[str] | DataFrame) -> DataFrame:
    """How often the sign of a sentence's summed net polarity agrees with its
    human label.  Each sentence row is one unit (repeats count); rows without
    scored tokens have no prediction."""
    rows = with_row_key(sentences).where(F.col("label").isNotNull() & F.col("sentence").isNotNull())
    rows = rows.select("_row", "label", "sentence")
    folded = F.lower(fold_accents(F.col("sentence")))
    tokens = without_words(F.regexp_extract_all(folded, F.lit("[a-z']+"), 0), stops)
    exploded = rows.select("_row", "label", F.posexplode_outer(tokens).alias("_pos", "word"))
    net = (
        polarity.where(F.col("positive").isNotNull() & F.col("negative").isNotNull())
        .groupBy(F.col("word").alias("_pw"))
        .agg(F.sum(_d("positive") - _d("negative")).alias("net"))
    )
    # A sentence counts even if all its words are on the list.
    net = drop_listed(net, "_pw", stops)
    scored = keyed_join(exploded, net, "word", "_pw", "left", salt_by=[F.col("_row"), F.col("_pos")])
    per_row = scored.groupBy("_row", "label").agg(F.coalesce(F.sum("net"), F.lit(0.0)).alias("score"))
    prediction = F.when(F.col("score") > 0, 1).when(F.col("score") < 0, 0)
    return per_row.agg(
        F.count(F.lit(1)).alias("sentences"),
        F.count(prediction).alias("predicted"),
        F.count_if(prediction == F.col("label")).alias("correct"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of stored tables.


def _inputs(spark: SparkSession, root: str):
    polarity = read_lookup(spark, root, "polarity_lexicon")
    affect = read_lookup(spark, root, "affect_lexicon")
    stops = load_stop_words(read_lookup(spark, root, "stop_words"))
    return read_table(spark, root, "clippings"), polarity, affect, stops


def clipping_sentiment_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return clipping_sentiment_summary(*_inputs(spark, root))


def category_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return category_sentiment(*_inputs(spark, root))


def daily_valence_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_valence_trend(*_inputs(spark, root))


def outlet_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    _, polarity, affect, stops = _inputs(spark, root)
    return outlet_sentiment(read_table(spark, root, "feed_packets"), polarity, affect, stops)


def scored_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    return scored_tokens(*_inputs(spark, root))


def valence_word_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return valence_word_counts(*_inputs(spark, root))


def valence_vocabulary_job(spark: SparkSession, root: str) -> DataFrame:
    clippings, _, affect, stops = _inputs(spark, root)
    return valence_vocabulary(clippings, affect, stops)


def least_frequent_valence_words_job(spark: SparkSession, root: str) -> DataFrame:
    return least_frequent_valence_words(valence_word_counts(*_inputs(spark, root)))


def matched_word_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return matched_word_counts(read_table(spark, root, "clippings"), read_lookup(spark, root, "polarity_lexicon"))


def top_matched_words_job(spark: SparkSession, root: str) -> DataFrame:
    return top_matched_words(matched_word_counts_job(spark, root))


def lexicon_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return lexicon_coverage(*_inputs(spark, root))


def unmatched_token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_token_counts(*_inputs(spark, root))


def name_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    stops = load_stop_words(read_lookup(spark, root, "stop_words"))
    return name_sentiment(read_table(spark, root, "clippings"), read_lookup(spark, root, "polarity_lexicon"), stops)


def trending_words_job(spark: SparkSession, root: str) -> DataFrame:
    stops = load_stop_words(read_lookup(spark, root, "stop_words"))
    return trending_words(read_table(spark, root, "clippings"), stops)


def word_frequencies_job(spark: SparkSession, root: str) -> DataFrame:
    stops = load_stop_words(read_lookup(spark, root, "stop_words"))
    return word_frequencies(read_table(spark, root, "clippings", row_id="_row"), stops)


def top_words_per_category_job(spark: SparkSession, root: str) -> DataFrame:
    clippings, _, _, stops = _inputs(spark, root)
    return top_words_per_category(clippings, stops)


def vocabulary_size_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary_size_estimate(read_table(spark, root, "clippings"))


def frequent_words_approx_job(spark: SparkSession, root: str) -> DataFrame:
    clippings, _, _, stops = _inputs(spark, root)
    return frequent_words(clippings, stops)


def lexicon_key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return lexicon_key_conflicts(read_lookup(spark, root, "polarity_lexicon"), read_lookup(spark, root, "affect_lexicon"))


def lexicon_label_agreement_job(spark: SparkSession, root: str) -> DataFrame:
    stops = load_stop_words(read_lookup(spark, root, "stop_words"))
    return lexicon_label_agreement(
        read_table(spark, root, "labelled_sentences", row_id="_row"), read_lookup(spark, root, "polarity_lexicon"), stops
    )


# ---------------------------------------------------------------------------
# Expected results in DuckDB SQL over the stored tables, used by the tests.
# They compute the row-level annotation pairs directly.

_STOPS = "stops AS (SELECT DISTINCT lower(value) AS w FROM stop_words)"


def _service_pairs(base: str) -> str:
    """CTEs ``kept`` and ``pairs`` over ``base`` (columns ``g`` and ``text``)."""
    return f"""{_STOPS},
base AS ({base}),
toks AS (SELECT g, unnest(regexp_extract_all(text, '[a-zA-Z'']{{3,}}', 0)) AS word FROM base),
kept AS (SELECT * FROM toks WHERE lower(word) NOT IN (SELECT w FROM stops)),
pairs AS (
  SELECT k.g, k.word, p.negative, p.positive, a.valence_mean
  FROM kept k
  LEFT JOIN polarity_lexicon p ON p.word = k.word
  LEFT JOIN affect_lexicon a ON a.word = k.word
)"""


CLIPPING_SENTIMENT_SUMMARY_SQL = f"""
WITH {_service_pairs("SELECT doc_id AS g, text FROM clippings WHERE doc_id IS NOT NULL")}
SELECT g AS doc_id, count(*) AS token_rows, count(valence_mean) AS valence_rows, avg(valence_mean) AS avg_valence,
       sum(positive) AS sum_positive, sum(negative) AS sum_negative
FROM pairs GROUP BY g
"""

CATEGORY_SENTIMENT_SQL = f"""
WITH {_service_pairs("SELECT lower(trim(cat)) AS g, text FROM clippings")},
agg AS (SELECT g, count(*) AS token_rows, count(valence_mean) AS valence_rows, avg(valence_mean) AS avg_valence
        FROM pairs GROUP BY g),
cnt AS (SELECT g, count(*) AS clippings FROM base GROUP BY g)
SELECT cnt.g AS category, cnt.clippings, coalesce(agg.token_rows, 0) AS token_rows,
       coalesce(agg.valence_rows, 0) AS valence_rows, agg.avg_valence
FROM cnt LEFT JOIN agg ON cnt.g IS NOT DISTINCT FROM agg.g
"""

_PUBLICATION_DAY_SQL = """CASE
  WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
  WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    THEN CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS DATE)
  WHEN regexp_matches(date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE)
END"""

DAILY_VALENCE_TREND_SQL = f"""
WITH {_service_pairs(f"SELECT * FROM (SELECT {_PUBLICATION_DAY_SQL} AS g, text FROM clippings) WHERE g IS NOT NULL")},
agg AS (SELECT g, count(valence_mean) AS valence_rows, avg(valence_mean) AS avg_valence FROM pairs GROUP BY g),
cnt AS (SELECT g, count(*) AS clippings FROM base GROUP BY g)
SELECT cnt.g AS day, cnt.clippings, coalesce(agg.valence_rows, 0) AS valence_rows, agg.avg_valence
FROM cnt LEFT JOIN agg ON cnt.g = agg.g
"""

OUTLET_SENTIMENT_SQL = f"""
WITH {_service_pairs(
    "SELECT attributes['nomePeriodico'] AS g, "
    "regexp_replace(strip_accents(attributes['descricao']), '[^\\x00-\\x7F]', '', 'g') AS text FROM feed_packets")}
SELECT g AS outlet, count(*) AS token_rows, count(valence_mean) AS valence_rows, avg(valence_mean) AS avg_valence,
       avg(positive) AS avg_positive, avg(negative) AS avg_negative
FROM pairs GROUP BY g
"""

_SCORED_SQL = f"""{_STOPS},
toks AS (SELECT unnest(regexp_extract_all(text, '[a-zA-Z'']+', 0)) AS word FROM clippings),
kept AS (SELECT * FROM toks WHERE lower(word) NOT IN (SELECT w FROM stops)),
scored AS (
  SELECT k.word, a.valence_mean
  FROM kept k
  LEFT JOIN polarity_lexicon p ON p.word = k.word
  JOIN affect_lexicon a ON a.word = k.word
  WHERE a.valence_mean IS NOT NULL
)"""

SCORED_TOKENS_SQL = f"WITH {_SCORED_SQL} SELECT word, valence_mean FROM scored"
VALENCE_WORD_COUNTS_SQL = f"WITH {_SCORED_SQL} SELECT word, valence_mean, count(*) AS n FROM scored GROUP BY 1, 2"
VALENCE_VOCABULARY_SQL = f"WITH {_SCORED_SQL} SELECT DISTINCT word, valence_mean, CAST(1 AS BIGINT) AS n FROM scored"
LEAST_FREQUENT_VALENCE_WORDS_SQL = f"""
WITH {_SCORED_SQL},
counts AS (SELECT word, valence_mean, count(*) AS n FROM scored GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY n, word, valence_mean) AS INTEGER) AS rank, word, valence_mean, n
FROM counts ORDER BY n, word, valence_mean LIMIT 1000
"""

_WHITESPACE_TOKENS_SQL = """toks AS (
  SELECT unnest(CASE WHEN text IS NULL THEN []
                     WHEN text = '' THEN ['']
                     WHEN regexp_replace(lower(text), '[ \\t\\n\\r\\f\\x0B]+$', '') = '' THEN []
                     ELSE regexp_split_to_array(regexp_replace(lower(text), '[ \\t\\n\\r\\f\\x0B]+$', ''),
                                                '[ \\t\\n\\r\\f\\x0B]') END) AS word
  FROM clippings
)"""

MATCHED_WORD_COUNTS_SQL = f"""
WITH {_WHITESPACE_TOKENS_SQL}
SELECT t.word, count(*) AS n FROM toks t JOIN polarity_lexicon p ON p.word = t.word GROUP BY t.word
"""

TOP_MATCHED_WORDS_SQL = f"""
WITH {_WHITESPACE_TOKENS_SQL},
counts AS (SELECT t.word, count(*) AS n FROM toks t JOIN polarity_lexicon p ON p.word = t.word GROUP BY t.word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM counts ORDER BY n DESC, word LIMIT 20
"""

_COVERAGE_SQL = f"""{_STOPS},
toks AS (SELECT unnest(regexp_extract_all(text, '[a-zA-Z'']{{3,}}', 0)) AS word FROM clippings),
kept AS (SELECT * FROM toks WHERE lower(word) NOT IN (SELECT w FROM stops)),
flags AS (
  SELECT word, word IN (SELECT word FROM polarity_lexicon) AS in_pol, word IN (SELECT word FROM affect_lexicon) AS in_aff
  FROM kept
)"""

LEXICON_COVERAGE_SQL = f"""
WITH {_COVERAGE_SQL}
SELECT count(*) AS tokens, count(*) FILTER (WHERE in_pol) AS polarity_hits, count(*) FILTER (WHERE in_aff) AS affect_hits,
       count(*) FILTER (WHERE in_pol OR in_aff) AS any_hits, count(DISTINCT word) AS distinct_tokens,
       count(DISTINCT word) FILTER (WHERE in_pol OR in_aff) AS distinct_hits
FROM flags
"""

UNMATCHED_TOKEN_COUNTS_SQL = f"""
WITH {_COVERAGE_SQL}
SELECT word, count(*) AS n FROM flags WHERE NOT (in_pol OR in_aff) GROUP BY word
"""

_CORPUS_TOKENS_SQL = f"""{_STOPS},
rows AS (SELECT row_number() OVER () AS r, lower(trim(cat)) AS category, text FROM clippings),
toks AS (
  SELECT r, category, unnest(list_transform(regexp_extract_all(text, '[a-zA-Z'']{{3,}}', 0), lambda x: lower(x))) AS word
  FROM rows
),
kept AS (SELECT * FROM toks WHERE word NOT IN (SELECT w FROM stops))"""

WORD_FREQUENCIES_SQL = f"""
WITH {_CORPUS_TOKENS_SQL}
SELECT word, count(*) AS n, count(DISTINCT r) AS docs FROM kept GROUP BY word
"""

TOP_WORDS_PER_CATEGORY_SQL = f"""
WITH {_CORPUS_TOKENS_SQL},
counts AS (SELECT category, word, count(*) AS n FROM kept GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY n DESC, word) AS rk FROM counts)
SELECT category, CAST(rk AS INTEGER) AS rank, word, n FROM ranked WHERE rk <= 10
"""

LEXICON_KEY_CONFLICTS_SQL = """
SELECT 'polarity' AS lexicon, word, count(*) AS rows, count(DISTINCT (negative, positive)) AS variants
FROM polarity_lexicon GROUP BY word HAVING count(*) >= 2
UNION ALL
SELECT 'affect' AS lexicon, word, count(*) AS rows,
       count(DISTINCT (valence_mean, valence_sd, arousal_mean, arousal_sd)) AS variants
FROM affect_lexicon GROUP BY word HAVING count(*) >= 2
"""

LEXICON_LABEL_AGREEMENT_SQL = f"""
WITH {_STOPS},
rows AS (
  SELECT row_number() OVER () AS r, label,
         lower(regexp_replace(strip_accents(sentence), '[^\\x00-\\x7F]', '', 'g')) AS s
  FROM labelled_sentences WHERE label IS NOT NULL AND sentence IS NOT NULL
),
toks AS (SELECT r, unnest(regexp_extract_all(s, '[a-z'']+', 0)) AS word FROM rows),
kept AS (SELECT * FROM toks WHERE word NOT IN (SELECT w FROM stops)),
sc AS (
  SELECT k.r, sum(CAST(p.positive AS DOUBLE) - CAST(p.negative AS DOUBLE)) AS score
  FROM kept k JOIN polarity_lexicon p ON p.word = k.word
  WHERE p.positive IS NOT NULL AND p.negative IS NOT NULL GROUP BY k.r
),
j AS (SELECT rows.r, rows.label, coalesce(sc.score, 0) AS score FROM rows LEFT JOIN sc ON sc.r = rows.r)
SELECT count(*) AS sentences, count(*) FILTER (WHERE score <> 0) AS predicted,
       count(*) FILTER (WHERE (score > 0 AND label = 1) OR (score < 0 AND label = 0)) AS correct
FROM j
"""

TRENDING_WORDS_SQL = f"""
WITH {_STOPS},
dated AS (
  SELECT DISTINCT *, CASE
    WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
      THEN try_cast(substr(date, 1, 10) AS DATE)
    WHEN regexp_full_match(date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS day
  FROM clippings
),
words AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week, unnest(list_distinct(regexp_extract_all(
           lower(regexp_replace(strip_accents(text), '[^\\x00-\\x7F]', '', 'g')), '[a-z'']{{3,}}', 0))) AS word
  FROM dated WHERE day IS NOT NULL
),
n AS (SELECT week, word, count(*) AS docs FROM words WHERE word NOT IN (SELECT w FROM stops) GROUP BY ALL),
grown AS (
  SELECT n.week, n.word, n.docs, coalesce(p.docs, 0) AS previous_docs, (n.docs + 1) / (coalesce(p.docs, 0) + 1) AS growth
  FROM n LEFT JOIN n p ON p.word = n.word AND p.week + 7 = n.week
)
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY growth DESC, docs DESC, word) AS INT) AS rank, word,
       docs, previous_docs, growth
FROM grown QUALIFY rank <= 20
"""

NAME_SENTIMENT_SQL = """
WITH stops AS (SELECT DISTINCT lower(value) AS w FROM stop_words WHERE value IS NOT NULL),
docs AS (SELECT row_number() OVER () AS r, regexp_replace(strip_accents(text), '[^\\x00-\\x7F]', '', 'g') AS t FROM (SELECT DISTINCT * FROM clippings)),
sentences AS (SELECT r, unnest(regexp_split_to_array(t, '[.!?\\n]')) AS s, generate_subscripts(regexp_split_to_array(t, '[.!?\\n]'), 1) AS k FROM docs),
words AS (SELECT r, k, unnest(regexp_extract_all(s, '[a-zA-Z'']+')) AS w, generate_subscripts(regexp_extract_all(s, '[a-zA-Z'']+'), 1) AS i FROM sentences),
marked AS (SELECT *, i > 1 AND regexp_matches(w, '^[A-Z][a-z]{2,}$') AS is_name FROM words),
scored AS (
  SELECT r, k, sum(p.negative::DOUBLE) AS ns, count(p.negative) AS nn, sum(p.positive::DOUBLE) AS ps, count(p.positive) AS pn
  FROM marked m JOIN polarity_lexicon p ON p.word = lower(m.w)
  WHERE NOT is_name AND lower(m.w) NOT IN (SELECT w FROM stops) GROUP BY ALL
)
SELECT n.w AS name, count(DISTINCT n.r) AS clippings, count(*) AS sentences,
       sum(ns) / nullif(sum(nn), 0) AS avg_negative, sum(ps) / nullif(sum(pn), 0) AS avg_positive
FROM (SELECT DISTINCT r, k, w FROM marked WHERE is_name) n LEFT JOIN scored USING (r, k) GROUP BY 1
"""
