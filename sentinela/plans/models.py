"""Fitted text models: the token-cleaning pipeline, a sentence sentiment
classifier, topics of notes, word embeddings and polarity-lexicon expansion.

All training runs on Spark ML estimators (distributed fits over the rows);
fitted models are saved next to the job's outputs and reloaded before
scoring, so what is scored is what is stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.text import fold_accents, letter_tokens
from sentinela.operators.lookup import drop_listed, keyed_join
from sentinela.plans.annotation import load_stop_words
from sentinela.plans.reports import service_tokens
from sentinela.session import fresh_folder
from sentinela.sources.tables import read_lookup, read_table

# Words whose neighbours are summed at once in a task (about 200 MB).
TOKENS_AT_ONCE = 1 << 19


class FoldedLowerText(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: accent-folded (NFD, non-ASCII deleted), lower-cased
    text; NULL becomes the empty string.  Saved and loaded with the model."""

    @keyword_only
    def __init__(self, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = F.coalesce(F.lower(fold_accents(F.col(self.getInputCol()))), F.lit(""))
        return dataset.withColumn(self.getOutputCol(), text)


class NullAsEmpty(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: the input text with NULL replaced by the empty string,
    so the tokenizer yields an empty list for it."""

    @keyword_only
    def __init__(self, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), F.coalesce(F.col(self.getInputCol()), F.lit("")))


class ListedWordsRemover(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: a token array without the words of a stored list, ignoring
    case; order and repeats stay.  For lists too long to be part of a model.

    ``wordTable`` is the path of a Parquet table with the lower-cased words in
    column ``w``.
    """

    wordTable = Param(Params._dummy(), "wordTable", "path of the stored word list", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol: str | None = None, outputCol: str | None = None, wordTable: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        listed = dataset.sparkSession.read.parquet(self.getOrDefault(self.wordTable)).select(F.col("w").alias("_listed")).distinct()
        # A row's columns travel with its first token only.
        row = F.struct(*[F.col(f"`{c}`") for c in dataset.columns])
        numbered = dataset.select(F.monotonically_increasing_id().alias("_row"), row.alias("_all"), F.col(self.getInputCol()).alias("_words"))
        tokens = numbered.select("_row", "_all", F.posexplode_outer("_words").alias("_pos", "_token")).withColumn(
            "_all", F.when(F.coalesce("_pos", F.lit(0)) == 0, F.col("_all")))
        # No token, or one that is listed, gives NULL, which the array leaves out.
        kept = F.when(F.col("_token").isNotNull() & F.col("_listed").isNull(), F.struct("_pos", "_token"))
        joined = tokens.join(listed, F.lower("_token") == F.col("_listed"), "left")
        rows = joined.groupBy("_row").agg(F.first("_all", ignorenulls=True).alias("_all"), F.array_sort(F.collect_list(kept)).alias("_kept"))
        return rows.select("_all.*", F.col("_kept._token").alias(self.getOutputCol()))


# ---------------------------------------------------------------------------
# Token cleaning unit.


def token_cleaning_pipeline(text_col: str, stop_words: list[str] | str, min_length: int = 3) -> Pipeline:
    """Letter tokenizer (runs of A-Z, a-z and ``'``, case kept, shorter runs
    dropped) followed by case-insensitive stop-word removal.  ``stop_words`` is
    a list, or the path of a table that holds a very long one."""
    if isinstance(stop_words, str):
        remover = ListedWordsRemover(inputCol="words", outputCol="filtered", wordTable=stop_words)
    else:
        remover = StopWordsRemover(inputCol="words", outputCol="filtered", stopWords=stop_words, caseSensitive=False)
    return Pipeline(
        stages=[
            NullAsEmpty(inputCol=text_col, outputCol="_text"),
            RegexTokenizer(
                inputCol="_text", outputCol="words", pattern="[a-zA-Z']+", gaps=False,
                minTokenLength=min_length, toLowercase=False,
            ),
            remover,
        ]
    )


def save_token_cleaning(sentences: DataFrame, text_col: str, stop_words: list[str] | DataFrame, path: str) -> None:
    """Fit the cleaning unit and save it in the new folder ``path``.  A stop list
    that is kept as a table is stored there too, beside the model's stages."""
    table = f"{path}/stop_words"
    model = token_cleaning_pipeline(text_col, table if isinstance(stop_words, DataFrame) else stop_words).fit(sentences)
    model.write().save(path)
    if isinstance(stop_words, DataFrame):
        stop_words.write.parquet(table)


def load_token_cleaning(path: str) -> PipelineModel:
    """A saved cleaning unit; its stop list is read from the folder it is in now."""
    model = PipelineModel.load(path)
    for stage in model.stages:
        if isinstance(stage, ListedWordsRemover):
            stage.set(stage.wordTable, f"{path}/stop_words")
    return model


def token_cleaning_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit the cleaning unit on the labelled sentences, save it, reload it and
    apply the reloaded unit to every sentence row."""
    path = model_path or fresh_folder(spark, "token_cleaning_model")
    sentences = read_table(spark, root, "labelled_sentences")
    stops = load_stop_words(read_lookup(spark, root, "stop_words"))
    save_token_cleaning(sentences, "sentence", stops, path)
    return load_token_cleaning(path).transform(sentences).select("sentence_id", "filtered")


# ---------------------------------------------------------------------------
# Sentence classifier.


def classifier_pipeline(text_col: str = "sentence", num_features: int = 1 << 16, smoothing: float = 0.5) -> Pipeline:
    """Folded, lower-cased letter tokens counted into ``num_features`` hash
    buckets, then multinomial naive Bayes.

    Training is one distributed aggregation of per-label bucket counts, so it
    scales with the rows in a single pass; on the labelled sentences it beat
    logistic regression over the same features (and over TF-IDF with
    bigrams) on held-out accuracy.
    """
    return Pipeline(
        stages=[
            FoldedLowerText(inputCol=text_col, outputCol="_text"),
            RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[a-z']+", gaps=False, toLowercase=False),
            HashingTF(inputCol="_words", outputCol="features", numFeatures=num_features),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    )


def split_for_training(sentences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled rows with text; evaluation rows are those whose id is a
    multiple of 5 (so repeated rows stay on one side)."""
    usable = sentences.where(F.col("label").isNotNull() & F.col("sentence").isNotNull())
    held_out = F.pmod(F.col("sentence_id"), F.lit(5)) == 0
    return usable.where(~held_out), usable.where(held_out)


def score_sentences(model: PipelineModel, sentences: DataFrame) -> DataFrame:
    """``sentence_id, probability, prediction`` for every row with text."""
    scored = model.transform(sentences.where(F.col("sentence").isNotNull()))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "sentence_id", p.alias("probability"), F.when(p > 0.5, 1).otherwise(0).cast("int").alias("prediction")
    )


def evaluation_accuracy(scored: DataFrame, held_out: DataFrame) -> DataFrame:
    """One row: evaluation rows and the share whose prediction equals the label."""
    labelled = held_out.select("sentence_id", "label").distinct()
    joined = scored.select("sentence_id", "prediction").distinct().join(labelled, "sentence_id")
    rows = held_out.groupBy("sentence_id").agg(F.count(F.lit(1)).alias("copies"))
    weighted = joined.join(rows, "sentence_id")
    return weighted.agg(
        F.sum("copies").alias("eval_rows"),
        (F.sum(F.when(F.col("prediction") == F.col("label"), F.col("copies")).otherwise(0)) / F.sum("copies")).alias(
            "accuracy"
        ),
    )


def sentence_label_classifier(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Train on the training rows, save the model, reload it, store the
    held-out accuracy next to it and score every sentence row."""
    folder = work or fresh_folder(spark, "sentence_classifier")
    sentences = read_table(spark, root, "labelled_sentences")
    train, held_out = split_for_training(sentences)
    classifier_pipeline().fit(train).write().save(folder + "/model")
    model = PipelineModel.load(folder + "/model")
    scored = score_sentences(model, sentences)
    evaluation_accuracy(score_sentences(model, held_out), held_out).write.mode("errorifexists").parquet(folder + "/evaluation")
    return scored


# ---------------------------------------------------------------------------
# Topics of notes.


def topic_pipeline(notes: int, text_col: str = "body", topics: int = 20, vocabulary: int = 1 << 18) -> Pipeline:
    """Word counts as one vector column (``counts``), then latent Dirichlet
    allocation; ``notes`` is the number of notes to learn from.

    Words in over a twentieth of the notes are general ones and say nothing
    about the topic.  Of the others, the ``vocabulary`` most frequent are
    counted, which bounds the model.  Each of the 40 steps of the fit reads a
    fifth of the notes.
    """
    return Pipeline(
        stages=[
            FoldedLowerText(inputCol=text_col, outputCol="_text"),
            RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[a-z']{3,}", gaps=False, toLowercase=False),
            CountVectorizer(inputCol="_words", outputCol="counts", vocabSize=vocabulary, minDF=2.0, maxDF=max(notes / 20, 10.0)),
            LDA(featuresCol="counts", k=topics, maxIter=40, subsamplingRate=0.2, learningOffset=10.0, seed=1),
        ]
    )


def assign_topics(model: PipelineModel, notes: DataFrame) -> DataFrame:
    """``note_id, topic, share``: every note's strongest topic.  A note without
    a word of the vocabulary gets topic 0 with share 0."""
    shares = model.transform(notes).select("note_id", vector_to_array("topicDistribution").alias("shares"))
    share = F.array_max("shares")
    return shares.select("note_id", (F.array_position("shares", share) - 1).cast("int").alias("topic"), share.alias("share"))


def wire_note_topics(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Learn topics from the agency notes' words, save the model, reload it and
    give each note with a text its main topic."""
    path = model_path or fresh_folder(spark, "wire_note_topics")
    notes = read_table(spark, root, "wire_notes").where(F.col("body").isNotNull())
    number = notes.count()
    if not number:
        return notes.select("note_id", F.lit(0).alias("topic"), F.lit(0.0).alias("share"))
    topic_pipeline(number).fit(notes).write().save(path)
    return assign_topics(PipelineModel.load(path), notes)


# ---------------------------------------------------------------------------
# Word embeddings.


def embedding_tokens(clippings: DataFrame) -> DataFrame:
    """One token list per clipping: folded, lower-cased letter runs."""
    return clippings.select(F.transform(letter_tokens(F.lower(fold_accents("text")), 1), F.lower).alias("tokens"))


def context_sums(tokens: DataFrame, size: int, window: int) -> DataFrame:
    """``word, place, s, n``: signs and number of the words near each word of the
    token lists, by the place that their hash gives them; partial sums.  A word
    alone in its list has a row without a place."""
    hashed = lambda word: F.xxhash64(word)
    sign = lambda word: F.when(F.pmod(F.shiftright(hashed(word), 32), F.lit(2)) == 0, 1).otherwise(-1)
    signed_place = lambda word: (sign(word) * (F.pmod(hashed(word), F.lit(size)) + 1)).cast("int")
    coded = tokens.where(F.size("tokens") > 0).select("tokens", F.transform("tokens", signed_place).alias("codes"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("tokens").value_lengths().to_numpy()
            part = np.cumsum(lengths) // TOKENS_AT_ONCE
            starts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
            for start, end in zip(starts, starts[1:]):
                lists = batch.slice(start, end - start)
                words = lists.column("tokens").flatten().dictionary_encode()
                ids, codes = words.indices.to_numpy().astype(np.int64), lists.column("codes").flatten().to_numpy()
                row = np.repeat(np.arange(end - start), lengths[start:end])
                # Word, place and sign in one number.
                other = 2 * (np.abs(codes).astype(np.int64) - 1) + (codes < 0)
                keys = []
                for distance in range(1, window + 1):
                    near = row[distance:] == row[:-distance]
                    keys.append((ids[distance:] * 2 * size + other[:-distance])[near])
                    keys.append((ids[:-distance] * 2 * size + other[distance:])[near])
                found, n = np.unique(np.concatenate(keys), return_counts=True)
                alone = np.unique(ids[lengths[start:end][row] == 1])
                columns = [
                    words.dictionary.take(pa.array(np.concatenate([found // (2 * size), alone]))).cast(pa.string()),
                    pa.array(np.concatenate([found // 2 % size, alone]), pa.int32(), mask=np.arange(len(found) + len(alone)) >= len(found)),
                    pa.array(np.concatenate([np.where(found % 2, -n, n), 0 * alone]), pa.int64()),
                    pa.array(np.concatenate([n, 0 * alone]), pa.int64()),
                ]
                yield from pa.Table.from_arrays(columns, ["word", "place", "s", "n"]).to_batches(max_chunksize=1 << 16)

    return coded.mapInArrow(summed, "word string, place int, s bigint, n bigint")


def context_vectors(tokens: DataFrame, size: int = 100, window: int = 4) -> DataFrame:
    """``word, vector`` for every word of the token lists.

    Each word near an occurrence adds a sign in one of ``size`` places, both
    given by its hash, so words used alike get alike sums (random indexing).
    What the overall frequency of the neighbours would add is subtracted, and
    vectors have length 1.  A word that never has a neighbour gets zeros.
    Sums are grouped by word and place, partly in every task; no vocabulary is
    held in one place.
    """
    sums = context_sums(tokens, size, window).groupBy("word", "place").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    # Both totals read the same sums, without a filter, so these are made once.
    overall = sums.groupBy("place").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    placed = F.when(F.col("place").isNotNull(), F.struct("place", "s"))
    overall = overall.agg(F.map_from_entries(F.collect_list(placed)).alias("all"), F.sum("n").alias("total"))
    by_word = sums.groupBy("word").agg(
        F.map_from_entries(F.collect_list(placed)).alias("sums"), F.sum("n").alias("n"))
    # One row with at most `size` sums joins every word.
    joined = by_word.join(F.broadcast(overall))
    value = lambda sums, at: F.coalesce(F.try_element_at(sums, at), F.lit(0)).cast("double")
    raw = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda d: F.when(F.col("n") > 0, value(F.col("sums"), d) - F.col("n") * value(F.col("all"), d) / F.col("total")).otherwise(0.0))
    centred = joined.select("word", raw.alias("raw"))
    length = F.sqrt(F.aggregate("raw", F.lit(0.0), lambda s, x: s + x * x))
    return centred.withColumn("length", length).select("word", F.transform("raw", lambda x: F.when(F.col("length") > 0, x / F.col("length")).otherwise(0.0)).alias("vector"))


def word_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """``word, vector`` for every word of the clippings."""
    return context_vectors(embedding_tokens(read_table(spark, root, "clippings")))


# ---------------------------------------------------------------------------
# Polarity lexicon expansion.


def light_stem(word: Column) -> Column:
    """Folded, lower-cased word without plural and final-vowel inflection:
    ``governos``, ``governo`` and ``governa`` share ``govern``."""
    base = F.lower(fold_accents(word))
    no_plural = F.regexp_replace(base, "(oes|aes|ais|eis|es|s)$", "")
    stem = F.regexp_replace(no_plural, "[aeo]$", "")
    return F.when(F.length(stem) >= 3, stem).otherwise(base)


def letter_runs(word: Column, longest: int = 12) -> Column:
    """Distinct runs of 1 to ``longest`` consecutive letters of a word, folded
    and lower-cased.  Their number grows with the word's length, not its square."""
    base = F.lower(fold_accents(word))
    ends = lambda start: F.sequence(F.lit(1), F.least(F.length(base) - start + 1, F.lit(longest)))
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(base), F.lit(1))),
        lambda start: F.transform(ends(start), lambda size: F.substring(base, start, size)),
    )
    return F.when(F.length(base) > 0, F.array_distinct(F.flatten(runs)))


def scores_by_shared_letters(words: DataFrame, scored: DataFrame) -> DataFrame:
    """``word, negative, positive, support`` from the scored words that share
    the longest run of letters with each of ``words``.

    A scored word that shares several runs of that length counts once for
    each.  Scores are summed per run before the join.
    """
    by_run = scored.select("negative", "positive", F.explode(letter_runs(F.col("word"))).alias("_run")).groupBy("_run").agg(
        F.sum("negative").alias("n"), F.sum("positive").alias("p"), F.count(F.lit(1)).alias("s")
    )
    runs = words.select("word", F.explode(letter_runs(F.col("word"))).alias("_letters"))
    shared = keyed_join(runs, by_run, "_letters", "_run", "inner").groupBy("word", F.length("_letters").alias("size")).agg(
        F.sum("n").alias("n"), F.sum("p").alias("p"), F.sum("s").alias("s")
    )
    nearest = shared.groupBy("word").agg(F.max_by(F.struct("n", "p", "s"), "size").alias("best"))
    return nearest.select(
        "word", (F.col("best.n") / F.col("best.s")).alias("negative"), (F.col("best.p") / F.col("best.s")).alias("positive"),
        F.col("best.s").alias("support"),
    )


def expand_polarity_lexicon(clippings: DataFrame, polarity: DataFrame, stops: list[str] | DataFrame) -> DataFrame:
    """The lexicon plus scores for corpus words it lacks.

    A corpus word (letter run of 3+, not a stop word) without an exact
    scored entry borrows the mean scores of its most similar scored words:
    first its spelling variants (same word once accents and case are folded
    away), else the scored words sharing its light stem, else those sharing the
    longest run of letters with it.  Only a word that has no letter in common
    with any scored word is left out.  Similarity keys are equi-join keys, so no
    pair of words is ever enumerated; scored words are aggregated per key before
    the join.  Output: ``word, negative, positive, origin`` ('lexicon',
    'variant', 'stem' or 'letters') and ``support`` (scored words averaged; 1
    for lexicon rows).
    """
    scored = polarity.where(F.col("negative").isNotNull() & F.col("positive").isNotNull())
    by_variant = scored.groupBy(F.lower(fold_accents("word")).alias("_k1")).agg(
        F.avg("negative").alias("n1"), F.avg("positive").alias("p1"), F.count_distinct("word").alias("s1")
    )
    by_stem = scored.groupBy(light_stem(F.col("word")).alias("_k2")).agg(
        F.avg("negative").alias("n2"), F.avg("positive").alias("p2"), F.count_distinct("word").alias("s2")
    )
    words = clippings.select(F.explode(service_tokens(F.col("text"), stops)).alias("word")).distinct()
    words = drop_listed(words, "word", stops)
    listed = scored.select(F.col("word").alias("_lw")).distinct()
    unscored = keyed_join(words, listed.withColumn("_hit", F.lit(True)), "word", "_lw", "left").where(
        F.col("_hit").isNull()
    ).drop("_hit")
    keyed = unscored.withColumn("_v", F.lower(fold_accents("word"))).withColumn("_s", light_stem(F.col("word")))
    with_variant = keyed_join(keyed, by_variant, "_v", "_k1", "left")
    with_both = keyed_join(with_variant, by_stem, "_s", "_k2", "left")
    alike = F.col("s1").isNotNull() | F.col("s2").isNotNull()
    borrowed = with_both.where(alike).select(
        "word",
        F.coalesce("n1", "n2").cast("float").alias("negative"),
        F.coalesce("p1", "p2").cast("float").alias("positive"),
        F.when(F.col("s1").isNotNull(), F.lit("variant")).otherwise(F.lit("stem")).alias("origin"),
        F.coalesce("s1", "s2").alias("support"),
    )
    by_letters = scores_by_shared_letters(with_both.where(~alike).select("word"), scored).select(
        "word", F.col("negative").cast("float"), F.col("positive").cast("float"), F.lit("letters").alias("origin"), "support"
    )
    original = polarity.select(
        "word", "negative", "positive", F.lit("lexicon").alias("origin"), F.lit(1).cast("bigint").alias("support")
    )
    return original.unionByName(borrowed).unionByName(by_letters)


def polarity_lexicon_expansion(spark: SparkSession, root: str) -> DataFrame:
    stops = load_stop_words(read_lookup(spark, root, "stop_words"))
    return expand_polarity_lexicon(read_table(spark, root, "clippings"), read_lookup(spark, root, "polarity_lexicon"), stops)


# ---------------------------------------------------------------------------
# Expected results in DuckDB SQL over the stored tables, used by the tests.

TOKEN_CLEANING_MODEL_SQL = """
WITH stops AS (SELECT list(DISTINCT lower(value)) AS s FROM stop_words)
SELECT sentence_id,
       list_filter(regexp_extract_all(coalesce(sentence, ''), '[a-zA-Z'']{3,}', 0),
                   lambda x: NOT list_contains(stops.s, lower(x))) AS filtered
FROM labelled_sentences, stops
"""
