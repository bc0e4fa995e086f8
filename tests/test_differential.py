"""Differential checks of the column functions against the ML feature
transformers they must agree with, on generated text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from sentinela.functions.text import letter_tokens, whitespace_tokens, without_words
from sentinela.plans import features

# Generated texts mix letters, apostrophes, digits, accents, punctuation and
# every whitespace character (plus a no-break space, which is not one).
ALPHABET = st.sampled_from(list("abcXYZ'9-,. \t\n\r\f\u000b çÃ"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=25), min_size=1, max_size=15)


@settings(max_examples=25, deadline=None)
@given(TEXTS)
def test_whitespace_tokens_equal_ml_tokenizer(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    ml = Tokenizer(inputCol="t", outputCol="ml").transform(df)
    rows = ml.select("ml", whitespace_tokens("t").alias("ours")).collect()
    assert all(r.ml == r.ours for r in rows)


@settings(max_examples=25, deadline=None)
@given(TEXTS, st.sampled_from([1, 3]))
def test_letter_tokens_equal_ml_regex_tokenizer(spark, texts, min_length):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    tok = RegexTokenizer(
        inputCol="t", outputCol="ml", pattern="[a-zA-Z']+", gaps=False, toLowercase=False, minTokenLength=min_length
    )
    rows = tok.transform(df).select("ml", letter_tokens("t", min_length).alias("ours")).collect()
    assert all(r.ml == r.ours for r in rows)


@settings(max_examples=15, deadline=None)
@given(TEXTS, st.lists(st.sampled_from(["abc", "XYZ", "a", "b'c", "Zz"]), max_size=4))
def test_stop_word_removal_equals_ml_remover(spark, texts, stops):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    tokens = df.select(letter_tokens("t", 1).alias("toks"))
    remover = StopWordsRemover(inputCol="toks", outputCol="ml", stopWords=stops, caseSensitive=False, locale="en_US")
    rows = remover.transform(tokens).select("ml", without_words("toks", stops).alias("ours")).collect()
    assert all(r.ml == r.ours for r in rows)


def test_tfidf_equals_ml_idf(spark, small_root):
    from sentinela.sources.tables import read_table

    clippings = read_table(spark, small_root, "clippings", spread=False).select("doc_id", "text").where("doc_id IS NOT NULL")
    keyed = clippings.withColumn("_row", F.monotonically_increasing_id())
    ours = features.tfidf(keyed, "text", ("_row",), 1 << 18, "murmur3").collect()
    got = {}
    for r in ours:
        got.setdefault(r._row, {})[r.bucket] = r.tfidf
    tokens = keyed.select("_row", whitespace_tokens("text").alias("toks"))
    tf = HashingTF(inputCol="toks", outputCol="tf", numFeatures=1 << 18).transform(tokens)
    ml = IDF(inputCol="tf", outputCol="v").fit(tf).transform(tf).select("_row", "v").collect()
    for r in ml:
        expected = {int(i): float(x) for i, x in zip(r.v.indices, r.v.values)}
        assert set(expected) == set(got.get(r._row, {}))
        assert all(abs(expected[b] - got[r._row][b]) < 1e-9 for b in expected)


BATCH_JOBS = [
    "text_annotation", "category_sentiment", "word_frequencies", "top_words_per_category", "clippings_tfidf",
    "clipping_keywords", "polarity_tf_features", "lexicon_label_agreement", "access_log_daily_traffic",
    "access_log_top_endpoints", "lexicon_coverage", "valence_word_counts",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plans_run_no_python(spark, small_root, name):
    from sentinela.plans import annotation, features as feats, logs, reports

    jobs = {
        "text_annotation": annotation.text_annotation,
        "category_sentiment": reports.category_sentiment_job,
        "word_frequencies": reports.word_frequencies_job,
        "top_words_per_category": reports.top_words_per_category_job,
        "clippings_tfidf": feats.clippings_tfidf,
        "clipping_keywords": feats.clipping_keywords_job,
        "polarity_tf_features": feats.polarity_tf_features_job,
        "lexicon_label_agreement": reports.lexicon_label_agreement_job,
        "access_log_daily_traffic": logs.access_log_daily_traffic,
        "access_log_top_endpoints": logs.access_log_top_endpoints,
        "lexicon_coverage": reports.lexicon_coverage_job,
        "valence_word_counts": reports.valence_word_counts_job,
    }
    plan = jobs[name](spark, small_root)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
