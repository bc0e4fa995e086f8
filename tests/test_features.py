from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentinela.plans import features
from tests.oracle import assert_same_rows

WORDS = ["sol", "chuva", "casa", "tempestade"]


@pytest.mark.parametrize(
    "job,sql",
    [
        (features.hashing_tf_java, features.HASHING_TF_JAVA_SQL),
        (features.clippings_tfidf, features.CLIPPINGS_TFIDF_SQL),
        (features.sentence_tfidf_20, features.SENTENCE_TFIDF_20_SQL),
        (features.polarity_tf_features_job, features.POLARITY_TF_FEATURES_SQL),
        (features.clipping_keywords_job, features.CLIPPING_KEYWORDS_SQL),
    ],
)
def test_feature_jobs_match_sql(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), sql, odd_root)


def test_idf_weights_are_stored(spark, odd_root, scratch_dir):
    out = features.idf_weights_job(spark, odd_root, output=scratch_dir + "/idf")
    assert_same_rows(out, features.IDF_WEIGHTS_SQL, odd_root)


def test_murmur3_counts_equal_java_counts_in_total(spark, small_root):
    j = features.hashing_tf_java(spark, small_root).agg(F.sum("tf")).collect()[0][0]
    m = features.hashing_tf_murmur3(spark, small_root).agg(F.sum("tf")).collect()[0][0]
    assert j == m


def test_repeated_vectors_take_little_space(spark, scratch_dir):
    # A made-up clipping of 3,001 different words, each in the lexicon.
    words = [f"w{i * 7919}" for i in range(3001)]
    spark.createDataFrame([("d", 1, "c", "s", " ".join(words))], "date string, doc_id bigint, cat string, sub_cat string, text string").write.parquet(
        f"{scratch_dir}/clippings.parquet"
    )
    spark.createDataFrame([(w, 0.5, 0.5) for w in words], "word string, negative float, positive float").write.parquet(
        f"{scratch_dir}/polarity_lexicon.parquet"
    )
    features.polarity_tf_features_job(spark, scratch_dir).write.parquet(f"{scratch_dir}/out")
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 3001
    stored = sum(f.stat().st_size for f in Path(scratch_dir, "out").glob("*.parquet"))
    assert stored < 3001 * 3001 / 2  # bytes; half a byte for each place of a vector
