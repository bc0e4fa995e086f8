import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentinela.plans import annotation
from sentinela.sources.tables import read_table
from tests.oracle import assert_same_rows


def test_text_annotation_matches_sql(spark, small_root):
    got = annotation.text_annotation(spark, small_root)
    assert got.columns == [
        "date", "doc_id", "cat", "sub_cat", "text", "word", "negative", "positive", "valence_mean", "arousal_mean",
    ]
    assert_same_rows(got, annotation.TEXT_ANNOTATION_SQL, small_root)


def test_text_annotation_on_odd_rows(spark, odd_root):
    got = annotation.text_annotation(spark, odd_root)
    assert_same_rows(got, annotation.TEXT_ANNOTATION_SQL, odd_root)


def test_affect_and_polarity_token_joins(spark, small_root):
    assert_same_rows(
        annotation.affect_token_matches_job(spark, small_root), annotation.AFFECT_TOKEN_MATCHES_SQL, small_root
    )
    assert_same_rows(
        annotation.polarity_token_annotation_job(spark, small_root),
        annotation.POLARITY_TOKEN_ANNOTATION_SQL,
        small_root,
    )


def test_duplicate_lexicon_keys_multiply_rows(spark):
    clips = spark.createDataFrame([("d", 1, "c", "s", "sol sol Sol")], "date string, doc_id bigint, cat string, sub_cat string, text string")
    polarity = spark.createDataFrame([("mar", 0.5, 0.5)], "word string, negative float, positive float")
    affect = spark.createDataFrame(
        [("sol", 5.0, 1.0, 4.0, 1.0), ("sol", 6.0, 1.0, 4.0, 1.0)],
        "word string, valence_mean float, valence_sd float, arousal_mean float, arousal_sd float",
    )
    out = annotation.annotate_text(clips, "text", polarity, affect, []).collect()
    assert len(out) == 5
    assert sum(r.valence_mean is not None for r in out) == 4
    assert all(r.negative is None for r in out)


def test_salted_join_equals_broadcast_join(spark, small_root, monkeypatch):
    from sentinela.operators import lookup

    polarity = read_table(spark, small_root, "polarity_lexicon")
    affect = read_table(spark, small_root, "affect_lexicon")
    clips = read_table(spark, small_root, "clippings")
    stops = annotation.load_stop_words(read_table(spark, small_root, "stop_words"))
    broadcast_rows = sorted(map(tuple, annotation.annotate_text(clips, "text", polarity, affect, stops).drop("text").collect()), key=repr)
    monkeypatch.setattr(lookup.keyed_join, "__defaults__", (None, 10, lookup.SALT_BUCKETS))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        salted = annotation.annotate_text(clips, "text", polarity, affect, stops)
        salted_rows = sorted(map(tuple, salted.drop("text").collect()), key=repr)
        plan = salted._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan and "_salt" in plan
    assert salted_rows == broadcast_rows


def test_output_column_collision_is_an_error(spark):
    df = spark.createDataFrame([("a b c", "x")], "text string, word string")
    empty_p = spark.createDataFrame([], "word string, negative float, positive float")
    empty_a = spark.createDataFrame([], "word string, valence_mean float, valence_sd float, arousal_mean float, arousal_sd float")
    with pytest.raises(ValueError):
        annotation.annotate_text(df, "text", empty_p, empty_a, [])


def test_clippings_annotation_is_stored_once(spark, odd_root, scratch_dir):
    out = scratch_dir + "/annotated"
    got = annotation.clippings_annotation(spark, odd_root, output=out)
    assert got.columns == [
        "doc_id", "date", "cat", "sub_cat", "text", "word", "negative", "positive",
        "valence_mean", "valence_sd", "arousal_mean", "arousal_sd",
    ]
    # New ids are per input row, so compare everything but the id, and the
    # grouping of rows by id separately.
    from tests.oracle import duck_rows

    want = duck_rows(annotation.CLIPPINGS_ANNOTATION_SQL, odd_root)
    rows = got.collect()
    assert sorted(map(repr, (tuple(r)[1:] for r in rows))) == sorted(map(repr, (tuple(r)[1:] for r in want)))
    assert len({r.doc_id for r in rows}) == len({r[0] for r in want})
    with pytest.raises(Exception):
        annotation.clippings_annotation(spark, odd_root, output=out)


def test_each_text_is_tokenized_on_one_side_only(spark, small_root):
    """Long and short texts are told apart before they are tokenized."""
    for job, tokenizer in ((annotation.text_annotation, "regexp_extract_all("), (annotation.affect_token_matches_job, "split(")):
        plan = job(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if "Filter" in line]
        assert plan.count(tokenizer) == 2 and not any(tokenizer in line for line in filters)
        assert sum("(length(text#" in line and "8000" in line for line in filters) == 2


def text_by_task(rows):
    """The most distinct text, in bytes, that the rows of one partition repeat."""
    texts = rows.select(F.spark_partition_id().alias("p"), "text").distinct()
    return texts.groupBy("p").agg(F.sum(F.octet_length("text")).alias("n")).agg(F.max("n")).first()[0]


def many_texts(spark, folder):
    """Tables with 10 MB of made-up texts, some of them long, in one file."""
    text = lambda times: F.repeat(F.concat(F.lit("bom "), F.repeat(F.lit("a"), 200), F.col("id"), F.lit(" ")), times).alias("text")
    short, long = spark.range(1600).select("id", text(25)), spark.range(1600, 1800).select("id", text(45))
    rows = short.union(long).select(
        F.lit("2026-03-11").alias("date"), F.col("id").alias("doc_id"), F.lit("c").alias("cat"), F.lit("s").alias("sub_cat"), "text")
    rows.coalesce(1).write.parquet(f"{folder}/clippings.parquet")
    scores = "word string, valence_mean float, valence_sd float, arousal_mean float, arousal_sd float"
    spark.createDataFrame([("bom", 7.0, 1.0, 4.0, 1.0)], scores).write.parquet(f"{folder}/affect_lexicon.parquet")
    spark.createDataFrame([("bom", 0.0, 0.5)], "word string, negative float, positive float").write.parquet(f"{folder}/polarity_lexicon.parquet")
    spark.createDataFrame([("de",)], "value string").write.parquet(f"{folder}/stop_words.parquet")
    return folder


@pytest.mark.parametrize("job", [
    annotation.affect_token_matches_job,
    annotation.polarity_token_annotation_job,
    annotation.text_annotation_normalized,
    annotation.text_annotation,
    annotation.clippings_annotation,
    annotation.clippings_annotation_by_day,
])
def test_tasks_repeat_little_text_each(spark, scratch_dir, job):
    rows = job(spark, many_texts(spark, scratch_dir))
    assert rows.select("text").distinct().count() == 1800
    # Beyond 1 MB a Parquet writer stores a copy of its text for every row.
    assert text_by_task(rows) < 1 << 20


@pytest.mark.parametrize("job", [
    annotation.clippings_annotation,
    annotation.polarity_token_annotation_job,
    annotation.text_annotation_normalized,
    annotation.clippings_annotation_by_day,
    annotation.text_annotation,
    annotation.affect_token_matches_job,
])
def test_repeated_texts_are_stored_small(spark, scratch_dir, small_root, job):
    """The texts are compressed with Zstandard and have no smallest and largest one."""
    job(spark, small_root).write.parquet(f"{scratch_dir}/rows")
    footers = [pq.ParquetFile(path).metadata for path in glob.glob(f"{scratch_dir}/rows/*.parquet")]
    columns = {c.path_in_schema: c for f in footers if f.num_row_groups for c in map(f.row_group(0).column, range(f.num_columns))}
    assert columns["text"].compression == "ZSTD"
    assert not (columns["text"].statistics and columns["text"].statistics.has_min_max)
    assert columns["word"].statistics.has_min_max
