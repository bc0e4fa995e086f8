"""Jobs that merge deliveries into stored tables, and reports over files."""

import os

import pytest
from pyspark.sql import functions as F

from sentinela.plans import annotation, articles, lexicons, logs, reports
from sentinela.schemas import POLARITY_LEXICON
from sentinela.sources.text import read_numbered_lines
from tests.oracle import assert_same_rows

# A made-up request line, completed with host, hour, minute and size.
LINE = '%s - - [02/Mar/2026:%02d:%02d:00 +0000] "GET /a HTTP/1.1" 200 %s'


@pytest.mark.parametrize(
    "job,sql",
    [
        (logs.access_log_visits, logs.ACCESS_LOG_VISITS_SQL),
        (reports.trending_words_job, reports.TRENDING_WORDS_SQL),
        (reports.name_sentiment_job, reports.NAME_SENTIMENT_SQL),
        (logs.access_log_next_pages, logs.ACCESS_LOG_NEXT_PAGES_SQL),
        (annotation.text_annotation_normalized, annotation.TEXT_ANNOTATION_NORMALIZED_SQL),
    ],
)
def test_jobs_match_sql(spark, small_root, job, sql):
    assert_same_rows(job(spark, small_root), sql, small_root)


def test_visits_split_after_half_an_hour(spark):
    times = [("a", 0, 0), ("a", 0, 30), ("a", 1, 1), ("b", 0, 59)]
    rows = [("f", i, LINE % (host, h, m, 10)) for i, (host, h, m) in enumerate(times)] + [("f", 0, LINE % ("a", 0, 0, 10))]
    visits = logs.client_visits(spark.createDataFrame(rows, "file string, line_no long, value string")).collect()
    assert sorted((v.ip_address, v.requests, v.bytes) for v in visits) == [("a", 1, 10), ("a", 2, 20), ("b", 1, 10)]


def test_lines_of_text_files_are_numbered(spark, scratch_dir):
    os.makedirs(scratch_dir + "/logs/edge one")
    lines = [LINE % ("a", 0, i % 60, i) for i in range(3000)]
    lines[1700] = ""
    with open(scratch_dir + "/logs/edge one/x+1.log", "w") as f:
        f.write("\n".join(lines))
    with open(scratch_dir + "/logs/y.log", "w", newline="") as f:
        f.write("bad\r\n" + lines[5] + "\r")
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        numbered = read_numbered_lines(spark, scratch_dir + "/logs")
        got = {(r.file, r.line_no): r.value for r in numbered.collect()}
        report = {r.file: tuple(r)[1:] for r in logs.log_files_report(numbered).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert [got["edge one/x+1.log", i + 1] for i in range(3000)] == lines
    assert report["edge one/x+1.log"] == (3000, 1, 1701, (sum(range(3000)) - 1700) // 2999, 0, 2999)
    assert report["y.log"] == (2, 1, 1, 5, 5, 5)


def test_malformed_lines_of_files_are_kept_with_their_place(spark, scratch_dir):
    os.makedirs(scratch_dir + "/logs")
    assert logs.report_log_files(spark, scratch_dir + "/logs", scratch_dir + "/none").count() == 0
    with open(scratch_dir + "/logs/y.log", "w") as f:
        f.write("\n".join([LINE % ("a", 0, 1, 7), "bad", "", LINE % ("a", 0, 2, 8)]))
    report = logs.report_log_files(spark, scratch_dir + "/logs", scratch_dir + "/bad").collect()
    assert [tuple(r) for r in report] == [("y.log", 4, 2, 2, 7, 7, 8)]
    assert sorted(map(tuple, spark.read.parquet(scratch_dir + "/bad").collect())) == [("y.log", 2, "bad"), ("y.log", 3, "")]


def test_next_pages_of_a_busy_client_across_slots(spark):
    # Made-up views: times in minutes, the second one just past the end of a slot.
    views = [("a", 29, "/x/", ""), ("a", 31, "/y/", ""), ("a", 61, "/x/", ""), ("a", 92, "/y/", ""), ("b", 1, "/x/", ' "-" "aBot"'), ("b", 2, "/y/", "bot")]
    rows = [("f", i, (LINE % (client, m // 60, m % 60, 5)).replace("/a", path) + tail) for i, (client, m, path, tail) in enumerate(views)]
    steps = logs.next_pages(spark.createDataFrame(rows + rows, "file string, line_no long, value string")).collect()
    assert sorted(map(tuple, steps)) == [("/x/", "/y/", 1, 1.0), ("/y/", "/x/", 1, 1.0)]


def test_ingest_reads_only_the_days_it_has(spark, scratch_dir):
    schema = "file string, line_no long, value string"
    table, bad = scratch_dir + "/requests", scratch_dir + "/bad"
    logs.ingest_access_log(spark, spark.createDataFrame([("f", 1, "bad")], schema), table, bad)
    rows = [("f", 2, LINE % ("a", 1, 0, 1)), ("f", 3, (LINE % ("a", 1, 0, 1)).replace("02/Mar", "03/Mar"))]
    for _ in range(2):
        logs.ingest_access_log(spark, spark.createDataFrame(rows, schema), table, bad)
    stored = spark.read.parquet(table)
    assert stored.count() == 2 and spark.read.parquet(bad).count() == 1
    day = stored.where("event_date = '2026-03-03'").select("event_date")
    plan = logs.same_partitions(stored, day, "event_date")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_articles_are_archived_once(spark, small_root, scratch_dir):
    once = articles.news_archive(spark, small_root, scratch_dir + "/a").count()
    assert articles.news_archive(spark, small_root, scratch_dir + "/a").count() == once
    clippings = spark.read.parquet(small_root + "/clippings.parquet").distinct().count()
    packets = spark.read.parquet(small_root + "/feed_packets.parquet").select("packet_id").distinct().count()
    assert once == clippings + packets


def test_annotation_by_day_equals_the_plain_one(spark, small_root, scratch_dir):
    by_day = annotation.clippings_annotation_by_day(spark, small_root, scratch_dir + "/a")
    assert_same_rows(by_day.drop("doc_id", "publication_day"), f"SELECT * EXCLUDE doc_id FROM ({annotation.CLIPPINGS_ANNOTATION_SQL})", small_root)
    assert by_day.groupBy("doc_id").agg(F.count_distinct("text").alias("n")).where("n > 1").count() == 0


def test_lexicon_merge_takes_the_last_good_record(spark):
    lexicon = spark.createDataFrame([("sol", 0.5, 0.5), ("mar", None, None), ("mar", 0.25, 0.0)], POLARITY_LEXICON)
    lines = [("a", 1, "w,n,p"), ("a", 2, "sol,0,1"), ("a", 3, '"x, ""y""",.5,1'), ("a", 4, "mar,NaN,1"), ("a", 5, "mar,1f,1"),
             ("a", 6, "mar,1"), ("a", 7, "mar,1,1,1"), ("a", 8, ",1,1"), ("a", 9, ""), ("b", 1, "w,n,p"), ("b", 2, "sol,1,0")]
    records = lexicons.lexicon_records(spark.createDataFrame(lines, "file string, line_no long, value string"))
    assert {(r.file, r.line_no) for r in records.where("NOT good").collect()} == {("a", i) for i in range(4, 10)}
    merged = lexicons.merge_lexicon(lexicon, records, ["a", "b"]).collect()
    assert sorted(map(tuple, merged), key=repr) == sorted(
        [("sol", 1.0, 0.0, "b"), ('x, "y"', 0.5, 1.0, "a"), ("mar", None, None, "lexicon"), ("mar", 0.25, 0.0, "lexicon")], key=repr
    )


@pytest.mark.parametrize("score", ["NaN", "1f", "n/a"])
def test_scores_that_are_no_numbers_fail(spark, score):
    lines = spark.createDataFrame([(1, "w,n,p"), (2, f"sol,{score},1")], "line_no long, value string")
    with pytest.raises(Exception, match="Not a number"):
        lexicons.parse_csv_lines(lines, POLARITY_LEXICON).collect()
