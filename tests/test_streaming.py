import os

import pytest
from pyspark.sql import functions as F

from sentinela.plans import logs as batch_logs
from sentinela.schemas import ACCESS_LINES, FEED_PACKETS
from sentinela.sources.tables import stream_folder
from sentinela.streaming import feed, logs
from sentinela.streaming.sinks import RUN_ONCE, run
from tests.oracle import assert_same_rows, duck_rows


@pytest.mark.parametrize(
    "job,sql",
    [
        (feed.feed_ingest, feed.FEED_INGEST_SQL),
        (feed.feed_stream_annotation, feed.FEED_STREAM_ANNOTATION_SQL),
        (feed.feed_window_recent_items, feed.FEED_WINDOW_RECENT_ITEMS_SQL),
        (feed.feed_stream_word_counts, feed.FEED_STREAM_WORD_COUNTS_SQL),
        (feed.feed_stream_outlet_hourly, feed.FEED_STREAM_OUTLET_HOURLY_SQL),
        (feed.feed_stream_dedup, feed.FEED_STREAM_DEDUP_SQL),
        (logs.access_log_stream_stats, batch_logs.ACCESS_LOG_CONTENT_STATS_SQL),
    ],
)
def test_stream_equals_batch_sql(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), sql, odd_root)


def _split_into_files(spark, root, name, folder, parts):
    """Write the stored table as ``parts`` files, split by a hash of the row."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    hashable = [c for c, t in df.dtypes if not t.startswith("map")]
    staged = df.withColumn("_part", F.pmod(F.xxhash64(*hashable), F.lit(parts)))
    for i in range(parts):
        staged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def _split_by_time(spark, root, name, column, folder, parts):
    """Write the stored table as ``parts`` files of consecutive time ranges,
    the way files land when rows arrive in time order."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    lo, hi = df.agg(F.min(F.unix_micros(column)), F.max(F.unix_micros(column))).first()
    width = (hi - lo) // parts + 1
    staged = df.withColumn("_part", ((F.unix_micros(column) - F.lit(lo)) / F.lit(width)).cast("int"))
    for i in range(parts):
        staged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def _land(files, landing):
    """Hard-link the part files of staged folders into the watched folder."""
    os.makedirs(landing, exist_ok=True)
    for d in files:
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(landing, os.path.basename(d) + "-" + f))


def test_log_stats_survive_restart_without_recount(spark, odd_root, scratch_dir):
    staged = _split_into_files(spark, odd_root, "access_lines", scratch_dir + "/staged", 4)
    landing, work = scratch_dir + "/landing", scratch_dir + "/work"
    _land(staged[:2], landing)
    start = lambda: logs.start_size_stats(
        stream_folder(spark, landing, ACCESS_LINES, 1), work + "/stats", work + "/q", work + "/ckpt", RUN_ONCE
    )
    run(start())
    run(start())  # a restart with no new input adds nothing
    _land(staged[2:], landing)
    run(start())
    got = logs.merge_size_partials(spark.read.parquet(work + "/stats"))
    assert_same_rows(got, batch_logs.ACCESS_LOG_CONTENT_STATS_SQL, odd_root)
    assert spark.read.parquet(work + "/q").count() == got.collect()[0].rejected_lines


def test_feed_jobs_survive_restart(spark, odd_root, scratch_dir):
    staged = _split_into_files(spark, odd_root, "feed_packets", scratch_dir + "/staged", 4)
    landing, work = scratch_dir + "/landing", scratch_dir + "/work"
    source = lambda: stream_folder(spark, landing, FEED_PACKETS, 1)
    starts = [
        lambda: feed.start_feed_ingest(source(), work + "/items", work + "/c1", RUN_ONCE),
        lambda: feed.start_change_log(feed.recent_item_counts(source()), work + "/recent", work + "/c2", RUN_ONCE),
        lambda: feed.start_partials(source(), feed.outlet_hour_partials, work + "/hourly", work + "/c3", RUN_ONCE),
    ]
    _land(staged[:2], landing)
    for s in starts:
        run(s())
    _land(staged[2:], landing)
    for s in starts:
        run(s())
    assert_same_rows(spark.read.parquet(work + "/items"), feed.FEED_INGEST_SQL, odd_root)
    from sentinela.streaming.sinks import latest_per_key

    recent = latest_per_key(spark.read.parquet(work + "/recent"), ["window_start"])
    assert_same_rows(recent.select("window_start", "window_end", "items"), feed.FEED_WINDOW_RECENT_ITEMS_SQL, odd_root)
    assert_same_rows(
        feed.outlet_hourly_from_partials(spark.read.parquet(work + "/hourly")), feed.FEED_STREAM_OUTLET_HOURLY_SQL, odd_root
    )


def test_dedup_survives_restart(spark, odd_root, scratch_dir):
    staged = _split_by_time(spark, odd_root, "feed_packets", "received_at", scratch_dir + "/staged", 4)
    landing, work = scratch_dir + "/landing", scratch_dir + "/work"
    start = lambda: feed.start_feed_dedup(stream_folder(spark, landing, FEED_PACKETS, 1), work + "/dedup", work + "/c", RUN_ONCE)
    _land(staged[:2], landing)
    run(start())
    _land(staged[2:], landing)
    run(start())
    assert_same_rows(spark.read.parquet(work + "/dedup").drop("batch_id"), feed.FEED_STREAM_DEDUP_SQL, odd_root)


def test_annotation_batches_are_idempotent_and_skip_empty(spark, small_root, scratch_dir):
    out = scratch_dir + "/out"
    # Made-up descriptions: the second has no token of three letters.
    packets = spark.createDataFrame(
        [(1, None, {"descricao": "Sol brilha forte"}), (2, None, {"descricao": "12 a"})],
        "packet_id long, received_at timestamp, attributes map<string,string>",
    )
    from sentinela.streaming.sinks import write_batch

    write_batch(feed.annotate_feed_batch(feed.feed_items(packets.where("packet_id = 2")), small_root), out, 0)
    assert not os.path.exists(out + "/batch_id=0")
    for _ in range(2):
        write_batch(feed.annotate_feed_batch(feed.feed_items(packets), small_root), out, 1)
    assert spark.read.parquet(out).count() == 3


def test_hourly_stream_counts_finalized_hours_exactly(spark, odd_root):
    got = logs.access_log_hourly_stream(spark, odd_root).collect()
    assert got
    exact = {
        (r[0], r[1], r[2])
        for r in duck_rows(
            "SELECT make_timestamp(epoch_us(t) - epoch_us(t) % 3600000000), count(*), sum(content_size) FROM ("
            "SELECT CAST(try_strptime(regexp_replace(date_time, '[ \\t\\n\\r\\f\\x0B]', ' '), '%d/%b/%Y:%H:%M:%S %z') "
            "AS TIMESTAMPTZ) AS t, content_size FROM (" + batch_logs.ACCESS_LOG_PARSE_SQL + ")) WHERE t IS NOT NULL GROUP BY 1",
            odd_root,
        )
    }
    assert {(r.window_start, r.requests, r.bytes) for r in got} <= exact


def test_recent_window_keeps_last_four_minutes(spark):
    import datetime

    stamps = ["10:05:59", "10:06:00", "10:09:59", "10:10:00"]
    rows = [(i, datetime.datetime.fromisoformat(f"2026-03-01T{s}"), {}) for i, s in enumerate(stamps)]
    packets = spark.createDataFrame(rows, "packet_id long, received_at timestamp, attributes map<string,string>")
    got = {(r.window_start.strftime("%H:%M"), r.items) for r in feed.recent_item_counts(packets).collect()}
    assert got == {("10:00", 2)}


@pytest.mark.parametrize(
    "job,sql",
    [
        (feed.feed_ingest, feed.FEED_INGEST_SQL),
        (feed.feed_stream_annotation, feed.FEED_STREAM_ANNOTATION_SQL),
        (feed.feed_window_recent_items, feed.FEED_WINDOW_RECENT_ITEMS_SQL),
        (feed.feed_stream_word_counts, feed.FEED_STREAM_WORD_COUNTS_SQL),
        (feed.feed_stream_outlet_hourly, feed.FEED_STREAM_OUTLET_HOURLY_SQL),
        (feed.feed_stream_dedup, feed.FEED_STREAM_DEDUP_SQL),
        (logs.access_log_stream_stats, batch_logs.ACCESS_LOG_CONTENT_STATS_SQL),
        (logs.access_log_hourly_stream, None),
    ],
)
def test_streams_read_tables_of_part_files_and_empty_ones(spark, odd_root, scratch_dir, job, sql):
    for name in ("feed_packets", "access_lines"):
        table = spark.read.parquet(f"{odd_root}/{name}.parquet")
        table.repartition(4).write.parquet(f"{scratch_dir}/parts/{name}.parquet")
        table.limit(0).write.parquet(f"{scratch_dir}/none/{name}.parquet")
    for name in ("polarity_lexicon", "affect_lexicon", "stop_words"):
        for folder in ("parts", "none"):
            spark.read.parquet(f"{odd_root}/{name}.parquet").write.parquet(f"{scratch_dir}/{folder}/{name}.parquet")
    got = job(spark, f"{scratch_dir}/parts")
    if sql:
        assert_same_rows(got, sql, odd_root)
    else:
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, job(spark, odd_root).collect()))
    empty = job(spark, f"{scratch_dir}/none")
    assert empty.columns == got.columns
    assert empty.count() == (1 if job is logs.access_log_stream_stats else 0)


def test_dedup_keeps_late_packets_and_replays_alike(spark, scratch_dir):
    import datetime

    # Made-up packets: the second file arrives three hours late and repeats one.
    at = lambda hour: datetime.datetime(2026, 3, 1, hour)
    rows = [[(1, at(9), {"titulo": "a"}), (2, at(12), {"titulo": "b"})], [(3, at(9), {"titulo": "c"}), (2, at(12), {"titulo": "b"})]]
    start = lambda: feed.start_feed_dedup(stream_folder(spark, scratch_dir + "/in", FEED_PACKETS, 1), scratch_dir + "/out", scratch_dir + "/c", RUN_ONCE)
    for part in rows:
        spark.createDataFrame(part, FEED_PACKETS).coalesce(1).write.mode("append").parquet(scratch_dir + "/in")
        run(start())
    assert sorted(r.packet_id for r in spark.read.parquet(scratch_dir + "/out").collect()) == [1, 2, 3]


def test_an_empty_replay_empties_its_partition(spark, scratch_dir):
    from sentinela.streaming.sinks import read_batches, write_batch

    rows = spark.range(3)
    write_batch(rows, scratch_dir + "/t", 0)
    write_batch(rows, scratch_dir + "/t", 1)
    write_batch(rows.where("id < 0"), scratch_dir + "/t", 1)
    assert [r.batch_id for r in read_batches(spark, scratch_dir + "/t", rows.schema).collect()] == [0, 0, 0]
