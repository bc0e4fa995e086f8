import json
import os

import pytest

from sentinela.schemas import FEED_PACKETS, POLARITY_LEXICON
from sentinela.sources.csv import csv_to_parquet, read_typed_csv
from sentinela.sources.sinks import parquet_sink
from sentinela.sources.tables import parquet_scan, stream_json_packets
from sentinela.sources.text import read_lines, write_single_text_file
from sentinela.streaming import feed
from sentinela.streaming.sinks import RUN_ONCE, run


def test_csv_round_trip_and_failfast(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lexicon.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Header names differ from the schema: columns bind by position.
        fh.write('palavra,negativo,positivo\nsol,0.25,0.75\n"mar, alto",,0.5\nceu,"",1\n')
    rows = read_typed_csv(spark, path, POLARITY_LEXICON).collect()
    assert [tuple(r) for r in rows] == [("sol", 0.25, 0.75), ("mar, alto", None, 0.5), ("ceu", None, 1.0)]
    stored = csv_to_parquet(spark, path, POLARITY_LEXICON, os.path.join(scratch_dir, "t"))
    assert stored.count() == 3
    bad = os.path.join(scratch_dir, "bad.csv")
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write("word,negative,positive\nsol,n/a,0.5\n")
    with pytest.raises(Exception):
        csv_to_parquet(spark, bad, POLARITY_LEXICON, os.path.join(scratch_dir, "u"))
    assert not os.path.exists(os.path.join(scratch_dir, "u"))


def test_text_and_parquet_round_trips(spark, scratch_dir):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "line_no long, value string")
    write_single_text_file(df, "line_no", os.path.join(scratch_dir, "txt"))
    assert [r.value for r in read_lines(spark, os.path.join(scratch_dir, "txt")).collect()] == ["a", "b", "c"]
    parquet_sink(df, os.path.join(scratch_dir, "pq"))
    with pytest.raises(Exception):
        parquet_sink(df, os.path.join(scratch_dir, "pq"))
    parquet_scan(spark, os.path.join(scratch_dir, "pq"), view="lines_view")
    assert spark.sql("SELECT count(*) FROM lines_view").collect()[0][0] == 3


def test_json_packet_landing_folder(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    # Made-up packets, as a flow-file transport would land them.
    packets = [
        {"packet_id": 1, "received_at": "2026-03-01T10:00:00Z", "attributes": {"nomePeriodico": "A", "titulo": "Ação"}},
        {"packet_id": 2, "received_at": "2026-03-01T10:01:00Z", "attributes": {"descricao": "Pão"}},
    ]
    with open(os.path.join(landing, "p.json"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(json.dumps(p) for p in packets))
    out = os.path.join(scratch_dir, "items")
    run(feed.start_feed_ingest(stream_json_packets(spark, landing, FEED_PACKETS), out, os.path.join(scratch_dir, "c"), RUN_ONCE))
    rows = sorted(spark.read.parquet(out).collect(), key=lambda r: r.packet_id)
    assert rows[0].title == "Acao" and rows[0].description is None and rows[1].description == "Pao"


def test_spread_only_narrow_scans(spark, scratch_dir):
    from sentinela.sources.tables import read_table

    parallelism = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 10_000).repartition(parallelism * 2)
    wide.write.parquet(os.path.join(scratch_dir, "wide.parquet"))
    spark.range(0, 10).coalesce(1).write.parquet(os.path.join(scratch_dir, "narrow.parquet"))
    wide_plan = read_table(spark, scratch_dir, "wide")._jdf.queryExecution().executedPlan().toString()
    narrow = read_table(spark, scratch_dir, "narrow")
    assert "Exchange" not in wide_plan
    assert "RoundRobinPartitioning" in narrow._jdf.queryExecution().executedPlan().toString()
    assert narrow.rdd.getNumPartitions() == parallelism
