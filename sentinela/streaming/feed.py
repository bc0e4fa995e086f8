"""Structured Streaming jobs over the RSS feed.

Packets arrive as rows with an attribute map; the item fields are projected
by exact key, with accents folded out of title and description.  Every job
keeps its progress in a checkpoint folder, so a stopped query resumes where
it left off without losing or repeating input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentinela.functions.text import fold_accents
from sentinela.operators.lookup import drop_listed, keyed_join
from sentinela.plans.annotation import annotate_text, load_inputs
from sentinela.plans.reports import service_tokens
from sentinela.schemas import FEED_ITEM_KEYS, FEED_PACKETS
from sentinela.session import fresh_folder
from sentinela.sources.tables import read_table, read_written, spread_if_narrow, stream_table
from sentinela.streaming.sinks import FEED_TRIGGER, RUN_ONCE, latest_per_key, read_batches, run, write_batch

ITEM_FIELDS = [name for name, _ in FEED_ITEM_KEYS]
FOLDED_FIELDS = ("title", "description")


def feed_items(packets: DataFrame, keep: tuple[str, ...] = ("packet_id", "received_at")) -> DataFrame:
    """``keep..., outlet, section, state, title, description, published``.

    Keys match exactly (a missing key gives NULL); title and description
    are folded (NFD, then every non-ASCII character deleted, case kept).
    """
    attrs = F.col("attributes")
    fields = []
    for name, key in FEED_ITEM_KEYS:
        value = attrs.getItem(key)
        fields.append((fold_accents(value) if name in FOLDED_FIELDS else value).alias(name))
    return packets.select(*keep, *fields)


def _source(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, root, "feed_packets", FEED_PACKETS, max_files)


# ---------------------------------------------------------------------------
# Ingest: packets to a table of RSS items.


def start_feed_ingest(packets: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every packet row, projected to an item, to a Parquet table.
    The file sink commits each batch once, so a restart neither loses nor
    repeats rows."""
    return (
        feed_items(packets)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or FEED_TRIGGER))
        .start(table)
    )


def feed_ingest(spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    work = fresh_folder(spark, "feed_ingest")
    source = _source(spark, root, None)
    run(start_feed_ingest(source, table or work + "/items", checkpoint or work + "/checkpoint", RUN_ONCE))
    return read_written(spark, table or work + "/items", feed_items(source).schema)


# ---------------------------------------------------------------------------
# Annotation: one folder per non-empty micro-batch.


def annotate_feed_batch(items: DataFrame, tables_root: str) -> DataFrame:
    """Word-level annotation of the descriptions of one micro-batch, with
    lexicons and stop words read afresh, so edits apply to the next batch."""
    polarity, affect, stops = load_inputs(items.sparkSession, tables_root)
    return annotate_text(items.select(*ITEM_FIELDS), "description", polarity, affect, stops)


def start_feed_annotation(
    packets: DataFrame, tables_root: str, output_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        items = feed_items(spread_if_narrow(batch))
        write_batch(annotate_feed_batch(items, tables_root), output_root, batch_id)

    return (
        packets.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or FEED_TRIGGER))
        .start()
    )


def feed_stream_annotation(spark: SparkSession, root: str, output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    work = fresh_folder(spark, "feed_annotation")
    out = output or work + "/batches"
    run(start_feed_annotation(_source(spark, root, None), root, out, checkpoint or work + "/checkpoint", RUN_ONCE))
    annotated = annotate_feed_batch(feed_items(spark.createDataFrame([], FEED_PACKETS)), root)
    return read_batches(spark, out, annotated.schema).drop("batch_id")


# ---------------------------------------------------------------------------
# Windowed counts.


def recent_item_counts(packets: DataFrame, length: str = "10 minutes", recent: str = "4 minutes") -> DataFrame:
    """Per tumbling window of ``received_at``: rows in its last ``recent``,
    ``[end - recent, end)``."""
    windowed = packets.select("received_at", F.window("received_at", length).alias("w"))
    kept = windowed.where(F.col("received_at") >= F.col("w.end") - F.expr(f"INTERVAL {recent}"))
    return kept.groupBy("w").agg(F.count(F.lit(1)).alias("items")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "items"
    )


def start_change_log(result: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregation in update mode: after every micro-batch the
    groups whose values changed are written to that batch's own partition
    of ``root``.  The aggregation state lives in the checkpoint, so a restart
    continues the counts; the current result is the latest row per group
    (``latest_per_key``), and storage grows with changes, not with the
    number of triggers times the result size."""

    def record(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)

    return (
        result.writeStream.outputMode("update")
        .foreachBatch(record)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or FEED_TRIGGER))
        .start()
    )


def feed_window_recent_items(spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    work = fresh_folder(spark, "feed_recent_items")
    out = table or work + "/changes"
    counts = recent_item_counts(_source(spark, root, None))
    run(start_change_log(counts, out, checkpoint or work + "/checkpoint", RUN_ONCE))
    return latest_per_key(read_batches(spark, out, counts.schema), ["window_start"]).select("window_start", "window_end", "items")


def valence_word_counts_stream(packets: DataFrame, polarity: DataFrame, affect: DataFrame, stops: list[str] | DataFrame) -> DataFrame:
    """Running count of annotation pairs with a valence, per description word.

    Each occurrence of word w yields ``max(1, polarity rows of w) * (affect
    rows of w with a valence)`` such pairs; that multiplier is a per-word
    table of lexicon size, joined to the stream, so the state holds one
    counter per scored word.
    """
    pol = polarity.groupBy(F.col("word").alias("_pw")).agg(F.count(F.lit(1)).alias("p_rows"))
    aff = (
        affect.where(F.col("valence_mean").isNotNull())
        .groupBy(F.col("word").alias("_aw"))
        .agg(F.count(F.lit(1)).alias("a_rows"))
    )
    weights = aff.join(pol, aff["_aw"] == pol["_pw"], "left").select(
        F.col("_aw").alias("_ww"), (F.col("a_rows") * F.coalesce(F.col("p_rows"), F.lit(1))).alias("weight")
    )
    description = fold_accents(F.col("attributes").getItem("descricao"))
    tokens = packets.select("packet_id", F.posexplode(service_tokens(description, stops)).alias("_pos", "word"))
    tokens = drop_listed(tokens, "word", stops)
    scored = keyed_join(tokens, weights, "word", "_ww", "inner", salt_by=[F.col("packet_id"), F.col("_pos")])
    return scored.groupBy("word").agg(F.sum("weight").alias("n"))


def feed_stream_word_counts(spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    work = fresh_folder(spark, "feed_word_counts")
    out = table or work + "/changes"
    polarity, affect, stops = load_inputs(spark, root)
    counts = valence_word_counts_stream(_source(spark, root, None), polarity, affect, stops)
    run(start_change_log(counts, out, checkpoint or work + "/checkpoint", RUN_ONCE))
    return latest_per_key(read_batches(spark, out, counts.schema), ["word"])


# ---------------------------------------------------------------------------
# Per-batch partial aggregates, finalized by a batch query.


def outlet_hour_partials(packets: DataFrame) -> DataFrame:
    """``outlet, window_start, packet_id, items`` for one micro-batch."""
    outlet = F.col("attributes").getItem("nomePeriodico").alias("outlet")
    return packets.groupBy(outlet, F.window("received_at", "1 hour").getField("start").alias("window_start"), "packet_id").agg(
        F.count(F.lit(1)).alias("items")
    )


def outlet_hourly_from_partials(partials: DataFrame) -> DataFrame:
    """Items and distinct packets per outlet and hour, over all batches."""
    per_packet = partials.groupBy("outlet", "window_start", "packet_id").agg(F.sum("items").alias("items"))
    return per_packet.groupBy("outlet", "window_start").agg(
        F.sum("items").cast("bigint").alias("items"), F.count(F.lit(1)).alias("packets")
    )


def start_partials(
    packets: DataFrame, partial, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write ``partial(batch)`` of every micro-batch to its own partition.
    No late row is ever dropped, and no state grows in memory: the partial
    table is the state, and a replayed batch replaces its own partition."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(partial(batch), root, batch_id)

    return (
        packets.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or FEED_TRIGGER))
        .start()
    )


def feed_stream_outlet_hourly(spark: SparkSession, root: str, partials: str | None = None, checkpoint: str | None = None) -> DataFrame:
    work = fresh_folder(spark, "feed_outlet_hourly")
    out = partials or work + "/partials"
    source = _source(spark, root, None)
    run(start_partials(source, outlet_hour_partials, out, checkpoint or work + "/checkpoint", RUN_ONCE))
    return outlet_hourly_from_partials(read_batches(spark, out, outlet_hour_partials(source).schema))


# ---------------------------------------------------------------------------
# Deduplication of redelivered packets.

# Copies of a packet are recognized up to this long before it.
DEDUP_KEEP = "1 day"


def first_copies(packets: DataFrame) -> DataFrame:
    """``packet_id, received_at, outlet, title``: each packet id at its earliest
    ``received_at`` (outlet and title by exact key, unfolded)."""
    rows = packets.select(
        "packet_id", "received_at",
        F.struct(F.col("attributes").getItem("nomePeriodico").alias("outlet"), F.col("attributes").getItem("titulo").alias("title")).alias("item"),
    )
    first = rows.groupBy("packet_id").agg(F.min("received_at").alias("received_at"), F.min_by("item", "received_at").alias("item"))
    return first.select("packet_id", "received_at", "item.outlet", "item.title")


def start_feed_dedup(
    packets: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, keep: str = DEDUP_KEEP
) -> StreamingQuery:
    """Append each packet once, at its first arrival.

    A micro-batch keeps the earliest copy of each id and drops the ids that
    earlier batches have stored within ``keep`` before it.  The stored table is
    the only state, so no packet is dropped for being late; a replayed batch
    does not look at what its first attempt stored.  Only packets from ``keep``
    before the batch's oldest one on are read back, which the row groups'
    statistics narrow down.
    """
    before = F.expr(f"INTERVAL {keep}")

    def process(batch: DataFrame, batch_id: int) -> None:
        first = first_copies(batch)
        oldest = batch.agg((F.min("received_at") - before).alias("t")).first().t
        stored = read_batches(batch.sparkSession, table, first.schema).where(F.col("batch_id") != batch_id)
        if oldest is not None:
            stored = stored.where(F.col("received_at") >= F.lit(oldest))
        seen = stored.select(F.col("packet_id").alias("_id"), F.col("received_at").alias("_at"))
        known = (F.col("packet_id") == F.col("_id")) & (F.col("_at") >= F.col("received_at") - before)
        write_batch(first.join(seen, known, "left_anti"), table, batch_id)

    return (
        packets.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or FEED_TRIGGER))
        .start()
    )


def feed_stream_dedup(spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    work = fresh_folder(spark, "feed_dedup")
    out = table or work + "/packets"
    source = _source(spark, root, None)
    run(start_feed_dedup(source, out, checkpoint or work + "/checkpoint", RUN_ONCE))
    return read_batches(spark, out, first_copies(source).schema).drop("batch_id")


def batch_feed_items(spark: SparkSession, root: str) -> DataFrame:
    """The same item projection over the stored packets, as a batch."""
    return feed_items(read_table(spark, root, "feed_packets"))


# ---------------------------------------------------------------------------
# Expected results in DuckDB SQL over the stored tables, used by the tests.

_FOLD = "regexp_replace(strip_accents({}), '[^\\x00-\\x7F]', '', 'g')"

FEED_INGEST_SQL = f"""
SELECT packet_id, received_at, attributes['nomePeriodico'] AS outlet, attributes['secaoPeriodico'] AS section,
       attributes['estadoPeridodico'] AS state, {_FOLD.format("attributes['titulo']")} AS title,
       {_FOLD.format("attributes['descricao']")} AS description, attributes['dataPublicacao'] AS published
FROM feed_packets
"""

FEED_STREAM_ANNOTATION_SQL = f"""
WITH stops AS (SELECT DISTINCT lower(value) AS w FROM stop_words),
items AS ({FEED_INGEST_SQL}),
toks AS (SELECT outlet, section, state, title, description, published,
                unnest(regexp_extract_all(description, '[a-zA-Z'']{{3,}}', 0)) AS word FROM items),
kept AS (SELECT * FROM toks WHERE lower(word) NOT IN (SELECT w FROM stops))
SELECT k.outlet, k.section, k.state, k.title, k.description, k.published, k.word,
       p.negative, p.positive, a.valence_mean, a.arousal_mean
FROM kept k
LEFT JOIN polarity_lexicon p ON p.word = k.word
LEFT JOIN affect_lexicon a ON a.word = k.word
"""

FEED_WINDOW_RECENT_ITEMS_SQL = """
WITH t AS (SELECT epoch_us(received_at) AS us FROM feed_packets),
w AS (SELECT us, us - (us % 600000000) AS s FROM t)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 600000000) AS window_end, count(*) AS items
FROM w WHERE us >= s + 360000000 GROUP BY s
"""

FEED_STREAM_WORD_COUNTS_SQL = f"""
WITH stops AS (SELECT DISTINCT lower(value) AS w FROM stop_words),
toks AS (SELECT unnest(regexp_extract_all({_FOLD.format("attributes['descricao']")}, '[a-zA-Z'']{{3,}}', 0)) AS word
         FROM feed_packets),
kept AS (SELECT * FROM toks WHERE lower(word) NOT IN (SELECT w FROM stops))
SELECT k.word, count(*) AS n
FROM kept k LEFT JOIN polarity_lexicon p ON p.word = k.word JOIN affect_lexicon a ON a.word = k.word
WHERE a.valence_mean IS NOT NULL GROUP BY k.word
"""

FEED_STREAM_OUTLET_HOURLY_SQL = """
SELECT attributes['nomePeriodico'] AS outlet,
       make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 3600000000) AS window_start,
       count(*) AS items, count(DISTINCT packet_id) AS packets
FROM feed_packets GROUP BY 1, 2
"""

FEED_STREAM_DEDUP_SQL = """
SELECT packet_id, min(received_at) AS received_at,
       arg_min(attributes['nomePeriodico'], received_at) AS outlet, arg_min(attributes['titulo'], received_at) AS title
FROM feed_packets GROUP BY packet_id
"""
