"""Access-log statistics jobs.

All jobs start from a table of raw lines (``file``, ``line_no``, ``value``)
and validate each line against the strict grammar of
``sentinela.functions.logs``.  Parsing is two regex passes per line inside
whole-stage code generation; every aggregate below is a hash aggregate with a
map-side partial step, so a client or endpoint that holds a large share of
the lines (a crawler) is pre-reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sentinela.functions.logs import LOG_FIELDS, after_size, event_time, parsed_line, reject_reason, utc_date
from sentinela.operators.guards import fail_unless
from sentinela.operators.ranking import top_k
from sentinela.session import fresh_folder
from sentinela.sources.tables import read_table, read_written, same_partitions
from sentinela.sources.text import read_numbered_lines


def with_parsed(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``_rec``: the parsed line (``valid`` plus the nine fields).

    The struct is produced by a one-element ``explode``: a filter on a
    generated column cannot be pushed below the generator, so each line is
    parsed exactly once, after any redistribution of the scan, instead of
    the optimizer inlining the regexes into an early filter and evaluating
    them again in the projection.
    """
    return lines.select("*", F.explode(F.array(parsed_line(F.col(value_col)))).alias("_rec"))


def parse_access_log(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """One typed record per valid line: ``keep`` columns, then the nine fields."""
    parsed = with_parsed(lines)
    return parsed.where(F.col("_rec.valid")).select(*keep, *[F.col("_rec." + f).alias(f) for f in LOG_FIELDS])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Input rows that break the grammar, unchanged."""
    return with_parsed(lines).where(~F.col("_rec.valid")).drop("_rec")


def validate_access_logs(lines: DataFrame, mode: str = "fail") -> DataFrame:
    """The grammar as a gate on raw lines.

    ``fail``: all rows, but the job fails on the first malformed line,
    quoting it; ``drop``: only the valid rows; ``rejects``: only the
    malformed rows.  The last two partition the input.
    """
    parsed = with_parsed(lines)
    valid = F.col("_rec.valid")
    if mode == "fail":
        out = fail_unless(parsed, valid, F.concat(F.lit("Malformed access-log line: "), F.col("value")))
    elif mode == "drop":
        out = parsed.where(valid)
    elif mode == "rejects":
        out = parsed.where(~valid)
    else:
        raise ValueError("mode must be 'fail', 'drop' or 'rejects'")
    return out.drop("_rec")


def size_stats(valid: DataFrame) -> list:
    """Integer average (sum div count), minimum and maximum of ``content_size``.

    The sum is taken as a 38-digit decimal so that it cannot overflow; the
    average is NULL when there are no rows.
    """
    size = F.col("content_size")
    # Integral division of the exact sum; sizes are digit runs, never negative,
    # so truncation is the floor.
    average = F.expr("sum(cast(content_size AS decimal(38,0))) div count(content_size)")
    return [
        average.cast("bigint").alias("avg_size"),
        F.min(size).alias("min_size"),
        F.max(size).alias("max_size"),
    ]


def content_size_report(lines: DataFrame) -> DataFrame:
    """The strict report: the job fails on the first malformed line, quoting
    it; otherwise one row with the integer average, minimum and maximum size.
    The guard sits in a filter, so it is evaluated even though only the size
    column is read afterwards."""
    parsed = with_parsed(lines)
    guarded = fail_unless(parsed, F.col("_rec.valid"), F.concat(F.lit("Malformed access-log line: "), F.col("value")))
    sized = guarded.select(F.col("_rec.content_size").alias("content_size"))
    return sized.agg(*size_stats(sized))


def content_size_summary(lines: DataFrame) -> DataFrame:
    """Tolerant statistics: valid and rejected row counts plus the size
    statistics over the valid rows, in one aggregation pass."""
    parsed = with_parsed(lines).select(
        F.col("_rec.valid").alias("valid"),
        F.when(F.col("_rec.valid"), F.col("_rec.content_size")).alias("content_size"),
    )
    return parsed.agg(
        F.count_if(F.col("valid")).alias("valid_lines"),
        F.count_if(~F.col("valid")).alias("rejected_lines"),
        *size_stats(parsed),
    )


def write_quarantine(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the rejected rows (``file``, ``line_no``, ``value``) as Parquet."""
    rejected_lines(lines).select("file", "line_no", "value").write.mode(mode).parquet(path)


def requests_by_status(valid: DataFrame) -> DataFrame:
    return valid.groupBy("response_code").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes")
    )


def top_endpoints(valid: DataFrame, k: int = 10) -> DataFrame:
    counts = valid.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))
    ranked = top_k(counts, k, [F.col("requests").desc(), F.col("endpoint").asc()])
    return ranked.select("rank", "endpoint", "requests")


def frequent_clients(valid: DataFrame, more_than: int = 10) -> DataFrame:
    counts = valid.groupBy("ip_address").agg(F.count(F.lit(1)).alias("requests"))
    return counts.where(F.col("requests") > more_than)


def endpoint_errors(valid: DataFrame) -> DataFrame:
    code = F.col("response_code")
    return (
        valid.withColumn("path", F.substring_index("endpoint", "?", 1))
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if((code >= 400) & (code <= 499)).alias("client_errors"),
            F.count_if((code >= 500) & (code <= 599)).alias("server_errors"),
        )
    )


def with_event_day(valid: DataFrame) -> DataFrame:
    """Adds the UTC instant and UTC day of each request's own timestamp, so
    late lines count on their event day whatever file holds them."""
    return valid.withColumn("event_time", event_time("date_time")).withColumn("day", utc_date("event_time"))


def daily_traffic(valid: DataFrame) -> DataFrame:
    dated = with_event_day(valid).where(F.col("day").isNotNull())
    return dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("content_size").alias("bytes"),
        F.count_distinct("ip_address").alias("clients"),
    )


def daily_clients_estimate(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per UTC day: constant
    memory per day and a mergeable partial state, whatever the traffic."""
    dated = with_event_day(valid).where(F.col("day").isNotNull())
    return dated.groupBy("day").agg(F.approx_count_distinct("ip_address", rsd).cast("double").alias("clients_estimate"))


def size_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile (rank error at most
    n / accuracy), from mergeable per-task sketches."""
    q = F.percentile_approx("content_size", [0.5, 0.9, 0.99], accuracy)
    return valid.agg(q.alias("_q")).select(
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def reject_reasons(lines: DataFrame) -> DataFrame:
    """``reason, lines``: rejected rows counted by the first grammar rule they
    break, to triage a quarantine.  Only rejected rows reach the reason
    checks."""
    rejected = with_parsed(lines).where(~F.col("_rec.valid")).select("value")
    return rejected.groupBy(reject_reason(F.col("value")).alias("reason")).agg(F.count(F.lit(1)).alias("lines"))


def lateness_by_written_day(parsed: DataFrame, day_pattern: str = "access-([0-9]{8})") -> DataFrame:
    """How late lines reach the files: per day written (taken from the file
    name by ``day_pattern``, ``yyyyMMdd``), the valid lines with a real
    timestamp, how many belong to an earlier UTC event day, and the largest
    gap in days.  The answer bounds the watermark delay of a log stream."""
    written = F.try_to_date(F.regexp_extract("file", day_pattern, 1), "yyyyMMdd")
    dated = with_event_day(parsed).where(F.col("day").isNotNull()).withColumn("written_date", written)
    late = F.datediff(F.col("written_date"), F.col("day"))
    return dated.groupBy("written_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late > 0).alias("late_lines"),
        F.greatest(F.max(late), F.lit(0)).alias("max_days_late"),
    )


REQUESTS = (
    "file string, line_no bigint, ip_address string, client_identd string, user_id string, date_time string, "
    "method string, endpoint string, protocol string, response_code int, content_size bigint, "
    "event_time timestamp, event_date date"
)

# Silence after which a client's next request starts a new visit.
VISIT_GAP_SECONDS = 1800


def client_visits(lines: DataFrame, gap: int = VISIT_GAP_SECONDS) -> DataFrame:
    """``ip_address, visit_start, visit_end, requests, bytes``: each client's
    requests, split where more than ``gap`` seconds pass between two of them.
    Lines equal in file and position count once.

    Requests within one slot of ``gap`` seconds always share a visit, so they
    are added up first.  Only one row per client and slot is then put in
    order, however many requests a busy client sends.
    """
    parsed = parse_access_log(lines).dropDuplicates(["file", "line_no"])
    timed = parsed.withColumn("_time", event_time("date_time")).where(F.col("_time").isNotNull())
    slots = timed.groupBy("ip_address", F.floor(F.unix_seconds("_time") / gap).alias("_slot")).agg(
        F.min("_time").alias("_from"), F.max("_time").alias("_to"), F.count(F.lit(1)).alias("_n"), F.sum("content_size").alias("_bytes")
    )
    in_order = Window.partitionBy("ip_address").orderBy("_slot")
    silence = F.unix_seconds("_from") - F.unix_seconds(F.lag("_to").over(in_order))
    starts = slots.withColumn("_new", F.coalesce(silence > gap, F.lit(True)).cast("int"))
    visits = starts.withColumn("_visit", F.sum("_new").over(in_order)).groupBy("ip_address", "_visit").agg(
        F.min("_from").alias("visit_start"),
        F.max("_to").alias("visit_end"),
        F.sum("_n").alias("requests"),
        F.sum("_bytes").alias("bytes"),
    )
    return visits.drop("_visit")


def next_pages(lines: DataFrame, gap: int = VISIT_GAP_SECONDS) -> DataFrame:
    """``path, next_path, steps, share``: what readers open after each page.

    A view is a successful GET of a page (a path that ends in ``/`` or ``.html``)
    by a client that is no robot, which says ``bot`` in its line's tail.  A step
    leads from one view of a client to its next, on another page and at most
    ``gap`` seconds later.  ``share`` is the pair's part of all steps from the
    page.  Lines equal in file and position count once.

    Only views within ``gap`` seconds can follow each other, so a client's views
    are put in order per slot of that length, each slot with the last view of
    the slot before it.  No task has to hold all views of a busy client.
    """
    parsed = with_parsed(lines.dropDuplicates(["file", "line_no"]))
    path = F.substring_index("_rec.endpoint", "?", 1)
    is_page = (F.col("_rec.method") == "GET") & (F.col("_rec.response_code") == 200) & (path.endswith("/") | path.endswith(".html"))
    pages = parsed.where(F.col("_rec.valid") & is_page & ~F.contains(F.lower(after_size("value")), F.lit("bot")))
    view = F.struct(F.unix_seconds(event_time("_rec.date_time")).alias("time"), "file", "line_no", path.alias("path"))
    views = pages.select(F.col("_rec.ip_address").alias("client"), view.alias("view")).where(F.col("view.time").isNotNull())
    slotted = views.withColumn("slot", F.floor(F.col("view.time") / gap))
    last = slotted.groupBy("client", "slot").agg(F.max("view").alias("view"))
    carried = last.select("client", "view", (F.col("slot") + 1).alias("slot"), F.lit(True).alias("carried"))
    both = slotted.withColumn("carried", F.lit(False)).unionByName(carried)
    before = F.lag("view").over(Window.partitionBy("client", "slot").orderBy("view"))
    pairs = both.withColumn("before", before).where(
        ~F.col("carried") & (F.col("view.time") - F.col("before.time") <= gap) & (F.col("view.path") != F.col("before.path")))
    steps = pairs.groupBy(F.col("before.path").alias("path"), F.col("view.path").alias("next_path")).agg(F.count(F.lit(1)).alias("steps"))
    totals = steps.groupBy("path").agg(F.sum("steps").alias("_all"))
    return steps.join(totals, "path").select("path", "next_path", "steps", (F.col("steps") / F.col("_all")).alias("share"))


def log_files_report(lines: DataFrame) -> DataFrame:
    """Per log file its lines, the malformed ones and the position of the first
    of them, and the integer average, minimum and maximum of the valid sizes."""
    parsed = with_parsed(lines)
    valid = F.col("_rec.valid")
    size = F.when(valid, F.col("_rec.content_size"))
    return parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~valid).alias("rejected_lines"),
        F.min(F.when(~valid, F.col("line_no"))).alias("first_rejected"),
        F.floor(F.try_divide(F.sum(size.cast("decimal(38,0)")), F.count(size))).cast("bigint").alias("avg_size"),
        F.min(size).alias("min_size"),
        F.max(size).alias("max_size"),
    )


def report_log_files(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """``log_files_report`` on the text files below ``folder``.  Malformed lines are
    stored at ``quarantine``, with their file and position."""
    lines = read_numbered_lines(spark, folder)
    write_quarantine(lines, quarantine)
    return log_files_report(lines)


def ingest_access_log(spark: SparkSession, lines: DataFrame, table: str, quarantine: str) -> None:
    """Merge log lines into a table of parsed requests partitioned by
    ``event_date``, once per (file, line_no).

    Repeated rows collapse to one, and a line already stored (same file and
    line number, from an earlier or overlapping run) is not appended again:
    the new rows are anti-joined with the stored keys of the event dates that
    they have; other partitions are not read.  Invalid lines, which have no
    date of their own, go to a quarantine table partitioned by ``written_day``,
    the first eight digits in the file's name, and are merged in the same way.
    """
    once = lines.dropDuplicates(["file", "line_no"])
    # The batch of lines being ingested is parsed once and feeds both writes.
    parsed = with_parsed(once).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = parsed.where(F.col("_rec.valid")).select(
            "file", "line_no", *[F.col("_rec." + f).alias(f) for f in LOG_FIELDS]
        )
        records = valid.withColumn("event_time", event_time("date_time")).withColumn(
            "event_date", utc_date("event_time")
        )
        stored = same_partitions(read_written(spark, table, records.schema), records, "event_date").select(
            "file", "line_no", "event_date"
        )
        fresh = records.join(
            stored,
            (records["file"] == stored["file"])
            & (records["line_no"] == stored["line_no"])
            & records["event_date"].eqNullSafe(stored["event_date"]),
            "left_anti",
        )
        fresh.write.mode("append").partitionBy("event_date").parquet(table)

        written = F.regexp_extract("file", "[0-9]{8}", 0)
        bad = parsed.where(~F.col("_rec.valid")).select("file", "line_no", "value", F.nullif(written, F.lit("")).alias("written_day"))
        stored_bad = same_partitions(read_written(spark, quarantine, bad.schema), bad, "written_day").select("file", "line_no")
        new = bad.join(stored_bad, ["file", "line_no"], "left_anti")
        new.write.mode("append").partitionBy("written_day").parquet(quarantine)
    finally:
        parsed.unpersist()


# ---------------------------------------------------------------------------
# Jobs over a folder of stored tables.


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_lines")


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return parse_access_log(_lines(spark, root))


def access_log_parse(spark: SparkSession, root: str) -> DataFrame:
    return _valid(spark, root)


def access_log_rejects(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Write the rejected rows to a quarantine table and return that table."""
    path = quarantine or fresh_folder(spark, "access_log_quarantine")
    write_quarantine(_lines(spark, root), path)
    return spark.read.parquet(path)


def access_log_report(spark: SparkSession, root: str) -> DataFrame:
    return content_size_report(_lines(spark, root))


def access_log_content_stats(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine the rejected rows, then summarize sizes over the valid ones."""
    lines = _lines(spark, root)
    write_quarantine(lines, quarantine or fresh_folder(spark, "access_log_quarantine"))
    return content_size_summary(lines)


def access_log_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return requests_by_status(_valid(spark, root))


def access_log_top_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return top_endpoints(_valid(spark, root))


def access_log_frequent_clients(spark: SparkSession, root: str) -> DataFrame:
    return frequent_clients(_valid(spark, root))


def access_log_endpoint_errors(spark: SparkSession, root: str) -> DataFrame:
    return endpoint_errors(_valid(spark, root))


def access_log_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    return daily_traffic(_valid(spark, root))


def access_log_distinct_clients_approx(spark: SparkSession, root: str) -> DataFrame:
    return daily_clients_estimate(_valid(spark, root))


def access_log_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return size_quantiles(_valid(spark, root))


def access_log_reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    return reject_reasons(_lines(spark, root))


def access_log_lateness(spark: SparkSession, root: str) -> DataFrame:
    return lateness_by_written_day(_valid(spark, root))


def access_log_ingest(
    spark: SparkSession, root: str, table: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Merge the stored lines into a day-partitioned request table and
    return the table."""
    target = table or fresh_folder(spark, "access_log_requests")
    rejects = quarantine or fresh_folder(spark, "access_log_ingest_quarantine")
    ingest_access_log(spark, _lines(spark, root), target, rejects)
    return read_written(spark, target, REQUESTS)


def access_log_visits(spark: SparkSession, root: str) -> DataFrame:
    return client_visits(_lines(spark, root))


def access_log_next_pages(spark: SparkSession, root: str) -> DataFrame:
    return next_pages(_lines(spark, root))


# ---------------------------------------------------------------------------
# Expected results in DuckDB SQL over the stored tables, used by the tests.

_P = (
    "^([^ \\t\\n\\r\\f\\x0B]+) ([^ \\t\\n\\r\\f\\x0B]+) ([^ \\t\\n\\r\\f\\x0B]+) "
    "\\[([A-Za-z0-9_:/]+[ \\t\\n\\r\\f\\x0B][+\\-][0-9]{4})\\] "
    '"([^ \\t\\n\\r\\f\\x0B]+) ([^ \\t\\n\\r\\f\\x0B]+) ([^ \\t\\n\\r\\f\\x0B]+)" '
    "([0-9]{3}) ([0-9]+)"
)

# Every access_lines row with its validity flag and parsed fields.
_PARSED_ACCESS_LINES_SQL = f"""
WITH x AS (
  SELECT file, line_no, value, regexp_matches(value, '{_P}') AS ok,
         regexp_extract(value, '{_P}', 1) AS ip_address,
         regexp_extract(value, '{_P}', 2) AS client_identd,
         regexp_extract(value, '{_P}', 3) AS user_id,
         regexp_extract(value, '{_P}', 4) AS date_time,
         regexp_extract(value, '{_P}', 5) AS method,
         regexp_extract(value, '{_P}', 6) AS endpoint,
         regexp_extract(value, '{_P}', 7) AS protocol,
         TRY_CAST(regexp_extract(value, '{_P}', 8) AS INTEGER) AS response_code,
         TRY_CAST(regexp_extract(value, '{_P}', 9) AS BIGINT) AS content_size
  FROM access_lines
), lines AS (
  SELECT * EXCLUDE (ok), (ok AND content_size IS NOT NULL) AS valid,
         CAST(timezone('UTC', try_strptime(regexp_replace(date_time, '[ \\t\\n\\r\\f\\x0B]', ' '),
                                           '%d/%b/%Y:%H:%M:%S %z')) AS DATE) AS day
  FROM x
), valid AS (SELECT * FROM lines WHERE valid)
"""


def _over_parsed(body: str) -> str:
    return _PARSED_ACCESS_LINES_SQL + body


ACCESS_LOG_PARSE_SQL = _over_parsed(
    "SELECT file, line_no, ip_address, client_identd, user_id, date_time, method, endpoint, protocol, "
    "response_code, content_size FROM valid"
)
ACCESS_LOG_REJECTS_SQL = _over_parsed("SELECT file, line_no, value FROM lines WHERE NOT valid")
ACCESS_LOG_CONTENT_STATS_SQL = _over_parsed(
    "SELECT count(*) FILTER (WHERE valid) AS valid_lines, count(*) FILTER (WHERE NOT valid) AS rejected_lines, "
    "CAST(sum(content_size) // count(content_size) AS BIGINT) AS avg_size, "
    "min(content_size) AS min_size, max(content_size) AS max_size FROM lines"
)
ACCESS_LOG_STATUS_COUNTS_SQL = _over_parsed(
    "SELECT response_code, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes FROM valid GROUP BY 1"
)
ACCESS_LOG_TOP_ENDPOINTS_SQL = _over_parsed(
    "SELECT CAST(row_number() OVER (ORDER BY requests DESC, endpoint) AS INTEGER) AS rank, endpoint, requests "
    "FROM (SELECT endpoint, count(*) AS requests FROM valid GROUP BY 1) ORDER BY requests DESC, endpoint LIMIT 10"
)
ACCESS_LOG_FREQUENT_CLIENTS_SQL = _over_parsed(
    "SELECT ip_address, count(*) AS requests FROM valid GROUP BY 1 HAVING count(*) > 10"
)
ACCESS_LOG_ENDPOINT_ERRORS_SQL = _over_parsed(
    "SELECT split_part(endpoint, '?', 1) AS path, count(*) AS requests, "
    "count(*) FILTER (WHERE response_code BETWEEN 400 AND 499) AS client_errors, "
    "count(*) FILTER (WHERE response_code BETWEEN 500 AND 599) AS server_errors FROM valid GROUP BY 1"
)
ACCESS_LOG_DAILY_TRAFFIC_SQL = _over_parsed(
    "SELECT day, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes, "
    "count(DISTINCT ip_address) AS clients FROM valid WHERE day IS NOT NULL GROUP BY 1"
)

ACCESS_LOG_INGEST_SQL = _over_parsed(
    """SELECT DISTINCT file, line_no, ip_address, client_identd, user_id, date_time, method, endpoint, protocol,
       response_code, content_size,
       timezone('UTC', try_strptime(regexp_replace(date_time, '[ \\t\\n\\r\\f\\x0B]', ' '), '%d/%b/%Y:%H:%M:%S %z'))
         AS event_time,
       day AS event_date
FROM valid"""
)

_NB_SQL = "[^ \\t\\n\\r\\f\\x0B]+"
_TS_SQL = "\\[[A-Za-z0-9_:/]+[ \\t\\n\\r\\f\\x0B][+\\-][0-9]{4}\\] "
_REQ_SQL = f'"{_NB_SQL} {_NB_SQL} {_NB_SQL}" '

ACCESS_LOG_REJECT_REASONS_SQL = _over_parsed(
    f"""SELECT CASE
  WHEN value = '' THEN 'empty'
  WHEN NOT regexp_matches(value, '^[^ \\t\\n\\r\\f\\x0B]') THEN 'leading_whitespace'
  WHEN NOT regexp_matches(value, '^{_NB_SQL} {_NB_SQL} {_NB_SQL} ') THEN 'fields'
  WHEN NOT regexp_matches(value, '^{_NB_SQL} {_NB_SQL} {_NB_SQL} {_TS_SQL}') THEN 'timestamp'
  WHEN NOT regexp_matches(value, '^{_NB_SQL} {_NB_SQL} {_NB_SQL} {_TS_SQL}{_REQ_SQL}') THEN 'request'
  WHEN NOT regexp_matches(value, '^{_NB_SQL} {_NB_SQL} {_NB_SQL} {_TS_SQL}{_REQ_SQL}[0-9]{{3}} ') THEN 'status'
  WHEN NOT regexp_matches(value, '{_P}') THEN 'size'
  ELSE 'size_overflow' END AS reason, count(*) AS lines
FROM lines WHERE NOT valid GROUP BY 1"""
)

ACCESS_LOG_LATENESS_SQL = _over_parsed(
    """SELECT CAST(try_strptime(regexp_extract(file, 'access-([0-9]{8})', 1), '%Y%m%d') AS DATE) AS written_date,
       count(*) AS lines,
       count(*) FILTER (WHERE date_diff('day', day, CAST(try_strptime(regexp_extract(file, 'access-([0-9]{8})', 1), '%Y%m%d') AS DATE)) > 0) AS late_lines,
       greatest(max(date_diff('day', day, CAST(try_strptime(regexp_extract(file, 'access-([0-9]{8})', 1), '%Y%m%d') AS DATE))), 0) AS max_days_late
FROM valid WHERE day IS NOT NULL GROUP BY 1"""
)

ACCESS_LOG_VISITS_SQL = f"""
WITH valid AS ({ACCESS_LOG_PARSE_SQL}),
timed AS (
  SELECT DISTINCT ON (file, line_no) ip_address, content_size,
         try_strptime(date_time, '%d/%b/%Y:%H:%M:%S %z') AS t
  FROM valid
),
gaps AS (
  SELECT *, coalesce(epoch(t) - epoch(lag(t) OVER (PARTITION BY ip_address ORDER BY t)) > 1800, true) AS new
  FROM timed WHERE t IS NOT NULL
),
numbered AS (
  SELECT *, sum(CAST(new AS INT)) OVER (PARTITION BY ip_address ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM gaps
)
SELECT ip_address, min(t) AS visit_start, max(t) AS visit_end, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes
FROM numbered GROUP BY ip_address, visit
"""

ACCESS_LOG_NEXT_PAGES_SQL = _over_parsed(
    f""", views AS (
  SELECT DISTINCT ON (file, line_no) file, line_no, ip_address AS client, split_part(endpoint, '?', 1) AS path,
         epoch(try_strptime(regexp_replace(date_time, '[ \\t\\n\\r\\f\\x0B]', ' '), '%d/%b/%Y:%H:%M:%S %z')) AS t
  FROM valid
  WHERE method = 'GET' AND response_code = 200 AND regexp_matches(split_part(endpoint, '?', 1), '(/|\\.html)$')
    AND NOT contains(lower(regexp_replace(value, '{_P}', '')), 'bot')
),
pairs AS (
  SELECT path AS next_path, t, lag(path) OVER w AS path, lag(t) OVER w AS before
  FROM views WHERE t IS NOT NULL WINDOW w AS (PARTITION BY client ORDER BY t, file, line_no)
),
steps AS (SELECT path, next_path, count(*) AS steps FROM pairs WHERE t - before <= 1800 AND path <> next_path GROUP BY ALL)
SELECT path, next_path, steps, steps / sum(steps) OVER (PARTITION BY path) AS share FROM steps"""
)
