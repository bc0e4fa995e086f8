import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sentinela.plans import logs
from tests.oracle import assert_same_rows, duck_rows

# Made-up log lines for the grammar cases: four valid, then malformed ones.
EDGE_LINES = [
    '192.0.2.1 - ana [05/Mar/2024:10:00:00 -0300] "GET /a?x=1 HTTP/1.1" 200 100',
    '192.0.2.2 - - [05/Mar/2024:10:00:01 +0000] "POST /b HTTP/1.0" 404 201 "-" "agent/1.0"',
    'host.example - - [05/Mar/2024:10:00:02 +0000] "HEAD / HTTP/1.1" 204 0',
    '192.0.2.4 - - [05/Mar/2024:10:00:03 +0000] "GET /c HTTP/1.1" 200 10ab',
    '192.0.2.5 - - [05/Mar/2024:10:00:04 +0000] "GET /d HTTP/1.1" 304 -',
    '192.0.2.6 - - [05/Mar/2024:10:00:05 +0000] "GET /e" 200 7',
    '192.0.2.7 - - [05/Mar/2024:10:00:06] "GET /f HTTP/1.1" 200 7',
    '192.0.2.8 - - [05/Mar/2024:10:00:07 +0000] "GET /g HTTP/1.1" 200 99999999999999999999',
    '',
    '\t192.0.2.9 - - [05/Mar/2024:10:00:07 +0000] "GET /g HTTP/1.1" 200 5',
    '192.0.2.9  - - [05/Mar/2024:10:00:07 +0000] "GET /g HTTP/1.1" 200 5',
    '192.0.2.10 - - [05/Mar/2024:10:00:07\t+0000] "GET /h HTTP/1.1" 200 9223372036854775807',
    '192.0.2.11 - - [05/Mar/2024:10:00:07 +0000] "GET /h HTTP/1.1" 200 9223372036854775808',
]


def _edge(spark, lines=EDGE_LINES):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(lines)], "file string, line_no bigint, value string")


def test_grammar_edge_cases(spark):
    parsed = logs.parse_access_log(_edge(spark)).orderBy("line_no").collect()
    assert [r.line_no for r in parsed] == [1, 2, 3, 4, 12]
    assert parsed[0].date_time == "05/Mar/2024:10:00:00 -0300" and parsed[0].endpoint == "/a?x=1"
    assert parsed[3].content_size == 10
    assert parsed[4].date_time == "05/Mar/2024:10:00:07\t+0000"
    assert parsed[4].content_size == 9223372036854775807
    stats = logs.content_size_report(_edge(spark, EDGE_LINES[:4])).collect()[0]
    assert (stats.avg_size, stats.min_size, stats.max_size) == (77, 0, 201)


def test_report_fails_on_malformed_line_and_quotes_it(spark):
    with pytest.raises(Exception, match="Malformed access-log line: 192.0.2.5"):
        logs.content_size_report(_edge(spark, EDGE_LINES[:5])).collect()


def test_report_on_empty_input_is_one_null_row(spark):
    row = logs.content_size_report(_edge(spark, [])).collect()
    assert len(row) == 1 and row[0].avg_size is None and row[0].max_size is None


def test_rejects_and_valid_partition_the_input(spark, odd_root):
    lines = logs._lines(spark, odd_root)
    n_valid = logs.parse_access_log(lines).count()
    n_bad = logs.rejected_lines(lines).count()
    assert n_valid + n_bad == lines.count()


@pytest.mark.parametrize(
    "job,sql",
    [
        (logs.access_log_parse, logs.ACCESS_LOG_PARSE_SQL),
        (logs.access_log_status_counts, logs.ACCESS_LOG_STATUS_COUNTS_SQL),
        (logs.access_log_frequent_clients, logs.ACCESS_LOG_FREQUENT_CLIENTS_SQL),
        (logs.access_log_endpoint_errors, logs.ACCESS_LOG_ENDPOINT_ERRORS_SQL),
        (logs.access_log_daily_traffic, logs.ACCESS_LOG_DAILY_TRAFFIC_SQL),
        (logs.access_log_top_endpoints, logs.ACCESS_LOG_TOP_ENDPOINTS_SQL),
    ],
)
def test_log_jobs_match_sql(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), sql, odd_root)


def test_quarantining_jobs_match_sql(spark, odd_root, scratch_dir):
    rejects = logs.access_log_rejects(spark, odd_root, quarantine=scratch_dir + "/q1")
    assert_same_rows(rejects, logs.ACCESS_LOG_REJECTS_SQL, odd_root)
    stats = logs.access_log_content_stats(spark, odd_root, quarantine=scratch_dir + "/q2")
    assert_same_rows(stats, logs.ACCESS_LOG_CONTENT_STATS_SQL, odd_root)
    assert spark.read.parquet(scratch_dir + "/q2").count() == stats.collect()[0].rejected_lines


def test_approximate_log_jobs_are_within_bounds(spark, mid_root):
    exact = {r[0]: r[3] for r in duck_rows(logs.ACCESS_LOG_DAILY_TRAFFIC_SQL, mid_root)}
    approx = {r.day: r.clients_estimate for r in logs.access_log_distinct_clients_approx(spark, mid_root).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    sizes = sorted(r[0] for r in duck_rows("SELECT content_size FROM (" + logs.ACCESS_LOG_PARSE_SQL + ")", mid_root))
    n = len(sizes)
    q = logs.access_log_size_quantiles(spark, mid_root).collect()[0]
    import math

    for value, frac in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        target = math.ceil(frac * n)
        ranks = [i + 1 for i, s in enumerate(sizes) if s == value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_ingest_is_idempotent(spark, odd_root, scratch_dir):
    table, quarantine = scratch_dir + "/requests", scratch_dir + "/quarantine"
    first = logs.access_log_ingest(spark, odd_root, table=table, quarantine=quarantine)
    n1 = first.count()
    keys = first.select("file", "line_no").distinct().count()
    assert n1 == keys
    again = logs.access_log_ingest(spark, odd_root, table=table, quarantine=quarantine)
    assert again.count() == n1
    assert spark.read.parquet(quarantine).count() == spark.read.parquet(quarantine).select("file", "line_no").distinct().count()
    assert_same_rows(again, logs.ACCESS_LOG_INGEST_SQL, odd_root)


def test_validate_modes_partition_the_input(spark):
    lines = _edge(spark)
    kept = {r.line_no for r in logs.validate_access_logs(lines, "drop").collect()}
    rejected = {r.line_no for r in logs.validate_access_logs(lines, "rejects").collect()}
    assert kept == {1, 2, 3, 4, 12} and kept | rejected == set(range(1, len(EDGE_LINES) + 1)) and not kept & rejected
    with pytest.raises(Exception, match="Malformed access-log line"):
        logs.validate_access_logs(lines, "fail").collect()


def test_reject_reasons_of_edge_lines(spark):
    got = {r.reason: r.lines for r in logs.reject_reasons(_edge(spark)).collect()}
    assert got == {
        "size": 1,  # size '-'
        "request": 1,  # request of two parts
        "timestamp": 1,  # no offset
        "size_overflow": 2,  # 20 digits, and 2^63
        "empty": 1,
        "leading_whitespace": 1,
        "fields": 1,  # doubled space
    }


@pytest.mark.parametrize(
    "job,sql",
    [
        (logs.access_log_reject_reasons, logs.ACCESS_LOG_REJECT_REASONS_SQL),
        (logs.access_log_lateness, logs.ACCESS_LOG_LATENESS_SQL),
    ],
)
def test_triage_jobs_match_sql(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), sql, odd_root)


# Generated lines: a well-formed line from random parts, then optionally
# perturbed (made-up values, not real traffic).
_FIELD = st.text(alphabet=st.sampled_from(list("abz09.-:/_\"[]")), min_size=1, max_size=6)
_PERTURB = st.sampled_from(["none", "size_dash", "no_offset", "two_part", "double_space", "tab", "big", "tail", "cut"])


@st.composite
def _log_line(draw):
    ip, ident, user = draw(_FIELD), draw(_FIELD), draw(_FIELD)
    method, endpoint, proto = draw(_FIELD), draw(_FIELD), draw(_FIELD)
    status = draw(st.integers(100, 999))
    size = draw(st.integers(0, 10**12))
    ts = "05/Mar/2024:10:00:00 " + draw(st.sampled_from(["+0000", "-0300", "+12"]))
    line = f'{ip} {ident} {user} [{ts}] "{method} {endpoint} {proto}" {status} {size}'
    kind = draw(_PERTURB)
    if kind == "size_dash":
        line = line.rsplit(" ", 1)[0] + " -"
    elif kind == "no_offset":
        line = line.replace(ts, "05/Mar/2024:10:00:00")
    elif kind == "two_part":
        line = line.replace(f" {proto}\"", "\"")
    elif kind == "double_space":
        line = line.replace(" ", "  ", 1)
    elif kind == "tab":
        line = "\t" + line
    elif kind == "big":
        line = line.rsplit(" ", 1)[0] + " 99999999999999999999"
    elif kind == "tail":
        line = line + draw(st.sampled_from(["kb", ' "-" "agent"', "\t\n"]))
    elif kind == "cut":
        line = line[: draw(st.integers(0, max(0, len(line) - 1)))]
    return line


@settings(max_examples=30, deadline=None)
@given(st.lists(_log_line(), min_size=1, max_size=30))
def test_parser_equals_python_regex(spark, lines):
    import re

    from sentinela.functions.logs import LOG_PATTERN

    pattern = re.compile(LOG_PATTERN.replace("\\x0B", "\\x0b"))
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file string, line_no bigint, value string")
    got = {r.line_no: r for r in logs.parse_access_log(df).collect()}
    for i, v in enumerate(lines):
        m = pattern.match(v)
        ok = m is not None and int(m.group(9)) <= 9223372036854775807
        assert (i in got) == ok, v
        if ok:
            r = got[i]
            assert (r.ip_address, r.client_identd, r.user_id, r.date_time, r.method, r.endpoint, r.protocol) == m.groups()[:7]
            assert (r.response_code, r.content_size) == (int(m.group(8)), int(m.group(9)))


def test_ingest_overlapping_runs_add_each_line_once(spark, odd_root, scratch_dir):
    from pyspark.sql import functions as F

    table, quarantine = scratch_dir + "/requests", scratch_dir + "/quarantine"
    lines = logs._lines(spark, odd_root)
    files = sorted(r.file for r in lines.select("file").distinct().collect())
    first = lines.where(F.col("file").isin(files[: len(files) // 2 + 1]))
    logs.ingest_access_log(spark, first, table, quarantine)
    logs.ingest_access_log(spark, lines, table, quarantine)
    stored = spark.read.parquet(table)
    assert stored.count() == stored.select("file", "line_no").distinct().count()
    assert_same_rows(stored.select("file", "line_no", *logs.LOG_FIELDS, "event_time", "event_date"), logs.ACCESS_LOG_INGEST_SQL, odd_root)
