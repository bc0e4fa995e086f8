import pytest

from sentinela.plans import reports
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (reports.clipping_sentiment_summary_job, reports.CLIPPING_SENTIMENT_SUMMARY_SQL),
    (reports.category_sentiment_job, reports.CATEGORY_SENTIMENT_SQL),
    (reports.daily_valence_trend_job, reports.DAILY_VALENCE_TREND_SQL),
    (reports.outlet_sentiment_job, reports.OUTLET_SENTIMENT_SQL),
    (reports.scored_tokens_job, reports.SCORED_TOKENS_SQL),
    (reports.valence_word_counts_job, reports.VALENCE_WORD_COUNTS_SQL),
    (reports.valence_vocabulary_job, reports.VALENCE_VOCABULARY_SQL),
    (reports.least_frequent_valence_words_job, reports.LEAST_FREQUENT_VALENCE_WORDS_SQL),
    (reports.matched_word_counts_job, reports.MATCHED_WORD_COUNTS_SQL),
    (reports.top_matched_words_job, reports.TOP_MATCHED_WORDS_SQL),
    (reports.lexicon_coverage_job, reports.LEXICON_COVERAGE_SQL),
    (reports.unmatched_token_counts_job, reports.UNMATCHED_TOKEN_COUNTS_SQL),
    (reports.word_frequencies_job, reports.WORD_FREQUENCIES_SQL),
    (reports.top_words_per_category_job, reports.TOP_WORDS_PER_CATEGORY_SQL),
    (reports.lexicon_key_conflicts_job, reports.LEXICON_KEY_CONFLICTS_SQL),
    (reports.lexicon_label_agreement_job, reports.LEXICON_LABEL_AGREEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), sql, odd_root)


def test_vocabulary_estimate_within_two_percent(spark, mid_root):
    exact = duck_rows(
        "SELECT count(DISTINCT lower(w)) FROM (SELECT unnest(regexp_extract_all(text, '[a-zA-Z'']+', 0)) AS w FROM clippings)",
        mid_root,
    )[0][0]
    est = reports.vocabulary_size_approx_job(spark, mid_root).collect()[0][0]
    assert abs(est - exact) <= 0.02 * exact


def test_frequent_words_hold_every_heavy_word(spark, mid_root):
    counts = {r[0]: r[1] for r in duck_rows(reports.WORD_FREQUENCIES_SQL, mid_root)}
    total = sum(counts.values())
    got = {r.word: r.n_estimate for r in reports.frequent_words_approx_job(spark, mid_root).collect()}
    for w, n in counts.items():
        if n >= 0.005 * total:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= 0.004 * total
        assert abs(est - counts[w]) <= 0.01 * counts[w]


def test_top_k_per_group_survives_a_hot_group(spark):
    from pyspark.sql import functions as F

    from sentinela.operators.ranking import top_k_per_group

    # One group holds most rows; the salted ranking must still be exact.
    rows = [("hot", f"w{i:04d}", i % 37) for i in range(3000)] + [("cold", f"w{i}", i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, word string, n long")
    got = top_k_per_group(df, ["g"], 10, [F.col("n").desc(), F.col("word").asc()], split_by=["word"])
    got = sorted((r.g, r.rank, r.word, r.n) for r in got.collect())
    expected = []
    for g in ("cold", "hot"):
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:10]
        expected += [(g, i + 1, w, n) for i, (_, w, n) in enumerate(members)]
    assert got == sorted(expected)
