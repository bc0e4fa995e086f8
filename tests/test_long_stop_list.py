import shutil

import pytest

from sentinela.operators import lookup
from sentinela.plans import annotation, features, models, reports, tokens
from sentinela.streaming import feed
from tests.oracle import assert_same_rows

JOBS = [
    (annotation.text_annotation, annotation.TEXT_ANNOTATION_SQL),
    (tokens.remove_stop_words, tokens.REMOVE_STOP_WORDS_SQL),
    (features.clipping_keywords_job, features.CLIPPING_KEYWORDS_SQL),
    (reports.category_sentiment_job, reports.CATEGORY_SENTIMENT_SQL),
    (reports.scored_tokens_job, reports.SCORED_TOKENS_SQL),
    (reports.valence_vocabulary_job, reports.VALENCE_VOCABULARY_SQL),
    (reports.word_frequencies_job, reports.WORD_FREQUENCIES_SQL),
    (reports.trending_words_job, reports.TRENDING_WORDS_SQL),
    (reports.top_words_per_category_job, reports.TOP_WORDS_PER_CATEGORY_SQL),
    (reports.lexicon_label_agreement_job, reports.LEXICON_LABEL_AGREEMENT_SQL),
    (feed.feed_stream_word_counts, feed.FEED_STREAM_WORD_COUNTS_SQL),
    (models.token_cleaning_model, models.TOKEN_CLEANING_MODEL_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_list_kept_as_a_table_drops_the_same_words(spark, odd_root, monkeypatch, job, sql):
    monkeypatch.setattr(lookup, "WORD_LIST_MAX", 10)
    assert_same_rows(job(spark, odd_root), sql, odd_root)


def test_a_cleaning_model_works_with_100001_stop_words_and_where_it_is_moved(spark, scratch_dir):
    # Made-up sentences and stop words.
    rows = [(1, "Casa AZUL word7 casa it's", {"a": 1}), (1, "Casa AZUL word7 casa it's", {"a": 1}), (2, None, None), (3, "azul", {}), (4, "", {})]
    sentences = spark.createDataFrame(rows, "id long, text string, more map<string,int>")
    listed = spark.range(100_000).selectExpr("translate(concat('word', id), '0123456789', 'abcdefghij') AS value").union(spark.createDataFrame([("AZUL",)], "value string"))
    stops = annotation.load_stop_words(listed)
    assert not isinstance(stops, list)
    models.save_token_cleaning(sentences, "text", stops, f"{scratch_dir}/model")
    shutil.copytree(f"{scratch_dir}/model", f"{scratch_dir}/copy")
    cleaned = models.load_token_cleaning(f"{scratch_dir}/copy").transform(sentences)
    assert cleaned.columns == ["id", "text", "more", "_text", "words", "filtered"]
    assert sorted((r.id, r.more, r.filtered) for r in cleaned.where("more IS NOT NULL").collect()) == [
        (1, {"a": 1}, ["Casa", "word", "casa", "it's"]), (1, {"a": 1}, ["Casa", "word", "casa", "it's"]), (3, {}, []), (4, {}, [])]
    assert [r.filtered for r in cleaned.where("id = 2").collect()] == [[]]
