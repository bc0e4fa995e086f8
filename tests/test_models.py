import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from sentinela.plans import models
from sentinela.plans.annotation import load_stop_words
from sentinela.sources.tables import read_table


def test_token_cleaning_unit_round_trips(spark, odd_root, scratch_dir):
    sentences = read_table(spark, odd_root, "labelled_sentences")
    stops = load_stop_words(read_table(spark, odd_root, "stop_words"))
    fitted = models.token_cleaning_pipeline("sentence", stops).fit(sentences)
    before = sorted(map(tuple, fitted.transform(sentences).select("sentence_id", "filtered").collect()), key=repr)
    after = sorted(map(tuple, models.token_cleaning_model(spark, odd_root, model_path=scratch_dir + "/m").collect()), key=repr)
    assert before == after
    from tests.oracle import assert_same_rows

    assert_same_rows(models.token_cleaning_model(spark, odd_root, model_path=scratch_dir + "/m2"), models.TOKEN_CLEANING_MODEL_SQL, odd_root)


def test_token_cleaning_examples(spark):
    df = spark.createDataFrame([(1, "Nao sol sol NAO Mar d'agua R2D2"), (2, None)], "sentence_id long, sentence string")
    out = models.token_cleaning_pipeline("sentence", ["nao"]).fit(df).transform(df).orderBy("sentence_id").collect()
    assert out[0].filtered == ["sol", "sol", "Mar", "d'agua"]
    assert out[1].filtered == []


def test_classifier_saves_reloads_and_beats_chance(spark, mid_root, scratch_dir):
    work = scratch_dir + "/clf"
    scored = models.sentence_label_classifier(spark, mid_root, work=work)
    rows = scored.collect()
    sentences = read_table(spark, mid_root, "labelled_sentences")
    assert len(rows) == sentences.where(F.col("sentence").isNotNull()).count()
    assert all(0.0 <= r.probability <= 1.0 and r.prediction == (1 if r.probability > 0.5 else 0) for r in rows)
    train, held = models.split_for_training(sentences)
    in_memory = models.classifier_pipeline().fit(train)
    reloaded = PipelineModel.load(work + "/model")
    a = sorted(map(tuple, models.score_sentences(in_memory, held).collect()))
    b = sorted(map(tuple, models.score_sentences(reloaded, held).collect()))
    assert [r[2] for r in a] == [r[2] for r in b]
    metrics = spark.read.parquet(work + "/evaluation").collect()[0]
    assert metrics.eval_rows == held.count()
    assert metrics.accuracy > 0.65


def test_topics_of_notes_follow_their_desks(spark, mid_root, odd_root, scratch_dir):
    topics = models.wire_note_topics(spark, mid_root, model_path=scratch_dir + "/topics").cache()
    notes = read_table(spark, mid_root, "wire_notes").where("body IS NOT NULL")
    assert topics.count() == notes.count()
    assert topics.where("topic NOT BETWEEN 0 AND 19 OR share NOT BETWEEN 0 AND 1").isEmpty()
    desks = notes.where("desk IS NOT NULL").select("note_id", "desk").distinct()
    pairs = topics.distinct().join(desks, "note_id").groupBy("topic", "desk").count().toPandas()
    assert pairs.groupby("topic")["count"].max().sum() >= 0.6 * pairs["count"].sum()
    assert models.wire_note_topics(spark, odd_root).count() == read_table(spark, odd_root, "wire_notes").where("body IS NOT NULL").count()


def test_embeddings_place_interchangeable_words_together(spark, scratch_dir):
    import random

    rng = random.Random(7)
    # A made-up corpus: 'sol' and 'lua' share every context, 'mar' never does.
    rows = []
    for i in range(400):
        a = rng.choice(["sol", "lua"])
        rows.append((f"o {a} brilha forte sobre a cidade calma hoje",))
        rows.append(("o mar bate nas pedras frias do porto velho",))
    df = spark.createDataFrame(rows, "text string")
    vec = {r.word: r.vector for r in models.context_vectors(models.embedding_tokens(df)).collect()}
    import numpy as np

    cos = lambda x, y: float(np.dot(x, y) / (np.linalg.norm(x) * np.linalg.norm(y)))
    assert cos(vec["sol"], vec["lua"]) > cos(vec["sol"], vec["mar"])


def test_context_sums_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(models, "TOKENS_AT_ONCE", 6)
    # Made-up token lists: repeats, a word alone, an empty and a missing list.
    lists = [["a", "b", "a", "c", "d", "e", "f"], ["z"], [], None, ["b", "a"], ["a"]]
    df = spark.createDataFrame([(x,) for x in lists], "tokens array<string>").coalesce(1)
    h = {r.w: r.h for r in spark.createDataFrame([(w,) for w in "abcdefz"], "w string").selectExpr("w", "xxhash64(w) h").collect()}
    expected = {("z", None): (0, 0), ("a", None): (0, 0)}
    for x in lists:
        for i, word in enumerate(x or []):
            for other in x[max(i - 4, 0) : i] + x[i + 1 : i + 5]:
                s, n = expected.get((word, h[other] % 10), (0, 0))
                expected[word, h[other] % 10] = (s + (-1 if (h[other] >> 32) % 2 else 1), n + 1)
    rows = models.context_sums(df, 10, 4).groupBy("word", "place").sum("s", "n").collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in rows} == expected


def test_neighbours_are_summed_once_for_both_totals(spark):
    df = spark.createDataFrame([(["a", "b", "c"],)], "tokens array<string>")
    vectors = models.context_vectors(df)
    assert vectors.count() == 3
    vectors.collect()
    assert "ReusedExchange" in vectors._jdf.queryExecution().executedPlan().toString()


def test_every_word_has_a_vector(spark, small_root):
    vectors = {r.word: r.vector for r in models.word_embeddings(spark, small_root).collect()}
    tokens = models.embedding_tokens(spark.read.parquet(f"{small_root}/clippings.parquet"))
    assert set(vectors) == {w for r in tokens.collect() for w in r.tokens or []}
    assert all(len(v) == 100 for v in vectors.values())


def test_lexicon_expansion_borrows_from_variants_and_stems(spark):
    polarity = spark.createDataFrame(
        [("governo", 0.2, 0.8), ("governa", 0.4, 0.6), ("crise", 0.9, 0.1)],
        "word string, negative float, positive float",
    )
    # Made-up clippings with a capitalized variant, a plural, an accented form
    # (whose letter token is 'govern') and an unrelated word.
    clippings = spark.createDataFrame([("Governo governós crises xyzzy",)], "text string")
    out = {r.word: r for r in models.expand_polarity_lexicon(clippings, polarity, []).collect()}
    assert out["governo"].origin == "lexicon"
    assert out["Governo"].origin == "variant" and out["Governo"].negative == pytest.approx(0.2)
    assert out["crises"].origin == "stem" and out["crises"].negative == pytest.approx(0.9)
    assert out["govern"].origin == "stem" and out["govern"].support == 2
    assert "xyzzy" not in out


def test_lexicon_expansion_scores_words_without_variant_or_stem(spark):
    polarity = spark.createDataFrame(
        [("governo", 0.2, 0.8), ("desgoverno", 0.6, 0.4), ("crise", 0.9, 0.1)],
        "word string, negative float, positive float",
    )
    # Made-up clippings: a word with 'govern' of two scored words, one with
    # 'cris', and one that repeats a letter run.
    clippings = spark.createDataFrame([("governador criseira sososo",)], "text string")
    out = {r.word: r for r in models.expand_polarity_lexicon(clippings, polarity, []).collect()}
    assert out["governador"].origin == "letters" and out["governador"].support == 2
    assert out["governador"].negative == pytest.approx(0.4) and out["governador"].positive == pytest.approx(0.6)
    assert out["criseira"].negative == pytest.approx(0.9) and out["criseira"].support == 1
    assert out["sososo"].origin == "letters"


def test_lexicon_expansion_scores_every_corpus_word(spark, small_root):
    out = models.polarity_lexicon_expansion(spark, small_root)
    stops = models.load_stop_words(spark.read.parquet(f"{small_root}/stop_words.parquet"))
    clippings = spark.read.parquet(f"{small_root}/clippings.parquet")
    words = {w for r in clippings.select(models.service_tokens(clippings.text, stops).alias("t")).collect() for w in r.t or []}
    scored = [r.word for r in out.where("negative IS NOT NULL AND positive IS NOT NULL AND origin <> 'lexicon'").collect()]
    listed = {r.word for r in out.where("negative IS NOT NULL AND positive IS NOT NULL AND origin = 'lexicon'").collect()}
    assert len(scored) == len(set(scored))
    assert {w for w in words if w.strip("'")} <= set(scored) | listed
