import os
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sentinela.functions.text import fold_accents, normalize_term
from sentinela.plans import lexicons, tokens
from tests.oracle import assert_same_rows, duck_rows


@pytest.mark.parametrize(
    "job,sql",
    [
        (tokens.strip_accents, tokens.STRIP_ACCENTS_SQL),
        (tokens.tokenize_whitespace, tokens.TOKENIZE_WHITESPACE_SQL),
        (tokens.tokenize_letters, tokens.TOKENIZE_LETTERS_SQL),
        (tokens.tokenize_letters_min3, tokens.TOKENIZE_LETTERS_MIN3_SQL),
        (tokens.remove_stop_words, tokens.REMOVE_STOP_WORDS_SQL),
        (lexicons.lexicon_listing, lexicons.LEXICON_LISTING_SQL),
    ],
)
def test_token_jobs_match_sql(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), sql, odd_root)


def test_row_ids_match_sql_and_ignore_partitioning(spark, odd_root):
    got = tokens.assign_clipping_row_ids(spark, odd_root)
    assert_same_rows(got, tokens.ASSIGN_ROW_IDS_SQL, odd_root)
    from sentinela.operators.row_ids import assign_row_ids

    base = spark.read.parquet(os.path.join(odd_root, "clippings.parquet"))
    order = [F.col(c).asc_nulls_first() for c in tokens.CLIPPING_ORDER]
    one = sorted(map(tuple, assign_row_ids(base.coalesce(1), order).collect()), key=lambda r: r[-1])
    many = sorted(map(tuple, assign_row_ids(base.repartition(7), order).collect()), key=lambda r: r[-1])
    assert one == many
    assert [r[-1] for r in one] == list(range(len(one)))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=20))
def test_fold_accents_equals_unicode_nfd(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.f for r in df.select(fold_accents("t").alias("f")).collect()]
    want = ["".join(c for c in unicodedata.normalize("NFD", t) if ord(c) < 128) for t in texts]
    assert got == want


def test_fold_and_normalize_examples(spark):
    df = spark.createDataFrame([("Ação",), ("Straße",), ("1º lugar",), ("d’água",), (None,), ("Pão de Ló",)], "t string")
    rows = df.select(fold_accents("t").alias("f"), normalize_term("t").alias("n")).collect()
    assert [r.f for r in rows] == ["Acao", "Strae", "1 lugar", "dagua", None, "Pao de Lo"]
    assert rows[5].n == "paodelo"


def test_word_list_normalize_writes_one_ordered_file(spark, odd_root, scratch_dir):
    out = scratch_dir + "/list"
    got = lexicons.word_list_normalize(spark, odd_root, output=out)
    assert_same_rows(got, lexicons.WORD_LIST_NORMALIZE_SQL, odd_root)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        lines = fh.read().split("\n")[:-1]
    want = [r[1] for r in sorted(duck_rows(lexicons.WORD_LIST_NORMALIZE_SQL, odd_root))]
    assert lines == want
    assert all(ord(c) < 128 for line in lines for c in line)


def test_affect_norms_with_header(spark, odd_root, scratch_dir):
    out = scratch_dir + "/norms"
    got = lexicons.affect_norms_with_header(spark, odd_root, output=out)
    assert_same_rows(got, lexicons.AFFECT_NORMS_WITH_HEADER_SQL, odd_root)
    part = [f for f in os.listdir(out) if f.startswith("part-")][0]
    with open(os.path.join(out, part), encoding="utf-8") as fh:
        assert fh.readline().strip() == "palavra,valencia_media,valencia_dp,alerta_media,alerta_dp"


def test_affect_norms_to_parquet(spark, odd_root, scratch_dir):
    out = scratch_dir + "/affect"
    got = lexicons.affect_norms_to_parquet(spark, odd_root, output=out)
    assert_same_rows(got, lexicons.AFFECT_NORMS_TO_PARQUET_SQL, odd_root)
    with pytest.raises(Exception):
        lexicons.affect_norms_to_parquet(spark, odd_root, output=out)


def test_affect_norms_reject_malformed_lines(spark, scratch_dir):
    bad = spark.createDataFrame([(1, "sol,1.0,2.0,3.0"), (2, "mar,1,2,x,3")], "line_no long, value string")
    with pytest.raises(Exception, match="Malformed affective-norms line"):
        lexicons.write_validated_parquet(lexicons.parse_affect_norms(lexicons.normalize_lines(bad)), scratch_dir + "/x")
    assert not os.path.exists(scratch_dir + "/x")


def test_lexicon_csv_to_parquet(spark, odd_root, scratch_dir):
    out = scratch_dir + "/polarity"
    got = lexicons.lexicon_csv_to_parquet(spark, odd_root, output=out).collect()
    n_lines = duck_rows("SELECT count(*) FROM term_lines WHERE file = 'lexicons/polarity_extra.csv'", odd_root)[0][0]
    assert len(got) == n_lines - 1
    assert any(r.word is not None and "," in r.word for r in got)
    with pytest.raises(Exception):
        lexicons.lexicon_csv_to_parquet(spark, odd_root, file="lexicons/polarity_update.csv", output=scratch_dir + "/u")
    assert not os.path.exists(scratch_dir + "/u") or not any(f.endswith(".parquet") for f in os.listdir(scratch_dir + "/u"))


def test_whitespace_and_letter_token_examples(spark):
    from sentinela.functions.text import letter_tokens, whitespace_tokens, without_words

    texts = ["Bom  Dia, sol ", " a", "", "  ", None, "Ação d'agua bem-vindo R2D2 Sol", "x y\tz\u000bw"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        whitespace_tokens("t").alias("ws"), letter_tokens("t", 1).alias("l1"), letter_tokens("t", 3).alias("l3")
    ).collect()
    assert rows[0].ws == ["bom", "", "dia,", "sol"]
    assert rows[1].ws == ["", "a"] and rows[2].ws == [""] and rows[3].ws == [] and rows[4].ws == []
    assert rows[5].l1 == ["A", "o", "d'agua", "bem", "vindo", "R", "D", "Sol"]
    assert rows[5].l3 == ["d'agua", "bem", "vindo", "Sol"]
    # A no-break space is not whitespace; tab and vertical tab are.
    assert rows[6].ws == ["x y", "z", "w"]
    kept = spark.createDataFrame([("Nao, sol, sol, NAO, Mar",)], "t string").select(
        without_words(letter_tokens("t", 1), ["nao"]).alias("k")
    )
    assert kept.collect()[0].k == ["sol", "sol", "Mar"]


def test_line_csv_parser_equals_file_csv_reader(spark, odd_root, scratch_dir):
    from sentinela.schemas import POLARITY_LEXICON
    from sentinela.sources.csv import read_typed_csv

    lines = lexicons.file_lines(spark.read.parquet(os.path.join(odd_root, "term_lines.parquet")), lexicons.POLARITY_CSV)
    ordered = [r.value for r in lines.orderBy("line_no").collect()]
    path = os.path.join(scratch_dir, "polarity.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(ordered) + "\n")
    from_file = sorted(map(tuple, read_typed_csv(spark, path, POLARITY_LEXICON).collect()), key=repr)
    from_lines = sorted(map(tuple, lexicons.parse_csv_lines(lines, POLARITY_LEXICON).collect()), key=repr)
    assert from_file == from_lines


def test_row_ids_with_a_hot_group_of_identical_rows(spark):
    from sentinela.operators.row_ids import assign_row_ids

    # Made-up rows: a third of them identical, the rest distinct.
    rows = [(5, "same")] * 3000 + [(i, f"t{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "k long, t string").repartition(6)
    out = assign_row_ids(df, [F.col("k").asc(), F.col("t").asc()]).withColumn("_p", F.spark_partition_id())
    got = out.collect()
    assert sorted(r.row_id for r in got) == list(range(len(rows)))
    ordered = sorted(got, key=lambda r: r.row_id)
    assert [(r.k, r.t) for r in ordered] == sorted(rows)
    hot_ids = sorted(r.row_id for r in got if r.t == "same")
    assert hot_ids == list(range(hot_ids[0], hot_ids[0] + 3000))
