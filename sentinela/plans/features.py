"""Text features: hashed term frequencies, IDF fitting, TF-IDF and keywords.

Vectors are kept in long form (one row per document and bucket).  A document
is an input row; repeated rows stay separate documents.  Terms are counted
within their row, so no count is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.functions.text import counted, letter_tokens, whitespace_tokens, without_words
from sentinela.operators.explode import explode_tokens
from sentinela.operators.features import DEFAULT_BUCKETS, apply_idf, fit_idf, hashed_term_counts, java_term_counts
from sentinela.operators.lookup import drop_listed, keyed_join
from sentinela.plans.annotation import load_stop_words
from sentinela.session import fresh_folder, session_with
from sentinela.sources.tables import read_lookup, read_table

# A clipping's vector stands on each of its rows.  Snappy looks back 64 KB at most
# and misses the copies of long vectors; Zstandard finds them.
REPEATED_VECTORS = {"spark.sql.parquet.compression.codec": "zstd"}


def term_counts(
    documents: DataFrame,
    text_col: str,
    carry: tuple[str, ...],
    num_buckets: int = DEFAULT_BUCKETS,
    hashing: str = "java",
) -> DataFrame:
    """``carry..., bucket, tf`` over lower-cased whitespace tokens."""
    return hashed_term_counts(documents, whitespace_tokens(text_col), carry, num_buckets, hashing)


def tfidf(
    documents: DataFrame,
    text_col: str,
    carry: tuple[str, ...],
    num_buckets: int = DEFAULT_BUCKETS,
    hashing: str = "java",
) -> DataFrame:
    """``carry..., bucket, tf, tfidf`` with IDF fitted over all rows of
    ``documents`` (N counts rows without tokens too)."""
    counts = term_counts(documents, text_col, carry, num_buckets, hashing)
    n_docs = documents.agg(F.count(F.lit(1))).scalar()
    weights = fit_idf(counts, n_docs)
    return apply_idf(counts, weights, num_buckets).select(*carry, "bucket", "tf", "tfidf")


def idf_weights(documents: DataFrame, text_col: str, num_buckets: int = DEFAULT_BUCKETS, hashing: str = "java") -> DataFrame:
    """The fitted weights: ``bucket, doc_freq, idf``."""
    counts = term_counts(documents, text_col, (), num_buckets, hashing)
    n_docs = documents.agg(F.count(F.lit(1))).scalar()
    return fit_idf(counts, n_docs).select("bucket", "doc_freq", "idf")


def polarity_tf_features(clippings: DataFrame, polarity: DataFrame, num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Polarity-matched whitespace tokens, each with its clipping's raw term
    frequency vector (``tf_buckets`` ascending, ``tf_counts`` aligned).

    The vector is computed within the clipping's row and carried to its
    tokens; those of a long clipping are spread over tasks.
    """
    carry = ["date", "doc_id", "cat", "sub_cat"]
    # The words are taken once, for the vector and for the rows.
    tokenized = clippings.select(*carry, "text", whitespace_tokens("text").alias("_words"))
    counted_rows = tokenized.select(*carry, "text", "_words", java_term_counts(F.col("_words"), num_buckets).alias("_v"))
    vectors = counted_rows.select(
        *carry, "text", "_words", F.col("_v.value").alias("tf_buckets"), F.col("_v.n").cast("array<double>").alias("tf_counts")
    )
    rows = explode_tokens(vectors, F.col("text"), F.col("_words"), [*carry, "tf_buckets", "tf_counts"])
    lexicon = polarity.select(F.col("word").alias("_lex_word"), "negative", "positive")
    matched = keyed_join(rows, lexicon, "word", "_lex_word", "inner", salt_by=[F.col("doc_id"), F.col("_pos")])
    return matched.select(*carry, "word", "negative", "positive", "tf_buckets", "tf_counts")


def clipping_keywords(clippings: DataFrame, stops: list[str] | DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest word-level TF-IDF words of each distinct
    (doc_id, text) document, ranked by score then word."""
    docs = clippings.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    docs = docs.dropDuplicates(["doc_id", "text"]).withColumn("_row", F.xxhash64("text"))
    tokens = without_words(F.transform(letter_tokens("text", 3), F.lower), stops)
    tf = docs.select("_row", "doc_id", F.inline(counted(tokens)).alias("word", "tf"))
    tf = drop_listed(tf, "word", stops)
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("doc_freq"))
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    # The vocabulary grows with the corpus, so its size decides at run time how
    # it is joined.
    scored = tf.join(df, "word").withColumn(
        "score", F.col("tf") * F.log((n_docs + 1).cast("double") / (F.col("doc_freq") + 1))
    )
    # A window per document: its size is bounded by the document's vocabulary.
    w = Window.partitionBy("_row", "doc_id").orderBy(F.col("score").desc(), F.col("word").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("doc_id", "rank", "word", F.col("score").cast("double").alias("score"))


# ---------------------------------------------------------------------------
# Jobs over a folder of stored tables.


def hashing_tf_java(spark: SparkSession, root: str) -> DataFrame:
    return term_counts(read_table(spark, root, "clippings"), "text", ("doc_id",), DEFAULT_BUCKETS, "java")


def hashing_tf_murmur3(spark: SparkSession, root: str) -> DataFrame:
    return term_counts(read_table(spark, root, "clippings"), "text", ("doc_id",), DEFAULT_BUCKETS, "murmur3")


def idf_weights_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Fit the clippings' IDF weights, store them for reuse, return the store."""
    path = output or fresh_folder(spark, "idf_weights")
    idf_weights(read_table(spark, root, "clippings"), "text").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def clippings_tfidf(spark: SparkSession, root: str) -> DataFrame:
    return tfidf(read_table(spark, root, "clippings"), "text", ("doc_id",))


def sentence_tfidf_20(spark: SparkSession, root: str) -> DataFrame:
    out = tfidf(read_table(spark, root, "labelled_sentences"), "sentence", ("sentence_id", "label"), 20)
    return out.select("sentence_id", "label", "bucket", "tf", "tfidf")


def polarity_tf_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The features of all clippings; stored as Parquet, they are compressed with
    Zstandard unless the writer names another codec."""
    spark = session_with(spark, REPEATED_VECTORS)
    clippings = read_table(spark, root, "clippings")
    return polarity_tf_features(clippings, read_lookup(spark, root, "polarity_lexicon"))


def clipping_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    stops = load_stop_words(read_lookup(spark, root, "stop_words"))
    return clipping_keywords(read_table(spark, root, "clippings"), stops)


# ---------------------------------------------------------------------------
# Expected results in DuckDB SQL over the stored tables, used by the tests.
_WS_TOKENS = """CASE WHEN {t} IS NULL THEN []
     WHEN {t} = '' THEN ['']
     WHEN regexp_replace(lower({t}), '[ \\t\\n\\r\\f\\x0B]+$', '') = '' THEN []
     ELSE regexp_split_to_array(regexp_replace(lower({t}), '[ \\t\\n\\r\\f\\x0B]+$', ''), '[ \\t\\n\\r\\f\\x0B]') END"""


def _bucket_sql(n: int) -> str:
    # UTF-16 code units of the token, then h = 31*h + u modulo 2^32, signed,
    # then a non-negative remainder.
    units = (
        "list_transform(string_split(word, ''), lambda ch: CASE WHEN unicode(ch) > 65535 "
        "THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)] "
        "ELSE [unicode(ch)] END)"
    )
    h = f"list_reduce(list_prepend(0::BIGINT, flatten({units})), lambda acc, u: (acc * 31 + u) % 4294967296)"
    signed = f"(CASE WHEN {h} >= 2147483648 THEN {h} - 4294967296 ELSE {h} END)"
    return f"CAST((({signed} % {n}) + {n}) % {n} AS INTEGER)"


def _tf_sql(table: str, text: str, carry: str, n: int) -> str:
    return f"""docs AS (SELECT row_number() OVER () AS r, {carry}, {text} AS t FROM {table}),
toks AS (SELECT r, {carry}, unnest({_WS_TOKENS.format(t='t')}) AS word FROM docs),
tf AS (SELECT r, {carry}, {_bucket_sql(n)} AS bucket, CAST(count(*) AS DOUBLE) AS tf FROM toks GROUP BY ALL),
dfreq AS (SELECT bucket, count(*) AS doc_freq FROM tf GROUP BY bucket),
n AS (SELECT count(*) AS n FROM {table})"""


HASHING_TF_JAVA_SQL = f"WITH {_tf_sql('clippings', 'text', 'doc_id', 262144)} SELECT doc_id, bucket, tf FROM tf"

IDF_WEIGHTS_SQL = f"""WITH {_tf_sql('clippings', 'text', 'doc_id', 262144)}
SELECT bucket, doc_freq, ln((n.n + 1) / (doc_freq + 1)) AS idf FROM dfreq, n"""

CLIPPINGS_TFIDF_SQL = f"""WITH {_tf_sql('clippings', 'text', 'doc_id', 262144)}
SELECT tf.doc_id, tf.bucket, tf.tf, tf.tf * ln((n.n + 1) / (d.doc_freq + 1)) AS tfidf
FROM tf JOIN dfreq d ON d.bucket = tf.bucket, n"""

SENTENCE_TFIDF_20_SQL = f"""WITH {_tf_sql('labelled_sentences', 'sentence', 'sentence_id, label', 20)}
SELECT tf.sentence_id, tf.label, tf.bucket, tf.tf, tf.tf * ln((n.n + 1) / (d.doc_freq + 1)) AS tfidf
FROM tf JOIN dfreq d ON d.bucket = tf.bucket, n"""

POLARITY_TF_FEATURES_SQL = f"""WITH {_tf_sql('clippings', 'text', 'date, doc_id, cat, sub_cat', 262144)},
vec AS (SELECT r, list_sort(list(struct_pack(b := bucket, c := tf))) AS v FROM tf GROUP BY r)
SELECT t.date, t.doc_id, t.cat, t.sub_cat, t.word, p.negative, p.positive,
       list_transform(vec.v, lambda x: x.b) AS tf_buckets, list_transform(vec.v, lambda x: x.c) AS tf_counts
FROM toks t JOIN polarity_lexicon p ON p.word = t.word JOIN vec ON vec.r = t.r"""

CLIPPING_KEYWORDS_SQL = """
WITH stops AS (SELECT DISTINCT lower(value) AS w FROM stop_words),
docs AS (SELECT row_number() OVER () AS r, doc_id, text FROM (SELECT DISTINCT doc_id, text FROM clippings
         WHERE doc_id IS NOT NULL AND text IS NOT NULL)),
toks AS (SELECT r, doc_id, unnest(list_transform(regexp_extract_all(text, '[a-zA-Z'']{3,}', 0), lambda x: lower(x))) AS word
         FROM docs),
kept AS (SELECT * FROM toks WHERE word NOT IN (SELECT w FROM stops)),
tf AS (SELECT r, doc_id, word, count(*) AS tf FROM kept GROUP BY ALL),
dfreq AS (SELECT word, count(*) AS doc_freq FROM tf GROUP BY word),
n AS (SELECT count(*) AS n FROM docs),
scored AS (SELECT tf.r, tf.doc_id, tf.word, tf.tf * ln((n.n + 1) / (d.doc_freq + 1)) AS score
           FROM tf JOIN dfreq d ON d.word = tf.word, n),
ranked AS (SELECT *, row_number() OVER (PARTITION BY r ORDER BY score DESC, word) AS rk FROM scored)
SELECT doc_id, CAST(rk AS INTEGER) AS rank, word, score FROM ranked WHERE rk <= 5
"""
