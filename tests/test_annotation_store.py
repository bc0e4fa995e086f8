"""The stored annotation equals annotating anew after a lexicon update."""

import os

from pyspark.sql import functions as F

from sentinela.plans import annotation_store, lexicons
from sentinela.schemas import POLARITY_LEXICON
from sentinela.sources.tables import read_lookup
from tests.oracle import assert_same_rows

CLIPPINGS = "date string, doc_id long, cat string, sub_cat string, text string"


def rows(df):
    return sorted(map(tuple, df.select(*annotation_store.COLUMNS).collect()), key=repr)


def test_update_equals_annotating_anew(spark, small_root, odd_root, scratch_dir):
    for name, root in (("small", small_root), ("odd", odd_root)):
        table, bad = f"{scratch_dir}/{name}", f"{scratch_dir}/{name}_bad"
        updated = rows(annotation_store.annotation_lexicon_update(spark, root, output=table, quarantine=bad))
        lines = read_lookup(spark, root, "term_lines").where(F.col("file") == lexicons.POLARITY_UPDATE_CSV)
        records = lexicons.lexicon_records(lines)
        assert_same_rows(annotation_store.stored_annotation(spark, table).select(*annotation_store.COLUMNS),
                         annotation_store.ANNOTATION_LEXICON_UPDATE_SQL, root)

        runs, rejects = os.listdir(table + "/rows"), spark.read.parquet(bad).count()
        assert rejects == records.where("NOT good").select("line_no", "value").distinct().count()
        again = annotation_store.annotation_lexicon_update(spark, root, output=table, quarantine=bad)
        assert rows(again) == updated
        assert os.listdir(table + "/rows") == runs and spark.read.parquet(bad).count() == rejects


def test_only_parts_with_changed_words_are_rewritten(spark, scratch_dir):
    clippings = spark.createDataFrame([("d", 1, "c", None, "mar mar sol lua"), (None, None, None, None, "sol the"), ("d", 2, "c", "s", None)], CLIPPINGS)
    lexicon = spark.createDataFrame([("mar", 0.5, 0.5), ("mar", None, None), ("lua", 0.25, 0.0), (None, 1.0, 1.0)], POLARITY_LEXICON)
    path = scratch_dir + "/table"
    annotation_store.store_annotation(annotation_store.polarity_annotation(clippings, lexicon, ["the"]), path)
    before = annotation_store.stored_annotation(spark, path)
    assert before.where("word = 'mar'").count() == 4 and before.count() == 7

    changes = spark.createDataFrame([("mar", 1.0, 0.0), ("absent", 1.0, 1.0), ("lua", 0.25, 0.0)], POLARITY_LEXICON)
    part = before.where("word = 'mar'").first().part
    assert annotation_store.update_annotation(spark, path, changes) == [part]
    assert annotation_store.update_annotation(spark, path, changes) == []
    after = annotation_store.stored_annotation(spark, path)
    assert rows(after.where("word = 'mar'")) == [("d", 1, "c", None, "mar", 1.0, 0.0)] * 2
    assert rows(after.where("word <> 'mar'")) == rows(before.where("word <> 'mar'"))


def test_an_empty_archive_can_be_updated(spark, scratch_dir):
    empty = spark.createDataFrame([], CLIPPINGS)
    lexicon = spark.createDataFrame([("mar", 0.5, 0.5)], POLARITY_LEXICON)
    annotation_store.store_annotation(annotation_store.polarity_annotation(empty, lexicon, []), scratch_dir + "/table")
    assert annotation_store.update_annotation(spark, scratch_dir + "/table", lexicon) == []
    assert annotation_store.stored_annotation(spark, scratch_dir + "/table").count() == 0
