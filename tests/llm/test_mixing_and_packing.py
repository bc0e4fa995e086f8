"""Source mixing, packing and the whole pipeline."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sentinela.llm import mixing, packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_sources_meet_their_targets(spark, mid_root, no_docs):
    docs = spark.read.parquet(f"{mid_root}/documents.parquet")
    rows = mixing.plan_mix(docs).collect()
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
        assert 0 <= row.taken <= 2 * row.size
    total = sum(r.size for r in rows)
    assert abs(sum(s[0].target for s in by_source.values()) - 1.5 * total) < 1e-3 * total
    for source in by_source.values():
        assert source[0].source_size == sum(r.size for r in source)
        assert abs(sum(r.taken for r in source) - source[0].target) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, mixing.plan_mix(docs).collect()))
    assert mixing.plan_mix(no_docs).count() == 0


def test_mixed_documents_hold_the_words_taken(odd_docs):
    mixed = mixing.mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in mixing.plan_mix(odd_docs).collect())


def test_packed_ids_are_those_of_the_tokenizer(odd_docs, odd_rows, no_docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for row in packing.pack_documents(odd_docs, TOKENIZER, tokens=256).collect():
        pieces[row.doc_id][row.piece] = row
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc, text, *_ in odd_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        found = [pieces[doc][k] for k in range(len(pieces[doc]))]
        assert b"".join(bytes(p.input_ids) for p in found) == np.array(ids, "<u4").tobytes()
        assert all(p.length == 256 for p in found[:-1]) and [p.start for p in found] == list(range(0, len(ids), 256))
        assert all(zlib.crc32(bytes(p.input_ids)) == p.ids_crc32 for p in found)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack_documents(no_docs, TOKENIZER).count() == 0


def test_latin_words_with_marks_need_no_full_encoding():
    with open(TOKENIZER, encoding="utf-8") as file:
        known = packing.WordTokens(file.read())
    full = known.tokenizer
    ids = lambda word: np.array(full.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
    # Made-up words; a capital or an apostrophe may change where a word is split.
    for word in ["d'água", "it's.", "İ!", "Ação?", "a<|endoftext|>", "x2!", "...", "%%%", "!?", "é\u0301."]:
        assert known[word] == ids(word)
    known.tokenizer = None
    for word in ["ação", "größe...", "ƀçɏ%%%", "plain", "plain!?"]:
        assert known[word] == ids(word)


def test_every_capacity_holds():
    lengths = np.random.default_rng(0).integers(1, 100, 500)
    sequence, _ = packing.fit_sequences(lengths, np.array([200.0, 3.0, 15_000.0]), packing.WEIGHTS)
    for number in np.unique(sequence):
        inside = lengths[sequence == number]
        assert inside.sum() <= 200 and len(inside) <= 3 and (inside**2).sum() <= 15_000


def test_packed_documents_keep_to_binding_limits(odd_docs):
    free = packing.pack_documents(odd_docs, TOKENIZER, tokens=256).collect()
    for limits in ({"most_pieces": 1}, {"most_attention": 20_000.0}):
        inside = defaultdict(list)
        for row in packing.pack_documents(odd_docs, TOKENIZER, tokens=256, **limits).collect():
            inside[row.sequence_id].append(row.length)
        assert sum(map(sum, inside.values())) == sum(r.length for r in free)
        assert len(inside) > len({r.sequence_id for r in free})
        for lengths in inside.values():
            assert sum(lengths) <= 256 and len(lengths) <= limits.get("most_pieces", 256)
            assert sum(n * n for n in lengths) <= limits.get("most_attention", 256**2)


def test_pipeline_limits_the_documents_of_a_sequence(spark):
    # Made-up documents of a few tokens each.
    docs = spark.createDataFrame([(i, f"note {i}") for i in range(100)], "doc_id long, text string")
    counts = corpus_pipeline.packing_stage(spark, docs, "").groupBy("sequence_id").count().collect()
    assert max(r["count"] for r in counts) == corpus_pipeline.SEQUENCE_DOCUMENTS


def test_pipeline_runs_over_odd_tables(spark, odd_root):
    packed = corpus_pipeline.run(spark, odd_root)
    assert packed.where("length > 2048").count() == 0 and packed.count() > 0


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda s: s[0])
def test_stages_keep_the_columns_of_the_caller(spark, stage):
    # Made-up texts, with columns whose names the stages might use themselves.
    names = ["score", "lang_pred", "_bytes", "_id", "_words", "_mix", "mix", "mixed_id", "mixed_words", "readable", "source_size", "row", "key"]
    rows = [(i, f"the cat number {i} and its friend sat on the mat", "en", "s", *[f"{n} {i}" for n in names]) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    kept = stage[1](spark, docs, "")
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert rows and all(r[n] == f"{n} {r.doc_id}" for r in rows for n in names)


def test_the_mix_does_not_depend_on_file_splits(spark, odd_docs, scratch_dir):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('word ', int(id % 40)) AS text", "concat('s', id % 3) AS source")
    docs.repartition(7, "doc_id").write.parquet(f"{scratch_dir}/docs")
    stored, plans = spark.read.parquet(f"{scratch_dir}/docs"), []
    for size in ("128m", "8k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "1k")
        plans.append(sorted(map(tuple, mixing.plan_mix(stored).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")
    assert plans[0] == plans[1]


def test_pipeline_runs_over_an_empty_table(spark, no_docs, scratch_dir):
    no_docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
