"""Token files: round trips against the tokenizer's own ids."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from sentinela.llm import token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(spark, docs, rows, path):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    token_files.write_token_files(docs, TOKENIZER, path)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    want = [(doc, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]) for doc, text in rows]
    assert [r.doc_id for r in got] == [doc for doc, _ in want]
    starts = np.cumsum([0, *[len(ids) for _, ids in want]])
    assert [(r.start, r.n_tokens) for r in got] == [(s, len(ids)) for s, (_, ids) in zip(starts, want)]
    assert all(bytes(r.ids) == np.array(ids, "<u4").tobytes() for r, (_, ids) in zip(got, want))


@pytest.mark.parametrize("block", [1 << 20, 50])
def test_odd_texts_come_back(spark, odd_rows, scratch_dir, monkeypatch, block):
    """Made-up texts with white space of all kinds, and contractions."""
    monkeypatch.setattr(token_files, "BLOCK_IDS", block)
    texts = ["it's  we'LL\n\n  x\r\n", " a", "a ", "  ", "\n \n a \n", "a\xa0 b \xa0c", "a\x1cb \x1d c", "x <|endoftext|> y", "Ab1.,b-é, ü.", "漢字 　 字", "...,", "\tb\t\tc", "dogs' x,it's a-b'll !a ab$$$ é's ÿ. ²x x² x_y, ,'s", "x\n!?\n\n y,\n"]
    rows = [(r[0], r[1]) for r in odd_rows] + [(100 + i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(t, i, "x", "y", 1) for i, t in reversed(rows)], "text string, doc_id long, ids string, row string, part int")
    check(spark, docs.repartition(3), rows, f"{scratch_dir}/files")


def test_stored_documents_come_back(spark, mid_root, scratch_dir):
    docs = spark.read.parquet(f"{mid_root}/documents.parquet")
    check(spark, docs, [(r.doc_id, r.text) for r in docs.orderBy("doc_id").collect()], f"{scratch_dir}/files")


def test_repeated_and_missing_ids_and_no_documents(spark, scratch_dir):
    schema = "doc_id long, text string"
    check(spark, spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], schema), [(None, "c"), (1, "a b"), (1, "a b")], f"{scratch_dir}/a")
    check(spark, spark.createDataFrame([], schema), [], f"{scratch_dir}/b")


def test_frequent_ids_take_one_byte():
    ids = np.repeat(np.arange(70_000, dtype=np.uint32) * 200, np.linspace(9, 1, 70_000).astype(int))
    ranked, control, data = token_files.encode_ids(ids)
    assert (token_files.decode_ids(ranked, control, data, len(ids)) == ids).all()
    assert len(data) < 2.1 * len(ids) and len(control) == -(-len(ids) // 4)
    assert len(token_files.encode_ids(np.repeat(np.uint32([7, 900_000]), 50))[2]) == 100
