"""Phrase mining against a brute-force count."""

import random
import re
from collections import Counter, defaultdict

import pytest

from sentinela.llm import phrases

SCHEMA = "doc_id long, text string, lang string, a string, f string, phrase string"


def brute_force(rows, most, least, longest):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = {}
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            within = [q for q in candidates if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * candidates[q] >= 50 * a for q in within):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            result[lang, rank] = (phrase.decode(), -a, left, right, totals[lang], -score)
    return result


@pytest.fixture(scope="module")
def texts():
    """Made-up texts over few words, with odd ones among them."""
    rng = random.Random(5)
    words = ["casa", "Azul", "é", "漢字", "de", "o", "a.b", "fim!", "x,y", " ", "DE", "\x1c"]
    rows = [(i, " ".join(rng.choices(words, range(12, 0, -1), k=rng.randint(0, 60))), rng.choice(["pt", "en", None]), "a", "f", "p") for i in range(150)]
    odd = [None, "", " \t\n", "casa\tAzul  de\ncasa\r\nazul", "uma só vez", " ".join(["de casa"] * 5000)]
    return rows + [(200 + i, t, "pt", "a", "f", "p") for i, t in enumerate(odd)]


@pytest.mark.parametrize("bits,longest,most", [(64, 3, 2000), (5, 3, 2000), (64, 4, 7)])
def test_phrases_equal_brute_force(spark, texts, bits, longest, most):
    """With fingerprints of 5 bits nearly all runs collide."""
    docs = spark.createDataFrame(texts, SCHEMA).repartition(3)
    got = phrases.collocations(docs, most=most, longest=longest, bits=bits).collect()
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got} == brute_force(texts, most, 10, longest)
    assert len(got) == len({(r.lang, r["rank"]) for r in got})


def test_repeated_rows_count_each_time(spark):
    rows = [(1, "um dois tres", "pt")] * 6 + [(1, "um dois", "pt")] * 4 + [(None, "um dois", "pt")] * 3
    got = phrases.collocations(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert [(r.phrase, r.a, r.l, r.r, r.n) for r in got] == [("um dois", 13, 13, 13, 32)]


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_packed_entries_come_back():
    import numpy as np

    entries = np.zeros(50, phrases.ENTRY)
    rng = np.random.default_rng(1)
    entries["run"] = np.sort(rng.integers(0, 1 << 63, 50).astype(np.uint64) * np.uint64(2))
    entries["doc"], entries["place"] = rng.integers(-9, 9, 50), 7
    assert (phrases.unpack(phrases.pack(entries)) == entries).all()
    assert len(phrases.unpack(phrases.pack(entries[:0]))) == 0
