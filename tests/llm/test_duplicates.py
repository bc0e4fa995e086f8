"""Similarity joins and repeated passages against brute-force versions."""

import numpy as np
import pytest

from sentinela.llm import ngram_join, repeated_passages, vector_duplicates


def shingles(text, words):
    parts = (text or "").encode().lower().split()
    if 0 < len(parts) < words:
        return {tuple(parts)}
    return {tuple(parts[i : i + words]) for i in range(len(parts) - words + 1)}


def smallest_reachable(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if a != b and linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (3, 50), (2, 30)])
def test_near_duplicates_equal_brute_force(odd_docs, odd_rows, words, percent):
    sets = {r[0]: shingles(r[1], words) for r in odd_rows}
    near = lambda a, b: bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    want = smallest_reachable(list(sets), near)
    got = {r.id: (r.n_shingles, r.component) for r in ngram_join.near_duplicates(odd_docs, words=words, percent=percent).collect()}
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}


@pytest.mark.parametrize("percent,small", [(50, 30), (60, 30), (30, 16), (90, 45)])
def test_a_set_inside_a_larger_one_shares_a_key(percent, small):
    rng = np.random.default_rng(4)
    for _ in range(50):
        larger = np.sort(rng.integers(0, 1 << 63, 50).astype(np.uint64))
        inside = np.sort(rng.choice(larger, small, replace=False))
        assert set(ngram_join.region_keys(larger, percent)) & set(ngram_join.region_keys(inside, percent))


def test_blocks_dealt_out_in_parts_lose_no_link(odd_docs, monkeypatch):
    whole = sorted(map(tuple, ngram_join.near_duplicates(odd_docs).collect()))
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 2)
    assert sorted(map(tuple, ngram_join.near_duplicates(odd_docs).collect())) == whole


def test_large_blocks_with_several_groups_lose_no_link(spark, monkeypatch):
    # Made-up texts: a chain in which only neighbours are near, and two groups of copies with a common first half.
    rng = np.random.default_rng(6)
    words = [f"w{n}" for n in range(400)]
    chain = [" ".join(words[8 * i : 8 * i + 100]) for i in range(30)]
    copies = [" ".join([*words[:70], f"x{i}", *words[start : start + 30]]) for start in (70, 300) for i in range(40)]
    texts = [(chain + copies)[k] for k in rng.permutation(110)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 3)
    dealt, find = [], ngram_join.find_links
    monkeypatch.setattr(ngram_join, "find_links", lambda texts, places, *rest: dealt.append(places.count()) or find(texts, places, *rest))
    got = {r.id: r.component for r in ngram_join.near_duplicates(docs).collect()}
    sets = [shingles(t, 5) for t in texts]
    assert got == smallest_reachable(range(110), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    assert len(dealt) == 2


def test_a_group_of_near_copies_is_dealt_out_once(spark, monkeypatch):
    # Made-up texts that differ in one word each.
    words = [f"w{n}" for n in range(100)]
    docs = spark.createDataFrame([(i, " ".join([*words[:50], f"x{i}", *words[50:]])) for i in range(300)], "doc_id long, text string")
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 20)
    dealt, find = [], ngram_join.find_links
    monkeypatch.setattr(ngram_join, "find_links", lambda texts, places, *rest: dealt.append(places.count()) or find(texts, places, *rest))
    assert {r.component for r in ngram_join.near_duplicates(docs).collect()} == {0}
    assert len(dealt) == 1 and dealt[0] < 3 * 300  # not once for each of the 30 parts


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = ngram_join.keep_one_per_group(odd_docs)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == odd_docs.columns
    assert 0 in ids and not ids & {3, 6, 9, 42} and {21, 24, 27, 39} <= ids
    assert ngram_join.keep_one_per_group(no_docs).count() == 0


def test_repeated_ids_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    got = sorted((str(r.id), str(r.component)) for r in ngram_join.near_duplicates(docs).collect())
    assert got == [("1", "1"), ("1", "1"), ("2", "1"), ("None", "None")]
    assert repeated_passages.remove_repeats(docs).count() == 4


def without_repeats(rows):
    """Brute force over documents with ascending ids."""
    seen, want = set(), {}
    for doc, text, *_ in rows:
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                covered[start : start + 20] = [True] * 20
            seen.add(window)
        want[doc] = (len(words), sum(covered), b" ".join(w for w, c in zip(words, covered) if not c).decode())
    return want


def test_removed_passages_equal_brute_force(odd_docs, odd_rows, no_docs):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.remove_repeats(odd_docs).collect()}
    assert got == without_repeats(odd_rows)
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_passages_whose_anchors_have_many_neighbours(spark):
    # Made-up texts of a few phrases in any order: anchors recur beside other words.
    rng = np.random.default_rng(5)
    phrases = [" ".join(f"w{n}" for n in rng.integers(0, 40, size)) for size in (7, 8, 9, 11, 12, 14, 25)]
    rows = [(i, " ".join(phrases[k] for k in rng.integers(0, 7, rng.integers(1, 9)))) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == without_repeats(rows)


@pytest.mark.parametrize("most", [4000, 10])
def test_near_vectors_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(vector_duplicates, "MOST_VECTORS", most)
    rng = np.random.default_rng(1)
    centre = rng.normal(size=(6, 16))
    vectors = [(centre[i % 6] + rng.normal(size=16) * 0.1 * (i % 4)).tolist() for i in range(120)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, vectors[0], vectors[0][:8]]
    rows = list(enumerate(vectors + odd))
    good = np.array(vectors + [vectors[0]])
    good /= np.linalg.norm(good, axis=1, keepdims=True)
    ids = [*range(120), 126]
    near = good @ good.T >= 0.95
    place = {i: k for k, i in enumerate(ids)}
    label = smallest_reachable(ids, lambda a, b: near[place[a], place[b]])
    want = {i: (0, i) for i, _ in rows} | {i: (int(near[place[i]].sum()) - 1, label[i]) for i in ids}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {r.id: (r.n_links, r.component) for r in vector_duplicates.near_vectors(frame).collect()} == want


def test_no_vectors(spark):
    assert vector_duplicates.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_estimates_do_not_lose_near_pairs():
    rng = np.random.default_rng(2)
    one = vector_duplicates.unit(rng.normal(size=(400, 64)))
    both = vector_duplicates.unit(np.concatenate([one, one + rng.normal(size=one.shape) * 0.035]))
    packed, factors = vector_duplicates.codes(both)
    want = set(zip(*np.nonzero(np.triu(both @ both.T >= 0.95, 1))))
    none, most = np.zeros((len(both), 0)), vector_duplicates.most_different_bits(64, 0.95)
    met = [vector_duplicates.close_codes(packed, none, none, start, most, False) for start in (0, 512)]
    assert want <= {pair for one, other in met for pair in zip(one, other)} and sum(len(one) for one, _ in met) < 4000
    for one, other in (*met, np.triu_indices(len(both), 1)):
        found = vector_duplicates.near_pairs(both, packed, factors, one, other, 0.95)
        assert set(zip(*found)) == want & set(zip(one, other))
