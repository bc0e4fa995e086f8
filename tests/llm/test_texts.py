"""Fingerprints, personal data, secrets, languages and URLs."""

import hashlib
import random
import re

import numpy as np

from sentinela.llm import fingerprints, language_id, personal_data, secrets, url_filter


def test_fingerprints_estimate_similarity(odd_docs, odd_rows, no_docs):
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(odd_docs).collect()}
    texts = [(r[0], r[1] or "") for r in odd_rows]
    errors = []
    for place, (doc, text) in enumerate(texts):
        following = texts[(place + 1) % len(texts)][1]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = got[doc]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        case = lambda t: {tuple(w) for w in [t.encode().split()[i : i + 5] for i in range(max(len(t.split()) - 4, 1))] if w}
        a, b = case(text), case(edited)
        errors.append(abs(row.near_edited - (len(a & b) / len(a | b) if a | b else 1.0)))
    assert max(errors) < 0.15
    assert got[0].fingerprint == got[3].fingerprint and got[0].near_next == 1.0
    assert fingerprints.edited_fingerprints(no_docs).count() == 0


# The patterns of the strict spans as they are usually written.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def counts(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")), "phone": 8 <= len(digits) <= 15,
            "card": 16 <= len(digits) <= 19 and personal_data.passes_luhn(digits)}[kind]


def test_strict_spans_equal_plain_patterns():
    rng = random.Random(4)
    # Made-up pieces, among them a test card number.
    pieces = ["a", "B", ".", "@", "-", "1", "25", "0", "+", " ", "(", ")", "x.com", "4539578763621486", "é", "::", "%"]
    for _ in range(5000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 25)))
        want = [(k, m.start(), m.end()) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if counts(kind, m[0])]
        assert sorted(personal_data.strict_spans(text)) == want, text


def test_votes_add_spans_and_masking_hides_them(spark, no_docs):
    # Made-up personal data, in plain and in disguised forms.
    texts = ["Mail joe (at) example (dot) org or a.b@example.com", "call tel (030) 555-1234 now", "nothing here, page 12", None, "", "9" * 5000, "a" * 50_000 + "@"]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [len(found[i].base) for i in range(7)] == [1, 0, 0, 0, 0, 0, 0]
    assert [len(found[i].spans) for i in range(7)] == [2, 1, 0, 0, 0, 0, 0]
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs).collect()}
    assert "example" not in masked[0].text and masked[0].text.count("<EMAIL>") == 2 and masked[0].n_chars == len(masked[0].text)
    assert [masked[i].text for i in range(2, 7)] == texts[2:]
    assert personal_data.mask_personal_data(no_docs).count() == 0


def test_secrets_are_judged_by_their_owners(spark, no_docs):
    from pyspark.sql import functions as F

    # Made-up credentials: one that four owners copy, one with a single owner.
    copied, own = "ghp_" + "a1B2" * 9, "ghp_" + "Z9y8" * 9
    texts = [f"é token: {copied}" for _ in range(4)] + [f"use {copied}", f"use {own}", "secret: short password = longenough", "AKIA" + "X" * 12 + " " + "0f" * 16, None, ""]
    docs = spark.createDataFrame([(i, t, f"o{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in secrets.find_secrets(docs, F.col("source"), F.col("source")).collect()}
    places = lambda spans: [(s.kind, s.start, s.end) for s in spans]
    assert places(found[0].base) == [(0, 2, 49)] and len(found[0].examples) == 1
    assert places(found[4].spans) == [] and places(found[5].spans) == [(3, 4, 44)]
    assert places(found[6].base) == [(0, 14, 35)]
    assert places(found[7].base) == [(1, 0, 16), (2, 17, 49)]
    assert not found[8].spans and not found[9].spans
    assert secrets.find_secrets(no_docs, F.col("source"), F.col("source")).count() == 0


def test_secrets_that_always_count_equal_plain_patterns(spark):
    from pyspark.sql import functions as F

    rng = random.Random(6)
    # Made-up pieces of credentials.
    pieces = ["token", "API_key", "passwd", "Secret", ":", "=", " ", "  ", '"', "'", "AKIA", "X" * 9, "A1B2C3D4E5F6", "0f" * 16, "abc", "é", "\n", ".-/", "longenough"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(1500)]
    assign = re.compile("""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    want = []
    for text in texts:
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        want.append(sorted(spans))
    docs = spark.createDataFrame(list(enumerate(texts)) * 2, "doc_id long, text string")
    found = secrets.find_secrets(docs, F.lit("a"), F.lit("b")).collect()
    assert len(found) == 3000 and sum(map(len, want)) > 500
    assert all([(s.start, s.kind, s.end) for s in r.base] == want[r.doc_id] for r in found)


def test_repositories_of_two_owners_can_make_an_example(spark):
    from pyspark.sql import functions as F

    # Made-up tokens: two owners hold both, one of them in many repositories.
    often, seldom = "ghp_" + "a1B2" * 9, "ghp_" + "Z9y8" * 9
    rows = [(i, often, f"o{i % 2}", f"r{i}") for i in range(6)] + [(6 + i, seldom, f"o{i}", f"r{i}") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, owner string, repository string")
    found = secrets.find_secrets(docs, F.col("owner"), F.col("repository")).collect()
    assert {r.doc_id for r in found if r.spans} == {6, 7}


def test_many_spans_in_one_text_take_seconds(spark):
    from time import monotonic

    from pyspark.sql import functions as F

    # Made-up secrets and phone numbers.
    text = " ".join(f"token={i:08d}x ghp_{'Z9' * 15}{i:06d} (030) 555-{i % 10_000:04d}" for i in range(50_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = monotonic()
    row = secrets.find_secrets(docs, F.lit("a"), F.lit("b")).select(F.size("base"), F.size("spans")).first()
    assert tuple(row) == (50_000, 100_000)
    assert len(personal_data.find_spans(text)) >= 50_000
    assert monotonic() - start < 60


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    layer = language_id.Direction(3, rng)
    layer.weights = {k: v.astype(np.float64) * 0.5 for k, v in layer.weights.items()}
    steps, target = rng.integers(0, 256, (5, 4)), rng.normal(size=(5, 4, 3)).astype(np.float32)
    kept = []
    layer.forward(steps, kept)
    grads = layer.backward(kept, target)
    for name, weight in layer.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weight.shape)
        values = []
        for move in (1e-3, -2e-3):
            weight[at] += move
            values.append(float((layer.forward(steps).astype(np.float64) * target).sum()))
        weight[at] += 1e-3
        assert abs((values[0] - values[1]) / 2e-3 - grads[name][at]) < 0.02 * abs(grads[name][at]) + 1e-3


def test_languages_of_held_out_documents(spark, mid_root, no_docs):
    got = language_id.document_languages(spark, mid_root)
    labels = spark.read.parquet(f"{mid_root}/documents.parquet").select("doc_id", "lang")
    rows = got.where("held_out").join(labels, "doc_id").where("lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert language_id.keep_known_languages(no_docs).count() == 0


def test_texts_without_letters_have_no_language(spark):
    # Made-up sentences in two languages, and texts without a letter.
    rows = [(i, t, g) for i, (t, g) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 20)]
    docs = spark.createDataFrame([*rows, (98, "12 %", "en"), (99, None, None)], "doc_id long, text string, lang string")
    kept = language_id.keep_known_languages(docs)
    assert {r.doc_id for r in kept.collect()} == set(range(40))


def test_page_verdicts(spark):
    pages = [
        (1, "http://A.example.com/en/x?q", "allowed.org"), (2, "http://www.example.com/en/", None), (3, "https://x.com", None), (4, "b.net/es/", None),
        (5, "http://b.net/es/1", None), (6, "http://bad.org/", "b.net"), (7, "http://good.org/#a/b", None), (8, None, None), (9, "http://x.com/", "good.org"),
    ]
    rows = [(i, u, f'<a href="https://{link}/p">x</a>' if link else None) for i, u, link in pages]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(frame).collect()}
    assert got == {
        1: ("a.example.com", "/en/x", "example.com/en/", "block"), 2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("x.com", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("b.net", "/es/1", "net/es/", "block"),
        6: ("bad.org", "/", None, "block"), 7: ("good.org", "/", None, "allow"), 8: ("", "", None, "allow"), 9: ("x.com", "/", "com/", "allow"),
    }
    assert url_filter.judge_pages(frame.limit(0)).count() == 0


def test_other_pages_of_a_host_weigh_against_blocked_ones(spark):
    # Made-up hosts: one page in a hundred is blocked, and three in four; a third host links to the latter.
    urls = [f"http://mostly-good.net/{'es' if i == 0 else 'en'}/{i}" for i in range(100)]
    urls += [f"http://mostly-bad.net/{'en' if i == 0 else 'es'}/{i}" for i in range(4)] + ["http://linking.org/"]
    rows = [(i, url, '<a href="http://mostly-bad.net/">x</a>' if "linking" in url else "") for i, url in enumerate(urls)]
    verdicts = url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id for r in verdicts if r.verdict == "block"} == {0, 100, 101, 102, 103, 104}


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    # Made-up hosts: each links to the next, and the last to a blocked one.
    chain = [f"http://h{i}.org/" for i in range(15)] + ["http://bad.net/es/"]
    rows = [(i, url, f'<a href="{to}">x</a>') for i, (url, to) in enumerate(zip(chain, [*chain[1:], "/"]))]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.verdict for r in url_filter.judge_pages(frame).collect()} == {"block"}


def test_distrust_equals_the_limit_of_the_walks(spark):
    # Made-up links with a cycle, two seeds of each kind and hosts between them.
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("t", "a"), ("c", "d"), ("d", "u"), ("u", "b"), ("d", "v"), ("v", "t")]
    names = sorted({n for link in links for n in link})
    seeds = {"t": (1, 0), "v": (3, 0), "u": (0, 2), "d": (0, 1)}
    step = np.zeros((len(names), len(names)))
    for a, b in links:
        step[names.index(b), names.index(a)] = 1
    scores = []
    for kind, matrix in enumerate((step, step.T)):
        start = np.array([seeds.get(n, (0, 0))[kind] for n in names], float)
        share = matrix / np.maximum(matrix.sum(axis=0), 1)
        scores.append(np.linalg.solve(np.eye(len(names)) - 0.85 * share, start / start.sum()))
    hosts = spark.createDataFrame([(n, *seeds.get(n, (0, 0))) for n in names], "host string, trust long, distrust long")
    frame = spark.createDataFrame([(f"http://{a}/", f"http://{b}/") for a, b in links], "from_url string, to_url string")
    got = {r.host: r.distrust for r in url_filter.host_distrust(hosts, frame).collect()}
    assert got.keys() == set(names)
    assert all(abs(got[n] - scores[1][i] / (scores[0][i] + scores[1][i])) < 0.01 for i, n in enumerate(names))
