"""Personal data in texts, found by weak supervision.

Strict patterns find e-mail and IP addresses, card and phone numbers, and looser
patterns propose more spans.  Labelers vote on all of them: a validity check,
word lists, the words around the span and its borders.
Expectation-maximisation estimates how reliable each labeler is from how the
votes agree over the whole corpus, and a logistic classifier trained on the
result decides which of the proposed spans count.  Strict matches always do.

Only the number of spans per combination of votes reaches the driver, and
there are at most ``4 * 3**5 * 3`` combinations.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.common import map_texts, stored
from sentinela.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting inside a run of digits or giving back digits never finds more.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIGIT = re.compile("[0-9]")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

LOOSE = (
    ("email", re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?(?:\(at\)|\[at\]|\{at\}) ?[\w-]{1,64}(?: ?(?:\.|\(dot\)|\[dot\]|\{dot\}) ?[A-Za-z][\w-]{0,62})+")),
    ("ip", re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])")),
    ("card", re.compile(r"(?<![\w.])[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![\w.])|(?<![\w-])3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![\w-])")),
    ("phone", re.compile(r"(?<![\w.+/-])(?:\([0-9]{2,4}\) ?|0[0-9]{1,4}[ ./-]|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w/-])")),
)
MAIL_DOMAINS = frozenset("com org net edu gov io info de fr es uk it pt br eu ch at".split())
NEARBY_WORDS = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact|write|kontakt|courriel|correo|schreib)"),
    "ip": re.compile(r"(?i)\b(?:ip|address|adresse|host|server|login|client|direcci)"),
    "card": re.compile(r"(?i)\b(?:card|visa|master|amex|credit|karte|carte|tarjeta|kredit)"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax|cell|ruf|telefon|t[eé]l[eé]fono?|m[oó]vil|appel)"),
}
OTHER_NUMBERS = re.compile(r"(?i)\b(?:isbn|issn|doi|version|order|invoice|serial|ticket|section|page|rev|build)\b[^\n]{0,12}\Z")
LABELERS = 5

SPANS = "array<struct<kind: int, start: int, end: int, votes: int>>"
# The votes on a span of a strict pattern are stored as -1 minus their number.


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def strict_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """``kind, start, end`` of the matches that always count."""
    end, at = 0, text.find("@")
    while at >= 0:
        # The characters before an @ are looked at backwards, in growing pieces.
        size = 64
        local = LOCAL_PART.search(text, max(end, at - size), at)
        while local and local.start() > end and local.start() == at - size:
            size *= 8
            local = LOCAL_PART.search(text, max(end, at - size), at)
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield 0, local.start(), domain.end()
            end = domain.end()
        at = text.find("@", max(at + 1, end))
    if not DIGIT.search(text):
        return
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            yield 1, match.start(), match.end()
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                yield 2, match.start(), match.end()
    for match in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            yield 3, match.start(), match.end()


def votes_on(text: str, kind: str, start: int, end: int) -> int:
    """The labelers' votes on a span (0 against, 1 no opinion, 2 for) and its
    length in three steps, as one number."""
    found, before = text[start:end], text[max(0, start - 40) : start]
    digits = "".join(filter(str.isdigit, found))
    valid = {
        "email": len(found) <= 254, "ip": len(set(found)) > 3, "phone": 8 <= len(digits) <= 15 and len(set(digits)) > 2,
        "card": 13 <= len(digits) <= 19 and passes_luhn(digits),
    }[kind]
    listed = {
        "email": re.split(r"\W+", found.lower())[-1] in MAIL_DOMAINS, "ip": found[:1] in "23fF", "card": digits[:1] in "3456",
        "phone": found[0] in "(0" or digits[3:6] == "555",
    }[kind]
    nearby = bool(NEARBY_WORDS[kind].search(before))
    other = bool(OTHER_NUMBERS.search(before))
    apart = text[start - 1 : start] in ("", " ", "\n", ":", "(", "<", "\t") and text[end : end + 1] in ("", " ", "\n", ".", ",", ")", ">", ";", "\t")
    votes = (2 * valid, 2 * listed, 1 + nearby, 1 - other, 2 * apart)
    code = KINDS.index(kind) * 3 + min((end - start) // 12, 2)
    for vote in votes:
        code = code * 3 + vote
    return code


def united(spans: list[tuple[int, int, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of what the spans cover, ascending."""
    starts, ends = [], []
    for start, end in sorted((start, end) for _, start, end, _ in spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def find_spans(text: str | None) -> list[tuple[int, int, int, int]]:
    """Strict and proposed spans, in the order of kind and start."""
    if not text:
        return []
    spans = [(kind, start, end, -1 - votes_on(text, KINDS[kind], start, end)) for kind, start, end in strict_spans(text)]
    for kind, pattern in LOOSE:
        if not (DIGIT.search(text) if kind != "email" else "at)" in text or "at]" in text or "at}" in text):
            continue
        if kind == "ip" and text.count(":") < 7:
            continue
        starts, ends = united(spans)
        for match in pattern.finditer(text):
            start, end = match.span()
            place = bisect_right(ends, start)
            if place == len(ends) or starts[place] >= end:
                spans.append((KINDS.index(kind), start, end, votes_on(text, kind, start, end)))
    return sorted(spans)


def unpack(code: int) -> tuple[int, int, list[int]]:
    votes = []
    for _ in range(LABELERS):
        code, vote = divmod(code, 3)
        votes.insert(0, vote)
    return code // 3, code % 3, votes


def accepted_votes(counts: dict[int, int], rounds: int = 30) -> list[int]:
    """Combinations of votes whose spans count, by expectation-maximisation
    over the labelers and a classifier trained on its result."""
    if not counts:
        return []
    codes, weight = sorted(counts), np.array([counts[c] for c in sorted(counts)], float)
    parts = [unpack(c) for c in codes]
    votes = np.array([p[2] for p in parts])
    one_hot = np.eye(3)[votes]  # combination, labeler, vote
    truth = 1 / (1 + np.exp(-(votes - 1).sum(axis=1)))  # at first: the majority
    for _ in range(rounds):
        chances = []
        for side in (truth, 1 - truth):
            # One vote in each direction is assumed beforehand, two in the likely one.
            seen = np.einsum("c,clv->lv", weight * side, one_hot) + ([1, 1, 2] if side is truth else [2, 1, 1])
            chances.append(np.log(seen / seen.sum(axis=1, keepdims=True)))
        prior = (weight @ truth + 1) / (weight.sum() + 2)
        margin = np.log(prior / (1 - prior)) + np.einsum("clv,lv->c", one_hot, chances[0] - chances[1])
        truth = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
    features = np.concatenate(
        [one_hot.reshape(len(codes), -1), np.eye(len(KINDS))[[p[0] for p in parts]], np.eye(3)[[p[1] for p in parts]]], axis=1)
    beta = np.zeros(features.shape[1])
    share = weight / weight.sum()
    for _ in range(2000):
        guess = 1 / (1 + np.exp(-features @ beta))
        beta -= features.T @ (share * (guess - truth)) + 1e-4 * beta
    # Invalid numbers never count, however many other labelers agree.
    return [c for c, p, v in zip(codes, features @ beta, votes) if p > 0 and v[0] == 2]


def mark_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, found``: strict and proposed spans of every row."""

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        names = ("kind", "start", "end", "votes")
        found = [[dict(zip(names, s)) for s in find_spans(t)] for t in batch.column(1).to_pylist()]
        kind = pa.list_(pa.struct([(n, pa.int32()) for n in names]))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "found"])

    return map_texts(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), find, f"doc_id bigint, found {SPANS}")


def learn_votes(found: DataFrame) -> list[int]:
    votes = found.select(F.explode("found.votes").alias("votes")).select(F.when(F.col("votes") < 0, -1 - F.col("votes")).otherwise(F.col("votes")).alias("votes"))
    return accepted_votes({r.votes: r.n for r in votes.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()})


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans``: strict matches, and all spans that count, of
    every row.  NULL and empty texts have none."""
    found = stored(mark_spans(docs), "personal_data")
    counted = learn_votes(found)
    return found.select(
        "doc_id", F.filter("found", lambda s: s["votes"] < 0).alias("base"), F.filter("found", lambda s: (s["votes"] < 0) | s["votes"].isin(counted)).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, such as
    ``<EMAIL>``, and ``n_chars`` (if there) counted anew.  Other texts stay as
    they are."""
    counted = set(learn_votes(mark_spans(docs)))
    schema = docs.schema

    def masked(text: str | None) -> str | None:
        spans = sorted((start, end, kind) for kind, start, end, votes in find_spans(text) if votes < 0 or votes in counted)
        parts, at = [], 0
        for start, end, kind in spans:
            if start >= at:
                parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if spans else text

    def mask(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [masked(t) for t in batch.column("text").to_pylist()]
        new = {"text": pa.array(texts, pa.string())}
        return pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in batch.schema.names], batch.schema.names)

    result = map_texts(docs, mask, schema)
    return result.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")) if "n_chars" in docs.columns else result


def span_list(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where the documents hold personal data."""
    found = find_personal_data(read_table(spark, tables, "documents", spread=False))
    count = lambda number: F.size(F.filter("base", lambda s: s["kind"] == number)).cast("bigint")
    counts = [count(number).alias(f"n_{kind}") for number, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
