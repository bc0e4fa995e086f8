"""Language identification by a bidirectional gated recurrent network.

The network reads a text's UTF-8 bytes in both directions and gives every
position a probability for each language; a document has the mean of its
positions.  It is trained in numpy by backpropagation through time on a
bounded sample of labelled excerpts, and every text is read whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sentinela.llm.common import map_texts, unused_name
from sentinela.sources.tables import read_table

HIDDEN = 8  # units in each direction
SAMPLE_PER_LANGUAGE, EXCERPT_CHARS = 500, 400  # bounds of the training sample
STEPS, BATCH, TRAINED_BYTES = 160, 192, 48
# Texts are read in segments of this length, so many at a time.
SEGMENT_BYTES, SEGMENTS = 128, 2048
UNKNOWN = "und"


def squash(x: np.ndarray) -> np.ndarray:
    """A piecewise linear sigmoid."""
    return np.clip(0.25 * x + 0.5, 0.0, 1.0)


class Direction:
    """One direction of the network: a gated recurrent layer whose input
    weights are a table by byte, and its share of the output layer."""

    def __init__(self, classes: int, rng: np.random.Generator):
        h = HIDDEN
        self.weights = {
            "input": rng.normal(0, 0.3, (256, 3 * h)).astype(np.float32),
            "state": rng.normal(0, h**-0.5, (h, 3 * h)).astype(np.float32),
            "output": rng.normal(0, h**-0.5, (h, classes)).astype(np.float32),
        }

    def forward(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Scores (step, text, class) for bytes (step, text)."""
        h, w = HIDDEN, self.weights
        state = np.zeros((steps.shape[1], h), np.float32)
        scores = np.empty((*steps.shape, w["output"].shape[1]), np.float32)
        for t, chars in enumerate(steps):
            from_input, from_state = w["input"].take(chars, axis=0), state @ w["state"]
            gates = squash(from_input[:, : 2 * h] + from_state[:, : 2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            fresh = from_input[:, 2 * h :] + reset * from_state[:, 2 * h :]
            np.clip(fresh, -1, 1, out=fresh)
            new = fresh + update * (state - fresh)
            if keep is not None:
                keep.append((chars, state, from_state, gates, fresh, new))
            state = new
            np.matmul(state, w["output"], out=scores[t])
        return scores

    def backward(self, kept: list, errors: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights, back through time."""
        h, w = HIDDEN, self.weights
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        passed = np.zeros_like(kept[0][1])
        for (chars, state, from_state, gates, fresh, new), error in zip(reversed(kept), errors[::-1]):
            update, reset = gates[:, :h], gates[:, h:]
            grads["output"] += new.T @ error
            d_new = passed + error @ w["output"].T
            d_fresh = d_new * (1 - update) * (np.abs(fresh) < 1)
            d_gates = np.concatenate([d_new * (state - fresh), d_fresh * from_state[:, 2 * h :]], axis=1)
            d_gates *= 0.25 * ((gates > 0) & (gates < 1))
            d_state = np.concatenate([d_gates, d_fresh * reset], axis=1)
            np.add.at(grads["input"], chars, np.concatenate([d_gates, d_fresh], axis=1))
            grads["state"] += state.T @ d_state
            passed = d_new * update + d_state @ w["state"].T
        return grads


def probabilities(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


class LanguageModel:
    def __init__(self, languages: list[str], seed: int = 5):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.both = [Direction(len(languages), rng), Direction(len(languages), rng)]

    def train(self, excerpts: list[bytes], labels: np.ndarray, seed: int = 5) -> LanguageModel:
        """Adam on random cuts of the excerpts; every position has the label."""
        rng = np.random.default_rng(seed)
        size = max(TRAINED_BYTES, max(map(len, excerpts)))
        text = np.zeros((len(excerpts), size), np.uint8)
        for row, excerpt in zip(text, excerpts):
            row[:] = np.resize(np.frombuffer(excerpt, np.uint8), size)
        by_language = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        moments = [{k: [np.zeros_like(v), np.zeros_like(v)] for k, v in d.weights.items()} for d in self.both]
        for step in range(1, STEPS + 1):
            wanted = rng.integers(0, len(self.languages), BATCH)
            rows = np.array([rng.choice(by_language[k]) for k in wanted])
            starts = rng.integers(0, size - TRAINED_BYTES + 1, BATCH)
            bytes_ = text[rows[:, None], starts[:, None] + np.arange(TRAINED_BYTES)].T
            kept: list[list] = [[], []]
            scores = self.both[0].forward(bytes_, kept[0]) + self.both[1].forward(bytes_[::-1], kept[1])[::-1]
            errors = probabilities(scores)
            errors[:, np.arange(BATCH), wanted] -= 1
            errors /= errors.shape[0] * BATCH
            rate = 0.03 * min(1.0, 2.0 * (1 - step / (STEPS + 1)))
            for direction, memory, passes, error in zip(self.both, moments, kept, (errors, errors[::-1])):
                for name, grad in direction.backward(passes, error).items():
                    mean, square = memory[name]
                    mean += 0.1 * (grad - mean)
                    square += 0.01 * (grad * grad - square)
                    direction.weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return self

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities of the positions of each text."""
        counts = np.array([-(-len(t) // SEGMENT_BYTES) for t in texts])
        ends = np.cumsum(counts)
        padded = np.zeros(int(ends[-1]) * SEGMENT_BYTES, np.uint8)
        used = np.zeros(int(ends[-1]), np.int64)
        for text, count, end in zip(texts, counts, ends):
            start = (end - count) * SEGMENT_BYTES
            padded[start : start + len(text)] = np.frombuffer(text, np.uint8)
            used[end - count : end] = SEGMENT_BYTES
            if count:
                used[end - 1] = len(text) - (count - 1) * SEGMENT_BYTES
        padded = padded.reshape(-1, SEGMENT_BYTES)
        sums = np.zeros((len(padded), len(self.languages)))
        for at in range(0, len(padded), SEGMENTS):
            steps = np.ascontiguousarray(padded[at : at + SEGMENTS].T)
            scores = self.both[0].forward(steps)
            scores += self.both[1].forward(steps[::-1])[::-1]
            inside = np.arange(SEGMENT_BYTES)[:, None] < used[at : at + SEGMENTS]
            sums[at : at + SEGMENTS] = (probabilities(scores) * inside[:, :, None]).sum(axis=0)
        totals = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums, axis=0)])
        return (totals[ends] - totals[ends - counts]) / np.maximum([len(t) for t in texts], 1)[:, None]


def learn_languages(docs: DataFrame, may_learn: Column | bool = True) -> LanguageModel | None:
    """A model of the values of ``lang``, from ``SAMPLE_PER_LANGUAGE`` excerpts
    of each, of at most ``EXCERPT_CHARS`` characters; None without any."""
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1))).cast("int") + 1
    labelled = docs.where(F.lit(may_learn) if isinstance(may_learn, bool) else may_learn).where(
        F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}"))
    order = Window.partitionBy("lang").orderBy("order", "excerpt")
    sample = labelled.select("lang", F.xxhash64("doc_id").alias("order"), F.substring("text", start, F.lit(EXCERPT_CHARS)).alias("excerpt"))
    # The hashes are spread evenly, so those of twice the sample are known by
    # their value; without this, every task would send a sample of its own.
    sizes = F.broadcast(labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")))
    low = 2.0**64 * 2 * SAMPLE_PER_LANGUAGE / F.col("rows") - 2.0**63
    sample = sample.join(sizes, "lang").where(F.col("order").cast("double") <= low)
    rows = sample.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_PER_LANGUAGE).collect()
    rows = sorted((r.lang, r.place, r.excerpt.encode()) for r in rows if r.excerpt)
    if not rows:
        return None
    languages = sorted({r[0] for r in rows})
    return LanguageModel(languages).train([r[2] for r in rows], np.array([languages.index(r[0]) for r in rows]))


def has_letter() -> Column:
    return F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))


def predicted(model: LanguageModel, texts: pa.Array, readable: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; only ``readable`` ones are looked at."""
    known = np.array(readable.to_pylist(), bool)
    means = model.predict([t.as_py() if ok else b"" for t, ok in zip(texts.cast(pa.binary()), known)])
    best = means.argmax(axis=1)
    names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]
    return names, np.where(known, np.clip(means[np.arange(len(best)), best], 0, 1), 0.0)


def identify_languages(docs: DataFrame, model: LanguageModel | None, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred`` and ``score``, the
    language's mean probability.

    Texts that are NULL or hold no letter get ``und`` and 0, and so do all
    texts if there was nothing to learn from.
    """
    kept = docs.select(*[F.col(f"`{c}`") for c in keep])
    result = kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    if model is None:
        return result

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, score = predicted(model, *batch.columns[-2:])
        return pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(names), pa.array(score)], [*keep, "lang_pred", "score"])

    texts = docs.select(*[F.col(f"`{c}`").alias(f"kept_{k}") for k, c in enumerate(keep)], "text", has_letter())
    return map_texts(texts, predict, result.schema)


def keep_known_languages(docs: DataFrame, least_score: float = 0.3) -> DataFrame:
    """``docs`` without texts in no recognizable language; all columns stay as
    they are."""
    model = learn_languages(docs)
    if model is None:
        return docs.where(F.lit(False))

    def choose(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, score = predicted(model, batch.column("text"), batch.columns[-1])
        kept = (np.array(names) != UNKNOWN) & (score >= least_score)
        return pa.RecordBatch.from_arrays(batch.columns[:-1], batch.schema.names[:-1]).filter(pa.array(kept))

    return map_texts(docs.withColumn(unused_name(docs, "readable"), has_letter()), choose, docs.schema)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted languages; a quarter of the documents is held out of training."""
    docs = read_table(spark, tables, "documents", spread=False).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(docs, ~held_out)
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(texts, model, keep=["doc_id", "held_out"])
