"""Language identification with averaged subword embeddings.

A text is the mean of the vectors of its hashed byte n-grams; a linear softmax
over that mean names the language. Both are trained together by stochastic
gradient descent. As the model is linear up to the softmax, the trained vectors
are folded into one score per n-gram and language before they are applied.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelspark.llm.hashing import chunks
from panelspark.llm.text import table

_BITS = 16
_WIDTHS = (2, 3, 4)
# Bytes of letters stay (all of UTF-8 beyond ASCII counts); others become blanks.
_LETTER = np.zeros(256, dtype=np.uint8)
for _b in [*range(97, 123), *range(128, 256)]:
    _LETTER[_b] = _b


def _ngrams(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams of a lower-cased buffer, and their starts."""
    raw = _LETTER[np.frombuffer(data, dtype=np.uint8)]
    starts = np.flatnonzero((raw > 0) | np.concatenate([[True], raw[:-1] > 0]))  # one blank per gap
    raw = np.concatenate([raw[starts], np.zeros(3, np.uint8)]).astype(np.uint32)
    out = np.empty((len(_WIDTHS), len(starts)), dtype=np.int64)
    gram = raw[: len(starts)] + np.uint32(1)
    for width in range(2, max(_WIDTHS) + 1):
        gram = gram * np.uint32(0x01000193) + raw[width - 1 : width - 1 + len(starts)]
        if width in _WIDTHS:
            mixed = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            out[_WIDTHS.index(width)] = mixed >> np.uint32(32 - _BITS)
    return out, starts


@dataclass
class LanguageModel:
    """Scores per n-gram bucket and language, and the calibration of their sum."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    min_score: float = 0.0

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """One row of calibrated probabilities per text, each read to its end."""
        rows = []
        for _, run in chunks(texts, lower=True):
            buckets, starts = _ngrams(b"\n".join(run) + b"\n")
            ends = np.searchsorted(starts, np.cumsum([len(x) + 1 for x in run]))
            begins = np.concatenate([[0], ends[:-1]])
            total = np.zeros((len(run), len(self.languages)))
            filled = np.flatnonzero(ends > begins)
            for row in buckets:
                total[filled] += np.add.reduceat(self.scores[row], begins[filled], axis=0)
            mean = total / np.maximum(ends - begins, 1)[:, None] / len(_WIDTHS)
            rows.append(_softmax((mean + self.bias) * self.sharpness))
        return np.concatenate(rows) if rows else np.empty((0, len(self.languages)))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _snippets(texts: list[str], rng: np.random.Generator, words_seen: tuple[int, int] | None) -> list[bytes]:
    """A run of words from anywhere in each text, or all its words."""
    out = []
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").lower().split()
        size = int(rng.integers(words_seen[0], words_seen[1] + 1)) if words_seen else len(words)
        start = int(rng.integers(0, max(len(words) - size, 0) + 1))
        out.append(b" ".join(words[start : start + size]) + b" ")
    return out


def train(
    texts: list[str],
    labels: list[str],
    epochs: int = 8,
    dims: int = 16,
    seed: int = 1,
    words_seen: tuple[int, int] | None = (3, 60),
) -> LanguageModel:
    """Trains on labelled texts; a fifth is kept apart to calibrate the scores.

    Each step sees a run of ``words_seen`` words (least and most) from anywhere in a
    text, so that short texts are learned too; None shows whole texts.
    ``sharpness`` makes the probabilities of the held-back texts as likely as
    possible, and ``min_score`` is the score that all but one in a thousand of
    those named correctly reach: texts below it are rejected.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.array([languages.index(x) for x in labels])
    order = rng.permutation(len(texts))
    apart, seen = order[: len(order) // 5], order[len(order) // 5 :]
    vectors = rng.normal(0, 0.1, (1 << _BITS, dims)).astype(np.float32)
    weights = rng.normal(0, 0.1, (dims, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    steps, step = epochs * -(-len(seen) // 32), 0
    for _ in range(epochs):
        seen = rng.permutation(seen)
        for k in range(0, len(seen), 32):
            rows = seen[k : k + 32]
            grams = [_ngrams(x)[0].ravel() for x in _snippets([texts[i] for i in rows], rng, words_seen)]
            sizes = np.array([len(g) for g in grams])
            rate, step = 1.0 * (1 - step / steps), step + 1
            at = np.concatenate(grams)
            means = np.add.reduceat(vectors[at], np.cumsum([0, *sizes[:-1]]), axis=0) / sizes[:, None]
            error = _softmax(means @ weights + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            back = (error @ weights.T / sizes[:, None] * 20).astype(np.float32)  # each n-gram sees few texts
            weights -= rate * means.T @ error / 4
            bias -= rate * error.mean(axis=0) / 4
            np.subtract.at(vectors, at, rate * np.repeat(back, sizes, axis=0))
    model = LanguageModel(languages, (vectors @ weights).astype(np.float32), bias)
    if len(apart):
        logits = np.log(np.maximum(model.probabilities([texts[i] for i in apart]), 1e-12))
        tried = 2.0 ** np.arange(-3, 4, 0.25)
        fit = [np.log(np.maximum(_softmax(logits * s)[np.arange(len(apart)), y[apart]], 1e-9)).mean() for s in tried]
        model.sharpness = float(tried[int(np.argmax(fit))])
        scores = _softmax(logits * model.sharpness)
        right = scores.max(axis=1)[scores.argmax(axis=1) == y[apart]]
        model.min_score = min(float(np.quantile(right, 0.001)), 0.5) if len(right) else 0.0
    return model


def sample(docs: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` different texts of each language, drawn by a hash of the text.

    Twice as many rows as needed are drawn first. Copies are dropped among these, so a
    text that makes up half of all rows counts once.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    share = F.lit(0.0)
    for r in known.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == r["lang"], 2 * per_language / r["count"]).otherwise(share)
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30))
    drawn = known.where(draw < share * (1 << 30)).dropDuplicates(["lang", "text"])
    place = F.row_number().over(W.partitionBy("lang").orderBy(draw, "text"))
    return drawn.withColumn("place", place).where(F.col("place") <= per_language).drop("place")


def fit(docs: DataFrame, per_language: int = 1500) -> LanguageModel:
    """Trains on at most ``per_language`` documents of each language in ``lang``.

    This is the one bounded sample here, from all rows of ``docs`` with a text and
    a label.
    """
    rows = sample(docs, per_language).orderBy("lang", "text").toArrow().to_pydict()
    used = [(t, x) for t, x in zip(rows["text"], rows["lang"]) if any(map(str.isalpha, t))]
    if not used:
        languages = sorted(set(rows["lang"])) or ["und"]
        return LanguageModel(languages, np.zeros((1 << _BITS, len(languages)), np.float32), np.zeros(len(languages), np.float32))
    return train([t for t, _ in used], [x for _, x in used])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, its probability ``score`` and ``accepted``.

    The whole ``text`` is read. A text without a letter, or NULL, is ``und``
    with score 0. ``accepted`` is false for those and for scores below the
    model's calibrated limit. Columns of these names are replaced.
    """
    added = ["lang_pred", "score", "accepted"]
    columns = [c for c in docs.columns if c not in added]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array([*shared.value.languages, "und"], dtype=object)
        for batch in batches:
            p = shared.value.probabilities(batch["text"].tolist())
            lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in batch["text"]], dtype=bool)
            score = np.where(lettered, p.max(axis=1), 0.0)
            yield batch[columns].assign(
                lang_pred=names[np.where(lettered, p.argmax(axis=1), len(names) - 1)],
                score=score,
                accepted=lettered & (score >= shared.value.min_score),
            )

    schema = docs.select(*columns).schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return docs.mapInPandas(predict, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a model that never saw a quarter of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out())
    model = fit(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted"
    )
