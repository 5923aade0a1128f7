"""Toxic passages by maximum-scoring segments, and a calibrated score for each document.

Words get log-odds between toxic and clean labelled texts, shrunk by a Dirichlet prior in
proportion to their overall frequency. A linear scan finds every maximal segment of a text
by these scores. How surprising a segment's score is in clean text of that length follows
an extreme-value distribution; the surprise of all segments together is turned into the
probability of the label.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.tables import read_table

#: Labelled rows that the model is fitted on, at most (chosen by a hash of doc_id).
TRAINING_ROWS = 200_000
#: Words are counted by hash in this many slots, which bounds the model at any vocabulary.
SLOTS = 1 << 18
#: Weight of the prior in words, and what each word costs, which makes clean text score below 0.
PRIOR_WORDS, WORD_COST = 20_000.0, 0.7
#: A segment counts as significant from this many expected occurrences in clean text down.
SIGNIFICANT = 0.05
THRESHOLD = 0.3

_WORD = re.compile(r"[^\W\d_]+")


class Slots(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        slot = self[word] = xxhash.xxh3_64_intdigest(word) % SLOTS
        return slot


def text_slots(texts, slots: Slots) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all words of ``texts``, and each text's bounds in them."""
    found = [np.fromiter(map(slots.__getitem__, _WORD.findall(x.lower()) if x else ()), np.int64) for x in texts]
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int64)
    return np.concatenate([np.zeros(0, np.int64), *found]), bounds


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``start, end, score`` in linear time.

    A segment is maximal if no shorter or longer one that overlaps it scores higher and all
    its own prefixes and suffixes are positive. Segments don't overlap.
    """
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    # start, end, sum before, sum after, and the place of the nearest earlier segment that starts lower
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, end, left, right = at, at + 1, float(sums[at]), float(sums[at + 1])
        k = len(found) - 1
        while True:
            # segments that don't start lower can't grow over this one, nor can those that they link past
            while k >= 0 and found[k][2] >= left:
                k = found[k][4]
            if k < 0 or found[k][3] >= right:
                break
            start, _, left, _, lower = found[k]
            del found[k:]
            k = lower
        found.append((start, end, left, right, k))
    return [(start, end, right - left) for start, end, left, right, _ in found]


@dataclass
class ToxicityModel:
    """Scores by slot, the extreme-value constants of clean text and the final weights."""

    scores: np.ndarray
    decay: float
    rate: float
    weights: np.ndarray

    def features(self, texts, slots: Slots) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """Surprise of the best segment and of all significant ones, with the segments (in words)."""
        flat, bounds = text_slots(texts, slots)
        scores, rows, passages = self.scores[flat], [], []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            room = math.log(self.rate * (end - start + 1))
            surprise = [(a, b, self.decay * score - room) for a, b, score in maximal_segments(scores[start:end])]
            telling = [x for x in surprise if x[2] >= -math.log(SIGNIFICANT)]
            rows.append((1.0, min(40.0, max((x[2] for x in surprise), default=-5.0)), min(10.0, math.log1p(sum(x[2] for x in telling))), min(5.0, len(telling))))
            passages.append(telling)
        return np.array(rows).reshape(-1, 4), passages

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def _slot_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    slots, counts = Slots(), np.zeros((2, SLOTS), np.int64)
    for batch in batches:
        flat, bounds = text_slots(batch["text"], slots)
        # a text counts once for each of its words, so one that repeats a word proves no more
        once = np.unique(np.repeat(np.arange(len(batch)), np.diff(bounds)) * SLOTS + flat)
        flat, label = once % SLOTS, batch["toxic"].to_numpy()[once // SLOTS]
        for kind in (0, 1):
            counts[kind] += np.bincount(flat[label == kind], minlength=SLOTS)
    used = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"slot": used, "clean": counts[0][used], "toxic": counts[1][used]})


def word_scores(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log-odds of each slot between the two counts of texts under a shared Dirichlet prior, less the cost.

    Odds that the counts leave in doubt are drawn towards 0 by two standard errors.
    """
    both = clean + toxic
    prior = PRIOR_WORDS * both / max(1.0, both.sum()) + 0.01
    odds = lambda x: np.log((x + prior) / (x.sum() + prior.sum() - x - prior))
    delta, error = odds(toxic) - odds(clean), np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    return np.sign(delta) * np.maximum(0, np.abs(delta) - 2 * error) - WORD_COST


def extreme_value_decay(scores: np.ndarray, clean: np.ndarray) -> float:
    """The positive root of sum(share * exp(decay * score)) = 1 over the words of clean text."""
    share = clean / max(1.0, clean.sum())
    low, high = 1e-6, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(np.minimum(middle * scores, 600)) < 1 else (low, middle)
    return low


def _fitted_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + 1e-2 * np.eye(len(weights))
        weights += np.linalg.solve(curve, features.T @ (labels - chance) - 1e-2 * weights)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from at most about ``rows`` labelled documents, chosen by a hash of doc_id.

    ``labels`` has doc_id and toxic (0 or 1); rows with a NULL in either are left out, and
    repeated ones count once. Without labels of both kinds all scores are near 0.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("long").alias("toxic")).filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # at most about TRAINING_ROWS rows of two numbers
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    counted = known.mapInPandas(_slot_counts, "slot long, clean long, toxic long").groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    clean, toxic = np.zeros(SLOTS), np.zeros(SLOTS)
    clean[counted["slot"]], toxic[counted["slot"]] = counted["clean"], counted["toxic"]
    scores = word_scores(clean, toxic)
    model = ToxicityModel(scores, extreme_value_decay(scores, clean), 0.1, np.zeros(4))

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = Slots()
        for batch in batches:
            found = model.features(batch["text"], slots)[0]
            yield pd.DataFrame(found, columns=["a", "b", "c", "d"]).round(2).assign(toxic=batch["toxic"].to_numpy())

    sample = known.mapInPandas(featured, "a double, b double, c double, d double, toxic long").toPandas().to_numpy(float)
    if len(sample):
        model.weights = _fitted_weights(sample[:, :4], sample[:, 4])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages`` (start and end in words, surprise).

    Every row is scored by its whole text; NULL and empty texts get the score of a text
    without any toxic passage. Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("toxicity double, toxic_passages array<struct<start:int,end:int,surprise:double>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        slots = Slots()
        for texts in batches:
            features, passages = shared.value.features(texts, slots)
            rows = [[dict(start=a, end=b, surprise=x) for a, b, x in found] for found in passages]
            yield pd.DataFrame({"toxicity": shared.value.probability(features), "toxic_passages": rows})

    return docs.withColumn("_scored", scored("text")).withColumns({"toxicity": F.col("_scored.toxicity"), "toxic_passages": F.col("_scored.toxic_passages")}).drop("_scored")


def held_out(doc_id: str = "doc_id"):
    """Rows kept for measuring the model: crc32 of the id's text leaves 2 when divided by 4."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside the held-out quarter."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = fit_toxicity(docs, labels.filter(~held_out()))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "toxic_passages",
    )
