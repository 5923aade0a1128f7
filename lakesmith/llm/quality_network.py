"""Text quality by a small convolutional network over bytes, written in numpy.

Learned filters slide over the bytes of a text. Their positive responses are averaged over
chunks of 256 bytes that overlap by half and cover the whole text, and the strongest chunk
counts for each filter. Text that repeats itself with a short period can't be seen by filters
as wide as a few bytes, so the share of bytes that equal the one a period before, at the best
period, goes the same way. A last layer combines everything into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.tables import read_table

FILTERS, WIDTH = 8, 5
#: Half a chunk, in bytes.
STEP = 128
PERIODS = range(2, 25)
#: Labelled texts that the network learns from, at most about (chosen by a hash of doc_id), and their longest size in bytes.
TRAINING_TEXTS, TRAINING_BYTES = 2_000, 16_384
ROUNDS, BATCH, RATE = 16, 32, 0.02
#: Bytes of texts that are worked on at a time.
SLICE = 1 << 18
#: Places that the filters look at in one go, few enough for the processor's cache.
BLOCK = 1 << 14
THRESHOLD = 0.7
#: Stands for "no byte" behind the end of a text.
END = 256


def text_slices(texts: Sequence[str | None], size: int = SLICE) -> Iterator[list[bytes]]:
    """The texts as UTF-8 in groups of about ``size`` bytes; a longer text comes alone."""
    group, held = [], 0
    for text in texts:
        data = text.encode("utf-8", "replace") if text else b""
        if group and held + len(data) > size:
            yield group
            group, held = [], 0
        group.append(data)
        held += len(data)
    if group:
        yield group


def _padded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, each filled up to whole steps (one at least), and each text's first step."""
    steps = np.array([max(1, -(-len(x) // STEP)) for x in texts])
    first = np.concatenate(([0], np.cumsum(steps)))
    flat = np.full(first[-1] * STEP + WIDTH, END, np.int16)
    for at, text in zip(first, texts):
        flat[at * STEP : at * STEP + len(text)] = np.frombuffer(text, np.uint8)
    return flat, first


@dataclass
class QualityNetwork:
    """Filters (place in the window, byte, filter), their offsets and the last layer's weights."""

    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray

    @staticmethod
    def new(seed: int = 11) -> QualityNetwork:
        random = np.random.default_rng(seed)
        filters = random.normal(0, 0.3, (WIDTH, END + 1, FILTERS)).astype(np.float32)
        filters[:, END] = -100  # windows that reach over the end of a text don't respond
        return QualityNetwork(filters, np.zeros(FILTERS, np.float32), random.normal(0, 0.1, FILTERS + 2).astype(np.float32))

    def _responses(self, flat: np.ndarray) -> np.ndarray:
        """The sum of each filter's positive responses in each step."""
        size = len(flat) - WIDTH
        sums = np.empty((size // STEP, FILTERS), np.float32)
        total, one = np.empty((BLOCK, FILTERS), np.float32), np.empty((BLOCK, FILTERS), np.float32)
        for start in range(0, size, BLOCK):  # whole steps
            count = min(BLOCK, size - start)
            seen = flat[start : start + count + WIDTH].astype(np.intp)
            total[:count] = self.offsets
            for place in range(WIDTH):
                # every byte is a row of the table, and "clip" spares numpy a copy
                total[:count] += np.take(self.filters[place], seen[place : place + count], axis=0, out=one[:count], mode="clip")
            sums[start // STEP : (start + count) // STEP] = np.maximum(total[:count], 0, out=one[:count]).reshape(-1, STEP, FILTERS).sum(axis=1)
        return sums

    def features(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's strongest chunk per filter, best period and a constant; with those chunks' first steps and the bytes."""
        flat, first = _padded(texts)
        real = (flat[:-WIDTH] != END).reshape(-1, STEP).sum(axis=1)
        size = len(flat) - WIDTH
        echoes = np.zeros((size // STEP, len(PERIODS)), np.float32)
        for i, period in enumerate(PERIODS):
            same = np.zeros(size, bool)
            same[period:] = (flat[period:size] == flat[: size - period]) & (flat[period:size] != END)
            echoes[:, i] = same.reshape(-1, STEP).sum(axis=1)
        sums = np.concatenate([self._responses(flat), echoes], axis=1)
        # a chunk is a step and the next one of the same text; a text's last step only follows
        last = np.zeros(len(real), bool)
        last[first[1:] - 1] = True
        alone = np.diff(first) == 1
        after, more = np.append(sums[1:], sums[:1], axis=0), np.append(real[1:], real[:1])
        chunks = np.where(last[:, None], sums, sums + after) / np.maximum(1, np.where(last, real, real + more))[:, None]
        chunks[last & ~np.isin(np.arange(len(last)), first[:-1][alone])] = -1
        top = np.maximum.reduceat(chunks, first[:-1], axis=0)
        found = np.concatenate([top[:, :FILTERS], top[:, FILTERS:].max(axis=1, keepdims=True), np.ones((len(texts), 1))], axis=1)
        strongest = np.array([first[i] + chunks[first[i] : first[i + 1], :FILTERS].argmax(axis=0) for i in range(len(texts))])
        return found.astype(np.float32), strongest, flat

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        return np.concatenate([np.zeros(0), *[self.probability(self.features(some)[0]) for some in text_slices(texts)]])

    def gradients(self, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
        """Mean gradients of the log loss; only the strongest chunk of each filter has a part in it."""
        features, strongest, flat = self.features(texts)
        error = (self.probability(features) - labels) / len(texts)
        filters, offsets = np.zeros_like(self.filters), np.zeros_like(self.offsets)
        at = strongest[:, :, None] * STEP + np.arange(2 * STEP)
        at = np.minimum(at, len(flat) - WIDTH - 1)
        for f in range(FILTERS):
            seen = [flat[at[:, f] + place] for place in range(WIDTH)]
            active = sum(self.filters[place][:, f][seen[place]] for place in range(WIDTH)) + self.offsets[f] > 0
            share = (error * self.weights[f])[:, None] * active / (2 * STEP)
            offsets[f] = share.sum()
            for place in range(WIDTH):
                filters[place, :, f] = np.bincount(seen[place].ravel(), share.ravel(), END + 1)
        filters[:, END] = 0
        return [filters, offsets, features.T @ error]


def trained_network(texts: Sequence[str | None], labels: np.ndarray, seed: int = 11) -> QualityNetwork:
    """A network fitted by Adam; both labels weigh as they come."""
    network, random = QualityNetwork.new(seed), np.random.default_rng(seed)
    data = [x.encode("utf-8", "replace") if x else b"" for x in texts]
    parts = ("filters", "offsets", "weights")
    means, squares, step = [0.0] * 3, [0.0] * 3, 0
    for now in range(ROUNDS):
        order = random.permutation(len(data))
        rate = RATE * (1 - now / ROUNDS)
        for start in range(0, len(order), BATCH):
            chosen = order[start : start + BATCH]
            step += 1
            for i, gradient in enumerate(network.gradients([data[x] for x in chosen], labels[chosen])):
                means[i] = 0.9 * means[i] + 0.1 * gradient
                squares[i] = 0.99 * squares[i] + 0.01 * gradient**2
                move = means[i] / (1 - 0.9**step) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
                setattr(network, parts[i], (getattr(network, parts[i]) - (rate * (5 if i == 2 else 1)) * move).astype(np.float32))
    return network


def fit_quality(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> QualityNetwork:
    """A network from at most about ``texts`` labelled documents of up to TRAINING_BYTES bytes.

    ``labels`` has doc_id and quality (0 or 1); rows with a NULL in either are left out, and
    repeated ones count once. Without labels every text gets about the same score.
    """
    known = labels.select("doc_id", F.col("quality").cast("long").alias("quality")).filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, texts / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # a bounded number of rows of two numbers
    rows = docs.select("doc_id", "text").filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= TRAINING_BYTES).join(F.broadcast(chosen), "doc_id")
    sample = rows.toPandas().sort_values(["doc_id", "text"], kind="stable")
    return trained_network(list(sample["text"]), sample["quality"].to_numpy(float))


def score_quality(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """``docs`` with ``text_quality`` (0 to 1, higher is better), from each whole text.

    NULL counts as empty. A column of this name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts))

    return docs.withColumn("text_quality", scored("text"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, learned from labels outside the held-out quarter."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    network = fit_quality(docs, labels.filter(~held_out))
    scored = score_quality(docs.select("doc_id", "text"), network)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("text_quality").alias("score"), (F.col("text_quality") >= THRESHOLD).cast("int").alias("predicted"))
