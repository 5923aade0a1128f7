"""The manifest, hard negatives and text quality, on small rows made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakesmith.llm import merkle_manifest
from lakesmith.llm.hard_negatives import hard_negatives, score_bounds
from lakesmith.llm.merkle_manifest import group_label, manifest, proof_and_fold, row_digest
from lakesmith.llm.quality_network import fit_quality, score_quality, trained_network


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(digests):
    while len(digests) > 1:
        digests = [sha(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
    return digests[0]


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_matches_trees_built_at_once(spark, monkeypatch, levels):
    # with two levels a band the larger trees need several
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "RUN", 1 << levels)
    sizes = {"en": 37, "dé": 16, None: 5, "": 1, "-": 2}
    rows = [(i * 3, lang, None if i % 5 == 0 else f"tëxt {i}", "x") for lang, n in sizes.items() for i in range(n)]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame(rows, "id long, lang string, text string, low string").repartition(5)
    leaves = docs.select("id", "low", "lang", group_label("lang").alias("tree"), row_digest(F.col("id"), F.col("lang"), F.col("text")).alias("digest")).drop("low")
    found = manifest(leaves, ["id"]).withColumn("x", proof_and_fold("digest", "path")).collect()
    field = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    digest = {(i, lang): sha(field(i), field(lang), field(text)) for i, lang, text, _ in rows}
    subroots = {lang: root_of([digest[i * 3, lang] for i in range(n)]) for lang, n in sizes.items()}
    root = root_of([subroots[x] for x in sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))])
    assert len(found) == len(rows)
    for row in found:
        assert (row.digest, row.subroot, row.root, row.x.folded) == (digest[row.id, row.lang], subroots[row.lang], root, root)
    other = leaves.withColumn("digest", F.when(F.col("id") == 9, "0" * 64).otherwise(F.col("digest")))
    assert manifest(other, ["id"]).first().root != root


def test_manifest_of_repeated_rows_and_of_none(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "id long, lang string")
    leaves = rows.select("id", group_label("lang").alias("tree"), row_digest(F.col("id"), F.col("lang")).alias("digest"))
    none, one = sha("-", "1:a"), sha("1:1", "1:a")
    assert {r.root for r in manifest(leaves, ["id"]).collect()} == {root_of([none, one, one])}
    assert manifest(leaves.limit(0), ["id"]).count() == 0


def test_hard_negatives_match_all_pairs(spark):
    pick = np.random.default_rng(4)
    rows = [(i, int(pick.integers(0, 4)), [float(x) for x in pick.normal(0, 1, 6) + 1]) for i in range(300)]
    rows += [(i, i % 3, [0.5] * 6) for i in range(300, 340)]  # ties
    rows += [(400, None, [1.0] * 6), (401, 1, None), (402, 1, [math.nan] * 6), (403, 1, [1.0] * 5 + [None]), (404, 1, [0.0] * 6), (405, 1, [1.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + rows[:3]], "vec_id long, label int, embedding array<double>, rank string").repartition(4)
    found = sorted(tuple(r) for r in hard_negatives(table, table.filter("vec_id % 20 = 0")).collect())
    used = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows if i < 400 or i == 404}
    score = lambda a, b: sum(x * y for x, y in zip(used[a][1], used[b][1]))
    expected = []
    for anchor in (i for i in used if i % 20 == 0):
        near = sorted((-score(anchor, i), i) for i in used if i != anchor)
        for s, positive in [x for x in near if used[x[1]][0] == used[anchor][0]][:5]:
            other = [x for x in near if used[x[1]][0] != used[anchor][0] and 30 * -s <= 100 * -x[0] <= 90 * -s][:10]
            expected += [(anchor, positive, n, i, -s, -t) for n, (t, i) in enumerate(other, 1)]
    assert found == sorted(expected) and len(found) > 100
    assert hard_negatives(table.limit(0), table).count() == 0


def test_score_bounds_hold():
    pick = np.random.default_rng(1)
    vectors, references = pick.integers(-300, 300, (500, 8)), pick.normal(0, 1, (4, 8))
    references /= np.linalg.norm(references, axis=1)[:, None]
    norms = np.linalg.norm(vectors, axis=1)
    angles = np.arccos(np.clip(vectors @ references.T / norms[:, None], -1, 1))
    for i in range(50):
        low, high = score_bounds(angles[i], norms[i], angles, norms)
        scores = vectors @ vectors[i]
        assert (low <= scores).all() and (scores <= high).all()


def made_up_texts(count, seed):
    """Plain words, against words with symbols behind them or one word over and over."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdefghijklmno", k=pick.randint(2, 7)))
    texts = []
    for i in range(count):
        words = [word() for _ in range(pick.randint(20, 200))]
        if i % 4 == 0:
            words = [w + "%%%" for w in words]
        elif i % 4 == 1:
            words = [w for w in words[:10] for _ in range(15)]
        texts.append((i, " ".join(words), int(i % 4 > 1)))
    return texts


def test_quality_is_learned(spark):
    texts = made_up_texts(240, 1)
    docs = spark.createDataFrame([(i, x) for i, x, _ in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in texts] + [(None, 1), (3, None)], "doc_id long, quality int")
    network = fit_quality(docs, labels)
    fresh = made_up_texts(80, 2) + [(1000, None, None), (1001, "", None), (1002, "x", None), (1003, "ab " * 400_000, 0)]
    scored = score_quality(spark.createDataFrame([(i, x, "z") for i, x, _ in fresh], "doc_id long, text string, text_quality string"), network)
    found = {r.doc_id: r.text_quality for r in scored.collect()}
    right = [(found[i] >= 0.5) == bool(y) for i, _, y in fresh if y is not None]
    assert np.mean(right) > 0.95
    assert all(0 <= x <= 1 for x in found.values()) and found[1000] == found[1001]


def test_gradients_match_differences():
    texts = [x.encode() for _, x, _ in made_up_texts(12, 3)]
    labels = np.array([y for *_, y in made_up_texts(12, 3)], float)
    network = trained_network([x.decode() for x in texts][:8], labels[:8])

    def loss():
        chance = np.clip(network.probability(network.features(texts)[0].astype(float)), 1e-9, 1 - 1e-9)
        return -np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance))

    gradient = network.gradients(texts, labels)
    for part, places in (("weights", [0, 3, 8, 9]), ("offsets", [1, 5])):
        values = getattr(network, part)
        for i in places:
            kept, around = values[i], []
            for shift in (1e-2, -1e-2):
                values[i] = kept + shift
                around.append(loss())
            values[i] = kept
            assert (around[0] - around[1]) / 2e-2 == pytest.approx(gradient[1 if part == "offsets" else 2][i], abs=3e-3)
