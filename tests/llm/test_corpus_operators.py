"""Corpus operators against brute force, on small rows made up for the tests."""

import os
import random
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakesmith.llm import packing, personal_data, repeated_passages, secret_scan, source_mixing, token_counts, toxicity
from lakesmith.llm.fingerprints import Lexicon, fit_lexicon, with_fingerprints
from lakesmith.llm.near_duplicates import near_duplicate_components
from lakesmith.llm.nearest_vectors import nearest_neighbours

SCHEMA = "doc_id long, text string, source string, node long, size string, n_chars long"


def made_up_documents():
    """Prose with near and exact copies, shared passages, and odd rows."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 6))) for _ in range(400)]
    prose = lambda n: pick.choices(words, k=n)
    texts, shared = [prose(pick.randint(5, 200)) for _ in range(60)], prose(70)
    for i in range(40):
        copy = list(texts[i % 7 + 10])
        for _ in range(pick.randint(0, 6)):
            copy[pick.randrange(len(copy))] = pick.choice(words)
        texts.append(copy)
    texts += [prose(20) + shared[: pick.randint(45, 70)] + prose(10) for _ in range(8)]
    rows = [" ".join(x) for x in texts] + [None, "", "  \n\t", "one", "ONE", "two words", "x" * 30_000, "é ß   z"]
    return [(i * 3 + 1, text, None if i % 9 == 0 else f"s{i % 4}", i, "x", 0) for i, text in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    sets = {row[0]: shingles(row[1]) for row in rows}
    root = {x: x for x in sets}
    for a, b in combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0 and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {x: low if y == high else y for x, y in root.items()}
    found = {row.doc_id: row for row in near_duplicate_components(docs).collect()}
    assert {x: y.component_id for x, y in found.items()} == root
    assert {x: y.n_shingles for x, y in found.items()} == {x: len(y) for x, y in sets.items()}
    assert all(row.kept == (row.doc_id == row.component_id) for row in found.values())
    assert near_duplicate_components(empty).count() == 0


def test_null_and_repeated_ids_keep_their_rows(spark):
    text = "a b c d e f g h"
    odd = spark.createDataFrame([(None, text), (2, text), (2, text), (3, text)], "doc_id long, text string")
    assert sorted((row.doc_id or 0, row.component_id or 0, row.kept) for row in near_duplicate_components(odd).collect()) == [(0, 0, True), (2, 2, True), (2, 2, True), (3, 2, False)]


def without_repeats(rows):
    seen, expected = {}, {}
    for doc_id, text, *_ in sorted(rows):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i : i + 50]), doc_id) != doc_id:
                gone[i : i + 50] = [True] * 50
        expected[doc_id] = (len(words), sum(gone), b" ".join(x for x, y in zip(words, gone) if not y).decode())
    return expected


def test_repeated_passages_match_brute_force(docs, rows, empty):
    found = {row.doc_id: (row.n_words, row.n_removed, row.kept) for row in repeated_passages.remove_repeats(docs).collect()}
    assert found == without_repeats(rows)
    assert any(x[1] for x in found.values())
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_lists_that_differ_only_in_the_middle_keep_it(spark):
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abcdefgh", k=6))
    # the phrase with the least hash is the anchor of every window, so each list is one run
    phrases = [" ".join(word() for _ in range(16)) for _ in range(5000)]
    phrase = min(phrases, key=lambda x: repeated_passages.window_hashes(repeated_passages.WordCodes().of_texts([x.encode()])[0], 16)[0])
    item = lambda: f"{phrase} {word()} {word()} {word()}"
    start, end, others = [item() for _ in range(4)], [item() for _ in range(4)], [[item() for _ in range(4)] for _ in range(3)]
    # the last two lists are equal, so one of them goes as a whole
    lists = [(i, " ".join(start + middle + end)) for i, middle in enumerate([*others, others[2]])]
    found = {row.doc_id: (row.n_words, row.n_removed, row.kept) for row in repeated_passages.remove_repeats(spark.createDataFrame(lists, "doc_id long, text string")).collect()}
    assert found == without_repeats(lists)
    assert 0 < found[1][1] < found[1][0] == found[3][1]


def test_secret_spans_and_redaction():
    # made-up credentials
    text = 'api_key = "Zx81kQwe77" token: ab\nk = "Qr7!tYp9sLm2"\ndb_pwd = k\nAKIA' + "Q" * 16 + " " + "0a" * 12
    found = [(x["kind"], text[x["value_start"] : x["end"]]) for x in secret_scan.find_secrets(text)]
    assert found == [("assign", "Zx81kQwe77"), ("literal", "Qr7!tYp9sLm2"), ("access", "AKIA" + "Q" * 16), ("hex", "0a" * 12)]
    clean = secret_scan.redact_text(text)
    assert "Zx81" not in clean and "Qr7" not in clean and clean.startswith('api_key = "[SECRET]" token: ab')
    assert secret_scan.find_secrets(None) == [] and secret_scan.redact_text(None) is None
    assert secret_scan.find_secrets("The secret: a word. Password was lost; tokens rose.") == []


def test_long_and_joined_secrets_are_found_whole():
    # made-up credentials
    pick = random.Random(6)
    secret = lambda n: "".join(pick.choices("abcdefghkmnpqrstuvwxyzABCDEFGHKMNPQRSTUVWXYZ23456789", k=n))
    long, bare, pieces = secret(9000), secret(9000), [secret(20) for _ in range(40)]
    assert secret_scan.redact_text(f'private_key = "{long}"\nencryption_key={bare}\n') == 'private_key = "[SECRET]"\nencryption_key=[SECRET]\n'
    joined = " + ".join(f'"{x}"' for x in pieces)
    assert secret_scan.redact_text(f"signing_key = {joined}") == "signing_key = " + " + ".join(['"[SECRET]"'] * 40)
    doubled = f'k = "{pieces[0]}"\n' + "k = k + k\n" * 80 + "db_pwd = k"
    assert [doubled[x["start"] : x["end"]] for x in secret_scan.find_secrets(doubled)] == [pieces[0]]


def test_mix_meets_targets(docs, rows, empty):
    taken = source_mixing.take_words(docs).collect()
    size = lambda text: len((text or "").encode().split())
    total, sources = sum(size(x[1]) for x in rows), sorted({x[2] for x in rows if x[2]}) + [None]
    assert sum({x.source: x.target for x in taken}.values()) == pytest.approx(total)
    caps = {s: 3 * sum(size(x[1]) for x in rows if x[2] == s) for s in sources}
    weight, full = {s: i % 3 + 1 for i, s in enumerate(sources)}, set()
    while True:
        level = (total - sum(caps[s] for s in full)) / sum(weight[s] for s in sources if s not in full)
        if not (over := {s for s in sources if s not in full and level * weight[s] > caps[s]}):
            break
        full |= over
    for s in sources:
        own = [x for x in taken if x.source == s]
        assert own[0].target == pytest.approx(caps[s] if s in full else level * weight[s])
        assert abs(sum(x["size"] * x.copies for x in own) - own[0].target) <= max(size(x[1]) for x in rows) / 2 + 1
        assert all(0 <= x.copies <= 3 for x in own)
    assert source_mixing.mixed_documents(docs).columns == docs.columns
    assert source_mixing.take_words(empty).count() == 0


def test_packing_keeps_every_token(docs, rows, empty):
    encoder = packing.WordEncoder(packing.read_tokenizer())
    placed = packing.pack_documents(docs).collect()
    lengths, ends = {}, {}
    for x in placed:
        lengths[x.doc_id] = lengths.get(x.doc_id, 0) + x.length
        ends.setdefault(x.sequence_id, []).append((x.offset, x.offset + x.length))
    texts = [x[1] or "" for x in rows]
    assert lengths == {row[0]: len(encoder.tokenizer.encode(text, add_special_tokens=False).ids) + 1 for row, text in zip(rows, texts)}
    for spans in ends.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= packing.LENGTH and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert len(ends) <= sum(lengths.values()) // packing.LENGTH + 2
    assert packing.pack_documents(empty).count() == 0


def test_encoder_equals_the_tokenizer():
    pick, encoder = random.Random(2), packing.WordEncoder(packing.read_tokenizer())
    parts = ["a", "B", "É", "J̌", "Σ", "ΟΔΟΣ", "İ", "ß", ".", ",", "'s", "!", "²", "12", " ", "  ", "\n", "\x1c", " ", "<|endoftext|>", "日本", "̸", "=", "Don't", "_"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 9))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.ids(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_counts_follow_edits():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS), "rb") as file:
        counts = token_counts.PartCounts(file.read())
    pick = random.Random(3)
    parts = ["word", " ", "  ", "\n", "'s", "12", "é", ".", " and", " the", " "]
    for _ in range(150):
        text = "".join(pick.choices(parts, k=pick.randint(0, 1200)))
        tree = token_counts.CountTree(text, counts)
        for _ in range(6):
            at, removed, new = pick.randint(0, len(text) + 3), pick.choice((0, 1, 5, 900)), "".join(pick.choices(parts, k=pick.randint(0, 4)))
            tree.edit(at, removed, new)
            text = text[:at] + new + text[at + removed :]
            assert tree.text == text
            assert tree.tokens[1] == len(counts.encoding.encode_ordinary(text))


def test_maximal_segments_and_held_out_accuracy(spark):
    assert toxicity.maximal_segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]
    pick = random.Random(1)
    words = ["".join(pick.choices("abcdefgh", k=4)) for _ in range(200)]
    rows = []
    for i in range(1200):
        text = pick.choices(words, k=pick.randint(5, 80))
        if i % 6 == 0:  # made-up insults mark the toxic texts
            text[pick.randrange(len(text))] = pick.choice(("zork", "blorg"))
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    table = spark.createDataFrame([*rows, (5000, None, None), (5001, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.filter("doc_id % 4 != 2").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table, model).filter("doc_id % 4 = 2 or toxic is null").collect()
    right = [(x.toxicity >= toxicity.THRESHOLD) == bool(x.toxic) for x in scored]
    assert sum(right) / len(right) > 0.97


def test_surrogates_keep_kind_distinctness_and_coreference(spark, empty):
    # made-up people and numbers
    texts = [
        "Mail Ann.Lee@corp.example.org or call +1 (212) 555-7964.", "Again ann.lee2@corp.example.org, 10.20.130.4 and 4111 1111 1111 1111.",
        "Frau Schmidt met Mr Jones; Госпожа Иванова wrote to Ann.Lee@corp.example.org", "Nothing here but 3 words.", None, "",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.doc_id: x for x in personal_data.replace_personal_data(table, "key").collect()}
    assert [found[i].n_replaced for i in range(6)] == [2, 3, 4, 0, 0, 0]
    assert [found[i].text for i in (3, 4, 5)] == texts[3:]
    mail = found[0].text.split()[1]
    assert mail.endswith(".example") and mail == found[2].text.split()[-1] and mail not in found[1].text
    card = found[1].text.rstrip(".")[-19:]
    digits = [int(x) for x in card.replace(" ", "")][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * x, 10)) for x in digits[1::2])) % 10 == 0 and card[4] == card[9] == " "
    assert found[2].text.startswith("Frau ") and "ова " in found[2].text and "Schmidt" not in found[2].text
    assert personal_data.replace_personal_data(empty, "key").count() == 0


def test_spellings_of_one_entity_share_a_surrogate(spark):
    # made-up people and numbers
    texts = [
        "Mr John Smith | Mr Smith | Mr. Smith | John Smith | SMITH | Smith's | Ünal@corp.example.org | Other Words", "Mr Smith | John Smith's",
        "+1 (212) 555-7964 | +1 212 555 7964 | +1-212-555-7964", "Ann.Lee@corp.example.org | ann.lee@CORP.example.org", "John Smith",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.doc_id: (x.text.split(" | "), x.n_replaced) for x in personal_data.replace_personal_data(table, "key").collect()}
    _, first, last = found[0][0][0].split(" ")
    assert {first, last}.isdisjoint({"John", "Smith"})
    assert found[0][0][1:6] == [f"Mr {last}", f"Mr. {last}", f"{first} {last}", last.upper(), f"{last}'s"]
    assert "corp" not in found[0][0][6] and found[0][0][7] == "Other Words" and found[0][1] == 8
    assert found[1] == ([f"Mr {last}", f"John {last}'s"], 2) and found[4] == (["John Smith"], 0)
    assert len({"".join(filter(str.isdigit, x)) for x in found[2][0]}) == 1 and found[2][0][0][:4] == "+1 (" and found[2][0][0][7] == ")"
    assert found[3][0][0] != found[3][0][1] == found[3][0][0].lower()


def test_short_entities_never_run_out_of_surrogates(spark):
    # made-up addresses and numbers: all of one shape
    entities = [f"{x}@example.com" for x in "abcdefghijklmnopqrstuvwxyz"]
    entities += [".".join(f"{i:04}") for i in range(10_000)] + [f"+12 {i // 100:02} {i % 100:02}" for i in range(10_000)]
    found = {x.entity: x.surrogate for x in personal_data.surrogates(spark.createDataFrame([(x,) for x in entities], "entity string"), "key").collect()}
    assert found.keys() == set(entities) and len(set(found.values())) == len(entities) and found.keys().isdisjoint(found.values())


def test_fingerprints_tell_edited_from_other_texts(docs, rows, empty):
    lexicon, chosen = fit_lexicon(docs), dict((row[0], row[1]) for row in rows)[31]
    printed = with_fingerprints(docs.withColumn("other", F.lit(chosen)), lexicon, {"text": "print", "other": "other_print"}, {"near": ("print", "other_print")})
    found = {x.doc_id: x["print"] for x in printed.collect()}
    by_text = {}
    for row in rows:
        assert by_text.setdefault(row[1] or "", found[row[0]]) == found[row[0]]
    near = {x.doc_id: x.near for x in printed.collect()}
    assert near[31] == 1.0 and max(near[x] for x in (1, 4, 7)) < 0.3
    assert with_fingerprints(empty, fit_lexicon(empty), {"text": "print"}).count() == 0


def test_half_edited_long_texts_stay_alike(spark):
    everything = Lexicon(np.full(1 << 16, -1, np.int64).view(np.uint64))
    for n in (300, 5_000, 50_000):
        texts = [[f"t{i}x{j}" for j in range(n)] for i in range(9)]
        rows = [(" ".join(a), " ".join(a[: n // 2] + b[n // 2 :]), " ".join(b)) for a, b in zip(texts, texts[1:])]
        like = {"near_edited": ("x", "y"), "near_other": ("x", "z")}
        prints = with_fingerprints(spark.createDataFrame(rows, "a string, edited string, b string"), everything, {"a": "x", "edited": "y", "b": "z"}, like)
        edited, other = prints.select(F.avg("near_edited"), F.avg("near_other")).first()
        assert edited > 0.15 and other < 0.05


def segments_by_definition(scores, start=0):
    """The best segment of all, then the same on either side of it."""
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    best = max(((sums[j] - sums[i], -i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    a, b = -best[1], best[2]
    return segments_by_definition(scores[:a], start) + [(start + a, start + b)] + segments_by_definition(scores[b:], start + b)


def test_segments_match_their_definition():
    pick = np.random.default_rng(8)
    for _ in range(60):
        scores = pick.normal(-0.2, 1, 40)
        assert [x[:2] for x in toxicity.maximal_segments(scores)] == segments_by_definition(scores)


@pytest.mark.parametrize("scores", [[-1.0, 0.5, -1.0, 0.5], [1.0, -0.5, 0.2, -0.9]])
def test_long_texts_take_time_in_proportion(scores):
    start = time.perf_counter()
    assert len(toxicity.maximal_segments(np.array(scores * 250_000))) > 0
    assert time.perf_counter() - start < 30


def test_nearest_vectors_match_brute_force(spark):
    random_values = np.random.default_rng(1)
    centres = random_values.standard_normal((20, 8)) * 5
    vectors = [(i, (centres[i % 20] + random_values.standard_normal(8)).tolist()) for i in range(1500)]
    vectors += [(i, vectors[0][1]) for i in range(1500, 1540)] + [(2000, None), (2100, [0.0] * 8), (2200, [None] * 8), (2300, [float("nan")] * 8), (2400, [1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.filter("vec_id % 100 = 0")).orderBy("query_id", "rank").collect()
    points = np.array([x[1] for x in vectors[:1540]])
    hits = 0
    for query in range(0, 1540, 100):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        own = [x for x in found if x.query_id == query]
        assert [x["rank"] for x in own] == list(range(1, 11))
        assert all(x.score == pytest.approx(distance[x.vec_id], abs=1e-12) for x in own)
        hits += len({x.vec_id for x in own} & set(np.lexsort((np.arange(1540), distance))[:10].tolist()))
    assert hits >= 0.9 * 160
    assert {x.query_id for x in found} == set(range(0, 1540, 100))
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_mix_takes_tables_with_any_column_names(spark):
    names = ("of", "full", "below", "from", "row", "place", "bucket", "copies")
    table = spark.createDataFrame([(i, "some words here", "ab"[i % 2], *"vwxyzuts") for i in range(40)], ["doc_id", "text", "source", *names])
    mixed = source_mixing.mixed_documents(table)
    assert mixed.columns == table.columns and {tuple(x[3:]) for x in mixed.collect()} == {tuple("vwxyzuts")}
    assert source_mixing.take_words(table).select("row", "of", "place").distinct().count() == 1
