"""Upserts, deletes, history, change rows, joins in time and tables kept current in place."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.operators.changes import apply_deletes, change_rows, detect_changes, history_ranges, merge_latest, rows_in_changed_buckets, with_covered
from lakesmith.operators.joins import as_of_join, with_likely_key
from lakesmith.plans.deletions import CustomerLayers, CustomersWithDeletions
from lakesmith.sources.tables import table_properties
from lakesmith.streaming.store import HistoryTable, KeyedTable, PartitionedTable
from lakesmith.streaming.totals import RunningTotals

UTC = dt.timezone.utc


def ts(day):
    return dt.datetime(2024, 1, day, tzinfo=UTC)


def test_late_version_splits_a_range(spark):
    schema = "k string, seq timestamp, v string"
    first = spark.createDataFrame([("a", ts(1), "x"), ("a", ts(3), "z")], schema)
    late = spark.createDataFrame([("a", ts(2), "y")], schema)
    out = history_ranges(first.unionByName(late), ["k"], "seq", [F.col("v").asc()])
    got = sorted((r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current) for r in out.collect())
    assert got == [(1, 2, False), (2, 3, False), (3, None, True)]


def test_history_spans_chunk_boundaries(spark):
    schema = "k string, seq timestamp, v string"
    rows = [("a", dt.datetime(2024, 1, d, h, tzinfo=UTC), f"{d}-{h}") for d in (1, 2, 5) for h in (0, 12)]
    rows += [("a", dt.datetime(2024, 1, 5, 12, tzinfo=UTC), "tie")]
    out = history_ranges(spark.createDataFrame(rows, schema), ["k"], "seq", [F.col("v").asc()]).collect()
    got = sorted((r.valid_from, r.valid_to) for r in out)
    starts = sorted({r[1].replace(tzinfo=None) for r in rows})
    assert [g[0] for g in got] == starts
    assert [g[1] for g in got] == starts[1:] + [None]
    assert {r.v for r in out if r.valid_from == dt.datetime(2024, 1, 5, 12)} == {"5-12"}


def test_no_resurrection_by_older_upsert(spark):
    schema = "k string, seq int, is_del boolean"
    steps = [("a", 3, True), ("a", 2, False), ("a", 4, False)]
    seen = []
    for n in range(1, 4):
        df = spark.createDataFrame(steps[:n], schema)
        seen.append(apply_deletes(df, ["k"], "seq", F.col("is_del")).count())
    assert seen == [0, 0, 1]


def test_delete_wins_a_tie(spark):
    df = spark.createDataFrame([("a", 1, False), ("a", 1, True)], "k string, seq int, is_del boolean")
    assert apply_deletes(df, ["k"], "seq", F.col("is_del")).count() == 0


def test_change_rows_applied_to_before_give_after(spark):
    schema = "k string, v string, w int"
    before = spark.createDataFrame([("a", "1", 1), ("b", None, 2), ("c", "3", 3)], schema)
    after = spark.createDataFrame([("a", "1", 1), ("b", "2", 2), ("d", "4", 4)], schema)
    rows = change_rows(before, after, ["k"], ["v", "w"]).collect()
    kinds = sorted((r.k, r._change_type) for r in rows)
    assert kinds == [("b", "update_postimage"), ("b", "update_preimage"), ("c", "delete"), ("d", "insert")]
    state = {r.k: (r.v, r.w) for r in before.collect()}
    for r in rows:
        if r._change_type in ("insert", "update_postimage"):
            state[r.k] = (r.v, r.w)
        elif r._change_type == "delete":
            state.pop(r.k)
    assert state == {r.k: (r.v, r.w) for r in after.collect()}


def test_detect_changes(spark):
    old = spark.createDataFrame([("a", "h1"), ("b", "h2")], "k string, h string")
    new = spark.createDataFrame([("a", "h1"), ("b", "h3"), ("c", "h4")], "k string, h string")
    got = sorted((r.k, r.change) for r in detect_changes(new, old, ["k"], "h").collect())
    assert got == [("b", "changed"), ("c", "new")]


SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("seq", T.IntegerType()),
                       T.StructField("part", T.StringType())])


def orders():
    return [F.col("seq").desc_nulls_last(), F.col("part").asc()]


def _table(spark, root, **kwargs):
    return KeyedTable(spark, root, SCHEMA, ["k"], orders, **kwargs)


def _rows(table):
    return sorted((tuple(r) for r in table.current().collect()), key=str)


def _files(spark, table):
    return {x for x in table.current().inputFiles()}


@pytest.mark.parametrize("record", [False, True])
def test_key_moves_partition_and_leaves_an_emptied_one(spark, scratch, record):
    t = _table(spark, scratch, partition_by=["part"], record_changes=record)
    t.upsert(spark.createDataFrame([("a", 1, "A"), ("b", 1, "C")], SCHEMA), 0)
    t.upsert(spark.createDataFrame([("a", 2, "B")], SCHEMA), 1)
    assert _rows(t) == [("a", 2, "B"), ("b", 1, "C")]
    t.upsert(spark.createDataFrame([("a", 3, "C")], SCHEMA), 2)
    assert _rows(t) == [("a", 3, "C"), ("b", 1, "C")]
    if record:
        assert sorted((r.batch_id, r._change_type, r.part) for r in t.changes().collect()) == [
            (0, "insert", "A"), (0, "insert", "C"), (1, "update_postimage", "B"), (1, "update_preimage", "A"),
            (2, "update_postimage", "C"), (2, "update_preimage", "B"),
        ]


@pytest.mark.parametrize("partition_by", [[], ["part"], ["seq"]])
def test_any_split_order_and_replay_give_the_batch_answer(spark, scratch, partition_by):
    rows = [("a", 1, "A"), ("a", 3, "B"), ("b", 2, "A"), ("a", 2, "C"), ("c", None, "A"), ("c", 1, "B"), (None, 4, "")]
    expected = sorted((tuple(r) for r in merge_latest(None, spark.createDataFrame(rows, SCHEMA), ["k"], orders()).collect()), key=str)
    for n, order in enumerate([(0, 1, 2), (2, 1, 0)]):
        t = _table(spark, f"{scratch}/{n}", partition_by=partition_by)
        parts = [rows[0:2], rows[2:4], rows[4:7]]
        for batch_id, i in enumerate(order):
            t.upsert(spark.createDataFrame(parts[i], SCHEMA), batch_id)
        t.upsert(spark.createDataFrame(parts[order[-1]], SCHEMA), 2)
        assert _rows(t) == expected


def test_half_applied_batch_is_mended_by_its_replay(spark, scratch):
    t = _table(spark, scratch, partition_by=["part"], record_changes=True)
    t.upsert(spark.createDataFrame([("a", 1, "A"), ("b", 1, "A")], SCHEMA), 0)
    batch = spark.createDataFrame([("a", 2, "B"), ("c", 1, "B")], SCHEMA)
    t.upsert(batch, 1)
    t.table.overwrite(spark.createDataFrame([("a", 1, "A"), ("b", 1, "A")], SCHEMA))  # as if the old partition had not been replaced
    t.upsert(batch, 1)
    assert _rows(t) == [("a", 2, "B"), ("b", 1, "A"), ("c", 1, "B")]
    assert t.changes().filter("batch_id = 1").count() == 3


def test_empty_and_null_partitions_and_untouched_files(spark, scratch):
    t = _table(spark, scratch, partition_by=["part"])
    t.upsert(spark.createDataFrame([("a", 1, ""), ("b", 1, None), ("c", 1, "C/=%")], SCHEMA), 0)
    before = _files(spark, t)
    t.upsert(spark.createDataFrame([("z", 1, "")], SCHEMA), 1)
    assert _rows(t) == [("a", 1, ""), ("b", 1, None), ("c", 1, "C/=%"), ("z", 1, "")]
    assert len(before & _files(spark, t)) == 2


def test_one_key_rewrites_one_bucket(spark, scratch):
    t = _table(spark, scratch)
    t.upsert(spark.createDataFrame([(str(i), 1, "x") for i in range(300)], SCHEMA), 0)
    before = _files(spark, t)
    assert len(t.upsert(spark.createDataFrame([("7", 2, "y")], SCHEMA), 1)) == 1
    assert len(_rows(t)) == 300 and len(before - _files(spark, t)) == 1


def test_published_table_has_all_partitions(spark, scratch):
    t, name = _table(spark, scratch, partition_by=["seq"]), f"published_{scratch[-8:]}"
    for batch, rows in enumerate([[("a", 1, "A"), ("b", 2, "")], [("a", 3, "A")]]):
        t.upsert(spark.createDataFrame(rows, SCHEMA), batch)
        t.table.publish(name, "Newest rows", {"quality": "silver"})
    assert sorted(tuple(r) for r in spark.table(name).select("k", "seq", "part").collect()) == [("a", 3, "A"), ("b", 2, "")]
    assert table_properties(spark, name)["quality"] == "silver"


def test_erasing_rewrites_only_partitions_with_covered_rows(spark, scratch):
    schema = "k string, updated_at timestamp, part int"
    rows = [("a", ts(1), 1), ("a", ts(3), 2), ("b", ts(1), 2), ("c", None, 3), ("c", ts(9), 4), (None, ts(1), 5)]
    t = PartitionedTable(spark, scratch, spark.createDataFrame([], schema).schema, ["k"], ["part"])
    t.overwrite(spark.createDataFrame(rows, schema))
    deletions = spark.createDataFrame([("a", ts(3)), ("a", ts(2)), ("c", None), ("c", None), (None, ts(9))], "id string, deleted_at timestamp")
    before = set(t.read().inputFiles())
    covered = lambda df: with_covered(df, deletions, "k", "updated_at", "id", "deleted_at")
    assert sorted(t.erase(covered)) == ["part=1", "part=2", "part=3"]
    assert sorted((r.k or "", r.part) for r in t.read().collect()) == [("", 5), ("b", 2), ("c", 4)]
    assert len(before & set(t.read().inputFiles())) == 2
    assert t.erase(covered) == []


def test_older_version_after_a_deletion_stays_deleted(spark, scratch):
    schema = "cust_id string, email string, age string, country string, updated_at timestamp, loaded_at timestamp"
    version = lambda day: spark.createDataFrame([("a", f"{day}@x.test", "5", "Peru", ts(day), ts(20))], schema)
    deletion = spark.createDataFrame([("a", ts(5), ts(20))], "customer_id string, deleted_at timestamp, loaded_at timestamp")
    job = CustomersWithDeletions(spark, scratch, version(1).schema, deletion.schema)
    seen = []
    for batch, (day, deletions) in enumerate([(3, deletion.limit(0)), (2, deletion), (4, deletion.limit(0)), (6, deletion)]):
        job.run(version(day), deletions, batch)
        seen.append([r.email for r in job.current().collect()])
    assert seen == [["3@x.test"], [], [], ["6@x.test"]]


def test_all_layers_lose_covered_rows(spark, scratch):
    schema = "cust_id string, email string, age string, country string, updated_at timestamp, loaded_at timestamp"
    rows = [("a", "1@x.test", "5", "Peru", ts(1), ts(20)), ("a", "7@x.test", "5", "Peru", ts(7), ts(20)), ("b", None, "5", "Peru", ts(1), ts(20)),
            ("b", "2@x.test", "5", None, ts(2), ts(20)), ("c", "3@x.test", "5", None, None, ts(20))]
    df = spark.createDataFrame(rows, schema)
    layers = CustomerLayers(spark, scratch, df.schema)
    layers.load(df, 0)
    deletions = spark.createDataFrame([("a", ts(5)), ("b", ts(5)), ("c", None)], "customer_id string, deleted_at timestamp")
    layers.erase(deletions)
    assert [r.email for r in layers.raw.read().collect()] == ["7@x.test"]
    for layer in (layers.job.staging(), layers.job.current(), layers.history.current()):
        assert [r.email for r in layer.collect()] == ["7@x.test"]
    assert layers.job.quarantine().count() == 0
    assert layers.erase(deletions) == {"history": [], "checked": [], "raw": []}


def test_totals_are_exact_and_count_a_replay_once(spark, scratch):
    schema = "day int, status string, amount double, _change_type string"
    batches = [
        [(1, "A", 0.1, "insert"), (1, "A", 0.2, "insert"), (1, None, 5.0, "insert"), (2, "B", 1e3, "insert")],
        [(1, "A", 0.1, "update_preimage"), (2, "A", 0.3, "update_postimage"), (2, "B", 1e3, "delete")],
    ]
    first = spark.createDataFrame(batches[0], schema)
    totals = RunningTotals(spark, scratch, first.schema, ["day", "status"], "amount")
    totals.upsert(first, 0)
    for _ in range(2):
        totals.upsert(spark.createDataFrame(batches[1], schema), 1)
    assert sorted((tuple(r) for r in totals.current().collect()), key=str) == [(1, "A", 1, 0.2), (1, None, 1, 5.0), (2, "A", 1, 0.3)]


def test_totals_read_a_batch_of_changes_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    changes = spark.createDataFrame([("a", 1.5, "insert"), ("a", 2.0, "insert"), ("b", 4.0, "insert")], "g string, amount double, _change_type string")
    totals = RunningTotals(spark, scratch, changes.schema, ["g"], "amount")
    totals.upsert(changes.mapInArrow(counted, changes.schema), 0)
    assert sorted(map(tuple, totals.current().collect())) == [("a", 2, 3.5), ("b", 1, 4.0)]
    assert read.value == 3


def test_as_of_join_matches_all_pairs(spark):
    pick = random.Random(3)
    time = lambda: pick.choice([None] + [dt.datetime(2024, 1, d, h) for d in range(1, 6) for h in (0, 5, 23)])
    versions = {(pick.choice("abh"), time()): i for i in range(40)}
    rows = [(i, pick.choice(["a", "b", "h", "h", "h", "z", None]), time()) for i in range(200)]
    stored = spark.createDataFrame([(k, t, v) for (k, t), v in versions.items()], "k string, since timestamp, v int")
    found = as_of_join(spark.createDataFrame(rows, "id int, k string, t timestamp"), stored, ["k"], "t", "since", ["v", "since"])

    def expected(key, at):
        known = [(t, v) for (k, t), v in versions.items() if k == key and t and at and t <= at]
        return max(known)[::-1] if known else (None, None)

    assert sorted((r.id, r.v, r.since) for r in found.collect()) == [(i, *expected(k, t)) for i, k, t in rows]


def test_only_rows_of_changed_buckets_are_compared(spark):
    schema = "k int, v string, w string"
    old = spark.createDataFrame([(i, "x", None) for i in range(1000)], schema)
    new = old.withColumn("v", F.when(F.col("k") == 7, "y").otherwise(F.col("v"))).withColumn("w", F.when(F.col("k") == 9, "x")).withColumn("v", F.when(F.col("k") == 9, None).otherwise(F.col("v")))
    rows = rows_in_changed_buckets(new, old, ["k"], ["v", "w"], buckets=1 << 16)
    assert [{r.k for r in side.collect()} >= {7, 9} and side.count() < 10 for side in rows] == [True, True]
    assert [side.count() for side in rows_in_changed_buckets(old, old.repartition(3), ["k"], ["v", "w"])] == [0, 0]


def test_history_batch_writes_only_versions_it_changes(spark, scratch):
    schema = spark.createDataFrame([], "k string, v string, at timestamp").schema
    history = HistoryTable(spark, scratch, schema, ["k"], "at", lambda: [F.col("v").asc()])
    history.upsert(spark.createDataFrame([(str(i), "x", ts(1 + i % 2 * 8)) for i in range(200)], schema), 0)
    late = spark.createDataFrame([("0", "y", ts(5)), ("0", "w", ts(1)), ("1", "y", ts(3)), ("2", "z", ts(1)), (None, "y", ts(5))], schema)
    before = set(history.table.read().inputFiles())
    for _ in range(2):  # the second time as a replay
        history.upsert(late, 1)
        got = {(r.k, r.v, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in history.current().filter("k < '3' and length(k) = 1").collect()}
        assert got == {("0", "w", 1, 5, False), ("0", "y", 5, None, True), ("1", "y", 3, 9, False), ("1", "x", 9, None, True), ("2", "x", 1, None, True)}
    assert history.current().count() == 202
    assert before <= set(history.table.read().inputFiles())
    assert history.table.read().filter("batch_id = 1").distinct().count() == 3


def test_likely_keys_miss_none_and_add_few(spark):
    df = spark.range(20000).select(F.when(F.col("id") > 0, F.col("id").cast("string")).alias("k"), "id")
    got = {r.id for r in with_likely_key(df, df.filter("id % 10 = 0").select("k"), ["k"]).collect()}
    assert {i for i in range(20000) if i % 10 == 0} <= got and len(got) < 2020
    got = {r.id for r in with_likely_key(df, df.filter("id % 10 = 0").select("k"), ["k"], 1 << 16).collect()}
    assert {i for i in range(20000) if i % 10 == 0} <= got and len(got) < 4000
