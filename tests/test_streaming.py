"""Jobs over small made-up rows: restarts, replays, batch equality."""

import datetime as dt

from pyspark.sql import functions as F

from lakesmith.plans.silver import run_batch
from lakesmith.plans.streams import cleanup_stream
from lakesmith.session import delete_path, list_children
from lakesmith.sources.tables import append_rows, create_table
from lakesmith.spec import load_job
from lakesmith.streaming.jobs import copy_stream, copy_stream_to_table, read_copy, read_folder, read_stream_table
from lakesmith.streaming.text_files import TextFiles

SCHEMA = "cust_id string, email string, age string, country string, updated_at timestamp, loaded_at timestamp"


def _t(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


# Made up for these tests: repeated, untidy and undated versions, missing keys and emails, ages out of range.
SEED = [
    ("K-17", "mira@post.test", "51", "norway", "2023-09-02 06:10"),
    ("K-17", "mira.s@post.test", "52", "NORWAY", "2023-11-20 06:10"),
    ("K-20", " otto@post.test ", "19", "chile", "2023-10-05 21:00"),
    ("K-20", "otto@old.test", "18", "chile", None),
    ("K-31", "pia@post.test", "-4", "Ghana", "2023-12-24 00:00"),
    ("K-32", None, "44", "Ghana", "2023-12-25 00:00"),
    ("K-33", "rui@post.test", "44", None, "2023-12-26 00:00"),
    ("K-34", "sol@post.test", "38", "", "2023-12-27 00:00"),
    ("K-35", "tam@post.test", "63", "", "2023-12-28 00:00"),
    (None, "lost@post.test", "30", "Peru", "2023-08-01 12:00"),
]


def _seed(spark, reverse=False):
    rows = [(c, e, a, k, _t(u) if u else None, _t("2024-07-01 00:00") + dt.timedelta(minutes=i)) for i, (c, e, a, k, u) in
            enumerate(SEED)]
    return spark.createDataFrame(rows[::-1] if reverse else rows, SCHEMA)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


CURATED = ["customer_id", "email", "age", "country", "updated_at", "loaded_at"]


def test_customers_batch(spark, scratch):
    job = run_batch(spark, load_job().table("customers"), _seed(spark), scratch)
    current = {r.customer_id: (r.email, r.country) for r in job.current().collect()}
    assert current == {
        "K-17": ("mira.s@post.test", "NORWAY"), "K-20": ("otto@post.test", "CHILE"), "K-31": ("pia@post.test", "GHANA"),
        "K-33": ("rui@post.test", "UNKNOWN"), "K-34": ("sol@post.test", ""), "K-35": ("tam@post.test", ""),
    }
    assert job.staging().count() == 8
    assert {r.rule: r.failed for r in job.metrics().collect()} == {"valid_customer_id": 1, "valid_email": 1, "valid_age": 1}


def test_second_batch_adds_to_the_first(spark, scratch):
    spec, seed = load_job().table("customers"), _seed(spark)
    run_batch(spark, spec, seed.filter("cust_id != 'K-35'"), scratch)
    job = run_batch(spark, spec, seed.filter("cust_id = 'K-35'"), scratch)  # shares the partition of K-34, an empty text
    assert {r.customer_id for r in job.current().collect()} == {"K-17", "K-20", "K-31", "K-33", "K-34", "K-35"}
    assert job.raw_copy().count() == 9


def test_new_checkpoint_adds_to_an_old_target(spark, scratch):
    spec, seed, out = load_job().table("customers"), _seed(spark), f"{scratch}/out"
    for name, rows in (("first", seed.filter("cust_id < 'K-30'")), ("second", seed.filter("cust_id > 'K-30'"))):
        rows.write.parquet(f"{scratch}/{name}")
        job = cleanup_stream(spark, spec, read_folder(spark, f"{scratch}/{name}", seed.schema), out, f"{scratch}/{name}-checkpoint")
    assert job.current().count() == 6
    assert job.raw_copy().count() == 9


def test_stream_in_reverse_batches_with_replay_equals_batch(spark, scratch):
    spec = load_job().table("customers")
    expected = _rows(run_batch(spark, spec, _seed(spark), f"{scratch}/batch").current(), CURATED)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    source = _seed(spark, reverse=True)
    for part in (source.limit(5), source.subtract(source.limit(5))):
        part.write.mode("append").parquet(landing)
        job = cleanup_stream(spark, spec, read_folder(spark, landing, source.schema), out, ckpt)
    # Forget the last commit: the next start replays that micro-batch.
    last = max(int(n) for n in list_children(spark, f"{ckpt}/commits") if n.isdigit())
    delete_path(spark, f"{ckpt}/commits/{last}")
    job = cleanup_stream(spark, spec, read_folder(spark, landing, source.schema), out, ckpt)
    assert _rows(job.current(), CURATED) == expected
    assert job.staging().count() == 8
    assert job.raw_copy().count() == 10


def test_copy_stream_appends_each_row_once(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    seed = _seed(spark)
    seed.filter(F.col("cust_id") < "K-32").write.parquet(landing)
    copy_stream(read_folder(spark, landing, seed.schema), out, ckpt)
    copy_stream(read_folder(spark, landing, seed.schema), out, ckpt)
    assert read_copy(spark, out, seed.schema).count() == 5
    seed.filter(~(F.col("cust_id") < "K-32") | F.col("cust_id").isNull()).write.mode("append").parquet(landing)
    copy_stream(read_folder(spark, landing, seed.schema), out, ckpt)
    assert read_copy(spark, out, seed.schema).count() == 10


def test_named_tables_are_streamed_once(spark, scratch):
    seed = _seed(spark)
    name = f"landed_{scratch[-8:]}"
    create_table(spark, name, seed.schema, f"{scratch}/source")
    create_table(spark, f"{name}_copy", seed.schema, f"{scratch}/copy")
    for part in (seed.limit(4), seed.subtract(seed.limit(4)), seed.limit(0)):
        append_rows(part, name)
        copy_stream_to_table(read_stream_table(spark, name), f"{name}_copy", f"{scratch}/checkpoint")
    assert _rows(spark.table(f"{name}_copy").na.fill(""), ["cust_id", "email"]) == _rows(seed.na.fill(""), ["cust_id", "email"])


ORDER_SCHEMA = ("order_id string, customer_id string, amount string, status string, order_timestamp string, "
                "loaded_at timestamp")
# Made up for these tests: an order that moves between dates, bad amounts, a missing status and key, and the year 0.
SEED_ORDERS = [
    ("R-8", "K-17", "12.40", "pending", "2023-10-30 23:59:59"),
    ("R-8", "K-17", "13.40", "Shipped", "2023-11-02 00:00:01"),
    ("R-9", "K-20", "7", "on_hold", "2023-11-02"),
    ("R-10", "K-20", "0", "shipped", "2023-11-03"),
    ("R-11", "K-31", "99.95", None, "2023-11-04"),
    ("R-12", "K-31", "5.25", "pending", "0000-01-01"),
    (None, "K-33", "8.00", "pending", "2023-11-05"),
]


def _orders(spark, rows=SEED_ORDERS):
    base = _t("2024-07-01 00:00")
    return spark.createDataFrame([(*r, base + dt.timedelta(minutes=i)) for i, r in enumerate(rows)], ORDER_SCHEMA)


def test_orders_batches(spark, scratch):
    spec = load_job().table("orders")
    run_batch(spark, spec, _orders(spark, SEED_ORDERS[:1] + SEED_ORDERS[5:]), scratch)
    job = run_batch(spark, spec, _orders(spark, SEED_ORDERS[1:5] + SEED_ORDERS[5:6]), scratch)
    current = job.current().select("order_id", "amount", F.col("order_date").cast("string")).collect()
    assert sorted(tuple(r) for r in current) == [
        ("R-11", 99.95, "2023-11-04"), ("R-12", 5.25, "0000-01-01"), ("R-8", 13.4, "2023-11-02"), ("R-9", 7.0, "2023-11-02"),
    ]
    assert {r.rule: r.failed for r in job.metrics().collect()} == {"valid_order_id": 1, "positive_amount": 1, "valid_status": 1}


def test_dropped_newest_version_keeps_previous_valid_one(spark, scratch):
    rows = [("O1", "C1", "10.00", "pending", "2024-01-01 00:00:00"), ("O1", "C1", "-1", "pending", "2024-02-01")]
    cur = run_batch(spark, load_job().table("orders"), _orders(spark, rows), scratch).current()
    assert [(r.amount, str(r.order_date)) for r in cur.collect()] == [(10.0, "2024-01-01")]


def test_empty_input_keeps_schema_and_zero_counts(spark, scratch):
    job = run_batch(spark, load_job().table("orders"), _orders(spark, []), scratch)
    assert job.current().count() == 0
    assert job.current().columns == ["order_id", "customer_id", "amount", "status", "order_timestamp", "loaded_at",
                                     "order_date", "_ingested_at", "_source_layer"]
    assert {(r.passed, r.failed) for r in job.metrics().collect()} == {(0, 0)}


def test_duplicate_table_names_rejected():
    import pytest
    from lakesmith.spec import JobSpec

    spec = load_job().table("orders")
    with pytest.raises(ValueError, match="duplicate"):
        JobSpec((spec, spec))


def test_every_text_line_ends_up_once(spark, scratch):
    schema = spark.createDataFrame([], "id string, note string, at timestamp").schema
    lines = ['1,a "b\\,2024-01-01 00:00:00.000000', "", "2,,2024-02-30 00:00:00.000000", "3, x ,2024-02-03 04:05:06.000007", "4,,2024-02-03 04:05:06.5", "5,,y,2024-01-01 00:00:00.000000", "\r"]
    files = TextFiles(spark, f"{scratch}/out", schema)
    for part in (lines[:3], lines[3:], []):
        spark.createDataFrame([(x,) for x in part], "value string").coalesce(1).write.mode("append").text(f"{scratch}/landing")
        files.load(f"{scratch}/landing", f"{scratch}/checkpoint")
    assert sorted((r.id, r.note, r.at.microsecond) for r in files.raw().collect()) == [("1", 'a "b\\', 0), ("3", " x ", 7)]
    assert sorted(r.bad_line for r in files.quarantine().collect()) == sorted([lines[1], lines[2], lines[4], lines[5], lines[6]])
