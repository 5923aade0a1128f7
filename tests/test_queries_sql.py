"""Every job against its reference SQL at sf0.01 (DuckDB over the same tables)."""

import math

import pytest

from compare import compare, duck
from lakesmith.plans import catalog as CT
from lakesmith.plans import configured as CF
from lakesmith.plans import customer_orders as CO
from lakesmith.plans import customers as C
from lakesmith.plans import deletions as D
from lakesmith.plans import events as E
from lakesmith.plans import lineitem as L
from lakesmith.plans import order_lines as OL
from lakesmith.plans import orders as O
from lakesmith.plans import profiles as P
from lakesmith.plans import profiling as PR

CASES = {
    "latest_valid_event_per_kind": (E.latest_valid_event_per_kind, E.LATEST_VALID_EVENT_PER_KIND_SQL),
    "create_table": (CT.create_raw_customer_table, C.RAW_CUSTOMERS_SQL),
    "expect_metrics": (CF.expect_metrics, CF.EXPECT_METRICS_SQL),
    "transform_rename": (C.transform_rename, C.TRANSFORM_RENAME_SQL),
    "transform_cast": (C.transform_cast, C.TRANSFORM_CAST_SQL),
    "transform_lower": (C.transform_lower, C.TRANSFORM_LOWER_SQL),
    "transform_trim": (C.transform_trim, C.TRANSFORM_TRIM_SQL),
    "transform_replace_null": (C.transform_replace_null, C.TRANSFORM_REPLACE_NULL_SQL),
    "dedup_latest": (C.dedup_latest, C.DEDUP_LATEST_SQL),
    "dedup_earliest": (C.dedup_earliest, C.DEDUP_EARLIEST_SQL),
    "dedup_null_order": (C.dedup_null_order, C.DEDUP_NULL_ORDER_SQL),
    "sorted_versions": (C.sorted_versions, C.SORTED_VERSIONS_SQL),
    "customers_staged": (C.customers_staged, C.CUSTOMERS_STAGED_SQL),
    "customers_quarantine": (C.customers_quarantine, C.CUSTOMERS_QUARANTINE_SQL),
    "customers_rule_metrics": (C.customers_rule_metrics, C.CUSTOMERS_RULE_METRICS_SQL),
    "customers_to_silver": (C.customers_to_silver, C.CUSTOMERS_TO_SILVER_SQL),
    "partitioned_target": (C.partitioned_target, C.CUSTOMERS_TO_SILVER_SQL),
    "cdc_history_scd2": (C.cdc_history_scd2, C.CDC_HISTORY_SCD2_SQL),
    "detect_row_changes": (C.detect_row_changes, C.DETECT_ROW_CHANGES_SQL),
    "changed_rows_by_checksum": (C.changed_rows_by_checksum, C.DETECT_ROW_CHANGES_SQL),
    "table_scan": (O.table_scan, O.TABLE_SCAN_SQL),
    "append_rows": (O.append_rows, O.APPEND_ROWS_SQL),
    "transform_upper": (O.transform_upper, O.TRANSFORM_UPPER_SQL),
    "transform_derived": (O.transform_derived, O.TRANSFORM_DERIVED_SQL),
    "transform_audit_columns": (O.transform_audit_columns, O.TRANSFORM_AUDIT_COLUMNS_SQL),
    "row_hash": (O.row_hash_query, O.ROW_HASH_SQL),
    "orders_staged": (O.orders_staged, O.ORDERS_STAGED_SQL),
    "expect_warn": (O.expect_warn, O.EXPECT_WARN_SQL),
    "expect_drop": (O.expect_drop, O.EXPECT_DROP_SQL),
    "expect_fail": (O.expect_fail, O.EXPECT_FAIL_SQL),
    "orders_quarantine": (O.orders_quarantine, O.ORDERS_QUARANTINE_SQL),
    "orders_rule_metrics": (O.orders_rule_metrics, O.ORDERS_RULE_METRICS_SQL),
    "orders_to_silver": (O.orders_to_silver, O.ORDERS_TO_SILVER_SQL),
    "late_arrivals": (O.late_arrivals, O.LATE_ARRIVALS_SQL),
    "exact_repeated_rows": (O.exact_repeated_rows, O.EXACT_REPEATED_ROWS_SQL),
    "orders_partition_moves": (O.orders_partition_moves, O.ORDERS_PARTITION_MOVES_SQL),
    "orders_history_scd2": (O.orders_history_scd2, O.ORDERS_HISTORY_SCD2_SQL),
    "cdc_change_feed": (O.cdc_change_feed, O.CDC_CHANGE_FEED_SQL),
    "cdc_out_of_order": (O.cdc_out_of_order, O.CDC_OUT_OF_ORDER_SQL),
    "dedup_composite": (OL.dedup_composite, OL.DEDUP_COMPOSITE_SQL),
    "dedup_configured": (OL.dedup_configured, OL.DEDUP_CONFIGURED_SQL),
    "expect_rule_set": (OL.expect_rule_set, OL.EXPECT_RULE_SET_SQL),
    "cdc_upsert_scd1": (OL.cdc_upsert_scd1, OL.CDC_UPSERT_SCD1_SQL),
    "dedup_hash_tiebreak": (P.dedup_hash_tiebreak, P.DEDUP_HASH_TIEBREAK_SQL),
    "dedup_soft_delete": (P.dedup_soft_delete, P.DEDUP_SOFT_DELETE_SQL),
    "dedup_soft_delete_lose_null_flags": (P.dedup_soft_delete_lose_null_flags,
                                          P.DEDUP_SOFT_DELETE_LOSE_NULL_FLAGS_SQL),
    "dedup_hard_delete": (P.dedup_hard_delete, P.DEDUP_HARD_DELETE_SQL),
    "split_deletes": (P.split_deletes, P.SPLIT_DELETES_SQL),
    "union_by_name": (P.union_by_name, P.UNION_BY_NAME_SQL),
    "cdc_apply_deletes": (P.cdc_apply_deletes, P.CDC_APPLY_DELETES_SQL),
    "soft_delete_current_profiles": (P.soft_delete_current_profiles, P.SOFT_DELETE_CURRENT_PROFILES_SQL),
    "change_feed_history_scd2": (P.change_feed_history_scd2, P.CHANGE_FEED_HISTORY_SCD2_SQL),
    "profile_row_count": (PR.profile_row_count, PR.PROFILE_ROW_COUNT_SQL),
    "profile_distinct_keys": (PR.profile_distinct_keys, PR.PROFILE_DISTINCT_KEYS_SQL),
    "profile_conditional_counts": (PR.profile_conditional_counts, PR.PROFILE_CONDITIONAL_COUNTS_SQL),
    "profile_table": (PR.profile_table, PR.PROFILE_TABLE_SQL),
    "orders_with_customer_at_order_time": (CO.orders_with_customer_at_order_time, CO.ORDERS_WITH_CUSTOMER_AT_ORDER_TIME_SQL),
    "customer_order_summary": (CO.customer_order_summary, CO.CUSTOMER_ORDER_SUMMARY_SQL),
    "orders_without_customer": (CO.orders_without_customer, CO.ORDERS_WITHOUT_CUSTOMER_SQL),
    "raw_rows_by_outcome": (CF.raw_rows_by_outcome, CF.RAW_ROWS_BY_OUTCOME_SQL),
    "monthly_orders_restated": (CO.monthly_orders_restated, CO.monthly_orders_sql([f"{y}-{m:02}-01" for y in range(2022, 2026) for m in range(1, 13)])),
    "customers_current_with_deletes": (D.customers_current_with_deletes, D.CUSTOMERS_CURRENT_WITH_DELETES_SQL),
    "customers_erased_from_all_layers": (D.customers_erased_from_all_layers, D.CUSTOMERS_ERASED_FROM_ALL_LAYERS_SQL),
    "lineitem_composite_dedup": (L.lineitem_composite_dedup, L.LINEITEM_COMPOSITE_DEDUP_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, con, name):
    job, sql = CASES[name]
    ok, message = compare(job(spark, sf001), con, sql)
    assert ok, message


def test_dedup_without_hash_keeps_a_top_ranked_row(spark, sf001, con):
    from lakesmith.plans.order_lines import dedup_without_hash

    got = dedup_without_hash(spark, sf001)
    assert got.columns == ["order_id", "line_item_id", "updated_at", "version_number", "payload", "loaded_at"]
    ranking = "order_id, line_item_id, updated_at, version_number"
    ok, message = compare(got.select(*ranking.split(", ")), con,
                          f"SELECT {ranking} FROM ({OL.DEDUP_COMPOSITE_SQL}) r")
    assert ok, message
    source = got.sparkSession.read.parquet(f"{sf001}/order_line_versions.parquet")
    same_row = None
    for c in got.columns:
        cond = got[c].eqNullSafe(source[c])
        same_row = cond if same_row is None else same_row & cond
    whole_rows = got.join(source, same_row, "left_semi").count()
    assert whole_rows == got.count()


def test_approx_distinct_keys_within_five_percent(spark, sf001, con):
    approx = {r.table_name: r.approx_distinct_keys for r in PR.profile_approx_distinct_keys(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in con.sql(PR.PROFILE_DISTINCT_KEYS_SQL).fetchall()}
    for table, n in exact.items():
        assert abs(approx[table] - n) <= 0.05 * n, table


def test_distinct_keys_of_every_period_within_five_percent(spark, sf001, con):
    found = {(r.first_month, r.last_month): r for r in PR.distinct_keys_by_period(spark, sf001).collect()}
    exact = con.sql(PR.DISTINCT_KEYS_BY_PERIOD_SQL).fetchall()
    assert len(found) == len(exact)
    for first, last, rows, orders, customers in exact:
        row = found[first, last]
        assert row.row_count == rows
        assert abs(row.approx_orders - orders) <= math.ceil(0.05 * orders)
        assert abs(row.approx_customers - customers) <= math.ceil(0.05 * customers)


def test_configured_tables_summary(spark, sf001, con):
    from lakesmith.plans.configured import configured_tables_to_silver

    rows = {r.table_name: r for r in configured_tables_to_silver(spark, sf001).collect()}
    assert rows["customers"].curated_rows == con.sql(f"SELECT count(*) FROM ({C.CUSTOMERS_TO_SILVER_SQL})").fetchall()[0][0]
    assert rows["orders"].curated_rows == con.sql(f"SELECT count(*) FROM ({O.ORDERS_TO_SILVER_SQL})").fetchall()[0][0]
    assert rows["orders"].raw_rows == rows["orders"].staged_rows + rows["orders"].quarantined_rows


def test_expect_quarantine_spans_tables(spark, sf001, con):
    got = {(r.table_name, r.n) for r in CF.expect_quarantine(spark, sf001).groupBy("table_name").count()
           .withColumnRenamed("count", "n").collect()}
    want = {("customers", con.sql(f"SELECT count(*) FROM ({C.CUSTOMERS_QUARANTINE_SQL})").fetchall()[0][0]),
            ("orders", con.sql(f"SELECT count(*) FROM ({O.ORDERS_QUARANTINE_SQL})").fetchall()[0][0])}
    assert got == want


def test_created_table_is_commented_and_typed(spark, sf001):
    df = CT.create_raw_customer_table(spark, sf001)
    name = [t for t in spark.catalog.listTables("bronze") if t.name.startswith("customers_")][-1].name
    columns = {c.name: c for c in spark.catalog.listColumns(f"bronze.{name}")}
    assert columns["updated_at"].dataType == "timestamp"
    assert columns["cust_id"].description
    assert df.count() == spark.read.parquet(f"{sf001}/bronze_customers.parquet").count()
