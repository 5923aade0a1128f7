"""Quality rules: actions, NULL handling, metrics, quarantine, fail before write."""

import dataclasses

import pytest

from lakesmith.operators.quality import METRICS_SCHEMA, RuleViolation, check_fail_rules, expect, observe_rules, observed_metrics, quarantine, rule_metrics
from lakesmith.plans.silver import SilverJob
from lakesmith.session import list_children
from lakesmith.spec import Action, Rule, TableSpec, load_job

SCHEMA = "order_id string, amount double, status string"
# Made-up order rows for the tests: a NULL key, a NULL amount, a NULL status.
ROWS = [("O1", 10.0, "PENDING"), (None, 5.0, "SHIPPED"), ("O3", None, "PENDING"), ("O4", -1.0, None)]
RULES = [
    Rule("valid_order_id", "order_id IS NOT NULL", Action.DROP),
    Rule("positive_amount", "amount > 0", Action.DROP),
    Rule("valid_status", "status IS NOT NULL", Action.WARN),
]


def test_null_result_is_a_violation_and_warn_keeps(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert [r.order_id for r in expect(df, RULES).collect()] == ["O1"]
    assert expect(df, [RULES[2]]).count() == 4


def test_actions_case_insensitive_missing_is_warn_unknown_rejected():
    assert Action.parse("DROP") is Action.DROP and Action.parse("Warn") is Action.WARN
    assert Action.parse(None) is Action.WARN
    with pytest.raises(ValueError):
        Action.parse("drp")


def test_metrics_every_rule_sees_every_row(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.rule: (r.action, r.passed, r.failed) for r in rule_metrics(df, RULES).collect()}
    assert got == {"valid_order_id": ("drop", 3, 1), "positive_amount": ("drop", 2, 2),
                   "valid_status": ("warn", 3, 1)}


def test_metrics_zero_not_null(spark):
    df = spark.createDataFrame(ROWS[:1], SCHEMA)
    assert {r.failed for r in rule_metrics(df, RULES).collect()} == {0}


def test_quarantine_lists_all_broken_rules_and_laws(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    q = {r.order_id: r.failed_rules for r in quarantine(df, RULES).collect()}
    assert q == {None: ["valid_order_id"], "O3": ["positive_amount"], "O4": ["positive_amount", "valid_status"]}
    assert expect(df, RULES).count() + len(q) == df.count()


def test_fail_rule_raises_naming_rule(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    with pytest.raises(RuleViolation, match="has_amount"):
        check_fail_rules(df, [Rule("has_amount", "amount IS NOT NULL", Action.FAIL)])
    check_fail_rules(df, [Rule("has_status_text", "length(coalesce(status, 'x')) > 0", Action.FAIL)])


def test_fail_rule_writes_nothing(spark, scratch):
    raw = spark.createDataFrame(
        [("O1", "C1", "10", "pending", "2024-01-01", None)],
        "order_id string, customer_id string, amount string, status string, order_timestamp string, "
        "loaded_at timestamp",
    )
    spec = load_job().table("orders")
    spec = dataclasses.replace(spec, rules=spec.rules + (Rule("has_load_time", "loaded_at IS NOT NULL", Action.FAIL),))
    job = SilverJob(spark, spec, scratch, raw.schema)
    with pytest.raises(RuleViolation):
        job.process_batch(raw, 0)
    assert list_children(spark, scratch) == []


def test_duplicate_rule_names_rejected():
    with pytest.raises(ValueError):
        TableSpec("t", "s", ("k",), "seq", rules=(Rule("a", "k > 0"), Rule("a", "k < 9")))


def test_observed_metrics_are_part_of_the_query(spark):
    rule = Rule("positive", "x > 0", Action.WARN)
    df, obs = observe_rules(spark.createDataFrame([(1,), (0,), (None,)], "x int"), [rule], "observed_as_literals")
    df.collect()
    metrics = observed_metrics(spark, [rule], obs)
    assert [tuple(r) for r in metrics.collect()] == [("positive", "warn", 1, 2)]
    assert metrics.schema.simpleString() == METRICS_SCHEMA.simpleString()
    # rows handed over from Python would start a Python worker for each batch
    assert "ExistingRDD" not in metrics._jdf.queryExecution().toString()
    assert observed_metrics(spark, [], obs).count() == 0
