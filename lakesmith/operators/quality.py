"""Data-quality rules: warn, drop and fail, with metrics and quarantine.

A rule is a SQL boolean; a NULL result counts as broken.  Every rule is judged
on every input row, so rule order never matters and a dropped row still counts
against later rules.

* warn keeps the row and counts it,
* drop removes the row (it goes to quarantine with the names of the rules it
  broke),
* fail stops the run before anything is written.

Metrics are plain aggregates (``count_if`` per rule), so they are combined
map-side and never shuffle rows; in the jobs they are captured with
``DataFrame.observe`` during the staging write, in the same pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.sources.tables import literal_rows
from lakesmith.spec import Action, Rule, validate_rules

FAILED_RULES = "failed_rules"

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("passed", T.LongType()),
        T.StructField("failed", T.LongType()),
    ]
)


class RuleViolation(RuntimeError):
    """Raised when a fail rule is broken; nothing has been written."""

    def __init__(self, rule: str, failed: int):
        super().__init__(f"fail rule {rule!r} broken by {failed} row(s)")
        self.rule = rule
        self.failed = failed


def as_rules(rules: Sequence[Rule | dict]) -> list[Rule]:
    parsed = [r if isinstance(r, Rule) else Rule.from_dict(r) for r in rules]
    validate_rules(parsed)
    return parsed


def passes(rule: Rule) -> Column:
    """True when the row satisfies the rule; NULL results are violations."""
    return F.coalesce(F.expr(rule.constraint).cast("boolean"), F.lit(False))


def _drop_rules(rules: Sequence[Rule]) -> list[Rule]:
    return [r for r in rules if r.action == Action.DROP]


def kept_condition(rules: Sequence[Rule]) -> Column:
    """Rows that pass every drop rule."""
    cond = F.lit(True)
    for r in _drop_rules(rules):
        cond = cond & passes(r)
    return cond


def expect(df: DataFrame, rules: Sequence[Rule | dict]) -> DataFrame:
    """Rows kept by the rules: drop rules filter, warn rules keep everything.

    Fail rules are checked separately by :func:`check_fail_rules` before a
    write; here they behave like warn.
    """
    return df.filter(kept_condition(as_rules(rules)))


def expect_warn(df: DataFrame, name: str, constraint: str) -> DataFrame:
    return expect(df, [Rule(name, constraint, Action.WARN)])


def expect_drop(df: DataFrame, name: str, constraint: str) -> DataFrame:
    return expect(df, [Rule(name, constraint, Action.DROP)])


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of every rule the row breaks, in rule order, warn rules included."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(~passes(r), F.lit(r.name)) for r in rules]))


def quarantine(df: DataFrame, rules: Sequence[Rule | dict]) -> DataFrame:
    """Rows a drop rule rejects, each with ``failed_rules``."""
    parsed = as_rules(rules)
    rejected = ~kept_condition(parsed)
    return df.filter(rejected).withColumn(FAILED_RULES, failed_rules(parsed))


def metric_aggregates(rules: Sequence[Rule]) -> list[Column]:
    """One ``count_if`` of violations per rule plus the row count."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(~passes(r)).alias(f"__failed_{i}") for i, r in enumerate(rules)]
    return aggs


def _metric_rows(rules: Sequence[Rule], values: dict) -> list[tuple]:
    total = int(values.get("__rows") or 0)
    rows = []
    for i, r in enumerate(rules):
        failed = int(values.get(f"__failed_{i}") or 0)
        rows.append((r.name, r.action.value, total - failed, failed))
    return rows


def rule_metrics(df: DataFrame, rules: Sequence[Rule | dict]) -> DataFrame:
    """Passed and failed counts per rule over ``df`` as a distributed aggregate."""
    parsed = as_rules(rules)
    counts = df.agg(*metric_aggregates(parsed))
    entries = [
        F.struct(
            F.lit(r.name).alias("rule"),
            F.lit(r.action.value).alias("action"),
            (F.col("__rows") - F.col(f"__failed_{i}")).alias("passed"),
            F.col(f"__failed_{i}").alias("failed"),
        )
        for i, r in enumerate(parsed)
    ]
    if not entries:
        return df.sparkSession.createDataFrame([], METRICS_SCHEMA)
    return counts.select(F.inline(F.array(*entries))).select(
        F.col("rule"), F.col("action"), F.col("passed").cast("bigint"), F.col("failed").cast("bigint")
    )


def observe_rules(
    df: DataFrame, rules: Sequence[Rule], name: str, extra: Sequence[Column] = ()
) -> tuple[DataFrame, Observation]:
    """Attach rule counting (and any ``extra`` aggregates) to ``df``.

    The counts are ready after the next action on the returned DataFrame.
    """
    obs = Observation(name)
    return df.observe(obs, *metric_aggregates(rules), *extra), obs


def observed_metrics(spark: SparkSession, rules: Sequence[Rule], obs: Observation) -> DataFrame:
    """The observed counts as a small metrics DataFrame (one row per rule)."""
    return literal_rows(spark, _metric_rows(rules, obs.get), METRICS_SCHEMA)


def check_fail_rules(df: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise :class:`RuleViolation` naming the first broken fail rule.

    Runs one aggregate that reads only the columns the fail rules use.
    """
    fail = [r for r in rules if r.action == Action.FAIL]
    if not fail:
        return
    counts = df.agg(*[F.count_if(~passes(r)).alias(f"f{i}") for i, r in enumerate(fail)]).first()
    for i, r in enumerate(fail):
        if counts[f"f{i}"]:
            raise RuleViolation(r.name, int(counts[f"f{i}"]))
