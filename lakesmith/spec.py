"""Typed, validated configuration for cleanup jobs.

A job configuration names one or more tables.  Each table spec says where the
raw rows come from, which column steps to apply, which quality rules to
enforce, and how to pick the current row per key.  Everything is validated
when the spec is built, so a bad step type, cast type or rule action is
rejected before any row is read.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum
from pathlib import Path
from typing import Any

# Cast target names accepted by the cast step (case-insensitive) and the
# Spark type each one maps to.
CAST_TYPES: dict[str, str] = {
    "integer": "int",
    "int": "int",
    "long": "bigint",
    "bigint": "bigint",
    "double": "double",
    "float": "float",
    "string": "string",
    "timestamp": "timestamp",
}

# Step types and the fields each one requires.
STEP_FIELDS: dict[str, tuple[str, ...]] = {
    "rename": ("source_col", "target_col"),
    "cast": ("column", "target_type"),
    "upper": ("column",),
    "lower": ("column",),
    "trim": ("column",),
    "replace_null": ("column", "value"),
    "derived": ("column", "expression"),
    "add_audit_cols": (),
}

CAST_MODES = ("strict", "lenient")


class Action(str, Enum):
    """What a broken quality rule does to its row."""

    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"

    @classmethod
    def parse(cls, value: str | None) -> "Action":
        if value is None:
            return cls.WARN
        try:
            return cls(str(value).strip().lower())
        except ValueError:
            raise ValueError(f"unknown rule action: {value!r}") from None


@dataclass(frozen=True)
class Step:
    """One column step; ``kind`` is lower-cased and ``params`` are its fields."""

    kind: str
    params: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        kind = str(self.kind).lower()
        object.__setattr__(self, "kind", kind)
        if kind not in STEP_FIELDS:
            raise ValueError(f"unknown transformation type: {self.kind!r}")
        missing = [f for f in STEP_FIELDS[kind] if f not in self.params]
        if missing:
            raise ValueError(f"step {kind!r} is missing {missing}")
        if kind == "cast":
            if str(self.params["target_type"]).lower() not in CAST_TYPES:
                raise ValueError(f"unsupported target_type: {self.params['target_type']!r}")
            mode = str(self.params.get("mode", "strict")).lower()
            if mode not in CAST_MODES:
                raise ValueError(f"unknown cast mode: {mode!r}")

    @classmethod
    def from_dict(cls, d: Mapping[str, Any]) -> "Step":
        if "type" not in d:
            raise ValueError(f"step without a type: {dict(d)!r}")
        return cls(d["type"], {k: v for k, v in d.items() if k != "type"})


@dataclass(frozen=True)
class Rule:
    """A named SQL boolean constraint with its action.  NULL counts as broken."""

    name: str
    constraint: str
    action: Action = Action.WARN

    @classmethod
    def from_dict(cls, d: Mapping[str, Any]) -> "Rule":
        if "name" not in d or "constraint" not in d:
            raise ValueError(f"rule needs a name and a constraint: {dict(d)!r}")
        return cls(str(d["name"]), str(d["constraint"]), Action.parse(d.get("action")))


def validate_rules(rules: Sequence[Rule]) -> None:
    names = [r.name for r in rules]
    if len(names) != len(set(names)):
        raise ValueError(f"duplicate rule names: {names}")


@dataclass(frozen=True)
class TableSpec:
    """How one raw table becomes a curated table.

    ``hash_columns`` are the business columns hashed for tie-breaks (arrival
    and audit columns excluded, so a redelivery hashes like the original);
    ``arrival_column`` breaks any remaining tie, earliest first.
    """

    table_name: str
    source_table: str
    primary_keys: tuple[str, ...]
    sequence_by: str
    partition_by: tuple[str, ...] = ()
    steps: tuple[Step, ...] = ()
    rules: tuple[Rule, ...] = ()
    hash_columns: tuple[str, ...] = ()
    arrival_column: str | None = None
    comment: str = ""
    properties: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.primary_keys:
            raise ValueError(f"table {self.table_name!r} needs primary_keys")
        if not self.sequence_by:
            raise ValueError(f"table {self.table_name!r} needs sequence_by")
        validate_rules(self.rules)

    @classmethod
    def from_dict(cls, d: Mapping[str, Any]) -> "TableSpec":
        for required in ("table_name", "source_table", "primary_keys", "sequence_by"):
            if required not in d:
                raise ValueError(f"table spec is missing {required!r}")
        return cls(
            table_name=str(d["table_name"]),
            source_table=str(d["source_table"]),
            primary_keys=tuple(d["primary_keys"]),
            sequence_by=str(d["sequence_by"]),
            partition_by=tuple(d.get("partition_by", ())),
            steps=tuple(Step.from_dict(s) for s in d.get("transformations", ())),
            rules=tuple(Rule.from_dict(r) for r in d.get("expectations", ())),
            hash_columns=tuple(d.get("hash_columns", ())),
            arrival_column=d.get("arrival_column"),
            comment=str(d.get("comment", "")),
            properties=dict(d.get("table_properties", {})),
        )


@dataclass(frozen=True)
class JobSpec:
    """A set of table specs run together; table names must be unique."""

    tables: tuple[TableSpec, ...]

    def __post_init__(self) -> None:
        names = [t.table_name for t in self.tables]
        if len(names) != len(set(names)):
            raise ValueError(f"duplicate table names: {names}")

    def table(self, name: str) -> TableSpec:
        for t in self.tables:
            if t.table_name == name:
                return t
        raise KeyError(name)

    @classmethod
    def from_dict(cls, d: Mapping[str, Any]) -> "JobSpec":
        return cls(tuple(TableSpec.from_dict(t) for t in d.get("tables", ())))


DEFAULT_CONFIG = Path(__file__).parent / "config" / "tables.json"


def load_job(path: str | Path = DEFAULT_CONFIG) -> JobSpec:
    """Load and validate a job configuration from JSON."""
    with open(path, encoding="utf-8") as fh:
        return JobSpec.from_dict(json.load(fh))
