"""Validation rules: an ordered list of (failure predicate, reason) pairs.

A row is labelled with the reason of the first rule it fails, or null when it
passes all of them. Rules are plain Column expressions, so callers can supply
their own list; the default list is the one stored reasons refer to.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.functions.columns import parse_event_time

# Reason strings are stored in the quarantine table, so they never change.
REASON_EVENTTIME = "eventtime not parseable"
REASON_DATATYPE = "datatype is null"
REASON_STATION = "station is null"
REASON_VALUE_NULL = "value is null"
REASON_VALUE_NEGATIVE = "value < 0"
REASONS = [REASON_EVENTTIME, REASON_DATATYPE, REASON_STATION, REASON_VALUE_NULL, REASON_VALUE_NEGATIVE]


@dataclass(frozen=True)
class Rule:
    fails: Column
    reason: str


def default_rules(eventtime: Column | None = None) -> list[Rule]:
    """The rules in order: parseable event time, then required fields, then sign.

    ``eventtime`` is the parsed event time when the caller has already parsed
    it; by default the ``date`` text is parsed here.
    """
    parsed = parse_event_time("date") if eventtime is None else eventtime
    return [
        Rule(parsed.isNull(), REASON_EVENTTIME),
        Rule(F.col("datatype").isNull(), REASON_DATATYPE),
        Rule(F.col("station").isNull(), REASON_STATION),
        Rule(F.col("value").isNull(), REASON_VALUE_NULL),
        Rule(F.col("value") < 0, REASON_VALUE_NEGATIVE),
    ]


DEFAULT_RULES = default_rules


def first_failed_rule(rules: Sequence[Rule] | None = None) -> Column:
    """One CASE expression giving the first failing rule's reason, else null."""
    rules = list(rules) if rules is not None else default_rules()
    expr = None
    for rule in rules:
        expr = F.when(rule.fails, F.lit(rule.reason)) if expr is None else expr.when(rule.fails, F.lit(rule.reason))
    return expr.otherwise(F.lit(None).cast("string"))
