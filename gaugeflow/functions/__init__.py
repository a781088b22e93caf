"""Column expressions shared by the jobs. All run inside the JVM."""

from gaugeflow.functions.columns import (
    EVENT_TIME_FORMAT,
    MISSING_SENTINEL,
    epoch_millis,
    event_day,
    guarded_percent,
    is_missing,
    parse_event_time,
    split_attributes,
)
from gaugeflow.functions.rules import DEFAULT_RULES, Rule, first_failed_rule

__all__ = [
    "EVENT_TIME_FORMAT",
    "MISSING_SENTINEL",
    "DEFAULT_RULES",
    "Rule",
    "epoch_millis",
    "event_day",
    "first_failed_rule",
    "guarded_percent",
    "is_missing",
    "parse_event_time",
    "split_attributes",
]
