"""Declarative data quality rules, each defined by a name, an error message and a SQL failure condition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat_ws,
    expr,
    split,
    when,
)

from orderlake.functions.orders import ORDER_STATUSES

REASON_SEPARATOR = "; "


@dataclass(frozen=True)
class Rule:
    """A data quality rule. A row fails when ``broken_when`` is true and passes when it is false or null."""

    name: str
    message: str
    broken_when: str

    def __post_init__(self) -> None:
        if not self.message or REASON_SEPARATOR in self.message:
            raise ValueError(
                f"rule {self.name} needs a message that is not empty and has no {REASON_SEPARATOR!r}"
            )

    @property
    def is_broken(self) -> Column:
        return expr(f"({self.broken_when}) IS TRUE")


def must_hold(name: str, condition: str, message: str) -> Rule:
    """Create a rule that requires ``condition`` to be true. Rows where it evaluates to null fail."""
    return Rule(name, message, f"({condition}) IS NOT TRUE")


def required(column: str, message: str) -> Rule:
    """Create a rule that rejects null or empty strings. Values are not trimmed, so a single space passes."""
    return must_hold(column, f"{column} <> ''", message)


def one_of(
    column: str, allowed: Sequence[str], message: str, allow_null: bool = True
) -> Rule:
    """Create a rule that requires ``column`` to exactly match one of the ``allowed`` values."""
    literals = ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in allowed
    )
    in_predicate = f"{column} IN ({literals})"
    return must_hold(
        column,
        f"{column} IS NULL OR {in_predicate}" if allow_null else in_predicate,
        message,
    )


# The messages are stored in quarantine, in this order, and downstream reports match them exactly.
ORDER_RULES = (
    required("order_id", "order_id is null"),
    required("customer_id", "customer_id is null"),
    must_hold("order_date", "order_date_clean IS NOT NULL", "invalid order_date"),
    must_hold("quantity", "quantity > 0", "quantity must be greater than 0"),
    must_hold(
        "unit_price", "unit_price >= 0", "unit_price must be greater than or equal to 0"
    ),
    one_of("order_status", ORDER_STATUSES, "invalid order_status"),
    required("batch_id", "batch_id is null"),
)


def rules_from_json(text: str) -> list[Rule]:
    """Parse rules from a JSON array of objects with a ``name``, a ``condition`` that must hold and a ``message``."""
    return [must_hold(**rule) for rule in json.loads(text)]


def get_rule_by_name(name: str, rules: Sequence[Rule] = ORDER_RULES) -> Rule:
    """Look up a rule by name. Raise ``KeyError`` if it does not exist."""
    return {rule.name: rule for rule in rules}[name]


def build_error_reason(rules: Sequence[Rule]) -> Column:
    """Concatenate the messages of all failed rules, in rule order. Return an empty string for a valid row."""
    return concat_ws(
        REASON_SEPARATOR, *[when(rule.is_broken, rule.message) for rule in rules]
    )


def split_reasons(error_reason: Column) -> Column:
    """Split a stored ``error_reason`` into its distinct, non-empty messages."""
    return array_distinct(array_remove(split(error_reason, REASON_SEPARATOR), ""))
