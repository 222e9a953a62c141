"""User-maintained exclusion patterns.

A rule is a Java regular expression that can match anywhere in the lowercased value of one session column.
The pattern itself is not lowercased, so uppercase literals in it never match.
"""

import logging
import operator
import re
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from turnout.scale.workspace import checkpoint

log = logging.getLogger(__name__)

# The session column that each rule category applies to.
RULE_TARGETS = {
    "classname": "class_name",
    "instructor": "instructor",
    "classroom": "classroom",
    "classtype": "class_type",
    "description": "class_description",
}
RULES_PER_PASS = 100
REPEATED_GROUP = re.compile(r"\)\s*[*+{]")
MAX_SHORT_TEXT_LENGTH = 200


def scan_cleaning_rules(rules: DataFrame) -> DataFrame:
    """Add each rule's ``target_column`` and its ``status``: ok, unknown_category or bad_pattern."""
    when_clauses = " ".join(
        f"WHEN {category!r} THEN {column!r}"
        for category, column in RULE_TARGETS.items()
    )
    is_valid_regex = (
        "try_reflect('java.util.regex.Pattern', 'compile', rule_key) IS NOT NULL"
    )
    return rules.selectExpr(
        "*", f"CASE category {when_clauses} END AS target_column"
    ).selectExpr(
        "*",
        f"""CASE WHEN target_column IS NULL THEN 'unknown_category'
                 WHEN rule_key != '' AND {is_valid_regex} THEN 'ok'
                 ELSE 'bad_pattern' END AS status""",
    )


def apply_keyword_rules(sessions: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop sessions that match any valid rule. Invalid rules are logged and skipped."""

    def drop_matches(df: DataFrame, batch: Sequence[Row]) -> DataFrame:
        unique_rules = {
            (rule.target_column, rule.rule_key): rule for rule in batch
        }.values()
        return df.filter(
            ~reduce(operator.or_, map(_matches, unique_rules)).eqNullSafe(True)
        )

    return _apply_rules_in_batches(sessions, rules, drop_matches)


def add_matched_rules(sessions: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``matched_rules``, the ids of all valid rules that match a session."""

    def append_matches(df: DataFrame, batch: Sequence[Row]) -> DataFrame:
        matched_ids = F.array_compact(
            F.array(*(F.when(_matches(rule), rule.rule_id) for rule in batch))
        )
        return df.withColumn("matched_rules", F.concat("matched_rules", matched_ids))

    initialized = sessions.withColumn(
        "matched_rules", F.expr("CAST(array() AS ARRAY<STRING>)")
    )
    return _apply_rules_in_batches(initialized, rules, append_matches)


def keyword_rule_impact(sessions: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule's status, the number of sessions it matches, and the number that match no other rule."""
    counts = (
        add_matched_rules(sessions, rules)
        .groupBy("matched_rules")
        .count()
        .selectExpr(
            "explode_outer(matched_rules) AS rule_id",
            "count",
            "size(matched_rules) = 1 AS alone",
        )
        .groupBy("rule_id")
        .agg(
            F.expr("sum(count) AS matched"),
            F.expr("sum(IF(alone, count, 0)) AS matched_alone"),
        )
    )
    return (
        scan_cleaning_rules(rules)
        .join(counts, "rule_id", "left")
        .select("rule_id", "target_column", "status", "matched", "matched_alone")
        .fillna(0, ["matched", "matched_alone"])
    )


def _matches(rule: Row) -> Column:
    """Build a rule's match predicate, guarding against regex stack overflows.

    Java recurses on each repetition of a group, and a stack overflow would kill the executor. On long text,
    such patterns are first run through ``try_reflect``, which converts the error to null.
    """
    text = F.expr(f"_lowered.{rule.target_column}")
    if not REPEATED_GROUP.search(rule.rule_key):
        return text.rlike(rule.rule_key)

    def can_evaluate(value: Column) -> Column:
        reflect_args = (
            "java.util.regex.Pattern",
            "matches",
            f"(?s:.*?)(?:{rule.rule_key})(?s:.*)",
        )
        return F.try_reflect(*map(F.lit, reflect_args), value).isNotNull()

    overflows = (
        (F.length(text) > MAX_SHORT_TEXT_LENGTH)
        & ~can_evaluate(text)
        & can_evaluate(F.lit(""))
    )
    error_message = f"rule {rule.rule_id} needs more stack on a long {rule.target_column}; simplify it or raise -Xss"
    return F.when(overflows, F.raise_error(F.lit(error_message))).otherwise(
        text.rlike(rule.rule_key)
    )


def _apply_rules_in_batches(
    sessions: DataFrame,
    rules: DataFrame,
    apply_batch: Callable[[DataFrame, Sequence[Row]], DataFrame],
) -> DataFrame:
    """Call ``apply_batch`` on the valid rules in batches of ``RULES_PER_PASS``.

    Rules become literal predicates, so each pattern is compiled once per task and no join is needed. A manually
    maintained list fits in one batch. Longer lists take one pass per batch, which bounds memory and plan size.
    """
    batches = batched(
        filter(_is_valid_rule, scan_cleaning_rules(rules).toLocalIterator()),
        RULES_PER_PASS,
    )
    for batch_index, batch in enumerate(batches):
        if batch_index:
            sessions = checkpoint(sessions)
        # Wrapping in explode() makes Spark lowercase each column once rather than once per rule.
        lowercase_sql = ", ".join(
            f"lower({column}) AS {column}"
            for column in sorted({rule.target_column for rule in batch})
        )
        normalized = sessions.selectExpr(
            "*", f"explode(array(struct({lowercase_sql}))) AS _lowered"
        )
        sessions = apply_batch(normalized, batch).drop("_lowered")
    return sessions


def _is_valid_rule(rule: Row) -> bool:
    if rule.status != "ok":
        log.warning(
            "ignoring rule %s (%r, %r): %s",
            rule.rule_id,
            rule.category,
            rule.rule_key,
            rule.status,
        )
    return rule.status == "ok"
