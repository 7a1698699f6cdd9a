"""Manually maintained lookup lists and text matching rules.

Lists, routes and phone prefixes are matched with joins, broadcast only while the rule book is small, so lists can be
any size. Only the ordered marketing rules, which cannot use an equi-join, are collected and built into an expression.
"""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtally.functions.rules import Contains, StartsWith, matches_condition
from leadtally.operators.joins import broadcast_if_small

PHONE_PREFIXES = "phone_prefix"

_MATCHERS_BY_KIND = {"equals": str, "prefix": StartsWith, "contains": Contains}


class TextRule(NamedTuple):
    """One row of the rule book. Text is matched literally, with no wildcards."""

    rule_id: int
    rule_set: str
    field_name: str
    match_kind: str
    match_text: str
    outcome: str | None

    def matches(self) -> Column:
        """Build the match predicate for the rule's field. A rule with an unknown ``match_kind`` never matches."""
        matcher = _MATCHERS_BY_KIND.get(self.match_kind)
        return (
            matches_condition(self.field_name, matcher(self.match_text))
            if matcher
            else F.lit(False)
        )


class RuleBook:
    """All rule sets. For duplicate ``match_text`` values within a set, the lowest ``rule_id`` takes precedence."""

    def __init__(self, table: DataFrame) -> None:
        window = Window.partitionBy("rule_set", F.length("match_text")).orderBy(
            "match_text", "rule_id"
        )
        previous_text = F.lag("match_text").over(window).alias("text_before")
        self._rules = broadcast_if_small(table.select(*TextRule._fields, previous_text))

    def rule_set(self, set_name: str) -> list[TextRule]:
        """Collect the rules in a set, sorted by ``rule_id``."""
        return sorted(
            TextRule(*row)
            for row in self._of_set(set_name).drop("text_before").collect()
        )

    def with_listed(self, df: DataFrame, column: str, set_name: str) -> DataFrame:
        """Add a boolean column named ``set_name`` indicating whether ``column`` is in that list; false for null."""
        return self._with_rule(df, F.col(column), set_name, set_name).withColumn(
            set_name, F.isnotnull(set_name)
        )

    def with_outcome(self, df: DataFrame, column: str, set_name: str) -> DataFrame:
        """Look up ``column`` in a rule set and add the outcome as a column named ``set_name``; null if unmatched."""
        return self._with_rule(df, F.col(column), set_name, set_name).withColumn(
            set_name, F.col(f"{set_name}.outcome")
        )

    def with_normal_phone(self, df: DataFrame) -> DataFrame:
        """Normalize ``phone_number`` into ``normal_phone`` by replacing its longest legacy or national prefix once.

        ``phone_rule_id`` identifies the applied rule. Numbers that match no rule are unchanged.
        """
        prefix_cols = {f"_prefix_{length}": length for length in self._prefix_lengths}
        for column, length in prefix_cols.items():
            df = self._with_rule(
                df, F.substring("phone_number", 1, length), PHONE_PREFIXES, column
            )
        rule = F.coalesce(*prefix_cols)
        suffix = F.substr(F.col("phone_number"), F.length(rule["match_text"]) + 1)
        normalized_phone = F.coalesce(
            F.concat(F.coalesce(rule["outcome"], F.lit("")), suffix), "phone_number"
        )
        return df.withColumns(
            {"normal_phone": normalized_phone, "phone_rule_id": rule["rule_id"]}
        ).drop(*prefix_cols)

    @cached_property
    def _prefix_lengths(self) -> list[int]:
        """The distinct prefix lengths, longest first. Safe to collect: the count is bounded by phone number length."""
        lengths = (
            self._of_set(PHONE_PREFIXES)
            .filter("text_before IS NULL")
            .select(F.length("match_text"))
            .collect()
        )
        return sorted((length for (length,) in lengths), reverse=True) or [1]

    def _of_set(self, set_name: str) -> DataFrame:
        return self._rules.filter(F.col("rule_set") == set_name)

    def _with_rule(
        self, df: DataFrame, join_key: Column, set_name: str, output_col: str
    ) -> DataFrame:
        rule = F.struct("rule_id", "match_text", "outcome").alias(output_col)
        deduplicated_df = self._of_set(set_name).filter(
            "NOT text_before <=> match_text"
        )
        lookup_df = deduplicated_df.select(F.col("match_text").alias("_text"), rule)
        return (
            df.withColumn("_text", join_key)
            .join(lookup_df, "_text", "left")
            .drop("_text")
        )
