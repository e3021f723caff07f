"""Evaluate ordered ``code -> condition`` rules to produce a verdict. Null conditions are treated as false."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, concat_ws, lit, when

type Rules = Mapping[str, Column]


def _rule_codes(rules: Rules) -> list[Column]:
    return [when(condition, code) for code, condition in rules.items()]


def first_match(rules: Rules, default: str | None = None) -> Column:
    """Return the code of the first matching rule, or ``default`` if none matches."""
    return coalesce(*_rule_codes(rules), lit(default))


def all_matches(rules: Rules) -> Column:
    """Return the codes of all matching rules as an array."""
    return array_compact(array(*_rule_codes(rules)))


def joined_matches(rules: Rules, separator: str = ";") -> Column:
    """Return the codes of all matching rules as a delimited string, empty if none matches."""
    return concat_ws(separator, *_rule_codes(rules))


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether any condition is true. Never returns null."""
    return coalesce(reduce(or_, conditions, lit(False)), lit(False))
