"""Helpers for composing Spark SQL expressions as strings.

Strings are used because each ``Column`` method makes a JVM call, whereas a whole SQL expression
is parsed in a single call. Pass them to ``selectExpr``, ``where`` or ``F.expr``.
"""

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

Sql = str

# `$` is escaped as well, since the parser would substitute `${...}`.
_UNSAFE_IN_LITERAL = re.compile(r"[\x00-\x1f'\\$]")


def literal(value: str | bytes | int | float | date) -> Sql:
    """Format ``value`` as a SQL literal of the same type, escaping special characters."""
    if isinstance(value, str):
        escaped = _UNSAFE_IN_LITERAL.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
        return f"'{escaped}'"
    if isinstance(value, bytes):
        return f"X'{value.hex()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def identifier(name: str) -> Sql:
    """Quote a column or field name."""
    return "`" + name.replace("`", "``") + "`"


def matches(text: Sql, pattern: str) -> Sql:
    """Check whether ``text`` fully matches a Java regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def contains_any(text: Sql, substrings: Iterable[str]) -> Sql:
    """Check whether ``text`` contains any of ``substrings``."""
    return (
        "("
        + " OR ".join(
            f"contains({text}, {literal(substring)})" for substring in substrings
        )
        + ")"
    )


def is_one_of(value: Sql, constants: Iterable[str | bytes | int]) -> Sql:
    """Check whether ``value`` is in ``constants``, using ``IN`` to allow predicate pushdown."""
    in_list = ", ".join(map(literal, constants))
    return f"{value} IN ({in_list})" if in_list else "false"


def columns(*expressions: Sql) -> list[Column]:
    """Convert expressions to columns, for methods such as ``agg`` that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]
