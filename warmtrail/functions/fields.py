"""Field types supported in delimited records, and their text serialization."""

import re
from collections.abc import Callable
from string import ascii_letters, digits
from typing import NamedTuple

from warmtrail.functions.parsing import FLAG_PATTERN, integer_pattern, parse_date
from warmtrail.functions.sql import Sql, matches

_DOUBLE_PATTERN = r"(?:[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|-?Infinity|NaN)"
_TIMESTAMP_PATTERN = (
    r"[0-9]{4}(?:-[0-9]{2}){2} [0-9]{2}(?::[0-9]{2}){2}(?:\.[0-9]{1,6})?"
)
_DECIMAL_NAME = re.compile(r"decimal\((\d+), ?(\d+)\)")
_MAX_DECIMAL_PRECISION = 38


class FieldType(NamedTuple):
    """Serialization and validation rules for a field type.

    Attributes:
        write: Serializes a value to text.
        read: Parses valid text. If there is no ``pattern``, returns null for invalid text.
        characters: Characters that can appear in the serialized text, or None if unrestricted.
        pattern: Regex matching exactly the valid strings, if the type can be validated by regex.
    """

    write: Callable[[Sql], Sql]
    read: Callable[[Sql], Sql]
    characters: str | None
    pattern: str | None = None

    def is_valid(self, text: Sql) -> Sql:
        """Build a predicate that checks whether ``text`` parses as this type."""
        return (
            matches(text, self.pattern)
            if self.pattern
            else f"{self.read(text)} IS NOT NULL"
        )

    def is_lost(self, value: Sql) -> Sql:
        """Build a predicate that is true if ``value`` fails to round-trip, e.g. due to rounding."""
        return (
            "false"
            if self.pattern
            else f"NOT ({self.read(self.write(value))} <=> {value})"
        )

    def may_hold(self, characters: str) -> bool:
        """Return whether any of ``characters`` can appear in a serialized value of this type."""
        return self.characters is None or not set(self.characters).isdisjoint(
            characters
        )


def get_field_type(name: str) -> FieldType:
    """Look up a field type by name. Raises ValueError if it is unsupported."""
    if name in _TYPES:
        return _TYPES[name]
    if decimal_match := _DECIMAL_NAME.fullmatch(name):
        precision, scale = map(int, decimal_match.groups())
        if max(scale, 1) <= precision <= _MAX_DECIMAL_PRECISION:
            return _make_decimal_type(name, scale)
    raise ValueError(f"a field cannot have the type {name!r}")


def _make_cast_type(name: str, characters: str | None, pattern: str) -> FieldType:
    """Create a field type that is serialized and parsed with Spark casts."""
    return FieldType(
        "string({})".format, f"try_cast({{}} AS {name})".format, characters, pattern
    )


def _make_decimal_type(name: str, scale: int) -> FieldType:
    """Create a fixed-point type written with ``scale`` places. Text needing rounding is invalid."""
    pattern = rf"[+-]?[0-9]+(?:\.(?=[0-9])[0-9]{{0,{scale}}}0*)?"
    return FieldType(
        # Unlike a plain cast, try_cast never uses scientific notation, regardless of ANSI mode.
        write=lambda value: f"try_cast(try_cast({value} AS {name}) AS string)",
        read=lambda text: f"IF({matches(text, pattern)}, try_cast({text} AS {name}), NULL)",
        characters=digits + "+-.",
    )


def _write_timestamp(value: Sql) -> Sql:
    """Cast to string and pad to microseconds; date_format would apply the session time zone."""
    return f"overlay('0000-00-00 00:00:00.000000' PLACING string({value}) FROM 1)"


def _read_timestamp(text: Sql) -> Sql:
    return f"IF({matches(text, _TIMESTAMP_PATTERN)}, try_cast({text} AS timestamp_ntz), NULL)"


_TYPES = {
    "string": _make_cast_type("string", None, "(?s:.*)"),
    "int": _make_cast_type("int", digits + "+-", integer_pattern(32)),
    "bigint": _make_cast_type("bigint", digits + "+-", integer_pattern(64)),
    "boolean": _make_cast_type("boolean", ascii_letters, FLAG_PATTERN),
    "double": _make_cast_type(
        "double", digits + ascii_letters + "+-.", _DOUBLE_PATTERN
    ),
    "date": FieldType("date_format({}, 'dd/MM/yyyy')".format, parse_date, digits + "/"),
    "timestamp": FieldType(_write_timestamp, _read_timestamp, digits + "- :."),
}
