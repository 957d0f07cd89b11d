"""Generate validation, decoding and encoding SQL from a nested, delimited text layout."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from warmtrail.functions.fields import FieldType, get_field_type
from warmtrail.functions.sql import Sql, contains_any, identifier, literal, matches


@dataclass(frozen=True)
class Layout:
    """Schema for a list of records serialized as one delimited string, without escaping.

    When decoding, trailing list separators are ignored, an empty string is an empty list, and a
    record may have extra fields as long as they are empty.

    A separator can be any non-empty string and is matched literally, but must not contain an outer
    separator. Values that conflict with a separator are rejected when encoding.

    Attributes:
        fields: Field names in stored order, each mapped to the layout of a nested list or a type:
            ``string``, ``int``, ``bigint``, ``boolean``, ``double``, ``decimal(p,s)``, ``date``
            (``20/09/2013``) or ``timestamp`` (``2013-09-20 17:04:09.000000``, no time zone).
        list_separator: The delimiter between records.
        field_separator: The delimiter between the fields of a record.
    """

    fields: Mapping[str, str | Layout]
    list_separator: str
    field_separator: str

    def __post_init__(self) -> None:
        if not self.fields:
            raise ValueError("a layout needs at least one field")
        for dtype in self.fields.values():
            if not isinstance(dtype, Layout):
                get_field_type(dtype)
        if not all(self.separators):
            raise ValueError("a separator cannot be empty")
        for index, outer in enumerate(
            (self.list_separator, self.field_separator), start=1
        ):
            if any(outer in inner for inner in self.separators[index:]):
                raise ValueError(
                    f"{outer!r} is part of a separator that is used inside it"
                )

    @property
    def separators(self) -> tuple[str, ...]:
        """The separators of this layout and all nested layouts."""
        pairs = (
            (level.list_separator, level.field_separator) for level in self.levels()
        )
        return sum(pairs, ())

    def levels(self) -> Iterator[Layout]:
        """Yield this layout and all nested layouts, depth first."""
        yield self
        for dtype in self.fields.values():
            if isinstance(dtype, Layout):
                yield from dtype.levels()

    def is_well_formed(self, text: Sql) -> Sql:
        """Check that every record, at every depth, has all its fields with valid values.

        If the layout can be expressed as one regex, this takes a single pass with no splitting.
        """
        if self._has_pattern:
            return matches(text, self._pattern(outer_separators=()))
        return f"forall({self._split(text)}, {self._variable} -> {self.is_record(self._variable)})"

    def is_record(self, parts: Sql) -> Sql:
        """Validate one split record by the same rules as :meth:`is_well_formed`."""
        conditions = [self.has_all_fields(parts)]
        for name, dtype in self.fields.items():
            validator = (
                dtype.is_well_formed
                if isinstance(dtype, Layout)
                else get_field_type(dtype).is_valid
            )
            conditions.append(validator(self.field_text(parts, name)))
        return f"({' AND '.join(conditions)})"

    def split_records(self, text: Sql) -> Sql:
        """Split ``text`` into an array of record strings."""
        separator = literal(self.list_separator)
        pattern = literal(_escape(self.list_separator))
        if len(self.list_separator) > 1:
            parts = f"split({text}, {pattern})"
            record_count = f"array_max(transform({parts}, (part, place) -> IF(part = '', 0, place + 1)))"
            return f"slice({parts}, 1, {record_count})"
        trimmed = f"trim(TRAILING {separator} FROM {text})"
        # Trimming scans the whole string, so handle the common case first without it.
        return f"""CASE
            WHEN {text} != '' AND NOT endswith({text}, {separator}) THEN split({text}, {pattern})
            WHEN {trimmed} = '' THEN array()
            ELSE split({trimmed}, {pattern}) END"""

    def split_fields(self, record: Sql) -> Sql:
        """Split one record into an array of field strings."""
        return f"split({record}, {literal(_escape(self.field_separator))})"

    def has_all_fields(self, parts: Sql) -> Sql:
        """Check that a split record has every field and that any extra fields are empty."""
        count = len(self.fields)
        extra = f"concat_ws('', slice({parts}, {count + 1}, size({parts})))"
        return f"(size({parts}) = {count} OR size({parts}) > {count} AND {extra} = '')"

    def field_text(self, parts: Sql, name: str) -> Sql:
        """Return one field of a split record as a raw string."""
        return f"get({parts}, {list(self.fields).index(name)})"

    def field_value(self, parts: Sql, name: str) -> Sql:
        """Parse one field of a well-formed split record. Nested lists stay encoded."""
        dtype = self.fields[name]
        text = self.field_text(parts, name)
        return text if isinstance(dtype, Layout) else get_field_type(dtype).read(text)

    def decode_field(self, parts: Sql, name: str) -> Sql:
        """Parse one field like :meth:`field_value`, also decoding nested lists."""
        dtype = self.fields[name]
        value = self.field_value(parts, name)
        return dtype.decode(value) if isinstance(dtype, Layout) else value

    def decode(self, text: Sql) -> Sql:
        """Decode well-formed text into an array of structs, including nested lists."""
        record = self._variable
        struct_fields = (
            f"{literal(name)}, {self.decode_field(record, name)}"
            for name in self.fields
        )
        return f"transform({self._split(text)}, {record} -> named_struct({', '.join(struct_fields)}))"

    def encode(self, records: Sql) -> Sql:
        """Encode an array of structs as text. Check :meth:`encoding_fault` first.

        Fields are selected by name, so their order does not matter and extra fields are ignored.
        """
        values = [
            dtype.encode(value) if isinstance(dtype, Layout) else value
            for value, dtype in self._members()
        ]
        record = self.join_fields(**dict(zip(self.fields, values)))
        return self.join_records(f"transform({records}, {self._variable} -> {record})")

    def join_fields(self, /, **values: Sql) -> Sql:
        """Encode a record from one expression per field. Nested lists must already be encoded."""
        encoded_fields = [
            (
                values[name]
                if isinstance(dtype, Layout)
                else get_field_type(dtype).write(values[name])
            )
            for name, dtype in self.fields.items()
        ]
        return (
            f"concat_ws({literal(self.field_separator)}, {', '.join(encoded_fields)})"
        )

    def join_records(self, encoded_records: Sql) -> Sql:
        """Join an array of encoded records with the list separator."""
        return f"array_join({encoded_records}, {literal(self.list_separator)})"

    def encoding_fault(self, records: Sql) -> Sql:
        """Return an error code if ``records`` cannot be encoded losslessly, otherwise null.

        Codes are ``null_value``, ``separator`` and ``bad_value`` (not representable in its type).
        """
        return f"""CASE
            WHEN {self._holds_null(records)} THEN 'null_value'
            WHEN {self._holds(records, self._is_misread)} THEN 'separator'
            WHEN {self._holds(records, FieldType.is_lost)} THEN 'bad_value' END"""

    def clashes(self, text: Sql) -> Sql:
        """Check if ``text`` contains a separator, ends with its prefix or starts with its suffix.

        If separators share characters, any substring of one's interior conflicts too, even if empty.
        """
        splits = [
            (sep[:i], sep[i:]) for sep in self.separators for i in range(1, len(sep))
        ]
        conditions = [contains_any(text, self.separators)]
        conditions += [f"endswith({text}, {literal(prefix)})" for prefix, _ in splits]
        conditions += [f"startswith({text}, {literal(suffix)})" for _, suffix in splits]
        if self._separators_overlap:
            interiors = [sep[1:-1] for sep in self.separators if len(sep) > 1]
            conditions += [
                f"contains({literal(interior)}, {text})" for interior in interiors
            ]
        return f"({' OR '.join(conditions)})"

    @property
    def _variable(self) -> str:
        """The SQL lambda variable for a record, distinct from those of nested layouts."""
        return f"record_{len(self.separators)}"

    @property
    def _separators_overlap(self) -> bool:
        characters = [char for separator in self.separators for char in set(separator)]
        return len(set(characters)) != len(characters)

    @property
    def _has_pattern(self) -> bool:
        """Whether each non-string field has a regex and shares no character with a separator."""
        dtypes = [dtype for level in self.levels() for dtype in level.fields.values()]
        field_types = [
            get_field_type(dtype)
            for dtype in dtypes
            if isinstance(dtype, str) and dtype != "string"
        ]
        reserved_chars = "".join(self.separators)
        return not self._separators_overlap and all(
            dtype.pattern and not dtype.may_hold(reserved_chars)
            for dtype in field_types
        )

    def _split(self, text: Sql) -> Sql:
        record = self._variable
        return f"transform({self.split_records(text)}, {record} -> {self.split_fields(record)})"

    def _members(self) -> list[tuple[Sql, str | Layout]]:
        return [
            (f"{self._variable}.{identifier(name)}", dtype)
            for name, dtype in self.fields.items()
        ]

    def _holds_null(self, records: Sql) -> Sql:
        conditions = [
            (
                dtype._holds_null(value)
                if isinstance(dtype, Layout)
                else f"{value} IS NULL"
            )
            for value, dtype in self._members()
        ]
        return f"({records} IS NULL OR exists({records}, {self._variable} -> {' OR '.join(conditions)}))"

    def _holds(self, records: Sql, predicate: Callable[[FieldType, Sql], Sql]) -> Sql:
        """Check whether any value, at any depth, satisfies ``predicate``."""
        conditions = [
            (
                dtype._holds(value, predicate)
                if isinstance(dtype, Layout)
                else predicate(get_field_type(dtype), value)
            )
            for value, dtype in self._members()
        ]
        any_match = " OR ".join(
            condition for condition in conditions if condition != "false"
        )
        return (
            f"exists({records}, {self._variable} -> {any_match})"
            if any_match
            else "false"
        )

    def _is_misread(self, dtype: FieldType, value: Sql) -> Sql:
        if not dtype.may_hold("".join(self.separators)):
            return "false"
        if self._separators_overlap:
            return self.clashes(dtype.write(value))
        return " OR ".join(
            _has_separator_conflict(dtype.write(value), sep) for sep in self.separators
        )

    def _pattern(self, outer_separators: Sequence[str]) -> str:
        terminators = (*outer_separators, self.list_separator, self.field_separator)

        def build_field_pattern(dtype: str | Layout) -> str:
            if isinstance(dtype, Layout):
                return dtype._pattern(terminators)
            return (
                _pattern_until_separator(terminators)
                if dtype == "string"
                else get_field_type(dtype).pattern
            )

        field_patterns = map(build_field_pattern, self.fields.values())
        field_sep = _escape(self.field_separator)
        list_sep = _escape(self.list_separator)
        record_pattern = f"{field_sep.join(field_patterns)}{field_sep}*"
        # Possessive groups iterate instead of recursing, so long lists cannot overflow the stack.
        return f"(?:{record_pattern}(?:{list_sep}{record_pattern})*+)?+{list_sep}*"


def _has_separator_conflict(value: Sql, separator: str) -> Sql:
    """Check whether ``separator`` would match too early when appended to ``value``."""
    suffixed = (
        f"concat({value}, {literal(separator[:-1])})" if separator[:-1] else value
    )
    return f"contains({suffixed}, {literal(separator)})"


def _pattern_until_separator(separators: Sequence[str]) -> str:
    """Build a regex that matches up to the first occurrence of any of ``separators``."""
    if all(len(separator) == 1 for separator in separators):
        return f"[^{''.join(map(_escape, separators))}]*"
    return f"(?:(?!{'|'.join(map(_escape, separators))})(?s:.))*+"


def _escape(separator: str) -> str:
    """Escape a separator as a single literal unit of a Java regular expression."""
    escaped = "".join(
        rf"\x{{{ord(char):x}}}" if char.isalnum() else "\\" + char for char in separator
    )
    return f"(?:{escaped})" if len(separator) > 1 else escaped
