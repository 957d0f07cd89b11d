"""Explicit table schemas. Schemas are never inferred from input files."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from warmtrail.errors import SchemaError

CELLS = "row_key string, family string, qualifier string, value string, version bigint"

# Point-in-time lookup of a client's cells. `before` is an exclusive version; null means latest.
REQUESTS = "client_id string, before bigint"

# A client's serialized visits for one cookie and day, recovered from a stored version.
RECOVERED_VISITS = "client_id string, cookie string, visit_date date, last_version bigint, packed string"

VISITS = (
    "array<struct<cookie: string, date: string, is_verified: boolean,"
    " views: array<struct<page: string, category_id: int, freq: int>>>>"
)
CLIENTS = f"client_id string, is_fictive boolean, is_valid boolean, visits {VISITS}"
CLIENT_RECORDS = f"record_id bigint, {CLIENTS}, version bigint"

# The minimum schema required to score a nested record.
SCORABLE_RECORDS = (
    "visits array<struct<date: string, views: array<struct<page: string, freq: int>>>>"
)

PAGE_HITS = (
    "hit_id bigint, client_id string, cookie string, hit_time timestamp_ntz, is_verified boolean,"
    " page string, category_id int, received_at timestamp_ntz"
)
EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint, props string"
PARTNER_ROWS = "row_id bigint, client_id string, history string"
DICTIONARY_FILES = "line_no bigint, dictionary string, file_name string, line string"
SCORE_ARCHIVE = "line_no bigint, file_name string, line string"
CAMPAIGN_RESPONSES = "contact_id bigint, client_id string, campaign string, sent_on date, responded boolean"
ADVERTISERS = (
    "advertiser string, activity string, dictionary string, as_of string, range_days int,"
    " range_weeks int, range_months int, category_count int"
)

# `totals` holds the non-zero category totals; `detail` gives the specific reason scoring failed.
SCORES = "client_id string, status string, detail string, heat double, totals map<int, bigint>"


def require_columns(df: DataFrame, required: str) -> None:
    """Raise :class:`SchemaError` unless ``df`` has every field in the DDL schema ``required``.

    Types must match. Extra fields and field order are ignored at every nesting level.
    """
    mismatches = list(
        _find_schema_mismatches(df.schema, StructType.fromDDL(required), path=())
    )
    if mismatches:
        raise SchemaError("; ".join(mismatches))


def _find_schema_mismatches(
    actual: DataType, required: DataType, path: tuple[str, ...]
) -> Iterator[str]:
    if isinstance(actual, StructType) and isinstance(required, StructType):
        for field in required:
            field_path = (*path, field.name)
            if field.name in actual.names:
                yield from _find_schema_mismatches(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                yield f"{'.'.join(field_path)} is missing"
    elif isinstance(actual, ArrayType) and isinstance(required, ArrayType):
        yield from _find_schema_mismatches(
            actual.elementType, required.elementType, path
        )
    elif actual.simpleString() != required.simpleString():
        yield f"{'.'.join(path)} is {actual.simpleString()}, not {required.simpleString()}"
