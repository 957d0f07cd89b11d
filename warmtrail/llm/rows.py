"""Text expressions and row helpers shared by the corpus operators.

A document is a row with ``doc_id`` and ``text`` columns. Ids may be null or duplicated, so results
are joined back on :func:`row_key`. Operators select the columns they need and pass the rest through
in a single struct to avoid column name collisions.
"""

from pyspark.sql import DataFrame

from warmtrail.functions.sql import Sql, identifier
from warmtrail.operators.joins import prefiltered_lookup_join
from warmtrail.sources.scratch import as_table

# Null text is treated as empty. When read as a string, malformed UTF-8 is replaced with U+FFFD.
TEXT: Sql = "make_valid_utf8(coalesce(text, ''))"
TEXT_BYTES: Sql = "binary(coalesce(text, ''))"

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Struct fields for sorting rows by id, nulls last.
ID_SORT_KEY: Sql = "doc_id IS NULL AS lacks_id, doc_id"

_REPEAT_BLOCK = 10_000


def row_key(documents: DataFrame) -> Sql:
    """Return a SQL expression for a 16-byte hash of all columns, independent of partitioning."""
    column_names = map(identifier, documents.columns)
    hash_inputs = ", ".join(f"{name} IS NULL, string({name})" for name in column_names)
    return (
        f"unhex(md5(concat_ws(':', string(doc_id), string(xxhash64({hash_inputs})))))"
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by the count in ``count_col``, adding a zero-based ``repeat`` index.

    Indices are generated in blocks to limit array size when counts are large.
    """
    blocks = f"explode(sequence(0L, {count_col} - 1, {_REPEAT_BLOCK}L)) AS block"
    indices = f"explode(sequence(block, least(block + {_REPEAT_BLOCK}, {count_col}) - 1)) AS repeat"
    filtered = df.filter(f"{count_col} > 0")
    return filtered.selectExpr("*", blocks).selectExpr("* EXCEPT (block)", indices)


def first_per_key(df: DataFrame, key: str, order_by: Sql) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Each task shuffles only its own first row per key, so hot keys do not cause skew.
    """
    row_number = f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS place"
    return df.selectExpr("*", row_number).filter("place = 1").drop("place")


def resample_documents(documents: DataFrame, target_counts: DataFrame) -> DataFrame:
    """Resample each ``row_key`` in ``target_counts`` from ``repeats`` rows to ``copies`` rows.

    Keys whose count changes are looked up, and documents are dropped or replicated within their
    partitions. Only identical rows whose target count is not a multiple of their current count are
    shuffled. Documents with unlisted keys are unchanged.
    """
    changes = target_counts.filter("copies != repeats").select(
        "row_key", "repeats", "copies"
    )
    changes = as_table(changes, "changed-rows")
    has_remainder = "copies % repeats != 0"
    keyed = documents.selectExpr(
        f"{row_key(documents)} AS row_key", "struct(*) AS document"
    )
    joined = prefiltered_lookup_join(keyed, changes, ["row_key"]).fillna(
        1, ["repeats", "copies"]
    )
    with_counts = joined.selectExpr(
        "document", f"IF({has_remainder}, 0, copies DIV repeats) AS copies"
    )
    if not changes.filter(has_remainder).isEmpty():
        deduplicated = first_per_key(joined.filter(has_remainder), "row_key", "row_key")
        with_counts = with_counts.union(deduplicated.select("document", "copies"))
    return repeat_rows(with_counts, "copies").select("document.*")
