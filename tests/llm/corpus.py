"""Small test corpora and related helpers. All text is synthetic."""

import re
from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession

# Disable the deadline because a property test's first example includes lazy import time.
PROPERTY_TEST_SETTINGS = settings(deadline=None, database=None, max_examples=300)

# Column names that the operators use internally, included to catch name collisions.
CONFLICTING_COLUMNS = """bytes cluster copies count digest distance document entry fingerprint host id kept
    length path place rank repeat repeats root row_key set_id size spans text_key tokens verdict
    whitened winner""".split()


def generate_text(seed: object, word_count: int) -> str:
    """Generate random words, deterministic for a given seed."""
    rng = Random(str(seed))
    syllables = "ka lo mi nu pe ra si to vu we ñe dü".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(word_count))


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r"),
    (None, generate_text("no id", 90)),
    (None, generate_text("no id either", 30)),
    (None, None),
    (9004, generate_text("repeated row", 80)),
    (9004, generate_text("repeated row", 80)),
    (9005, generate_text("shared id", 70)),
    (9005, generate_text("shared id, other text", 70)),
    (-(2**63), "one"),
    (2**63 - 1, "Two WORDS"),
    (9006, "\ufeffÉcole\u00a0😀 漢字\u2028\x00 İ ß\r\n" * 30),
    (9007, generate_text("very long", 60_000)),
]

# The tests that use these mostly work with three-dimensional vectors.
EDGE_CASE_VECTORS = [
    (9001, None),
    (9002, []),
    (9003, [0.5, None, 0.5]),
    (9004, [0.5, float("nan"), 0.5]),
    (9005, [0.5, 0.5, float("-inf")]),
    (9006, [0.5] * 5000),
    (None, [0.25, -0.5, 2.0]),
    (None, [-0.25, -0.5, 2.0]),
    (9007, [1.0, 0.0, -1.0]),
    (9007, [1.0, 0.0, -1.0]),
    (9007, [-(2**-20), 0.0, 3.0]),
    (-(2**63), [0.0, -0.0, 0.125]),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame with extra string columns and collision-prone columns."""
    fields = {"doc_id": pa.int64()} | dict.fromkeys(
        ("text", *extra_columns), pa.string()
    )
    return _make_edge_case_df(spark, rows, fields)


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ``vec_id, embedding`` DataFrame with additional collision-prone columns."""
    return _make_edge_case_df(
        spark, rows, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )


def _make_edge_case_df(
    spark: SparkSession, rows: Iterable[tuple], fields: dict
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    conflicting_exprs = (f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS)
    repartitioned_df = spark.createDataFrame(table).repartition(3)
    return repartitioned_df.selectExpr("*", *conflicting_exprs, "map(1, 2) AS `a.b`")


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def collect_row_counts(df: DataFrame, *expressions: str) -> Counter:
    """Count occurrences of each distinct row, optionally selecting ``expressions`` first."""
    return Counter(map(tuple, df.selectExpr(*expressions or "*").collect()))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
