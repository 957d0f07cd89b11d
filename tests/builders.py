"""Helpers for building small synthetic test inputs and inspecting results."""

from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import date, datetime
from io import StringIO
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from warmtrail import schemas
from warmtrail.parameters import ScoreParameters

PARAMETERS = ScoreParameters(as_of=date(2013, 9, 20))
YESTERDAY = "19/09/2013"


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def append_parquet_file(table_dir: Path, rows: Iterable[tuple], schema: str) -> str:
    """Add one Parquet file to ``table_dir`` and return the directory path."""
    table_dir.mkdir(exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, schema), table_dir / file_name)
    return str(table_dir)


def rows_of(result: DataFrame, *expressions: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (result.selectExpr(*expressions) if expressions else result).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_query_plan(result: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        result.explain()
    return output.getvalue()


def track_rows_read(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Pass rows through unchanged, incrementing ``rows_read`` each time they are computed."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def list_scanned_dirs(result: DataFrame, base_dir: str) -> list[str]:
    """Return the names of the entries directly under ``base_dir`` that ``result`` reads from."""
    relative_paths = (path.partition(f"{base_dir}/")[2] for path in result.inputFiles())
    return sorted({path.partition("/")[0] for path in relative_paths if path})


def visit(
    visit_date: str, *views: str, cookie: str = "ck", verified: str = "true"
) -> str:
    """Encode a visit in the storage format; pass each view as ``page:category:freq``."""
    encoded_views = "\x04".join(view.replace(":", "\x05") for view in views)
    return "\x03".join([cookie, visit_date, verified, encoded_views])


def client(
    client_id: str, *visits: str, fictive: str = "false", version: int = 1
) -> list[tuple]:
    """Build the three store cells for a client."""
    values = {"isfictif": fictive, "isvalid": "true", "visites": "\x02".join(visits)}
    return [
        (client_id, "navi", qualifier, value, version)
        for qualifier, value in values.items()
    ]


def cells(spark: SparkSession, *clients: list[tuple]) -> DataFrame:
    return make_df(spark, sum(clients, []), schemas.CELLS)


def store(base_dir: Path, *clients: list[tuple]) -> str:
    return append_parquet_file(base_dir / "store", sum(clients, []), schemas.CELLS)


def dictionary(spark: SparkSession, entries: Mapping[str, int]) -> DataFrame:
    return make_df(spark, entries.items(), "page string, category int")


def make_record(
    record_id: int, client_id: str | None, page: str = "/a", version: int = 2
) -> tuple:
    """Build a typed client record with one view of ``page``, dated ``YESTERDAY``."""
    return (
        record_id,
        client_id,
        False,
        True,
        [("ck", YESTERDAY, True, [(page, 1, 1)])],
        version,
    )


def make_hit(
    hit_id: int,
    time_str: str,
    client_id: str | None = "c",
    cookie: str | None = "ck",
    page: str | None = "/a",
) -> tuple:
    """Build a page hit in 2013 from a ``time_str`` such as ``09-19 10:00``."""
    hit_time = datetime.fromisoformat(f"2013-{time_str}")
    return hit_id, client_id, cookie, hit_time, False, page, 1, hit_time
