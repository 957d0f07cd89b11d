"""Test client erasure: output table contents, receipts and verification failures."""

from datetime import date

import pytest
from pyspark.sql.functions import udf

from tests.builders import (
    append_parquet_file,
    client,
    make_df,
    make_hit,
    make_record,
    rows_of,
)
from warmtrail import schemas
from warmtrail.errors import VerificationError
from warmtrail.operators import erasure
from warmtrail.plans import erasure as erasure_job
from warmtrail.plans.compaction import compact_store
from warmtrail.plans.erasure import erase_clients
from warmtrail.sources import scratch
from warmtrail.sources.text import read_ordered_lines

KEPT_CELLS = client("A") * 2 + client("a ")
KEPT_HITS = [
    make_hit(1, "09-01 09:00", None),
    make_hit(4, "09-01 12:00", "A"),
    make_hit(5, "09-01 13:00", None),
]
ERASED_HITS = [
    make_hit(2, "09-01 10:00", "a"),
    *[make_hit(3, "09-01 11:00", "0000000000")] * 2,
]
KEPT_LINES = ["ab;1", "a", "", "A;1", "A;1"]
TABLES = {
    "store_cells": (
        [*client("a"), ("a", "crm", "note", None, 0), *KEPT_CELLS],
        schemas.CELLS,
    ),
    "page_hits": (KEPT_HITS + ERASED_HITS, schemas.PAGE_HITS),
    "client_records": (
        [make_record(1, "a;b"), make_record(2, None)],
        schemas.CLIENT_RECORDS,
    ),
    "partner_rows": (
        [(1, None, None, "extra")],
        f"{schemas.PARTNER_ROWS}, note string",
    ),
    "campaign_responses": (
        [(1, "a", "x", date(2013, 9, 1), None)],
        schemas.CAMPAIGN_RESPONSES,
    ),
    "score_archive": (
        [
            (position, "part", line)
            for position, line in enumerate(["a;", "a;b;1", "a;b", *KEPT_LINES])
        ],
        schemas.SCORE_ARCHIVE,
    ),
}


@pytest.fixture
def erase(spark, tmp_path):
    for name, (rows, schema) in TABLES.items():
        append_parquet_file(tmp_path / f"{name}.parquet", rows, schema)
    clients_df = make_df(
        spark, [("a",), ("a",), ("a;b",), ("absent",), (None,)], "client_id string"
    )
    return lambda data_dir, output_name: erase_clients(
        clients_df, str(data_dir), str(tmp_path / output_name)
    )


def test_erasure_removes_only_requested_clients_and_is_idempotent(
    spark, erase, tmp_path
):
    output = erase(tmp_path, "once")
    assert output.table("receipts").count() == 3 * len(TABLES)
    assert rows_of(output.table("receipts").filter("removed_rows > 0")) == [
        ("a", "campaign_responses", 1),
        ("a", "page_hits", 3),
        ("a", "score_archive", 3),
        ("a", "store_cells", 4),
        ("a;b", "client_records", 1),
        ("a;b", "score_archive", 1),
    ]
    assert output.report["score_archive"] == {"read": 8, "removed": 3, "kept": 5}
    assert rows_of(output.table("store_cells.parquet")) == sorted(KEPT_CELLS)
    assert rows_of(output.table("page_hits.parquet")) == KEPT_HITS
    assert rows_of(output.table("partner_rows.parquet")) == [(1, None, None, "extra")]
    lines_df = read_ordered_lines(spark, output.folder("score_archive")).orderBy(
        "position"
    )
    assert [row.line for row in lines_df.collect()] == KEPT_LINES

    rerun_output = erase(output.path, "twice")
    for name in TABLES:
        retained_count = output.report[name]["kept"]
        assert rerun_output.report[name] == {
            "read": retained_count,
            "removed": 0,
            "kept": retained_count,
        }


def test_scans_page_hits_four_times_and_leaves_no_ids_in_scratch_dir(
    spark, erase, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    read_checked = erasure_job.read_checked
    count_row_udf = udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def read_and_count(spark, path, schema):
        df = read_checked(spark, path, schema)
        return df.filter(count_row_udf("hit_id")) if schema == schemas.PAGE_HITS else df

    compact_store(
        spark, str(tmp_path / "store_cells.parquet"), str(tmp_path / "compaction")
    )
    monkeypatch.setattr(erasure_job, "read_checked", read_and_count)
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path / "scratch"))
    monkeypatch.delattr(type(spark.range(0)), "checkpoint")
    output = erase(tmp_path, "out")
    assert rows_read.value == 4 * len(KEPT_HITS + ERASED_HITS)
    assert list((tmp_path / "scratch").iterdir()) == []
    assert output.report["store_cells"] == {"read": 10, "removed": 4, "kept": 6}


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df,
        lambda df: df.filter("row_key != 'a'").distinct(),
        lambda df: df.filter("row_key != 'a'").replace("true", "false"),
    ],
    ids=["client_left", "repeat_lost", "value_changed"],
)
def test_output_is_not_published_when_verification_fails(
    erase, tmp_path, monkeypatch, spoil
):
    before = set(tmp_path.rglob("*"))
    monkeypatch.setattr(erasure, "unclaimed_rows", lambda df, claims: spoil(df))
    with pytest.raises(VerificationError, match="store_cells"):
        erase(tmp_path, "out")
    assert set(tmp_path.rglob("*")) == before
