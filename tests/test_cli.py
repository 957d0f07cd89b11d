"""Every subcommand parses its arguments, runs and prints its report."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    YESTERDAY,
    append_parquet_file,
    client,
    make_hit,
    make_record,
    store,
    visit,
)
from warmtrail import schemas
from warmtrail.cli import main

SCORE_ARGS = "--as-of 2013-09-20 --category-count 1"


@pytest.fixture
def run(spark, tmp_path, capsys, awkward_dir):
    """Return a CLI runner that expands ``@name`` to ``--name=<path to a small test input>``."""
    dictionary_dir = tmp_path / "dictionaries" / "dictionary=main"
    dictionary_dir.mkdir(parents=True)
    (dictionary_dir / "map").write_text("/a;1\n")
    advertiser = ("x", "browse", "main", "20/9/2013", 4, 2, 1, 1)
    recovered_visit = ("c", "ck", date(2013, 9, 1), 0, visit("1/9/2013"))
    paths = {
        "store": store(tmp_path, client("c", visit(YESTERDAY, "/a:1:2"))),
        "dictionary": dictionary_dir,
        "dictionaries": dictionary_dir.parent,
        "lines": dictionary_dir,
        "data": awkward_dir,
        "score-table": tmp_path / "table",
        "hits": append_parquet_file(
            tmp_path / "hits", [make_hit(1, "09-18 10:00")], schemas.PAGE_HITS
        ),
        "records": append_parquet_file(
            tmp_path / "records", [make_record(1, "d")], schemas.CLIENT_RECORDS
        ),
        "clients": append_parquet_file(
            tmp_path / "clients", [("a;b",)], "client_id string"
        ),
        "requests": append_parquet_file(
            tmp_path / "requests", [("c",), ("absent",)], "client_id string"
        ),
        "visits": append_parquet_file(
            tmp_path / "visits", [recovered_visit], schemas.RECOVERED_VISITS
        ),
        "partner-rows": append_parquet_file(
            tmp_path / "partner", [(1, "p", "")], schemas.PARTNER_ROWS
        ),
        "advertisers": append_parquet_file(
            tmp_path / "advertisers", [advertiser], schemas.ADVERTISERS
        ),
    }

    def run_command(line: str) -> tuple[int, str]:
        substitutions = {f"@{name}": f"--{name}={path}" for name, path in paths.items()}
        args = [substitutions.get(arg, arg) for arg in line.split()]
        exit_code = main([*args, "--output", str(tmp_path / "out")], spark)
        captured = capsys.readouterr()
        return exit_code, captured.err if exit_code else captured.out

    return run_command


@pytest.mark.parametrize(
    "line, figure, value",
    [
        (f"rebuild @store {SCORE_ARGS}", "lines_read", 1),
        (
            f"nightly @store @records @hits @dictionary {SCORE_ARGS}",
            "scored_clients",
            2,
        ),
        ("erase @clients @data", "erased_clients", 1),
        ("changes @store --since 0", "inserted_cells", 3),
        ("periods @store", "periods", 1),
        (
            "score-advertisers @store @advertisers @dictionaries",
            "scored_per_advertiser",
            {"x": 1},
        ),
        (
            f"score-with-partner @store @partner-rows @dictionary {SCORE_ARGS}",
            "scored_clients",
            2,
        ),
        (f"score-hits @hits @dictionary {SCORE_ARGS}", "scored_clients", 1),
        (
            f"rescore @records @store @dictionary @score-table {SCORE_ARGS}",
            "score_batch",
            1,
        ),
        ("check-scores @lines", "quarantined_score_lines", 1),
        ("build-dictionary @store", "lines_written", 1),
        ("refresh-dictionary @store @dictionary", "lines_written", 1),
        ("snapshot @store", "cells", 3),
        ("snapshot @store --buckets 2", "cells", 3),
        ("compact @store", "cell_versions", 3),
        ("compact @store --horizon 9", "cell_versions", 3),
        ("arrange @store --buckets 2", "buckets", 2),
        ("fetch @requests @store", "unanswered_requests", 1),
        ("recover @store", "damaged_visits", 0),
        ("restore @visits @store --strict", "restored_visits", 1),
        ("import-clients @store --strict", "imported_clients", 1),
        ("write-clients @records @store", "cells_written", 3),
        ("repair @store", "changed_histories", 0),
        ("expire @store --before 2013-09-20", "changed_histories", 1),
        ("append-hits @hits @store", "cells_written", 1),
        ("stream-records @records @store", "last_batch", 0),
        (f"stream-scores @store @dictionary {SCORE_ARGS}", "last_batch", 0),
        ("stream-visits @hits", "last_batch", 0),
        ("stream-heat @hits", "last_batch", 0),
        ("stream-traffic @hits @dictionary", "last_batch", 0),
        ("stream-dictionary @hits", "last_batch", 0),
        ("query --name slot_statistics @data", "rows", 101),
    ],
)
def test_command_reports_expected_metric(run, line, figure, value):
    exit_code, report = run(line)
    assert (exit_code, json.loads(report)[figure]) == (0, value)


def test_score_applies_options_and_rejects_existing_output(run, tmp_path):
    line = f"score @store @dictionary {SCORE_ARGS} --range-days 1"
    assert run(line)[0] == 0
    assert (
        "".join(map(Path.read_text, (tmp_path / "out/lines").glob("part-*")))
        == "c;4.0;2.0\n"
    )
    exit_code, message = run(line)
    assert exit_code == 1 and "already exists" in message


def test_unknown_query_error_lists_available_queries(run):
    exit_code, message = run("query --name nonsense @data")
    assert exit_code == 1 and "score_clients" in message
