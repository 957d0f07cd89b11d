"""The nightly job: dependencies between stages and resuming after a failure at any step."""

import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    PARAMETERS,
    append_parquet_file,
    client,
    track_rows_read,
    make_hit,
    make_record,
    rows_of,
    store,
)
from warmtrail import schemas
from warmtrail.errors import SchemaError
from warmtrail.parameters import ScoreParameters
from warmtrail.plans import nightly
from warmtrail.plans import store as store_jobs
from warmtrail.sources.tables import read_checked

TWO_CATEGORY_PARAMETERS = ScoreParameters(PARAMETERS.as_of, category_count=2)


@pytest.fixture
def inputs(tmp_path) -> nightly.NightlyInputs:
    (tmp_path / "map").write_text("/a;2\n")
    records = [make_record(1, "mended"), make_record(2, None)]
    hits = [
        make_hit(1, "09-18 10:00", "mended", page="/new"),
        make_hit(2, "09-18 10:00", "broken"),
    ]
    return nightly.NightlyInputs(
        store(
            tmp_path,
            client("mended", fictive="maybe"),
            client("broken", fictive="maybe"),
        ),
        append_parquet_file(tmp_path / "records", records, schemas.CLIENT_RECORDS),
        append_parquet_file(tmp_path / "hits", hits, schemas.PAGE_HITS),
        str(tmp_path / "map"),
    )


def fail_after_step(step):
    def wrapper(*args, **kwargs):
        step(*args, **kwargs)
        raise InterruptedError

    return wrapper


def test_resuming_after_each_step_appends_visits_exactly_once(spark, inputs, tmp_path):
    steps = [
        "arrange_store",
        "merge_hits",
        "upsert_cells",
        "refresh_dictionary",
        "score_store",
    ]
    failure_points = [(nightly, name) for name in steps]
    failure_points.insert(1, (store_jobs, "upsert_cells"))
    for module, name in failure_points:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(module, name, fail_after_step(getattr(module, name)))
            nightly.ingest_and_score(
                spark, inputs, str(tmp_path / "out"), TWO_CATEGORY_PARAMETERS
            )

    run = nightly.ingest_and_score(
        spark, inputs, str(tmp_path / "out"), TWO_CATEGORY_PARAMETERS
    )
    assert rows_of(run.hits.table("histories").drop("history")) == [
        ("broken", "unreadable", None),
        ("mended", "appended", 1),
    ]
    assert rows_of(run.dictionary.lines()) == [("/a;2",), ("/new;1",)]
    assert rows_of(run.scores.lines()) == [("mended;27.0;1.0;1.0",)]
    metrics = ["written_records", "added_visits", "added_pages", "scored_clients"]
    metrics += ["quarantined_records", "quarantined_visits", "quarantined_clients"]
    assert {
        name: count for name, count in run.report.items() if count
    } == dict.fromkeys(metrics, 1)
    with pytest.raises(FileExistsError, match="other arguments"):
        nightly.ingest_and_score(spark, inputs, str(tmp_path / "out"), PARAMETERS)


def test_reads_log_twice_and_quarantines_all_invalid_hits(
    spark, inputs, tmp_path, monkeypatch
):
    # Synthetic hits, each delivered twice. 100 cannot be stored because of a null or a separator.
    invalid_fields = [
        {"client_id": None},
        {"cookie": None},
        {"page": None},
        {"page": "/a\x02"},
    ] * 25
    hits = [
        make_hit(hit_id, "09-19 10:00", **fields)
        for hit_id, fields in enumerate(invalid_fields)
    ]
    hits += [make_hit(hit_id, "09-19 10:00", "", "") for hit_id in range(100, 400)]
    inputs = inputs._replace(
        hits=append_parquet_file(tmp_path / "log", hits * 2, schemas.PAGE_HITS)
    )
    rows_read = spark.sparkContext.accumulator(0)

    def read_and_count(spark, path, schema):
        df = read_checked(spark, path, schema)
        return track_rows_read(df, rows_read) if path == inputs.hits else df

    monkeypatch.setattr(nightly, "read_checked", read_and_count)
    run = nightly.ingest_and_score(
        spark, inputs, str(tmp_path / "out"), TWO_CATEGORY_PARAMETERS
    )
    quarantined_df = run.hits.quarantined("hits")
    reasons = ["null_client_id", "null_cookie", "null_page", "separator"] * 25
    assert rows_of(quarantined_df) == [
        (*row, reason) for row, reason in zip(hits, reasons)
    ]
    assert rows_of(run.hits.table("histories")) == [
        ("", "inserted", 1, "\x0319/09/2013\x03false\x03/a\x051\x05300")
    ]
    assert rows_read.value == 2 * len(hits * 2)


@pytest.mark.parametrize(
    "name, folder, error",
    [
        ("dictionary", "missing", AnalysisException),
        ("hits", "records", SchemaError),
        ("store", "hits", SchemaError),
    ],
)
def test_inputs_are_validated_before_any_write(
    spark, inputs, tmp_path, name, folder, error
):
    invalid_inputs = inputs._replace(**{name: str(tmp_path / folder)})
    with pytest.raises(error):
        nightly.ingest_and_score(
            spark, invalid_inputs, str(tmp_path / "out"), TWO_CATEGORY_PARAMETERS
        )
    assert not (tmp_path / "out").exists()
