"""A scorer returns the same score for the same browsing history, regardless of the source."""

import pytest

from tests.builders import (
    PARAMETERS,
    YESTERDAY,
    cells,
    client,
    dictionary,
    make_df,
    make_hit,
    rows_of,
    visit,
)
from warmtrail import schemas
from warmtrail.operators.entities import (
    from_histories,
    from_hits,
    from_records,
    from_store,
)
from warmtrail.operators.scorers import FADING_SCORER, STANDARD_SCORER, FadingParameters
from warmtrail.parameters import ScoreParameters

ID_WITH_DELIMITERS = "a;\nb"


@pytest.mark.parametrize(
    "scorer, parameters, vector",
    [
        (FADING_SCORER, FadingParameters(PARAMETERS.as_of, 11, 2), [10, 20, 0]),
        (
            STANDARD_SCORER,
            ScoreParameters(PARAMETERS.as_of, category_count=2),
            [8, 2, 0],
        ),
    ],
)
def test_scores_are_consistent_across_sources(spark, scorer, parameters, vector):
    def collect_scores(source) -> list[tuple]:
        return rows_of(
            scorer.score_source(source, dictionary(spark, {"/a": 1}), parameters)
        )

    cells_df = cells(spark, client("c", visit(YESTERDAY, "/a:9:2")))
    assert collect_scores(from_store(cells_df)) == [("c", vector)]

    record_rows = [
        (7, [(YESTERDAY, [("/a", 2)])]),
        (8, [(YESTERDAY, [("/x", 2)])]),
        (9, None),
    ]
    records_df = make_df(
        spark, record_rows, f"number bigint, {schemas.SCORABLE_RECORDS}"
    )
    assert collect_scores(from_records(records_df, "number")) == [("7", vector)]

    history = f"{YESTERDAY}^k^/a*2"
    partner_rows = [
        (ID_WITH_DELIMITERS, history),
        (ID_WITH_DELIMITERS, history),
        (ID_WITH_DELIMITERS, "cut"),
        ("d", history),
        ("d", "?^k^"),
    ]
    partner_df = make_df(spark, partner_rows, "client_id string, history string")
    assert collect_scores(from_histories(partner_df)) == [(ID_WITH_DELIMITERS, vector)]

    page_views = [(1, "/a"), (1, "/a"), (2, "/a"), (3, "/x"), (4, None)]
    hits = [
        make_hit(hit_id, "09-19 10:00", ID_WITH_DELIMITERS, page=page)
        for hit_id, page in page_views
    ]
    assert collect_scores(from_hits(make_df(spark, hits, schemas.PAGE_HITS))) == [
        (ID_WITH_DELIMITERS, vector)
    ]


def test_rejects_wrong_parameter_type_before_reading_source():
    with pytest.raises(TypeError, match="FadingParameters"):
        FADING_SCORER.score_source(pytest.fail, None, PARAMETERS)
