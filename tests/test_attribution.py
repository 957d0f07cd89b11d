"""Test visit attribution against hand-calculated results."""

from datetime import date

import pytest

from tests.builders import make_df, make_hit, rows_of
from warmtrail import schemas
from warmtrail.analytics.attribution import attribute_visits


def test_visits_in_week_after_contact_are_attributed_once_per_model(spark):
    sends = [(1, "c", 1), (2, "c", 3), (3, "c", 3), (4, None, 1), (5, "absent", 1)]
    contacts = [
        (contact_id, client_id, "x", date(2013, 9, day), None)
        for contact_id, client_id, day in sends
    ]
    hits = [
        make_hit(1, "09-01 23:59"),
        *[make_hit(2, "09-02 00:00")] * 2,
        make_hit(3, "09-02 10:00", cookie=""),
        make_hit(4, "09-08 10:00"),
        make_hit(5, "09-08 11:00"),
        make_hit(6, "09-09 10:00", page=None),
        make_hit(7, "09-10 23:59"),
        make_hit(8, "09-11 00:00"),
    ]
    attribution_df = attribute_visits(
        make_df(spark, contacts, schemas.CAMPAIGN_RESPONSES),
        make_df(spark, hits, schemas.PAGE_HITS),
    )
    assert rows_of(attribution_df.drop("campaign")) == [
        (1, 3, 2, pytest.approx(2 + 1 / 3)),
        (2, 2, 0, pytest.approx(1 / 3 + 1 / 2)),
        (3, 2, 2, pytest.approx(1 / 3 + 1 / 2)),
        (4, 0, 0, 0),
        (5, 0, 0, 0),
    ]
