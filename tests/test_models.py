"""Evaluate models on held-out data and check that saved models can be loaded and reused."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    PARAMETERS,
    YESTERDAY,
    cells,
    client,
    dictionary,
    make_df,
    rows_of,
    visit,
)
from tests.compare import load_archived_matrix, connect
from warmtrail.models import behavior, components, segments
from warmtrail.models.classifier import fit_classifier, quality, with_probability
from warmtrail.operators.clients import get_readable_clients
from warmtrail.plans import models as jobs
from warmtrail.queries import models as queries
from warmtrail.queries.settings import Site
from warmtrail.queries.shared_sql import DICTIONARIES, HITS, SCORED_STORE


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, sample_dir, tmp_path
):
    vectors = Site(spark, sample_dir).archived_vectors()
    output = jobs.train_segment_model(vectors, f"{tmp_path}/out")
    assignments = rows_of(output.table("segments"))

    ids, matrix = load_archived_matrix(sample_dir)
    profiles = np.log1p(np.maximum(matrix[:, 1:], 0))
    is_active = profiles.any(axis=1)
    profiles = profiles[is_active] / np.linalg.norm(
        profiles[is_active], axis=1, keepdims=True
    )
    labels = np.array([segment for _, segment in assignments])
    assert [client_id for client_id, _ in assignments] == list(ids[is_active])
    assert set(labels) == set(range(8))

    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(8)]
    )
    distances = ((profiles[:, np.newaxis] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert ((profiles - centroids[labels]) ** 2).mean(
        axis=0
    ).sum() <= 0.87 * profiles.var(axis=0).sum()

    loaded_model = jobs.load_segments(output.path)
    assert (
        rows_of(
            segments.assign_segments(
                segments.build_interest_profiles(vectors), loaded_model
            )
        )
        == assignments
    )


def test_pca_maximizes_variance_and_saved_model_reproduces_projection(
    spark, sample_dir, tmp_path
):
    vectors = Site(spark, sample_dir).archived_vectors()
    output = jobs.fit_principal_components(vectors, f"{tmp_path}/out")
    coordinates = np.array([row[1] for row in rows_of(output.table("coordinates"))])
    log_features = np.log1p(np.maximum(load_archived_matrix(sample_dir)[1], 0))
    top_eigenvalues = np.linalg.eigvalsh(np.cov(log_features.T))[::-1][:10]
    assert np.allclose(np.cov(coordinates.T), np.diag(top_eigenvalues))
    assert np.allclose(coordinates.mean(axis=0), 0)

    reprojected_df = components.project(
        vectors, jobs.load_components(spark, output.path)
    )
    assert np.allclose([row[1] for row in rows_of(reprojected_df)], coordinates)


def test_propensity_meets_auc_threshold_on_temporal_holdout(spark, large_sample_dir):
    holdout = (
        connect(large_sample_dir)
        .sql(
            f"""WITH {SCORED_STORE} FROM campaign_responses SEMI JOIN scored USING (client_id)
        WHERE sent_on >= DATE '2013-09-20'"""
        )
        .df()
    )
    predictions = queries.response_propensity(spark, large_sample_dir).toPandas()
    assert sorted(predictions.contact_id) == sorted(holdout.contact_id)
    assert predictions.probability.between(0, 1).all()
    labelled = predictions.merge(holdout.dropna(subset="responded"), on="contact_id")
    responded = labelled.responded.astype(bool)
    assert area_under_roc(responded, labelled.probability) >= 0.66
    assert labelled.probability.mean() == pytest.approx(responded.mean(), abs=0.1)


def test_holdout_labels_do_not_leak_into_propensity_model(spark, awkward_dir, tmp_path):
    site, results = Site(spark, awkward_dir), []
    for label in (
        "responded",
        "IF(sent_on < DATE'2013-09-20', responded, NOT responded)",
    ):
        contacts = site.contacts().selectExpr(
            "* EXCEPT (responded)", f"{label} AS responded"
        )
        inputs = contacts, site.clients(), site.dictionary()
        results.append(
            jobs.train_propensity_model(
                *inputs, f"{tmp_path}/{len(results)}", PARAMETERS
            )
        )
    original, flipped = (
        dict(rows_of(output.table("predictions"), "contact_id", "probability"))
        for output in results
    )
    assert original and flipped == pytest.approx(original)
    assert sum(output.report["true_rate"] for output in results) == pytest.approx(1)


def test_fictive_classifier_meets_auc_threshold_on_held_out_folds(
    spark, sample_dir, tmp_path
):
    site = Site(spark, sample_dir)
    output = jobs.find_fictive_clients(
        site.clients(), site.dictionary(), f"{tmp_path}/out", PARAMETERS
    )
    predictions = output.table("predictions").toPandas()
    flags = connect(sample_dir).sql(f"""WITH {SCORED_STORE}
        SELECT client_id, is_fictive FROM scored JOIN readable USING (client_id)""")
    assert sorted(zip(predictions.client_id, predictions.label)) == sorted(
        flags.fetchall()
    )
    auc = area_under_roc(predictions.label, predictions.probability)
    assert auc >= 0.75
    assert output.report["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_client_label_does_not_leak_into_its_own_prediction(spark):
    other_clients = [
        client(f"c{n}", *[visit(YESTERDAY)] * (n % 5), fictive=str(n % 3 == 0))
        for n in range(30)
    ]
    predictions = []
    for flag in ("true", "false"):
        clients = get_readable_clients(
            cells(spark, client("me", fictive=flag), *other_clients)
        )
        features = behavior.compute_client_behavior(
            clients, dictionary(spark, {"/a": 1}), PARAMETERS
        )
        predictions += rows_of(
            behavior.predict_fictive(features, 2).where("client_id = 'me'")
        )
    assert predictions[0][2] == pytest.approx(predictions[1][2])


@pytest.mark.parametrize("rows", [[], [([1.0], False), ([2.0], False)]])
def test_classifier_handles_empty_or_single_class_training_data(spark, rows):
    schema = "inputs array<double>, label boolean"
    model = fit_classifier(make_df(spark, rows, schema), width=1, penalty=0.1)
    metrics = quality(with_probability(make_df(spark, [([1.0], True)], schema), model))
    assert 0 < metrics["predicted_rate"] <= 0.5 and metrics["area_under_roc"] is None


def test_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, sample_dir, tmp_path
):
    interests = (
        connect(sample_dir)
        .sql(f"""WITH {SCORED_STORE}
        SELECT client_id, list(category) FILTER (WHERE visit_date < DATE '2013-09-01') AS early,
            coalesce(list(category) FILTER (WHERE visit_date >= DATE '2013-09-01'), []) AS later
        FROM labelled SEMI JOIN scored USING (client_id)
        WHERE category BETWEEN 1 AND 100 GROUP BY client_id HAVING early IS NOT NULL""")
        .fetchall()
    )
    train, holdout = (
        {row[0]: set(row[column]) for row in interests} for column in (1, 2)
    )
    popular = sorted(
        range(1, 101), key=lambda item: -sum(item in seen for seen in train.values())
    )
    baseline = sum(
        len(
            holdout[client_id].intersection(
                [item for item in popular if item not in seen][:5]
            )
        )
        for client_id, seen in train.items()
    )

    site = Site(spark, sample_dir)
    output = jobs.recommend_categories(
        site.clients(),
        site.dictionary(),
        f"{tmp_path}/out",
        queries.RECOMMENDATION_CUTOFF,
    )
    recommendations = rows_of(
        output.table("recommendations"), "client_id", "place", "category"
    )
    assert [row[:2] for row in recommendations] == [
        (client_id, rank)
        for client_id in sorted(train)
        for rank in range(1, 6)[: 100 - len(train[client_id])]
    ]
    assert not any(
        category in train[client_id] for client_id, _, category in recommendations
    )
    successes = sum(
        category in holdout[client_id] for client_id, _, category in recommendations
    )
    assert output.report == {
        "model_successes": successes,
        "baseline_successes": baseline,
    }
    assert successes >= 1.5 * baseline


@pytest.mark.parametrize("tables, accuracy", [("sample_dir", 0.65), ("awkward_dir", 0)])
def test_every_unmapped_page_gets_a_known_category(spark, request, tables, accuracy):
    data_dir = request.getfixturevalue(tables)
    connection = connect(data_dir)
    ground_truth = connection.sql(f"""WITH {HITS}, {DICTIONARIES}
        SELECT page, last(category_id ORDER BY seen, category_id)
        FROM (SELECT page, category_id, count(category_id) AS seen FROM hits GROUP BY ALL)
        ANTI JOIN main USING (page) WHERE page IS NOT NULL GROUP BY page""").fetchall()
    [(known_categories,)] = connection.sql(
        f"WITH {DICTIONARIES} SELECT list(category) FROM main"
    ).fetchall()
    predictions = rows_of(queries.page_category_model(spark, data_dir))
    assert [page for page, _ in predictions] == sorted(page for page, _ in ground_truth)
    assert {category for _, category in predictions} <= set(known_categories)
    assert len(set(predictions) & set(ground_truth)) >= accuracy * len(ground_truth)


def test_bots_and_broken_trackers_rank_as_top_anomalies(spark):
    normal_clients = [
        client(
            f"c{n}",
            *(visit(f"{day}/9/2013", f"/{day}:1:2") for day in range(1, 2 + n % 9)),
        )
        for n in range(100)
    ]
    outliers = [
        client("robot", *(visit(YESTERDAY, f"/{n}:1:1") for n in range(300))),
        client("stuck-counter", visit(YESTERDAY, "/1:1:2147483647")),
        client("silent-tracker", *(visit(f"{day}/9/2013") for day in range(1, 9))),
    ]
    clients = get_readable_clients(
        cells(spark, *normal_clients, *outliers, client("idle"))
    )
    entries = dictionary(spark, {f"/{n}": 1 for n in range(300)})
    ranked = behavior.rank_anomalies(
        behavior.compute_client_behavior(clients, entries, PARAMETERS)
    )
    assert rows_of(ranked, "place") == list(zip(range(1, 105)))
    assert rows_of(ranked.where("is_suspect"), "place", "client_id", "main_signal") == [
        (1, "robot", "many_visits_per_day"),
        (2, "stuck-counter", "huge_frequency"),
        (3, "silent-tracker", "empty_visits"),
    ]


def test_flags_most_active_sample_client_with_low_overall_anomaly_rate(
    spark, sample_dir
):
    ranked = queries.unusual_clients(spark, sample_dir).toPandas()
    assert ranked.nlargest(1, "visit_count").is_suspect.all()
    assert ranked.is_suspect.mean() < 0.02


@pytest.mark.parametrize(
    "query, key, values",
    [
        (queries.client_segments, "", "segment int"),
        (queries.score_components, ", component int", "value double"),
        (queries.fictive_client_model, "", "is_fictive boolean, probability double"),
        (queries.category_recommendations, ", place int", "category int"),
    ],
)
def test_model_query_has_expected_schema_unique_keys_and_no_nulls(
    spark, sample_dir, query, key, values
):
    result = query(spark, sample_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == f"client_id string{key}, {values}"
    rows = rows_of(result)
    assert (
        len({row[: 2 if key else 1] for row in rows if None not in row})
        == len(rows)
        > 0
    )
