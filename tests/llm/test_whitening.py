"""Components equal those of a dense eigensolver, and whitened vectors have unit covariance."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import append_parquet_file, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_VECTORS,
    PROPERTY_TEST_SETTINGS,
    collect_row_counts,
    embeddings,
    read_sample_rows,
)
from warmtrail.llm import queries
from warmtrail.llm.qdwh import compute_top_eigenpairs, compute_polar_factor
from warmtrail.llm.vectors import quantise_embeddings
from warmtrail.llm.whitening import (
    fit_whitening,
    identity_error,
    load_whitening,
    save_whitening,
    whiten,
)

EIGENVALUES = st.sampled_from([0, 1e-12, 1e-6, 1, 1 + 1e-14, 1 + 1e-9, 2, 3, 1e6])


def make_matrix_with_eigenvalues(eigenvalues, seed):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    )
    return rotation * eigenvalues @ rotation.T


def test_polar_factor_equals_matrix_sign():
    eigenvalues = np.array([5, 1e-4, -1e-4, -2, 300])
    factor = compute_polar_factor(make_matrix_with_eigenvalues(eigenvalues, seed=1))
    assert factor == pytest.approx(
        make_matrix_with_eigenvalues(np.sign(eigenvalues), seed=1), abs=1e-8
    )


@PROPERTY_TEST_SETTINGS
@given(
    st.lists(EIGENVALUES, min_size=1, max_size=24),
    st.integers(0, 3),
    st.integers(1, 30),
)
def test_eigenpairs_of_repeated_clustered_and_graded_spectra(spectrum, seed, count):
    matrix = (
        make_matrix_with_eigenvalues(spectrum, seed)
        if seed
        else np.diag(np.array(spectrum, float))
    )
    eigenvalues, eigenvectors = compute_top_eigenpairs(matrix, count)
    tolerance = 1e-13 * max(spectrum)
    assert eigenvalues == pytest.approx(
        sorted(spectrum, reverse=True)[:count], abs=tolerance, rel=0
    )
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-13
    )


def test_excludes_invalid_vectors_and_counts_duplicates(spark):
    points = np.random.default_rng(3).integers(-64, 64, (200, 3)) * [1, 2, 4] / 8
    rows = [
        *EDGE_CASE_VECTORS,
        *enumerate(points.tolist()),
        *[(7, [1.0, 1.0, 1.0])] * 100,
    ]
    embeddings_df = embeddings(spark, rows)
    model = fit_whitening(embeddings_df)
    vectors = np.array([vector for _, vector in rows if len(vector or ()) == 3], float)
    vectors = vectors[np.isfinite(vectors).all(axis=1)]
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    )

    result_df = whiten(embeddings_df, model)
    whitened = np.array([row.whitened for row in result_df.collect()])
    assert len(whitened) == len(vectors) == model.centre.count
    assert whitened.T @ whitened / len(whitened) == pytest.approx(np.eye(3), abs=1e-12)
    assert identity_error(result_df, model) < 1e-12
    assert identity_error(result_df.filter("vec_id != 7"), model) > 0.1


def test_large_mean_does_not_lose_precision(spark):
    embeddings_df = embeddings(
        spark, [(n, [float(n % 2), float(n % 3)]) for n in range(60)]
    )
    model = fit_whitening(quantise_embeddings(embeddings_df, 1, offset=2**60))
    assert model.centre.sums == (60 * 2**60 + 30, 60 * 2**60 + 60)
    assert model.variances == pytest.approx([2 / 3, 1 / 4], rel=1e-14)


@pytest.mark.parametrize(
    "second, expected",
    [
        ([0.0, 0.0], {(1, None, 0.0, 0): 2, (2, None, 0.0, 0): 2}),
        ([3.0, 4.0], {(1, 1.0, 1.0, 5120**2): 2, (2, None, 0.0, 5120**2): 2}),
        ([0.0, 1e9], {(1, 1.0, 1.0, None): 2, (2, None, 0.0, None): 2}),
    ],
)
def test_zero_variance_components_are_null(spark, tmp_path, second, expected):
    rows = [(1, [0.0, 0.0]), (2, second), (3, None)]
    append_parquet_file(
        tmp_path / "embeddings.parquet", rows, "vec_id bigint, embedding array<float>"
    )
    result_df = queries.whitened_embeddings(spark, str(tmp_path))
    rounded_exprs = "round(abs(whitened), 9)", "round(explained, 9)"
    assert (
        collect_row_counts(result_df, "component", *rounded_exprs, "deviation")
        == expected
    )


@pytest.mark.parametrize(
    "count, offset", [(40, None), (40, 2**60), (1, None), (0, None)]
)
def test_loaded_model_matches_original_on_new_vectors(spark, tmp_path, count, offset):
    points = np.random.default_rng(5).standard_normal((60, 4)) * [1, 2, 4, 8]
    embeddings_df, path = embeddings(spark, list(enumerate(points.tolist()))), str(
        tmp_path / "model"
    )
    embeddings_df = (
        quantise_embeddings(embeddings_df, 1024, offset) if offset else embeddings_df
    )
    model = fit_whitening(embeddings_df.filter(f"vec_id < {count}"), component_count=3)
    save_whitening(spark, model, path)
    loaded = load_whitening(spark, path)
    assert (loaded.centre, loaded.total_variance) == (
        model.centre,
        model.total_variance,
    )
    assert np.array_equal(loaded.components, model.components)
    assert np.array_equal(loaded.variances, model.variances)
    actual, expected = (
        np.array(
            [row.whitened for row in sorted(whiten(embeddings_df, transform).collect())]
        )
        for transform in (loaded, model)
    )
    assert actual == pytest.approx(expected, abs=1e-12) and len(actual) == (
        60 if count else 0
    )
    with pytest.raises(FileExistsError):
        save_whitening(spark, model, path)


def test_query_matches_numpy_reference_on_sample(spark, large_sample_dir):
    ids, vectors = zip(
        *sorted(read_sample_rows(large_sample_dir, "embeddings", "vec_id", "embedding"))
    )
    quantised = np.floor(1024 * np.array(vectors)).astype(np.int64) + 100_000
    eigenvalues, components = np.linalg.eigh(np.cov(quantised.T, bias=True))
    expected = (
        (quantised - quantised.mean(axis=0)) @ components / np.sqrt(eigenvalues)
    )[:, :-9:-1]

    result_df = queries.whitened_embeddings(spark, large_sample_dir)
    assert "Exchange" not in get_query_plan(result_df)
    table = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(len(ids), 8) for name in table.column_names
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == np.arange(1, 9)
    ).all()
    assert (actual["n"] == len(ids)).all() and (actual["identity_error"] < 1e-12).all()
    assert (
        actual["deviation"].T
        == ((len(ids) * quantised - quantised.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert np.allclose(
        actual["explained"], eigenvalues[:-9:-1] / eigenvalues.sum(), rtol=1e-12, atol=0
    )
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.abs(actual["whitened"] - expected * signs).max() < 1e-9
