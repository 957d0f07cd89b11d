"""Tests for language identification accuracy and probability calibration on unseen documents."""

import math
from collections import Counter
from dataclasses import replace
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import append_parquet_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    read_sample_rows,
)
from warmtrail.llm import language as identifier
from warmtrail.llm import queries
from warmtrail.llm.language import (
    TrainingConfig,
    _count_ngrams,
    identify_languages,
    train_identifier,
)

SYLLABLES = {
    "aa": "ka lo mi nu",
    "bb": "ka ol im un",
    "ru": "да не то ка",
    "zh": "漢 字 語 文",
}


def generate_language_text(language, seed, word_count):
    rng = Random(f"{language}{seed}")
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(word_count))


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["aa"] * 300 + list(SYLLABLES) * 30
    rows = [
        (n, generate_language_text(language, n, 30), language)
        for n, language in enumerate(languages)
    ]
    rows += [*rows[:9], (1, None, "xx"), (2, "1 2 3", "xx"), (None, "ka lo", None)]
    return documents(spark, rows, "lang")


@pytest.fixture(scope="module")
def model(labelled):
    return train_identifier(labelled, TrainingConfig(max_examples=200))


@pytest.mark.parametrize("section_chars", [5, 2**20])
def test_ngrams_are_counted_across_sections_but_not_across_texts(
    monkeypatch, section_chars
):
    monkeypatch.setattr("warmtrail.llm.language._SECTION_CHARS", section_chars)
    texts = ["abab ab", "", "é😀", generate_language_text("ru", 1, 5)]
    starts, _, counts = _count_ngrams(pa.array(texts))
    for text, text_counts in zip(texts, np.split(counts, starts[1:]), strict=True):
        padded = f" {text} "
        ngrams = (
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        )
        assert sorted(text_counts) == sorted(Counter(ngrams).values())


def test_prediction_uses_full_text(spark, model):
    rows = [
        (n, generate_language_text(language, "new", 12).upper())
        for n, language in enumerate(SYLLABLES)
    ]
    rows.append(
        (
            4,
            f"{generate_language_text('aa', 1, 300)} {generate_language_text('bb', 1, 40_000)}",
        )
    )
    predictions_df = identify_languages(documents(spark, rows), model)
    assert dict(predictions_df.drop("score").collect()) == dict(
        enumerate([*SYLLABLES, "bb"])
    )


def test_handles_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 = 😀"), (2, "q"), (3, "ΩΩΩ")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    expected = Counter(
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, row.lang_pred in SYLLABLES) for row in predictions)
        == expected
    )
    for row in predictions:
        assert row.score == 0 if row.lang_pred == "und" else 0.25 <= row.score <= 1


def test_training_is_deterministic_and_l1_increases_sparsity(labelled, model):
    retrained_model = train_identifier(
        labelled.repartition(5), TrainingConfig(max_examples=200)
    )
    assert all(map(np.array_equal, retrained_model.weights, model.weights))
    assert retrained_model.temperature == model.temperature
    sparse_model = train_identifier(labelled, TrainingConfig(max_examples=200, l1=1.0))
    assert len(sparse_model.weights.values) < len(model.weights.values)


def test_tie_resolves_to_first_language(spark, model):
    zero_weight_model = replace(
        model, weights=model.weights._replace(values=model.weights.values * 0)
    )
    predictions_df = identify_languages(
        documents(spark, [(1, generate_language_text("zh", 1, 9))]), zero_weight_model
    )
    assert predictions_df.collect() == [(1, "aa", 0.25)]


def test_duplicate_training_texts_do_not_change_model(spark, labelled, model):
    duplicates_df = spark.range(300_000).selectExpr(
        f"'{generate_language_text('bb', 301, 30)}' AS text", "'bb' AS lang"
    )
    retrained_model = train_identifier(
        labelled.select("text", "lang").union(duplicates_df), TrainingConfig(200)
    )
    assert all(
        map(
            np.array_equal,
            [retrained_model.idf, *retrained_model.weights],
            [model.idf, *model.weights],
        )
    )


def test_scales_to_300_languages(spark):
    def make_text(language_index, seed):
        return "".join(
            Random(f"{language_index}:{seed}").choices(
                alphabet[3 * language_index :][:3] + " ", k=80
            )
        )

    alphabet = "".join(map(chr, range(0x4E00, 0x4E00 + 900)))
    rows = [
        (seed, make_text(n, seed), f"lang{n}") for n in range(300) for seed in range(3)
    ]
    trained_model = train_identifier(documents(spark, rows, "lang"))
    predictions_df = identify_languages(
        documents(spark, [(n, make_text(n, "new")) for n in range(300)]), trained_model
    )
    assert dict(predictions_df.drop("score").collect()) == {
        n: f"lang{n}" for n in range(300)
    }
    assert len(trained_model.weights.values) < 300 * 400


def test_trains_on_untruncated_long_texts_in_bounded_batches(spark, monkeypatch):
    def fit_spy(get_batches, *args):
        batch_sizes.extend(len(vectors.features) for vectors, _ in get_batches())
        return original_fit(get_batches, *args)

    batch_sizes = []
    original_fit = identifier._follow_the_leader
    monkeypatch.setattr(identifier, "_follow_the_leader", fit_spy)
    monkeypatch.setattr(identifier, "_LOT_ENTRIES", 400_000)
    noise = "".join(map(chr, Random(1).choices(range(0x4E00, 0x9FA5), k=12_000)))
    labels = [(n, ["aa", "ru"][n % 2]) for n in range(60)]
    rows = [
        (n, f"{noise} {generate_language_text(language, n, 2000)}", language)
        for n, language in labels
    ]
    trained_model = train_identifier(
        documents(spark, rows, "lang"), TrainingConfig(epochs=1, l1=0.001)
    )
    assert sum(batch_sizes) > 48 * 30_000 and max(batch_sizes) < 2 * 400_000
    unseen_rows = [
        (n, f"{noise} {generate_language_text(language, 'new', 2000)}")
        for n, language in labels[:2]
    ]
    predictions_df = identify_languages(documents(spark, unseen_rows), trained_model)
    assert sorted(predictions_df.drop("score").collect()) == labels[:2]


def test_training_matches_reference_ftrl(spark, monkeypatch):
    def fit_spy(get_batches, *args):
        for (starts, *entries), languages in get_batches():
            rows = zip(*(np.split(array, starts[1:]) for array in entries))
            examples.extend(zip((dict(zip(*row)) for row in rows), languages))
        return original_fit(get_batches, *args)

    def compute_weight(coord):
        thresholded_z = math.copysign(max(abs(ftrl_z[coord]) - 0.05, 0), ftrl_z[coord])
        return -thresholded_z / ((0.1 + math.sqrt(squared_grad_sums[coord])) / 2 + 0.01)

    def predict_proba(vector, temperature=1):
        logits = [
            sum(value * compute_weight((key, n)) for key, value in vector.items())
            for n in range(4)
        ]
        exp_logits = np.exp(np.array(logits, float) / temperature)
        return exp_logits / exp_logits.sum()

    examples = []
    original_fit = identifier._follow_the_leader
    ftrl_z = Counter()
    squared_grad_sums = Counter()
    monkeypatch.setattr(identifier, "_follow_the_leader", fit_spy)
    rows = [
        (n, generate_language_text(language, n, 4), language)
        for language in SYLLABLES
        for n in range(6)
    ]
    trained_model = train_identifier(documents(spark, rows, "lang"))
    observed_coords = {
        (feature, language) for vector, language in examples for feature in vector
    }
    for vector, language in examples * 3:
        errors = predict_proba(vector) - (np.arange(4) == language)
        for coord in observed_coords & {
            (feature, n) for feature in vector for n in range(4)
        }:
            gradient = vector[coord[0]] * errors[coord[1]]
            norm_delta = math.sqrt(
                squared_grad_sums[coord] + gradient**2
            ) - math.sqrt(squared_grad_sums[coord])
            ftrl_z[coord] += gradient - norm_delta / 2 * compute_weight(coord)
            squared_grad_sums[coord] += gradient**2

    text = f"{generate_language_text('aa', 'new', 1)} {generate_language_text('bb', 'new', 1)}"
    doc_freqs = Counter(
        key
        for _, train_text, _ in rows
        for key in _count_ngrams(pa.array([train_text]))[1]
    )
    _, features, counts = _count_ngrams(pa.array([text]))
    idf = [
        1 + math.log(25 / (1 + doc_freqs[key])) if key in doc_freqs else 0
        for key in features
    ]
    tfidf = (1 + np.log(counts)) * idf
    vector = dict(zip(features, tfidf / np.linalg.norm(tfidf)))
    expected = predict_proba(vector, trained_model.temperature)
    (prediction,) = identify_languages(
        documents(spark, [(1, text)]), trained_model
    ).collect()
    assert (
        prediction.lang_pred == sorted(SYLLABLES)[expected.argmax()]
        and expected.max() < 0.999
    )
    assert prediction.score == pytest.approx(expected.max(), abs=1e-4)


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out = {n: crc32(str(n).encode()) % 5 == 0 for n in range(100)}
    languages = {n: "ru" if held_out[n] else ["aa", "bb"][n % 2] for n in held_out}
    rows = [
        (n, generate_language_text(language, n, 30), language)
        for n, language in languages.items()
    ]
    append_parquet_file(
        tmp_path / "documents.parquet", rows, "doc_id bigint, text string, lang string"
    )
    predictions = queries.document_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.held_out for row in predictions} == held_out
    assert {row.lang_pred for row in predictions} == {"aa", "bb"}


def test_predicts_undetermined_without_training_examples(spark, labelled):
    predictions_df = identify_languages(
        labelled, train_identifier(labelled.filter("lang IS NULL"))
    )
    assert set(collect_row_counts(predictions_df, "lang_pred", "score")) == {("und", 0)}


def test_sample_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert 0.15 < len(held_out) / len(labels) < 0.25 and accuracy >= 0.99
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.02)
