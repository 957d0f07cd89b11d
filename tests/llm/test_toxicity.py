"""The classifier chain flags unseen toxic documents and does not flag clean ones.

The abusive words here are nonsense made up for the test.
"""

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
)
from warmtrail.llm import queries, settings, toxicity
from warmtrail.llm.toxicity import drop_toxic, score_toxicity, train_chain

LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def chain(spark):
    rng, rows, labels = Random(1), [], []
    for doc_id in range(600):
        insult = int(doc_id % 7 == 0)
        threat = int(doc_id % 11 == 0)
        toxic_words = (
            rng.sample(["grobnik", "snarf", "blorp"], 2 * insult) + ["zapyou"] * threat
        )
        rows.append((doc_id, " ".join([generate_text(doc_id, 40), *toxic_words])))
        labels.append(
            (doc_id, insult, None if doc_id % 5 == 0 else threat, insult | threat)
        )
    labels += [*labels[:50], (None, 1, 1, 1), (9001, None, None, None)]
    labels += [(9002, 0, 0, 0), (777, 1, 1, 1)]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    return train_chain(
        docs_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        ["insult", "threat", "toxic"],
    )


def test_distinguishes_categories(chain):
    texts = [
        f"{generate_text('new', 40)} {suffix}"
        for suffix in ("", "Snarf, BLORP!", "zapyou")
    ]
    assert (chain.predict(texts) > 0.5).tolist() == [[0, 0, 0], [1, 0, 1], [0, 1, 1]]


def test_last_classifier_uses_upstream_predictions(chain):
    assert (chain.weights[-1][-2:] > 1).all()


def test_upstream_overfitting_does_not_propagate(spark):
    rng = Random(2)
    labels = [(n, *[int(rng.random() < 0.1)] * 3) for n in range(400)]
    rows = [
        (n, " ".join(str(rng.randrange(20_000)) for _ in range(100)))
        for n in range(400)
    ]
    docs_df = documents(spark, rows)
    noise_chain = train_chain(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), ["insult", "toxic"]
    )
    unseen_texts = [
        " ".join(str(rng.randrange(20_000)) for _ in range(100)) for _ in range(400)
    ]
    assert np.mean(noise_chain.predict(unseen_texts)[:, 1] > 0.5) < 0.15


def train_on_examples(spark, examples):
    """Train a classifier chain from ``(text, insult, toxic)`` examples."""
    docs_df = documents(spark, [(n, text) for n, (text, *_) in enumerate(examples)])
    labels = [(n, insult, None, toxic) for n, (_, insult, toxic) in enumerate(examples)]
    return train_chain(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), ["insult", "toxic"]
    )


def collect_folds(spark, texts):
    folds_df = documents(spark, enumerate(texts)).selectExpr(
        "doc_id", "pmod(xxhash64(text), 5)"
    )
    return np.array([fold for _, fold in sorted(folds_df.collect())])


def reference_feature_selection(has_word, labels):
    selected = np.zeros(has_word.shape[1], bool)
    for target in labels.T == 1:
        counts = np.array([has_word[target].sum(axis=0), has_word[~target].sum(axis=0)])
        observed = np.array(
            [counts, np.array([[target.sum()], [(~target).sum()]]) - counts]
        )
        expected = (
            observed.sum(0, keepdims=True)
            * observed.sum(1, keepdims=True)
            / len(target)
        )
        log_ratios = np.log(observed.clip(min=1e-9) / expected.clip(min=1e-9))
        is_significant = 2 * (observed * log_ratios).sum(axis=(0, 1)) >= 15.1
        selected |= is_significant & (counts[0] > np.maximum(expected[0, 0], 1))
    return selected


def fit_reference_classifier(words, chained_features, target, train_mask):
    """Fit the same objective by proximal gradient descent; return all probabilities and weights."""
    pos_counts, neg_counts = (
        words[train_mask & (target == label)].sum(axis=0) for label in (1, 0)
    )
    base_log_odds = np.log(
        (target[train_mask].sum() + 1e-6) / ((1 - target[train_mask]).sum() + 1)
    )
    word_prior = np.where(
        pos_counts > neg_counts,
        np.log((pos_counts + 0.5) / (neg_counts + 0.5)) - base_log_odds,
        0,
    )
    matrix = np.column_stack([words, np.ones(len(words)), *chained_features])
    prior = np.concatenate(
        [word_prior, [base_log_odds], np.zeros(len(chained_features))]
    )
    lasso = np.concatenate([np.sqrt(neg_counts), np.zeros(1 + len(chained_features))])
    ridge = np.concatenate(
        [np.full(len(word_prior), 0.5), np.full(1 + len(chained_features), 0.02)]
    )
    weights, train_matrix = prior, matrix[train_mask]
    step_size = 1 / ((train_matrix**2).sum() / 4 + 1)
    for _ in range(5000):
        errors = 1 / (1 + np.exp(-train_matrix @ weights)) - target[train_mask]
        updated = weights - step_size * (
            errors @ train_matrix + ridge * (weights - prior)
        )
        weights = np.sign(updated) * np.maximum(np.abs(updated) - step_size * lasso, 0)
    return 1 / (1 + np.exp(-matrix @ weights)), weights


def test_chain_matches_dense_reference(spark):
    rng = np.random.default_rng(5)
    vocabulary = ["blorp", "grobnik", "snarf", "the", "weather"]
    has_word = rng.random((500, 5)) < [0.2, 0.15, 0.1, 0.6, 0.3]
    insult = rng.random(500) < 0.1 + has_word @ [0.17, 0.6, 0, 0, 0]
    toxic = rng.random(500) < 0.05 + 0.6 * insult + 0.3 * has_word[:, 2]
    labels = np.column_stack([insult, toxic]).astype(int)
    texts = [
        " ".join([f"n{n}", *np.compress(row, vocabulary)])
        for n, row in enumerate(has_word)
    ]
    chain = train_on_examples(
        spark, [(text, *row) for text, row in zip(texts, labels.tolist())]
    )

    folds = collect_folds(spark, texts)
    oof_predictions = np.zeros(500)
    for train_mask in (folds != fold for fold in range(5)):
        words = has_word[
            :, reference_feature_selection(has_word[train_mask], labels[train_mask])
        ]
        oof_predictions[~train_mask] = fit_reference_classifier(
            words, [], labels[:, 0], train_mask
        )[0][~train_mask]
    selected = reference_feature_selection(has_word, labels)
    assert list(chain.vocabulary) == np.compress(selected, vocabulary).tolist()
    for weights, chained_features, target in zip(
        chain.weights, ([], [oof_predictions]), labels.T, strict=True
    ):
        _, expected = fit_reference_classifier(
            has_word[:, selected], chained_features, target, folds >= 0
        )
        assert weights == pytest.approx(expected, abs=0.02)


def test_out_of_fold_predictions_have_no_label_leakage(spark, monkeypatch):
    def spy_fit_link(words, chained_features, *args):
        captured_features.extend(feature.values for feature in chained_features[1:])
        return fit_link(words, chained_features, *args)

    captured_features = []
    fit_link = toxicity._fit_link
    monkeypatch.setattr(toxicity, "_fit_link", spy_fit_link)
    texts = [f"n{n} {'snarf' * (n < 100)}" for n in range(400)]
    folds = collect_folds(spark, texts)
    # The word always correlates with the category, but significantly only once fold 0 is relabelled.
    baseline_labels = [int(n % (4 if n < 100 else 8) == 0) for n in range(400)]
    for labels in (
        baseline_labels,
        np.where(folds == 0, np.arange(400) < 100, baseline_labels).tolist(),
    ):
        chain = train_on_examples(spark, list(zip(texts, labels, labels)))
        assert ("snarf" in chain.vocabulary) == (labels != baseline_labels)
    assert (captured_features[0] == captured_features[1]).sum() == (folds == 0).sum()


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    rng = Random(6)
    toxic_words = [f"grob{n}" for n in range(1500)]
    permutations = [rng.sample(toxic_words, 1500) for _ in range(5)]
    toxic_texts = [
        " ".join(words[n : n + 30])
        for words in permutations
        for n in range(0, 1500, 30)
    ]
    docs_df = documents(
        spark, enumerate(toxic_texts + [generate_text(n, 9) for n in range(2000)])
    )
    labels_df = docs_df.selectExpr("doc_id", f"doc_id < {len(toxic_texts)} AS toxic")
    chain = train_chain(docs_df, labels_df, ["toxic"])
    assert chain.vocabulary.keys() == set(toxic_words)
    assert (
        chain.predict([" ".join(toxic_words[n : n + 3]) for n in range(0, 1500, 3)])
        > 0.5
    ).all()


def test_conflicting_labels_resolve_to_positive(spark):
    duplicates = [
        (f"snarf n{n}", label, label) for n in range(30) for label in (0, 1, 0)
    ]
    chain = train_on_examples(spark, duplicates + [(f"n{n}", 0, 0) for n in range(200)])
    assert (chain.predict(["snarf", "calm"]) > 0.5).tolist() == [[1, 1], [0, 0]]


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, chain):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (1, f"{generate_text('long', 50_000)} grobnik snarf")]
    )
    scored_df = score_toxicity(docs_df, chain, {"toxic": 0.5})
    assert collect_row_counts(scored_df, "doc_id", "rejected") == collect_row_counts(
        docs_df, "doc_id", "doc_id <=> 1"
    )
    filtered_df = drop_toxic(docs_df, chain, {"toxic": 0.5})
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_row_counts(filtered_df, "doc_id", "text") == collect_row_counts(
        documents(spark, EDGE_CASE_ROWS), "doc_id", "text"
    )


def test_rejects_nothing_without_labels(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    untrained_chain = train_chain(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA), ["insult", "toxic"]
    )
    assert drop_toxic(docs_df, untrained_chain, {"toxic": 0.5}).count() == len(
        EDGE_CASE_ROWS
    )


def test_recall_and_false_positive_rate_on_held_out_sample(spark, large_sample_dir):
    docs_df = settings.read(spark, large_sample_dir, "documents")
    labels_df = settings.read(spark, large_sample_dir, "labels")
    trained_chain = settings.train_toxicity_chain(
        docs_df, labels_df.filter("doc_id % 4 != 0")
    )
    scored_df = score_toxicity(docs_df, trained_chain, settings.TOXICITY_THRESHOLDS)
    confusion = collect_row_counts(
        scored_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"),
        "toxic",
        "rejected",
    )
    assert confusion[1, True] >= 0.9 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, True] <= 0.005 * confusion[0, False]


def test_query_agrees_with_sample_labels(spark, large_sample_dir):
    labels_df = settings.read(spark, large_sample_dir, "labels").withColumnRenamed(
        "toxic", "label"
    )
    scored_df = queries.toxicity_scores(spark, large_sample_dir)
    confusion = collect_row_counts(
        scored_df.join(labels_df, "doc_id"), "label", "toxic"
    )
    assert confusion[1, False] + confusion[0, True] < 0.1 * confusion[1, True]
