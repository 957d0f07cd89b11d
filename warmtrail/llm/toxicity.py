"""Score documents for toxicity with a chain of linear classifiers.

See Read et al., "Classifier Chains for Multi-label Classification" (2011). Each link is a sparse
logistic regression on binary bag-of-words features and the probabilities predicted by earlier
links. Training uses out-of-fold probabilities, so the learned weights reflect how reliable the
earlier links are on unseen text.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    broadcast,
    expr,
    lit,
    map_from_arrays,
    xxhash64,
)

from warmtrail.functions.sql import Sql, columns, identifier, literal
from warmtrail.llm.batches import map_texts
from warmtrail.llm.rows import TEXT
from warmtrail.operators.matrices import as_matrix
from warmtrail.sources.scratch import as_table

# Matches words and punctuation runs. Runs over 64 characters are split into multiple tokens.
_TOKEN_PATTERN = re.compile(r"\w{1,64}|[^\w\s]{1,64}")

# Critical value of the log-likelihood ratio statistic at p = 0.0001.
_G_TEST_THRESHOLD = 15.1

_SWEEPS = 25
_RIDGE_PENALTY = 0.5

# Just enough regularization to keep the intercept and the weights of earlier links finite.
_CHAIN_RIDGE_PENALTY = 0.02


class _SparseFeature(NamedTuple):
    """A column of the training matrix, stored as its nonzero row indices and values."""

    rows: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class ClassifierChain:
    """A trained classifier chain.

    Attributes:
        categories: Category names in prediction order.
        vocabulary: Maps each word to its index in the weight vectors.
        weights: One vector per category, holding the word weights, the intercept, and one weight
            per earlier category.
    """

    categories: Sequence[str]
    vocabulary: Mapping[str, int]
    weights: Sequence[np.ndarray]

    def predict(self, texts: Sequence[str]) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        token_ids = [
            _get_token_indices(_tokenize(text), self.vocabulary) for text in texts
        ]
        rows = np.repeat(np.arange(len(texts)), [len(ids) for ids in token_ids])
        cols = np.concatenate(token_ids)
        inputs = [np.ones(len(texts))]
        for weights in self.weights:
            chain_margins = sum(
                map(np.multiply, weights[len(self.vocabulary) :], inputs)
            )
            inputs.append(
                _sigmoid(np.bincount(rows, weights[cols], len(texts)) + chain_margins)
            )
        return np.column_stack(inputs[1:])


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 30_000,
    folds: int = 5,
) -> ClassifierChain:
    """Fit a classifier chain to labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column per category. Words that are significantly
    overrepresented in any category become features. Feature selection runs per fold and excludes
    the held-out examples.

    Each link skips examples whose label is null. Examples are deduplicated by id and by text, and
    conflicting labels resolve to 1. Null texts are treated as empty, long texts are not truncated,
    and rows with a null id are unlabelled. A category with no positive examples is never predicted,
    so a chain trained on empty tables rejects nothing. Other columns are ignored.

    Args:
        max_examples: Maximum number of labelled documents, sampled by id hash. Their feature
            indices are collected to the driver for fitting, but their text is not.
    """
    sampled = _build_training_examples(documents, labels, categories, max_examples)
    examples = as_table(
        sampled.selectExpr("*", f"pmod(text_hash, {folds}) AS fold"), "examples"
    )
    words, word_mask = _select_vocabulary(examples, len(categories), folds)
    vocabulary = {word: i for i, word in enumerate(words)}

    def encode_tokens(tokens: pa.Array) -> pa.Array:
        token_ids = [
            _get_token_indices(doc_tokens.as_py(), vocabulary) for doc_tokens in tokens
        ]
        return pa.array(token_ids, pa.list_(pa.int32()))

    encoded = examples.withColumn(
        "tokens", arrow_udf(encode_tokens, "array<int>")("tokens")
    )
    sample = encoded.orderBy("text_hash").limit(max_examples).toArrow()
    all_rows = np.arange(len(sample))
    fold_ids = sample["fold"].to_numpy()
    word_features = _build_word_features(sample["tokens"].combine_chunks(), len(words))
    chained = [_SparseFeature(all_rows, np.ones(len(sample)))]

    def fit_fold(target: np.ndarray, holdout: int) -> tuple[np.ndarray, np.ndarray]:
        features = list(compress(word_features, word_mask[:, holdout]))
        return _fit_link(
            features, tuple(chained), target, (target >= 0) & (fold_ids != holdout)
        )

    weights = []
    for label_idx in range(len(categories)):
        target = sample[f"label_{label_idx}"].fill_null(-1).to_numpy()
        weights.append(fit_fold(target, holdout=folds)[0])
        if label_idx + 1 < len(categories):
            margins = np.array(
                [fit_fold(target, holdout)[1] for holdout in range(folds)]
            )
            chained.append(
                _SparseFeature(all_rows, _sigmoid(margins[fold_ids, all_rows]))
            )
    final_vocabulary = {
        word: i for i, word in enumerate(compress(words, word_mask[:, folds]))
    }
    return ClassifierChain(tuple(categories), final_vocabulary, weights)


def score_toxicity(
    documents: DataFrame, chain: ClassifierChain, thresholds: Mapping[str, float]
) -> DataFrame:
    """Return ``doc_id, rejected, probabilities`` per document, with probabilities by category.

    A document is rejected if any category in ``thresholds`` reaches its threshold. Word features
    are binary, so a long text cannot dilute them. Scoring requires no shuffle.

    A null text is treated as empty and scores like any text with no vocabulary words. Rows are
    scored independently, regardless of id. Empty input returns no rows. Other columns are ignored.
    """
    scored = documents.select(
        "doc_id", _predict_probabilities(chain).alias("probabilities")
    )
    rejected = _is_rejected(scored["probabilities"], thresholds)
    return scored.select("doc_id", rejected.alias("rejected"), "probabilities")


def drop_toxic(
    documents: DataFrame, chain: ClassifierChain, thresholds: Mapping[str, float]
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` rejects, preserving all columns."""
    return documents.filter(~_is_rejected(_predict_probabilities(chain), thresholds))


def _predict_probabilities(chain: ClassifierChain) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(chain.predict(texts.to_pylist()).tolist())

    probabilities = map_texts(predict_batch, TEXT, "array<double>")
    return map_from_arrays(lit(list(chain.categories)), probabilities)


def _is_rejected(probabilities: Column, thresholds: Mapping[str, float]) -> Column:
    checks = [
        probabilities[category] >= threshold
        for category, threshold in thresholds.items()
    ]
    return array_contains(array(lit(False), *checks), True)


def _build_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
) -> DataFrame:
    """Return ``text_hash, tokens, label_0, ...`` for sampled documents, deduplicated by text."""
    label_cols = [f"label_{i}" for i in range(len(categories))]
    exprs = (
        f"int(int({identifier(c)}) > 0) AS {name}"
        for c, name in zip(categories, label_cols)
    )
    label_aggs = columns(*(f"max({name}) AS {name}" for name in label_cols))
    valid = (
        labels.selectExpr("doc_id", *exprs)
        .dropna("all", subset=label_cols)
        .dropna(subset="doc_id")
    )
    labels_by_id = valid.groupBy("doc_id").agg(*label_aggs)
    sampled = broadcast(labels_by_id.orderBy(xxhash64("doc_id")).limit(max_examples))
    texts = documents.selectExpr("doc_id", "coalesce(text, '') AS text").join(
        sampled, "doc_id"
    )

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(_tokenize(text)) for text in texts.to_pylist()], pa.list_(pa.string())
        )

    tokens = map_texts(tokenize_batch, TEXT, "array<string>").alias("tokens")
    deduplicated = texts.groupBy("text").agg(*label_aggs)
    return deduplicated.select(xxhash64("text").alias("text_hash"), tokens, *label_cols)


def _select_vocabulary(
    examples: DataFrame, category_count: int, folds: int
) -> tuple[list[str], np.ndarray]:
    """Return the words selected by any model, and a word-by-model selection mask.

    The mask has one column per held-out fold, and a final column for the model fitted on all folds.
    """
    count_cols = {
        (holdout, label_idx): [
            f"{side}_{holdout}_{label_idx}" for side in ("inside", "outside")
        ]
        for holdout, label_idx in product(range(folds + 1), range(category_count))
    }
    count_aggs = [
        expr(
            f"double(count_if(label_{label_idx} = {label} AND fold != {holdout})) AS {name}"
        )
        for (holdout, label_idx), names in count_cols.items()
        for label, name in zip((1, 0), names)
    ]
    totals = examples.agg(*count_aggs).first()
    flags_sql = ", ".join(
        " OR ".join(
            _is_overrepresented(*count_cols[holdout, i], totals)
            for i in range(category_count)
        )
        for holdout in range(folds + 1)
    )
    exploded = examples.selectExpr("* EXCEPT (tokens)", "explode(tokens) AS word")
    has_support = " OR ".join(
        f"{count_cols[folds, i][0]} > 1" for i in range(category_count)
    )
    counts = as_table(
        exploded.groupBy("word").agg(*count_aggs).filter(has_support), "word-counts"
    )
    flagged = counts.selectExpr("word", f"array({flags_sql}) AS flags")
    selected = flagged.filter("array_contains(flags, true)").toArrow().sort_by("word")
    return selected["word"].to_pylist(), as_matrix(
        selected["flags"].combine_chunks(), folds + 1
    )


def _is_overrepresented(pos_col: str, neg_col: str, totals: Row) -> Sql:
    """Build a G-test predicate for whether a word is overrepresented in the positive class."""

    def sum_xlogx(*groups: Sequence[Sql]) -> Sql:
        counts = (f"({' + '.join(group)})" for group in groups)
        return " + ".join(f"{count} * ln(greatest({count}, 1))" for count in counts)

    a, b, c, d = (
        pos_col,
        neg_col,
        *(f"({literal(totals[n])} - {n})" for n in (pos_col, neg_col)),
    )
    cells = sum_xlogx([a], [b], [c], [d], [a, b, c, d])
    marginals = sum_xlogx([a, b], [c, d], [a, c], [b, d])
    is_enriched = f"{a} > 1 AND {a} * {d} > {b} * {c}"
    return f"({is_enriched} AND 2 * ({cells} - ({marginals})) >= {literal(_G_TEST_THRESHOLD)})"


def _build_word_features(token_ids: pa.Array, vocab_size: int) -> list[_SparseFeature]:
    cols = token_ids.flatten().to_numpy()
    rows = np.repeat(np.arange(len(token_ids)), token_ids.value_lengths().to_numpy())
    end_offsets = np.cumsum(np.bincount(cols, minlength=vocab_size))
    rows_by_word = np.split(rows[np.argsort(cols, kind="stable")], end_offsets)[:-1]
    return [
        _SparseFeature(word_rows, np.ones(len(word_rows))) for word_rows in rows_by_word
    ]


def _fit_link(
    words: Sequence[_SparseFeature],
    chained: Sequence[_SparseFeature],
    target: np.ndarray,
    used: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the ``used`` examples by coordinate descent; return weights and all examples' margins.

    A word's L1 penalty grows with its count in negative examples, so common words that merely
    co-occur with the category get zero weight. A word found mostly in positive examples is
    regularized towards its own log odds instead of zero, so it keeps a weight even when other
    words already explain its examples.
    """
    positives = used & (target == 1)
    negatives = used & (target == 0)
    n_pos = np.array([positives[rows].sum() for rows, _ in words])
    n_neg = np.array([negatives[rows].sum() for rows, _ in words])
    base_logit = np.log((positives.sum() + 1e-6) / (negatives.sum() + 1))
    word_priors = np.where(
        n_pos > n_neg, np.log((n_pos + 0.5) / (n_neg + 0.5)) - base_logit, 0
    )
    priors = np.concatenate([word_priors, [base_logit], np.zeros(len(chained) - 1)])
    l1_penalties = np.pad(np.sqrt(n_neg), (0, len(chained)))
    l2_penalties = [_RIDGE_PENALTY] * len(words) + [_CHAIN_RIDGE_PENALTY] * len(chained)

    features = [*words, *chained]
    weights = priors.copy()
    margins = np.zeros(len(target))
    for (rows, values), weight in zip(features, weights):
        margins[rows] += weight * values
    for _ in range(_SWEEPS):
        for j, ((rows, values), l2) in enumerate(zip(features, l2_penalties)):
            predicted = _sigmoid(margins[rows])
            masked_values = values * used[rows]
            gradient = (masked_values * (predicted - target[rows])).sum()
            hessian = (masked_values * values * predicted * (1 - predicted)).sum()
            rho = hessian * weights[j] - gradient + l2 * priors[j]
            new_weight = (
                np.sign(rho) * max(abs(rho) - l1_penalties[j], 0) / (hessian + l2)
            )
            if step := min(max(new_weight - weights[j], -1), 1):
                weights[j] += step
                margins[rows] += step * values
    return weights, margins


def _tokenize(text: str) -> set[str]:
    return set(_TOKEN_PATTERN.findall(text.lower()))


def _get_token_indices(
    tokens: set[str] | list[str], vocabulary: Mapping[str, int]
) -> np.ndarray:
    return np.array(
        sorted(vocabulary[word] for word in vocabulary.keys() & tokens), np.int32
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
