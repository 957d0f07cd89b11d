"""Identify languages with a sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams with TF-IDF weights. The model is trained with FTRL-Proximal (McMahan et
al., "Ad Click Prediction: a View from the Trenches", 2013) and calibrated by temperature scaling
(Guo et al., "On Calibration of Modern Neural Networks", 2017).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from warmtrail.functions.sql import columns, literal
from warmtrail.llm.batches import map_texts, run_starts, slice_text_batches
from warmtrail.llm.rows import TEXT, first_per_key
from warmtrail.operators.joins import lookup_join
from warmtrail.sources.scratch import as_table, own_scratch

UNDETERMINED = "und"

_HAS_LETTER_EXPR = "coalesce(text RLIKE " + literal(r"\p{L}") + ", false)"
_MAX_NGRAM_LENGTH = 4
_SECTION_CHARS = 2**20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A text's index within its batch and a feature index are packed into one 32-bit sort key.
_FEATURE_BITS = 18
_FEATURE_COUNT = 2**_FEATURE_BITS
_NO_NGRAM = np.iinfo(np.uint32).max

_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.02, 20, 121)

# Approximate number of sparse vector entries (eight bytes each) fetched per batch.
_LOT_ENTRIES = 2**21


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        max_examples: Maximum number of texts used for training and calibration. Distinct texts are
            sampled in hash order, round-robin across languages, starting with the largest language.
        l1: L1 strength. Together with ``l2`` it forms the elastic-net penalty, which drives most
            weights to zero.
    """

    max_examples: int = 4000
    epochs: int = 3
    learning_rate: float = 2.0
    l1: float = 0.05
    l2: float = 0.01


class SparseWeights(NamedTuple):
    """A CSR weight matrix with one row per feature and one column per language.

    Attributes:
        bounds: Start offset of each feature's row, followed by the end offset of the last row.
        languages: Column index of each entry.
        values: Weight of each entry.
    """

    bounds: np.ndarray
    languages: np.ndarray
    values: np.ndarray

    def entries_of(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated entry indices and the row lengths for the given features."""
        starts = self.bounds[features]
        row_lengths = self.bounds[1:][features] - starts
        shifts = np.repeat(starts + row_lengths - np.cumsum(row_lengths), row_lengths)
        return shifts + np.arange(len(shifts)), row_lengths


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    Attributes:
        idf: Inverse document frequency of each feature, or 0 if it was not seen in training.
        weights: Nonzero weights after regularization. A language has no weights for features that
            never occur in its training examples.
    """

    languages: Sequence[str]
    idf: np.ndarray
    weights: SparseWeights
    temperature: float


class _SparseVectors(NamedTuple):
    """Sparse row vectors, stored as row start offsets, feature indices and values."""

    starts: np.ndarray
    features: np.ndarray
    values: np.ndarray


# Each call returns a new iterator over the same examples, as batches of (vectors, language labels).
_BatchLoader = Callable[[], Iterator[tuple[_SparseVectors, np.ndarray]]]


def train_identifier(
    documents: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on documents with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all of these documents, while the classifier is trained
    on a bounded sample. Each sampled text is used both in full, regardless of length, and as a
    short excerpt, so the model is also calibrated for short texts. The sample is streamed in
    batches of bounded size.

    Duplicate texts within a language count once. Any number of languages is supported, and the
    model covers those present in the sample. It has no languages if the input is empty or all its
    texts or languages are null. IDs and other columns are ignored.
    """
    labelled_df = (
        documents.selectExpr(f"{TEXT} AS text", "lang")
        .filter(f"lang IS NOT NULL AND {_HAS_LETTER_EXPR}")
        .selectExpr("*", "xxhash64(text, lang) AS text_hash")
    )
    with own_scratch(documents.sparkSession):
        distinct_df = as_table(
            labelled_df.groupBy("lang", "text_hash").count(), "labelled-texts"
        )
        sample_df = as_table(
            _sample_texts(distinct_df, training.max_examples), "language-sample"
        )
        languages = sorted(
            lang for (lang,) in sample_df.select("lang").distinct().collect()
        )
        if not languages:
            return LanguageModel((), np.zeros(0), SparseWeights(*np.zeros((3, 0))), 1.0)
        idf = _inverse_document_frequencies(labelled_df, distinct_df)
        examples_df = _build_examples(labelled_df, sample_df, languages, idf)
        train_df = examples_df.filter("NOT calibrates")
        calibration_df = examples_df.filter("calibrates")
        weights = _follow_the_leader(
            _make_batch_loader(train_df), _init_weights(train_df), training
        )
        temperature = _calibrate(
            _make_batch_loader(calibration_df), weights, len(languages)
        )
    return LanguageModel(languages, idf, weights, temperature)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's most likely language from its full text.

    Returns ``doc_id, lang_pred, score``, where ``score`` is the predicted probability.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the first language in code point order. Rows are scored
    independently, without a shuffle. Empty input returns no rows. Other columns are ignored.
    """
    if not model.languages:
        return documents.selectExpr(
            "doc_id", f"'{UNDETERMINED}' AS lang_pred", "0D AS score"
        )
    # Safe to broadcast: at most one weight per feature and language in the bounded sample.
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return _predict_languages(texts, broadcast_model.value)

    prediction = map_texts(predict, TEXT, "lang string, score double").alias("best")
    predictions_df = documents.select(
        "doc_id", *columns(f"{_HAS_LETTER_EXPR} AS has_letter"), prediction
    )
    return predictions_df.selectExpr(
        "doc_id",
        f"IF(has_letter, best.lang, '{UNDETERMINED}') AS lang_pred",
        "IF(has_letter, best.score, 0D) AS score",
    )


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    margins = _compute_margins(
        _tf_idf(texts, model.idf), model.weights, len(model.languages)
    )
    probabilities = _softmax(margins / model.temperature)
    predictions = pa.array(model.languages).take(probabilities.argmax(axis=1))
    scores = pa.array(probabilities.max(axis=1))
    return pa.StructArray.from_arrays([predictions, scores], ["lang", "score"])


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams per text, returning row start offsets, feature indices and counts."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    text_offsets = np.cumsum([0, *map(len, padded)])
    joined_text = "".join([*padded, " " * _MAX_NGRAM_LENGTH]).replace("\n", " ")
    keys, counts = _count_chunk_ngrams(joined_text, text_offsets, 0)
    for chunk_start in range(_SECTION_CHARS, text_offsets[-1], _SECTION_CHARS):
        chunk_keys, chunk_counts = _count_chunk_ngrams(
            joined_text, text_offsets, chunk_start
        )
        keys, inverse_indices = np.unique(
            np.append(keys, chunk_keys), return_inverse=True
        )
        counts = np.bincount(inverse_indices, np.append(counts, chunk_counts))
    return run_starts(keys >> _FEATURE_BITS), keys % _FEATURE_COUNT, counts


def _count_chunk_ngrams(
    joined_text: str, text_offsets: np.ndarray, first: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and counts of n-grams starting in the chunk at offset ``first``."""
    size = min(_SECTION_CHARS, text_offsets[-1] - first)
    chunk = joined_text[first : first + size + _MAX_NGRAM_LENGTH]
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    chars_per_text = np.diff(text_offsets.clip(first, first + size))
    key_prefixes = np.repeat(
        np.arange(len(chars_per_text), dtype=np.uint32) << _FEATURE_BITS, chars_per_text
    )

    keys = np.empty((_MAX_NGRAM_LENGTH, size), np.uint32)
    hashes = np.ones(size, np.uint32)
    for offset, row in enumerate(keys):
        hashes = (
            (hashes ^ hashes >> 15) + code_points[offset : offset + size]
        ) * _HASH_MULTIPLIER
        np.bitwise_or(key_prefixes, hashes >> (32 - _FEATURE_BITS), out=row)
        invalid_starts = text_offsets[1:, None] - first - np.arange(1, offset + 1)
        row[invalid_starts[(invalid_starts >= 0) & (invalid_starts < size)]] = _NO_NGRAM
    unique_keys, counts = np.unique(keys, return_counts=True)
    valid_count = unique_keys.searchsorted(np.uint32(_NO_NGRAM))
    return unique_keys[:valid_count], counts[:valid_count]


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    """Return an L2-normalized TF-IDF vector for each text, using sublinear term frequencies."""
    starts, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(np.add.reduceat(values * values, starts)).clip(min=1e-12)
    row_lengths = np.diff(starts, append=len(values))
    return _SparseVectors(starts, features, values / np.repeat(norms, row_lengths))


def _compute_margins(
    vectors: _SparseVectors, weights: SparseWeights, language_count: int
) -> np.ndarray:
    """Multiply sparse vectors by sparse weights to get one margin per text and language."""
    entries, row_lengths = weights.entries_of(vectors.features)
    output_starts = np.arange(len(vectors.starts)) * language_count
    output_offsets = np.repeat(
        output_starts, np.add.reduceat(row_lengths, vectors.starts)
    )
    terms = np.repeat(vectors.values, row_lengths) * weights.values[entries]
    sums = np.bincount(
        output_offsets + weights.languages[entries],
        terms,
        len(output_starts) * language_count,
    )
    return sums.reshape(-1, language_count).astype(np.float64)


def _inverse_document_frequencies(
    labelled_df: DataFrame, distinct_df: DataFrame
) -> np.ndarray:
    """Compute the smoothed IDF of each feature over the distinct labelled texts.

    Duplicates are weighted by ``1 / count``, which avoids shuffling the texts to deduplicate them.
    """

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_FEATURE_COUNT)
        for batch in slice_text_batches(batches, "text"):
            starts, features, _ = _count_ngrams(batch["text"])
            row_lengths = np.diff(starts, append=len(features))
            np.add.at(
                doc_freqs, features, np.repeat(batch["share"].to_numpy(), row_lengths)
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    with_counts_df = lookup_join(
        labelled_df, distinct_df.filter("count > 1").drop("lang"), ["text_hash"]
    )
    weighted_df = with_counts_df.selectExpr("text", "1 / coalesce(count, 1) AS share")
    partial_counts_df = weighted_df.mapInArrow(
        count_doc_freqs, "feature bigint, holders double"
    )
    totals = partial_counts_df.groupBy("feature").sum("holders").toArrow()
    features, doc_freqs = (column.to_numpy() for column in totals.columns)
    idf = np.zeros(_FEATURE_COUNT, np.float32)
    idf[features] = 1 + np.log((1 + distinct_df.count()) / (1 + np.rint(doc_freqs)))
    return idf


def _sample_texts(distinct_df: DataFrame, max_examples: int) -> DataFrame:
    """Sample texts round-robin across languages, returning ``lang, text_hash, calibrates``.

    Every fifth text of each language is held out for calibration.
    """
    lang_counts_df = distinct_df.groupBy("lang").agg(*columns("count(*) AS size"))
    # Hashes are uniform, so this keeps far more of a language's lowest hashes than can be sampled.
    prefilter_expr = f"(text_hash / pow(2, 64) + 0.5) * size < {2 * max_examples + 100}"
    rank_expr = "row_number() OVER (PARTITION BY lang ORDER BY text_hash) AS turn"
    ranked_df = (
        lookup_join(distinct_df, lang_counts_df, ["lang"], "inner")
        .filter(prefilter_expr)
        .selectExpr("*", rank_expr)
    )
    sample_df = ranked_df.orderBy("turn", desc("size"), "lang").limit(max_examples)
    return sample_df.selectExpr(
        "lang", "text_hash", f"turn % {_CALIBRATION_STRIDE} = 0 AS calibrates"
    )


def _build_examples(
    labelled_df: DataFrame,
    sample_df: DataFrame,
    languages: Sequence[str],
    idf: np.ndarray,
) -> DataFrame:
    """Build a feature ``vector`` and ``language`` label for each sampled text and its excerpt.

    Examples are partitioned into batches (``lot``) by a pseudorandom hash (``draw``).
    """

    def vectorise(texts: pa.Array) -> pa.Array:
        starts, features, values = _tf_idf(texts, idf)
        offsets = np.append(starts, len(values)).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, array)
            for array in (features.view("i4"), values)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["features", "values"])

    matched_df = labelled_df.join(broadcast(sample_df), ["lang", "text_hash"])
    excerpt_expr = "substring(text, int(length(text) DIV 2), 8 + pmod(hash(text), 56))"
    augmented_df = first_per_key(matched_df, "text_hash", "text_hash").selectExpr(
        f"array_position(array({', '.join(map(literal, languages))}), lang) - 1 AS language",
        "calibrates",
        f"stack(2, xxhash64(text_hash), text, xxhash64(~text_hash), {excerpt_expr}) AS (draw, text)",
    )
    vector = map_texts(vectorise, "text", "features array<int>, values array<float>")
    vectors_df = as_table(
        augmented_df.withColumn("vector", vector).drop("text"), "language-vectors"
    )
    batch_count = (
        vectors_df.selectExpr("sum(size(vector.features))").first()[0] // _LOT_ENTRIES
        + 1
    )
    batched_df = vectors_df.selectExpr(
        "*", f"pmod(draw, {batch_count}) AS lot"
    ).repartition("lot")
    return as_table(batched_df, "language-lots", partition_by="lot")


def _make_batch_loader(examples_df: DataFrame) -> _BatchLoader:
    def fetch_batch(batch_id: int) -> tuple[_SparseVectors, np.ndarray]:
        rows = examples_df.filter(f"lot = {batch_id}").toArrow().sort_by("draw")
        features, values = rows["vector"].combine_chunks().flatten()
        arrays = features.offsets[:-1], features.values, values.values
        return (
            _SparseVectors(*(array.to_numpy() for array in arrays)),
            rows["language"].to_numpy(),
        )

    batch_ids = sorted(
        batch_id for (batch_id,) in examples_df.select("lot").distinct().collect()
    )
    return partial(map, fetch_batch, batch_ids)


def _init_weights(examples_df: DataFrame) -> SparseWeights:
    """Create a zero weight for each (feature, language) pair that occurs in the examples."""
    pairs_df = examples_df.selectExpr(
        "explode(vector.features) AS feature", "int(language)"
    ).distinct()
    table = pairs_df.toArrow().sort_by(
        [("feature", "ascending"), ("language", "ascending")]
    )
    bounds = np.searchsorted(table["feature"].to_numpy(), np.arange(_FEATURE_COUNT + 1))
    zeros = np.zeros(len(table), np.float32)
    return SparseWeights(bounds.astype(np.int32), table["language"].to_numpy(), zeros)


def _follow_the_leader(
    lots: _BatchLoader, possible: SparseWeights, training: TrainingConfig
) -> SparseWeights:
    """Fit the candidate weights in ``possible`` with FTRL-Proximal and return the nonzero ones."""
    linear_terms, grad_sq_sums = np.zeros((2, len(possible.values)), np.float32)
    language_count = possible.languages.max() + 1

    def compute_weights(linear: np.ndarray, sq_sum: np.ndarray) -> np.ndarray:
        quadratic = (0.1 + np.sqrt(sq_sum)) / training.learning_rate + training.l2
        return (np.clip(linear, -training.l1, training.l1) - linear) / quadratic

    def train_step(features: np.ndarray, values: np.ndarray, label: int) -> None:
        entries, row_lengths = possible.entries_of(features)
        languages = possible.languages[entries]
        inputs = np.repeat(values, row_lengths)
        linear = linear_terms[entries]
        sq_sum = grad_sq_sums[entries]
        weights = compute_weights(linear, sq_sum)
        errors = _softmax(np.bincount(languages, weights * inputs, language_count))
        errors[label] -= 1
        gradient = inputs * errors.astype(np.float32)[languages]
        new_sq_sum = sq_sum + gradient * gradient
        sigma = (np.sqrt(new_sq_sum) - np.sqrt(sq_sum)) / training.learning_rate
        linear_terms[entries], grad_sq_sums[entries] = (
            linear + gradient - sigma * weights,
            new_sq_sum,
        )

    for _ in range(training.epochs):
        for (starts, features, values), labels in lots():
            for (start, end), label in zip(pairwise([*starts, len(features)]), labels):
                train_step(features[start:end], values[start:end], label)
    weights = compute_weights(linear_terms, grad_sq_sums)
    nonzero_indices = np.flatnonzero(weights)
    bounds = np.searchsorted(nonzero_indices, possible.bounds).astype(np.int32)
    return SparseWeights(
        bounds, possible.languages[nonzero_indices], weights[nonzero_indices]
    )


def _calibrate(
    lots: _BatchLoader, weights: SparseWeights, language_count: int
) -> float:
    """Return the temperature that minimizes cross-entropy on the held-out examples.

    Label smoothing spreads one pseudo-error across the examples, so a perfectly classified sample
    does not make the model overconfident.
    """
    label_loss = np.zeros(len(_TEMPERATURES))
    uniform_loss = np.zeros(len(_TEMPERATURES))
    count = 0
    for vectors, labels in lots():
        margins = _compute_margins(vectors, weights, language_count)
        count = count + len(labels)
        for i, temperature in enumerate(_TEMPERATURES):
            neg_log_probs = -np.log(_softmax(margins / temperature).clip(min=1e-300))
            label_loss[i] += neg_log_probs[np.arange(len(labels)), labels].sum()
            uniform_loss[i] += neg_log_probs.mean(axis=1).sum()
    return (
        float(_TEMPERATURES[np.argmin(count * label_loss + uniform_loss)])
        if count
        else 1.0
    )


def _softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=-1, keepdims=True)
