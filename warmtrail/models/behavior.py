"""Detect fictitious accounts, bots and faulty trackers from content-agnostic browsing behaviour."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from warmtrail.functions.scores import HEAT_EXPR, range_counts
from warmtrail.functions.sql import Sql, columns, literal
from warmtrail.models.classifier import fit_classifier, with_probability
from warmtrail.operators.activity import label_activity, unpack_activity
from warmtrail.operators.ordering import with_global_row_number
from warmtrail.operators.scoring import score_status
from warmtrail.parameters import ScoreParameters
from warmtrail.sources.scratch import cached, checkpoint

_FICTIVE_FEATURES = (
    "(verified_visits + 1) / (visit_count + 2)",
    "log1p(verified_visits)",
    "log1p(visit_count - verified_visits)",
    "log1p(cookie_count)",
    "log1p(day_count)",
    "log1p(view_count)",
    "ln(heat)",
)
_FICTIVE_PENALTY = 0.01

# Log-scaled anomaly signals. Higher values are more anomalous.
SIGNALS = {
    "many_visits": "log1p(visit_count)",
    "many_visits_per_day": "log1p(visit_count / greatest(day_count, 1))",
    "many_views_per_visit": "log1p(view_count / greatest(visit_count, 1))",
    "many_cookies": "log1p(cookie_count)",
    "repeated_pages": "log1p(view_count / greatest(page_count, 1))",
    # Take the log twice, or one overflowed counter would outrank a bot that trips every signal.
    "huge_frequency": "log1p(log1p(largest_freq))",
    "impossible_values": "log1p(impossible_values)",
    "empty_visits": "log1p(empty_visits)",
    # Use a ratio, since any heavy user views a few pages that are missing from the dictionary.
    "unmapped_pages": "log1p(10 * unmapped_views / (view_count + 10))",
}

# Floor on the spread, which would otherwise be zero for signals that are zero for most clients.
_MIN_SPREAD = 0.25

# The z-score of the 95th percentile of a normal distribution.
_Z_SCORE_P95 = 1.645


def compute_client_behavior(
    clients: DataFrame, dictionary: DataFrame, parameters: ScoreParameters
) -> DataFrame:
    """Aggregate counts per parseable client, with its ``is_fictive`` flag and scoring ``status``.

    Each set collected for a distinct count is bounded by the contents of a single input cell.
    """
    invalid_date_count = "count_if(opens_visit AND visit_date IS NULL)"
    return (
        label_activity(unpack_activity(clients), dictionary)
        .selectExpr("*", *parameters.as_columns())
        .groupBy("client_id", "is_fictive")
        .agg(
            *columns(
                f"{score_status('min(fault)')} AS status",
                "count_if(opens_visit) AS visit_count",
                "count_if(opens_visit AND is_verified) AS verified_visits",
                "count_if(opens_visit AND page IS NULL) AS empty_visits",
                "size(collect_set(IF(opens_visit, cookie, NULL))) AS cookie_count",
                "size(collect_set(IF(opens_visit, visit_date, NULL))) AS day_count",
                "count(page) AS view_count",
                "size(collect_set(page)) AS page_count",
                "count(page) - count(category) AS unmapped_views",
                "coalesce(max(abs(bigint(freq))), 0) AS largest_freq",
                f"count_if(freq <= 0) + {invalid_date_count} AS impossible_values",
                *range_counts("int(opens_visit)"),
            )
        )
        .selectExpr("*", f"{HEAT_EXPR} AS heat")
    )


def predict_fictive(behavior: DataFrame, folds: int = 3) -> DataFrame:
    """Predict whether each scored client is fictitious, as ``client_id, label, probability``.

    Predictions are out-of-fold: clients are split into ``folds``, and each fold is scored by a model
    trained on the others. A mislabelled account's label therefore cannot leak into its prediction.
    """
    examples = checkpoint(
        behavior.filter("status = 'scored'").selectExpr(
            "client_id",
            "is_fictive AS label",
            f"pmod(xxhash64(client_id), {folds}) AS fold",
            f"array({', '.join(_FICTIVE_FEATURES)}) AS inputs",
        )
    )

    @inheritable_thread_target(behavior.sparkSession)
    def predict_fold(fold: int) -> DataFrame:
        training = examples.filter(f"fold != {fold}")
        model = fit_classifier(training, len(_FICTIVE_FEATURES), _FICTIVE_PENALTY)
        return with_probability(examples.filter(f"fold = {fold}").drop("fold"), model)

    with ThreadPoolExecutor(max_workers=folds) as pool:
        return reduce(DataFrame.union, pool.map(predict_fold, range(folds)))


def rank_anomalies(behavior: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Rank all clients by descending anomaly score.

    Each of the :data:`SIGNALS` is converted to a one-sided z-score above its median, using
    percentiles for robustness to outliers. ``anomaly_score`` is the L2 norm of the z-scores,
    ``main_signal`` names the largest, and ``is_suspect`` flags scores of at least ``threshold``.
    """
    signals = behavior.selectExpr(
        "client_id",
        "visit_count",
        "view_count",
        *(f"{expr} AS {name}" for name, expr in SIGNALS.items()),
    )
    with cached(signals):
        percentiles = (
            f"percentile_approx({name}, array(0.5, 0.95))" for name in SIGNALS
        )
        baselines = [
            stats or (0.0, 0.0) for stats in signals.selectExpr(*percentiles).first()
        ]
        z_scores = signals.selectExpr(
            f"* EXCEPT ({', '.join(SIGNALS)})",
            *(
                f"{_deviations_above_median(name, *stats)} AS {name}"
                for name, stats in zip(SIGNALS, baselines)
            ),
        )
        signal_structs = ", ".join(
            f"struct({name} AS excess, '{name}' AS name)" for name in SIGNALS
        )
        scored = z_scores.selectExpr(
            "client_id",
            f"sqrt({' + '.join(f'{name} * {name}' for name in SIGNALS)}) AS anomaly_score",
            f"greatest({signal_structs}).name AS main_signal",
            "visit_count",
            "view_count",
        )
        ranked, _ = with_global_row_number(scored, desc("anomaly_score"), "client_id")
    return ranked.selectExpr(
        "client_id",
        "place",
        "anomaly_score",
        f"anomaly_score >= {literal(threshold)} AS is_suspect",
        "IF(anomaly_score > 0, main_signal, NULL) AS main_signal",
        "visit_count",
        "view_count",
    )


def _deviations_above_median(signal: Sql, median: float, p95: float) -> Sql:
    spread = max((p95 - median) / _Z_SCORE_P95, _MIN_SPREAD)
    return f"greatest({signal} - {literal(median)}, 0D) / {literal(spread)}"
