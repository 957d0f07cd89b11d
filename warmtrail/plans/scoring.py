"""Jobs that score clients and validate score files."""

from dataclasses import asdict
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from warmtrail.formats import PARTNER_VISITS
from warmtrail.functions.scores import format_vector_line
from warmtrail.operators import scoring
from warmtrail.operators.advertisers import (
    AdvertiserConfig,
    validate_advertisers,
    score_for_advertisers,
)
from warmtrail.operators.dictionary import find_invalid_lines, load_dictionary
from warmtrail.operators.packed import validate_packed
from warmtrail.operators.score_files import parse_score_lines
from warmtrail.operators.scorers import Parameters, Scorer
from warmtrail.operators.sizing import sized_shuffles, estimate_total_bytes
from warmtrail.parameters import CATEGORY_COUNT, DEFAULT_SIZES, ScoreParameters
from warmtrail.plans.dictionary import build_dictionary
from warmtrail.plans.output import (
    LINES,
    JobOutput,
    register_run_arguments,
    get_published_output,
    new_output,
)
from warmtrail.sources import files
from warmtrail.sources.scratch import cached
from warmtrail.sources.store import read_latest, estimate_text_bytes
from warmtrail.sources.text import read_lines, read_ordered_lines


def score_store(
    spark: SparkSession,
    store_path: str,
    dictionary_path: str,
    output_path: str,
    parameters: ScoreParameters,
    strict: bool = False,
) -> JobOutput:
    """Score every stored client against a dictionary loaded from text files.

    Writes the score ``lines`` and the sparse ``scores`` table used by the audience reports.
    Invalid ``dictionary_lines`` and unscored ``clients`` are quarantined with a reason. With
    ``strict``, any such record fails the job with an error that identifies it.
    """
    cells = read_latest(spark, store_path)
    dictionary_lines = read_ordered_lines(spark, dictionary_path)
    dictionary = load_dictionary(dictionary_lines)
    shuffle_sizing = sized_shuffles(spark, estimate_text_bytes(spark, store_path))
    with new_output(spark, output_path, strict) as output, shuffle_sizing, cached(
        dictionary
    ):
        output.quarantine("dictionary_lines", find_invalid_lines(dictionary_lines))
        output.report["dictionary_pages"] = dictionary.count()
        scores = scoring.score_cells(cells, dictionary, parameters)
        _write_scores(output, scores, parameters.category_count)
    return output


def score_store_with_partner(
    spark: SparkSession,
    store_path: str,
    partner_rows: DataFrame,
    dictionary: DataFrame,
    output_path: str,
    parameters: ScoreParameters,
    strict: bool = False,
) -> JobOutput:
    """Score clients as in :func:`score_store`, combining stored visits with partner visits.

    Also quarantines ``partner_rows`` with a null client ID or a malformed history.
    """
    cells = read_latest(spark, store_path)
    validated = validate_packed(partner_rows, "history", PARTNER_VISITS).selectExpr(
        "* EXCEPT (reason)", "IF(client_id IS NULL, 'null_client_id', reason) AS reason"
    )
    shuffle_sizing = sized_shuffles(
        spark,
        estimate_text_bytes(spark, store_path) + estimate_total_bytes(partner_rows),
    )
    with new_output(spark, output_path, strict) as output, shuffle_sizing:
        output.quarantine("partner_rows", validated.filter("reason IS NOT NULL"))
        valid_rows = validated.filter("reason IS NULL")
        scores = scoring.score_with_partner(cells, valid_rows, dictionary, parameters)
        _write_scores(output, scores, parameters.category_count)
    return output


def score_advertisers(
    spark: SparkSession,
    store_path: str,
    advertisers: DataFrame,
    dictionaries: DataFrame,
    output_path: str,
) -> JobOutput:
    """Score the store for every advertiser with a valid configuration.

    Writes one ``lines/advertiser=<name>/`` partition per advertiser and a combined ``scores``
    table. Reports rejected advertisers with a reason, and scored client counts for the rest.
    """
    cells = read_latest(spark, store_path)
    with new_output(spark, output_path) as output, cached(dictionaries):
        configs, output.report["refused_advertisers"] = _read_advertiser_configs(
            advertisers, dictionaries
        )
        with sized_shuffles(
            spark, estimate_text_bytes(spark, store_path), fan_out=len(configs)
        ):
            scores = score_for_advertisers(cells, dictionaries, configs)
            scored = _write_scores(output, scores, "category_count", "advertiser")
        counts = dict(scored.groupBy("advertiser").count().collect())
        for name in configs.keys() - counts.keys():
            files.make_folder(
                spark, output.folder(f"{LINES}/advertiser={quote(name, safe='')}")
            )
        output.report["scored_per_advertiser"] = {
            name: counts.get(name, 0) for name in configs
        }
    return output


def score_with_rule(
    spark: SparkSession,
    store_path: str,
    dictionary: DataFrame,
    output_path: str,
    scorer: Scorer[Parameters],
    parameters: Parameters,
) -> JobOutput:
    """Score the store with the given :class:`Scorer` and write ``vectors`` and ``lines``."""
    vectors = scorer.score(read_latest(spark, store_path), dictionary, parameters)
    shuffle_sizing = sized_shuffles(spark, estimate_text_bytes(spark, store_path))
    with new_output(spark, output_path) as output, shuffle_sizing:
        written = output.write_table("vectors", vectors)
        output.write_lines(
            written.selectExpr(f"{format_vector_line('client_id', 'features')} AS line")
        )
        output.report["scored_clients"] = written.count()
    return output


def profile_store(
    spark: SparkSession,
    store_path: str,
    dictionary: DataFrame,
    output_path: str,
    strict: bool = False,
) -> JobOutput:
    """Write each client's total view frequency per dictionary category to ``profiles``.

    Quarantines ``clients`` that are unreadable or viewed an unmapped page.
    """
    cells = read_latest(spark, store_path)
    profiles = scoring.build_category_profiles(cells, dictionary)
    shuffle_sizing = sized_shuffles(spark, estimate_text_bytes(spark, store_path))
    with new_output(spark, output_path, strict) as output, shuffle_sizing, cached(
        profiles
    ):
        output.quarantine(
            "clients", profiles.filter("reason IS NOT NULL").drop("profile")
        )
        rows = profiles.filter("reason IS NULL").selectExpr(
            "client_id", "inline(profile)"
        )
        output.report["profile_rows"] = output.write_table("profiles", rows).count()
    return output


def check_score_files(
    spark: SparkSession,
    lines_path: str,
    output_path: str,
    category_count: int = CATEGORY_COUNT,
    strict: bool = False,
) -> JobOutput:
    """Count the lines in a directory of score files and quarantine malformed ``score_lines``."""
    lines = read_lines(spark, lines_path)
    with new_output(spark, output_path, strict) as output:
        malformed = parse_score_lines(lines, category_count).filter("NOT is_good")
        output.quarantine(
            "score_lines", malformed.selectExpr("line", "'malformed' AS reason")
        )
        output.report["lines_read"] = lines.count()
    return output


def rebuild_and_score(
    spark: SparkSession, store_path: str, output_path: str, parameters: ScoreParameters
) -> JobOutput:
    """Build the dictionary, score the store with it, and validate the written score files.

    The stages publish ``dictionary``, ``scores`` and ``readback`` under ``output_path``. Call
    again to resume an interrupted run; completed stages are skipped. Returns the output of the
    scoring stage, with the metrics of all three stages in its report.

    Raises:
        FileExistsError: ``output_path`` contains a run with a different store or parameters.
    """
    register_run_arguments(
        spark, output_path, {"store": store_path, **asdict(parameters)}
    )
    dictionary_path, scores_path, readback_path = (
        f"{output_path}/{stage}" for stage in ("dictionary", "scores", "readback")
    )
    dictionary_output = get_published_output(
        spark, dictionary_path
    ) or build_dictionary(spark, store_path, dictionary_path)
    scores_output = get_published_output(spark, scores_path) or score_store(
        spark, store_path, dictionary_output.folder(LINES), scores_path, parameters
    )
    readback_output = get_published_output(spark, readback_path) or check_score_files(
        spark,
        scores_output.folder(LINES),
        readback_path,
        parameters.category_count,
        strict=True,
    )
    scores_output.report = (
        dictionary_output.report | scores_output.report | readback_output.report
    )
    return scores_output


def _write_scores(
    output: JobOutput, scores: DataFrame, category_count: str | int, *partition_by: str
) -> DataFrame:
    """Write sparse scores once, reuse them for quarantine and lines, and return scored clients."""
    written = output.write_table("scores", scores)
    output.quarantine("clients", scoring.filter_unscored(written))
    scored = scoring.filter_scored(written)
    output.write_lines(scoring.with_line(scored, category_count), partition_by)
    output.report["scored_clients"] = scored.count()
    return scored


def _read_advertiser_configs(
    advertisers: DataFrame, dictionaries: DataFrame
) -> tuple[dict[str, AdvertiserConfig], dict[str, str]]:
    """Collect valid job configs and rejection reasons to the driver, keyed by advertiser."""
    configs, rejection_reasons = {}, {}
    for row in validate_advertisers(advertisers, dictionaries).collect():
        if row.reason:
            rejection_reasons[row.advertiser] = row.reason
        else:
            sizes = {name: row[name] for name in DEFAULT_SIZES}
            configs[row.advertiser] = AdvertiserConfig(
                row.dictionary, ScoreParameters(row.as_of, **sizes)
            )
    return configs, rejection_reasons
