"""Queries that score clients."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from warmtrail.functions.scores import dense_slots, parse_line_heat, parse_line_key
from warmtrail.operators import entities, events, scoring
from warmtrail.operators.contacts import score_contacts
from warmtrail.operators.dictionary import load_dictionary
from warmtrail.operators.scorers import FADING_SCORER, FadingParameters
from warmtrail.parameters import ScoreParameters
from warmtrail.plans import hits as hit_jobs
from warmtrail.plans import nightly, rescoring
from warmtrail.plans import scoring as jobs
from warmtrail.plans.output import JobOutput
from warmtrail.queries.settings import PARAMETERS, Site, to_score_lines

EVENT_PARAMETERS = ScoreParameters(as_of=date(2024, 1, 31))
FADING_PARAMETERS = FadingParameters(PARAMETERS.as_of, horizon=30)

_CLIENT_ID = f"{parse_line_key('line')} AS client_id"
_HEAT = f"{parse_line_heat('line')} AS heat"


def score_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the store with the main dictionary files; return scored and quarantined clients."""
    site = Site(spark, data_dir)
    output = jobs.score_store(
        spark,
        site.store_path,
        site.dictionary_folder(),
        site.scratch("scores"),
        PARAMETERS,
    )
    return _every_client(output)


def ingest_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job; return each client's score and the append status of its new visits."""
    site = Site(spark, data_dir)
    inputs = nightly.NightlyInputs(
        store=site.store_path,
        records=site.path("client_records"),
        hits=site.path("page_hits"),
        dictionary=site.dictionary_folder(),
    )
    run = nightly.ingest_and_score(spark, inputs, site.scratch("nightly"), PARAMETERS)
    appended = run.hits.table("histories").withColumnRenamed("status", "append_status")
    clients = _every_client(run.scores).join(appended, "client_id", "left")
    return clients.select(
        "client_id", "append_status", "added_visits", "status", "heat", "line"
    )


def rebuild_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dictionary, score the store with it, and read back the written score lines."""
    site = Site(spark, data_dir)
    output = jobs.rebuild_and_score(
        spark, site.store_path, site.scratch("rebuild"), PARAMETERS
    )
    return output.lines().selectExpr(_CLIENT_ID, _HEAT, "line")


def score_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the store for each valid advertiser, using its dictionary and scoring parameters."""
    site = Site(spark, data_dir)
    dictionaries = load_dictionary(site.dictionary_lines(), per=["dictionary"])
    output = jobs.score_advertisers(
        spark,
        site.store_path,
        site.advertisers(),
        dictionaries,
        site.scratch("advertisers"),
    )
    scores_with_lines = scoring.with_line(output.table("scores"), "category_count")
    return scores_with_lines.select("advertiser", "client_id", "status", "heat", "line")


def score_with_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score clients on the union of their stored visits and partner visits."""
    site = Site(spark, data_dir)
    output = jobs.score_store_with_partner(
        spark,
        site.store_path,
        site.partner_rows(),
        site.dictionary(),
        site.scratch("partner-scores"),
        PARAMETERS,
    )
    return to_score_lines(
        output.table("scores"), "client_id", "partner_visits", "status"
    )


def rescore_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pending records, rescore only affected clients, and return scores with change types."""
    site = Site(spark, data_dir)
    table_path = site.scratch("score-table")
    output_path = site.scratch("rescore")
    batch = rescoring.write_and_rescore(
        site.records(),
        site.working_store(),
        site.dictionary(),
        table_path,
        output_path,
        PARAMETERS,
    ).report["score_batch"]
    scores = rescoring.get_scores_with_change(
        rescoring.score_table(spark, table_path), batch
    )
    return to_score_lines(scores, "client_id", "change", "status")


def score_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense score vector per typed client record, or null if it cannot be scored."""
    site = Site(spark, data_dir)
    keys = ("record_id", "client_id")
    scores = scoring.score_records(site.records(), site.dictionary(), PARAMETERS, keys)
    return scoring.with_vector(scores, PARAMETERS.category_count).select(
        *keys, "features"
    )


def score_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score clients directly from page hits; return one row for heat and one per non-zero slot."""
    site = Site(spark, data_dir)
    output = hit_jobs.score_hit_log(
        site.hits(), site.dictionary(), site.scratch("hit-scores"), PARAMETERS
    )
    return scoring.unpivot_vectors(output.table("vectors"))


def score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the users in the generic event log."""
    scores = events.score_events(Site(spark, data_dir).events(), EVENT_PARAMETERS)
    return to_score_lines(scores, "client_id")


def custom_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the store with a custom scorer that applies a 30-day linear time decay."""
    site = Site(spark, data_dir)
    vectors = FADING_SCORER.score(
        site.latest_cells(), site.dictionary(), FADING_PARAMETERS
    )
    return scoring.unpivot_vectors(vectors)


def score_any_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the time-decay scorer to typed records, partner clients and clients in the hit log."""
    site = Site(spark, data_dir)
    dictionary = site.dictionary()
    sources = {
        "records": entities.from_records(site.records(), id_column="record_id"),
        "partner": entities.from_histories(site.partner_rows()),
        "hits": entities.from_hits(site.hits()),
    }

    def score_and_unpivot(source_name: str) -> DataFrame:
        vectors = FADING_SCORER.score_source(
            sources[source_name], dictionary, FADING_PARAMETERS
        )
        slots = scoring.unpivot_vectors(vectors)
        return slots.selectExpr(
            f"'{source_name}' AS source", "client_id AS entity_id", "slot", "value"
        )

    return reduce(DataFrame.unionByName, map(score_and_unpivot, sources))


def contact_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time client score for each campaign contact, as of its send date."""
    site = Site(spark, data_dir)
    scores = score_contacts(
        site.contacts(), site.clients(), site.dictionary(), PARAMETERS
    )
    return scoring.unpivot_scores(scores, "contact_id")


def category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's total view frequency per dictionary category."""
    site = Site(spark, data_dir)
    output = jobs.profile_store(
        spark, site.store_path, site.dictionary(), site.scratch("profiles")
    )
    return output.table("profiles")


def dense_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored client's category totals as a dense array of 100 slots."""
    slots_expr = dense_slots("totals", PARAMETERS.category_count)
    return (
        Site(spark, data_dir).scores().selectExpr("client_id", f"{slots_expr} AS slots")
    )


def score_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feature vector per scored client in the store: heat, then the 100 slots."""
    vectors = scoring.with_vector(
        Site(spark, data_dir).scores(), PARAMETERS.category_count
    )
    return vectors.select("client_id", "features")


def score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted score line for each scored client without writing any files."""
    return to_score_lines(Site(spark, data_dir).scores(), "client_id")


def score_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients that can be scored with the main dictionary."""
    return Site(spark, data_dir).scores().selectExpr("count(*) AS scored_clients")


def _every_client(output: JobOutput) -> DataFrame:
    """Union a job's scored and quarantined clients as ``client_id, status, heat, line``."""
    scored = output.lines().selectExpr(_CLIENT_ID, "'scored' AS status", _HEAT, "line")
    quarantined = output.quarantined("clients").selectExpr(
        "client_id", "reason AS status"
    )
    return scored.unionByName(quarantined, allowMissingColumns=True)
