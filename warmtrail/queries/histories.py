"""Queries on the visits and views in client histories."""

from pyspark.sql import DataFrame, SparkSession

from warmtrail.formats import PARTNER_VISITS, STORED_VIEWS, STORED_VISITS
from warmtrail.operators import clients, faults, heat
from warmtrail.operators.packed import encode_column
from warmtrail.plans.exchange import import_histories
from warmtrail.queries.settings import PARAMETERS, Site

_STATUS = "coalesce(reason, 'ok') AS status"


def decode_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored visit into its position and four fields, leaving the views encoded."""
    visits = Site(spark, data_dir).visits()
    return visits.selectExpr(
        "client_id", "visit_pos", "cookie", "date AS date_text", "is_verified", "views"
    )


def decode_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored view into its positions and three fields."""
    views = Site(spark, data_dir).views()
    return views.select(
        "client_id", "visit_pos", "view_pos", "page", "category_id", "freq"
    )


def encode_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the views of each visit in the pending records using the storage format."""
    visits = clients.flatten_visits(Site(spark, data_dir).records())
    encoded = encode_column(visits, "views", STORED_VIEWS, "packed")
    return encoded.selectExpr("record_id", "visit_pos", _STATUS, "packed")


def encode_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the history of each pending record using the storage format."""
    encoded = encode_column(
        Site(spark, data_dir).records(), "visits", STORED_VISITS, "history"
    )
    return encoded.selectExpr("record_id", _STATUS, "history")


def custom_layout_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import histories in the partner's format and return their views."""
    site = Site(spark, data_dir)
    output = import_histories(
        site.partner_rows(), PARTNER_VISITS, site.scratch("partner")
    )
    views = clients.flatten_views(output.table("records")).withColumnRenamed(
        "date", "date_text"
    )
    return views.select(
        "row_id",
        "visit_pos",
        "view_pos",
        "client_id",
        "date_text",
        "cookie",
        "page",
        "freq",
    )


def custom_layout_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the pending records in the partner's format, with a reason for each failure."""
    encoded = encode_column(
        Site(spark, data_dir).records(), "visits", PARTNER_VISITS, "history"
    )
    return encoded.selectExpr("record_id", "client_id", _STATUS, "history")


def flatten_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the pending records to one row per view, with visit and view positions."""
    return clients.flatten_views(Site(spark, data_dir).records()).selectExpr(
        "record_id",
        "visit_pos",
        "view_pos",
        "client_id",
        "cookie",
        "date AS date_text",
        "is_verified",
        "page",
        "category_id",
        "freq",
    )


def history_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all invalid visits and views in the current histories."""
    return faults.find_history_errors(
        clients.stored_histories(Site(spark, data_dir).latest_cells())
    )


def visit_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored visit's age in days on the as-of date, or null for an invalid date."""
    visits_with_age = heat.with_age(Site(spark, data_dir).visits(), PARAMETERS.as_of)
    return visits_with_age.select("client_id", "visit_pos", "visit_date", "age")


def recent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored visits within a 30-day lookback window."""
    return heat.filter_recent_visits(
        Site(spark, data_dir).visits(), PARAMETERS.as_of, 30
    ).selectExpr(
        "client_id",
        "visit_pos",
        "cookie",
        "visit_date",
        "is_verified",
        "age",
        f"size({STORED_VIEWS.split_records('views')}) AS view_count",
    )


def recency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's visits in the three lookback windows."""
    return client_heat(spark, data_dir).drop("heat")


def client_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's visit counts in the three lookback windows and the resulting heat."""
    return heat.compute_client_heat(Site(spark, data_dir).clients(), PARAMETERS)


def heat_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's daily heat for the last 30 days, keeping values above 1."""
    return heat.backtest_heat(Site(spark, data_dir).clients(), PARAMETERS, days=30)
