"""Update each client's heat score as hits arrive and the as-of date advances.

Time is divided into *periods* as long as the longest lookback window, so the heat on any as-of date
depends only on that date's period and the previous one. The streaming state holds a client's daily
visit counts for both periods, in one fixed-size entry per client and period.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from warmtrail.functions.scores import HEAT_EXPR, RANGES, is_recent
from warmtrail.functions.sql import Sql, columns, literal
from warmtrail.operators.hits import VISIT_KEY, visit_hits
from warmtrail.parameters import ScoreParameters
from warmtrail.sources.scratch import cached
from warmtrail.sources.tables import KeyedTable
from warmtrail.streaming.runner import StreamOptions, deduplicate_stream, start

_PERIOD_DAYS = 30
_KEY = ["period", "client_id"]
_HEAT_SCHEMA = (
    "period int, client_id string, last_visit date, daily_visits map<date, bigint>, as_of date,"
    " day_visits bigint, week_visits bigint, month_visits bigint, heat double"
)


def stream_heat(
    hits: DataFrame, output_path: str, options: StreamOptions | None = None
) -> StreamingQuery:
    """Maintain a heat table as of the latest visit date; read it with :func:`read_current_heat`.

    A batch updates the clients with new visits using only their state, so its cost scales with the
    batch size. Only a batch that advances the as-of date scans the table, to rescore recently
    active clients. Visits are pre-aggregated before the shuffle by client, so a client may have any
    number of them.
    """
    table = _heat_table(hits.sparkSession, output_path)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # This action evaluates the batch, which commits its state even on a replay.
            latest_date = batch_df.selectExpr("max(last_visit)").first()[0]
            if latest_date is not None and not table.has_batch(batch_id):
                table.upsert(
                    _compute_heat_updates(table, batch_df, latest_date), batch_id
                )

    visits = deduplicate_stream(visit_hits(hits).select(*VISIT_KEY), VISIT_KEY)
    return start(
        _aggregate_daily_visits(visits),
        handle_batch,
        output_path,
        options,
        [table.compact],
    )


def read_current_heat(spark: SparkSession, output_path: str) -> DataFrame:
    """Read every client's visit counts and heat as of the latest date."""
    table = _heat_table(spark, output_path)
    as_of = literal(_get_latest_as_of(table) or date.min)
    scores = (
        table.read()
        .filter(f"period = {_period_index(as_of)}")
        .select("client_id", *RANGES, "heat")
    )
    all_clients = table.history().select("client_id").distinct()
    return all_clients.join(scores, "client_id", "left").selectExpr(
        "client_id",
        f"{as_of} AS as_of",
        *(f"coalesce({count_col}, 0) AS {count_col}" for count_col in RANGES),
        "coalesce(heat, 1) AS heat",
    )


def _heat_table(spark: SparkSession, output_path: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_path}/heat", _HEAT_SCHEMA, _KEY, partition_by=["period"]
    )


def _get_latest_as_of(table: KeyedTable) -> date | None:
    """Return the as-of date of the last batch, if any. Written batches are never empty."""
    row = (
        table.history()
        .filter(f"batch = {table.next_batch() - 1}")
        .select("as_of")
        .first()
    )
    return row.as_of if row else None


def _period_index(date_expr: Sql) -> Sql:
    return f"int(floor(unix_date({date_expr}) / {_PERIOD_DAYS}))"


def _aggregate_daily_visits(visits: DataFrame) -> DataFrame:
    """Aggregate ``daily_visits`` and ``last_visit`` per client over each period and the one before."""
    period = _period_index("visit_date")
    first_day = f"(period - 1) * {_PERIOD_DAYS}"
    count_exprs = ", ".join(f"count_if(day = {day})" for day in range(2 * _PERIOD_DAYS))
    dates_expr = (
        f"transform(counts, (count, day) -> date_from_unix_date({first_day} + day))"
    )
    counts_by_date = (
        f"map_filter(map_from_arrays({dates_expr}, counts), (day, count) -> count > 0)"
    )
    return (
        visits.selectExpr("*", f"explode(array({period}, {period} + 1)) AS period")
        .selectExpr("*", f"unix_date(visit_date) - {first_day} AS day")
        .groupBy(*_KEY)
        .agg(
            *columns("max(visit_date) AS last_visit", f"array({count_exprs}) AS counts")
        )
        .selectExpr(*_KEY, "last_visit", f"{counts_by_date} AS daily_visits")
    )


def _compute_heat_updates(
    table: KeyedTable, batch_df: DataFrame, latest_date: date
) -> DataFrame:
    """Return the rows to upsert for a batch whose most recent visit is on ``latest_date``."""
    previous_as_of = _get_latest_as_of(table) or latest_date
    if latest_date <= previous_as_of:
        return _with_heat(batch_df, previous_as_of)
    was_active = f"last_visit > {literal(previous_as_of)} - {_PERIOD_DAYS}"
    active = table.read().filter(
        f"period = {_period_index(literal(latest_date))} AND {was_active}"
    )
    stale = active.select(*batch_df.columns).join(batch_df, _KEY, "anti")
    return _with_heat(batch_df.unionByName(stale), latest_date)


def _with_heat(rows: DataFrame, as_of: date) -> DataFrame:
    def count_recent_visits(days: Sql) -> Sql:
        in_range = f"map_filter(daily_visits, (visit_date, count) -> {is_recent(days)})"
        return f"aggregate(map_values({in_range}), 0L, (total, count) -> total + count)"

    counts = (f"{count_recent_visits(days)} AS {name}" for name, days in RANGES.items())
    df = rows.selectExpr("*", *ScoreParameters(as_of).as_columns())
    return df.selectExpr(*rows.columns, "as_of", *counts).selectExpr(
        "*", f"{HEAT_EXPR} AS heat"
    )
