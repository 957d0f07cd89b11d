"""Read the site's tables, each stored as a ``<name>.parquet`` file or directory under one root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from warmtrail import schemas
from warmtrail.functions.sql import literal
from warmtrail.sources.store import read_latest, read_store
from warmtrail.sources.tables import read_table


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in one directory, using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return f"{self.folder}/{table}.parquet"

    @property
    def store_path(self) -> str:
        """The path to the client store."""
        return self.path("store_cells")

    def cells(self) -> DataFrame:
        """Read all cell versions from the client store."""
        return read_store(self.spark, self.store_path)

    def latest_cells(self) -> DataFrame:
        """Like :meth:`cells`, but skip versions that the store has marked as superseded."""
        return read_latest(self.spark, self.store_path)

    def hits(self) -> DataFrame:
        """Read the collector's log, with one row per delivery of a page view event."""
        return self._read("page_hits", schemas.PAGE_HITS)

    def events(self) -> DataFrame:
        """Read the generic event log."""
        return self._read("events", schemas.EVENTS)

    def records(self) -> DataFrame:
        """Read the typed client records pending upsert into the store."""
        return self._read("client_records", schemas.CLIENT_RECORDS)

    def partner_rows(self) -> DataFrame:
        """Read the histories sent by the partner."""
        return self._read("partner_rows", schemas.PARTNER_ROWS)

    def contacts(self) -> DataFrame:
        """Read the campaign contacts and their response flags."""
        return self._read("campaign_responses", schemas.CAMPAIGN_RESPONSES)

    def advertisers(self) -> DataFrame:
        """Read the scoring parameters for each advertiser."""
        return self._read("advertisers", schemas.ADVERTISERS)

    def archive_lines(self) -> DataFrame:
        """Read the score lines of an earlier run, with ``position`` giving their write order."""
        archive = self._read("score_archive", schemas.SCORE_ARCHIVE)
        return archive.selectExpr("line", "line_no AS position")

    def dictionary_lines(self, name: str | None = None) -> DataFrame:
        """Read the lines of one or all predefined dictionaries, with their ``position``."""
        lines = self._read("dictionary_files", schemas.DICTIONARY_FILES)
        if name is not None:
            lines = lines.filter(f"dictionary = {literal(name)}")
        return lines.selectExpr(
            "dictionary", "line", "struct(file_name, line_no) AS position"
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        return read_table(self.spark, self.path(table), schema)
