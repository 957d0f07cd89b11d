"""Default settings and shared inputs for the built-in queries."""

from datetime import date

from pyspark.sql import DataFrame

from warmtrail.operators.clients import (
    get_readable_clients,
    unpack_views,
    unpack_visits,
)
from warmtrail.operators.dictionary import load_dictionary
from warmtrail.operators.score_files import get_latest_vectors
from warmtrail.operators.scoring import filter_scored, score_cells, with_line
from warmtrail.parameters import ScoreParameters
from warmtrail.sources.dataset import Dataset
from warmtrail.sources.scratch import new_scratch_path
from warmtrail.sources.store import copy_store
from warmtrail.sources.text import write_lines

PARAMETERS = ScoreParameters(as_of=date(2013, 9, 20))
MAIN_DICTIONARY = "main"
REVISED_DICTIONARY = "revised"


class Site(Dataset):
    """A directory of tables, with accessors that apply the default query settings."""

    def dictionary(self, name: str = MAIN_DICTIONARY) -> DataFrame:
        """Load a predefined dictionary by name."""
        return load_dictionary(self.dictionary_lines(name))

    def clients(self) -> DataFrame:
        """Return the readable clients in the store."""
        return get_readable_clients(self.latest_cells())

    def visits(self) -> DataFrame:
        """Return one row per visit for the readable clients."""
        return unpack_visits(self.clients())

    def views(self) -> DataFrame:
        """Return one row per view for the readable clients."""
        return unpack_views(self.clients())

    def scores(self) -> DataFrame:
        """Return sparse scores for the clients that can be scored with the main dictionary."""
        return filter_scored(
            score_cells(self.latest_cells(), self.dictionary(), PARAMETERS)
        )

    def archived_vectors(self) -> DataFrame:
        """Return each client's latest valid vector from the archived score files."""
        return get_latest_vectors(self.archive_lines())

    def scratch(self, purpose: str) -> str:
        """Return a new scratch path for job output."""
        return new_scratch_path(self.spark, purpose)

    def working_store(self) -> str:
        """Copy the store for jobs that write to it, and return the path of the copy."""
        path = self.scratch("store")
        copy_store(self.spark, self.store_path, path)
        return path

    def dictionary_folder(self, name: str = MAIN_DICTIONARY) -> str:
        """Write a predefined dictionary's lines, in order, to a new directory; return its path."""
        path = self.scratch("dictionary-files")
        write_lines(self.dictionary_lines(name).orderBy("position"), path)
        return path

    def dictionary_folders(self) -> str:
        """Like :meth:`dictionary_folder` for all dictionaries, partitioned by ``dictionary``."""
        path = self.scratch("dictionary-files")
        write_lines(
            self.dictionary_lines().orderBy("dictionary", "position"),
            path,
            ["dictionary"],
        )
        return path

    def archive_folder(self) -> str:
        """Write the archived score lines to a new directory and return its path."""
        path = self.scratch("score-files")
        write_lines(self.archive_lines(), path)
        return path


def to_score_lines(scores: DataFrame, *leading_columns: str) -> DataFrame:
    """Format sparse scores as score file lines; return ``leading_columns``, ``heat``, ``line``."""
    return with_line(scores, PARAMETERS.category_count).selectExpr(
        *leading_columns, "heat", "line"
    )
