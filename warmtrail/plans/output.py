"""Stage and publish a job's output: tables or text lines, quarantined rows and a report."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from warmtrail.errors import BadRecordError
from warmtrail.sources import files, text
from warmtrail.sources.tables import publish_once, read_table

LINES = "lines"
QUARANTINE = "quarantine"
REPORT = "report.json"

_RUN = "run.json"
_MAX_DISPLAY_CHARS = 4096

log = logging.getLogger(__name__)


@dataclass
class JobOutput:
    """A job's output folder, either staged or published.

    Attributes:
        path: Current location of the folder.
        strict: Whether any quarantined row fails the job.
        report: Job metrics, saved as ``report.json``.
    """

    spark: SparkSession
    path: str
    strict: bool = False
    report: dict[str, Any] = field(default_factory=dict)
    _schemas: dict[str, StructType] = field(default_factory=dict, repr=False)

    def folder(self, name: str) -> str:
        """Return the path of ``name`` within the output folder."""
        return f"{self.path}/{name}"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back. Counting the result reads only the footers."""
        self._schemas[name] = df.schema
        df.write.parquet(self.folder(name))
        return self.table(name)

    def write_lines(self, lines: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write the ``line`` column to the text folder ``lines``."""
        text.write_lines(lines, self.folder(LINES), partition_by)

    def quarantine(self, name: str, rejected_rows: DataFrame) -> None:
        """Write rejected rows, each with a ``reason``, to quarantine and report their count.

        Raises:
            BadRecordError: A row was rejected in strict mode. The message includes an example.
        """
        count = self.write_table(f"{QUARANTINE}/{name}", rejected_rows).count()
        self.report[f"quarantined_{name}"] = count
        if count and self.strict:
            example = _format_row(self.quarantined(name).first())
            raise BadRecordError(
                f"{count} rejected {name.replace('_', ' ')}, such as: {example}"
            )

    def table(self, name: str) -> DataFrame:
        """Read the output table ``name``."""
        if name in self._schemas:
            return read_table(self.spark, self.folder(name), self._schemas[name])
        return self.spark.read.parquet(self.folder(name))

    def lines(self) -> DataFrame:
        """Read this output's text lines."""
        return text.read_lines(self.spark, self.folder(LINES))

    def quarantined(self, name: str) -> DataFrame:
        """Read the rows quarantined under ``name``."""
        return self.table(f"{QUARANTINE}/{name}")


@contextmanager
def new_output(
    spark: SparkSession, path: str, strict: bool = False
) -> Iterator[JobOutput]:
    """Stage a job's output and publish it to ``path`` when the context exits successfully.

    Fails if ``path`` already exists. An interrupted job leaves nothing at ``path``, so it is safe
    to retry.
    """
    with files.staged_folder(spark, path) as staging_path:
        output = JobOutput(spark, staging_path, strict)
        yield output
        files.write_json(spark, output.folder(REPORT), output.report)
    output.path = path
    log.info("published %s: %s", path, output.report)


def get_published_output(spark: SparkSession, path: str) -> JobOutput | None:
    """Return the output published at ``path``, or ``None`` if there is none."""
    output = JobOutput(spark, path)
    if not files.exists(spark, output.folder(REPORT)):
        return None
    output.report = files.read_json(spark, output.folder(REPORT))
    return output


def register_run_arguments(
    spark: SparkSession, path: str, arguments: Mapping[str, Any]
) -> None:
    """Save a resumable job's ``arguments``, or check that they match those already saved."""
    folder = f"{path}/arguments"
    requested_args = {name: str(value) for name, value in arguments.items()}
    publish_once(
        spark,
        folder,
        lambda staging_path: files.write_json(
            spark, f"{staging_path}/{_RUN}", requested_args
        ),
    )
    saved_args = files.read_json(spark, f"{folder}/{_RUN}")
    if saved_args != requested_args:
        raise FileExistsError(
            f"{path} already holds a run with other arguments: {saved_args}"
        )


def _format_row(row: Row) -> str:
    fields = row.asDict().items()
    return ", ".join(
        f"{name}={value!r:.{_MAX_DISPLAY_CHARS}}" for name, value in fields
    )
