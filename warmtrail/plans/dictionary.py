"""Jobs that build, load and extend dictionaries."""

from pyspark.sql import DataFrame, SparkSession

from warmtrail.operators.activity import unpack_stored_activity
from warmtrail.operators.clients import (
    get_readable_clients,
    stored_clients,
    unpack_views,
)
from warmtrail.operators.dictionary import (
    find_invalid_lines,
    extend_dictionary,
    load_dictionary,
    find_unwritable_pages,
    with_dictionary_line,
)
from warmtrail.operators.sizing import sized_shuffles
from warmtrail.plans.output import JobOutput, new_output
from warmtrail.sources.scratch import cached
from warmtrail.sources.store import read_latest, estimate_text_bytes
from warmtrail.sources.text import read_partitioned_lines


def build_dictionary(
    spark: SparkSession, store_path: str, output_path: str, strict: bool = False
) -> JobOutput:
    """Build a dictionary from the categories recorded in the stored views.

    Writes one line per distinct page and category. Lines are sorted, so a page with several
    categories resolves to the largest when loaded. Unreadable ``clients`` and ``pages`` that would
    corrupt a line are quarantined.
    """
    activity = unpack_stored_activity(stored_clients(read_latest(spark, store_path)))
    # Find page-category pairs and unreadable clients in one pass; cache only this small result.
    pairs_and_errors = activity.selectExpr(
        "page",
        "category_id AS category",
        "IF(defect IS NULL, NULL, client_id) AS client_id",
        "defect AS reason",
    ).distinct()
    shuffle_settings = sized_shuffles(spark, estimate_text_bytes(spark, store_path))
    with new_output(spark, output_path, strict) as output, shuffle_settings, cached(
        pairs_and_errors
    ):
        unreadable_clients = pairs_and_errors.filter("reason IS NOT NULL").select(
            "client_id", "reason"
        )
        output.quarantine("clients", unreadable_clients)
        _write_pairs(output, pairs_and_errors.filter("page IS NOT NULL"))
    return output


def refresh_dictionary(
    spark: SparkSession,
    store_path: str,
    dictionary: DataFrame,
    output_path: str,
    strict: bool = False,
) -> JobOutput:
    """Write a copy of ``dictionary`` extended with any viewed pages missing from it.

    The ``entries`` table records the origin of each line. Unwritable ``pages`` are quarantined.
    """
    views = unpack_views(get_readable_clients(read_latest(spark, store_path)))
    extended_dictionary = extend_dictionary(dictionary, views)
    shuffle_settings = sized_shuffles(spark, estimate_text_bytes(spark, store_path))
    with new_output(spark, output_path, strict) as output, shuffle_settings, cached(
        extended_dictionary
    ):
        written_entries = _write_pairs(output, extended_dictionary)
        output.write_table("entries", written_entries.drop("line"))
    return output


def load_dictionaries(
    spark: SparkSession, folder: str, output_path: str, strict: bool = False
) -> JobOutput:
    """Load the text files under ``folder/dictionary=<name>/`` into the ``entries`` table.

    Invalid ``dictionary_lines`` are quarantined and never override other entries.
    """
    lines = read_partitioned_lines(spark, folder, "dictionary")
    with new_output(spark, output_path, strict) as output:
        output.quarantine("dictionary_lines", find_invalid_lines(lines))
        entries = load_dictionary(lines, per=["dictionary"])
        output.report["entries"] = output.write_table("entries", entries).count()
    return output


def _write_pairs(output: JobOutput, pairs: DataFrame) -> DataFrame:
    """Write the serializable pairs as sorted lines and return them, quarantining the rest."""
    serialized_pairs = with_dictionary_line(pairs)
    output.quarantine("pages", find_unwritable_pages(serialized_pairs))
    valid_pairs = serialized_pairs.filter("line IS NOT NULL")
    output.write_lines(valid_pairs.orderBy("page", "category"))
    output.report["lines_written"] = valid_pairs.count()
    return valid_pairs
