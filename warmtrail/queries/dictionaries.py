"""Queries that derive, load, apply and audit dictionaries."""

from pyspark.sql import DataFrame, SparkSession

from warmtrail.analytics import coverage
from warmtrail.operators import dictionary
from warmtrail.plans import dictionary as jobs
from warmtrail.queries.settings import REVISED_DICTIONARY, Site
from warmtrail.sources.text import read_lines, read_partitioned_lines, write_lines


def build_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dictionary files from stored views. Unserializable pages have a null ``line``."""
    site = Site(spark, data_dir)
    output = jobs.build_dictionary(spark, site.store_path, site.scratch("dictionary"))
    entries = dictionary.parse_lines(output.lines()).select("page", "category", "line")
    return entries.unionByName(
        output.quarantined("pages").drop("reason"), allowMissingColumns=True
    )


def dictionary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every predefined dictionary from text files, keeping the last valid line per page."""
    site = Site(spark, data_dir)
    output = jobs.load_dictionaries(
        spark, site.dictionary_folders(), site.scratch("dictionaries")
    )
    return output.table("entries")


def dictionary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the main dictionary, adding any viewed pages missing from it."""
    site = Site(spark, data_dir)
    output = jobs.refresh_dictionary(
        spark, site.store_path, site.dictionary(), site.scratch("dictionary")
    )
    return output.table("entries")


def page_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (page, embedded category) pairs in the stored views."""
    return dictionary.page_categories(Site(spark, data_dir).views())


def dictionary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``page;category`` lines of the derived dictionary, without writing any file."""
    formatted = dictionary.with_dictionary_line(page_categories(spark, data_dir))
    return formatted.filter("line IS NOT NULL").select("line")


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the derived dictionary as plain text files and read the lines back."""
    export_dir = Site(spark, data_dir).scratch("dictionary-export")
    write_lines(dictionary_lines(spark, data_dir), export_dir)
    return read_lines(spark, export_dir)


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines of the predefined dictionary files, including invalid ones."""
    dictionaries_dir = Site(spark, data_dir).dictionary_folders()
    return read_partitioned_lines(spark, dictionaries_dir, "dictionary").drop(
        "position"
    )


def client_page_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's distinct (page, embedded category) pairs, ranked by first occurrence."""
    return dictionary.client_page_categories(Site(spark, data_dir).views())


def category_lookup(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return every stored view with its category from the main dictionary, or null if unmapped."""
    site = Site(spark, data_dir)
    return dictionary.with_category(
        site.views(), site.dictionary(), strict=strict
    ).select(
        "client_id", "visit_pos", "view_pos", "page", "category_id", "freq", "category"
    )


def unknown_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find viewed pages not in the main dictionary and count the clients each leaves unscored."""
    site = Site(spark, data_dir)
    return coverage.unknown_pages(site.views(), site.dictionary())


def dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose embedded categories conflict with each other or with the main dictionary."""
    site = Site(spark, data_dir)
    return coverage.dictionary_conflicts(site.views(), site.dictionary())


def dictionary_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients whose scores would change if the revised dictionary replaced the main one."""
    site = Site(spark, data_dir)
    return coverage.dictionary_impact(
        site.latest_cells(), site.dictionary(), site.dictionary(REVISED_DICTIONARY)
    )
