"""Queries that sessionize raw page hits into visits and histories."""

from pyspark.sql import DataFrame, SparkSession

from warmtrail.formats import EXCHANGED_VISITS
from warmtrail.operators import hits
from warmtrail.plans import hits as jobs
from warmtrail.plans.exchange import export_lines, import_lines
from warmtrail.plans.output import LINES
from warmtrail.queries.settings import Site


def visits_from_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize raw hits into visits and encode each visit in the storage format."""
    site = Site(spark, data_dir)
    return jobs.sessionize_hits(site.hits(), site.scratch("visits")).table("visits")


def append_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly collected visits into the client histories in a copy of the store."""
    site = Site(spark, data_dir)
    output = jobs.append_hits(site.hits(), site.working_store(), site.scratch("append"))
    return output.table("histories")


def attribute_anonymous_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each anonymous hit to the client last seen with the same cookie."""
    return hits.attribute_anonymous_hits(Site(spark, data_dir).hits())


def custom_layout_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hit log as text files with one line per visit, then read them back."""
    site = Site(spark, data_dir)
    layout = EXCHANGED_VISITS
    hits_df = hits.with_arrival_delay(site.hits())
    exported = export_lines(
        hits_df, layout, site.scratch("export"), order_by=("hit_time", "hit_id")
    )
    imported = import_lines(
        spark, exported.folder(LINES), layout, site.scratch("import")
    )
    return imported.table("records").selectExpr(
        *hits.VISIT_KEY,
        "bigint(size(hits)) AS hit_count",
        "double(array_max(hits.delay)) AS max_delay",
        "line",
    )
