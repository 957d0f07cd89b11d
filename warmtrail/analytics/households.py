"""Group clients into households: the connected components of the shared-cookie graph."""

from pyspark.sql import DataFrame

from warmtrail.functions.sql import columns
from warmtrail.operators.clients import unpack_visits
from warmtrail.operators.graphs import connected_components
from warmtrail.operators.joins import join_one
from warmtrail.sources.scratch import checkpoint


def cookie_households(clients: DataFrame) -> DataFrame:
    """Return ``client_id, household_id, household_size`` for every readable client.

    The household id is its minimum client id. Empty cookies create no edges. Each client is
    linked only to the minimum client id of each of its cookies, so the number of edges grows
    linearly with the number of clients sharing a cookie.
    """
    client_cookies = checkpoint(
        unpack_visits(clients, keep_empty=True).select("client_id", "cookie").distinct()
    )
    shared_cookies = (
        client_cookies.filter("cookie != ''")
        .groupBy("cookie")
        .agg(*columns("min(client_id) AS parent", "count(*) AS clients"))
        .filter("clients > 1")
    )
    edges = join_one(client_cookies, shared_cookies, ["cookie"]).filter(
        "client_id != parent"
    )
    components = connected_components(edges.selectExpr("client_id AS node", "parent"))

    component_sizes = components.groupBy("root").agg(*columns("count(*) + 1 AS size"))
    all_nodes = (
        join_one(components, component_sizes, ["root"])
        .unionByName(component_sizes.selectExpr("root AS node", "root", "size"))
        .unionByName(
            client_cookies.selectExpr(
                "client_id AS node", "client_id AS root", "1L AS size"
            )
        )
    )
    return (
        all_nodes.groupBy("node")
        .agg(*columns("min(root) AS household_id", "max(size) AS household_size"))
        .withColumnRenamed("node", "client_id")
    )
