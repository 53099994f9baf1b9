"""Graph analytics on customers and products. Inputs are current rows."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, translate, trim

from orderwake.operators.graph import bipartite_page_rank, connected_components
from orderwake.operators.joins import join_dimension
from orderwake.session import checkpoint

IDENTIFYING_COLUMNS = ("name_id", "email", "phone")


def find_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster accounts that are directly or transitively linked by a shared identifier.

    Accounts sharing an identifier are linked to the one with the lowest id rather than pairwise,
    so a phone number shared by a million accounts produces only a million edges.
    """
    accounts = checkpoint(customers.select("customer_id", *IDENTIFYING_COLUMNS))
    identifiers = (
        accounts.withColumn(
            "email", translate("email", ascii_uppercase, ascii_lowercase)
        )
        .unpivot("customer_id", list(IDENTIFYING_COLUMNS), "kind", "text")
        .filter(trim("text") != "")
        .withColumn("mark", concat_ws(":", "kind", trim("text")))
        .select(col("customer_id").alias("a"), "mark")
    )
    groups = identifiers.groupBy("mark").agg(
        F.min("a").alias("b"), count("*").alias("holders")
    )
    edges = join_dimension(identifiers, groups.filter("holders > 1"), "mark", "inner")

    members = checkpoint(connected_components(edges).toDF("customer_id", "component"))
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return accounts.join(
        join_dimension(members, clusters, "component"), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def compute_product_pagerank(
    orders: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank on the product-customer graph, ignoring repeat purchases."""
    edges = orders.select("product_id", "customer_id").dropna().distinct()
    ranks = bipartite_page_rank(edges, "product_id", "customer_id", iterations, damping)
    return ranks.withColumnRenamed("degree", "buyers")
