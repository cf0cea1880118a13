"""Entity graph analysis: duplicate detection by shared contacts, and reporting dependencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.jobs import job
from civiclake.operators.frames import present
from civiclake.operators.graphs import connected_components, nearest_targets
from civiclake.operators.joins import lookup
from civiclake.plans.dataset import Dataset
from civiclake.sources.feeds import ENTITIES, INDICATORS, MEASUREMENTS

MIN_PHONE_DIGITS = 7
# Lowercase statuses of entities that no longer report.
CLOSED_STATUSES = ("inactive", "merged")


@job
def entity_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entity ids transitively linked by a shared email or phone number in any version.

    Ids in a cluster are likely duplicate registrations. `cluster_id` is the cluster's minimum id.
    """
    versions = Dataset(spark, data_dir).clean(ENTITIES)
    email = F.when(F.col("contact_email").contains("@"), F.col("contact_email"))
    digits = F.ltrim(F.regexp_replace("contact_phone", "[^0-9]", ""), F.lit("0"))
    phone = F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)
    contacts = versions.select(
        "entity_id", F.explode(F.array(email, phone)).alias("contact")
    )
    contacts = contacts.filter(present("contact")).distinct()
    # Linking each id to one representative per contact gives the same components as all pairs.
    representatives = contacts.groupBy("contact").agg(
        F.min("entity_id").alias("holder")
    )
    edges = lookup(contacts, representatives, ["contact"]).select("entity_id", "holder")
    components = connected_components(edges).toDF("entity_id", "root")
    members = lookup(
        versions.select("entity_id").distinct(), components, ["entity_id"]
    ).selectExpr("entity_id", "coalesce(root, entity_id) AS cluster_id")
    non_root_counts = components.groupBy(F.col("root").alias("cluster_id")).count()
    return lookup(members, non_root_counts, ["cluster_id"]).selectExpr(
        "entity_id", "cluster_id", "1 + coalesce(count, 0) AS cluster_size"
    )


@job
def entity_dependency_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest closed entity for each entity that directly or transitively depends on one.

    An entity depends on the entities that report on the indicators it owns.
    """
    data = Dataset(spark, data_dir)
    entities = data.dimension(ENTITIES)
    owners = lookup(
        data.dimension(INDICATORS).select("indicator_id", "owner_entity_id"),
        entities.selectExpr("entity_id AS owner_entity_id"),
        ["owner_entity_id"],
        "semi",
    )
    reporters = data.clean(MEASUREMENTS).select("indicator_id", "entity_id").distinct()
    dependencies = lookup(reporters, owners, ["indicator_id"], "inner")
    closed_ids = entities.filter(
        F.lower("entity_status").isin(*CLOSED_STATUSES)
    ).select("entity_id")
    nearest_closed = nearest_targets(
        dependencies.select("owner_entity_id", "entity_id"), closed_ids
    )
    return nearest_closed.toDF("entity_id", "hops", "nearest_closed_id")
