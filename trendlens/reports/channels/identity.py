"""Reports on how channel names map to channel ids: renames over time and names shared by multiple ids."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.operators.facts import filter_not_null
from trendlens.operators.graphs import connected_components
from trendlens.operators.joins import look_up
from trendlens.sources.dataset import read_facts
from trendlens.sources.tables import VersionedTable
from trendlens.workspace import materialize, new_scratch_path


def name_versions(facts: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension with one row per channel and period with an unchanged name.

    ``valid_to`` is exclusive, and null for the current version.
    """
    channel_window = Window.partitionBy("channel_id")
    date_window = channel_window.orderBy("extract_date")
    version_window = channel_window.orderBy("version")
    is_renamed = ~F.col("channel_name").eqNullSafe(
        F.lag("channel_name").over(date_window)
    )
    return (
        filter_not_null(facts, "channel_id", "channel_name")
        .groupBy("channel_id", "extract_date")
        .agg(F.min("channel_name").alias("channel_name"))
        .withColumn(
            "version", F.sum(is_renamed.cast("int")).over(date_window).cast("int")
        )
        .groupBy("channel_id", "version", "channel_name")
        .agg(F.min("extract_date").alias("valid_from"), F.count("*").alias("days_seen"))
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .select(
            "channel_id",
            "version",
            "channel_name",
            "valid_from",
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
            "days_seen",
        )
    )


def identity_groups(facts: DataFrame) -> DataFrame:
    """Group channel ids into connected components linked by shared names.

    Each id is linked only to the smallest id with the same name (the name's owner), so a very common
    name adds one edge per channel rather than one per pair.
    """
    id_name_pairs = materialize(
        filter_not_null(facts, "channel_id")
        .select("channel_id", "channel_name")
        .distinct()
    )
    named_channels = filter_not_null(id_name_pairs, "channel_name")
    name_owners = named_channels.groupBy("channel_name").agg(
        F.min("channel_id").alias("owner")
    )
    edges = look_up(named_channels, name_owners, ["channel_name"]).select(
        "channel_id", "owner"
    )

    # Attribute each name only to its owner so that it is counted once per group.
    channels = (
        id_name_pairs.select("channel_id", F.lit(0).alias("names"))
        .union(name_owners.select("owner", F.lit(1)))
        .groupBy("channel_id")
        .agg(F.sum("names").alias("names"))
        .join(
            connected_components(edges).toDF("channel_id", "group_id"),
            "channel_id",
            "left",
        )
        .withColumn("group_id", F.coalesce("group_id", "channel_id"))
    )
    group_stats = channels.groupBy("group_id").agg(
        F.count("*").alias("group_channels"), F.sum("names").alias("group_names")
    )
    return look_up(channels.select("channel_id", "group_id"), group_stats, ["group_id"])


def channel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the channel name history table, so that renames don't split a channel's history.

    Returns one row per channel and version. If a channel has several names on one day, the smallest is
    used. Reverting to an earlier name starts a new version.
    """
    target = VersionedTable(spark, new_scratch_path(spark, "channel-history"))
    target.replace(name_versions(read_facts(spark, data_dir)))
    return target.read()


def channel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the channel ids that the name-based summary conflates.

    Returns one row per channel id. Ids that have ever shared an exact name belong to the same group,
    identified by its smallest id.
    """
    return identity_groups(read_facts(spark, data_dir))
