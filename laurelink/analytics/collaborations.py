"""Distance to award-recognized artists in the collaboration graph, where shared listings link artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.functions import names
from laurelink.integration.awards import IS_PERFORMING_TIER
from laurelink.integration.tracks import LISTING_ID
from laurelink.operators.graph import GroupGraph
from laurelink.session import run_concurrently
from laurelink.sources.scratch import stage


def _drop_blocked_artists(df: DataFrame) -> DataFrame:
    flagged = df.withColumn(
        "is_blocked", names.is_blocked(names.match_key(F.col("artist_key")))
    )
    return flagged.where("NOT is_blocked").drop("is_blocked")


def compute_collaboration_distance(
    performers: DataFrame, award_artists: DataFrame
) -> DataFrame:
    """Compute each artist's collaborator count and shortest-path distance to the nearest recognized artist."""
    artist_groups = (
        _drop_blocked_artists(performers.where("artist_total > 1"))
        .groupBy(LISTING_ID)
        .agg(F.sort_array(F.collect_set("artist_key")).alias("members"))
        .groupBy("members")
        .agg(F.min(LISTING_ID).alias("group_id"))
    )
    graph = GroupGraph(artist_groups)
    recognized_artists = (
        award_artists.where(IS_PERFORMING_TIER)
        .selectExpr("artist_key AS member")
        .distinct()
    )
    neighbour_counts, distances = run_concurrently(
        performers.sparkSession,
        lambda: stage(graph.neighbour_counts()),
        lambda: graph.distances(recognized_artists),
    )
    return (
        _drop_blocked_artists(performers.select("artist_key").distinct())
        .toDF("member")
        .join(neighbour_counts, "member", "left")
        .join(distances, "member", "left")
        .selectExpr(
            "member AS artist_key",
            "nvl(neighbours, 0) AS n_collaborators",
            "distance",
            "source AS nearest_recognized",
        )
    )
