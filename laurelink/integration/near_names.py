"""Fuzzy name matching: automatic matches, candidates for manual review and alias clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.functions.similarity import sort_words
from laurelink.integration.matching import AWARD_ID, get_matchable_keys
from laurelink.operators.graph import connected_components
from laurelink.operators.lookup import lookup
from laurelink.operators.similarity_join import SimilarityJoin
from laurelink.sources.scratch import stage

MATCH_THRESHOLD = 95
REVIEW_THRESHOLD = 90


def _select_comparison_text(keys: DataFrame) -> DataFrame:
    return keys.select("artist_key", sort_words(F.col("match_key")).alias("text"))


def _get_unmatched_credits(matches: DataFrame) -> DataFrame:
    return stage(
        _select_comparison_text(
            get_matchable_keys(matches.where("match_method = 'none'"))
        ).toDF("credit_key", "text")
    )


def _find_similar_artists(
    credits: DataFrame, name_index: DataFrame, threshold: int
) -> DataFrame:
    """Return all pairs of credit ``text`` and indexed ``artist_key`` whose ``similarity`` meets the threshold."""
    artists = _select_comparison_text(name_index)
    pairs = SimilarityJoin(threshold).between(credits, artists)
    keyed_pairs = pairs.join(artists.toDF("artist_key", "right_text"), "right_text")
    return keyed_pairs.selectExpr("left_text AS text", "artist_key", "similarity")


def with_fuzzy_matches(
    matches: DataFrame, name_index: DataFrame, threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """Link unmatched awards to the most similar catalogue name, breaking ties by the greatest artist key."""
    credits = _get_unmatched_credits(matches)
    most_similar = F.max(F.struct("similarity", "artist_key")).alias("best")
    best_by_text = (
        _find_similar_artists(credits, name_index, threshold)
        .groupBy("text")
        .agg(most_similar)
    )
    best_by_credit = (
        lookup(credits, {"text": best_by_text}, ["credit_key"])
        .where("best IS NOT NULL")
        .drop("text")
    )
    keyed_matches = matches.withColumn(
        "credit_key", F.expr("if(match_method = 'none', artist_key, NULL)")
    )
    return lookup(
        keyed_matches, {"credit_key": best_by_credit}, spread_by=[AWARD_ID]
    ).selectExpr(
        AWARD_ID,
        "if(best IS NULL, match_method, 'fuzzy') AS match_method",
        "artist_source",
        "if(best IS NULL, artist_key, best.artist_key) AS artist_key",
        "if(best IS NULL, matched_keys, array(best.artist_key)) AS matched_keys",
        "if(best IS NULL, credit_artist_count, greatest(credit_artist_count, 1)) AS credit_artist_count",
        "is_aggregate_credit",
        "best.similarity",
    )


def find_review_candidates(
    matches: DataFrame, name_index: DataFrame, threshold: int = REVIEW_THRESHOLD
) -> DataFrame:
    """Return candidate artists for each unmatched credit, with the number of awards affected."""
    unmatched_counts = (
        matches.where("match_method = 'none'")
        .groupBy("artist_key")
        .count()
        .toDF("credit_key", "award_rows")
    )
    credits = _get_unmatched_credits(matches)
    candidates = (
        _find_similar_artists(credits, name_index, threshold)
        .join(credits, "text")
        .join(unmatched_counts, "credit_key")
    )
    return candidates.select("credit_key", "artist_key", "similarity", "award_rows")


def cluster_aliases(
    performers: DataFrame, threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """Cluster artist keys into connected components of fuzzy matches, each identified by its smallest key.

    Keys with the same words share one graph node, so no pairs are generated between them.
    """
    keys = stage(_select_comparison_text(get_matchable_keys(performers)))
    edges = SimilarityJoin(threshold).within(keys).select("left_text", "right_text")
    components = connected_components(edges).toDF("text", "component")
    members = lookup(keys, {"text": components}, ["artist_key"]).selectExpr(
        "artist_key", "coalesce(component, text) AS component"
    )
    clusters = members.groupBy("component").agg(
        F.min("artist_key").alias("cluster_key"), F.count("*").alias("cluster_size")
    )
    return lookup(members, {"component": clusters}, ["artist_key"]).drop("component")
