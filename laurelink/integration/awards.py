"""Award transformations: category families, recognition tiers, the award-artist bridge and recognition flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.functions import categories, names
from laurelink.functions.credits import award_business_key
from laurelink.functions.numbers import decade
from laurelink.integration.matching import AWARD_ID
from laurelink.integration.tracks import (
    LISTING_ID,
    flag_primary_songs,
    extract_title_key,
)
from laurelink.operators.lookup import intersect_keys, lookup, lookup_by_id
from laurelink.operators.repeats import split_shared_key_candidates
from laurelink.operators.sizing import fits_broadcast
from laurelink.sources.buckets import Bucketed
from laurelink.sources.scratch import stage

# A: credited performer. B: performer named among the contributors. C: craft award.
RECOGNITION_TIERS = ("A", "B", "C", "none")
IS_PERFORMING_TIER = "recognition_tier IN ('A', 'B')"

# Maximum rules per expression. Larger rule sets are applied in pages to the distinct labels, which are joined back.
RULES_PER_PAGE = 256


class CategoryRules:
    """Rules that map award categories to families, evaluated in ``pass_no``, ``rule_no`` order."""

    def __init__(self, category_rules: DataFrame):
        self._ordered = category_rules.orderBy("pass_no", "rule_no").select(
            "family", "pattern"
        )
        self._first_page = self._ordered.take(RULES_PER_PAGE)

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``category_clean`` and ``category_family``, derived from the ``category`` column."""
        label = F.col("category_clean")
        df = df.withColumn(
            "category_clean", categories.clean_category(F.col("category"))
        )
        family = categories.first_matching_family(label, self._first_page)
        if len(self._first_page) == RULES_PER_PAGE:
            labels = stage(df.select(label).distinct().withColumn("found", family))
            offset = RULES_PER_PAGE
            while page := self._ordered.offset(offset).take(RULES_PER_PAGE):
                family = F.coalesce(
                    "found", categories.first_matching_family(label, page)
                )
                labels = stage(labels.withColumn("found", family))
                offset = offset + len(page)
            df = lookup(df, {"category_clean": labels}, df.columns)
            family = F.col("found")
        return df.withColumn(
            "category_family", F.coalesce(family, F.lit(categories.OTHER_FAMILY))
        ).drop("found")


def with_decade(awards: DataFrame) -> DataFrame:
    return awards.withColumn("decade", decade(F.col("year")))


def enrich_matches(
    matches: DataFrame, awards: DataFrame, rules: CategoryRules | None
) -> DataFrame:
    """Join award details to each match. If ``rules`` is given, also add the category family and recognition tier."""
    details = awards.select(
        AWARD_ID, "year", "title", "category", "nominee", "artist", "workers", "winner"
    )
    derived_columns = {
        "award_bk": award_business_key(),
        "winner_flag": F.expr("if(winner, 1, 0)"),
        "is_matched": F.expr("if(match_method <> 'none', 1, 0)"),
        "is_matched_strict": F.expr("if(match_method = 'exact', 1, 0)"),
    }
    enriched = with_decade(matches.join(details, AWARD_ID, "left"))
    if rules:
        enriched = rules.classify(enriched)
        derived_columns["recognition_tier"] = (
            F.when(F.col("match_method") == "none", "none")
            .when(
                categories.is_craft_category(
                    F.col("category"), F.col("category_family")
                ),
                "C",
            )
            .when(F.col("artist_source") == "workers", "B")
            .otherwise("A")
        )
    return enriched.withColumns(derived_columns)


def award_artists(linked_awards: DataFrame) -> DataFrame:
    """Build the bridge table: one row per award and matched artist, with the award's columns."""
    exploded = linked_awards.drop("artist_key").selectExpr(
        "*", "posexplode(matched_keys) AS (offset, artist_key)"
    )
    return exploded.withColumn("artist_position", F.col("offset") + 1).drop(
        "matched_keys", "offset"
    )


def with_catalogue_evidence(linked_awards: DataFrame, songs: Bucketed) -> DataFrame:
    """Add ``track_count`` (the artist's listing count) and ``is_song_confirmed`` (the nominee is one of their songs)."""
    track_count = F.count_distinct(LISTING_ID).alias("track_count")
    track_counts = songs.map(lambda df: df.groupBy("artist_key").agg(track_count)).rows
    keyed_awards = linked_awards.withColumn(
        "title_key", F.when(F.col("is_matched") == 1, names.match_key(F.col("nominee")))
    )
    join_keys = ["artist_key", "title_key"]
    nominated_songs = keyed_awards.select(join_keys).dropna()
    candidates, _ = split_shared_key_candidates(
        songs.rows.select("artist_key", extract_title_key("song_key")),
        join_keys,
        nominated_songs,
    )
    confirmed_songs = intersect_keys(candidates, nominated_songs)
    candidate_counts, _ = split_shared_key_candidates(
        track_counts, ["artist_key"], linked_awards
    )
    lookups = {
        "artist_key": candidate_counts,
        tuple(join_keys): confirmed_songs.withColumn("is_song_confirmed", F.lit(1)),
    }
    return (
        lookup_by_id(keyed_awards, lookups, AWARD_ID)
        .fillna(0, ["track_count", "is_song_confirmed"])
        .drop("title_key")
    )


def with_recognition(tracks: DataFrame, bridge: DataFrame) -> DataFrame:
    """Flag tracks whose artist has a performing award, and add the award count if ``bridge`` has ``award_bk``."""
    recognition = _aggregate_recognized_artists(bridge)
    enriched = lookup(
        tracks, {"artist_key": recognition}, [LISTING_ID], costly_rows=True
    )
    return enriched.fillna(0, recognition.columns[1:])


def with_track_flags(performers: Bucketed, bridge: DataFrame) -> Bucketed:
    """Add ``is_primary_song`` and the ``with_recognition`` columns, preserving the bucketing by artist."""
    recognition = _aggregate_recognized_artists(bridge)
    if not fits_broadcast(recognition):
        recognition = stage(recognition)
    return (
        flag_primary_songs(performers)
        .lookup(recognition)
        .map(lambda df: df.fillna(0, recognition.columns[1:]))
    )


def _aggregate_recognized_artists(bridge: DataFrame) -> DataFrame:
    agg_exprs = [
        "1 AS is_recognized",
        "max(if(recognition_tier = 'A', 1, 0)) AS is_recognized_strict",
    ]
    if "award_bk" in bridge.columns:
        agg_exprs.append("count(DISTINCT award_bk) AS artist_awards")
    return (
        bridge.where(IS_PERFORMING_TIER)
        .groupBy("artist_key")
        .agg(*map(F.expr, agg_exprs))
    )
