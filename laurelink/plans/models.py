"""Model training jobs. Predictive models hold out some labelled rows for evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelink.analytics.mart import SourceMart
from laurelink.integration.prepared import AUDIO_INPUT_COLUMNS, Integration
from laurelink.integration.tracks import LISTING_ID, with_genre_family
from laurelink.learning.genre_family import FamilyModel
from laurelink.learning.match_verdict import score_matches
from laurelink.learning.recognition_effect import recognition_effect
from laurelink.sources.tables import Sources, read_table


def learn_match_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabelled matches and the holdout set (matches from every fourth year)."""
    return score_matches(
        read_table(spark, data_dir, "match_audits"), is_withheld=F.col("year") % 4 == 0
    )


def learn_genre_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the genre family for unlabelled listings and the holdout set (track IDs starting with a digit)."""
    listings_df, genre_lookup_df = (
        read_table(spark, data_dir, name)
        for name in ("track_listings", "genre_families")
    )
    labelled_df = with_genre_family(
        listings_df, genre_lookup_df, default=None
    ).withColumnRenamed("genre_family", "known_family")
    is_training = F.expr(
        "known_family IS NOT NULL AND NOT nvl(track_id RLIKE '^[0-9]', false)"
    )
    model = FamilyModel.fit(labelled_df.where(is_training), "known_family")
    predictions_df = model.predict(labelled_df.where(~is_training), "predicted_family")
    return predictions_df.select(LISTING_ID, "known_family", "predicted_family")


def learn_recognition_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the popularity gap of recognized artists, controlling for genre family and audio features."""
    return recognition_effect(
        SourceMart(Integration(Sources.read(spark, data_dir), AUDIO_INPUT_COLUMNS))
    )
