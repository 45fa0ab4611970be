"""Manual name matching audits: sample matches for labelling and compute precision from the labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.functions.numbers import rounded_ratio
from laurelink.functions.text import trim_space
from laurelink.integration.matching import AWARD_ID
from laurelink.integration.tracks import catalogue_artists
from laurelink.operators.groups import top_n_per_group

AUDITED_METHODS = ("exact", "split", "workers", "nominee")

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.959964


def sample_matches(
    award_artists: DataFrame, sample_size: int = 40, seed: int = 42
) -> DataFrame:
    """Draw a uniform sample of ``sample_size`` matches per method.

    Matches are ranked by a seeded hash of their key, so the sample does not depend on row order
    or partitioning.
    """
    population = award_artists.where(F.col("match_method").isin(*AUDITED_METHODS))
    sort_hash = F.xxhash64(F.lit(seed), AWARD_ID, "artist_key")
    return top_n_per_group(
        population,
        ["match_method"],
        [sort_hash, AWARD_ID, "artist_key"],
        sample_size,
        "sample_no",
    ).selectExpr(
        "match_method",
        "sample_no",
        AWARD_ID,
        "artist_key",
        "award_bk",
        "year",
        "nvl(category, '') AS category",
        "nvl(nominee, '') AS nominee",
        "nvl(artist, '') AS artist_credit",
        "nvl(workers, '') AS workers",
        "recognition_tier",
        "'' AS label",
    )


def build_audit_sheet(sample: DataFrame, performers: DataFrame) -> DataFrame:
    """Return ``sample_matches`` output as one sorted partition, with the matched artist's name before the label."""
    sampled_performers = performers.join(F.broadcast(sample), "artist_key", "left_semi")
    artist_names = catalogue_artists(sampled_performers).selectExpr(
        "artist_key", "display_name AS matched_artist"
    )
    sheet = sample.join(artist_names, "artist_key").select(
        *sample.drop("label").columns, "matched_artist", "label"
    )
    return sheet.repartition(1).sortWithinPartitions("match_method", "sample_no")


def is_correct(label: Column) -> Column:
    """Parse 'y' as true and 'n' as false, ignoring case and surrounding whitespace; anything else is null."""
    normalized_label = F.lower(trim_space(label))
    return F.when(normalized_label.isin("y", "n"), normalized_label == "y")


def wilson_interval(
    successes: Column, trials: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the Wilson score interval without continuity correction, or (0, 0) if there are no trials."""
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes / trials * (trials - successes) + z * z / 4)
    lower = F.greatest((centre - margin) / (trials + z * z), F.lit(0.0))
    upper = F.least((centre + margin) / (trials + z * z), F.lit(1.0))
    return F.when(trials > 0, lower).otherwise(0.0), F.when(
        trials > 0, upper
    ).otherwise(0.0)


def match_precision(audits: DataFrame) -> DataFrame:
    """Compute the precision of labelled matches per audited method and overall, with 95% confidence intervals."""
    conditions = {
        method: f"match_method = '{method}'" for method in AUDITED_METHODS
    } | {"overall": "true"}
    agg_exprs = ", ".join(
        f"struct('{name}' AS match_method, count_if({condition}) AS n_labelled, count_if({condition} AND correct) AS n_correct)"
        for name, condition in conditions.items()
    )
    labelled = audits.select(
        "match_method", is_correct(F.col("label")).alias("correct")
    ).dropna(subset="correct")
    counts = labelled.selectExpr(
        f"array({agg_exprs}) AS cells", "count(*) AS labels"
    ).selectExpr("inline(cells)", "labels")
    n_correct = F.col("n_correct")
    n_labelled = F.col("n_labelled")
    lower, upper = wilson_interval(n_correct, n_labelled)
    return counts.select(
        "match_method",
        n_labelled,
        n_correct,
        F.coalesce(
            rounded_ratio(n_correct, n_labelled, 4, half_even=True), F.lit(0.0)
        ).alias("match_precision"),
        F.bround(lower, 4).alias("ci_lower"),
        F.bround(upper, 4).alias("ci_upper"),
        F.expr("if(labels > 0, 'COMPLETED', 'AUDIT PENDING') AS status"),
    )
