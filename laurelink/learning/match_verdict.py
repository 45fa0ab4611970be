"""Estimate the probability that a name match is correct, using labels from the audit sheets.

The model uses hierarchical smoothing. Each level groups the matches by one more feature and shrinks
its rate towards the parent level's, so sparse or unseen groups fall back to a coarser estimate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurelink.integration.matching import MATCH_METHODS
from laurelink.quality.audit import is_correct

# Ordered coarse to fine: feature name -> (SQL expression, pseudo-count given to the parent level's rate).
MATCH_FEATURES = {
    "is_full_name": ("nvl(contains(matched_artist, ' '), false)", 2),
    "method": (f"if(match_method IN {MATCH_METHODS}, match_method, 'unknown')", 15),
    "is_verbatim": (
        "nvl(contains(lower(concat_ws('|', artist_credit, workers, nominee)), lower(matched_artist)), false)",
        60,
    ),
}


def score_matches(audits_df: DataFrame, is_withheld: Column) -> DataFrame:
    """Train on the labelled matches outside the holdout set and predict ``p_correct`` for all other rows."""
    target = is_correct(F.col("label"))
    role = (
        F.when(target.isNull(), "unlabelled")
        .when(is_withheld, "withheld")
        .otherwise("training")
    )
    feature_cols = [
        F.expr(sql).alias(name) for name, (sql, _) in MATCH_FEATURES.items()
    ]
    matches_df = audits_df.select(
        "sheet_row", role.alias("role"), target.alias("is_correct"), *feature_cols
    )

    counts_df = matches_df.groupBy(*MATCH_FEATURES).agg(
        F.expr("count_if(role = 'training') AS labels"),
        F.expr("count_if(role = 'training' AND is_correct) AS approvals"),
    )
    levels = [
        ((), 2),
        *[
            (list(MATCH_FEATURES)[: depth + 1], weight)
            for depth, (_, weight) in enumerate(MATCH_FEATURES.values())
        ],
    ]
    rate = F.lit(0.5)
    for keys, weight in levels:
        window = Window.partitionBy(*keys)
        rate = (F.sum("approvals").over(window) + weight * rate) / (
            F.sum("labels").over(window) + weight
        )

    # Safe to broadcast: the features have low cardinality, so the model has only a few dozen rows.
    model_df = F.broadcast(counts_df.select(*MATCH_FEATURES, rate.alias("p_correct")))
    scored_df = matches_df.where("role <> 'training'").join(
        model_df, list(MATCH_FEATURES)
    )
    return scored_df.select("sheet_row", "role", "is_correct", "p_correct")
