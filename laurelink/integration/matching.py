"""Match awards to catalogue artists by name, the only attribute the two sources share.

The text to match for an award (its credit, falling back to the performer among its contributors,
then its nominee) can be selected without the catalogue, because text that yields no key cannot
match anything. The whole fallback chain therefore needs only one lookup in the name index.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.functions import credits, names
from laurelink.functions.categories import is_person_category
from laurelink.functions.numbers import flag
from laurelink.functions.text import has_text
from laurelink.operators.lookup import lookup
from laurelink.operators.repeats import split_shared_key_candidates
from laurelink.operators.sizing import has_full_scan_parallelism, ensure_min_parallelism
from laurelink.sources.buckets import Bucketed

AWARD_ID = "source_row_number"
MATCH_METHODS = ("exact", "split", "workers", "nominee", "fuzzy", "none")
ARTIST_SOURCES = ("credit", "workers", "nominee", "none")


def get_matchable_keys(artists: DataFrame | Bucketed) -> DataFrame:
    """Return the distinct matchable ``artist_key`` values with their ``match_key``."""
    artist_keys = (
        artists.keys
        if isinstance(artists, Bucketed)
        else artists.select("artist_key").distinct()
    )
    match_keys = artist_keys.withColumn(
        "match_key", names.match_key(F.col("artist_key"))
    )
    return match_keys.where(names.is_matchable(F.col("match_key")))


def build_name_index(
    performers: DataFrame | Bucketed, lookups: DataFrame | None = None
) -> DataFrame:
    """Map each match key to a catalogue artist: the smallest of the ``n_keys`` artist keys that share it.

    If given, ``lookups`` must contain every key to be looked up, as other match keys may be pruned.
    """
    keys = get_matchable_keys(performers)
    if lookups is not None:
        keys, _ = split_shared_key_candidates(keys, ["match_key"], lookups)
    return keys.groupBy("match_key").agg(
        F.min("artist_key").alias("artist_key"), F.count("*").alias("n_keys")
    )


def parse_credits(awards: DataFrame) -> DataFrame:
    """Add ``worker_credit`` (the bracketed performer at the end of ``workers``) and ``is_aggregate_credit``."""
    artist = F.col("artist")
    bracket_key = F.col("bracket_key")
    named_key = names.match_key(
        F.when(F.col("has_artist"), artist).otherwise(F.col("nominee"))
    )
    is_aggregate = names.is_blocked(F.col("named_key")) | (
        ~F.col("has_artist") & names.is_blocked(bracket_key)
    )
    return (
        awards.withColumns(
            {
                "has_artist": has_text(artist),
                "bracket": credits.final_bracket(F.col("workers")),
            }
        )
        .withColumns(
            {"bracket_key": names.match_key(F.col("bracket")), "named_key": named_key}
        )
        .select(
            *awards.columns,
            F.when(~credits.is_generic_remark(bracket_key), F.col("bracket")).alias(
                "worker_credit"
            ),
            flag(is_aggregate).alias("is_aggregate_credit"),
        )
    )


def build_credit_lookups(
    credits_df: DataFrame, id_column: str, *passthrough_columns: str
) -> DataFrame:
    """Explode each ``credit`` into ``match_key`` lookup rows: the full credit at ``pos`` 0, then its parts.

    Credit-level metadata, including ``passthrough_columns``, is stored on the first row only.
    """
    credit = F.col("credit")
    credit_key = names.artist_key(credit).alias("own_key")
    parts = credits.split_credit(credit).alias("pieces")
    metadata = F.struct(
        *passthrough_columns, "own_key", F.size("pieces").alias("n_pieces")
    )
    candidate_names = F.concat(F.array(credit), F.array_remove("pieces", credit))
    return (
        credits_df.select("*", credit_key, parts)
        .select(id_column, metadata.alias("known"), F.posexplode_outer(candidate_names))
        .select(
            id_column,
            F.expr("if(pos > 0, NULL, known) AS known"),
            "pos",
            names.match_key(F.col("col")).alias("match_key"),
        )
    )


def resolve_credits(
    lookups: DataFrame, name_index: DataFrame, id_column: str
) -> DataFrame:
    """Return one row per credit: passthrough columns, ``method``, ``artist_key``, ``matched_keys`` and ``n_pieces``.

    A match on the full credit takes precedence over matches on its parts, so a group is not
    mistaken for its members. An unmatched credit keeps its own key.
    """
    matches_expr = "sort_array(collect_list(struct(pos, artist_key)) FILTER (WHERE artist_key IS NOT NULL)) AS hits"
    method_expr = "CASE WHEN size(hits) = 0 THEN 'none' WHEN hits[0].pos = 0 THEN 'exact' ELSE 'split' END AS method"
    output_exprs = {
        "artist_key": "coalesce(get(hits, 0).artist_key, own_key)",
        "matched_keys": "if(method = 'exact', slice(hits.artist_key, 1, 1), array_distinct(hits.artist_key))",
        "n_pieces": "if(method = 'exact', 1, n_pieces)",
    }
    return (
        lookup(
            lookups,
            {"match_key": name_index.select("match_key", "artist_key")},
            [id_column],
            costly_rows=True,
        )
        .groupBy(id_column)
        .agg(F.any_value("known", True).alias("known"), F.expr(matches_expr))
        .selectExpr(id_column, "known.*", "hits", method_expr)
        .withColumns({name: F.expr(sql) for name, sql in output_exprs.items()})
        .drop("own_key", "hits")
    )


def _select_credits(parsed_awards: DataFrame) -> DataFrame:
    """Select the credit text to match for each award and record its ``artist_source``."""
    has_artist = has_text(F.col("artist"))
    is_aggregate = F.col("is_aggregate_credit") == 1
    performer = F.col("performer")
    source = F.col("artist_source")
    use_nominee = (
        is_person_category(F.col("category"))
        & has_text(F.col("nominee"))
        & names.artist_key(performer).isNull()
    )
    aggregate_source = (
        F.when(has_artist, "credit")
        .when(has_text(F.col("workers")), "workers")
        .otherwise("nominee")
    )
    selected_source = (
        F.when(is_aggregate, aggregate_source)
        .when(use_nominee, "nominee")
        .when(has_artist, "credit")
        .when(performer.isNotNull(), "workers")
        .otherwise("none")
    )
    credit = (
        F.when(is_aggregate, None)
        .when(source == "nominee", F.col("nominee"))
        .otherwise(performer)
    )
    return (
        parsed_awards.withColumn(
            "performer",
            F.when(has_artist, F.col("artist")).otherwise(F.col("worker_credit")),
        )
        .withColumn("artist_source", selected_source)
        .select(AWARD_ID, source, "is_aggregate_credit", credit.alias("credit"))
    )


def build_award_lookups(awards: DataFrame) -> DataFrame:
    """Apply ``build_credit_lookups`` to every award. This is the catalogue-independent phase of matching."""
    award_texts = awards.select(AWARD_ID, "category", "nominee", "artist", "workers")
    if not has_full_scan_parallelism(awards):
        award_texts = ensure_min_parallelism(award_texts, AWARD_ID)
    return build_credit_lookups(
        _select_credits(parse_credits(award_texts)),
        AWARD_ID,
        "artist_source",
        "is_aggregate_credit",
    )


def match_awards(awards: DataFrame, name_index: DataFrame) -> DataFrame:
    """Return one row per award with its matched catalogue artists and match method."""
    return resolve_awards(build_award_lookups(awards), name_index)


def resolve_awards(lookups: DataFrame, name_index: DataFrame) -> DataFrame:
    """Run the second phase of ``match_awards`` on precomputed ``build_award_lookups`` output."""
    return resolve_credits(lookups, name_index, AWARD_ID).selectExpr(
        AWARD_ID,
        "if(method = 'none' OR artist_source = 'credit', method, artist_source) AS match_method",
        "artist_source",
        "artist_key",
        "matched_keys",
        """CASE WHEN artist_key IS NULL THEN 0
                WHEN artist_source = 'credit' THEN n_pieces
                WHEN artist_source = 'nominee' THEN 1
                WHEN method <> 'none' THEN size(matched_keys)
                ELSE greatest(n_pieces, 1)
           END AS credit_artist_count""",
        "is_aggregate_credit",
    )
