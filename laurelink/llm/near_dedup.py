"""Near-duplicate detection: MinHash LSH finds candidates, odd sketches filter them, and exact Jaccard verifies them.

Candidate pairs are never materialized as rows. The LSH buckets of a family of near-duplicates are
merged into one *neighbourhood*, and neighbourhoods are split into *tiles* of bounded size. Each tile
compares sketches first, fetches texts only for documents that still have a candidate match, and
emits just enough edges to connect them.

1. A small neighbourhood is a single tile. A large one is randomly partitioned twice, which
   connects even a huge family of near-duplicates in linear time.
2. If many documents remain outside its main component, they share a passage rather than being
   duplicates. Such a *skewed* neighbourhood is regrouped by its rarest shingles, which separates
   documents that cannot be similar.
3. A skewed neighbourhood without rare shingles stays *dense*. It is split with ``fresh_bands``:
   across tasks when that shuffles less than pairing its parts would, and within each tile.
4. Documents still outside the main component are compared with the rest of their neighbourhood, so
   no edge that could merge two components is skipped.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurelink.llm.fresh_bands import (
    PILOT_SAMPLE_SIZE,
    SIGNATURE_BYTES,
    Bands,
    BandSearch,
    to_byte_matrix,
    compute_signatures,
)
from laurelink.llm.odd_sketches import SimilarityConfig, sketch_distance
from laurelink.llm.rare_shingles import build_rare_shingle_buckets
from laurelink.llm.selection import flag_listed_keys
from laurelink.llm.tasks import (
    SLICE_BYTES,
    ColumnBatch,
    split_balanced_slices,
    map_batches,
    map_groups,
    map_text_slices,
)
from laurelink.llm.texts import select_id_and_text
from laurelink.operators.graph import connected_components
from laurelink.operators.groups import first_per_group
from laurelink.operators.lookup import lookup
from laurelink.operators.sizing import get_shuffle_partitions, ensure_min_parallelism
from laurelink.sources.scratch import stage

# A document's weight is its byte size plus this overhead, which bounds both the bytes and the documents per part.
DOCUMENT_WEIGHT = 8 << 10
# Weight of the parts paired in the final pass. The first pass uses an eighth of this to reduce comparisons.
PART_WEIGHT = 4 << 20
# Above this many parts outside the main component, regrouping is cheaper than pairing them. Both find all edges.
SKEW_THRESHOLD_PARTS = 4
# Part weight multiplier for dense neighbourhoods, whose tiles can be larger because they do not compare every pair.
DENSE_PART_FACTOR = 6

_SUMMARY_SCHEMA = "doc_id long, weight long, n_shingles long, digest binary, sketch array<long>, buckets array<long>"
_EDGE_SCHEMA = "component long, other long"
_SIGNATURE_SCHEMA = "component long, text string, samples binary, sketch binary"
_ENTRY_BATCH_SIZE = 1 << 18
_MEMBER_COLUMNS = ["doc_id", "weight", "sketch"]
_TILE_KEYS = ["neighbourhood", "low_part", "high_part"]
_TILE_SCHEMA = "neighbourhood long, low_part long, high_part long, part long, doc_id long, component long, sketch array<long>"


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    part_weight: int = PART_WEIGHT,
) -> DataFrame:
    """Cluster documents into connected components of similar texts.

    Returns one row per input row: ``doc_id``, ``n_shingles``, and ``component_id``, the lowest id
    in its component.

    Words are ASCII-lowercased. A text shorter than a shingle counts as one shingle; a text that is
    null or has no words has none and matches nothing. Rows that share an id count as one document,
    which can match through any of their texts. A row with a null id matches nothing and has no
    component. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(documents)

    def summarize(batch: pa.RecordBatch) -> ColumnBatch:
        return {
            "doc_id": batch["doc_id"],
            "weight": batch["weight"],
            **similarity.summaries(batch["text"]),
        }

    weighted_texts = texts.withColumn(
        "weight", F.octet_length("text") + DOCUMENT_WEIGHT
    )
    summaries = stage(map_text_slices(weighted_texts, summarize, _SUMMARY_SCHEMA))
    eligible = summaries.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = stage(
        first_per_group(
            eligible, ["digest"], ["doc_id"], totals={"copies": F.count("*")}
        )
    )
    originals = distinct_sets.where("copies > 1").selectExpr(
        "digest", "doc_id AS original"
    )
    exact_edges = lookup(
        eligible.select("doc_id", "digest"), {"digest": originals}, ["doc_id"]
    ).select("doc_id", "original")

    bucket_entries = distinct_sets.select(
        "doc_id", F.explode("buckets").alias("bucket"), F.lit(True).alias("anchor")
    )
    members = stage(_assign_neighbourhoods(bucket_entries, distinct_sets, similarity))
    part_counts = members.groupBy("neighbourhood").agg(
        F.ceil(8 * F.sum("weight") / part_weight).alias("parts")
    )
    members = lookup(members, {"neighbourhood": part_counts}, ["doc_id"])
    candidates = _screen(_build_random_tiles(members), similarity)
    multipart_members = members.where("parts > 1")
    # Fetch every text that a later step may need, so the full corpus is searched only once.
    texts = stage(
        _get_member_texts(
            candidates.select("doc_id").union(multipart_members.select("doc_id")), texts
        )
    )
    components = connected_components(
        exact_edges.union(_find_edges(candidates, texts, similarity))
    )

    multipart_members = multipart_members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    multipart_members = stage(
        multipart_members.withColumn("component", F.coalesce("component", "doc_id"))
    )
    if not multipart_members.isEmpty():
        remaining_edges = stage(
            _find_remaining_edges(multipart_members, texts, similarity, part_weight)
        )
        if not remaining_edges.isEmpty():
            components = _apply_component_merges(
                components, connected_components(remaining_edges)
            )

    clustered = summaries.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return clustered.select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return, unchanged, the rows whose id is null or the lowest in its ``cluster_near_duplicates`` cluster."""
    duplicate_ids = (
        cluster_near_duplicates(documents, similarity)
        .where("doc_id <> component_id")
        .select("doc_id")
    )
    return (
        flag_listed_keys(documents, F.col("doc_id"), duplicate_ids)
        .where("NOT listed")
        .select("row.*")
    )


def _assign_neighbourhoods(
    entries: DataFrame, summaries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign documents to neighbourhoods, keeping every bucket with several ``entries`` whole in one of them.

    A bucket's leader is its lowest id, and a document's *family* is the lowest of its leaders within
    the sketch distance threshold. If most members of a bucket are close to its leader, the bucket is
    merged into their lowest family, so near-duplicates are compared once or twice instead of in every
    band. Other buckets come from chance collisions or a shared passage and stay separate, since
    merging them would only add comparisons.
    A document is an ``anchor`` of a neighbourhood if it is an anchor in any of its buckets there.
    """
    sketches = summaries.select(_MEMBER_COLUMNS)
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
        .where("n > 1")
    )
    leaders = shared_buckets.join(sketches, "doc_id").selectExpr(
        "bucket", "doc_id AS leader", "sketch AS lead"
    )

    is_close = (
        sketch_distance(F.col("sketch"), F.col("lead")) <= similarity.max_distance
    )
    family = F.min(F.when(is_close, F.col("leader"))).over(Window.partitionBy("doc_id"))
    entries = (
        lookup(entries, {"bucket": leaders}, ["doc_id"])
        .where("leader IS NOT NULL")
        .join(sketches, "doc_id")
    )
    entries = stage(
        entries.select(
            "bucket",
            "anchor",
            *_MEMBER_COLUMNS,
            F.when(is_close, family).alias("family")
        )
    )

    bucket_mapping = entries.groupBy("bucket").agg(
        F.expr("if(2 * count(family) > count(*), min(family), bucket) AS home")
    )
    assigned = lookup(entries, {"bucket": bucket_mapping}, ["doc_id"])
    return assigned.groupBy(F.col("home").alias("neighbourhood"), *_MEMBER_COLUMNS).agg(
        F.max("anchor").alias("anchor")
    )


def _find_main_components(members: DataFrame) -> DataFrame:
    """Return each neighbourhood's largest component by weight (``main``) and its total member and anchor weights."""
    weight_aggs = [
        F.sum("weight").alias("weight"),
        F.expr("sum(if(anchor, weight, 0)) AS anchors"),
    ]
    components = members.groupBy("neighbourhood", "component").agg(*weight_aggs)
    return components.groupBy("neighbourhood").agg(
        F.max(F.struct("weight", "anchors", "component")).alias("main"),
        F.sum("weight").alias("all_weight"),
        F.sum("anchors").alias("all_anchors"),
    )


def _regroup_skewed_neighbourhoods(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    skew_threshold: int,
) -> DataFrame:
    """Regroup neighbourhoods by rare shingles if the weight outside their main component exceeds ``skew_threshold``."""
    skewed = _find_main_components(members).where(
        F.col("all_weight") - F.col("main.weight") > skew_threshold
    )
    if skewed.isEmpty():
        return members
    flagged = lookup(
        members,
        {"neighbourhood": skewed.selectExpr("neighbourhood", "true AS in_crowd")},
        ["doc_id"],
    )
    skewed_members = stage(
        flagged.where("in_crowd").select(*_MEMBER_COLUMNS, "component").distinct()
    )
    components = skewed_members.select("doc_id", "component").distinct()

    entries = stage(
        build_rare_shingle_buckets(
            _get_member_texts(skewed_members, texts), similarity
        ).join(components, "doc_id")
    )
    buckets = entries.groupBy("bucket").agg(
        F.expr("any(anchor) AND min(component) < max(component) AS is_open")
    )
    entries = lookup(
        entries.drop("component"), {"bucket": buckets.where("is_open")}, ["doc_id"]
    )
    regrouped = _assign_neighbourhoods(
        stage(entries.where("is_open")), skewed_members, similarity
    ).join(components, "doc_id")
    return stage(
        flagged.where("in_crowd IS NULL").select(regrouped.columns).union(regrouped)
    )


def _find_remaining_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, part_weight: int
) -> DataFrame:
    """Find the edges that random tiling missed in multi-part neighbourhoods."""
    members = _regroup_skewed_neighbourhoods(
        members, texts, similarity, SKEW_THRESHOLD_PARTS * part_weight
    )
    unresolved_weight = F.least(
        F.col("all_weight") - F.col("main.weight"), "all_anchors"
    )
    dense = _find_main_components(members).select(
        "neighbourhood", (unresolved_weight > part_weight).alias("dense")
    )
    dense = stage(dense.where("dense"))
    flagged = lookup(members, {"neighbourhood": dense}, ["doc_id"])
    candidates = _screen(
        _build_remaining_tiles(flagged.where("dense IS NULL"), part_weight), similarity
    )
    edges = _find_edges(candidates, texts, similarity)
    if dense.isEmpty():
        return edges
    dense_texts = texts.join(
        flagged.where("dense").select("doc_id", "component").distinct(), "doc_id"
    )
    return edges.union(
        _find_dense_edges(
            stage(dense_texts), similarity, DENSE_PART_FACTOR * part_weight
        )
    )


def _find_dense_edges(
    dense_texts: DataFrame, similarity: SimilarityConfig, part_weight: int
) -> DataFrame:
    """Find edges that connect the ``component`` of each ``text`` to the components of all similar texts."""

    def add_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for rows in (
                batch[row_slice]
                for row_slice in split_balanced_slices(
                    batch["weight"].to_numpy(), SLICE_BYTES
                )
            ):
                yield {
                    "component": rows["component"],
                    "text": rows["text"],
                    **compute_signatures(similarity, rows["text"]),
                }

    weighted_texts = ensure_min_parallelism(dense_texts, "doc_id").withColumn(
        "weight", F.octet_length("text") + DOCUMENT_WEIGHT
    )
    id_and_weight = {
        "doc_id": F.monotonically_increasing_id(),
        "weight": F.octet_length("text") + SIGNATURE_BYTES,
    }
    signatures = stage(
        map_batches(weighted_texts, add_signatures, _SIGNATURE_SCHEMA).withColumns(
            id_and_weight
        )
    )
    buckets = stage(
        _rebucket_signatures(signatures, similarity, part_weight)
    ).withColumn("anchor", F.lit(True))
    tiles = stage(
        _build_remaining_tiles(buckets, part_weight).select(
            *_TILE_KEYS, "part", "doc_id"
        )
    )
    return _map_tiles(
        tiles.join(signatures, "doc_id"),
        lambda tile: BandSearch(tile, similarity).links(),
        _EDGE_SCHEMA,
    )


def _rebucket_signatures(
    signatures: DataFrame, similarity: SimilarityConfig, part_weight: int
) -> DataFrame:
    """Return each text's bucket per band as its ``neighbourhood``, using the banding that minimizes tiles per text."""
    row_count, total_weight = signatures.select(F.count("*"), F.sum("weight")).first()
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(row_count))
    pilot = (
        signatures.where(sample_key < 2 * PILOT_SAMPLE_SIZE)
        .orderBy(sample_key)
        .limit(PILOT_SAMPLE_SIZE)
        .select("samples")
        .toArrow()
    )
    bands = Bands.cheapest(
        to_byte_matrix(pilot[0].combine_chunks()),
        total_weight / part_weight,
        similarity,
    )

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            by_sample = to_byte_matrix(batch["samples"]).T.copy()
            step = _ENTRY_BATCH_SIZE // len(batch) + 1
            for start in range(0, bands.number, step):
                keys = bands.keys(by_sample, start, start + step)
                members = {
                    name: np.tile(batch[name], len(keys))
                    for name in ("doc_id", "component", "weight")
                }
                yield {
                    "neighbourhood": (
                        (start + np.arange(len(keys))[:, None]) << 32 | keys
                    ).ravel(),
                    **members,
                }

    rows = signatures.select(
        "doc_id", "component", F.col("weight").cast("long"), "samples"
    )
    return map_batches(
        rows,
        assign_buckets,
        "neighbourhood long, doc_id long, component long, weight long",
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return (
        flag_listed_keys(texts, F.col("doc_id"), members.select("doc_id"))
        .where("listed")
        .select("row.*")
        .distinct()
    )


def _apply_component_merges(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap each node's component to the component it was merged into."""
    joined = lookup(
        components, {"component": merges.toDF("component", "merged")}, ["node"]
    )
    non_root_nodes = joined.where("node <> component").selectExpr(
        "node", "coalesce(merged, component) AS component"
    )
    return non_root_nodes.union(merges)


def _random_part(n_parts: Column | str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), n_parts)


def _build_random_tiles(members: DataFrame) -> DataFrame:
    first_part = _random_part("parts", 1)
    second_part = F.col("parts") + _random_part("parts", 2)
    parts = F.when(F.col("parts") > 1, F.array(first_part, second_part)).otherwise(
        F.array(first_part)
    )
    tiles = members.withColumn("part", F.explode(parts))
    return tiles.withColumns(
        {
            "low_part": F.col("part"),
            "high_part": F.col("part"),
            "component": F.col("doc_id"),
        }
    )


def _build_remaining_tiles(members: DataFrame, part_weight: int) -> DataFrame:
    """Pair the parts of each neighbourhood, unless both are in its main component or neither contains anchors.

    Parts are numbered by kind: main anchors, other anchors, other members, then main members. In
    this order, the parts that each kind is paired with form a contiguous range.
    """
    main_weight = F.col("main.weight")
    main_anchor_weight = F.col("main.anchors")
    other_anchor_weight = F.col("all_anchors") - main_anchor_weight
    weights = (
        main_anchor_weight,
        other_anchor_weight,
        F.col("all_weight") - main_weight - other_anchor_weight,
        main_weight - main_anchor_weight,
    )
    bounds = F.array(
        F.lit(0), *accumulate(F.ceil(weight / part_weight) for weight in weights)
    ).alias("bounds")
    layouts = _find_main_components(members).select(
        "neighbourhood", F.col("main.component").alias("main"), bounds
    )

    def get_part_range(first_kind: int, last_kind: int) -> Column:
        return F.struct(
            F.col("bounds")[first_kind].alias("start"),
            F.col("bounds")[last_kind + 1].alias("end"),
        )

    def build_pairing(kind: int, *partner_kinds: int) -> Column:
        return F.struct(
            get_part_range(kind, kind).alias("own"),
            get_part_range(*partner_kinds).alias("partners"),
        )

    is_main = F.col("component") == F.col("main")
    is_anchor = F.col("anchor")
    pairing = (
        F.when(is_anchor & is_main, build_pairing(0, 1, 2))
        .when(is_anchor, build_pairing(1, 0, 3))
        .when(~is_main, build_pairing(2, 0, 1))
    )
    tiles = (
        lookup(members, {"neighbourhood": layouts}, ["doc_id"])
        .select("*", F.inline(F.array(pairing.otherwise(build_pairing(3, 1, 1)))))
        .where("partners.start < partners.end")
        .withColumn(
            "part", F.col("own.start") + _random_part(F.expr("own.end - own.start"))
        )
        .withColumn(
            "partner", F.expr("explode(sequence(partners.start, partners.end - 1))")
        )
    )
    return tiles.withColumns(
        {
            "low_part": F.least("part", "partner"),
            "high_part": F.greatest("part", "partner"),
        }
    )


def _map_tiles(
    tiles: DataFrame, func: Callable[[pa.Table], ColumnBatch], schema: str
) -> DataFrame:
    # Comparisons dominate the cost, so partitions must not be coalesced just because they are small in bytes.
    return map_groups(
        tiles.repartition(get_shuffle_partitions(tiles.sparkSession), *_TILE_KEYS),
        _TILE_KEYS,
        func,
        schema,
    )


def _screen(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep the members of each tile that are in at least one pair passing the sketch filter."""
    columns = [field.split()[0] for field in _TILE_SCHEMA.split(",")]

    def filter_candidates(tile: pa.Table) -> ColumnBatch:
        candidates = tile.filter(_candidate_pair_mask(tile, similarity).any(axis=1))
        return {name: candidates[name] for name in columns}

    return stage(_map_tiles(tiles.select(columns), filter_candidates, _TILE_SCHEMA))


def _find_edges(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between components that connect all similar documents in each tile."""
    candidate_texts = lookup(candidates, {"doc_id": texts}, _TILE_KEYS)
    return map_groups(
        candidate_texts,
        _TILE_KEYS,
        lambda tile: _verify_candidate_pairs(tile, similarity),
        _EDGE_SCHEMA,
    )


def _candidate_pair_mask(tile: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Return an ``[i, j]`` mask of the cross-component pairs assigned to this tile that pass the sketch filter."""
    component = tile["component"].to_numpy()
    part = tile["part"].to_numpy()
    is_assigned = (part[:, None] != part) | (
        tile["low_part"][0] == tile["high_part"][0]
    )
    return (
        is_assigned
        & (component[:, None] != component)
        & similarity.may_be_similar(tile["sketch"])
    )


def _verify_candidate_pairs(
    tile: pa.Table, similarity: SimilarityConfig
) -> ColumnBatch:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs that are already connected."""
    shingle_sets = similarity.exact_sets(tile["text"].combine_chunks())
    old_labels = tile["component"].to_numpy()
    labels = old_labels.copy()
    for i, is_candidate in enumerate(np.triu(_candidate_pair_mask(tile, similarity))):
        candidates = np.flatnonzero(is_candidate & (labels != labels[i]))
        if len(candidates):
            matched_labels = labels[
                [
                    i,
                    *candidates[
                        similarity.are_similar(
                            shingle_sets[i], [shingle_sets[j] for j in candidates]
                        )
                    ],
                ]
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return {
        "component": old_labels[old_labels != labels],
        "other": labels[old_labels != labels],
    }
