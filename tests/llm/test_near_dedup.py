import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from laurelink.llm import jobs, near_dedup
from laurelink.llm.fresh_bands import Bands, BandSearch, compute_signatures
from laurelink.llm.near_dedup import (
    DOCUMENT_WEIGHT,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from laurelink.llm.odd_sketches import SKETCH_BITS, SimilarityConfig
from laurelink.llm.rare_shingles import build_rare_shingle_buckets
from laurelink.llm.texts import select_id_and_text
from laurelink.session import create_literal_df
from laurelink.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    documents,
    edge_case_rows,
    generate_prose,
    run_reference_sql,
    split_words,
)


def shingles(text, size):
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_groups(rows, size):
    shingle_sets = [(doc_id, shingles(text, size)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(
        [item for item in shingle_sets if item[0] is not None and item[1]], 2
    ):
        if clusters[left_id] is not clusters[right_id] and 100 * len(
            left & right
        ) >= 80 * len(left | right):
            clusters |= dict.fromkeys(
                merged := clusters[left_id] | clusters[right_id], merged
            )
    return [
        (doc_id, len(shingle_set), min(clusters[doc_id]))
        for doc_id, shingle_set in shingle_sets
    ]


def mutate_text(text, num_changes, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def families(rng):
    """Generate variants of one text (most near the threshold), an edit chain, duplicates and texts sharing a passage."""
    texts = [
        mutate_text(generate_prose("crowd", 150), rng.randint(0, 11), rng)
        for _ in range(220)
    ]
    texts += [mutate_text(text, 2, rng) for text in texts[:60]] + [
        generate_prose("chain", 150)
    ]
    for _ in range(40):
        texts.append(mutate_text(texts[-1], 5, rng))
    texts += [generate_prose("copy", 40)] * 30 + [
        f"{generate_prose('passage', 80)} {generate_prose(n, 25)}" for n in range(60)
    ]
    return list(zip(rng.sample(range(100, 10_000), len(texts)), texts, strict=True))


@pytest.mark.parametrize("size", [2, 5])
def test_clusters_match_brute_force_with_small_tiles(shuffling_spark, size):
    rows = (
        families(random.Random(size))
        + edge_case_rows()
        + [(1, generate_prose("copy", 40))]
    )
    clusters_df = cluster_near_duplicates(
        documents(shuffling_spark, rows),
        SimilarityConfig(size),
        part_weight=40 * DOCUMENT_WEIGHT,
    )
    assert_same_rows(collect_rows(clusters_df), brute_force_groups(rows, size))


def test_similarity_threshold_is_exact(spark):
    words = [f"w{n}" for n in range(101)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:81]).upper()),
        (3, " ".join(words[21:])),
    ]
    clusters_df = cluster_near_duplicates(documents(spark, rows), SimilarityConfig(2))
    assert_same_rows(collect_rows(clusters_df), [(1, 100, 1), (2, 80, 1), (3, 79, 3)])


def test_odd_sketches_estimate_high_similarities():
    config = SimilarityConfig(2)
    rng = random.Random(0)
    for num_changes in (2, 10, 25):
        pairs = [
            (text := generate_prose(n, 400), mutate_text(text, num_changes, rng))
            for n in range(40)
        ]
        sketches = config.summaries(
            pa.array([text for pair in pairs for text in pair])
        )["sketch"]
        hamming_distances = np.unpackbits(
            np.bitwise_xor(sketches[::2], sketches[1::2]).view(np.uint8), axis=1
        ).sum(axis=1)
        estimates = 1 + SKETCH_BITS * np.log(
            1 - 2 * hamming_distances / SKETCH_BITS
        ) / (4 * 48 * 6)
        exact = [
            len(shingles(a, 2) & shingles(b, 2)) / len(shingles(a, 2) | shingles(b, 2))
            for a, b in pairs
        ]
        assert (
            abs(np.mean(estimates - exact)) < 0.01 and np.std(estimates - exact) < 0.04
        )
    assert config.may_be_similar(pa.chunked_array([sketches])).sum() == 2 * len(
        sketches
    )
    assert config.miss_rate < 1e-6


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of documents in each tile that is compared."""
    original_screen, sizes = near_dedup._screen, []

    def screen_spy(tiles_df, *args):
        sizes.extend(
            row["count"]
            for row in tiles_df.groupBy(near_dedup._TILE_KEYS).count().collect()
        )
        return original_screen(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_screen", screen_spy)
    return sizes


def test_large_cluster_scales_linearly_with_small_tiles(spark, tile_sizes):
    rng = random.Random(1)
    rows = [
        (n, mutate_text(generate_prose("family", 120), 2, rng)) for n in range(3000)
    ]
    clusters_df = cluster_near_duplicates(documents(spark, rows), SimilarityConfig(2))
    assert clusters_df.where("component_id = 0").count() == len(rows)
    assert sum(tile_sizes) < 3 * len(rows) and max(tile_sizes) < 120


def test_shared_passage_scales_linearly_without_missing_matches(spark, tile_sizes):
    # The base passage has 100 shingles. The only matches are between it and documents that add at most 25 more.
    passage = " ".join(f"w{n}" for n in range(104))
    extra_words = {0: 0} | {n: 20 + n % 10 for n in range(1, 3000)}
    rows = [
        (n, " ".join([passage, *(f"{n}-{k}" for k in range(count))]))
        for n, count in extra_words.items()
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), part_weight=80 * DOCUMENT_WEIGHT
    )
    assert_same_rows(
        collect_rows(clusters_df),
        [(n, 100 + count, 0 if count <= 25 else n) for n, count in extra_words.items()],
    )
    assert sum(tile_sizes) < 5 * len(rows)


def generate_numeric_texts(count, rng, planted=0):
    """Generate small-vocabulary texts with about 66% pairwise bigram similarity, plus `planted` variants near 80%."""
    sequences = [rng.choices(range(20), k=640) for _ in range(count)]
    for _ in range(planted):
        num_changes = rng.randint(150, 330)
        sequences.append(
            rng.choice(sequences)[num_changes:] + rng.choices(range(20), k=num_changes)
        )
    return [" ".join(map(str, sequence)) for sequence in sequences]


@pytest.mark.parametrize("across_tasks", [False, True])
def test_finds_all_matches_without_rare_shingles(
    spark, tile_sizes, monkeypatch, across_tasks
):
    if across_tasks:
        monkeypatch.setattr(Bands, "cheapest", lambda *_: Bands(number=16, length=2))
    rows = list(enumerate(generate_numeric_texts(300, random.Random(4), planted=150)))
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(2), part_weight=20 * DOCUMENT_WEIGHT
    )
    expected = brute_force_groups(rows, 2)
    assert_same_rows(collect_rows(clusters_df), expected)
    assert 30 < sum(doc_id != component for doc_id, _, component in expected) < 150
    assert sum(tile_sizes) < 20 * len(rows)


def test_band_search_comparisons_grow_subquadratically():
    def count_comparisons(num_docs):
        texts = pa.array(generate_numeric_texts(num_docs, random.Random(num_docs)))
        zeros = np.zeros(num_docs, int)
        assignments = {
            "component": np.arange(num_docs),
            "part": zeros,
            "low_part": zeros,
            "high_part": zeros,
        }
        search = BandSearch(
            pa.table(
                {
                    "text": texts,
                    **assignments,
                    **compute_signatures(SimilarityConfig(2), texts),
                }
            ),
            SimilarityConfig(2),
        )
        assert len(search.links()["other"]) == 0
        return search.compared

    assert count_comparisons(8000) < 8**1.6 * count_comparisons(1000)


def test_similar_texts_share_anchored_rare_shingle_bucket(spark):
    rng = random.Random(3)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(0, 18)))
        for _ in range(300)
    ]
    buckets = defaultdict(set)
    anchor_buckets = defaultdict(set)
    for row in build_rare_shingle_buckets(
        select_id_and_text(documents(spark, list(enumerate(texts)))),
        SimilarityConfig(1),
    ).collect():
        buckets[row.doc_id].add(row.bucket)
        anchor_buckets[row.doc_id] |= {row.bucket} if row.anchor else set()
    pairs = combinations(
        [(n, shingles(text, 1)) for n, text in enumerate(texts) if text], 2
    )
    similar_pairs = [
        (left, right)
        for (left, a), (right, b) in pairs
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    assert similar_pairs and all(
        anchor_buckets[left] & buckets[right] or anchor_buckets[right] & buckets[left]
        for left, right in similar_pairs
    )


def test_remaining_tiles_cover_exactly_the_anchored_cross_component_pairs(spark):
    rows = [(7, n, 1, 0 if n < 30 else n, n % 3 == 0) for n in range(50)]
    members_df = create_literal_df(
        spark,
        rows,
        "neighbourhood long, doc_id long, weight long, component long, anchor boolean",
    )
    candidate_pairs = [
        sorted((left.doc_id, right.doc_id))
        for left, right in combinations(
            near_dedup._build_remaining_tiles(members_df, 4).collect(), 2
        )
        if (left.part, left.partner) == (right.partner, right.part)
    ]
    assert sorted(candidate_pairs) == [
        [a, b] for a, b in combinations(range(50), 2) if b >= 30 and 0 in (a % 3, b % 3)
    ]


def test_merges_only_buckets_of_similar_documents(spark):
    rng = random.Random(2)
    unrelated_rows = [
        (n, [rng.getrandbits(63) for _ in range(8)], [n % 10, 10 + n // 10])
        for n in range(100)
    ]
    similar_rows = [(n, [n] * 8, [20, 21, 22 + n % 2]) for n in range(100, 130)]
    sketches_df = create_literal_df(
        spark,
        unrelated_rows + similar_rows,
        "doc_id long, sketch array<long>, buckets array<long>",
    )
    entries_df = sketches_df.selectExpr(
        "doc_id", "explode(buckets) AS bucket", "true AS anchor"
    )
    result_df = near_dedup._assign_neighbourhoods(
        entries_df, sketches_df.selectExpr("*", "1 AS weight"), SimilarityConfig()
    )
    assert sorted(
        row["count"] for row in result_df.groupBy("neighbourhood").count().collect()
    ) == [10] * 20 + [30]


def test_keeps_one_unmodified_document_per_cluster(spark):
    text = generate_prose(0, 300)
    docs_df = documents(
        spark,
        [(5, text), (3, text + " more"), (9, text), (4, None), (6, None), (None, text)],
    )
    assert_same_rows(
        collect_rows(drop_near_duplicates(docs_df)),
        collect_rows(docs_df.where("(doc_id IN (5, 9)) IS NOT TRUE")),
    )
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_reference_sql_and_brute_force(spark, data_dir):
    input_dir = data_dir("sf0.01")
    actual = collect_rows(jobs.find_near_duplicates(spark, input_dir))
    assert_same_rows(actual, run_reference_sql("near_duplicates", input_dir))
    expected = brute_force_groups(
        read_table(spark, input_dir, "documents").select("doc_id", "text").collect(), 2
    )
    assert_same_rows(actual, [(*row, row[0] == row[2]) for row in expected])
