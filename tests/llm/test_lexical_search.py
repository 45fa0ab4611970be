import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from laurelink.llm import jobs
from laurelink.llm.lexical_search import search
from laurelink.llm.presence_masks import PresenceIndex
from laurelink.session import create_literal_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    documents,
    edge_case_rows,
    generate_prose,
    run_reference_sql,
)


def make_queries(spark, rows):
    df = create_literal_df(spark, rows, "item_id long, text string")
    return df.selectExpr(
        "*",
        *[f"1 AS {name}" for name in ("doc_id", "item_no", "block", "weight", "rank")],
    )


def extract_terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_search(rows, queries, top_k):
    corpus = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    doc_freqs = Counter(term for _, counts in corpus for term in counts)
    total_terms = sum(c.total() for _, c in corpus)
    norms = [
        75 + 25 * counts.total() * len(corpus) // total_terms for _, counts in corpus
    ]
    ranked = []
    for item_id, text in queries:
        idf_ratios = [
            (term, (2 * len(corpus) + 2) / (2 * doc_freqs[term] + 1))
            for term in extract_terms(text)
        ]
        weights = [
            (term, math.floor(1000 * math.log(ratio))) for term, ratio in idf_ratios
        ]
        scored = [
            (
                sum(
                    w * (10**9 * counts[term] // (1000 * counts[term] + 12 * norm))
                    for term, w in weights
                ),
                doc_id,
            )
            for (doc_id, counts), norm in zip(corpus, norms, strict=True)
        ]
        top_hits = sorted(
            scored, key=lambda entry: (-entry[0], entry[1] is None, entry[1])
        )[:top_k]
        ranked += [
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(top_hits, 1)
            if score > 0
        ]
    return ranked


@pytest.mark.parametrize(
    "bounds",
    [{}, {"block_weight": 2500, "shard_bits": 10_000}],
    ids=["default", "tiny"],
)
def test_rankings_match_brute_force_search(shuffling_spark, bounds):
    rng = random.Random(0)
    rows = edge_case_rows() + [
        (n, generate_prose(n, rng.randint(1, 120))) for n in range(100, 400)
    ]
    rows += [
        (n, generate_prose("copied", 30))
        for n in [None, *rng.sample(range(1000, 2000), 150)]
    ]
    queries = [(n, generate_prose(f"item {n}", rng.randint(1, 40))) for n in range(12)]
    queries += [
        (20, generate_prose("copied", 12)),
        (21, generate_prose("long", 700)),
        (22, "ONE one,one É é"),
        (23, "unheard-of"),
    ]
    queries += [
        (24, None),
        (25, ""),
        (26, "?!"),
        (None, "no id"),
        (27, "x" * 20_000),
        queries[0],
        (1, "two_words"),
    ]
    results_df = search(
        documents(shuffling_spark, rows),
        make_queries(shuffling_spark, queries),
        20,
        **bounds,
    )
    assert results_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(collect_rows(results_df), reference_search(rows, queries, 20))


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])]
)
def test_search_without_terms_returns_no_rows(spark, rows, items):
    assert search(documents(spark, rows), make_queries(spark, items)).count() == 0


def test_prunes_masks_with_low_score_upper_bound(monkeypatch):
    rng = np.random.default_rng(0)
    weights = np.arange(1, 71) ** 2
    impacts = rng.integers(450, 900, (70, 5000)) * (
        rng.random((70, 5000)) < 1 / np.arange(2, 72)[:, None]
    )
    index = PresenceIndex(*impacts.nonzero(), impacts[impacts > 0], 70)
    scored_docs = []
    score_fn = index.scores
    monkeypatch.setattr(
        index, "scores", lambda *args: scored_docs.extend(args[2]) or score_fn(*args)
    )
    top_docs, _ = index.best(np.arange(70), weights, 10)
    assert (
        top_docs.tolist() == np.argsort(-weights @ impacts, kind="stable")[:10].tolist()
    )
    assert len(scored_docs) < 250


def test_job_matches_reference_sql(spark, data_dir):
    folder = data_dir("sf0.01")
    assert_same_rows(
        collect_rows(jobs.search_documents(spark, folder)),
        run_reference_sql("best_documents", folder),
    )
