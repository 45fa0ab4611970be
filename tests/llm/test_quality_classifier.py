import zlib

import numpy as np
import pyarrow as pa
import pytest

from laurelink.llm import jobs
from laurelink.llm.quality_classifier import (
    CHUNK_BYTES,
    CHUNK_STRIDE,
    FILTER_BYTES,
    ByteNetwork,
    TrainingConfig,
    fit_classifier,
    filter_by_quality_score,
    quality_score,
    generate_training_batches,
)
from laurelink.llm.selection import sample_labelled_documents
from laurelink.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    documents,
    generate_corrupted_text,
    labels,
    edge_case_rows,
    generate_prose,
)

SHORT_TRAINING = TrainingConfig(steps=40)


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(1)
    shapes = ((FILTER_BYTES, 256, 6), (12, 5), 5, 5, 1)
    return ByteNetwork(
        *[rng.normal(0, 0.3, shape).astype(np.float32) for shape in shapes]
    )


def reference_probability(network, content):
    content = content.ljust(CHUNK_BYTES, b"\xff")
    chunk_logits = []
    for start in [
        *range(0, len(content) - CHUNK_BYTES, CHUNK_STRIDE),
        len(content) - CHUNK_BYTES,
    ]:
        windows = np.lib.stride_tricks.sliding_window_view(
            list(content[start : start + CHUNK_BYTES]), FILTER_BYTES
        )
        activations = network.filters[np.arange(FILTER_BYTES), windows].sum(axis=1)
        pooled = np.append(
            activations.max(axis=0),
            np.ptp([half.max(axis=0) for half in np.split(activations, 2)], axis=0),
        )
        chunk_logits.append(
            np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
            @ network.output
        )
    return 1 / (
        1 + np.exp(-np.mean(chunk_logits, dtype=float) - network.output_bias[0])
    )


def test_scores_match_reference_convolution_over_full_text(spark, network):
    scored_rows = collect_rows(
        documents(spark, edge_case_rows()).select(
            "text", quality_score(spark, network).alias("value")
        )
    )
    assert len(scored_rows) == len(edge_case_rows())
    for row in scored_rows:
        assert row["value"] == pytest.approx(
            reference_probability(network, (row["text"] or "").encode()), abs=1e-5
        )
        assert row["value"] == network.probabilities(pa.array([row["text"] or ""]))[0]


def test_gradients_match_finite_differences(network):
    network = ByteNetwork(*[weights.astype(float) for weights in network])
    chunks = np.random.default_rng(2).integers(0, 256, (3, 1, CHUNK_BYTES), np.uint8)
    targets = np.array([1.0, 0.0, 1.0])

    def compute_loss():
        probabilities = np.array(
            [reference_probability(network, chunk.tobytes()) for chunk in chunks]
        )
        return -np.mean(np.log(np.where(targets, probabilities, 1 - probabilities)))

    for weights, gradient in zip(
        network, network.gradients(chunks, targets), strict=True
    ):
        index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weights.flat[index] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            gradient.flat[index], rel=1e-3
        )


def test_drops_unseen_corrupted_text_and_preserves_clean_rows(spark):
    rows = [
        (
            n,
            (
                generate_corrupted_text(n // 3, 100)
                if n % 3 == 0
                else generate_prose(n, 100)
            ),
        )
        for n in range(900)
    ]
    model = fit_classifier(
        documents(spark, rows[:600]),
        labels(spark, [(n, int(n % 3 > 0)) for n in range(600)]),
    )
    # The last document must be rejected despite its clean prefix.
    test_df = documents(
        spark,
        [
            *rows[600:],
            (900, generate_prose(0, 500) + " " + generate_corrupted_text(0, 8000)),
        ],
    )
    assert_same_rows(
        collect_rows(filter_by_quality_score(test_df, model)),
        collect_rows(test_df.where("doc_id % 3 > 0")),
    )


def test_training_ignores_row_order_and_invalid_or_duplicate_labels(spark):
    label_rows = [(n, n % 2) for n in range(-3, 17)]
    model = fit_classifier(
        documents(spark, edge_case_rows()), labels(spark, label_rows), SHORT_TRAINING
    )
    dirty_label_rows = [
        *label_rows[::-1],
        label_rows[0],
        (None, 1),
        (5, None),
        (7, 3),
        (999, 0),
    ]
    retrained_model = fit_classifier(
        documents(spark, edge_case_rows()[::-1], 5),
        labels(spark, dirty_label_rows),
        SHORT_TRAINING,
    )
    assert all(map(np.array_equal, model, retrained_model))


def test_training_batches_cover_every_chunk_of_long_text(spark):
    texts = {0: generate_prose("long", 6000), 1: "short"}
    sample_df = sample_labelled_documents(
        documents(spark, texts.items()), labels(spark, [(0, 0), (1, 1)]), 2
    )
    chunks_by_label = {0: set(), 1: set()}
    for chunks, targets in generate_training_batches(
        sample_df, TrainingConfig(steps=200), np.random.default_rng(0)
    ):
        for doc_chunks, label in zip(chunks, targets, strict=True):
            chunks_by_label[label].update(chunk.tobytes() for chunk in doc_chunks)
    content = texts[0].encode()
    starts = [
        *range(0, len(content) - CHUNK_BYTES, CHUNK_STRIDE),
        len(content) - CHUNK_BYTES,
    ]
    assert len(starts) > 500 and chunks_by_label[0] == {
        content[start : start + CHUNK_BYTES] for start in starts
    }
    assert chunks_by_label[1] == {b"short".ljust(CHUNK_BYTES, b"\xff")}


def test_sample_is_bounded_and_conflicting_labels_resolve_to_bad(spark):
    docs_df = documents(spark, edge_case_rows())
    labels_df = labels(spark, [(n, 1) for n in range(100)] + [(3, 0)])
    assert sample_labelled_documents(docs_df, labels_df, 4).count() == 4
    assert [
        row.doc_id
        for row in sample_labelled_documents(docs_df, labels_df, 100)
        .where("NOT good")
        .collect()
    ] == [3]


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_classifier(documents(spark, []), labels(spark, []))
    assert model.probabilities(pa.array(["", "some text"])).tolist() == [0.5, 0.5]
    assert filter_by_quality_score(documents(spark, []), model).count() == 0


def test_job_classifies_held_out_documents_accurately(spark, data_dir):
    scored_df = jobs.classify_quality(spark, data_dir("sf0.1"))
    rows = collect_rows(
        scored_df.join(read_table(spark, data_dir("sf0.1"), "labels"), "doc_id", "left")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    for quality, min_recall in ((0, 0.97), (1, 0.995)):
        assert (
            np.mean(
                [
                    r["predicted"] == quality
                    for r in rows
                    if r["held_out"] and r["quality"] == quality
                ]
            )
            > min_recall
        )
