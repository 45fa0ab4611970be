import random
import zlib
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from laurelink.llm import jobs
from laurelink.llm.backoff_automaton import Smoothing
from laurelink.llm.language_model import score_documents
from laurelink.operators.sizing import get_shuffle_partitions
from laurelink.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import documents, edge_case_rows, split_words

END_TOKEN = " "


class ReferenceModel:
    """Reference n-gram model that computes the same smoothing recursively from in-memory counts."""

    def __init__(self, texts, smoothing):
        self.smoothing = smoothing
        self.grams = Counter()
        self.histories = Counter()
        for history, word in (event for text in texts for event in self.events(text)):
            for start in range(len(history) + 1):
                self.grams[history[start:], word] += 1
                self.histories[history[start:]] += 1
        self.words = [word for history, word in self.grams if not history]

    def events(self, text):
        tokens = (END_TOKEN, *split_words(text, lower=True), END_TOKEN)
        return [
            (tokens[max(i - self.smoothing.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, word):
        if not history:
            return max(self.grams[(), word], 1) / (self.histories[()] + 1)
        count = self.histories[history]
        backoff_prob = self.probability(history[1:], word)
        pseudocount = self.smoothing.strength * count**self.smoothing.growth
        return (
            (self.grams[history, word] + pseudocount * backoff_prob)
            / (count + pseudocount)
            if count
            else backoff_prob
        )

    def scores(self, text):
        counts = [self.grams[(), word] for _, word in self.events(text)]
        total_tokens = self.histories[()]
        base_score = sum(
            log10((count + 1) / (total_tokens + len(self.words) + 1))
            for count in counts
        )
        score = sum(log10(self.probability(*event)) for event in self.events(text))
        return len(counts), sum(map(bool, counts)), total_tokens, base_score, score


def repetitive_rows():
    rng = random.Random(0)
    return [
        (n, " ".join(rng.choices("aAbcdefg", range(8, 0, -1), k=rng.randrange(40))))
        for n in range(100, 400)
    ]


@pytest.mark.parametrize(
    ("order", "blocks_per_sum"), [(1, 4096), (2, 4096), (3, 4), (4, 16)]
)
def test_automaton_scores_match_recursive_reference(spark, order, blocks_per_sum):
    rows = edge_case_rows() + repetitive_rows()
    smoothing = Smoothing(order)
    is_train = {doc_id: doc_id is not None and doc_id % 3 != 0 for doc_id, _ in rows}
    model = ReferenceModel(
        [text for doc_id, text in rows if is_train[doc_id]], smoothing
    )
    scored_df = score_documents(
        documents(spark, rows), F.col("doc_id") % 3 != 0, smoothing, 500, blocks_per_sum
    )
    assert_same_rows(
        collect_rows(scored_df),
        [(doc_id, is_train[doc_id], *model.scores(text)) for doc_id, text in rows],
    )


def test_scoring_parallelism_exceeds_shuffle_partitions_for_many_blocks(spark):
    rows = [(n, "a b c d e f") for n in range(300)]
    scored_df = score_documents(documents(spark, rows), F.lit(True), block_bytes=1)
    assert scored_df.count() == len(rows) and len(
        scored_df.inputFiles()
    ) > 2 * get_shuffle_partitions(spark)


@pytest.mark.parametrize(
    "history", [(), (END_TOKEN,), ("a", "b"), ("g", "g"), ("unseen", "a")]
)
def test_smoothed_probabilities_sum_to_one(history):
    model = ReferenceModel([text for _, text in repetitive_rows()], Smoothing(3))
    assert sum(
        model.probability(history, word) for word in [*model.words, "unknown"]
    ) == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    scored_df = score_documents(documents(spark, [(1, "a b"), (2, None)]), F.lit(False))
    assert_same_rows(
        collect_rows(scored_df),
        [(1, False, 3, 0, 0, 0.0, 0.0), (2, False, 1, 0, 0, 0.0, 0.0)],
    )
    assert score_documents(documents(spark, []), F.lit(True)).count() == 0


def test_job_outperforms_unigram_baseline_on_held_out_text(spark, data_dir):
    rows = (
        read_table(spark, data_dir("sf0.01"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id, _ in rows}
    model = ReferenceModel(
        [text for doc_id, text in rows if not held_out[doc_id]], Smoothing()
    )
    actual = collect_rows(jobs.score_language_model(spark, data_dir("sf0.01")))
    assert_same_rows(
        actual,
        [(doc_id, held_out[doc_id], *model.scores(text)) for doc_id, text in rows],
    )
    beats_baseline = [
        row["score"] > row["base_score"] for row in actual if row["held_out"]
    ]
    assert sum(beats_baseline) > 0.8 * len(beats_baseline)
