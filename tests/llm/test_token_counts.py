import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from laurelink.cli import main
from laurelink.llm import jobs, token_counts
from laurelink.llm.token_counts import (
    apply_edits,
    count_through_edits,
    count_tokens,
    summarize_edit_effects,
)
from laurelink.llm.tokenizing import resolve_tokenizer_path
from laurelink.plans import discover_jobs
from laurelink.session import create_literal_df
from laurelink.sources.scratch import stage
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_FRAGMENTS,
    documents,
    edge_case_rows,
    generate_prose,
)

TOKENIZER_PATH = resolve_tokenizer_path("byte_bpe_50k.json")


def edits(spark, rows):
    return create_literal_df(
        spark,
        rows,
        "doc_id long, edit_no int, start long, length long, replacement string",
    )


def assert_token_counts(counts_df, rows, tokenizer_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    expected = [
        (n, text or "", len(tokenizer.encode(text or "", add_special_tokens=False).ids))
        for n, text in rows
    ]
    assert_same_rows(
        collect_rows(counts_df.select("doc_id", "text", "n_tokens")), expected
    )
    for row in collect_rows(counts_df):
        node_sums = np.frombuffer(row["tree"], "<i4").reshape(-1, 2)
        assert node_sums[1].tolist() == [len(row["text"]), row["n_tokens"]]
        assert np.array_equal(
            node_sums[1 : len(node_sums) // 2], node_sums[2::2] + node_sums[3::2]
        )


@pytest.mark.parametrize(
    ("name", "leaf_size"),
    [("byte_bpe_50k", 1), ("byte_bpe_50k", 4), ("word_bpe_49k", 1)],
)
def test_incremental_counts_match_full_recount(spark, name, leaf_size):
    rng = random.Random(leaf_size)
    tokenizer_path = resolve_tokenizer_path(f"{name}.json")

    def generate_edge_case_text(max_fragments):
        return "".join(
            rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments))
        )

    texts = {
        n: generate_edge_case_text(60) if n % 4 else generate_prose(n, n // 4)
        for n in range(400)
    }
    counts_df = count_tokens(
        documents(spark, list(texts.items())), tokenizer_path, leaf_size
    )
    for _ in range(3):
        edit_rows = []
        for edit_no in range(1500):
            doc_id = rng.randrange(len(texts))
            start = rng.randint(0, len(texts[doc_id]))
            length = rng.choice([0, 0, 1, 1, 2, 5, 80])
            edit_rows.append(
                (
                    doc_id,
                    edit_no,
                    start,
                    length,
                    generate_edge_case_text(rng.choice([0, 1, 2, 40])),
                )
            )
            texts[doc_id] = (
                texts[doc_id][:start]
                + edit_rows[-1][-1]
                + texts[doc_id][start + length :]
            )
        counts_df = stage(
            apply_edits(
                counts_df, edits(spark, edit_rows[::-1]), tokenizer_path, leaf_size
            )
        )
        assert_token_counts(counts_df, texts.items(), tokenizer_path)


def test_handles_edge_case_documents_and_edits(spark):
    rows = [
        *edge_case_rows(),
        (100, "abc def"),
        (100, "abc def"),
        (101, "one two three"),
        (102, None),
    ]
    edit_rows = [
        (100, 1, -5, 6, None),
        (100, 2, 99, None, "!"),
        (100, 2, 99, None, "!"),
        (101, None, 0, 3, "1"),
        (101, None, 8, 99, "3"),
        (101, 5, None, 1, "ignored"),
        (102, 0, 0, -1, "filled in"),
        (999, 0, 0, 0, "no such document"),
        (None, 0, 0, 0, "no document"),
    ]
    counts_df = count_tokens(documents(spark, rows), TOKENIZER_PATH)
    assert_token_counts(counts_df, rows, TOKENIZER_PATH)
    edited_df = stage(
        apply_edits(
            counts_df,
            edits(spark, edit_rows).selectExpr("*", "'x' AS text", "'y' AS tree"),
            TOKENIZER_PATH,
        )
    )
    assert_token_counts(
        edited_df,
        [
            *edge_case_rows(),
            *[(100, "bc def!!")] * 2,
            (101, "1 two 3"),
            (102, "filled in"),
        ],
        TOKENIZER_PATH,
    )
    assert (
        apply_edits(
            count_tokens(documents(spark, []), TOKENIZER_PATH),
            edits(spark, edit_rows),
            TOKENIZER_PATH,
        ).count()
        == 0
    )


def test_retokenizes_only_text_near_edits(spark):
    counts_df = stage(
        count_tokens(
            documents(
                spark, [(1, generate_prose(1, 50_000)), (2, generate_prose(2, 500))]
            ),
            TOKENIZER_PATH,
        )
    )
    original_row = counts_df.where("doc_id = 1").first()
    edited_df = apply_edits(
        counts_df,
        edits(spark, [(1, 0, 100, 3, "so on"), (1, 1, 200_000, 50, "")]),
        TOKENIZER_PATH,
    )
    edited_row, unchanged_row = edited_df.orderBy("doc_id").collect()
    assert (
        0 < edited_row.encoded_chars < 1000
        and edited_row.token_change == edited_row.n_tokens - original_row.n_tokens
    )
    assert (unchanged_row.encoded_chars, unchanged_row.token_change) == (0, 0)


def test_unedited_documents_bypass_python_and_shuffle(spark, monkeypatch):
    counts_df = stage(
        count_tokens(
            documents(spark, [(n, generate_prose(n, 30)) for n in range(50)]),
            TOKENIZER_PATH,
        )
    )
    captured_dfs = []
    map_batches = token_counts.map_batches
    monkeypatch.setattr(
        token_counts,
        "map_batches",
        lambda df, *args: captured_dfs.append(df) or map_batches(df, *args),
    )
    edited_df = apply_edits(
        counts_df, edits(spark, [(7, 0, 3, 1, "x")]), TOKENIZER_PATH
    )
    assert edited_df.count() == 50 and [
        row.doc_id for df in captured_dfs for row in df.collect()
    ] == [7, 7]
    plan = edited_df._jdf.queryExecution().executedPlan().toString()
    operators = re.findall(
        "MapInArrow|Exchange hashpartitioning|BroadcastHashJoin", plan
    )
    assert operators == [
        "MapInArrow",
        "Exchange hashpartitioning",
        "BroadcastHashJoin",
        "BroadcastHashJoin",
    ]


def test_reports_token_counts_before_and_after_edits(spark):
    docs_df = documents(spark, [(1, "one two three"), (2, "one two"), (None, None)])
    summary_df = summarize_edit_effects(
        count_through_edits(docs_df, edits(spark, [(1, 0, 3, 4, "")]), TOKENIZER_PATH)
    )
    assert_same_rows(
        collect_rows(summary_df), [(1, 3, 2, 9, 9), (2, 2, 2, 7, 0), (None, 0, 0, 0, 0)]
    )


def test_job_resumes_from_saved_counts_without_source_documents(spark, tmp_path):
    def run_job(**paths):
        options = [
            f"--{name.replace('_', '-')}={tmp_path / path}"
            for name, path in paths.items()
        ]
        assert main(["count_document_tokens", *options], discover_jobs(jobs)) == 0
        return spark.read.parquet(str(tmp_path / paths["save"]))

    documents(spark, [(1, "one two three"), (2, None)]).write.parquet(
        str(tmp_path / "in" / "documents.parquet")
    )
    edits(spark, [(1, 0, 4, 3, "and a half,")]).write.parquet(str(tmp_path / "edits"))
    assert_token_counts(
        run_job(data_dir="in", save="first"),
        [(1, "one two three"), (2, None)],
        TOKENIZER_PATH,
    )
    resumed_df = run_job(
        data_dir="absent", counts_path="first", edits_path="edits", save="second"
    )
    assert_token_counts(
        resumed_df, [(1, "one and a half, three"), (2, None)], TOKENIZER_PATH
    )
