import random

import numpy as np
import pytest

from laurelink.llm import jobs, repeat_filter
from laurelink.llm.line_dedup import MAX_FILTER_BYTES, drop_shared_lines
from laurelink.llm.repeat_filter import RepeatFilter, holds
from laurelink.session import create_literal_df
from laurelink.sources.scratch import stage
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    documents,
    edge_case_rows,
    generate_prose,
    run_reference_sql,
)


def reference_dedup(rows):
    def normalize_line(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    first_ids, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        lines = (text or "").split("\n")
        keys = [normalize_line(line) for line in lines]
        dropped = {
            n
            for n, key in enumerate(keys)
            if len(key) >= 10 and first_ids.setdefault(key, doc_id) != doc_id
        }
        deduplicated_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in dropped
        )
        results.append((doc_id, deduplicated_text, len(lines), sorted(dropped)))
    return results


def sample_rows():
    rng = random.Random(0)
    pool = [generate_prose(n, 4) for n in range(400)] + [
        "",
        "nine char",
        "ten chars.",
        "\x0b TEN Chars.\r",
        "ten  chars.",
    ] * 9
    pool += [
        "🙂" * 9,
        "🙂" * 10,
        "Élan is kept",
        "élan is kept",
        "\xa0ten chars.",
        "\x1cten chars.",
    ] * 4
    rows = [
        (n, "\n".join(rng.choices(pool, k=n % 7) + ["In every third"] * (n % 3 == 0)))
        for n in range(100, 400)
    ]
    rows += [(500, "only said here\nonly said here")] * 2 + [
        (None, "In every third\nsaid without id")
    ] * 2
    return [
        *edge_case_rows(),
        *rows,
        (501, "In every third\n" * 30_000),
        (502, "x" * 20_000),
    ]


@pytest.mark.parametrize(
    "max_filter_bytes", [MAX_FILTER_BYTES, 0], ids=["broadcast", "joined"]
)
def test_keeps_shared_lines_only_in_first_document(shuffling_spark, max_filter_bytes):
    result_df = drop_shared_lines(
        documents(shuffling_spark, sample_rows()), max_filter_bytes=max_filter_bytes
    )
    assert_same_rows(collect_rows(result_df), reference_dedup(sample_rows()))
    assert (
        drop_shared_lines(
            documents(shuffling_spark, []), max_filter_bytes=max_filter_bytes
        ).count()
        == 0
    )


def test_filter_false_positives_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(repeat_filter, "HASHES_PER_WORD", 10**9)
    assert_same_rows(
        collect_rows(drop_shared_lines(documents(spark, sample_rows()))),
        reference_dedup(sample_rows()),
    )


def test_drops_lines_per_row_for_duplicate_and_null_ids(spark):
    shared_line = "A line that they all have"
    texts = [f"{shared_line}\nstays", f"stays\n{shared_line}", "stays\ntoo"]
    rows = [
        (-1, shared_line),
        *[(doc_id, text) for doc_id in (-1, 0, 0, None, None) for text in texts],
    ]
    assert_same_rows(
        collect_rows(drop_shared_lines(documents(spark, rows))), reference_dedup(rows)
    )


def test_reads_texts_from_source_files_without_staging_a_copy(spark):
    df = stage(documents(spark, sample_rows()))
    assert set(df.inputFiles()) <= set(drop_shared_lines(df).inputFiles())


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 300_000)
    hashes_df = create_literal_df(
        spark, zip([*hashes.tolist(), *hashes[:10_000].tolist()]), "hash long"
    )
    duplicate_filter = RepeatFilter.of(hashes_df)
    bitset = duplicate_filter.folded(MAX_FILTER_BYTES)
    assert (
        holds(bitset, hashes[:10_000]).all()
        and holds(bitset, hashes[10_000:]).mean() < 0.003
    )
    assert (
        bitset.nbytes < 8 * 10_000
        and duplicate_filter.folded(bitset.nbytes - 1) is None
    )


def test_job_matches_reference_sql(spark, data_dir):
    folder = data_dir("sf0.01")
    assert_same_rows(
        collect_rows(jobs.find_shared_lines(spark, folder)),
        run_reference_sql("shared_lines", folder),
    )
