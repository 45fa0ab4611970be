import pytest

import corpus_pipeline
from laurelink.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    documents,
    generate_corrupted_text,
    labels,
    edge_case_rows,
    generate_prose,
)


def run(spark, folder, rows, label_rows):
    """Run the pipeline and return its result and the document IDs in each stage's output."""
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    labels(spark, label_rows).write.parquet(str(folder / "labels.parquet"))
    packed_df = corpus_pipeline.run(spark, str(folder), str(folder / "out"))
    stage_dfs = [
        spark.read.parquet(str(folder / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        df.dtypes == read_table(spark, str(folder), "documents").dtypes
        for df in stage_dfs[:-1]
    )
    return packed_df, [
        sorted((row.doc_id for row in df.select("doc_id").collect()), key=str)
        for df in stage_dfs
    ]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean = [(n, generate_prose(n, 150)) for n in range(400)] + [
        (400, generate_prose(400, 5000))
    ]
    corrupted = [(n, generate_corrupted_text(n, 150)) for n in range(1000, 1200)]
    short = [(2000, generate_prose("short", 45))]
    duplicates = [(-1, clean[7][1]), clean[8]]
    near_duplicates = [(4000, clean[9][1] + " and more")]
    categories = [corrupted, short, duplicates, near_duplicates, clean]
    label_rows = [(n, 1) for n in range(0, 400, 2)] + [
        (n, 0) for n in range(1000, 1150)
    ]

    packed_df, ids_by_stage = run(
        spark, tmp_path, [row for rows in categories for row in rows], label_rows
    )
    for index in range(4):
        assert ids_by_stage[index] == sorted(
            (doc_id for rows in categories[index + 1 :] for doc_id, _ in rows), key=str
        )
    assert (
        set(ids_by_stage[4]) == set(ids_by_stage[3])
        and packed_df.where("doc_id = 400").count() > 1
    )
    assert packed_df.where(
        "length(ids) <> 4 * length OR offset + length > 4096"
    ).isEmpty()


@pytest.mark.parametrize(
    "rows",
    [[], [*edge_case_rows(), (None, generate_prose("no id", 90))]],
    ids=["empty", "odd"],
)
def test_handles_edge_case_and_empty_input_without_labels(spark, tmp_path, rows):
    _, ids_by_stage = run(spark, tmp_path, rows, [])
    assert len(ids_by_stage[0]) == len(rows)
    assert (
        set(ids_by_stage[4])
        == set(ids_by_stage[3])
        == ({8, 10, 11, 12, 13, 14, 16, 2**62, None} if rows else set())
    )


def test_resumes_from_failed_stage_and_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch
):
    rows = [
        (n, generate_prose(n % 20, 150) + " and more" * (n // 30)) for n in range(40)
    ] + [(40, "short")]
    expected_df, _ = run(spark, tmp_path, rows, [])
    calls, output_dir = [], str(tmp_path / "resumed")

    def instrument_stage(name, stage):
        def wrapper(*args):
            calls.append(name)
            if calls[3:] == ["near_dedup"]:
                return args[1].where(
                    "if(doc_id = 39, raise_error('executor lost'), true)"
                )
            return stage(*args)

        return name, wrapper

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    with pytest.raises(Exception, match="executor lost"):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    for _ in range(2):
        assert_same_rows(
            collect_rows(corpus_pipeline.run(spark, str(tmp_path), output_dir)),
            collect_rows(expected_df),
        )
    assert calls == [*stage_names[:4], *stage_names[3:]] and expected_df.count() == 20

    documents(spark, [(41, "new")]).write.parquet(
        str(tmp_path / "documents.parquet"), mode="append"
    )
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
