import hashlib
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from laurelink.llm import exact_dedup, jobs, selection
from laurelink.llm.cuckoo import CuckooFilter
from laurelink.llm.exact_dedup import DigestIndex, sha256
from laurelink.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import documents, edge_case_rows, run_reference_sql


def digests(start, stop):
    return [hashlib.sha256(b"%d" % number).digest() for number in range(start, stop)]


def colliding(text):
    return sha256((F.length(text) % 3).cast("string"))


def reference_groups(rows):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    keep_ids = {
        text: max(set(group) - {None}, default=None)
        for text, group in ids_by_text.items()
    }
    return [
        (doc_id, len(ids_by_text[text or ""]), keep_ids[text or ""])
        for doc_id, text in rows
    ]


def test_cuckoo_filter_resizes_and_deletes_without_false_negatives():
    cuckoo_filter = CuckooFilter()
    for digest in digests(0, 20_000):
        cuckoo_filter.insert(digest)
    assert 20_000 <= len(cuckoo_filter.slots) <= 3 * 20_000
    assert sum(digest in cuckoo_filter for digest in digests(20_000, 60_000)) < 20

    cuckoo_filter = CuckooFilter(
        cuckoo_filter.slots.tobytes(), bytes(cuckoo_filter.digests)
    )
    cuckoo_filter.delete(set(digests(10_000, 60_000)))
    assert all(digest in cuckoo_filter for digest in digests(0, 10_000))
    assert (
        list(cuckoo_filter.stored()) == digests(0, 10_000)
        and sum(map(bool, cuckoo_filter.slots)) == 10_000
    )


@pytest.mark.parametrize(
    ("digest", "broadcast_keys"), [(sha256, 1000), (colliding, -1)]
)
def test_groups_by_content_despite_hash_collisions(
    shuffling_spark, monkeypatch, digest, broadcast_keys
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_KEYS", broadcast_keys)
    rows = edge_case_rows() + [
        (n, "a hot text" if n % 3 else f"text {n % 50}") for n in range(100, 700)
    ]
    df = documents(shuffling_spark, rows)
    index = DigestIndex.of(df, digest)
    assert_same_rows(
        collect_rows(index.groups().drop("digest")), reference_groups(rows)
    )

    deduplicated = collect_rows(index.distinct_documents())
    all_rows = collect_rows(df)
    expected = {
        (keep_id, text or "")
        for (_, text), (_, _, keep_id) in zip(rows, reference_groups(rows), strict=True)
    }
    assert (
        len(deduplicated) == len(expected)
        and {(row["doc_id"], row["text"] or "") for row in deduplicated} == expected
    )
    assert all(row in all_rows for row in deduplicated)


@pytest.mark.parametrize("digest", [sha256, colliding])
def test_index_stays_consistent_after_inserts_and_deletes(spark, digest):
    index = DigestIndex.of(
        documents(spark, [(1, "a"), (2, "b"), (3, "b"), (4, "gone"), (5, None)]), digest
    )
    index = index.insert(documents(spark, [(6, "a"), (7, "c")])).delete(
        documents(spark, [(3, ""), (4, ""), (99, "")])
    )
    assert_same_rows(
        collect_rows(index.groups().drop("digest")),
        [(1, 2, 6), (6, 2, 6), (2, 1, 2), (5, 1, 5), (7, 1, 7)],
    )

    incoming_df = documents(
        spark, list(enumerate(["a", "b", "c", "", "gone", "new", "new"]))
    )
    assert_same_rows(
        collect_rows(index.unseen(incoming_df)),
        collect_rows(incoming_df.where("doc_id >= 4")),
    )
    stored_digest_count = index.shards.selectExpr("sum(length(digests)) / 32").first()[
        0
    ]
    assert stored_digest_count == index.groups().select("digest").distinct().count()


def test_delete_and_lookup_do_not_rehash_unrelated_text(spark):
    def hash_with_guard(text):
        return F.when(text == "unrelated", F.raise_error("hashed again")).otherwise(
            sha256(text)
        )

    index = DigestIndex.of(
        documents(spark, [(1, "gone"), (2, "unrelated"), (None, "known")])
    )
    index = replace(index, digest=hash_with_guard).delete(documents(spark, [(1, "")]))
    assert [
        row.text
        for row in index.unseen(documents(spark, [(5, "gone"), (6, "known")])).collect()
    ] == ["gone"]


def test_index_reshards_when_over_capacity(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DOCUMENTS_PER_SHARD", 1)
    empty_index = DigestIndex.of(documents(spark, []))
    rows = [(n, str(n % 90)) for n in range(100)]
    assert empty_index.groups().count() == empty_index.distinct_documents().count() == 0
    resharded_index = empty_index.insert(documents(spark, rows))
    assert resharded_index.shard_count == 100
    assert_same_rows(
        collect_rows(resharded_index.groups().drop("digest")), reference_groups(rows)
    )


def test_job_matches_reference_sql_and_python_grouping(spark, data_dir):
    folder = data_dir("sf0.01")
    actual = collect_rows(jobs.find_exact_duplicates(spark, folder))
    assert_same_rows(actual, run_reference_sql("exact_duplicates", folder))
    rows = read_table(spark, folder, "documents").select("doc_id", "text").collect()
    digests = {
        doc_id: hashlib.sha256((text or "").encode()).hexdigest()
        for doc_id, text in rows
    }
    assert_same_rows(
        actual,
        [
            (n, keep_id, size, n == keep_id, digests[n])
            for n, size, keep_id in reference_groups(rows)
        ],
    )
