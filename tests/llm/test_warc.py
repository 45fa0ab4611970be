import base64
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest
import zstandard

from laurelink.llm import jobs
from laurelink.llm.warc import read_archives, write_archives
from laurelink.llm.warc_format import (
    DICTIONARY_MAGIC,
    ArchiveReader,
    Record,
    format_digest,
    format_record,
)
from laurelink.session import create_literal_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import edge_case_rows, generate_prose, run_reference_sql

# Hand-written synthetic record with a folded header and non-standard header name casing.
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2024-05-01T10:00:00Z\r\n"
    b"WARC-Target-URI: http://a.test/\r\nNote: one\r\n two\r\nCONTENT-LENGTH: 5\r\n"
    b"WARC-Block-Digest: sha1:aaf4c61ddcc5e8a2dabede0f3b482cd9aea9434d\r\n\r\nhello\r\n\r\n"
)


def frame(content, **options):
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(content)


def skippable_frame(magic, content):
    return magic + len(content).to_bytes(4, "little") + content


def outcomes(archive, **options):
    """Return each entry's payload or error message, asserting that minimum-size splits match a full read."""

    def create_reader():
        return ArchiveReader(io.BytesIO(archive), **options)

    entries = list(create_reader())
    assert repr(
        [
            entry
            for split in create_reader().splits(1)
            for entry in create_reader().read(*split)
        ]
    ) == repr(entries)
    return [
        entry.payload if isinstance(entry, Record) else str(entry)
        for _, entry in entries
    ]


def pages(spark, rows):
    df = create_literal_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    return df.selectExpr("*", "1 AS payload", "2 AS original", "3 AS content")


@pytest.mark.parametrize("packed", [False, True])
def test_loads_dictionary_from_leading_frame(packed):
    dictionary = zstandard.train_dictionary(
        2000, [RECORD + generate_prose(n, 50).encode() for n in range(100)]
    )
    dict_frame = skippable_frame(
        DICTIONARY_MAGIC,
        frame(dictionary.as_bytes()) if packed else dictionary.as_bytes(),
    )
    record = frame(RECORD, dict_data=dictionary)
    ignored_frame = skippable_frame(b"\x50\x2a\x4d\x18", b"ignored")
    entries = list(
        ArchiveReader(io.BytesIO(dict_frame + record + ignored_frame + record))
    )
    assert [offset for offset, _ in entries] == [
        len(dict_frame),
        len(dict_frame + record + ignored_frame),
    ]
    assert {(entry.payload, entry.headers["note"]) for _, entry in entries} == {
        (b"hello", "one two")
    }
    assert "ictionary" in outcomes(record)[0]
    assert outcomes(dict_frame + record + ignored_frame + record) == [b"hello"] * 2


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        # Each of these is corrupted on purpose.
        (frame(RECORD.replace(b"WARC/1.0", b"WARC/7")), "version"),
        (frame(RECORD.replace(b"Note:", b"Note")), "malformed header"),
        (
            frame(RECORD.replace(b"WARC-Target-URI", b"Other")),
            "missing warc-target-uri",
        ),
        (frame(RECORD.replace(b"2024-05-01T", b"May 1, ")), "warc-date"),
        (frame(RECORD.replace(b"LENGTH: 5", b"LENGTH: 4")), "content-length"),
        (frame(RECORD[:-2]), "content-length"),
        (frame(RECORD + RECORD), "content-length"),
        (frame(RECORD.replace(b"hello", b"jello")), "digest"),
        (frame(RECORD)[:-1] + b"?", "checksum"),
        (frame(bytes(100_000)), "exceeds"),
        (b"no frame at all" * 500, "frame"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_without_affecting_others(damaged, complaint):
    first, error, last = outcomes(
        frame(RECORD) + damaged + frame(RECORD), max_record_bytes=10_000
    )
    assert first == last == b"hello" and complaint in error


def test_truncated_and_empty_archives():
    assert outcomes(frame(RECORD) + frame(RECORD)[:30]) == [b"hello", "truncated frame"]
    assert outcomes(skippable_frame(DICTIONARY_MAGIC, bytes(50))[:20]) == [
        "truncated skippable frame"
    ]
    assert outcomes(b"") == []
    assert all(
        len(outcomes(frame(RECORD) + frame(RECORD)[:size])) == 2
        for size in range(1, len(frame(RECORD)))
    )


def test_splits_do_not_start_inside_nested_archive():
    random_bytes = random.Random(0).randbytes(600_000)
    payload = (
        random_bytes[:300_000] + frame(RECORD) + random_bytes[300_000:] + bytes(400_000)
    )
    record = frame(
        format_record(
            {"WARC-Type": "metadata", "WARC-Record-ID": "<a>", "WARC-Date": "2024"},
            payload,
        )
    )
    assert frame(RECORD) in record
    assert outcomes(record + zstandard.compress(RECORD) + record) == [
        payload,
        b"hello",
        payload,
    ]


def test_large_archive_is_read_in_multiple_partitions(spark, tmp_path):
    archive_dir = write_archives(
        pages(spark, [(n, None, generate_prose(n, 99)) for n in range(300)]).coalesce(
            1
        ),
        str(tmp_path),
    )
    (archive,) = tmp_path.rglob("*.warc.zst")
    split_df = read_archives(
        spark, archive_dir, split_bytes=archive.stat().st_size // 10
    )
    assert split_df.selectExpr("spark_partition_id()").distinct().count() > 4
    assert (
        split_df.orderBy("offset").collect()
        == read_archives(spark, archive_dir).collect()
    )


@pytest.mark.parametrize("min_bytes", [0, 4, None])
def test_edge_case_pages_round_trip(shuffling_spark, tmp_path, min_bytes):
    texts = edge_case_rows() + [
        (n, ["a hot page", "hot", "head\r\n\r\nbody\r\n\r\n"][n % 3])
        for n in range(100, 400)
    ]
    rows = [
        (n, [None, "http://a.test/é x\r\nWARC-Type: forged"][(n or 0) % 2], html)
        for n, html in texts
    ]
    captured_at = datetime(2024, 5, 1, tzinfo=UTC)
    archive_dir = write_archives(
        pages(shuffling_spark, rows), str(tmp_path / "a b%20"), min_bytes, captured_at
    )
    records = read_archives(shuffling_spark, archive_dir).collect()
    assert {record.error for record in records} == {None}
    assert all(
        archive.read_bytes().startswith(DICTIONARY_MAGIC)
        for archive in tmp_path.rglob("*.warc.zst")
    )

    records_by_id = {record.headers["warc-record-id"]: record for record in records}
    actual = []
    expected = []
    for record in records:
        response = records_by_id[
            record.headers.get("warc-refers-to", record.headers["warc-record-id"])
        ]
        assert (
            response.headers["warc-type"] == "response"
            and record.headers["warc-date"] == "2024-05-01T00:00:00Z"
        )
        assert record.headers["warc-payload-digest"] == format_digest(response.payload)
        assert record.headers["warc-target-uri"] in (
            "about:blank",
            "http://a.test/é%20x%0D%0AWARC-Type:%20forged",
        )
        ids = {
            "page": record.headers.get("page-id"),
            "response": response.headers.get("page-id"),
        }
        actual.append({**ids, "html": bytes(response.payload).decode()})
    for page_id, html in texts:
        matching_ids = [
            n
            for n, other_html in texts
            if (other_html or "") == (html or "") and n is not None
        ]
        should_deduplicate = (
            min_bytes is not None and len((html or "").encode()) >= min_bytes
        )
        ids = page_id, (
            max(matching_ids, default=None) if should_deduplicate else page_id
        )
        expected.append((*[None if n is None else str(n) for n in ids], html or ""))
    assert_same_rows(actual, expected)


def test_handles_empty_input_and_too_few_pages_to_train_dictionary(spark, tmp_path):
    assert (
        read_archives(spark, write_archives(pages(spark, []), str(tmp_path))).count()
        == 0
    )
    assert (
        read_archives(
            spark, write_archives(pages(spark, [(1, None, "x")]), str(tmp_path))
        )
        .first()
        .payload
        == b"x"
    )


def test_archive_pages_matches_sql_and_python_references(spark, data_dir, tmp_path):
    source_df = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet")
    duplicates_df = source_df.selectExpr(
        "-1 - page_id AS page_id", "url", "if(page_id % 5 > 0, html, NULL) AS html"
    ).limit(40)
    source_df.union(duplicates_df).toPandas().to_parquet(tmp_path / "pages.parquet")
    actual = collect_rows(jobs.archive_pages(spark, str(tmp_path)))
    assert_same_rows(actual, run_reference_sql("archived_pages", tmp_path))

    payloads = sorted(
        (row.page_id, (row.html or "").encode())
        for row in source_df.union(duplicates_df).collect()
    )
    canonical_ids = {payload: page_id for page_id, payload in payloads}
    expected = []
    for page_id, payload in payloads:
        type_and_ref = (
            ("response", None)
            if page_id == canonical_ids[payload]
            else ("revisit", canonical_ids[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_same_rows(actual, expected)
    with pytest.raises(Exception, match="record exceeds 100 bytes"):
        jobs.archive_pages(spark, str(tmp_path), max_record_bytes=100).collect()
