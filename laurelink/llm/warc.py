"""Write web pages to ``.warc.zst`` archives and read them back.

Tasks stream the files through PyArrow, so the folder must be accessible to PyArrow on every
executor: a shared mount, HDFS or an object store.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelink.llm.tasks import SLICE_BYTES, ColumnBatch, map_batches
from laurelink.llm.warc_format import (
    MAX_RECORD_BYTES,
    ArchiveReader,
    InvalidRecordError,
    Record,
    build_dictionary_frame,
    format_digest,
    format_header_block,
    format_record,
)
from laurelink.operators.lookup import lookup
from laurelink.sources.files import Folder, OwnedFolder
from laurelink.sources.scratch import stage

ARCHIVE_SUFFIX = ".warc.zst"
# Approximate number of archive bytes decoded per task.
SPLIT_BYTES = 128 << 20
# WARC extension fields that link a record, and the response it revisits, to their source rows.
PAGE_FIELD = "Page-ID"
ORIGINAL_PAGE_FIELD = "Refers-To-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The compression dictionary is trained on the prefixes of a few pages. It only affects archive size.
DICTIONARY_BYTES = 32 << 10
DICTIONARY_PAGES = 256
DICTIONARY_PAGE_BYTES = 8 << 10

_RECORD_SCHEMA = (
    "archive string, offset long, headers map<string, string>, http_headers map<string, string>, "
    "payload binary, error string"
)


def write_archives(
    pages: DataFrame,
    parent_dir: str,
    min_revisit_bytes: int | None = 0,
    captured_at: datetime | None = None,
) -> str:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder in ``parent_dir``; return its path.

    Payloads of at least ``min_revisit_bytes`` are deduplicated (None disables this): the row with
    the highest ``page_id`` becomes a response record and its duplicates become revisit records.

    Null html is written as an empty payload, and a null or empty url as ``about:blank``. Spaces and
    control characters in a url are percent-encoded. A null id sorts lowest and is omitted from its
    record. Duplicate rows are all written, with the same record id. Each non-empty partition is
    written atomically as one archive.
    """
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    url = F.make_valid_utf8(F.col("url").cast("string")).alias("url")
    df = pages.select(F.col("page_id").cast("long"), url, payload)
    dictionary = _train_dictionary(df, warc_date)
    if min_revisit_bytes is not None:
        df = _mark_duplicate_payloads(df, min_revisit_bytes)
    folder = OwnedFolder(Folder(pages.sparkSession, parent_dir)).uri()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        records = (
            _format_page_record(page, warc_date)
            for batch in batches
            for page in batch.to_pylist()
        )
        if first := next(records, None):
            yield {
                "archive": [_write_archive(folder, dictionary, chain([first], records))]
            }

    map_batches(df, write_partition, "archive string").write.format("noop").mode(
        "append"
    ).save()
    return folder


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` into a DataFrame with one row per record.

    ``archive`` and ``offset`` locate the record's frame. ``headers`` and ``http_headers`` are maps
    with lower-case keys, and ``payload`` is returned as stored. A corrupt frame, or an invalid or
    oversized record, produces a row with only its location and ``error``; reading then continues.

    Files larger than ``split_bytes`` are split across tasks. Split boundaries are found by following
    frame lengths, since scanning for the magic number could match inside a payload that is itself an archive.
    """

    def compute_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for file, reader in _iter_archive_readers(batches, max_record_bytes):
            for start, stop in reader.splits(split_bytes):
                yield {"path": [file["path"]], "start": [start], "stop": [stop]}

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for split, reader in _iter_archive_readers(batches, max_record_bytes):
            yield from _iter_record_batches(
                split["path"], reader.read(split["start"], split["stop"])
            )

    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=f"*{ARCHIVE_SUFFIX}", recursiveFileLookup=True)
        .load(path)
    )
    splits = files.where(F.col("length") <= split_bytes).selectExpr(
        "path", "0L AS start", "length AS stop"
    )
    large_files = files.where(F.col("length") > split_bytes).select("path")
    if not large_files.isEmpty():
        large_file_splits = stage(
            map_batches(
                large_files, compute_splits, "path string, start long, stop long"
            )
        )
        splits = splits.union(large_file_splits.repartition(large_file_splits.count()))
    return map_batches(splits, read_splits, _RECORD_SCHEMA)


def _iter_archive_readers(
    batches: Iterable[pa.RecordBatch], max_record_bytes: int
) -> Iterator[tuple[dict, ArchiveReader]]:
    """Yield each row with a reader for its ``path``. The file stays open until the iterator advances."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        fs, fs_path = _locate(row["path"])
        with fs.open_input_file(fs_path) as stream:
            yield row, ArchiveReader(stream, max_record_bytes)


def _mark_duplicate_payloads(df: DataFrame, min_bytes: int) -> DataFrame:
    """Tag rows that share a payload with their ``original``. Uses SHA-256, since SHA-1 collisions can be crafted."""
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    by_hash = df.where(F.length("payload") >= min_bytes).groupBy("content")
    originals = by_hash.agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    originals = stage(originals.where("copies > 1").drop("copies"))
    return (
        df if originals.isEmpty() else lookup(df, {"content": originals}, ["page_id"])
    )


def _train_dictionary(df: DataFrame, warc_date: str) -> bytes | None:
    sample_pages = df.withColumn(
        "payload", F.substring("payload", 1, DICTIONARY_PAGE_BYTES)
    ).take(DICTIONARY_PAGES)
    samples = [_format_page_record(page.asDict(), warc_date) for page in sample_pages]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        # Too few pages to train on; an input this small does not need a dictionary.
        return None


def _format_target_uri(page: dict) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _make_record_id(page: dict, digest: str, warc_date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps([page['page_id'], page['url'], digest, warc_date])).urn}>"


def _format_page_record(page: dict, warc_date: str) -> bytes:
    payload = bytes(page["payload"])
    digest = format_digest(page["payload"])
    original = page.get("original") or page
    is_revisit = original["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _format_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        PAGE_FIELD: page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest, warc_date),
            "WARC-Refers-To-Target-URI": _format_target_uri(original),
            "WARC-Refers-To-Date": warc_date,
            ORIGINAL_PAGE_FIELD: original["page_id"],
        }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header_block = format_header_block("HTTP/1.1 200 OK", http_fields)
    return format_record(
        fields, http_header_block if is_revisit else http_header_block + payload
    )


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _write_archive(
    folder: str, dictionary: bytes | None, records: Iterable[bytes]
) -> str:
    """Write an archive to a hidden temporary file, then rename it. Task retries overwrite it idempotently."""
    (fs, fs_path), task = _locate(folder), TaskContext.get()
    name = f"pages-{task.partitionId():06d}{ARCHIVE_SUFFIX}"
    temp_path = f"{fs_path}/_attempt-{task.taskAttemptId()}"
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        if dictionary:
            stream.write(build_dictionary_frame(dictionary))
        for record in records:
            stream.write(compressor.compress(record))
    fs.move(temp_path, f"{fs_path}/{name}")
    return name


def _iter_record_batches(
    archive: str, entries: Iterator[tuple[int, Record | InvalidRecordError]]
) -> Iterator[ColumnBatch]:
    while True:
        rows, batch_bytes = [], 0
        while batch_bytes < SLICE_BYTES and (entry := next(entries, None)):
            offset, result = entry
            is_record = isinstance(result, Record)
            values = (*result, None) if is_record else (None, None, None, str(result))
            rows.append((archive, offset, *values))
            batch_bytes += 1024 + (len(result.payload) if is_record else 0)
        if not rows:
            return
        yield dict(
            zip(
                ("archive", "offset", *Record._fields, "error"),
                map(list, zip(*rows)),
                strict=True,
            )
        )
