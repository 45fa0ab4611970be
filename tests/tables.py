"""Builders for test input tables. All names, titles and log entries are synthetic."""

import csv
import io
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from laurelink.sources.tables import (
    AWARDS_SCHEMA,
    DELIVERED_LINES_SCHEMA,
    LISTINGS_SCHEMA,
)

NOON = datetime(2024, 5, 19, 12, tzinfo=UTC)

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_LOG_COLUMN_TYPES = {
    **dict.fromkeys(
        "batch_id dag_id run_id strategy target_rows_before target_rows_after status".split(),
        _TEXT,
    ),
    "started_at": _TIME,
    "finished_at": _TIME,
    "notes": _TEXT,
}
_AUDIT_TEXT_COLUMNS = (
    "category nominee artist_credit workers matched_artist match_method label".split()
)

SCHEMAS = {
    "track_listings": to_arrow_schema(LISTINGS_SCHEMA),
    "award_records": to_arrow_schema(AWARDS_SCHEMA),
    "catalogue_csv": to_arrow_schema(DELIVERED_LINES_SCHEMA),
    "award_csv": to_arrow_schema(DELIVERED_LINES_SCHEMA),
    "genre_families": pa.schema({"genre": _TEXT, "family": _TEXT}),
    "category_rules": pa.schema(
        {
            "rule_no": pa.int64(),
            "pass_no": pa.int32(),
            "family": _TEXT,
            "pattern": _TEXT,
        }
    ),
    "match_audits": pa.schema(
        {
            "sheet_row": pa.int64(),
            "year": pa.int32(),
            **dict.fromkeys(_AUDIT_TEXT_COLUMNS, _TEXT),
        }
    ),
    "batch_log": pa.schema(_LOG_COLUMN_TYPES),
    "load_attempts": pa.schema({"attempt_id": pa.int64(), **_LOG_COLUMN_TYPES}),
}
_ROW_ID_COLUMNS = (
    "source_row_index",
    "source_row_number",
    "line_id",
    "sheet_row",
    "attempt_id",
)

DICTIONARIES = {
    "genre_families": [
        {"genre": genre, "family": family}
        for genre, family in (("riff", "Guitar"), ("fuzz", "Guitar"), ("horn", "Brass"))
    ],
    "category_rules": [
        {
            "rule_no": 1,
            "pass_no": 2,
            "family": "Chart",
            "pattern": r"song|record|album|artist|shuffle\s*&\s*stomp",
        },
        {"rule_no": 2, "pass_no": 1, "family": "Concert Hall", "pattern": "classical"},
        {
            "rule_no": 3,
            "pass_no": 1,
            "family": "Production & Technical",
            "pattern": "studio|producer",
        },
        {
            "rule_no": 4,
            "pass_no": 1,
            "family": "Rock 'n' Roll",
            "pattern": "électrique|guitar",
        },
    ],
}


def listing(track_id, artists, **changes):
    features = dict.fromkeys(
        "danceability energy valence acousticness speechiness liveness instrumentalness".split(),
        0.5,
    )
    text_fields = {
        "album_name": "Album",
        "track_name": f"Song {track_id}",
        "track_genre": "riff",
    }
    numeric_fields = {
        "popularity": 40,
        "duration_ms": 180_000,
        "loudness": -6.0,
        "tempo": 120.0,
        "key": 1,
        "mode": 1,
    }
    row = {
        "track_id": track_id,
        "artists": artists,
        "explicit": False,
        "time_signature": 4,
    }
    return row | text_fields | numeric_fields | features | changes


def award(artist, **changes):
    row = {
        "year": 1999,
        "title": "Ceremony",
        "category": "Best Song",
        "nominee": "Some Work",
        "artist": artist,
    }
    return (
        row
        | {"updated_at": "2024-05-19T05:10:28Z", "winner": True, "loaded_at": NOON}
        | changes
    )


def batch(batch_id, minute, **changes):
    timestamps = {
        "started_at": NOON + timedelta(minutes=minute - 1),
        "finished_at": NOON + timedelta(minutes=minute),
    }
    text_fields = {
        "dag_id": "nightly",
        "run_id": "run",
        "strategy": "replace",
        "status": "success",
    }
    return (
        {"batch_id": batch_id, "target_rows_before": "{}", "target_rows_after": "{}"}
        | text_fields
        | timestamps
        | changes
    )


def csv_record(values, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def make_delivered_lines(
    file_name, header, records, day=0, step=1, quoting=csv.QUOTE_MINIMAL
):
    """Build one row per line of a delivered CSV file. Dict records are serialized; strings are used verbatim."""
    lines = [
        (
            r
            if isinstance(r, str)
            else csv_record([r.get(name) for name in header], quoting)
        )
        for r in records
    ]
    return [
        {
            "file_name": file_name,
            "line_no": i * step,
            "line_text": line,
            "received_at": NOON + timedelta(days=day),
        }
        for i, line in enumerate([csv_record(header, quoting), *lines])
    ]


def arrow_table(table_name, rows, first_id=1):
    """Build an Arrow table, assigning increasing row IDs to rows that lack one."""
    rows_with_ids = [
        dict.fromkeys(_ROW_ID_COLUMNS, first_id + 3 * i) | row
        for i, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(rows_with_ids, SCHEMAS[table_name])


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to Parquet in reverse row order. Omitted tables default to ``DICTIONARIES`` or empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        table = arrow_table(name, (DICTIONARIES | tables).get(name, []))
        pq.write_table(table[::-1] if len(table) else table, folder / f"{name}.parquet")
    return str(folder)
