"""Reference model for file ingestion, quality gates, warehouse constraints, the batch log and streaming jobs."""

import json
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

from laurelink.sources.tables import LISTINGS_SCHEMA
from tests.model import basics as b
from tests.model.integration import IntegrationModel

LISTING_TYPES = {field.name: field.dataType.simpleString() for field in LISTINGS_SCHEMA}
REQUIRED_COLUMNS = set(LISTING_TYPES) - {"source_row_index"}
FEATURES = ("danceability", "energy", "valence")
MATCH_METHODS = ("exact", "split", "workers", "nominee")
STAGES = "raw_catalogue raw_awards prepared_tracks prepared_awards prepared_bridge integration_metrics".split()
THIS_YEAR = datetime.now(UTC).year


class Result(NamedTuple):
    check_id: str
    severity: str
    element_count: int | None
    missing_count: int | None
    unexpected_count: int | None
    unexpected_pct: float | None
    success: bool


def within(low, high):
    return lambda value: low <= value <= high


def is_in(*values):
    return lambda value: value in values


def evaluate_check(
    rows, check_id, column, predicate=None, min_pass_pct="100", severity="critical"
):
    """Check a column's non-null values against ``predicate``, or run a not-null check if it is omitted."""
    values = [b.missing_as_none(row[column]) for row in rows]
    outcomes = (
        [value is not None for value in values]
        if predicate is None
        else [predicate(v) for v in values if v is not None]
    )
    failures = outcomes.count(False)
    success = 100 * (len(outcomes) - failures) >= Fraction(min_pass_pct) * len(outcomes)
    return Result(
        check_id,
        severity,
        len(rows),
        len(rows) - len(outcomes),
        failures,
        100 * failures / len(outcomes) if outcomes else None,
        success,
    )


def repeated(rows, *key_columns):
    return sum(
        len(group) for group in b.groups(rows, *key_columns).values() if len(group) > 1
    )


def evaluate_unique_check(rows, check_id, *key_columns):
    duplicates = repeated(rows, *key_columns)
    return Result(
        check_id,
        "critical",
        len(rows),
        0,
        duplicates,
        100 * duplicates / len(rows) if rows else None,
        not duplicates,
    )


LISTING_RULES = [
    ("S1", "track_id", None),
    ("S2", "artists", None, "99.9"),
    ("S3", "popularity", within(0, 100)),
    ("S4", "duration_ms", within(1, 600000), "99", "warning"),
    *[(f"S5_{name}", name, within(0, 1)) for name in FEATURES],
    ("S6", "track_genre", None, "99.9"),
]


def failed(results, severity):
    return sorted(
        result[0] for result in results if result[1] == severity and not result[-1]
    )


def parse_field(text, data_type):
    """Parse a CSV field as ``data_type``, raising ValueError if it is invalid for that type."""
    if not text or data_type == "string":
        return text or None
    if data_type == "boolean":
        return bool(["false", "true"].index(text.lower()))
    if data_type == "double" and b.NUMBER_PATTERN.fullmatch(text):
        return float(text)
    limit = 2 ** (31 if data_type == "int" else 63)
    if re.fullmatch("[+-]?[0-9]+", text) and -limit <= int(text) < limit:
        return int(text)
    raise ValueError(text)


def parse_json_object(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def logged_row_count(batch, table):
    count = parse_json_object(batch["target_rows_after"]).get(table)
    return count if type(count) is int else None


class QualityModel(IntegrationModel):
    def _files(self, table_name):
        """Map each file to its header and ordered ``(line, fields)`` records. Malformed records have no fields."""
        files = {}
        for file, lines in b.groups(
            sorted(self.table(table_name), key=lambda line: line["line_no"]),
            "file_name",
        ).items():
            header = (
                next(
                    (
                        b.csv_fields(line["line_text"])
                        for line in lines
                        if line["line_no"] == 0
                    ),
                    None,
                )
                or []
            )
            records = [
                (line, b.csv_fields(line["line_text"]) or [])
                for line in lines
                if line["line_no"] > 0
            ]
            files[file] = header, [
                (line, fields if len(fields) == len(header) else [])
                for line, fields in records
            ]
        return files

    @cached_property
    def catalogue_files(self):
        return self._files("catalogue_csv")

    @cached_property
    def check_file_contracts(self):
        rows = []
        for file, (header, records) in self.catalogue_files.items():
            unnamed = [
                name for name in header if b.blank(name) or name.startswith("Unnamed")
            ]
            index_col = (
                "source_row_index"
                if "source_row_index" in header
                else [*unnamed, None][0]
            )
            missing = sorted(REQUIRED_COLUMNS - set(header))
            dropped = sorted(set(header) - REQUIRED_COLUMNS - {index_col})
            rows.append((file, not missing, missing, dropped, index_col, len(records)))
        return rows

    @cached_property
    def extract_catalogue(self):
        rows = []
        for file, accepted, _, _, index_col, _ in self.check_file_contracts:
            header, records = self.catalogue_files[file]
            for position, (line, fields) in enumerate(records):
                if accepted and fields:
                    raw_row = {
                        name: fields[header.index(name)] for name in REQUIRED_COLUMNS
                    }
                    raw_row["source_row_index"] = (
                        str(position)
                        if index_col is None
                        else fields[header.index(index_col)]
                    )
                    try:
                        rows.append(
                            self._flagged(
                                line
                                | {
                                    k: parse_field(v, LISTING_TYPES[k])
                                    for k, v in raw_row.items()
                                }
                            )
                        )
                    except ValueError:
                        continue
        return rows

    @cached_property
    def gate_deliveries(self):
        rows_by_file = b.groups(self.extract_catalogue, "file_name")
        rows = []
        for file, accepted, *_, record_count in self.check_file_contracts:
            parsed_rows = rows_by_file.get(file, [])
            results = [evaluate_check(parsed_rows, *rule) for rule in LISTING_RULES]
            critical = failed(results, "critical")
            warnings = failed(results, "warning")
            verdict = (
                "blocked"
                if critical
                else (
                    "warned"
                    if warnings or len(parsed_rows) < record_count
                    else "passed"
                )
            )
            summary = (
                verdict,
                len(parsed_rows),
                record_count - len(parsed_rows),
                sorted(critical + warnings),
            )
            rows.append(
                (file, *(summary if accepted else ("rejected", None, None, None)))
            )
        return rows

    @cached_property
    def detect_numeric_columns(self):
        rows = []
        for file, (header, records) in self.catalogue_files.items():
            for position, name in enumerate(header):
                values = [
                    fields[position]
                    for _, fields in records
                    if fields and fields[position]
                ]
                numbers = [
                    float(value)
                    for value in values
                    if b.NUMBER_PATTERN.fullmatch(value)
                ]
                is_numeric = len(values) == len(numbers)
                bounds = (
                    (min(numbers), max(numbers))
                    if is_numeric and numbers
                    else (None, None)
                )
                rows.append(
                    (
                        file,
                        position + 1,
                        name,
                        len(values),
                        len(numbers),
                        is_numeric,
                        *bounds,
                    )
                )
        return rows

    @cached_property
    def import_award_source(self):
        columns = "year title published_at updated_at category nominee artist workers img winner".split()
        rows = []
        for _, (header, records) in sorted(self._files("award_csv").items()):
            raw_rows = [
                line
                | {
                    name: (
                        (fields[header.index(name)] or None)
                        if fields and name in header
                        else None
                    )
                    for name in columns
                }
                for line, fields in records
            ]
            years = [
                int(row["year"]) if re.fullmatch("[0-9]+", row["year"] or "") else 0
                for row in raw_rows
            ]
            has_required_fields = all(
                row["title"] and row["category"] and not b.blank(row["winner"])
                for row in raw_rows
            )
            if has_required_fields and all(map(within(1958, 2100), years)):
                rows += [
                    row
                    | {
                        "year": int(row["year"]),
                        "winner": row["winner"].strip().lower() == "true",
                    }
                    for row in raw_rows
                ]
        return [
            row | {"source_row_number": row_number}
            for row_number, row in enumerate(rows, 1)
        ]

    @cached_property
    def extract_awards(self):
        return [
            {k: b.missing_as_none(v) for k, v in row.items()}
            | {"winner": str(row["winner"])}
            for row in self.awards
        ]

    @cached_property
    def stream_raw_gate(self):
        return [evaluate_check(self.listings, *rule) for rule in LISTING_RULES]

    @cached_property
    def gate_raw_catalogue(self):
        return [
            *self.stream_raw_gate,
            Result("S7", "critical", None, None, None, None, True),
        ]

    @cached_property
    def gate_unexpected_values(self):
        listings = sorted(self.listings, key=lambda row: row["source_row_index"])
        rows = []
        for check_id, column, predicate, *_ in LISTING_RULES:
            failing_rows = [
                row
                for row in listings
                if evaluate_check([row], check_id, column, predicate).unexpected_count
            ][:20]
            for position, row in enumerate(failing_rows, 1):
                rows.append(
                    (
                        check_id,
                        position,
                        row["source_row_index"],
                        row["track_id"] or None,
                        b.missing_as_none(row[column]),
                    )
                )
        return rows

    @cached_property
    def gate_raw_awards(self):
        rules = [
            ("G1_null", "year"),
            ("G1_range", "year", within(1958, THIS_YEAR)),
            ("G2", "category"),
            ("G3", "winner", is_in("True", "False")),
            ("G4", "nominee", None, "99.5", "warning"),
            ("G5", "artist", None, "60", "warning"),
        ]
        return [evaluate_check(self.extract_awards, *rule) for rule in rules]

    @cached_property
    def primaries(self):
        return [row for row in self.prepare_tracks if row["is_primary_song"]]

    @cached_property
    def gate_prepared_tracks(self):
        rules = [
            ("P1", "track_id"),
            ("P2", "artist_key"),
            ("P3", "popularity", within(0, 100)),
            *[(f"P4_{name}", name, within(0, 1)) for name in FEATURES],
            ("P5", "is_recognized", is_in(0, 1)),
            ("G8", "genre_family", is_in(*set(self.families.values()))),
            ("P13", "is_zero_popularity", is_in(0), "80", "warning"),
        ]
        unique_check = evaluate_unique_check(
            self.primaries, "G10", "song_key", "artist_key"
        )
        return [
            *[evaluate_check(self.prepare_tracks, *rule) for rule in rules],
            unique_check,
        ]

    @cached_property
    def gate_prepared_awards(self):
        rules = [
            ("P6", "year", within(1958, THIS_YEAR)),
            ("P7", "category"),
            ("P8", "winner_flag", is_in(0, 1)),
            ("P9", "artist_key", None, "60", "warning"),
            ("G6", "match_method", is_in(*MATCH_METHODS, "fuzzy", "none")),
            ("G7", "artist_source", is_in("credit", "workers", "nominee", "none")),
            ("G9_null", "category_family"),
            ("G9_set", "category_family", is_in(*b.column(self.rules, "family")), "90"),
            ("G13", "recognition_tier", is_in(*"ABC", "none")),
        ]
        by_match_flag = b.groups(self.prepare_awards, "is_matched")
        return [
            *[evaluate_check(self.prepare_awards, *rule) for rule in rules],
            evaluate_check(
                by_match_flag.get(0, []),
                "G14_unmatched",
                "recognition_tier",
                is_in("none"),
            ),
            evaluate_check(
                by_match_flag.get(1, []),
                "G14_matched",
                "recognition_tier",
                is_in(*"ABC"),
            ),
        ]

    @cached_property
    def gate_prepared_bridge(self):
        return [
            evaluate_unique_check(self.prepare_bridge, "G11", "award_bk", "artist_key"),
            evaluate_check(
                self.prepare_bridge,
                "G12",
                "artist_key",
                lambda key: key not in b.BLOCKED_NAMES,
            ),
        ]

    @cached_property
    def gate_integration_metrics(self):
        (metrics,) = self.integration_metrics
        rules = [
            ("P10", "critical", "duplicate_grain_rows", 0, 0),
            ("P11", "warning", "match_rate_pct", 25, 100),
            ("P12", "critical", "track_rows", 1, float("inf")),
            ("P14", "warning", "match_rate_pct", 40, 100),
            ("P15", "info", "song_confirmation_rate_pct", 0, 100),
            ("P16", "warning", "genre_tie_share_pct", 0, 15),
            ("P17", "warning", "tier_c_share_pct", 0, 17.1),
        ]
        return [
            (check_id, severity, metrics[name], low <= metrics[name] <= high)
            for check_id, severity, name, low, high in rules
        ]

    @cached_property
    def gate_verdicts(self):
        rows = []
        for stage in STAGES:
            results = getattr(self, f"gate_{stage}")
            critical = failed(results, "critical")
            warnings = failed(results, "warning")
            max_severity = "critical" if critical else "warning" if warnings else None
            rows.append(
                (
                    stage,
                    len(results),
                    sum(result[-1] for result in results),
                    critical,
                    warnings,
                    max_severity,
                    bool(critical),
                )
            )
        return rows

    @cached_property
    def check_warehouse_constraints(self):
        tracks = self.fact_track_artist
        awards = self.fact_award
        bridge = self.bridge_award_artist
        null_counts = {
            name: len(tracks) - len(b.column(tracks, name))
            for name in ("track_id", "popularity", "genre_sk")
        }
        return [
            ("artist_key_unique", len(self.dim_artist), 0),
            ("track_id_filled", len(tracks), null_counts["track_id"]),
            ("popularity_filled", len(tracks), null_counts["popularity"]),
            ("track_artist_reference", len(tracks), 0),
            ("track_genre_reference", len(tracks), null_counts["genre_sk"]),
            (
                "track_grain_unique",
                len(tracks),
                repeated(tracks, "track_id", "genre_sk", "artist_sk"),
            ),
            ("track_flags", len(tracks), 0),
            ("award_bk_unique", len(awards), repeated(awards, "award_bk")),
            (
                "award_year_range",
                len(awards),
                sum(not 1958 <= row["year"] <= 2100 for row in awards),
            ),
            (
                "award_category_filled",
                len(awards),
                b.column(awards, "category").count(""),
            ),
            ("award_artist_reference", len(awards), 0),
            ("award_flags", len(awards), 0),
            ("bridge_pair_unique", len(bridge), 0),
            ("bridge_references", len(bridge), 0),
        ]

    @cached_property
    def load_star_schema(self):
        committed = not any(
            violations for *_, violations in self.check_warehouse_constraints
        )
        member_counts = Counter(row[0] for row in self.small_dimensions)
        row_counts = [
            ("dim_artist", "Dimension", len(self.dim_artist)),
            *[
                (name, "Dimension", member_counts[name])
                for name in ("dim_genre", "dim_year", "dim_award_category")
            ],
            ("fact_track_artist", "Fact", len(self.fact_track_artist)),
            ("fact_award", "Fact", len(self.fact_award)),
            ("bridge_award_artist", "Bridge", len(self.bridge_award_artist)),
        ]
        log_count_after = (
            len({*b.column(self.log, "batch_id"), "manual"})
            if committed
            else len(self.log)
        )
        rows = [
            (name, layer, 0, count * committed, committed)
            for name, layer, count in row_counts
        ]
        return [
            *rows,
            ("batch_log", "Audit", len(self.log), log_count_after, committed),
        ]

    @cached_property
    def commits(self):
        succeeded = [batch for batch in self.log if batch["status"] == "success"]
        return sorted(
            succeeded, key=lambda batch: (batch["finished_at"], batch["batch_id"])
        )

    @cached_property
    def reconcile_warehouse(self):
        def check_equal(name, actual, expected):
            return (
                name,
                actual,
                expected,
                (
                    "WARN"
                    if expected is None
                    else "PASS" if actual == expected else "FAIL"
                ),
            )

        def check_rate(name, flags, low, high, failure_status):
            rate = sum(flags) / len(flags) if flags else 0
            return name, rate, None, "PASS" if low <= rate <= high else failure_status

        matched_count = sum(b.column(self.fact_award, "is_matched"))
        return [
            check_equal(
                "bridged_awards",
                b.distinct(self.prepare_bridge, "source_row_number"),
                matched_count,
            ),
            *[
                check_equal(name, 0, 0)
                for name in "unbridged repeated_primaries blocked_artists tier_conflicts count_drift".split()
            ],
            check_equal(
                "mapped_genres",
                len(self.keys["track_genre"].keys() & self.families),
                len(self.families),
            ),
            *[
                check_equal(
                    name,
                    len(getattr(self, name)),
                    logged_row_count(self.commits[-1], name) if self.commits else None,
                )
                for name in ("fact_track_artist", "fact_award", "bridge_award_artist")
            ],
            check_rate(
                "other_categories",
                [row["category_family"] == "Other" for row in self.fact_award],
                0,
                0.1,
                "FAIL",
            ),
            check_rate(
                "zero_popularity",
                b.column(self.prepare_tracks, "is_zero_popularity"),
                0.13,
                0.16,
                "WARN",
            ),
            check_rate(
                "genre_ties",
                [profile[3] for profile in self.profiles.values()],
                0,
                0.15,
                "WARN",
            ),
        ]

    @cached_property
    def recent_batches(self):
        latest = sorted(
            self.log,
            key=lambda batch: (batch["started_at"], batch["batch_id"]),
            reverse=True,
        )[:5]
        tables = {
            "track_rows": "fact_track_artist",
            "award_rows": "fact_award",
            "bridge_rows": "bridge_award_artist",
        }
        return [
            batch
            | {"recency": rank}
            | {
                name: logged_row_count(batch, table) or 0
                for name, table in tables.items()
            }
            for rank, batch in enumerate(latest, 1)
        ]

    @cached_property
    def upsert_batch_log(self):
        merged = {batch["batch_id"]: batch | {"outcome": "kept"} for batch in self.log}
        existing_ids = set(merged)
        for attempt in sorted(
            self.table("load_attempts"),
            key=lambda row: (row["finished_at"], row["attempt_id"]),
        ):
            if attempt["status"] == "success":
                merged[attempt["batch_id"]] = attempt | {
                    "outcome": (
                        "updated" if attempt["batch_id"] in existing_ids else "inserted"
                    )
                }
        return list(merged.values())

    @cached_property
    def match_rate_regression(self):
        rates = []
        for batch in self.commits:
            notes = parse_json_object(batch["notes"])
            rate = notes.get("match_rate_pct", notes.get("award_match_rate_pct"))
            rates.append(
                (
                    False,
                    batch["batch_id"],
                    (
                        (rate / 100 if rate > 1 else rate)
                        if type(rate) in (int, float)
                        else None
                    ),
                )
            )
        rates.append(
            (True, "manual", self.integration_metrics[0]["match_rate_pct"] / 100)
        )
        rows, previous = [], None
        for is_current, batch_id, rate in rates:
            drop = None if None in (rate, previous) else previous - rate
            below_min = rate is not None and rate < 0.4
            regressed = drop is not None and drop > 0.02
            rows.append(
                (
                    is_current,
                    batch_id,
                    rate,
                    previous,
                    drop,
                    below_min,
                    regressed,
                    "warning" if below_min or regressed else "pass",
                )
            )
            previous = rate
        return rows

    @cached_property
    def score_match_audit(self):
        audit_rows = [
            row | {"label": (row["label"] or "").strip().lower()}
            for row in self.table("match_audits")
        ]
        labelled = [row for row in audit_rows if row["label"] in ("y", "n")]
        z = 1.959964
        rows = []
        for method in (*MATCH_METHODS, "overall"):
            labels = [
                row["label"]
                for row in labelled
                if method in (row["match_method"], "overall")
            ]
            n, k, precision_stats = len(labels), labels.count("y"), [0, 0, 0]
            if n:
                sqrt_term = z * (z * z + 4 * k * (1 - k / n)) ** 0.5
                wilson_bounds = [
                    round(
                        min(
                            max(
                                (2 * k + z * z + sign * sqrt_term) / (2 * (n + z * z)),
                                0,
                            ),
                            1,
                        ),
                        4,
                    )
                    for sign in (-1, 1)
                ]
                precision_stats = [float(round(Fraction(k, n), 4)), *wilson_bounds]
            rows.append(
                (
                    method,
                    n,
                    k,
                    *precision_stats,
                    "COMPLETED" if labelled else "AUDIT PENDING",
                )
            )
        return rows

    @cached_property
    def stream_dedupe_listings(self):
        return self.dedupe_listings

    @cached_property
    def stream_match_awards(self):
        return self.prepare_awards

    @cached_property
    def stream_daily_coverage(self):
        events = []
        for row in self.prepare_awards:
            event_time = b.parse_timestamp(row["updated_at"]) or row["loaded_at"]
            events.append(
                row
                | {
                    "day": event_time.astimezone(UTC).date(),
                    "late": row["loaded_at"] - event_time > timedelta(days=1),
                }
            )
        rows = []
        for day, awards in b.groups(events, "day").items():
            matched = sum(b.column(awards, "is_matched"))
            rows.append(
                (
                    day,
                    len(awards),
                    sum(b.column(awards, "late")),
                    matched,
                    5 * matched < 2 * len(awards),
                )
            )
        return rows

    @cached_property
    def stream_merge_deliveries(self):
        existing = {
            (row["track_id"], row["track_genre"]): row for row in self.dedupe_listings
        }
        merged = {
            key: row | {"file_name": None, "outcome": "kept"}
            for key, row in existing.items()
        }
        accepted_files = {
            file
            for file, verdict, *_ in self.gate_deliveries
            if verdict in ("passed", "warned")
        }
        for row in sorted(
            self.extract_catalogue,
            key=lambda row: (row["received_at"], row["file_name"], -row["line_no"]),
        ):
            if row["file_name"] in accepted_files and not b.blank(row["artists"]):
                key = row["track_id"], row["track_genre"]
                merged[key] = row | {
                    "outcome": "updated" if key in existing else "inserted"
                }
        return list(merged.values())
