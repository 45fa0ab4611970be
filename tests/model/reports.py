"""Reference model for KPIs, statistical tests, data profiling and the end-to-end batch pipeline."""

import math
import statistics
from collections import Counter
from fractions import Fraction
from functools import cached_property

import numpy as np

from laurelink.sources.tables import AUDIO_FEATURES, AWARDS_SCHEMA, LISTINGS_SCHEMA
from tests.model import basics as b
from tests.model.quality import QualityModel

_KEY_COLUMNS = ("member", "artist_key", "track_id", "track_genre", "award_bk")
# Maps each star schema table to its business key and the columns compared when diffing two snapshots.
_COMPARED_COLUMNS = {
    "dim_artist": (
        "artist_key",
        "in_catalogue award_count track_count dominant_genre dominant_genre_family n_genres genre_tie",
    ),
    **dict.fromkeys(
        ("dim_genre", "dim_year", "dim_award_category"),
        ("member", "clean_label family decade"),
    ),
    "fact_track_artist": (
        "track_id track_genre artist_key",
        "popularity danceability energy valence acousticness speechiness song_key is_recognized is_recognized_strict "
        "is_zero_popularity is_primary_song",
    ),
    "fact_award": (
        "award_bk",
        "title nominee artist_credit workers winner_flag is_matched is_matched_strict is_song_confirmed match_method "
        "recognition_tier",
    ),
    "bridge_award_artist": (
        "award_bk artist_key",
        "artist_position match_method recognition_tier",
    ),
}


def _column_sum(rows, column):
    return sum(b.column(rows, column))


def _rounded_mean(rows, column, decimals):
    return b.round_half_up(b.mean(b.column(rows, column)), decimals)


def _rank_careers(groups, max_rank):
    career_stats = {
        key: (
            b.distinct(rows, "year", "category"),
            min(b.column(rows, "year")),
            max(b.column(rows, "year")),
        )
        for key, rows in groups.items()
    }
    top_counts = sorted({stats[0] for stats in career_stats.values()}, reverse=True)[
        :max_rank
    ]
    return [
        (key, stats, top_counts.index(stats[0]) + 1)
        for key, stats in career_stats.items()
        if stats[0] in top_counts
    ]


class ReferenceModel(QualityModel):
    @cached_property
    def kpi_integration_coverage(self):
        awards = self.prepare_awards
        counts = [
            _column_sum(awards, "is_matched_strict"),
            _column_sum(awards, "is_matched"),
            len(awards) - len(b.column(awards, "artist_key")),
        ]
        return [
            (
                len(awards),
                *counts,
                *[b.report_pct(count, len(awards)) for count in counts],
            )
        ]

    @cached_property
    def kpi_coverage_by_method(self):
        groups = b.groups(self.prepare_awards, "match_method")
        return [
            (key, len(rows), b.report_pct(len(rows), len(self.awards)))
            for key, rows in groups.items()
        ]

    @cached_property
    def kpi_coverage_by_tier(self):
        groups = b.groups(self.prepare_awards, "recognition_tier", "match_method")
        return [
            (*key, len(rows), b.report_pct(len(rows), len(self.awards)))
            for key, rows in groups.items()
        ]

    @cached_property
    def kpi_coverage_by_decade(self):
        results = []
        for decade, rows in b.groups(self.prepare_awards, "decade").items():
            counts = [
                _column_sum(rows, "is_matched"),
                _column_sum(rows, "is_matched_strict"),
            ]
            results.append(
                (
                    decade,
                    len(rows),
                    *counts,
                    *[b.report_pct(count, len(rows)) for count in counts],
                )
            )
        return results

    def _trend(self, period_column):
        return [
            (
                key,
                len(rows),
                len(set(b.column(rows, "artist_key"))),
                matched,
                b.report_pct(matched, len(rows)),
            )
            for key, rows in b.groups(self.prepare_awards, period_column).items()
            for matched in [_column_sum(rows, "is_matched")]
        ]

    @cached_property
    def kpi_awards_per_year(self):
        return self._trend("year")

    @cached_property
    def kpi_decade_profile(self):
        songs_by_artist = b.groups(self.primaries, "artist_key")
        bridge_by_decade = b.groups(self.prepare_bridge, "decade")
        results = []
        for trend in self._trend("decade"):
            artists = b.groups(bridge_by_decade.get(trend[0], []), "artist_key")
            feature_means = [
                b.round_half_up(
                    b.mean(
                        b.mean(b.column(songs_by_artist[key], feature))
                        for key in artists
                    ),
                    4,
                )
                for feature in ("energy", "valence", "danceability", "acousticness")
            ]
            results.append((*trend, *feature_means))
        return results

    @cached_property
    def kpi_awards_by_family_decade(self):
        return [
            (*key, len(rows))
            for key, rows in b.groups(
                self.prepare_awards, "decade", "category_family"
            ).items()
        ]

    @cached_property
    def cohort_songs(self):
        return [
            row
            | {"recognition": recognition, "basis": basis, "is_recognized": row[flag]}
            for row in self.primaries
            for recognition, flag in (
                ("core", "is_recognized"),
                ("strict", "is_recognized_strict"),
            )
            for basis in (
                ["all"] if row["is_zero_popularity"] else ["all", "excl_zero"]
            )
        ]

    @cached_property
    def kpi_popularity_by_recognition(self):
        results = []
        for key, rows in b.groups(
            self.cohort_songs, "recognition", "basis", "is_recognized"
        ).items():
            scores = b.column(rows, "popularity")
            quartiles = (
                np.percentile(scores, [25, 50, 75]).tolist() if scores else [None] * 3
            )
            stddev = (
                b.round_half_up(statistics.stdev(scores), 2)
                if len(scores) > 1
                else None
            )
            feature_means = [
                _rounded_mean(rows, feature, 4) for feature in AUDIO_FEATURES
            ]
            counts = (len(rows), b.distinct(rows, "artist_key"))
            results.append(
                (
                    *key,
                    *counts,
                    _rounded_mean(rows, "popularity", 2),
                    *quartiles,
                    stddev,
                    *feature_means,
                )
            )
        return results

    @cached_property
    def kpi_artist_popularity(self):
        return [
            rows[0]
            | {
                "display_name": self.shown_names[key],
                "mean_popularity": _rounded_mean(rows, "popularity", 2),
                "primary_tracks": len(rows),
            }
            for (*_, key), rows in b.groups(
                self.cohort_songs, "recognition", "basis", "artist_key"
            ).items()
        ]

    @cached_property
    def samples(self):
        """Return per-artist mean popularity for each cohort, split into recognized and unrecognized samples."""
        return {
            cohort: [
                np.array(
                    b.column(
                        b.groups(rows, "is_recognized").get(flag, []), "mean_popularity"
                    )
                )
                for flag in (1, 0)
            ]
            for cohort, rows in b.groups(
                self.kpi_artist_popularity, "recognition", "basis"
            ).items()
        }

    @cached_property
    def recognition_rank_test(self):
        results = []
        for cohort, (recognized, other) in self.samples.items():
            medians = [
                float(np.median(sample)) if len(sample) else 0
                for sample in (recognized, other)
            ]
            n_pairs, n, tie_counts = (
                len(recognized) * len(other),
                len(recognized) + len(other),
                Counter([*recognized, *other]),
            )
            u = float(
                sum(
                    (value > other).sum() + (value == other).sum() / 2
                    for value in recognized
                )
            )
            p = 1
            if n_pairs and len(tie_counts) > 1:
                tie_correction = 1 - sum(t**3 - t for t in tie_counts.values()) / (
                    n**3 - n
                )
                p = min(
                    math.erfc(
                        (abs(u - n_pairs / 2) - 0.5)
                        / math.sqrt(n_pairs * (n + 1) * tie_correction / 6)
                    ),
                    1,
                )
            cliffs_delta = 2 * u / n_pairs - 1 if n_pairs else 0
            results.append(
                (
                    *cohort,
                    len(recognized),
                    len(other),
                    *medians,
                    medians[0] - medians[1],
                    u,
                    cliffs_delta,
                    p * (p >= 1e-300),
                )
            )
        return results

    @cached_property
    def kpi_within_genre_gap(self):
        exact_match_keys = {
            row["artist_key"]
            for row in self.prepare_bridge
            if row["match_method"] == "exact"
        }
        results = []
        for family, songs in b.groups(self.primaries, "genre_family").items():
            artists = [
                rows[0] | {"mean": b.mean(b.column(rows, "popularity"))}
                for rows in b.groups(songs, "artist_key").values()
            ]
            groups = [
                [row for row in artists if row["is_recognized"] == flag]
                for flag in (1, 0)
            ]
            exact_matches = [
                row for row in artists if row["artist_key"] in exact_match_keys
            ]
            recognized_mean, other_mean, exact_mean = (
                b.mean(b.column(group, "mean")) for group in (*groups, exact_matches)
            )
            gap, exact_gap = (
                None if None in (mean, other_mean) else mean - other_mean
                for mean in (recognized_mean, exact_mean)
            )
            if len(groups[0]) >= 30:
                results.append(
                    (
                        family,
                        *map(len, groups),
                        *[
                            b.round_half_up(x, 2)
                            for x in (
                                recognized_mean,
                                other_mean,
                                gap,
                                exact_mean,
                                exact_gap,
                            )
                        ],
                    )
                )
        weighted_gaps = [
            Fraction(repr(row[5])) * row[1] for row in results if row[5] is not None
        ]
        return [
            (
                *row,
                (
                    b.round_half_up(
                        sum(weighted_gaps) / sum(row[1] for row in results), 2
                    )
                    if weighted_gaps
                    else None
                ),
            )
            for row in results
        ]

    @cached_property
    def kpi_dedupe_impact(self):
        return [
            (status, is_recognized, len(rows), _rounded_mean(rows, "popularity", 2))
            for status, tracks in (
                ("with_dedupe", self.primaries),
                ("without_dedupe", self.prepare_tracks),
            )
            for is_recognized, rows in b.groups(tracks, "is_recognized").items()
        ]

    def _profiled(self, rows):
        return [
            row
            | dict(
                zip(
                    ("genre", "family"),
                    self.profiles[row["artist_key"]][:2],
                    strict=True,
                )
            )
            for row in rows
            if row["artist_key"] in self.profiles
        ]

    @cached_property
    def kpi_awards_by_dominant_genre(self):
        artist_counts = Counter(profile[1] for profile in self.profiles.values())
        rows_by_family = b.groups(self._profiled(self.prepare_bridge), "family")
        award_counts = {
            family: b.distinct(rows, "year", "category")
            for family, rows in rows_by_family.items()
        }
        return [
            (
                family,
                count,
                artist_counts[family],
                b.report_pct(count, sum(award_counts.values())),
                b.report_pct(count, artist_counts[family]),
            )
            for family, count in award_counts.items()
        ]

    @cached_property
    def kpi_genre_category_heatmap(self):
        cells = b.groups(
            self._profiled(self.prepare_bridge), "family", "category_family"
        )
        return [
            (*cell, b.distinct(rows, "year", "category"))
            for cell, rows in cells.items()
        ]

    @cached_property
    def kpi_top_performers(self):
        awards_by_artist = b.groups(
            [row for row in self.prepare_bridge if row["recognition_tier"] != "C"],
            "artist_key",
        )
        return [
            (key, self.shown_names[key], *stats, len(self.performers[key]), rank)
            for key, stats, rank in _rank_careers(awards_by_artist, 10)
        ]

    @cached_property
    def kpi_top_artists_by_tier(self):
        return [
            (key, tier, self.shown_names[key], *stats, len(self.performers[key]), rank)
            for (key, tier), stats, rank in _rank_careers(
                b.groups(self.prepare_bridge, "artist_key", "recognition_tier"), 20
            )
        ]

    @cached_property
    def top_awarded_missing_artists(self):
        unmatched = b.groups(
            [row for row in self.match_awards if row["match_method"] == "none"],
            "artist_key",
        )
        missing_artists = {
            key: rows
            for key, rows in unmatched.items()
            if key and not b.blocked(key) and key not in self.performers
        }
        return [
            (key, *stats, rank)
            for key, stats, rank in _rank_careers(missing_artists, 20)
        ]

    @cached_property
    def awards_breakdown(self):
        default_profile = (None, "Other / Unclassified")
        counts = Counter(
            (
                row["decade"],
                row["category_family"],
                self.profiles.get(row["artist_key"], default_profile)[1],
                row["match_method"],
            )
            for row in self.prepare_awards
        )
        return [(*key, count) for key, count in counts.items()]

    @cached_property
    def dashboard_chart_query(self):
        cohort = b.groups(self.kpi_artist_popularity, "recognition", "basis").get(
            ("core", "excl_zero"), []
        )
        results = []
        for key, rows in b.groups(
            self._profiled(cohort), "genre", "is_recognized"
        ).items():
            means = b.column(rows, "mean_popularity")
            results.append(
                (
                    *key,
                    _column_sum(rows, "primary_tracks"),
                    b.mean(means),
                    max(means, default=None),
                )
            )
        return [
            (rank, *row)
            for rank, row in enumerate(
                sorted(results, key=lambda row: (-row[2], *row[:2]))[:50], 1
            )
        ]

    @cached_property
    def dashboard_measures(self):
        results = []
        for family, rows in b.groups(self.prepare_awards, "category_family").items():
            award_count = len(rows)
            matched_count = _column_sum(rows, "is_matched")
            ratios = [
                (matched_count, award_count),
                (_column_sum(rows, "is_matched_strict"), award_count),
                (_column_sum(rows, "is_song_confirmed"), matched_count),
                (award_count, len(self.awards)),
                (100 * award_count, len(set(b.column(rows, "artist_key")))),
            ]
            results.append(
                (
                    family,
                    award_count,
                    *[num / denom if denom else None for num, denom in ratios],
                )
            )
        return results

    @cached_property
    def warehouse_funnels(self):
        bridge = self.prepare_bridge
        tracks = self.prepare_tracks
        recognized_count = b.distinct(
            [row for row in tracks if row["is_recognized"]], "artist_key"
        )
        funnels = {
            "awards": [
                len(self.awards),
                b.distinct(bridge, "source_row_number"),
                len(bridge),
                b.distinct(bridge, "artist_key"),
            ],
            "tracks": [
                len(tracks),
                len(self.primaries),
                len(self.performers),
                recognized_count,
            ],
        }
        return [
            {"funnel": name, "step": step, "row_count": count}
            for name, counts in funnels.items()
            for step, count in enumerate(counts, 1)
        ]

    @cached_property
    def export_kpis(self):
        row_counts = [
            (name, len(getattr(self, name)))
            for name in dir(self)
            if name.startswith("kpi_")
        ]
        return [*row_counts, ("recognition_stats", len(self.recognition_rank_test))]

    @cached_property
    def run_batch(self):
        blocked = [verdict[-1] for verdict in self.gate_verdicts]
        tasks = [
            ("read_catalogue", [], False, len(self.listings)),
            ("validate_catalogue", ["read_catalogue"], blocked[0], len(self.listings)),
            ("read_awards", [], False, len(self.awards)),
            ("validate_awards", ["read_awards"], blocked[1], len(self.awards)),
            (
                "transform",
                ["validate_catalogue", "validate_awards"],
                False,
                len(self.prepare_tracks),
            ),
            (
                "validate_prepared",
                ["transform"],
                any(blocked[2:]),
                len(self.prepare_tracks),
            ),
            (
                "load",
                ["validate_prepared"],
                not self.load_star_schema[0][-1],
                sum(row[3] for row in self.load_star_schema[:7]),
            ),
            ("kpis", ["load"], False, sum(count for _, count in self.export_kpis)),
        ]
        states = {}
        for task, upstream_tasks, should_fail, _ in tasks:
            ready = all(states[upstream] == "success" for upstream in upstream_tasks)
            states[task] = (
                "upstream_failed"
                if not ready
                else "failed" if should_fail else "success"
            )
        return [
            (task, states[task], count if states[task] == "success" else None)
            for task, *_, count in tasks
        ]

    @cached_property
    def first_imported_awards(self):
        def business_key(row):
            return "|".join(
                str(row[name] or "")
                for name in ("year", "category", "nominee", "artist")
            )

        return list(
            {
                business_key(row): row for row in reversed(self.import_award_source)
            }.values()
        )

    @cached_property
    def deliveries_to_warehouse(self):
        merged = self.stream_merge_deliveries
        imported = self.import_award_source
        awards = self.first_imported_awards
        listings = [
            row
            for row in merged
            if row["popularity"] is not None and row["track_genre"] in self.families
        ]
        return [
            ("import_awards", "success", len(imported)),
            ("merge_catalogue", "success", len(merged)),
            ("quarantine_awards", "success", len(imported) - len(awards)),
            ("quarantine_listings", "success", len(merged) - len(listings)),
            *self.with_sources(listings, awards).run_batch,
        ]

    def rows_by_business_key(self, table):
        key_cols, value_cols = map(str.split, _COMPARED_COLUMNS[table])
        if table == "dim_artist":
            rows = [
                dict(zip(["sk", *key_cols, "name", *value_cols], row, strict=True))
                for row in self.dim_artist
            ]
        elif key_cols == ["member"]:
            members = [row[1:] for row in self.small_dimensions if row[0] == table]
            rows = [
                dict(zip([*key_cols, "sk", *value_cols], row, strict=True))
                for row in members
            ]
        else:
            rows = getattr(self, table)
        return b.groups(
            [
                row | {name: None for name in _KEY_COLUMNS if name not in key_cols}
                for row in rows
            ],
            *_KEY_COLUMNS
        )

    @cached_property
    def diff_warehouse_states(self):
        updated_model = self.with_sources(
            self.stream_merge_deliveries, self.awards + self.import_award_source
        )
        diffs = []
        for table, (_, column_names) in _COMPARED_COLUMNS.items():
            snapshots = self.rows_by_business_key(
                table
            ), updated_model.rows_by_business_key(table)
            for key in {*snapshots[0], *snapshots[1]}:
                old, new = (snapshot.get(key, []) for snapshot in snapshots)
                value_cols = sorted(column_names.split()) if old and new else []
                changed_cols = [
                    name
                    for name in value_cols
                    if b.groups(old, name).keys() != b.groups(new, name).keys()
                ]
                if changed_cols or len(old) != len(new):
                    change_type = (
                        "changed" if old and new else "removed" if old else "added"
                    )
                    diffs.append(
                        (table, *key, change_type, len(old), len(new), changed_cols)
                    )
        return diffs

    @cached_property
    def profile_sources(self):
        results = []
        for source, rows, schema in (
            ("track_listings", self.listings, LISTINGS_SCHEMA),
            ("award_records", self.awards, AWARDS_SCHEMA),
        ):
            for field in schema:
                values = b.column(rows, field.name)
                null_count, blank_count = len(rows) - len(values), sum(
                    isinstance(v, str) and b.blank(v) for v in values
                )
                percentages = [
                    b.metric_pct(count, len(rows))
                    for count in (null_count, null_count + blank_count)
                ]
                results.append(
                    (
                        source,
                        field.name,
                        field.dataType.simpleString(),
                        len(values),
                        null_count,
                        blank_count,
                        len(set(values)),
                        *percentages,
                    )
                )
        return results

    @cached_property
    def profile_award_years(self):
        awards_by_year = b.groups(
            [row for row in self.awards if 1958 <= row["year"] <= 2100], "year"
        )
        results = []
        for year in range(
            min(awards_by_year, default=1), max(awards_by_year, default=0) + 1
        ):
            rows = awards_by_year.get(year, [])
            valid_timestamp_counts = [
                sum(b.parse_timestamp(row[name]) is not None for row in rows)
                for name in ("published_at", "updated_at")
            ]
            results.append((year, len(rows), not rows, *valid_timestamp_counts))
        return results

    @cached_property
    def profile_source_overlap(self):
        catalogue_keys = {
            b.artist_key(name)
            for text in b.column(self.listings, "artists")
            for name in text.split(";")
        } - {None}
        credits = [b.artist_key(row["artist"]) for row in self.awards if row["artist"]]
        credited_keys = set(credits) - {None}
        matched = sum(key in catalogue_keys for key in credits)
        total = len(self.awards)
        row_counts = (total, total - len(credits), matched, len(credits) - matched)
        percentages = (
            b.metric_pct(matched, len(credits)),
            b.metric_pct(matched, total),
        )
        return [
            (
                len(catalogue_keys),
                len(credited_keys),
                len(catalogue_keys & credited_keys),
                *row_counts,
                *percentages,
            )
        ]

    @cached_property
    def profile_dictionary_coverage(self):
        dictionaries = {
            "genre": [
                (row["track_genre"], row["track_genre"] in self.families)
                for row in self.listings
            ],
            "category": [
                (row["category_clean"], row["category_family"] != "Other")
                for row in self.prepare_awards
            ],
        }
        results = []
        for name, rows in dictionaries.items():
            values = {value for value, _ in rows} - {None}
            mapped = [value for value, is_mapped in rows if is_mapped]
            percentages = (
                b.metric_pct(len(set(mapped)), len(values)),
                b.metric_pct(len(mapped), len(rows)),
            )
            results.append(
                (
                    name,
                    len(values),
                    len(set(mapped)),
                    len(rows),
                    len(mapped),
                    *percentages,
                )
            )
        return results
