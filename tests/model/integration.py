"""Reference model of the prepared tables and star schema. Each job's property returns its expected rows."""

import re
from collections import Counter
from functools import cached_property

import pyarrow.parquet as pq

from tests.model import basics as b
from tests.model.basics import CRAFT_PHRASES, GENERIC_REMARKS, PERSON_WORDS


def _contains_any(text, phrases):
    return any(phrase in text.lower() for phrase in phrases)


class IntegrationModel:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.listings = self.table("track_listings")
        self.awards = self.table("award_records")
        self.log = self.table("batch_log")
        self.families = {
            row["genre"]: row["family"] for row in self.table("genre_families")
        }
        self.rules = sorted(
            self.table("category_rules"),
            key=lambda rule: (rule["pass_no"], rule["rule_no"]),
        )

    def with_sources(self, listings, awards):
        """Return a new model for the same data directory with the given listings and awards, both reindexed."""
        model = type(self)(self.data_dir)
        model.listings = [
            row | {"source_row_index": index} for index, row in enumerate(listings)
        ]
        model.awards = [
            row | {"source_row_number": index} for index, row in enumerate(awards)
        ]
        return model

    def table(self, name):
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    def _flagged(self, row):
        duration, loudness, tempo = (
            b.missing_as_none(row[name])
            for name in ("duration_ms", "loudness", "tempo")
        )
        return row | {
            "genre_family": self.families.get(row["track_genre"], "Other"),
            "duration_min": (
                None if duration is None else round(duration / 60000 * 100) / 100
            ),
            "is_zero_popularity": int(row["popularity"] == 0),
            "is_outlier_duration": int(
                duration is not None and (duration == 0 or duration > 600000)
            ),
            "is_outlier_loudness": int(loudness is not None and loudness > 0),
            "is_outlier_tempo": int(tempo is not None and tempo <= 0),
        }

    @cached_property
    def flag_listings(self):
        return [self._flagged(row) for row in self.listings]

    @cached_property
    def normalize_artist_names(self):
        names = {
            name
            for text in b.column(self.listings, "artists")
            for name in text.split(";")
        }
        return [
            (
                name,
                b.display_name(name),
                b.artist_key(name),
                b.match_key(name),
                b.blocked(name),
            )
            for name in names.union(b.column(self.awards, "artist"))
        ]

    @cached_property
    def dedupe_listings(self):
        rows_with_artists = [
            {k: b.missing_as_none(v) for k, v in row.items()}
            for row in self.listings
            if not b.blank(row["artists"])
        ]
        return [
            min(duplicates, key=lambda row: row["source_row_index"])
            | {"copies": len(duplicates)}
            for duplicates in b.groups(
                rows_with_artists, "track_id", "track_genre"
            ).values()
        ]

    @cached_property
    def explode_track_artists(self):
        rows = []
        for listing in map(self._flagged, self.dedupe_listings):
            names = [
                name
                for name in listing["artists"].split(";")
                if b.display_name(name) and b.artist_key(name)
            ]
            for position, name in enumerate(names, 1):
                display_name = b.display_name(name)
                song_key = f"{b.match_key(listing['track_name']) or ''}|{b.match_key(display_name) or ''}"
                artist_fields = {
                    "display_name": display_name,
                    "artist_key": b.artist_key(name),
                    "song_key": song_key,
                }
                rows.append(
                    listing
                    | artist_fields
                    | {"artist_position": position, "artist_total": len(names)}
                )
        return rows

    @cached_property
    def performers(self):
        return b.groups(self.explode_track_artists, "artist_key")

    @cached_property
    def select_primary_songs(self):
        def sort_key(row):
            popularity_desc = None if row["popularity"] is None else -row["popularity"]
            return b.nulls_last_key(
                popularity_desc,
                row["track_id"],
                row["track_genre"],
                row["artist_position"],
            )

        return [
            row | {"is_primary_song": int(rank == 0)}
            for song_rows in b.groups(
                self.explode_track_artists, "song_key", "artist_key"
            ).values()
            for rank, row in enumerate(sorted(song_rows, key=sort_key))
        ]

    @cached_property
    def profiles(self):
        primary_songs = [
            row
            for row in self.select_primary_songs
            if row["is_primary_song"] and row["track_genre"]
        ]
        profiles_by_artist = {}
        for key, rows in b.groups(primary_songs, "artist_key").items():
            ranking = sorted(
                (
                    -len(genre_rows),
                    b.nulls_last_key(
                        b.mean(-p for p in b.column(genre_rows, "popularity"))
                    ),
                    genre,
                )
                for genre, genre_rows in b.groups(rows, "track_genre").items()
            )
            genre, tied_count = ranking[0][2], sum(
                entry[0] == ranking[0][0] for entry in ranking
            )
            profiles_by_artist[key] = (
                genre,
                self.families.get(genre, "Other"),
                len(ranking),
                tied_count > 1,
            )
        return profiles_by_artist

    @cached_property
    def artist_genre_profile(self):
        return [(key, *profile) for key, profile in self.profiles.items()]

    @cached_property
    def categories(self):
        classifications = {}
        for category in b.groups(self.awards, "category"):
            label = re.sub(
                r"(?i)\bnon\s*-?\s*classical\b",
                "Non-Classical",
                re.sub(r"\([^)]*\)", " ", category),
            )
            label = " ".join(label.split()).strip(",;").strip()
            if "producer of the year" in label.lower():
                is_classical = (
                    "classical" in b.words(label) and "Non-Classical" not in label
                )
                label = (
                    f"Producer Of The Year, {'' if is_classical else 'Non-'}Classical"
                )
            matches = [
                rule["family"]
                for rule in self.rules
                if label and re.search(rule["pattern"], label, re.I)
            ]
            classifications[category] = {
                "category_clean": label or None,
                "category_family": [*matches, "Other"][0],
            }
        return classifications

    @cached_property
    def classify_award_categories(self):
        counts = Counter(b.column(self.awards, "category"))
        return [
            (category, *self.categories[category].values(), count)
            for category, count in counts.items()
        ]

    @cached_property
    def split_award_credits(self):
        credits = set(b.column(self.awards, "artist"))
        return [
            (credit, position, part)
            for credit in credits
            for position, part in enumerate(b.pieces(credit), 1)
        ]

    @cached_property
    def parse_award_credits(self):
        rows = []
        for award in self.awards:
            parenthetical = b.bracket(award["workers"])
            is_generic = b.blocked(parenthetical) or b.match_key(parenthetical) in (
                *GENERIC_REMARKS,
                *"abcdefghijklmnopqrstuvwxyz",
            )
            credit_texts = (
                [parenthetical, award["nominee"]]
                if b.blank(award["artist"])
                else [award["artist"]]
            )
            parsed = {
                "award_bk": f"{award['year']}|{award['category']}|{award['nominee'] or ''}|{award['artist'] or ''}",
                "worker_credit": None if is_generic else parenthetical,
                "is_aggregate_credit": int(any(map(b.blocked, credit_texts))),
            }
            rows.append(award | parsed)
        return rows

    @cached_property
    def build_name_index(self):
        keys = [
            {"key": key, "match": b.match_key(key)}
            for key in self.performers
            if not b.blocked(key)
        ]
        return [
            (match_key, min(b.column(rows, "key")), len(rows))
            for match_key, rows in b.groups(keys, "match").items()
            if match_key
        ]

    @cached_property
    def index(self):
        return {match_key: key for match_key, key, _ in self.build_name_index}

    def _resolved(self, text):
        if exact_match := self.index.get(b.match_key(text)):
            return "exact", exact_match, [exact_match], 1
        parts = b.pieces(text)
        keys = list(
            dict.fromkeys(
                filter(None, (self.index.get(b.match_key(part)) for part in parts))
            )
        )
        return (
            "split" if keys else "none",
            keys[0] if keys else b.artist_key(text),
            keys,
            len(parts),
        )

    @cached_property
    def resolve_credit_texts(self):
        texts = {
            row[name]
            for row in self.parse_award_credits
            for name in ("artist", "nominee", "worker_credit")
        }
        return [(text, *self._resolved(text)) for text in texts if not b.blank(text)]

    def _matched(self, award):
        texts = (
            {"workers": award["worker_credit"]}
            if b.blank(award["artist"])
            else {"credit": award["artist"]}
        )
        if _contains_any(award["category"], PERSON_WORDS) and not b.blank(
            award["nominee"]
        ):
            texts["nominee"] = award["nominee"]
        source = "none"
        method = "none"
        key = None
        keys = []
        part_count = 0
        if award["is_aggregate_credit"]:
            source = (
                "credit"
                if "credit" in texts
                else "nominee" if b.blank(award["workers"]) else "workers"
            )
            texts = {}
        for text_source, text in texts.items():
            if text and key is None:
                source, (method, key, keys, part_count) = text_source, self._resolved(
                    text
                )
        artist_counts = {
            "credit": part_count,
            "nominee": 1,
            "workers": len(keys) or max(part_count, 1),
        }
        return award | {
            "match_method": method if source == "credit" or not keys else source,
            "artist_source": source,
            "artist_key": key,
            "matched_keys": keys,
            "credit_artist_count": artist_counts[source] if key else 0,
            "similarity": None,
        }

    @cached_property
    def match_awards(self):
        return [self._matched(award) for award in self.parse_award_credits]

    @cached_property
    def propose_match_candidates(self):
        unmatched_counts = Counter(
            row["artist_key"]
            for row in self.match_awards
            if row["match_method"] == "none"
        )
        entries = [
            (b.sorted_words(match_key), key) for match_key, key in self.index.items()
        ]
        credits = {
            key: b.sorted_words(b.match_key(key))
            for key in unmatched_counts
            if b.match_key(key) and not b.blocked(key)
        }
        return [
            (credit, key, score, unmatched_counts[credit])
            for credit, text in credits.items()
            for entry, key in entries
            if (score := b.similarity(text, entry, 90)) >= 90
        ]

    @cached_property
    def fuzzy_match_awards(self):
        ranked = sorted(
            (score, key, credit)
            for credit, key, score, _ in self.propose_match_candidates
            if score >= 95
        )
        best_matches = {
            credit: {"artist_key": key, "matched_keys": [key], "similarity": score}
            for score, key, credit in ranked
        }
        return [
            (
                row
                | best_matches[row["artist_key"]]
                | {
                    "match_method": "fuzzy",
                    "credit_artist_count": row["credit_artist_count"] or 1,
                }
                if row["match_method"] == "none" and row["artist_key"] in best_matches
                else row
            )
            for row in self.match_awards
        ]

    @cached_property
    def cluster_artist_aliases(self):
        unvisited = {
            key: b.sorted_words(b.match_key(key))
            for key in self.performers
            if b.match_key(key) in self.index
        }
        rows = []
        while unvisited:
            cluster = [unvisited.popitem()]
            for _, text in cluster:
                neighbors = [
                    key
                    for key, candidate in unvisited.items()
                    if b.similarity(text, candidate, 95) >= 95
                ]
                cluster.extend((key, unvisited.pop(key)) for key in neighbors)
            rows += [(key, min(cluster)[0], len(cluster)) for key, _ in cluster]
        return rows

    @cached_property
    def prepare_awards(self):
        titles = {
            (row["artist_key"], b.match_key(row["track_name"]))
            for row in self.explode_track_artists
        }
        track_counts = {
            key: b.distinct(rows, "source_row_index")
            for key, rows in self.performers.items()
        }
        rows = []
        for award in self.match_awards:
            row, title = award | self.categories[award["category"]], b.match_key(
                award["nominee"]
            )
            is_matched = row["match_method"] != "none"
            is_craft = row[
                "category_family"
            ] == "Production & Technical" or _contains_any(
                row["category"], CRAFT_PHRASES
            )
            tier = (
                "C" if is_craft else "B" if row["artist_source"] == "workers" else "A"
            )
            row |= {
                "decade": row["year"] // 10 * 10,
                "recognition_tier": tier if is_matched else "none",
                "winner_flag": int(row["winner"]),
                "is_matched": int(is_matched),
                "is_matched_strict": int(row["match_method"] == "exact"),
                "is_song_confirmed": int(
                    is_matched
                    and title is not None
                    and (row["artist_key"], title) in titles
                ),
                "track_count": track_counts.get(row["artist_key"], 0),
            }
            rows.append(row)
        return rows

    @cached_property
    def prepare_bridge(self):
        return [
            award | {"artist_key": key, "artist_position": position}
            for award in self.prepare_awards
            for position, key in enumerate(award["matched_keys"], 1)
        ]

    @cached_property
    def prepare_tracks(self):
        awards_by_artist = b.groups(
            [row for row in self.prepare_bridge if row["recognition_tier"] in "AB"],
            "artist_key",
        )
        recognition = {
            key: {
                "is_recognized": int(key in awards_by_artist),
                "is_recognized_strict": int(
                    "A" in b.column(awards_by_artist.get(key, []), "recognition_tier")
                ),
                "artist_awards": b.distinct(awards_by_artist.get(key, []), "award_bk"),
            }
            for key in self.performers
        }
        return [
            row | recognition[row["artist_key"]] for row in self.select_primary_songs
        ]

    @cached_property
    def display_name_conflicts(self):
        pairs = [
            {"key": row["artist_key"], "name": row["display_name"]}
            for row in self.explode_track_artists
        ]
        pairs += [
            {"key": row["artist_key"], "name": row["artist"] or None}
            for row in self.match_awards
        ]
        spellings = {
            key: set(b.column(rows, "name"))
            for key, rows in b.groups(pairs, "key").items()
            if key
        }
        return [
            (key, len(names), min(names), max(names))
            for key, names in spellings.items()
            if len(names) > 1
        ]

    @cached_property
    def match_distribution(self):
        awards = self.prepare_awards
        methods, tiers = (
            Counter(b.column(awards, name))
            for name in ("match_method", "recognition_tier")
        )
        counts = [
            ("method", name, methods[name])
            for name in "exact split workers nominee fuzzy none".split()
        ]
        counts += [("tier", name, tiers[name]) for name in "A B C none".split()]
        return [(*count, b.metric_pct(count[2], len(awards), 0)) for count in counts]

    @cached_property
    def song_confirmation(self):
        song_awards = [
            row
            for row in self.prepare_awards
            if (label := row["category_clean"])
            and (
                label.lower() == "record of the year"
                or {"song", "single", "track"} & set(b.words(label))
            )
        ]
        matched_count, confirmed_count = (
            sum(b.column(song_awards, name))
            for name in ("is_matched", "is_song_confirmed")
        )
        return [
            (
                len(song_awards),
                matched_count,
                confirmed_count,
                b.metric_pct(confirmed_count, matched_count, 0),
            )
        ]

    @cached_property
    def integration_metrics(self):
        tracks = self.prepare_tracks
        awards = self.prepare_awards
        non_null_key_count = len(b.column(awards, "artist_key"))
        matched_count = sum(b.column(awards, "is_matched"))
        return [
            {
                "track_rows": len(tracks),
                "duplicate_grain_rows": len(tracks)
                - b.distinct(tracks, "track_id", "track_genre", "artist_key"),
                "rows_with_artist_key": non_null_key_count,
                "unmatched_artist_rows": non_null_key_count - matched_count,
                "aggregate_excluded_rows": sum(b.column(awards, "is_aggregate_credit")),
                "matched_artist_keys": b.distinct(self.prepare_bridge, "artist_key"),
                "name_conflicts": len(self.display_name_conflicts),
                "zero_popularity_share_pct": b.metric_pct(
                    sum(b.column(tracks, "is_zero_popularity")), len(tracks), 0
                ),
                "match_rate_pct": b.metric_pct(matched_count, len(awards), 0),
                "match_rate_strict_pct": b.metric_pct(
                    sum(b.column(awards, "is_matched_strict")), len(awards), 0
                ),
                "without_artist_pct": b.metric_pct(
                    len(awards) - non_null_key_count, len(awards), 0
                ),
                "tier_c_share_pct": b.metric_pct(
                    b.column(awards, "recognition_tier").count("C"), matched_count, 0
                ),
                "genre_tie_share_pct": b.metric_pct(
                    sum(p[3] for p in self.profiles.values()), len(self.profiles), 0
                ),
                "song_confirmation_rate_pct": self.song_confirmation[0][3],
            }
        ]

    @cached_property
    def transform_and_integrate(self):
        tracks = self.prepare_tracks
        awards = self.prepare_awards
        deduped = self.dedupe_listings
        credited_count = sum(b.column(deduped, "copies"))
        dropped_counts = (
            len(self.listings) - credited_count,
            credited_count - len(deduped),
            len(deduped) - b.distinct(tracks, "source_row_index"),
        )
        track_flag_counts = [
            sum(b.column(tracks, name)) for name in ("is_primary_song", "is_recognized")
        ]
        award_flag_counts = [
            sum(b.column(awards, name)) for name in ("winner_flag", "is_matched")
        ]
        track_metrics = (
            *dropped_counts,
            len(tracks),
            *track_flag_counts,
            len(self.performers),
        )
        return [
            (
                len(self.listings),
                len(self.awards),
                *track_metrics,
                len(awards),
                *award_flag_counts,
                len(self.prepare_bridge),
            )
        ]

    @cached_property
    def keys(self):
        natural_keys = {
            "artist_key": [
                *self.performers,
                *b.column(self.match_awards, "artist_key"),
            ],
            "track_genre": b.column(self.explode_track_artists, "track_genre"),
            "category": self.categories,
        }
        return {
            name: {key: sk for sk, key in enumerate(sorted(set(values)), 1)}
            for name, values in natural_keys.items()
        }

    @cached_property
    def shown_names(self):
        names = {key: key for key in self.keys["artist_key"]}
        for key, rows in b.groups(
            [row for row in self.match_awards if row["artist"]], "artist_key"
        ).items():
            names[key] = key and min(
                b.column(rows, "artist"), key=lambda text: (b.blank(text), text)
            )
        for key, rows in self.performers.items():
            names[key] = min(
                (-count, name)
                for name, count in Counter(b.column(rows, "display_name")).items()
            )[1]
        return names

    @cached_property
    def dim_artist(self):
        awards_by_artist = b.groups(self.prepare_bridge, "artist_key")
        return [
            (
                sk,
                key,
                self.shown_names[key],
                key in self.performers,
                b.distinct(awards_by_artist.get(key, []), "year", "category"),
            )
            + (
                len(self.performers.get(key, [])),
                *self.profiles.get(key, (None, None, None, False)),
            )
            for key, sk in self.keys["artist_key"].items()
        ]

    @cached_property
    def small_dimensions(self):
        genres = self.keys["track_genre"].items()
        categories = self.keys["category"].items()
        return [
            *[
                ("dim_genre", genre, sk, None, self.families.get(genre, "Other"), None)
                for genre, sk in genres
            ],
            *[
                ("dim_year", str(year), year, None, None, year // 10 * 10)
                for year in b.groups(self.awards, "year")
            ],
            *[
                ("dim_award_category", name, sk, *self.categories[name].values(), None)
                for name, sk in categories
            ],
        ]

    def _with_artist(self, row):
        key = row["artist_key"]
        return row | {
            "artist_sk": self.keys["artist_key"].get(key),
            "display_name": self.shown_names.get(key),
            "batch_id": "manual",
        }

    @cached_property
    def fact_track_artist(self):
        genre_sks = self.keys["track_genre"]
        return [
            self._with_artist(row) | {"genre_sk": genre_sks.get(row["track_genre"])}
            for row in self.prepare_tracks
        ]

    @cached_property
    def fact_award(self):
        return [
            self._with_artist(row)
            | {name: row[name] or None for name in ("title", "nominee", "workers")}
            | {
                "award_sk": row["source_row_number"],
                "year_sk": row["year"],
                "artist_credit": row["artist"] or None,
            }
            | {"category_sk": self.keys["category"][row["category"]]}
            for row in self.prepare_awards
        ]

    @cached_property
    def bridge_award_artist(self):
        return [
            self._with_artist(row) | {"award_sk": row["source_row_number"]}
            for row in self.prepare_bridge
        ]

    @cached_property
    def view_track_artist(self):
        return [row for row in self.fact_track_artist if row["genre_sk"]]

    @cached_property
    def view_award(self):
        return [
            row | {"artist_name": row["display_name"] or "Unmatched / No Artist"}
            for row in self.fact_award
        ]

    @cached_property
    def collaboration_distance(self):
        tracks = [
            row for row in self.prepare_tracks if not b.blocked(row["artist_key"])
        ]
        adjacency = {key: set() for key in b.column(tracks, "artist_key")}
        for track_artists in b.groups(tracks, "source_row_index").values():
            for row in track_artists:
                adjacency[row["artist_key"]].update(
                    b.column(track_artists, "artist_key")
                )
        visited = {}
        frontier, distance = {
            row["artist_key"]: row["artist_key"]
            for row in tracks
            if row["is_recognized"]
        }, 0
        while frontier:
            visited |= {key: (distance, source) for key, source in frontier.items()}
            candidates = sorted(
                (
                    (source, neighbor)
                    for key, source in frontier.items()
                    for neighbor in adjacency[key]
                ),
                reverse=True,
            )
            frontier, distance = {
                neighbor: source
                for source, neighbor in candidates
                if neighbor not in visited
            }, distance + 1
        return [
            (key, len(neighbors) - 1, *visited.get(key, (None, None)))
            for key, neighbors in adjacency.items()
        ]
