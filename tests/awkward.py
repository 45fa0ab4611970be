"""Small tables of edge cases. All rows are synthetic, and the malformed ones are intentional."""

import csv
import random
from datetime import timedelta
from math import nan

from laurelink.sources.award_files import FILE_COLUMNS
from laurelink.sources.extracts import REQUIRED_LISTING_COLUMNS
from tests.tables import NOON, award, batch, make_delivered_lines, listing

LONG_NAME = " ".join(
    f"{word}{index}"
    for index, word in enumerate("one very long and winding band name".split() * 8)
)

NAMES = [
    "Zoë Marl",
    "ZOË  MARL",
    "Ｚoe Marl",
    '"Zoe Marl."',
    "Zoe-Marl",
    "' Padded Inside '",
    "The Owls",
    "Owls",
    "The The",
    "Ash & Elm",
    "Ash",
    "Elm",
    "Ash, Oak and Elm",
    "N/A",
    "Various Artists",
    "Hits by various ARTISTS vol. 2",
    "Unknown",
    "Cast!",
    "!!!",
    "Ofﬁce Hours",
    "ΟΔΟΣ ΣΟΦΟΣ",
    "İpek Işık",
    "कीमा रुतक्",
    "ガエ・セコ",
    "소코보",
    "𝐁𝐨𝐥𝐝 \U0001f3b5 Type",
    " Private",
    "\U00020000 Far Plane",
    "Under_Score",
    "Semi；Colon",
    "Cementmixer",
    "Cement",
    "Feather",
    "Her",
    "Marguerite Vandersloot",
    "Marguerite Vandersloott",
    "Marguerite Vandersloottes",
    "Abcdefghij Klmnopqrs",
    "Abcdefghij Klmnopqrt",
    LONG_NAME,
    LONG_NAME.replace("winding4", "wending4"),
]

CREDITS = [
    *NAMES,
    None,
    "",
    " 　",
    "...",
    "&",
    "ash AND elm",
    "Elm & Ash & Elm",
    "Ash feat. Nobody Known",
    "Nobody Featuring Elm (piano), composers",
    "Ash feat.Elm/Owls x Zoe Marl with Cement",
    "Ash, x Elm",
    "Ash x Elm",
    "Sandy Withers",
    "Elmáand Ash",
    "Ash producer,, engineer",
    "Ash (a) (b\nc) artistsongwriter",
    "Ash conductor (live) , Remixers",
    "Ash) producers",
    "Ash & Various Artists",
    "The Original Cast",
    "Marl Zoe",
    "Vandersloot Margueritte",
    "Abcdefghij Klmnopqru",
    "Abcdefghij Klmnopqxy",
    LONG_NAME.replace("band5", "bond5"),
]

WORKERS = [
    "Someone, producer (Zoe Marl)",
    "Someone (Ash & Elm & Nobody) (A) \n",
    "Someone (Elm & Nobody, artists)(7)",
    "Someone (Nobody & Else)",
    "Someone (Various Artists)",
    "Someone (Orchestra)",
    "Someone (A)",
    "Someone (7)",
    "Someone (N/A)",
    "Someone (Ash (live))",
    "Someone (Ash) and more",
    "Someone (producer)",
    "Someone (')",
    "Someone (.\t.)",
    "Someone (&)",
    " ",
    None,
]

CATEGORIES = [
    "Record Of The Year",
    "Record of the Year (Single)",
    "Best Songbook",
    "Best Track_List Album",
    "Producer Of The Year (Classical)",
    "producer of the year, CLASSICAL",
    "Producer Of The Year, non - classical",
    "Best NonClassical  Album ;",
    "Best Album (With Liner Essay",
    "Best Album (Liner\nEssay) Again)",
    "Best ÉLECTRIQUE Solo",
    "Best Studio Song",
    "Shuffle&Stomp",
    "(Special)",
    "Unheard Of",
    "",
]

TIMES = [
    "2024-05-18T12:00:00Z",
    "2024-05-18T11:59:59Z",
    "2024-05-19T23:30:00-07:00",
    "2024-02-29T00:00:00+18:00",
    "2024-02-29T00:00:00+18:01",
    "2023-02-29T00:00:00Z",
    "1969-12-31T23:59:59Z",
    "1582-10-10T00:00:00Z",
    "0001-01-02T00:00:00Z",
    "0000-01-02T00:00:00Z",
    "2024-05-19T24:00:00Z",
    "2024-05-19T05:10:60Z",
    "2024-05-19T05:10:28",
    "2024-05-19T05:10:28Z\n",
    "2024-05-19 05:10:28Z",
    "",
    None,
]

LOG_NOTES = [
    '{"match_rate_pct": 51.5}',
    '{"match_rate_pct": 0.47}',
    '{"award_match_rate_pct": 39}',
    '{"match_rate_pct": 1}',
    '{"match_rate_pct": null, "award_match_rate_pct": 50}',
    '{"match_rate_pct": "50"}',
    '{"match_rate_pct": "NaN"}',
    '{"match_rate_pct": true}',
    '{"match_rate_pct": 5e1, "nested": {"match_rate_pct": 1}}',
    '{"nested": {"match_rate_pct": 1}}',
    '{"match_rate_pct": 50} and more',
    '{"match_rate_pct": 50, "cut',
    "{'match_rate_pct': 50}",
    '[{"match_rate_pct": 50}]',
    "restarted",
    "",
    None,
    '{"match_rate_pct": 99.5}',
]

ROW_COUNTS = [
    '{"fact_track_artist": 7, "fact_award": null, "bridge_award_artist": 2.0}',
    '{"fact_track_artist": "7", "Fact_Award": 3, "bridge_award_artist": -2}',
    '[{"fact_award": 3}]',
    '{"fact_award": 3',
    '{"fact_award": 5000000000, "fact_track_artist": true}',
]


def _build_listings():
    rng = random.Random(7)
    rows = [
        listing(f"n{index}", name, popularity=index) for index, name in enumerate(NAMES)
    ]
    rows += [
        listing("a", "Ash; ;Elm;...;ASH;", track_name="The Tune", popularity=80),
        listing("a", "Replaced", popularity=70),
        listing("b", "  "),
        listing("b", "Ash", track_name="TÜNE!", popularity=80, track_genre="horn"),
        listing("c", None),
        listing("d", ";́;."),
        listing("", "Elm", track_name="", track_genre="", popularity=None),
        listing(None, "Elm", track_name=None, track_genre=None),
        listing(
            "e",
            "Elm",
            track_name="???",
            track_genre="Riff ",
            popularity=None,
            energy=nan,
            loudness=nan,
            tempo=nan,
        ),
        listing(
            "f",
            "Owls",
            popularity=150,
            duration_ms=0,
            loudness=0.5,
            tempo=0.0,
            valence=-0.0,
            time_signature=0,
        ),
        listing(
            "g",
            "Owls",
            popularity=-3,
            duration_ms=3_600_001,
            track_genre="horn",
            valence=0.0,
            energy=1.5,
        ),
        listing(
            "h",
            "Silent Type",
            popularity=None,
            duration_ms=None,
            danceability=None,
            track_genre=None,
        ),
        listing("i", "Various Artists;Hermit;Zoe Marl", duration_ms=7500),
        listing(
            "j",
            "Various Artists;Islander",
            duration_ms=22_500,
            track_name="Line\nbreak " * 400,
        ),
        listing("k", ";".join(f"Crowd {n}" for n in range(30))),
        listing("l", ";".join(f"Crowd {n}" for n in range(20, 45))),
        listing("m", "Crowd 1;Crowd 2;Crowd 44;Link 5"),
        *[
            listing(f"c{n}", f"Link {n};{f'Link {n - 1}' if n else 'Elm'}")
            for n in range(6)
        ],
        *[
            listing("hot", "Ash", popularity=n % 3, duration_ms=600_001)
            for n in range(60)
        ],
    ]
    for n in range(160):
        audio_features = {
            name: round(rng.random(), 3)
            for name in "danceability energy valence acousticness speechiness".split()
        }
        genre = rng.choice(["riff", "fuzz", "riff", "horn"])
        popularity = rng.choice([0, *range(20, 27)])
        rows.append(
            listing(
                f"{n}x",
                f"Player {n % 80}",
                track_genre=genre,
                popularity=popularity,
                **audio_features,
            )
        )
    return rows


def _awards():
    return [
        *[award(credit, year=1960 + index) for index, credit in enumerate(CREDITS)],
        *[
            award(None, workers=text, category="Best New Artist", nominee="Owls & Ash")
            for text in WORKERS
        ],
        *[award("", workers=text, year=2001) for text in WORKERS],
        *[
            award("Ash", category=name, nominee="tune", year=1970)
            for name in CATEGORIES
        ],
        *[
            award("Elm", updated_at=text, published_at=text, nominee=f"Work {text}")
            for text in TIMES
        ],
        *[
            award(
                f"Player {n}", nominee=f"Song {n}x", winner=n % 5 > 0, year=1990 + n % 7
            )
            for n in range(45)
        ],
        award(
            "''", category="Composer Prize", nominee="Stranger", workers="Someone (Ash)"
        ),
        award(None, workers="Someone (Ash)", nominee="Traditional"),
        award(None, nominee="Soundtrack", year=1857, title=""),
        award(
            "Ash",
            nominee="Soundtrack",
            workers="Someone (Cast)",
            year=2101,
            loaded_at=NOON + timedelta(days=90),
        ),
        award("Elm", nominee=None, year=-5),
        award(
            'say "hi", \\ \\" ',
            nominee="null",
            workers=" a\r\nb\rc\n",
            title="#1",
            published_at='""',
            img="N/A",
        ),
        award(
            "﻿Marked\x00",
            nominee='"',
            workers="\\",
            title="\t",
            published_at="\\N",
            year=1958,
        ),
    ]


def _build_catalogue_files():
    header = list(REQUIRED_LISTING_COLUMNS)
    valid = [
        listing("a", "New Ash", track_name='Say "N/A",\r\nor \\'),
        listing("new", "NULL", album_name=""),
        listing("n1", " "),
    ]
    malformed = [
        listing("x", "A", popularity="high"),
        listing("x", "A", popularity=" 5"),
        listing("x", "A", popularity="5.0"),
        listing("x", "A", popularity="99999999999"),
        listing("x", "A", energy="NaN"),
        listing("x", "A", tempo="1d"),
        listing("x", "A", explicit="yes"),
        "too,short",
        "",
        'x,"A"B' + "," * 18,
        'x,A"B' + "," * 18,
        'x,"A' + "," * 18,
    ]
    alt_format_row = listing(
        "y",
        "A",
        popularity="+07",
        energy=".5",
        tempo="1.2E2",
        loudness="-3.",
        explicit="tRuE",
        duration_ms=None,
    )
    indexed = [
        row | {"": 5 + n, "Unnamed: 0": "x", "source_row_index": n or None}
        for n, row in enumerate(valid)
    ]
    return [
        *make_delivered_lines(
            "plain.csv",
            header,
            [*malformed, alt_format_row, *valid, listing("new", "Second Line")],
        ),
        *make_delivered_lines(
            "gaps.csv",
            header[::-1],
            ["bad", *valid, *valid],
            day=-1,
            step=7,
            quoting=csv.QUOTE_ALL,
        ),
        *make_delivered_lines(
            "unnamed.csv",
            ["", *header, "Unnamed: 0", "artists", "extra", "extra"],
            indexed,
        ),
        *make_delivered_lines(
            "named.csv", ["", *header, "source_row_index"], indexed, day=-2
        ),
        *make_delivered_lines(
            "blocked.csv",
            header,
            [listing("a", "Bad", popularity=150, duration_ms=0)],
            day=5,
        ),
        *make_delivered_lines(
            "long.csv", header, [listing("n2", "Slow", duration_ms=700_000)]
        ),
        *make_delivered_lines("header only.csv", header, []),
        *make_delivered_lines("short.csv", [" ", *header[2:], "Artists"], valid, day=9),
        *make_delivered_lines("headless.csv", header, valid)[1:],
        {
            "file_name": "broken.csv",
            "line_no": 0,
            "line_text": '"track_id',
            "received_at": NOON,
        },
    ]


def _build_award_files():
    valid = [
        award("A, B", winner=" TRUE "),
        award("", year="01958", winner="yes", workers='say "x"\n'),
        award("N/A", year=2100),
    ]
    defects = [
        {"year": 1857},
        {"year": "+1999"},
        {"year": None},
        {"title": ""},
        {"category": None},
        {"winner": " "},
    ]
    return [
        *make_delivered_lines("b.csv", FILE_COLUMNS, [*valid, *valid], step=2),
        *make_delivered_lines(
            "B.csv",
            ["winner", "extra", "category", "title", "year", "year"],
            valid,
            quoting=csv.QUOTE_ALL,
        ),
        *make_delivered_lines("é.csv", FILE_COLUMNS, valid),
        *make_delivered_lines("empty.csv", FILE_COLUMNS, []),
        *make_delivered_lines("headless.csv", FILE_COLUMNS, valid)[1:],
        *make_delivered_lines("no year.csv", FILE_COLUMNS[1:], valid),
        *make_delivered_lines("short.csv", FILE_COLUMNS, [*valid, "1999,x"]),
        *make_delivered_lines(
            "quote.csv", FILE_COLUMNS, [*valid, '1999,"x"y,,,c,,,,,true']
        ),
        *[
            line
            for n, defect in enumerate(defects)
            for line in make_delivered_lines(
                f"bad{n}.csv", FILE_COLUMNS, [*valid, award("A", **defect)]
            )
        ],
    ]


def tables():
    log = [
        batch(f"b{n}", n // 2, notes=notes, target_rows_after=ROW_COUNTS[n % 5])
        for n, notes in enumerate(LOG_NOTES)
    ]
    attempts = [
        batch("b0", -5, attempt_id=1),
        batch("b0", -5, attempt_id=1),
        batch("b1", 50, attempt_id=2, status="failed"),
        batch("new", 7, attempt_id=4, notes="later attempt"),
        batch("new", 7, attempt_id=3, notes="earlier attempt"),
        batch("new", 6, attempt_id=9),
        batch("New", 8, attempt_id=5, status="Success"),
    ]
    labels = ["y", " Y ", "n", "N", "yes", "", None]
    return {
        "track_listings": _build_listings(),
        "award_records": _awards(),
        "catalogue_csv": _build_catalogue_files(),
        "award_csv": _build_award_files(),
        "batch_log": [
            *log,
            batch("failed", 3, status="failed", notes=LOG_NOTES[0]),
            batch("manual", 1),
        ],
        "load_attempts": attempts,
        "match_audits": [
            {
                "match_method": method,
                "label": label,
                "year": year,
                "matched_artist": name,
            }
            for method, name in (
                ("exact", "Zoe Marl"),
                ("split", "Ash"),
                ("fuzzy", None),
                (None, ""),
                ("Exact", "Elm"),
            )
            for label, year in zip(
                labels[: len(method or "any") + 2],
                (2000, 2001, None, 2003, 2004, 2005, None),
                strict=False,
            )
        ],
    }
