"""Generate a small test dataset with a high rate of edge cases and invalid values.

All data is synthetic, including the names, email addresses, phone numbers and deliberately corrupted CSV text.
ID ranges are small so that requests conflict, and skewed so that one ID of each kind gets about a third of all
references.
"""

import datetime
import math
import random

from tracklake.sources.extract_layout import ANALYSIS_COLUMNS, EXPECTED_COLUMNS

NAN = math.nan
WORDS = "amber Ember kite Kite rock glass folk été Überall ночь 夜曲 🎸 the with 100% a_b c\\d (live) l'or".split()
NAMES = [
    None,
    "",
    " ",
    "Ann",
    "ann",
    "Anna Bell",
    "Bob",
    "Zoé",
    "Éloi",
    "🎸 Trio",
    "a%b",
    "x\ny",
    "～",
    "kite rock",
]
GENRES = [
    None,
    None,
    "Rock",
    "rock",
    "Kite Rock",
    "Spoken, Word",
    "NaN",
    "",
    "Été\xa0Folk",
]
STATUSES = [
    "user",
    "user",
    "admin",
    "admin",
    "super_admin",
    "banned",
    "Admin",
    "Étudiant",
    "",
    None,
]
LANGUAGES = [
    None,
    "[]",
    "['FR']",
    '["EN", "FR"]',
    "['EN','EN']",
    '["EN", "FR',
    "['Rock']",
    "[\"l'a, b\", '']",
    "FR",
]
TASTES = [
    None,
    "",
    "Rock",
    "Rock;Pop",
    "Pop;;Rock;Pop",
    " Jazz;FR",
    ";".join("Rock Pop a b c d e f g h".split()),
]
JUNK_VALUES = [
    "",
    "",
    " ",
    "\xa0",
    "NULL",
    " null ",
    "nan",
    "NaN",
    "n/a",
    "inf",
    "1e999",
    "1,204",
    "12.0",
    "<p></p>",
    "٣",
]
MARKUP_SAMPLES = [
    "<p>Amber Kite</p>\n<BR/>plays [live] + more*",
    "a < b <i>x</i>",
    "<pre>kept</pre><P>x<bé>y<h1>z\r\n",
    '"quoted", \\ and \\" too ',
    "#first\ttab\rreturn",
    "['a', \"l'b, c\"]",
    "[untitled]",
    "[]",
    "< / div >🎸<",
    '""',
]
CELL_SAMPLES = {
    "date": [
        "1/6/2009",
        "11/26/2008 01:44:45 AM",
        "2/30/2009",
        "2/29/2008 13:00:00 PM",
        " 1/6/2009",
        "1999",
        "2009-01-06",
        "2008-02-29 23:59:59",
        "2009-02-29",
        "2009-01-06 24:00:00",
        "2009-01-06T10:00:00",
    ],
    "track_duration": [
        "1:30",
        "2:30",
        "02:31",
        "3:30",
        "4:30",
        "7:59",
        "8:01",
        "10:00",
        "0:00",
        "1:02:03",
        "4",
        "4:",
        " 3 : 5 ",
        "-1:90",
        "215",
        "999999999999999999:0",
    ],
    "track_genres": ["[4, 82]", "[]", "[3]", "7"],
    "top_level": ["0", " 0 ", "1", "00"],
    "user_favorite_genre": [taste for taste in TASTES if taste],
    "user_favorite_languages": [text for text in LANGUAGES if text],
    "listened_tracks": ["['b', 'a', 'b']", "[\"L'été, là\", '🎸', '～']", "['open"],
}
SURVEY_ANSWERS = [
    "Oui",
    "Non",
    " non merci ",
    "Ne se prononce pas",
    "Tune ET Beat / Étoilé|Set\\x\ny",
    "2h",
    "1 H 30",
    "1 heure 30",
    "90 min",
    "12345h",
    "Le matin, le soir",
    "après-midi et la nuit",
    "Toute la journee",
    "toute la journée",
    "Anglais et Français",
    "arabe; italien anglais",
    "De 1 minute 30 à 3 minutes",
    "De 2 à 4 minutes",
    "Moins de 1 minute 30",
    "Plus de 5 minutes\xa0",
    "18–24 ans",
    "Téléphone ﬁxe ™ 🎧",
    "Autre",
    "SECTEUR PRIMAIRE (x)",
]
REQUEST_KIND_WEIGHTS = {
    "playlist_create": 14,
    "playlist_replace": 6,
    "playlist_remove": 22,
    "playlist_rename": 3,
    "playlist_delete": 3,
    "favorites_save": 2,
    "profile_patch": 6,
    "role_set": 10,
    "ban": 4,
    "unban": 2,
    "user_delete": 0.6,
    "account_close": 0.5,
    "track_delete": 1,
    "link_insert": 6,
    "link_delete": 5,
    "search": 5,
    "user_search": 3,
    "quiz_create": 6,
    "quiz_score": 4,
    "quiz_delete": 0.7,
    "quiz_draw": 6,
}
SEARCH_TERMS = [
    None,
    "",
    "%",
    "_",
    "__%_",
    "a",
    "AN",
    "É",
    "kite r",
    "k_te",
    "e%r",
    "100%",
    "c\\d",
    "(live)",
    "🎸_",
    "x_y",
    "Kite Rock",
    "amber ember",
    ".",
    "@MAIL.",
    "nothing like it",
]


class EdgeCaseDataGenerator:
    """Generate the rows of each table as dicts. Omitted columns are null."""

    SIZES = {
        "track": 90,
        "album": 70,
        "artist": 40,
        "genre": 14,
        "user": 40,
        "playlist": 24,
        "quiz": 30,
    }

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self):
        table_names = """tracks albums artists genres artist_album_track track_audio accounts playlists playlist_tracks
            reaction_log request_log extract_records incoming_files"""
        return {name: list(getattr(self, name)()) for name in table_names.split()}

    def existing(self, kind):
        return [key for key in range(1, self.SIZES[kind]) if key % 7]

    def id_of(self, kind, upper_bound=None):
        return (
            1
            if self.random.random() < 0.3
            else self.random.randrange(upper_bound or self.SIZES[kind])
        )

    def maybe(self, value, probability=0.9):
        return value if self.random.random() < probability else None

    def count(self, *extra_values):
        return self.pick([None, 0, 1, 1, 2, 3, 40, *extra_values])

    def day(self):
        return self.maybe(
            datetime.date(
                self.pick([1900, 1901, 1989, 1990, 2001, 2020]), 1, self.pick([1, 2])
            )
        )

    def moment(self):
        return datetime.datetime(2025, 1, 1) + datetime.timedelta(
            hours=self.random.randrange(200)
        )

    def title(self):
        return self.pick([self.pick(NAMES), " ".join(self.random.choices(WORDS, k=3))])

    def prose(self):
        words = (
            WORDS
            + [f"word{a}{b}" for a in "abcdef" for b in "xyz"]
            + ["Anna Bell", "McKite", "<b>", "Éloi."]
        )
        return self.pick(
            [
                None,
                "amber kite",
                *[" ".join(self.random.choices(words, k=k)) for k in (2, 3, 5, 8, 30)],
            ]
        )

    def id_list(self, kind):
        tokens = [
            self.pick(["{}", "{}", "{}", " {}\xa0", "{}.0", ""]).format(
                self.id_of(kind)
            )
            for _ in range(40)
        ]
        return self.maybe(",".join(tokens[: self.pick([0, 1, 2, 3, 7, 40])]), 0.75)

    def vector(self, size):
        cluster_rng = random.Random(self.random.randrange(4))
        base = [round(cluster_rng.gauss(0, 1), 2) for _ in range(size)]
        noisy = [value + self.random.gauss(0, 0.6) for value in base]
        edge_cases = [
            None,
            [0.0] * size,
            base[1:],
            [NAN, *base[1:]],
            [None, *base[1:]],
            [value * 1e200 for value in noisy],
        ]
        return self.pick(
            [
                noisy,
                noisy,
                noisy,
                base,
                [value * 2 for value in base],
                self.pick(edge_cases),
                self.pick(edge_cases),
            ]
        )

    def scores(self, *columns):
        return {
            column: self.pick([None, NAN, self.random.random()]) for column in columns
        }

    def tracks(self):
        for track_id in self.existing("track"):
            yield self.scores("track_interest") | {
                "track_id": track_id,
                "track_title": self.title(),
                "track_duration": self.pick(
                    [
                        None,
                        -5,
                        0,
                        65,
                        200,
                        200,
                        3725,
                        *self.random.sample(range(90, 400), 9),
                    ]
                ),
                "track_genre_top": self.pick(GENRES),
                "track_genre": self.id_list("genre"),
                "track_listens": self.count(999, 1000, 4999, 5000),
                "track_favorite": self.count(-2),
                "track_date_recorded": self.day(),
                "track_artist_id": self.maybe(self.id_of("artist")),
                "track_file": self.pick(
                    [
                        None,
                        "",
                        "Music/a.mp3",
                        "https://cdn.example/a.mp3",
                        *[f"music/{track_id}.mp3"] * 6,
                    ]
                ),
                "track_disk_number": self.count(),
                "track_bit_rate": self.pick([None, -1, 128, 256000, 256000]),
                "track_language_code": self.pick([None, "fr", "FR-ca", "en", "afr"]),
            }

    def albums(self):
        for album_id in self.existing("album"):
            yield {
                "album_id": album_id,
                "album_title": self.title(),
                "album_tracks": self.count(),
                "album_information": self.prose(),
                "album_favorites": self.count(),
                "album_date_released": self.day(),
            }

    def artists(self):
        for artist_id in self.existing("artist"):
            yield self.scores(
                "artist_discovery", "artist_hotness", "artist_hotness_rank"
            ) | {
                "artist_id": artist_id,
                "artist_name": self.title(),
                "artist_bio": self.prose(),
                "artist_location": self.pick([None, None, "", "Lannion"]),
                "artist_favorites": self.count(),
                "artist_embedding": self.vector(384),
            }

    def genres(self):
        parent_ids = {
            1: None,
            2: 1,
            3: 2,
            4: 3,
            5: 4,
            6: 5,
            8: 8,
            9: 99,
            10: 11,
            11: 12,
            12: 10,
            13: 12,
        }
        for genre_id, parent_id in parent_ids.items():
            yield dict(
                genre_id=genre_id,
                genre_parent_id=parent_id,
                genre_title=self.pick(GENRES),
                genre_tracks=self.count(),
            )

    def artist_album_track(self):
        links = {
            (self.id_of("artist"), self.id_of("album"), self.id_of("track"))
            for _ in range(200)
        }
        rows = [
            dict(artist_id=artist, album_id=album, track_id=track)
            for artist, album, track in sorted(links)
        ]
        return rows + rows[:20]

    def track_audio(self):
        for track_id in self.random.sample(range(self.SIZES["track"]), 60):
            features = {
                name: self.number(200 if name == "tempo" else 1, 0.97)
                for name in list(ANALYSIS_COLUMNS)[:8]
            }
            scores = self.scores("song_currency", "song_hotness", "song_hotness_rank")
            yield features | scores | dict(
                track_id=track_id, audio_vector=self.vector(224)
            )

    def accounts(self):
        for user_id in self.existing("user"):
            yield self.profile() | {
                f"favorite_{kind}s": self.id_list(kind)
                for kind in ("track", "artist", "genre")
            } | {
                "user_id": user_id,
                "user_status": "admin" if user_id == 1 else self.pick(STATUSES),
                "user_favorite_genre": self.pick(TASTES),
                "user_favorite_language": self.pick(LANGUAGES),
                "user_favorite_hour": self.pick(LANGUAGES),
            }

    def profile(self, probability=0.9):
        fields = {
            "user_firstname": self.pick(NAMES),
            "user_lastname": self.pick(NAMES),
            "user_mail": f"{self.pick(WORDS)}@mail.example",
            "user_phonenumber": f"000000{self.random.randrange(100)}",
            "user_age": self.random.randrange(70),
        }
        return {name: self.maybe(value, probability) for name, value in fields.items()}

    def playlists(self):
        for playlist_id in self.existing("playlist"):
            name = self.pick(["Titres liké", " TITRES LIKÉ\xa0", "titres likés", "Mix"])
            created_at = datetime.datetime(2024, self.pick([1, 2, 3]), 1)
            yield dict(
                playlist_id=playlist_id,
                user_id=self.maybe(self.id_of("user")),
                playlist_name=name,
                created_at=created_at,
            )

    def playlist_tracks(self):
        for playlist_id, track_id in sorted(
            {(self.id_of("playlist"), self.id_of("track", 20)) for _ in range(90)}
        ):
            yield dict(
                playlist_id=playlist_id,
                track_id=track_id,
                track_position=self.pick([0, 0, 0, 1, 2, 9]),
            )

    def with_copies(self, rows):
        return rows + self.random.sample(rows, len(rows) // 10)

    def reaction_log(self):
        return self.with_copies(
            [self.reaction(reaction_id) for reaction_id in range(1500)]
        )

    def reaction(self, key):
        return {
            "reaction_id": key,
            "reacted_at": self.moment(),
            "user_id": self.maybe(self.id_of("user"), 0.97),
            "target_type": self.pick(["track"] * 8 + ["album", "artist", "Track"]),
            "target_id": self.id_of("track", 30),
            "reaction_action": self.pick(
                ["like", "like", "dislike", "favorite", "favorite"] * 4 + ["LIKE", None]
            ),
            "reaction_value": self.maybe(self.random.random() < 0.55, 0.97),
        }

    def request_log(self):
        kinds = self.random.choices(
            list(REQUEST_KIND_WEIGHTS), list(REQUEST_KIND_WEIGHTS.values()), k=1200
        )
        return self.with_copies(
            [self.request(request_id, kind) for request_id, kind in enumerate(kinds)]
        )

    def request(self, key, kind):
        """Build a request with every argument, since jobs must ignore those that do not apply to its kind."""
        filter_options = {
            "genre": ["", "ROCK", "k%k", "é"],
            "artist": ["", "an", "%", "B_b"],
            "popularity": ["high", "medium", "low", "High"],
            "track_type": ["instrumental", "spoken", "vocal", "other"],
            "lang": ["fr", "F", "_n", "%ca"],
            "min_year": [0, 1990, -4],
        }
        id_lists = {
            f"{name}_ids": self.maybe(
                [
                    self.maybe(self.id_of(name, 8), 0.97)
                    for _ in range(self.pick([0, 1, 1, 2, 3]))
                ]
            )
            for name in ("track", "artist", "genre")
        }
        return (
            id_lists
            | {
                f"{name}_id": self.maybe(self.id_of(name), 0.97)
                for name in ("user", "playlist", "quiz")
            }
            | {
                "request_id": key,
                "requested_at": self.moment(),
                "request_kind": kind,
                "requester_id": self.maybe(self.id_of("user")),
                "track_id": self.maybe(self.id_of("track", 8), 0.97),
                "album_id": self.maybe(self.id_of("album", 4), 0.97),
                "artist_id": self.id_of("artist", 3),
                "list_name": self.pick(NAMES),
                "user_role": self.pick(
                    ["admin", "admin", "user", "user", "Admin", "super_admin", "", None]
                ),
                "difficulty": self.maybe(10),
                "score": self.count(),
                "search_term": self.pick(SEARCH_TERMS),
                "patch": self.maybe(self.profile(0.3)),
                "quiz_filter": self.maybe(
                    {
                        name: self.maybe(self.pick(values), 0.3)
                        for name, values in filter_options.items()
                    }
                ),
            }
        )

    def number(self, scale, valid_probability=0.85):
        value = self.random.random() * scale
        return self.maybe(
            self.pick([f"{value:.3f}", f" {value:.2e}\t", f"{value:.0f}"]),
            valid_probability,
        ) or self.pick(JUNK_VALUES)

    def cell(self, column):
        if self.random.random() < 0.1:
            return self.pick(JUNK_VALUES)
        if column in CELL_SAMPLES or "date" in column or "year" in column:
            return self.pick(CELL_SAMPLES.get(column, CELL_SAMPLES["date"]))
        if column.endswith("_id"):
            template = self.pick(
                ["{}"] * 12 + [" {} ", "0{}", "{}.9", "-{}e17", "<b>{}</b>"]
            )
            return template.format(self.id_of("track", self.pick([3, 30])))
        if column.endswith(
            ("age", "duration", "comments", "favorites", "tracks", "number", "rate")
        ):
            return str(self.random.randrange(60))
        if column.startswith("analysis") or column.endswith(
            ("listens", "interest", "itude")
        ):
            return self.number(50, 1)
        return self.pick([self.title() or "", self.pick(MARKUP_SAMPLES)])

    def quoted(self, cell):
        needs_quotes = set(cell) & set(',"\r\n')
        return (
            '"' + cell.replace('"', '""') + '"'
            if needs_quotes or self.random.random() < 0.1
            else cell
        )

    def record(self, cells):
        """Serialize cells as a CSV record that is occasionally empty, truncated, overlong or corrupted."""
        cells = list(map(self.quoted, cells))
        text = ",".join(cells)
        malformed_records = [
            "",
            ",".join(cells[:3]),
            cells[0],
            text + ",x",
            text + '"',
            '"a"b,' + text,
            "a\nb",
            "a\rb",
        ]
        return self.maybe(text, 0.85) or self.pick(malformed_records)

    def header_cells(self, file_name, column, delivery_id):
        """Return a column's cell in each of the file's header rows, from top to bottom."""
        if file_name == "tracks.csv":
            group, field = column.split("_", 1)
            return (
                ["Unnamed", "nan", column]
                if column == "track_id"
                else [f"{group.title()}_", field, ""]
            )
        if file_name == "audio_analysis.csv":
            blanks = [""] * (delivery_id + 1)
            return [*blanks, " Track_ID"] if column == "track_id" else [column, *blanks]
        return [self.pick([column, f" {column.upper()} "])]

    def header(self, file_name, columns, delivery_id):
        return zip(
            *[self.header_cells(file_name, column, delivery_id) for column in columns]
        )

    def extract_records(self):
        files = {}
        for delivery_id in (1, 2, 3):
            for file_name, expected in EXPECTED_COLUMNS.items():
                columns = [
                    expected,
                    [*expected, "extra_no.te`", expected[1]],
                    expected[:-1],
                ][delivery_id - 1]
                columns = (
                    self.random.sample(columns, len(columns))
                    if delivery_id == 2
                    else columns
                )
                header = [
                    ",".join(cells)
                    for cells in self.header(file_name, columns, delivery_id)
                ]
                body = [
                    self.record([self.cell(column) for column in columns])
                    for _ in range(30)
                ]
                files[delivery_id, file_name] = [
                    "\ufeff" * (delivery_id == 1) + header[0],
                    *header[1:],
                    *self.with_copies(body),
                ]
            responses = [
                self.record(
                    [self.pick(SURVEY_ANSWERS + JUNK_VALUES[:4]) for _ in range(22)]
                )
                for _ in range(50)
            ]
            files[delivery_id, "questionnaire.csv"] = [
                '"Votre ""avis""\nlà",' + ",".join("q" * 21),
                *responses,
            ]
        files[4, "audio_analysis.csv"] = ["no,header"] * 10 + ["track_id,x", "1,2"]
        files[4, "tracks.csv"] = ["track_id,a", None, ",", "5,x"]
        files[4, "raw_albums.csv"] = ['album_id,"open', "5,x"]
        files[4, "genres.csv"] = ["title,record_no,", "Polka,8,x"]
        files[4, "notes.csv"] = ["", "a", "a,b"]
        for (delivery_id, file_name), records in files.items():
            for record_no, text in enumerate(records):
                if text is not None:
                    yield dict(
                        delivery_id=delivery_id,
                        file_name=file_name,
                        record_no=record_no,
                        csv_record=text,
                    )

    def raw_file(self, size):
        tokens = self.random.choices(
            [*'aé,,""\n\r\\\u2028\x85\x0c\ufeff', "\r\n", ',"'], k=size
        )
        return (self.pick(["", "\ufeff"]) + "".join(tokens)).encode()

    def incoming_files(self):
        rows = []
        for folder_id, readable_count in {9: 40, 2: 40, 5: 0}.items():
            files = {
                "lost.csv": None,
                "latin.csv": "é,a\n".encode("latin-1"),
                "empty.csv": b"",
            }
            files |= {f"été {i}.txt": self.raw_file(i) for i in range(readable_count)}
            rows += [
                dict(folder_id=folder_id, file_name=name, content=content)
                for name, content in files.items()
            ]
        return self.with_copies(rows)
