"""Synthetic raw tables with every data quality issue the sources allow.

Values are drawn from small pools so that ties, duplicates and hot keys are common, and columns
include nulls, NaN, infinities and boundary values. Some CSV and JSON is deliberately malformed.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from playledger.sources import schemas
from playledger.sources.schemas import CSV_HEADER
from tests.support import write_raw_tables

NAN, INF = float("nan"), float("inf")
LAUNCH = datetime(2024, 3, 1, tzinfo=UTC)

DECOMPOSED_NAME = "Cafe\N{COMBINING ACUTE ACCENT} Rush"
SOLD_NAMES = [
    *["Hot Title"] * 12,
    *(f"Saga {number}" for number in ("2", "3", "II", "IV", "X: Reborn", "2 3", " 4")),
    *(
        f"Quest of {place}"
        for place in ("Ash", "Elm", "Fir", "Oak", "Yew", "Birch", "Cedar")
    ),
    "Saga",
    "saga",
    " Saga",
    "Saga: Origins",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE} Rush",
    DECOMPOSED_NAME,
    'Beta, "II"',
    "\N{KATAKANA LETTER SO}\N{KATAKANA LETTER TU} 7",
    "\N{VIDEO GAME} Party",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z} Party",
    "!!!",
    "",
    "Long " + "very long " * 250,
]
UNSOLD_NAMES = ["Shelved", "Cancelled", "QUEST OF-CEDAR", "Quest of Brich", "???", None]
UNCATALOGUED_NAMES = {
    "saga",
    "Quest of Cedar",
    "Quest of Birch",
    DECOMPOSED_NAME,
    "!!!",
}

TYPES = [
    (1, "Visits", 1),
    (2, "Want to Play", 1),
    (3, "Played", 1),
    (4, "Total Reviews", None),
    (5, "Avg. `Hours` (Co-op) ${x}", 2),
    (6, "avg. `hours`_(co-op) ${x}", 2),
    (7, None, 3),
    (8, "Never Read", 3),
]

MALFORMED_LINES = [
    "",
    '7,"Cut off',
    '"7","Saga","Wii","2006","Sports","Acme","1","1","1","1","4',
    "7,Saga,Wii,2006,Sports,Acme,1,1,1,1,4,",
    "7,Saga,Wii,TBA,Sports,Acme,1,1,1,1,4",
    '7,Saga,Wii,2006,Sports,Acme,"0,5",1,1,1,4',
    "7.0,Saga,Wii,2006,Sports,Acme,1,1,1,1,4",
    "99999999999999999999,Saga,Wii,2006,Sports,Acme,1,1,1,1,4",
    "7,Saga,Wii,2006,Sports,Acme,1d,1,1,1,4",
    "+7,Saga\\,Wii,2006.,Sports, Acme ,.5,1e0,1E-1,1,4",
    '#N/A,"null",Wii',
    CSV_HEADER,
]

MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"id": 1}',
    '[{"id": 1},',
    '[{"id": 1}] x',
    '[{"id": 1}]]',
    '[{"id": 1}, null]',
    '[{"id": 1}, 2]',
    "[{'id': 1}]",
    '[{"id": 1, "name": "never closed\n}]',
]


def write_edge_case_tables(output_dir, seed=0):
    """Write all raw tables to a directory and return its path."""
    generator = _EdgeCaseGenerator(seed)
    games = generator.games()
    readings = generator.readings(games)
    return write_raw_tables(
        output_dir,
        game_sales=generator.with_copies([generator.listing() for _ in range(700)]),
        sales_revisions=generator.with_copies(
            [generator.revision(i) for i in range(400)]
        ),
        game_records=generator.with_copies(games),
        popularity_records=generator.with_copies(readings),
        popularity_types=TYPES,
        sales_csv_lines=generator.csv_lines(),
        api_pages=generator.pages(games, readings),
    )


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, common_values, edge_values=(None,), odds=0.05):
        return self.random.choice(
            edge_values if self.random.random() < odds else common_values
        )

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 5) + rows[:1] * 30
        return self.random.sample(rows, len(rows))

    def instant(self):
        hours = self.random.choice([-1500, -721, -720, -24, 0, 5, 719, 720, 745, 2300])
        timestamp = LAUNCH + timedelta(
            hours=hours, microseconds=self.random.choice([-1, 0, 0, 1])
        )
        return self.pick([timestamp])

    def listing(self):
        edge_years = [None, NAN, INF, 2000.5, 99.0, 1000.0, 9999.0]
        edge_sales = [None, NAN, INF, -INF, -0.5, -1e-9, 1e300, 2148.0]
        region_sales = [
            self.pick([0.0, 0.25, 0.5, 0.51, 2.01], edge_sales, 0.03) for _ in range(4)
        ]
        values = (
            self.pick([7] * 30 + list(range(1, 60)), [None, 0, -3, 2**40]),
            self.pick(SOLD_NAMES),
            self.pick(
                ["Wii", "Wii", "PSV", "GB", "PC", "X360", "GEN", "2600", "wii", "PS2 "]
            ),
            self.pick([1999.0, 2000.0, 2001.0, 2024.0], edge_years),
            self.pick(["Action", "Action", "Sports", "Puzzle"], [None, "action", ""]),
            self.pick(["Acme"] * 5 + [f"Studio {number}" for number in range(10)]),
            *region_sales,
            self.pick(
                [0.99, 1.0, 1.0, 1.025, 1.7, 2.01, 5.0, 5.01, 9.5], [0.0, *edge_sales]
            ),
        )
        return dict(zip(schemas.SALES, values))

    def revision(self, revision_id):
        withdrawn = self.pick([False], [True, True, None], 0.25)
        return self.listing() | {
            "revision_id": revision_id,
            "revised_at": self.instant(),
            "withdrawn": withdrawn,
            "sales_rank": self.pick([7] * 30 + list(range(30, 90))),
            "name": self.pick(SOLD_NAMES, ["Newcomer", "Another Newcomer", None]),
        }

    def games(self):
        launch = int(LAUNCH.timestamp())
        dates = [launch, launch, launch + 1, 946684799, 946684800, 978307200, 0, -1]
        names = [name for name in SOLD_NAMES if name not in UNCATALOGUED_NAMES] * 2
        rows = [
            (
                self.pick([game_id], [game_id + 2**33]),
                name,
                self.pick(dates, odds=0.25),
                self.pick([0.0, 9.5, 40.0, 70.0, 89.9, 100.0, 120.0], [None, NAN], 0.4),
                self.pick([0, 3, 500], odds=0.3),
            )
            for game_id, name in enumerate(
                self.random.sample(names, len(names)), start=1
            )
        ]
        invalid_rows = [
            (
                self.pick([-index, 1000 + index], odds=0),
                name,
                launch,
                self.pick([-1.0, 5.0]),
                -1,
            )
            for index, name in enumerate(UNSOLD_NAMES)
        ]
        return [dict(zip(schemas.GAMES, row)) for row in rows + invalid_rows]

    def readings(self, games):
        rows = []
        for record_id in range(1500):
            game = self.pick(games, games[:1], 0.33)
            values = [1e-6, 2e-6, 3.5e-5, 0.25] + [-1.0] * (
                game["name"] in UNSOLD_NAMES
            )
            game_id = self.pick([game["id"]], [None, 99_999])
            type_id = self.pick([1, 2, 2, 3, 3, 4, 5, 6, 7, 34])
            value = self.pick(values, [None, NAN, 0.0], 0.2)
            rows.append((record_id, game_id, type_id, value, self.instant()))
        rows.append((1500, 99_999, 3, INF, LAUNCH))
        return [dict(zip(schemas.READINGS, row)) for row in rows]

    def csv_lines(self):
        def format_field(value):
            if value is None:
                return self.random.choice(["", "N/A", '"None"', "#N/A N/A", "<NA>"])
            text = str(value)
            needs_quotes = "," in text or '"' in text or self.random.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        lines = []
        for file_name, num_rows in (("a.csv", 300), ("b.csv", 20)):
            texts = [
                ",".join(map(format_field, self.listing().values()))
                for _ in range(num_rows)
            ]
            numbered_lines = enumerate([CSV_HEADER, *texts, *MALFORMED_LINES], start=1)
            lines += [
                (file_name, line_number, text) for line_number, text in numbered_lines
            ]
        return [(line_id, *line) for line_id, line in enumerate(lines)]

    def body(self, records):
        payload = [
            {
                key: value
                for key, value in record.items()
                if value == value and value != INF
            }
            | self.pick([{}], [{"links": {"id": 5, "name": "shop"}}], 0.2)
            for record in records
        ]
        return json.dumps(payload, indent=self.pick([None], [1], 0.3))

    def pages(self, games, readings):
        api_readings = [
            dict(zip(schemas.API_READINGS, reading.values()))
            | {"id": self.pick(range(300))}
            for reading in readings
        ]
        api_games = games + [game | {"total_rating_count": 7} for game in games]
        types = [dict(zip(schemas.TYPES, row)) for row in TYPES]
        requests = [("types", 1, 0, types[:2]), ("games", 99, 0, api_games[:1] * 500)]
        for _ in range(120):
            size, batch = self.random.choice([0, 3, 12]), self.random.randrange(25)
            offset = self.pick([0, 0, 500, 1000], [250, -500, 2000])
            requests.append(
                ("popularity", batch, offset, self.random.sample(api_readings, size))
            )
            offset = self.pick([0], [500])
            requests.append(
                ("games", batch, offset, self.random.choices(api_games, k=size))
            )
        pages = []
        for *request, records in requests:
            status = self.pick([200], [429, None])
            pages.append(
                (
                    *request,
                    status,
                    self.pick([self.body(records)], MALFORMED_BODIES, 0.2),
                )
            )
        pages += [
            ("types", 2, 0, 200, self.body(types + types[1:2])),
            ("types", 3, 0, 200, "[{"),
        ]
        return [
            (page_id, endpoint, batch, offset, self.instant() or LAUNCH, status, body)
            for page_id, (endpoint, batch, offset, status, body) in enumerate(pages)
        ]
