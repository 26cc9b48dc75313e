"""Small input tables of edge-case rows. All values are synthetic.

Rows are sampled from short lists of edge cases, so duplicates, conflicts and ties are common.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelmark.functions.times import EPOCH
from reelmark.queries.inputs import INPUT_SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

USER_IDS = [*range(1, 25), -3, 2**40, 2**63 - 1]
ITEM_IDS = [*range(1, 25), 0, -7, 2**63 - 1]
RATINGS = [
    *[3.0, 4.0, 4.5, 5.0] * 4,
    0.5,
    0.0,
    -1.0,
    7.0,
    None,
    NAN,
    INFINITY,
    -INFINITY,
]
TITLES = [
    "Dust",
    "dust",
    " Dust\t",
    'A "B", C',
    "a\r\nb\rc\nd",
    "夜 🎬",
    "\\",
    " ",
    "NaN",
    "",
    None,
]
DATES = [
    *["1993-06-30", "30-JUN-1993", "5-jul-1985", "\xa01997-09-28\n"] * 3,
    *[
        "1997-09-29",
        "1998-05-03",
        "1500-01-01",
        "1990-02-30",
        "1993-6-30",
        "005-Jul-1985",
    ],
    *["5-July-1985", "1994", " ", "NA", None],
]
IMDB_URLS = [*(f"link/{n}" for n in range(8)), " link/1 ", "", "null", None]
GENRES = [
    "Drama",
    "drama\u3000",
    "neo-noir",
    "3d",
    "children's",
    "ÉPOPÉE",
    " ",
    "N/A",
    None,
]
AGES = [
    *["34", "34.0", " 17 "] * 3,
    "007",
    "34.5",
    "34.0.0",
    "-4",
    "1234567890",
    " ",
    "",
    None,
]
GENDERS = [*["F", "f ", "m"] * 3, "é", "female", " ", "NA", None]
OCCUPATIONS = ["Baker", " baker", "X-Ray Tech", "x-ray tech", "none", " ", "", None]
ZIP_CODES = ["02139", "02139\t", "2139", "a1b", " ", "", None]

BOUNDARY_TIMES = [
    datetime.fromisoformat(day)
    for day in (
        "1997-09-28 1997-10-01 1997-10-05 1997-10-12 1998-02-01 1998-03-01 1998-03-29 1998-03-30 "
        "1998-04-01 1998-04-05 1998-04-05T02:30 1998-05-31"
    ).split()
]
OFFSETS = [timedelta(seconds=s) for s in (-1, 0, 0, 1, 1800, 3601)]
ARRIVAL_DELAYS = [
    timedelta(seconds=s) for s in (-0.5, 0, 0, 600, 7 * 86400, 40 * 86400 + 0.25)
]
EXPORT_TIMES = [datetime(1998, 4, 26) + timedelta(weeks=n) for n in range(5)]
VERSION_TIMES = [
    *BOUNDARY_TIMES[:8],
    datetime(1998, 3, 1, 0, 0, 0, 1),
    datetime(1998, 3, 1, 12),
    datetime(1998, 5, 3),
    datetime(1998, 6, 1),
]

HEADERS = {
    "movies": [
        "item_id,movie_title,release_date,IMDb_URL,primary_genre",
        '"movie_title",item_id,"a,b.`c",primary_genre,release_date,IMDb_URL',
        "item_id,Movie Title,release_date",
    ],
    "ratings": [
        "user_id,item_id,rating,timestamp",
        "timestamp,rating,item_id,user_id,rating,",
        " User ID,item_id,rating,timestamp",
    ],
    "users": [
        "user_id,age,gender,occupation,zip_code",
        "zip_code,user_id,age,gender,occupation,channel",
        "user_id,age,gender,occupation,zip_code",
    ],
}
MALFORMED_RECORDS = ['1,"open', '1,a"b', '"1"x,2', "1,a\nb", "1,2,3,4,5,6,7,8,9"]
WATERMARKS = [
    *["1997-10-05 00:00:00", "1998-03-01T00:00:00", "1998-03-01 00:00:01+00:00"],
    *[
        "1998-03-30 00:00:00",
        "1998-04-31 00:00:00",
        "1998-04-02",
        "1998-04-02 24:00:00",
    ],
    *["1998-04-02 00:00:00\n", "10023", "99.0", "-5", "NaT", "", None],
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all input tables, enforcing only their key and NOT NULL constraints."""
    pick = random.Random(seed).choice

    def make_timestamp() -> datetime:
        return pick(BOUNDARY_TIMES) + pick(OFFSETS)

    def make_movie() -> tuple:
        return (
            pick([*ITEM_IDS, None]),
            pick(TITLES),
            pick(DATES),
            pick(IMDB_URLS),
            pick(GENRES),
        )

    def make_user() -> tuple:
        user_id = pick([*USER_IDS, None])
        return user_id, pick(AGES), pick(GENDERS), pick(OCCUPATIONS), pick(ZIP_CODES)

    def make_raw_rating() -> tuple:
        rated_at = make_timestamp()
        epoch = pick(
            [_to_epoch_seconds(rated_at)] * 30
            + [0, -1, 2**31 - 1, 2**31, 2**63 - 1, None]
        )
        user_id = pick([*USER_IDS[:4] * 3, None])
        item_id = pick([*ITEM_IDS[-4:] * 3, None])
        return user_id, item_id, pick(RATINGS), epoch, rated_at + pick(ARRIVAL_DELAYS)

    def make_stored_rating() -> tuple:
        user_ids, item_ids = pick([(USER_IDS, ITEM_IDS), (USER_IDS[:4], ITEM_IDS[-4:])])
        rated_at = make_timestamp() + pick(
            [timedelta(0)] * 5 + [timedelta(microseconds=1)]
        )
        return pick(user_ids), pick(item_ids), pick(RATINGS), rated_at

    def make_stored_movie(item_id: int) -> tuple:
        released = pick(
            [datetime(1993, 6, 30), datetime(1996, 1, 1), datetime(1500, 1, 1), None]
        )
        genre = pick(["Drama", "Drama", "Neo-Noir", "3D", "ALL", "Unknown", "", None])
        return (
            item_id,
            pick(TITLES[:-1]),
            released,
            pick(IMDB_URLS * 2 + [None] * 30),
            genre,
        )

    def make_user_version(user_id: int) -> tuple:
        attributes = pick(["F", "M", "", None]), pick([17, 18, 30, 50, None])
        validity = (
            pick(VERSION_TIMES),
            pick([*VERSION_TIMES, *[None] * 8]),
            pick([True, False]),
        )
        return user_id, *attributes, pick(OCCUPATIONS), pick(ZIP_CODES), *validity

    def make_ledger_entry() -> tuple:
        dataset_name = pick(["ratings"] * 4 + ["movies", "users", "Ratings", None])
        return (
            pick(["silver", "gold"]),
            dataset_name,
            pick(WATERMARKS),
            pick([3, 8, None]),
            make_timestamp(),
        )

    hot_key_versions = [
        (1, "F", n, "Baker", str(n), make_timestamp(), None, n == 0) for n in range(60)
    ]
    versions = hot_key_versions + [
        make_user_version(pick(USER_IDS[2:])) for _ in range(45)
    ]
    return {
        "raw_movies": [make_movie() for _ in range(60)],
        "raw_users": [make_user() for _ in range(35)] * 2,
        "raw_ratings": [make_raw_rating() for _ in range(600)],
        "movie_exports": [(*make_movie(), pick(EXPORT_TIMES)) for _ in range(200)],
        "user_exports": [(*make_user(), pick(EXPORT_TIMES)) for _ in range(150)],
        "stored_movies": [make_stored_movie(item_id) for item_id in ITEM_IDS[3:]],
        "stored_users": _deduplicate_by_key(versions, 0, 5),
        "stored_ratings": _deduplicate_by_key(
            [make_stored_rating() for _ in range(900)], 0, 1, 3
        ),
        "load_ledger": [make_ledger_entry() for _ in range(120)],
        **_generate_deliveries(random.Random(seed)),
    }


def _generate_deliveries(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate three deliveries with schema drift and a fourth with malformed or unknown files."""
    ids = ["1", "2", "3.0", "004", " 5", "-6", "7.5", "9" * 19, "NA", ""]
    values_by_column = {
        "user_id": ids,
        "item_id": ids,
        "rating": ["4", "4.5", "-1", "3.0", "4.", "1e1", " 4", "9" * 400, "NaN"],
        "timestamp": [
            "891300000",
            "891300001.0",
            "891800000",
            "0",
            "2147483648",
            "soon",
        ],
        "release_date": DATES,
        "age": AGES,
        "gender": GENDERS,
        "zip_code": ZIP_CODES,
    }

    def make_field(name: str) -> str:
        value = rng.choice(values_by_column.get(name.strip('"'), TITLES)) or ""
        needs_quotes = any(c in value for c in ',"\r\n') or rng.random() < 0.2
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    def make_record(header: str) -> str:
        names = header.replace("a,b", "ab").split(",")
        return ",".join(map(make_field, names[: rng.choice([9] * 8 + [0, 2])]))

    contents = [
        (week, name, header, [make_record(header) for _ in range(80)])
        for name, headers in HEADERS.items()
        for week, header in enumerate(headers)
    ]
    contents += [
        (3, "ratings", HEADERS["ratings"][0], [*MALFORMED_RECORDS, "1,1,2,891300000"]),
        (3, "movies", None, ["1,Dust"]),
        (3, "users", "", ["1"]),
        (3, "users", 'user_id,"age', ["1"]),
        (3, "../tags", "tag", ["a", '""', "NA", " "]),
    ]
    files, records = [], [(99, "1,2")]
    for file_id, (week, name, header, lines) in enumerate(contents):
        delivered_at = datetime(1998, 5, 10) + timedelta(weeks=(0, 3, 1, 2)[week])
        files.append(
            (file_id, name, f"{week}/{name}.csv", delivered_at, delivered_at, header)
        )
        records += [(file_id, line) for line in lines]
    return {
        "source_files": files,
        "source_lines": [(n, *r) for n, r in enumerate(records)],
    }


def _to_epoch_seconds(timestamp: datetime) -> int:
    return int((timestamp - EPOCH).total_seconds())


def _deduplicate_by_key(rows: list[tuple], *key_indices: int) -> list[tuple]:
    return list(
        {tuple(row[index] for index in key_indices): row for row in rows}.values()
    )
