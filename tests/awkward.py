"""Small raw test tables covering edge cases. All rows, valid or malformed, are synthetic."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from millrace.plans.ratings.changes import RAW_CHANGES_SCHEMA
from millrace.plans.ratings.silver import RAW_FILMS_SCHEMA, RAW_RATINGS_SCHEMA
from millrace.plans.stations.feeds import DOCUMENTS_SCHEMA
from millrace.schemas import as_schema

BIG_ID = 2**62 + 1
LAST_SECOND_OF_2017 = 1_514_764_799


def write_parquet(path: Path, rows: list[tuple], schema: str) -> None:
    """Atomically write the rows to a single Parquet file."""
    arrow_schema = to_arrow_schema(as_schema(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), temp_path)
    temp_path.rename(path)


def write_tables(data_dir: Path, tables: dict[str, tuple[str, list[tuple]]]) -> str:
    for name, (schema, rows) in tables.items():
        write_parquet(data_dir / f"{name}.parquet", rows, schema)
    return str(data_dir)


def make_trip(
    pickup="2024-01-10 08:00:00",
    seconds=600,
    *,
    passengers=1,
    miles=1.0,
    zone=1,
    to=2,
    payment=1,
    fare=10.0,
    tip=2.0,
    total=12.0,
    fee=None,
    month=None,
) -> tuple:
    """Build a trip row. By default it is valid and its file month matches its pickup month."""
    start = pickup and datetime.fromisoformat(pickup)
    end = start + timedelta(seconds=seconds) if start and seconds is not None else None
    month = month or pickup[:7]
    return (
        start,
        end,
        passengers,
        miles,
        zone,
        to,
        payment,
        fare,
        tip,
        total,
        fee,
        month,
    )


def make_deed(
    price="200000", area="50", kind="Maison", day="2023-12-05", **other
) -> tuple:
    fields = {
        "postcode": "01000",
        "commune": "Bourg",
        "department": "01",
        "rooms": "3",
    } | other
    location = fields["postcode"], fields["commune"], fields["department"]
    return (
        fields.get("id", "d1"),
        kind,
        price,
        day,
        *location,
        area,
        fields["rooms"],
        "5.2",
        "-46.20",
    )


def make_station_status(station_id, reported_at, bikes=1, docks=2, **other) -> dict:
    counts = {"num_bikes_available": bikes, "num_docks_available": docks}
    return {"station_id": station_id, "last_reported": reported_at, **counts, **other}


def make_payload(*entries) -> str:
    return json.dumps(
        {"last_updated": 1, "data": {"stations": list(entries)}, "ttl": 60}
    )


def make_poll(poll_id, payload, feed="station_status", hour=12) -> tuple:
    return poll_id, feed, datetime(2024, 6, 3, hour), payload


TRIP_ROWS = [
    *[make_trip()] * 5,
    *(
        make_trip(passengers=1 + n % 3, payment=n % 4, miles=n / 4, tip=n % 7 / 2)
        for n in range(1, 30)
    ),
    *(
        make_trip(seconds=seconds)
        for seconds in (None, -9, -3, 0, 2, 3, 9, 10_796, 10_797, 10_800)
    ),
    *(
        make_trip(miles=miles)
        for miles in (None, -1.5, 0.0, 0.01, 1.24, 1.25, 4.97, 4.98, 90_000.55)
    ),
    *(
        make_trip(fare=fare, zone=2)
        for fare in (None, -10.0, 0.0, 0.01, 199.99, 200.0, 9e11)
    ),
    *(
        make_trip(total=total, zone=None)
        for total in (None, -12.0, 0.0, 0.1, 0.2, 9.0, 9.0, 7.0)
    ),
    *(make_trip(passengers=count, payment=None) for count in (None, 0, 9)),
    # The mean tip of these two trips is exactly 1.005, which is not representable as a double.
    make_trip("2024-01-11 09:00:00", zone=3, tip=1.0),
    make_trip("2024-01-11 09:59:59", zone=3, tip=1.01),
    make_trip("2024-01-17 10:00:00", zone=3, tip=-1.0, fare=-1.0),
    make_trip("2024-01-18 10:00:00", zone=3, tip=-1.01, fare=-1.0),
    make_trip("2024-01-31 23:59:59", zone=4, to=None, tip=None, total=None),
    make_trip("2024-02-01 00:00:00", zone=999, to=999, total=8e11),
    make_trip("2024-01-01 00:00:00", zone=BIG_ID, month="2024-02"),
    make_trip("2024-02-29 23:00:00", 3_600, total=-8e11),
    # New York DST transitions: the first time falls in the gap, the second in the overlap.
    make_trip("2024-03-10 02:30:00", 2_400),
    make_trip("2024-11-03 01:30:00", 7_200),
    make_trip("2024-12-31 22:00:00", zone=5),
    make_trip("2025-01-02 12:00:00", zone=5, fee=0.75, miles=3.0, tip=3.5),
    make_trip("2025-01-02 18:00:00", zone=5, fee=0.0),
    make_trip("1969-12-31 23:50:00", 1_200, month="2024-01"),
    make_trip("2071-06-09 12:00:00", month="2024-01"),
    make_trip(None, month="2024-05"),
]

ZONE_ROWS = [
    (1, "Harbour", 'The "Old", Quay', "Inner"),
    (2, "Harbour", " Côte Est ", "Inner"),
    (3, None, "Twin", None),
    (4, "harbour", "Twin", "Outer"),
    (5, "Hills", None, "Outer"),
    (6, "Nowhere", "No trips", "Outer"),
]

RATING_ROWS = [
    # Films 1 and 2 average 4.275 and 4.28, a tie after rounding; film 3 has one rating too few.
    *((user, 1, 4.5 if user < 110 else 4.0, 1_000) for user in range(200)),
    *((user, 2, 4.5 if user < 28 else 4.0, 1_000) for user in range(50)),
    *((user, 3, 5.0, 1_520_000_000) for user in range(49)),
    *((user, BIG_ID, 3.3, 1_520_000_000 + user) for user in range(50)),
    *(
        (BIG_ID, 4, rating, 0)
        for rating in (None, math.nan, 0.0, 0.5, 3.0, 3.0, 5.5, math.inf)
    ),
    (1, 5, 0.5, LAST_SECOND_OF_2017),
    (1, 5, 5.0, LAST_SECOND_OF_2017 + 1),
    (2, 404, 2.675, 253_402_300_799),
    (3, 6, 1.0, 7),
    (None, 1, 3.0, 5),
    (1, None, 3.0, 5),
    (1, 1, 3.0, None),
    (None, None, None, None),
]

FILM_ROWS = [
    (1, '"Tides", She Said (1999)', "Saga|Saga||heist"),
    (1, None, "Wrong"),
    (2, " Back\\slash 霧 (2001)  ", "Saga|Heist"),
    (2, " Back\\slash 霧 (2001)  ", None),
    (3, "～ (2002)", "Saga"),
    (3, "🎬 (2002)\n", "Ghost"),
    (4, "   ", "(no genres listed)"),
    (5, "Two\r\nlines (20015)", ""),
    (6, "", "Saga"),
    (7, "Never rated (２００３)", None),
    (BIG_ID, "x" * 5_000, "Saga"),
    *[(None, "No id (0042)", "Saga")] * 2,
]

CHANGE_ROWS = [
    (1, 5, 2.0, LAST_SECOND_OF_2017, datetime(2025, 3, 9, 2, 30), 1),
    (1, 5, 4.0, LAST_SECOND_OF_2017, datetime(2025, 1, 1), 2),
    (3, 6, 1.0, 7, datetime(2025, 1, 1), 1),
    (9, 9, 3.5, 1_700_000_000, datetime(2025, 1, 2), 2),
    *[(9, 9, 3.0, 1_700_000_000, datetime(2025, 1, 2), 3)] * 2,
    (0, 1, 7.5, 1_000, datetime(2025, 1, 3), 4),
    (None, 1, 3.0, 1_000, datetime(2025, 1, 3), 4),
]

CSV_FILES = {
    "ratings_1.csv": [
        *["userId,movieId,rating,timestamp"] * 2,
        *[
            "1,2,3.5,4",
            '"1","2","3.5",""',
            ",,,",
            "",
            " ",
            "-0,007,-9,4",
            "1,2,3.5",
            "1,2,3.5,4,",
        ],
        *[
            '1,2,"3,5",4',
            "1;2;3.5;4",
            " 1,2,3.5,4",
            "+1,2,3.5,4",
            "1,2,3.,4",
            "1,2,1e1,4",
        ],
        *[
            "1,2,NaN,4",
            "1.0,2,3,4",
            f"{2**63 - 1},{-(2**63)},1,1",
            f"{2**63},2,3,4",
            "1," * 30_000,
        ],
    ],
    "movies_1.csv": [
        "movieId,title,genres",
        *[
            '1,"""Tides"", She Said",Saga',
            '2,"",""',
            "3, a\\ 霧 ,x\\",
            ',"""",',
            '4,"a\\",b',
        ],
        *["#5,a,b", "6,a, The,b", "7,a", '8,"' + 'a"",' * 20_000 + '",b'],
    ],
    "ratingsX.csv": ["header", "1,2,3.5,4"],
}

DEEDS_SCHEMA = """
    id_mutation string, type_local string, valeur_fonciere string, date_mutation string,
    code_postal string, nom_commune string, code_departement string, surface_reelle_bati string,
    nombre_pieces_principales string, longitude string, latitude string
"""
DEED_ROWS = [
    make_deed(),
    make_deed("200000.00", "050", id="the same sale once typed"),
    *(
        make_deed(price, "10")
        for price in ("9994", "9995", "500004", "500005", "0", "-5", "1")
    ),
    # Exactly 999.5 per square metre, although the floating-point quotient is slightly lower.
    make_deed("10194.9", "10.2"),
    *(
        make_deed(price)
        for price in (None, "", "62,5", "1 250 000", "1e5", " 200000", "200000\n")
    ),
    *(make_deed(area=area) for area in (None, "0", "-50", "50 m2")),
    make_deed("-200000", "-50"),
    *(
        make_deed(kind=kind)
        for kind in (None, "maison", "Maison ", "Appartement", "Dependance")
    ),
    *(
        make_deed("210000", day=day)
        for day in (None, "2023-02-30", "2023-2-3", "05/12/2023")
    ),
    *(
        make_deed("250000", day=day)
        for day in ("2024-01-31", "2024-03-01", "2020-02-29")
    ),
    *(make_deed(rooms=rooms) for rooms in ("2147483647", "2147483648", "3.0")),
    *(make_deed(department=code) for code in ("1", "2A", "971", "a/b ", "", None)),
    *(make_deed(commune=name) for name in ("bourg", "Ville", None)),
]

ACCIDENT_ROWS = [
    *[
        (
            1,
            7,
            1,
            2018,
            "00:00",
            1,
            "01",
            "01001",
            1,
            ' 3; "rue" d\\Été ',
            "44,1",
            "-0,6",
        )
    ]
    * 2,
    (2, 30, 2, 2019, "24:00", 1, "1", None, -1, "two\nlines", "44.1", "1,2,3"),
    (3, 29, 2, 2020, "7:05", None, "2A", None, None, None, None, " 4,2"),
    (4, 1, 13, 2020, "23:59", 1, None, None, 1, "no persons", "45", ","),
    (5, 1, 1, 10_000, "1230", 1, "01", None, 2, "far future", None, None),
    (BIG_ID, None, None, None, None, None, "2A", None, 2, "no date", None, None),
]
PLACE_ROWS = [
    (1, 4, "D1", 2, 1, 80),
    *[(1, 2, "N7; sud", 2, 1, 900)] * 2,
    (1, None, None, None, None, None),
    (2, None, None, None, None, None),
    (3, -1, None, None, None, None),
    (404, 1, "no accident", 2, 1, 130),
]
VEHICLE_ROWS = [
    (1, 11, "B01", None, 1),
    *[(1, 10, "A01", 7, 1)] * 2,
    (2, 20, "A01", -1, 1),
    (404, 30, "A01", 7, 1),
]
PERSON_ROWS = [
    *(
        (1, 100 + age, 10, 1, 2, 1, 2018 - age)
        for age in (-1, 0, 17, 18, 24, 25, 64, 65, 122)
    ),
    *[(1, 1, 11, 2, 1, 2, None)] * 2,
    (2, 2, 10, 3, -1, 1, 1990),
    (2, 3, 20, None, None, None, 1990),
    (3, 4, None, 1, 3, 1, 1990),
    (BIG_ID, BIG_ID, None, 1, 4, 1, 1990),
    (404, 5, 30, 1, 2, 1, 1990),
]


def _make_bike_types(*entries) -> dict:
    return {"num_bikes_available_types": list(entries)}


FEED_ROWS = [
    make_poll(
        1,
        make_payload(
            make_station_status(1, 100, 5),
            make_station_status(1, 100, 6),
            make_station_status(BIG_ID, 90, None),
        ),
    ),
    make_poll(
        2,
        make_payload(
            make_station_status(
                1, 99, 9, is_renting=1, **_make_bike_types({"ebike": 2}, {"Ebike": 3})
            )
        ),
    ),
    make_poll(
        3,
        make_payload(
            make_station_status(2, 50, "3", 4.5),
            make_station_status("4", 50),
            make_station_status(None, 50),
            make_station_status(5, None),
        ),
    ),
    make_poll(
        4,
        make_payload(
            7, None, [], make_station_status(6, 60, {"station_id": 8}, 2**31), "text"
        ),
    ),
    make_poll(
        5,
        make_payload(
            make_station_status(
                7,
                1,
                is_renting=False,
                **_make_bike_types({"a": 1, "b": "2", "c": 1.5}, 3),
            )
        ),
    ),
    make_poll(
        6,
        make_payload(
            make_station_status(
                7,
                1,
                8,
                is_renting="true",
                **_make_bike_types({"a": BIG_ID}, {"d": None}),
            )
        ),
    ),
    make_poll(
        7,
        make_payload(
            make_station_status(8, 1, is_renting=2, num_bikes_available_types={"a": 1})
        ),
    ),
    make_poll(8, None),
    make_poll(9, "<html>Try again</html>"),
    make_poll(10, '{"error": "too many requests"}'),
    make_poll(11, make_payload()),
    make_poll(12, make_payload(make_station_status(1, 500))[:-1]),
    make_poll(13, make_payload(make_station_status(1, 500)) + " trailing"),
    make_poll(14, make_payload(make_station_status(1, 500)).replace('"', "'")),
    make_poll(
        15,
        make_payload(make_station_status(1, 500)).replace(
            '"last_updated": 1', '"last_updated": tru'
        ),
    ),
    make_poll(16, make_payload(make_station_status(1, 500)) + "}"),
    make_poll(
        20,
        make_payload({"station_id": 1, "name": 'Gare "é"', "capacity": 9}),
        "station_information",
    ),
    make_poll(
        21,
        make_payload({"station_id": 1, "name": "Old", "capacity": 5}),
        "station_information",
        11,
    ),
    make_poll(
        22,
        make_payload({"station_id": 2, "name": 12}, {"station_id": 404}),
        "station_information",
    ),
]

TEXT_ROWS = [
    *[("the  river\nThe river,\r\nthe",)] * 2,
    (' a\tb a b é é "q" ～ 🎬   ',),
    ("",),
    (None,),
]
