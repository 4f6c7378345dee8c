"""Small synthetic datasets for the tests."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.schemas import FEED, KEYED_TRIP
from tripmill.sources.tables import INPUT_SCHEMAS, input_path

NAN, INFINITY = float("nan"), float("inf")

# Seven trips whose results are sensitive to ordering, rounding and tie-breaking rules.
SEVEN_TRIPS = [
    ("t1", "u1", "Paris", "Zone A", "Zone B", 10.00, 2.50, "2024-02-28 08:00:00"),
    ("t2", "u2", "Paris", "Zone A", "Zone A", 10.25, 3.00, "2024-02-28 08:59:59"),
    ("t3", "u3", "Paris", "Zone B", "Zone C", 10.00, 4.00, "2024-02-29 18:10:00"),
    ("t4", "u4", "Paris", "Zone B", "Zone D", 10.25, 5.00, "2024-03-03 23:59:59"),
    ("t5", "u5", "Lyon", "Zone A", "Zone E", 50.00, 25.00, "2024-02-29 18:00:00"),
    ("t6", "u6", "Lyon", "Zone C", "Zone A", 30.00, 12.00, "2024-03-04 00:00:00"),
    ("t7", "u7", "Bordeaux", "Zone B", "Zone B", 0.50, 1.00, "2024-03-04 12:30:00"),
]

# The five standard results for those trips, calculated by hand.
EXPECTED_ORDERED_RESULTS = {
    "daily": [
        ("2024-02-28", 2),
        ("2024-02-29", 2),
        ("2024-03-03", 1),
        ("2024-03-04", 2),
    ],
    "rush_hours": [(0, 1), (8, 2), (12, 1), (18, 2), (23, 1)],
    "avg_distance": [("Lyon", 40.0, 2), ("Paris", 10.13, 4), ("Bordeaux", 0.5, 1)],
    "top_zones": [("Zone A", 3), ("Zone B", 3), ("Zone C", 1)],
    "by_day_of_week": [
        ("Paris", "Wednesday", 2),
        ("Paris", "Sunday", 1),
        ("Paris", "Thursday", 1),
        ("Lyon", "Monday", 1),
        ("Lyon", "Thursday", 1),
        ("Bordeaux", "Monday", 1),
    ],
}

_TRIP_DEFAULTS = {
    "trip_id": "t",
    "user_id": "u",
    "city": "Paris",
    "zone_start": "A",
    "zone_end": "B",
    "distance_km": 2.0,
    "price_eur": 3.0,
    "timestamp": "2024-07-01 08:00",
}


def to_datetime(timestamp: str | datetime | None) -> datetime | None:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def make_trip(key: object, **overrides: object) -> dict:
    """Build a valid stored trip with `_id` and `trip_id` derived from `key`, then apply column overrides."""
    departure = to_datetime(overrides.pop("timestamp", _TRIP_DEFAULTS["timestamp"]))
    calendar = departure and {
        "hour": departure.hour,
        "day_of_week": departure.strftime("%A"),
        "date": departure.date().isoformat(),
    }
    return {
        **_TRIP_DEFAULTS,
        "_id": f"{key:0>4}",
        "trip_id": f"t{key}",
        "timestamp": departure,
        **(calendar or {}),
        **overrides,
    }


def make_message(
    number: int, received_at: str | datetime = "2024-07-01 09:00", **overrides: object
) -> dict:
    """Build a valid feed message for trip `t<number>`, with optional column overrides."""
    return {
        **make_trip(number, **overrides),
        "message_id": number,
        "received_at": to_datetime(received_at),
    }


def make_seven_trips() -> list[dict]:
    return [
        make_trip(row[0], **dict(zip(_TRIP_DEFAULTS, row, strict=True)))
        for row in SEVEN_TRIPS
    ]


def create_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: list[dict], schema: StructType = KEYED_TRIP
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_feed_df(spark: SparkSession, messages: list[dict]) -> DataFrame:
    return create_df(spark, messages, FEED)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(input_path(data_dir, table_name)).to_pylist()


def write_data_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Any table missing from `tables` is written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            input_path(str(folder), name),
        )
    return str(folder)


def make_edge_case_tables(seed: int = 7, size: int = 900) -> dict[str, list[dict]]:
    """Generate input tables from small pools of problematic values so ties, nulls and edge cases are frequent."""
    rng = random.Random(seed)
    cities = (
        ["Orvelune"] * 6
        + ["Élan"] * 3
        + ["E\u0301lan", " élan ", "ORVELUNE", "\uffee", "😀", "a/b=c"]
    )
    cities += ["", None]
    zones = [
        "A",
        "A",
        "A",
        "B",
        "B",
        "C",
        "a",
        'say "hi"\n',
        "z" * 3000,
        "😀",
        "\uffee",
        "",
        None,
    ]
    users = ["shared"] * 14 + [f"u{i}" for i in range(25)] + ["", None]
    amounts = [
        0.5,
        1.0,
        10.0,
        10.25,
        25.0,
        50.0,
        50.01,
        0.49,
        0.0,
        -3.5,
        1.005,
        2.675,
        123456.78,
    ]
    days = [
        "1969-12-31",
        "1970-01-01",
        "2023-07-29",
        "2023-07-30",
        "2023-10-29",
        "2024-02-29",
        "2024-03-31",
    ]
    days += [
        "2024-04-27",
        "2024-05-04",
        "2024-05-11",
        "2024-05-18",
        "2024-05-19",
        "2024-06-02",
        "2024-06-03",
    ]
    times = [
        "00:00",
        "00:30",
        "01:00",
        "01:30",
        "02:00",
        "02:30",
        "02:30:00.000001",
        "03:29:59.999999",
        "03:30",
    ]
    times += ["08:30", "09:30:00.000001", "17:15:20", "23:30", "23:59:59.999"]

    def generate_amount() -> float | None:
        return rng.choice(
            [round(rng.uniform(1, 25), 2)] * 12
            + amounts
            + [NAN, INFINITY, -INFINITY, None]
        )

    def generate_trip_fields() -> dict:
        return {
            "trip_id": rng.choice(
                [f"t{rng.randrange(size * 2)}"] * 12 + ["often", "", None]
            ),
            "user_id": rng.choice(users),
            "city": rng.choice(cities),
            "zone_start": rng.choice(zones),
            "zone_end": rng.choice(zones),
            "distance_km": generate_amount(),
            "price_eur": generate_amount(),
            "timestamp": rng.choice(
                [f"{rng.choice(days)} {rng.choice(times)}"] * 15 + [None]
            ),
        }

    calendar_errors = [{}] * 20 + [
        {"hour": 25},
        {"hour": None},
        {"day_of_week": "lundi"},
        {"date": None},
        {"date": ""},
    ]
    calendar_errors += [
        {"date": "2024-02-30"},
        {"date": "2024-5-18"},
        {"date": "2024-05-18\n"},
        {"date": "18/05/2024"},
    ]
    trips = [
        make_trip(key, **generate_trip_fields(), **rng.choice(calendar_errors))
        for key in range(size)
    ]
    trips += [
        {**row, "_id": f"copy{row['_id']}"} for row in rng.sample(trips, size // 20)
    ]

    def generate_received_at(departure: str | None) -> datetime:
        delays = [
            timedelta(0),
            timedelta(hours=2),
            timedelta(days=365),
            timedelta(minutes=5),
        ]
        return (
            to_datetime(departure or "2024-07-01")
            + rng.choice(delays)
            + timedelta(microseconds=rng.choice([-1, 0, 1]))
        )

    payloads = [generate_trip_fields() for _ in range(size // 2)]
    feed = [
        make_message(i, generate_received_at(row["timestamp"]), **row)
        for i, row in enumerate(payloads)
    ]
    feed += rng.choices(feed, k=size // 10)
    rng.shuffle(feed)

    counter_log = [
        {
            **row,
            "entry_id": i,
            "logged_at": to_datetime("2024-07-29 01:00")
            + timedelta(seconds=rng.randrange(3 if i < 9 else 9)),
            "counter_name": rng.choice(["trips_by_hour", "trips_by_zone", "other"]),
            "entry_kind": (
                "truncate" if i < 9 else rng.choice(["increment"] * 9 + ["compact"])
            ),
            "zone": row["zone_start"],
        }
        for i, row in enumerate(feed * 3)
    ]
    requests = [
        {
            "request_id": i,
            "requested_at": to_datetime("2024-07-02"),
            "endpoint": rng.choice(
                ["/trips"] * 3 + ["/stats/daily", "/stats/hourly", "/Trips"]
            ),
            "city": rng.choice([*cities, "Nowhere", None, None]),
            "date": rng.choice(
                [None, None, "", "2024-05-18", "2024-5-18", "18/05/2024", "2031-01-01"]
            ),
            "row_limit": rng.choice([None, 1, 3, 1000, 1001, 0, -1]),
        }
        for i in range(80)
    ]
    requests += [
        {**row, "request_id": -i, "endpoint": "/top-zones"}
        for i, row in enumerate(requests, 1)
    ]

    def to_export_line(row: dict) -> str:
        return json.dumps(
            {
                name: value
                for name, value in row.items()
                if name not in ("distance_km", "price_eur")
            }
        )

    service_zones = [
        {"city": city, "zone": zone}
        for city in ("Orvelune", "Élan", "ÉLAN", "Idle")
        for zone in "AB"
    ]
    return {
        "trips": trips,
        "trip_feed": feed,
        "counter_log": counter_log,
        "api_requests": requests + requests[:10],
        "trip_export": [
            {"line_id": i, "file_name": "a", "line_text": to_export_line(row)}
            for i, row in enumerate(payloads)
        ],
        "service_zones": service_zones,
        "prior_zone_counts": [
            {**row, "trip_count": rng.randrange(3)} for row in service_zones
        ],
        "prior_hour_counts": [
            {"city": "Orvelune", "date": day, "hour": 2, "trip_count": rng.randrange(3)}
            for day in days
        ],
    }
