"""Small synthetic versions of every dataset, covering edge cases and malformed records."""

import gzip
import json
import math

from curbside.schemas import GREEN, YELLOW
from tests.builders import (
    make_archive_rows,
    at,
    make_csv_header,
    make_csv_line,
    make_trip_records,
)

ALL_NULL_TRIP = dict.fromkeys((*GREEN.columns, *YELLOW.columns, "pickup", "dropoff"))

TRIP_OVERRIDES = [
    # A trip, its duplicate, its refund, and redeliveries with and without changes.
    {},
    {},
    {"fare_amount": -8.0, "tip_amount": -1.0, "total_amount": -10.3},
    {"file": "2020-02"},
    {"file": "2020-02", "tip_amount": 3.0, "total_amount": 12.3},
    {"file": "2020-02", "tip_amount": 3.0, "total_amount": 12.3},
    {"file": "2021-01", "fare_amount": 9.0, "tip_amount": None},
    {"file": "2021-01", "fare_amount": -8.0, "tip_amount": -1.0, "total_amount": -10.3},
    # Distinct trips whose key fields collide when concatenated.
    {"file": "2019-12", "pulocationid": 1, "dolocationid": 23},
    {"file": "2020-03", "pulocationid": 12, "dolocationid": 3},
    {"file": "2019-05", "pickup": None, "dropoff": "2020-06-01 00:00:00"},
    {"file": "2020-06", "pickup": "2020-06-01 00:00:00", "dropoff": None},
    {"file": "2021-01", "pickup": "2020-06-01 00:00:00", "dropoff": None},
    {**ALL_NULL_TRIP, "file": "2019-01"},
    {**ALL_NULL_TRIP, "file": "2019-01"},
    {**ALL_NULL_TRIP, "file": "2021-01"},
    # Year boundaries, both DST transitions, and outlier dates.
    {
        "file": "2019-12",
        "pickup": "2019-12-31 23:59:59",
        "dropoff": "2020-01-01 00:10:00",
    },
    {
        "file": "2019-12",
        "pickup": "2020-01-01 00:00:00",
        "dropoff": "2020-01-01 00:00:00",
    },
    {
        "file": "2020-12",
        "pickup": "2021-01-01 00:00:00",
        "dropoff": "2020-12-31 23:00:00",
    },
    {
        "file": "2020-03",
        "pickup": "2020-03-08 02:30:00",
        "dropoff": "2020-03-08 03:10:00",
    },
    {
        "file": "2020-11",
        "pickup": "2020-11-01 00:50:00",
        "dropoff": "2020-11-01 02:10:01",
    },
    {"file": "2019-01", "pickup": "1965-01-15 08:00:00", "tip_amount": 0.0},
    {"file": "2019-01", "pickup": "2088-01-15 08:00:00", "tip_amount": 0.0},
    # Unusual amounts, codes and zones.
    {
        "vendorid": 4,
        "fare_amount": 12345678.9,
        "trip_distance": 20000000.0,
        "total_amount": 0.07,
    },
    {"vendorid": None, "fare_amount": -0.0, "trip_distance": 0.01, "ratecodeid": 99},
    {
        "pulocationid": 999,
        "dolocationid": None,
        "store_and_fwd_flag": "n",
        "total_amount": None,
    },
    {
        "pulocationid": 4,
        "dolocationid": 5,
        "store_and_fwd_flag": "",
        "payment_type": None,
    },
    {"pulocationid": 5, "dolocationid": 3, "trip_type": 3, "ehail_fee": 1.95},
    {"pulocationid": 3, "dolocationid": 3, "payment_type": 0},
]

_REPORT_DAY = {"pickup": "2025-11-18 12:00:00", "dropoff": "2025-11-18 12:30:00"}

GREEN_MONTH = [
    {**_REPORT_DAY, "trip_distance": 1.0, "record_id": 90, "district_fee": 0.75},
    {**_REPORT_DAY, "trip_distance": 1.0, "dolocationid": 4, "tip_amount": 1.0},
    {**_REPORT_DAY, "trip_distance": 160.0, "pulocationid": 2, "total_amount": 0.1},
    {**_REPORT_DAY, "trip_distance": -0.5, "pulocationid": 3, "total_amount": 20.5},
    {
        "pickup": "2025-11-01 00:00:00",
        "trip_distance": 0.0,
        "store_and_fwd_flag": " y ",
    },
    {"pickup": "2025-12-01 00:00:00", "trip_distance": 0.3, "store_and_fwd_flag": ""},
    {
        "pickup": "2025-11-02 01:30:00",
        "dropoff": "2025-11-02 05:30:00",
        "trip_distance": None,
    },
    {"pickup": "2025-03-09 02:30:00", "trip_distance": 159.99},
    {"pickup": None, "trip_distance": 159.99},
    ALL_NULL_TRIP,
]

ZONES = [
    (1, "North", "Upper Velmoor", "Core"),
    (2, "North", 'Quay, "Old"', "Core"),
    (3, "South", 'Quay, "Old"', "NA"),
    (4, "N/A", "NA", ""),
    (5, None, None, None),
    (12, "South", "upper velmoor", " Outer "),
    (23, "Île", "Upper Velmoor ", "back\\slash"),
]

CSV_FILES = [
    (
        "yellow_tripdata_2020-02.csv",
        [
            make_csv_header().upper(),
            make_csv_line(),
            make_csv_line(),
            make_csv_line(
                vendorid='""', store_and_fwd_flag='"Y, ""late"""', fare_amount='"8.50"'
            ),
            make_csv_line(
                vendorid=" 01",
                store_and_fwd_flag="NA",
                trip_distance=".0001",
                extra="1.",
            ),
            make_csv_line(pickup="2020-02-29 23:59:59", passenger_count="-2147483648"),
            make_csv_line(pickup="2020-03-08 02:30:00", store_and_fwd_flag="a\\b #é"),
            "," * 17,
        ],
    ),
    (
        "yellow_tripdata_2020-01.csv",
        [
            "",
            make_csv_line(tip_amount=9),
            make_csv_line(fare_amount=9),
            make_csv_line(pulocationid=7),
        ],
    ),
    (
        "yellow_tripdata_2020-01.csv",
        [make_csv_header() + ",new,", make_csv_line(pulocationid=8) + ",x,"],
    ),
    (
        "yellow_tripdata_2020-03.csv",
        [make_csv_header(), make_csv_line(passenger_count=2**31, vendorid=2)],
    ),
    (
        "yellow_tripdata_2020-04.csv",
        [make_csv_header(), make_csv_line(pulocationid=9), ""],
    ),
    ("yellow_tripdata_2020-05.csv", ['vendorid,,"",fare_amount, extra']),
    (
        "green_tripdata_2020-01.csv",
        [
            make_csv_header(GREEN),
            make_csv_header(GREEN),
            make_csv_line(GREEN, pickup="2019-02-29 00:00:00"),
            make_csv_line(GREEN, dropoff="2020-01-15 24:00:00"),
            make_csv_line(GREEN, fare_amount="1e3", tip_amount="NaN"),
            make_csv_line(GREEN, extra='""'),
            make_csv_line(GREEN, payment_type="1.0") + ",surplus",
            make_csv_line(GREEN, total_amount=" 5", passenger_count="٣"),
            make_csv_line(
                GREEN, vendorid="9" * 19, ratecodeid="1.#IND", mta_tax="2.#IND"
            ),
            "2,2020-01-",
        ],
    ),
    (
        "green_tripdata_2020-01.csv",
        [make_csv_header(GREEN), make_csv_line(GREEN, trip_type="x")],
    ),
    (
        "green_tripdata_2020-02.csv",
        [
            make_csv_header(GREEN),
            make_csv_line(GREEN),
            make_csv_line(GREEN, pickup=None),
        ],
    ),
    (
        "yellow_tripdata_2021-01.csv",
        [
            'Fare_Amount,"VendorID",other,vendorid',
            "1.5,2.0,x,y",
            "",
            '"NA",-.0',
            "7",
            "7",
        ],
    ),
    ("yellow_tripdata_2021-01.csv", ["vendorid", "1", "1.5"]),
    ("yellow_tripdata_2021-01.csv", ["vendorid", "1", "1,"]),
    (
        "yellow_tripdata_2021-01.csv",
        [make_csv_header(), make_csv_line(store_and_fwd_flag='""', extra="nan")],
    ),
]

_PRODUCTS = [
    {
        "id": 1,
        "brand": "Acme",
        "price": 1.0,
        "title": " Kettle ",
        "tags": ["a", 2, None, "b"],
    },
    None,
    {"id": 1, "brand": "Acme", "price": 1.01, "rating": "4", "tags": "a"},
    '{"brand": "only text"}',
    {},
    {
        "id": "2",
        "brand": None,
        "price": "12",
        "maker": {"brand": "Nested"},
        "discontinued": True,
    },
    {
        "id": 2.5,
        "brand": "N/A",
        "price": -1.005,
        "category": {"z": [1, "é"], "a": None},
    },
    {"id": 2**63, "brand": 7, "price": None, "category": ["x"], "unset": None},
    {"id": 3, "brand": "acme ", "Brand": "Other", "price": 1200, "tags": []},
    {"id": -4, "brand": "Café", "category": "", "rating": 4},
]

PAGES = [
    json.dumps({"products": _PRODUCTS}, indent=2),
    '{"products": [{"id": 3, "brand": "Café", "price": 12.50}, {"id": 5, "price": 1e2}]}',
    '{"products": []}',
    '{"products": {"id": 9}}',
    '{"products": [{"id": 9}]} and more',
    '{"products": [{"id": 9}, {"id"',
    "{'products': [{'id': 9}]}",
    '[{"products": [{"id": 9}]}]',
    '{"Products": [{"id": 9}]}',
    "",
    None,
]

API_RESPONSES = [
    '{"pull_count": 10}',
    '{"pull_count": 12}',
    '{"pull_count": -1}',
    '{"pull_count": 9000000000}',
    '{"pull_count": "15"}',
    '{"pull_count": null}',
    '{"pull_count": 7}',
    '{"pull_count": 18446744073709551615}',
    '{"pull_count": 1.5}',
    '{"pull_count": {"z": 1, "a": [true, "x"]}}',
    '{"mirror": {"pull_count": 3}, "Pull_Count": 4}',
    '[{"pull_count": 3}]',
    '{"pull_count": 3}}',
    '{"pull_count": 3',
    "null",
    None,
]

RELEASE_NOTES = [
    (1, "doc:a", at("2025-01-02"), "Alpha beta.\r\nGamma\tdelta\x0bÉté x. Жук 4.8!"),
    (2, "doc:a", at("2025-01-01"), "older but with a higher id"),
    (3, "doc:b", at("2025-01-01"), "loses the tie"),
    (4, "doc:b", at("2025-01-01"), " ".join(f"w{n % 150}" for n in range(201))),
    (5, "doc:c", at("2025-01-01"), "withdrawn later"),
    (6, "doc:c", at("2025-01-03"), None),
    (7, "doc:d", at("2025-01-01"), " \n "),
    (8, "doc:e", at("2025-01-01"), "--- *** ---"),
    (9, "doc:f", at("2025-01-01"), "alpha alpha beta"),
    (10, "doc:g", at("2025-01-01"), "alpha alpha beta"),
    (11, "doc:h", at("2025-01-01"), "beta alpha alpha"),
]


def make_vector(*leading_values: float | None) -> list[float | None]:
    return [*leading_values, *[0.0] * (32 - len(leading_values))]


PASSAGES = [
    (9, "same direction", make_vector(2.0, 2.0)),
    (2, "same direction", make_vector(1.0, 1.0)),
    (3, "", make_vector(1.0, 0.9)),
    (4, None, make_vector(1.0)),
    (5, "opposite", make_vector(-1.0, -1.0)),
    (6, "zero", make_vector()),
    (7, "short", [1.0, 1.0]),
    (8, "absent", None),
    (10, "not a number", make_vector(1.0, math.nan)),
    (11, "infinite", make_vector(-math.inf, 1.0)),
    (12, "with a hole", make_vector(1.0, None)),
]

# Synthetic chat turns.
PROMPTS = [
    (1, "Be brief.", "ALPHA beta?", make_vector(1.0, 1.0)),
    (2, "", "ALPHA beta?", make_vector(-3.0, 1e-30)),
    (3, None, "été жук 8\n\nw7", make_vector()),
    (4, None, "???", None),
    (5, "Be brief.", " \t\n", make_vector(1.0)),
    (6, None, None, make_vector(0.0, 1.0)),
    (7, None, " ", [1.0]),
]

_GZIPPED_CSV = gzip.compress(b"a,b\n1,2\n")

DOWNLOAD_RESPONSES = [
    (1, "https://files.invalid/a/trips.csv.gz", b"superseded"),
    (2, "https://files.invalid/a/trips.csv.gz", _GZIPPED_CSV),
    (3, "https://files.invalid/b/trips.csv.gz", _GZIPPED_CSV + gzip.compress(b"3,4\n")),
    (4, "https://files.invalid/cut.gz", _GZIPPED_CSV[:-3]),
    (5, "https://files.invalid/checksum.gz", _GZIPPED_CSV[:-8] + bytes(8)),
    (6, "https://files.invalid/empty.gz", b""),
    (7, "https://files.invalid/page.gz", b"<html>Not here</html>"),
    (8, "https://files.invalid/tail.gz", _GZIPPED_CSV + b"tail"),
    (9, "https://files.invalid/gone.json", None),
    (10, "https://files.invalid/empty.md", b""),
    (11, "https://files.invalid/..", b"dots"),
]

DATASETS = {
    "yellow_trips": make_trip_records(*TRIP_OVERRIDES),
    "green_trips": make_trip_records(*TRIP_OVERRIDES, service=GREEN),
    "green_month_trips": make_trip_records(*GREEN_MONTH, service=GREEN),
    "trip_csv_lines": make_archive_rows(*CSV_FILES)[::-1],
    "taxi_zones": ZONES,
    "remote_files": DOWNLOAD_RESPONSES,
    "product_pages": [
        (page_no, at("2025-01-01"), body) for page_no, body in enumerate(PAGES, 1)
    ],
    "registry_responses": [
        (i, "team/image", at(f"2025-01-{1 + i // 3 * 2:02d}"), body)
        for i, body in enumerate(API_RESPONSES)
    ],
    "release_notes": RELEASE_NOTES,
    "manual_passages": PASSAGES,
    "chat_prompts": PROMPTS,
    "release_questions": [
        (prompt_id, system, prompt, None) for prompt_id, system, prompt, _ in PROMPTS
    ],
}
