"""Generate small random tables with frequent ties, duplicates, nulls and malformed strings.

All values, including the malformed JSON and invalid cell values, are synthetic test data.
"""

import json
from datetime import UTC, datetime, timedelta
from random import Random

from linentrace.domain import DONE_MARK, FLOWS, INBOUND, OUTBOUND, SKU_IDS
from linentrace.sources import tables
from linentrace.sources.tables import Table
from tests.support import SKU_COLUMNS, STOCK_FORM

BLANKS = [None, "", " "]
FULL_WIDTH_SPACE = "\N{IDEOGRAPHIC SPACE}"
REGISTERED_TAGS = [f"E2{number:022X}" for number in range(10, 40)]
TAGS = [
    *REGISTERED_TAGS,
    *[REGISTERED_TAGS[0]] * 15,
    REGISTERED_TAGS[1].lower(),
    "F" * 24,
    "E2",
    *BLANKS,
]
LOG_IDS = [*[f"log_{number}" for number in range(60)], *BLANKS * 3]
LISTINGS = [*["W1", "W2", "w1", "L1", "L2", "部屋"] * 3, *BLANKS]
PLACE_NAMES = [*["倉庫", "Room 1", "Room 2"] * 5, *BLANKS]
READERS = [*["G1", "G2", "G3"] * 4, "g1", "7", "portable", *BLANKS]
JOBS = [*[f"job{number}" for number in range(25)], *BLANKS]
STOCKROOMS = [*["D1", "D2", "D3"] * 3, "D1 ", *BLANKS]
SKUS = [*SKU_IDS.values(), "999999", *BLANKS]
FLAGS = [False] * 6 + [True, None]
TEXT_FLAGS = [
    *["FALSE"] * 6,
    " False ",
    f"false{FULL_WIDTH_SPACE}",
    "TRUE",
    "0",
    *BLANKS,
]
QUANTITIES = [
    *[
        "1",
        "2",
        "3",
        "12",
        "-3",
        "0",
        "-0",
        "+4",
        "007",
        "１２",
        "1_0",
        f" 5{FULL_WIDTH_SPACE}",
        "5\n",
    ],
    *["3.0", "1,000", "1e2", "1__0", "_1", "-", "－1", "5枚", "9" * 24, *BLANKS],
]
ENTRY_DATES = [
    *[
        "2025/5/20",
        "2025/06/01",
        "2025/6/3 9:5:1",
        "2025/6/16 23:59:59",
        "2025/6/17",
        "2025/06/30 00:00:00",
    ]
    * 3,
    *[
        "2025/7/1",
        "2024/2/29",
        "2025/2/29",
        "2025/06/31",
        "2025/13/1",
        "2025-06-01",
        "2025/6/1 9:05",
    ],
    *[
        "2025/6/1 24:00:00",
        "2025/6/1 1:1:60",
        "2025/6/1 ",
        "2025/6/1\n",
        "0000/1/1",
        "２０２５/6/1",
        *BLANKS,
    ],
]
READ_TIMES = [
    *[
        "2025-06-01 00:00:00.000000",
        "2025-06-17 00:00:05",
        "2025-06-30 23:59:59.5",
        "2025-07-02 00:00:00",
    ],
    *[
        "2025/06/01",
        "2025-06-31 00:00:00",
        "2099-01-01T00:00:00",
        "2099-01-01 00:00:00.1234567",
        *BLANKS,
    ],
]

# Boundary values: business-rule cutoff dates, and offsets at or just past the rules' time thresholds.
_ANCHOR_DATES = [
    datetime(2025, month, day)
    for month, day in [(5, 1), (6, 1), (6, 10), (6, 17), (7, 1)]
]
_OFFSET_SECONDS = [
    -600,
    -0.000001,
    0,
    0,
    0.5,
    5,
    5.000001,
    10,
    60,
    70.000001,
    300,
    600,
    900,
    1500,
    2100.000001,
]


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    """Generate the initial rows for every source table."""
    rng = Random(seed)
    choice = rng.choice

    def random_local_timestamp() -> datetime:
        return choice(_ANCHOR_DATES) + timedelta(seconds=choice(_OFFSET_SECONDS))

    def random_nullable_timestamp() -> datetime | None:
        return random_local_timestamp() if rng.random() > 0.08 else None

    def random_utc_timestamp() -> datetime:
        return (random_local_timestamp() - timedelta(hours=9)).replace(tzinfo=UTC)

    def random_tag_list() -> str | None:
        tags = [choice(TAGS) or "" for _ in range(rng.randrange(5))]
        return (
            choice([",", " , ", f",{FULL_WIDTH_SPACE}", ",\n", "，"]).join(tags)
            if rng.random() > 0.05
            else None
        )

    def random_request_body(route: str) -> str | None:
        record_fields = {
            "Epc": TAGS,
            "antNo": [1, "2", None],
            "Len": [24, "24"],
            "epc": ["other"],
        }
        records = [sample_fields(record_fields) for _ in range(rng.randrange(1, 4))]
        fields = (
            {"log_id": LOG_IDS}
            if route == "handheld_sync"
            else {"hardwareKey": [*READERS, 7, False]}
        )
        if route == "gate_reads":
            malformed_records = [[], None, "none", records[0], [1], [*records, None]]
            fields |= {
                "commandCode": [*["0031", 57] * 6, "0", 0, *BLANKS],
                "tagRecNums": [1, "9", None],
            }
            fields |= {
                "tagRecords": [records] * 24 + malformed_records,
                "HardwareKey": ["G1"],
            }
        payload = json.dumps(sample_fields(fields), indent=choice([None, 1]))
        return choice(
            [payload] * 40
            + [
                payload[:-1],
                f"{payload} x",
                f"[{payload}]",
                payload.replace('"', "'"),
                "null",
                "",
                None,
            ]
        )

    def sample_fields(fields: dict[str, list]) -> dict:
        return {
            key: choice(values) for key, values in fields.items() if rng.random() > 0.05
        }

    def generate_rows(
        count: int, id_column: str | None = None, **columns
    ) -> list[dict]:
        rows = [
            {
                name: values() if callable(values) else choice(values)
                for name, values in columns.items()
            }
            for _ in range(count)
        ]
        row_ids = rng.sample(range(count * 50), count)
        return (
            [
                row | {id_column: row_id}
                for row, row_id in zip(rows, row_ids, strict=True)
            ]
            if id_column
            else rows
        )

    location_columns = {"warehouse_name": PLACE_NAMES, "listing_id": LISTINGS}
    log_types = ["receiving", "receiving", "picking", "shipping"]
    routes = ["gate_reads"] * 3 + [
        "gate_enqueue",
        "relay_confirm",
        "handheld_sync",
        "handheld_sync",
    ]
    requests = generate_rows(
        240, "request_id", route=routes, requested_at=random_utc_timestamp
    )
    for request in requests[:4]:
        request["route"] = "gate_sync"
    items = generate_rows(
        len(REGISTERED_TAGS),
        status=["registered", "receiving", "Picking", "picking", None],
        epc=["OLD", *BLANKS],
        hardware_key=READERS,
        read_timestamp=READ_TIMES,
        listing_id=LISTINGS,
        wh_name=PLACE_NAMES,
        sku_id=SKUS,
    )
    return {
        tables.TAG_ITEMS: [
            item | {"rfid_id": tag}
            for item, tag in zip(items, REGISTERED_TAGS, strict=True)
        ],
        tables.TAG_LOG: generate_rows(
            500,
            "seq",
            flow=[*FLOWS, *FLOWS[:3], "repair", ""],
            log_id=LOG_IDS,
            rfid_id=TAGS,
            source=["form", None],
            hardware_key=READERS,
            received_at=random_nullable_timestamp,
            processed=FLAGS,
            **location_columns,
        ),
        tables.LEDGER: generate_rows(
            300,
            log_id=[*LOG_IDS[:15] * 8, *BLANKS],
            rfid_id=TAGS,
            log_type=log_types,
            processed_at=[None, random_utc_timestamp()],
        ),
        tables.SKIP_LOG: generate_rows(
            200,
            log_id=LOG_IDS,
            rfid_id=TAGS,
            log_type=log_types,
            reason=["a", "b", "unspecified", None],
            received_at=random_nullable_timestamp,
            logged_at=random_utc_timestamp,
        ),
        tables.HANDHELD_STAGING: generate_rows(
            90,
            "seq",
            log_id=LOG_IDS,
            rfid_list=random_tag_list,
            processed=FLAGS[4:],
            submitted_at=random_nullable_timestamp,
            **location_columns,
        ),
        tables.PICK_STAGING: generate_rows(
            120,
            "seq",
            log_id=LOG_IDS,
            cleaning_id=JOBS,
            selected_sku=[*["END"] * 6, "end", "END ", *SKUS],
            scanned_rfid_list_str=random_tag_list,
            is_formatted=FLAGS,
            is_processing=FLAGS,
            submitted_at=random_nullable_timestamp,
        ),
        tables.CLEANING_TOURS: generate_rows(
            45,
            "seq",
            cleaning_id=[*JOBS, "idle"],
            listing_id=LISTINGS,
            room_name_common_area_name=PLACE_NAMES,
        ),
        tables.API_REQUESTS: [
            request | {"body": random_request_body(request["route"])}
            for request in requests
        ],
        tables.GATE_STAGING: generate_rows(
            500,
            "row_no",
            read_id=[*LOG_IDS, *[f"read{number}" for number in range(150)]],
            read_timestamp=random_nullable_timestamp,
            hardware_key=READERS,
            epc=TAGS,
            command_code=["0031", None],
            tag_rec_nums=["1", ""],
            ant_no=["1", " 2"],
            epc_len=["24"],
            is_sync=TEXT_FLAGS,
            processed=TEXT_FLAGS,
        ),
        tables.GATE_READERS: [
            {
                "hardware_key": key,
                "listing_id": choice(LISTINGS),
                "warehouse_name": choice(PLACE_NAMES),
            }
            for key in ["G1", "G2", "G3", "7", "silent", ""]
        ],
        STOCK_FORM: generate_rows(
            150,
            "row_no",
            transaction_id=["T1", "T2", None],
            entry_date=ENTRY_DATES,
            user_name=['night, "relief"', " early\\late ", "two\nlines", *BLANKS],
            warehouse_id=STOCKROOMS,
            warehouse_name=PLACE_NAMES,
            category=[*(INBOUND + OUTBOUND) * 2, f"{INBOUND[0]} ", *BLANKS],
            done=[*BLANKS, DONE_MARK, f" {DONE_MARK}{FULL_WIDTH_SPACE}", DONE_MARK[0]],
            **dict.fromkeys(SKU_COLUMNS, QUANTITIES),
        ),
        tables.STOCK_BALANCES: generate_rows(
            60,
            "row_no",
            warehouse_id=STOCKROOMS,
            warehouse_name=PLACE_NAMES,
            sku_id=SKUS,
            sku_name=SKU_COLUMNS,
            quantity=QUANTITIES,
            updated_on=[
                "2025-06-01",
                "2025-6-1",
                "2025-06-31",
                "2025-06-01 ",
                "6/1",
                *BLANKS,
            ],
        ),
        tables.ROOM_KITS: generate_rows(
            60,
            "row_no",
            listing_id=LISTINGS,
            sku_id=SKUS,
            quantity=[1, 1, 2, 0, -1, None],
        ),
    }
