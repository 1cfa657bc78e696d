"""Small edge-case extracts covering ties, nulls, boundary values and malformed text.

All names, addresses, card numbers and corrupted messages are synthetic test data.
"""

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import parse_timestamp, make_invoice_line, payload, make_raw_line
from tillworks.schemas import HEADER
from tillworks.sources.extracts import SCHEMAS, extract_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_TEXTS = (
    *("mug", " mug ", " ", "tab\t", "#first", "NULL", "x" * 5000),
    *("lamp, red", 'say "hi"', '"', '""', "back\\slash", "ends\\", '\\"', "'single'"),
    *("two\nlines", "cr\r\nlf", "lone\rreturn", "\n", "nul\x00inside"),
    *("café", "café", "見本", "\U0001f600", "～", "﻿marked"),
)
_QUANTITIES = (
    *("1", "-2", "+4", "007", "0", "2147483647", "-2147483648", "2147483648"),
    *("9223372036854775808", "6.0", " 6", "6\n", "six", "١٢", "1e2", "", None),
)
_PRICES = (
    *("2.5", "0", "-0.5", ".75", "1.2e1", " 3 ", "3.", "+3"),
    *("1e400", "NaN", "Infinity", "3,75", "1d", "0x10", "\t3", ".", "", None),
)
_TIMES = (
    *(
        "2025-11-24 23:59:59",
        "2025-11-25 00:00:00",
        "2025-10-02 08:00:00",
        "2025-03-09 02:30:00",
    ),
    *(
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "2025-02-30 10:00:00",
        "2025-11-25 24:00:00",
    ),
    *(
        "2025-11-25 10:00:60",
        "2025-11-25",
        "2025-11-25T10:00:00",
        " 2025-11-25 10:00:00",
    ),
    *("2025-1-5 1:00:00", "2025-11-25 10:00:00.5", "pending", "", None),
)
_CUSTOMERS = (
    *map(str, range(1, 41)),
    "7.0",
    "007",
    "",
    " 7",
    "a.0",
    "\U0001f600",
    "～",
)
_COUNTRIES = ("Norland", "Norland", "norland", "Sudia", "Île", "unknown", "", None)
_PRODUCTS = (*(f"P{number}" for number in range(14)), "p1", "", "unknown", None)

_LATEST_SALE = parse_timestamp("2025-11-23 12:00:00")
_CUTOFF = _LATEST_SALE - timedelta(days=180)
_ONE_MICROSECOND = timedelta(microseconds=1)


def _make_transactions(rng: Random) -> list[dict]:
    boundaries = (_CUTOFF, _CUTOFF + timedelta(days=30), _CUTOFF + timedelta(days=90))
    timestamps = [
        *(
            boundary + offset * _ONE_MICROSECOND
            for boundary in (*boundaries, parse_timestamp("2025-02-01"))
            for offset in (-1, 0, 1)
        ),
        *(
            parse_timestamp("2024-12-31 23:59:59"),
            parse_timestamp("2025-03-09 02:30"),
            parse_timestamp("2025-11-02 01:30"),
            None,
        ),
        *(
            parse_timestamp("2024-10-01") + timedelta(days=rng.randrange(400))
            for _ in range(25)
        ),
    ]
    lines = []
    for _ in range(420):
        sold_at = rng.choice(timestamps)
        sale_day = datetime.combine(sold_at or _CUTOFF, datetime.min.time())
        lines.append(
            make_invoice_line(
                invoice_id=rng.choice(("", "R9", *map(str, range(5, 30)))),
                product_id=rng.choice(_PRODUCTS),
                description=rng.choice((*EDGE_CASE_TEXTS, "", None)),
                quantity=rng.choice((1, 1, 3, 12, 0, -1, -3, None)),
                invoice_date=sold_at,
                price=rng.choice((0.1, 2.5, 0.0, -4.0, 0.001, 19.99, None)),
                customer_id=rng.choice(("7", None, *rng.choices(_CUSTOMERS, k=2))),
                country=rng.choice(_COUNTRIES),
                ingested_at=sale_day
                + timedelta(hours=30)
                + rng.choice((-1, 0, 0, 1)) * _ONE_MICROSECOND,
            )
        )
    before_cutoff = parse_timestamp("2025-01-10 09:00:00")
    return [
        *lines,
        *lines[:15],
        *(
            line | {"ingested_at": parse_timestamp("2025-11-24 04:00:00")}
            for line in lines[10:30]
        ),
        make_invoice_line(invoice_date=_LATEST_SALE),
        make_invoice_line(customer_id=None),
        make_invoice_line(
            customer_id="no dates", invoice_date=None, product_id="undated"
        ),
        make_invoice_line(
            customer_id="no prices",
            invoice_date=before_cutoff,
            price=None,
            product_id="unpriced",
        ),
        *(
            make_invoice_line(
                customer_id="even", invoice_date=before_cutoff, quantity=q, price=0.1
            )
            for q in (1, 2, -3)
        ),
        *(
            make_invoice_line(
                customer_id="huge", invoice_date=before_cutoff, quantity=q
            )
            for q in (2**31 - 1,) * 2
        ),
        make_invoice_line(
            customer_id="huge", invoice_date=before_cutoff, quantity=-(2**31), price=1.0
        ),
    ]


def _make_landing_rows(rng: Random) -> list[dict]:
    def make_random_row() -> dict:
        return make_raw_line(
            invoice=rng.choice(("1001", "1002", "01002", " ", "#1", "", None)),
            stockcode=rng.choice(_PRODUCTS),
            description=rng.choice(EDGE_CASE_TEXTS),
            quantity=rng.choice(_QUANTITIES),
            invoicedate=rng.choice(_TIMES),
            price=rng.choice(_PRICES),
            customer_id=rng.choice((*_CUSTOMERS, None)),
            country=rng.choice((*EDGE_CASE_TEXTS, "", None)),
        )

    random_rows = [make_random_row() for _ in range(240)]
    rows_by_day = {
        25: [
            make_raw_line(),
            make_raw_line(),
            make_raw_line(quantity="+2"),
            make_raw_line(customer_id=None),
            make_raw_line(invoice="1003"),
        ],
        26: [
            *random_rows[:150],
            *random_rows[:10],
            make_raw_line(),
            dict.fromkeys(make_raw_line()),
            dict.fromkeys(make_raw_line(), ""),
        ],
        27: [*random_rows[140:], *random_rows[140:145]],
        28: [
            make_raw_line(invoice="1004", customer_id=None if n < 3 else "8")
            for n in range(10)
        ],
        29: [
            make_raw_line(invoice="1005", price=None, invoicedate="2025-11-28 09:00:00")
        ],
    }
    return [
        row | {"ds": date(2025, 11, day)}
        for day, rows in rows_by_day.items()
        for row in rows
    ]


def _make_export_lines() -> list[dict]:
    header = ",".join(HEADER)
    valid_line = ",".join(make_raw_line().values())
    lines_by_file = {
        1: [
            *(
                header,
                valid_line,
                valid_line,
                header,
                "",
                "   ",
                "\t",
                ",",
                ",,,,,,,",
                "1002,P1",
            ),
            valid_line + ",extra",
            '1003,P1,"lamp, ""red""",+4,2025-11-24 10:00:00, 3 ,7.0,"open, quote',
            '1004,P1,"ends\\",6.0,2025-11-24 10:00:00,1e1,"",a"b',
            '#1005,P1, "padded",2,2025-02-30 10:00:00,1.5,7,Norland',
            "1006,P1,見本,-2,,NaN,,",
            '1007,P1,"""",2,,,,',
            '1007,stray\rreturn,"in\rquotes",2,,,,last\r',
        ],
        2: [header],
        4: [
            "PRICE,Invoice,invoice,a.b `c`,,Customer ID ",
            "2,18,other,TRUE,x,7",
            ".5,19,,false,,",
        ],
        7: [
            'Quantity,Invoice,"with, comma",empty',
            "9223372036854775808,1010,1,",
            "3,1011,true,",
        ],
        9: ["Invoice,only here", " "],
        11: [header.upper(), valid_line],
    }
    return [
        {"file_id": file_id, "line_no": 3 * index + file_id, "raw_line": line}
        for file_id, lines in lines_by_file.items()
        for index, line in enumerate(lines)
    ]


def _make_live_orders(rng: Random) -> list[dict]:
    start = parse_timestamp("2025-11-24 23:00:00")
    malformed = (
        None,
        "",
        " ",
        "{}",
        "null",
        "7",
        '"text"',
        f"[{payload()}]",
        payload()[:-1],
    )
    messages = [(start, text) for text in (*malformed, payload() + " x", payload() * 2)]
    messages += [(start, payload(invoicedate=text)) for text in _TIMES]
    messages += [(start, payload()), (start, payload().replace("Invoice", "invoice"))]
    messages.append(
        (start, json.dumps(json.loads(payload()) | {"x": {"Price": 1}}, indent=1))
    )
    for minute in range(200):
        arrived_at = start + timedelta(minutes=minute - minute % 2)
        sold_at = arrived_at - timedelta(
            seconds=rng.choice((-5, 0, 119, 120, 600, 601, 90_000))
        )
        text = payload(
            invoice=rng.choice(("1001", 1001, "1003", "2001", "12", "", None)),
            stockcode=rng.choice(_PRODUCTS),
            description=rng.choice((*EDGE_CASE_TEXTS, True, '"Invoice": 5,')),
            quantity=rng.choice((1, 2, -3, 2.0, "6", "", 2**31, True, [1], None)),
            invoicedate=str(sold_at),
            price=rng.choice((2.5, 3, 0, -0.5, "2.5", {"a": 1}, None)),
            customer_id=rng.choice(
                (7.0, "7", 7, "7.0", "7.00", 12345678.0, "a.0", None)
            ),
        )
        messages += [(arrived_at, text)] * rng.choice((1, 1, 2))
    message_ids = rng.sample(range(10_000), len(messages))
    return [
        {"message_id": message_id, "arrived_at": arrived_at, "payload": text}
        for message_id, (arrived_at, text) in zip(message_ids, messages)
    ]


def _make_account(rng: Random, customer_id: str | None) -> dict:
    number = rng.randrange(30)
    return {
        "customer_id": customer_id,
        "full_name": rng.choice(("Ada Example", "", None)),
        "email": rng.choice(
            (f"p{number}@box.example", f" P{number}@Box.Example", " ", "", None)
        ),
        "phone": rng.choice(
            (f"(555) 01-{number % 7}", f"55501{number % 9}", "n/a", "", None)
        ),
        "billing_address": rng.choice(("1 Sample Row\nTestville", None)),
        "card_number": rng.choice(
            ("0000 1111 2222 3333", "12-345", "1234", "none", "", None)
        ),
        "country": rng.choice(_COUNTRIES),
        "updated_at": rng.choice(
            (
                None,
                parse_timestamp("1970-01-01"),
                parse_timestamp("1969-06-01"),
                parse_timestamp("2025-06-01") + number * _ONE_MICROSECOND,
            )
            + tuple(parse_timestamp(f"2025-{month:02}-01") for month in range(3, 9))
        ),
    }


def _make_account_updates(rng: Random) -> list[dict]:
    updates = [
        _make_account(
            rng, rng.choice(("7", "new", None, *rng.choices(_CUSTOMERS, k=3)))
        )
        | {"update_id": update_id, "ds": date(2025, rng.choice((7, 8, 9)), 1)}
        for update_id in rng.sample(range(-20, 500), 160)
    ]
    return updates + updates[:12]


def _make_scores(
    rng: Random, customer_ids: Sequence[str], timestamps: Sequence
) -> list[dict]:
    return [
        {
            "customer_id": customer_id,
            "churn_probability": rng.choice(
                (0.0, 0.1, 0.3, 0.7, 0.7, 0.99, 1.0, 1.5, None)
            ),
            "churn_label": rng.choice((0, 1, 1, 2, None)),
            "recency_days": rng.choice((0, 40, None)),
            "frequency": rng.choice((1, 3, None)),
            "monetary": rng.choice((-2.5, 80.0, None)),
            "scored_at": rng.choice(timestamps),
        }
        for customer_id in customer_ids
    ]


def _make_requests() -> list[dict]:
    values = (10, 10.0, "10", -3, 10.5, 2**31, "many", [1], True, None)
    bodies = [None, "", "[]", '{"recency_days": 1, "frequency": 1']
    for value in values:
        valid_body = {"recency_days": 10, "frequency": 5, "monetary": 150.0}
        bodies += [json.dumps(valid_body | {name: value}) for name in valid_body]
    start = parse_timestamp("2025-03-09 01:30:00")
    return [
        {
            "request_id": request_id,
            "received_at": start + timedelta(minutes=8 * request_id),
            "body": body,
        }
        for request_id, body in enumerate(bodies)
    ]


def make_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Return edge-case rows for every extract, keyed by table name."""
    rng = Random(seed)
    batch_scores = [
        score
        for day in (3, 10)
        for score in _make_scores(
            rng,
            rng.sample(_CUSTOMERS, 30),
            [datetime(2025, 11, day) + _ONE_MICROSECOND],
        )
    ]
    crm_timestamps = (
        None,
        parse_timestamp("2025-10-01"),
        parse_timestamp("2025-12-06 12:00:00"),
        parse_timestamp("2025-12-07"),
    )
    return {
        "retail_transactions": _make_transactions(rng),
        "landing_rows": _make_landing_rows(rng),
        "export_lines": _make_export_lines(),
        "live_orders": _make_live_orders(rng),
        "crm_customers": [
            _make_account(rng, customer_id)
            for customer_id in ("closed", *_CUSTOMERS[4:])
        ],
        "customer_updates": _make_account_updates(rng),
        "crm_scores": _make_scores(rng, ("closed", *_CUSTOMERS[8:]), crm_timestamps),
        "score_batches": batch_scores + batch_scores[25:35],
        "predict_requests": _make_requests(),
        "product_catalog": [
            {
                "product_id": product_id,
                "category": rng.choice(("tea", "toys", "unknown", "", None)),
            }
            for product_id in ("never sold", *_PRODUCTS[2:14])
        ],
    }


def write_extracts(output_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write each extract to Parquet in shuffled row order. Omitted tables are written empty."""
    for table, schema in SCHEMAS.items():
        columns = map(str.split, schema.split(", "))
        arrow_schema = pa.schema(
            [(name, _ARROW_TYPES[dtype]) for name, dtype in columns]
        )
        records = rows_by_table.get(table, [])
        shuffled_table = pa.Table.from_pylist(
            Random(0).sample(records, len(records)), arrow_schema
        )
        pq.write_table(shuffled_table, extract_path(str(output_dir), table))
    return str(output_dir)
