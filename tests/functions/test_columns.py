"""Table-driven tests for column expressions."""

from datetime import date
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, expr, struct

from tests.builders import parse_timestamp
from tillworks.functions import masks, text, times
from tillworks.functions.measures import settled
from tillworks.sources.frames import create_local_dataframe

# Local times in the session time zone's DST gap (nonexistent) and overlap (ambiguous).
SKIPPED = parse_timestamp("2025-03-09 02:30:00.000001")
REPEATED = parse_timestamp("2025-11-02 01:30:00")

TEXT_CASES = {
    text.whole_number: {
        **{"+4": 4, "007": 7, "-2147483648": -(2**31)},
        **dict.fromkeys(["2147483648", "6.0", " 6", "6\n", "1e2", "١٢", "-", ""]),
    },
    text.decimal_number: {
        **{"3": 3.0, ".75": 0.75, "3.": 3.0, " 1.2e1 ": 12.0, "-1E-2": -0.01},
        **dict.fromkeys(
            ["NaN", "Infinity", "1e400", "3,75", "1d", "0x10", "\t3", ".", ""]
        ),
    },
    text.wall_time: {
        "2024-02-29 23:59:59": parse_timestamp("2024-02-29 23:59:59"),
        "2025-03-09 02:30:00": parse_timestamp("2025-03-09 02:30:00"),
        **dict.fromkeys(
            ["2025-02-29 10:00:00", "2025-01-05 24:00:00", "0000-01-01 00:00:00"]
        ),
        **dict.fromkeys(["2025-01-05", "2025-1-5 1:00:00", "2025-01-05T10:00:00"]),
    },
    text.csv_fields: {
        "": [""],
        "a,,b,": ["a", "", "b", ""],
        '"a,b","c ""d""",""': ["a,b", 'c "d"', ""],
        'a"b, "c","d\\",e': ['a"b', ' "c"', "d\\", "e"],
        'a,"open, quote': ["a", "open, quote"],
        '"' + 'x""' * 20_000 + '",y': ['x"' * 20_000, "y"],
    },
    text.canonical_customer_id: {
        "007.0": "007",
        "7": "7",
        "7.00": "7.00",
        "a7.0": "a7.0",
    },
}
# The email address and card numbers are synthetic test data.
MASK_CASES = {
    masks.hash_email: {
        " Ada@Mail.Example": sha256(b"ada@mail.example").hexdigest(),
        " ": None,
    },
    masks.last_four_digits: {
        "0000 1111 2222 3-456": "****3456",
        "1234": "****",
        "none": "****",
    },
    masks.redact: {"": "REDACTED"},
}


def evaluate_column_function(spark, function, values, data_type: str) -> dict:
    input_df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return dict(input_df.select("value", function(col("value"))).collect())


@pytest.mark.parametrize("function", TEXT_CASES)
def test_text_function(spark, function):
    expected = TEXT_CASES[function] | {None: None}
    assert evaluate_column_function(spark, function, expected, "string") == expected


@pytest.mark.parametrize("mask", MASK_CASES)
def test_mask(spark, mask):
    expected = MASK_CASES[mask] | {None: None}
    assert (
        evaluate_column_function(
            spark, lambda _: expr(mask("value")), expected, "string"
        )
        == expected
    )


def test_offsetting_amounts_net_to_exactly_zero(spark):
    expected = {0.1 + 0.2 - 0.3: 0.0, -1e-5: -1e-5, None: None}
    assert evaluate_column_function(spark, settled, expected, "double") == expected


def test_time_arithmetic_ignores_daylight_saving(spark):
    def apply_time_functions(timestamp):
        return struct(
            times.truncate_to_hour(timestamp),
            times.truncate_to_month(timestamp),
            times.seconds_between(
                times.add_days(timestamp, -1), times.add_days(timestamp, 1)
            ),
            times.from_instant(times.to_instant(timestamp)),
        )

    assert evaluate_column_function(
        spark, apply_time_functions, [SKIPPED, REPEATED], "timestamp_ntz"
    ) == {
        SKIPPED: (
            parse_timestamp("2025-03-09 02:00"),
            date(2025, 3, 1),
            48 * 3600,
            SKIPPED,
        ),
        REPEATED: (
            parse_timestamp("2025-11-02 01:00"),
            date(2025, 11, 1),
            48 * 3600,
            REPEATED,
        ),
    }


def test_date_and_timestamp_literals_preserve_values(spark):
    min_date = times.date_literal(date.min)
    literals_df = spark.range(1).select(
        times.timestamp_literal(SKIPPED),
        times.timestamp_literal(None),
        min_date,
        times.is_in_dates(min_date, [date.max, date.min]),
        times.is_in_dates(min_date, []),
    )
    assert literals_df.first() == (SKIPPED, None, date.min, True, False)
