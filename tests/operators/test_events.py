"""Tests for decoding order events. The malformed payloads are synthetic."""

from tests.builders import parse_timestamp, make_df, payload
from tillworks.operators.events import decode_orders
from tillworks.schemas import LINE_COLUMNS, MESSAGE_SCHEMA


def decode(spark, *payloads):
    records = (
        {"message_id": message_id, "payload": text}
        for message_id, text in enumerate(payloads)
    )
    return sorted(decode_orders(make_df(spark, MESSAGE_SCHEMA, records)).collect())


def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark):
    literals = [
        "100234.0",
        "12345678.0",
        "1.50",
        "1e3",
        "1e999",
        "-0",
        "123456789012345678901",
    ]
    events = decode(
        spark, *(f'{{"Customer ID" : {n} ,"Invoice":{n}}}' for n in literals)
    )
    assert [event.invoice_id for event in events] == literals
    assert [event.customer_id for event in events] == literals


def test_json_inside_string_value_is_preserved(spark):
    description = '{"Invoice": 5, "Country": 6}'
    (event,) = decode(spark, payload(description=description))
    assert (event.invoice_id, event.description) == ("1001", description)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    quantities = (2.0, "6", 2**31, [1], {"Price": 1})
    for event in decode(spark, *(payload(quantity=value) for value in quantities)):
        assert (event.quantity, event.revenue, event.price) == (None, None, 5.0)
        assert (event.invoice_date, event.country) == (
            parse_timestamp("2025-11-24 10:00:00"),
            "Norland",
        )


def test_price_must_be_a_finite_json_number(spark):
    events = decode(
        spark, payload(price="2.5"), payload(price="NaN"), '{"Price": 1e999}'
    )
    assert [event.price for event in events] == [None] * 3


def test_malformed_payloads_are_kept_with_null_fields(spark):
    valid = payload()
    malformed = [
        None,
        "",
        valid[:-1],
        valid + "x",
        valid * 2,
        f"[{valid}]",
        f"{valid},{valid}",
    ]
    malformed += [valid + "]", valid.replace('"', "'")]
    malformed += [
        f'{valid},{{"_end_of_message":{sentinel}}}] junk'
        for sentinel in ("true", 0, 42)
    ]
    events = decode(spark, *malformed)
    assert len(events) == len(malformed)
    assert {event[name] for event in events for name in LINE_COLUMNS} == {None}


def test_nested_and_duplicate_keys_do_not_affect_other_fields(spark):
    (event,) = decode(
        spark, '{"x": {"Invoice": 1.0}, "x": 2, "Invoice": 2.50, "Quantity": 3}'
    )
    assert (event.invoice_id, event.quantity) == ("2.50", 3)


def test_raw_values_are_preserved_with_escaped_nested_and_similar_keys(spark):
    expected_ids = {
        r'{"Invoice":12345678.0}': "12345678.0",
        '{"m":{"Invoice":1.5},"Invoice":1.50}': "1.50",
        '{"Invoice":1.50,"m":[{"Invoice":1.5}]}': "1.50",
        r'{"Invoice":1.50,"x\"Invoice":1.5}': "1.50",
        '{"Invoice":1.0,"Invoice":2.50}': "2.50",
        '{"Invoice":1.0,"Invoice":"2.50"}': "2.50",
        ' {"Invoice":"[1, 2.50]"}': "[1, 2.50]",
    }
    nested_values = [
        "[1, 2.50]",
        '{ "a" : [ "]}\\"\\u00e9" ,\n1E2, {} ] }',
        f"[{'0.10, ' * 9000}1]",
    ]
    expected_ids |= {
        f'{{"a":-1,"Invoice" : {value} ,"b":[]}}': value for value in nested_values
    }
    assert [event.invoice_id for event in decode(spark, *expected_ids)] == list(
        expected_ids.values()
    )
    (event,) = decode(
        spark, r'{"Customer ID":12345678.0,"Description":[1, 2.50],"Price":2}'
    )
    assert (event.customer_id, event.description, event.price) == (
        "12345678.0",
        "[1, 2.50]",
        2.0,
    )
