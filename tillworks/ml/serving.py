"""Validate and score batch or streaming prediction requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from tillworks.functions.columns import with_column_no_pushdown
from tillworks.functions.json_text import extract_verbatim_fields, with_parsed_json
from tillworks.functions.text import decimal_number, parse_exact_integer, non_empty
from tillworks.ml.model import ChurnModel
from tillworks.operators.features import RFM

RESPONSE_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, valid boolean, recency_days int, "
    "frequency int, monetary double, churn_probability double, churn_label int, error string"
)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Replace each JSON `body` with a `valid` flag and either its RFM features or an `error`."""
    body, values = col("parsed"), col("values")
    parsed = with_parsed_json(
        requests, "parsed", col("body"), dict.fromkeys(RFM, "string")
    )
    integer_fields = extract_verbatim_fields(
        body, col("body"), ["recency_days", "frequency"]
    )
    raw_values = struct(*(text.alias(name) for name, text in integer_fields.items()))
    typed_values = struct(
        *(
            parse_exact_integer(col("spelled")[name]).alias(name)
            for name in integer_fields
        ),
        decimal_number(body["monetary"]).alias("monetary"),
    )
    expected_types = {
        "recency_days": "a 32-bit integer",
        "frequency": "a 32-bit integer",
        "monetary": "a finite number",
    }
    field_errors = (
        when(body[name].isNull(), f"{name} is required").when(
            values[name].isNull(), f"{name} must be {expected_type}"
        )
        for name, expected_type in expected_types.items()
    )
    error = when(body.isNull(), "the body must be one JSON object").otherwise(
        non_empty(concat_ws("; ", *field_errors))
    )
    is_valid = col("error").isNull()
    return (
        with_column_no_pushdown(
            with_column_no_pushdown(parsed, "spelled", raw_values),
            "values",
            typed_values,
        )
        .withColumn("error", error)
        .withColumns(
            {"valid": is_valid, **{name: when(is_valid, values[name]) for name in RFM}}
        )
        .drop("body", "parsed", "spelled", "values")
    )


def score_requests(model: ChurnModel, requests: DataFrame) -> DataFrame:
    """Return one response per request, with either the churn probability and label or an error."""
    prediction_cols = ("churn_probability", "churn_label")
    return model.score(validate_requests(requests)).select(
        "request_id",
        "received_at",
        "valid",
        *RFM,
        *(when(col("valid"), col(name)).alias(name) for name in prediction_cols),
        "error",
    )
