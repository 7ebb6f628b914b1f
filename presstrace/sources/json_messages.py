"""Parse JSON messages that each contain one reading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstrace.functions.evaluation import evaluate_once
from presstrace.schema import RAW_READING_SCHEMA

_ENVELOPE_SCHEMA = (
    f"reading struct<{RAW_READING_SCHEMA}>, complete boolean, flawed string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


def parse_messages(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Parse each payload into raw reading columns, setting ``problem`` to ``malformed`` if it is not a JSON object.

    Missing fields and non-numeric values in numeric fields become null and do not make the payload malformed.
    """
    # The parser stops after the first object and ignores trailing text. Wrapping the payload in an envelope exposes
    # such text, because it prevents the envelope's last field from being parsed.
    envelope = F.concat(
        F.lit('{"reading":'), F.col(payload_col), F.lit(',"complete":true}')
    )
    parsed_df = messages.withColumn(
        "_json",
        evaluate_once(F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)),
    )
    # A corrupt record has either a type mismatch or a syntax error. Re-parse only these payloads to tell which.
    has_valid_syntax = (
        F.isnull("_json.flawed") | F.json_object_keys(payload_col).isNotNull()
    )
    # Trailing text could also complete the envelope with its own fields. Inside an array, these are syntax errors.
    is_single_value = F.json_array_length(
        F.concat(F.lit("["), F.col(payload_col), F.lit("]"))
    ).eqNullSafe(1)
    is_object = (
        F.isnotnull("_json.reading")
        & F.isnotnull("_json.complete")
        & has_valid_syntax
        & is_single_value
    )
    checked_df = parsed_df.withColumns(
        {"problem": F.when(~is_object, "malformed"), "_reading": F.col("_json.reading")}
    )
    return checked_df.select(*messages.columns, "problem", "_reading.*")
