"""Strict decoding of the JSON position payload with built-in Spark expressions.

A payload is valid when it is exactly one JSON object (white space around it is
allowed, anything after it is not). ``id`` and ``timestamp`` must be integers,
``latitude`` and ``longitude`` finite numbers; each may also be a JSON string
holding such a number. Missing or null fields read as 0 and other fields are
ignored.

The trick that keeps this a single JVM-side parse: the text is followed by a
second object that holds the text's hash, both are wrapped as one array and read
as structs whose fields are all strings. Content after the object then becomes a
syntax error, another element, or an early end that hides the hash. Spark hands each field over as its raw JSON text, and typed checks are plain
``try_cast`` calls, with numbers held to their decimal form. Single quotes and NaN literals are switched off so that the
parser rejects them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD_ARRAY_SCHEMA = (
    "array<struct<id:string,timestamp:string,latitude:string,longitude:string>>"
)

PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
}

_MAX_DOUBLE = 1.7976931348623157e308
_DECIMAL = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"
_JSON_BLANKS = " \t\n\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(value: Column | str) -> Column:
    """Array of raw field texts; null on broken syntax; a single object is followed by the hash of its text."""
    v = _col(value)
    text = F.concat(F.lit("["), v, F.lit(',{"id":"'), _seal(v), F.lit('"}]'))
    return F.from_json(text, PAYLOAD_ARRAY_SCHEMA, PARSE_OPTIONS)


def _seal(value: Column) -> Column:
    return F.xxhash64(value).cast("string")


def _integer(text: Column) -> Column:
    return text.try_cast("long")


def _real(text: Column) -> Column:
    return text.try_cast("double")


def _integer_ok(text: Column) -> Column:
    return text.isNull() | _integer(text).isNotNull()


def _real_ok(text: Column) -> Column:
    # NaN sorts above every number in Spark, so one bound test rejects NaN and both infinities.
    # Casts also take literals such as 45.1d or 0x1p3, which are no decimal numbers.
    return text.isNull() | ((F.abs(_real(text)) <= F.lit(_MAX_DOUBLE)) & text.rlike(_DECIMAL))


def payload_columns(value: Column | str, parsed: Column | str) -> dict[str, Column]:
    """Typed payload columns from the raw ``value`` and its ``parse_payload`` result.

    Returns expressions for ``valid``, ``id``, ``ts_ms``, ``latitude`` and
    ``longitude``; the typed fields are null when ``valid`` is false.
    """
    v = _col(value)
    arr = _col(parsed)
    obj = F.get(arr, 0)
    id_t, ts_t = obj["id"], obj["timestamp"]
    lat_t, lon_t = obj["latitude"], obj["longitude"]
    ends_with_object = F.endswith(F.rtrim(v, F.lit(_JSON_BLANKS)), F.lit("}"))
    valid = (
        v.isNotNull()
        & (F.size(arr) == 2)
        & (F.get(arr, 1)["id"] == _seal(v))
        & obj.isNotNull()
        & ends_with_object
        & _integer_ok(id_t)
        & _integer_ok(ts_t)
        & _real_ok(lat_t)
        & _real_ok(lon_t)
    )
    valid = F.coalesce(valid, F.lit(False))

    def typed(expr: Column, zero) -> Column:
        return F.when(valid, F.coalesce(expr, F.lit(zero)))

    return {
        "valid": valid,
        "id": typed(_integer(id_t), 0).cast("long"),
        "ts_ms": typed(_integer(ts_t), 0).cast("long"),
        "latitude": typed(_real(lat_t), 0.0).cast("double"),
        "longitude": typed(_real(lon_t), 0.0).cast("double"),
    }


def latitude_or_zero(valid: Column | str, latitude: Column | str) -> Column:
    """Latitude as the counting operators read it: 0.0 for an unusable payload."""
    return F.when(_col(valid), F.coalesce(_col(latitude), F.lit(0.0))).otherwise(F.lit(0.0))
