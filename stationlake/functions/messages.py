"""Message codec of the keyed topic, as JVM-side column expressions.

A message is keyed by the UTF-8 station id; its value is a JSON object with
the fields ``date``, ``degrees`` and ``station_id`` in that order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field order of the JSON report.
REPORT_FIELDS = ("date", "degrees", "station_id")

# Decode outcomes, in the order they are tested.
DECODE_STATUSES = ("null_value", "bad_json", "missing_field", "bad_type", "ok")

NAMED_NUMBERS = ("NaN", "Infinity", "-Infinity")

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def message_key(station: Column | str = "station_id") -> Column:
    """UTF-8 bytes of the station id exactly as given; null stays null."""
    s = F.col(station) if isinstance(station, str) else station
    return F.encode(s, "UTF-8")


def message_value(
    date: str = "date", degrees: str = "degrees", station: str = "station_id"
) -> Column:
    """UTF-8 bytes of the JSON report; null fields are written as JSON null."""
    report = F.struct(F.col(date).alias("date"), F.col(degrees).alias("degrees"), F.col(station).alias("station_id"))
    return F.encode(F.to_json(report, {"ignoreNullFields": "false"}), "UTF-8")


def _is_number(type_name: Column) -> Column:
    return type_name.isin(*_NUMBER_TYPES) | type_name.startswith("DECIMAL")


def _is_text_or_null(type_name: Column) -> Column:
    return type_name.isin("STRING", "VOID")


def parse_value(value: Column | str = "value") -> Column:
    """The report's fields parsed once as variants; null unless the value is a JSON object.

    A variant keeps the field's JSON type, is null only where the field is absent, and takes the bare token
    NaN as a number. Other fields are skipped, whatever they hold. The parser ignores text after a complete value,
    so the value is read as the first of two array elements: anything after
    the object then breaks the array or changes its length.
    """
    v = F.col(value) if isinstance(value, str) else value
    fields = ",".join(f"{name}:variant" for name in REPORT_FIELDS)
    pair = F.concat(F.lit("["), v.cast("string"), F.lit(",{}]"))
    parsed = F.from_json(pair, f"array<struct<{fields}>>", {"allowSingleQuotes": "false"})
    return F.when(F.size(parsed) == 2, F.get(parsed, F.lit(0)))


def decode_columns(
    value: Column | str = "value", parsed: Column | str = "_parsed", named_numbers: bool = False
) -> dict[str, Column]:
    """Columns ``station_id``, ``date``, ``degrees`` and ``status`` of a decoded value.

    ``parsed`` is the column holding ``parse_value(value)``. Select it in an
    earlier projection so the JSON is parsed once per message: the
    expressions below refer to it many times. Fields are only filled for
    messages whose status is 'ok'. With ``named_numbers`` the texts NaN, Infinity
    and -Infinity, which JSON has no numbers for, count as numbers.
    """
    v = F.col(value) if isinstance(value, str) else value
    m = F.col(parsed) if isinstance(parsed, str) else parsed
    fields = {name: m[name] for name in REPORT_FIELDS}
    types = {name: F.schema_of_variant(field) for name, field in fields.items()}
    number = _is_number(types["degrees"])
    if named_numbers:
        number |= (types["degrees"] == "STRING") & F.try_variant_get(fields["degrees"], "$", "string").isin(*NAMED_NUMBERS)
    present = [field.isNotNull() for field in fields.values()]
    status = (
        F.when(v.isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(v.cast("string")) | m.isNull(), F.lit("bad_json"))
        .when(~(present[0] & present[1] & present[2]), F.lit("missing_field"))
        .when(
            ~(
                _is_text_or_null(types["date"])
                & _is_text_or_null(types["station_id"])
                & (number | (types["degrees"] == F.lit("VOID")))
            ),
            F.lit("bad_type"),
        )
        .otherwise(F.lit("ok"))
    )
    ok = status == F.lit("ok")
    return {
        "station_id": F.when(ok, F.try_variant_get(fields["station_id"], "$", "string")),
        "date": F.when(ok, F.try_variant_get(fields["date"], "$", "string")),
        "degrees": F.when(ok, F.try_variant_get(fields["degrees"], "$", "double")),
        "status": status,
    }
