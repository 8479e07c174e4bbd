"""Column expressions that check and type one JSON log record.

A record is parsed once per line into a ``map<string, variant>`` (column
:data:`PARSED`).  Everything else -- the rule a line breaks, the typed
fields, the coordinate default and the event time -- is a cheap lookup on
that map, so the whole check runs inside whole-stage code generation with no
Python in the loop.

Rules, in the order they are checked (the first failing one is reported):

``object``  not exactly one JSON object: blank, truncated, not JSON, an array,
            ``NaN``, or any text after the object.
``keys``    the set of key names (case-sensitive) is not exactly the 12 keys.
``type``    a text field is neither string nor null; the consent flag neither
            boolean nor null; status or epoch stamp neither integer nor null;
            a coordinate neither number, ``""``, ``false`` nor null.
``size``    ``file_size_bytes`` is null or not an integer.
``time``    ``event_datetime`` is not ``YYYY-MM-DDTHH:MM:SS.f`` with 1 to 6
            fraction digits and an offset (``Z``, ``+HH:MM`` or ``+HHMM``)
            naming a real instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.schema import RECORD_KEYS

# Name of the parsed-record column added by ``operators.parse.with_parsed``.
PARSED = "_rec"

_SORTED_KEYS = "array(" + ", ".join(f"'{k}'" for k in sorted(RECORD_KEYS)) + ")"

_TEXT_KEYS = ("ip", "id", "user_agent", "age_bracket", "http_request", "event_datetime")

# Written date-time: date, 'T', time with a 1-6 digit fraction, then Z, +HH:MM or +HHMM.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}(Z|[+-][0-9]{2}:?[0-9]{2})$"


def parse_record_expr(text: str) -> Column:
    """Parse the JSON text in column ``text`` into a key -> variant map (null if not an object)."""
    return F.expr(f"try_cast(try_parse_json(`{text}`) AS map<string, variant>)")


def _kind(key: str) -> str:
    return f"schema_of_variant({PARSED}['{key}'])"


def _get(key: str, sql_type: str) -> str:
    return f"variant_get({PARSED}['{key}'], '$', '{sql_type}')"


def _one_object_sql(text: str) -> str:
    # try_parse_json stops after the first value, so text after the object is
    # caught by parsing the line again as the only element of an array.  The
    # array form cannot see text after a ']' that closes it early, so lines
    # with '}' then ']' are also parsed as the value of a one-key object.
    # Where the first '}' is the last character, nothing can follow, and one parse will do.
    return (
        f"{PARSED} IS NOT NULL AND (instr(`{text}`, '}}') = length(`{text}`)"
        f" OR coalesce(json_array_length(concat('[', `{text}`, ']')) = 1, false)"
        f" AND (NOT `{text}` rlike '\\\\}}\\\\s*\\\\]'"
        f"      OR json_object_keys(concat('{{\"k\":', `{text}`, '}}')) IS NOT NULL))"
    )


def _types_ok_sql() -> str:
    parts = [f"{_kind(k)} IN ('STRING', 'VOID')" for k in _TEXT_KEYS]
    parts.append(f"{_kind('opted_into_marketing')} IN ('BOOLEAN', 'VOID')")
    parts += [f"{_kind(k)} IN ('BIGINT', 'VOID')" for k in ("http_response", "event_ts")]
    for k in ("lat", "lng"):
        parts.append(
            f"({_kind(k)} IN ('BIGINT', 'DOUBLE', 'VOID') OR {_kind(k)} LIKE 'DECIMAL%'"
            f" OR ({_kind(k)} = 'STRING' AND {_get(k, 'string')} = '')"
            f" OR ({_kind(k)} = 'BOOLEAN' AND NOT {_get(k, 'boolean')}))"
        )
    return " AND ".join(parts)


def _time_ok_sql() -> str:
    dt = _get("event_datetime", "string")
    return (
        f"coalesce({dt} rlike '{DATETIME_PATTERN.replace(chr(92), chr(92) * 2)}', false)"
        f" AND try_cast({dt} AS timestamp) IS NOT NULL"
    )


def reason_expr(text: str, check_time: bool = True) -> Column:
    """The first rule the record breaks, or null when it is valid.

    With ``check_time=False`` the ``time`` rule is skipped, for jobs that never
    read the event time.
    """
    branches = [
        f"WHEN NOT ({_one_object_sql(text)}) THEN 'object'",
        # Parsed objects mostly have their keys in order already.
        f"WHEN map_keys({PARSED}) <> {_SORTED_KEYS} AND array_sort(map_keys({PARSED})) <> {_SORTED_KEYS} THEN 'keys'",
        f"WHEN NOT ({_types_ok_sql()}) THEN 'type'",
        f"WHEN {_kind('file_size_bytes')} <> 'BIGINT' THEN 'size'",
    ]
    if check_time:
        branches.append(f"WHEN NOT ({_time_ok_sql()}) THEN 'time'")
    return F.expr("CASE " + " ".join(branches) + " END")


def _coordinate_missing_sql() -> str:
    # "", null, false and zero (also -0.0) all count as missing.
    return " OR ".join(
        f"coalesce(try_variant_get({PARSED}['{k}'], '$', 'double'), 0D) = 0D" for k in ("lat", "lng")
    )


def coordinates_defaulted_expr() -> Column:
    """True when either written coordinate is missing or zero, so both become -1."""
    return F.expr(_coordinate_missing_sql())


def field_exprs() -> list[Column]:
    """The 12 typed fields of a record that passed the type rules, plus ``event_time``.

    Coordinates default together: when either is ``""``, null, ``false`` or
    zero, both become -1.0.  ``event_time`` is the instant written in
    ``event_datetime`` (honouring its offset), null when that text breaks the
    time rule.
    """
    missing = _coordinate_missing_sql()
    cols = []
    for k in RECORD_KEYS:
        if k in ("lat", "lng"):
            cols.append(
                F.expr(f"CASE WHEN {missing} THEN -1D ELSE try_variant_get({PARSED}['{k}'], '$', 'double') END").alias(k)
            )
        elif k == "opted_into_marketing":
            cols.append(F.expr(_get(k, "boolean")).alias(k))
        elif k in ("http_response", "file_size_bytes", "event_ts"):
            cols.append(F.expr(f"try_variant_get({PARSED}['{k}'], '$', 'bigint')").alias(k))
        else:
            cols.append(F.expr(f"try_variant_get({PARSED}['{k}'], '$', 'string')").alias(k))
    cols.append(F.expr(f"CASE WHEN {_time_ok_sql()} THEN try_cast({_get('event_datetime', 'string')} AS timestamp) END").alias("event_time"))
    return cols
