"""Column rules for landed JSON documents, built on Spark's VARIANT type.

A body is parsed once with ``try_parse_json``; malformed text gives NULL.
Fields are then read with ``try_variant_get`` and their JSON types are told
apart with ``schema_of_variant``: a field that is missing is SQL NULL, a JSON
``null`` has type ``VOID``, and the text ``"12"`` (``STRING``) stays apart
from the number ``12`` (``BIGINT``). Checks over station and vehicle lists use
higher-order functions (``forall``, ``transform``), so a document is assessed
inside its own row, without exploding or shuffling it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
FLOAT_TYPES = ("FLOAT", "DOUBLE")

# Whole-number text as Python's int() reads it: optional sign, digits with
# single underscores between them, surrounding white space allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+(_[0-9]+)*\s*$"

# Shape of an ISO-8601 date-time that the station table accepts: a date, a
# time with optional fraction, and an optional 'Z' or numeric offset.
ISO_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"

# The ten keys of a stored station ``extra``, in stored order. The feed may
# spell payment_terminal as "payment-terminal".
EXTRA_KEYS = ["uid", "renting", "returning", "last_updated", "has_ebikes", "ebikes", "payment",
              "payment_terminal", "slots", "rental_uris"]


def parse(body) -> Column:
    """Body text to VARIANT; NULL when it is not JSON."""
    return F.try_parse_json(body if isinstance(body, Column) else F.col(body))


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b`` or ``$['a-b']``); SQL NULL when missing."""
    return F.try_variant_get(v, path, "variant")


def json_type(x: Column) -> Column:
    """The JSON type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>; NULL when missing."""
    return F.schema_of_variant(x)


def is_missing_or_null(x: Column) -> Column:
    return x.isNull() | F.is_variant_null(x)


def is_text(x: Column) -> Column:
    return F.coalesce(json_type(x) == "STRING", F.lit(False))


def is_bool(x: Column) -> Column:
    return F.coalesce(json_type(x) == "BOOLEAN", F.lit(False))


def is_object(x: Column) -> Column:
    return F.coalesce(json_type(x).startswith("OBJECT"), F.lit(False))


def is_array(x: Column) -> Column:
    return F.coalesce(json_type(x).startswith("ARRAY"), F.lit(False))


def is_json_number(x: Column) -> Column:
    t = json_type(x)
    return F.coalesce(t.isin(*INTEGER_TYPES, *FLOAT_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def is_number(x: Column) -> Column:
    """A JSON number, or text that reads as a number (a lax float field accepts both)."""
    as_text = F.try_variant_get(x, "$", "string")
    numeric_text = is_text(x) & F.trim(as_text).try_cast("double").isNotNull()
    return is_json_number(x) | numeric_text


def _integral_number(x: Column) -> Column:
    t = json_type(x)
    exact = t.isin(*INTEGER_TYPES)
    decimal = t.startswith("DECIMAL") | t.isin(*FLOAT_TYPES)
    d = F.try_variant_get(x, "$", "double")
    return F.coalesce(exact | (decimal & (d == F.floor(d))), F.lit(False))


def is_integer(x: Column) -> Column:
    """A whole JSON number (5 or 5.0) or whole-number text ("5"); 1.7, null and
    missing are not."""
    text = F.try_variant_get(x, "$", "string")
    return _integral_number(x) | (is_text(x) & F.coalesce(text.rlike(INTEGER_TEXT), F.lit(False)))


def as_integer(x: Column) -> Column:
    """The integer value of a field accepted by :func:`is_integer`, else NULL."""
    text = F.regexp_replace(F.trim(F.try_variant_get(x, "$", "string")), "_", "")
    from_text = F.when(is_text(x) & F.coalesce(F.try_variant_get(x, "$", "string").rlike(INTEGER_TEXT), F.lit(False)),
                       text.try_cast("int"))
    from_number = F.when(_integral_number(x), F.try_variant_get(x, "$", "double").try_cast("int"))
    return F.coalesce(from_number, from_text)


def optional(x: Column, check) -> Column:
    """Missing, JSON null, or satisfying ``check``."""
    return is_missing_or_null(x) | check(x)


def text_or_text_list(x: Column) -> Column:
    items = F.try_variant_get(x, "$", "array<variant>")
    all_text = F.coalesce(F.forall(items, lambda e: json_type(e) == "STRING"), F.lit(False))
    return is_text(x) | (is_array(x) & all_text)


def as_text_list(x: Column) -> Column:
    """A lone text as a one-element list, a list of texts as itself."""
    return F.when(is_text(x), F.array(F.try_variant_get(x, "$", "string"))) \
        .when(is_array(x), F.try_variant_get(x, "$", "array<string>"))


def elements(x: Column) -> Column:
    """A JSON list as ARRAY<VARIANT>; NULL when it is not a list."""
    return F.when(is_array(x), F.try_variant_get(x, "$", "array<variant>"))


def location_problem(loc: Column) -> Column:
    """Why a network location is invalid, or NULL."""
    return (F.when(~is_object(loc), "location is not an object")
            .when(~is_text(field(loc, "$.city")), "location.city is not text")
            .when(~is_text(field(loc, "$.country")), "location.country is not text")
            .when(~is_number(field(loc, "$.latitude")), "location.latitude is not a number")
            .when(~is_number(field(loc, "$.longitude")), "location.longitude is not a number"))


def network_summary_problem(n: Column) -> Column:
    """Why a network entry (catalog or detail header) is invalid, or NULL."""
    return (F.when(~is_object(n), "network is not an object")
            .when(~is_text(field(n, "$.id")), "network.id is not text")
            .when(~is_text(field(n, "$.name")), "network.name is not text")
            .when(~is_text(field(n, "$.href")), "network.href is not text")
            .when(~text_or_text_list(field(n, "$.company")), "network.company is not text or a list of text")
            .otherwise(location_problem(field(n, "$.location")))
            )


def _optional_extras_problem(n: Column) -> Column:
    return (F.when(~optional(field(n, "$.gbfs_href"), is_text), "network.gbfs_href is not text")
            .when(~optional(field(n, "$.ebikes"), is_bool), "network.ebikes is not a boolean"))


def catalog_entry_problem(n: Column) -> Column:
    return F.coalesce(network_summary_problem(n), _optional_extras_problem(n))


def station_is_valid(s: Column) -> Column:
    """A station entry as the detail document requires it."""
    extra = field(s, "$.extra")
    extra_ok = is_missing_or_null(extra) | (is_object(extra) & optional(field(extra, "$.uid"), is_text))
    return (is_object(s)
            & is_text(field(s, "$.id")) & is_text(field(s, "$.name")) & is_text(field(s, "$.timestamp"))
            & is_number(field(s, "$.latitude")) & is_number(field(s, "$.longitude"))
            & is_integer(field(s, "$.free_bikes"))
            & optional(field(s, "$.empty_slots"), is_integer)
            & extra_ok)


def vehicle_is_valid(v: Column) -> Column:
    return (is_object(v)
            & is_text(field(v, "$.id")) & is_text(field(v, "$.timestamp"))
            & is_number(field(v, "$.latitude")) & is_number(field(v, "$.longitude"))
            & optional(field(v, "$.extra"), is_object)
            & optional(field(v, "$.kind"), is_text))


def _first_invalid(items: Column, check) -> Column:
    """1-based position of the first element failing ``check``; 0 when all pass."""
    return F.array_position(F.transform(items, lambda e: check(e)), False)


def header_problem(n: Column) -> Column:
    """What is wrong with a network detail object itself, whatever its stations and vehicles are like, or NULL."""
    return F.coalesce(network_summary_problem(n), _optional_extras_problem(n),
                      F.when(~is_array(field(n, "$.stations")), "network.stations is not a list"))


def detail_problem(n: Column) -> Column:
    """Why a network detail object is invalid, or NULL when it is valid."""
    stations = field(n, "$.stations")
    vehicles = field(n, "$.vehicles")
    bad_station = _first_invalid(elements(stations), station_is_valid)
    bad_vehicle = _first_invalid(F.coalesce(elements(vehicles), F.array().cast("array<variant>")),
                                 vehicle_is_valid)
    return F.coalesce(
        header_problem(n),
        F.when(~optional(vehicles, is_array), "network.vehicles is not a list"),
        F.when(bad_station > 0, F.concat(F.lit("invalid station at position "), (bad_station - 1).cast("string"))),
        F.when(bad_vehicle > 0, F.concat(F.lit("invalid vehicle at position "), (bad_vehicle - 1).cast("string"))),
    )


def canonical_extra(extra: Column) -> Column:
    """The stored form of a station's ``extra``: JSON text with exactly the ten
    known keys, NULLs kept, unknown keys dropped; NULL when extra is absent."""
    def key(k: str) -> Column:
        if k == "payment_terminal":
            return F.coalesce(field(extra, "$['payment-terminal']"), field(extra, "$.payment_terminal"))
        return field(extra, f"$.{k}")

    body = F.to_json(F.struct(*[key(k).alias(k) for k in EXTRA_KEYS]), {"ignoreNullFields": "false"})
    return F.when(is_object(extra), body)


def capacity(extra: Column, free_bikes: Column, empty_slots: Column) -> Column:
    """``extra.slots`` when it is a whole number or whole-number text (0 counts),
    else bikes plus free docks. '12.0' and 'n/a' fall back."""
    slots = field(extra, "$.slots")
    text = F.try_variant_get(slots, "$", "string")
    reported = (F.when(json_type(slots).isin(*INTEGER_TYPES), F.try_variant_get(slots, "$", "int"))
                .when(_integral_number(slots), F.try_variant_get(slots, "$", "double").try_cast("int"))
                .when(is_text(slots) & F.coalesce(text.rlike(INTEGER_TEXT), F.lit(False)),
                      F.regexp_replace(F.trim(text), "_", "").try_cast("int")))
    return F.coalesce(reported, free_bikes + empty_slots)


def repaired_timestamp_text(ts: Column) -> Column:
    """Drop a final 'Z' only when the text also holds a '+' offset."""
    return F.when(ts.endswith("Z") & ts.contains("+"), F.regexp_replace(ts, "Z$", "")).otherwise(ts)


def timestamp_from_text(ts: Column) -> Column:
    """An instant from ISO-8601 text; NULL when the text is not a full date-time."""
    return F.when(ts.rlike(ISO_TIMESTAMP_TEXT), ts.try_cast("timestamp"))
