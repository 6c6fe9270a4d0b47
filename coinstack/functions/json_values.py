"""Column expressions over parsed JSON (Spark VARIANT) values.

The feed's records are loosely typed: an id can be a number, a measure can be
a numeric string, ``false`` or an empty array.  These helpers classify and
convert such values with built-in expressions only, so the work stays inside
the JVM and whole-stage code generation.

"Falsy" follows the feed decoder's truthiness rule: a value is falsy when it
is missing, JSON ``null``, ``false``, numeric zero, ``""``, ``[]`` or ``{}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a numeric string must match after trimming: optional sign, digits with
# an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Special float spellings accepted in any case, with an optional sign.
SPECIAL_FLOAT_TEXT = r"^[+-]?(nan|inf|infinity)$"
# Stands after a parsed text to show that nothing else does.
END_MARKER = "#end-of-text"
# Leading or trailing Unicode white space.
EDGE_SPACE = r"(?U)^\s+|\s+$"


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is not one JSON value.

    The parser alone would ignore what follows the first value.  So the text is
    read as the first element of an array that a marker closes: anything after the
    value then breaks the array or moves the marker.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARKER}"]')))

    def alone(whole: Column) -> Column:
        marked = (F.try_variant_get(whole, "$[1]", "string") == END_MARKER) & F.try_variant_get(whole, "$[2]", "variant").isNull()
        return F.when(marked, F.try_variant_get(whole, "$[0]", "variant"))

    # Looked at inside a one-element array, so that the text is parsed only once.
    return F.transform(F.array(wrapped), alone)[0]


def field(value: Column, name: str) -> Column:
    """The top-level field ``name`` of a JSON object as a VARIANT; NULL when missing."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """The JSON type of a value: object, array, string, number, boolean or null.

    A missing value (SQL NULL) has no kind.
    """
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .otherwise("number")
    )


def is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def is_falsy(value: Column, k: Column | None = None) -> Column:
    """True when the value is missing, null, false, numeric zero, "", [] or {}.

    ``k`` may pass the value's :func:`kind` when it is already computed.
    """
    k = kind(value) if k is None else k
    return (
        value.isNull()
        | (k == "null")
        | ((k == "boolean") & ~F.coalesce(F.try_variant_get(value, "$", "boolean"), F.lit(True)))
        | ((k == "number") & (F.try_variant_get(value, "$", "double") == F.lit(0.0)))
        | ((k == "string") & (F.try_variant_get(value, "$", "string") == F.lit("")))
        | (k.isin("array", "object") & F.to_json(value).isin("[]", "{}"))
    )


def text(value: Column, k: Column | None = None) -> Column:
    """A string value as is; NULL when missing or null; anything else as compact JSON."""
    k = kind(value) if k is None else k
    return (
        F.when(value.isNull() | (k == "null"), F.lit(None).cast("string"))
        .when(k == "string", F.try_variant_get(value, "$", "string"))
        .otherwise(F.to_json(value))
    )


def number(value: Column, k: Column | None = None) -> Column:
    """A JSON number as a double; NULL for anything else (no coercion)."""
    k = kind(value) if k is None else k
    return F.when(k == "number", F.try_variant_get(value, "$", "double"))


def _string_to_double(s: Column) -> tuple[Column, Column]:
    trimmed = F.regexp_replace(s, EDGE_SPACE, "")
    lowered = F.lower(trimmed)
    unsigned = F.regexp_replace(lowered, r"^[+-]", "")
    negative = lowered.startswith("-")
    special = (
        F.when(unsigned == "nan", F.lit(float("nan")))
        .when(negative, F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    is_decimal = trimmed.rlike(DECIMAL_TEXT)
    is_special = lowered.rlike(SPECIAL_FLOAT_TEXT)
    value = F.when(is_decimal, trimmed.try_cast("double")).when(is_special, special)
    return value, is_decimal | is_special


def coerce_measure(value: Column, k: Column | None = None) -> tuple[Column, Column]:
    """Convert a raw measure to a double by the feed loader's rule.

    Returns ``(double, convertible)``.  Missing or falsy values give 0.0,
    ``true`` gives 1.0, numbers their value, numeric strings (after trimming
    white space; ``nan``/``inf``/``infinity`` in any case included) their
    value.  Anything else gives NULL with ``convertible`` false.
    """
    k = kind(value) if k is None else k
    s = F.try_variant_get(value, "$", "string")
    parsed, parsed_ok = _string_to_double(s)
    falsy = is_falsy(value, k)
    converted = (
        F.when(falsy, F.lit(0.0))
        .when(k == "boolean", F.lit(1.0))
        .when(k == "number", F.try_variant_get(value, "$", "double"))
        .when(k == "string", parsed)
    )
    convertible = falsy | k.isin("boolean", "number") | ((k == "string") & parsed_ok)
    return converted, F.coalesce(convertible, F.lit(False))
