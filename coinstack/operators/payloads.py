"""Bronze payloads to cleaned silver-shaped rows.

A payload is one fetched response: a JSON array of market records.  Cleaning
follows the feed loader's rules:

* a payload whose body is not a JSON array is rejected whole;
* elements that are not objects, and objects whose ``id`` is falsy, are
  dropped silently;
* the four measures of each kept record are coerced to doubles (falsy gives
  0.0); a kept record with a value that cannot convert rejects its payload.

Each body is parsed once into a VARIANT, in the projection that feeds a
``posexplode_outer``; the element fields are derived in staged projections
inside generated code.  The only shuffle is a window on ``batch_id`` over the
small per-element rows, which gives each payload its verdict (a payload is
one response page, so a window partition stays small), never over bodies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstack import schemas
from coinstack.functions import json_values as jv

# Reasons a payload or element is turned away.
NOT_JSON = "not_json"
NOT_ARRAY = "not_array"
BAD_MEASURE = "bad_measure"
NOT_OBJECT = "not_object"
BAD_ID = "bad_id"


def _elements_of(doc: Column) -> Column:
    return F.try_variant_get(doc, "$", "array<variant>")


def with_shape(payloads: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body) and ``shape_reason`` (not_json, not_array or NULL)."""
    parsed = payloads.withColumn("doc", jv.parse(F.col("body")))
    first_char = F.regexp_extract(F.col("body"), r"^[ \t\n\r]*(.)", 1)
    return parsed.withColumn(
        "shape_reason",
        F.when(F.col("doc").isNull(), F.lit(NOT_JSON)).when(first_char != "[", F.lit(NOT_ARRAY)),
    )


def check_payload_shape(payloads: DataFrame) -> DataFrame:
    """Payloads whose body is not a JSON array: batch_id, dt, reason."""
    return (
        with_shape(payloads)
        .where(F.col("shape_reason").isNotNull())
        .select("batch_id", "dt", F.col("shape_reason").alias("reason"))
    )


def _exploded_outer(payloads: DataFrame, keep: list[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """Payload columns ``keep``, ``shape_reason``, and ``pos``/``element`` from one parse.

    Each body is parsed once, in the projection feeding a ``posexplode_outer``
    (a filter there would be pushed below and parse again); a payload without
    elements gives one row with NULL ``pos``.  ``extra`` adds per-payload
    columns computed in the same projection (sharing the parse).
    """
    doc = jv.parse(F.col("body"))
    first_char = F.regexp_extract(F.col("body"), r"^[ \t\n\r]*(.)", 1)
    shape = F.when(doc.isNull(), F.lit(NOT_JSON)).when(first_char != "[", F.lit(NOT_ARRAY))
    extra = extra or {}
    extra_cols = [col.alias(name) for name, col in extra.items()]
    return payloads.select(*keep, shape.alias("shape_reason"), _elements_of(doc).alias("elements"), *extra_cols).select(
        *keep, "shape_reason", *extra, F.posexplode_outer("elements").alias("pos", "element")
    )


def explode_elements(payloads: DataFrame) -> DataFrame:
    """One row per element of every JSON-array body: the payload columns, pos and element (VARIANT)."""
    keep = [c for c in payloads.columns if c != "body"]
    return _exploded_outer(payloads, keep).where(F.col("pos").isNotNull()).drop("shape_reason")


def explode_payload(payloads: DataFrame) -> DataFrame:
    """batch_id, dt, pos, kind and element (as compact JSON text) for every array element.

    The element text keeps the body's key order: besides the VARIANT parse,
    the body is read as an array of raw JSON texts, and both arrays are
    exploded together.
    """
    keep = ["batch_id", "dt"]
    shaped = with_shape(payloads).where(F.col("shape_reason").isNull())
    pairs = F.arrays_zip(
        _elements_of(F.col("doc")).alias("value"), F.from_json("body", "array<string>").alias("raw")
    )
    exploded = shaped.select(*keep, F.posexplode(pairs).alias("pos", "pair"))
    value, raw = F.col("pair.value"), F.col("pair.raw")
    k = jv.kind(value)
    element = F.when(k == "string", F.to_json(value)).when(k == "null", F.lit("null")).otherwise(raw)
    return exploded.select("batch_id", "dt", "pos", k.alias("kind"), element.alias("element"))


def filter_object_records(payloads: DataFrame) -> DataFrame:
    """Object elements only: batch_id, pos and n_fields (distinct top-level keys)."""
    return (
        explode_elements(payloads)
        .where(jv.is_object(F.col("element")))
        .select(
            "batch_id",
            "pos",
            F.size(F.try_variant_get(F.col("element"), "$", "map<string,variant>")).alias("n_fields"),
        )
    )


def _has_valid_id(element: Column) -> Column:
    return jv.is_object(element) & ~jv.is_falsy(jv.field(element, "id"))


def valid_id_records(payloads: DataFrame) -> DataFrame:
    """Object elements whose id is truthy, with coin_id (the id text exactly)."""
    return (
        explode_elements(payloads)
        .where(_has_valid_id(F.col("element")))
        .withColumn("coin_id", jv.text(jv.field(F.col("element"), "id")))
    )


def filter_valid_id(payloads: DataFrame) -> DataFrame:
    """batch_id, pos and coin_id of every object element with a truthy id."""
    return (
        element_fields(explode_elements(payloads), ["batch_id"])
        .where(F.col("kept"))
        .select("batch_id", "pos", "coin_id")
    )


def project_market_fields(payloads: DataFrame) -> DataFrame:
    """The seven feed fields silver uses, renamed, with measures as raw JSON numbers only."""
    e = F.col("element")
    return valid_id_records(payloads).select(
        "batch_id",
        "pos",
        "coin_id",
        jv.text(jv.field(e, "symbol")).alias("symbol"),
        jv.text(jv.field(e, "name")).alias("name"),
        *[jv.number(jv.field(e, src)).alias(dst) for src, dst in schemas.MEASURE_FIELDS],
    )


def _coerced(element: Column) -> tuple[list[Column], Column]:
    pairs = [jv.coerce_measure(jv.field(element, src)) for src, _ in schemas.MEASURE_FIELDS]
    values = [value.alias(dst) for (value, _), (_, dst) in zip(pairs, schemas.MEASURE_FIELDS)]
    convertible = reduce(lambda a, b: a & b, [ok for _, ok in pairs])
    return values, convertible


def coerce_measures(payloads: DataFrame) -> DataFrame:
    """The four measures of each valid-id record coerced to doubles, and whether all converted."""
    return (
        element_fields(explode_elements(payloads), ["batch_id"])
        .where(F.col("kept"))
        .select("batch_id", "pos", *schemas.MEASURES, (~F.col("bad")).alias("convertible"))
    )


def _drop_reason(element: Column) -> Column:
    bad_id = jv.is_falsy(jv.field(element, "id"))
    return F.when(~jv.is_object(element), F.lit(NOT_OBJECT)).when(bad_id, F.lit(BAD_ID))


def payload_record_rejects(payloads: DataFrame) -> DataFrame:
    """Elements the transform drops, with the reason: not_object or bad_id."""
    return (
        explode_elements(payloads)
        .select("batch_id", "dt", "pos", _drop_reason(F.col("element")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def quarantine_report(payloads: DataFrame) -> DataFrame:
    """Every rejected payload (``pos`` NULL) and dropped element, with its reason and content."""
    rejected = payloads.join(failing_payloads(payloads), ["batch_id", "dt"]).select(
        "dt", "batch_id", F.lit(None).cast("int").alias("pos"), "reason", F.col("body").alias("content")
    )
    e = F.col("element")
    dropped = (
        explode_elements(payloads.select("batch_id", "dt", "body"))
        .select("dt", "batch_id", "pos", _drop_reason(e).alias("reason"), F.coalesce(F.to_json(e), F.lit("null")).alias("content"))
        .where(F.col("reason").isNotNull())
    )
    return rejected.union(dropped)


def record_rows(payloads: DataFrame, per_row_verdict: bool = False) -> DataFrame:
    """One row per array element, plus one row per payload without elements, with its verdict.

    Each body is parsed once, in the projection feeding a ``posexplode_outer``;
    the element fields are then derived in generated code.  Columns: the
    payload's columns but body, ``pos`` (NULL on a payload's element-less
    row), ``kept`` (an object with a truthy id), coin_id, symbol, name, the
    four coerced measures, ``convertible``, ``reason`` (not_array,
    bad_measure or NULL when the payload is accepted) and ``bad_records``.

    The payload verdict needs all elements of a payload together: a window on
    ``batch_id`` brings them to one task.  Only these small per-element rows
    take part, without bodies, and a payload holds at most one
    response page of records, so no window partition can grow large.

    With ``per_row_verdict`` the verdict is computed from each payload row
    alone with a higher-order function over its parsed array instead: slower
    per record, but usable where windows are not (a streaming query).
    """
    keep = [c for c in payloads.columns if c != "body"]
    row_bad = {}
    if per_row_verdict:
        elements = _elements_of(jv.parse(F.col("body")))
        row_bad = {"row_bad": F.size(F.filter(elements, lambda x: _has_valid_id(x) & ~_coerced(x)[1]))}
    exploded = _exploded_outer(payloads, keep, row_bad)
    rows = element_fields(exploded, keep + ["shape_reason"] + (["row_bad"] if per_row_verdict else []))
    if per_row_verdict:
        bad = F.coalesce(F.col("row_bad"), F.lit(0))
    else:
        bad = F.count_if(F.col("bad")).over(Window.partitionBy("batch_id"))
    reason = F.when(F.col("shape_reason").isNotNull(), F.lit(NOT_ARRAY)).when(bad > 0, F.lit(BAD_MEASURE))
    return rows.select(
        *keep,
        "pos",
        "kept",
        "coin_id",
        "symbol",
        "name",
        *schemas.MEASURES,
        (~F.col("bad")).alias("convertible"),
        reason.alias("reason"),
        F.when(F.col("shape_reason").isNotNull(), F.lit(0)).otherwise(bad).cast("long").alias("bad_records"),
    )


FIELDS = ("id", "symbol", "name") + tuple(src for src, _ in schemas.MEASURE_FIELDS)


def element_fields(elements: DataFrame, keep: list[str]) -> DataFrame:
    """Cleaned fields of exploded elements (columns ``pos`` and ``element``).

    The work is staged in three projections (field values, their JSON kinds,
    then the derived fields) so that every path lookup and kind test runs
    once per element instead of once per use.
    """
    e = F.col("element")
    staged = elements.select(
        *keep, "pos", jv.is_object(e).alias("is_obj"), *[jv.field(e, f).alias(f"v_{f}") for f in FIELDS]
    )
    kinds = staged.select(
        *keep, "pos", "is_obj", *[F.col(f"v_{f}") for f in FIELDS],
        *[jv.kind(F.col(f"v_{f}")).alias(f"k_{f}") for f in FIELDS],
    )
    v = {f: F.col(f"v_{f}") for f in FIELDS}
    k = {f: F.col(f"k_{f}") for f in FIELDS}
    kept = F.col("is_obj") & ~jv.is_falsy(v["id"], k["id"])
    pairs = [jv.coerce_measure(v[src], k[src]) for src, _ in schemas.MEASURE_FIELDS]
    convertible = reduce(lambda a, b: a & b, [ok for _, ok in pairs])
    with_kept = kinds.select("*", F.coalesce(kept, F.lit(False)).alias("kept"))
    kept_col = F.col("kept")
    return with_kept.select(
        *keep,
        "pos",
        "kept",
        F.when(kept_col, jv.text(v["id"], k["id"])).alias("coin_id"),
        F.when(kept_col, jv.text(v["symbol"], k["symbol"])).alias("symbol"),
        F.when(kept_col, jv.text(v["name"], k["name"])).alias("name"),
        *[F.when(kept_col, value).alias(dst) for (value, _), (_, dst) in zip(pairs, schemas.MEASURE_FIELDS)],
        (kept_col & ~convertible).alias("bad"),
    )


def verdicts_of(records: DataFrame) -> DataFrame:
    """Per payload: batch_id, dt, reason, bad_records and kept (its cleaned record count)."""
    return records.groupBy("batch_id", "dt").agg(
        F.max("reason").alias("reason"),
        F.max("bad_records").alias("bad_records"),
        F.count_if(F.col("kept")).alias("kept"),
    )


def failing_batches(payloads: DataFrame) -> DataFrame:
    """Payloads rejected whole: batch_id, dt, reason and bad_records."""
    return (
        verdicts_of(record_rows(payloads))
        .where(F.col("reason").isNotNull())
        .select("batch_id", "dt", "reason", "bad_records")
    )


def failing_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads rejected whole: batch_id, dt and reason, text that is no JSON told from other shapes."""
    measures = failing_batches(payloads).where(F.col("reason") == BAD_MEASURE).select("batch_id", "dt", "reason")
    return check_payload_shape(payloads).unionByName(measures)


CLEAN_COLUMNS = (
    "batch_id",
    "pos",
    "coin_id",
    "symbol",
    "name",
    "date",
) + schemas.MEASURES


def clean_records(payloads: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned silver-shaped rows of every accepted payload, dated by the payload's dt.

    ``extra`` names payload columns to carry along (for example ``fetched_at``
    for a later last-wins reduction).
    """
    return clean_rows_of(record_rows(payloads), extra)


def clean_rows_of(records: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The kept records of accepted payloads, from :func:`record_rows` output."""
    return records.where(F.col("kept") & F.col("reason").isNull()).select(
        "batch_id",
        "pos",
        "coin_id",
        "symbol",
        "name",
        F.col("dt").alias("date"),
        *schemas.MEASURES,
        *extra,
    )


def clean_payload_records(payloads: DataFrame) -> DataFrame:
    """The project's record transform: see :func:`clean_records`."""
    return clean_records(payloads).select(*CLEAN_COLUMNS)
