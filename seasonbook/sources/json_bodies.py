"""Column expressions that validate JSON bodies and detect corrupt or truncated downloads."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    exists,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_array_of_objects(body: Column) -> Column:
    """Check that `body` is a single JSON array of objects, without deserializing their fields."""
    wrapped_json, sentinel = _wrap_with_sentinel(body)
    parsed = from_json(
        wrapped_json, "ARRAY<ARRAY<STRUCT<seal: BIGINT>>>", STRICT_JSON_OPTIONS
    )

    def is_valid(wrapper: Column) -> Column:
        all_objects = forall(get(wrapper, 0), lambda element: element.isNotNull())
        return (get(get(wrapper, 1), 0)["seal"] == sentinel) & all_objects

    return exists(array(parsed), is_valid).eqNullSafe(True)


def is_array_of_strings(body: Column) -> Column:
    elements = from_json(body, "ARRAY<VARIANT>", STRICT_JSON_OPTIONS)
    all_strings = forall(
        elements, lambda element: schema_of_variant(element) == "STRING"
    )
    return (
        body.rlike(r"\A\s*\[") & _is_single_json_value(body) & all_strings
    ).eqNullSafe(True)


def is_object(body: Column) -> Column:
    return (body.rlike(r"\A\s*\{") & _is_single_json_value(body)).eqNullSafe(True)


def rejection_reason(body: Column) -> Column:
    """Classify a rejected body as `blank`, `malformed` or `wrong_shape`."""
    return (
        when(body.isNull() | (btrim(body, lit(" \t\r\n")) == ""), "blank")
        .when(_is_single_json_value(body), "wrong_shape")
        .otherwise("malformed")
    )


def _is_single_json_value(body: Column) -> Column:
    wrapped_json, sentinel = _wrap_with_sentinel(body)
    return get(
        from_json(wrapped_json, "ARRAY<STRING>", STRICT_JSON_OPTIONS), 1
    ).contains(sentinel.cast("string"))


def _wrap_with_sentinel(body: Column) -> tuple[Column, Column]:
    """Return the JSON string `[<body>, [{"seal": <hash of body>}]]` and the sentinel hash.

    Spark's parser stops after the first value and ignores trailing content. The sentinel is parsed
    as the second element only if the body is exactly one JSON value.
    """
    sentinel = xxhash64(body)
    return (
        concat(lit("["), body, lit(',[{"seal":'), sentinel.cast("string"), lit("}]]")),
        sentinel,
    )
