"""Validate JSON values stored as Spark variants against common JSON Schema keywords."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    forall,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    to_json,
    when,
)

Schema = Mapping[str, Any]

# Regexes matching the start of each type's serialised JSON.
_TYPE_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "boolean": "[tf]",
    "null": "n",
    "number": r"[-\d]",
    "integer": r"-?\d+(\.0+)?$",
}
_VALIDATION_KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern"),
    *(
        "items",
        "minItems",
        "maxItems",
        "properties",
        "required",
        "additionalProperties",
    ),
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def matches_schema(value: Column, schema: Schema) -> Column:
    """Return a boolean column indicating whether the variant `value` satisfies `schema`.

    The result is never null, and is false for a missing value. Raises `ValueError` for unsupported
    keywords so that they are not silently ignored.
    """
    if unsupported := set(schema) - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    # A condition is null when its keyword does not apply to the value's type; treat that as valid.
    conditions = (
        coalesce(condition, lit(True)) for condition in _build_conditions(value, schema)
    )
    return reduce(and_, conditions, value.isNotNull())


def _matches_type(value: Column, *types: str) -> Column:
    return to_json(value).rlike(
        f"^({'|'.join(_TYPE_PATTERNS[name] for name in types)})"
    )


def _build_conditions(value: Column, schema: Schema) -> Iterator[Column]:
    number = when(_matches_type(value, "number"), value.try_cast("double"))
    text = when(_matches_type(value, "string"), value.try_cast("string"))
    items = value.try_cast("array<variant>")
    fields = value.try_cast("map<string, variant>")

    if types := schema.get("type"):
        yield _matches_type(value, *([types] if isinstance(types, str) else types))
    if "enum" in schema:
        enum_values = [
            to_json(parse_json(lit(json.dumps(item)))) for item in schema["enum"]
        ]
        yield to_json(value).isin(enum_values)
    for measure, min_keyword, max_keyword in (
        (number, "minimum", "maximum"),
        (length(text), "minLength", "maxLength"),
        (array_size(items), "minItems", "maxItems"),
    ):
        if min_keyword in schema:
            yield measure >= schema[min_keyword]
        if max_keyword in schema:
            yield measure <= schema[max_keyword]
    if "pattern" in schema:
        yield text.rlike(schema["pattern"])
    if "items" in schema:
        yield forall(items, lambda item: matches_schema(item, schema["items"]))

    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        yield map_contains_key(fields, name)
    for name, subschema in properties.items():
        yield fields[name].isNull() | matches_schema(fields[name], subschema)
    extra_schema = schema.get("additionalProperties", True)
    if extra_schema is not True:
        extra_values = map_values(
            map_filter(fields, lambda name, _: ~name.isin(list(properties)))
        )
        yield forall(
            extra_values,
            lambda item: (
                matches_schema(item, extra_schema) if extra_schema else lit(False)
            ),
        )
