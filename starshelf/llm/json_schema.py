"""Validate Spark variant values against a JSON Schema using column expressions."""

import json
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starshelf.llm.expressions import bind

# Maps each JSON type to a regex for the type names returned by `schema_of_variant`.
_TYPES = {
    "object": "^OBJECT",
    "array": "^ARRAY",
    "string": "^STRING",
    "number": "^(BIGINT|DECIMAL|DOUBLE)",
    "boolean": "^BOOLEAN",
    "null": "^VOID",
}
# Lower- and upper-bound keywords for each type.
_BOUNDS = {
    "number": ("minimum", "maximum"),
    "string": ("minLength", "maxLength"),
    "array": ("minItems", "maxItems"),
}
_KEYWORDS = {
    *("$schema", "title", "description", "default", "examples", "format"),
    *(
        "type",
        "enum",
        "pattern",
        "items",
        "properties",
        "required",
        "additionalProperties",
    ),
    *(keyword for bounds in _BOUNDS.values() for keyword in bounds),
}


def schema_violations(
    value: Column,
    schema: Mapping,
    is_exempt: Callable[[Column], Column],
    path: str = "$",
) -> Column:
    """Return a variant's schema violations as an array of strings like '$.limit: maximum'.

    Missing values and values matching `is_exempt` pass validation. Unsupported keywords raise an
    error rather than being silently ignored.
    """
    if unknown := schema.keys() - _KEYWORDS:
        raise ValueError(
            f"unsupported keywords in the schema of {path}: {sorted(unknown)}"
        )

    def validate(bound: Column) -> Column:
        messages = [
            F.when(~is_valid, f"{path}: {keyword}")
            for keyword, is_valid in _keyword_checks(bound, schema)
        ]
        violations = F.array_compact(F.array(*messages).cast("array<string>"))
        nested = [
            F.coalesce(errors, F.array())
            for errors in _nested_violations(bound, schema, is_exempt, path)
        ]
        should_validate = bound.isNotNull() & ~is_exempt(bound)
        return F.when(should_validate, F.concat(violations, *nested)).otherwise(
            F.array()
        )

    return bind(value, validate)


def _cast_variant(value: Column, data_type: str) -> Column:
    return F.try_variant_get(value, "$", data_type)


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (_cast_variant(value, "double") % 1 == 0)
    return F.schema_of_variant(value).rlike(_TYPES[json_type])


def _keyword_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield `(keyword, is_valid)` per top-level constraint; `is_valid` is null if inapplicable."""
    if "type" in schema:
        json_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", F.array_max(
            F.array(*(_has_type(value, json_type) for json_type in json_types))
        )
    if "enum" in schema:
        choices = [
            F.to_json(F.parse_json(F.lit(json.dumps(choice))))
            for choice in schema["enum"]
        ]
        yield "enum", F.to_json(value).isin(choices)
    if "pattern" in schema:
        text = F.when(_has_type(value, "string"), _cast_variant(value, "string"))
        yield "pattern", text.rlike(schema["pattern"])

    sizes = {
        "number": _cast_variant(value, "double"),
        "string": F.length(_cast_variant(value, "string")),
        "array": F.array_size(_cast_variant(value, "array<variant>")),
    }
    for json_type, (min_key, max_key) in _BOUNDS.items():
        if min_key in schema:
            yield min_key, F.when(
                _has_type(value, json_type), sizes[json_type] >= schema[min_key]
            )
        if max_key in schema:
            yield max_key, F.when(
                _has_type(value, json_type), sizes[json_type] <= schema[max_key]
            )

    field_names = F.map_keys(_cast_variant(value, "map<string, variant>"))
    for name in schema.get("required", ()):
        yield f"required {name}", F.array_contains(field_names, name)
    if schema.get("additionalProperties") is False:
        allowed_names = list(schema.get("properties", ()))
        yield "additionalProperties", F.forall(
            field_names, lambda name: name.isin(allowed_names)
        )


def _nested_violations(
    value: Column, schema: Mapping, is_exempt: Callable[[Column], Column], path: str
) -> Iterator[Column]:
    """Yield the violations in the value's object fields and array items."""

    def validate_all(values: Column, item_schema: Mapping, item_path: str) -> Column:
        return F.flatten(
            F.transform(
                values,
                lambda item: schema_violations(item, item_schema, is_exempt, item_path),
            )
        )

    fields = _cast_variant(value, "map<string, variant>")
    properties = schema.get("properties", {})
    for name, subschema in properties.items():
        yield schema_violations(fields[name], subschema, is_exempt, f"{path}.{name}")
    if isinstance(schema.get("additionalProperties"), Mapping):
        extra_fields = F.map_filter(
            fields, lambda name, _: ~name.isin(list(properties))
        )
        yield validate_all(
            F.map_values(extra_fields), schema["additionalProperties"], f"{path}.*"
        )
    if "items" in schema:
        yield validate_all(
            _cast_variant(value, "array<variant>"), schema["items"], f"{path}[]"
        )
