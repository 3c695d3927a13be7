"""Strict JSON parsing that rejects malformed input instead of returning partial results."""

from __future__ import annotations

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def parse_strictly(text: Column | str, shape: str) -> Column:
    """Parse `text` as exactly one JSON value with the DDL schema `shape`, or return null.

    On its own, `from_json` ignores trailing content, coerces a single object to an array and
    returns partial results. Wrapping the input in an envelope detects all three cases: the
    envelope must contain one value, parse to the end and not be marked corrupt. Values of any type
    are still coerced to strings where `shape` expects a string; `parse_typed` rejects those too.
    """
    envelope = F.from_json(
        F.concat(F.lit('{"values":['), text, F.lit('],"closed":true}')),
        f"values array<{shape}>, closed boolean, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    valid_envelopes = F.filter(
        F.array(envelope),
        lambda parsed: parsed["closed"]
        & parsed["corrupt"].isNull()
        & (F.size(parsed["values"]) == 1),
    )
    return F.when(
        _is_single_json_value(text), F.get(F.flatten(valid_envelopes["values"]), 0)
    )


def _is_single_json_value(text: Column | str) -> Column:
    """Check that `text` is a single JSON value, using its digest as a sentinel.

    Crafted input could close and reopen the envelope, but it cannot contain its own digest.
    """
    digest = F.md5(text)
    with_sentinel = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    return F.get_json_object(with_sentinel, "$[1]") == digest


def parse_typed(text: Column | str, shape: str) -> Column:
    """Parse like `parse_strictly`, but return null if a string field has another non-null type."""
    variant_schema = _to_variant_schema(_to_data_type(shape))
    variants = F.array(F.from_json(text, variant_schema))
    has_mismatch = F.exists(
        variants, lambda value: _has_type_mismatch(value, variant_schema)
    )
    return F.when(~has_mismatch.eqNullSafe(True), parse_strictly(text, shape))


@cache
def _to_data_type(shape: str) -> DataType:
    return DataType.fromDDL(shape)


def _to_variant_schema(data_type: DataType) -> DataType | None:
    """Prune a schema to its string fields, as variants to preserve the original JSON types."""
    if isinstance(data_type, ArrayType):
        element_type = _to_variant_schema(data_type.elementType)
        return element_type and ArrayType(element_type)
    if isinstance(data_type, StructType):
        field_types = {
            field.name: _to_variant_schema(field.dataType) for field in data_type
        }
        return (
            StructType(
                [
                    StructField(name, dtype)
                    for name, dtype in field_types.items()
                    if dtype
                ]
            )
            or None
        )
    return VariantType() if isinstance(data_type, StringType) else None


def _has_type_mismatch(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return F.exists(
            value, lambda element: _has_type_mismatch(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        return reduce(
            or_,
            (
                _has_type_mismatch(value[field.name], field.dataType)
                for field in data_type
            ),
        )
    return ~F.schema_of_variant(value).isin("STRING", "VOID")


def prefix_json_strings(text: Column | str) -> Column:
    """Prefix every JSON string, including keys, with an apostrophe.

    Parsing a value as a string loses its JSON type, and variants reject duplicate keys. With the
    prefix, the first character of a value parsed as a string identifies its original type.
    """
    return F.regexp_replace(text, _STRING_LITERAL_PATTERN, '"\'$1"')


def is_json_object(text: Column | str) -> Column:
    return parse_strictly(text, "struct<unused:string>").isNotNull()


def scalar_members(text: Column | str) -> Column:
    """Extract the string, number, boolean and null members of a JSON object; null for other input.

    Each member is a struct of `key`, `value_type` and `value` (as a string). For duplicate keys,
    the last value is used. If that value is an array or object, the key is omitted.
    """
    prefixed_json = prefix_json_strings(text)
    entries = F.reverse(
        F.map_entries(parse_strictly(prefixed_json, "map<string,string>"))
    )
    return F.get(F.transform(F.array(entries), _extract_scalar_members), 0)


def _extract_scalar_members(newest_first: Column) -> Column:
    scalar_entries = F.filter(
        newest_first,
        lambda entry, index: (
            F.array_position(newest_first["key"], entry["key"]) == index + 1
        )
        & ~F.coalesce(F.substring(entry["value"], 1, 1).isin("[", "{"), F.lit(False)),
    )
    return F.reverse(F.transform(scalar_entries, _parse_typed_member))


def _parse_typed_member(entry: Column) -> Column:
    value = entry["value"]
    is_string = value.startswith("'")
    value_type = (
        F.when(value.isNull(), "null")
        .when(is_string, "string")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
    # A number that overflows a double is returned as "Infinity", including the quotes.
    text = F.when(is_string, F.substr(value, F.lit(2))).otherwise(
        F.btrim(value, F.lit('"'))
    )
    return F.struct(
        F.substr(entry["key"], F.lit(2)).alias("key"),
        value_type.alias("value_type"),
        text.alias("value"),
    )
