"""Helpers for parsing JSON string columns. Null, malformed or non-object input is treated as having no fields."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.functions import ColumnOrName, as_column

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches JSON numbers that Spark would reformat when reading them as strings.
_REFORMATTED_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)|-0"
)


def json_fields(json_col: ColumnOrName, *names: str) -> Column:
    """Parse JSON once into a struct of the named top-level fields as strings, preserving number formatting."""
    return _parse_json_object(
        json_col, [f"`{name}`: string" for name in names], spelled=names
    )


def json_flag(field: ColumnOrName) -> Column:
    """Return whether a field from :func:`json_fields` is ``true`` or ``"true"``; never null."""
    return as_column(field).eqNullSafe("true")


def with_json_id(df: DataFrame, output_col: str, json_col: str, path: str) -> DataFrame:
    """Add the 64-bit id (JSON integer or digit string) at a dotted path as ``output_col``; drop rows without one."""
    # Use explode so the value is computed once. Each filter on a plain column would parse the JSON again.
    parsed_df = df.withColumn(
        output_col, F.explode(F.array(_extract_json_value(json_col, path, "string")))
    )

    # Read as strings, the integer -5 and the invalid id "-5" are identical. Only these rare values are parsed twice.
    raw_id = F.col(output_col)
    negative_id = F.when(
        raw_id.startswith("-"), _extract_json_value(json_col, path, "bigint")
    )
    parsed_id = F.when(raw_id.rlike(r"^[0-9]+\z"), raw_id.try_cast("bigint")).otherwise(
        negative_id
    )
    return parsed_df.withColumn(output_col, parsed_id).filter(F.isnotnull(output_col))


def json_text(json_col: ColumnOrName, path: str) -> Column:
    """Extract the value at a JSON path as a string. The path may index arrays, e.g. ``$.steps[0].at``."""
    is_object = _parse_json_object(json_col, []).isNotNull()
    return F.when(
        is_object,
        F.get_json_object(_quote_numbers(json_col, [path.rpartition(".")[2]]), path),
    )


def _extract_json_value(json_col: ColumnOrName, path: str, data_type: str) -> Column:
    root_key, *nested_keys = path.split(".")
    field_type = (
        "".join(f"struct<`{key}`: " for key in nested_keys)
        + data_type
        + ">" * len(nested_keys)
    )
    value = _parse_json_object(json_col, [f"`{root_key}`: {field_type}"])
    for key in (root_key, *nested_keys):
        value = value[key]
    return value


def _quote_numbers(json_col: ColumnOrName, names: Sequence[str]) -> Column:
    """Quote numbers under the given keys that Spark would otherwise reformat. Malformed JSON stays malformed."""
    keys = "|".join(map(re.escape, names))
    return F.regexp_replace(
        json_col,
        rf'([{{,]\s*"(?:{keys})"\s*:\s*)({_REFORMATTED_NUMBER_PATTERN})',
        '$1"$2"',
    )


def _parse_json_object(
    json_col: ColumnOrName, fields: Sequence[str], spelled: Sequence[str] = ()
) -> Column:
    """Parse the given fields into a struct, returning null unless the input is exactly one JSON object.

    ``from_json`` ignores anything after the first complete value. To detect trailing content, the input is wrapped in
    an array between two sentinels holding its hash, which the input itself cannot contain. If the array has three
    elements and both sentinels are intact, the parser consumed the entire input as one value. Numbers under the
    ``spelled`` keys keep their original formatting.
    """
    json_hash = F.xxhash64(json_col).cast("string")
    sentinel = F.concat(F.lit('{"_seal":'), json_hash, F.lit("}"))
    text = _quote_numbers(json_col, spelled) if spelled else json_col
    wrapped_json = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    schema = (
        f"items array<struct<{', '.join([*fields, '_seal: string'])}>>, fault string"
    )
    parsed = F.from_json(
        wrapped_json, schema, STRICT_JSON | {"columnNameOfCorruptRecord": "fault"}
    )

    def extract_payload(envelope: Column) -> Column:
        first, payload, last = (F.get(envelope["items"], index) for index in range(3))
        is_valid = (
            (first["_seal"] == json_hash)
            & (last["_seal"] == first["_seal"])
            & envelope["fault"].isNull()
        )
        return F.when(is_valid & (F.size(envelope["items"]) == 3), payload)

    return F.transform(F.array(parsed), extract_payload)[0]
