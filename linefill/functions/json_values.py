"""Strict parsing of JSON text that may be truncated, duplicated or have trailing garbage, with no size limit."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linefill.functions import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
    "maxStringLen": str(2**31 - 1),
}


def parse_json_fields(text: ColumnOrName, schema: str) -> Column:
    """Parse the fields in ``schema`` from a JSON object. Non-string values in string fields are kept as JSON text."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_json_strict(text: ColumnOrName, schema: str) -> Column:
    """Like ``parse_json_fields``, but return null unless the text is exactly one complete object matching ``schema``.

    Spark's parser stops after the first value and ignores the rest. To detect trailing content, the text is wrapped in
    an array followed by a sentinel: its own hash, which the text can't contain. The sentinel is the second element
    only if nothing else follows the object.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"items":['),
        text,
        F.lit(',{"_mark":'),
        sentinel.cast("string"),
        F.lit("}]}"),
    )
    parsed = parse_json_fields(
        wrapped, f"items array<struct<{schema}, _mark bigint>>, damaged string"
    )

    def unwrap_if_valid(wrapper: Column) -> Column:
        is_valid = wrapper["damaged"].isNull() & (
            F.get(wrapper["items"], 1)["_mark"] == sentinel
        )
        return F.when(is_valid, F.get(wrapper["items"], 0))

    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def get_typed_value(value: ColumnOrName, data_type: str) -> Column:
    """Return a variant's value if its JSON type is ``data_type`` (such as ``STRING``), without type coercion."""
    return F.when(
        F.schema_of_variant(value) == data_type,
        F.try_variant_get(value, "$", data_type),
    )
