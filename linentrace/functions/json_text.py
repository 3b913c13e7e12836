"""Strict parsing of JSON request bodies.

Values are parsed as strings, which preserves numeric precision and allows duplicate keys (the last value is used).
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from linentrace.functions.evaluation import bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json_object(
    body: Column | str, fields: Mapping[str, str], convert: Callable[[Column], Column]
) -> Column:
    """Parse ``body`` and apply ``convert``; null unless it is exactly one JSON object matching the ``fields`` schema.

    ``from_json`` is lenient in two ways. It continues past an error within a field, which only shows in the
    corrupt record column. It also ignores trailing content after the first value, so the body is wrapped in an
    array between two sentinel objects and accepted only if it is the sole element between them. Each sentinel
    stores the body's hash, which the body itself cannot contain, in the first of ``fields``. That field must
    be a string.
    """
    sentinel_field = next(iter(fields))

    def parse_with_sentinels(digest: Column) -> Column:
        def convert_if_valid(parsed: Column) -> Column:
            leading, value, trailing = (
                F.get(parsed["values"], position) for position in range(3)
            )
            sentinels_match = (leading[sentinel_field] == digest) & (
                trailing[sentinel_field] == digest
            )
            return F.when(
                parsed["corrupt"].isNull() & sentinels_match & value.isNotNull(),
                convert(value),
            )

        sentinel = F.concat(F.lit(f'{{"{sentinel_field}":"'), digest, F.lit('"}'))
        wrapped = F.concat(
            F.lit('{"values":['),
            sentinel,
            F.lit(","),
            body,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        )
        fields_ddl = ", ".join(
            f"{name}: {data_type}" for name, data_type in fields.items()
        )
        return bind_once(
            F.from_json(
                wrapped,
                f"values array<struct<{fields_ddl}>>, corrupt string",
                _STRICT_JSON_OPTIONS,
            ),
            convert_if_valid,
        )

    return bind_once(F.md5(body), parse_with_sentinels)


def required_text(body: Column | str, parsed: Column, key: str) -> Column:
    """Return ``parsed[key]`` if its JSON value is a non-empty string or a non-zero number, otherwise null.

    ``body`` is re-parsed to check the JSON type only when the text is ambiguous, such as ``0`` or ``true``.
    """
    text = parsed[key]
    is_ambiguous = text.rlike(r"\A([\[{]|(true|false|-?0(\.0)?)\z)")
    is_string = (
        F.schema_of_variant(F.from_json(body, f"{key} variant")[key]) == "STRING"
    )
    return F.when((text != "") & (~is_ambiguous | is_string), text)


def required_objects(objects: Column) -> Column:
    """Return a parsed array of structs if it is non-empty and has no null elements, otherwise null."""
    return F.when((F.size(objects) > 0) & F.forall(objects, F.isnotnull), objects)
