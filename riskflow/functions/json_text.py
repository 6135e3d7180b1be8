"""Strict JSON parsing and type detection.

The number ``36`` and the string ``"36"`` are indistinguishable when read as text, so every string in a payload is
prefixed with a marker before parsing. A ``variant`` would lose the original notation of very large numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from riskflow.functions.numeric import finite_or_null

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_MARKER = "'"
# Captures everything through the next opening quote, then the rest of that string.
_NEXT_STRING_PATTERN = r'\G([^"]*+")((?:[^"\\]++|\\.)*+")'
_NEXT_MARKED_STRING_PATTERN = _NEXT_STRING_PATTERN.replace(")(", f"){_STRING_MARKER}(")


def to_json_record(columns: Sequence[str]) -> Column:
    """Serialise ``columns`` as a JSON object, omitting nulls. NaN and infinite values become strings."""
    return to_json(struct(*columns), {"ignoreNullFields": "true"})


def array_elements(text: Column, name: str) -> Column:
    """Extract the array ``name`` from the JSON object ``text``, with strings marked; null if there is no such array."""
    return _parse_strict_json(
        _mark_strings(text),
        f"struct<`{_STRING_MARKER}{name}`: array<string>, end: string>",
    )[_STRING_MARKER + name]


def element_text(element: Column) -> Column:
    """Return an element's text without markers. An object and a string encoding that object give the same result."""
    return coalesce(
        cast_json_value(element, "string"),
        regexp_replace(element, _NEXT_MARKED_STRING_PATTERN, "$1$2"),
    )


def object_fields(element: Column) -> Column:
    """Parse an object or string-encoded object into a map for ``field_value``; null for any other element."""
    return _parse_strict_json(
        coalesce(_mark_strings(cast_json_value(element, "string")), element),
        "map<string, string>",
    )


def field_value(fields: Column, name: Column | str) -> Column:
    """Look up a field by exact name, for use with ``json_kind`` and ``cast_json_value``."""
    return fields[concat(lit(_STRING_MARKER), lit(name))]


def json_kind(value: Column) -> Column:
    """Classify a value as ``missing``, ``string``, ``integer``, ``double`` (has a fraction or exponent) or ``other``."""
    return (
        when(value.isNull(), "missing")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.rlike(r"\A-?[0-9]+\z"), "integer")
        .when(value.rlike(r"\A(true|false|\[|\{)"), "other")
        .otherwise("double")
    )


def cast_json_value(value: Column, data_type: str) -> Column:
    """Cast a JSON value to ``data_type``; null if it has the wrong JSON type, is non-finite or is out of range.

    Integers widen to doubles. There is no other coercion, so numeric strings are not parsed as numbers.
    """
    if data_type == "string":
        return when(
            value.startswith(_STRING_MARKER),
            substr(value, lit(len(_STRING_MARKER) + 1)),
        )
    number = value.try_cast(data_type)
    return finite_or_null(number) if data_type == "double" else number


def _mark_strings(text: Column) -> Column:
    return regexp_replace(text, _NEXT_STRING_PATTERN, f"$1{_STRING_MARKER}$2")


def _parse_strict_json(marked_json: Column, object_type: str) -> Column:
    """Parse ``marked_json`` as ``object_type``; null unless the entire input is a single valid JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the input is wrapped in a
    two-element array. The second element is a sentinel containing the input's digest, which the input cannot forge.
    """

    def parse(text: Column, digest: Column) -> Column:
        wrapped = concat(lit("["), text, lit(',{"end":"'), digest, lit('"}]'))
        parsed = array(
            from_json(wrapped, f"array<{object_type}>", _STRICT_JSON_OPTIONS)
        )
        valid = F.filter(
            parsed,
            lambda elements: (size(elements) == 2)
            & (get(elements, 1)["end"] == digest),
        )
        return get(get(valid, 0), 0)

    return transform(array(marked_json), lambda text: parse(text, md5(text)))[0]
