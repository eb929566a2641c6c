"""Strict JSON object parsing built on Spark's permissive `from_json`."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_MARKER = "s"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
# Matches consecutive JSON tokens, stopping at the first unterminated string.
_NEXT_TOKEN = rf'\G(?:{_STRING_TOKEN}|[^"{{}}\[\],:]++|[^"])'
# The sentinel is random so that input text cannot forge a frame containing it.
_SENTINEL = f"seal_{secrets.token_hex(8)}"


def string_struct_type(names: Sequence[str]) -> str:
    """Build a struct type that reads the named members as strings, regardless of JSON type."""
    return "struct<" + ", ".join(f"{name}: string" for name in names) + ">"


def decode_utf8_strict(data: str) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.expr(f"try_validate_utf8(cast({data} AS string))")


def decode_utf8_lossy(data: str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.expr(f"make_valid_utf8(cast({data} AS string))")


def parse_json_object(text: Column, object_type: str) -> Column:
    """Parse `text` as a struct or map, returning null unless it is exactly one well-formed object.

    A struct result has one extra sentinel field, which is always null.
    """
    return F.transform(F.array(parse_framed(text, object_type)), framed_object)[0]


def parse_framed(text: Column, object_type: str) -> Column:
    """Wrap `text` in a sentinel-terminated frame and parse it.

    This is the first step of `parse_json_object`, for callers that store the frame in a column.

    `from_json` stops at the object's closing brace and ignores trailing content, so the text is
    parsed as the first element of an array whose second element is a sentinel. Any content that
    follows the object or closes the array early displaces the sentinel and can be detected.
    """
    framed = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    if object_type.startswith("struct<"):
        object_type = f"{object_type[:-1]}, {_SENTINEL}: string>"
    return F.from_json(
        framed,
        f"{_SENTINEL} array<{object_type}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def framed_object(frame: Column) -> Column:
    """Extract the object from a frame, or null if invalid. Second step of `parse_json_object`."""
    items = frame[_SENTINEL]
    has_sentinel = (F.size(items) == 2) & F.isnotnull(F.get(items, 1)[_SENTINEL])
    return F.when(F.isnull(frame["corrupt"]) & has_sentinel, items[0])


def repair_truncated_json(text: Column) -> Column:
    """Trim a JSON object after its last complete top-level member and append a closing brace.

    A string or nested value is complete at its closing character. An unquoted literal is complete
    only when followed by a delimiter.
    """

    def make_state(
        depth: Column, in_value: Column, offset: Column, valid_end: Column
    ) -> Column:
        fields = {
            "depth": depth,
            "in_value": in_value,
            "read": offset,
            "kept": valid_end,
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    def consume_token(state: Column, token: Column) -> Column:
        is_closing = token.isin("}", "]")
        offset = state["read"] + F.length(token)
        depth = (
            state["depth"] + token.isin("{", "[").cast("int") - is_closing.cast("int")
        )
        ends_member = (state["depth"] == 1) & token.isin(",", "}")
        ends_value = (
            (depth == 1) & state["in_value"] & (is_closing | token.startswith('"'))
        )
        valid_end = F.when(ends_value, offset).when(
            ends_member & state["in_value"], state["read"]
        )
        in_value = (state["in_value"] | (token == ":")) & ~ends_member
        next_state = make_state(
            depth, in_value, offset, valid_end.otherwise(state["kept"])
        )
        return F.when((state["depth"] < 1) & (state["read"] > 0), state).otherwise(
            next_state
        )

    initial = make_state(F.lit(0), F.lit(False), F.lit(0), F.lit(0))
    final_state = F.aggregate(
        F.regexp_extract_all(text, F.lit(_NEXT_TOKEN), 0), initial, consume_token
    )
    return F.concat(F.left(text, final_state["kept"]), F.lit("}"))


def get_member_ignore_case(members: str, name: str) -> Column:
    """Look up `name` in a map, using the last exact match or else the last case-insensitive one."""
    matches = F.filter(
        F.map_entries(members), lambda entry: F.lower(entry["key"]) == name.lower()
    )
    exact_matches = F.filter(matches, lambda entry: entry["key"] == name)
    return F.try_element_at(F.concat(matches, exact_matches), F.lit(-1))["value"]


def mark_strings(text: Column) -> Column:
    """Prefix every member name and string value in JSON text with `STRING_MARKER`.

    When parsed as strings, `"12"` and `12` are indistinguishable. After marking, the first
    character of a member's value identifies its JSON type.
    """
    return F.regexp_replace(text, _STRING_TOKEN, f'"{STRING_MARKER}$1"')


def json_type(first_char: str) -> Column:
    """Infer a value's JSON type from its first character, after `mark_strings` has been applied."""
    return F.expr(f"""CASE WHEN {first_char} IS NULL THEN 'null'
                 WHEN {first_char} = '{STRING_MARKER}' THEN 'string'
                 WHEN {first_char} = '{{' THEN 'object'
                 WHEN {first_char} = '[' THEN 'array'
                 WHEN {first_char} IN ('t', 'f') THEN 'boolean'
                 ELSE 'number' END""")
