"""Fallback parser for the rare JSON documents that exceed the JVM parser's nesting depth or token length limits."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantVal

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
WHITESPACE = " \t\r\n"
_KEY = re.compile(rf"({_STRING})[{WHITESPACE}]*+:[{WHITESPACE}]*+")
_SIMPLE_VALUE = re.compile(
    rf"(?:{_STRING}|{_NUMBER}|true|false|null|\[[{WHITESPACE}]*+]|{{[{WHITESPACE}]*+}})[{WHITESPACE}]*+"
)
_DELIMITER = re.compile(rf"([\[\]{{}},]?)[{WHITESPACE}]*+")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}

# The deepest structure any consumer reads within a field is an array inside an object.
_FIELD_DEPTH = 2


def members(text: str) -> list[tuple[str | None, str]]:
    """Return (key, raw JSON) for each object or array member; array keys are None. Raise ValueError if malformed."""
    return list(iter_members(text))


def iter_members(text: str) -> Iterator[tuple[str | None, str]]:
    """Yield ``members`` as they are parsed. Members preceding a syntax error are yielded before it is raised."""
    bracket_stack = []
    pos = len(text) - len(text.lstrip(WHITESPACE))
    while True:
        key_match = None
        if bracket_stack[-1:] == ["}"]:
            if not (key_match := _KEY.match(text, pos)):
                raise ValueError(f"no key at {pos}")
            pos = key_match.end()
        if len(bracket_stack) == 1:
            key = key_match and _decode_string(key_match[1])
            start = pos
        if not (value_match := _SIMPLE_VALUE.match(text, pos)):
            if (delimiter := _DELIMITER.match(text, pos))[1] not in _CLOSING_BRACKETS:
                raise ValueError(f"no value at {pos}")
            bracket_stack.append(_CLOSING_BRACKETS[delimiter[1]])
            pos = delimiter.end()
            continue
        pos = value_match.end()
        while bracket_stack:
            if len(bracket_stack) == 1:
                yield key, text[start:pos].rstrip(WHITESPACE)
            pos = (delimiter := _DELIMITER.match(text, pos)).end()
            if delimiter[1] == ",":
                break
            if delimiter[1] != bracket_stack.pop():
                raise ValueError(f"no comma or closing bracket before {pos}")
        else:
            if pos < len(text):
                raise ValueError(f"more text at {pos}")
            return


def parse_with_schema(text: str, schema: DataType) -> object:
    """Parse valid JSON into an Arrow-compatible value of ``schema`` (with variant leaves), or None on a mismatch."""
    first_char = text.lstrip(WHITESPACE)[0]
    if isinstance(schema, ArrayType):
        return (
            [
                parse_with_schema(source, schema.elementType)
                for _, source in members(text)
            ]
            if first_char == "["
            else None
        )
    if not isinstance(schema, (MapType, StructType)):
        variant = VariantVal.parseJson(
            json.dumps(_truncate_to_depth(text, _FIELD_DEPTH))
        )
        return {"value": variant.value, "metadata": variant.metadata}
    if first_char != "{":
        return None
    sources = dict(members(text))
    if isinstance(schema, MapType):
        return [
            (key, parse_with_schema(source, schema.valueType))
            for key, source in sources.items()
        ]
    return {
        field.name: parse_with_schema(sources[field.name], field.dataType)
        for field in schema
        if field.name in sources
    }


def _truncate_to_depth(source: str, depth: int) -> object:
    """Parse a JSON value, emptying containers nested beyond ``depth`` and converting integers over 64 bits to doubles."""
    if source[0] in _CLOSING_BRACKETS:
        children = [
            (key, _truncate_to_depth(member, depth - 1))
            for key, member in (members(source) if depth else [])
        ]
        return dict(children) if source[0] == "{" else [value for _, value in children]
    if source[0] in '"tfn':
        return _decode_string(source) if source[0] == '"' else json.loads(source)
    is_int64 = re.fullmatch("-?[0-9]{1,19}", source) and -(2**63) <= int(source) < 2**63
    return int(source) if is_int64 else float(source)


def _decode_string(source: str) -> str:
    """Decode a JSON string, replacing unpaired surrogates with a question mark to match the JVM."""
    return json.loads(source).encode(errors="replace").decode()
