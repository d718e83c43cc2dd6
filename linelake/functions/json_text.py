"""Text-level JSON utilities for what Spark's parser can't do: byte-preserving edits and unlimited nesting depth.

All functions are non-recursive, and numbers are only converted on request.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator, Mapping
from typing import NamedTuple

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_ESCAPE_PATTERN = r'\\["\\/bfnrt]|\\u(?i:d[89ab][0-9a-f]{2})\\u(?i:d[c-f][0-9a-f]{2})|\\u(?i:(?!d[89a-f])[0-9a-f]{4})'
_STRING_PATTERN = rf'"(?:[^"\\\x00-\x1f]++|{_ESCAPE_PATTERN})*+"'
_LITERAL_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
)
# Matches a key and its colon, a scalar value, or any other non-whitespace character.
_TOKEN_RE = re.compile(
    rf"({_STRING_PATTERN}){_WHITESPACE_PATTERN}:|({_STRING_PATTERN}|{_LITERAL_PATTERN})|([^ \t\r\n])"
)
_MEMBER_RE = re.compile(
    rf"{_WHITESPACE_PATTERN}({_STRING_PATTERN}){_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}({_STRING_PATTERN}|{_LITERAL_PATTERN}|)"
)
_NEXT_BRACKET_RE = re.compile(rf'(?:[^"\[\]{{}}]++|{_STRING_PATTERN})*+(.)')
_MEMBER_END_RE = re.compile(rf"{_WHITESPACE_PATTERN}[,}}]")
_INTEGER_RE = re.compile(r"-?[0-9]+")


class Member(NamedTuple):
    """A top-level field. `head`, `value` and `tail` together are the raw text between its delimiters."""

    name: str
    head: str
    value: str
    tail: str


def is_strict_object(text: str) -> bool:
    """Return whether the text is exactly one JSON object, with no duplicate keys or lone surrogates at any depth."""
    if not text.lstrip(" \t\r\n").startswith("{"):
        return False
    # One entry per open container: the keys seen so far for an object, None for an array.
    stack: list[set[str] | None] = []
    expected, can_close = "value", False
    for token in _TOKEN_RE.finditer(text):
        name, scalar, symbol = token.groups()
        if name and expected == "name" and _decode_string(name) not in stack[-1]:
            stack[-1].add(_decode_string(name))
            expected, can_close = "value", False
        elif scalar and expected == "value":
            expected, can_close = ",", True
        elif symbol in ("{", "[") and expected == "value":
            stack.append(set() if symbol == "{" else None)
            expected = "name" if symbol == "{" else "value"
            can_close = True
        elif stack and symbol == expected:
            expected = "value" if stack[-1] is None else "name"
            can_close = False
        elif stack and can_close and symbol == ("]" if stack[-1] is None else "}"):
            stack.pop()
            expected = ","
        else:
            return False
    return not stack


def members(text: str) -> Iterator[Member]:
    """Yield the top-level fields. Like the functions below, this assumes `text` passes `is_strict_object`."""
    start = text.index("{") + 1
    while match := _MEMBER_RE.match(text, start):
        value_start, value_end = match.span(2)
        if not match[2]:
            value_end = _find_container_end(text, value_start)
        end = _MEMBER_END_RE.match(text, value_end).end()
        head = text[start:value_start]
        tail = text[value_end : end - 1]
        yield Member(_decode_string(match[1]), head, text[value_start:value_end], tail)
        start = end


def patch_fields(text: str, changes: Mapping[str, str | None]) -> str:
    """Upsert top-level fields from serialized JSON values, removing those set to None. Other text is preserved."""
    existing_members = list(members(text))
    updated = [
        (head, changes.get(name, value), tail)
        for name, head, value, tail in existing_members
    ]
    existing_names = {member.name for member in existing_members}
    added = [
        (f"{json.dumps(name)}:", value, "")
        for name, value in changes.items()
        if value and name not in existing_names
    ]
    body = ",".join(
        head + value + tail
        for head, value, tail in updated + added
        if value is not None
    )
    return text[: text.index("{") + 1] + body + text[text.rindex("}") :]


def simplify_json(text: str) -> str:
    """Empty the object's nested containers and round its long numbers to doubles, preserving each field's type."""

    def simplify_value(value: str) -> str:
        if value[0] in "{[":
            return value[0] + value[-1]
        if value[0] == '"' or len(value) <= len(str(-(2**63))):
            return value
        return f"{float(value):.17e}".replace("inf", "1e999")

    return (
        "{"
        + ",".join(
            member.head + simplify_value(member.value) for member in members(text)
        )
        + "}"
    )


def find_integer_fields(text: str) -> list[str]:
    """Return the names of top-level fields that hold an integer literal (no fraction or exponent)."""
    return [
        member.name for member in members(text) if _INTEGER_RE.fullmatch(member.value)
    ]


def find_field_paths(text: str, names: Collection[str]) -> list[str]:
    """Return the dotted path of every field, at any depth, that matches one of `names` (ASCII case-insensitive)."""
    target_names = {name.encode().lower() for name in names}
    # One entry per open container: the current key for an object, None for an array.
    path: list[str | None] = []
    matched_paths = []
    for token in _TOKEN_RE.finditer(text):
        name, _, symbol = token.groups()
        if name:
            path[-1] = _decode_string(name)
            if path[-1].encode().lower() in target_names:
                matched_paths.append(
                    ".".join(segment for segment in path if segment is not None)
                )
        elif symbol in ("{", "["):
            path.append(None)
        elif symbol in ("}", "]"):
            path.pop()
    return matched_paths


def _decode_string(literal: str) -> str:
    return json.loads(literal) if "\\" in literal else literal[1:-1]


def _find_container_end(text: str, start: int) -> int:
    depth = 0
    for bracket in _NEXT_BRACKET_RE.finditer(text, start):
        depth += 1 if bracket[1] in "{[" else -1
        if not depth:
            return bracket.end()
    raise ValueError("a bracket is never closed")
