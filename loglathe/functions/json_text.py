"""Strict JSON decoding and encoding that supports any nesting depth and preserves number literals verbatim."""

import json
import re
import sys
from collections.abc import Iterator
from typing import Any

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RawNumber(str):
    """A JSON number stored as its original text."""


def strict_decoder() -> json.JSONDecoder:
    """Build a decoder that rejects `NaN` and `Infinity` and keeps the last value and position of a duplicate key."""
    return json.JSONDecoder(
        object_pairs_hook=_deduplicate_keys,
        parse_int=RawNumber,
        parse_float=RawNumber,
        parse_constant=_reject_constant,
    )


def decode_object(text: str | None, decoder: json.JSONDecoder) -> dict | None:
    """Parse `text` into a dict, or return None if it is not a valid JSON object."""
    try:
        try:
            value = decoder.decode(text) if text else None
        except RecursionError:
            value = _decode_deep(text, decoder)
    except ValueError:
        return None
    return value if type(value) is dict else None


def iter_leaves(obj: dict) -> Iterator[tuple[tuple[str, ...], Any]]:
    """Yield (key path, value) for every non-object value, in document order."""
    keys, stack = [], [iter(obj.items())]
    while stack:
        for key, value in stack[-1]:
            if type(value) is dict:
                keys.append(key)
                stack.append(iter(value.items()))
                break
            yield (*keys, key), value
        else:
            stack.pop()
            del keys[-1:]


def encode(value: Any) -> str:
    """Serialize a decoded value as compact JSON."""
    chunks, stack = [], [("", value)]
    while stack:
        prefix, value = stack.pop()
        if type(value) is dict:
            chunks.append(prefix + "{")
            members = [
                (f"{',' if i else ''}{encode(key)}:", value[key])
                for i, key in enumerate(value)
            ]
            stack += [("}", RawNumber()), *reversed(members)]
        elif type(value) is list:
            chunks.append(prefix + "[")
            stack += [
                ("]", RawNumber()),
                *reversed(
                    [("," if i else "", element) for i, element in enumerate(value)]
                ),
            ]
        else:
            chunks.append(
                prefix
                + (
                    value
                    if type(value) is RawNumber
                    else json.dumps(value, ensure_ascii=False)
                )
            )
    return "".join(chunks)


def _decode_deep(text: str, decoder: json.JSONDecoder) -> Any:
    """Decode JSON nested beyond the recursion limit by decoding each object and array separately.

    Nested containers are decoded first and replaced with a `[]` placeholder in their parent's text.
    """

    def decode_container(tokens: list[str], children: list) -> Any:
        def resolve_placeholder(value: Any) -> Any:
            return next(child_iter) if type(value) is list else value

        child_iter = iter(children)
        flat_json = "".join(tokens)
        decoded = shallow_decoder.decode(flat_json)
        if flat_json.startswith("{"):
            return _deduplicate_keys(
                [(key, resolve_placeholder(value)) for key, value in decoded]
            )
        return list(map(resolve_placeholder, decoded))

    shallow_decoder = json.JSONDecoder(
        object_pairs_hook=tuple,
        parse_int=RawNumber,
        parse_float=RawNumber,
        parse_constant=_reject_constant,
    )
    stack: list[tuple[list[str], list]] = [([], [])]
    for token in re.findall(r'(?s)"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]+|.', text):
        if token in ("[", "{"):
            stack[-1][0].append("[]")
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            frame = stack.pop()
            stack[-1][1].append(decode_container(*frame))
    if len(stack) > 1 or decoder.decode("".join(stack[0][0])) != []:
        raise ValueError("not one whole JSON value")
    return stack[0][1][0]


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _deduplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    members = dict(pairs)
    if len(members) < len(pairs):
        for key, _ in pairs:
            members[key] = members.pop(key)
    return members
