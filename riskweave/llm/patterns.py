"""Parse a rule's regex into a syntax tree of alternations, sequences, repeats and byte sets.

Python's ``re`` validates the syntax and resolves character classes and escapes to bytes, so
patterns have the same semantics as in ``re``.
"""

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple


class Alternation(NamedTuple):
    """Matches any one of ``options``, each a sequence of nodes."""

    options: list[list["Part"]]


class Repeat(NamedTuple):
    """Matches ``body`` from ``least`` to ``most`` times; unbounded if ``most`` is ``None``."""

    body: "Part"
    least: int
    most: int | None


Part = Alternation | Repeat | frozenset[int]

_LEADING_FLAGS = re.compile(rb"(\(\?[is]+\))*")
_TOKEN = re.compile(
    rb"""
      (?P<open> \( (?: \?P<\w+> | \? (?P<on>[is]*) (?:-(?P<off>[is]+))? : | (?!\?) ) )
    | (?P<close> \) )
    | (?P<bar> \| )
    | (?P<repeat> (?P<count> [*+?] | \{ (?: \d+ | \d*,\d* ) \} ) (?P<manner>[?+])? )
    | (?P<byte> \[ \^? \]? (?: \\. | [^]\\] )* \] | \\x.. | \\[afnrtvdDsSwW\W_] | [^\\(^$] )
    """,
    re.VERBOSE | re.DOTALL,
)
_QUANTIFIER_SHORTHANDS = {b"*": b"{0,}", b"+": b"{1,}", b"?": b"{0,1}"}


def parse_pattern(pattern: str) -> Alternation:
    """Parse a pattern's UTF-8 bytes into a syntax tree for a finite automaton.

    Supports literals, escapes, character classes, ``.``, groups, ``|``, greedy quantifiers and the
    ``i`` and ``s`` flags. Raises ``ValueError`` for malformed patterns and unsupported syntax such
    as anchors, lookarounds and backreferences.
    """
    try:
        re.compile(source := pattern.encode())
    except re.error as error:
        raise ValueError(f"{pattern!r} is malformed: {error}") from error
    flag_prefix = _LEADING_FLAGS.match(source)[0]
    return _parse_group(
        _tokenize(source, len(flag_prefix)), frozenset(flag_prefix) & frozenset(b"is")
    )


def _tokenize(source: bytes, offset: int) -> Iterator[re.Match]:
    while offset < len(source):
        token = _TOKEN.match(source, offset)
        if not token or token["manner"]:
            raise ValueError(
                f"no automaton can run {source.decode()!r} from byte {offset} on"
            )
        yield token
        offset = token.end()


def _parse_group(tokens: Iterator[re.Match], flags: frozenset[int]) -> Alternation:
    """Consume tokens until the end of the current group or the pattern."""
    options = [[]]
    for token in tokens:
        match token.lastgroup:
            case "close":
                break
            case "bar":
                options.append([])
            case "open":
                group_flags = flags.union(token["on"] or b"").difference(
                    token["off"] or b""
                )
                options[-1].append(_parse_group(tokens, group_flags))
            case "repeat":
                options[-1][-1] = _parse_repeat(options[-1][-1], token["count"])
            case "byte":
                options[-1].append(_byte_set(token[0], flags))
    return Alternation(options)


def _parse_repeat(body: Part, quantifier: bytes) -> Repeat:
    bounds = _QUANTIFIER_SHORTHANDS.get(quantifier, quantifier).strip(b"{}").split(b",")
    return Repeat(body, int(bounds[0] or 0), int(bounds[-1]) if bounds[-1] else None)


@cache
def _byte_set(atom: bytes, flags: frozenset[int]) -> frozenset[int]:
    return frozenset(
        b"".join(re.findall(b"(?%b:%b)" % (bytes(flags), atom), bytes(range(256))))
    )
