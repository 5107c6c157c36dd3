"""Boolean trigram queries of regular expressions, for an inverted index in front of a regex."""

from __future__ import annotations

import itertools
from re import _constants as ops
from re import _parser as parser

#: Alternatives kept apart within one stretch of a pattern; more count as unknown text.
MOST = 64


def _literals(items) -> list[set[str] | None]:
    """The pattern as stretches: the strings a stretch may be, or None for unknown text."""
    out: list[set[str] | None] = []
    for op, value in items:
        if op is ops.LITERAL:
            part = [{chr(value).lower()}]
        elif op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
            part = [{chr(code).lower() for _, code in value}]
        elif op is ops.SUBPATTERN:
            part = _literals(value[-1])
        elif op is ops.BRANCH:
            ways = [_literals(way) for way in value[1]]
            known = all(len(way) == 1 and way[0] for way in ways)
            part = [set().union(*(way[0] for way in ways))] if known else [None]
        elif op is ops.MAX_REPEAT and value[:2] == (0, 1):
            inner = _literals(value[2])
            part = [inner[0] | {""}] if len(inner) == 1 and inner[0] else [None]
        elif op is ops.MAX_REPEAT and value[0] == value[1] == 1:
            part = _literals(value[2])
        elif op is ops.AT:
            part = []
        else:
            part = [None]
        for strings in part:
            if out and out[-1] and strings and len(out[-1]) * len(strings) <= MOST:
                out[-1] = {a + b for a, b in itertools.product(out[-1], strings)}
            else:
                out.append(strings)
    return out


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams of which every match of ``pattern`` contains one set whole.

    None if some match needs no trigram. The stretch whose shortest string is longest is used:
    ``(pass|secret)x?`` gives ``[{pas, ass}, {sec, ecr, cre, ret}]``.
    """
    stretches = [s for s in _literals(parser.parse(pattern)) if s and min(map(len, s)) >= 3]
    if not stretches:
        return None
    best = max(stretches, key=lambda s: (min(map(len, s)), -len(s)))
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in best}
    return sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)

