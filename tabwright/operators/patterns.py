"""Many LIKE patterns at once, with each text read once.

The longest literal piece of every pattern goes into one Aho-Corasick
automaton. A pass over a text finds the patterns whose piece it holds, and
only these are compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PART = re.compile(r"\\(?P<escaped>[\\%_])|(?P<any>%)|(?P<one>_)|(?P<plain>[^\\%_]+)", re.S)


def _parts(pattern: str) -> list[tuple[str, str]]:
    """(kind, text) of each part: ``any``, ``one`` or ``plain``, with neighbouring plain text joined."""
    out: list[tuple[str, str]] = []
    at = 0
    while at < len(pattern):
        found = _PART.match(pattern, at)
        if not found:
            raise ValueError(f"a backslash stands before \\, % or _ only: {pattern!r}")
        kind, text, at = found.lastgroup, found[found.lastgroup], found.end()
        if kind in ("escaped", "plain"):
            kind = "plain"
            if out and out[-1][0] == "plain":
                text = out.pop()[1] + text
        out.append((kind, text))
    return out


def _whole(parts: list[tuple[str, str]]) -> re.Pattern:
    """The pattern for a full match; pieces between two ``%`` settle on their first place, so nothing is retried."""
    pieces = [""]
    for kind, text in parts:
        if kind == "any":
            pieces.append("")
        else:
            pieces[-1] += "." if kind == "one" else re.escape(text)
    if len(pieces) == 1:
        return re.compile(pieces[0], re.S)
    return re.compile(pieces[0] + "".join(f"(?>.*?{p})" for p in pieces[1:-1]) + ".*" + pieces[-1], re.S)


class PatternSet:
    """Finds the numbers of all patterns that a text matches."""

    def __init__(self, patterns: Sequence[str]):
        parts = [_parts(p) for p in patterns]
        self.whole, self.always = [_whole(p) for p in parts], []
        by_piece: dict[str, list[int]] = {}
        for i, own in enumerate(parts):
            piece = max((t for kind, t in own if kind == "plain"), key=len, default="")
            (by_piece.setdefault(piece, []) if piece else self.always).append(i)
        self.pieces = ahocorasick.Automaton()
        for piece, users in by_piece.items():
            self.pieces.add_word(piece, users)
        if by_piece:
            self.pieces.make_automaton()

    def matching(self, text: str) -> list[int]:
        some = set(self.always)
        if len(self.pieces):
            for _, users in self.pieces.iter(text):
                some.update(users)
        return sorted(i for i in some if self.whole[i].fullmatch(text))


def like_any(c: str | Column, patterns: Sequence[str], ignore_case: bool = False) -> Column:
    """The patterns that each value is LIKE, in the order given; NULL for NULL.

    Every task holds all patterns, so they should be thousands, not millions.
    """
    patterns = list(patterns)
    searched = [p.lower() for p in patterns] if ignore_case else patterns
    for p in searched:
        _parts(p)  # a wrong pattern fails here, not in a task

    @F.pandas_udf("array<string>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = PatternSet(searched)
        for texts in batches:
            yield pd.Series([None if t is None else [patterns[i] for i in known.matching(t)] for t in texts], dtype=object)

    col = F.col(c) if isinstance(c, str) else c
    return find(F.lower(col) if ignore_case else col)


def filter_like_any(df: DataFrame, c: str, patterns: Sequence[str], ignore_case: bool = False) -> DataFrame:
    """Rows whose value is LIKE at least one of many patterns."""
    return df.filter(F.size(like_any(c, patterns, ignore_case)) > 0)
