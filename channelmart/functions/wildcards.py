"""Wildcard keyword matching: ``%`` matches any sequence, ``_`` any one character, and backslash escapes the next.

Spark's ``LIKE`` is similar, but it rejects a backslash before an ordinary character, misses emoji next to a
wildcard, and backtracks heavily on patterns with many ``%``.
"""

import re
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each segment between two percent signs becomes an atomic group to prevent backtracking into it.
_WILDCARDS = {"%": ")(?>.*?", "_": "."}


class Pattern(NamedTuple):
    """Matches text that contains ``literal`` and also matches ``regex``, if one is set."""

    literal: str
    regex: str | None

    def matches(self, text: Column) -> Column:
        contains_literal = text.contains(self.literal)
        return (
            contains_literal
            if self.regex is None
            else contains_literal & text.rlike(self.regex)
        )


def contains_pattern(keyword: str) -> Pattern:
    """Compile ``%keyword%`` into a ``Pattern``."""
    tokens = re.findall(r"\\.|.", f"%{keyword}%", flags=re.DOTALL)
    literals = [
        "".join(token[-1] for token in group)
        for is_wildcard, group in groupby(tokens, key=lambda token: token in _WILDCARDS)
        if not is_wildcard
    ]
    longest_literal = max(literals, key=len, default="")
    if len(literals) <= 1 and "_" not in tokens and tokens[-1] == "%":
        return Pattern(longest_literal, None)
    regex_body = "".join(
        _WILDCARDS.get(token) or f"\\x{{{ord(token[-1]):x}}}" for token in tokens
    )
    return Pattern(longest_literal, rf"(?s)\A(?>{regex_body}\z)")


def pattern_columns(keyword: Column) -> dict[str, Column]:
    """Build ``literal`` and ``regex`` columns equivalent to ``contains_pattern`` for a column of keywords."""
    pattern = F.concat(F.lit("%"), keyword, F.lit("%"))
    literal_regex = r"(?:\\.|[^%_\\])++"
    segments = F.regexp_extract_all(pattern, F.lit(f"(?s){literal_regex}"), 0)
    literals = F.transform(
        segments, lambda segment: F.regexp_replace(segment, r"(?s)\\(.)", "$1")
    )
    longest_literal = F.array_max(
        F.transform(
            literals, lambda text: F.struct(F.octet_length(text), text.alias("text"))
        )
    )
    # Once every literal character is wrapped in \Q...\E, any % or _ not followed by \E is a wildcard.
    regex_body = F.regexp_replace(pattern, r"(?s)\\(.)|([^%_])", r"\\Q$1$2\\E")
    for wildcard, regex in _WILDCARDS.items():
        regex_body = F.regexp_replace(regex_body, rf"{wildcard}(?!\\E)", regex)
    is_plain_substring = pattern.rlike(rf"(?s)\A%++(?:{literal_regex}%++)?\z")
    return {
        "literal": F.coalesce(longest_literal["text"], F.lit("")),
        "regex": F.when(
            ~is_plain_substring,
            F.concat(F.lit(r"(?s)\A(?>"), regex_body, F.lit(r"\z)")),
        ),
    }
