"""Heuristic quality rules, run as a cascade that short-circuits at the first rule to reject a text.

Each rule's cost and selectivity are profiled on a sample. Rules are then ordered by rejections per unit cost, so
cheap, selective rules run before expensive ones. The order affects run time, but never which texts are kept.
"""

import string
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.llm.batches import (
    Columns,
    map_batches,
    slice_batches,
    as_utf8_text,
    with_computed_columns,
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# The sample is grouped by each text's set of failed rules, which yields at most 2 ** MAX_RULES rows.
MAX_RULES = 16

# Characters that are rare in prose, but common in markup, menus and spam.
SYMBOLS = b"#*$%&|<>"
_WHITESPACE = string.whitespace.encode()
_UPPER_CASE = string.ascii_uppercase.encode()
_NOT_LETTERS = (string.digits + string.punctuation).encode()
_ELLIPSES = (b"...", "…".encode())


class Text:
    """A text with lazily computed quality measures. Words are split on ASCII whitespace."""

    def __init__(self, utf8: bytes):
        self.utf8 = utf8

    def count(self, ascii_characters: bytes) -> int:
        return len(self.utf8) - len(self.utf8.translate(None, ascii_characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.utf8.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.utf8.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.utf8.decode()) - self.count(_WHITESPACE)

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a repeated word trigram, including its first occurrence."""
        first_seen: dict[tuple[bytes, ...], int] = {}
        trigrams = zip(self.words, self.words[1:], self.words[2:], strict=False)
        first_positions = map(first_seen.setdefault, trigrams, range(self.n_words))
        repeat_starts = {
            start
            for pos, first in enumerate(first_positions)
            if pos != first
            for start in (first, pos)
        }
        return len({start + offset for start in repeat_starts for offset in range(3)})


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Text], bool]


# The thresholds apply to any language that separates words with spaces.
RULES = (
    Rule("too_short", lambda text: text.n_words < 50),
    Rule("repeated_phrases", lambda text: 2 * text.n_repeat_words > text.n_words),
    Rule("repeated_lines", lambda text: 2 * text.n_dup_lines > len(text.lines)),
    Rule(
        "dominant_word",
        lambda text: max(Counter(text.words).values(), default=0) > 0.3 * text.n_words,
    ),
    Rule("symbols", lambda text: text.n_symbols > 0.02 * text.word_chars),
    Rule(
        "word_length",
        lambda text: not 3 * text.n_words <= text.word_chars <= 12 * text.n_words,
    ),
    Rule("upper_case", lambda text: 2 * text.count(_UPPER_CASE) > text.word_chars),
    Rule("few_letters", lambda text: 2 * text.count(_NOT_LETTERS) > text.word_chars),
    Rule(
        "teaser_lines",
        lambda text: sum(line.endswith(_ELLIPSES) for line in text.lines)
        > 2 + len(text.lines) / 3,
    ),
)


class Estimates(NamedTuple):
    """Profiling results from a sample: each rule's ``cost``, and the text count for each exact set of failed rules."""

    cost: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]


def estimate_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000
) -> Estimates:
    """Profile each rule independently on the executors, over a hash-based sample of about ``sample_rows`` documents."""
    if len({rule.name for rule in rules}) != len(rules) or len(rules) > MAX_RULES:
        raise ValueError(
            f"a cascade takes at most {MAX_RULES} rules, each with a name of its own"
        )

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            yield list(
                zip(
                    *(_profile_rules(rules, utf8) for utf8 in _as_utf8(batch["text"])),
                    strict=True,
                )
            )

    is_sampled = (
        F.pmod(F.xxhash64("doc_id"), F.lit(max(documents.count(), 1))) < sample_rows
    )
    sample = documents.filter(is_sampled).select(as_utf8_text("text").alias("text"))
    total_times = F.array(*[F.sum(F.col("times")[i]) for i in range(len(rules))])
    profiles = map_batches(
        sample, profile_batches, "rejecting array<string>, times array<long>"
    )
    groups = (
        profiles.groupBy("rejecting")
        .agg(F.count("*").alias("texts"), total_times.alias("times"))
        .collect()
    )
    cost = {
        rule.name: sum(group.times[i] for group in groups)
        for i, rule in enumerate(rules)
    }
    return Estimates(
        cost, {frozenset(group.rejecting): group.texts for group in groups}
    )


def order_rules(rules: Sequence[Rule], estimates: Estimates) -> list[Rule]:
    """Greedily order rules by rejections per unit cost, counting only texts that pass all earlier rules.

    Rules that reject no additional texts come last, cheapest first.
    """
    pending, ordered, outcomes = (
        sorted(rules, key=lambda rule: estimates.cost[rule.name]),
        [],
        estimates.outcomes,
    )
    while pending:
        rejections = [
            sum(count for names, count in outcomes.items() if rule.name in names)
            for rule in pending
        ]
        gains = [
            count / (estimates.cost[rule.name] + 1)
            for rule, count in zip(pending, rejections, strict=True)
        ]
        ordered.append(pending.pop(gains.index(max(gains))))
        outcomes = {
            names: count
            for names, count in outcomes.items()
            if ordered[-1].name not in names
        }
    return ordered


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Run the cascade on the full ``text``, adding a ``kept`` flag and ``rejected_by``, the first failed rule.

    Rule order depends on measured timings, so ``rejected_by`` can vary between runs for a text that fails several
    rules. The requested ``measures`` (a subset of ``MEASURES``) are added for every row, including rejected ones.

    Each input row, including duplicates, produces one output row. Null text is treated as empty, which the default
    rules reject. Other columns pass through, but any with the same name as an added column are overwritten.
    """
    cascade = order_rules(rules, estimate_rules(documents, rules, sample_rows))

    def evaluate_text(text: Text) -> tuple:
        rejected_by = next((rule.name for rule in cascade if rule.rejects(text)), None)
        return (
            *(getattr(text, name) for name in measures),
            rejected_by is None,
            rejected_by,
        )

    def run_cascade(texts: pa.Array) -> Columns:
        return list(
            zip(*(evaluate_text(Text(utf8)) for utf8 in _as_utf8(texts)), strict=True)
        )

    schema = (
        "".join(f"{name} long, " for name in measures)
        + "kept boolean, rejected_by string"
    )
    return with_computed_columns(documents, as_utf8_text("text"), run_cascade, schema)


def _profile_rules(rules: Sequence[Rule], utf8: bytes) -> tuple[list[str], list[int]]:
    failed_rules, durations_ns = [], []
    for rule in rules:
        start_ns = time.thread_time_ns()
        if rule.rejects(Text(utf8)):
            failed_rules.append(rule.name)
        durations_ns.append(time.thread_time_ns() - start_ns)
    return failed_rules, durations_ns


def _as_utf8(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()
