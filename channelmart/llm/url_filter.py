"""URL filtering with explicit allow/block rules and a weighted vocabulary as the fallback."""

import re
import string
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from channelmart.llm.batches import Columns, as_utf8_text, with_computed_columns

ALLOW, BLOCK = "allow", "block"

# Terms rarely seen outside pornography, gambling, pharma spam and piracy sites. A single match blocks the URL.
STRICT_TERMS = (
    *(
        "porn",
        "porno",
        "pornos",
        "xxx",
        "hentai",
        "camgirl",
        "camgirls",
        "sexcam",
        "sex cam",
        "live sex",
    ),
    *(
        "casino",
        "casinos",
        "sportsbook",
        "slot machines",
        "viagra",
        "cialis",
        "warez",
        "keygen",
        "payday loans",
    ),
)
# Terms that also have benign uses, weighted by how strongly they indicate such sites, spam or ad servers.
SOFT_TERMS = {
    **dict.fromkeys(
        (
            "adult",
            "sex",
            "sexy",
            "nude",
            "naked",
            "erotic",
            "escort",
            "escorts",
            "fetish",
            "hookup",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "bet",
            "bets",
            "betting",
            "gambling",
            "poker",
            "roulette",
            "slots",
            "jackpot",
            "lottery",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "pills",
            "steroids",
            "replica",
            "torrent",
            "crack",
            "spam",
            "ads",
            "adserver",
            "backlinks",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "free",
            "cheap",
            "buy",
            "win",
            "bonus",
            "cash",
            "discount",
            "download",
            "hot",
            "girls",
        ),
        0.5,
    ),
    **dict.fromkeys(
        (
            "x",
            "18",
            "cams",
            "dating",
            "pharmacy",
            "track",
            "tracker",
            "click",
            "banner",
            "farm",
        ),
        0.5,
    ),
}
# Query parameters and fragments are often set by the referrer, so soft terms found there are down-weighted.
PARAMETER_WEIGHT = 0.5

_URL_PATTERN = re.compile(
    r"://(?P<host>[^/?#]*)(?P<path>[^?#]*)(?P<parameters>.*)", re.DOTALL
)
_SEPARATORS = re.compile(r"[\W_]+")
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class UrlRule(NamedTuple):
    """An allow or block rule that matches a host and all its subdomains, with ``path`` as a path prefix."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


class UrlRuleIndex:
    """Rules indexed by host, so matching a URL takes one lookup per domain label regardless of the rule count."""

    def __init__(self, rules: Iterable[UrlRule]):
        self._by_host: dict[str, list[UrlRule]] = defaultdict(list)
        for rule in rules:
            if rule.verdict not in (ALLOW, BLOCK) or not rule.host:
                raise ValueError(
                    f"a rule needs a host and the verdict {ALLOW} or {BLOCK}: {rule}"
                )
            self._by_host[rule.host.translate(_LOWER_ASCII)].append(rule)
        self._most_labels = max(
            (host.count(".") + 1 for host in self._by_host), default=0
        )

    def find(self, host: str, path: str) -> UrlRule | None:
        """Return the longest matching rule, if any. Block rules take precedence on ties."""
        labels = host.split(".")
        domains = (
            ".".join(labels[-count:])
            for count in range(1, min(len(labels), self._most_labels) + 1)
        )
        matches = (
            rule
            for domain in domains
            for rule in self._by_host.get(domain, ())
            if path.startswith(rule.path)
        )
        return max(
            matches,
            key=lambda rule: (len(rule.name), rule.verdict == BLOCK, rule.name),
            default=None,
        )


class TermMatches(NamedTuple):
    """The distinct strict and soft terms matched in a URL, and the total weight of the soft terms."""

    strict_terms: list[str]
    soft_terms: list[str]
    soft_weight: float


class UrlVocabulary:
    """Rejects URLs with any strict term, or whose distinct soft terms meet ``min_soft_terms`` and ``min_soft_weight``.

    An Aho-Corasick automaton finds all terms in a single pass. Terms match only at word boundaries, so ``casino24``
    matches but ``essex`` does not. A space in a term matches any separator.
    """

    def __init__(
        self,
        strict: Collection[str] = STRICT_TERMS,
        soft: Mapping[str, float] = SOFT_TERMS,
        min_soft_terms: int = 2,
        min_soft_weight: float = 1.5,
    ):
        self._strict = frozenset(strict)
        self._soft = dict(soft)
        self._min_soft_terms = min_soft_terms
        self._min_soft_weight = min_soft_weight
        self._automaton = ahocorasick.Automaton()
        for term in (*soft, *strict):
            self._automaton.add_word(
                pattern := _normalize_text(term).strip(), (term, len(pattern))
            )
        self._automaton.make_automaton()

    def search(self, location: str, parameters: str = "") -> TermMatches:
        scale = dict.fromkeys(
            self._terms(parameters), PARAMETER_WEIGHT
        ) | dict.fromkeys(self._terms(location), 1.0)
        soft = sorted(scale.keys() - self._strict)
        return TermMatches(
            sorted(scale.keys() & self._strict),
            soft,
            sum(self._soft[term] * scale[term] for term in soft),
        )

    def rejects(self, matches: TermMatches) -> bool:
        meets_soft_thresholds = (
            len(matches.soft_terms) >= self._min_soft_terms
            and matches.soft_weight >= self._min_soft_weight
        )
        return bool(matches.strict_terms) or meets_soft_thresholds

    def _terms(self, text: str) -> Iterator[str]:
        padded = f" {_normalize_text(text)} "
        for end, (term, length) in (
            self._automaton.iter(padded) if len(self._automaton) else ()
        ):
            start = end - length + 1
            if _is_boundary(padded[start - 1], padded[start]) and _is_boundary(
                padded[end + 1], padded[end]
            ):
                yield term


def filter_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule] = (),
    vocabulary: UrlVocabulary | None = None,
) -> DataFrame:
    """Classify each ``url``, adding its ``host``, ``path``, matching ``rule``, ``verdict`` and vocabulary matches.

    A matching rule takes precedence over the vocabulary. The host is everything between ``://`` and the path, with
    ASCII letters lowercased. A URL that is null or lacks ``://`` has an empty host and path, so only the vocabulary
    applies. URLs are searched in full regardless of length. Returns one row per input row, including duplicates. Other
    columns pass through, but any that share a name with an output column are overwritten.
    """
    rule_index = UrlRuleIndex(rules)
    matcher = vocabulary or UrlVocabulary()

    def classify_url(url: str) -> tuple:
        parts = _URL_PATTERN.search(url)
        host, path = (
            (parts["host"].translate(_LOWER_ASCII), parts["path"])
            if parts
            else ("", "")
        )
        matches = (
            matcher.search(host + path, parts["parameters"])
            if parts
            else matcher.search(url)
        )
        if rule := rule_index.find(host, path):
            return host, path, rule.name, rule.verdict, *matches
        return host, path, None, BLOCK if matcher.rejects(matches) else ALLOW, *matches

    def classify_batch(urls: pa.Array) -> Columns:
        return list(zip(*map(classify_url, urls.to_pylist()), strict=True))

    schema = """
        host string, path string, rule string, verdict string,
        strict_terms array<string>, soft_terms array<string>, soft_weight double
    """
    return with_computed_columns(pages, as_utf8_text("url"), classify_batch, schema)


def _normalize_text(text: str) -> str:
    return _SEPARATORS.sub(" ", unquote(text).lower())


def _is_boundary(adjacent_char: str, match_char: str) -> bool:
    return adjacent_char == " " or adjacent_char.isdigit() != match_char.isdigit()
