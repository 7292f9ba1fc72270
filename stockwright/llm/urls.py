"""URL filter: host rules first, then a weighted vocabulary of suspicious terms.

A rule such as ``example.net/en/`` names a host, with all its subdomains, and
the start of a path; the longest rule that fits decides.  A URL that no rule
fits is judged by its words: an Aho-Corasick automaton finds every vocabulary
term in one pass, a hit counts only where no letter or digit touches it, and
the URL is blocked on one strict term or on several distinct soft ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.url_terms import SOFT_TERMS, STRICT_TERMS

ALLOW, BLOCK = "allow", "block"

# Rules and terms travel to every task, so their number is bounded.
MAX_ENTRIES = 1_000_000

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class UrlJudge:
    """The rules and the vocabulary, compiled for one task."""

    def __init__(self, rules: Iterable[tuple[str, str]], strict: Iterable[str],
                 soft: Iterable[str], soft_limit: int) -> None:
        self.soft_limit = soft_limit
        self.by_host: dict[str, list[tuple[str, str, str]]] = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host.translate(_ASCII_LOWER), []).append(
                (slash + path, rule, verdict))
        self.terms = ahocorasick.Automaton()
        for weight, terms in ((0, soft), (1, strict)):
            for term in terms:
                for form in term.translate(_ASCII_LOWER).split("|"):
                    self.terms.add_word(form, (term, len(form), weight))
        if len(self.terms):
            self.terms.make_automaton()

    def rule(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, with its verdict."""
        best: tuple[str, str] | None = None
        suffix = host
        while suffix:
            for start, rule, verdict in self.by_host.get(suffix, ()):
                if path.startswith(start) and (best is None or len(rule) > len(best[0])):
                    best = rule, verdict
            suffix = suffix.partition(".")[2]
        return best

    def hits(self, url: str) -> tuple[int, int]:
        """How many distinct strict and soft terms stand alone in the URL."""
        if not len(self.terms):
            return 0, 0
        text = url.translate(_ASCII_LOWER)
        found: tuple[set[str], set[str]] = (set(), set())
        for last, (term, length, weight) in self.terms.iter(text):
            before, after = last - length, last + 1
            if (before < 0 or not text[before].isalnum()) and (
                    after == len(text) or not text[after].isalnum()):
                found[weight].add(term)
        return len(found[1]), len(found[0])

    def judge(self, url: str | None) -> tuple[str, str, str | None, str, int, int]:
        host, path = split_url(url)
        strict, soft = self.hits(url or "")
        fitting = self.rule(host, path)
        if fitting:
            return host, path, fitting[0], fitting[1], strict, soft
        bad = strict >= 1 or soft >= self.soft_limit
        return host, path, None, BLOCK if bad else ALLOW, strict, soft


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty without ``://``."""
    head, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    for i, c in enumerate(rest):
        if c in "/?#":
            host, rest = rest[:i], rest[i:]
            break
    else:
        host, rest = rest, ""
    path = rest.partition("#")[0].partition("?")[0]
    return host.translate(_ASCII_LOWER), path


def judge_urls(df: DataFrame, key: str, url: str, rules: Sequence[tuple[str, str]] = (),
               strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
               soft_limit: int = 2) -> DataFrame:
    """Judge every row's URL; no rows are moved between tasks.

    ``rules`` are (verdict, rule) pairs.  A term can have several forms, written
    ``bet|bets``, which count as one.  Returns the key column, ``host``,
    ``path``, ``rule`` (null if none fits), ``verdict``, ``strict_hits`` and
    ``soft_hits``.  A null or empty URL, or one without ``://``, has an empty
    host and path; its text is still searched.  Repeated rows each get a row,
    other columns are ignored, and an empty table gives an empty result.
    """
    if len(rules) + len(strict) + len(soft) > MAX_ENTRIES:
        raise ValueError(f"more than {MAX_ENTRIES} rules and terms")
    source = df.select(F.col(key).alias("_key"), F.col(url).cast("string").alias("_url"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = UrlJudge(rules, strict, soft, soft_limit).judge
        for batch in batches:
            rows = list(map(judge, batch.column(1).to_pylist()))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.string()] * 4 + [pa.int32()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["_key", "host", "path", "rule", "verdict", "strict_hits", "soft_hits"])

    kind = source.schema["_key"].dataType.simpleString()
    schema = (f"_key {kind}, host string, path string, rule string, verdict string, "
              "strict_hits int, soft_hits int")
    return source.mapInArrow(judged, schema).withColumnRenamed("_key", key)
