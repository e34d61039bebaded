"""Verdicts on page addresses: host rules, and pattern rules found by their rarest word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host, its subdomains, and the paths that begin with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


HOST_RULES = (
    HostRule("com", "/", "allow"),
    HostRule("example.com", "/en/", "block"),
    HostRule("www.example.com", "/en/", "allow"),
    HostRule("net", "/es/", "block"),
    HostRule("net", "/fr/", "block"),
)

#: Addresses to block.  ``*`` stands for any characters, ``^`` for a character
#: that ends a word, or an end of the address.  A pattern that starts with
#: ``||`` begins at a host or one of its parent domains, and one that starts with ``@@``
#: is an exception, which lets an address pass whatever blocks it.
BLOCKED = (
    "^gambling^", "^betting^", "^jackpot^", "^sex^", "^adserver^", "^popunder^",
    "^casino^", "^poker^", "^viagra^", "^porn^", "^xxx^", "^escort^", "^payday^loan*", "^torrent^download^",
    "^wp-login^", "^click^redirect*url=",
)


def _compiled(pattern: str) -> re.Pattern:
    parts = {"*": ".*", "^": r"(?:^|$|[^a-z0-9%])"}
    start = r"^[a-z0-9+.-]*://(?:[^/?#]*\.)?" if pattern.startswith("||") else ""
    return re.compile(start + "".join(parts.get(c) or re.escape(c) for c in pattern.removeprefix("||")))


def _whole_tokens(pattern: str) -> list[str]:
    """Words of the pattern that any matching address holds as whole words."""
    return [m.group() for m in _TOKEN.finditer(pattern)
            if m.start() and pattern[m.start() - 1] != "*" and pattern[m.end():m.end() + 1] not in ("", "*")]


def _frequencies(urls: DataFrame, patterns: tuple[str, ...]) -> dict[str, int]:
    """In how many addresses each word of the patterns occurs (no more rows than the patterns have words)."""
    asked = sorted({token for pattern in patterns for token in _whole_tokens(pattern.removeprefix("@@"))})
    known = urls.sparkSession.createDataFrame([(t,) for t in asked], "token string")
    words = F.array_distinct(F.regexp_extract_all(F.lower("url"), F.lit("[a-z0-9]+"), F.lit(0)))
    counted = urls.select(F.explode(words).alias("token")).join(F.broadcast(known), "token").groupBy("token").count()
    return {token: 0 for token in asked} | {row[0]: row[1] for row in counted.collect()}


class PatternIndex:
    """Patterns under their rarest word; those without a whole word are always tried."""

    def __init__(self, patterns: tuple[str, ...], frequencies: dict[str, int]):
        self.always, self.by_token, self.compiled = [], {}, {}
        for pattern in patterns:
            tokens = _whole_tokens(pattern.removeprefix("@@"))
            rarest = min(tokens, key=lambda t: (frequencies.get(t, 0), -len(t), t), default=None)
            (self.always if rarest is None else self.by_token.setdefault(rarest, [])).append(pattern)

    def _fits(self, pattern: str, url: str) -> bool:
        if pattern not in self.compiled:
            self.compiled[pattern] = _compiled(pattern.removeprefix("@@"))
        return self.compiled[pattern].search(url) is not None

    def blocks(self, url: str) -> bool:
        """Whether a pattern fits ``url`` and no exception does."""
        url = url.lower()
        tried = [*self.always, *(p for token in set(_TOKEN.findall(url)) for p in self.by_token.get(token, ()))]
        exceptions = [p for p in tried if p.startswith("@@")]
        return any(self._fits(p, url) for p in tried if not p.startswith("@@")) and not any(
            self._fits(p, url) for p in exceptions)


_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | None) -> tuple[str, str]:
    """What stands between the first ``://`` and the path, and the path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match(r"[^/?#]*", rest).group()
    return host.translate(_UPPER), re.match(r"[^?#]*", rest[len(host):]).group()


def best_rule(host: str, path: str, rules: dict[str, list[HostRule]]) -> HostRule | None:
    """The longest rule that fits; ``rules`` are those of each host."""
    labels = host.split(".")
    fitting = [rule for k in range(len(labels)) for rule in rules.get(".".join(labels[k:]), ())
               if path.startswith(rule.path)]
    return max(fitting, key=lambda rule: (len(rule.name), rule.name), default=None)


def judged_urls(pages: DataFrame, rules: tuple[HostRule, ...] = HOST_RULES,
                blocked: tuple[str, ...] | DataFrame = BLOCKED) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest host rule that fits decides.  Without one, ``rule`` is null
    and the address is blocked if it matches one of the ``blocked``
    patterns.  These are given as texts in the form of ``BLOCKED``, or as a
    table whose first column holds them; every task keeps the whole list, so it
    should stay below a million.  A null address has an empty host and path and is allowed.
    Only ``page_id`` and ``url`` are read.
    """
    urls = pages.select(F.col("page_id").cast("long"), "url")
    if isinstance(blocked, DataFrame):
        blocked = tuple(sorted(row[0] for row in blocked.select(blocked.columns[0]).distinct().collect() if row[0]))
    frequencies = _frequencies(urls, blocked)
    by_host: dict[str, list[HostRule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PatternIndex(blocked, frequencies)
        for batch in batches:
            out = []
            for url in batch.column(1).to_pylist():
                host, path = host_and_path(url)
                rule = best_rule(host, path, by_host)
                verdict = rule.verdict if rule else "block" if index.blocks(url or "") else "allow"
                out.append((host, path, rule and rule.name, verdict))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.string()) for c in columns]],
                ["page_id", "host", "path", "rule", "verdict"])

    return urls.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
