"""URL allow and block lists as a trie of reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The list is sent to every executor; a longer one must be split by top-level domain first.
MAX_RULES = 1_000_000


class UrlTrie:
    """Rules such as ``example.com/en/`` with a verdict each; the longest that fits an address decides.

    A rule fits its host, all subdomains, and every path that starts with the
    rule's. A longer host outranks a longer path. If a rule is listed as both, ``block`` wins.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]) -> None:
        self.root: dict = {}
        for count, (rule, verdict) in enumerate(rules, 1):
            if count > MAX_RULES:
                raise ValueError(f"more than {MAX_RULES} rules")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(str.maketrans(UPPER, LOWER)).split(".")):
                node = node.setdefault(label, {})
            *segments, start = (slash + path).split("/")
            node = node.setdefault("/", {})  # no host label holds a slash
            for segment in segments:
                node = node.setdefault(segment, {})
            starts = node.setdefault("/", {})
            if starts.get(start, (rule, ALLOW))[1] == ALLOW:
                starts[start] = (rule, verdict)

    @staticmethod
    def _longest_path(node: dict, segments: list[str]) -> tuple[str, str] | None:
        found = None
        for segment in segments:
            starts = node.get("/", {})
            if starts:
                for end in range(len(segment), -1, -1):
                    if segment[:end] in starts:
                        found = starts[segment[:end]]
                        break
            node = node.get(segment)
            if node is None:
                break
        return found

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The deciding ``(rule, verdict)``, or None."""
        node, found, segments = self.root, None, path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if "/" in node:
                found = self._longest_path(node["/"], segments) or found
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], otherwise: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages(url, ...)``, replacing columns of these names.

    Without a fitting rule, ``rule`` is null and ``verdict`` is ``otherwise``.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [trie.value.match(h, p) or (None, otherwise) for h, p in zip(host, path)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    host, path = url_parts(F.col("url"))
    parts = pages.withColumns({"host": host, "path": path}).withColumn("_judged", judged("host", "path"))
    return parts.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")
