"""URL allowlists and blocklists, stored as a broadcast trie of reversed host labels and path segments.

Lookup cost scales with the number of labels and segments in the URL, regardless of list size.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract, translate

from shelfrank.llm.frames import (
    BROADCAST_BYTES,
    apply_row_udf,
    sanitize_text,
    with_struct_fields,
)

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Trie nodes are dicts keyed by host label or path segment, so "/" is a safe sentinel key. Under it,
# a host node stores its path trie, and a path node stores its rules keyed by final segment prefix.
_PATHS = _RULES = "/"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host after the first `://` up to `/`, `?` or `#`; empty if absent."""
    host = regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path after the host up to `?` or `#`; empty if absent."""
    return regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, 2)


def build_trie(rules: Iterable[UrlRule], most_chars: int = BROADCAST_BYTES) -> dict:
    """Build a trie from `rules`, raising ValueError if they are invalid or exceed `most_chars` in total."""
    trie, total_chars = {}, 0
    for verdict, host, path in rules:
        if (
            verdict not in (ALLOW, BLOCK)
            or not host
            or "/" in host
            or path[:1] not in ("", "/")
        ):
            raise ValueError(f"not a valid rule: {(verdict, host, path)}")
        if (total_chars := total_chars + len(host) + len(path)) > most_chars:
            raise ValueError(
                f"rules of over {most_chars} characters are too many to broadcast"
            )
        host = host.translate(_TO_LOWER)
        *segments, segment_prefix = path.split("/")
        node = trie
        for key in [*reversed(host.split(".")), _PATHS, *segments, _RULES]:
            node = node.setdefault(key, {})
        if verdict == BLOCK or segment_prefix not in node:
            node[segment_prefix] = (host + path, verdict)
    return trie


def _match_path(node: dict | None, path: str) -> tuple[str, str] | None:
    best_match = None
    for segment in path.split("/"):
        if node is None:
            break
        if rules := node.get(_RULES):
            # Scan the smaller set: the rules at this node or the prefixes of the segment.
            scan_rules = len(rules) <= len(segment)
            prefixes = (
                rules if scan_rules else (segment[:n] for n in range(len(segment) + 1))
            )
            matches = [
                prefix
                for prefix in prefixes
                if prefix in rules and segment.startswith(prefix)
            ]
            best_match = rules[max(matches, key=len)] if matches else best_match
        node = node.get(segment)
    return best_match


def find_longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Return the name and verdict of the rule matching the longest host, then longest path, or None."""
    best_match, node = None, trie
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            break
        best_match = _match_path(node.get(_PATHS), path) or best_match
    return best_match


def apply_url_rules(
    df: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add `host`, `path`, the matched `rule` and its `verdict`, replacing columns with those names.

    Block takes precedence when an entry is both allowed and blocked. If no rule matches, as with a
    null URL or one without `://`, the rule is null and the verdict is `default`. Ports are treated
    as part of the host, and URLs are not percent-decoded. Duplicate rows are preserved.
    """
    trie = df.sparkSession.sparkContext.broadcast(build_trie(rules))

    def match_url(host: str, path: str) -> tuple[str | None, str]:
        return find_longest_match(trie.value, host, path) or (None, default)

    parsed = df.withColumns({"host": url_host(df[url]), "path": url_path(df[url])})
    rule_match = apply_row_udf(
        match_url, "rule string, verdict string", parsed["host"], parsed["path"]
    )
    return with_struct_fields(parsed, rule_match)
