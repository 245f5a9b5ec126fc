"""URL allow/block filtering with site rules and glob rules, all matched simultaneously without a shuffle."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.columns import temp_column_name, to_valid_text
from feedmill.llm.glob_automaton import GlobAutomaton, escape_glob
from feedmill.llm.tasks import BroadcastObject
from feedmill.llm.urls import canonical_url, url_host, url_path

ALLOW, BLOCK = "allow", "block"
# Limits the size of the broadcast automaton. Use a join for longer lists of plain hosts.
MAX_PATTERN_CHARS = 2_000_000

_VERDICT_COLUMNS = ("rule", "decided_by", "verdict")


@dataclass(frozen=True)
class SiteRule:
    """A rule that allows or blocks paths starting with ``path`` on a ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def patterns(self) -> tuple[str, ...]:
        if not self.path.startswith("/"):
            raise ValueError(
                f"the path of the rule for {self.host} must start with a slash"
            )
        site = escape_glob(self.host.lower() + self.path)
        return f"{site}**", f"*.{site}**"


@dataclass(frozen=True)
class GlobRule:
    """A rule that allows or blocks canonical URLs matching the glob ``name``; see :class:`GlobAutomaton` for syntax."""

    verdict: str
    name: str

    @property
    def patterns(self) -> tuple[str, ...]:
        return (self.name,)


def build_host_block_rules(words: Sequence[str]) -> list[GlobRule]:
    """Build rules that block hosts containing any of the words as a label or a hyphen-delimited part of a label."""
    return [
        GlobRule(BLOCK, f"{prefix}{escape_glob(word)}{suffix}*/**")
        for word in words
        for prefix in ("", "*.", "*-")
        for suffix in ".-"
    ]


def apply_url_rules(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    glob_rules: Sequence[GlobRule] = (),
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``decided_by`` and ``verdict`` columns for each ``url``.

    ``rule`` is the longest site rule matching the raw host and path, and takes precedence. If there is none, the
    canonical URL is matched against the site rules, so that a port or percent-encoding cannot bypass them, and then
    against the glob rules, longest first. Block rules win ties in length. ``decided_by`` names the rule that
    determined the verdict, and is null when ``default`` applies.

    A null URL or one without ``://`` has an empty host and path. URLs are never truncated. All rows and other columns
    are preserved; existing columns with the output names are replaced. Empty input yields an empty result.
    """
    sorted_rules = [
        rule
        for rules in (site_rules, glob_rules)
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    pattern_rules = [rule for rule in sorted_rules for _ in rule.patterns]
    patterns = [pattern for rule in sorted_rules for pattern in rule.patterns]
    if sum(map(len, patterns)) > MAX_PATTERN_CHARS:
        raise ValueError(
            f"the rules make more than {MAX_PATTERN_CHARS} characters of patterns"
        )
    num_site_patterns = sum(isinstance(rule, SiteRule) for rule in pattern_rules)
    broadcast_rules = BroadcastObject(
        pages.sparkSession,
        _CompiledRules(
            GlobAutomaton(patterns[:num_site_patterns]),
            GlobAutomaton(patterns),
            np.array([*(rule.name for rule in pattern_rules), None], object),
            np.array([*(rule.verdict for rule in pattern_rules), default], object),
        ),
    )

    @F.arrow_udf("struct<rule: string, decided_by: string, verdict: string>")
    def evaluate_rules(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for sites, urls in batches:
            yield broadcast_rules.value.judge(sites.to_pylist(), urls.to_pylist())

    result_col = temp_column_name("judgement")
    with_url_parts = pages.withColumns(
        {"host": url_host("url"), "path": url_path("url")}
    )
    with_verdicts = with_url_parts.withColumn(
        result_col, evaluate_rules(F.concat("host", "path"), to_valid_text("url"))
    )
    fields = {name: F.col(result_col)[name] for name in _VERDICT_COLUMNS}
    return with_verdicts.withColumns(fields).drop(result_col)


@dataclass(frozen=True)
class _CompiledRules:
    site_rules: GlobAutomaton
    all_rules: GlobAutomaton
    # One entry per pattern, plus a final entry used when nothing matches.
    names: np.ndarray
    verdicts: np.ndarray

    def judge(self, sites: list[str], urls: list[str]) -> pa.StructArray:
        raw_matches = self.site_rules.first_matches(sites)
        final_matches = raw_matches.copy()
        unmatched_rows = np.flatnonzero(raw_matches < 0)
        final_matches[unmatched_rows] = self.all_rules.first_matches(
            [canonical_url(urls[row]) for row in unmatched_rows]
        )
        fields = (
            self.names[raw_matches],
            self.names[final_matches],
            self.verdicts[final_matches],
        )
        return pa.StructArray.from_arrays(
            [pa.array(values, pa.string()) for values in fields], _VERDICT_COLUMNS
        )
