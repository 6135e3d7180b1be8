"""Classify URLs by rules and host scores from the link graph, using only Spark SQL functions.

Trust propagates along links from trusted seed hosts (TrustRank; Gyongyi et al., 2004). Distrust propagates backwards
from blocked seeds (Krishnan and Raj, 2006): linking to spam is suspicious, being linked from it is not.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
)

from riskflow.functions.literals import constant_array
from riskflow.llm.frames import nest_columns, keep, scratch_tables, unnest_columns
from riskflow.operators.skew import lookup_join

ALLOW, BLOCK = "allow", "block"

_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    spam_words: Sequence[str] = (),
    seeds: DataFrame | None = None,
    min_distrust: float = 0.01,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to ``pages`` (``url``, ``html``).

    The longest matching rule applies, and block rules win ties. A page with no matching rule is blocked if its host's
    distrust is at least ``min_distrust`` and exceeds its trust. A host is a blocked seed if its name contains one of
    the ``spam_words`` or rules block most of its pages, and otherwise a trusted seed if they allow most. ``seeds``
    (``host``, ``verdict``) adds seed lists of any size. Scores are accurate to within ``tolerance``, and to within a
    tenth of ``min_distrust``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null HTML has no links. Every
    row gets a verdict, including duplicates, and existing columns with the output names are replaced.
    """
    host = extract_host("url")
    path = extract_path("url")
    with_rules = (
        nest_columns(pages, host=host, path=path)
        .withColumn("ruling", _match_longest_rule(rules))
        .select("*", "ruling.*")
    )
    all_seeds = _select_seed_hosts(with_rules, spam_words)
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select(_ascii_lower("host"), "verdict"))
    if min_distrust > 0:
        tolerance = min(tolerance, min_distrust / 10)
    scores = compute_host_scores(
        extract_host_links(pages), all_seeds, damping=damping, tolerance=tolerance
    )

    scored = lookup_join(with_rules, scores, ["host"]).fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    classified = scored.withColumn(
        "verdict", coalesce("verdict", when(is_distrusted, BLOCK), lit(ALLOW))
    )
    return unnest_columns(
        classified, "host", "path", "rule", "verdict", "trust", "distrust"
    )


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if absent."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (``source``, ``target``) host pairs from the anchor tags in ``pages``, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINK_HOST_PATTERN)))
    links = pages.select(
        extract_host("url").alias("source"), explode(targets).alias("target")
    )
    return (
        links.withColumn("target", _ascii_lower("target"))
        .filter("source <> '' AND source <> target")
        .distinct()
    )


def compute_host_scores(
    links: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Run personalised PageRank: ``trust`` forwards from allowed ``seeds``, ``distrust`` backwards from blocked ones.

    Each seed starts with a mass of 1, so scores are comparable across graph sizes. A host splits a ``damping`` fraction
    of its incoming mass equally among its neighbours. Iteration stops once the residual mass could not add more than
    ``tolerance`` to a score, even if it all reached one host. Unreached hosts are omitted.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1) and tolerance above 0")
    forward_edge = struct(
        lit(ALLOW).alias("verdict"),
        col("source").alias("host"),
        col("target").alias("next"),
    )
    reverse_edge = struct(
        lit(BLOCK).alias("verdict"),
        col("target").alias("host"),
        col("source").alias("next"),
    )
    join_keys = ["verdict", "host"]
    with scratch_tables(links.sparkSession) as materialize:
        edges = materialize(links.select(inline(array(forward_edge, reverse_edge))))
        degrees = materialize(edges.groupBy(*join_keys).count())
        deltas = [
            materialize(
                seeds.filter("host <> ''")
                .select(*join_keys)
                .distinct()
                .withColumn("mass", lit(1.0))
            )
        ]
        while any(
            mass * damping / (1 - damping) > tolerance
            for mass in _total_mass_by_verdict(deltas[-1]).values()
        ):
            contributions = (
                deltas[-1]
                .join(degrees, join_keys)
                .select(
                    *join_keys, (damping * col("mass") / col("count")).alias("mass")
                )
            )
            incoming = lookup_join(edges, contributions, join_keys, "inner").groupBy(
                "verdict", col("next").alias("host")
            )
            deltas.append(materialize(incoming.agg(F.sum("mass").alias("mass"))))
        totals = (
            reduce(DataFrame.union, deltas)
            .groupBy("host")
            .pivot("verdict", [ALLOW, BLOCK])
            .sum("mass")
        )
        return keep(totals.toDF("host", "trust", "distrust").fillna(0.0))


def _total_mass_by_verdict(delta: DataFrame) -> dict[str, float]:
    return dict(
        delta.filter(col("verdict").isin(ALLOW, BLOCK))
        .groupBy("verdict")
        .sum("mass")
        .collect()
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(unknown)}")
    dotted_host = concat(lit("."), "host")
    rule_matches = (
        when(
            dotted_host.endswith(_ascii_lower(lit(f".{rule.host}")))
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    )
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _select_seed_hosts(pages: DataFrame, spam_words: Sequence[str]) -> DataFrame:
    def is_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    has_spam_word = arrays_overlap(
        split("host", "[^a-z]+"), constant_array(spam_words, "string")
    )
    verdict = when(has_spam_word | is_majority(BLOCK), BLOCK).when(
        is_majority(ALLOW), ALLOW
    )
    return pages.groupBy("host").agg(verdict.alias("verdict")).dropna()


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
