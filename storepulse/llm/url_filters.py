"""Allow or block URLs using explicit rules, falling back to host reputation in the link graph.

Trust propagates forward along links from trusted hosts (TrustRank; Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust
propagates backward from blocked hosts to the hosts that link to them (Anti-TrustRank; Krishnan and Raj, 2006).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    translate,
    when,
)

from storepulse.llm.frames import join_side
from storepulse.storage.scratch import save

ALLOW, BLOCK = "allow", "block"
# A third score type, propagated alongside the allow and block scores.
EXPOSURE = "exposure"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the attributes of an anchor tag. Comments and scripts are matched only to skip them.
ANCHOR_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|a(\s[^<>]*+))"
HREF_HOST_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s]++)"""
NOFOLLOW_PATTERN = r"""(?i)\srel\s*=\s*["']?[a-z ]*\b(?:nofollow|sponsored|ugc)\b"""
# A host whose name contains any of these words becomes a blocked seed.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)
CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for ``host`` and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_host_and_path() -> tuple[Column, Column]:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2))
    return _ascii_lower(host).alias("host"), path.alias("path")


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host follows the first ``://`` and is ASCII-lowercased. The path ends at ``?`` or ``#``. Both are empty if the
    URL is null or has no ``://``. Block rules take precedence among rules of equal length.
    """
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    parsed = pages.select("page_id", *_extract_host_and_path())
    return parsed.withColumn("winner", coalesce(*rule_matches, no_match)).select(
        *parsed.columns, "winner.*"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract cross-host edges ``(host, target, weight)`` from ``html``, weighted by the number of linking pages.

    Links in comments and scripts are ignored, as are links marked ``nofollow``, ``sponsored`` or ``ugc``.
    """
    anchors = regexp_extract_all(col("html").cast("string"), lit(ANCHOR_PATTERN), 1)
    followable = F.filter(
        anchors, lambda anchor: anchor.contains("//") & ~anchor.rlike(NOFOLLOW_PATTERN)
    )
    targets = array_distinct(
        transform(
            followable,
            lambda anchor: _ascii_lower(regexp_extract(anchor, HREF_HOST_PATTERN, 1)),
        )
    )
    links = pages.select(_extract_host_and_path()[0], explode(targets).alias("target"))
    external_links = links.filter("host != '' AND target != '' AND host != target")
    return external_links.groupBy("host", "target").agg(count("*").alias("weight"))


def seeds_from_rules(
    rule_results: DataFrame, suspect_words: Sequence[str] = SUSPECT_WORDS
) -> DataFrame:
    """Return ``(host, verdict)`` seeds for hosts with a suspect name or one rule verdict on over half their pages."""

    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    is_suspect = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(suspect_words)).cast("array<string>")
    )
    verdict = when(is_suspect | has_majority(BLOCK), BLOCK).when(
        has_majority(ALLOW), ALLOW
    )
    return rule_results.groupBy("host").agg(verdict.alias("verdict")).dropna()


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    iterations: int = 20,
    with_exposure: bool = False,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from the distinct ``(host, verdict)`` ``seeds``.

    Both are personalised PageRank scores that sum to 1, computed in a single loop. Random walks restart at the seeds
    on reaching a dangling node. This scales all scores uniformly, so it is handled by normalising once at the end.

    ``with_exposure`` adds ``exposure``: the probability that a random walk from the host, continuing with probability
    ``damping``, reaches a blocked seed. Unlike distrust, it is not divided among the hosts that link to that seed.
    """
    directed = links.selectExpr(
        f"stack(2, '{ALLOW}', host, target, '{BLOCK}', target, host) AS (verdict, host, target)",
        "weight",
    )
    directed = save(directed.dropna().filter("weight > 0"), "links").rows
    out_weights = save(
        directed.groupBy("verdict", "host").agg(F.sum("weight").alias("outgoing")),
        "senders",
    )
    share = (damping * col("weight") / col("outgoing")).alias("share")
    edges = directed.join(join_side(out_weights), ["verdict", "host"]).select(
        "verdict", "host", "target", share
    )
    seeds = seeds.select("verdict", "host", lit(1.0).alias("score"))
    if with_exposure:
        blocked = save(
            seeds.filter(col("verdict") == BLOCK).withColumn("verdict", lit(EXPOSURE)),
            "blocked",
        )
        # Exposure propagates backward, but is weighted by each link's share of the linking host's outgoing weight.
        forward_edges = edges.filter(col("verdict") == ALLOW).join(
            join_side(blocked), "host", "left_anti"
        )
        edges = edges.union(
            forward_edges.select(lit(EXPOSURE), "target", "host", "share")
        )
        seeds = seeds.union(blocked.rows)
    edges = save(edges, "edges").rows

    seed_scores = checkpoint = save(seeds, "seeds")
    # Every scored host is a seed or has outgoing edges in the opposite direction, which bounds the size of the scores.
    can_broadcast = out_weights.is_small and seed_scores.is_small
    scores = seed_scores.rows
    for remaining in reversed(range(iterations if out_weights.count else 0)):
        scored_edges = edges.join(
            broadcast(scores) if can_broadcast else scores, ["verdict", "host"]
        )
        contributions = scored_edges.select(
            "verdict", "target", col("score") * col("share")
        )
        scores = (
            seed_scores.rows.union(contributions)
            .groupBy("verdict", "host")
            .agg(F.sum("score").alias("score"))
        )
        # Checkpoint large score tables every iteration so that AQE can split partitions skewed by high-degree hosts.
        if remaining % CHECKPOINT_INTERVAL == 0 or not can_broadcast:
            previous = checkpoint
            checkpoint = save(scores, "scores")
            scores = checkpoint.rows
            if previous is not seed_scores:
                previous.release()
    totals = dict(scores.groupBy("verdict").sum("score").collect())

    def sum_scores(verdict: str) -> Column:
        return F.sum(when(col("verdict") == verdict, col("score")).otherwise(0))

    def normalise(verdict: str) -> Column:
        return sum_scores(verdict) / totals.get(verdict, 1)

    exposure = [sum_scores(EXPOSURE).alias("exposure")] if with_exposure else []
    return scores.groupBy("host").agg(
        normalise(ALLOW).alias("trust"), normalise(BLOCK).alias("distrust"), *exposure
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    links: DataFrame | None = None,
    seeds: DataFrame | None = None,
    max_ratio: float = 2.0,
    min_exposure: float = 0.01,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and host ``trust`` and ``distrust``.

    A matching rule takes precedence. Otherwise, seed hosts keep their verdict, and other hosts are blocked if distrust
    exceeds ``max_ratio`` times trust and exposure (see :func:`propagate_trust`) is at least ``min_exposure``. The
    exposure threshold avoids blocking a host for one bad link among many, however many other hosts link to that seed.
    ``links`` defaults to :func:`extract_host_links` of the pages, and ``seeds`` to :func:`seeds_from_rules`.

    A host seeded with both verdicts is blocked. Hosts with no distrust are allowed, as are null or malformed URLs.
    Null pages have no links, long pages are scanned in full, and duplicate rows each get a verdict.
    """
    rule_results = save(apply_rules(pages, rules), "ruled").rows
    seeds = (
        (seeds_from_rules(rule_results) if seeds is None else seeds)
        .select("host", "verdict")
        .dropna()
    )
    seeds = save(
        seeds.groupBy("host").agg(F.max("verdict").alias("verdict")), "seeds"
    ).rows
    scores = propagate_trust(
        extract_host_links(pages) if links is None else links, seeds, with_exposure=True
    )
    is_exposed = col("exposure") >= min_exposure
    link_verdict = when(
        is_exposed & (col("distrust") > max_ratio * col("trust")), BLOCK
    )
    hosts = scores.join(seeds, "host", "left").select(
        *scores.columns, coalesce("verdict", link_verdict).alias("of_host")
    )
    scored_pages = rule_results.join(
        join_side(save(hosts, "hosts")), "host", "left"
    ).fillna(0.0, ["trust", "distrust"])
    verdict = coalesce("verdict", "of_host", lit(ALLOW)).alias("verdict")
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )
