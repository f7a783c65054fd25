"""URL filter: fixed rules for hosts and paths, and a reputation learned from labelled pages.

A host's share of good pages is estimated by empirical Bayes.  Counts are
shrunk towards the registered domain, that towards the suffix, and that
towards all pages; how strongly is fitted to how much the shares of each level
scatter.  A host is blocked once its posterior leaves little room for an
acceptable share, so hosts without labels are judged by their domain alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velozone.llm.columns import unused
from velozone.session import ensure_checkpoint_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``host/path``: holds for the host and its subdomains, for paths that start like its own."""

    verdict: str
    rule: str


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _longest_rule(rules: list[Rule], value) -> Column:
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.rule)):
        host, slash, path = rule.rule.partition("/")
        fits = F.concat(F.lit("."), "host").endswith("." + host) & F.col("path").startswith(slash + path)
        out = F.when(fits, value(rule)).otherwise(out)
    return out


def registered_domain(host: Column) -> Column:
    """The last two labels of a host, or three below a country's second level such as ``co.uk``."""
    return F.regexp_extract(host, r"((?:[^.]+\.)?(?:(?:com?|org|net|ac|gov|edu)\.[^.]{2}|[^.]+))$", 1)


def chance_at_least(good: np.ndarray, bad: np.ndarray, share: float) -> np.ndarray:
    """Chance that a share with a Beta(``good``, ``bad``) distribution is ``share`` or more.

    The density is summed over the log-odds, where it has one smooth peak.
    """
    spread = np.sqrt(1 / good + 1 / bad)[:, None]
    odds = np.log(good / bad)[:, None] + spread * np.linspace(-12, 12, 2401)
    log = -good[:, None] * np.logaddexp(0, -odds) - bad[:, None] * np.logaddexp(0, odds)
    weight = np.exp(log - log.max(axis=1, keepdims=True))
    step = odds[:, 1:2] - odds[:, :1]
    above = np.clip((odds - np.log(share / (1 - share))) / step + 0.5, 0, 1)  # a cell that the limit cuts counts in part
    return (weight * above).sum(axis=1) / weight.sum(axis=1)


def _strength(level: DataFrame) -> float:
    """Prior strength, in pages, that explains how the shares of ``level`` scatter around ``mean``.

    Moments of the beta-binomial: labels of one unit are correlated by
    ``1 / (strength + 1)``.
    """
    p = F.greatest(F.least("mean", F.lit(0.999)), F.lit(0.001))
    scatter = F.pow(F.col("good") - F.col("labelled") * p, 2) / (F.col("labelled") * p * (1 - p))
    chi, pairs, units = level.where("labelled > 0").agg(F.sum(scatter), F.sum(F.col("labelled") - 1), F.count("*")).first()
    correlation = min(0.5, max(0.001, (chi - units) / pairs)) if pairs else 0.1
    return 1 / correlation - 1


def host_reputation(pages: DataFrame, min_share: float = 0.5, confidence: float = 0.95) -> DataFrame:
    """``host, labelled, good, expected_share, chance, blocked`` for each host.

    ``pages``: ``host`` and ``good`` (true, false, or null without a label).
    ``chance``: the posterior chance that at least ``min_share`` of the host's
    pages are good; it is blocked if that is under ``1 - confidence``, that is
    if the upper bound of its share lies below ``min_share``.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    hosts = pages.groupBy("host").agg(F.count("good").alias("labelled"), F.sum(F.col("good").cast("long")).alias("good"))
    hosts = hosts.select("host", registered_domain(F.col("host")).alias("domain"), "labelled", F.coalesce("good", F.lit(0)).alias("good"))
    hosts = hosts.withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.", "")).checkpoint()
    add = [F.sum(c).alias(c) for c in ("labelled", "good")]
    total, good = hosts.agg(*add).first()
    mean = F.lit((good + 1) / (total + 2) if total else 0.5)
    for key, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        level = hosts if key == "host" else hosts.groupBy(*[k for k in (key, parent) if k]).agg(*add)
        level = level.join(above, parent) if parent else level.withColumn("mean", mean)
        strength = _strength(level)
        shrunk = (F.col("good") + strength * F.col("mean")) / (F.col("labelled") + strength)
        above = level.select(key, shrunk.alias("mean"))

    @F.pandas_udf("double")
    def chance(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(chance_at_least(a.to_numpy(), b.to_numpy(), min_share))

    return level.select("host", "labelled", "good", shrunk.alias("expected_share"), chance(
        F.col("good") + strength * F.col("mean"), F.col("labelled") - F.col("good") + strength * (1 - F.col("mean"))).alias("chance")) \
        .withColumn("blocked", F.col("chance") < 1 - confidence)


def judge_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url", good_col: str = "good", **options) -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` and a ``verdict``, allow or block.

    A page that no rule fits gets its host's verdict (see ``host_reputation``,
    which takes ``options``).  A null url, or one without ``://``, has the empty
    host, judged like any other.  Input columns named like a result are replaced.
    """
    out = pages.drop("host", "path", "rule", "verdict", "expected_share").withColumns(
        {"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    known = host_reputation(out.select("host", F.col(good_col).alias("good")), **options)
    known_host, blocked = unused(out, "known_host"), unused(out, "blocked")
    known = known.select(F.col("host").alias(known_host), "expected_share", F.col("blocked").alias(blocked))
    learned = F.when(F.col(blocked), "block").otherwise("allow")
    return out.withColumn("rule", _longest_rule(rules, lambda r: F.lit(r.rule))).join(known, F.col("host") == F.col(known_host)) \
        .withColumn("verdict", F.coalesce(_longest_rule(rules, lambda r: F.lit(r.verdict)), learned)).drop(known_host, blocked)
