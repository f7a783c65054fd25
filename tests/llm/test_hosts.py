import random
from math import comb

import numpy as np
import pytest

from velozone.llm.hosts import Rule, chance_at_least, host_reputation, judge_urls

SCHEMA = "page_id long, url string, good boolean, rule int"


def test_chance_equals_binomial_sums():
    for a, b, share in [(1, 1, 0.3), (3, 9, 0.5), (40, 7, 0.8), (200, 300, 0.42)]:
        n = a + b - 1  # a Beta variable of whole parameters exceeds x as often as under a of n trials succeed
        exact = sum(comb(n, k) * share**k * (1 - share)**(n - k) for k in range(a))
        assert chance_at_least(np.array([a * 1.0]), np.array([b * 1.0]), share)[0] == pytest.approx(exact, abs=2e-3)


def test_rules_and_url_parts(frame, spark):
    rules = [Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"), Rule("block", "net/es/")]
    cases = {
        "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://WWW.Example.com/en/?q=/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "x://a.net/es/#://b.com/": ("a.net", "/es/", "net/es/", "block"),
        "http://a.net?u=http://b.com/en/": ("a.net", "", None, "allow"),
        "no scheme.com/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = frame([(i, u, None, 3) for i, u in enumerate(cases)] * 2, SCHEMA)
    got = judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(cases)
    for r in got:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["url"]]
    assert judge_urls(spark.createDataFrame([], SCHEMA), rules).count() == 0


def test_reputation_follows_labels_and_domains(frame):
    """Labels made up for the test: all hosts of one domain are bad, and one host of a good domain."""
    rng = random.Random(3)
    rows = []
    for domain, share in [("bad.net", 0.05), ("good.net", 0.95), ("fine.org", 0.9)]:
        for h in range(12):
            own = 0.03 if (domain, h) == ("good.net", 0) else share
            rows += [(f"h{h}.{domain}", rng.random() < own) for _ in range(40)]
    rows += [("new.bad.net", None), ("new.good.net", None), ("h1.good.net", None), ("once.good.net", False)]
    got = {r["host"]: r for r in host_reputation(frame(rows, "host string, good boolean")).collect()}
    blocked = {h for h, r in got.items() if r["blocked"]}
    assert {f"h{h}.bad.net" for h in range(12)} | {"h0.good.net"} == blocked - {"new.bad.net"}
    assert got["new.bad.net"]["expected_share"] < 0.3 < 0.7 < got["new.good.net"]["expected_share"]
    assert not got["once.good.net"]["blocked"] and got["h1.good.net"]["labelled"] == 40
