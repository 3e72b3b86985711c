"""URL parts and rules against plain Python; the character models on made-up URLs."""

import random

from panelspark.llm import urls
from tests.conftest import data_root


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "?#" if c in rest], default=len(rest))
    slash = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:slash]), rest[slash:cut] if slash < cut else ""


def ruled(host, path):
    best = None
    for text, verdict in urls.RULES:
        on, _, start = text.partition("/")
        if (host == on or host.endswith("." + on)) and path.startswith("/" + start):
            best = max(best or ("", ""), (text, verdict), key=lambda r: len(r[0]))
    return best or (None, None)


def test_odd_urls(spark):
    rows = [None, "", "no scheme/net/", "http://", "HTTP://A.Example.NET/en/x?y#z", "http://net", "http://net/", "x://É.Org/fr/?a/b"]
    rows += ["http://a.example.com/de/#f", "http://example.com/DE/", "http://planet/x", "http://a?b/c", "http://a.net/http://b.org/", "http://b.net/" + "y" * 3000]
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(rows)] * 2, "page_id long, url string, host string")
    out = urls.judge_urls(df).collect()
    assert len(out) == 2 * len(rows)
    for r in out:
        assert (r.host, r.path) == parts(rows[r.page_id])
        rule, verdict = ruled(r.host, r.path)
        assert r.rule == rule and r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")
    assert urls.judge_urls(df.limit(0)).collect() == []


def test_models_learn_how_rejected_urls_are_spelt(spark):
    rnd = random.Random(1)
    word = lambda parts: "".join(rnd.choice(parts) for _ in range(4))
    good, bad = ["news", "city", "art", "home"], ["xxx", "win", "bet", "777"]
    rows = [(i, f"http://{word(bad)}.net/{word(bad)}") for i in range(300)]
    rows += [(1000 + i, f"http://{word(good)}.org/fr/{word(good)}") for i in range(300)]
    rows += [(2000 + i, f"http://{word(bad)}.info/{word(bad)}") for i in range(100)]
    rows += [(3000 + i, f"http://{word(good)}.info/{word(good)}") for i in range(100)]
    out = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    judged = {r.page_id: r.verdict for r in out if r.rule is None}
    assert len(judged) == 200
    assert sum(judged[i] == ("block" if i < 3000 else "allow") for i in judged) >= 195


def test_every_page_is_judged(spark):
    data = f"{data_root()}/sf0.01"
    want = {r.page_id: parts(r.url) for r in spark.read.parquet(f"{data}/pages.parquet").collect()}
    out = urls.page_url_verdicts(spark, data).collect()
    assert {r.page_id: (r.host, r.path) for r in out} == want
