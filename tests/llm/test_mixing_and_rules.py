import random

import pytest

from spark_pnl.llm.source_mix import mix_sources, mixed_rows, source_targets
from spark_pnl.llm.url_rules import judge_urls
from spark_pnl.llm.rows import ROW, with_row_key

DOCS = "doc_id long, text string, source string, size int, target string, key int, _words int"


def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", 2, 3) for r in rows], DOCS)


def test_targets_equal_repeated_resharing(spark):
    draw = random.Random(1)
    sizes = {f"s{i}": draw.choice([0, 1, 5, 40, 300, 9000]) for i in range(30)}
    weight = {s: 1.0 + i % 3 for i, s in enumerate(sorted(sizes))}
    target, open_ = {}, set(sizes)
    while open_:  # cut at three times the size, share what is left among the others
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] >= 3 * sizes[s]}
        target |= {s: 3.0 * sizes[s] if s in over else share[s] for s in over or open_}
        open_ = open_ - over if over else set()
    rows = [(s, n, weight[s]) for s, n in sizes.items()]
    found = source_targets(spark.createDataFrame(rows, "source string, source_size long, weight double")).collect()
    assert {r["source"]: r["target"] for r in found} == pytest.approx(target)


def test_mix_meets_targets_and_repeats_whole_passes(spark):
    draw = random.Random(2)
    rows = [(i if i % 40 else None, " w\t" * draw.randrange(60), draw.choice(["a", "a", "a", "b", None])) for i in range(600)]
    rows += [(1000, None, "b"), (1001, "", None), (1001, "", None)]
    table = docs(spark, rows)
    mix = mix_sources(table)
    found = mix.collect()
    assert len(found) == len(rows)
    assert sorted(map(str, mix_sources(table.repartition(7)).drop(ROW).collect())) == sorted(map(str, mix.drop(ROW).collect()))
    for source in ("a", "b", None):
        own = [r for r in found if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"] == sum(len((t or "").split()) for _, t, s in rows if s == source)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.5
        assert all(r["epochs"] * r["size"] <= r["taken"] <= 3 * r["size"] for r in own)
    keyed = with_row_key(table)
    out = mixed_rows(keyed, mix_sources(table))
    assert out.columns == table.columns
    texts, size = {t for _, t, _ in rows}, lambda r: len((r["text"] or "").split())
    for source in ("a", "b", None):  # whole documents, as near to the target as the last one allows
        own = [r for r in out.collect() if r["source"] == source]
        target = next(r["target"] for r in found if r["source"] == source)
        assert {r["text"] for r in own} <= texts and abs(sum(map(size, own)) - target) <= 30.5


RULES = [("com", "/", "allow"), ("Example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("net", "/es/x", "allow"), ("net", "/es/x/deep", "block"), ("a.net", "", "block")]


def judged(url):
    """Host, path, rule and verdict by trying every rule."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.index(c) for c in "?#" if c in rest], default=len(rest))
    host, slash, path = rest[:cut].partition("/")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = slash + path
    fits = [(len(h + p), len(h), h.lower() + p, v) for h, p, v in RULES if path.startswith(p) and f".{host}".endswith(f".{h.lower()}")]
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


def test_rules_against_trying_each(spark):
    draw = random.Random(3)
    hosts = ["example.com", "WWW.example.com", "b.www.example.com", "xexample.com", "a.net", "b.a.net", "net", "", "com", "c.org:80"]
    paths = ["", "/", "/en", "/en/1", "/es/", "/es/x/deep/1", "/es/w", "/es/x?q=/en/", "#/en/", "?a://b/", "/\u00e9s/"]
    urls = [f"{draw.choice(['http', 'x'])}://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme", "a.net/es/"] * 2
    urls += ["http://" + "a." * 200_000 + "net/es/1"]
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, rule string, level int")
    found = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert sorted(tuple(r)[1:] for r in found) == sorted((i, *judged(u)) for i, u in enumerate(urls))
