"""Periodic runs, Merkle manifests and URL filters against brute force and held-out rows, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from geotally.llm.merkle import folded, merkle_paths, path_digest, record_digest
from geotally.llm.periodic_runs import find_runs, runs_of
from geotally.llm.url_filter import judge_urls


def runs_by_trying(words: list[str], least: int) -> list[tuple[int, int, int]]:
    """Every run, found by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looping_words(rng: random.Random) -> list[str]:
    words = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(0, 60))
    if words and rng.random() < 0.6:
        a = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - a) // 2))
        words[a:] = [words[a + k % period] for k in range(len(words) - a)]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        texts = [looping_words(rng) for _ in range(rng.randint(1, 6))]
        least = rng.choice([2, 4, 12])
        assert [list(map(tuple, r.tolist())) for r in runs_of(texts, least)] == [runs_by_trying(w, least) for w in texts]


def test_find_runs(spark):
    rng = random.Random(2)
    texts = [" \n".join(looping_words(rng)) for _ in range(80)] + [None, "", " \t", "ab " * 30_000, "x y z " * 4 + "end"]
    docs = spark.createDataFrame([*((k, t, "r") for k, t in enumerate(texts)), (0, texts[0], "again")], "doc_id long, text string, runs string")
    found = find_runs(docs).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        words = (texts[r.doc_id] or "").split()
        expected = [(0, 30_000, 1)] if r.doc_id == 83 else runs_by_trying(words, 12)
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), expected)
        again = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in again)
    assert find_runs(docs.where("false")).count() == 0


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a tree and each leaf's path."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, o in zip(paths, own, strict=True):
            begin = o // fanout * fanout
            path.append(("".join(nodes[begin:o]), "".join(nodes[o + 1 : begin + fanout])))
        nodes = [digest("".join(nodes[k : k + fanout])) for k in range(0, len(nodes), fanout)]
        own = [o // fanout for o in own]
    return nodes[0], paths


@pytest.mark.parametrize(("rows", "groups", "fanout", "levels"), [(1, 1, 8, 4), (400, 7, 2, 2), (300, 20, 3, 1)])
def test_manifest_equals_trees_built_at_once(spark, rows, groups, fanout, levels):
    rng = random.Random(3)
    data = [(k // 2 if k else None, rng.choice([None, *(f"é{g}" for g in range(groups - 1))]), digest(str(k)), "x") for k in range(rows)]
    order = sorted(data, key=lambda r: ((r[1] or "").encode(), -1 if r[0] is None else r[0], r[2]))
    leaves = defaultdict(list)
    for row in order:
        leaves[row[1]].append(row[2])
    trees = [tree(nodes, fanout) for nodes in leaves.values()]
    root, upper = tree([t[0] for t in trees], fanout)
    expected = {leaf: (sub, root, path + up) for nodes, (sub, paths), up in zip(leaves.values(), trees, upper, strict=True) for leaf, path in zip(nodes, paths, strict=True)}
    rng.shuffle(data)
    table = spark.createDataFrame(data, "doc_id long, lang string, leaf string, node string")
    found = merkle_paths(table, spark, fanout=fanout, levels=levels)
    assert found.columns == [*table.columns, "path", "subroot", "root"]
    found = found.withColumns({"folded": folded(found.leaf, found.path), "digest": path_digest(found.path)}).collect()
    assert len(found) == rows
    for r in found:
        assert (r.subroot, r.root, [tuple(s) for s in r.path]) == expected[r.leaf]
        assert (r.folded, r.digest) == (root, digest("".join(a + b for s in r.path for a, b in [s])))


def test_record_digest_and_empty_manifest(spark):
    docs = spark.createDataFrame([(1, "é"), (2, None), (3, "")], "doc_id long, text string")
    assert [r[0] for r in docs.select(record_digest(docs.doc_id, docs.text)).collect()] == [digest("1:12:é"), digest("1:2-"), digest("1:30:")]
    assert merkle_paths(docs.where("false").selectExpr("doc_id", "text lang", "text leaf"), spark).count() == 0


RULES = [("allow", "org", "/"), ("block", "a.org", "/x"), ("allow", "b.a.org", "/x/y")]


def test_url_rules(spark):
    cases = {
        "http://ORG/": ("org", "/", "org/", "allow"),
        "http://c.A.org/xyz?q=/#f": ("c.a.org", "/xyz", "a.org/x", "block"),
        "//x https://b.a.org/x/y://": ("b.a.org", "/x/y://", "b.a.org/x/y", "allow"),
        "http://ba.org/x": ("ba.org", "/x", "org/", "allow"),
        "http://a.org?x": ("a.org", "", None, None),
        "a.org/x": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(k, url, "h") for k, url in enumerate(cases)], "page_id long, url string, host string")
    found = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    for k, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (found[k].host, found[k].path, found[k].rule) == (host, path, rule)
        assert found[k].verdict == (verdict or found[k].verdict)
        assert found[k].verdict in ("allow", "block")
    assert judge_urls(pages.where("false"), RULES).count() == 0


def test_url_scores_on_held_out_addresses(spark):
    """Made-up bad addresses are long, full of digits and parameters, or lie under a host suffix with a bad name."""
    rng = np.random.default_rng(4)
    rows = []
    for k in range(900):
        bad, suffix = int(k % 3 == 0), k % 2
        name = "".join(rng.choice(list("abcdefgh"), 6))
        if not bad:
            url = f"https://{name}.example.com/{name}/news"
        else:
            url = f"http://{name}.spam.test/{name}" if suffix else f"https://{name}.example.com/{rng.integers(1e12)}?a={rng.integers(1e9)}&b={rng.integers(1e9)}"
        rows.append((k, url, bad))
    table = spark.createDataFrame(rows, "page_id long, url string, label int")
    found = judge_urls(table, [], table.where("page_id < 600")).where("page_id >= 600").collect()
    assert np.mean([(r.verdict == "block") == (r.page_id % 3 == 0) for r in found]) > 0.97
