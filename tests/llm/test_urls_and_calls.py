"""URL rules and templates, and tool-call linking. All URLs, calls and results are made up for the test."""

from __future__ import annotations

import json

from verdant.llm import tool_calls, url_filter

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("bad.org/ads/", "block"), ("bad.org/about/", "allow")]


def test_longest_rule_wins_and_templates_decide_the_rest(spark):
    urls = {
        "http://www.EXAMPLE.com/en/1?x=/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/a#b": ("m.example.com", "/en/a", "example.com/en/", "block"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    more = [f"http://bad.org/ads/{i}" for i in range(40)] + [f"http://bad.org/{p}/{i}" for p in ("news", "about") for i in range(40)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, *more])], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.judge(pages, RULES).collect()}
    assert len(found) == 126
    assert [tuple(found[i])[1:5] for i in range(6)] == list(urls.values())
    assert {found[i].verdict for i in range(6, 46)} == {"block"} and {found[i].verdict for i in range(46, 126)} == {"allow"}
    assert found[6].template == "/ads/*"
    assert url_filter.judge(pages.limit(0), RULES).count() == 0


def test_small_sections_of_a_large_host_are_judged_apart(spark):
    sections = ["es", "fr", *(f"part{chr(97 + i)}" for i in range(26)), "news", "shop"]
    urls = [f"http://big.net/{s}/{i}" for s in sections for i in range(100)]
    urls += [f"http://big.net/{''.join(chr(97 + int(c)) for c in str(i))}/about" for i in range(1000, 3000)]
    urls += ["http://big.net/" + "deep/" * 60]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge(pages, [("net/es/", "block"), ("net/fr/", "block")]).collect()
    assert len(found) == len(urls)
    assert {r.path.split("/")[1] for r in found if r.verdict == "block"} == {"es", "fr"}
    assert {r.template for r in found if r.path.startswith("/news/")} == {"/news/*"}
    assert {r.template for r in found if r.path.endswith("/about")} == {"/*/about"}


def test_endless_nesting_needs_few_levels(spark):
    urls = [f"http://trap.org/{'next/' * n}" for n in range(1000)] + [f"http://trap.org/{'a/7/b/' * n}" for n in range(1, 300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge(pages, [("trap.org/a/", "block")]).collect()
    assert len(found) == len(urls)
    assert {(r.path.split("/")[1], r.template, r.verdict) for r in found if r.path != "/"} == {("next", "/next", "allow"), ("a", "/a/*/*", "block")}


def test_calls_are_linked_ordered_checked_and_canonical(spark):
    schemas = {"add": {"properties": {"b": {"type": "integer"}, "a": {"type": "string"}}, "required": ["b"]}}
    calls = [
        (1, "c", "b", "add", '{"b": 1}'), (1, "b", "a", "add", '{"b": 2, "a": "é"}'), (1, "a", None, "add", ' {"b" : 1} x'),
        (1, "x", "y", "add", '{"b": "2"}'), (1, "y", "x", "sub", "[1]"), (2, "c", "gone", "add", "{}"), (2, None, None, None, None),
    ]
    results = [(1, "b", "two"), (1, "b", "one"), (1, "c", None), (3, "c", "other")]
    held = spark.createDataFrame(calls, "conv_id long, call_id string, after string, name string, arguments string")
    answers = spark.createDataFrame(results, "conv_id long, call_id string, output string")
    found = {(r.conv_id, r.call_id): r for r in tool_calls.link_calls(held, answers, schemas).collect()}
    assert len(found) == 7
    assert [found[1, k].step for k in "abcxy"] == [0, 1, 2, None, None] and found[2, "c"].step == 0
    assert found[1, "b"].problems == [] and found[1, "c"].problems == []
    assert found[1, "a"].problems == ["arguments are not one object", "no result"]
    assert "b is not of type integer" in found[1, "x"].problems and "unknown tool" in found[1, "y"].problems
    assert "b is missing" in found[2, "c"].problems
    assert found[1, "b"].json == json.dumps(
        {"arguments": {"a": "é", "b": 2}, "id": "b", "name": "add", "result": "one"}, ensure_ascii=False, separators=(",", ":")
    )
    assert tool_calls.link_calls(held.limit(0), answers, schemas).count() == 0


def test_long_chains_need_few_rounds(spark):
    calls = spark.range(300).selectExpr("1L conv_id", "'c' || id call_id", "'c' || (id - 1) after", "'t' name", "'{}' arguments")
    found = {r.call_id: r.step for r in tool_calls.steps(calls).collect()}
    assert found == {f"c{i}": i for i in range(300)}
