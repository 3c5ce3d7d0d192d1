"""Page addresses: rules, word splits and the model for pages that no rule decides."""

import pytest

from tidelog.llm import url_filter as uf

SCHEMA = "page_id long, url string, html string, host string"


def test_longest_rule_wins():
    rules = uf.Rules(uf.RULES)
    assert rules.find("www.example.com", "/en/1") == "www.example.com/en/"
    assert rules.find("m.www.example.com", "/en/1") == "www.example.com/en/"
    assert rules.find("m.example.com", "/en/1") == "example.com/en/"
    assert rules.find("m.example.com", "/en") == "com/"
    assert rules.find("notexample.com", "/en/1") == "com/"
    assert rules.find("a.net", "/fr/") == "net/fr/"
    assert rules.find("a.net", "/en/") is None and rules.find("com", "") is None and rules.find("", "") is None


def test_names_split_into_words():
    cut = uf.Segmenter({"blue": 50, "whale": 20, "shop": 30, "a": 90, "bluew": 1})
    assert cut.split("bluewhaleshop") == ("blue", "whale", "shop")
    assert cut.split("xqzj") == ("xqzj",)
    assert "".join(cut.split("blue" * 5000)) == "blue" * 5000
    assert cut.words("blueshop.org", "/A/77x") == ["host blue", "host shop", "host org", "path a", "path 0", "path x"]


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: shops for pills are blocked by a rule where they end in .bad, books are allowed."""
    text = "<p>cheap pills shop books library " * 3
    rows = [(i, f"http://cheappills{i % 7}.bad/buy/{i}" if i % 2 else f"https://Library-books{i % 5}.good/read/{i}?x=1", text, "h")
            for i in range(200)]
    rows += [(1000, "http://pillscheap.org/buy/5", text, "h"), (1001, "http://bookslibrary.org/read/5#a", text, "h"),
             (1002, None, None, None), (1003, "no address", "", "h"), (1004, "a://b://c/d", None, "h"), (1005, "x://h/" + "q" * 100_000, "", "h")]
    return spark.createDataFrame(rows + rows[:1], SCHEMA)


def test_model_judges_the_rest(pages):
    found = uf.judge(pages, {"bad/": "block", "good/": "allow"}).collect()
    assert len(found) == 207
    by_id = {r.page_id: r for r in found}
    assert all(r.verdict == ("block" if r.page_id % 2 else "allow") and r.rule for r in found if r.page_id < 1000)
    assert by_id[0].host == "library-books0.good" and by_id[0].path == "/read/0"
    assert (by_id[1000].verdict, by_id[1001].verdict) == ("block", "allow") and by_id[1000].rule is None
    assert (by_id[1002].host, by_id[1002].path, by_id[1003].host) == ("", "", "")
    assert (by_id[1004].host, by_id[1004].path) == ("b:", "//c/d")


def test_without_ruled_pages_all_is_allowed(spark, pages):
    assert {r.verdict for r in uf.judge(pages, {}).collect()} == {"allow"}
    assert uf.judge(pages.limit(0)).collect() == []
