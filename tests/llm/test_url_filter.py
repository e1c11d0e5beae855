import numpy as np

from orderstar.llm import url_filter

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}


def test_rules_come_first_and_only_listed_urls_are_blocked(spark):
    urls = ["http://a.Example.org/es/1?x", "https://example.org/en/12", "http://notexample.org/es/", "https://www.shop.net/a/", "http://m.shop.net/a.html#t", "http://shop.net/b", "shop.net/a", None, "http://shop.net/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://shop.net/a",), (None,)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, RULES, listed).collect()}
    assert got == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"),
        1: ("example.org", "/en/12", "example.org/en/1", "block"),
        2: ("notexample.org", "/es/", "org/", "allow"),
        3: ("www.shop.net", "/a/", None, "block"),
        4: ("m.shop.net", "/a.html", None, "block"),
        5: ("shop.net", "/b", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("shop.net", "/b", None, "allow"),
    }
    assert url_filter.judge(pages.limit(0), RULES, listed.limit(0)).count() == 0


def test_a_hash_sets_one_bit_in_each_word():
    block, bits = url_filter.positions(np.arange(1000, dtype=np.uint64) << np.uint64(20), 7)
    assert block.max() < 7 and (np.bitwise_count(bits) == 1).all()
