import pytest

from clickwake.functions.urls import DEFAULT_SUFFIXES
from clickwake.operators.columns import with_site
from tests.samples import table

# Each URL's site under the first-match rule and under the suffix rule.
EXPECTED_SITES = {
    "a.b.example.com/x": ("example.com", "example.com"),
    "shop.demo.com.cn/t": ("demo.com.cn", "demo.com.cn"),
    "www.ccdemo.com/": ("www.cc", "ccdemo.com"),
    "www.netdemo.org": ("www.net", "netdemo.org"),
    "a.edu.demo.com": ("a.edu", "demo.com"),
    "WWW.Example.COM": ("Example.COM", "example.com"),
    "example.com:8080/a": ("example.com", "example.com"),
    "192.0.2.1:8080/i": ("192.0.2.1:8080", "192.0.2.1"),
    "www.example.co.uk/a.com": ("www.example.co.uk", "www.example.co.uk"),
    "www.example.com.hk/a": ("example.com", "www.example.com.hk"),
    "http://www.example.com/a": ("http:", "example.com"),
    "www.example.com.": ("example.com", "www.example.com."),
    "com.cn": ("com.cn", "com.cn"),
    "x..com.cn": (".com.cn", "com.cn"),
    ".com": (".com", ".com"),
    "/path": ("", ""),
    None: (None, None),
}


def sites(spark, urls, **rule):
    return dict(
        with_site(table(spark, "url string", [(url,) for url in urls]), **rule)
        .select("url", "site")
        .collect()
    )


@pytest.mark.parametrize("place, rule", [(0, "first_match"), (1, "suffix")])
def test_extracts_site_from_url(spark, place, rule):
    assert sites(spark, EXPECTED_SITES, rule=rule) == {
        url: expected[place] for url, expected in EXPECTED_SITES.items()
    }


def test_supports_custom_suffixes(spark):
    url = "www.example.co.uk/a"
    assert sites(spark, [url], suffixes=[*DEFAULT_SUFFIXES, "co.uk"]) == {
        url: "example.co.uk"
    }


@pytest.mark.parametrize("rule", ["first_match", "suffix"])
def test_empty_suffix_list_falls_back_to_host(spark, rule):
    assert sites(spark, ["www.a.com/x"], suffixes=[], rule=rule) == {
        "www.a.com/x": "www.a.com"
    }
