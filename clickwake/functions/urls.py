"""Host and site extraction. A site is a registered domain: ``news.demo.com.cn`` belongs to ``demo.com.cn``."""

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

# Domain suffixes under which sites are registered.
DEFAULT_SUFFIXES = tuple(
    "biz cc cn com com.cn edu edu.cn gov gov.cn info int mil name net net.cn org org.cn pro tv xyz".split()
)


def extract_host(url: Column) -> Column:
    """Extract the lowercase host, without scheme, port, path, query string or fragment."""
    return regexp_extract(lower(url), r"\A(?:[a-z][a-z0-9+.-]*+://)?([^/:?#]*)", 1)


def extract_raw_host(url: Column) -> Column:
    """Extract the text before the first slash, without normalizing it."""
    return substring_index(url, "/", 1)


def extract_site(host: Column, suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> Column:
    """Extract the longest domain made of one non-empty label and a known suffix, falling back to the whole host.

    There is one set lookup per suffix depth, so the cost does not grow with the number of suffixes.
    """
    suffixes_by_depth = defaultdict(list)
    for suffix in suffixes:
        suffixes_by_depth[suffix.count(".") + 1].append(suffix)

    candidates = []
    for depth in sorted(suffixes_by_depth, reverse=True):
        host_suffix = substring_index(host, ".", -depth)
        site = substring_index(host, ".", -depth - 1)
        has_label = octet_length(site) > octet_length(host_suffix) + 1
        candidates.append(
            when(host_suffix.isin(suffixes_by_depth[depth]) & has_label, site)
        )
    return coalesce(*candidates, host)


def extract_first_match_site(
    url: Column, suffixes: Sequence[str] = DEFAULT_SUFFIXES
) -> Column:
    """Extract the site using the leftmost suffix match, as the raw-file traffic report does.

    Case is preserved and any text after the suffix is ignored, so ``www.ccdemo.com`` gives ``www.cc``.
    """
    host = extract_raw_host(url)
    if not suffixes:
        return host
    suffix_pattern = "|".join(map(re.escape, sorted(suffixes, key=len, reverse=True)))
    # The non-greedy prefix skips whole labels. A host without a known suffix does not match and is left unchanged.
    return regexp_replace(
        host, rf"(?is)\A.*?(?<![^.])([^.]*+\.(?:{suffix_pattern})).*", "$1"
    )
