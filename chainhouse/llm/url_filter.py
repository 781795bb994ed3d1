"""Allow or block pages by URL, first using a few host and path rules, then a blocklist of any size.

The blocklist is summarized in a broadcast blocked Bloom filter. Pages that the filter rules out, which is nearly all
of them, are never shuffled. Only candidate matches go through an exact hash join with the blocklist.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.llm.bloom import BITS_PER_KEY, BloomFilter
from chainhouse.llm.columns import lower_ascii, text_or_empty
from chainhouse.operators.joins import skew_join
from chainhouse.sources.scratch import materialize

TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"


class UrlRule(NamedTuple):
    """An "allow" or "block" verdict for a lowercase host (including its subdomains) and a path prefix."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = BITS_PER_KEY,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matched `rule`, the `verdict` and whether the URL is `listed`.

    The longest matching rule wins; ties go to the longer host, then to the blocking rule. If no rule matches, `rule`
    is null and the page is blocked if its canonical URL matches that of a `url` in `blocklist`.

    Each input row produces one output row, including duplicates and rows with a null id. A URL that is null or lacks
    "://" has an empty host and path and is allowed. Such URLs are ignored in the blocklist, as are duplicate entries.
    Long URLs are compared without truncation. Empty input returns no rows, and an empty blocklist blocks nothing.
    Other columns are ignored.
    """
    url = text_or_empty("url")
    blocked_urls = materialize(
        blocklist.select(canonical_url(url).alias("canonical")).dropna().distinct()
    )
    parsed = pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical"),
    )
    probed = BloomFilter.of(blocked_urls, "canonical", bits_per_url).probe(parsed)
    lookup_df = blocked_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    joined = skew_join(probed.where("possible"), lookup_df, "canonical", "left")
    flagged = joined.unionByName(
        probed.where("not possible"), allowMissingColumns=True
    ).fillna({"listed": False})

    rule = _longest_matching_rule(rules)
    verdict = F.coalesce(
        rule["verdict"], F.when(F.col("listed"), "block").otherwise("allow")
    )
    return flagged.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        "listed",
    )


def url_host(url: Column) -> Column:
    """Extract the host, from the first "://" to the next "/", "?" or "#", and lowercase its ASCII letters."""
    return lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, "www.", default port, fragment, tracking parameters, and duplicate or trailing
    slashes, and sorts the query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443))?\z", "")
    path = F.regexp_replace(url_path(url), r"/\.?(?=/|\z)", "")
    params = F.split(F.regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(filtered_params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {rule.verdict!r}")
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )
