"""A URL filter: host and path rules where they apply, and boosted trees on lexical features for the rest.

Rules, features, suffix statistics and the trees' verdicts are all built-in functions, so no Python runs on executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from modelwarden.llm import boosting
from modelwarden.llm.spreading import salted_join
from modelwarden.llm.text import ascii_lower
from modelwarden.sources.workspace import stage

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# A suffix's share of blocked URLs is pulled towards the overall share as if by this many URLs.
PRIOR_URLS = 20


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and all its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """The trees, a table of labelled and blocked URLs per host suffix, and the overall share of blocked URLs."""

    trees: boosting.BoostedTrees
    suffixes: DataFrame
    blocked_share: float


def match_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `host`, `path`, and the `rule` that fits the `url` with its `verdict`, in place of columns of these names.

    The longest rule wins, and of equally long ones the first. Rule and verdict are null if none fits. A null URL and
    one without `://` have an empty host and path.
    """
    host, path = col("host"), col("path")
    fitting = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    winner = coalesce(*fitting, lit(None).cast("struct<rule: string, verdict: string>"))
    located = pages.withColumns({"host": _extract_host(), "path": _extract_url_part(2)})
    return located.withColumns({"rule": winner["rule"], "verdict": winner["verdict"]})


def fit(
    labelled: DataFrame,
    sample_rows: int = 50_000,
    trees: int = 40,
    depth: int = 4,
    rate: float = 0.3,
) -> UrlModel:
    """Learn from the rows whose `verdict` on their `url` is allow or block; repeated rows count each time.

    Suffix statistics cover all of them. The trees are fitted on at most `sample_rows`, drawn by a hash of the rows.
    """
    examples = labelled.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        "url",
        (col("verdict") == BLOCK).alias("blocked"),
        xxhash64(to_json(struct("*"))).alias("draw"),
    )
    suffixes = stage(
        examples.groupBy(_extract_host_suffix().alias("suffix")).agg(
            count("*").alias("suffix_urls"), count_if("blocked").alias("suffix_blocked")
        )
    )
    share = suffixes.agg(
        zeroifnull(F.sum("suffix_blocked") / F.sum("suffix_urls"))
    ).first()[0]

    features = _build_features(share)
    drawn = (
        examples.orderBy("draw", "url", "blocked")
        .limit(sample_rows)
        .withColumn("suffix", _extract_host_suffix())
    )
    described = _with_url_parts(drawn.join(suffixes, "suffix")).select(
        "blocked", *features.values()
    )
    sample = np.array(sorted(described.collect()), float).reshape(-1, 1 + len(features))
    return UrlModel(
        boosting.fit(sample[:, 1:], sample[:, 0], list(features), trees, depth, rate),
        suffixes,
        share,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """For every row: `page_id`, `url`, `host`, `path`, `rule`, `verdict` and the trees' `block_probability`.

    Where no rule fits, a URL is blocked if that probability exceeds `threshold`; a model that saw no labels blocks
    nothing. A null URL is judged as an empty one. Null and repeated ids pass through, and other columns are ignored.
    """
    urls = pages.select("page_id", "url", _extract_host_suffix().alias("suffix"))
    ruled = match_rules(salted_join(urls, model.suffixes, "suffix", "left"), rules)
    described = _with_url_parts(ruled).withColumns(_build_features(model.blocked_share))
    by_trees = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return described.withColumn("block_probability", model.trees.probability()).select(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        coalesce("verdict", by_trees).alias("verdict"),
        "block_probability",
    )


def _url() -> Column:
    return coalesce("url", lit(""))


def _extract_url_part(group: int) -> Column:
    return regexp_extract(_url(), _URL_PARTS_PATTERN, group)


def _extract_host() -> Column:
    return ascii_lower(_extract_url_part(1))


def _extract_host_suffix() -> Column:
    """The last label of the host, without a port."""
    return substring_index(substring_index(_extract_host(), ".", -1), ":", 1)


def _with_url_parts(urls: DataFrame) -> DataFrame:
    letters = sort_array(regexp_extract_all(_url(), lit("(?s)."), 0))
    return urls.withColumns(
        {
            "host": _extract_host(),
            "path": _extract_url_part(2),
            "query": _extract_url_part(3),
            "letters": letters,
        }
    )


def _build_features(blocked_share: float) -> dict[str, Column]:
    length = F.length(_url())
    suffix_urls = zeroifnull("suffix_urls")
    suffix_blocked = zeroifnull("suffix_blocked")
    return {
        "url_length": length,
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_depth": regexp_count("host", lit("[^.]+")),
        "path_depth": regexp_count("path", lit("[^/]+")),
        "host_hyphens": regexp_count("host", lit("-")),
        "digit_ratio": regexp_count(_url(), lit("[0-9]")) / greatest(length, lit(1)),
        "entropy": _entropy(col("letters")),
        "parameters": regexp_count("query", lit("[^&]+")),
        "valued_parameters": regexp_count("query", lit("=[^&]+")),
        "suffix_length": F.length("suffix"),
        "suffix_log_urls": log1p(suffix_urls),
        "suffix_blocked_share": (suffix_blocked + PRIOR_URLS * blocked_share)
        / (suffix_urls + PRIOR_URLS),
    }


def _entropy(letters: Column) -> Column:
    """Shannon entropy in bits, in one pass over the places where a run of the sorted letters ends."""
    ends = transform(
        letters,
        lambda letter, at: when(~letter.eqNullSafe(get(letters, at + 1)), at + 1),
    )

    def add_run(state: Column, end: Column) -> Column:
        share = (end - state["end"]) / size(letters)
        return struct(
            end.alias("end"), (state["bits"] - share * log2(share)).alias("bits")
        )

    start = struct(lit(0).alias("end"), lit(0.0).alias("bits"))
    return aggregate(array_compact(ends), start, add_run)["bits"]
