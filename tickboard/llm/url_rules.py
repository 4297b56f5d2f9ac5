"""URL rules indexed by their rarest literal token.

A rule is a regular expression over an address (``host`` then ``path``) and the
literal tokens that any fitting address must hold. Each rule is filed under the
one of its tokens that the fewest addresses hold, so a frequent token such as
``com`` fetches no rule that has a rarer one. The tokens of an address fetch its
candidate rules, and only those run their regular expression.

Defined results: a null url, or one without ``://``, has an empty host and path,
fits no rule and gets the default verdict. Equal addresses are judged once and
the verdict is joined to every row, repeated rows included.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.llm.texts import lower_ascii

TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``name`` gives ``verdict`` to addresses that ``pattern`` finds; ``tokens`` stand in each of them."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    # Rules of a higher rank win over all of a lower one; within a rank the longest name wins.
    rank: int = 0


def site_rule(site: str, verdict: str, rank: int = 1) -> UrlRule:
    """A rule for a host with its subdomains and a path prefix, written ``example.org/docs/``."""
    host, slash, path = site.partition("/")
    whole = re.findall(TOKEN, host)
    # The last token of a path prefix may go on in the address, unless a separator ends it.
    parts = re.findall(r"[a-z0-9]+(?=[^A-Za-z0-9])", re.sub(r"[A-Z]", "-", path))
    return UrlRule(site, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(whole + parts), verdict, rank)


# Words that name unwanted sites when they stand as a whole part of a host.
BLOCKED_HOST_WORDS = ("spam", "casino", "pills", "porn", "xxx", "viagra", "warez", "phishing", "malware")

DEFAULT_RULES = tuple(UrlRule(f"host word {w}", rf"^(?:[^/]*[.-])?{w}(?:[.-][^/]*)?(?:/|$)", (w,), "block") for w in BLOCKED_HOST_WORDS)


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What stands after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_index(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``rules``, each with ``token``: the one of its tokens that the fewest ``addresses`` hold."""
    wanted = rules.select("name", F.explode("tokens").alias("token"))
    held = addresses.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("held"))
    counted = wanted.join(held, "token", "left").select("name", F.struct(F.coalesce("held", F.lit(0)).alias("held"), "token").alias("t"))
    rarest = counted.groupBy("name").agg(F.min("t")["token"].alias("token"))
    return rules.drop("tokens").join(rarest, "name")


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with host, path, ``rule`` (the name of the winning rule, or null) and ``verdict``.

    Columns of ``pages`` under those names are replaced.
    """
    added = ["host", "path", "rule", "verdict"]
    own = [c for c in pages.columns if c not in added]
    located = pages.select(*own, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    address = F.concat("host", "path")
    addresses = located.select("host", "path").distinct().withColumn(
        "tokens", F.array_distinct(F.regexp_extract_all(lower_ascii(address), F.lit(f"({TOKEN})")))
    )
    table = pages.sparkSession.createDataFrame(
        [(r.name, r.pattern, list(r.tokens), r.verdict, r.rank) for r in rules],
        "name string, pattern string, tokens array<string>, rule_verdict string, rank int",
    )
    candidates = addresses.select("host", "path", F.explode("tokens").alias("token")).join(rule_index(addresses, table), "token")
    fitting = candidates.where(F.regexp_like(address, F.col("pattern")))
    best = F.max(F.struct("rank", F.length("name").alias("length"), "name", "rule_verdict"))
    won = fitting.groupBy(F.col("host").alias("_host"), F.col("path").alias("_path")).agg(best.alias("best"))
    return located.join(won, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left").select(
        *own, "host", "path", F.col("best.name").alias("rule"), F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")
    )
