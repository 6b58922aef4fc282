"""URL filters: host rules and pattern rules, looked up by their rarest literal token.

Each rule names literal tokens that every URL it can match must hold. The
index keeps a rule under the one that the given URLs hold least often. The
tokens of a URL fetch the rules to try, and only those run their regular
expression. All of it is DataFrame operations.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host and path prefixes with their verdict. The longest one that fits a URL decides.
HOST_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))

#: Words that give a host away, alone or as a pair of neighbours: any word of the first group, then any of the second.
HOST_WORDS = (
    # advertising and tracking
    "ads adserver adservers adservice adverts adnetwork popads popunder popunders clickbank doubleclick",
    ("ad ads click clicks pixel visitor user web", "track tracker trackers tracking trk beacon"),
    ("ad banner popup", "server servers network networks exchange"),
    # medicines
    "pills viagra cialis levitra tramadol xanax",
    ("buy cheap discount generic online order", "pill meds medication medications drugs pharmacy pharma"),
    # betting
    "casino casinos bets betting sportsbook sportsbooks bookie bookies jackpot jackpots roulette blackjack",
    ("best free live online win", "bet bets poker slot slots spins lottery gambling"),
    # adult pages
    "porn porno xxx hentai nsfw camgirls escorts",
    ("adult live sex", "cam cams chat dating tube video videos"),
    # malware, fraud and pirated software
    "malware spyware ransomware keygen keygens warez",
    ("account login password wallet", "verify verification unlock"),
    ("free full", "crack cracks cracked serials"),
    # loans, fakes and pages made for search engines
    ("cash easy fast instant payday quick", "loan loans"),
    ("cheap fake replica", "watch watches handbags jerseys rolex"),
    ("content link links spam", "farm farms"),
)


def _host_word_rules(groups=HOST_WORDS, verdict: str = "block") -> tuple[tuple[str, tuple[str, ...], str], ...]:
    """A pattern rule for each word or pair, which may also be written as one word. Letters and digits around it make another word."""
    found = []
    for group in groups:
        if isinstance(group, str):
            found += [(word,) for word in group.split()]
        else:
            pairs = [(first, second) for first in group[0].split() for second in group[1].split()]
            found += pairs + [(first + second,) for first, second in pairs]
    return tuple((rf"^([^/]*[^/\p{{L}}\p{{N}}])?{'[._-]'.join(words)}([^\p{{L}}\p{{N}}]|$)", words, verdict) for words in dict.fromkeys(found))


#: Patterns over host and path for URLs that no host rule decides, each with literal tokens of its matches.
PATTERN_RULES = (
    (r"(^|[.-])spam-farm\.", ("spam", "farm"), "block"),
    (r"(^|[.-])adult-[^./]*\.", ("adult",), "block"),
    (r"(^|[./-])casino([./-]|$)", ("casino",), "block"),
    (r"(^|[./-])malware([./-]|$)", ("malware",), "block"),
    *_host_word_rules(),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A to Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise(F.lit(""))


def _tokens(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.filter(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), lambda token: token != "")


def rule_table(spark: SparkSession, host_rules=HOST_RULES, pattern_rules=PATTERN_RULES) -> DataFrame:
    """rule, verdict, pattern, tokens, is_host, size. A host rule is a pattern too: its host or a subdomain, then its path."""
    rows = []
    for rule, verdict in host_rules:
        host, slash, path = rule.partition("/")
        text = host + slash + path
        whole = text if text.endswith("/") else re.sub(r"[^\W_]+$", "", text)  # a path may end inside a token
        rows.append((rule, verdict, rf"^([^/]*\.)?{re.escape(text)}", re.findall(r"[^\W_]+", whole.lower()), True, len(rule)))
    rows += [(pattern, verdict, pattern, list(tokens), False, len(pattern)) for pattern, tokens, verdict in pattern_rules]
    return spark.createDataFrame(rows, "rule string, verdict string, pattern string, tokens array<string>, is_host boolean, size int")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``rule`` is the host rule that decides, the longest that fits; else null,
    and one matching pattern rule that blocks is enough to block. What no rule
    matches is allowed, also null URLs. Columns of these names are replaced.
    Each different URL is judged once. A rule without tokens is an error.
    """
    urls = pages.select(F.col(url_col).alias("judged_url")).where("judged_url is not null").distinct()
    site = F.concat(url_host(F.col("judged_url")), url_path(F.col("judged_url")))
    found = urls.select("judged_url", site.alias("site"), F.explode(_tokens(site)).alias("token"))
    literals = rules.select(F.assert_true(F.size("tokens") > 0, "a rule names no literal token").alias("ok"), "rule", F.explode("tokens").alias("token"))
    literals = literals.where("ok is null").select("rule", "token")
    frequent = found.join(literals.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    rarest = literals.join(frequent, "token", "left").groupBy("rule").agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
    index = rules.drop("tokens").join(rarest, "rule")
    matched = found.join(index, "token").where(F.expr("regexp_like(site, pattern)"))
    decided = matched.groupBy("judged_url").agg(
        F.max_by(F.struct("rule", "verdict"), F.when(F.col("is_host"), F.struct("size", "rule"))).alias("by_host"),
        F.min(F.when(~F.col("is_host"), F.col("verdict") == "allow")).alias("unblocked"))
    verdicts = decided.select("judged_url", F.col("by_host.rule").alias("found_rule"), F.coalesce(
        "by_host.verdict", F.when(~F.col("unblocked"), F.lit("block")), F.lit("allow")).alias("found_verdict"))
    url = F.col(url_col)
    judged = pages.join(verdicts, url.eqNullSafe(F.col("judged_url")) & url.isNotNull(), "left")
    return judged.withColumns({"host": F.coalesce(url_host(url), F.lit("")), "path": F.coalesce(url_path(url), F.lit("")),
                               "rule": F.col("found_rule"), "verdict": F.coalesce("found_verdict", F.lit("allow"))}
                              ).drop("judged_url", "found_rule", "found_verdict")
