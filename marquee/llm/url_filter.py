"""Judge web addresses by host rules and by a weighted vocabulary of unwanted terms."""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import map_batches


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


#: Host and path prefixes with a fixed verdict.
RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: One of these rejects an address.
STRICT_TERMS = (
    "camgirl", "camgirls", "camsex", "cheap-pills", "cialis", "cumshot", "escorts", "gangbang", "hentai", "levitra",
    "milf", "nudes", "online-casino", "onlinecasino", "payday-loans", "porn", "porno", "pornography", "pornstar",
    "pornstars", "replica-watches", "sexcam", "sexcams", "sexshop", "sextoys", "striptease", "viagra", "warez", "xxx",
)
#: Several different ones of these reject an address.
SOFT_TERMS = (
    "adult", "adults", "bet", "bets", "betting", "bingo", "blackjack", "bonus", "bookmaker", "casino", "casinos", "cheap",
    "crack", "cracked", "dating", "erotic", "erotica", "escort", "fetish", "free-spins", "gambling", "hookup", "hot",
    "jackpot", "keygen", "lottery", "naked", "nude", "payday", "pharmacy", "pills", "poker", "replica", "roulette", "sex",
    "sexual", "sexy", "slots", "steroids", "sugar-daddy", "swingers", "torrent", "torrents", "wager", "webcam", "webcams",
    "without-prescription",
)


def ascii_lower(column: Column) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that covers the host or a parent domain and starts the path, as a struct."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def term_hits(automaton, url: str) -> tuple[int, int]:
    """Different strict and soft terms that stand in the address between other than letters and digits."""
    found: dict[bool, set] = defaultdict(set)
    for last, (strict, term) in automaton.iter(url):
        first = last - len(term) + 1
        if not (first and url[first - 1].isalnum()) and not url[last + 1:last + 2].isalnum():
            found[strict].add(term)
    return len(found[True]), len(found[False])


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = 2) -> DataFrame:
    """A verdict for every page: the longest matching rule's, else the vocabulary's.

    The vocabulary blocks an address that holds a strict term or ``soft_limit``
    different soft ones. Returns page_id, host, path, rule (null where none
    fits), verdict, strict_hits and soft_hits. A null address, or one without
    ``://``, has an empty host and path and no rule.
    """
    schema = "page_id long, url string, strict_hits int, soft_hits int"

    def count(batches):
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for is_strict, terms in ((False, soft), (True, strict)):
            for term in terms:
                automaton.add_word(term, (is_strict, term))
        automaton.make_automaton()
        for batch in batches:
            hits = [term_hits(automaton, (url or "").lower()) for url in batch["url"].to_pylist()]
            yield {**batch, "strict_hits": [h[0] for h in hits], "soft_hits": [h[1] for h in hits]}

    counted = map_batches(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")), schema, count)
    found = counted.select("*", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    found = found.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    unwanted = (F.col("strict_hits") > 0) | (F.col("soft_hits") >= soft_limit)
    verdict = F.coalesce(F.col("match.verdict"), F.when(unwanted, "block").otherwise("allow"))
    return found.select("page_id", "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"),
                        "strict_hits", "soft_hits")
