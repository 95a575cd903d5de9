"""URL filter rules, indexed by their rarest literal token.

A rule is a regular expression over ``host + path`` together with the literal
tokens that any match must contain. Of these, the one that the fewest URLs hold
is the rule's key. The tokens of a URL fetch the rules kept under them, and only
those run their regular expression, so thousands of rules cost a URL no more
than the few that could match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = r"[\p{L}\p{N}]+"
# In the start of a path, the last word may go on in the URL; then it is no token.
_WHOLE_TOKEN = r"[\p{L}\p{N}]+(?=[^\p{L}\p{N}])"

# Site rules: host, start of the path, verdict.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Phrases of pages that are made for search engines, not for readers, anywhere in the address.
PHRASES = ["cheap-pills", "spam-farm", "casino-bonus", "free-download", "link-exchange"]

# Words that name what a site sells, by category: one of them in the host is enough.
HOST_WORDS = {
    "gambling": """casino casinos poker roulette blackjack baccarat sportsbook sportsbooks bookmaker bookmakers jackpot jackpots
        bets betting onlinecasino freebets freespins""",
    "adult": "porn porno pornos pornstar pornstars xxx hentai camgirl camgirls sexcam sexcams milf milfs escorts nudes upskirt",
    "tracking": """adserver adservers adserving adservice adtrack adtracker adtracking adclick adclicks clicktrack clicktracker
        clicktracking webbug trackingpixel popunder popunders""",
    "pills": "viagra cialis levitra kamagra sildenafil tadalafil tramadol xanax phentermine modafinil",
    "link farms": "linkfarm linkfarms linkexchange linkwheel backlink backlinks spamfarm doorwaypages",
}

# What host names join to such words without a sign between them, as in bestcasino24.
_JOINED = "(?:best|cheap|free|live|mega|my|online|play|real|super|the|top|vip|win|world|[0-9]+)"

# Words that do so only together: one from each side, in any order.
HOST_PAIRS = {
    "gambling": [("bet slot slots lotto lottery bingo gambling wager", "free online win wins winner live bonus best top real money cash sport sports play spin spins vip")],
    "adult": [("sex sexy adult nude naked erotic", "cam cams chat tube video videos movies pics photos dating girls shop stories live")],
    "tracking": [("ad ads advert adverts banner banners click clicks pixel popup popups", "track tracks tracker trackers tracking server servers serve serving sync exchange network count counter stats metrics redirect")],
    "pills": [
        ("pill pills med meds drugs steroids tablets", "cheap cheapest buy discount online order generic canadian diet"),
        ("pharmacy pharma viagra", "cheap cheapest discount generic canadian"),
    ],
    "link farms": [("link links spam", "farm farms exchange exchanges wheel swap trade builder building boost ring buy cheap free")],
}

# Public bodies and schools inform about these things.
_NOT_PUBLIC = r"^(?![^/]*\.(?:gov|edu|mil|ac)(?:\.[a-z]{2})?(?:[/:]|$))"


def _in_host(word: str) -> str:
    return rf"(?=(?:[^/]*[.-])?{word}(?:[./:-]|$))"


def _tokens(host: Column, path: Column) -> Column:
    """The distinct tokens of an address; those of its host also without what is joined to them."""
    def found(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))

    bare = F.transform(found(host), lambda token: F.regexp_replace(token, f"^{_JOINED}+|{_JOINED}+$", ""))
    return F.array_remove(F.array_distinct(F.concat(found(F.concat(host, path)), bare)), "")


def word_rules() -> list[tuple[str, str, str]]:
    """Name, pattern and verdict for all phrases and words above. They decide where no site rule fits."""
    rules = {phrase: rf"(^|[./-]){phrase}([./-]|$)" for phrase in PHRASES}
    for words in HOST_WORDS.values():
        rules |= {word: _NOT_PUBLIC + _in_host(f"{_JOINED}*{word}{_JOINED}*") for word in words.split()}
    for pairs in HOST_PAIRS.values():
        for firsts, seconds in pairs:
            rules |= {f"{a} {b}": _NOT_PUBLIC + _in_host(a) + _in_host(b) for a in firsts.split() for b in seconds.split()}
    return [(name, pattern, "block") for name, pattern in rules.items()]


PATTERN_RULES = word_rules()


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def site_rules(spark: SparkSession, rules: list[tuple[str, str, str]] = SITE_RULES) -> DataFrame:
    """Rules for a host with its subdomains and the start of a path, as patterns of rank 0."""
    df = spark.createDataFrame(rules, "host string, path string, verdict string")
    def quoted(c: str) -> Column:
        return F.regexp_replace(c, r"([^\p{L}\p{N}])", r"\\$1")

    name = F.concat("host", "path")
    pattern = F.concat(F.lit(r"(?s)^([^/]*\.)?"), quoted("host"), quoted("path"))
    return df.select(name.alias("rule"), pattern.alias("pattern"), F.regexp_extract_all(name, F.lit(_WHOLE_TOKEN), F.lit(0)).alias("tokens"), "verdict", F.lit(0).alias("rank"))


def pattern_rules(spark: SparkSession, rules: list[tuple[str, str, str]] = PATTERN_RULES) -> DataFrame:
    """Rules given as name, regular expression over ``host + path`` and verdict, of rank 1.

    The name consists of literal words that every match contains.
    """
    df = spark.createDataFrame(rules, "rule string, pattern string, verdict string")
    return df.select("rule", "pattern", F.regexp_extract_all("rule", F.lit(_TOKEN), F.lit(0)).alias("tokens"), "verdict", F.lit(1).alias("rank"))


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """``rules`` with ``key``, the token of each that the fewest URLs hold.

    ``url_tokens`` has one row with ``token`` for each URL and token. Equally
    rare tokens are ordered by name; a token in no URL is the rarest of all.
    """
    tokens = rules.select("rule", "rank", F.explode(F.array_distinct("tokens")).alias("token"))
    counts = url_tokens.join(tokens.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    rarest = (
        tokens.join(counts, "token", "left")
        .groupBy("rule", "rank")
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token"))["token"].alias("key"))
    )
    return rules.join(rarest, ["rule", "rank"])


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``rank`` (of that rule) and ``verdict``.

    Of the matching rules, a lower rank wins, then the longer name, then the
    smaller one. Without a match ``rule`` is null and the verdict is ``default``.
    A null URL, or one without ``://``, has an empty host and path and matches
    nothing. Each row of ``pages`` is returned once.

    Each distinct address is judged once, so neither a host that holds a third
    of all pages nor repeated pages make the search longer.
    """
    pages = pages.drop("host", "path", "rule", "rank", "verdict").withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    addresses = pages.select("host", "path").distinct()
    tokens = addresses.select("host", "path", F.explode(_tokens(F.col("host"), F.col("path"))).alias("token"))
    indexed = index_rules(rules, tokens)
    best = F.min(F.struct("rank", (-F.length("rule")).alias("length"), "rule", "verdict"))
    judged = (
        tokens.join(indexed, F.col("token") == F.col("key"))
        .filter(F.expr("rlike(concat(host, path), pattern)"))
        .groupBy("host", "path")
        .agg(best.alias("best"))
        .select(F.col("host").alias("_host"), F.col("path").alias("_path"), "best.rule", "best.rank", "best.verdict")
    )
    found = pages.join(judged, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
    return found.drop("_host", "_path").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
