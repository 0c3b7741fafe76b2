"""URL filter: rules for hosts and paths first, then a weighted vocabulary of URL terms.

A rule names a host with its subdomains and the beginning of a path; of several that fit,
the longest decides. Where none fits, one strict term or several different soft terms
reject the page. A term counts only as a whole word, so that "essex" holds no "sex".
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import lru_cache
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from houselift.llm.tables import table

#: host and beginning of the path: verdict
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

#: terms that hardly any page worth keeping has in its address
STRICT = ("camgirls", "casino", "casinos", "escorts", "hentai", "milf", "nsfw", "porn", "porno", "viagra", "xxx")
#: terms that are telling only together
SOFT = ("adult", "adults", "bet", "bets", "betting", "bonus", "cheap", "dating", "drugs", "free", "gambling", "girls", "hot", "jackpot", "loan", "loans",
        "naked", "nude", "pharmacy", "pills", "poker", "sex", "sexy", "slots", "torrent", "warez", "win", "x")
LEAST_SOFT = 2

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@lru_cache(maxsize=8)
def _automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in terms:
        found.add_word(term, term)
    found.make_automaton()
    return found


def terms_in(text: str, terms: tuple[str, ...]) -> list[str]:
    """The different terms that stand in a text as whole words, in alphabetical order."""
    held = set()
    if terms:
        for last, term in _automaton(terms).iter(text):
            first = last - len(term) + 1
            if not (first and text[first - 1].isalnum()) and not text[last + 1:last + 2].isalnum():
                held.add(term)
    return sorted(held)


def longest_rule(host: Column, path: Column, rules: Collection[str]) -> Column:
    """The longest rule that fits, or NULL. The rules become part of the plan, so this is for up to a few hundred."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fitting.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("string")


def judged(pages: DataFrame, rules: Mapping[str, str] = RULES, strict: Collection[str] = STRICT, soft: Collection[str] = SOFT,
           least_soft: int = LEAST_SOFT) -> DataFrame:
    """One row for each row of `pages`: page_id, host, path, rule, verdict, strict_terms and soft_terms.

    The host is what follows the first "://", with A-Z lower-cased, and the path what follows
    the host; queries and fragments are not looked at. A null url, or one without "://", has
    neither and is allowed. Terms are sought where no rule fits, in percent-decoded text and
    whatever their case. Other columns of `pages` are not read.
    """
    strict, soft = tuple(sorted(strict)), tuple(sorted(soft))

    @F.pandas_udf("strict array<string>, soft array<string>")
    def hits(address: pd.Series) -> pd.DataFrame:
        texts = [unquote(a or "").lower() for a in address]
        return pd.DataFrame({"strict": [terms_in(t, strict) for t in texts], "soft": [terms_in(t, soft) for t in texts]})

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parts = pages.select("page_id", F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _UPPER.lower()).alias("host"),
                         F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"))
    ruled = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), list(rules)))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,string>")
    sought = ruled.withColumn("hits", hits(F.when(F.col("rule").isNull(), F.concat("host", "path"))))
    rejected = (F.size("hits.strict") > 0) | (F.size("hits.soft") >= least_soft)
    return sought.select("page_id", "host", "path", "rule",
                         F.coalesce(verdicts[F.col("rule")], F.when(rejected, "block").otherwise("allow")).alias("verdict"),
                         F.col("hits.strict").alias("strict_terms"), F.col("hits.soft").alias("soft_terms"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the address of every page, and what it rests on."""
    return judged(table(spark, data_dir, "pages"))
