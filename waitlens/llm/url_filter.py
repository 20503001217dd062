"""Judge page addresses by pattern rules, running only those regular expressions that an address can match.

Every rule names literal words that each of its matches holds. The rule is filed under the one that is rarest among all
addresses. An address is cut into words, fetches the rules filed under them, and only these are run. Among the rules that
match, the first of the list decides.

All steps are Spark SQL expressions. Addresses are shuffled without their pages, and a word that very many of them hold
costs no more than others, as the filed rules are sent to the addresses.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.session import stored

ALLOW, BLOCK = "allow", "block"
WORD = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """A regular expression over host and path, the words that every match holds, and the verdict."""
    name: str
    pattern: str
    words: tuple[str, ...]
    verdict: str
    #: A site rule names a host and the beginning of its paths.
    site: bool = False


def site_rule(site: str, verdict: str) -> UrlRule:
    """The rule for ``host/path``: the host and its subdomains, where the path begins like this."""
    # The last word may go on in the address if no other character ends it here.
    words = re.findall(f"{WORD}(?=[^A-Za-z0-9])", site)
    return UrlRule(site, f"^(?:[^/]*\\.)?{re.escape(site)}", tuple(words), verdict, True)


def host_word_rule(word: str, verdict: str = BLOCK) -> UrlRule:
    """The rule for hosts with this word as one of the parts between dots and hyphens."""
    return UrlRule(f"host word {word}", f"^(?:[^/]*[.-])?{word}(?:[.-][^/]*)?(?:/|$)", (word,), verdict)


def path_rule(part: str, verdict: str = BLOCK) -> UrlRule:
    """The rule for paths that hold ``part``, which begins and ends with a slash."""
    return UrlRule(f"path {part}", re.escape(part), tuple(re.findall(WORD, part)), verdict)


#: Verdicts on sites, then words of gambling, medicine, adult, advertising and spam hosts, and paths without readable text.
SITE_RULES = (site_rule("net/", BLOCK), site_rule("example.net/en/", ALLOW), site_rule("example.com/de/", BLOCK),
              site_rule("org/fr/", ALLOW))
GENERAL_RULES = (*map(host_word_rule, ("ads", "adult", "bets", "betting", "casino", "pharma", "pills", "poker", "porn", "spam",
                                       "viagra", "xxx")),
                 *map(path_rule, ("/cgi-bin/", "/wp-admin/", "/shopping-cart/")))


def by_precedence(rules: Sequence[UrlRule]) -> list[UrlRule]:
    """Site rules first, longer names first, then by name."""
    return sorted(rules, key=lambda r: (not r.site, -len(r.name), r.name))


def rule_table(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    """number, name, pattern, words, verdict and site of each rule; a lower number goes first."""
    rows = [F.struct(F.lit(i).alias("number"), F.lit(r.name).alias("name"), F.lit(r.pattern).alias("pattern"),
                     F.array(*map(F.lit, r.words)).cast("array<string>").alias("words"), F.lit(r.verdict).alias("verdict"),
                     F.lit(r.site).alias("site")) for i, r in enumerate(by_precedence(rules))]
    kind = "array<struct<number int, name string, pattern string, words array<string>, verdict string, site boolean>>"
    return spark.range(1).select(F.inline(F.array(*rows).cast(kind)))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both are empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + F.lit(3)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def file_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Each rule's number and pattern under its rarest ``word`` in ``addresses`` (words)."""
    listed = stored(rules.select("number", "pattern", F.explode("words").alias("word")).coalesce(1), "rule-words")
    counts = (addresses.select(F.explode("words").alias("word")).join(listed.select("word").distinct(), "word", "left_semi")
              .groupBy("word").agg(F.count("*").alias("n")))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))["word"]
    return stored(listed.join(counts, "word", "left").groupBy("number", "pattern").agg(rarest.alias("word")).coalesce(1),
                  "filed-rules")


def judged_urls(pages: DataFrame, rules: Sequence[UrlRule] = (*SITE_RULES, *GENERAL_RULES)) -> DataFrame:
    """page_id, host, path, the deciding site ``rule``, the ``verdict`` and the deciding general ``pattern_rule`` of each page.

    ``pages`` has page_id and url; other columns are ignored. An address that no rule matches is allowed, also a null or
    empty one. Repeated rows each get their verdict. Every rule needs a word.
    """
    if wordless := [r.name for r in rules if not r.words]:
        raise ValueError(f"rules without a literal word: {wordless}")
    host, path = host_and_path(F.col("url"))
    addresses = (pages.select("page_id", host.alias("host"), path.alias("path"))
                 .withColumn("words", F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(f"({WORD})"), F.lit(1))))
                 .withColumn("row", F.monotonically_increasing_id()))
    table = rule_table(pages.sparkSession, rules)
    fetched = (addresses.select("row", "page_id", "host", "path", F.explode_outer("words").alias("word"))
               .join(file_rules(addresses, table), "word", "left"))
    matched = F.when(F.expr("regexp_like(concat(host, path), pattern)"), F.col("number"))
    decided = fetched.groupBy("row", "page_id", "host", "path").agg(F.min(matched).alias("number"))
    return (decided.join(stored(table.drop("words", "pattern").coalesce(1), "rule-verdicts"), "number", "left")
            .select("page_id", "host", "path", F.when(F.col("site"), F.col("name")).alias("rule"),
                    F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
                    F.when(~F.col("site"), F.col("name")).alias("pattern_rule")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on each of the ``pages`` by its address."""
    return judged_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"))
