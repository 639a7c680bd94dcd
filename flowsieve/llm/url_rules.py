"""Block or allow URLs by pattern rules, each looked up by its rarest literal token."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.llm.texts import filled, lower_ascii

TOKEN = r"[^\W_]+"


@dataclass(frozen=True)
class UrlRule:
    """A host and path prefix such as ``example.net/en/``, or a pattern with ``*`` for any characters.

    A rule without ``*`` fits its host and all subdomains. Patterns are matched
    anywhere in host and path, and only decide where no such rule fits.
    """

    text: str
    verdict: str

    @property
    def is_pattern(self) -> bool:
        return "*" in self.text

    @property
    def regex(self) -> str:
        if self.is_pattern:
            return ".*".join(map(re.escape, self.text.strip("*").split("*")))
        return r"^(?:[^/]*\.)?" + re.escape(self.text)

    @property
    def tokens(self) -> list[str]:
        """Literal tokens that every fitting address holds whole: those between characters that end a token."""
        text = self.text if self.is_pattern else f".{self.text}"
        return sorted({m[0] for m in re.finditer(TOKEN, text) if m.start() and m.end() < len(text) and text[m.start() - 1] != "*" != text[m.end()]})


#: Pages that hold forms, carts, feeds or advertisements rather than text.
PAGE_PATTERNS = tuple(
    UrlRule(f"*{part}*", "block")
    for part in ("/login/", "/signup/", "/cart/", "/checkout/", "/wp-admin/", "/cgi-bin/", "/ads/", ".doubleclick.", ".adserver.")
)


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both empty where the URL is null or has no ``://``."""
    after = F.regexp_extract(filled(url), r"(?s)^.*?://(.*)$", 1)
    return lower_ascii(F.regexp_extract(after, r"^[^/?#]*", 0)), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow", id: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every page's URL by the longest rule that fits it, else by the longest pattern, else ``default``.

    Each rule is indexed by whichever of its literal tokens occurs in the fewest
    URLs. The tokens of a URL fetch candidate rules, and only those run their
    regular expression; rules without a usable token are candidates for all.
    Each distinct URL is judged once. ``rules`` are a short list, sent with the
    plan.

    Returns one row per row of ``pages``: the id, ``host``, ``path``, ``rule``
    (text of the rule that fits, not of a pattern), ``pattern`` and ``verdict``.
    """
    spark = pages.sparkSession
    host, path = url_parts("url")
    distinct = pages.select(F.col(url).alias("url")).distinct().select("url", F.concat(host, path).alias("address"))
    # Every address also has the empty token, which finds the rules without one.
    tokens = distinct.select("url", "address", F.explode(F.array_append(F.array_distinct(F.regexp_extract_all("address", F.lit(r"[\p{L}\p{N}]+"), F.lit(0))), F.lit(""))).alias("token"))

    listed = [(r.text, r.regex, r.verdict, r.is_pattern, t) for r in rules for t in r.tokens or [""]]
    literal = spark.createDataFrame(listed, "text string, regex string, verdict string, is_pattern boolean, token string")
    counts = tokens.join(F.broadcast(literal.select("token").distinct()), "token").groupBy("token").agg(F.count("*").alias("urls"))
    rarest = Window.partitionBy("text").orderBy(F.coalesce("urls", F.lit(0)), "token")
    index = literal.join(counts, "token", "left").withColumn("place", F.row_number().over(rarest)).where("place = 1").drop("place", "urls")

    fitting = tokens.join(F.broadcast(index), "token").where("address rlike regex")
    best = lambda pattern: F.max(F.when(F.col("is_pattern") == pattern, F.struct(F.char_length("text").alias("size"), "text", "verdict")))
    judged = fitting.groupBy("url").agg(best(False).alias("rule"), best(True).alias("pattern")).withColumnRenamed("url", "judged")
    host, path = url_parts(F.col("url"))
    return (
        pages.select(F.col(id).alias("id"), F.col(url).alias("url"))
        .join(judged, F.col("url") == F.col("judged"), "left")
        .select(F.col("id").alias(id), host.alias("host"), path.alias("path"), F.col("rule.text").alias("rule"), F.col("pattern.text").alias("pattern"), F.coalesce("rule.verdict", "pattern.verdict", F.lit(default)).alias("verdict"))
    )
