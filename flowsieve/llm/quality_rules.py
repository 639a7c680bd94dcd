"""Judge documents by a table of thresholds, compiled into one native projection."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.texts import WORD, filled

#: Languages whose function words are listed.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
#: Very common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that for it was on are with as by this from be at or an "
    "der die das und in den von zu mit ist im nicht ein eine auf für des dem sich als "
    "le la les de des et un une du en que est pour dans par au qui sur pas "
    "el los las del y una que es por con para se al lo como su"
).split()

SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """The ratio ``part`` / ``whole`` of two measures must lie between ``least`` and ``most``.

    It only judges documents of at least ``from_words`` words, as ratios of very
    short texts say little. With ``languages``, it only judges documents in one of them.
    """

    name: str
    part: str
    whole: str
    least: float = 0.0
    most: float = float("inf")
    from_words: int = 10
    languages: tuple[str, ...] = ()


#: Thresholds for running prose. Only the one for stop words depends on the language.
PROSE_RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols", "n_symbols", "n_words", most=0.2),
    Rule("stop_words", "n_stop_words", "n_words", least=0.02, from_words=80, languages=STOP_WORD_LANGUAGES),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_neighbour(values: Column, alike: Callable[[Column, Column], Column]) -> Column:
    """Values of a sorted array that are alike with the one before or after them."""

    def keep(s: Column) -> Column:
        same = lambda v, k: F.coalesce(alike(v, F.get(s, k)), F.lit(False))
        return F.filter(s, lambda v, k: same(v, k - 1) | same(v, k + 1))

    return let(values, keep)


def repeated_window_words(words: str, width: int) -> Column:
    """Words of the array column that lie in a window of ``width`` words found twice or more in it.

    Where window hashes repeat, a sort of plain numbers (low bits of the hash,
    then the place) finds the places that may repeat, and a sort of whole hashes
    confirms them. Places in order tell how many words each further window adds.
    """
    windows = F.greatest(F.size(words) - (width - 1), F.lit(0))
    hashes = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda one: F.transform(F.slice(one, 1, windows), lambda h, i: F.xxhash64(h, *(F.get(one, i + k) for k in range(1, width)))),
    )
    size = F.expr(f"shiftleft(1L, length(bin(size(`{words}`))))")  # over every place

    def covered(hashes: Column) -> Column:
        short = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(-size) + i))
        maybe = with_neighbour(short, lambda a, b: a.bitwiseAND(-size) == b.bitwiseAND(-size))
        places = F.transform(maybe, lambda v: v.bitwiseAND(size - 1).cast("int"))
        whole = F.array_sort(F.transform(places, lambda p: F.struct(F.get(hashes, p).alias("h"), p.alias("p"))))
        found = F.sort_array(F.transform(with_neighbour(whole, lambda a, b: a["h"] == b["h"]), lambda v: v["p"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last"))
        return F.aggregate(found, start, lambda a, p: F.struct((a["n"] + F.least(F.lit(width), p - a["last"])).alias("n"), p.alias("last")), lambda a: a["n"])

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Length, symbol, stop-word and line counts of each whole text, beside its row of ``docs`` as ``row``; all 0 for null and empty ones."""
    body = filled(text)
    split = docs.select(
        F.struct("*").alias("row"),
        F.regexp_extract_all(body, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_count(body, F.lit(SYMBOLS)).alias("n_symbols"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_window_words("words", 5),
        "n_stop_words": F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))),
    }
    return split.select("row", *(c.cast("long").alias(name) for name, c in counts.items()))


def broken_rules(rules: Sequence[Rule], language: Column) -> Column:
    """Names of the rules that a row of measures breaks; documents without the whole (no words) pass it."""

    def breaks(rule: Rule) -> Column:
        ratio = F.col(rule.part) / F.nullif(rule.whole, F.lit(0))
        bad = ~ratio.between(rule.least, rule.most) & (F.col("n_words") >= rule.from_words)
        if rule.languages:
            bad &= language.isin(*rule.languages)
        return F.when(F.coalesce(bad, F.lit(False)), F.lit(rule.name))

    return F.array_compact(F.array(*map(breaks, rules)))


def _judged(docs: DataFrame, rules: Sequence[Rule], text: str, lang: str) -> DataFrame:
    language = F.lower(F.substring_index(F.col("row")[lang], "-", 1)) if lang in docs.columns else F.lit(None).cast("string")
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = measure(docs, text).withColumns({"base_failed": base, "broken": broken_rules(rules, language)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Measure every document and judge it by ``rules``.

    Returns one row per row of ``docs``: the id, the measures, ``base_failed``
    (under 10 words, or over a fifth of them in repeated five-word windows),
    ``broken`` (names of the rules it breaks) and ``kept`` (neither). Null and
    empty texts fail. ``lang`` holds language codes such as ``en`` or ``en-GB``;
    where it is null or missing, rules for certain languages don't apply.
    """
    judged = _judged(docs, rules, text, lang)
    return judged.select(F.col("row")[id].alias(id), *judged.columns[1:])


def keep_good(docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    # Spark would move a plain filter below the measures and compute each one anew for every use.
    verdict = F.inline(F.array(F.struct(F.col("kept").alias("passes"))))
    return _judged(docs, rules, text, lang).select("row", verdict).where("passes").select("row.*")
