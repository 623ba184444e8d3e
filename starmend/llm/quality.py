"""Quality rules as a short-circuit cascade, cheapest rejection first.

Each rule is a boolean column that is true for a text it rejects. On a sample,
every rule's running time and share of rejected texts are measured; the rules
then run in order of rejections per second, and a text that one rule rejects is
not shown to the next. The order changes the running time, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
SAMPLE_ROWS = 2000
LEAST_WORDS = 50


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, and only if the whole is needed."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text: what white space parts; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE), lambda w: w != "")


def word_characters(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def symbol_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Windows are compared by 64-bit hash, and most texts have no two alike. In
    the others, hashes are sorted with their places, so that equal ones are
    neighbours; their places, sorted again, give the words they cover: three
    each, or fewer up to the next one's start.
    """

    def hashes(w: Column) -> Column:
        each = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return F.slice(each, 1, F.greatest(F.size(w) - 2, F.lit(0)))

    def twice(s: Column) -> Column:
        same = lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])
        return F.sort_array(F.transform(F.filter(s, same), lambda x: x["i"]))

    def covered(p: Column) -> Column:
        each = F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
        return F.aggregate(each, F.lit(0).cast("long"), lambda total, x: total + x)

    def count(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        none = F.size(F.array_distinct(h)) == F.size(h)
        return F.when(none, F.lit(0).cast("long")).otherwise(let(placed, lambda s: let(twice(s), covered)))

    return let(words, lambda w: let(hashes(w), count))


def few_words(text: Column, words: Column) -> Column:
    return F.size(words) < LEAST_WORDS


def mostly_repeated(text: Column, words: Column) -> Column:
    return 100 * repeated_words(words) > 50 * F.size(words)


def many_symbols(text: Column, words: Column) -> Column:
    """More than one symbol in ten words: markup, tables or noise."""
    return 10 * symbol_count(text) > F.size(words)


def repeated_line_share(text: Column, words: Column) -> Column:
    """More than three lines, and more than three in ten, repeat an earlier one."""
    return let(repeated_lines(text), lambda n: (n > 3) & (10 * n > 3 * F.size(F.split(text, "\n"))))


def shouting(text: Column, words: Column) -> Column:
    """More than half of the words have two capital letters in a row."""
    return 2 * F.regexp_count(text, F.lit(r"\p{Lu}{2}[^\x20\x09-\x0D]*")) > F.size(words)


def few_letters(text: Column, words: Column) -> Column:
    """More than three words in ten have no letter."""
    return 10 * F.size(F.filter(words, lambda w: ~F.rlike(w, F.lit(r"\p{L}")))) > 3 * F.size(words)


def odd_word_length(text: Column, words: Column) -> Column:
    """Words of under 2 or over 20 characters on average."""
    return ~F.coalesce((word_characters(words) / F.nullif(F.size(words), F.lit(0))).between(2, 20), F.lit(False))


Rule = Callable[[Column, Column], Column]
# The rules every text is held to first, and those the cascade adds.
BASE_RULES: dict[str, Rule] = {"few_words": few_words, "mostly_repeated": mostly_repeated}
MORE_RULES: dict[str, Rule] = {
    "many_symbols": many_symbols,
    "repeated_line_share": repeated_line_share,
    "shouting": shouting,
    "few_letters": few_letters,
    "odd_word_length": odd_word_length,
}


def order_rules(docs: DataFrame, rules: Mapping[str, Rule], text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second, highest first, measured on about ``sample_rows`` random rows."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.select(F.coalesce(text, F.lit("")).alias("t")).sample(share, seed=7).withColumn("w", words_of(F.col("t"))).persist()

    def timed(*measures: Column) -> tuple[int, float]:
        began = time.perf_counter()
        rejected = sample.agg(F.count(F.lit(1)), *measures).first()[-1]
        return rejected, time.perf_counter() - began

    try:
        timed()
        idle = timed()[1]  # what a job over the sample takes without any rule
        gain = {}
        for name, rule in rules.items():
            rejected, seconds = timed(F.count_if(rule(F.col("t"), F.col("w"))))
            gain[name] = rejected / max(seconds - idle, 0.001)
    finally:
        sample.unpersist()
    return sorted(gain, key=lambda name: -gain[name])


def cascade(text: Column, words: Column, rules: Mapping[str, Rule], order: list[str]) -> Column:
    """The name of the first rule in ``order`` that rejects the text, or null; later rules are then not evaluated."""
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(rules[name](text, words), F.lit(name)).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame, text: str = "text", rules: Mapping[str, Rule] | None = None) -> DataFrame:
    """The rows of ``docs``, columns unchanged, whose text no rule rejects.

    A null or empty text has no words and is rejected by ``few_words``; an empty
    table stays empty; repeated rows get the same verdict.
    """
    rules = {**BASE_RULES, **MORE_RULES} if rules is None else rules
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.where(let(words_of(body), lambda w: cascade(body, w, rules, order_rules(docs, rules, text))).isNull())


def measure_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its quality counts and verdict.

    New columns: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 50
    words, or over half of them repeated) and ``kept`` (no rule rejects the
    text). A column named like one of these is replaced.
    """
    order = order_rules(docs, MORE_RULES, text)
    body = F.coalesce(F.col(text), F.lit(""))
    spare = "_words"
    while spare in docs.columns:
        spare += "_"
    words = F.col(spare)
    counted = docs.withColumn(spare, words_of(body)).withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": word_characters(words),
            "n_symbols": symbol_count(body),
            "n_dup_lines": repeated_lines(body),
            "n_repeat_words": repeated_words(words),
        }
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(cascade(body, words, MORE_RULES, order).isNull())
    return counted.withColumn("base_failed", failed).withColumn("kept", kept).drop(spare)
