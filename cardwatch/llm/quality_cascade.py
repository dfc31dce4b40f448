"""Quality rules for documents, applied as a short-circuit cascade.

A document is kept if no rule rejects it, so the rules may run in any order
and the first rejection ends the work.  What each rule costs and how many
documents it rejects is measured on a sample; rules that reject most for their
cost come first.  The order changes the time, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.expressions import count_of, let, words_of

SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A reason to reject a document.  ``rejects`` makes a condition of its text
    and its words."""

    name: str
    rejects: Callable[[Column, Column], Column]


def word_characters(words: Column) -> Column:
    """Characters in all words."""
    return F.length(F.array_join(words, "")).cast("long")


def symbol_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    with_word = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(with_word, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def repeated_words(words: Column, width: int = 8) -> Column:
    """Words that lie in a window of ``width`` words found twice or more in the
    document, its first occurrence included."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        twice = let(
            ordered,
            lambda o: F.filter(
                o, lambda w, i: (F.get(o, i - 1)["hash"] == w["hash"]) | (F.get(o, i + 1)["hash"] == w["hash"])
            ),
        )
        places = F.sort_array(F.transform(twice, lambda w: w["at"]))
        # Each window adds the words before the next one starts.
        steps = let(places, lambda p: F.transform(p, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(p, i + 1) - at, F.lit(width)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(all_words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_words) - width + 1)
        windows = F.transform(starts, lambda i: F.xxhash64(F.slice(all_words, i, width)))
        repeats = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
        return F.when(F.size(all_words) > width, repeats).otherwise(0)

    return let(words, count).cast("long")


def too_short(n_words: Column, least: int = 20) -> Column:
    return n_words < least


def too_repetitive(n_words: Column, n_repeated: Column, percent: int = 30) -> Column:
    return 100 * n_repeated > percent * n_words


def default_rules() -> list[Rule]:
    """Rules for web text: too few words, text that repeats itself, lines that
    repeat, many symbols, shouting, and words of unusual length."""

    def repeats_lines(text: Column, words: Column) -> Column:
        return 100 * repeated_lines(text) > 50 * F.size(F.split(text, "\n"))

    def shouts(text: Column, words: Column) -> Column:
        return 100 * count_of(words, lambda w: w.rlike(r"^\p{Lu}{2,}\P{Ll}*$")) > 50 * F.size(words)

    def odd_word_length(text: Column, words: Column) -> Column:
        return ~let(word_characters(words), lambda size: size.between(2 * F.size(words), 15 * F.size(words)))

    return [
        Rule("few words", lambda text, words: too_short(F.size(words))),
        Rule("repeated passages", lambda text, words: too_repetitive(F.size(words), repeated_words(words))),
        Rule("repeated lines", repeats_lines),
        Rule("symbols", lambda text, words: 100 * symbol_count(text) > 30 * F.size(words)),
        Rule("capitals", shouts),
        Rule("word length", odd_word_length),
    ]


def order_rules(documents: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000) -> list[Rule]:
    """The rules by rejected documents per second, highest first, as measured
    on about ``sample_rows`` documents with the columns ``text`` and ``words``."""
    total = documents.count()
    if total > sample_rows:
        documents = documents.sample(sample_rows / total, seed=1)
    sample = documents.select("text", "words").persist()
    try:
        sample.agg(F.sum(F.size("words"))).collect()
        gain = {}
        for rule in rules:
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule.rejects(F.col("text"), F.col("words")))).first()[0]
            gain[rule.name] = rejected / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule.name])


def passes(rules: Sequence[Rule], text: Column, words: Column) -> Column:
    """Whether no rule rejects a document; rules after the first rejection are
    not computed.  A rule without a verdict (null) doesn't reject."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(rule.rejects(text, words), False)
    return verdict.otherwise(True)


def quality_report(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample_rows: int = 2000) -> DataFrame:
    """Measures of every document and the cascade's verdict ``kept``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` describe the text; ``base_failed`` says that it is too
    short or repeats itself, which two of the rules reject as well.  A null text
    has no words.  Repeated rows are judged each for itself.
    """
    named = _with_words(documents.select(F.col(id_column), F.col(text_column).cast("string").alias("text")))
    rules = order_rules(named, default_rules(), sample_rows)
    n_words = F.col("n_words")
    return named.select(
        id_column,
        F.size("words").cast("long").alias("n_words"),
        word_characters(F.col("words")).alias("word_chars"),
        symbol_count(F.col("text")).alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        passes(rules, F.col("text"), F.col("words")).alias("kept"),
    ).select(
        id_column,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (too_short(n_words) | too_repetitive(n_words, F.col("n_repeat_words"))).alias("base_failed"),
        "kept",
    )


def filter_quality(documents: DataFrame, text_column: str = "text", sample_rows: int = 2000) -> DataFrame:
    """The documents that no rule rejects, with their own columns."""
    text = F.col(text_column).cast("string")
    rules = order_rules(_with_words(documents.select(text.alias("text"))), default_rules(), sample_rows)
    # Spark moves a filter below the column of words and then splits the text for
    # each mention of it, so the condition names the words itself.
    return documents.where(let(words_of(text), lambda words: passes(rules, text, words)))


def _with_words(documents: DataFrame) -> DataFrame:
    return documents.withColumn("words", words_of(F.col("text")))
