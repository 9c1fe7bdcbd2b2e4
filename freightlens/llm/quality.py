"""Rule-based quality filter compiled into one projection.

Every measure is a built-in column expression over the text, and a table of
thresholds becomes the verdict, so the filter runs inside the scan's stage
without user functions and without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.columns import let

WHITE = "[\\x20\\x09-\\x0D]"
WHITE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "is", "in", "for", "it", "was", "on", "are",
    "der", "die", "das", "und", "ist", "nicht", "ein", "zu", "von", "mit", "den", "sich", "auf",
    "le", "la", "les", "de", "des", "et", "est", "un", "une", "que", "dans", "pour", "du",
    "el", "los", "las", "y", "en", "por", "con", "del", "se", "no", "para",
)

#: (measure, smallest value kept, largest value kept); null leaves a side open.
BASE_RULES = (
    ("n_words", 50, None),
    ("repeat_word_ratio", None, 0.5),
)
RULES = (
    ("mean_word_length", 2.0, 20.0),
    ("symbol_word_ratio", None, 0.1),
    ("stop_word_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hash: sorted, equal windows are neighbours,
    and each marked window adds the words the previous one did not cover.
    """
    windows = F.slice(
        F.transform(words, lambda w, i: F.struct(
            F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))),
        F.lit(1), F.size(words) - 2)

    def marked(ordered):
        twice = F.filter(ordered, lambda e, j: (e.h == F.get(ordered, j - 1).h)
                         | (e.h == F.get(ordered, j + 1).h))
        return F.sort_array(F.transform(twice, lambda e: e.i))

    def covered(at):
        steps = F.transform(at, lambda p, j: F.least(F.lit(3), F.coalesce(p - F.get(at, j - 1), F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    counted = let(F.sort_array(windows), lambda ordered: let(marked(ordered), covered))
    return F.when(F.size(words) < 3, F.lit(0)).otherwise(counted)


def _count_of(text: Column, others: str) -> Column:
    """Characters left once every run matching ``others`` is gone."""
    return F.length(F.regexp_replace(text, others, "")).cast("long")


def _text_measures(text: Column) -> Column:
    """One struct with every count taken from a non-null text."""
    trimmed = F.trim(text, F.lit(WHITE_CHARACTERS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{WHITE}+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE[1:]}"))
    return F.struct(
        let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        )).alias("words"),
        _count_of(text, f"{WHITE}+").alias("word_chars"),
        _count_of(text, f"[^{SYMBOLS}]+").alias("n_symbols"),
        let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        )).alias("lines"),
    )


def _passes(measures: dict, rules) -> Column:
    verdict = F.lit(True)
    for name, least, most in rules:
        if least is not None:
            verdict = verdict & (measures[name] >= least)
        if most is not None:
            verdict = verdict & (measures[name] <= most)
    return verdict


def quality_verdict(text: Column, base_rules=BASE_RULES, rules=RULES) -> Column:
    """A struct of counts, ``base_failed`` and ``kept`` for a text column.

    A null or empty text has no words: its counts are 0 and it fails the base
    rules.  Ratios over no words or lines count as 0.
    """
    def judged(m):
        def ratio(part, whole):
            return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))

        n_words = m.words.n_words
        measures = {
            "n_words": n_words,
            "repeat_word_ratio": ratio(m.words.n_repeat_words, n_words),
            "mean_word_length": ratio(m.word_chars, n_words),
            "symbol_word_ratio": ratio(m.n_symbols, n_words),
            "stop_word_ratio": ratio(m.words.n_stop_words, n_words),
            "dup_line_ratio": ratio(m.lines.n_dup_lines, m.lines.n_lines),
        }
        base = _passes(measures, base_rules)
        return F.struct(
            n_words.alias("n_words"), m.word_chars.alias("word_chars"), m.n_symbols.alias("n_symbols"),
            m.lines.n_dup_lines.alias("n_dup_lines"), m.words.n_repeat_words.alias("n_repeat_words"),
            m.words.n_stop_words.alias("n_stop_words"), m.lines.n_lines.alias("n_lines"),
            (~base).alias("base_failed"), (base & _passes(measures, rules)).alias("kept"))

    return let(_text_measures(F.coalesce(text, F.lit(""))), judged)


def with_quality(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add the quality struct as column ``into``; every row and other column stays."""
    return docs.withColumn(into, quality_verdict(docs[text]))
