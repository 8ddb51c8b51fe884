"""Keep or reject documents by a table of thresholds.

The table compiles into one Spark projection of built-in functions: no
user-defined functions, no shuffle, one pass over the text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Frequent function words by language. In other languages their share says nothing.
STOP_WORDS = {
    "en": "the be to of and that have with for it is was in on by from as at are this",
    "fr": "le la les de des du et en un une que dans pour est pas qui sur au par",
    "de": "der die das und den von zu mit sich nicht ist ein eine dem auf für im",
    "es": "el los las y es con una del se no al lo su",
    "it": "il di che è per non sono della ha nel",
    "pt": "o os as do da em não para uma com",
    "nl": "het een van dat niet zijn voor op te aan",
    "sv": "och att det som på är av för inte har till med om jag ett",
    "da": "og det at en af til er på ikke som",
    "no": "og det at en av til er på ikke som",
    "pl": "i w na z do że się nie to jest o jak po ale za",
    "ru": "и в не на что с по это как из у за от но к",
}


@dataclass(frozen=True)
class Rule:
    """Reject a document whose ``measure`` lies outside [least, most]."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("n_words", least=20),
    Rule("repeated_word_ratio", most=0.3),
    Rule("mean_word_chars", least=3, most=10),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.02),
    Rule("duplicate_line_ratio", most=0.5),
    Rule("bullet_line_ratio", most=0.9),
    Rule("ellipsis_line_ratio", most=0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, not once per array element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order."""
    return F.array_remove(F.split(F.btrim(text, F.lit(SPACE)), "[ \\t-\\r]+"), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight words that occurs twice or more.

    Windows are compared by 64-bit hashes of their words' hashes.
    """

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda p, i: F.coalesce(F.least(F.lit(WINDOW), p - F.get(starts, i - 1)), F.lit(WINDOW))
        )
        # least() skips nulls, so the first start counts as a whole window.
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def starts_of_repeats(ordered: Column) -> Column:
        def repeated(x: Column, i: Column) -> Column:
            same = lambda other: F.coalesce(other["hash"] == x["hash"], F.lit(False))
            return F.when(same(F.get(ordered, i - 1)) | same(F.get(ordered, i + 1)), x["at"])

        return F.array_sort(F.array_compact(F.transform(ordered, repeated)))

    def count(windows: Column) -> Column:
        located = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        slow = _let(F.array_sort(located), lambda ordered: _let(starts_of_repeats(ordered), covered))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(slow)

    def widened(hashes: Column, width: int) -> Column:
        """Hashes of windows of twice ``width`` words from those of ``width`` words."""
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + width)))

    # Three doublings reach eight words; the last windows run over the end.
    def counted(hashes: Column, width: int) -> Column:
        if width == WINDOW:
            return count(F.slice(hashes, F.lit(1), F.size(hashes) - (WINDOW - 1)))
        return _let(widened(hashes, width), lambda wider: counted(wider, 2 * width))

    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(
        _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: counted(hashes, 1))
    )


def _counts(text: Column, words: Column, lines: Column) -> Column:
    """The struct of raw counts that the measures divide."""
    stops = sorted({form for words in STOP_WORDS.values() for word in words.split() for form in (word, word.capitalize())})
    matching = lambda pattern: F.size(F.filter(lines, lambda line: line.rlike(pattern)))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": repeated_words(words),
        "n_lines": F.size(lines),
        "n_stop_words": F.size(F.filter(words, lambda w: w.isin(stops))),
        "n_bullets": matching("^[ \\t-\\r]*[-*•]"),
        "n_ellipses": matching("(\\.\\.\\.|…)[ \\t-\\r]*$"),
    }
    return F.struct(*(c.cast("long").alias(name) for name, c in counts.items()))


def _measures(c: Column) -> dict[str, Column]:
    words, lines = c["n_words"], c["n_lines"]
    return {
        "n_words": words,
        "repeated_word_ratio": _share(c["n_repeat_words"], words),
        "mean_word_chars": _share(c["word_chars"], words),
        "symbol_ratio": _share(c["n_symbols"], words),
        "stop_word_ratio": _share(c["n_stop_words"], words),
        "duplicate_line_ratio": _share(c["n_dup_lines"], lines),
        "bullet_line_ratio": _share(c["n_bullets"], lines),
        "ellipsis_line_ratio": _share(c["n_ellipses"], lines),
    }


def _verdict(counts: Column, rules: Sequence[Rule], lang: Column) -> Column:
    """The counts plus the names of the rules they break."""
    known = F.coalesce(F.lower(F.left(lang, F.lit(2))).isin(*STOP_WORDS), F.lit(True))
    measures = _measures(counts)
    broken = []
    for rule in rules:
        value = measures[rule.measure]
        low = value < rule.least if rule.least is not None else F.lit(False)
        high = value > rule.most if rule.most is not None else F.lit(False)
        fits = known if rule.measure == "stop_word_ratio" else F.lit(True)
        broken.append(F.when((low | high) & fits, F.lit(rule.measure)))
    return F.struct(counts.alias("counts"), F.array_compact(F.array(*broken)).alias("broken_rules"))


def measure_quality(
    df: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, out: str = "quality", lang: str | None = None
) -> DataFrame:
    """``df`` with a struct column ``out``: ``counts`` and ``broken_rules``.

    A document passes when ``broken_rules`` is empty. A null text counts as an
    empty one, which has no words and breaks the length rule. Rows are judged
    one by one, so repeated rows get equal results; an existing column named
    ``out`` is replaced and all others are kept. ``lang`` names a column of
    language codes: the stop-word rule leaves texts in languages that it does
    not know alone, and judges those without a code.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    code = F.col(lang).cast("string") if lang else F.lit(None).cast("string")
    verdict = _let(
        F.struct(content.alias("text"), words_of(content).alias("words"), lines.alias("lines")),
        lambda x: _let(_counts(x["text"], x["words"], x["lines"]), lambda c: _verdict(c, rules, code)),
    )
    return df.withColumn(out, verdict)


def keep_good(df: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, lang: str | None = None) -> DataFrame:
    """The rows of ``df`` whose text breaks no rule, with ``df``'s own columns."""
    judged = measure_quality(df, text, rules, "__quality", lang)
    return judged.where(F.size("__quality.broken_rules") == 0).drop("__quality")
