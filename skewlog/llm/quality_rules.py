"""Rule-based quality filtering as a short-circuit cascade.

Every rule is a cheap test that rejects a document.  A document is kept when no
rule rejects it, so rules can run in any order, and the first rejection settles
the verdict.  ``plan_cascade`` measures each rule on a sample, how long it takes
and what share of documents it rejects, and puts those with the most rejections
per second first.  The order changes the work, never the verdict.

Defined results: a null text has no words; a document without words is rejected
(too few words); an empty table gives an empty table; repeated rows are judged
alike; columns of the input other than the text pass through ``filter_documents``
untouched whatever their names.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewlog.llm.text import WORD, bind, whole_text, windows, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE_DOCUMENTS = 1000

SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 3


def repeated_words(tokens: Column) -> Column:
    """Words that stand in a three-word window found at least twice in the text."""

    def covered(starts: Column) -> Column:
        """Words under windows that begin at these ascending positions."""
        first = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("n"))
        step = lambda acc, p: F.struct(
            p.alias("last"), (acc["n"] + F.least(F.lit(WINDOW_WORDS), p - acc["last"])).alias("n")
        )
        return F.aggregate(starts, first, step, lambda acc: acc["n"])

    def repeats(ranked: Column) -> Column:
        """Positions of the windows that equal a neighbour in hash order."""
        same = lambda e, i: (e["h"] == F.get(ranked, i + 1)["h"]) | (
            F.coalesce(e["h"] == F.get(ranked, i - 1)["h"], F.lit(False))
        )
        return F.array_sort(F.transform(F.filter(ranked, lambda e, i: F.coalesce(same(e, i), F.lit(False))), lambda e: e["at"]))

    def count(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bind(ranked, lambda r: covered(repeats(r)))
        )

    return bind(tokens, lambda t: bind(windows(t, WINDOW_WORDS), count)).cast("long")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


MEASURES = {
    "n_words": lambda text, tokens: F.size(tokens).cast("long"),
    "word_chars": lambda text, tokens: F.length(F.array_join(tokens, "")).cast("long"),
    "n_symbols": lambda text, tokens: F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
    "n_dup_lines": lambda text, tokens: bind(
        lines_with_words(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ).cast("long"),
    "n_repeat_words": lambda text, tokens: repeated_words(tokens),
    "n_lines": lambda text, tokens: F.size(F.split(text, "\n")).cast("long"),
    "n_upper": lambda text, tokens: F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
    "n_other": lambda text, tokens: F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")).cast("long"),
}

# Each rule rejects a document; ``m`` gives a measure's column by name.
RULES = {
    "few_words": lambda m: m("n_words") < MIN_WORDS,
    "repeated_words": lambda m: 100 * m("n_repeat_words") > MAX_REPEATED_PERCENT * m("n_words"),
    "many_symbols": lambda m: 10 * m("n_symbols") > m("n_words"),
    "repeated_lines": lambda m: 2 * m("n_dup_lines") > m("n_lines"),
    "upper_case": lambda m: 10 * m("n_upper") > 3 * m("word_chars"),
    "few_letters": lambda m: 2 * m("n_other") > m("word_chars"),
}
BASE_RULES = ("few_words", "repeated_words")


def _measure(name: str) -> Column:
    return MEASURES[name](F.col("_text"), F.col("_words"))


def _with_words(docs: DataFrame, text: str) -> DataFrame:
    return docs.withColumn("_text", whole_text(text)).withColumn("_words", words("_text"))


def plan_cascade(docs: DataFrame, text: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Rule names, the one with most rejections per second of work first.

    The sample takes each document with the same chance and holds about
    ``sample_documents`` of them.
    """
    share = min(1.0, sample_documents / max(docs.count(), 1))
    sample = _with_words(docs.select(text).sample(share, seed=7), text).persist()
    size = max(sample.count(), 1)
    value = {}
    for name, rule in RULES.items():
        start = time.perf_counter()
        rejected = sample.where(rule(_measure)).count()
        value[name] = (rejected + 1) / size / (time.perf_counter() - start)
    sample.unpersist()
    return sorted(RULES, key=lambda name: -value[name])


def cascade(order: Sequence[str], measure) -> Column:
    """False at the first rule in ``order`` that rejects; later rules are then not evaluated."""
    verdict = F.when(F.lit(False), F.lit(False))
    for name in order:
        verdict = verdict.when(RULES[name](measure), F.lit(False))
    return verdict.otherwise(F.lit(True))


def filter_documents(docs: DataFrame, text: str = "text", order: Sequence[str] | None = None) -> DataFrame:
    """The documents that no rule rejects, with their columns unchanged."""
    order = order or plan_cascade(docs, text)
    return docs.where(cascade(order, lambda name: MEASURES[name](whole_text(text), words(text))))


def report_quality(docs: DataFrame, text: str = "text", key: str = "doc_id", order: Sequence[str] | None = None) -> DataFrame:
    """Each document's measures, whether a base rule fails it, and the cascade's verdict."""
    order = order or plan_cascade(docs, text)
    reported = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = _with_words(docs.select(key, text), text).select(key, "_text", "_words", *[_measure(m).alias(m) for m in reported])
    known = lambda name: F.col(name) if name in reported else _measure(name)
    base_failed = RULES[BASE_RULES[0]](known) | RULES[BASE_RULES[1]](known)
    return measured.select(key, *reported, base_failed.alias("base_failed"), cascade(order, known).alias("kept"))
