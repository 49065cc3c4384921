"""Column expressions on text shared by the corpus operators.

A word is a run of characters other than space and the control characters
from tab to carriage return; every other character, no-break space included,
belongs to a word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def whole_text(text: Column | str) -> Column:
    """The text, a null one as the empty string."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column | str) -> Column:
    """The words of a text in order; null has none."""
    return F.array_remove(F.split(whole_text(text), SPACE), "")


def windows(tokens: Column, size: int) -> Column:
    """A 64-bit hash for every run of ``size`` neighbouring tokens, in order."""
    starts = F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda t, i: F.xxhash64(t, *[F.get(tokens, i + k) for k in range(1, size)]))


def running_totals(values: Column) -> Column:
    """For each of an array's numbers, its sum with all before it.

    Appending copies an array, so sums are gathered in blocks and then shifted by the
    blocks before; the work stays nearly in proportion to the array.
    """
    size = 256
    last = lambda sums: F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0))
    gather = lambda a: F.aggregate(a, F.array().cast("array<int>"), lambda sums, v: F.array_append(sums, last(sums) + v))
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / size).cast("int")),
        lambda i: gather(F.slice(values, i * size + 1, F.lit(size))),
    )
    before = lambda sums: gather(F.transform(sums, last))
    shifted = lambda sums: bind(before(sums), lambda b: F.transform(sums, lambda s, i: _shift(s, F.coalesce(F.get(b, i - 1), F.lit(0)))))
    return F.when(F.size(values) > 0, F.flatten(bind(blocks, shifted))).otherwise(F.array().cast("array<int>"))


def _shift(sums: Column, by: Column) -> Column:
    return F.transform(sums, lambda s: s + by)


def match_spans(text: Column, pattern: str, hint: str) -> Column:
    """Non-overlapping matches from the left as structs of ``start``, ``end``, ``value`` and ``before``.

    Positions are in characters, the end exclusive; ``before`` is the text since the
    previous match.  Only texts that match ``hint``, a quick test, are searched.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    zipped = F.arrays_zip(matches.alias("value"), F.split(text, pattern, -1).alias("before"))

    def place(parts: Column) -> Column:
        ends = running_totals(F.transform(parts, lambda p: F.length(p["before"]) + F.length(p["value"])))
        span = lambda part, end: F.struct(
            (end - F.length(part["value"])).alias("start"), end.alias("end"), part["value"].alias("value"), part["before"].alias("before")
        )
        return bind(ends, lambda e: F.transform(parts, lambda p, i: span(p, F.get(e, i))))

    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    # The last piece of the text follows the last match.
    found = bind(F.filter(zipped, lambda part: part["value"].isNotNull()), place)
    return F.when(text.rlike(hint), found).otherwise(none)
