"""Document fingerprints from closed syncmers.

A text is cut into tokens: words, single characters of scripts written without
spaces, and pieces of very long runs.  Of all runs of three neighbouring tokens,
those are chosen whose smallest inner token, by hash, stands first or last.
Whether a run is chosen depends on that run alone, so an edit changes only the
anchors it touches and the rest keep matching, each with its position.  About two
runs in three are chosen.

A fingerprint keeps every anchor with its position, so that it shows each edit and
each shared passage, however long the text is; the likeness of two texts is the
share of distinct anchors that they have in common.

Defined results: equal texts have equal fingerprints; a text shorter than a run
has one anchor, the whole of it; null and empty texts have the empty fingerprint,
whose likeness to itself is 1 and to any other 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewlog.llm.text import bind, whole_text, words

UNSPACED = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿"
TOKEN = rf"[{UNSPACED}]|[^\x20\x09-\x0D{UNSPACED}]{{1,32}}"
# Texts without a match of this have their words as tokens, which are faster to find.
UNUSUAL = r"[\x{E00}-\x{10FFFF}]|[^\x20\x09-\x0D]{33}"
RUN = 3
NOT_CHOSEN = (1 << 63) - 1


def anchors(text: Column) -> Column:
    """For each run of tokens, in order, its hash if the run is chosen, else ``NOT_CHOSEN``."""

    def choose(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (RUN - 1), F.lit(0)))

        def run(first: Column, i: Column) -> Column:
            middle, last = F.get(hashes, i + 1), F.get(hashes, i + 2)
            inside = (middle < first) & (middle < last)
            return F.when(inside, F.lit(NOT_CHOSEN)).otherwise(F.shiftrightunsigned(F.xxhash64(first, middle, last), 24))

        whole = F.array(F.shiftrightunsigned(F.xxhash64(hashes), 24))
        none = F.array().cast("array<bigint>")
        return F.when(F.size(hashes) == 0, none).when(F.size(hashes) < RUN, whole).otherwise(F.transform(starts, run))

    tokens = F.when(text.rlike(UNUSUAL), F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))).otherwise(words(text))
    return bind(F.transform(tokens, lambda t: F.xxhash64(t)), choose)


def written(chosen: Column) -> Column:
    """The fingerprint of a text's ``anchors``: each chosen one with its token position, in hexadecimal."""
    one = lambda h, i: F.when(h != NOT_CHOSEN, F.concat_ws("@", F.hex(h), F.hex(i)))
    return F.lower(F.array_join(F.transform(chosen, one), "."))


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct anchors of either text that both have."""
    n_chosen = lambda hashes: F.size(F.array_remove(hashes, NOT_CHOSEN))
    share = lambda n: F.when(n == 0, F.lit(1.0)).otherwise(n_chosen(F.array_intersect(a, b)) / n)
    return bind(n_chosen(F.array_union(a, b)), share)


def match_positions(a: Column, b: Column) -> Column:
    """Token positions ``(a, b)`` at which two texts' ``anchors`` agree, first occurrences only."""
    shared = F.array_remove(F.array_intersect(a, b), NOT_CHOSEN)
    pair = lambda h: F.struct((F.array_position(a, h) - 1).alias("a"), (F.array_position(b, h) - 1).alias("b"))
    return F.transform(shared, pair)


def compare_texts(pairs: DataFrame, text: str, *others: str) -> DataFrame:
    """Add ``fingerprint`` and, for each of the ``others``, ``fingerprint_<other>`` and the likeness ``near_<other>``.

    All are text columns of one row; a null text counts as an empty one.
    """
    kept = [c for c in pairs.columns if c not in (text, *others)]
    # A projection of their own computes each text's anchors once.
    chosen = pairs.select(*kept, *[anchors(whole_text(c)).alias(f"_{i}") for i, c in enumerate((text, *others))])
    compared = [
        column
        for i, other in enumerate(others, 1)
        for column in (written(F.col(f"_{i}")).alias(f"fingerprint_{other}"), likeness(F.col("_0"), F.col(f"_{i}")).alias(f"near_{other}"))
    ]
    return chosen.select(*kept, written(F.col("_0")).alias("fingerprint"), *compared)
