"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order.  A document's
virtual finish time is the source's words up to its end divided by the source's
target, so sources with larger targets advance faster; the mix takes documents
by ascending finish time until the word budget is spent.  A source whose target
exceeds its size is queued a second time behind itself.

Shuffled order and running word counts come from one distributed sort over all
sources, so a source that holds most rows is still spread over many tasks, and
the last cut is again a distributed sort.  The shuffle is a hash of document id
and seed: reruns give the same mix.

Defined results: a null source is a source of its own, after all others; null
and empty texts have size 0 and are never taken; with an empty table, or without
any words, nothing is taken.  Rows that repeat a document id count separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewlog.llm.text import WORD, whole_text
from skewlog.operators.ordering import number_globally
from skewlog.session import materialize

WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_PASSES = 2


def share_budget(sources: DataFrame, budget: float, weights: Sequence[float], max_passes: int) -> DataFrame:
    """Add ``target``, the words each source should give, to ``source, source_size``.

    The budget is shared by weight, no target exceeds ``max_passes`` times its
    source's size, and what a full source can't take is shared again among the
    others.  Filling sources by ascending capacity per weight gives that result
    directly: the first source that can take its share sets the share of all
    later ones.  ``words_before`` counts the words of all earlier sources.
    """
    named = number_globally(sources, [F.col("source").isNull(), "source"], "source_no", ["source_size"])
    turn = F.pmod("source_no", F.lit(len(weights))).cast("int")
    weighted = named.select(
        "source",
        "source_size",
        (F.col("cum_source_size") - F.col("source_size")).alias("words_before"),
        "source_no",
        F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.col("source_size") * float(max_passes)).alias("capacity"),
    )
    filled = number_globally(weighted, [F.col("capacity") / F.col("weight"), "source_no"], "fill_no", ["capacity", "weight"])
    all_weight = filled.agg(F.sum("weight")).first()[0]
    # Words for each unit of weight, if every source before this one is full.
    share = F.try_divide(
        F.lit(budget) - F.col("cum_capacity") + F.col("capacity"), F.lit(all_weight) - F.col("cum_weight") + F.col("weight")
    )
    fits = share * F.col("weight") <= F.col("capacity")
    level = filled.where(fits).agg(F.min_by(share, "fill_no")).first()[0]
    target = F.col("capacity") if level is None else F.least("capacity", F.col("weight") * level)
    return weighted.select("source", "source_size", "words_before", target.alias("target"))


def shuffled(seed: int) -> Column:
    """A document's place in its source's queue; the id decides between equal ones."""
    return F.xxhash64(F.lit(seed), "doc_id")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_passes: int = MAX_PASSES,
    seed: int = 42,
    carried: Sequence[str] = (),
) -> DataFrame:
    """How often, and with how many words in all, the mix takes each document.

    ``docs`` has ``doc_id, text, source``.  ``weights`` repeat over the sources
    in code point order.  Returns ``doc_id, size, source_size, target, taken,
    copies`` and the ``carried`` columns; ``taken`` is ``size`` times ``copies``.
    Rows that share an id are queued by their ``carried`` columns.
    """
    sized = docs.select(
        "doc_id",
        "source",
        F.regexp_count(whole_text("text"), F.lit(WORD)).cast("long").alias("size"),
        shuffled(seed).alias("shuffle"),
        *carried,
    )
    queued = number_globally(sized, [F.col("source").isNull(), "source", "shuffle", "doc_id", *carried], "queue_no", ["size"])
    sources = queued.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = (queued.agg(F.sum("size")).first()[0] or 0) * budget_share
    targets = share_budget(sources, budget, weights, max_passes).withColumnRenamed("source", "of_source")
    passes = F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1)))
    words_done = F.col("pass") * F.col("source_size") + F.col("cum_size") - F.col("words_before")
    finishing = (
        queued.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .select("doc_id", *carried, "queue_no", "size", "cum_size", "words_before", "source_size", "target", passes.alias("pass"))
        .select(
            "doc_id", *carried, "queue_no", "size", "source_size", "target", "pass", F.try_divide(words_done, "target").alias("finish")
        )
    )
    taken = number_globally(finishing, ["finish", "queue_no", "pass"], "mix_no", ["size"])
    copies = F.count_if((F.col("cum_size") <= budget) & (F.col("size") > 0))
    return (
        taken.groupBy("queue_no", "doc_id", *carried, "size", "source_size", "target")
        .agg(copies.alias("copies"))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", *carried)
    )


def take_mixture(docs: DataFrame, max_passes: int = MAX_PASSES, seed: int = 42, **settings) -> DataFrame:
    """The mixed corpus: every row as often as the mix takes it, columns unchanged.

    Each pass takes a source's queue from its front, so the last row taken in every
    pass tells which rows the mix has; texts stay where they are.  Rows are numbered
    in a written copy, so that null and repeated ids stay apart.
    """
    numbered = materialize(docs.withColumn("_mix_row", F.monotonically_increasing_id()), "numbered_documents")
    place = F.struct(shuffled(seed), "doc_id", "_mix_row")
    queued = numbered.withColumn("_of_source", F.col("source"))
    mixed = mix_sources(queued, max_passes=max_passes, seed=seed, carried=["_mix_row", "_of_source"], **settings)
    last = [F.max(F.when(F.col("copies") > k, place)) for k in range(max_passes)]
    ends = mixed.groupBy("_of_source").agg(F.array(*last).alias("_ends"))
    # One row a source; written, its size is known and Spark sends it to the texts.
    ends = materialize(ends, "queue_ends")
    passes = F.when(whole_text("text").rlike(WORD), F.size(F.filter("_ends", lambda end: place <= end))).otherwise(0)
    turns = F.explode(F.array_repeat(F.lit(True), passes)).alias("_mix_turn")
    return numbered.join(ends, F.col("source").eqNullSafe(F.col("_of_source"))).select(*docs.columns, turns).drop("_mix_turn")
