"""Find secrets in text: known formats by pattern, unknown ones by how random they look.

``BASE_PATTERNS`` finds assignments to password-like names, cloud access keys
and long hexadecimal strings.  Other secrets are long unbroken strings without a
format.  Two character Markov models, one of random strings and one of ordinary
identifiers, each give such a string a log-likelihood; a string is reported when
their ratio per character favours the random model by ``MIN_RATIO``.  A name and
its value, or the parts of a path, often form one such string, so every stretch
between separators that is long enough is judged by itself as well; those that
look random are reported, overlapping ones as one.  Rulers and other strings of fewer than ``MIN_DISTINCT`` different characters are not
secrets.

Spans are ``kind:start:end`` in characters, end exclusive.  Defined results: null
and empty texts have no spans; equal texts have equal spans; texts of any length
are scanned whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewlog.llm.text import bind, whole_text, words

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, group that must be long enough, its least length.
BASE_PATTERNS = [("assign", ASSIGNED, 2, 8), ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]{32,}", 0, 32)]

UNBROKEN = r"[A-Za-z0-9+/_=-]{20,}"
# At each part of an unbroken string, the shortest stretch of whole parts with 20 characters; '=' only ends one.
STRETCH = r"(?<![A-Za-z0-9])(?=([A-Za-z0-9][A-Za-z0-9+/_-]{19,}?(?![A-Za-z0-9])(?:=+(?![A-Za-z0-9]))?))"
ALPHABET_SIZE = 128
MIN_RATIO = 1.5
MIN_DISTINCT = 8
SAMPLE_DOCUMENTS = 500


def find_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Non-overlapping matches from the left whose ``group`` has ``least`` characters or more.

    Each is a struct of ``start``, ``kind``, ``end`` and ``value``.  The pieces between
    matches and the matches themselves, laid end to end, give the positions.
    """

    def place(parts: Column) -> Column:
        empty = F.array().cast("array<struct<start:int,kind:string,end:int,value:string>>")
        start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

        def step(state: Column, part: Column) -> Column:
            begin = state["at"] + F.length(part["gap"])
            end = begin + F.length(part["match"])
            span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["match"].alias("value"))
            long_enough = F.length(part["value"]) >= least
            return F.struct(
                end.alias("at"), F.when(long_enough, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans")
            )

        return F.aggregate(parts, start, step, lambda state: state["spans"])

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    gaps = F.slice(F.split(text, pattern), F.lit(1), F.size(matches))
    none = F.array().cast("array<struct<start:int,kind:string,end:int,value:string>>")
    zipped = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value"))
    return F.when(text.rlike(pattern), bind(zipped, place)).otherwise(none)


def stretches(span: Column) -> Column:
    """The span and every other ``STRETCH`` within it, as structs like the span."""
    # No match stands at the very start, where splitting would leave out the empty piece before it.
    padded = F.concat(F.lit(" "), span["value"])
    values = F.regexp_extract_all(padded, F.lit(STRETCH), F.lit(1))
    state = F.struct((span["start"] - 1).alias("at"), F.array(span).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        one = F.struct(start.alias("start"), span["kind"].alias("kind"), end.alias("end"), part["value"].alias("value"))
        spans = F.when(part["value"] == span["value"], state["spans"]).otherwise(F.array_append(state["spans"], one))
        return F.struct(start.alias("at"), spans.alias("spans"))

    gaps = F.slice(F.split(padded, STRETCH), F.lit(1), F.size(values))
    return F.aggregate(F.arrays_zip(gaps.alias("gap"), values.alias("value")), state, step, lambda state: state["spans"])


def join_overlapping(spans: Column) -> Column:
    """Spans in order of their start, overlapping ones as one, without their ``value``."""
    bare = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))

    def step(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), last["kind"].alias("kind"), F.greatest(last["end"], s["end"]).alias("end"))
        joined = F.array_append(F.slice(done, F.lit(1), F.size(done) - 1), longer)
        return F.when((F.size(done) > 0) & (s["start"] < last["end"]), joined).otherwise(F.array_append(done, s))

    return F.aggregate(bare, F.array().cast("array<struct<start:int,kind:string,end:int>>"), step)


def _bigrams(value: Column) -> Column:
    """Index of each pair of neighbouring characters in a table of ``ALPHABET_SIZE`` squared."""
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    pairs = lambda a: F.transform(
        F.slice(a, F.lit(1), F.greatest(F.size(a) - 1, F.lit(0))), lambda c, i: c * ALPHABET_SIZE + F.get(a, i + 1)
    )
    return bind(codes, pairs)


def labelled_samples(docs: DataFrame, text: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``value, is_random``: strings known to be random or ordinary, for training.

    Digests of the sampled texts, written in base64 and in both cases of
    hexadecimal, are random by construction.  The texts' own words, joined in
    the ways that identifiers and paths are, are ordinary.  Each document is
    taken with the same chance, about ``sample_documents`` in all.
    """
    share = min(1.0, sample_documents / max(docs.count(), 1))
    sample = docs.sample(share, seed=11).select(whole_text(text).alias("t"))
    digest = F.sha2("t", 512)
    writings = [F.base64(F.unhex(digest)), digest, F.upper(digest)]
    random = sample.select(F.explode(F.array(*writings)).alias("value"), F.lit(True).alias("is_random"))
    plain = F.array_distinct(F.filter(words("t"), lambda w: w.rlike(r"^[A-Za-z_.,-]{2,}$")))
    joined = F.array(F.array_join("w", "_"), F.array_join(F.transform("w", F.initcap), ""), F.array_join("w", "/"))
    ordinary = sample.select(plain.alias("w")).select(F.explode(joined).alias("value"), F.lit(False).alias("is_random"))
    return random.unionByName(ordinary)


def train_ratios(samples: DataFrame) -> list[float]:
    """Log of how much likelier each character pair is under the random model.

    Both models are first-order Markov chains with add-one smoothing over the
    pairs' first character.  The result has one entry per pair of ASCII
    characters, whatever the number of samples.
    """
    pairs = samples.select("is_random", F.explode(_bigrams(F.col("value"))).alias("pair")).where(
        F.col("pair") < ALPHABET_SIZE**2
    )
    counts = {(r["is_random"], r["pair"]): r["count"] for r in pairs.groupBy("is_random", "pair").count().collect()}

    ratios = [0.0] * ALPHABET_SIZE**2
    symbols = [c for c in range(ALPHABET_SIZE) if chr(c).isalnum() or chr(c) in "+/_=-"]
    for first in symbols:
        row = {kind: sum(counts.get((kind, first * ALPHABET_SIZE + c), 0) for c in symbols) for kind in (True, False)}
        for second in symbols:
            pair = first * ALPHABET_SIZE + second
            chance = {kind: (counts.get((kind, pair), 0) + 1) / (row[kind] + len(symbols)) for kind in (True, False)}
            ratios[pair] = math.log(chance[True] / chance[False])
    return ratios


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair; above 0 the random model fits better."""
    table = F.from_json(F.lit("[" + ",".join(f"{r:.4f}" for r in ratios) + "]"), "array<double>")
    total = lambda pairs: F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + F.get(table, p)) / F.greatest(F.size(pairs), F.lit(1))
    return bind(_bigrams(value), total)


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, the ``base`` spans and ``added`` spans of strings that look random.

    An added span never overlaps a base span.
    """
    found = docs.select(key, whole_text(text).alias("_text")).select(
        key, "_text", *[find_spans(F.col("_text"), *p).alias(p[0]) for p in BASE_PATTERNS]
    )
    order = F.create_map(*[F.lit(x) for i, p in enumerate(BASE_PATTERNS) for x in (p[0], i)])
    by_place = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(
        F.element_at(order, a["kind"]) - F.element_at(order, b["kind"])
    )
    base = F.array_sort(F.concat(*[p[0] for p in BASE_PATTERNS]), by_place)
    unbroken = find_spans(F.col("_text"), "random", UNBROKEN, 0, 20)
    candidates = found.select(key, *[p[0] for p in BASE_PATTERNS], base.alias("base"), unbroken.alias("unbroken"))
    overlaps = lambda s: F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    varied = lambda value: F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT
    looks_random = lambda value: varied(value) & (log_ratio(value, ratios) >= MIN_RATIO)
    judged = F.flatten(F.transform("unbroken", stretches))
    added = join_overlapping(F.filter(judged, lambda s: ~overlaps(s) & looks_random(s["value"])))
    return candidates.select(key, *[p[0] for p in BASE_PATTERNS], "base", added.alias("added"))


def written(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def report_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Counts of base spans by kind, a digest of them, and all spans as text."""
    found = find_secrets(docs, train_ratios(labelled_samples(docs, text)), text, key)
    bare = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    everything = F.array_sort(F.concat(bare, "added"), lambda a, b: a["start"] - b["start"])
    return found.select(
        key,
        *[F.size(p[0]).cast("long").alias(f"n_{p[0]}") for p in BASE_PATTERNS],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(everything).alias("spans"),
    )
