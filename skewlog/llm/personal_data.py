"""Find personal data: known formats by pattern, other identifiers by the words before them.

E-mail addresses, IP addresses, payment cards and phone numbers have formats.  They
also serve as seeds: the words that stand before them, such as "phone" or "customer
no", are patterns that often announce identifiers without a known format.

Patterns and the identifiers behind them form a graph.  A pattern's confidence is the
share of its occurrences in the corpus, with or without an identifier behind it, that
announce personal data, each counted by its identifier's score.  An identifier scores
1 if it is a seed, else the chance that at least one of its patterns is right.
Confidence spreads along the graph for ``ROUNDS`` rounds, and what a pattern of at
least ``MIN_CONFIDENCE`` announces is reported as ``found``.  Words that stand before
anything, as articles do, never reach it.

An identifier is a word with ``MIN_DIGITS`` digits or an ``@``, or a phone number; a
pattern is the last word, or the last two, before it.  A pattern needs
``MIN_IDENTIFIERS`` different identifiers, so that copies of one text prove nothing.

Spans are ``kind:start:end`` in characters, end exclusive.  Defined results: null and
empty texts have no spans; spans of known formats are reported whatever the patterns
say, and a found span never overlaps one; rows that share an id count separately.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewlog.llm.text import bind, match_spans, whole_text
from skewlog.session import materialize

LOCAL = "A-Za-z0-9._%+-"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Kind, pattern and a quick test for texts that may match.  Matches begin where a run of
# fitting characters begins or where the last match ended, which spares searching long runs again.
FORMATS = [
    ("email", rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    ("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]"),
    ("phone", PHONE, r"\+[0-9]"),
]
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

SPACE = r"\x20\x09-\x0D"
IDENTIFIER = rf"{PHONE}|(?<![^{SPACE}])[^0-9@{SPACE}]*+[0-9@][^{SPACE}]*+"
# What belongs to the words before an identifier rather than to itself, as in "id=(1234)".
OPENING = r"^(?:.*[=:])?[^\p{L}\p{N}+]*"
# Characters before an identifier in which its pattern is looked for.
REACH = 80
MIN_DIGITS = 5
MIN_IDENTIFIERS = 3
MIN_CONFIDENCE = 0.5
ROUNDS = 3


def passes_luhn(number: Column) -> Column:
    """Whether 12 to 19 digits, among other characters, end in the right check digit."""
    digits = F.reverse(F.regexp_replace(number, "[^0-9]", ""))

    def check(d: Column) -> Column:
        value = lambda i: F.substring(d, i + 1, F.lit(1)).cast("int")
        doubled = lambda v: F.when(v > 4, v * 2 - 9).otherwise(v * 2)
        one = lambda i: F.when(i % 2 == 0, value(i)).otherwise(doubled(value(i)))
        total = F.aggregate(F.sequence(F.lit(0), F.length(d) - 1), F.lit(0), lambda acc, i: acc + one(i))
        return F.when(F.length(d).between(12, 19), total % 10 == 0).otherwise(F.lit(False))

    return bind(digits, check)


def known_spans(text: Column, kind: str, pattern: str, hint: str) -> Column:
    """Spans of one format as structs of ``start``, ``end`` and ``kind``; matches that break its rules are left out."""
    n_digits = lambda value: F.length(F.regexp_replace(value, "[^0-9]", ""))
    valid = {
        "email": lambda value: F.lit(True),
        "ip": lambda value: value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
        "card": passes_luhn,
        "phone": lambda value: n_digits(value).between(9, 15),
    }[kind]
    kept = F.filter(match_spans(text, pattern, hint), lambda span: valid(span["value"]))
    return F.transform(kept, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), F.lit(kind).alias("kind")))


def overlaps(span: Column, known: Column) -> Column:
    """Whether ``span`` meets one of the ``known`` ones, which are disjoint and in order."""

    def leap(found: Column, step: Column) -> Column:
        further = found + step
        return F.when((further <= F.size(known)) & (F.get(known, further - 1)["start"] < span["end"]), further).otherwise(found)

    # Binary search for how many known spans begin before this one ends.
    steps = F.transform(F.sequence(F.lit(30), F.lit(0)), lambda i: F.pow(F.lit(2), i).cast("int"))
    begun = F.aggregate(steps, F.lit(0), leap)
    meets = bind(begun, lambda n: F.coalesce(F.get(known, n - 1)["end"] > span["start"], F.lit(False)))
    return F.when(F.size(known) == 0, F.lit(False)).otherwise(meets)


def context_patterns(before: Column) -> Column:
    """The last word, and the last two, of the text before an identifier, in lower case."""
    found = F.regexp_extract_all(F.lower(before), F.lit(r"\p{L}+"), F.lit(0))
    pick = lambda words: F.filter(
        F.array(F.get(words, F.size(words) - 1), F.concat_ws(" ", F.slice(words, F.greatest(F.size(words) - 1, F.lit(1)), F.lit(2)))),
        lambda p: p.isNotNull() & (p != ""),
    )
    return F.array_distinct(bind(found, pick))


def identifiers(text: Column) -> Column:
    """Words that may identify someone, as structs of ``start``, ``end``, ``value`` and their ``patterns``."""

    def trim(span: Column) -> Column:
        opening = F.regexp_extract(span["value"], OPENING, 0)
        core = F.regexp_replace(F.substring(span["value"], F.length(opening) + 1, F.length(span["value"])), r"[^\p{L}\p{N}]++$", "")
        start = span["start"] + F.length(opening)
        return F.struct(
            start.alias("start"),
            (start + F.length(core)).alias("end"),
            core.alias("value"),
            context_patterns(F.concat(F.right(span["before"], F.lit(REACH)), opening)).alias("patterns"),
        )

    named = rf"@|(?:[^0-9]*+[0-9]){{{MIN_DIGITS}}}"
    return F.filter(F.transform(match_spans(text, IDENTIFIER, "[0-9@]"), trim), lambda span: span["value"].rlike(named))


def scan_texts(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``row``, ``key``, the spans of each format, and other ``identifiers`` with whether each is a ``seed``."""
    kinds = [kind for kind, _, _ in FORMATS]
    found = docs.select(F.col(key).alias("key"), whole_text(text).alias("text")).select(
        F.monotonically_increasing_id().alias("row"),
        "key",
        *[known_spans(F.col("text"), *form).alias(form[0]) for form in FORMATS],
        identifiers(F.col("text")).alias("identifiers"),
    )
    is_seed = lambda span: reduce(Column.__or__, [overlaps(span, F.col(kind)) for kind in kinds])
    return found.withColumn("identifiers", F.transform("identifiers", lambda span: span.withField("seed", is_seed(span))))


def count_patterns(docs: DataFrame, patterns: DataFrame, text: str = "text") -> DataFrame:
    """``pattern, total``: how often the words of each pattern occur in the corpus, whatever follows."""
    words = F.regexp_extract_all(F.lower(whole_text(text)), F.lit(r"\p{L}+"), F.lit(0))
    with_next = lambda w: F.concat(w, F.transform(F.slice(w, F.lit(2), F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.concat_ws(" ", F.get(w, i), x)))
    spoken = docs.select(F.explode(bind(words, with_next)).alias("pattern"))
    return spoken.join(patterns.select("pattern"), "pattern").groupBy("pattern").agg(F.count("*").alias("total"))


def score_patterns(scanned: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """``pattern, confidence`` of every pattern with enough different identifiers."""
    each = scanned.select(F.explode("identifiers").alias("i")).select("i.value", "i.seed", F.explode("i.patterns").alias("pattern"))
    edges = materialize(each.groupBy("pattern", "value").agg(F.count("*").alias("n"), F.max("seed").alias("seed")), "pattern_edges")
    common = edges.groupBy("pattern").agg(F.count("*").alias("values")).where(F.col("values") >= MIN_IDENTIFIERS)
    totals = materialize(count_patterns(docs, materialize(common, "common_patterns"), text), "pattern_totals")
    edges = edges.join(totals, "pattern")
    seeds = edges.groupBy("value").agg(F.max("seed").alias("seed"))
    scores = seeds.select("value", F.col("seed").cast("double").alias("score"))
    for _ in range(ROUNDS):
        weighed = edges.join(scores, "value").groupBy("pattern").agg(
            (F.sum(F.col("n") * F.col("score")) / F.max("total")).alias("share"), F.sum(F.ceil("score")).alias("support")
        )
        confidence = F.when(F.col("support") >= MIN_IDENTIFIERS, F.least("share", F.lit(1.0))).otherwise(0.0)
        patterns = materialize(weighed.select("pattern", confidence.alias("confidence")), "pattern_scores")
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-9)))))
        score = F.when(F.max("seed"), F.lit(1.0)).otherwise(1 - doubt)
        scores = edges.join(patterns, "pattern").groupBy("value").agg(score.alias("score"))
    return patterns


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, the spans of each format in a column of its own, and the ``found`` identifiers."""
    scanned = materialize(scan_texts(docs, text, key), "scanned_texts")
    trusted = score_patterns(scanned, docs, text).where(F.col("confidence") >= MIN_CONFIDENCE)
    unknown = scanned.select("row", F.explode("identifiers").alias("i")).where("not i.seed")
    announced = unknown.select("row", "i.start", "i.end", F.explode("i.patterns").alias("pattern")).join(trusted, "pattern")
    found = announced.groupBy("row").agg(
        F.collect_set(F.struct("start", "end", F.lit("found").alias("kind"))).alias("found")
    )
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    kinds = [kind for kind, _, _ in FORMATS]
    joined = scanned.select("row", "key", *kinds).join(found, "row", "left")
    return joined.select(F.col("key").alias(key), *kinds, F.coalesce("found", none).alias("found"))


def written(spans: Column, kinds: list[str]) -> Column:
    """Spans by start, then in the order of ``kinds``, as comma-joined ``kind:start:end``."""
    rank = F.create_map(*[F.lit(x) for i, kind in enumerate(kinds) for x in (kind, i)])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], F.element_at(rank, s["kind"]).alias("rank"), s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def report_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Counts by format, a digest of those spans, and all spans as text."""
    kinds = [kind for kind, _, _ in FORMATS]
    return find_personal_data(docs, text, key).select(
        key,
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(written(F.concat(*kinds), kinds), 256).alias("base_sha256"),
        written(F.concat(*kinds, "found"), [*kinds, "found"]).alias("spans"),
    )
