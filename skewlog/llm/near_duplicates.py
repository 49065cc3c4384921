"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are compared by their sets of word shingles; two are linked when the
sets' Jaccard similarity is at least ``MIN_PERCENT``.

1. Equal sets form one class, which its smallest id represents.
2. Signatures of ``BANDS * ROWS`` MinHash values are cut into bands; documents that
   agree in a band share a bucket.  A pair at the limit is missed with a chance
   below one in 10,000.
3. In each bucket all members are first compared with its smallest id only, which
   joins most near copies at once.  Then, in buckets whose members still belong
   to different components, members of different components are compared with each
   other, in blocks of bounded size, so no link between components is lost and
   nothing is compared inside a component.
4. A comparison reads the signatures batch by batch and stops once the posterior
   chance of sufficient similarity falls below ``MISS``.  Survivors are verified
   on their full shingle sets.

Defined results: texts without words, and null texts, have no shingles and no
links; a text with fewer words than a shingle is one shingle.  Rows that share an
id and a text count once as a link partner but all appear in the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlog.llm.components import connected_components
from skewlog.llm.text_tasks import map_texts
from skewlog.session import materialize

BANDS, ROWS = 32, 6
BATCH = 32
MIN_PERCENT = 80
MISS = 1e-5
BLOCK = 1024
MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    """Hash of each word seen; it starts afresh after ``limit`` words."""

    limit = 200_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX_B
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, width: int, word_hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words, A-Z read as a-z."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(word_hashes.__getitem__, tokens), np.uint64, len(tokens))
    width = min(width, len(hashes))
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        runs = _mix(runs * MIX_A + hashes[k : len(hashes) - width + 1 + k])
    return np.unique(runs)


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    draws = np.random.default_rng(1).integers(0, 2**63, (2, BANDS * ROWS, 1), np.int64).astype(np.uint64)
    return draws[0], draws[1] * np.uint64(2) + np.uint64(1)


def signature(values: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty set."""
    flip, factor = _permutations()
    parts = [((values[i : i + 2048] ^ flip) * factor).min(axis=1) for i in range(0, len(values), 2048)]
    return (np.min(parts, axis=0) >> np.uint64(32)).astype(np.uint32)


def band_keys(signed: np.ndarray) -> np.ndarray:
    """One bucket key for each band."""
    rows = signed.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = _mix(keys * MIX_A + rows[:, k])
    return keys.view(np.int64)


def describe(docs: DataFrame, width: int) -> DataFrame:
    """Set size, digest of the set, signature and bucket keys of every document."""

    def start():
        word_hashes = WordHashes()

        def row(text: str) -> tuple:
            values = shingles(text, width, word_hashes)
            if not len(values):
                return 0, None, None, None
            signed = signature(values)
            digest = hashlib.blake2b(values.tobytes(), digest_size=16).digest()
            return len(values), digest, signed.tobytes(), band_keys(signed)

        return row

    columns = {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.binary(), "buckets": pa.list_(pa.int64())}
    schema = "n_shingles long, digest binary, signature binary, buckets array<long>"
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), columns, schema, start)


@lru_cache(maxsize=4)
def least_matches(min_percent: int) -> list[tuple[int, int]]:
    """After how many values at least how many must agree for a pair to stay.

    With a uniform prior, the chance that similarity reaches p after m of n values
    agreed is that of at most m successes in n + 1 draws with chance p.
    """
    p, limits = min_percent / 100, []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        chance, m = 0.0, -1
        while chance < MISS:
            m += 1
            chance += comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m)
        limits.append((n, m))
    return limits


def surviving(left: np.ndarray, right: np.ndarray, min_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the signature pairs that no batch prunes, and how many values agree."""
    alive, agreed = np.arange(len(left)), np.zeros(len(left), np.int64)
    for n, least in least_matches(min_percent):
        agreed = agreed + (left[alive, n - BATCH : n] == right[alive, n - BATCH : n]).sum(axis=1)
        keep = agreed >= least
        alive, agreed = alive[keep], agreed[keep]
    return alive, agreed


def _signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(-1, BANDS * ROWS)


def prune(pairs: DataFrame, signed: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose signatures leave sufficient similarity possible."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                alive, _ = surviving(_signatures(batch["sa"]), _signatures(batch["sb"]), min_percent)
                yield batch.iloc[alive][["a", "b"]]

    of = lambda name: signed.select(F.col("doc_id").alias(name), F.col("signature").alias(f"s{name}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "sa", "sb").mapInPandas(run, "a long, b long")


def verify(pairs: DataFrame, texts: DataFrame, width: int, min_percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hashes = WordHashes()
        of = lambda text: shingles(text.as_py(), width, word_hashes)
        for batch in batches:
            linked = [similar(of(a), of(b), min_percent) for a, b in zip(batch["ta"], batch["tb"])]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    of = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"t{name}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "ta", "tb").mapInArrow(run, "a long, b long")


def similar(x: np.ndarray, y: np.ndarray, min_percent: int) -> bool:
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= min_percent * (len(x) + len(y) - common)


def across_components(
    members: DataFrame, names: DataFrame, signed: DataFrame, texts: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Links between bucket members that belong to different components.

    A bucket's members are dealt to blocks, and every pair of blocks meets in one
    group, so a group holds about two blocks however large the bucket is.  A group
    verifies surviving pairs itself and joins components as it goes: members that
    are joined need no further comparison, and fewer links leave a group than it
    has members.
    """
    named = members.join(names, members["doc_id"] == names["node"], "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = named.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("component").alias("least"), F.max("component").alias("most")
    )
    mixed = mixed.where("least != most").select("bucket", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = (
        named.join(mixed, "bucket")
        .withColumn("block", block)
        .select("bucket", "doc_id", "component", "block", other.alias("other"))
        .select("bucket", "doc_id", "component", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .join(signed.select("doc_id", "signature"), "doc_id")
        .join(texts, "doc_id")
    )

    def compare(group: pd.DataFrame, word_hashes: WordHashes) -> pd.DataFrame:
        one_block = group["i"].iloc[0] == group["j"].iloc[0]
        ids, parts, blocks = group["doc_id"].to_numpy(), group["component"].to_numpy().copy(), group["block"].to_numpy()
        signed_rows, bodies = _signatures(group["signature"]), group["text"].to_numpy()
        sets = lru_cache(maxsize=None)(lambda k: shingles(bodies[k], width, word_hashes))
        links = []
        for k in range(len(group) - 1):
            rest = np.arange(k + 1, len(group))
            rest = rest[(parts[rest] != parts[k]) & (one_block | (blocks[rest] != blocks[k]))]
            if len(rest):
                one = np.broadcast_to(signed_rows[k], (len(rest), BANDS * ROWS))
                alive, agreed = surviving(one, signed_rows[rest], min_percent)
                for other in rest[alive[np.argsort(-agreed)]]:
                    if parts[other] != parts[k] and similar(sets(k), sets(other), min_percent):
                        links.append((ids[k], ids[other]))
                        parts[parts == parts[other]] = parts[k]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, word_hashes = None, WordHashes()
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = held[["bucket", "i", "j"]].to_numpy()
            ends = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *ends[:-1]], ends):
                yield compare(held.iloc[start:end], word_hashes)
            held = held.iloc[ends[-1] if len(ends) else 0 :]
        if held is not None and len(held):
            yield compare(held, word_hashes)

    key = ["bucket", "i", "j"]
    grouped = dealt.repartition(*key).sortWithinPartitions(*key)
    pairs = grouped.mapInPandas(run, "a long, b long")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for ``docs (doc_id, text)``.

    ``component_id`` is the smallest id that links reach; ``kept`` marks that document.
    """
    described = materialize(describe(docs, shingle_words), "shingle_sets")
    classes = described.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    classes = materialize(classes, "classes")
    signed = described.join(classes, (described["doc_id"] == classes["first_id"]) & (described["digest"] == classes["digest"]), "left_semi")
    banded = signed.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count("*").alias("size")).where("size > 1")
    members = materialize(banded.join(shared, "bucket").select("bucket", "doc_id", "hub"), "buckets")
    involved = members.select("doc_id").distinct()
    signed = materialize(signed.select("doc_id", "signature").join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "signatures")
    texts = docs.select("doc_id", "text").join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    texts = materialize(texts, "candidate_texts")

    stars = members.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = materialize(verify(prune(stars, signed, min_percent), texts, shingle_words, min_percent), "links")
    names = connected_components(links)
    more = across_components(members.drop("hub"), names, signed, texts, shingle_words, min_percent)
    more = materialize(more, "links")
    if not more.isEmpty():
        names = connected_components(links.unionByName(more))
    first = F.coalesce("component", "first_id", "doc_id")
    return (
        described.select("doc_id", "n_shingles", "digest")
        .join(classes, "digest", "left")
        .join(names, F.col("first_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", first.alias("component_id"), (F.col("doc_id") == first).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """One document of each group of near-duplicates, columns unchanged."""
    dropped = group_near_duplicates(docs, **settings).where("not kept").select(F.col("doc_id").alias("_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["_id"], "left_anti")
