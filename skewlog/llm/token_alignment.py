"""Align the tokens of two tokenizers over the same text, and count which tokens meet.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the
text can be cut without splitting any token, and the tokens between neighbouring cuts
form a group.  Cuts are found by divide and conquer: bisect for a common end near the
middle of an interval and go on with both halves; an interval without a common end
inside is a group.  All intervals of a level are searched at once, for many texts.

Two tokens are linked if they share a byte.  How many documents link a pair of ids
tells which tokens of the two vocabularies stand for the same thing.

The first tokenizer is a byte-level BPE given by its rank file, run on the text after
a space; the second is a sentencepiece model, which adds that space itself.  Special
tokens are never used, and their names in a text are plain text.

Defined results: null and empty texts have no tokens, nor have texts that a tokenizer
changes, so that its tokens' bytes aren't those of the text.  Rows that share an id
are aligned and counted each for itself.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlog.session import materialize

# How the byte-level BPE cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_CHARACTERS = 1_000_000
BROADCAST_PAIRS = 1_000_000


class Vocabulary(NamedTuple):
    """The bytes of each id and how many they are."""

    tokens: list[bytes]
    lengths: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(tokens, np.fromiter(map(len, tokens), np.int64, len(tokens)))


@lru_cache(maxsize=2)
def load_byte_bpe(rank_file: bytes) -> tuple[tiktoken.Encoding, Vocabulary]:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoding, Vocabulary.of(sorted(ranks, key=ranks.get))


@lru_cache(maxsize=2)
def load_pieces(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, Vocabulary]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    written = lambda i, piece: bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode()
    return processor, Vocabulary.of([written(i, processor.id_to_piece(i)) for i in range(processor.get_piece_size())])


def common_end_near(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each interval of ``a``, the place of an end that ``b`` shares, near its middle; -1 without one.

    ``a`` and ``b`` are ascending.  From the middle the search leaps between the two,
    each time to the other's nearest end, first to the right and then to the left.
    """
    found = np.full(len(first), -1)
    middle = (first + last) // 2
    for side, bound in (("left", last), ("right", first)):
        open_ = np.flatnonzero(found < 0)
        place = middle[open_]
        back = side == "right"
        while len(open_):
            # Before the first end of ``b`` there is none; 0 ends no token and leads out of the interval.
            nearest = np.searchsorted(b, a[place], side) - back
            other = np.where(nearest < 0, 0, b[nearest])
            met = other == a[place]
            found[open_[met]] = place[met]
            open_, other = open_[~met], other[~met]
            place = np.searchsorted(a, other, side) - back
            inside = place >= bound[open_] if back else place < bound[open_]
            open_, place = open_[inside], place[inside]
    return found


def shared_cuts(a: np.ndarray, b: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places in ``a`` of all ends that ``b`` shares, given some ``known`` ones, the last among them."""
    first, last = np.append(0, known[:-1] + 1), known
    cuts = [known]
    while len(first):
        at = common_end_near(a, b, first, last)
        split = at >= 0
        first, last, at = first[split], last[split], at[split]
        cuts.append(at)
        # The halves stay in order, which keeps neighbouring searches close together.
        first, last = np.column_stack((first, at + 1)).ravel(), np.column_stack((at, last)).ravel()
        filled = first < last
        first, last = first[filled], last[filled]
    return np.sort(np.concatenate(cuts))


class Alignment(NamedTuple):
    """Tokens of several texts one after the other; text ``i`` has those up to ``a_until[i]`` and ``b_until[i]``.

    ``a_cuts`` and ``b_cuts`` hold the place of the last token of each group.
    """

    a: np.ndarray
    b: np.ndarray
    a_until: np.ndarray
    b_until: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray


def align(texts: list[str], rank_file: bytes, model: bytes) -> Alignment:
    (bpe, a_words), (pieces, b_words) = load_byte_bpe(rank_file), load_pieces(model)
    a_ids, b_ids = [], []
    for text in texts:
        a = bpe.encode_ordinary(f" {text}") if text else []
        b = pieces.encode(text) if text else []
        whole = f" {text}".encode()
        same = b"".join(map(a_words.tokens.__getitem__, a)) == whole == b"".join(map(b_words.tokens.__getitem__, b))
        a_ids.append(np.asarray(a if same else [], np.int64))
        b_ids.append(np.asarray(b if same else [], np.int64))
    a, b = np.concatenate(a_ids), np.concatenate(b_ids)
    a_until, b_until = np.cumsum([len(i) for i in a_ids]), np.cumsum([len(i) for i in b_ids])
    a_ends, b_ends = np.cumsum(a_words.lengths[a]), np.cumsum(b_words.lengths[b])
    cuts = shared_cuts(a_ends, b_ends, np.unique(a_until[a_until > 0]) - 1) if len(a) else np.empty(0, np.int64)
    return Alignment(a, b, a_until, b_until, a_ends, b_ends, cuts, np.searchsorted(b_ends, a_ends[cuts]))


def linked(found: Alignment) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(a, b)`` of all token pairs that share a byte, in order of ``a``."""
    a_starts, b_starts = np.append(0, found.a_ends[:-1]), np.append(0, found.b_ends[:-1])
    first = np.searchsorted(found.b_ends, a_starts, "right")
    many = np.searchsorted(b_starts, found.a_ends, "left") - first
    before = np.cumsum(many) - many
    return np.repeat(np.arange(len(found.a)), many), np.arange(many.sum()) + np.repeat(first - before, many)


@lru_cache(maxsize=4)
def written_ids(size: int) -> list[str]:
    """Each id followed by a comma, by a bar and by a semicolon."""
    return [f"{i}{mark}" for i in range(size) for mark in ",|;"]


def written_groups(found: Alignment) -> Iterator[str]:
    """Per text, its groups as ``a1,a2|b1;a3|b2,b3``."""
    many_a, many_b = np.diff(found.a_cuts, prepend=-1), np.diff(found.b_cuts, prepend=-1)
    before = np.cumsum(many_a + many_b) - many_a - many_b
    marked = np.empty(len(found.a) + len(found.b), np.int64)
    a_group, b_group = np.repeat(np.arange(len(many_a)), many_a), np.repeat(np.arange(len(many_b)), many_b)
    # A group's first tokens follow those of all groups before, its second tokens follow its first.
    a_at = np.arange(len(found.a)) + (np.cumsum(many_b) - many_b)[a_group]
    b_at = np.arange(len(found.b)) + np.cumsum(many_a)[b_group]
    marked[a_at], marked[b_at] = found.a * 3, found.b * 3
    marked[before + many_a - 1] += 1
    marked[before + many_a + many_b - 1] += 2
    names = written_ids(int(marked.max(initial=0)) // 3 + 1)
    begin = 0
    for until in (found.a_until + found.b_until).tolist():
        yield "".join(map(names.__getitem__, marked[begin:until].tolist()))[:-1]
        begin = until


def _map_texts(docs: DataFrame, text: str, columns: dict[str, str], rows_of) -> DataFrame:
    """The documents' columns but ``text``, and those that ``rows_of`` computes for a list of texts."""
    kept = [c for c in docs.columns if c != text]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), *(f"{c} {t}" for c, t in columns.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first, held = [], 0, 0
            for k, value in enumerate(batch.column(len(kept)), 1):
                texts.append(value.as_py() or "")
                held += len(texts[-1])
                if held >= BATCH_CHARACTERS or k == len(batch):
                    others = [column.slice(first, len(texts)) for column in batch.columns[:-1]]
                    yield pa.RecordBatch.from_arrays([*others, *rows_of(texts)], [*kept, *columns])
                    texts, first, held = [], k, 0

    return docs.select(*kept, text).mapInArrow(run, schema)


def _slices(values: np.ndarray, until: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, until), pa.int32()), pa.array(values, kind))


def align_tokens(docs: DataFrame, rank_file: bytes, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the ids ``a`` and ``b`` of both tokenizers, and where each group ends in them.

    ``a_cuts`` and ``b_cuts`` have one entry per group: how many ids lie before its end.
    """

    def rows(texts: list[str]) -> list[pa.Array]:
        found = align(texts, rank_file, model)
        groups = np.searchsorted(found.a_cuts, found.a_until)
        per_text = np.diff(groups, prepend=0)
        inside = lambda cuts, until: cuts + 1 - np.repeat(np.append(0, until[:-1]), per_text)
        ids = [_slices(found.a, found.a_until, pa.int32()), _slices(found.b, found.b_until, pa.int32())]
        cuts = [inside(found.a_cuts, found.a_until), inside(found.b_cuts, found.b_until)]
        return ids + [_slices(c, groups, pa.int32()) for c in cuts]

    columns = dict.fromkeys(("a", "b", "a_cuts", "b_cuts"), "array<int>")
    return _map_texts(docs.select(key, text), text, columns, rows)


def _digest(texts: list[str], rank_file: bytes, model: bytes) -> list[pa.Array]:
    """Counts and the groups' digest of each text, its distinct linked id pairs and how often each is linked."""
    found = align(texts, rank_file, model)
    in_text = lambda places, until: np.diff(np.searchsorted(places, until), prepend=0)
    a_at, b_at = linked(found)
    pairs = found.a[a_at] << 32 | found.b[b_at]
    link_until = np.searchsorted(a_at, found.a_until)
    distinct, times = [], []
    for begin, end in zip(np.append(0, link_until[:-1]), link_until):
        values, counts = np.unique(pairs[begin:end], return_counts=True)
        distinct.append(values)
        times.append(counts)
    until = np.cumsum([len(values) for values in distinct])
    digests = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for groups in written_groups(found)]
    counts = [
        np.diff(found.a_until, prepend=0),
        np.diff(found.b_until, prepend=0),
        in_text(found.a_cuts, found.a_until),
        np.diff(link_until, prepend=0),
    ]
    lists = _slices(np.concatenate(distinct), until, pa.int64()), _slices(np.concatenate(times), until, pa.int32())
    return [*(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()), *lists]


def count_pairs(linked_docs: DataFrame) -> DataFrame:
    """``pair, n, best``: how many rows link each id pair, and whether no pair of its first id has more."""
    counts = linked_docs.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = materialize(counts.withColumn("a", F.shiftright("pair", 32)), "token_pairs")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def look_up_pairs(links: DataFrame, counts: DataFrame, broadcast_rows: int = BROADCAST_PAIRS) -> DataFrame:
    """``links`` with ``n`` and ``best`` of their ``pairs``.

    Most links are of common pairs.  The counts of pairs that hold at least one in
    ``broadcast_rows`` of all counted links are never more than ``broadcast_rows``; they
    go to the links, so that only links of rare pairs are shuffled.
    """
    size, total = counts.agg(F.count("*"), F.sum("n")).first()
    same, is_common = F.col("pairs") == F.col("pair"), F.col("n") >= (total or 0) / broadcast_rows
    if size <= broadcast_rows:
        return links.join(F.broadcast(counts), same)
    common = F.broadcast(counts.where(is_common))
    rare = links.join(common, same, "left_anti").join(counts.where(~is_common), same)
    return links.join(common, same).unionByName(rare)


def report_alignment(docs: DataFrame, rank_file: bytes, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How each text's tokens align, and how usual its links are in the whole corpus.

    Returns ``key, n_a, n_b, n_groups, n_links``, ``n_best`` (links whose id pair is the
    most widespread of its first id), ``count_sum`` (documents per pair, summed over the
    links) and ``groups_sha256``, the digest of the groups' ids.

    Texts are read and encoded once.  What is kept of them, the distinct id pairs, is
    written to shared storage, counted, and looked up in the counts.
    """
    columns = dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), "bigint") | {"groups_sha256": "string"}
    columns |= {"pairs": "array<bigint>", "times": "array<int>"}
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    aligned = materialize(_map_texts(numbered, "text", columns, lambda texts: _digest(texts, rank_file, model)), "aligned")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
    usual = (
        look_up_pairs(links, materialize(count_pairs(aligned), "pair_counts"))
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    )
    filled = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return aligned.drop("pairs", "times").join(usual, "row", "left").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", filled("n_best"), filled("count_sum"), "groups_sha256"
    )
