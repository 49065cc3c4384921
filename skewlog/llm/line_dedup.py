"""Remove passages that later documents share with earlier ones, sentence by sentence.

1. Lines are cut at sentence ends into units, which are hashed by their words.
   For each hash found in several documents, the one with the smallest id is its
   first holder.
2. A document is compared with the first holders of its shared units wherever
   neighbouring shared units have ``MIN_WORDS`` words or more.
3. Each such pair is aligned by patience diff: units that occur once in both
   documents anchor the alignment, which then grows around and between them.
   Passages that are left because they moved or repeat are aligned by themselves.
4. Aligned units that form a block of ``MIN_WORDS`` words or more in the later
   document are deleted there, with the blank lines inside the block.

The first holder of a unit keeps it, so no wording disappears from the corpus.

Defined results: null, empty and one-line texts are handled like others; a later
exact copy loses all its lines and keeps an empty text; short shared lines such
as headings stay; rows that share an id are one document's versions, each with its
own blocks, and are never compared with each other.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewlog.llm.text import whole_text
from skewlog.llm.text_tasks import map_texts
from skewlog.session import materialize

MIN_WORDS = 30
# Pairs with so many shared units are gathered before a task hands them on.
BATCH_UNITS = 1_000_000
# The first characters stand together, which lets the search skip all others.
SENTENCE_END = re.compile(
    r"""[.!?\u2026\u3002\uff01\uff1f](?:(?<=[.!?\u2026])["')\]\u201d\u2019\u00bb]*[\x20\x09-\x0D]+"""
    r"""|(?<=[\u3002\uff01\uff1f])["\u201d\u2019\u300d\u300f]*[\x20\x09-\x0D]*)"""
)


def units(text: str) -> tuple[list[int], ...]:
    """Hash, words, start, end and line of each sentence or rest of a line that has a word."""
    found, begin = [], 0
    # Most texts have single spaces between words only, so that sentences are hashed as they are.
    uneven = any(space in text for space in ("  ", "\t", "\r", "\v", "\f"))
    for number, line in enumerate(text.split("\n")):
        start = 0
        for end in [*[m.end() for m in SENTENCE_END.finditer(line)], len(line)]:
            # Bytes are split at exactly the characters that end a word.
            words = line[start:end].encode()
            if words := b" ".join(words.split()) if uneven else words.strip():
                # Made a signed number, as Spark's longs are.
                key = xxhash.xxh64_intdigest(words) - (1 << 63)
                found.append((key, words.count(b" ") + 1, begin + start, begin + end, number))
            start = end
        begin += len(line) + 1
    return tuple(map(list, zip(*found))) if found else ([], [], [], [], [])


def patience_align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions at which ``a`` and ``b`` agree, rising in both."""
    matched, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            matched.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matched.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        count_a, count_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {x: j + k for k, x in enumerate(b[j:j_end]) if count_b[x] == 1}
        unique = [(i + k, place[x]) for k, x in enumerate(a[i:i_end]) if count_a[x] == 1 and x in place]
        anchors = _longest_rising(unique)
        # The ranges between anchors are aligned next; each begins at an anchor, which matches at once.
        for (x, y), (x_end, y_end) in zip(anchors, [*anchors[1:], (i_end, j_end)]):
            todo.append((x, x_end, y, y_end))
        if anchors:
            todo.append((i, anchors[0][0], j, anchors[0][1]))
    return sorted(matched)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second members rise."""
    tops, piles, before = [], [], {}
    for pair in pairs:
        k = bisect_left(tops, pair[1])
        before[pair] = piles[k - 1] if k else None
        tops[k : k + 1], piles[k : k + 1] = [pair[1]], [pair]
    chain, pair = [], piles[-1] if piles else None
    while pair:
        chain.append(pair)
        pair = before[pair]
    return chain[::-1]


def blocks(places: list[int], n_words: list[int], min_words: int) -> list[tuple[int, int]]:
    """First and last of each run of neighbouring ``places`` with ``min_words`` words or more."""
    found, start = [], 0
    for k in range(1, len(places) + 1):
        if k == len(places) or places[k] != places[k - 1] + 1:
            if sum(n_words[start:k]) >= min_words:
                found.append((start, k - 1))
            start = k
    return found


def copied_places(later: list[int], earlier: list[int], n_words: list[int], min_words: int, places: list[int] | None = None) -> list[int]:
    """Places of ``later`` aligned with ``earlier``, moved and repeated passages included.

    ``places`` tells where the units of ``later`` stand in their document, by default one after another.
    """
    places = places or list(range(len(later)))
    if later == earlier:
        return places
    copied = {i for i, _ in patience_align(later, earlier)}
    if len(copied) == len(later):
        return places
    count, position = Counter(earlier), {x: k for k, x in enumerate(earlier)}

    def close(run: list[int]) -> None:
        if sum(n_words[i] for i in run) >= min_words:
            moved.extend(run)

    # A passage that moved or repeats is a run in the order of ``earlier``; units that
    # repeat there, or are aligned already, stand in any order.
    moved, run, reached = [], [], -1
    for i, x in enumerate(later):
        free = i in copied or count[x] > 1
        if run and (places[i] != places[run[-1]] + 1 or not (free or position.get(x, -1) > reached)):
            close(run)
            run, reached = [], -1
        if x in position:
            run.append(i)
            reached = reached if free else position[x]
    close(run)
    return sorted(places[i] for i in copied.union(moved))


def _unit_arrays(text: str) -> tuple:
    keys, *rest = units(text)
    return len(text), np.array(keys, np.int64), *(np.array(part, np.int32) for part in rest)


def _choose(batches: Iterator[pd.DataFrame], min_words: int) -> Iterator[pd.DataFrame]:
    """For each document and each first holder to compare it with, the shared units of the blocks that name this holder."""
    columns = ["later", "version", "earlier", "place", "line", "n"]
    for batch in batches:
        rows, held = [], 0
        for doc_id, version, place, h, n, holder in zip(*[batch[c] for c in ("doc_id", "version", "place", "h", "n", "holder")]):
            chosen = defaultdict(list)
            for start, end in blocks(place.tolist(), n.tolist(), min_words):
                for earlier in set(holder[start : end + 1].tolist()) - {doc_id}:
                    chosen[earlier].append(np.arange(start, end + 1))
            for earlier, parts in chosen.items():
                at = np.concatenate(parts)
                rows.append((doc_id, version, earlier, place[at], h[at], n[at]))
                held += len(at)
                if held >= BATCH_UNITS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns).astype(dict.fromkeys(columns[:3], "int64"))


def _align(batches: Iterator[pd.DataFrame], min_words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sides = zip(*[batch[c] for c in ("line", "earlier_line", "n", "place")])
        found = [copied_places(a.tolist(), b.tolist(), n.tolist(), min_words, place.tolist()) for a, b, n, place in sides]
        yield pd.DataFrame({"later": batch["later"], "version": batch["version"], "earlier": batch["earlier"], "copied": found})


def text_version(text: Column | str) -> Column:
    """A hash that tells apart the texts of rows that share an id; equal rows have equal versions."""
    return F.xxhash64(whole_text(text))


def find_copied_blocks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, version, blocks, sources``: first character and end of each copied block, and whose text they are.

    ``version`` tells texts of one id apart, see ``text_version``.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), text_version("text").alias("version"), whole_text("text").alias("text"))
    columns = {"size": pa.int32(), "h": pa.list_(pa.int64())} | dict.fromkeys(("n", "start", "end", "line"), pa.list_(pa.int32()))
    schema = "size int, h array<long>, n array<int>, start array<int>, end array<int>, line array<int>"
    lined = materialize(map_texts(texts, columns, schema, lambda: _unit_arrays), "lines")
    each = lined.select("doc_id", "version", F.posexplode(F.arrays_zip("h", "n")).alias("place", "unit")).select("doc_id", "version", "place", "unit.*")
    holders = each.groupBy("h").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("latest")).where("holder < latest").drop("latest")
    # Read from a table, they let a very common line be spread over many tasks in the join.
    holders = materialize(holders, "line_holders")
    # Equal rows share their units.
    units_in_order = F.sort_array(F.collect_set(F.struct("place", "h", "n", "holder")))
    shared = each.join(holders, "h").groupBy("doc_id", "version").agg(units_in_order.alias("units")).select("doc_id", "version", *[f"units.{c}" for c in ("place", "h", "n", "holder")])
    shared = materialize(shared, "shared_lines")
    pairs = shared.mapInPandas(
        lambda batches: _choose(batches, min_words),
        "later long, version long, earlier long, place array<int>, line array<long>, n array<int>",
    )
    earlier = shared.select(F.col("doc_id").alias("earlier"), F.col("h").alias("earlier_line"))
    aligned = pairs.join(earlier, "earlier").mapInPandas(
        lambda batches: _align(batches, min_words), "later long, version long, earlier long, copied array<int>"
    )
    copied = aligned.where(F.size("copied") > 0).groupBy("later", "version").agg(
        F.array_distinct(F.flatten(F.collect_list("copied"))).alias("copied"), F.sort_array(F.collect_set("earlier")).alias("sources")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for places, size, start, end, line, n in zip(*[batch[c] for c in ("copied", "size", "start", "end", "line", "n")]):
                places, spans = sorted(places), []
                for s, e in blocks(places, [n[p] for p in places], min_words):
                    first, last = places[s], places[e]
                    begin, stop = int(start[first]), int(end[last])
                    opens = first == 0 or line[first - 1] != line[first]
                    closes = last == len(line) - 1 or line[last + 1] != line[last]
                    if opens and closes:
                        # Whole lines go with one line break.
                        begin, stop = (begin - 1, stop) if begin else (0, min(stop + 1, size))
                    spans.append({"first": begin, "end": stop})
                found.append(spans)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "version": batch["version"], "blocks": found, "sources": batch["sources"]})

    located = copied.withColumnRenamed("later", "doc_id").join(lined, ["doc_id", "version"]).select(
        "doc_id", "version", "copied", "sources", "size", "start", "end", "line", "n"
    )
    schema = "doc_id long, version long, blocks array<struct<first:int,end:int>>, sources array<long>"
    # Equal rows were located each.
    return located.mapInPandas(cut, schema).where(F.size("blocks") > 0).dropDuplicates(["doc_id", "version"])


def remove_copied_blocks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with copied blocks cut from ``text``, plus ``removed_blocks`` and ``copied_from``, null if untouched.

    Blocks are given by their first character, from 0, and their end, exclusive.  Columns
    of ``docs`` with these two names are replaced.
    """
    found = find_copied_blocks(docs, min_words).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("blocks").alias("removed_blocks"), F.col("sources").alias("copied_from")
    )
    found = materialize(found, "copied_blocks")
    docs = docs.drop("removed_blocks", "copied_from")
    removed, whole = found["removed_blocks"], docs["text"]
    # What stands before each block, and after the last one.
    begins = F.concat(F.array(F.lit(0)), removed["end"])
    ends = F.concat(removed["first"], F.array(F.length(whole)))
    rest = F.array_join(F.zip_with(begins, ends, lambda b, e: F.substring(whole, b + 1, e - b)), "")
    text = F.when(removed.isNull(), whole).otherwise(rest).alias("text")
    joined = docs.join(found, (docs["doc_id"] == found["_id"]) & (text_version(whole) == found["_version"]), "left")
    return joined.select(*[text if c == "text" else docs[c] for c in docs.columns], removed, found["copied_from"])
