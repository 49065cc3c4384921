"""Token alignment against both tokenizers and a plain pairwise comparison, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from skewlog.llm.jobs import ALIGNED_FILES, read_rank_file
from skewlog.llm.token_alignment import align_tokens, look_up_pairs, report_alignment

TEXTS = [
    None,
    "",
    " ",
    "The internationalization of tokenizers, isn't it?",
    "  two spaces\n\n\tand a tab  ",
    "漢字とかな é 👍🏽 naïve café",
    "a literal ▁ is changed to a space",
    "<|endoftext|> and <s> are plain text here",
    "The internationalization of tokenizers, isn't it?",
    "x" * 5000,
    "word " * 3000,
    "\x00 control   separators  ",
]


@pytest.fixture(scope="module")
def files():
    return tuple(read_rank_file(name=name) for name in ALIGNED_FILES)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "another text with the same id", "x"), (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, pairs string")


def expected(texts):
    """Per text: ids of both tokenizers, groups and links, all found by comparing token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    for text in texts:
        a = bpe.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in bpe.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(a_bytes) == f" {text}".encode() == b"".join(b_bytes):
            a, b, a_bytes, b_bytes = [], [], [], []
        spans = lambda tokens: [(len(b"".join(tokens[:i])), len(b"".join(tokens[: i + 1]))) for i in range(len(tokens))]
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        cuts = sorted({end for _, end in a_spans} & {end for _, end in b_spans})
        within = lambda ids, where, low, high: [i for i, (s, _) in zip(ids, where) if low <= s < high]
        groups = [(within(a, a_spans, low, high), within(b, b_spans, low, high)) for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for i, (s, e) in zip(a, a_spans) for j, (t, f) in zip(b, b_spans) if s < f and t < e]
        yield a, b, groups, links


def test_report_equals_a_plain_comparison(docs, files):
    texts = [t if t is None or len(t) < 1000 else t[:200] for t in TEXTS]
    small = docs.sparkSession.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = list(expected(texts))
    held = Counter(pair for *_, links in plain for pair in set(links))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    found = {r["doc_id"]: r for r in report_alignment(small, *files).collect()}
    assert len(found) == len(texts)
    for i, (a, b, groups, links) in enumerate(plain):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        best = sum(held[link] == most[link[0]] for link in links)
        digest = hashlib.sha256(written.encode()).hexdigest() if a else ""
        assert tuple(found[i])[1:] == (len(a), len(b), len(groups), len(links), best, sum(held[l] for l in links), digest)


def test_groups_hold_all_tokens_in_order(docs, files):
    for row in align_tokens(docs, *files).collect():
        assert len(row["a_cuts"]) == len(row["b_cuts"])
        assert (row["a_cuts"] or [0])[-1] == len(row["a"]) and (row["b_cuts"] or [0])[-1] == len(row["b"])
        assert row["a_cuts"] == sorted(set(row["a_cuts"]))


def test_odd_rows_and_empty_tables(docs, files):
    rows = report_alignment(docs, *files).collect()
    assert len(rows) == len(TEXTS) + 2
    assert len({r["groups_sha256"] for r in rows if r["doc_id"] == 3}) == 2
    assert [r["n_a"] for r in rows if r["doc_id"] in (0, 1, 6)] == [0, 0, 0]
    assert report_alignment(docs.limit(0), *files).count() == 0


def test_links_of_common_and_rare_pairs_find_their_counts(spark):
    counts = spark.createDataFrame([(1, 50, True), (2, 30, False), (3, 2, True), (4, 1, True)], "pair long, n long, best boolean")
    links = spark.createDataFrame([(row, pair, 1) for row in range(3) for pair in (1, 2, 3, 4)], "row long, pairs long, times int")
    found = [sorted(look_up_pairs(links, counts, limit).select("row", "pairs", "n", "best").collect()) for limit in (3, 100)]
    assert found[0] == found[1] and len(found[0]) == 12
