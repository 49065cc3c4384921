"""Byte-level BPE encoding and decoding over Arrow batches.

The vocabulary is a rank file: one base64 token and its rank per line.  Encoding
splits the text by ``PATTERN``; tiktoken merges the bytes within each piece, a
pair merging in the order of the token it makes.  The split is made here because
tiktoken's own fails on white space of millions of characters.  Decoding maps ids
back to bytes and joins them, so a character whose bytes lie in several tokens
comes back whole.

Each executor process builds the tokenizer once from the rank file's bytes, which
travel with the task (under 1 MB), so executors need no access to the file.  The
ids of pieces seen before are kept for one task only.

Defined results: null and empty texts have no tokens; texts of any length are
encoded whole; markers such as an end-of-text string are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from skewlog.llm.text_tasks import map_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@lru_cache(maxsize=2)
def load_tokenizer(rank_file: bytes) -> tiktoken.Encoding:
    """The tokenizer for single pieces of text, from a rank file's content; it splits nothing."""
    return tiktoken.Encoding("pieces", pat_str="(?s:.+)", mergeable_ranks=read_ranks(rank_file), special_tokens={})


@lru_cache(maxsize=2)
def token_characters(rank_file: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each id, how many characters begin in its token, and whether it starts inside one."""
    ranks = read_ranks(rank_file)
    begun, inside = np.zeros((2, max(ranks.values()) + 1), np.int32)
    for token, i in ranks.items():
        begun[i] = sum(b & 0xC0 != 0x80 for b in token)
        inside[i] = token[0] & 0xC0 == 0x80
    return begun, inside


class PieceCache(dict):
    """Ids of each piece seen so far, as the bytes of 32-bit integers, which take less room than lists.

    It starts afresh once it holds about ``limit`` bytes.
    """

    def __init__(self, tokenizer: tiktoken.Encoding, limit: int = 50_000_000):
        super().__init__()
        self.tokenizer, self.limit, self.held = tokenizer, limit, 0

    def __missing__(self, piece: str) -> bytes:
        if self.held > self.limit:
            self.clear()
            self.held = 0
        self[piece] = ids = np.array(self.tokenizer.encode_ordinary(piece), np.int32).tobytes()
        self.held += 150 + 2 * len(piece) + len(ids)
        return ids


@lru_cache(maxsize=1)
def splitter() -> regex.Pattern:
    return regex.compile(PATTERN)


def encode(text: str, rank_file: bytes, cache: PieceCache | None = None) -> np.ndarray:
    """The text's ids; a ``cache`` serves several texts."""
    cache = PieceCache(load_tokenizer(rank_file)) if cache is None else cache
    return np.frombuffer(b"".join(map(cache.__getitem__, splitter().findall(text))), np.int32)


def decode(ids: np.ndarray, rank_file: bytes) -> bytes:
    return load_tokenizer(rank_file).decode_bytes(ids.tolist())


def character_offsets(ids: np.ndarray, rank_file: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each token starts and ends in the text, in characters, the end exclusive.

    A token that holds only part of a character's bytes covers that character.
    """
    begun, inside = token_characters(rank_file)
    ends = np.cumsum(begun[ids], dtype=np.int32)
    return ends - begun[ids] - inside[ids], ends


def _map_ids(docs: DataFrame, rank_file: bytes, key: str, text: str, columns: dict[str, pa.DataType], schema: str, row) -> DataFrame:
    """``key`` and the ``columns`` that ``row`` gives for the ids of each text."""

    def start():
        cache = PieceCache(load_tokenizer(rank_file))
        return lambda value: row(encode(value, rank_file, cache))

    return map_texts(docs.select(key, docs[text].alias("_text")), columns, schema, start)


def encode_documents(docs: DataFrame, rank_file: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, token ``ids`` and each token's character ``starts`` and ``ends`` in the text."""

    def row(ids: np.ndarray):
        return ids, *character_offsets(ids, rank_file)

    columns = dict.fromkeys(("ids", "starts", "ends"), pa.list_(pa.int32()))
    return _map_ids(docs, rank_file, key, text, columns, "ids array<int>, starts array<int>, ends array<int>", row)


def decode_documents(encoded: DataFrame, rank_file: bytes, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key`` and the ``text`` that the ids stand for; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = (np.asarray(i.values if i.is_valid else [], np.int32) for i in batch.column(1))
            texts = [decode(ids, rank_file).decode("utf-8", "replace") for ids in lists]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [key, "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, encoded[ids].alias("_ids")).mapInArrow(run, f"`{key}` {kind}, text string")


def digest_round_trip(docs: DataFrame, rank_file: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text and keep digests: ``key, n_tokens, ids_sha256, decoded_sha256``.

    The first digest is of the decimal ids joined by commas, the second of the
    decoded bytes; both are lower-case hex.
    """

    def row(ids: np.ndarray):
        joined = ",".join(map(str, ids.tolist())).encode()
        return len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(decode(ids, rank_file)).hexdigest()

    columns = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    return _map_ids(docs, rank_file, key, text, columns, "n_tokens long, ids_sha256 string, decoded_sha256 string", row)
