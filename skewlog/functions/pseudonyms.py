"""Keyed one-to-one stand-ins for addresses and text.

Addresses pass a Feistel network over their two 16-bit halves: each round replaces
one half by its exclusive-or with a keyed digest of the other, which can be undone and
so never joins two addresses.  The network permutes all 32-bit numbers.  0 stands for
"no address" and must stay free: the one address that the network sends to 0 takes
the number that 0 itself is sent to, so the others permute among themselves.

Text becomes a keyed digest of 160 bits; two texts that share one would be a collision
of SHA-256.  Without the secret neither can be computed, so trying every address or a
list of known domains reveals nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
HALF = 1 << 16
LAST_ADDRESS = (1 << 32) - 1


def _key(secret: str) -> str:
    """A key of fixed length, so that no secret and value together read like another pair."""
    return hashlib.sha256(secret.encode()).hexdigest()


def _digest(turn: Column, half: Column, secret: str) -> Column:
    """The keyed digest of a half in one round of the network, 0..65535."""
    keyed = F.concat(F.lit(f"{_key(secret)}:address:"), turn.cast("string"), F.lit(":"), half.cast("string"))
    # The hash only shortens the digest to a number.
    return F.xxhash64(F.sha2(keyed, 256)).bitwiseAND(F.lit(HALF - 1))


def _permute(number: Column, secret: str) -> Column:
    """A permutation of 0..2**32-1 chosen by ``secret``."""

    def turn(halves: Column, i: Column) -> Column:
        mixed = halves["left"].bitwiseXOR(_digest(i, halves["right"], secret))
        return F.struct(halves["right"].alias("left"), mixed.alias("right"))

    halves = F.struct(F.shiftright(number, 16).alias("left"), number.bitwiseAND(F.lit(HALF - 1)).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn, lambda h: h["left"] * HALF + h["right"])


def with_permuted(table: DataFrame, columns: Sequence[str], secret: str) -> DataFrame:
    """``table`` with ``_permuted_<column>``, where the network sends each address of its ``columns``.

    A round can meet only 65,536 halves, so a table of any length needs the same few
    digests: they are computed once, sent to every executor and looked up.  Each round is
    a projection of its own, as one expression for all rounds would repeat its parts.
    """
    halves = F.sequence(F.lit(0), F.lit(HALF - 1))
    of_round = lambda i: F.transform(halves, lambda half: _digest(F.lit(i), half, secret).cast("int")).alias(f"_digests_{i}")
    free = _permute(F.lit(0).cast("long"), secret).alias("_free")
    digests = table.sparkSession.range(0, 1, numPartitions=1).select(free, *map(of_round, range(1, ROUNDS + 1)))
    lefts = {f"_left_{c}": F.shiftright(c, 16).bitwiseAND(F.lit(HALF - 1)) for c in columns}
    rights = {f"_right_{c}": F.col(c).bitwiseAND(F.lit(HALF - 1)) for c in columns}
    rows = table.crossJoin(F.broadcast(digests)).withColumns(lefts | rights)
    for i in range(1, ROUNDS + 1):
        lefts = {f"_left_{c}": F.col(f"_right_{c}") for c in columns}
        rights = {f"_right_{c}": F.col(f"_left_{c}").bitwiseXOR(F.get(f"_digests_{i}", f"_right_{c}")) for c in columns}
        rows = rows.withColumns(lefts | rights)
    sent = {c: F.col(f"_left_{c}") * HALF + F.col(f"_right_{c}") for c in columns}
    return rows.select(*table.columns, *[F.when(n == 0, F.col("_free")).otherwise(n).alias(f"_permuted_{c}") for c, n in sent.items()])


def pseudonymize_address(number: Column, secret: str, permuted: Column | None = None) -> Column:
    """The stand-in of an address 1..4294967295; other numbers and null stay as they are.

    ``permuted`` is the number's column from ``with_permuted``, which makes long tables cheap.
    """
    if permuted is None:
        free = lambda n: F.when(n == 0, _permute(F.lit(0).cast("long"), secret)).otherwise(n)
        permuted = F.get(F.transform(F.array(_permute(number, secret)), free), F.lit(0))
    return F.when(number.between(1, LAST_ADDRESS), permuted).otherwise(number)


def pseudonymize_text(text: Column, secret: str, kind: str) -> Column:
    """A digest that stands for the text among those of its ``kind``; '' and null stay as they are."""
    digest = F.substring(F.sha2(F.concat(F.lit(f"{_key(secret)}:{kind}:"), text), 256), 1, 40)
    return F.when(text != "", digest).otherwise(text)
