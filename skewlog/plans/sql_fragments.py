"""DuckDB expressions shared by the DuckDB SQL that states each job's result.

Each function returns SQL text for one expression over other SQL text; the
jobs' SQL constants are built from them so that the same rule is written once.
"""

from __future__ import annotations

ADDRESS_255 = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}"
ADDRESS_ANY = r"[0-9]{1,3}(\.[0-9]{1,3}){3}"


def dotted(x: str) -> str:
    """Low 32 bits of a number as dotted text; null stays null."""
    low = f"(({x}) & 4294967295)"
    return (
        f"CASE WHEN ({x}) IS NULL THEN NULL ELSE concat_ws('.', ({low} >> 24), (({low} >> 16) & 255), "
        f"(({low} >> 8) & 255), ({low} & 255)) END"
    )


def hour_bucket(ts: str, offset_ms: int = 28_800_000) -> str:
    """'yyyy-MM-dd HH' of epoch milliseconds at a fixed offset (UTC+08:00 by default)."""
    return f"strftime(epoch_ms(({ts}) + {offset_ms}), '%Y-%m-%d %H')"


def day_text(ts: str, offset_ms: int = 28_800_000) -> str:
    return f"strftime(epoch_ms(({ts}) + {offset_ms}), '%Y-%m-%d')"


def hour_text(ts: str, offset_ms: int = 28_800_000) -> str:
    return f"strftime(epoch_ms(({ts}) + {offset_ms}), '%H')"


def encode_ip(text: str) -> str:
    """Dotted text to its number: -1 unless four octets of at most 255; null stays null."""
    parts = f"string_split({text}, '.')"
    value = " + ".join(f"(({parts})[{i + 1}])::BIGINT * {256 ** (3 - i)}" for i in range(4))
    return (
        f"CASE WHEN ({text}) IS NULL THEN NULL "
        f"WHEN regexp_full_match({text}, '{ADDRESS_255}') THEN {value} ELSE -1 END"
    )


def hash52(seed: int, tag: str, key: str) -> str:
    """The 52-bit draw of ``(seed, tag, key)``, as the library computes it."""
    return f"('0x' || substr(md5(concat_ws(':', '{int(seed)}', '{tag}', ({key})::VARCHAR)), 1, 13))::BIGINT"


def uniform(seed: int, tag: str, key: str) -> str:
    return f"({hash52(seed, tag, key)}::DOUBLE / 4503599627370496.0)"
