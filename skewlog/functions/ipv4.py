"""IPv4 addresses as unsigned 32-bit numbers held in ``bigint`` columns.

Encoding accepts exactly four dot-separated groups of one to three ASCII digits,
each at most 255, read in decimal even with leading zeros.  Anything else
becomes -1 (the "malformed" marker, which decodes as 255.255.255.255); null
stays null.  Decoding writes the low 32 bits as four octets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OCTET = r"[0-9]{1,3}"
ADDRESS = rf"{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}"
# One to three digits worth at most 255, leading zeros allowed ('010' is 10).
OCTET_255 = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
ADDRESS_255 = rf"{OCTET_255}\.{OCTET_255}\.{OCTET_255}\.{OCTET_255}"
LOW_32_BITS = 0xFFFFFFFF


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ip_to_long(text: Column | str, check_octets: bool = True) -> Column:
    """Dotted IPv4 text to its number; malformed text gives -1, null gives null."""
    t = _col(text)
    parts = F.split(t, r"\.")
    octets = [F.get(parts, i).try_cast("long") for i in range(4)]
    ok = t.rlike(rf"\A{ADDRESS_255 if check_octets else ADDRESS}\z")
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(t.isNull(), F.lit(None).cast("long")).when(ok, value).otherwise(F.lit(-1).cast("long"))


def long_to_ip(number: Column | str) -> Column:
    """Low 32 bits of a number as dotted text; null stays null."""
    n = _col(number)
    low = n.bitwiseAND(F.lit(LOW_32_BITS))
    octets = [F.shiftright(low, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]
    return F.when(n.isNull(), F.lit(None).cast("string")).otherwise(F.concat_ws(".", *octets))


def low_32(number: Column | str) -> Column:
    """The low 32 bits of a number, as a non-negative ``bigint``."""
    return _col(number).bitwiseAND(F.lit(LOW_32_BITS))


def with_range_bounds(df: DataFrame, section: str = "section") -> DataFrame:
    """Add ``start_ip``, ``end_ip`` and ``length`` parsed from 'A', 'A/p' or 'A-B' text.

    A CIDR start stays as written (not masked); its end sets the low 32-p bits.
    Malformed text, an address that does not encode, p outside 0..32 or a
    reversed range gives null bounds.  The parse runs as successive
    projections so every address is decoded once per row.
    """
    s = F.col(section)
    staged = df.select(
        "*",
        F.when(s.rlike(rf"\A{ADDRESS}\z"), F.lit("single"))
        .when(s.rlike(rf"\A{ADDRESS}/[0-9]+\z"), F.lit("cidr"))
        .when(s.rlike(rf"\A{ADDRESS}-{ADDRESS}\z"), F.lit("dash")).alias("_kind"),
        F.regexp_extract(s, rf"\A({ADDRESS})", 1).alias("_a"),
        F.regexp_extract(s, rf"-({ADDRESS})\z", 1).alias("_b"),
        F.regexp_extract(s, r"/([0-9]+)\z", 1).try_cast("int").alias("_p"),
    )
    staged = staged.select("*", ip_to_long("_a").alias("_a_num"), ip_to_long("_b").alias("_b_num"))
    kind = F.col("_kind")
    # 2**(32-p) - 1, exact in a double for p in 0..32
    host_mask = F.pow(F.lit(2.0), F.lit(32) - F.col("_p")).cast("long") - F.lit(1)
    end = (
        F.when(kind == "single", F.col("_a_num"))
        .when((kind == "cidr") & (F.col("_p") <= 32), F.col("_a_num").bitwiseOR(host_mask))
        .when(kind == "dash", F.col("_b_num"))
    )
    staged = staged.select("*", F.when(kind.isNotNull(), F.col("_a_num")).alias("_start"), end.alias("_end"))
    valid = F.col("_start").isNotNull() & F.col("_end").isNotNull() & (F.col("_start") >= 0) & (F.col("_end") >= 0) & (
        F.col("_start") <= F.col("_end")
    )
    staged = staged.select(
        "*",
        F.when(valid, F.col("_start")).alias("start_ip"),
        F.when(valid, F.col("_end")).alias("end_ip"),
    ).withColumn("length", F.col("end_ip") - F.col("start_ip") + F.lit(1))
    return staged.drop("_kind", "_a", "_b", "_p", "_a_num", "_b_num", "_start", "_end")
