"""Replace what identifies people and sites in an access log, keeping its shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlog.functions.pseudonyms import pseudonymize_address, pseudonymize_text, with_permuted
from skewlog.schema import LOG_COLUMNS

ADDRESSES = ("src_ip", "dst_ip", "aux_ip", "aux_ip2")


def pseudonymize_access_log(log: DataFrame, secret: str) -> DataFrame:
    """The log with stand-ins for its addresses, domains and URLs.

    Equal values get equal stand-ins and different values different ones, and all
    address columns share one mapping, so every frequency, distinct count and join on
    these columns stays as it was.  The free-text columns become null.  The same secret
    gives the same stand-ins in any log.  Rows are mapped where they lie, without a shuffle.
    """
    domain = F.concat(pseudonymize_text(F.col("domain"), secret, "domain"), F.lit(".example"))
    url = F.concat(F.lit("/"), pseudonymize_text(F.col("url"), secret, "url"))
    replaced = {
        **{c: pseudonymize_address(F.col(c), secret, F.col(f"_permuted_{c}")) for c in ADDRESSES},
        "domain": F.when(F.col("domain") == "", "").otherwise(domain),
        "url": F.when(F.col("url") == "", "").otherwise(url),
        **{c: F.lit(None).cast("string") for c in ("aux_text1", "aux_text2")},
    }
    permuted = with_permuted(log.select(*LOG_COLUMNS), ADDRESSES, secret)
    return permuted.select(*[replaced[c].alias(c) if c in replaced else c for c in LOG_COLUMNS])
