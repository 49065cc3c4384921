"""Turn dirty value lists into lists that a generator can load."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOMAIN_LISTS = ("domain", "domain_h", "domain_l")
# Each cold list, and the hot list whose values it may not hold.
TIERS = {"domain_l": "domain_h", "url_l": "url_h"}

# What cleaning a host name can change; broken UTF-8 reads as U+FFFD and is written so.
TO_CLEAN = r"[\t\r\n A-Z\x{FFFD}]"


def clean_text(line: Column) -> Column:
    """A line's text before the first tab, without line breaks and outer spaces."""
    return F.trim(F.translate(F.substring_index(line, "\t", 1), "\r\n", ""))


def clean_domain(line: Column) -> Column:
    """``clean_text`` with the letters A-Z in lower case, as host names ignore case.

    Most names are clean already.  They need a search only, and no rewriting letter by letter.
    """
    changed = F.translate(clean_text(line), ascii_uppercase, ascii_lowercase)
    return F.when(line.rlike(TO_CLEAN), changed).otherwise(line)


def clean_value_lists(lines: DataFrame, tiers: dict[str, str] = TIERS) -> DataFrame:
    """``list_name, value``: one row per line with a value, repeated lines included.

    A cold list loses the values that its hot list in ``tiers`` holds, after cleaning.
    Repeats are weights, so they stay.
    """
    value = F.when(F.col("list_name").isin(*DOMAIN_LISTS), clean_domain(F.col("line"))).otherwise(clean_text(F.col("line")))
    values = lines.select("list_name", value.alias("value")).where("value != ''")
    taken = None
    for cold, hot in tiers.items():
        of_hot = values.where(F.col("list_name") == hot).select(F.lit(cold).alias("list_name"), "value").distinct()
        taken = of_hot if taken is None else taken.unionByName(of_hot)
    return values if taken is None else values.join(taken, ["list_name", "value"], "left_anti")


def count_weights(values: DataFrame) -> DataFrame:
    """``list_name, value, weight``: how many lines of a list give each value."""
    return values.groupBy("list_name", "value").agg(F.count("*").alias("weight"))
