"""Stand-ins for addresses and text are one-to-one, keyed and the same everywhere."""

from __future__ import annotations

import hashlib
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from skewlog.functions.pseudonyms import LAST_ADDRESS, ROUNDS, _permute, pseudonymize_address, with_permuted
from skewlog.operators.pseudonymize import pseudonymize_access_log
from skewlog.schema import LOG_COLUMNS
from skewlog.sources.tables import read_table


def stand_ins(df, column, secret="42"):
    return df.select(column, pseudonymize_address(F.col(column), secret).alias("sent"))


def test_addresses_map_one_to_one_onto_themselves(spark):
    others = [None, -1, 0, 1 << 32]
    rows = stand_ins(spark.createDataFrame([(n,) for n in others], "a long"), "a").collect()
    assert all(r["a"] == r["sent"] for r in rows)
    sent = stand_ins(spark.range(1, 300_001), "id")
    assert sent.select("sent").distinct().count() == 300_000
    assert sent.where("sent not between 1 and 4294967295").count() == 0


def test_the_address_sent_to_zero_gets_another_stand_in(spark):
    key = hashlib.sha256(b"42").hexdigest()
    left = right = 0
    # Walk the rounds backwards from 0.
    for i in range(ROUNDS, 0, -1):
        digest = hashlib.sha256(f"{key}:address:{i}:{left}".encode()).hexdigest()
        left, right = right ^ (xxhash.xxh64(digest, seed=42).intdigest() & 0xFFFF), left
    origin = left << 16 | right
    near = stand_ins(spark.range(max(origin - 1000, 1), min(origin + 1000, 1 << 32)), "id").collect()
    assert all(r["sent"] > 0 for r in near) and len({r["sent"] for r in near}) == len(near)
    permuted = spark.range(1).select(_permute(F.lit(origin), "42").alias("sent"), _permute(F.lit(0).cast("long"), "42").alias("free")).first()
    assert permuted["sent"] == 0
    assert {r["id"]: r["sent"] for r in near}[origin] == permuted["free"]
    assert with_permuted(spark.range(origin, origin + 1), ["id"], "42").first()["_permuted_id"] == permuted["free"]


def test_looked_up_digests_give_the_same_stand_ins(spark):
    numbers = [None, -(1 << 63), -1, 0, 1, 65535, 65536, 3232235777, 3232235777, LAST_ADDRESS, 1 << 32, (1 << 63) - 1]
    rows = with_permuted(spark.createDataFrame([(n,) for n in numbers], "a long"), ["a"], "42")
    alone, looked_up = pseudonymize_address(F.col("a"), "42"), pseudonymize_address(F.col("a"), "42", F.col("_permuted_a"))
    both = rows.select("a", alone.alias("sent"), looked_up.alias("found")).collect()
    assert len(both) == len(numbers) and all(r["sent"] == r["found"] for r in both)
    assert all((r["a"] == r["found"]) == (r["a"] is None or not 0 < r["a"] <= LAST_ADDRESS) for r in both)


def test_only_texts_are_digested_row_by_row(spark, odd):
    plan = pseudonymize_access_log(read_table(spark, odd, "access_log"), "42")._jdf.queryExecution().optimizedPlan().toString()
    of_rows, _, _ = plan.partition("Join")
    assert of_rows.count("sha2(") == 2


def test_the_log_keeps_its_shape(spark, odd):
    log = read_table(spark, odd, "access_log")
    before, after = log.select(*LOG_COLUMNS).collect(), pseudonymize_access_log(log, "42").collect()
    other = pseudonymize_access_log(log, "43").collect()
    addresses = {}
    for i, c in enumerate(LOG_COLUMNS):
        pairs = Counter((b[i], a[i]) for b, a in zip(before, after))
        if c in ("aux_text1", "aux_text2"):
            assert {a for _, a in pairs} == {None}
        elif c in ("src_ip", "dst_ip", "aux_ip", "aux_ip2", "domain", "url"):
            assert len(pairs) == len({b for b, _ in pairs}) == len({a for _, a in pairs})
            assert all((a == b) == (b in (None, "", 0, -1)) for b, a in pairs)
            if c.endswith(("ip", "ip2")):
                assert all(addresses.setdefault(b, a) == a for b, a in pairs)
        else:
            assert all(a == b for b, a in pairs)
    assert [r["domain"] for r in other] != [r["domain"] for r in after]
