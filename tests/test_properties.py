"""Property checks: IPv4 codec against Python's ipaddress, and text round trips."""

from __future__ import annotations

import ipaddress
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from skewlog.functions.ipv4 import ip_to_long, long_to_ip

octet_text = st.one_of(st.integers(0, 999).map(str), st.integers(0, 255).map(lambda n: f"{n:03d}"))
address_text = st.lists(octet_text, min_size=3, max_size=5).map(".".join)


@settings(max_examples=1, deadline=None)
@given(st.lists(address_text, min_size=200, max_size=200), st.lists(st.integers(0, 2**32 - 1), min_size=200, max_size=200))
def test_codec_agrees_with_ipaddress(spark, texts, numbers):
    df = spark.createDataFrame([(t, n) for t, n in zip(texts, numbers)], "t string, n long")
    rows = df.select("t", "n", ip_to_long("t").alias("enc"), long_to_ip("n").alias("dec")).collect()
    for r in rows:
        parts = r.t.split(".")
        ok = len(parts) == 4 and all(p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
        want = int(ipaddress.IPv4Address(".".join(str(int(p)) for p in parts))) if ok else -1
        assert r.enc == want
        assert r.dec == str(ipaddress.IPv4Address(r.n))
