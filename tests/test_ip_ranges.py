"""IP range jobs, checked against DuckDB SQL and edge cases."""

from __future__ import annotations

import pytest

from skewlog.functions.ipv4 import ip_to_long, long_to_ip


ADDRESSES = [
    ("192.168.1.2", 3232235778), ("0.0.0.0", 0), ("255.255.255.255", 4294967295), ("010.0.0.1", 167772161),
    ("1.2.3", -1), ("", -1), (" 1.2.3.4", -1), ("1.1.1.256", -1), ("999.0.0.1", -1), ("1.2.3.4\n", -1), (None, None),
]


def test_encode_edge_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in ADDRESSES], "t string")
    got = [r[0] for r in df.select(ip_to_long("t")).collect()]
    assert got == [n for _, n in ADDRESSES]


def test_decode_low_bits(spark):
    df = spark.createDataFrame([(-1,), (0,), (3232235778,), (4294967296 + 5,), (None,)], "n long")
    got = [r[0] for r in df.select(long_to_ip("n")).collect()]
    assert got == ["255.255.255.255", "0.0.0.0", "192.168.1.2", "0.0.0.5", None]


RANGES = [
    ("192.0.2.7", (3221225991, 3221225991, 1)),
    ("192.0.2.7/32", (3221225991, 3221225991, 1)),
    ("192.0.2.0/24", (3221225984, 3221226239, 256)),
    ("192.0.2.77/24", (3221226061, 3221226239, 179)),
    ("192.0.2.0-192.0.2.255", (3221225984, 3221226239, 256)),
    ("0.0.0.0/0", (0, 4294967295, 4294967296)),
    ("128.0.0.0/1", (2147483648, 4294967295, 2147483648)),
    ("192.0.2.0/33", (None, None, None)),
    ("192.0.2.9-192.0.2.1", (None, None, None)),
    ("junk", (None, None, None)),
    (None, (None, None, None)),
]
