import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa
from pyspark.sql import functions as F

from factloom.functions.base62 import BASE62_ALPHABET, encode_digests
from factloom.functions.keys import KEY_SEPARATOR, key_text, surrogate_key, with_surrogate_key

GOLDEN = [
    ("1", "A", "xYYJF2eobG3bkmmP", 43),
    ("A", "1", "b453sD1op4h42mGP", 43),
    ("a", None, "M2wFVNEmDX1opXFX", 43),
    (None, "a", "M2wFVNEmDX1opXFX", 43),
    ("a", "", "1zNcy0otROCxOT4P", 43),
    (None, None, "RZwTDmWjELXeEmME", 43),
    ("a!!@#%*b", "c", "tCDrMJ987IdLheOP", 43),
    ("a", "b!!@#%*c", "tCDrMJ987IdLheOP", 43),
    ("São Paulo", "1", "Hc8P6xTJIHBkujCx", 43),
    ("51", None, "JFLVhx4PpVWJI4JX", 42),
]


def decoded(text: str) -> int:
    """The integer a base-62 text stands for."""
    return sum(BASE62_ALPHABET.index(letter) * 62**place for place, letter in enumerate(reversed(text)))


def test_golden_keys(spark):
    df = spark.createDataFrame([(a, b) for a, b, _, _ in GOLDEN], "k1 string, k2 string")
    rows = df.select(
        surrogate_key("k1", "k2").alias("sk"), surrogate_key("k1", "k2", length=None).alias("full")
    ).collect()
    assert [r.sk for r in rows] == [g[2] for g in GOLDEN]
    assert [len(r.full) for r in rows] == [g[3] for g in GOLDEN]


def test_lengths_and_full_width(spark):
    df = spark.createDataFrame([("1", "A")], "k1 string, k2 string")
    row = df.select(surrogate_key("k1", "k2", length=8).alias("s8"), surrogate_key("k1", "k2", length=50).alias("s50")).first()
    assert row.s8 == "xYYJF2eo"
    assert row.s50 == "xYYJF2eobG3bkmmP6HXPAZZLTZgrs88OQkkbuGgo77G"


def test_encoder_edge_values():
    digests = [b"\0" * 32, bytes.fromhex("00" * 31 + "3d"), bytes.fromhex("00" * 31 + "3e"), b"\xff" * 32]
    out = encode_digests(pa.array(digests, pa.binary())).to_pylist()
    assert out == ["", "Z", "10", "YHJSKWDa6oz1al1yMhwzwM8llg7hJNUca2J5RoW8xP1"]
    assert BASE62_ALPHABET[:11] == "0123456789a" and BASE62_ALPHABET[36] == "A"


def test_encoder_nulls():
    out = encode_digests(pa.array([None, hashlib.sha256(b"").digest()], pa.binary()), 16).to_pylist()
    assert out == [None, "RZwTDmWjELXeEmME"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.binary(min_size=32, max_size=32), min_size=1, max_size=50), st.one_of(st.none(), st.integers(1, 50)))
def test_encoder_equals_big_integer_arithmetic(digests, length):
    full = encode_digests(pa.array(digests, pa.binary())).to_pylist()
    assert [decoded(text) for text in full] == [int.from_bytes(d, "big") for d in digests]
    assert not any(text.startswith("0") for text in full)
    assert encode_digests(pa.array(digests, pa.binary()), length).to_pylist() == [text[:length] for text in full]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=8)), st.one_of(st.none(), st.integers(-5, 10**12))), min_size=1, max_size=30))
def test_keys_match_python_reference(spark, rows):
    df = spark.createDataFrame(rows, "a string, b bigint")
    got = [r.sk for r in df.select(surrogate_key("a", "b").alias("sk")).collect()]
    texts = [KEY_SEPARATOR.join(str(v) for v in r if v is not None) for r in rows]
    digests = [hashlib.sha256(t.encode("utf-8")).digest() for t in texts]
    assert got == encode_digests(pa.array(digests, pa.binary()), 16).to_pylist()


def test_key_text_never_null_and_typed(spark):
    df = spark.createDataFrame([(None, None, None), (1, 2.5, True)], "i int, d double, b boolean")
    assert [r.t for r in df.select(key_text("i", "d", "b").alias("t")).collect()] == ["", f"1{KEY_SEPARATOR}2.5{KEY_SEPARATOR}true"]


def test_shorter_key_is_prefix_and_partitioning_does_not_matter(spark, data_dir):
    orders = spark.read.parquet(f"{data_dir}/sf0.001/orders.parquet")
    a = orders.repartition(7).select("o_orderkey", surrogate_key("o_orderkey", "o_custkey", length=8).alias("s8"))
    b = orders.coalesce(1).select("o_orderkey", surrogate_key("o_orderkey", "o_custkey").alias("s16"))
    joined = a.join(b, "o_orderkey")
    assert joined.count() == orders.count()
    assert joined.where(~F.col("s16").startswith(F.col("s8"))).count() == 0


def test_with_surrogate_key_keeps_odd_column_names(spark):
    df = spark.createDataFrame([("x", "h", "n", "s", "d")], "k string, hashed_key string, natural_key_str string, `a b` string, `a.b` string")
    out = with_surrogate_key(df, ["k"], "sk")
    assert out.columns == ["k", "hashed_key", "natural_key_str", "a b", "a.b", "sk"]
    row = out.first()
    assert (row["hashed_key"], row["natural_key_str"], row["a b"], row["a.b"]) == ("h", "n", "s", "d")


def test_with_surrogate_key_replaces_and_moves_last(spark):
    df = spark.createDataFrame([("old", "1", "A")], "sk string, k1 string, k2 string")
    out = with_surrogate_key(df, ["k1", "k2"], "sk")
    assert out.columns == ["k1", "k2", "sk"] and out.first().sk == "xYYJF2eobG3bkmmP"


@pytest.mark.parametrize("length", [0, -1, True, 2.5])
def test_bad_lengths_rejected(spark, length):
    df = spark.createDataFrame([("a",)], "k string")
    with pytest.raises(ValueError):
        with_surrogate_key(df, ["k"], "sk", length)


def test_empty_key_and_unkeyable_types_rejected(spark):
    df = spark.createDataFrame([((1, "x"), {"a": 1})], "s struct<i:int,t:string>, m map<string,int>")
    with pytest.raises(ValueError):
        with_surrogate_key(df, [], "sk")
    with pytest.raises(ValueError):
        with_surrogate_key(df, ["s"], "sk")
    with pytest.raises(ValueError):
        with_surrogate_key(df, ["m"], "sk")
    with pytest.raises(ValueError):
        with_surrogate_key(df, ["missing"], "sk")


def test_array_key_flattens_skipping_null_elements(spark):
    df = spark.createDataFrame([(["a", None, "b"],)], "tags array<string>")
    assert df.select(key_text("tags").alias("t")).first().t == f"a{KEY_SEPARATOR}b"
