"""Surrogate keys derived from natural keys.

A surrogate key is computed in three column steps, all in one projection:

1. key text: the natural-key values cast to text and joined with
   ``KEY_SEPARATOR``; NULL values are skipped, so the text is never NULL;
2. key digest: SHA-256 of the key text's UTF-8 bytes (Spark's ``sha2``);
3. base 62: the digest read as one unsigned 256-bit integer, written in base 62
   without padding, and cut to the leftmost ``length`` characters.

Steps 1 and 2 are built-in JVM expressions.  Step 3 is the only Python code: an
Arrow UDF that encodes a whole batch of digests with NumPy.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factloom.functions import base62 as _base62
from factloom.identifiers import col, quote

# Separator placed between natural-key values in the key text.  It is not
# escaped, so values containing it can collide; existing keys depend on it.
KEY_SEPARATOR = "!!@#%*"
DEFAULT_KEY_LENGTH = 16

# Ship the encoder by value so executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(_base62)


def key_text(*columns: str | Column) -> Column:
    """Natural-key text: the non-NULL values joined with ``KEY_SEPARATOR``, in order."""
    if not columns:
        raise ValueError("a natural key needs at least one column")
    return F.concat_ws(KEY_SEPARATOR, *[col(c) if isinstance(c, str) else c for c in columns])


def key_digest(*columns: str | Column) -> Column:
    """SHA-256 of the key text as 64 lower-case hexadecimal digits."""
    return F.sha2(key_text(*columns), 256)


@functools.lru_cache(maxsize=None)
def _base62_udf(length: int | None):
    def encode(digests: pa.Array) -> pa.Array:
        return _base62.encode_digests(digests, length)

    return F.arrow_udf(encode, T.StringType())


def _check_length(length: int | None) -> None:
    if length is not None and (isinstance(length, bool) or not isinstance(length, int) or length < 1):
        raise ValueError("the key length must be a positive integer or None")


def base62(digest_hex: str | Column, length: int | None = None) -> Column:
    """Base-62 text of a hexadecimal SHA-256 digest, cut to ``length`` characters (None keeps all)."""
    _check_length(length)
    digest = col(digest_hex) if isinstance(digest_hex, str) else digest_hex
    return _base62_udf(length)(F.unhex(digest))


def surrogate_key(*columns: str | Column, length: int | None = DEFAULT_KEY_LENGTH) -> Column:
    """Surrogate key column of the given natural-key columns."""
    return base62(key_digest(*columns), length)


def check_key_columns(df: DataFrame, natural_key: Sequence[str]) -> None:
    """Reject empty keys, unknown columns and types whose text form is undefined."""
    if not natural_key:
        raise ValueError("a natural key needs at least one column")
    fields = {f.name.lower(): f for f in df.schema.fields}
    for name in natural_key:
        field = fields.get(name.lower())
        if field is None:
            raise ValueError(f"natural-key column {name!r} is not in the DataFrame")
        if isinstance(field.dataType, (T.StructType, T.MapType)):
            raise ValueError(f"natural-key column {name!r} has type {field.dataType.simpleString()}, which has no key text")


def with_last_column(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Set ``name`` to ``column`` and make it the last column, keeping the others in order."""
    others = [quote(c) for c in df.columns if c.lower() != name.lower()]
    return df.select(*[F.col(c) for c in others], column.alias(name))


def with_surrogate_key(
    df: DataFrame,
    natural_key: Sequence[str],
    name: str,
    length: int | None = DEFAULT_KEY_LENGTH,
) -> DataFrame:
    """Add (or replace) the surrogate key column ``name`` as the last column.

    The row count is unchanged and no helper column is added, so input columns
    with any name survive.
    """
    check_key_columns(df, natural_key)
    _check_length(length)
    return with_last_column(df, name, surrogate_key(*natural_key, length=length))
