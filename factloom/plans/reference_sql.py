"""Builders for DuckDB reference queries that state what a load returns.

The surrogate key needs 256-bit arithmetic, which SQL engines lack; the
builder writes it as a recursive long division by 62 over three pieces of the
digest (96, 96 and 64 bits), each held in a 128-bit integer.  These queries are
used only to check the Spark jobs on sample data.
"""

from __future__ import annotations

from collections.abc import Sequence

from factloom.functions.base62 import BASE62_ALPHABET
from factloom.functions.keys import KEY_SEPARATOR


def key_text_sql(keys: Sequence[str]) -> str:
    return f"concat_ws('{KEY_SEPARATOR}', {', '.join(keys)})"


def with_surrogate_key_sql(relation: str, keys: Sequence[str], name: str, length: int | None = 16) -> str:
    """A DuckDB query: every row of ``relation`` (a SELECT) plus the surrogate key ``name`` last."""
    cut = "s" if length is None else f"s[1:{length}]"
    return f"""
WITH RECURSIVE __rows AS (
  SELECT __r.*, {key_text_sql(keys)} AS __key_text FROM ({relation}) AS __r
), __texts AS (
  SELECT DISTINCT __key_text, sha256(__key_text) AS x FROM __rows
), __digits(__key_text, a, b, c, s) AS (
  SELECT __key_text,
         ('0x' || x[1:16])::UBIGINT::HUGEINT * 4294967296 + ('0x' || x[17:24])::UBIGINT,
         ('0x' || x[25:40])::UBIGINT::HUGEINT * 4294967296 + ('0x' || x[41:48])::UBIGINT,
         ('0x' || x[49:64])::UBIGINT::HUGEINT, ''
  FROM __texts
  UNION ALL
  SELECT __key_text, a // 62, b1 // 62, c1 // 62,
         substr('{BASE62_ALPHABET}', (c1 % 62)::INT + 1, 1) || s
  FROM (SELECT *, (a % 62) * (1::HUGEINT << 96) + b AS b1, (b1 % 62) * (1::HUGEINT << 64) + c AS c1
        FROM __digits WHERE a + b + c > 0)
), __keys AS (
  SELECT __key_text, {cut} AS __sk FROM __digits WHERE a + b + c = 0
)
SELECT __rows.* EXCLUDE (__key_text), __keys.__sk AS {name}
FROM __rows JOIN __keys USING (__key_text)
"""
