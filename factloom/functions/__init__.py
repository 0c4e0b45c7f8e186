"""Column functions: natural-key text, digest and base-62 surrogate keys."""

from factloom.functions.base62 import BASE62_ALPHABET, encode_digests
from factloom.functions.keys import (
    DEFAULT_KEY_LENGTH,
    KEY_SEPARATOR,
    base62,
    check_key_columns,
    key_digest,
    key_text,
    surrogate_key,
    with_last_column,
    with_surrogate_key,
)

__all__ = [
    "BASE62_ALPHABET",
    "DEFAULT_KEY_LENGTH",
    "KEY_SEPARATOR",
    "base62",
    "check_key_columns",
    "encode_digests",
    "key_digest",
    "key_text",
    "surrogate_key",
    "with_last_column",
    "with_surrogate_key",
]
