"""factloom: warehouse fact and dimension loads as Spark DataFrame plans.

Extract with Spark SQL, key rows with deterministic base-62 surrogate keys,
find new and changed records, and write them by full overwrite, incremental
append or type-1 merge.  See README.md for an overview.
"""

from factloom.functions.keys import key_digest, key_text, surrogate_key, with_surrogate_key
from factloom.operators.columns import drop_columns
from factloom.operators.merge import merge_result
from factloom.operators.records import new_records
from factloom.plans.loads import LoadResult, LoadSpec, full_load, incremental_load, merge_load, merge_table

__version__ = "0.1.0"

__all__ = [
    "LoadResult",
    "LoadSpec",
    "drop_columns",
    "full_load",
    "incremental_load",
    "key_digest",
    "key_text",
    "merge_load",
    "merge_result",
    "merge_table",
    "new_records",
    "surrogate_key",
    "with_surrogate_key",
]
