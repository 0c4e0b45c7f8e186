"""DataFrame operators of the loads: column edits, new-record filter, merge, audits."""

from factloom.operators.columns import drop_columns, with_last_column
from factloom.operators.merge import (
    CHANGE_CATEGORIES,
    MergeCardinalityError,
    MergeError,
    align_source,
    cardinality_violations,
    change_test,
    changed_pairs,
    check_merge_cardinality,
    merge_change_counts,
    merge_insert,
    merge_match,
    merge_result,
    merge_update,
    tracked_columns,
)
from factloom.operators.records import key_complete, key_incomplete, new_records, null_key_rows, target_keys

__all__ = [
    "CHANGE_CATEGORIES",
    "MergeCardinalityError",
    "MergeError",
    "align_source",
    "cardinality_violations",
    "change_test",
    "changed_pairs",
    "check_merge_cardinality",
    "drop_columns",
    "key_complete",
    "key_incomplete",
    "merge_change_counts",
    "merge_insert",
    "merge_match",
    "merge_result",
    "merge_update",
    "new_records",
    "null_key_rows",
    "target_keys",
    "tracked_columns",
    "with_last_column",
]
