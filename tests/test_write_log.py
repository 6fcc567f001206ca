"""Tests that applying a write log in bulk matches applying each write sequentially."""

import pytest

from rosterflow.operators.writes import build_record_history
from rosterflow.plans.store import apply_writes
from rosterflow.sources.keyed_table import KeyedTable
from tests.awkward_tables import generate_edge_case_tables
from tests.support import to_multiset, customer, table


def apply_writes_sequentially(records, writes):
    """Apply deduplicated writes in timestamp order and return the final records and their version history."""
    current = {record_id: tuple(values) for record_id, *values in records}
    versions = {
        record_id: [[*values, None, None]] for record_id, values in current.items()
    }
    for _, record_id, written_at, operation, *values in sorted(
        set(writes), key=lambda write: (write[2], write[0])
    ):
        before = current.get(record_id)
        updated = tuple(
            old if new is None else new
            for old, new in zip(before or customer(), values)
        )
        after = current[record_id] = {
            "put": tuple(values),
            "update": updated,
            "delete": None,
        }.get(operation, before)
        if after != before and before is not None:
            versions[record_id][-1][-1] = written_at
        if after != before and after is not None:
            versions.setdefault(record_id, []).append([*after, written_at, None])
    final_records = [
        (record_id, *values)
        for record_id, values in current.items()
        if values is not None
    ]
    return final_records, [
        (record_id, version_no, *row)
        for record_id, rows in versions.items()
        for version_no, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_final_table_and_history_match_sequential_writes(spark, tmp_path, seed):
    rows_by_table = generate_edge_case_tables(seed)
    records_df, writes_df = (
        table(spark, name, rows_by_table[name])
        for name in ("stored_customers", "store_writes")
    )
    expected_records, expected_history = apply_writes_sequentially(
        rows_by_table["stored_customers"], rows_by_table["store_writes"]
    )

    KeyedTable(spark, str(tmp_path)).replace(records_df)
    assert to_multiset(apply_writes(writes_df, str(tmp_path))) == to_multiset(
        expected_records
    )
    assert to_multiset(build_record_history(records_df, writes_df)) == to_multiset(
        expected_history
    )
