"""Tests for erasing deleted customers' data. All email addresses and request bodies are synthetic."""

from datetime import datetime

import pytest

from rosterflow.plans import erasure
from rosterflow.sources.parquet import read_snapshot
from tests.support import to_multiset, customer, table

EARLY = datetime(2025, 3, 1)
LATE = datetime(2025, 3, 2)
BLANKED_BODIES = ['{"email":" GONE@b.test"}', '{"email":"x","email":"old@b.test"}']
KEPT_BODIES = [
    '{"email":"shared@b.test"}',
    '{"email":"gone@b.test"} and more',
    '{"a":{"email":"gone@b.test"}}',
    None,
]
ROWS = {
    "store_writes": [
        (1, "back", EARLY, "delete", *customer()),
        (2, "back", EARLY, "update", *customer(email="shared@b.test")),
        (3, "gone", LATE, "delete", *customer()),
        (4, "gone", EARLY, "put", *customer(email="Shared@b.test")),
        (5, "gone", LATE, "PUT", *customer()),
    ],
    "stored_customers": [
        ("back", *customer()),
        ("gone", *customer(email="gone@b.test")),
    ],
    "warehouse_customers": [("gone", *customer(email="old@b.test "), EARLY)] * 2,
    "api_requests": [
        (n, 1, EARLY, None, None, body)
        for n, body in enumerate(BLANKED_BODIES + KEPT_BODIES)
    ],
    "delivery_outcomes": [
        (1, 1, "failed", "{'email': 'gone@b.test', 'city': None}", "500"),
        (2, 1, "failed", '{"email":"gone@b.test","age":1}', "500"),
    ],
}


@pytest.fixture
def tables(spark):
    return {name: table(spark, name, rows) for name, rows in ROWS.items()}


def test_erases_only_deleted_customer_before_writing_receipt(
    spark, tables, tmp_path, monkeypatch
):
    original_write = erasure.write_snapshot
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="still hold"
    ):
        unredacted_tables = {f"{tmp_path}/api_requests": tables["api_requests"]}
        patch.setattr(
            erasure,
            "write_snapshot",
            lambda df, folder: original_write(
                unredacted_tables.get(folder, df), folder
            ),
        )
        erasure.erase_deleted(tables, str(tmp_path))
    assert not (tmp_path / "receipts").exists()

    assert to_multiset(erasure.erase_deleted(tables, str(tmp_path))) == to_multiset(
        [("gone", LATE, 6, 2, 1)]
    )
    expected = {
        name: [row for row in ROWS[name] if "back" in row]
        for name in erasure.TABLES_WITH_IDS
    }
    expected["api_requests"] = [
        (*metadata, body if body in KEPT_BODIES else None)
        for *metadata, body in ROWS["api_requests"]
    ]
    expected["delivery_outcomes"] = [
        (1, 1, "failed", None, "500"),
        ROWS["delivery_outcomes"][1],
    ]
    for name, rows in expected.items():
        assert to_multiset(read_snapshot(spark, f"{tmp_path}/{name}")) == to_multiset(
            rows
        )


def test_writing_receipts_does_not_rescan_retained_customers(
    spark, tables, tmp_path, monkeypatch
):
    emails = [f"stays{n}@b.test" for n in range(100)]
    retained_rows = {
        "stored_customers": [
            (f"stays{n}", *customer(email=email)) for n, email in enumerate(emails)
        ],
        "api_requests": [
            (n, 1, EARLY, None, None, f'{{"email":"{email}"}}')
            for n, email in enumerate(emails, 100)
        ],
    }
    tables |= {
        name: table(spark, name, ROWS[name] + rows)
        for name, rows in retained_rows.items()
    }
    original_write = erasure.write_snapshot
    input_row_counts = []

    def write_and_count(df, folder):
        if folder.endswith("/receipts"):
            input_row_counts.append(spark.read.parquet(*df.inputFiles()).count())
        return original_write(df, folder)

    monkeypatch.setattr(erasure, "write_snapshot", write_and_count)
    assert to_multiset(erasure.erase_deleted(tables, str(tmp_path))) == to_multiset(
        [("gone", LATE, 6, 2, 1)]
    )
    assert 0 < sum(input_row_counts) < len(emails)


@pytest.mark.usefixtures("as_at_scale")
def test_receipts_count_duplicates_and_skip_deletes_with_null_id_or_timestamp(
    spark, tmp_path
):
    edge_case_rows = {
        "store_writes": [
            (6, None, LATE, "delete", *customer()),
            (7, "undated", None, "delete", *customer()),
        ],
        "stored_customers": [
            (None, *customer(email="old@b.test")),
            ("undated", *customer(email="undated@b.test")),
        ],
        "api_requests": [
            (8, 1, EARLY, None, None, '{"email":"undated@b.test"}'),
            (9, 1, EARLY, None, None, ""),
        ],
    }
    tables = {
        name: table(spark, name, (rows + edge_case_rows.get(name, [])) * 5)
        for name, rows in ROWS.items()
    }

    assert to_multiset(erasure.erase_deleted(tables, str(tmp_path))) == to_multiset(
        [("gone", LATE, 30, 5, 5)]
    )
    assert to_multiset(
        read_snapshot(spark, f"{tmp_path}/stored_customers")
    ) == to_multiset([("back", *customer())] * 5)
    expected_bodies = [
        None,
        BLANKED_BODIES[1],
        *KEPT_BODIES,
        '{"email":"undated@b.test"}',
        "",
    ]
    assert to_multiset(
        read_snapshot(spark, f"{tmp_path}/api_requests").select("body")
    ) == to_multiset(zip(expected_bodies * 5))
