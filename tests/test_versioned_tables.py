"""Change sets written to versioned tables."""

from __future__ import annotations

from tests.helpers import rows_of
from unitledger.jobs import documents


def test_versioned_serials_equal_the_next_snapshot(spark, data_dir, tmp_path):
    source = str(data_dir / "odd")
    expected = documents.apply_changes(spark, source)
    assert rows_of(documents.versioned_serials(spark, source, f"{tmp_path}/serials").select(expected.columns)) == rows_of(expected)
