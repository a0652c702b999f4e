"""Masking by type and role, and the split of validated rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from vodlens.operators import governance
from vodlens.sources.store import TableStore

MASK = "***MASKED***"


@pytest.fixture(scope="module")
def people(spark):
    # made-up people for the test
    rows = [
        ("p1", "ann", 31, Decimal("12.50"), True, dt.date(2024, 5, 1),
         dt.datetime(2024, 5, 1, 8, 0, tzinfo=dt.timezone.utc), ["Drama"], "UK"),
        ("p2", None, None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(
        rows, "id string, name string, age int, balance decimal(10,2), active boolean, "
              "joined date, seen timestamp, likes array<string>, country string")


def test_each_type_is_masked_and_nulls_stay(people):
    fields = ["name", "age", "balance", "active", "joined", "seen", "likes", "missing"]
    out = governance.mask_columns(people, fields)
    assert out.columns == people.columns
    kinds = dict(out.dtypes)
    assert kinds["joined"] == "string" and kinds["seen"] == "string" and kinds["age"] == "int"
    rows = {r["id"]: r for r in out.collect()}
    a = rows["p1"]
    assert (a["name"], a["age"], a["balance"], a["active"]) == (MASK, 0, Decimal("0.00"), False)
    assert (a["joined"], a["seen"], a["likes"], a["country"]) == (MASK, MASK, ["Drama"], "UK")
    assert all(rows["p2"][c] is None for c in fields if c != "missing")


def test_roles(people):
    fields = ["name"]
    assert governance.role_view(people, "admin", fields).collect() == people.collect()
    assert governance.role_view(people, "viewer", fields, apply_masking=False).collect() == people.collect()
    for role in ("analyst", "viewer"):
        assert governance.role_view(people, role, fields).where("id = 'p1'").first()["name"] == MASK
    with pytest.raises(ValueError):
        governance.role_view(people, "Admin", fields)


def test_validated_rows_are_stored_apart(spark, people):
    checked = governance.with_errors(people, ["id", "name", "age"])
    store = TableStore(spark, tempfile.mkdtemp(prefix="split-"), new=True)
    governance.store_split(checked, store, "people")
    clean = governance.clean_rows(store, "people").collect()
    rejected = governance.rejected_rows(store, "people").collect()
    assert [r["id"] for r in clean] == ["p1"] and clean[0]["errors"] == []
    assert [r["id"] for r in rejected] == ["p2"] and rejected[0]["errors"] == ["name", "age"]
    assert "valid=false" in rejected_rows_files(store)


def rejected_rows_files(store):
    return " ".join(governance.rejected_rows(store, "people").inputFiles())
