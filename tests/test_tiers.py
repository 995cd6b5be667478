"""Rows that move from a keyed table to its archive stay readable exactly once."""

import pytest

from hostwatch.plans import tables
from hostwatch.sinks import tiers
from hostwatch.sinks.keyed import KeyedTable, string_schema

COLUMNS = ["key", "hostname", "time", "v"]
OLD, NEW = "2026/03/31 23:59:59", "2026/04/01 00:00:00"


@pytest.fixture()
def tiered(spark, tmp_folder):
    base = [("a", "h", OLD, "0"), ("b", "", OLD, None), ("c", None, OLD, ""), ("d", "h", NEW, "0"), ("e", "h", None, "0"), ("f", "h", "2026/02/30 00:00:00", "0")]
    table = KeyedTable(spark, f"{tmp_folder}/table", string_schema(COLUMNS), base=spark.createDataFrame(base, string_schema(COLUMNS)))
    return tiers.TieredTable(table, f"{tmp_folder}/archive"), base


def _read(tiered):
    return sorted(tuple(r) for r in tiered.current().select(*COLUMNS, "tier").collect())


def _update(spark, *rows):
    return spark.createDataFrame(rows, "key string, hostname string, time string, v string, n long")


def test_only_old_rows_move_and_none_is_lost(tiered):
    tiered, base = tiered
    assert _read(tiered) == [(*r, "table") for r in base]
    assert tiered.move_before(NEW) == 3
    moved = [(*r, "archive" if r[0] in "abc" else "table") for r in base]
    assert _read(tiered) == moved
    assert {r["key"] for r in tiered.table.current().collect()} == {"d", "e", "f"}
    assert tiered.move_before(NEW) == 0 and _read(tiered) == moved
    tiered.table.compact()
    assert _read(tiered) == moved


def test_late_samples_replace_archived_rows(spark, tiered):
    tiered, _ = tiered
    tiered.table.upsert(_update(spark, ("a", "h", OLD, "5", 5)), 0, order_by=["n"])
    tiered.move_before(NEW)
    # One arrived before the archived row and loses, the other is newer.
    tiered.table.upsert(_update(spark, ("a", "h", OLD, "4", 4), ("b", "", OLD, "6", 6)), 1, order_by=["n"])
    assert _read(tiered)[:2] == [("a", "h", OLD, "5", "archive"), ("b", "", OLD, "6", "table")]
    tiered.move_before(NEW)
    assert _read(tiered)[:2] == [("a", "h", OLD, "5", "archive"), ("b", "", OLD, "6", "archive")]


def test_an_interrupted_move_can_be_repeated(tiered, monkeypatch):
    tiered, base = tiered

    def crash(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(tiered.table, "replace", crash)
        with pytest.raises(RuntimeError):
            tiered.move_before(NEW)
    assert [r[:-1] for r in _read(tiered)] == base
    tiered.move_before(NEW)
    assert _read(tiered) == [(*r, "archive" if r[0] in "abc" else "table") for r in base]


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_tiers_hold_the_rows_of_the_keyed_table(spark, data_dir, tmp_folder, size):
    found = tables.metrics_table_tiering(spark, f"{data_dir}/{size}", f"{tmp_folder}/table", f"{tmp_folder}/archive")
    rows = sorted(map(str, found.collect()))
    whole = tables.metrics_keyed_upsert(spark, f"{data_dir}/{size}")
    assert found.drop("tier").exceptAll(whole).count() == 0 and whole.exceptAll(found.drop("tier")).count() == 0
    assert {r["tier"] for r in found.select("tier").distinct().collect()} == {"archive", "table"}
    again = tables.metrics_table_tiering(spark, f"{data_dir}/{size}", f"{tmp_folder}/table", f"{tmp_folder}/archive")
    assert sorted(map(str, again.collect())) == rows
