"""Migrating tables to another format."""

from __future__ import annotations

import pytest

from orchard.jobs import migration
from orchard.operators.quality import GateFailed
from tests.oracle import assert_same, duck


def test_matches_sql_and_keeps_the_current_database(spark, sf_small, odd_root):
    current = spark.catalog.currentDatabase()
    for root in (sf_small, odd_root):
        assert_same(migration.table_migration(spark, root), duck(root), migration.TABLE_MIGRATION_SQL)
    assert spark.catalog.currentDatabase() == current
    assert spark.table("migrated.zones").count() == duck(odd_root).sql("SELECT count(*) FROM zones").fetchall()[0][0]


def test_report_counts_rows_one_to_one(spark):
    old = spark.createDataFrame([("a", None), ("a", None), ("a", None), ("b", float("nan"))], "t string, x double")
    new = spark.createDataFrame([("a", None), ("b", float("nan")), ("B", 1.0)], "t string, x double")
    report = lambda a, b: tuple(migration.copy_report(a, b, "n").first())
    assert report(old, new) == ("n", 4, 3, 2, 1, True)
    assert report(old, old) == ("n", 4, 4, 0, 0, True)
    assert report(old, new.withColumnRenamed("x", "y"))[-1] is False
    assert report(old.limit(0), old.limit(0)) == ("n", 0, 0, 0, 0, True)


def test_wrong_copy_fails_and_registers_nothing(spark, scratch_dir, monkeypatch):
    spark.range(5).write.parquet(f"{scratch_dir}/old")
    write = migration.write_table_path
    monkeypatch.setattr(migration, "write_table_path", lambda df, path, fmt: write(df.filter("id > 0"), path, fmt))
    with pytest.raises(GateFailed):
        migration.migrate_tables(spark, {"numbers": (f"{scratch_dir}/old", "parquet")}, f"{scratch_dir}/new", "orc", "half_migrated")
    assert not spark.catalog.databaseExists("half_migrated")


def test_overlapping_target_is_refused(spark, scratch_dir):
    with pytest.raises(ValueError):
        migration.migrate_tables(spark, {"t": (f"{scratch_dir}/a/t", "parquet")}, f"file:{scratch_dir}//a", "orc", "d")
