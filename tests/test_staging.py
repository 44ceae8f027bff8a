"""The CSV staging table: reset and upsert on city code."""

import pytest

from leadlake.operators.staging import staging_table_name, staging_table_reset, staging_upsert


def test_reset_is_idempotent_and_empty(spark, tmp_path):
    name = staging_table_reset(spark, "CC", str(tmp_path / "a"))
    assert name == "temp_duplicate_removal_csv_CC"
    assert spark.table(name).count() == 0
    staging_table_reset(spark, "CC", str(tmp_path / "b"))
    assert spark.table(name).columns == ["citycode", "mphone", "ptnname"]
    assert spark.table(name).count() == 0


def test_upsert_keeps_one_row_per_city_code(spark, tmp_path):
    root = str(tmp_path)
    name = staging_table_reset(spark, "CC", root)
    lines = spark.createDataFrame(
        [("010", "100", "p1", 1), ("010", "101", "p2", 2), ("021", "100", "p3", 3), (None, "1", "x", 4)],
        "citycode string, mphone string, ptnname string, line_no long",
    )
    out = staging_upsert(spark, name, lines, ["line_no"], root)
    assert sorted(tuple(r) for r in out.collect()) == [("010", "101", "p2"), ("021", "100", "p3")]
    more = spark.createDataFrame([("010", "102", "p4", 1), ("20", "1", "p5", 1)], "citycode string, mphone string, ptnname string, line_no long")
    out = staging_upsert(spark, name, more, ["line_no"], root)
    assert sorted(tuple(r) for r in out.collect()) == [("010", "102", "p4"), ("021", "100", "p3"), ("20", "1", "p5")]


def test_purpose_must_be_an_identifier():
    with pytest.raises(ValueError):
        staging_table_name("CC; DROP TABLE x")
