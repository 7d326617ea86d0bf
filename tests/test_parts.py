"""Tables written with a folder per value of a column."""

from __future__ import annotations

from riskframe.session import write_parts


def test_parts_are_written_without_sorting_and_replaced(spark, tmp_path):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    rows = spark.range(0, 3000, 1, 1).selectExpr("id", "IF(id = 7, NULL, CONCAT('p', id % 3)) AS part")
    for _ in range(2):
        write_parts(rows, "part", str(tmp_path / "t"))
    assert sorted(spark.read.parquet(str(tmp_path / "t")).collect()) == sorted(rows.collect(), key=lambda r: r["id"])
    assert spark.conf.get(name) == before
