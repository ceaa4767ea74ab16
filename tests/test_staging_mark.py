"""Rows without a readable time must not reset the staging table's mark."""

from stationflow import schemas
from stationflow.plans import staging


def test_second_load_adds_nothing(spark, tmp_path):
    stamps = ["2024-03-01 10:00:00", "2024-03-02 10:00:00", None]
    columns = [f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in schemas.STAGED if f.name != "timestamp"]
    rows = spark.createDataFrame([(s,) for s in stamps], "t string").selectExpr("cast(t as timestamp) as timestamp", *columns).select(*schemas.STAGED_COLUMNS)
    folder = str(tmp_path / "staging")
    assert staging.load_incremental(spark, rows, folder).count() == 3
    (tmp_path / "staging" / "event_date=2024-03-09").mkdir()
    assert staging.load_incremental(spark, rows, folder).count() == 0
