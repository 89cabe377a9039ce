"""Typed scans: any file format reads back with the declared schema; projections reach the scan."""

from tidewatch.sources.tables import scan_documents, scan_table


def test_json_round_trip_keeps_the_declared_schema(spark, small_tables, tmp_path):
    micros = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    original = scan_table(spark, small_tables, "drift_scores")
    original.write.options(**micros).json(str(tmp_path / "drift_scores"))
    back = scan_table(spark, str(tmp_path), "drift_scores", fmt="json", options=micros)
    assert back.schema == original.schema
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_projection_reaches_the_scan(spark, small_tables):
    df = scan_table(spark, small_tables, "articles", ["doc_id", "language"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<doc_id:bigint,language:string>" in plan


def test_bad_times_become_null_not_errors(spark, small_tables):
    docs = scan_documents(spark, small_tables)
    rows = docs.select("ts", "date").collect()
    assert all((r.ts is None) == (r.date is None) for r in rows)
    assert any(r.ts is None for r in rows) and any(r.ts is not None for r in rows)
