"""The command line lists the queries and writes a query's result."""

from __future__ import annotations

from geotide.cli import QUERIES, main


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == sorted(QUERIES)
    assert "closed_quarter_counts" in names and "deployed_position_job" in names


def test_run_writes_parquet(spark, tiny, tmp_path):
    out = str(tmp_path / "result")
    assert main(["run", "closed_quarter_counts", tiny, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["window_start_ms", "count"]
    assert written.count() > 0
