"""The command-line runner runs a job by name and writes its result."""

import os
import subprocess
import sys

import pyarrow.parquet as pq


def test_cli_writes_a_job_result(tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "flags")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-m", "tidewatch", "drift_flag_counts", tables, "--out", out,
                           "--master", "local[2]", "--checkpoint-dir", str(tmp_path / "ck")],
                          cwd=root, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(out)
    assert table.column_names == ["topic_id_1", "drift_label", "n"]
    assert sum(table.column("n").to_pylist()) == pq.read_table(os.path.join(tables, "drift_scores.parquet")).num_rows
