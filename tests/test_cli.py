"""The command-line runner."""

import os
import subprocess
import sys

import pyarrow.parquet as pq

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = {**os.environ, "PYTHONPATH": REPO}
    return subprocess.run(
        [sys.executable, "-m", "enrollkit", *args],
        cwd=REPO, env=env, capture_output=True, text=True, timeout=600,
    )


def test_writes_a_job_result(small_dir, tmp_path):
    target = tmp_path / "row_count"
    out = _run("row_count", small_dir, "--out", str(target), "--master", "local[2]")
    assert out.returncode == 0, out.stderr[-2000:]
    table = pq.read_table(str(target))
    expected = pq.read_metadata(f"{small_dir}/enrollment_raw.parquet").num_rows
    assert table.column("enrollments").to_pylist() == [expected]
