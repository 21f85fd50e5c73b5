"""The shared-folder rule: use the session's checkpoint folder; only a local
session without one gets a fresh folder of its own."""

import os
import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parent.parent

PROBE = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from fleetscore.session import checkpoint_dir, run_dir
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
first = checkpoint_dir(spark)
print("FIRST", first)
print("SECOND", checkpoint_dir(spark))
print("RESULTS", run_dir(spark, "x"))
spark.stop()
"""


def run_probe(tmp_path, conf_lines):
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    (conf_dir / "spark-defaults.conf").write_text("\n".join(conf_lines) + "\n")
    env = {**os.environ, "SPARK_CONF_DIR": str(conf_dir)}
    out = subprocess.run(
        [sys.executable, "-c", PROBE, str(ROOT)], env=env, capture_output=True, text=True, timeout=300
    )
    assert out.returncode == 0, out.stderr[-2000:]
    return dict(line.split(" ", 1) for line in out.stdout.splitlines() if line.split(" ", 1)[0] in ("FIRST", "SECOND", "RESULTS"))


def test_configured_folder_is_used(tmp_path):
    shared = tmp_path / "shared"
    got = run_probe(tmp_path, [f"spark.checkpoint.dir {shared}"])
    assert got["FIRST"] == str(shared) == got["SECOND"]
    assert got["RESULTS"].startswith(f"{shared}/fleetscore/x-")


def test_local_session_without_a_folder_gets_its_own(tmp_path):
    got = run_probe(tmp_path, [])
    assert got["FIRST"] == got["SECOND"]
    assert "fleetscore-" in got["FIRST"]
