"""Work folders: taken from spark.checkpoint.dir, or made for a local session without it."""

import os
import subprocess
import sys
import tempfile

from linesmith import config

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from linesmith import config
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.sparkContext.getCheckpointDir() is None
root = config.work_root(spark)
assert spark.sparkContext.getCheckpointDir() is not None
print("ROOT", root)
"""


def test_work_root_follows_the_session(spark):
    root = config.work_root(spark)
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == named.rstrip("/")
    assert config.run_dir(spark, "x").startswith(root + "/x-")


def test_local_session_without_setting_gets_its_own_folder():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="empty-conf-"), PYTHONPATH=repo)
    out = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    root = [line for line in out.stdout.splitlines() if line.startswith("ROOT ")][0][5:]
    assert os.path.isdir(root)
