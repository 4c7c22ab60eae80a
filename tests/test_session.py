"""The shared working folder in a session without any Spark settings."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
from panelforge.session import local_session, work_dir
from panelforge.sources.stored import stored_for_run
spark = local_session(cores=1, shuffle_partitions=1, driver_memory="1g")
assert spark.conf.get("spark.checkpoint.dir", None) is None
first = work_dir(spark)
assert stored_for_run(spark.range(3)).count() == 3 and work_dir(spark) == first
"""


def test_a_plain_local_session_stores_tables(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "SPARK_HOME"} | {"SPARK_CONF_DIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
