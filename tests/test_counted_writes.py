"""Rows counted by the tasks that write them, with a task that fails at first and runs again."""

import subprocess
import sys
import tempfile

# A session of its own, since only a master that allows retries runs a failed task again.
SCRIPT = """
import sys
from pyspark import TaskContext
from starmart.session import build_session
from starmart.sources.warehouse import Warehouse

spark = build_session(master="local[2,3]", shuffle_partitions=2)
wh = Warehouse(spark, sys.argv[1])

def fails_once(batches):
    for batch in batches:
        yield batch
    if TaskContext.get().attemptNumber() == 0:
        raise RuntimeError("first attempt")

ids = spark.range(0, 1000, 1, 4)
print("counted", wh.write_counted("ids", ids.mapInArrow(fails_once, "id long"), "a"), spark.read.parquet(wh.path("ids", "a")).count(),
      wh.write_counted("ids", ids.filter("id < 0"), "b"), wh.write_counted("ids", spark.createDataFrame([], "id long"), "c"))
spark.stop()
"""


def test_a_repeated_task_counts_once():
    done = subprocess.run([sys.executable, "-c", SCRIPT, tempfile.mkdtemp(prefix="counted-")],
                          capture_output=True, text=True, timeout=300)
    assert "first attempt" in done.stderr
    assert done.stdout.split()[-5:] == ["counted", "1000", "1000", "0", "0"]
