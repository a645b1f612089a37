"""Python-worker steps run when executors cannot import the package (it travels with the closures)."""

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
import numpy as np
from pyspark.sql import SparkSession
from churnlake.operators.trees import TreeEnsemble, model_udf

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
# One stump: tenure < 10 gives margin 1.0, otherwise -1.0.
model = TreeEnsemble(tree=np.array([0, 0, 0]), node=np.array([0, 1, 2]), feature=["tenure", None, None],
                     threshold=np.array([10.0, np.nan, np.nan]), left=np.array([1.0, np.nan, np.nan]),
                     right=np.array([2.0, np.nan, np.nan]), leaf=np.array([np.nan, 1.0, -1.0]))
df = spark.createDataFrame([(1.0,), (20.0,)], "tenure double")
got = [round(r[0], 6) for r in df.select(model_udf(model, [])("tenure")).collect()]
print("SCORES", got)
spark.stop()
"""


def test_pandas_udf_runs_without_package_on_worker_path():
    scratch = tempfile.mkdtemp(prefix="churnlake-worker-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=REPO)], cwd=scratch, env=env,
                         capture_output=True, text=True, timeout=300)
    assert "SCORES [0.731059, 0.268941]" in out.stdout, out.stderr[-2000:]
