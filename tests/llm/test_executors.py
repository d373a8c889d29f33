"""Operators run where the Python workers have no copy of the library."""

import os
import subprocess
import sys
from pathlib import Path

REPO = Path(__file__).resolve().parents[2]

# Workers start in the folder of the session and inherit its PYTHONPATH, but not sys.path.
SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from jobmarket.llm import bpe, decontaminate, language, toxicity

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config(
    "spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate()


def importable(batches):
    import importlib.util
    import pyarrow as pa
    for _ in batches:
        yield pa.RecordBatch.from_pydict({"found": [importlib.util.find_spec("jobmarket") is not None]})


assert not spark.range(1).mapInArrow(importable, "found boolean").first().found
rows = [(i, f"some text {'good bad'.split()[i % 2]} number {i}", "xx", i % 2) for i in range(40)]
docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
items = spark.createDataFrame([(1, "some text good")], "item_id int, text string")
vocab = bpe.load_vocabulary()
ids = bpe.encode(docs, vocab)
assert [r.decoded for r in bpe.decode(ids, vocab).orderBy("doc_id").collect()] == [r[1] for r in rows]
assert decontaminate.decontaminate(docs, items).where("n_hit > 0").count() == 20
assert language.identify(docs, language.train(docs)).where("lang_pred = 'xx'").count() == 40
assert toxicity.score(docs, toxicity.train(docs)).count() == 40
print("all ran")
"""


def test_workers_need_no_installed_copy(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    path = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and Path(p).resolve() != REPO]
    env["PYTHONPATH"] = os.pathsep.join(path)
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, str(REPO), str(tmp_path / "shared")],
        cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600,
    )
    assert "all ran" in done.stdout, done.stderr[-3000:]
