"""Intermediate tables leave nothing behind that later steps do not need."""

import os
import time

from cartwise.llm import shingles
from cartwise.llm.tables import last_table_stays, written
from cartwise.session import checkpoint_dir


def test_shuffles_go_when_the_table_is_written(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in blocks.getAllFiles().mkString(" ").split() if "/shuffle_" in name}
    before = shuffled()
    assert written(spark.range(1000).repartition(3, "id"), "shuffled").count() == 1000
    until = time.monotonic() + 10
    while (left := {name for name in shuffled() - before if name.endswith(".data")}) and time.monotonic() < until:
        time.sleep(0.2)
    # The count has a shuffle of its own, of one row for each task.
    assert sum(spark._jvm.java.io.File(name).length() for name in left) < 1000


def _tables(spark) -> set[str]:
    folder = f"{checkpoint_dir(spark).removeprefix('file:')}/cartwise"
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_only_the_last_table_stays(spark):
    before = _tables(spark)
    with last_table_stays(spark):
        with last_table_stays(spark):
            first = written(written(spark.range(5), "a").filter("id > 1"), "b")
        assert [name[0] for name in _tables(spark) - before] == ["b"]
        last = written(first.filter("id > 2"), "c")
    assert [name[0] for name in _tables(spark) - before] == ["c"]
    assert last.count() == 2


def test_near_duplicates_leave_one_table(spark):
    text = " ".join(f"word{k}" for k in range(100))
    docs = spark.createDataFrame([(1, text), (2, f"{text} more"), (3, "another text of only six words")], "doc_id long, text string")
    before = _tables(spark)
    found = shingles.near_duplicate_texts(docs)
    assert len(_tables(spark) - before) == 1
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(1, 1), (2, 1), (3, 3)}
