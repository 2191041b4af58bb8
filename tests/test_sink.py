"""The versioned streaming sink: replayed batches, uncommitted attempts and compaction."""

import os
import tempfile

from larder.streaming.sink import compact, latest, versioned_writer


def test_replays_and_uncommitted_attempts_count_once(spark):
    # Made-up aggregate rows as a stream would emit them in update mode.
    path = tempfile.mkdtemp(prefix="sink-")
    write = versioned_writer(path)
    first = spark.createDataFrame([(1, 10), (2, 20)], "k long, total long")
    write(first, 0)
    write(first, 0)  # the same batch run again after a failure
    write(spark.createDataFrame([(2, 25), (3, 30)], "k long, total long"), 1)
    # An attempt stopped before it committed: files but no success marker.
    stopped = os.path.join(path, "batch_id=000000000002_deadbeef")
    spark.createDataFrame([(1, 999)], "k long, total long").write.parquet(stopped)
    os.remove(os.path.join(stopped, "_SUCCESS"))
    got = {r.k: r.total for r in latest(spark, path, ["k"]).collect()}
    assert got == {1: 10, 2: 25, 3: 30}
    snap = compact(spark, path, ["k"], os.path.join(tempfile.mkdtemp(prefix="snap-"), "current"))
    assert {r.k: r.total for r in snap.collect()} == got
