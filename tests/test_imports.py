"""Tables of other systems, and the clean-up of the store."""

from __future__ import annotations

import os

import pytest

from reelspark.plans import jobs


def test_cleaning_leaves_only_current_versions(spark):
    store, other = jobs.new_store(spark), jobs.new_store(spark)
    other.write("t", spark.range(4))
    for n in (1, 2, 3):
        store.write("t", spark.range(n))
    store.write_keyed("k", spark.range(50), "id")
    add = lambda old, new: old.unionByName(new)
    store.commit(store.stage_changes("k", spark.range(50, 53), "id", add)[1])
    unused, _ = store.stage("t", spark.range(9))
    old = store.paths("k")
    store.commit(store.stage_changes("k", spark.range(53, 55), "id", add)[1])
    removed = store.clean()
    assert len(removed) == 5 and all(any(path.startswith(r) for r in removed) for path in old)
    assert store.read("t").count() == 3 and store.read("k").count() == 55 and other.read("t").count() == 4
    with pytest.raises(Exception, match="does not exist|PATH_NOT_FOUND|FILE_NOT_EXIST"):
        unused.collect()
    assert store.clean() == []
