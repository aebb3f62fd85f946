"""The bitmap of wanted hashes: none is lost, and few others pass."""

import numpy as np

from crease.llm.membership import among, bitmap, thinned


def test_wanted_hashes_pass(spark):
    rows = spark.range(40_000).selectExpr("id", "xxhash64(id) AS hash").unionAll(spark.createDataFrame([(-1, None), (-2, 0), (-3, -1)], "id long, hash long"))
    wanted = rows.where("id % 10 = 0 OR id < 0").select("hash")
    kept = {r.id for r in thinned(rows, "hash", wanted).collect()}
    want = {i for i in range(0, 40_000, 10)} | {-2, -3}
    assert want <= kept and len(kept - want) < 40
    every = rows.where("hash IS NOT NULL").collect()
    found = among(np.array([r.hash for r in every]), bitmap(wanted.where("hash IS NOT NULL")))
    assert {r.id for r, f in zip(every, found) if f} == kept
    assert thinned(rows, "hash", wanted.limit(0)).count() == 0
