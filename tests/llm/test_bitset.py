import numpy as np

from lakhwise.llm.bitset import BitSet


def test_no_wanted_key_is_missed_and_few_others_pass(spark):
    keys = np.random.default_rng(0).integers(-2 ** 63, 2 ** 63 - 1, 100_000)
    found = BitSet.of(spark.createDataFrame([(int(k),) for k in keys], "key long"), len(keys))
    assert found.holds(keys.view(np.uint64)).all()
    assert found.holds((keys * 31 + 7).view(np.uint64)).mean() < 0.1
    assert not BitSet.of(spark.createDataFrame([], "key long"), 0).holds(keys.view(np.uint64)).any()
