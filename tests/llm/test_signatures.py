"""Which texts meet as candidates before they are compared."""

import numpy as np
import pyarrow as pa

from fleetpulse.llm.shingle_join import _signed_sets
from fleetpulse.llm.verified_links import _undecided


def signatures(texts):
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    return [set(s) for out in _signed_sets(5, 85)([batch]) for s in out.column("signatures").to_pylist()]


def test_long_texts_with_nothing_in_common_do_not_meet():
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 1 << 30, size)) for size in range(900, 5000, 100)]
    signed = signatures(texts)
    assert all(signed)
    assert len(set().union(*signed)) == sum(map(len, signed))


def test_long_texts_at_the_threshold_meet():
    rng = np.random.default_rng(5)
    for size in (400, 1000, 3000):
        words = [f"w{n}" for n in rng.integers(0, 1 << 30, size)]
        # Each changed word changes five shingles, which leaves a similarity just above 85 %.
        changed = list(words)
        for at in np.linspace(10, size - 10, int(size * 0.0155)).astype(int):
            changed[at] = "changed"
        first, second = signatures([" ".join(words), " ".join(changed)])
        assert first & second


def test_pairs_with_the_smallest_member_are_not_compared_again(spark):
    members = spark.createDataFrame([(1, 10, 10), (1, 11, 11), (2, 10, 10), (2, 12, 12), (2, 13, 10), (3, 10, 10), (3, 14, 9), (3, 15, 9)],
                                    "signature long, a long, component long")
    assert sorted(tuple(r) for r in _undecided(members).collect()) == [(2, 12, 12, 1), (2, 13, 10, 1)]
