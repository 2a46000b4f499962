from __future__ import annotations

from collections import Counter

import numpy as np

from tallylake.llm.arrays import mix64
from tallylake.llm.postings import HOT_KEY_THRESHOLD, find_shared_postings
from tallylake.session import create_small_dataframe
from tests.support import collect_sorted_rows, get_physical_plan


def test_finds_shared_keys_with_owner_counts(spark):
    rng = np.random.default_rng(0)
    keys = mix64(np.minimum(rng.integers(0, 60_000, 90_000), 40_000)).view(np.int64)
    postings = list(zip(keys.tolist(), rng.integers(-200, 200, len(keys)).tolist()))
    owner_counts = Counter(key for key, _ in set(postings))

    def extract_postings(batches):
        return (
            {name: batch[name].to_numpy() for name in ("key", "owner")}
            for batch in batches
        )

    df = create_small_dataframe(spark, postings, "key long, owner long").repartition(3)
    shared = find_shared_postings(
        df, extract_postings, {"key": np.int64, "owner": np.int64}, len(postings)
    )
    expected = [
        (key, owner, min(owner_counts[key], HOT_KEY_THRESHOLD))
        for key, owner in postings
        if owner_counts[key] > 1
    ]
    assert sorted(collect_sorted_rows(shared, "key", "owner", "holders")) == sorted(
        expected
    )


def test_attaches_first_posting_per_key_without_a_join(spark):
    def generate_postings(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield {"key": ids % 50, "owner": ids // 100, "centre": 1_000 - ids}

    dtypes = dict.fromkeys(("key", "owner", "centre"), np.int64)
    shared = find_shared_postings(
        spark.range(0, 400, 1, 3), generate_postings, dtypes, 400, ["owner", "centre"]
    )
    assert "Join" not in get_physical_plan(shared)
    first_postings = sorted(
        map(tuple, shared.select("key", "first_owner", "first_centre").collect())
    )
    assert first_postings == [
        (key, 0, 950 - key) for key in range(50) for _ in range(8)
    ]
