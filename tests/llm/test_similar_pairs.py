"""Links within a candidate group join the same sets as a comparison of all pairs."""

import numpy as np

from ratingflow.llm.near_duplicates import THRESHOLD, similar_pairs


def classes(n, links):
    labels = list(range(n))
    for a, b in links:
        labels = [labels[b] if x == labels[a] else x for x in labels]
    return {frozenset(i for i in range(n) if labels[i] == x) for x in labels}


def test_links_join_what_all_pairs_join():
    random = np.random.default_rng(5)
    for _ in range(1500):
        sets = [set(range(20))]
        for _ in range(random.integers(3, 28)):  # each set is an earlier one with some members replaced
            old = sorted(sets[random.integers(len(sets))])
            kept = random.permutation(old)[random.integers(1, 4):]
            sets.append({*kept.tolist(), *random.integers(20, 10**6, 20 - len(kept)).tolist()})
        pairs = [(i, j) for i in range(len(sets)) for j in range(i)
                 if len(sets[i] & sets[j]) >= THRESHOLD * len(sets[i] | sets[j])]
        found = similar_pairs([np.array(sorted(s), np.uint64) for s in sets])
        assert classes(len(sets), found) == classes(len(sets), pairs)
