"""The search for the nearest examples, against the cosines of all examples."""

import numpy as np

from eventlens.llm import toxicity


def test_nearest_examples_equal_all_cosines():
    random = np.random.default_rng(5)
    terms = 300
    vectors = []
    for _ in range(500):
        own = np.unique((terms * random.random(12) ** 3).astype(np.int64))
        vectors.append((own, random.integers(1, 4, len(own))))
    idf = random.random(terms) + 1
    index = toxicity.ExampleIndex(vectors, np.zeros(500), np.arange(500), idf)
    assert len(index.common) < np.count_nonzero(np.diff(index.start))  # both kinds of terms are searched
    dense = np.zeros((len(index.n), terms))
    place = {doc_id: k for k, doc_id in enumerate(index.ids.tolist())}
    for k, vector in enumerate(vectors):
        if k in place:
            own, weights = index.weigh(*vector)
            dense[place[k], own] = weights
    for vector in vectors[:50]:
        own, weights = index.weigh(*vector)
        cosines = dense[:, own] @ weights
        rows, found = index.nearest(own, weights)
        assert np.allclose(found, np.sort(cosines)[::-1][:toxicity.NEIGHBOURS])
        assert np.allclose(cosines[rows], found)
