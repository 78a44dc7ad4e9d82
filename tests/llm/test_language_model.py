"""The training sums of the language model, against a plain softmax."""

import numpy as np
import pyarrow as pa

from eventlens.llm import language_model


def test_expected_class_counts_equal_a_plain_softmax(monkeypatch):
    class Task:
        get = classmethod(lambda cls: cls)
        partitionId = staticmethod(lambda: 0)

    monkeypatch.setattr(language_model, "TaskContext", Task)
    random = np.random.default_rng(3)
    rows, classes = language_model.FEATURES * language_model.FEATURE_ROWS, language_model.CLASSES
    none = np.zeros(0, np.uint64)
    model = language_model.Model(none, np.zeros(0), none, random.normal(size=classes).astype(np.float32),
                                 random.normal(size=(rows, classes)).astype(np.float32))
    texts = pa.array([b"a few words of a text", b"", None, b"a few more"], pa.binary())
    want = np.zeros((rows, classes))
    for _, tokens, features in language_model.sequences(texts):
        for k in range(len(tokens)):
            share = np.exp(model.prior.astype(float) + model.weights[features[:, k]].astype(float).sum(axis=0))
            want[features[:, k]] += share / share.sum()
    batch = pa.record_batch([texts], ["text"])
    [found] = language_model._class_counts(model, True)(iter([batch]))
    sums = np.frombuffer(b"".join(found["sums"].to_pylist()), np.float32).reshape(want.shape)
    assert np.allclose(sums, want, atol=1e-4)
