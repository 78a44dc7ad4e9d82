"""Vector codes against a search of all entries, on made-up vectors."""

import hashlib

import numpy as np
import pytest

from eventlens.llm import vector_codes


def plain_codes(x, rounds=2):
    """Codes, errors and a digest by measuring every entry; x is (rows, parts, width)."""
    books, codes, errors = [], [], np.zeros(len(x), int)
    for part in range(x.shape[1]):
        own, book = x[:, part], x[:64, part].copy()
        for turn in range(rounds + 1):
            far = ((own[:, None] - book) ** 2).sum(axis=2)
            nearest = far.argmin(axis=1)
            for entry in set(nearest) if turn < rounds else ():
                book[entry] = own[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        books += book.ravel().tolist()
        codes.append(nearest)
        errors += far.min(axis=1)
    return (["".join(f"{k:02x}" for k in row) for row in np.array(codes).T], errors,
            hashlib.sha256(",".join(map(str, books)).encode()).hexdigest())


@pytest.mark.parametrize("rows", [700, 9])
def test_codes_equal_a_full_search(spark, rows):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(rows, 40)) * rng.choice([0.01, 0.1, 3], (rows, 1))
    x[3] = x[5]
    x[-2:] = 0
    data = [(k, v.tolist(), [0, 1, None][k % 3], 1, "x") for k, v in enumerate(x)]
    odd = [(-1, None, 1, 1, "x"), (-2, [None] * 40, 1, 1, "x"), (-3, [float("nan")] * 40, 1, 1, "x"),
           (-4, [float("inf")] * 40, None, 1, "x")]
    table = spark.createDataFrame(
        data + odd, "vec_id long, embedding array<double>, label int, error int, code string")
    got = sorted(map(tuple, vector_codes.vector_codes(table).collect()))
    steps = np.zeros((rows, 48), int)  # 16 parts of 3, the last ones filled with zeros
    steps[:, :40] = np.floor(x * 256)
    codes, errors, digest = plain_codes(steps.reshape(rows, 16, 3))
    by_label = [sum(errors[k % 3::3]) for k in range(rows)]
    assert got == [(k, codes[k], errors[k], by_label[k], digest) for k in range(rows)]


def test_no_usable_vectors_give_no_rows(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert vector_codes.vector_codes(table).count() == 0
    assert vector_codes.vector_codes(table.limit(0)).count() == 0


def test_repeated_rows_and_missing_ids_are_coded_alike(spark):
    table = spark.createDataFrame([(1, [0.5, 0.1], 1), (1, [0.5, 0.1], 1), (None, [0.5, 0.1], 1), (2, [], 1)],
                                  "vec_id long, embedding array<float>, label int")
    rows = vector_codes.vector_codes(table, parts=2).where("vec_id is null or vec_id = 1").collect()
    assert len(rows) == 3 and len({r["code"] for r in rows}) == 1 and {r["error"] for r in rows} == {0}
