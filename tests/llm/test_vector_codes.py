"""Vector codes against a plain run of the same rounds, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error long, `a.b` int"


def plain(vectors, parts, entries, rounds):
    """Codes, squared errors and codebooks of vectors in the order of their ids."""
    numbers = np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(int)
    codes, errors, books = [], 0, []
    for part in np.split(numbers, parts, axis=1):
        book = part[:entries].copy()
        for last in [False] * rounds + [True]:
            far = ((part[:, None] - book) ** 2).sum(axis=2)
            owner = far.argmin(axis=1)
            if not last:
                for i in set(owner.tolist()):
                    own = part[owner == i]
                    book[i] = own.sum(axis=0) // len(own)
        codes.append(owner)
        errors = errors + far.min(axis=1)
        books.append(book)
    return ["".join(f"{c:02x}" for c in line) for line in zip(*codes)], errors.tolist(), np.array(books)


@pytest.mark.parametrize("block", [8192, 100])
def test_codes_equal_a_plain_run(spark, monkeypatch, block):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(900, 12)) * 0.2 + rng.integers(0, 3, (900, 1))).tolist()
    vectors[300:450] = [vectors[7]] * 150
    vectors[3] = vectors[4] = vectors[5]
    odd = [(1000, None), (1001, [None] + [1.0] * 11), (1002, [float("inf")] * 12), (1003, [1.0]), (1004, [])]
    rows = [(i, v, i % 3, "x", 1, 2) for i, v in [*enumerate(vectors), *odd]]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=64)
    codes, errors, want = plain(vectors, 4, 64, 4)
    got = sorted(coded.collect(), key=lambda r: r.row.vec_id)
    assert [(r.code, r.error) for r in got] == list(zip(codes, errors))
    assert (books == want).all()
    assert [tuple(r.row) for r in got] == [(i, i % 3, "x", 1, 2) for i in range(900)]


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(2, [1.0] * 4, 1, "x", 1, 1), (1, [0.5, 2.0, 0.0, -0.0001], None, "x", 1, 1)], SCHEMA)
    coded, books = vector_codes.compress_vectors(table)
    assert {(r.row.vec_id, r.code, r.error) for r in coded.collect()} == {(1, "00000000", 0), (2, "01010101", 0)}
    assert books[:, 0, 0].tolist() == [512, 2048, 0, -1]
    assert vector_codes.compress_vectors(table.limit(0))[0].count() == 0
    assert vector_codes.compress_vectors(table, parts=3)[0].count() == 0
