"""Vector codes against a comparison with all entries, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixledger.llm import vector_codes


def compared(rows: list[tuple[int, list[int]]], parts: int, entries: int, rounds: int):
    """Codebooks, codes and errors, with every part measured against every entry."""
    vectors = np.array([v for _, v in sorted(rows)]).reshape(len(rows), parts, -1)
    books = vectors[:entries].transpose(1, 0, 2).copy()
    for k in range(rounds + 1):
        apart = ((vectors[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = apart.argmin(axis=2)
        for part, entry in np.ndindex(books.shape[:2]) if k < rounds else ():
            if len(mine := vectors[nearest[:, part] == entry, part]):
                books[part, entry] = mine.sum(axis=0) // len(mine)
    codes = ["".join(f"{e:02x}" for e in row) for row in nearest.tolist()]
    return books, dict(zip(sorted(k for k, _ in rows), zip(codes, apart.min(axis=2).sum(axis=1).tolist())))


@pytest.mark.parametrize("count, spread", [(700, 100), (700, 2), (5, 100)])
def test_codes_as_by_measuring_all_entries(spark, count, spread):
    """Also with many ties and with fewer vectors than entries."""
    rng = np.random.default_rng(count + spread)
    rows = [(k, rng.integers(-spread, spread, 12).tolist()) for k in range(count)]
    vectors = spark.createDataFrame([(k, v, "clash") for k, v in rows], "id long, v array<long>, code string").repartition(3)
    books = vector_codes.learn_codebooks(vectors, 4, 16, 2)
    want_books, want = compared(rows, 4, 16, 2)
    assert (books == want_books).all()
    coded = vector_codes.encode(vectors, books)
    assert {r.id: (r.code, r.error) for r in coded.collect()} == want
    given, back = dict(rows), vector_codes.decode(coded, books).collect()
    assert {r.id: sum((a - b) ** 2 for a, b in zip(given[r.id], r.vector)) for r in back} == {k: e for k, (_, e) in want.items()}


def test_unequal_missing_and_large_vectors(spark):
    rows = [(None, [1, 2, 3]), (1, []), (1, [4]), (2, [1, 2, 3, 4, 5])]
    vectors = spark.createDataFrame(rows, "id long, v array<long>")
    books = vector_codes.learn_codebooks(vectors, 2, 4)
    assert books[:, :4].transpose(1, 0, 2).reshape(4, 6).tolist() == [[0] * 6, [4, 0, 0, 0, 0, 0], [1, 2, 3, 4, 5, 0], [1, 2, 3, 0, 0, 0]]
    assert vector_codes.encode(vectors, books).agg(F.sum("error")).first()[0] == 0
    empty = vectors.limit(0)
    assert vector_codes.encode(empty, vector_codes.learn_codebooks(empty)).count() == 0
    with pytest.raises(Exception, match="can't be coded"):
        vector_codes.learn_codebooks(spark.createDataFrame([(1, [1 << 40])], "id long, v array<long>"))


def test_job_leaves_out_broken_vectors_and_adds_up_labels(spark, tmp_path):
    rows = [(k, [float(k), k / 7] * 16, k % 2 or None) for k in range(90)]
    rows += [(90, None, 1), (91, [1.0, None] * 16, 1), (92, [float("nan")] * 32, 1), (93, [float("-inf")] * 32, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = vector_codes.vector_codes_job(spark, str(tmp_path)).collect()
    assert sorted(r.vec_id for r in found) == list(range(90))
    errors = [sum(r.error for r in found if r.vec_id % 2 == odd) for odd in (0, 1)]
    assert all(r.label_error == errors[r.vec_id % 2] and len(r.code) == 32 for r in found) and errors[0] > 0
    assert len({r.codebooks_sha256 for r in found}) == 1
