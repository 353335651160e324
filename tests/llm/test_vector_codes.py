import hashlib

import numpy as np
import pytest

from feedmatch.llm.vector_codes import Tree, embedding_codes, nearest_entries, vector_codes


def plain(vectors, entries=256, rounds=4):
    """Every part compared with every entry: {id: (code, error)} and the codebooks."""
    ids = sorted(vectors)
    whole = np.floor(np.array([vectors[i] for i in ids], np.float64) * 1024).astype(np.int64)
    parts = whole.reshape(len(ids), 4, -1).transpose(1, 0, 2)
    books = parts[:, :entries].copy()
    assign = lambda: [((points[:, None] - book[None]) ** 2).sum(2) for points, book in zip(parts, books)]
    for _ in range(rounds):
        for points, book, distance in zip(parts, books, assign()):
            found = distance.argmin(1)
            for entry in set(found.tolist()):
                book[entry] = points[found == entry].sum(0) // (found == entry).sum()
    final = assign()
    codes = np.array([d.argmin(1) for d in final]).T
    error = sum(d.min(1) for d in final)
    return {i: ("".join(f"{c:02x}" for c in code), int(e)) for i, code, e in zip(ids, codes, error)}, books


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_stored_vectors_match_plain_rounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    good = {r.vec_id: r.embedding for r in rows if r.embedding is not None and None not in r.embedding
            and np.isfinite(r.embedding).all()}
    want, books = plain(good)
    got = embedding_codes(spark, folder).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(want)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in got} == {digest}
    labels, sums = {r.vec_id: r.label for r in rows}, {}
    for i, (_, error) in want.items():
        sums[labels[i]] = sums.get(labels[i], 0) + error
    assert all(r.label_error == sums[labels[r.vec_id]] for r in got)


@pytest.mark.parametrize("spread", [0, 3, 1000, 1 << 24])
def test_bounds_lose_no_nearest_entry_and_settle_ties_by_index(spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-spread, spread + 1, (40, 5))
    points = centres[rng.integers(0, 40, 3000)] + rng.integers(-2, 3, (3000, 5))
    for size in (1, 2, 77, 256):
        book = points[rng.integers(0, 3000, size)]  # entries repeat, so ties are common
        tree = Tree(points, 32)
        found, settled = nearest_entries(tree, book)
        assert (found == ((tree.points[:, None] - book[None]) ** 2).sum(2).argmin(1)).all()
        assert (np.sort(tree.order) == np.arange(3000)).all()
        assert spread < 1000 or size != 77 or settled  # tight groups far apart are assigned whole


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rng = np.random.default_rng(5)
    vectors = [None, [nan] * 8, [1.0, None] * 4, [inf] + [0.0] * 7, [1.0] * 4, [], [40000.0] * 8] + rng.normal(size=(300, 8)).tolist()
    vectors += vectors[-1:] * 50
    rows = [(1000 + i, v, None if i % 3 else 7, "x") for i, v in enumerate(vectors)]
    rows[10] = (1, rows[10][1], 7, "x")  # the smallest id fixes the length
    rows.append(rows[-1])  # a row that repeats
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string")
    coded, _ = vector_codes(table)
    got = [(r.row.vec_id, r.code, r.error) for r in coded.collect()]
    unusable = {r[0] for r in rows[4:7]}
    assert {i for i, code, _ in got if code is None} == unusable
    good = {r[0]: r[1] for r in rows if r[1] and len(r[1]) == 8 and None not in r[1] and max(map(abs, r[1])) < 1000}
    assert len(got) == len(rows) - 4
    repeated = {i: (code, error) for i, code, error in got if code}
    assert set(repeated) == set(good)
    assert vector_codes(table.limit(0))[0].count() == 0
    few, books = vector_codes(table.where("vec_id between 1020 and 1024"))
    assert books.shape == (4, 5, 2) and {r.error for r in few.collect()} == {0}
    odd, _ = vector_codes(spark.createDataFrame([(1, [0.5, 1.0, 2.0]), (2, [0.5, 1.0, 2.0])], "vec_id long, embedding array<double>"))
    assert [r.error for r in odd.collect()] == [0, 0]
