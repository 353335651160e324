"""Join profiles, lateness and the approximate correlation against
brute-force computations on the stored tables."""

import numpy as np
import pytest


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_candidates_are_the_pairs_that_share_a_signature():
    import pyarrow as pa

    from feedmatch.operators.approx import score_candidates, signatures
    from feedmatch.streaming.udfs import pack

    rng = np.random.default_rng(5)
    a, b = (rng.integers(-2, 3, (n, 12)).astype(np.float32) for n in (30, 40))
    a[3], b[7] = 0, a[4]
    packed = lambda m: pack(pa.array([None, *m.tolist()], pa.list_(pa.float32())))
    li, ri, cos = score_candidates(packed(a), packed(b), 0.1, bands=4, bits=3, seed=7, dim=12)
    codes = [signatures(m.astype(float), 4, 3, 7) for m in (a, b)]
    score = lambda x, y: x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) if x.any() and y.any() else 0.0
    want = {(i + 1, j + 1): score(a[i], b[j]) for i in range(30) for j in range(40)
            if (codes[0][i] == codes[1][j]).any() and score(a[i], b[j]) > 0.1}
    assert len(li) == len(want) and (5, 8) in want
    assert {(i, j): c for i, j, c in zip(li.tolist(), ri.tolist(), cos)} == pytest.approx(want)
