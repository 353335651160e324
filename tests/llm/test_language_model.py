import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedmatch.llm import language_model as L


def tokens_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", lower), L]  # the module stands for the end


class Plain:
    """The same model from dictionaries."""

    def __init__(self, texts):
        tokens = [tokens_of(t) for t in texts]
        self.words = Counter(w for t in tokens for w in t)
        self.pairs = Counter(p for t in tokens for p in zip([None, *t], t))
        self.total = sum(self.words.values())
        self.after = defaultdict(list)
        for (a, _), n in self.pairs.items():
            self.after[a].append(n)
        self.before = Counter(b for _, b in self.pairs)
        sizes = lambda found: [sum(1 for n in found if n == k) for k in (1, 2, 3, 4)]
        self.d, self.e = L._discounts(sizes(self.pairs.values())), L._discounts(sizes(self.before.values()))
        self.spare = {a: sum(self.d[min(k, 3) - 1] for k in seen) / sum(seen) for a, seen in self.after.items()}
        self.seen = {a: sum(seen) for a, seen in self.after.items()}
        self.unused = sum(self.e[min(n, 3) - 1] for n in self.before.values()) / len(self.pairs) if self.pairs else 1

    def low(self, word):
        n = self.before[word]
        return (n - self.e[min(n, 3) - 1] if n else 0) / max(len(self.pairs), 1) + self.unused / (len(self.words) + 1)

    def chance(self, first, word):
        if first not in self.after:
            return self.low(word)
        n = self.pairs[first, word]
        return (n - self.d[min(n, 3) - 1] if n else 0) / self.seen[first] + self.spare[first] * self.low(word)

    def rate(self, text):
        t = tokens_of(text)
        base = sum(math.log10((self.words[w] + 0.1) / (self.total + 0.1 * (len(self.words) + 1))) for w in t)
        return len(t), sum(w in self.words for w in t), base, sum(math.log10(self.chance(a, b)) for a, b in zip([None, *t], t))


@pytest.fixture(params=[4_000_000, 500])
def bucket_size(request, monkeypatch):
    monkeypatch.setattr(L, "_TOKENS_PER_BUCKET", request.param)
    monkeypatch.setattr(L, "_FREQUENT", 10_000 if request.param > 500 else 50)


def test_stored_documents_match_a_plain_model(spark, data_root, bucket_size):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held_out = {i for i in texts if zlib.crc32(str(i).encode()) % 10 == 0}
    plain = Plain([t for i, t in texts.items() if i not in held_out])
    rows = L.document_scores(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        assert r.held_out == (r.doc_id in held_out) and r.train_tokens == plain.total
        assert (r.n_tokens, r.n_known, r.base_score, r.score) == pytest.approx(plain.rate(texts[r.doc_id]), rel=1e-5)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_probabilities_add_up():
    plain = Plain(["a b a b c", "b a", "a a a c d", ""])
    for first in (None, "a", "d", "never seen"):
        assert sum(plain.chance(first, w) for w in plain.words) + plain.chance(first, "unknown") == pytest.approx(1)


def test_odd_texts_and_new_documents(spark):
    texts = [None, "", "\n \t", "A a\x0bb", "word " * 60_000 + "end", "word a", "word a", "é É ß"]
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in enumerate(texts)], "doc_id long, text string, n long, words string")
    model, plain = L.train(L.encode(docs)), Plain(texts)
    fresh = [*texts, "nothing like it", "a word"]
    more = spark.createDataFrame([(i, t, 1) for i, t in enumerate(fresh)], "doc_id long, text string, tokens int")
    rows = L.score(L.encode(more), model).collect()
    assert len(rows) == len(fresh)
    for r in rows:
        assert (r.n_tokens, r.n_known, r.base_score, r.score) == pytest.approx(plain.rate(fresh[r.row.doc_id]), rel=1e-4)
    assert L.score(L.encode(docs.limit(0)), model).count() == 0
    empty = L.train(L.encode(docs.limit(0)))
    assert {r.score for r in L.score(L.encode(docs.where("doc_id < 2")), empty).collect()} == {0.0}
