import re
from collections import Counter, defaultdict

import pyarrow as pa

from feedmatch.llm.source_audit import document_sources, source_divergence
from feedmatch.llm.word_hashes import find_words


def plain(rows, least=30, top=50):
    """The audit of (lang, source, text) rows, term by term."""
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t)
    found, groups = defaultdict(Counter), set()
    for lang, source, text in rows:
        key = (lang or "", source or "")
        groups.add(key)
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lower(text or ""))
        found[key].update(terms)
        found["docs", key[0]].update(set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in found["docs", lang].items() if n >= least]
        sources = sorted(s for l, s in groups if l == lang)

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual = shares(sum((found[lang, s] for s in sources), Counter()))
        by = {s: shares(found[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(by[s][t] - by[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(usual[t] - by[s][t], t.encode()) for t in kept if found[lang, s][t] and by[s][t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return out


def test_stored_documents_match_a_plain_audit(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "source", "text").collect()
    got = [tuple(r) for r in document_sources(spark, folder).collect()]
    assert set(got) == plain(docs) and len(set(got)) == len(got)


def test_odd_documents(spark):
    rows = [("en", "a", "Word, word WORD's don't"), ("en", "a", "word " * 70_000 + "Ärger ärger x́y"), (None, None, None),
            ("en", None, "12 34 _ !"), ("en", "b", ""), ("de", "a", "nur hier"), ("en", "c", "other words word\x0bword \x1fword\x1fa")]
    rows += [rows[0]] * 2
    docs = spark.createDataFrame([(*r, 1, "t", 2) for r in rows], "lang string, source string, text string, n int, term string, docs int")
    for least in (1, 2, 4):
        got = [tuple(r) for r in source_divergence(docs, least, 3).collect()]
        assert set(got) == plain(rows, least, 3) and len(set(got)) == len(got)
    assert source_divergence(docs.limit(0)).count() == 0


def test_words_and_their_hashes():
    texts = ["a b", None, "", " ab\tab\x0b\x0cAB ", "c", "d", "\x00 \x00\x00 a\x00", "x" * 3_000_000 + " b", "   a"]
    words = find_words(pa.array(texts, pa.string()))
    got = [(r, words.data[a:b].tobytes()) for r, a, b in zip(words.rows, words.starts, words.ends)]
    assert got == [(i, w) for i, t in enumerate(texts) for w in (t or "").encode().split()]
    hashes = defaultdict(set)
    for (_, word), value in zip(got, words.hashes):
        hashes[word].add(int(value))
    assert all(len(v) == 1 for v in hashes.values()) and len(set().union(*hashes.values())) == len(hashes)
    lower = find_words(pa.array(texts, pa.string()).slice(3, 1), lower=True)
    assert len(set(lower.hashes.tolist())) == 1 and len(lower.hashes) == 3
