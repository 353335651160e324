import zlib

import numpy as np
from tokenizers import Tokenizer

from feedmatch.llm.token_files import Encoder, SequenceReader, default_tokenizer, encoded_documents, read_tokens, write_tokens


def expected(texts):
    """(start, n_tokens, crc) of the texts in order, each encoded in one go."""
    tokenizer, start, out = Tokenizer.from_file(default_tokenizer()), 0, []
    for text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        out.append((start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_round_trip_of_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").fillna("").collect())
    rows = sorted(encoded_documents(spark, folder).collect())
    assert [r.doc_id for r in rows] == [i for i, _ in docs]
    assert [tuple(r)[1:] for r in rows] == expected([t for _, t in docs])


ODD = [None, "", " ", "  ", "a  b", "a \n b", "a\n  b", "a\n b", "a\n \nb", "it's  we'll ", " lead", "tab\t x", "nbsp\u00a0 y",
       "<|endoftext|> z", "a<|endoftext|>b", "é" * 50, "x\0y z", "\u2003 \u2003w", "end \n", "end\n ", "1 234 5,6 !! ?"]


def test_pieces_give_the_ids_of_whole_texts():
    with open(default_tokenizer(), encoding="utf-8") as source:
        encoder = Encoder(source.read())
    tokenizer = Tokenizer.from_file(default_tokenizer())
    rng = np.random.default_rng(3)
    texts = [t or "" for t in ODD] + ["".join(rng.choice(list("ab' \n\t\u00a01.!sé"), 40)) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert list(np.frombuffer(ids, encoder.dtype)) == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_odd_rows_masks_and_random_access(spark):
    long_text = "word and more " * 60_000
    rows = [(i, t) for i, t in enumerate(ODD)] + [(40, long_text), (41, "tail"), (41, "tail")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int")
    index = write_tokens(docs, default_tokenizer(), length=128)
    found = sorted(tuple(r)[1:] for r in read_tokens(index).collect())
    assert found == expected([t for _, t in rows])
    files = {}
    for r in index.collect():
        files[r.file] = files.get(r.file, 0) + r.n_tokens
    for path, count in files.items():
        reader = SequenceReader(path)
        batches = [reader._file.get_batch(i) for i in range(reader._file.num_record_batches)]
        assert all(b.column("input_ids").type.list_size == 128 for b in batches)
        masks = np.concatenate([b.column("loss_mask").flatten().to_numpy(zero_copy_only=False) for b in batches])
        assert masks.sum() == count and masks[:count].all() and len(masks) - count < 128
        reader.close()
    assert read_tokens(write_tokens(docs.limit(0), default_tokenizer())).count() == 0
