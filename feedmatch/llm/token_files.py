"""Token ids in Arrow files of equal-length sequences.

Documents are encoded in ascending id order and laid end to end, cut into
sequences of one length. Each file is an Arrow IPC file whose record batches
hold ``input_ids`` and ``loss_mask`` as fixed-size lists, uncompressed: mapped
into memory, any sequence is a slice at a known offset and nothing is copied.
The last sequence of a file is padded, with a mask of false.

The files stand under the shared folder and are written by the tasks through
``pyarrow.fs``; the returned index names only files of tasks that succeeded, so
a task that runs again after a lost executor does no harm.

Defined cases: a NULL or empty text yields just the end id; documents without an
id come first; repeated rows are all encoded, one after the other; an empty
table gives an empty index and no file; extra columns are ignored.
"""

from __future__ import annotations

import gc
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmatch.llm.common import materialize, prepare_workers, read_input
from feedmatch.session import new_output_dir

END_ID = 2
SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
INDEX_SCHEMA = "doc_id long, part int, file string, position long, n_tokens long"
#: Pieces a worker remembers; beyond that only those still in use are carried over, which bounds its memory.
REMEMBERED_PIECES = 500_000
#: A space inside a longer stretch of white space, where a text can't be cut.
_WIDE_GAP = re.compile(r" (?=\s|\Z)(?<=\s )")

#: How byte-level tokenizers split a text: English endings, then letters, digits or symbols, each with the space before.
_PARTS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?[0-9]+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
#: Characters that Python and the tokenizer are sure to class alike; other texts are left to the tokenizer.
_COMMON = re.compile(r"[\t\n\r -~\u00C0-\u024F]+")


class Encoder:
    """Encodes texts with a tokenizer, each distinct piece once.

    A byte-level tokenizer splits before every single space and encodes the parts
    on their own, so the ids of a text are those of its pieces in a row. Texts where
    that doesn't hold (wide gaps, special tokens) are encoded in one go.
    """

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(model)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._code = "H" if self.dtype.itemsize == 2 else "I"
        # Byte-level models read bytes as printable characters: those that are printable stand for
        # themselves, the others for the alphabet's remaining characters in order.
        alphabet = pre_tokenizers.ByteLevel.alphabet()
        others = [b for b in range(256) if chr(b) not in alphabet]
        self._letters = dict(zip(others, sorted(c for c in alphabet if ord(c) > 255)))
        self._model = self._tokenizer.model
        split = self._tokenizer.pre_tokenizer
        self._plain = (isinstance(split, pre_tokenizers.ByteLevel) and split.use_regex and not split.add_prefix_space
                       and not self._tokenizer.normalizer)
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array(self._code, e.ids).tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _part_ids(self, part: str) -> bytes:
        """The ids of a part that the tokenizer would not split further, straight from its model."""
        if part[0] == " " < part[-1] and part.isascii():  # the common case: only the space reads differently
            letters = self._letters[32] + part[1:]
        else:
            letters = part.encode().decode("latin-1").translate(self._letters)
        return array(self._code, [t.id for t in self._model.tokenize(letters)]).tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Adds pieces to the known ones, and the parts that they share with others."""
        if len(self._known) > REMEMBERED_PIECES:
            self._known, self._older = {}, self._known
        known, older = self._known, self._older
        known.update([(p, older[p]) for p in pieces if p in older])
        new = [p for p in pieces if p not in known]
        parts = {p: _PARTS.findall(p) for p in new if self._plain and _COMMON.fullmatch(p)}
        for part in {x for found in parts.values() for x in found if x not in known}:
            known[part] = self._part_ids(part)
        known.update([(p, b"".join([known[x] for x in found])) for p, found in parts.items()])
        others = [p for p in new if p not in parts]
        known.update(zip(others, self._ids(others)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the bytes of an array of ``dtype``."""
        gc.disable()  # it makes many small lists and no cycles
        try:
            return self._encode(texts)
        finally:
            gc.enable()

    def _encode(self, texts: list[str]) -> list[bytes]:
        # The space stays with the word after it.
        split = [None if "\0" in t or _WIDE_GAP.search(t) or any(s in t for s in self._special)
                 else t.replace(" ", "\0 ").split("\0") for t in texts]
        found = [p and list(map(self._known.get, p)) for p in split]
        new = {x for p, ids in zip(split, found) if p and None in ids for x, i in zip(p, ids) if i is None}
        if new:
            self._learn(new)
            found = [[self._known[x] if i is None else i for x, i in zip(p, ids)] if p and None in ids else ids
                     for p, ids in zip(split, found)]
        return [self._ids([t])[0] if ids is None else b"".join(ids) for t, ids in zip(texts, found)]


@lru_cache(maxsize=1)
def _encoder(model: str) -> Encoder:
    return Encoder(model)


class SequenceWriter:
    """Lays ids end to end into one Arrow file of fixed-length sequences."""

    def __init__(self, path: str, dtype: np.dtype, length: int = SEQUENCE_LENGTH, per_batch: int = SEQUENCES_PER_BATCH):
        store, at = pafs.FileSystem.from_uri(path)
        self.dtype, self.length, self.per_batch = dtype, length, per_batch
        self._schema = pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                  ("loss_mask", pa.list_(pa.bool_(), length))])
        self._out = store.open_output_stream(at)
        self._file = pa.ipc.new_file(self._out, self._schema)
        self._rest: list[bytes] = []
        self._bytes = self.position = 0

    def add(self, ids: bytes) -> int:
        """Appends the ids of one document; returns where in the file they start."""
        start = self.position
        self._rest.append(ids)
        self._bytes += len(ids)
        self.position += len(ids) // self.dtype.itemsize
        if self._bytes >= self.length * self.per_batch * self.dtype.itemsize:
            self._flush(False)
        return start

    def _flush(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self._rest), self.dtype)
        batch = self.length * self.per_batch
        whole = len(ids) if last else len(ids) // batch * batch
        for at in range(0, whole, batch):
            part = ids[at:min(at + batch, whole)]
            used = np.ones(-(-len(part) // self.length) * self.length, bool)
            used[len(part):] = False
            part = np.pad(part, (0, len(used) - len(part)))
            self._file.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(part), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(used), self.length)], schema=self._schema))
        self._rest = [ids[whole:].tobytes()]
        self._bytes = len(self._rest[0])

    def close(self) -> None:
        self._flush(True)
        self._file.close()
        self._out.close()


class SequenceReader:
    """Random access to the ids in one such file, mapped into memory where the store allows it."""

    def __init__(self, path: str):
        store, at = pafs.FileSystem.from_uri(path)
        local = isinstance(store, pafs.LocalFileSystem)
        self._source = pa.memory_map(at) if local else store.open_input_file(at)
        self._file = pa.ipc.open_file(self._source)
        self._kept: tuple[int, np.ndarray] = (-1, np.empty(0))
        self._batch = len(self._ids(0)) if self._file.num_record_batches else 1

    def _ids(self, batch: int) -> np.ndarray:
        if self._kept[0] != batch:
            column = self._file.get_batch(batch).column(0)
            self._kept = (batch, column.flatten().to_numpy(zero_copy_only=True))
        return self._kept[1]

    def slices(self, start: int, count: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` on, in one view for each batch they touch."""
        end = start + count
        while start < end:
            number, at = divmod(start, self._batch)
            part = self._ids(number)[at:at + end - start]
            yield part
            start += len(part)

    def close(self) -> None:
        self._kept = (-1, np.empty(0))
        self._source.close()


def write_tokens(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", end_id: int = END_ID,
                 length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encodes every document into token files under the shared folder and returns
    their index: doc_id, part, file, position (in the file) and n_tokens, the end id included."""
    spark = docs.sparkSession
    prepare_workers(spark)
    with open(tokenizer, encoding="utf-8") as source:
        model = source.read()
    folder = new_output_dir(spark, "token_files")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    folder = re.sub("^file:/(?!/)", "file:///", folder)
    local = folder.removeprefix("file://") if folder.startswith("file://") else None

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = _encoder(model), None
        part = TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.arrow"
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            if writer is None and batch.num_rows:
                if local:
                    os.makedirs(local, exist_ok=True)
                writer = SequenceWriter(path, encoder.dtype, length)
            starts, sizes = [], []
            for at in range(0, batch.num_rows, 64):
                for ids in encoder.encode([t or "" for t in batch.column(1).slice(at, 64).to_pylist()]):
                    starts.append(writer.add(ids + end))
                    sizes.append(writer.position - starts[-1])
            n = batch.num_rows
            yield pa.record_batch([batch.column(0).cast(pa.int64()), pa.array([part] * n, pa.int32()),
                                   pa.array([path] * n, pa.string()), pa.array(starts, pa.int64()),
                                   pa.array(sizes, pa.int64())], names=["doc_id", "part", "file", "position", "n_tokens"])
        if writer:
            writer.close()

    ordered = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")) \
        .withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    return materialize(ordered.select("doc_id", "text").mapInArrow(encode, INDEX_SCHEMA), "token_index")


def read_tokens(index: DataFrame) -> DataFrame:
    """Reads every document of an index back from its file: doc_id, start (ids of all
    documents before it), n_tokens, and ids_crc32 over the ids as unsigned 32-bit integers."""
    prepare_workers(index.sparkSession)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = index.join(files.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "part")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, opened = None, None
        for batch in batches:
            sums = []
            for path, position, count in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
                if path != opened:
                    if reader:
                        reader.close()
                    reader, opened = SequenceReader(path), path
                crc = 0
                for ids in reader.slices(position, count):
                    crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
                sums.append(crc)
            yield pa.record_batch([batch.column(0), batch.column(1), batch.column(4), pa.array(sums, pa.int64())],
                                  names=["doc_id", "start", "n_tokens", "ids_crc32"])
        if reader:
            reader.close()

    return placed.select("doc_id", (F.col("before") + F.col("position")).alias("start"), "file", "position", "n_tokens") \
        .mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all stored documents to token files and reads them back."""
    return read_tokens(write_tokens(read_input(spark, folder, "documents"), default_tokenizer()))
