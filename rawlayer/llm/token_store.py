"""Token ids on disk, compressed one document at a time with a shared dictionary.

A store is a folder of shard files in ascending order of document id, and a
``manifest`` table that lists them.  A shard is

    b"TIDS" | version, bytes per id (2 x uint16) | SHA-256 of the dictionary
    a zstandard frame for each document: its ids, little-endian
    index: document ids, offsets of the frames (one more), numbers of ids (int64 each)
    number of documents, offset of the index (2 x uint64)

so a reader fetches the index and then only the frame that it wants.  The
dictionary is trained on the id arrays of a bounded sample; short documents,
which compress badly on their own, gain most from it.

Tasks write shards under names of their own and report them; only reported
shards enter the manifest.  A lost or repeated task leaves an unlisted file
behind, never a wrong or missing document.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rawlayer.llm.keys import NO_ID, keyed, shuffle_partitions

#: Documents, and bytes of each, that the dictionary is trained on.
SAMPLE_DOCS, SAMPLE_BYTES = 2000, 1 << 16
DICTIONARY_BYTES = 1 << 16
SHARD_BYTES = 32 << 20
#: Letters below this code point have a single composed form.
LATIN = 0x250
HEAD, FOOT = "<4sHH32s", "<QQ"
MANIFEST = "task int, shard int, path string, docs long, ids long"


class Encoder:
    """A tokenizer that encodes each distinct word of a batch once.

    ``by_word`` is for tokenizers that lower-case, discard white space and
    split letters from other characters: a text's ids are then those of its
    words, one after another, and a word of letters goes to the vocabulary
    model directly.  Other tokenizers get whole texts.
    """

    def __init__(self, path: str, end: int, by_word: bool):
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if max(self.tokenizer.get_vocab_size(), end + 1) <= 1 << 16 else "<u4")
        self.end = np.array([end], self.kind).tobytes()
        self.by_word = by_word
        visible = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: visible.pre_tokenize_str(chr(c))[0][0] for c in range(0x80, LATIN)} if by_word else {}

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        if not self.by_word:
            for text in texts.to_pylist():
                yield self._encode(text) + self.end
            return
        words = pc.ascii_split_whitespace(texts)
        found = words.flatten().dictionary_encode()
        parts: dict[str, bytes] = {}
        ids = [self._word(word, parts) for word in found.dictionary.to_pylist()]
        numbers = found.indices.to_numpy()
        for first, last in pairwise((words.offsets.to_numpy() - words.offsets[0].as_py()).tolist()):
            yield b"".join(map(ids.__getitem__, numbers[first:last].tolist())) + self.end

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.kind.char}", *ids)

    def _encode(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str, parts: dict[str, bytes]) -> bytes:
        """``parts`` keeps the ids of letters and of the punctuation after them."""
        stem = word.rstrip(".,;:!?|#$%&*").lower()
        if stem not in parts:
            if not stem.isalpha() or ord(max(stem)) >= LATIN:
                return self._encode(word)
            letters = stem if stem.isascii() else stem.translate(self.letters)
            parts[stem] = self._pack([t.id for t in self.tokenizer.model.tokenize(letters)])
        tail = word[len(stem):]
        if tail and tail not in parts:
            parts[tail] = self._encode(tail)
        return parts[stem] + parts[tail] if tail else parts[stem]


@lru_cache(maxsize=1)
def _encoder(path: str, end: int, by_word: bool) -> Encoder:
    """A Python worker keeps its encoder from task to task."""
    return Encoder(path, end, by_word)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and
                                  not path.startswith("file://") else path)


def _dictionary(samples: list[bytes]) -> bytes:
    """Empty if the sample is too small to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _codec(kind, dictionary: bytes, **options):
    return kind(dict_data=zstandard.ZstdCompressionDict(dictionary), **options) if dictionary else kind(**options)


def _write(folder: str, dictionary: bytes, tokenizer: str, end: int, by_word: bool):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer, end, by_word)
        pack = _codec(zstandard.ZstdCompressor, dictionary, level=3)
        system, root = _open(folder)
        head = struct.pack(HEAD, b"TIDS", 1, encode.kind.itemsize, hashlib.sha256(dictionary).digest())
        number, frames, ids, counts, size = 0, [], [], [], 0

        def flush() -> pa.RecordBatch:
            path = f"{TaskContext.get().partitionId():06d}-{number:04d}-{uuid.uuid4().hex}.tids"
            offsets = np.cumsum([len(head), *map(len, frames)], dtype=np.int64)
            with system.open_output_stream(f"{root}/{path}") as out:
                out.write(head)
                out.write(b"".join(frames))
                out.write(np.concatenate([np.array(ids, np.int64), offsets, np.array(counts, np.int64)]).tobytes())
                out.write(struct.pack(FOOT, len(ids), int(offsets[-1])))
            return pa.RecordBatch.from_pydict({
                "task": pa.array([TaskContext.get().partitionId()], pa.int32()), "shard": pa.array([number], pa.int32()),
                "path": [path], "docs": [len(ids)], "ids": [sum(counts)]})

        for batch in batches:
            for doc, data in zip(batch.column("id").to_pylist(), encode(batch.column("text"))):
                frames.append(pack.compress(data))
                ids.append(doc)
                counts.append(len(data) // encode.kind.itemsize)
                size += len(frames[-1])
                if size >= SHARD_BYTES:
                    yield flush()
                    number, frames, ids, counts, size = number + 1, [], [], [], 0
        if ids:
            yield flush()
    return task


def write_token_store(docs: DataFrame, folder: str, tokenizer: str, end: int, by_word: bool = False,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the ids, with ``end`` after each document, to the new ``folder``.

    ``tokenizer`` is a tokenizers JSON file that every executor can read.  A
    null text is an empty one.  Rows without an id come last; rows with the
    same id follow each other, ordered by a hash of the text.  An empty table
    gives an empty store.
    """
    spark = docs.sparkSession
    docs = keyed(docs, id_col, text_col)
    # The sample is drawn by key, so that only its own texts travel.
    drawn = docs.select("id", "tag").distinct().orderBy(F.xxhash64("id", "tag"), "id", "tag").limit(SAMPLE_DOCS)
    texts = docs.join(F.broadcast(drawn), ["id", "tag"]).select("id", "tag", F.substring("text", 1, SAMPLE_BYTES).alias("text"))
    sample = [row[2] for row in sorted(texts.distinct().collect())]
    dictionary = _dictionary(list(Encoder(tokenizer, end, by_word)(pa.array(sample, pa.string()))))
    system, root = _open(folder)
    system.create_dir(root, recursive=True)
    with system.open_output_stream(f"{root}/dictionary") as out:
        out.write(dictionary)
    (docs.repartitionByRange(shuffle_partitions(docs), "id", "tag").sortWithinPartitions("id", "tag")
     .select("id", "text").mapInArrow(_write(folder, dictionary, tokenizer, end, by_word), MANIFEST)
     .write.parquet(f"{folder}/manifest"))


def _load(system: fs.FileSystem, root: str) -> bytes:
    with system.open_input_stream(f"{root}/dictionary") as f:
        return f.read()


def _index(file, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    docs, at = struct.unpack(FOOT, file.read_at(struct.calcsize(FOOT), length - struct.calcsize(FOOT)))
    index = np.frombuffer(file.read_at(length - struct.calcsize(FOOT) - at, at), np.int64)
    return index[:docs], index[docs:2 * docs + 1], index[2 * docs + 1:]


def _unpacker(file, dictionary: bytes):
    magic, version, width, digest = struct.unpack(HEAD, file.read_at(struct.calcsize(HEAD), 0))
    if magic != b"TIDS" or version != 1 or digest != hashlib.sha256(dictionary).digest():
        raise ValueError("not a shard of this store: its format or dictionary differs")
    unpack = _codec(zstandard.ZstdDecompressor, dictionary)
    return lambda frame: np.frombuffer(unpack.decompress(frame), f"<u{width}")


def read_token_store(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (over the ids as little-endian 32-bit integers) and the ``ids`` unless left out."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        dictionary = _load(system, root)
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with system.open_input_file(f"{root}/{path}") as file:
                    docs, offsets, counts = _index(file, file.size())
                    unpack = _unpacker(file, dictionary)
                    starts = start + np.cumsum(counts) - counts
                    for first in range(0, len(docs), 1000):
                        last = min(first + 1000, len(docs))
                        data = file.read_at(int(offsets[last] - offsets[first]), int(offsets[first]))
                        ids = [unpack(data[offsets[k] - offsets[first]:offsets[k + 1] - offsets[first]]).astype("<u4")
                               for k in range(first, last)]
                        doc = docs[first:last]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc, mask=doc == NO_ID), pa.array(starts[first:last]),
                             pa.array([len(i) for i in ids], pa.int64()),
                             pa.array([zlib.crc32(i.tobytes()) for i in ids], pa.int64()),
                             pa.array([i.astype(np.int32) if with_ids else None for i in ids], pa.list_(pa.int32()))],
                            ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    order = Window.orderBy("task", "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.parquet(f"{folder}/manifest").select(
        "path", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("start"))
    return shards.repartition(shuffle_partitions(shards), "path").mapInArrow(
        task, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")


def read_document(folder: str, path: str, doc_id: int) -> np.ndarray:
    """The ids of one document of a shard, reading only the index and its frame."""
    system, root = _open(folder)
    with system.open_input_file(f"{root}/{path}") as file:
        docs, offsets, _ = _index(file, file.size())
        k = int(np.searchsorted(docs, doc_id))
        if k == len(docs) or docs[k] != doc_id:
            raise KeyError(doc_id)
        return _unpacker(file, _load(system, root))(file.read_at(int(offsets[k + 1] - offsets[k]), int(offsets[k])))
