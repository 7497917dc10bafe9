"""Token ids in packed binary files that can be read at any document.

A file holds its ids one after the other, each in the fewest bits that fit the vocabulary, in
blocks of a fixed number of ids. A block starts at a whole byte, so its place follows from its
number, and it is unpacked by numpy at once. The index at the end lists the documents' ids and
where each ends.

File: ``TOKB``; packed blocks; the documents' ids (int64), then their ends in the file (int64, in
token ids); and, last, four int64: bits, ids per block, documents, token ids. All little-endian but
the packed bits, which run from the highest bit down.
"""

from __future__ import annotations

import os
import string
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.llm.files import open_folder
from aerocast.session import cut_lineage, new_scratch_path

MAGIC = b"TOKB"
BLOCK_IDS = 65536
END_ID = 1
CACHED_WORDS = 250_000
WORDS_AT_ONCE = 4096
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, highest bit first, filled up to a whole byte."""
    if bits in (8, 16, 32):
        return ids.astype(f">u{bits // 8}").tobytes()
    unpacked = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)[:, 32 - bits:]
    return np.packbits(unpacked).tobytes()


def unpack(data: bytes, n: int, bits: int) -> np.ndarray:
    """The first ``n`` ids of ``data``, as unsigned 32-bit integers."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f">u{bits // 8}", n).astype("<u4")
    wide = np.zeros((n, 32), np.uint8)
    wide[:, 32 - bits:] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits).reshape(n, bits)
    return np.packbits(wide).view(">u4").astype("<u4")


class TokenFileWriter:
    """Writes documents' token ids to an open binary file."""

    def __init__(self, out, bits: int, block_ids: int = BLOCK_IDS):
        self.out, self.bits, self.block_ids = out, bits, block_ids
        self.doc_ids, self.ends, self.n, self.rest = [], [], 0, np.zeros(0, "<u4")
        out.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.n += len(ids)
        self.doc_ids.append(np.iinfo(np.int64).min if doc_id is None else doc_id)
        self.ends.append(self.n)
        rest = np.concatenate([self.rest, ids])
        whole = len(rest) - len(rest) % self.block_ids
        for at in range(0, whole, self.block_ids):
            self.out.write(pack(rest[at:at + self.block_ids], self.bits))
        self.rest = rest[whole:]

    def close(self) -> None:
        self.out.write(pack(self.rest, self.bits))
        for part in (self.doc_ids, self.ends, [self.bits, self.block_ids, len(self.ends), self.n]):
            self.out.write(np.array(part, "<i8").tobytes())
        self.out.close()


class TokenFile:
    """Reads single documents or all of them from an open token file."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        self.bits, self.block_ids, docs, self.n = np.frombuffer(file.read_at(32, size - 32), "<i8").tolist()
        index = np.frombuffer(file.read_at(16 * docs, size - 32 - 16 * docs), "<i8")
        self.doc_ids, self.ends = index[:docs], index[docs:]

    def ids(self, start: int, end: int) -> np.ndarray:
        """The token ids from ``start`` up to ``end``, unpacking only the blocks that hold them."""
        first, last = start // self.block_ids, -(-end // self.block_ids)
        block_bytes = -(-self.block_ids * self.bits // 8)
        data = self.file.read_at((last - first) * block_bytes, len(MAGIC) + first * block_bytes)
        parts = []
        for k in range(first, last):
            n = min(self.block_ids, self.n - k * self.block_ids)
            parts.append(unpack(data[(k - first) * block_bytes:], n, self.bits))
        ids = np.concatenate(parts) if parts else np.zeros(0, "<u4")
        return ids[start - first * self.block_ids:end - first * self.block_ids]

    def document(self, k: int) -> np.ndarray:
        """The token ids of the file's document number ``k``."""
        return self.ids(int(self.ends[k - 1]) if k else 0, int(self.ends[k]))

    def documents(self, ids_at_once: int = 1 << 22) -> Iterator[tuple[int | None, np.ndarray]]:
        """Every document's id and token ids, reading neighbours together."""
        k = 0
        while k < len(self.ends):
            start = int(self.ends[k - 1]) if k else 0
            to = max(k + 1, int(np.searchsorted(self.ends, start + ids_at_once)))
            ids = self.ids(start, int(self.ends[to - 1]))
            for i in range(k, to):
                own = ids[(int(self.ends[i - 1]) if i else 0) - start:int(self.ends[i]) - start]
                yield None if self.doc_ids[i] == np.iinfo(np.int64).min else int(self.doc_ids[i]), own
            k = to


class WordEncoder:
    """Token ids of texts under a tokenizer that never joins characters across white space.

    Each word between ASCII white space is encoded once and remembered; without its case and apart
    from the punctuation after it, if the tokenizer ignores the one and splits off the other. Once
    ``cached_words`` are remembered, they make way for new ones, but those met again meanwhile stay.
    """

    def __init__(self, tokenizer_path: str, cached_words: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.cached_words = cached_words
        self.recent: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        letters = string.ascii_letters
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ignores_case = normalizer is not None and normalizer.normalize_str(letters) == letters.lower()
        self.splits_punctuation = splitter is not None and all(
            len(splitter.pre_tokenize_str(f"{end}{chr(mark)}")) == 2 for end in "a0" for mark in PUNCTUATION)

    @property
    def bits(self) -> int:
        """The fewest bits that hold every id of the vocabulary."""
        return max(1, (self.tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length())

    def parts(self, word: bytes) -> tuple[bytes, bytes]:
        """Two parts whose ids, one after the other, are the word's; the second may be empty."""
        if self.ignores_case and word.isascii():
            word = word.lower()
        if self.splits_punctuation:
            body = word.rstrip(PUNCTUATION)
            # Other marks than ASCII ones may form one token with the punctuation after them.
            if body[-1:].isalnum():
                return body, word[len(body):]
        return word, b""

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of a UTF-8 text."""
        words = text.split()
        distinct = set(words)
        lower = text.lower()
        # Added tokens are found in the text as it stands, so words of a text that may hold one stay whole.
        split = (lambda w: (w, b"")) if any(token in lower for token in self.added) else self.parts
        parts = {w: split(w) for w in distinct if w not in self.recent}
        new = {p for pair in parts.values() for p in pair if p not in self.recent}
        if len(self.recent) + len(new) > self.cached_words:
            self.earlier, self.recent = self.recent, {}
            parts = {w: split(w) for w in distinct}
            new = {p for pair in parts.values() for p in pair}
        self.recent.update([(p, self.earlier[p]) for p in new if p in self.earlier])
        unseen = [p for p in new if p not in self.recent]
        for at in range(0, len(unseen), WORDS_AT_ONCE):
            some = unseen[at:at + WORDS_AT_ONCE]
            found = self.tokenizer.encode_batch_fast([p.decode() for p in some], add_special_tokens=False)
            self.recent.update(zip(some, [array("I", e.ids).tobytes() for e in found]))
        ids = {w: self.recent[w] for w in distinct if w not in parts}
        ids.update([(w, self.recent[body] + self.recent[end]) for w, (body, end) in parts.items()])
        return np.frombuffer(b"".join([ids[w] for w in words]), "<u4")


@cache
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """The encoder of this Python worker, whose remembered words serve all of its tasks."""
    return WordEncoder(tokenizer_path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode whole texts and write them in ascending order of id; each document ends with ``end_id``.

    Every task writes files of its own names, and only those of the attempts that succeeded are in
    the returned table: ``file_no`` (their order), ``file``, ``start`` (token ids in earlier files),
    ``n_tokens`` and ``n_documents``. Null and empty texts have the end id alone. A null id comes
    first; rows that repeat an id follow each other by text.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = writer = None
        for batch in batches:
            for part, doc_id, text in zip(*(batch.column(c) for c in (0, 1, 2))):
                if writer is None:
                    encoder = word_encoder(tokenizer_path)
                    end = np.array([end_id], "<u4")
                    system, inside = open_folder(folder)
                    system.create_dir(inside, recursive=True)
                    name, number = f"part-{part.as_py():06d}-{uuid.uuid4().hex}.tok", part.as_py()
                    out = system.open_output_stream(f"{inside}/{name}")
                    writer = TokenFileWriter(out, encoder.bits)
                data = text.as_buffer() if text.is_valid else b""
                writer.add(doc_id.as_py(), np.concatenate([encoder.encode(bytes(data or b"")), end]))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"part": number, "file": f"{folder}/{name}", "n_tokens": writer.n,
                                               "n_documents": len(writer.ends)}])

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Spark draws a sample of the partitioning columns to the driver: the start of a text is enough to order by there.
    ordered = ordered.repartitionByRange("id", F.substring("text", 1, 32))
    ordered = ordered.sortWithinPartitions("id", "text").select(F.spark_partition_id().alias("part"), "id", "text")
    files = cut_lineage(ordered.mapInArrow(write, "part long, file string, n_tokens long, n_documents long"), "token-file-list")
    # One row per file.
    order = Window.orderBy("part")
    before = F.coalesce(F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return files.select(F.row_number().over(order).alias("file_no"), "file", before.alias("start"), "n_tokens", "n_documents")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the listed files: ``doc_id``, ``start`` (token ids before it), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, start in zip(frame["file"], frame["start"]):
                system, inside = open_folder(path)
                with system.open_input_file(inside) as file:
                    rows = []
                    for doc_id, ids in TokenFile(file).documents():
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield out.astype({"doc_id": "Int64"})

    n = max(1, files.count())
    return files.repartition(n, "file_no").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(docs: DataFrame, tokenizer_path: str, folder: str | None = None) -> DataFrame:
    """Write ``docs`` as token files below ``folder`` (default: a new scratch folder) and read them back."""
    folder = folder or new_scratch_path(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, folder, tokenizer_path))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the written token files."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenize_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
