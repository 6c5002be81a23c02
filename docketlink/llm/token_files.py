"""Token ids in binary files, each id in as few bits as the vocabulary needs.

A file holds, little-endian: the magic bytes; five 64-bit numbers (bits per id,
ids per block, ids, documents, blocks); the document ids; where each document
starts, counted in ids, and the end; the byte offset of each block; the packed
blocks. 32 ids of ``b`` bits fill ``b`` 32-bit words, so numpy packs and unpacks
whole blocks at once, and any range of ids is read from its own blocks alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketlink.llm.tokens import worker_encoder
from docketlink.sources.sinks import write_and_reload

MAGIC = b"TOKBITS1"
BLOCK_IDS = 4096
_LANES = 32
#: Numbers of these many bits are packed as they stand in memory.
_WHOLE_BYTES = {8: "<u1", 16: "<u2", 32: "<u4"}
#: Stands for a null doc_id in files.
NO_ID = -(2**63)


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id from 0 to ``vocabulary - 1``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, padded with zeros to a multiple of 32 ids."""
    if bits in _WHOLE_BYTES:
        return np.pad(ids, (0, -len(ids) % _LANES)).astype(_WHOLE_BYTES[bits]).tobytes()
    rows = np.zeros((-(-len(ids) // _LANES), _LANES), dtype=np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(rows), bits + 1), dtype=np.uint64)
    for lane in range(_LANES):
        word, shift = divmod(lane * bits, 32)
        moved = rows[:, lane] << np.uint64(shift)
        words[:, word] |= moved & np.uint64(0xFFFFFFFF)
        words[:, word + 1] |= moved >> np.uint64(32)
    return words[:, :bits].astype("<u4").tobytes()


def unpack(data: bytes | memoryview, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed ``data``."""
    if bits in _WHOLE_BYTES:
        return np.frombuffer(data, _WHOLE_BYTES[bits], count).astype("<u4")
    words = np.frombuffer(data, dtype="<u4").reshape(-1, bits).astype(np.uint64)
    words = np.concatenate([words, np.zeros((len(words), 1), dtype=np.uint64)], axis=1)
    ids = np.empty((len(words), _LANES), dtype="<u4")
    for lane in range(_LANES):
        word, shift = divmod(lane * bits, 32)
        pair = words[:, word] | (words[:, word + 1] << np.uint64(32))
        ids[:, lane] = (pair >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return ids.reshape(-1)[:count]


def to_file(doc_ids: list[int], texts: list[bytes], bits: int) -> bytes:
    """One file from documents given as unsigned 32-bit ids."""
    ids = np.frombuffer(b"".join(texts), dtype="<u4")
    starts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in texts], dtype=np.int64)])
    blocks = [pack(ids[at : at + BLOCK_IDS], bits) for at in range(0, len(ids), BLOCK_IDS)]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in blocks], dtype=np.int64)])
    head = np.array([bits, BLOCK_IDS, len(ids), len(texts), len(blocks)], dtype="<i8")
    index = [head, np.array(doc_ids, dtype="<i8"), starts.astype("<i8"), offsets.astype("<i8")]
    return MAGIC + b"".join(x.tobytes() for x in index) + b"".join(blocks)


class TokenFile:
    """Random access to the ids of one file's bytes."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        self.bits, self._block, self.n_ids, n_docs, n_blocks = np.frombuffer(data, "<i8", 5, 8).tolist()
        self.doc_ids = np.frombuffer(data, "<i8", n_docs, 48)
        self.starts = np.frombuffer(data, "<i8", n_docs + 1, 48 + 8 * n_docs)
        at = 48 + 8 * (2 * n_docs + 1)
        self._offsets = np.frombuffer(data, "<i8", n_blocks + 1, at)
        self._blocks = memoryview(data)[at + 8 * (n_blocks + 1) :]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``, read from the blocks that hold them."""
        if stop <= start:
            return np.empty(0, dtype="<u4")
        first, last = start // self._block, -(-stop // self._block)
        data = self._blocks[self._offsets[first] : self._offsets[last]]
        return unpack(data, self.bits, stop - first * self._block)[start - first * self._block :]

    def document(self, row: int) -> np.ndarray:
        return self.ids(int(self.starts[row]), int(self.starts[row + 1]))


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, vocabulary: int, file_ids: int = 4_000_000
) -> DataFrame:
    """Encode all texts and write them in ascending doc_id order; returns file names with their ids.

    Every document ends with ``end_id``; a null text has no other id, and a null doc_id
    comes first and stays null. An empty table gives no files. ``folder`` must
    be reachable by all executors. A file's name and content follow from its place
    in the order, so a task that runs again writes the same file.
    """
    bits = bits_for(vocabulary)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{path}/ids", recursive=True)
        encoder, end = worker_encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        part, files = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        texts: list[bytes] = []
        waiting = 0

        def flush() -> pd.DataFrame:
            name = f"{part:06d}-{files:06d}.tok"
            with store.open_output_stream(f"{path}/ids/{name}.{TaskContext.get().taskAttemptId()}.open") as out:
                out.write(to_file(doc_ids, texts, bits))
            store.move(f"{path}/ids/{name}.{TaskContext.get().taskAttemptId()}.open", f"{path}/ids/{name}")
            return pd.DataFrame({"file": [name], "n_ids": [waiting]})

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encoder.many(batch["text"]), strict=True):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                waiting += len(texts[-1]) // 4
                if waiting >= file_ids:
                    yield flush()
                    files, doc_ids, texts, waiting = files + 1, [], [], 0
        if texts:
            yield flush()

    ordered = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return write_and_reload(ordered.mapInPandas(write, "file string, n_ids long"), f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a written folder: doc_id, start (ids before it) and ids as 32-bit bytes."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["file"], batch["content"], strict=True):
                file = TokenFile(content)
                ids = file.ids(0, file.n_ids)
                for at in range(0, len(file.doc_ids), 500):
                    rows = range(at, min(at + 500, len(file.doc_ids)))
                    yield pd.DataFrame(
                        {"name": name, "doc_id": file.doc_ids[at : at + 500], "in_file": file.starts[rows.start : rows.stop], "ids": [ids[file.starts[r] : file.starts[r + 1]].tobytes() for r in rows]}
                    )

    files = spark.read.parquet(f"{folder}/files")
    if files.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, ids binary")
    before = F.sum("n_ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    offsets = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    content = spark.read.format("binaryFile").option("pathGlobFilter", "*.tok").load(f"{folder}/ids")
    named = content.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    found = named.mapInPandas(read, "name string, doc_id long, in_file long, ids binary")
    return found.join(offsets, found["name"] == offsets["file"]).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), (F.col("before") + F.col("in_file")).alias("start"), "ids"
    )
