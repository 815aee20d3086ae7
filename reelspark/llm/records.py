"""Token ids as length-delimited binary records with a separate offset index.

A record is framed as

    length   uint64   bytes of the payload
    check    uint32   masked checksum of the length
    payload           document id (int64), bytes per id (uint8), then the token ids
    check    uint32   masked checksum of the payload

all little-endian. A checksum is the CRC-32 of the bytes, rotated and shifted
by a constant, so that a record which itself holds checksums stays safe. Ids
take two bytes each in records where all of them fit, else four.

The index has one row per record with its file and offset: readers can fetch
records in any order. Files appear in the index only once their task is done,
so a repeated task leaves at most an unused file.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HEAD, TAIL, PAYLOAD = struct.Struct("<QI"), struct.Struct("<I"), struct.Struct("<qB")
INDEX = "doc_id BIGINT, file STRING, offset BIGINT, length BIGINT, n_tokens BIGINT, part INT, place BIGINT"
READ = "doc_id BIGINT, start BIGINT, tokens BINARY"
FILE_BYTES = 16 << 20


def masked_check(data: bytes) -> int:
    """CRC-32, rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """The payload between its length and its checksums."""
    length = struct.pack("<Q", len(payload))
    return b"".join([length, TAIL.pack(masked_check(length)), payload, TAIL.pack(masked_check(payload))])


def unframe(record: bytes) -> bytes:
    """The payload of a record; raises ValueError if a length or checksum is wrong."""
    length, check = HEAD.unpack_from(record)
    payload = record[HEAD.size : HEAD.size + length]
    if masked_check(record[:8]) != check or len(record) != HEAD.size + length + TAIL.size or masked_check(payload) != TAIL.unpack(record[-4:])[0]:
        raise ValueError("damaged record")
    return payload


def serialize(doc_id: int, tokens: bytes) -> bytes:
    """The payload for a document and its little-endian uint32 ids."""
    ids = token_array(tokens)
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return PAYLOAD.pack(doc_id, width) + ids.astype(f"<u{width}").tobytes()


def deserialize(payload: bytes) -> tuple[int, bytes]:
    """The document id and the uint32 ids of a payload."""
    doc_id, width = PAYLOAD.unpack_from(payload)
    return doc_id, np.frombuffer(payload, f"<u{width}", offset=PAYLOAD.size).astype("<u4").tobytes()


def token_array(tokens: bytes) -> np.ndarray:
    """The ids of a record as an array."""
    return np.frombuffer(tokens, "<u4")


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{os.path.abspath(uri)}")


def write_records(docs: DataFrame, folder: str, encode: Callable[[pa.Array], list[bytes]]) -> DataFrame:
    """Encode every text and write all documents to record files in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``encode``
    turns texts into the bytes of their uint32 ids. ``folder`` must be shared by all
    executors; the index goes to ``folder/index`` and is returned with ``start``, the
    ids of all documents before each one. Null texts count as empty, repeated rows
    are all written, null ids come first as id 0, and an empty table gives an empty index.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, place = TaskContext.get().partitionId(), 0
        system, path = _open_folder(folder)
        system.create_dir(path, recursive=True)
        name = f"part-{part:05d}-{uuid.uuid4().hex}.records"
        offset = 0
        with system.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                ids = batch["doc_id"].fill_null(0)
                rows = []
                for doc_id, tokens in zip(ids.to_pylist(), encode(batch["text"].fill_null("")), strict=True):
                    record = frame(serialize(doc_id, tokens))
                    out.write(record)
                    rows.append((doc_id, name, offset, len(record), len(tokens) // 4, part, place))
                    offset += len(record)
                    place += 1
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[c.split()[0] for c in INDEX.split(", ")])

    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.select("doc_id", "text").repartitionByRange(total // FILE_BYTES + 1, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: where it lies, and the ids of all records before it."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        F.col("part").alias("of"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    inner = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    return index.withColumn("inner", inner).join(files, F.col("part") == F.col("of")).select(
        *[c.split()[0] for c in INDEX.split(", ")], (F.col("earlier") + F.col("inner") - F.col("n_tokens")).alias("start"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, tokens)`` of every index row, in the order of the index; checksums are verified."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)
        name, source = None, None
        for batch in batches:
            for begin in range(0, len(batch), 256):
                rows = batch.slice(begin, 256)
                ids, tokens = [], []
                for file, offset, length in zip(*[rows[c].to_pylist() for c in ("file", "offset", "length")], strict=True):
                    if file != name:
                        name, source = file, system.open_input_file(f"{path}/{file}")
                    doc_id, found = deserialize(unframe(source.read_at(length, offset)))
                    ids.append(doc_id)
                    tokens.append(found)
                yield pa.record_batch([pa.array(ids, pa.int64()), rows["start"], pa.array(tokens, pa.binary())], names=["doc_id", "start", "tokens"])

    return index.select("file", "offset", "length", "start").mapInArrow(read, READ)
