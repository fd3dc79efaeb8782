"""Token ids of documents in framed binary record files with an offset index.

Record layout, all numbers little-endian::

    uint64  length of the payload
    uint32  masked CRC-32 of those 8 bytes
    payload: 1 byte (1: the id below is set), int64 document id,
             1 byte width of a token id (2 or 4), token ids
    uint32  masked CRC-32 of the payload

A mask keeps checksums apart from data that holds checksums itself: the CRC is
rotated right by 15 bits and 0xA282EAD8 is added.

The index is a Parquet table with one row per record, so a reader can fetch
records in any order.  It names the files of successful tasks only; a file left
by a lost task is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flocklens.llm.encoding import Encoder
from flocklens.llm.slices import SLICE_BYTES
from flocklens.llm.storage import open_storage
from flocklens.operators.common import materialize

INDEX_SCHEMA = ("doc_id long, file string, offset long, size long, "
                "n_tokens long, first_token long")
RECORD_SCHEMA = "doc_id long, file string, first_token long, id_bytes int, ids binary"
_INDEX = pa.schema([("doc_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()),
                    ("size", pa.int64()), ("n_tokens", pa.int64()), ("first_token", pa.int64())])
_RECORD = pa.schema([("doc_id", pa.int64()), ("file", pa.string()), ("first_token", pa.int64()),
                     ("id_bytes", pa.int32()), ("ids", pa.binary())])
_HEAD, _CRC, _BODY = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<BqB")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, id_bytes: int) -> bytes:
    """One record as it stands in a file."""
    body = _BODY.pack(doc_id is not None, doc_id or 0, id_bytes) + ids
    head = _HEAD.pack(len(body))
    return b"".join((head, _CRC.pack(masked_crc(head)), body, _CRC.pack(masked_crc(body))))


def unframe(record: bytes) -> tuple[int | None, int, bytes]:
    """Document id, width of a token id, and the ids; raises on a damaged record."""
    head, body = record[:8], record[12:-4]
    if (len(record) < 16 or _HEAD.unpack(head)[0] != len(body)
            or _CRC.unpack(record[8:12])[0] != masked_crc(head)
            or _CRC.unpack(record[-4:])[0] != masked_crc(body)):
        raise ValueError("damaged record")
    known, doc_id, id_bytes = _BODY.unpack(body[:_BODY.size])
    return (doc_id if known else None), id_bytes, body[_BODY.size:]


def _write_part(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str,
                end_id: int) -> Iterator[pa.RecordBatch]:
    encode = Encoder(tokenizer)
    end = end_id.to_bytes(encode.id_bytes, "little")
    files, root = open_storage(folder)
    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.records"
    out, offset, tokens = None, 0, 0
    try:
        for batch in batches:
            if out is None:
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(f"{root}/{name}")
            doc_ids, offsets, sizes, counts, firsts = batch.column(0).to_pylist(), [], [], [], []
            for doc_id, ids in zip(doc_ids, encode.encode_all(batch.column(1))):
                ids += end
                record = frame(doc_id, ids, encode.id_bytes)
                out.write(record)
                offsets.append(offset)
                sizes.append(len(record))
                counts.append(len(ids) // encode.id_bytes)
                firsts.append(tokens)
                offset += len(record)
                tokens += counts[-1]
            yield pa.record_batch([doc_ids, [name] * len(doc_ids), offsets, sizes, counts, firsts],
                                  schema=_INDEX)
    finally:
        if out is not None:
            out.close()


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write every document's token ids to ``folder``; return the offset index.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Files
    hold the documents in ascending id order, each file a range of ids.  A
    null or empty text gives a record with the end id alone, a null id sorts
    first, repeated rows give repeated records, and an empty table no files.
    """
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text"))
               .repartitionByRange(F.col("doc_id").asc_nulls_first())
               .sortWithinPartitions(F.col("doc_id").asc_nulls_first()))
    write = partial(_write_part, folder=folder, tokenizer=tokenizer, end_id=end_id)
    return materialize(ordered.mapInArrow(write, INDEX_SCHEMA))


def _read_part(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, root = open_storage(folder)
    name, source = None, None
    for batch in batches:
        rows, held = [], 0
        for file, offset, size, first in zip(*(c.to_pylist() for c in batch.columns)):
            if file != name:
                if source is not None:
                    source.close()
                name, source = file, files.open_input_file(f"{root}/{file}")
            doc_id, width, ids = unframe(source.read_at(size, offset))
            rows.append((doc_id, file, first, 4, wide_ids(ids, width)))
            held += len(rows[-1][-1])
            if held >= SLICE_BYTES:
                yield _records(rows)
                rows, held = [], 0
        yield _records(rows)
    if source is not None:
        source.close()


def _records(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([list(c) for c in zip(*rows)] or [[]] * 5, schema=_RECORD)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists, in its order, checking each one.

    ``index`` may be filtered or shuffled.  ``ids`` holds token ids as packed
    little-endian integers of ``id_bytes`` bytes: always four, whatever their width
    in the file.
    """
    return (index.select("file", "offset", "size", "first_token")
            .mapInArrow(partial(_read_part, folder=folder), RECORD_SCHEMA))


def wide_ids(ids: bytes, id_bytes: int) -> bytes:
    """Packed ids of any width as little-endian unsigned 32-bit integers."""
    return ids if id_bytes == 4 else np.frombuffer(ids, "<u2").astype("<u4").tobytes()


def record_digests(records: DataFrame) -> DataFrame:
    """Per record of :func:`read_records`: how many ids, their checksum, and the ids of all records before it."""
    rows = materialize(records.select(
        "doc_id", "file", "first_token",
        F.floor(F.octet_length("ids") / F.col("id_bytes")).alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))
    files = rows.groupBy("file").agg(F.min("doc_id").alias("lowest"),
                                     F.count("doc_id").alias("known"),
                                     F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy(F.col("lowest").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    bases = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return rows.join(bases, "file").select(
        "doc_id", (F.col("base") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32")
