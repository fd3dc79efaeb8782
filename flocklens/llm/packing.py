"""Pack tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and a rest.  All
pieces are then put together by a cutting-stock plan over the histogram of
their lengths, and each piece finds its place from its rank among the pieces
of its length class.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flocklens.llm.cutting import packing_plan
from flocklens.llm.encoding import SLICE_BYTES, Encoder
from flocklens.llm.records import wide_ids
from flocklens.llm.slices import slices
from flocklens.operators.common import materialize

SEQUENCE_TOKENS = 4096
GRAIN = 16  # lengths are planned in steps of this many tokens

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "part int, size int, nth long, id_bytes int, ids binary")
_PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("part", pa.int32()),
                    ("size", pa.int32()), ("nth", pa.int64()), ("id_bytes", pa.int32()),
                    ("ids", pa.binary())])


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int,
         room: int, grain: int) -> Iterator[pa.RecordBatch]:
    encode = Encoder(tokenizer)
    width = encode.id_bytes
    end = end_id.to_bytes(width, "little")
    part, seen = TaskContext.get().partitionId(), Counter()
    for batch in (b.slice(x, y - x) for b in batches for x, y in slices(b.column(1), SLICE_BYTES)):
        rows = []
        for doc_id, ids in zip(batch.column(0).to_pylist(), encode.encode_all(batch.column(1))):
            ids += end
            total = len(ids) // width
            for start in range(0, total, room):
                piece = ids[start * width:(start + room) * width]
                length = len(piece) // width
                size = -(-length // grain)
                rows.append((doc_id, start, length, zlib.crc32(wide_ids(piece, width)), total,
                             part, size, seen[size], width, piece))
                seen[size] += 1
        yield pa.record_batch([list(c) for c in zip(*rows)] or [[]] * len(_PIECE), schema=_PIECE)


def _slots(spark, plan: list[tuple[dict[int, int], int]]) -> DataFrame:
    """For each pattern and size in it, the ranks it takes and the sequences it fills."""
    rows, taken, sequence = [], Counter(), 0
    for pattern, copies in plan:
        place = 0
        for size in sorted(pattern, reverse=True):
            each = pattern[size]
            rows.append((size, taken[size], taken[size] + copies * each, each, sequence, place))
            taken[size] += copies * each
            place += each
        sequence += copies
    return spark.createDataFrame(rows, "slot_size int, first long, beyond long, each long, "
                                       "sequence long, place long")


def pack(docs: DataFrame, tokenizer: str, end_id: int, room: int = SEQUENCE_TOKENS,
         grain: int = GRAIN) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Columns:
    doc_id, start (ids of the document before the piece), length, ids_crc32,
    doc_tokens, sequence_id, offset (within the sequence, without gaps),
    id_bytes and ids (packed little-endian integers of that width).

    A null or empty text is one piece holding the end id.  Repeated rows are
    packed each by themselves.  An empty table gives no rows.

    ``room`` is a multiple of ``grain``.  The plan sees lengths rounded up to
    ``grain``, so it has at most ``room / grain`` sizes whatever the corpus.
    """
    spark = docs.sparkSession
    cut = partial(_cut, tokenizer=tokenizer, end_id=end_id, room=room, grain=grain)
    pieces = materialize(docs.select(F.col("doc_id").cast("long"), "text")
                         .mapInArrow(cut, PIECE_SCHEMA))
    per_part = materialize(pieces.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n")))
    histogram = {r["size"]: r["n"] for r in
                 per_part.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(spark, packing_plan(histogram, room // grain))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_part.select("size", "part", F.coalesce(F.sum("n").over(before), F.lit(0))
                            .alias("base"))
    rank = F.col("base") + F.col("nth")
    nth = rank - F.col("first")
    placed = (pieces.select("part", "size", "nth", "length").join(bases, ["size", "part"])
              .join(F.broadcast(slots), (F.col("size") == F.col("slot_size"))
                    & (rank >= F.col("first")) & (rank < F.col("beyond")))
              .select("part", "size", "nth", "length",
                      (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                      (F.col("place") + nth % F.col("each")).alias("place")))
    earlier = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1)
    places = placed.select("part", "size", "nth", "sequence_id",
                           F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
    return (pieces.join(places, ["part", "size", "nth"])
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                    "offset", "id_bytes", "ids"))
