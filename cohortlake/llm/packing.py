"""Packing tokenized documents into training sequences of a fixed capacity.

A document is its token ids followed by one separator id. Only documents longer
than a sequence are cut: into pieces of full length, of which the first may be
shorter. Packing needs the lengths alone, and there are at most ``capacity`` of
them, so the packing is planned on the driver from a count per length, whatever
the number of documents; tasks then look up the place of each piece by its rank
among pieces of equal length.

The plan matches large pieces first: of those above a third of the capacity at
most two fit together, so each is paired with the largest partner that still
fits. Smaller pieces, the largest first, then go where they leave the least room.
"""

from __future__ import annotations

import bisect
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.llm.byte_bpe import ByteBPE
from cohortlake.llm.tables import share, stage_with_row_ids, table
from cohortlake.llm.text_arrays import blocks

CAPACITY = 2048
_PIECE = "piece int, start long, length long, ids_crc32 long, ids binary"


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str) -> ByteBPE:
    return ByteBPE(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                 text: str = "text", capacity: int = CAPACITY, separator: int = 0,
                 with_ids: bool = True) -> DataFrame:
    """One row per piece of each document: id_column, piece, start, length, ids_crc32, ids.

    ``ids`` are the piece's token ids as little-endian 32-bit integers, or null
    without ``with_ids``. A null text counts as empty and yields the separator alone.
    ``tokenizer_file`` is read on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = share(docs.sparkSession, f.read())
    rows = docs.select(F.col(id_column), F.coalesce(F.col(text), F.lit("")).alias("_text"))

    def encode(batches):
        bpe = _tokenizer(shared.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in blocks(np.array([len(t) for t in texts], np.int64), 1 << 22):
                ids, bounds = bpe.encode(texts[a:b])
                out = []
                for i in range(b - a):
                    own = np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(separator))
                    n = len(own)
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    for k, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
                        raw = own[lo:hi].astype("<u4").tobytes()
                        out.append((a + i, k, lo, hi - lo, zlib.crc32(raw),
                                    raw if with_ids else None))
                row, *columns = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)),
                     *(pa.array(c, t) for c, t in zip(columns, (
                         pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                    names=[id_column, "piece", "start", "length", "ids_crc32", "ids"])

    schema = T.StructType([rows.schema[0], *T.StructType.fromDDL(_PIECE).fields])
    return rows.mapInArrow(encode, schema)


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY
                 ) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, given how many there are.

    A row (length, first, count, each, sequence, offset) says: the ``count`` pieces
    of that length from rank ``first`` on fill consecutive sequences from
    ``sequence`` on, ``each`` in a sequence, one behind another from ``offset`` on.
    """
    plan: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left: runs (first sequence, how many)
    rooms: list[int] = []
    left, placed = dict(counts), dict.fromkeys(counts, 0)
    sequences = 0

    def put(length: int, count: int, each: int, sequence: int, offset: int) -> None:
        plan.append((length, placed[length], count, each, sequence, offset))
        placed[length] += count
        left[length] -= count

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in gaps:
                bisect.insort(rooms, room)
            gaps.setdefault(room, []).append((first, count))

    large = sorted((n for n in counts if 3 * n > capacity and counts[n]), reverse=True)
    for length in large:
        for partner in large:
            if not left[length]:
                break
            if partner > length or length + partner > capacity or not left[partner]:
                continue
            pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
            if pairs:
                put(length, pairs, 1, sequences, 0)
                put(partner, pairs, 1, sequences, length)
                leave(capacity - length - partner, sequences, pairs)
                sequences += pairs
        if alone := left[length]:
            put(length, alone, 1, sequences, 0)
            leave(capacity - length, sequences, alone)
            sequences += alone

    for length in sorted((n for n in counts if 3 * n <= capacity and counts[n]), reverse=True):
        while left[length]:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                fresh = -(-left[length] // (capacity // length))
                leave(capacity, sequences, fresh)
                sequences += fresh
                continue
            room = rooms[at]
            first, count = gaps[room].pop()
            if not gaps[room]:
                del gaps[room]
                rooms.pop(at)
            each = min(room // length, left[length])
            full = min(count, left[length] // each)
            put(length, full * each, each, first, capacity - room)
            leave(room - each * length, first, full)
            leave(room, first + full, count - full)
    return plan


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs a column ``length`` up to capacity.

    Ranks among equal lengths are counted within small random groups, and a
    group's count is added to those behind it, so no length gathers in one task.
    """
    rows = stage_with_row_ids(pieces, "pieces", "_row")
    groups = rows.count() // 10_000 + 1
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    sizes = rows.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(
        Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group",
                         F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        plan_packing(counts, capacity),
        "length long, _first long, _count long, _each long, _sequence long, _offset long")
    ranked = rows.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_group").orderBy("_row")) - 1)
    ranked = ranked.join(sizes, ["length", "_group"]).withColumn(
        "_rank", F.col("_rank") + F.col("_before"))
    within = F.col("_rank") - F.col("_first")
    return (ranked.alias("r").join(F.broadcast(plan).alias("p"), (
                F.col("r.length") == F.col("p.length"))
                & (F.col("_rank") >= F.col("_first")) & (within < F.col("_count")))
            .select(*[F.col(f"r.{c}") for c in pieces.columns],
                    (F.col("_sequence") + F.floor(within / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + within % F.col("_each") * F.col("r.length"))
                    .alias("offset")))


def build_sequences(placed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per sequence: sequence_id, ids (binary), and the documents in it in order.

    ``placed`` are pieces with their ids, placed by ``place_pieces``.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", F.col(id_column).alias("id"), "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"),
        F.col("parts.id").alias(id_column + "s"))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Every piece of every document with its place: the columns of the token pieces,
    without the ids, and ``sequence_id`` and ``offset``."""
    pieces = token_pieces(docs, tokenizer_file or tokenizer_path(), with_ids=False).drop("ids")
    return place_pieces(pieces)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into as few 2048-token sequences as best-fit packing finds."""
    return pack_documents(table(spark, tables_dir, "documents"))
