"""Packing documents into training sequences of a fixed length, by minimum
bin slack: for each sequence, the fullest combination of the lengths at hand.

Each task packs the documents of its own input split while it encodes them.
Only the few pieces that leave a sequence unfilled are shuffled, to be packed
with those of other tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .folders import written
from .memory import releasing
from .word_encoder import ID_TYPE, slices, word_encoder

PIECES = ("doc_id long, piece int, start long, length long, ids binary, "
          "sequence_id long, offset long")
SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids", pa.binary()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64())])
SECOND_PASS = 1 << 62  # first number of the sequences that several tasks share


def fullest(counts: dict[int, int], capacity: int) -> list[int]:
    """The lengths of one bin: the largest one at hand, and with it the
    combination of others that leaves the least room.

    ``counts`` holds how often each length is available.  Bit ``s`` of a
    bitset says that some combination adds up to ``s``.
    """
    lengths = sorted((n for n, c in counts.items() if c), reverse=True)
    chosen, room = lengths[0], capacity - lengths[0]
    reach, steps, limit = 1, [], (1 << room + 1) - 1
    for length in lengths:
        if length > room:
            continue
        for _ in range(min(counts[length] - (length == chosen), room // length)):
            wider = reach | reach << length & limit
            if wider == reach:
                break
            steps.append((reach, length))
            reach = wider
        if reach >> room & 1:
            break
    total, found = reach.bit_length() - 1, [chosen]
    for before, length in reversed(steps):
        if not before >> total & 1:
            found.append(length)
            total -= length
    return found


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of positions in ``lengths``; each length is at most ``capacity``."""
    at, counts = defaultdict(list), {}
    for i, n in enumerate(lengths):
        at[n].append(i)
    counts = {n: len(x) for n, x in at.items()}
    bins, left = [], len(lengths)
    while left:
        own = fullest(counts, capacity)
        for n in own:
            counts[n] -= 1
            if not counts[n]:
                del counts[n]
        bins.append([at[n].pop() for n in own])
        left -= len(own)
    return bins


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   buffered: int = 1 << 21, keep_words: bool = True) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text): its place in its
    document, its ids (little-endian unsigned 32-bit), and its sequence and
    offset there.

    Every document's ids are followed by ``end_id``; only documents longer
    than ``capacity`` are cut.  A task packs whenever it holds ``buffered``
    ids.  What it can't fill a sequence with is packed once more together with
    that of all other tasks, so splits don't matter.  A null text is empty,
    repeated and missing doc_ids are packed like others, and an empty table
    gives no rows.  Other columns are ignored.

    With ``keep_words``, Python workers remember the ids of words for their
    next tasks.  Without, they start anew each time and hold less memory while
    other work goes on.
    """
    width = capacity * ID_TYPE.itemsize

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], ID_TYPE).tobytes()
        for batch in batches:
            for part in slices(batch):
                own = part.to_pydict()
                for doc, ids in zip(own["doc_id"], encoder.encode([t or "" for t in own["text"]])):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), width)):
                        yield doc, k, k * capacity, ids[at:at + width]
        if not keep_words:
            encoder.forget()

    def left_over(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[batch[c].to_pylist() for c in ("doc_id", "piece", "start", "ids")])

    first = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        releasing(lambda batches: _sequences(encoded(batches), capacity, buffered, 0, False)), PIECES), "packed")
    open_pieces = first.where("sequence_id is null")
    tasks = 1 + (open_pieces.agg(F.sum("length")).first()[0] or 0) // buffered
    again = open_pieces.repartition(tasks).mapInArrow(
        releasing(lambda batches: _sequences(left_over(batches), capacity, buffered, SECOND_PASS, True)), PIECES)
    return first.where("sequence_id is not null").unionByName(again)


def _sequences(pieces: Iterator[tuple], capacity: int, buffered: int, number: int, close: bool) -> Iterator[pa.RecordBatch]:
    """Pack pieces (doc_id, piece, start, ids) into sequences.  Those that stay
    unfilled are given out without a sequence, or, with ``close``, as they are."""
    sequence, held, size = number + (TaskContext.get().partitionId() << 32), [], 0

    def packed(last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal sequence, held, size
        done, kept, spare = [], [], 0 if last else buffered // 2
        for own in pack([len(x[3]) // 4 for x in held], capacity):
            rows = [held[i] for i in own]
            filled = sum(len(x[3]) for x in rows) // 4
            if filled < capacity and filled <= spare:
                kept += rows
                spare -= filled
                continue
            whole, offset = close or filled == capacity, 0
            for doc, piece, start, ids in rows:
                done.append((doc, piece, start, len(ids) // 4, ids, *((sequence, offset) if whole else (None, None))))
                offset += len(ids) // 4
            sequence += whole
        held, size = kept, sum(len(x[3]) for x in kept) // 4
        for i in range(0, len(done), 4096):
            columns = zip(*done[i:i + 4096])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCHEMA)], schema=SCHEMA)

    for piece in pieces:
        held.append(piece)
        size += len(piece[3]) // 4
        if size >= buffered:
            yield from packed(last=False)
    yield from packed(last=True)
