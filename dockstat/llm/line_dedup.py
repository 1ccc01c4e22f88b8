"""Passages that repeat earlier ones, found by winnowing.

A window is ``min_words`` words in a row.  Within it, the group of words with
the smallest hash is its fingerprint: wherever the same window stands again,
the same fingerprint is chosen.  So fingerprints that stand at one position
only need no further look, and those at several positions are joined.

From a shared fingerprint, a match is extended to both sides over its stretch,
which is all the windows that chose it.  Mostly whole stretches are equal, and
one row speaks for all of their windows.  Only where stretches differ, at the
ends of passages, are they compared from each word on, and each different
stretch once.  All but the first of equal windows are deleted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .folders import written
from .memory import releasing

ODD = 0x9E3779B97F4A7C15
WORD = re.compile(r"\S+")  # the same words as str.split()
SLICE = 256  # texts read together


class Words:
    """The words of some texts, which are laid end to end."""

    def __init__(self, texts: list[str], min_words: int):
        words = [t.split() for t in texts]
        counts = np.array([len(w) for w in words], np.int64)
        self.ends = np.cumsum(counts)
        self.begins, self.min_words = self.ends - counts, min_words
        self.text = np.repeat(np.arange(len(texts)), counts)  # of each word
        hashes = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, counts.sum())
        powers, self.back = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(hashes), factor, np.uint64)]))
                             for factor in (ODD, pow(ODD, -1, 1 << 64)))
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1], dtype=np.uint64)])

    def hashed(self, start: np.ndarray, width: np.ndarray | int) -> np.ndarray:
        """A hash of the ``width`` words from each start on."""
        return ((self.total[start + width] - self.total[start]) * self.back[start]).view(np.int64)

    def stretches(self) -> list[np.ndarray]:
        """Text, first word, number of windows, fingerprint and hash of each
        stretch, and as bits its windows that stand apart (see _apart)."""
        group = max(1, self.min_words * 2 // 5, self.min_words - 61)  # at most 62 windows choose one fingerprint
        groups = self.hashed(np.arange(max(0, len(self.text) - group + 1)), group)
        start = np.arange(max(0, len(self.text) - self.min_words + 1))
        # Windows don't reach into the next text.
        start = start[start + self.min_words <= self.ends[self.text[start]]]
        at, first, n = np.unique(_smallest(groups, self.min_words - group + 1)[start], return_index=True, return_counts=True)
        text, own = self.text[at], start[first]
        bits = np.zeros(len(at), np.int64)
        # Equal windows have equal fingerprints, so most texts need no look.
        again = np.repeat(_repeated(text, groups[at]), n)
        stretch = np.repeat(np.arange(len(at)), n)[again]
        apart = self._apart(start[again])
        np.add.at(bits, stretch[apart], 1 << (start[again] - own[stretch])[apart])
        return [text, own - self.begins[text], n, groups[at], self.hashed(own, n + self.min_words - 1), bits]

    def _apart(self, start: np.ndarray) -> np.ndarray:
        """Whether a window repeats an earlier one of its text without being
        tied to the first of them by others that overlap."""
        text, content = self.text[start], self.hashed(start, self.min_words)
        order = np.lexsort((start, content, text))
        same = np.zeros(len(order), bool)
        same[1:] = (np.diff(content[order]) == 0) & (np.diff(text[order]) == 0)
        gaps = np.cumsum(same & (np.diff(start[order], prepend=0) >= self.min_words))
        apart = np.empty(len(order), bool)
        apart[order] = gaps != gaps[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
        return apart

    def windows(self, stretches: pa.Array) -> list[np.ndarray]:
        """Text, stretch, place in it and hash of each window of the given
        stretches (a list of start, windows and stretch for each text)."""
        text = np.repeat(np.arange(len(stretches)), stretches.value_lengths().to_numpy())
        start, n, stretch = (part.to_numpy() for part in stretches.flatten().flatten())
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return [np.repeat(text, n), np.repeat(stretch, n), place,
                self.hashed(np.repeat(self.begins[text] + start, n) + place, self.min_words)]


def _repeated(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether a value stands several times in its text."""
    order = np.lexsort((value, text))
    same = (np.diff(text[order]) == 0) & (np.diff(value[order]) == 0)
    repeated = np.zeros(len(order), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return repeated


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest of ``width`` values from each place on,
    the last of equals."""
    at, span = np.arange(len(values)), 1
    better = lambda a, b: np.where(values[a] < values[b], a, b)
    while span * 2 <= width:
        at, span = better(at[:-span], at[span:]), span * 2
    rest = width - span
    return better(at[:len(at) - rest], at[rest:]) if len(at) > rest else at[:0]


def _each(rows: DataFrame, values: dict[str, str], found) -> DataFrame:
    """``found(batch)`` gives a text's number and further values per row of the
    result, which has the text's doc_id and mark, and these ``values`` (name and type)."""
    columns = {"doc_id": "long", "mark": "long"} | values
    kinds = {"int": pa.int32(), "long": pa.int64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in columns.items()])

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), SLICE):
                own = batch.slice(i, SLICE)
                text, *parts = found(own)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0).take(pa.array(text)), own.column(1).take(pa.array(text)),
                     *[pa.array(x, schema.field(i).type) for i, x in enumerate(parts, 2)]], schema=schema)

    return rows.mapInArrow(releasing(results), ", ".join(f"{name} {kind}" for name, kind in columns.items()))


def _same_text(doc_id: str, mark: str) -> Column:
    return F.col("doc_id").cast("long").eqNullSafe(F.col(doc_id)) & (F.xxhash64("text") == F.col(mark))


def repeated_windows(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Windows that repeat an earlier one: doc_id, mark (a hash of the text),
    start (a word, from 0), gone (bit k is set if the window that begins k
    words later repeats one), and first_doc, where those windows stand first.

    Earlier is a smaller doc_id (missing ones first), then a smaller mark,
    then an earlier word.  Windows tied to the first one by others that overlap
    belong to it.
    """
    words = lambda batch: Words([t or "" for t in batch.column(2).to_pylist()], min_words)
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("mark"), "text")
    every = written(_each(rows, {"start": "int", "windows": "int", "fingerprint": "long", "stretch": "long", "apart": "long"},
                          lambda b: words(b).stretches()), "stretches")
    shared = (every.groupBy("fingerprint")
              .agg(F.count(F.lit(1)).alias("n"), (F.min("stretch") != F.max("stretch")).alias("differ")).where("n > 1").drop("n"))
    joined = written(every.join(shared, "fingerprint").drop("fingerprint"), "shared-stretches")
    earliest = (joined.groupBy("stretch", "windows", "differ").agg(F.min(F.struct("doc_id", "mark", "start")).alias("first"))
                .select("stretch", "windows", "differ", "first.*"))
    alike = earliest.where("not differ").select("stretch", F.struct("doc_id", "mark").alias("first"),
                                                F.expr("shiftleft(1L, windows) - 1").alias("bits"))

    places = (earliest.where("differ").groupBy("doc_id", "mark")
              .agg(F.collect_list(F.struct("start", "windows", "stretch")).alias("places"))
              .select(F.col("doc_id").alias("_of"), F.col("mark").alias("_mark"), "places"))
    looked_at = (docs.select("doc_id", "text").join(places, _same_text("_of", "_mark"))
                 .select(F.col("_of").alias("doc_id"), F.col("_mark").alias("mark"), "text", "places"))
    windows = written(_each(looked_at, {"stretch": "long", "place": "int", "content": "long"},
                            lambda b: words(b).windows(b.column(3))), "windows")
    firsts = windows.groupBy("content").agg(F.min(F.struct("doc_id", "mark")).alias("first"))
    by_word = (windows.join(firsts, "content").groupBy("stretch", "first")
               .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("bits")))

    own = F.struct("doc_id", "mark").eqNullSafe(F.col("first"))
    return (joined.join(alike.unionByName(by_word), "stretch")
            .select("doc_id", "mark", "start", F.when(own, F.col("bits").bitwiseAND(F.col("apart"))).otherwise(F.col("bits")).alias("gone"),
                    F.col("first.doc_id").alias("first_doc")).where("gone != 0"))


def without_windows(text: str, starts: np.ndarray, min_words: int) -> tuple[str, int]:
    """``text`` without the windows that start at the given words, and the
    number of lines that lost words.  Of the white space around a cut, one
    side stays, with a line break if there was one."""
    spans = np.array([m.span() for m in WORD.finditer(text)])
    change = np.zeros(len(spans) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + min_words, -1)
    gone = np.cumsum(change[:-1]) > 0
    breaks = np.array([m.start() for m in re.finditer("\n", text)], np.int64)
    lines = len(np.unique(np.searchsorted(breaks, spans[gone, 0])))
    kept, at = [], 0
    for first, end in np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2):
        left = spans[first - 1, 1] if first else 0
        right = spans[end, 0] if end < len(spans) else len(text)
        before, after = text[left:spans[first, 0]], text[spans[end - 1, 1]:right]
        use_after = end == len(spans) or (first and "\n" in after and "\n" not in before)
        kept += [text[at:left], after if use_after else before]
        at = right
    return "".join(kept) + text[at:], lines


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without the passages of at least ``min_words`` words that
    stand earlier in the table, and with two more columns: removed_lines, the
    number of lines that lost words, and first_docs, the documents where those
    passages stand first.

    A passage may start and end within a line, and its white space doesn't
    count.  Texts without such passages stay exactly as they are, null and
    empty ones too.  Rows that repeat both doc_id and text are treated alike.
    Other columns stay, except earlier ones of the two names.
    """
    def windows(start: np.ndarray, bits: np.ndarray) -> np.ndarray:
        stretch, place = np.nonzero(bits[:, None] >> np.arange(63) & 1)
        return start[stretch] + place

    def cut_batches(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for text, starts, gone in batches:
            yield pd.DataFrame([(None, 0) if t is None else without_windows(t, windows(s, g), min_words)
                                for t, s, g in zip(text, starts, gone)], columns=["text", "removed"])

    @F.pandas_udf("struct<text:string,removed:int>")
    def cut(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        yield from releasing(cut_batches)(batches)

    runs = written(repeated_windows(docs, min_words).groupBy("doc_id", "mark")
                   .agg(F.collect_list(F.struct("start", "gone")).alias("_gone"), F.collect_set("first_doc").alias("_docs"))
                   .select(F.col("doc_id").alias("_of"), F.col("mark").alias("_mark"), F.col("_gone.start").alias("_starts"),
                           F.col("_gone.gone").alias("_gone"), "_docs"), "repeated-windows")
    joined = docs.drop("removed_lines", "first_docs").join(runs, _same_text("_of", "_mark"), "left").drop("_of", "_mark")
    # Only texts to be cut go through Python.
    cuts = F.col("_starts").isNotNull()
    return (joined.withColumn("_cut", cut(F.when(cuts, F.col("text")), "_starts", "_gone"))
            .withColumns({"text": F.when(cuts, F.col("_cut.text")).otherwise(F.col("text")),
                          "removed_lines": F.coalesce("_cut.removed", F.lit(0)),
                          "first_docs": F.coalesce(F.array_sort("_docs"), F.array().cast("array<long>"))})
            .drop("_starts", "_gone", "_docs", "_cut"))
