"""Language identification by cross-parsing.

A suffix automaton per language recognises every passage of that language's
sample text.  A document is read greedily into the longest phrases that the
sample contains; the language that needs the fewest phrases, each weighted by
the cost of pointing into its sample, wins.

All languages and many blocks of text advance together, one symbol a step, in
numpy arrays.  Hardly any state has many steps, so the steps of all states share
one array: each state's row is shifted to where its steps fall on free places,
and a place says whose it is.  A language takes less than a megabyte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .memory import releasing

UNDETERMINED = "und"
BLOCK = 256          # symbols parsed in one piece
STEP_CHARS = 1 << 21  # of texts parsed together

# Letters keep their byte; all other ASCII characters become a space.
FOLD = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _symbols(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace").translate(FOLD)


def suffix_automaton(symbols: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton of all substrings; state 0 is the start."""
    step, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new, p = len(step), last
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                clone = len(step)
                step.append(dict(step[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    return step


def share_rows(rows: list[dict[int, int]]) -> tuple[list[int], dict[int, tuple[int, int]]]:
    """Shift rows (symbol -> value) over one another without a clash: each
    row's shift, and the row and value of each taken place."""
    size, shifts, places = 1 << 16, [0] * len(rows), {}
    free = (1 << size) - 1
    for number in sorted(range(len(rows)), key=lambda i: -len(rows[i])):
        if not (row := rows[number]):
            continue
        while True:
            # Bit s: shifted by s, all places of the row are free.
            fits = -1
            for symbol in row:
                fits &= free >> symbol
            if fits:
                break
            free |= ((1 << size) - 1) << size
            size *= 2
        shifts[number] = shift = (fits & -fits).bit_length() - 1
        for symbol, value in row.items():
            free ^= 1 << shift + symbol
            places[shift + symbol] = number, value
    return shifts, places


@dataclass
class LanguageModel:
    """The automata of all languages in one table of steps."""

    languages: list[str]
    shifts: np.ndarray  # state -> where its steps begin
    owner: np.ndarray   # place -> the state whose step it is
    to: np.ndarray      # place -> where that step leads
    first: np.ndarray   # language and symbol -> state after it as the start of a phrase
    starts: np.ndarray  # each language's state between phrases
    cost: np.ndarray    # bits that a phrase costs
    code: np.ndarray    # byte -> symbol; 0 is padding, 1 any unknown byte

    @classmethod
    def learn(cls, samples: dict[str, str]) -> LanguageModel:
        languages = sorted(samples)
        texts = [_symbols(samples[x]) for x in languages]
        used = sorted(set(b"".join(texts)))
        code = np.ones(256, np.uint8)
        code[used] = np.arange(2, len(used) + 2)
        width, shifts, owner, to, first, starts, state, place = len(used) + 2, [], [], [], [], [], 0, 0
        for text in texts:
            automaton = suffix_automaton(code[np.frombuffer(text, np.uint8)].tobytes())
            # One more state, between phrases, has no steps: a symbol that the
            # sample lacks is a phrase of its own and leads back there.
            between = state + len(automaton)
            first.append(np.full(width, between, np.int32))
            first[-1][list(automaton[0])] = [state + x for x in automaton[0].values()]
            own, places = share_rows([*automaton, {}])
            size = max(places, default=0) + width + 1
            shifts.append(np.array(own, np.int32) + place)
            owner.append(np.full(size, -1, np.int32))
            to.append(np.zeros(size, np.int32))
            at, steps = np.array(list(places), np.int64), np.array(list(places.values()), np.int32).reshape(-1, 2)
            owner[-1][at], to[-1][at] = (steps + state).T
            starts.append(between)
            state, place = between + 1, place + size
        return cls(languages, *map(np.concatenate, (shifts, owner, to)), np.stack(first), np.array(starts, np.int32),
                   np.log2([len(t) + 1 for t in texts]), code)

    def costs(self, texts: list[str]) -> np.ndarray:
        """Bits per text and language to write it as phrases."""
        raw = [_symbols(t) for t in texts]
        blocks = np.array([-(-len(r) // BLOCK) for r in raw])
        padded = b"".join(r.ljust(n * BLOCK, b"\0") for r, n in zip(raw, blocks))
        columns = self.code[np.frombuffer(padded, np.uint8)].reshape(-1, BLOCK)
        real = np.array([len(r) for r in raw])
        ends = np.cumsum(blocks)
        for end, n, size in zip(ends, blocks, real):
            if n:
                columns[end - 1, size - (n - 1) * BLOCK:] = 0
        columns = np.ascontiguousarray(columns.T)
        at = np.repeat(self.starts[:, None], columns.shape[1], axis=1)
        phrases = np.zeros(at.shape, np.uint32)
        for column in columns:
            place = self.shifts[at] + column
            known = self.owner[place] == at
            at = np.where(known, self.to[place], self.first[:, column])
            phrases += ~known & (column > 0)
        total = np.concatenate([np.zeros((len(at), 1)), np.cumsum(phrases, axis=1)], axis=1)
        return ((total[:, ends] - total[:, ends - blocks]) * self.cost[:, None]).T

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The cheapest language of each text, and its share of the
        likelihood that the costs imply.  A text without letters is "und"."""
        costs = self.costs(texts)
        best = costs.argmin(axis=1)
        share = 1 / np.exp2(np.maximum(costs.min(axis=1, keepdims=True) - costs, -1000)).sum(axis=1)
        clear = [any(map(str.isalpha, t)) for t in texts]
        return ([self.languages[b] if c else UNDETERMINED for b, c in zip(best, clear)],
                [float(s) if c else 0.0 for s, c in zip(share, clear)])


def learn_languages(labelled: DataFrame, sample_chars: int = 24_000, sample_docs: int = 60) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang): per language, up to
    ``sample_docs`` documents in an order set by a hash, together up to
    ``sample_chars`` characters.  Of a document longer than that, an excerpt
    of an eighth of it counts, from a place set by the hash.  Rows without
    text or lang are left out; with no others, the model is None and every
    text is "und"."""
    fit = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (fit.select("lang", "doc_id").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= sample_docs))
    # At most sample_docs rows a language.
    size, part = F.length("text"), sample_chars // 8
    start = F.pmod(F.xxhash64("doc_id"), size - part + 1).cast("int") + 1
    excerpt = F.when(size > sample_chars, F.substring("text", start, F.lit(part))).otherwise(F.col("text"))
    rows = fit.select("doc_id", "lang", excerpt.alias("text")).join(F.broadcast(chosen), ["doc_id", "lang"])
    samples: dict[str, str] = {}
    for row in rows.select("lang", "place", "text").sort("lang", "place", "text").collect():
        have = samples.setdefault(row.lang, "")
        if len(have) + len(row.text) < sample_chars or not have:
            samples[row.lang] = have + row.text + "\n"
    return LanguageModel.learn(samples) if samples else None


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """Struct of lang_pred and score; null texts and texts without letters
    are "und" with score 0."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    def predictions(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, names, scores = [t or "" for t in batch], [], []
            start, size = 0, 0
            for end, text in enumerate(texts, 1):
                size += len(text)
                if size < STEP_CHARS and end < len(texts):
                    continue
                own = texts[start:end]
                found = shared.value.predict(own) if shared.value else ([UNDETERMINED] * len(own), [0.0] * len(own))
                names += found[0]
                scores += found[1]
                start, size = end, 0
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from releasing(predictions)(batches)

    # So that a filter on the result doesn't compute it again.
    return predicted.asNondeterministic()(text)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): lang_pred and score.

    Missing and repeated doc_ids are kept, other columns are ignored, and an
    empty table gives no rows.
    """
    return docs.select("doc_id", language_of(F.col("text"), model).alias("found")).select("doc_id", "found.*")
