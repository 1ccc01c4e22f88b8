"""SentencePiece encoding with merge-type (BPE) vocabularies.

Symbols start as characters.  An agenda holds every adjacent pair that forms
a piece of the vocabulary, ordered by the piece's score and then from left to
right; the best pair merges, and its new neighbours join the agenda.  Pieces
hold the space mark only in front, so a text is encoded word by word, and a
worker remembers the words it has seen.  New words are merged side by side: the
agenda is then one array, from which each word takes its best pair in turn.
Long words, and those with characters that the vocabulary lacks, get an agenda of
their own.  Each new word is checked against the sentencepiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_encoder import ID_TYPE, Memory, joined, slices

SPACE = "▁"
LONG = 48  # characters from which a word is merged by itself
NO_PAIR = np.iinfo(np.int64).max
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")
SCHEMA = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])


class PieceEncoder:
    """``encode(texts)`` gives each text's ids, ``decode`` the library's text
    for them."""

    def __init__(self, path: str, max_words: int = 200_000):
        from sentencepiece import SentencePieceProcessor

        self.library = lib = SentencePieceProcessor(model_file=path)
        self.words = Memory(self._checked, max_words)
        every = range(lib.get_piece_size())
        # Control, unknown and byte pieces never come from merging.
        self.pieces = {lib.id_to_piece(i): (-lib.get_score(i), i) for i in every
                       if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = lib.unk_id()
        self.by_bytes = lib.is_byte(self.bytes[0])
        self._number_pairs(lib.get_piece_size())
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("pieces that span words are not supported")
        if any(lib.is_unused(i) for i in every):
            raise ValueError("unused pieces are not supported")
        if lib.decode(lib.encode(" a  b ")) != " a  b ":
            raise ValueError("models that change texts before encoding are not supported")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's end."""
        # A word takes the spaces before it along.
        plain = [not t.startswith(" ") and "  " not in t and SPACE not in t for t in texts]
        split = pc.split_pattern(pa.array([t if p else "" for t, p in zip(texts, plain)], pa.large_string()), " ")
        found = split.flatten().dictionary_encode()
        words = [SPACE + w for w in found.dictionary.to_numpy(zero_copy_only=False)]
        number, parts = {w: i for i, w in enumerate(words)}, []
        at, bounds = found.indices.to_numpy().astype(np.int64), split.offsets.to_numpy()
        for text, simple, start, end in zip(texts, plain, bounds.tolist(), bounds[1:].tolist()):
            own = at[start:end] if simple and text else np.array(
                [number.setdefault(w, len(number)) for w in WORDS.findall(SPACE + text.replace(" ", SPACE))] if text else [], np.int64)
            parts.append(own)
        ids, ends = joined(np.concatenate(parts), self.words.of(list(number)))
        return ids, np.r_[0, ends][np.cumsum([0, *map(len, parts)])]

    def _number_pairs(self, size: int) -> None:
        # Pairs of pieces that form a piece, as one number each, with that piece;
        # the place of each piece in the order of scores; the pieces of one character.
        pairs = sorted((self.pieces[p[:k]][1] * size + self.pieces[p[k:]][1], i) for p, (_, i) in self.pieces.items()
                       for k in range(1, len(p)) if p[:k] in self.pieces and p[k:] in self.pieces)
        self.pairs, self.joints = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self.place, self.single, self.size = np.zeros(size, np.int64), np.full(0x110000, -1, np.int32), size
        scores = {s: n for n, s in enumerate(sorted({s for s, _ in self.pieces.values()}))}
        for piece, (score, i) in self.pieces.items():
            self.place[i] = scores[score]
            if len(piece) == 1:
                self.single[ord(piece)] = i

    def _checked(self, words: list[str]) -> list[bytes]:
        own = self.merge_all(words)
        # The library puts a space mark before each text by itself, but not before none.
        texts = [w[1:] for w in words if w != SPACE]
        theirs = self.library.encode(texts, num_threads=1)
        ours = [ids for w, ids in zip(words, own) if w != SPACE]
        same = (np.fromiter(chain.from_iterable(theirs), ID_TYPE).tobytes() == b"".join(ours)
                and [len(ids) * ID_TYPE.itemsize for ids in theirs] == list(map(len, ours)))
        if not same:
            raise ValueError("ids differ from the library's: " + repr(
                [t for t, a, b in zip(texts, ours, theirs) if a != np.array(b, ID_TYPE).tobytes()][:10]))
        return own

    def merge_all(self, words: list[str]) -> list[bytes]:
        """The ids of each word."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.single[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)].astype(np.int64)
        owner = np.repeat(np.arange(len(words)), size)
        alone = size >= LONG
        alone[owner[symbols < 0]] = True
        together = ~alone[owner]
        ids, owner = self._merge_together(symbols[together], owner[together])
        ends = np.cumsum(np.bincount(owner, minlength=len(words))) * ID_TYPE.itemsize
        data = ids.astype(ID_TYPE).tobytes()
        return [np.array(self.merge(word), ID_TYPE).tobytes() if by_itself else data[start:end]
                for word, by_itself, start, end in zip(words, alone.tolist(), [0, *ends.tolist()], ends.tolist())]

    def _merge_together(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words, given with the number of their word."""
        done = []
        # A last symbol that belongs to no word saves looking for the end.
        symbols, owner = np.append(symbols, 0), np.append(owner, -1)
        joint = np.append(self._joint(symbols, owner, np.arange(len(symbols) - 1)), -1)
        while True:
            starts = np.flatnonzero(np.diff(owner, prepend=-2))
            agenda = np.where(joint >= 0, self.place[joint] << 32 | np.arange(len(joint)), NO_PAIR)
            best = np.minimum.reduceat(agenda, starts)
            open_ = best < NO_PAIR
            if 2 * np.count_nonzero(open_) < len(open_) - 1 or not open_.any():
                # Most words are finished: put them aside.
                open_[-1] = True
                keep = np.repeat(open_, np.diff(starts, append=len(owner)))
                done.append((symbols[~keep], owner[~keep]))
                symbols, owner, joint = symbols[keep], owner[keep], joint[keep]
                if len(owner) == 1:
                    break
                continue
            left = best[open_] & 0xFFFFFFFF
            symbols[left] = joint[left]
            keep = np.ones(len(owner), bool)
            keep[left + 1] = False
            symbols, owner, joint = symbols[keep], owner[keep], joint[keep]
            left -= np.arange(len(left))  # one symbol went in each word before
            for at in (left, left[left > 0] - 1):
                joint[at] = self._joint(symbols, owner, at)
        symbols, owner = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]

    def _joint(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The pieces that the symbols ``at`` form with their right neighbours, or -1."""
        pair = symbols[at] * self.size + symbols[at + 1]
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[found] == pair) & (owner[at] == owner[at + 1]), self.joints[found], -1)

    def merge(self, word: str) -> list[int]:
        """The ids of one word, merged by itself."""
        symbols, pieces, piece = list(word), self.pieces, self.pieces.get
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(found[0], i, i + 1, joint) for i, joint in enumerate(map(add, symbols, symbols[1:])) if (found := piece(joint))]
        heapify(agenda)
        while agenda:
            _, left, right, joint = heappop(agenda)
            # A symbol of the pair may have merged with another meanwhile.
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != joint:
                continue
            symbols[left], symbols[right] = joint, ""
            after[left] = end = after[right]
            if end < size:
                before[end] = left
                if found := piece(wider := joint + symbols[end]):
                    heappush(agenda, (found[0], left, end, wider))
            if (start := before[left]) >= 0 and (found := piece(wider := symbols[start] + joint)):
                heappush(agenda, (found[0], start, left, wider))
        ids = []
        for symbol in filter(None, symbols):
            if symbol in pieces:
                ids.append(pieces[symbol][1])
            elif self.by_bytes:
                ids += [self.bytes[b] for b in symbol.encode()]
            else:
                ids.append(self.unknown)
        return ids


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per model and Python worker."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its ids, without begin or
    end ids, and the text that they decode to.

    A null or empty text has no ids and decodes to the empty text.  Missing
    and repeated doc_ids are kept, other columns are ignored, and an empty
    table gives no rows.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for own in slices(batch):
                ids, ends = encoder.encode([t or "" for t in own["text"].to_pylist()])
                listed = ids.tolist()
                texts = encoder.library.decode([listed[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())])
                yield pa.RecordBatch.from_arrays(
                    [own["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32))),
                     pa.array(texts, pa.string())], schema=SCHEMA)

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(encoded, "doc_id long, ids array<int>, decoded string"))
