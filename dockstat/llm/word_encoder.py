"""Encoding with the tokenizers library, remembering the ids of words.

The library spends most of its time on words it has already seen.  Where a
tokenizer never merges across a space, a text's ids are its words' ids in a
row.  Arrow splits the texts and numbers their words, so that Python sees each
different word of two megabytes once; the library, only those that a worker
has not seen lately.
"""

from __future__ import annotations

import json
import os
import re
import string
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rust threads would compete with Spark's own tasks for the same cores.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

ID_TYPE = np.dtype("<u4")
# Letters that every version of Unicode calls so, which therefore stay together.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")
# The character that stands for each byte in the vocabulary of a byte-level tokenizer.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [byte for byte in range(256) if byte not in _PRINTED]
BYTES = "".join(chr(b if b in _PRINTED else 256 + _OTHERS.index(b)) for b in range(256))


class Memory:
    """What ``learn`` found for the words asked for most recently: at most
    twice ``size`` of them, so that a worker stays small however long it runs."""

    def __init__(self, learn: Callable[[list[str]], list[bytes]], size: int):
        self.learn, self.size = learn, size
        self.recent: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def of(self, words: list[str]) -> list[bytes]:
        """The results for ``words``, which are all different."""
        found = list(map(self.recent.get, words))
        if None in found:
            lost = [i for i, known in enumerate(found) if known is None]
            known = [self.earlier.get(words[i]) for i in lost]
            fresh = iter(self.learn([words[i] for i, k in zip(lost, known) if k is None]))
            for i, k in zip(lost, known):
                found[i] = self.recent[words[i]] = next(fresh) if k is None else k
            if len(self.recent) > self.size:
                self.earlier, self.recent = self.recent, {}
        return found


def joined(parts: np.ndarray, table: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of ``parts``, positions in ``table``, in a row, and where each part's end."""
    ids = np.frombuffer(b"".join(table), ID_TYPE)
    size = np.fromiter(map(len, table), np.int64, len(table)) // ID_TYPE.itemsize
    own = size[parts]
    ends = np.cumsum(own)
    first = (np.cumsum(size) - size)[parts]
    return ids[np.arange(own.sum()) + np.repeat(first - ends + own, own)], ends


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each, or one row."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy().astype(np.int64))
    start = 0
    while start < len(batch):
        end = int(np.searchsorted(total, (total[start - 1] if start else 0) + size)) + 1
        yield batch.slice(start, end - start)
        start = end
    # Arrow would keep what it no longer needs, in every idle worker.
    pa.default_memory_pool().release_unused()


class WordEncoder:
    """``encode(texts)`` gives each text's ids as little-endian unsigned
    32-bit integers, the same ids as ``Tokenizer.encode(text,
    add_special_tokens=False)``.  Texts that hold the string of a special
    token are encoded whole."""

    def __init__(self, path: str, max_words: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words = Memory(self._encode_words, max_words)
        self.marks = Memory(lambda marks: list(map(self._whole, marks)), max_words)
        config = json.loads(self.tokenizer.to_str())
        self.spaces, self.special = _role_of_spaces(config), [token["content"] for token in config["added_tokens"]]
        normalizer = config.get("normalizer") or {}
        self.lowers = {"type": "Lowercase"} in [normalizer, *normalizer.get("normalizers", [])]

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.spaces is None:
            return [self._whole(t) for t in texts]
        out = [self._whole(t) if any(token in t for token in self.special) else None for t in texts]
        plain = [t for t, ids in zip(texts, out) if ids is None]
        others = iter(self._by_words(plain) if plain else [])
        return [next(others) if ids is None else ids for ids in out]

    def forget(self) -> None:
        """Drop the words seen so far."""
        for memory in (self.words, self.marks):
            memory.recent, memory.earlier = {}, {}

    def _by_words(self, texts: list[str]) -> list[bytes]:
        """Encode what lies between spaces.  Only the different words of all
        texts are looked at one by one."""
        given = pa.array(texts, pa.large_string())
        if self.lowers:
            given = pc.ascii_lower(given)
        # A word that begins a line keeps the line's end in front, where others have a space.
        given = pc.replace_substring(given, "\n", " " if self.spaces == "dropped" else " \n")
        split = pc.split_pattern(given, " ")
        bounds, found = split.offsets.to_numpy(), split.flatten().dictionary_encode()
        places, words = found.indices.to_numpy().astype(np.int64), found.dictionary
        # Marks after a letter or digit are always encoded on their own.
        stems = pc.utf8_rtrim(words, string.punctuation)
        marked = pc.and_(pc.not_equal(stems, words), _ends_plainly(stems))
        own = pc.if_else(marked, stems, words).dictionary_encode()
        at = np.flatnonzero(marked.to_numpy(zero_copy_only=False))
        marks = [w[len(s):] for w, s in zip(_strings(words.take(at)), _strings(stems.take(at)))]
        kinds = {mark: i for i, mark in enumerate(dict.fromkeys(marks), 1)}
        after = np.zeros(len(words), np.int64)
        after[at] = [kinds[mark] for mark in marks]
        ids = self.words.of(_strings(own.dictionary))
        table = [*ids, b"", *self.marks.of(list(kinds))]
        parts = np.stack([own.indices.to_numpy()[places], after[places] + len(ids)], axis=1)

        if self.spaces == "lead":
            # The first word has no space before it.
            firsts = words.take(places[bounds[:-1]]).dictionary_encode()
            parts[bounds[:-1]] = np.stack([firsts.indices.to_numpy() + len(table), np.full(len(texts), len(ids))], axis=1)
            table += map(self._whole, _strings(firsts.dictionary))
        flat, ends = joined(parts.ravel(), table)
        ends = np.r_[0, ends[2 * bounds[1:] - 1]] * ID_TYPE.itemsize
        flat = flat.tobytes()
        out = [flat[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]
        if self.spaces == "lead":
            # White space stays apart from one more such character before a word,
            # but merges with several.
            bare = pc.utf8_ltrim(words, "\n")
            opens, closes = (pc.or_(pc.equal(bare, ""), pc.not_equal(bare, trim(bare))).to_numpy(zero_copy_only=False)[places]
                             for trim in (pc.utf8_ltrim_whitespace, pc.utf8_rtrim_whitespace))
            odd = closes[:-1] & opens[1:]
            odd[bounds[1:-1] - 1] = False
            for i in np.unique(np.searchsorted(bounds, np.flatnonzero(odd), "right")) - 1:
                out[i] = self._whole(texts[i])
        return out

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids if text else []
        return np.array(ids, ID_TYPE).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if self.spaces != "lead":
            return self._encode_split(words)
        plain = [LETTERS.fullmatch(w) is not None for w in words]
        known = self._encode_letters([w for w, own in zip(words, plain) if own])
        others = iter(self._encode_split([w if w[:1] == "\n" else " " + w for w, own in zip(words, plain) if not own]))
        return [next(known) if own else next(others) for own in plain]

    def _encode_letters(self, words: list[str]) -> Iterator[bytes]:
        """Words of letters after a space.  Nothing splits them, so the model
        alone gives their ids, in much less time."""
        model, space = self.tokenizer.model, BYTES[ord(" ")]
        printed = " ".join(words).encode().decode("latin-1").translate(BYTES).split(space)
        for word in printed if words else []:
            yield array("I", [token.id for token in model.tokenize(space + word)]).tobytes()

    def _encode_split(self, given: list[str]) -> list[bytes]:
        if not given:
            return []
        found = self.tokenizer.encode(given, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, ID_TYPE).tobytes()
        at = (np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(given) + 1)) * ID_TYPE.itemsize).tolist()
        return [ids[a:b] for a, b in zip(at, at[1:])]


def _strings(words: pa.Array) -> list[str]:
    # Much faster than to_pylist.
    return words.to_numpy(zero_copy_only=False).tolist()


def _ends_plainly(words: pa.Array) -> pa.Array:
    """Whether words end in a letter or digit that stays one when it is
    lower-cased and normalized.  Some letters split off a mark then, which
    would join the punctuation after it."""
    last = pc.utf8_slice_codeunits(words, -1).dictionary_encode()
    plain = [unicodedata.normalize("NFC", c.lower())[-1:].isalnum() for c in last.dictionary.to_pylist()]
    return pa.array(plain, pa.bool_()).take(last.indices)


def _role_of_spaces(config: dict) -> str | None:
    """"lead": a space belongs to the word after it; "dropped": spaces have
    no ids; None: unknown, so texts must be encoded whole."""
    before, normalizer = config.get("pre_tokenizer") or {}, config.get("normalizer")
    if any(not token["special"] or token["normalized"] for token in config["added_tokens"]):
        return None
    if before.get("type") == "ByteLevel":
        plain = before["use_regex"] and not before["add_prefix_space"] and normalizer is None
        return "lead" if plain else None
    first = (before.get("pretokenizers") or [{}])[0]
    if first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]:
        # What the pattern doesn't match is removed; it has to leave out spaces.
        if r"[^\s" in first["pattern"].get("Regex", ""):
            return "dropped"
    return None


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per file and Python worker."""
    return WordEncoder(path)
