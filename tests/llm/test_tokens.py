"""Token shards, the wavelet matrix, packing and SentencePiece encoding."""

import random
import unicodedata
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dockstat.llm.folders import new_folder
from dockstat.llm.packing import fullest, pack, pack_documents
from dockstat.llm.pieces import SPACE, PieceEncoder, encode_pieces
from dockstat.llm.token_index import count_token, read_token_shards, write_token_shards
from dockstat.llm.wavelet import WaveletMatrix, build
from dockstat.llm.word_encoder import WordEncoder, slices, word_encoder

from .conftest import tokenizer

TEXTS = ["", " ", "   ", "one", "one  two", "one \n two", "\n\n x", "x\n", "x \n", "it's, we'll don't!!  ", "\tq w\t e",
         "é ﬁ é ñ", "日本語 テキスト 😀👍🏽 x", "a b   c", "<|endoftext|> x <|endoftext|>b  <|startoftext|>", "a\x1c b\x00c", "▁x ▁ y▁▁", "ΟΔΟΣ. ΣΑΣ",
         "1234 56 7,8", "<s> </s> <unk> <0x0A>", "word### word!! word.", "long " * 3000]
DOCS = "doc_id long, text string, ids string, start string"


def _docs(spark):
    rows = [(i * 7 % 23, t) for i, t in enumerate(TEXTS)] + [(None, None), (None, "no id"), (3, "again"), (3, "again")]
    return spark.createDataFrame([(i, t, "other", "other") for i, t in rows], DOCS)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_whole_texts(name):
    library = Tokenizer.from_file(tokenizer(name))
    encoder = WordEncoder(tokenizer(name), max_words=20)
    assert encoder.spaces
    for _ in range(2):  # the second time from memory
        got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(TEXTS)]
        assert got == [x.ids for x in library.encode_batch(TEXTS, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_marks_after_any_letter(name):
    """Some letters fall apart when they are lower-cased or normalized."""
    letters = [chr(c) for c in range(0x80, 0x3000) if chr(c).isalnum()]
    letters = [c for c in letters if len(unicodedata.normalize("NFC", c.lower())) > 1] + ["a", "é", "한", "²", "½", "①"]
    pick = random.Random(1)
    texts = [f"x{c}, y{c}{c}! {c}. {c}" for c in letters]
    texts += ["".join(pick.choices([*letters, *" ,.!?-'\n\t\u0301  aB12_()", "\x85", "\xa0"], k=pick.randrange(1, 30))) for _ in range(3000)]
    library = Tokenizer.from_file(tokenizer(name))
    got = [np.frombuffer(x, "<u4").tolist() for x in WordEncoder(tokenizer(name), max_words=500).encode(texts)]
    assert len(letters) > 30 and got == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


def test_white_space_keeps_words_apart(monkeypatch):
    """Only runs of three and more have to be encoded with their texts."""
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    encoder, whole = WordEncoder(tokenizer("byte_bpe_50k.json")), []
    encode = encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda text: whole.append(text) or encode(text))
    texts = ["one two.\nThree  four, été\n\nfive \nsix\r\nseven\t eight\n", "nine ten "]
    got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)]
    assert got == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    assert not set(whole) & set(texts)
    pick = random.Random(6)
    texts = ["".join(pick.choices("  \n\n\t\r\x1c\x85\xa0\u2003\u2028aaBé漢ſŉ.'s1", k=pick.randrange(1, 14))) for _ in range(5000)]
    got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)]
    assert got == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [70_000, 0, 1, 70_000], None])
def test_wavelet_matrix_answers_like_the_list(values):
    values = np.random.default_rng(1).integers(0, 300, 5000).tolist() if values is None else values
    matrix = WaveletMatrix(build(np.array(values, np.uint32)))
    assert matrix.decode().tolist() == values
    for i in range(0, len(values), 97):
        assert matrix.access(i) == values[i]
    for token in {*values[:20], 299, 1 << 20}:
        assert matrix.count(token) == values.count(token)
        assert matrix.count(token, 700) == values[:700].count(token)
        assert matrix.locate(token) == [i for i, v in enumerate(values) if v == token]


def test_token_shards_round_trip(spark):
    path = new_folder(spark, "test-shards")
    write_token_shards(_docs(spark), path, tokenizer("byte_bpe_50k.json"), shard_tokens=50)
    rows = read_token_shards(spark, path).orderBy("start").collect()
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    want = sorted(((i is not None, i or 0), library.encode(t or "", add_special_tokens=False).ids + [0])
                  for i, t, *_ in _docs(spark).collect())
    assert [r.doc_id for r in rows] == [i if known else None for (known, i), _ in want]
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    assert sorted(((r.doc_id is not None, r.doc_id or 0), np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == want
    ends = count_token(spark, path, 0).groupBy().sum("n").first()[0]
    assert ends == sum(ids.count(0) for _, ids in want)


def test_no_documents_give_no_shards(spark):
    path = new_folder(spark, "test-shards")
    write_token_shards(_docs(spark).limit(0), path, tokenizer("byte_bpe_50k.json"))
    assert read_token_shards(spark, path).count() == 0


def test_fullest_bin_is_the_best_combination():
    source = random.Random(3)
    for _ in range(200):
        lengths = [source.randint(1, 30) for _ in range(source.randint(1, 8))]
        largest, rest = max(lengths), sorted(lengths, reverse=True)[1:]
        best = max(largest + sum(c) for k in range(len(rest) + 1) for c in combinations(rest, k) if largest + sum(c) <= 30)
        found = fullest({n: lengths.count(n) for n in lengths}, 30)
        assert sum(found) == best and all(found.count(n) <= lengths.count(n) for n in found)
        bins = pack(lengths, 30)
        assert sorted(i for own in bins for i in own) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in own) <= 30 for own in bins)


@pytest.mark.parametrize("buffered", [1 << 20, 64])
def test_packed_documents_are_whole(spark, buffered):
    rows = pack_documents(_docs(spark), tokenizer("word_bpe_49k.json"), capacity=32, buffered=buffered).collect()
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    sequences, documents = {}, {}
    for r in rows:
        assert r.length == len(r.ids) // 4 and r.start == 32 * r.piece
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append((r.piece, np.frombuffer(r.ids, "<u4").tolist()))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 32
    want = {}
    for i, t, *_ in _docs(spark).collect():
        ids = library.encode(t or "", add_special_tokens=False).ids + [0]
        want.setdefault(i, []).extend((k // 32, ids[k:k + 32]) for k in range(0, len(ids), 32))
    assert {i: sorted(x) for i, x in documents.items()} == {i: sorted(x) for i, x in want.items()}
    assert pack_documents(_docs(spark).limit(0), tokenizer("word_bpe_49k.json")).count() == 0


def test_splits_hardly_matter_to_packing(spark):
    """Documents made up for the test; 40 splits would leave 40 gaps by themselves."""
    pick = random.Random(4)
    docs = spark.createDataFrame([(i, " ".join(["word"] * pick.randrange(1, 60))) for i in range(2000)], "doc_id long, text string")
    counts = []
    for splits in (1, 40):
        rows = pack_documents(docs.repartition(splits), tokenizer("word_bpe_49k.json"), capacity=64).collect()
        counts.append(len({r.sequence_id for r in rows}))
        assert sorted(r.doc_id for r in rows) == list(range(2000))
    least = -(-sum(r.length for r in rows) // 64)
    assert counts[0] <= 1.01 * least and counts[1] <= counts[0] + 6


def test_pieces_equal_the_library(spark):
    library = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    rows = encode_pieces(_docs(spark), tokenizer("piece_bpe_32k.model")).collect()
    texts = [t or "" for _, t, *_ in _docs(spark).collect()]
    assert sorted((r.ids, r.decoded) for r in rows) == sorted((ids, library.decode(ids)) for ids in library.encode(texts))
    assert encode_pieces(_docs(spark).limit(0), tokenizer("piece_bpe_32k.model")).count() == 0


def test_words_merge_side_by_side_as_alone():
    """Repeated letters, unknown characters and words around the length from
    which each is merged by itself."""
    encoder = PieceEncoder(tokenizer("piece_bpe_32k.model"))
    pick = random.Random(5)
    words = {SPACE + "".join(pick.choices("aaaeinrstlo.,0é漢\U0001F600", k=pick.randrange(1, 60))) for _ in range(3000)}
    words = [SPACE, SPACE * 3, *sorted(words)]
    assert [list(np.frombuffer(ids, "<u4")) for ids in encoder.merge_all(words)] == [encoder.merge(w) for w in words]
    assert encoder.merge_all([]) == []


def test_slices_give_unused_memory_back(monkeypatch):
    batch, released = pa.RecordBatch.from_pydict({"text": ["one", None, "three"]}), []
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(True)))
    assert [len(part) for part in slices(batch, size=3)] == [1, 2]
    assert released == [True]


def test_workers_forget_words_when_asked(spark):
    path = tokenizer("word_bpe_49k.json")

    def remembered(batches):
        for _ in batches:
            pass
        words = word_encoder(path).words
        yield pa.RecordBatch.from_pydict({"word": pa.array([*words.recent, *words.earlier], pa.string())})

    for keep, stem in ((True, "keptword"), (False, "droppedword")):
        docs = spark.createDataFrame([(i, f"{stem}x one") for i in range(40)], "doc_id long, text string")
        assert pack_documents(docs, path, keep_words=keep).count() == 40
        found = spark.range(0, 8, 1, 8).mapInArrow(remembered, "word string").where(f"word = '{stem}x'")
        assert found.isEmpty() != keep
