import os
import tempfile
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from calltrail.llm.byte_bpe import PIECES, decode_ids, encode_texts, read_ranks
from calltrail.llm.token_blocks import Segment, WordTokenizer, pack_segment, read_token_segments, write_token_segments


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_byte_tokens_equal_the_merges_and_decode_to_the_text(folder, name, odd_texts, documents):
    ranks = read_ranks(os.path.join(folder, name))
    library = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    for texts in (odd_texts, documents):
        rows = decode_ids(encode_texts(texts, ranks), ranks).collect()
        assert len(rows) == texts.count()
        for r in rows:
            text = r.text or ""
            assert bytes(r.token_ids) == np.array(library.encode_ordinary(text), "<u4").tobytes(), text[:60]
            assert bytes(r.decoded) == text.encode()


def test_segments_hold_any_ids():
    rng = np.random.default_rng(5)
    for ids in (np.zeros(0), np.full(1000, 7), rng.integers(0, 50_000, 4321), np.where(rng.random(700) < 0.05, 2**32 - 1, 3), np.arange(256)):
        ids = ids.astype(np.uint32)
        segment = Segment(pack_segment(np.array([4, 9]), np.array([len(ids), 0]), ids))
        assert (segment.ids() == ids).all() and len(segment.ids()) == len(ids)
        assert segment.keys.tolist() == [4, 9] and segment.lengths.tolist() == [len(ids), 0]
        if len(ids) > 512:
            assert (segment.ids(1, 2) == ids[256:512]).all()


def test_written_tokens_equal_the_library(spark, folder, odd_texts, documents):
    path = os.path.join(folder, "word_bpe_49k.json")
    library, text = Tokenizer.from_file(path), open(path, encoding="utf-8").read()
    for texts in (odd_texts, documents.repartition(5)):
        target = f"{tempfile.mkdtemp(prefix='calltrail-tokens-')}/ids"
        write_token_segments(texts, target, text, end_id=2)
        rows = sorted(read_token_segments(spark, target).collect(), key=lambda r: r.start)
        whole = texts.collect()
        expected = {}
        for r in whole:
            ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
            expected.setdefault(-(1 << 63) if r.doc_id is None else r.doc_id, set()).add(zlib.crc32(ids))
        assert len(rows) == len(whole) and [r.doc_id for r in rows] == sorted(r.doc_id for r in rows)
        start = 0
        for r in rows:
            assert r.start == start and len(r.token_ids) == 4 * r.n_tokens
            assert zlib.crc32(r.token_ids) in expected[r.doc_id], r.doc_id
            start += r.n_tokens


def test_empty_table(spark, folder):
    target = f"{tempfile.mkdtemp(prefix='calltrail-tokens-')}/ids"
    empty = spark.createDataFrame([], "doc_id long, text string")
    write_token_segments(empty, target, open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8").read(), end_id=2)
    assert read_token_segments(spark, target).count() == 0
    assert encode_texts(empty, {b"a": 0}).count() == 0


def test_marks_after_any_letter_get_the_ids_of_the_library(folder):
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        ours, library = WordTokenizer(text := file.read()), Tokenizer.from_str(text)
    chars = [chr(c) for c in range(0x80, 0x3000) if chr(c).isprintable()] + ["\u0958", "\u0130", "\ufb1d", "\U0001d15e"]
    texts = [shape.format(c) for c in chars for shape in ("a{}.", "{}, b")]
    assert ours.encode_all(texts) == [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch_fast(texts, add_special_tokens=False)]


def test_words_that_differ_in_case_are_encoded_once(folder):
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        ours, library = WordTokenizer(text := file.read()), Tokenizer.from_str(text)
    # Some marks compose with small letters only, so capital letters before them must stay.
    texts = ["River river\nRIVER", "", "H̱ ẖ À", "", "ΣΟΣ River", "a <|endoftext|> B"]
    assert ours.encode_all(texts) == [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert [word for word in ours._words if word.lower() == "river"] == ["river"]


def test_words_are_encoded_once_whatever_marks_stand_around_them(folder):
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        ours, library = WordTokenizer(text := file.read()), Tokenizer.from_str(text)
    texts = ["river", ".river&&& 7river'", "(river)", "it's 'sriver .'river river", "'", "s", "≮river≠ river̸. riveŕ;river", "1'll", "\x7friver\x1f.river"]
    assert ours.encode_all(texts) == [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    ours = WordTokenizer(text)
    ours.encode_all(["river", ".river&&&", "7river (river) river,"])
    assert [word for word in ours._words if "river" in word] == ["river"]
