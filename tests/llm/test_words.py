"""Word boundaries, hashes, blocks of rows and token ids against plain Python."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adfunnel.llm.blocks import pack, pack_sorted, unpack, unpack_sorted
from adfunnel.llm.words import Words, text_slices

TEXTS = st.lists(st.none() | st.text(alphabet="aB é\n\t\x0b\x1c界.", max_size=40), max_size=8)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@settings(deadline=None)
@given(TEXTS)
def test_words_match_a_regular_expression(texts):
    words = Words(pa.array(texts, pa.string()))
    got = [words.buf[a:b].tobytes().decode() for a, b in zip(words.start, words.end)]
    assert got == [w for t in texts for w in split(t)]
    assert np.diff(words.first).tolist() == [len(split(t)) for t in texts]
    data, start, end = words.spaced()
    assert [data[a:b].tobytes().decode() for a, b in zip(start, end)] == got
    hashes = words.hashes()
    assert len(set(hashes.tolist())) == len(set(got))
    at, runs = words.windows(hashes, 3)
    expected = [tuple(split(t)[i:i + 3]) for t in texts for i in range(len(split(t)) - 2)]
    assert len(set(zip(expected, runs.tolist()))) == len(set(expected)) == len(set(runs.tolist()))


def test_long_words_differ_in_their_last_byte():
    words = Words(pa.array(["a" * 1000 + "b", "a" * 1000 + "c", "a" * 1000 + "b"]))
    a, b, c = words.hashes()
    assert a == c != b


def test_slices_keep_every_row():
    batch = pa.record_batch([pa.array(["x" * n for n in (5, 0, 30, 3, 3, 3)] + [None])], names=["text"])
    parts = list(text_slices([batch, batch.slice(0, 0)], max_bytes=10))
    assert pa.Table.from_batches(parts).column(0).to_pylist() == batch.column(0).to_pylist()
    assert [len(p) for p in parts] == [2, 1, 4]


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_packed_numbers_round_trip(values):
    array = np.array(sorted(values), dtype=np.uint64)
    assert unpack(pack(array), np.uint64).tolist() == unpack_sorted(pack_sorted(array)).tolist() == sorted(values)


@pytest.fixture(scope="module")
def encoders():
    from tokenizers import Tokenizer as Whole

    from adfunnel.llm.tokens import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Whole.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    return Tokenizer(os.path.join(folder, "byte_bpe_50k.tiktoken")), whole


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(st.none() | st.text(alphabet="ab'sD1 \n\r\t\x1c\x85\xa0\u2003é界.!<|>", max_size=30)
                      | st.lists(st.sampled_from(["<|endoftext|>", " ", "a", "\n", "<|", "text"]), max_size=7).map("".join), max_size=6))
def test_token_ids_match_the_tokenizer_library(encoders, texts):
    fast, whole = encoders
    ids, first = fast.encode(pa.array(texts, pa.string()))
    expected = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == expected
