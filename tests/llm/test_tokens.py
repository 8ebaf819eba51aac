"""Packed sequences and token files against plain tokenizer ids."""

import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.helpers import documents, texts_of
from tripflow.llm.packing import balanced_groups, pack_documents, pack_tiers
from tripflow.llm.queries import pack_corpus, store_corpus_ids
from tripflow.llm.token_files import (canonical_codes, code_lengths, decode_ids, decode_table, encode_ids,
                                      read_token_files, write_token_files)
from tripflow.llm.tokens import TextEncoder, text_encoder, tokenizer_path
from tripflow.session import run_dir

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"
ODD = {1: None, 2: "", 3: "  a \n b\n\n\nC. d\t", 4: "It's <|endoftext|> ß É. don't", 5: "long text, " * 20_000, 6: "x" * 5_000}


@lru_cache
def plain(name: str):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


class CountingEncoder(TextEncoder):
    looked_up = 0

    def __getitem__(self, word: str) -> bytes:
        self.looked_up += 1
        return super().__getitem__(word)


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=200, deadline=None)
@given(text=st.text(st.sampled_from("abTé ß1.,'s\n\t \x1c\xa0 ́|<>世"), max_size=30) | st.text(max_size=20))
def test_remembered_words_give_the_same_ids(name, text):
    assert text_encoder(tokenizer_path(name)).encode(text).tolist() == plain(name)(text)


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.none() | st.text(st.sampled_from("abTé ß1.,'s\n\t \x1c\xa0 ́|<>世"), max_size=30)
                      | st.text(st.sampled_from("aB.1 \n"), max_size=20), max_size=8))
def test_texts_encoded_together_have_the_ids_of_each(name, texts):
    encoder = text_encoder(tokenizer_path(name))
    got = encoder.encode_all(pa.array(texts, pa.string()))
    assert [np.frombuffer(x, encoder.dtype).tolist() for x in got] == [plain(name)(t) for t in texts]


def test_texts_encoded_together_look_up_each_word_once():
    encoder = CountingEncoder(tokenizer_path(BYTES))
    encoder.encode_all(pa.array(["the same words the same words"] * 100))
    assert encoder.looked_up == len(["first the", "same", "words", "the"])


@given(lengths=st.lists(st.integers(1, 5_000), max_size=60))
@settings(deadline=None)
def test_tiers_hold_every_id_once(lengths):
    windows, rest = pack_tiers(lengths, [256, 512, 1024, 2048])
    parts = defaultdict(list)
    for tier, found in windows.items():
        assert all(sum(p.length for p in w) == tier for w in found)
        assert len(balanced_groups(found, 4)) == len(found)
    for piece in [p for found in windows.values() for w in found for p in w] + rest:
        parts[piece.doc].append((piece.start, piece.length))
    assert sum(p.length for p in rest) < 256
    for doc, length in enumerate(lengths):
        at = 0
        for start, n in sorted(parts[doc]):
            assert start == at
            at += n
        assert at == length


def check_packed(rows, texts: dict, name=WORDS) -> None:
    """Every document's pieces follow each other and every sequence's too; little is padding."""
    encode, docs, sequences = plain(name), defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(docs) == set(texts)
    for i, pieces in docs.items():
        ids, at = [*encode(texts[i]), 1], 0
        for r in sorted(pieces, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), crc(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    padding = total = 0
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= r.context <= 2048
        padding, total = padding + r.context - at, total + at
    assert padding <= max(0.02 * total, 2048)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_packing_a_whole_table(spark, request, folder):
    folder = request.getfixturevalue(folder)
    check_packed(pack_corpus(spark, folder).collect(), texts_of(spark, folder))


def test_packing_odd_rows_in_small_blocks(spark):
    from pyspark.sql import functions as F

    packed = pack_documents(documents(spark, ODD).coalesce(1), tokenizer_path(WORDS), block_tokens=3_000)
    check_packed(packed.withColumn("ids_crc32", F.crc32("ids")).collect(), ODD)
    assert pack_documents(documents(spark, {}), tokenizer_path(WORDS)).count() == 0


@given(counts=st.lists(st.integers(0, 10**9), min_size=1, max_size=80), limit=st.integers(7, 20))
@settings(deadline=None)
def test_codes_round_trip(counts, limit):
    counts = np.array(counts)
    lengths = code_lengths(counts, limit)
    assert lengths.max() <= limit and (0.5 ** lengths[counts > 0]).sum() <= 1
    ids = np.repeat(np.flatnonzero(counts), 3).astype(np.uint16)
    if len(ids):
        data, ends, _ = encode_ids(ids, np.array([1, len(ids) - 1]), lengths, canonical_codes(lengths))
        table = decode_table(lengths)
        assert decode_ids(data, ends[:2] * 8, np.array([1, len(ids) - 1]), table).tolist() == ids.tolist()


def check_stored(rows, texts: dict) -> None:
    encode, start = plain(BYTES), 0
    for r, i in zip(sorted(rows, key=lambda r: r.doc_id), sorted(texts), strict=True):
        ids = [*encode(texts[i]), 0]
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (i, start, len(ids), crc(ids))
        start += len(ids)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_storing_a_whole_table(spark, request, folder):
    folder = request.getfixturevalue(folder)
    check_stored(store_corpus_ids(spark, folder).collect(), texts_of(spark, folder))


@pytest.mark.parametrize("texts", [ODD, {}])
def test_storing_odd_rows(spark, texts):
    from pyspark.sql import functions as F

    path = run_dir(spark, "odd-tokens") + "/files"
    write_token_files(documents(spark, texts), path, tokenizer_path(BYTES))
    check_stored(read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).collect(), texts)
