"""Token ids, token files and packing against the tokenizer itself."""

from __future__ import annotations

import heapq

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitchlake.llm import tokens
from pitchlake.llm.packing import build_sequences, pack_documents
from pitchlake.llm.token_files import BLOCK_IDS, Code, code_lengths, read_token_files, write_token_files
from pitchlake.llm.tokens import Encoder, tokenizer_spec
from pitchlake.plans.workspace import fresh_folder

# Made-up texts with odd white space, marks, scripts and a special token's name.
TEXTS = [
    None,
    "",
    " ",
    "one",
    " leading and trailing ",
    "two  spaces,   three\n\n line  \n breaks\t tabs",
    "it's we'll 'quoted' don't 42 3.14 a1b2",
    "été 日本語   no-break   separator 🙂🙂",
    "<|endoftext|> inside a<|endoftext|>b",
    "word " * 3000,
    "x" * 5000,
    "one",
]


def ids(path, text, end):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [end]


def test_encoder_equals_the_library(byte_bpe):
    encoder = Encoder(tokenizer_spec(byte_bpe))
    for _ in range(2):  # the second time from remembered words
        got = encoder.encode(TEXTS)
        for text, packed in zip(TEXTS, got):
            assert [*np.frombuffer(packed, dtype=encoder.type).tolist(), 0] == ids(byte_bpe, text, 0)


def test_any_white_space(byte_bpe):
    draw = np.random.default_rng(8)
    encoder = Encoder(tokenizer_spec(byte_bpe))
    pieces = ["a", "word", "it's", "7", "é", "!", " ", "  ", "   ", "\n", " \n", "\t", "\u00a0", "\u3000"]
    texts = ["".join(draw.choice(pieces, draw.integers(1, 14))) for _ in range(3000)]
    for text, packed in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(packed, dtype=encoder.type).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_a_double_space_keeps_a_long_text_in_pieces(byte_bpe, monkeypatch):
    encoder = Encoder(tokenizer_spec(byte_bpe))
    whole, longest = Encoder.whole, []
    monkeypatch.setattr(Encoder, "whole", lambda self, text: (longest.append(len(text)), whole(self, text))[1])
    text = "some words in a row " * 500_000 + " and  one more"
    assert len(encoder.encode([text])[0]) > 2 * 2_500_000 and max(longest) < 100


def test_words_in_use_are_still_known_after_others_are_forgotten(byte_bpe, monkeypatch):
    class Unused:
        def encode_batch_fast(self, texts, **options):
            assert not texts
            return []

    monkeypatch.setattr(tokens, "CACHED_PIECES", 3)
    encoder = Encoder(tokenizer_spec(byte_bpe))
    text = "one two, three.\nFour  five"
    first = encoder.encode([text])
    encoder.tokenizer = Unused()
    assert encoder.encode([text]) == first and encoder.encode([text]) == first


def test_code_lengths_are_optimal_and_limited():
    counts = np.random.default_rng(3).zipf(1.3, 300).clip(max=10**9)
    heap = [(int(c), k) for k, c in enumerate(counts)]
    heapq.heapify(heap)
    cost = 0
    while len(heap) > 1:
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        cost += a[0] + b[0]
        heapq.heappush(heap, (a[0] + b[0], a[1]))
    assert int((code_lengths(counts, 60) * counts).sum()) == cost
    short = code_lengths(counts, 10)
    assert short.max() <= 10 and sum(2.0 ** -int(n) for n in short) <= 1
    assert code_lengths(np.ones(5, dtype=int), 1).max() == 3  # a limit that can't hold five codes is raised


@pytest.mark.parametrize("n_ids", [1, 2, 700])
def test_code_round_trip(n_ids):
    draw = np.random.default_rng(n_ids)
    known = np.sort(draw.choice(5000, n_ids, replace=False))
    code = Code(known, code_lengths(draw.integers(1, 1000, n_ids)))
    counts = np.array([1, BLOCK_IDS, BLOCK_IDS + 1, 3 * BLOCK_IDS, 5])
    text = draw.choice(known, counts.sum())
    assert code.decode(*code.encode(text, counts), counts).tolist() == text.tolist()


def test_token_files_round_trip(spark, table, byte_bpe):
    rows = [(100 - k, text) for k, text in enumerate(TEXTS)] + [(None, "no id"), (100, None), (95, "other text, same id")]
    folder = fresh_folder(spark, "test-token-files")
    write_token_files(table(rows), folder, byte_bpe)
    read = read_token_files(spark, folder)
    got = [(r.doc_id, np.frombuffer(r.ids, dtype="<u4").tolist()) for r in read.orderBy("part").collect()]
    assert sorted(got, key=str) == sorted(((i, ids(byte_bpe, text, 0)) for i, text in rows), key=str)
    order = [i for i, _ in got]
    assert order[0] is None and order[1:] == sorted(order[1:])


def test_empty_tables(spark, table, byte_bpe):
    folder = fresh_folder(spark, "test-token-files")
    write_token_files(table([(1, "a")]).limit(0), folder, byte_bpe)
    assert read_token_files(spark, folder).count() == 0
    assert pack_documents(table([(1, "a")]).limit(0), byte_bpe).count() == 0


def test_packing_cuts_one_line_of_ids(table, byte_bpe):
    rows = list(enumerate(TEXTS)) + [(3, "one")]
    pieces = pack_documents(table(rows), byte_bpe, length=64).toPandas().sort_values(["sequence_id", "offset"])
    whole = {}
    for row in pieces.itertuples():
        part = np.frombuffer(row.ids, dtype="<u4").tolist()
        assert len(part) == row.length and part == ids(byte_bpe, TEXTS[row.doc_id], 1)[row.start : row.start + row.length]
        whole[row.doc_id] = whole.get(row.doc_id, 0) + row.length
    assert whole[5] == len(ids(byte_bpe, TEXTS[5], 1)) and whole[3] == 2 * len(ids(byte_bpe, "one", 1))
    place = pieces.sequence_id * 64 + pieces.offset
    assert place.tolist() == (pieces.length.cumsum() - pieces.length).tolist()


def test_sequences_hold_the_pieces(spark, table, byte_bpe):
    pieces = pack_documents(table([(1, "a b c d e f g"), (2, "h i")]), byte_bpe, length=8)
    got = {r.sequence_id: (r.n_tokens, np.frombuffer(r.ids, dtype="<u4").tolist()) for r in build_sequences(pieces, 8, 9).collect()}
    assert got[0][0] == 8 and len(got[0][1]) == 8
    assert got[1][0] == 3 and len(got[1][1]) == 8 and got[1][1][3:] == [9] * 5
    power = pack_documents(table([(1, "a")]), byte_bpe, length=8)
    assert len(build_sequences(power, 8).first().ids) == 4 * 2  # two ids need no padding
