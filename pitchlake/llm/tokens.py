"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# Pieces that a worker learns before it forgets those not used since it last forgot some,
# words encoded in one call, and characters encoded at once.
CACHED_PIECES = 500_000
WORDS_A_CALL = 512
PORTION = 2_000_000
# A space with the letters after it, and the rest.
WORD = re.compile(r"( [^\W\d_]+)?(.*)", re.DOTALL)
# The first two bytes of white space outside ASCII.
WIDE_SPACES = sorted({int.from_bytes(chr(c).encode()[:2]) for c in range(128, 0x3001) if chr(c).isspace()})
_ENCODERS: dict[str, "Encoder"] = {}


def tokenizer_spec(path: str) -> str:
    """The tokenizer's definition; tasks get this text, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def id_type(spec: str) -> str:
    """The smallest little-endian type that holds every id, for numpy."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_str(spec).get_vocab_size() <= 1 << 16 else "<u4"


class Encoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer always begins a new token at a space that a visible
    character follows. Texts are cut into pieces there, and each different piece
    is encoded once and remembered. For other kinds of tokenizer, texts are
    encoded whole.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        parts = json.loads(spec)
        before = parts.get("pre_tokenizer") or {}
        self.by_piece = (
            before.get("type") == "ByteLevel"
            and not before.get("add_prefix_space")
            and before.get("use_regex", True)
            and not parts.get("normalizer")
            and not any(
                x["lstrip"] or x["rstrip"] or x["single_word"] or x["content"][:1].isalpha()
                or any(map(str.isspace, x["content"]))
                for x in parts.get("added_tokens", [])
            )
        )
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}  # what was known when pieces were last forgotten
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        for token, k in self.tokenizer.get_vocab().items():
            self.opens[k] = token.startswith("Ġ")  # how a byte-level vocabulary writes a space

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.type).tobytes()

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of each piece.

        Letters are always encoded apart from what follows them, so a piece that begins
        with a word is learnt as that word and the rest.
        """
        known, earlier = self.known, self.earlier
        words, others, split = set(), set(), []
        for piece in pieces:
            if piece in earlier:
                known[piece] = earlier[piece]
                continue
            word, rest = WORD.match(piece).groups()
            if not word or not word[1:].isalpha():
                others.add(piece)
                continue
            if rest:
                split.append((piece, word, rest))
            for part, new in ((word, words), (rest, others)):
                if part and part not in known:
                    if part in earlier:
                        known[part] = earlier[part]
                    else:
                        new.add(part)
        rows = list(words)
        groups = [rows[i : i + WORDS_A_CALL] for i in range(0, len(rows), WORDS_A_CALL)]
        texts = ["".join(group) for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, dtype=self.type)
            cuts = (np.flatnonzero(self.opens[ids]) * self.type.itemsize).tolist()
            packed = ids.tobytes()
            if len(cuts) == len(group):
                known.update(zip(group, map(packed.__getitem__, map(slice, cuts, [*cuts[1:], len(packed)]))))
            else:
                others.update(group)
        known.update((piece, self.whole(piece)) for piece in others)
        for piece, word, rest in split:
            known[piece] = known[word] + known[rest]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, packed as ``type``; a null text has none."""
        if not self.by_piece:
            return [self.whole(text) if text else b"" for text in texts]
        if len(self.known) > CACHED_PIECES:
            self.known, self.earlier = {}, self.known
        column = pa.array([text or "" for text in texts], pa.large_string())
        ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[: len(texts) + 1]
        if not ends[-1]:
            return [b""] * len(texts)
        starts = piece_starts(np.frombuffer(column.buffers()[2], dtype=np.uint8)[: ends[-1]])
        starts[ends] = True
        begins = np.flatnonzero(starts)
        pieces = pa.LargeStringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins), column.buffers()[2])
        pieces = pieces.dictionary_encode()
        different, which = pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy()
        ids = list(map(self.known.get, different))
        missing = [k for k, found in enumerate(ids) if found is None]
        self._learn([different[k] for k in missing])
        for k in missing:
            ids[k] = self.known[different[k]]
        # The ids of all pieces in the order of the texts, taken from those of the different pieces.
        counts = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // self.type.itemsize
        first, lengths = counts.cumsum() - counts, counts[which]
        reached = np.concatenate([[0], lengths.cumsum()])
        places = np.arange(reached[-1]) + np.repeat(first[which] - reached[:-1], lengths)
        packed = np.frombuffer(b"".join(ids), dtype=self.type)[places].tobytes()
        cuts = (reached[np.searchsorted(begins, ends)] * self.type.itemsize).tolist()
        return [packed[begin:end] for begin, end in zip(cuts, cuts[1:])]


def piece_starts(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 ``data`` and its end: is it a space that a visible character follows?

    False also for some visible characters that share their first two bytes with a kind of white space.
    """
    after = np.concatenate([data[1:], np.zeros(3, dtype=np.uint8)])
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[:-1] = (data == 0x20) & (after[:-2] > 0x20)
    wide = np.flatnonzero(starts[:-1] & (after[:-2] >= 0xC2))
    starts[wide] = ~np.isin(after[wide].astype(np.int32) << 8 | after[wide + 1], WIDE_SPACES)
    return starts


def encoder(spec: str) -> Encoder:
    """This worker's encoder for ``spec``, with the pieces that it knows."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if spec not in _ENCODERS:
        _ENCODERS[spec] = Encoder(spec)
    return _ENCODERS[spec]


def in_portions(texts: pd.Series, characters: int = 2_000_000) -> Iterator[slice]:
    """Slices of a batch with about so many characters each, to bound memory."""
    sizes = texts.str.len().fillna(0).cumsum().to_numpy()
    begin = 0
    while begin < len(texts):
        done = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, done + characters, side="right")))
        yield slice(begin, end)
        begin = end


def tokenize_batches(spec: str, end_id: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For ``mapInPandas`` over (doc_id, text): doc_id, part, start, n_tokens and packed ids.

    ``end_id`` follows the ids of each text. ``part`` numbers the task and
    ``start`` counts the ids that the task has made before the text.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, start = TaskContext.get().partitionId(), 0
        encode = encoder(spec)
        last = np.array([end_id], dtype=encode.type).tobytes()
        for batch in batches:
            for portion in in_portions(batch["text"], PORTION):
                rows = batch.iloc[portion]
                ids = [x + last for x in encode.encode(rows["text"].tolist())]
                counts = np.array([len(x) for x in ids], dtype=np.int64) // encode.type.itemsize
                ends = start + counts.cumsum()
                yield pd.DataFrame(
                    {"doc_id": rows["doc_id"], "part": part, "start": ends - counts, "n_tokens": counts, "ids": ids}
                )
                start = int(ends[-1])

    return run


TOKENIZED = "part int, start long, n_tokens long, ids binary"
