"""Pack tokenized examples into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of examples) and
loss-bearing tokens.  An open sequence takes the waiting piece with the largest
dot product of the piece's demands and the sequence's free room, both as shares
of the limits: pieces that use what is left in plenty go first.  Examples are cut
where a sequence is full, so that little is padded.

Each task packs its own rows, one batch after the other, and carries what is open
over to the next; nothing is shuffled and no task holds more than a batch.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TOKENS, MAX_SEGMENTS, MAX_LOSS_TOKENS = 1024, 256, 1024
#: Ends every example.
END = 0
#: Sequences that one task may number.
PER_TASK = 1 << 32
#: Bytes of text whose distinct words are encoded together, and of the texts that are packed together.
PIECE_BYTES, PART_BYTES = 4 << 20, 4 << 20
#: How a byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A word without white space, but for one space before it.
PLAIN = r"\A ?[^\s\x0b\x1c-\x1f\x{85}\p{Z}]+\z"
#: White space of one byte, and the UTF-8 codes of all other white space.
SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
WIDE_SPACES = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else the next free one from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)).difference(printed))
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Token ids of whole texts, from a byte-level BPE file, by way of their distinct words.

    The tokenizer never joins white space to what stands before it, so a text is cut
    there, and its ids are those of its parts in a row.  Every distinct part is
    encoded once a piece.  If the file ranks its merges by their ids, as is usual, a
    faster encoder that works on ranks takes the plain words.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        [self.line_break] = self._whole(["\n"])[0]
        self.ranked = self._ranked()

    def _ranked(self):
        model = json.loads(self.tokenizer.to_str())["model"]
        vocabulary, merges = model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ids = [vocabulary[a + b] for a, b in merges]
        if ids != sorted(ids):
            return None
        from tiktoken import Encoding

        byte = _byte_characters()
        ranks = {bytes(byte[c] for c in word): i for word, i in vocabulary.items() if word not in self.added}
        return Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encoded(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of distinct words in one array, where each word's begin, and how many they are."""
        plain = pc.match_substring_regex(words, PLAIN)
        for token in self.added:
            plain = pc.and_(plain, pc.invert(pc.match_substring(words, token)))
        plain = plain.to_numpy(zero_copy_only=False) & (self.ranked is not None)
        rows, others = np.flatnonzero(plain), np.flatnonzero(~plain)
        found, starts, sizes, at = [], np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), 0
        for i in range(0, len(rows), 2000):  # words in lines: a line break is an id of its own
            part = rows[i : i + 2000]
            ids = np.array(self.ranked.encode_ordinary("\n".join(words.take(pa.array(part)).to_pylist())), "<u4")
            ends = np.append(np.flatnonzero(ids == self.line_break), len(ids))
            first = np.append(0, ends[:-1] + 1)
            starts[part], sizes[part] = at + first, ends - first
            found.append(ids)
            at += len(ids)
        rest = self._whole(words.take(pa.array(others)).to_pylist())
        sizes[others] = [len(ids) for ids in rest]
        starts[others] = at + np.cumsum(sizes[others]) - sizes[others]
        return np.concatenate([*found, *rest, np.zeros(0, "<u4")]), starts, sizes

    def ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; null is an empty text."""
        parts = [(t or "").encode() for t in texts.to_pylist()]
        ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
        data = np.frombuffer(b"".join(parts), np.uint8)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[np.concatenate([[0], ends, word_cuts(data)])] = True
        cuts = np.flatnonzero(is_cut)
        found, before, at = [], [np.zeros(1, np.int64)], 0
        while at < len(cuts) - 1:
            end = max(at + 1, int(np.searchsorted(cuts, cuts[at] + PIECE_BYTES, "right")) - 1)
            offsets = (cuts[at : end + 1] - cuts[at]).astype(np.int32)
            piece = pa.StringArray.from_buffers(end - at, pa.py_buffer(offsets), pa.py_buffer(data[cuts[at] : cuts[end]])).dictionary_encode()
            ids, starts, sizes = self._encoded(piece.dictionary)
            word = piece.indices.to_numpy()
            size = sizes[word]
            last = np.cumsum(size)
            found.append(ids[np.repeat(starts[word] - last + size, size) + np.arange(last[-1])].tobytes())
            before.append(last + before[-1][-1])
            at = end
        places = 4 * np.concatenate(before)[np.searchsorted(cuts, np.append(0, ends))]
        every = b"".join(found)
        return [every[a:b] for a, b in zip(places[:-1], places[1:])]


def word_cuts(data: np.ndarray) -> np.ndarray:
    """Offsets in UTF-8 ``data`` where no token goes across: before white space that follows something else, and after a single line break or tab."""
    at = np.flatnonzero(SPACE[data])
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    last, following = padded[at + 2], padded[at + 4]
    two = padded[at + 1].astype(np.int32) << 8 | last
    three = padded[at].astype(np.int32) << 16 | two
    free = ~(SPACE[last] | np.isin(two, WIDE_SPACES) | np.isin(three, WIDE_SPACES))
    # What follows must be no white space either; characters that begin like a wide space are left together.
    single = free & (data[at] != 32) & ~SPACE[following] & ~np.isin(following, (0xC2, 0xE1, 0xE2, 0xE3))
    return np.concatenate([at[free], at[single] + 1])


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a file, kept between tasks."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


@dataclass
class Sequences:
    """Open and finished sequences of one task."""

    limits: tuple[int, int, int]
    number: int = 0
    used: list[int] = field(default_factory=lambda: [0, 0, 0])

    def pack(self, lengths: np.ndarray, loss: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Place examples; yields (example, start, length, sequence, offset) for each piece.

        ``loss`` holds each example's loss-bearing tokens, which are its last ones.
        """
        limits = np.array(self.limits, float)
        start = np.zeros(len(lengths), np.int64)
        waiting = np.flatnonzero(lengths > 0)
        while len(waiting):
            room = np.array(self.limits) - self.used
            if (room <= 0).any():
                self.number, self.used = self.number + 1, [0, 0, 0]
                room = np.array(self.limits)
            # Only the first ones are compared, in turn for all, which keeps the work in proportion to the examples.
            seen = waiting[:32]
            left, bears = lengths[seen] - start[seen], loss[seen]
            take = np.minimum(left, room[0])
            counted = np.clip(take - (left - np.minimum(left, bears)), 0, None)
            over = np.maximum(0, counted - room[2])
            take, counted = take - over, counted - over
            fit = (take / limits[0]) * (room[0] / limits[0]) + (1 / limits[1]) * (room[1] / limits[1]) + (counted / limits[2]) * (room[2] / limits[2])
            best = int(np.argmax(np.where(take > 0, fit, -1)))
            example, size = int(seen[best]), int(take[best])
            if size <= 0:
                self.number, self.used = self.number + 1, [0, 0, 0]
                continue
            yield example, int(start[example]), size, self.number, self.used[0]
            self.used = [self.used[0] + size, self.used[1] + 1, self.used[2] + int(counted[best])]
            start[example] += size
            if start[example] == lengths[example]:
                waiting = np.concatenate([waiting[:best], waiting[best + 1 :]]) if best else waiting[1:]


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts have about ``PART_BYTES`` bytes."""
    size = sum(pc.fill_null(pc.binary_length(c), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns[1:])
    part = np.cumsum(size) // PART_BYTES
    starts = [*np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(batch)] if len(batch) else []
    for a, b in zip(starts[:-1], starts[1:]):
        yield batch.slice(a, b - a)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS, max_loss_tokens: int = MAX_LOSS_TOKENS
) -> DataFrame:
    """The pieces of all ``docs`` (``doc_id, text``, optionally ``prompt``) in their sequences.

    An example is the ids of its text and ``END``; null and empty texts are
    ``END`` alone.  If there is a column ``prompt``, its ids come first and bear no
    loss.  Returns ``doc_id, start`` (ids before the piece), ``length, ids``
    (little-endian unsigned 32-bit), ``doc_tokens, sequence_id, offset``.  Offsets
    run from 0 without gaps, and every id lies in exactly one piece.  Rows that
    repeat an id are packed one by one.
    """
    columns = ["doc_id", "text", *(["prompt"] if "prompt" in docs.columns else [])]
    limits = (max_tokens, max_segments, max_loss_tokens)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, open_ = tokenizer(tokenizer_path), Sequences(limits, number=TaskContext.get().partitionId() * PER_TASK)
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            for part in _parts(batch):
                answers = [i + end for i in words.ids(part.column(1))]
                prompts = words.ids(part.column(2)) if len(columns) > 2 else [b""] * len(answers)
                ids = [p + a for p, a in zip(prompts, answers)]
                lengths = np.array([len(i) // 4 for i in ids])
                rows = list(open_.pack(lengths, np.array([len(a) // 4 for a in answers])))
                example, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(example)),
                        pa.array(start),
                        pa.array(length),
                        pa.array([ids[e][4 * s : 4 * (s + n)] for e, s, n, _, _ in rows], pa.binary()),
                        pa.array(lengths[example]),
                        pa.array(sequence),
                        pa.array(offset),
                    ],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(*(F.col(c) for c in columns)).mapInArrow(packed, schema)
