"""Token ids of whole texts by a tokenizer of the ``tokenizers`` library, at several times its own speed.

A byte-level tokenizer first cuts a text into words and encodes each by itself.  A white-space character with
none after it always starts such a word, whatever comes before.  The encoder cuts texts there, looks the pieces up
by a 64-bit hash in a table of those it has met, and has the library encode only new ones.  Tokenizers of another
kind encode each text directly.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lapwise.llm.shared import text_slices
from lapwise.llm.words import _powers, mix

_READY: dict[str, Encoder] = {}


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file as text; ``path`` defaults to the byte-level BPE file in ``TOKENIZER_DIR``.

    It is read once, where the job starts, and reaches the executors with the job.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encoder(spec: str) -> Encoder:
    """This process's encoder for the tokenizer file ``spec``."""
    if spec not in _READY:
        _READY.clear()
        _READY[spec] = Encoder(spec)
    return _READY[spec]


def forget_encoder() -> None:
    """Free this process's encoder, some 70 MB that later steps of a job in the same worker can use."""
    _READY.clear()


def _spans(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places of several runs, one after another: ``size`` places from each ``begin`` on."""
    ends = np.cumsum(size)
    return np.arange(ends[-1]) + np.repeat(begin - (ends - size), size)


class Encoder:
    """Encodes columns of texts; the strings of special tokens are ordinary text.

    ``room`` (a power of two) is the size of the table of known pieces; it starts anew when half full.
    """

    def __init__(self, spec: str, room: int = 1 << 22):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        first = json.loads(spec).get("pre_tokenizer") or {}
        self.by_word = first.get("type") == "ByteLevel" and not first.get("add_prefix_space") and first.get("use_regex", True)
        size = max(self.tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        #: tokens that start with a space or line feed, which byte-level vocabularies write as U+0120 and U+010A
        self.opens = np.zeros(size, bool)
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token[:1] in ("Ġ", "Ċ")]] = True
        self.room = room
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(self.room, np.uint64)
        self.begin = np.zeros(self.room, np.int32)
        self.count = np.zeros(self.room, np.int32)
        self.flat = np.zeros(1 << 20, self.dtype)
        self.pieces = self.used = 0

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """For each key the slot that holds it, or else the free slot where its search ends."""
        mask = np.uint64(self.room - 1)
        slots = (keys & mask).astype(np.int64)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & int(mask)
            there = self.keys[slots[open_]]
            open_ = open_[(there != keys[open_]) & (there != 0)]
        return slots

    def _learn(self, keys: np.ndarray, ids: np.ndarray, size: np.ndarray) -> None:
        """Keep the ids of new pieces; ``size`` tells how many of ``ids`` belong to each."""
        need = self.used + len(ids)
        if need > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros(max(need, len(self.flat)), self.dtype)])
        self.flat[self.used : need] = ids
        begin = self.used + np.cumsum(size) - size
        self.used, self.pieces = need, self.pieces + len(keys)
        rest = np.arange(len(keys))
        while len(rest):
            slots = self._slots(keys[rest])
            self.keys[slots] = keys[rest]  # of keys that meet in a free slot, one stays
            won = self.keys[slots] == keys[rest]
            self.begin[slots[won]], self.count[slots[won]] = begin[rest[won]], size[rest[won]]
            rest = rest[~won]

    def _encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        white = (data == 32) | ((data - np.uint8(9)) <= 4)
        # 0x1C to 0x1F and some characters that start with C2 or E1 to E3 may be white space as well: no cut before them
        unsure = white | ((data - np.uint8(0x1C)) < 4) | (data == 0xC2) | ((data - np.uint8(0xE1)) < 3)
        cut = (data == 32) | (data == 10)
        cut[:-1] &= ~unsure[1:]
        cut[at[1:][at[1:] > 0] - 1] = False
        cut[at[:-1][at[:-1] < data.size]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], data.size)
        up, down = _powers(data.size)
        sums = np.zeros(data.size + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: data.size], out=sums[1:])
        keys = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64)) | np.uint64(1)
        most = self.room // 2  # so that a run's pieces fit into the table, even if all of them are new
        runs = [slice(i, i + most) for i in range(0, len(start), most)]
        found = [self._look_up(data, white, unsure, start[x], end[x], keys[x]) for x in runs]
        ids, count = found[0] if len(found) == 1 else map(np.concatenate, zip(*found, strict=True))
        return ids, np.diff(np.concatenate([[0], np.cumsum(count)])[np.searchsorted(start, at)])

    def _look_up(self, data: np.ndarray, white: np.ndarray, unsure: np.ndarray, start: np.ndarray, end: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of neighbouring pieces in order, and how many each has; new pieces are learnt."""
        slots = self._slots(keys)
        missing = np.flatnonzero(self.keys[slots] == 0)
        if len(missing):
            new, where = np.unique(keys[missing], return_index=True)
            if self.pieces + len(new) > self.room // 2 and self.pieces:
                self._clear()
                return self._look_up(data, white, unsure, start, end, keys)
            where = missing[where]
            whites = np.cumsum(np.concatenate([[0], white]))
            plain = np.isin(data[start[where]], (10, 32)) & (whites[end[where]] - whites[start[where]] == 1) & ~np.append(unsure, True)[start[where] + 1]
            alone, where_alone = new[~plain], where[~plain]
            new, where = new[plain], where[plain]
            if len(new):  # as one text; its tokens with a leading space or line feed tell where each piece begins
                together = self._ids([data[_spans(start[where], end[where] - start[where])].tobytes().decode("utf-8", "replace")])[0]
                self._learn(new, together, np.diff(np.append(np.flatnonzero(self.opens[together]), len(together))))
            if len(alone):
                ids = self._ids([data[i:j].tobytes().decode("utf-8", "replace") for i, j in zip(start[where_alone], end[where_alone], strict=True)])
                self._learn(alone, np.concatenate(ids), np.array([len(x) for x in ids]))
            slots = self._slots(keys)
        count = self.count[slots].astype(np.int64)
        return self.flat[_spans(self.begin[slots], count)], count

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For runs of texts: the first row, all their ids in order, and how many each text has.

        Null and empty texts have none.
        """
        for i, _, data, at in text_slices(column):
            if not data.size:
                yield i, np.empty(0, self.dtype), np.zeros(len(at) - 1, np.int64)
            elif self.by_word:
                yield i, *self._encode(data, at)
            else:
                ids = self._ids([x or "" for x in column.slice(i, len(at) - 1).to_pylist()])
                yield i, np.concatenate(ids), np.array([len(x) for x in ids])
