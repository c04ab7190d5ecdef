"""Packs documents into training sequences of several context lengths.

Every document is tokenized whole and ended by one end token. Whole windows of
the longest length are cut off first; the rest of the document is routed to
the shortest tier (a power of two) that holds it. Each tier is then packed from the
longest down: a window's gap is filled with pieces of shorter tiers that fit,
and what then remains of it with the head of one more piece, so windows end up full.
Sequences of one length are dealt to step groups with an equal number of tokens.

Packing happens inside each input partition, over a bounded number of open
pieces, so it needs no shuffle and any task can be repeated on its own. What is
open at a partition's end is cut along powers of two, the lengths that need no
padding.

Defined cases: a null or empty text is a document of one end token; repeated
rows are packed once each; a null id is kept; other columns are ignored; an
empty table gives no pieces.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from goldleaf.llm.batches import parts
from goldleaf.llm.tokens import ChunkEncoder

TIERS = (256, 512, 1024, 2048, 4096)
STEP_WINDOWS = 16
#: Pieces held open before the tiers are packed.
OPEN_PIECES = 4096
#: Texts tokenized together, at most; their chunks and ids are in memory at once.
TEXTS_TOGETHER = 2000
#: Sequence and step numbers of one partition start at its number times this.
NUMBERS_PER_TASK = 1 << 33

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, sequence_length long, step_group long")
COLUMNS = [c.split()[0] for c in PIECES.split(", ")]


class Packer:
    """Places pieces (document, start, ids, document's length) in sequences."""

    def __init__(self, tiers: tuple[int, ...] = TIERS, first_number: int = 0):
        self.tiers, self.longest = tiers, tiers[-1]
        self.pools = {t: deque() for t in tiers}
        self.open = 0
        self.next_sequence = self.next_step = first_number
        self.steps: dict[int, tuple[int, int]] = {}
        self.rows: list[tuple] = []

    def add(self, doc, ids: np.ndarray) -> None:
        whole = len(ids) // self.longest * self.longest
        for start in range(0, whole, self.longest):
            self._emit([(doc, start, ids[start:start + self.longest], len(ids))])
        if whole < len(ids):
            # A copy, so that an open piece doesn't hold its whole document in memory.
            self._route((doc, whole, ids[whole:].copy(), len(ids)))

    def _route(self, piece: tuple) -> None:
        self.pools[next(t for t in self.tiers if t >= len(piece[2]))].append(piece)
        self.open += 1

    def _take(self, gap: int) -> tuple | None:
        """A piece for the gap: from the longest tier that surely fits, else
        the head of a piece from the shortest tier that has one."""
        fitting = [t for t in self.tiers if t <= gap and self.pools[t]]
        tier = fitting[-1] if fitting else next((t for t in self.tiers if self.pools[t]), None)
        if tier is None:
            return None
        self.open -= 1
        doc, start, ids, total = self.pools[tier].popleft()
        if len(ids) > gap:
            self._route((doc, start + gap, ids[gap:], total))
        return doc, start, ids[:gap], total

    def pack(self, last: bool = False) -> None:
        """Fills windows from the longest tier down; short pieces wait for
        more documents unless these are the last."""
        for tier in reversed(self.tiers):
            while self.pools[tier] and (last or tier > self.tiers[0]):
                window, gap = [self._take_first(tier)], tier
                gap -= len(window[0][2])
                while gap and (piece := self._take(gap)):
                    window.append(piece)
                    gap -= len(piece[2])
                for part in [window] if not gap else powers_of_two(window):
                    self._emit(part)

    def _take_first(self, tier: int) -> tuple:
        self.open -= 1
        return self.pools[tier].popleft()

    def _emit(self, window: list[tuple]) -> None:
        length = sum(len(ids) for _, _, ids, _ in window)
        step, tokens = self.steps.get(length, (None, 0))
        if step is None:
            step, self.next_step = self.next_step, self.next_step + 1
        tokens += length
        self.steps[length] = (step, tokens) if tokens < STEP_WINDOWS * self.longest else (None, 0)
        offset = 0
        for doc, start, ids, total in window:
            self.rows.append((doc, start, len(ids), crc32(ids.astype("<u4").tobytes()), total,
                              self.next_sequence, offset, length, step))
            offset += len(ids)
        self.next_sequence += 1


def powers_of_two(window: list[tuple]) -> Iterator[list[tuple]]:
    """The window's pieces cut into sequences whose lengths are powers of two."""
    left = sum(len(ids) for _, _, ids, _ in window)
    pieces = deque(window)
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        part = []
        while room:
            doc, start, ids, total = pieces.popleft()
            part.append((doc, start, ids[:room], total))
            if len(ids) > room:
                pieces.appendleft((doc, start + room, ids[room:], total))
            room -= len(part[-1][2])
        yield part


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """One row per placed piece of ``docs`` (doc_id, text): where it starts in
    its document's ids, where it lies in its sequence, and the sequence's
    length and step group."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_file)
        packer = Packer(tiers, TaskContext.get().partitionId() * NUMBERS_PER_TASK)
        end = np.array([end_id], dtype=np.uint32)
        for batch in (part for b in batches for part in parts(b, 1, TEXTS_TOGETHER)):
            ids, at = encoder.encode(batch.column(1))
            for doc, a, b in zip(batch.column(0).to_pylist(), at[:-1], at[1:]):
                packer.add(doc, np.concatenate([ids[a:b], end]))
                if packer.open >= OPEN_PIECES:
                    packer.pack()
            yield placed(packer)
            pa.default_memory_pool().release_unused()
        packer.pack(last=True)
        yield placed(packer)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def placed(packer: Packer) -> pa.RecordBatch:
    rows, packer.rows = packer.rows, []
    columns = zip(*rows) if rows else [[]] * len(COLUMNS)
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], COLUMNS)
