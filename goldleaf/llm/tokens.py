"""Token ids of whole texts, with every distinct word encoded only once.

The vocabulary's tokenizer never joins text across white space, so a text's
ids are the ids of its space-separated chunks in order. A corpus repeats most
of its chunks; ``ChunkEncoder`` keeps the ids of those it has seen and gives
only new ones to the tokenizer.
"""

from __future__ import annotations

import os
from itertools import repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Chunks remembered before the memory is emptied; it bounds a worker's memory.
REMEMBERED = 300_000
#: New chunks are encoded in runs of this many, joined by spaces.
RUN = 256
#: A full stop or comma between a letter and white space is a token of its own.
PUNCTUATION, APART = r"([A-Za-z])([.,])([ \n])", r"\1 \2\3"


class ChunkEncoder:
    """Encodes columns of texts to flat arrays of token ids."""

    def __init__(self, tokenizer_file: str):
        # Spark runs one task per core; threads within a task would only add memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        self.ids, self.size = [np.zeros(0, np.uint32)], 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text begins
        (one more entry than texts). A null text has no ids."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        apart = pc.replace_substring_regex(texts, PUNCTUATION, APART)
        chunks = pc.split_pattern(pc.replace_substring(apart, "\n", " "), " ")
        coded = chunks.flatten().dictionary_encode()
        if len(self.known) > REMEMBERED:
            self.forget()
        distinct = coded.dictionary.to_pylist()
        slots = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(slots < 0)
        slots[new] = len(self.known) + np.arange(len(new))
        self._learn([distinct[i] for i in new])
        starts, ends, ids = (self._joined(x) for x in ("starts", "ends", "ids"))
        which = slots[coded.indices.to_numpy(zero_copy_only=False)]
        first, length = starts[which], ends[which] - starts[which]
        before = np.concatenate([[0], np.cumsum(length)])
        at = np.repeat((first - before[:-1]).astype(np.int32), length)
        at += np.arange(before[-1], dtype=np.int32)
        out = ids[at]
        return out, before[chunks.offsets.to_numpy() - chunks.offsets[0].as_py()]

    def _joined(self, name: str) -> np.ndarray:
        parts = getattr(self, name)
        if len(parts) > 1:
            parts[:] = [np.concatenate(parts)]
        return parts[0]

    def _learn(self, chunks: list[str]) -> None:
        runs = [chunks[i:i + RUN] for i in range(0, len(chunks), RUN)]
        for run, found in zip(runs, self.tokenizer.encode_batch([" ".join(r) for r in runs], add_special_tokens=False)):
            begins = np.cumsum([0] + [len(c) + 1 for c in run])
            at = np.fromiter(map(itemgetter(0), found.offsets), np.int64, len(found.ids))
            cuts = self.size + np.searchsorted(at, begins)
            self.known.update(zip(run, range(len(self.known), len(self.known) + len(run))))
            self.starts.append(cuts[:-1])
            self.ends.append(cuts[1:])
            self.ids.append(np.array(found.ids, dtype=np.uint32))
            self.size += len(found.ids)
