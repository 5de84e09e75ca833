"""Packing of tokenized documents into fixed windows, in order, with cuts chosen by dynamic programming.

All tokens of a partition form one stream. Cuts may lie at document ends, at sentence ends, and anywhere in a sentence
longer than a window. The cheapest set of cuts is found for padding plus a penalty for each document or sentence that
is cut through; the best earlier cut for each new one comes from a monotone queue, so the work grows with the number
of boundaries alone.
"""

import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

WINDOW = 4096
#: Cost of cutting through a document at a sentence end, and through a sentence, in tokens of padding.
IN_DOCUMENT, IN_SENTENCE = 8, 256
END = 2
#: Tokens gathered before cuts are chosen. The last HELD windows of each choice are chosen again with what follows.
GATHER, HELD = 1 << 20, 8
#: Words whose ids a worker remembers, the first ones it meets.
KNOWN = 1 << 20
#: A character that is one token by itself.
MARK = "\x01"

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Tokens:
    """Token ids of texts. The tokenizer works on each word between blanks alone, so frequent words are encoded once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ends = [i for t, i in self.tokenizer.get_vocab().items() if t.removesuffix("</w>")[-1:] in (".", "!", "?")]
        self.ends_sentence = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_sentence[ends] = True
        self.known: dict[str, bytes] = {"": b""}
        self.mark = self.ids(MARK)

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of each word as bytes, from one text in which a mark of one id stands between the words."""
        plain = [w for w in words if MARK not in w]
        found = {w: self.ids(w).tobytes() for w in words if MARK in w}
        if plain and len(self.mark) == 1:
            ids = self.ids(f" {MARK} ".join(plain))
            ends = [*np.flatnonzero(ids == self.mark[0]).tolist(), len(ids)]
            if len(ends) == len(plain):
                return found | {w: ids[a:b].tobytes() for w, a, b in zip(plain, [0, *(e + 1 for e in ends)], ends)}
        return found | {w: self.ids(w).tobytes() for w in plain}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, followed by END."""
        split = [_lower(t or "").replace("\n", " ").split(" ") for t in texts]
        found = [list(map(self.known.get, words)) for words in split]
        new = {w for words, ids in zip(split, found) if None in ids for w, i in zip(words, ids) if i is None}
        if new:
            learnt = self.learn(new)
            found = [[learnt[w] if i is None else i for w, i in zip(words, ids)] if None in ids else ids for words, ids in zip(split, found)]
            if len(self.known) < KNOWN:
                self.known |= learnt
        end = np.uint32(END).tobytes()
        return [np.frombuffer(b"".join([*ids, end]), np.uint32) for ids in found]


def _lower(text: str) -> str:
    """Lower case where the tokenizer would do the same, which makes more words known; else the text as it is."""
    low = text.lower()
    if text.isascii() or not ("Σ" in text or "İ" in text) and is_normalized("NFC", text) and is_normalized("NFC", low):
        return low if "<|" not in text else text
    return text


@lru_cache(maxsize=1)
def tokens(path: str) -> Tokens:
    """One for each Python worker, which goes on to later tasks with the words it knows."""
    return Tokens(path)


def cut(at: list[int], cost: list[int], window: int = WINDOW) -> list[int]:
    """The cheapest cuts of a stream from 0 to ``at[-1]``, windows of at most ``window`` tokens.

    ``at``: ascending places where a cut may lie, no two further apart than a window; ``cost``: of cutting there.
    A window costs its padding too. Ties go to the longer window.
    """
    # Cost up to a cut c: cost[c] + min over earlier b of total[b] + window - (at[c] - at[b]).
    queue, back, total = deque([(0, -1, 0)]), [], 0
    for k, (here, own) in enumerate(zip(at, cost)):
        while queue[0][2] < here - window:
            queue.popleft()
        value, before, _ = queue[0]
        back.append(before)
        value += window + own  # the total at this cut plus its place
        while queue and queue[-1][0] > value:
            queue.pop()
        queue.append((value, k, here))
    cuts, k = [], len(at) - 1
    while k >= 0:
        cuts.append(at[k])
        k = back[k]
    return cuts[::-1]


def boundaries(docs: list[np.ndarray], ends_sentence: np.ndarray, window: int) -> tuple[list[int], list[int]]:
    """Places and costs of all possible cuts of the joined ids of ``docs``."""
    size = np.fromiter(map(len, docs), np.int64, len(docs))
    doc_ends = np.cumsum(size)
    ids = np.concatenate(docs)
    costs = np.full(len(ids) + 1, IN_SENTENCE)
    sentence = ends_sentence[ids]
    sentence[:-1] &= ~sentence[1:]
    allowed = np.append(False, sentence)
    costs[allowed] = IN_DOCUMENT
    allowed[doc_ends], costs[doc_ends] = True, 0
    at = np.flatnonzero(allowed)
    for k in np.flatnonzero(np.diff(at, prepend=0) > window):  # a sentence longer than a window may be cut anywhere
        allowed[(at[k - 1] if k else 0) + 1:at[k]] = True
    at = np.flatnonzero(allowed)
    return at.tolist(), costs[at].tolist()


def _pack(path: str, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, number = tokens(path), TaskContext.get().partitionId() << 33
        names, docs, starts, held = [], [], [], 0

        def emit(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number, names, docs, starts, held
            at, cost = boundaries([d[s:] for d, s in zip(docs, starts)], words.ends_sentence, window)
            cuts = cut(at, cost, window)
            cuts = cuts if last else cuts[:-HELD]
            rows, k, used, begin = [], 0, 0, 0
            for end in cuts:
                while begin < end:
                    take = min(len(docs[k]) - starts[k], end - begin)
                    ids = docs[k][starts[k]:starts[k] + take]
                    rows.append((names[k], starts[k], take, zlib.crc32(ids.astype("<u4").tobytes()), len(docs[k]), number, used))
                    begin, used, starts[k] = begin + take, used + take, starts[k] + take
                    k += starts[k] == len(docs[k])
                number, used = number + 1, 0
            names, docs, starts = names[k:], docs[k:], starts[k:]
            held -= begin
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                new = words.encode(part.column(1).to_pylist())
                names += part.column(0).to_pylist()
                docs += new
                starts += [0] * len(new)
                held += sum(map(len, new))
                if held >= GATHER:
                    yield from emit(False)
        if docs:
            yield from emit(True)

    return run


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) in sequences of at most ``window`` tokens, in the order of the table.

    ``tokenizer`` is the path of a ``tokenizers`` file on every executor. Null and empty texts are the end token alone. Each partition
    is packed on its own, without a shuffle, and ends with one window that may be part empty. ``start`` and ``length``
    count ids of the document, ``offset`` is the place in the sequence. Repeated rows are packed as often as given.
    """
    return docs.select("doc_id", "text").mapInArrow(_pack(tokenizer, window), PIECES)
