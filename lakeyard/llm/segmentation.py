"""N-best SentencePiece encoding, and decoding.

A text's segmentations are the paths of a lattice whose edges are vocabulary
pieces. The forward Viterbi pass gives the least cost of reaching each position;
a backward A* search that uses these costs as its (exact) heuristic then yields
the segmentations in order of cost. No piece holds a space after its first
letter, or a line end, so the lattice is a chain of small word lattices: the
forward pass solves each distinct word once, and the search only enters those
words of a text whose runner-up can be among its best.

The vocabulary file ranks pieces by frequency. A piece costs the logarithm of
its rank, which by Zipf's law stands for minus its log-probability. Costs are
whole multiples of 2 ** -20, so that sums are exact and equal paths stay equal.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from bisect import insort
from collections.abc import Iterator
from itertools import count
from struct import pack

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeyard.llm.columns import in_slices

WORDS = re.compile(r" *[^ \n]+|\n| +")
REMEMBERED = 150_000  # words whose solution a task keeps
SHORT = 48  # words up to this length are solved many at a time
TOGETHER = 5_000  # words solved at a time
KEPT_LENGTH = 1_000  # longer words are solved each time
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str) -> list[str]:
    """The vocabulary's pieces by id: text with plain spaces, or ``<0x..>`` for a byte."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i).replace("▁", " ") for i in range(model.get_piece_size())]


def exact_log(x: float) -> float:
    return round(math.log(x) * (1 << 20)) / (1 << 20)


class Segmenter:
    """Finds the cheapest segmentations of texts over one vocabulary."""

    def __init__(self, pieces: list[str]) -> None:
        byte_ids = {int(p[3:5], 16): i for i, p in enumerate(pieces) if re.fullmatch("<0x[0-9A-F]{2}>", p)}
        first = max(byte_ids.values(), default=-1) + 1  # control pieces and bytes come first
        self.edges = {p: (i, exact_log(i - first + 2)) for i, p in reversed(list(enumerate(pieces))) if i >= first}
        self.longest = max(map(len, self.edges), default=1)
        self.byte_ids, self.byte_cost = byte_ids, exact_log(len(pieces) + 2)
        self.solved: dict[str, tuple[bytes, float, float]] = {}
        self.ranked: dict[str, list[tuple[float, tuple[int, ...]]]] = {}
        hashes = np.array([self._hash(p) for p in self.edges], dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.hashed_ids, self.hashed_costs = np.array(list(self.edges.values())).reshape(-1, 2)[order].T
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.hashes >> np.uint64(42)] = True
        self.powers = np.cumprod(np.full(self.longest + 1, SPREAD)) * np.uint64(pow(int(SPREAD), -1, 1 << 64))

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for c in piece:
            value = (value + ord(c) + 1) * int(SPREAD) % (1 << 64)
        return value

    def edge(self, part: str) -> tuple[tuple[int, ...], float] | None:
        """Ids and cost of one lattice edge; a character without a piece is
        its bytes, and a byte without one the unknown piece 0."""
        if found := self.edges.get(part):
            return (found[0],), found[1]
        if len(part) > 1:
            return None
        coded = part.encode("utf-8", "replace")
        return tuple(self.byte_ids.get(b, 0) for b in coded), self.byte_cost * len(coded)

    def forward(self, word: str) -> tuple[list[float], list[float], list[int]]:
        """Least and second least cost of reaching each position, and where the
        last piece on the way to it starts."""
        n, longest, edges = len(word), self.longest, self.edges
        least, second, back = [0.0] + [math.inf] * n, [math.inf] * (n + 1), [0] * (n + 1)
        for end in range(1, n + 1):
            best = runner_up = math.inf
            for start in range(max(0, end - longest), end):
                found = edges.get(word[start:end])
                if found is None:
                    if end - start > 1:
                        continue
                    cost = self.edge(word[start])[1]
                else:
                    cost = found[1]
                if (total := least[start] + cost) < best:
                    best, runner_up, back[end] = total, min(best, second[start] + cost), start
                else:
                    runner_up = min(runner_up, total)
                runner_up = min(runner_up, second[start] + cost)
            least[end], second[end] = best, runner_up
        return least, second, back

    def solve_many(self, words: set[str]) -> None:
        """``solve`` for many short words at once."""
        new = sorted(w for w in words - self.solved.keys() if len(w) <= SHORT)
        if len(self.solved) + len(new) > REMEMBERED:
            self.solved = {w: self.solved[w] for w in words & self.solved.keys()}
        for start in range(0, len(new), TOGETHER):
            self._solve_sorted(new[start:start + TOGETHER])

    def _solve_sorted(self, words: list[str]) -> None:
        """The forward pass for sorted words, one array operation for all words at a
        position. What it finds there depends on the letters before only, so words
        that begin alike, which are neighbours, share the work."""
        count, lengths = len(words), np.fromiter(map(len, words), np.int64, len(words))
        width, everyone = int(lengths.max()), np.arange(count)
        codes = np.zeros((count, width), np.uint64)  # 0 is past the word's end
        codes[np.arange(width) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le", "replace"), "<u4") + np.uint64(1)
        codes = np.ascontiguousarray(codes.T)
        hashes = np.zeros((width + 1, count), np.uint64)  # of each word's first letters
        least, second = np.full((width + 1, count), np.inf), np.full((width + 1, count), np.inf)
        back, piece = np.zeros((width + 1, count), np.int32), np.full((width + 1, count), -1, np.int32)
        least[0] = 0.0
        differs = everyone == 0  # from the word before, up to the position
        for end in range(1, width + 1):
            letter = codes[end - 1]
            hashes[end] = (hashes[end - 1] + letter) * SPREAD
            differs[1:] |= letter[1:] != letter[:-1]
            first = differs & (letter > 0)
            rows, same = np.flatnonzero(first), np.cumsum(first) - 1
            begin = max(0, end - self.longest)
            parts = hashes[end, rows] - hashes[begin:end].take(rows, axis=1) * self.powers[end - begin:0:-1, None]
            at = np.flatnonzero(self.maybe[parts >> np.uint64(42)])
            hashed = parts.ravel()[at]
            found = np.minimum(np.searchsorted(self.hashes, hashed), len(self.hashes) - 1)
            real = self.hashes[found] == hashed
            at, found = at[real], found[real]
            cost, used = np.full(parts.shape, np.inf), np.full(parts.shape, -1, np.int32)
            cost.ravel()[at], used.ravel()[at] = self.hashed_costs[found], self.hashed_ids[found]
            total, columns = least[begin:end].take(rows, axis=1) + cost, np.arange(len(rows))
            best = total.argmin(axis=0), columns
            least[end], back[end], piece[end] = total[best][same], (best[0] + begin)[same], used[best][same]
            total[best] = np.inf
            second[end] = np.minimum(total, second[begin:end].take(rows, axis=1) + cost).min(axis=0)[same]
        end, steps = lengths, []
        least, second = least[lengths, everyone], second[lengths, everyone]
        while end.any():
            steps.append(piece[end, everyone])
            end = back[end, everyone]
        ids = np.stack(steps[::-1], axis=1)
        flat, ends = ids[ids >= 0].astype("<i4").tobytes(), 4 * np.cumsum((ids >= 0).sum(axis=1))
        whole = np.isfinite(least)  # the rest hold characters without a piece
        begin = 0
        for word, stop, cost, gap, ok in zip(words, ends.tolist(), least.tolist(), (
                second - np.where(whole, least, 0)).tolist(), whole.tolist()):
            if ok:
                self.solved[word] = flat[begin:stop], cost, gap
            begin = stop

    def solve(self, word: str) -> tuple[bytes, float, float]:
        """A word's best ids (packed 32-bit numbers), their cost, and how much
        more the next best segmentation costs."""
        least, second, back = self.forward(word)
        parts, end = [], len(word)
        while end:
            parts.append(self.edge(word[back[end]:end])[0])
            end = back[end]
        ids = [i for part in reversed(parts) for i in part]
        found = pack(f"<{len(ids)}i", *ids), least[-1], second[-1] - least[-1]
        if len(word) <= KEPT_LENGTH:
            if len(self.solved) >= REMEMBERED:
                self.solved.clear()
            self.solved[word] = found
        return found

    def alternatives(self, word: str, n_best: int) -> Iterator[tuple[float, tuple[int, ...]]]:
        """The ``n_best`` cheapest segmentations of a word, cheapest first, by
        backward A* search.

        An open path stands for all segmentations that end like it, and its total
        is the cheapest one's cost. Going on from it, one path keeps the total; the
        others are new and only followed if fewer than ``n_best`` paths cost less."""
        least, _, _ = self.forward(word)
        known, order, wanted = [least[-1]], count(), n_best
        queue = [(least[-1], len(word), next(order), 0.0, None)]
        while queue and n_best:
            total, end, _, behind, path = heapq.heappop(queue)
            if end == 0:
                n_best -= 1
                ids = []
                while path:
                    part, path = path
                    ids += part
                yield total, tuple(ids)
                continue
            kept = False
            for start in range(max(0, end - self.longest), end):
                if found := self.edge(word[start:end]):
                    cost = behind + found[1]
                    if kept or least[start] + cost > total:
                        if len(known) >= wanted and least[start] + cost >= known[-1]:
                            continue
                        insort(known, least[start] + cost)
                        del known[wanted:]
                    else:
                        kept = True
                    heapq.heappush(queue, (least[start] + cost, start, next(order), cost, (found[0], path)))

    def best_of(self, word: str, n_best: int) -> list[tuple[float, tuple[int, ...]]]:
        """The first ``n_best`` alternatives of a word, remembered."""
        if found := self.ranked.get(word):
            return found
        found = list(self.alternatives(word, n_best))
        if len(word) <= KEPT_LENGTH:
            if len(self.ranked) >= REMEMBERED // 10:
                self.ranked.clear()
            self.ranked[word] = found
        return found

    def segment_all(self, texts: list[str], n_best: int) -> list[tuple[bytes, float, list[dict]]]:
        """``segment`` for many texts, whose new words are solved together."""
        split = [WORDS.findall(" " + text) if text else [] for text in texts]
        self.solve_many(set().union(*split))
        return [self.segment(words, n_best) for words in split]

    def segment(self, words: list[str], n_best: int) -> tuple[bytes, float, list[dict]]:
        """The best ids (packed), their cost, and up to ``n_best - 1`` runners-up
        as edits of the best. Without words there are no ids and no runners-up."""
        solved = list(map(self.solved.get, words))
        if None in solved:
            solved = [found or self.solve(w) for found, w in zip(solved, words)]
        packed, costs, gaps = zip(*solved) if solved else ((), (), ())
        cost = sum(costs)
        # Only words with one of the smallest gaps can differ in the n best.
        close = [i for i in np.argsort(gaps, kind="stable")[:n_best - 1].tolist() if gaps[i] < math.inf]
        ranked: list[tuple[float, tuple]] = [(0.0, ())]
        for i in close:
            choices = [(more - costs[i], ids) for more, ids in self.best_of(words[i], n_best)]
            ranked = heapq.nsmallest(n_best, (
                (extra + gap, edits if k == 0 else (*edits, (i, ids)))
                for extra, edits in ranked for k, (gap, ids) in enumerate(choices)))
        place = {i: sum(map(len, packed[:i])) // 4 for i in close}
        runners_up = [{"cost": cost + extra, "edits": [
            {"at": place[i], "removed": len(packed[i]) // 4, "ids": list(ids)} for i, ids in sorted(edits)]}
            for extra, edits in ranked[1:]]
        return b"".join(packed), cost, runners_up


RUNNERS_UP = pa.list_(pa.struct([("cost", pa.float64()), ("edits", pa.list_(pa.struct(
    [("at", pa.int32()), ("removed", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))


def piece_bytes(pieces: list[str]) -> list[bytes]:
    """What each id stands for in a decoded text."""
    return [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.encode() for p in pieces]


def decode(ids: list[int], coded: list[bytes]) -> str:
    """The text of a segmentation, without the space that encoding put first."""
    return b"".join(map(coded.__getitem__, ids))[1:].decode("utf-8", "replace")


def with_pieces(docs: DataFrame, pieces: list[str], n_best: int = 3) -> DataFrame:
    """Add the segmentation of ``text``: ``ids`` of the best, its ``cost``,
    ``runners_up``, each a cost and the edits that turn the best ids into its own
    (at index ``at``, ``removed`` ids give way to ``ids``), and ``decodes``:
    whether the ids give the text back exactly.

    A null text has null in all four. Columns that already bear these names are
    replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.arrow_udf("ids array<int>, cost double, runners_up array<struct<"
                 "cost: double, edits: array<struct<at: int, removed: int, ids: array<int>>>>>, decodes boolean")
    def segmented(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter, coded = Segmenter(shared.value), piece_bytes(shared.value)
        for batch in in_slices(batches):
            texts = [t or "" for t in batch.to_pylist()]
            found = segmenter.segment_all(texts, n_best)
            ends = np.cumsum([0] + [len(f[0]) // 4 for f in found], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(f[0] for f in found), "<i4")))
            same = [decode(np.frombuffer(f[0], "<i4").tolist(), coded) == text for f, text in zip(found, texts)]
            yield pa.StructArray.from_arrays(
                [ids, pa.array([f[1] for f in found], pa.float64()), pa.array([f[2] for f in found], RUNNERS_UP),
                 pa.array(same, pa.bool_())],
                names=["ids", "cost", "runners_up", "decodes"], mask=batch.is_null())

    added = ("ids", "cost", "runners_up", "decodes")
    packed = docs.select(F.struct("*").alias("document"), segmented("text").alias("found"))
    return packed.select(*(F.col("document")[c].alias(c) for c in docs.columns if c not in added),
                         *(F.col("found")[c].alias(c) for c in added))


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode ``text`` and drop it; ``decodes`` tells whether the ids give the
    text back exactly (null for a null text)."""
    return with_pieces(docs, read_pieces(vocabulary or default_vocabulary())).drop("text")


def segment_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three cheapest segmentations of every document, by doc_id."""
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
