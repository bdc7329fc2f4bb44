"""Pack tokenized documents into sequences of fixed length with little padding.

Minimum bin slack: the longest piece left opens a sequence, and a subset-sum
search over the lengths at hand finds the fullest way to complete it. Only the
number of pieces of each length matters for that, so the plan is made from a
list no longer than a sequence, however many documents there are. A combination
is repeated as long as its pieces last. The documents then find their places
from their number among the pieces of their length.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakeyard.llm.columns import in_slices, word_runs
from lakeyard.llm.numbering import numbered
from lakeyard.session import materialize

REMEMBERED = 500_000  # words whose ids a task keeps at a time
LONG_WORD = 64  # bytes; longer words are not kept

# How lower-casing word tokenizers split a text, and the same for Latin letters alone.
WORD_SPLIT = r"[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
LATIN = re.compile("[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f]+")
LATIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u017f]+|[0-9]|[^a-z0-9\u00df-\u017f]+")
BYTES = ByteLevel(add_prefix_space=False, use_regex=False)  # spells bytes as letters


class WordTokenizer:
    """Encodes texts word by word, each distinct word once.

    Fits tokenizers whose tokens never span white space. The strings of special
    tokens are ordinary text."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.lower_case = WORD_SPLIT in str(json.loads(definition)["pre_tokenizer"]) and '"Lowercase"' in definition
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        """The ids of a lower-case run of letters or signs, or a digit."""
        if (ids := self.parts.get(part)) is None:
            spelled = part if part.isascii() else BYTES.pre_tokenize_str(part)[0][0]
            ids = self.parts[part] = b"".join(token.id.to_bytes(4, "little") for token in self.model.tokenize(spelled))
        return ids

    def _learn(self, words: set[bytes]) -> None:
        """Add the ids of new words. Among Latin letters, splitting and lower case
        need no Unicode tables, and the model takes the parts directly."""
        others = []
        for word in words:
            text = word.decode("utf-8", "replace")
            if self.lower_case and LATIN.fullmatch(text):
                self.known[word] = b"".join(map(self._part, LATIN_SPLIT.findall(text.lower())))
            else:
                others.append((word, text))
        for start in range(0, len(others), 10_000):
            some, texts = zip(*others[start:start + 10_000])
            found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
            self.known.update(zip(some, (np.array(f.ids, dtype="<u4").tobytes() for f in found)))

    def encode(self, text: bytes) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        runs = []
        for words in word_runs(text):
            new = set(words).difference(self.known)
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                self.parts.clear()
                new = set(words)
            self._learn(new)
            runs.append(b"".join(map(self.known.__getitem__, words)))
            for word in new:
                if len(word) > LONG_WORD:
                    del self.known[word]
        return b"".join(runs)


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this process, which keeps its words from task to task."""
    return WordTokenizer(definition)


def word_vocabulary() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, length: int, vocabulary: str | None = None, end: int = 0) -> DataFrame:
    """Tokenize ``text``, close each document with the id ``end`` and cut it into
    pieces of at most ``length`` ids.

    Returns a row per piece with the columns of ``docs`` but ``text``, and
    ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids``
    (little-endian 32-bit numbers); columns that already bear these names are
    replaced. A null or empty text is one piece that holds ``end`` alone.
    ``vocabulary`` is a file of the tokenizers library, by default
    ``word_vocabulary()``."""
    shared = docs.sparkSession.sparkContext.broadcast(Path(vocabulary or word_vocabulary()).read_text("utf-8"))

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = word_tokenizer(shared.value)
        for batch in in_slices(batches):
            yield pa.array([tokenizer.encode(t.as_py() or b"") for t in batch], pa.binary())

    added = ("piece", "start", "length", "ids")
    others = [c for c in docs.columns if c != "text" and c not in added]
    closing = F.lit(end.to_bytes(4, "little"))
    whole = docs.select(F.struct(*others).alias("document") if others else F.lit(None).alias("document"),
                        F.concat(encoded(F.col("text").cast("binary")), closing).alias("encoded"))
    starts = F.sequence(F.lit(0), F.length("encoded") - 4, F.lit(4 * length))
    return whole.select("document", "encoded", F.posexplode(starts).alias("piece", "byte")).select(
        *(F.col("document")[c].alias(c) for c in others), "piece", (F.col("byte") / 4).cast("long").alias("start"),
        F.least(F.lit(length), ((F.length("encoded") - F.col("byte")) / 4).cast("int")).cast("long").alias("length"),
        F.substring("encoded", F.col("byte") + 1, F.lit(4 * length)).alias("ids"))


def fullest(room: int, available: dict[int, int]) -> list[int]:
    """Lengths of available pieces with the largest sum up to ``room``.

    Bit s of ``sums`` tells whether some pieces add up to s. Copies of a length
    join in groups of 1, 2, 4, ..., which make up every number of copies."""
    sums, steps = 1, []
    within = (1 << room + 1) - 1
    for length in sorted(available, reverse=True):
        copies, group = min(available[length], room // length), 1
        while copies > 0 and not sums >> room:
            group = min(group, copies)
            if (grown := (sums | sums << group * length) & within) != sums:
                steps.append((length, group, sums))
                sums = grown
            copies, group = copies - group, 2 * group
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * group
            total -= length * group
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """How often to form which sequence, as (times, lengths of its pieces)."""
    left = {length: count for length, count in counts.items() if count}
    sequences = []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = [longest, *fullest(capacity - longest, left)]
        left[longest] += 1
        needed = Counter(chosen)
        times = min(left[length] // n for length, n in needed.items())
        for length, n in needed.items():
            left[length] -= times * n
            if not left[length]:
                del left[length]
        sequences.append((times, chosen))
    return sequences


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each of ``pieces`` (a written table with ``length``, from 1 to
    ``capacity``) its place: ``sequence_id`` and ``offset`` in that sequence.

    Every piece is placed once, without gaps. The plan has a few entries per
    length at most, so it stays small however many pieces there are."""
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"pieces must hold 1 to {capacity} tokens")
    # Each entry: from which number on the pieces of a length follow it; how
    # many of them a sequence takes; its first sequence; their offset in it.
    entries, used, sequence = [], Counter(), 0
    for times, chosen in plan(counts, capacity):
        offset = 0
        for length, n in sorted(Counter(chosen).items()):
            entries.append((length << 44 | used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    first, taken, sequences, offsets = np.array(sorted(entries), dtype=np.int64).reshape(-1, 4).T.copy()

    @F.arrow_udf("sequence_id long, offset long")
    def placed(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(), numbers.to_numpy()
        key = length << 44 | number
        entry = np.searchsorted(first, key, side="right") - 1
        turn, place = np.divmod(key - first[entry], taken[entry])
        return pa.StructArray.from_arrays(
            [pa.array(sequences[entry] + turn), pa.array(offsets[entry] + place * length)], names=["sequence_id", "offset"])

    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return numbered(pieces.select("length", F.struct(*columns).alias("_piece")), ["length"], []).select(
        "_piece", placed("length", "number").alias("_at")).select("_piece.*", "_at.*")


def packed_sequences(docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """The training sequences: ``sequence_id`` and ``ids`` (little-endian 32-bit
    numbers, ``capacity`` at most), with all documents in as few as can be found."""
    pieces = materialize(token_pieces(docs.select("text"), capacity, vocabulary), "pieces")
    return pack(pieces, capacity).groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2,048.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    pieces = materialize(token_pieces(docs, 2048).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack(pieces, 2048)
