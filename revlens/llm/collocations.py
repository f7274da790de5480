"""Collocations: phrases of two to five words that stand together more often than their parts suggest.

A phrase can only be frequent if every two neighbours in it are. Two passes find
the frequent words and pairs; a third parses the texts into runs of frequent
pairs. Longer runs are cut where the content itself triggers it, into chunks
that overlap by four words, so that a passage gives the same chunks wherever it
occurs. Equal chunks are merged into a dictionary with their number, phrases
are counted once in each distinct chunk and weighted, and a phrase in an
overlap counts for the chunk in which it starts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.llm.shingles import _BYTE, _mix, _power_tables
from revlens.session import materialize

LONGEST = 5              # words in a phrase
LEAST = 100              # occurrences of a phrase
TOP = 2000               # phrases reported per language
TRIGGER = 16             # about every so many words of a long run start a chunk
FILTER_BITS = 27         # a filter for frequent words or pairs takes 16 MB whatever the corpus; a full one only leaves more to count
BLOCK = 1 << 21          # bytes of text worked on at once
_U = np.uint64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?\n\x0b\x0c\r"]] = True
_GAP = _ENDS_PIECE.copy()
_GAP[[*b" \t"]] = True


@dataclass
class Words:
    """The words of some texts of one language."""

    lang: str
    chars: np.ndarray        # lower-case bytes
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, lang: str, texts: list[bytes]) -> Words:
        chars = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
        inside = np.concatenate([[False], ~_GAP[chars], [False]])
        return cls(lang, chars, np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:]))

    @cached_property
    def keys(self) -> np.ndarray:
        """One 64-bit hash per word and language."""
        up, down = _power_tables(len(self.chars))
        terms = _BYTE[self.chars] * up[:len(self.chars)]
        terms[_GAP[self.chars]] = 0
        seed = np.frombuffer(self.lang.encode(), np.uint8).astype(_U)
        own = (_mix(seed + up[:len(seed)])).sum(dtype=_U)
        return _mix(np.add.reduceat(terms, self.start) * down[self.start] + own) if len(self.start) else self.start.astype(_U)

    @cached_property
    def next_in_piece(self) -> np.ndarray:
        """Whether the following word belongs to the same piece; the last word has none."""
        piece = np.cumsum(_ENDS_PIECE[self.chars], dtype=np.int32)[self.start]
        return np.append(piece[1:] == piece[:-1], False)[:len(piece)]

    @property
    def pair_keys(self) -> np.ndarray:
        """One hash per word and the word after it."""
        return _mix(self.keys * _U(0x9E3779B97F4A7C15) + np.roll(self.keys, -1))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """Words of the `text` (bytes) of many rows at once, by `lang`."""
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            data = text.as_py()
            waiting.setdefault(lang, []).append(data)
            size += len(data) + 1
            if size >= BLOCK:
                yield from (Words.of(*item) for item in waiting.items())
                waiting, size = {}, 0
    yield from (Words.of(*item) for item in waiting.items())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _blocks(batches):
        offsets = np.concatenate([[0], np.cumsum(words.end - words.start)]).astype(np.int32)
        text = words.chars[~_GAP[words.chars]]
        counts = pa.StringArray.from_buffers(len(words.start), pa.py_buffer(offsets), pa.py_buffer(text)).value_counts()
        yield pa.RecordBatch.from_arrays([pa.array([words.lang] * len(counts), pa.string()), *counts.flatten()], names=["lang", "phrase", "n"])


def _slots(keys: np.ndarray) -> np.ndarray:
    return keys >> _U(64 - FILTER_BITS)


def _holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may belong to the filter; true for all that do."""
    slot = _slots(keys)
    return (bits[slot >> _U(3)] >> (slot & _U(7)).astype(np.uint8)) & 1 == 1


def _count_slots(keys_of: Callable[[Words], np.ndarray]) -> Callable:
    """Occurrences of keys by slot, packed: one row for each segment of 65536 slots, with the places used there and their counts."""
    def merged(waiting: list[np.ndarray]) -> pa.RecordBatch:
        slots = np.sort(np.concatenate(waiting))
        first = np.flatnonzero(np.append(True, slots[1:] != slots[:-1]))
        counts, slots = np.diff(np.append(first, len(slots))).astype(np.uint32), slots[first]
        segment = slots >> _U(16)
        cut = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        ends = np.append(cut[1:], len(slots))
        places = slots.astype(np.uint16)
        return pa.RecordBatch.from_pydict({
            "segment": pa.array(segment[cut].astype(np.int64)),
            "places": pa.array([places[a:b].tobytes() for a, b in zip(cut, ends, strict=True)], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in zip(cut, ends, strict=True)], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for words in _blocks(batches):
            waiting.append(_slots(keys_of(words)))
            size += len(waiting[-1])
            if size > 1 << 22:
                yield merged(waiting)
                waiting, size = [], 0
        if size:
            yield merged(waiting)

    return count


def frequent_keys(texts: DataFrame, keys_of: Callable[[Words], np.ndarray], least: int) -> np.ndarray:
    """Filter of the keys that occur at least `least` times in `texts` (`lang`, `text` as bytes).

    Slots are counted, so a rare key that shares its slot may pass too. The
    driver gets the filter alone, 2**FILTER_BITS bits.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, places, counts in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                sums = total.setdefault(segment, np.zeros(1 << 16, np.uint32))
                at = np.frombuffer(places, np.uint16)
                sums[at] = np.minimum(sums[at] + np.minimum(np.frombuffer(counts, np.uint32), least), least)
        for segment, sums in total.items():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int64()),
                                              "bits": pa.array([np.packbits(sums >= least, bitorder="little").tobytes()], pa.binary())})

    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = texts.mapInArrow(_count_slots(keys_of), "segment long, places binary, counts binary").repartition(parts, "segment")
    bits = np.zeros((1 << (FILTER_BITS - 16), 1 << 13), np.uint8)
    for row in counted.mapInArrow(add, "segment long, bits binary").toArrow().to_pylist():
        bits[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def cut_runs(linked: np.ndarray, triggers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of all runs of two words or more, as first word, end, and number of words in which phrases count for the chunk.

    `linked` says whether a word and the next one stand in one run. A chunk
    starts with its run or at a trigger, and takes as many words of the next
    chunk as a phrase that starts in its own last word can reach.
    """
    before = np.append(False, linked[:-1])[:len(linked)]
    start = np.flatnonzero(linked & (~before | triggers))
    last = np.flatnonzero(~linked)
    last = last[np.searchsorted(last, start)]            # last word of the run; no phrase starts there
    owned = np.minimum(np.append(start[1:], len(linked)), last)
    return start, np.minimum(owned + LONGEST - 1, last + 1), owned - start


def _parse(frequent) -> Callable:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _blocks(batches):
            if not len(words.start):
                continue
            linked = words.next_in_piece & _holds(frequent.value, words.pair_keys)
            first, end, owned = cut_runs(linked, words.keys % _U(TRIGGER) == 0)
            data = words.chars.tobytes()
            chunks = [data[a:b] for a, b in zip(words.start[first].tolist(), words.end[end - 1].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([words.lang] * len(chunks), pa.string()), pa.array(chunks, pa.binary()).cast(pa.string()),
                                              pa.array(owned, pa.int32())], names=["lang", "chunk", "owned"])

    return parse


def count_phrases(documents: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Every phrase of one to five words with at least `least` occurrences, as `lang`, `phrase`, `size`, `f`; and `lang`, `n` (all words)."""
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).where("text is not null")
    words = materialize(texts.mapInArrow(_count_words, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(
        F.sum("n").alias("f")), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    common = words.where(F.col("f") >= least)
    frequent_words = spark.sparkContext.broadcast(frequent_keys(
        common.select("lang", F.col("phrase").cast("binary").alias("text")), lambda w: w.keys, 1))

    def pairs_of(w: Words) -> np.ndarray:
        known = _holds(frequent_words.value, w.keys)
        return w.pair_keys[w.next_in_piece & known & np.roll(known, -1)]

    frequent_pairs = spark.sparkContext.broadcast(frequent_keys(texts, pairs_of, least))

    dictionary = texts.mapInArrow(_parse(frequent_pairs), "lang string, chunk string, owned int").groupBy("lang", "chunk", "owned").agg(
        F.count("*").alias("n")).withColumn("words", F.split("chunk", "[ \\t]+"))

    def from_word(i: Column) -> Column:
        reach = F.least(F.lit(LONGEST), F.size("words") - i + 1)
        return F.transform(F.sequence(F.lit(2), reach), lambda k: F.struct(k.alias("size"), F.array_join(F.slice("words", i, k), " ").alias("phrase")))

    inside = dictionary.select("lang", "n", F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.col("owned")), from_word))).alias("p"))
    longer = inside.groupBy("lang", "p.phrase", "p.size").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    phrases = common.select("lang", "phrase", F.lit(1).alias("size"), "f").unionByName(longer)
    return materialize(phrases, "phrases"), totals


def collocations(documents: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The strongest collocations of each language.

    Texts are lower-cased in A-Z, split into pieces at `.,;:!?` and line ends,
    and these into words at spaces and tabs. Among phrases of two to five words
    with `a` >= `least` occurrences, the score is floor(1000 * a * n / (l * r)),
    where `n` counts all words of the language and `l` and `r` the occurrences of
    the two parts of the phrase, cut where the score is lowest (ties: the first
    such place). A phrase that always stands within one and the same longer
    phrase is left out. Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n`,
    `score`, at most `top` rows per language, ordered by score, `a` and phrase.

    A NULL language is `und`; NULL, empty and wordless texts hold no words, and
    repeated rows count repeatedly. Other columns are ignored.
    """
    phrases, totals = count_phrases(documents, least)
    candidates = phrases.where("size > 1").withColumnRenamed("f", "a")
    words = F.split("phrase", " ")

    longer = candidates.where("size > 2").select("lang", "a", F.explode(F.array(
        F.array_join(F.slice(words, 1, F.col("size") - 1), " "), F.array_join(F.slice(words, 2, F.col("size") - 1), " "))).alias("phrase"))
    around = longer.groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    free = candidates.join(around, ["lang", "phrase"], "left").where("most is null or most < a")

    cuts = free.select("lang", "phrase", "a", F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(words, 1, k), " ").alias("head"), F.array_join(F.slice(words, k + 1, F.col("size") - k), " ").alias("tail")))).alias("cut"))
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    scored = cuts.select("lang", "phrase", "a", "cut.*").join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
    whole = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    # Whole-number division of 38-digit numbers; a long would overflow, a double would round.
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * whole["a"] * whole["n"], whole["l"] * whole["r"])
    lowest = scored.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # The best of each share come first, so that no task sorts all phrases of a language.
    shares = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lowest = lowest.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(shares)))
    for group in (["lang", "share"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
        lowest = lowest.withColumn("rank", rank).where(F.col("rank") <= top)
    return lowest.select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
