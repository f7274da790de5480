"""Pack token sequences into training sequences of fixed capacity.

Pieces are dealt into groups of bounded size. In each group a best-fit start is
improved by local search: documents move, or are exchanged one for one or two
for one, from the emptiest bin into fuller ones. Every step raises the sum of
squared fills, until the bin is empty and goes. Bins that stay underfull hand
their pieces to the next round, where fewer groups see more of them at once.
"""

from __future__ import annotations

import math
import os
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import materialize

CAPACITY = 4096
END_ID = 1               # closes every document
GROUP = 20_000           # pieces packed in one task


class WordIds(dict):
    """Token ids, as bytes, of words in lower case and of other parts of texts.

    The vocabulary joins no characters across white space, nor letters with
    what follows them, and ignores case. So a text's ids are those of its words
    and punctuation in order, and each of these is encoded once for many texts.
    The oldest entries are not worth keeping apart: a full table starts anew.
    """

    ENTRIES = 200_000    # of at most 32 characters each: about 40 MB in every worker
    TEXT_BYTES = 4 << 20    # of texts split at a time
    # One run of Latin letters, whose lower case goes straight to the merge table, and punctuation.
    WORD = r"^(?P<word>[A-Za-zªµºÀ-ÖØ-öø-ÿ]+)(?P<rest>[!-/:-@\[-`{-~]*)$"

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.model = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.accented = {code: as_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(128, 256)}

    def __missing__(self, part: str) -> bytes:
        if not part:
            return b""
        if part.isalpha() and part.islower() and (part.isascii() or max(part) <= "ÿ"):
            t = [x.id for x in self.model.tokenize(part if part.isascii() else part.translate(self.accented))]
        else:
            t = self.tokenizer.encode(part, add_special_tokens=False).ids
        ids = struct.pack(f"<{len(t)}I", *t)
        if len(part) <= 32:
            if len(self) >= self.ENTRIES:
                self.clear()
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        return next(self.encode_all(pa.array([text])))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of every text in order; NULL has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        block = np.cumsum(pc.binary_length(texts).to_numpy()) // self.TEXT_BYTES
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
        for start, end in pairwise(edges):
            for ids in self._encode_block(texts[start:end]):
                yield ids.as_py()

    def _encode_block(self, texts: pa.Array) -> pa.Array:
        split = pc.ascii_split_whitespace(texts)
        parts = split.flatten().dictionary_encode()
        word, rest = pc.extract_regex(parts.dictionary, self.WORD).flatten()
        word = pc.coalesce(pc.utf8_lower(word), parts.dictionary)
        nothing = pa.scalar(b"", pa.large_binary())
        ids = pc.binary_join_element_wise(self._look_up(word), self._look_up(rest.fill_null("")), nothing)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids.take(parts.indices)), nothing)

    def _look_up(self, parts: pa.Array) -> pa.Array:
        parts = parts.dictionary_encode()
        ids = [self[part] for part in parts.dictionary.to_numpy(zero_copy_only=False)]
        return pa.array(ids, pa.large_binary()).take(parts.indices)


def token_pieces(documents: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY,
                 keep_ids: bool = False) -> DataFrame:
    """Documents as token pieces of at most `capacity`.

    Returns `doc_id`, `piece` (from 0), `start` (the document's ids before it),
    `length`, `ids_crc32`, and with `keep_ids` the ids as bytes. A document is
    its text's ids and the end id; NULL and empty texts are the end id alone.
    Only documents longer than the capacity are cut.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, step = WordIds(path), struct.pack("<I", END_ID), 4 * capacity
        for batch in batches:
            rows = {name: [] for name in ("row", "piece", "start", "length", "ids_crc32", "ids")}
            for row, text_ids in enumerate(words.encode_all(batch.column("text"))):
                data = text_ids + end
                for piece, at in enumerate(range(0, len(data), step)):
                    ids = data[at:at + step]
                    for name, value in zip(rows, (row, piece, at // 4, len(ids) // 4, zlib.crc32(ids), ids if keep_ids else None), strict=True):
                        rows[name].append(value)
            table = {"doc_id": batch.column("doc_id").take(pa.array(rows.pop("row"), pa.int64()))}
            ids = rows.pop("ids")
            table |= {name: pa.array(values, pa.int64()) for name, values in rows.items()}
            yield pa.RecordBatch.from_pydict(table | ({"ids": pa.array(ids, pa.binary())} if keep_ids else {}))

    schema = "doc_id long, piece long, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest items first, each into the fullest bin that takes it."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []       # (free space, bin), sorted
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, number = room.pop(at)
            bins[number].append(item)
        else:
            free, number = capacity, len(bins)
            bins.append([item])
        if free > size:
            insort(room, (free - size, number))
    return bins


def empty_bins(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Local search between underfull bins until the emptiest one cannot be emptied.

    A step takes an item of the emptiest bin and moves it into a bin with room,
    exchanges it for a shorter item there, or for two that are shorter together.
    As the other bin is at least as full, each step increases squared fill.
    """
    least = -(-int(lengths.sum()) // capacity)
    fill = np.array([int(lengths[b].sum()) for b in bins])
    where = np.empty(len(lengths), np.int64)
    for number, items in enumerate(bins):
        where[items] = number
    alive = len(bins)
    while alive > least:
        source = int(np.where(fill > 0, fill, capacity + 1).argmin())
        moved = True
        while bins[source] and moved:
            moved = False
            for item in sorted(bins[source], key=lambda i: -lengths[i]):
                size = int(lengths[item])
                free = capacity - fill
                free[source] = -1
                free[fill == 0] = -1
                fits = np.flatnonzero(free >= size)
                if len(fits):
                    target, back = int(fits[free[fits].argmin()]), []
                else:
                    swaps = np.flatnonzero((lengths < size) & (lengths + free[where] >= size) & (free[where] > 0))
                    if len(swaps):
                        back = [int(swaps[lengths[swaps].argmin()])]
                        target = int(where[back[0]])
                    else:
                        target, back = _two_for_one(bins, lengths, free, size)
                if target < 0:
                    continue
                bins[source].remove(item)
                bins[target].append(item)
                where[item] = target
                for other in back:
                    bins[target].remove(other)
                    bins[source].append(other)
                    where[other] = source
                change = size - int(lengths[back].sum())
                fill[target] += change
                fill[source] -= change
                moved = True
                break
        if bins[source]:
            break
        alive -= 1
    return [b for b in bins if b]


def _two_for_one(bins: list[list[int]], lengths: np.ndarray, free: np.ndarray, size: int) -> tuple[int, list[int]]:
    """A bin and two of its items that together are a little shorter than `size`."""
    for target in np.argsort(-free).tolist():
        if free[target] <= 0:
            break
        for pair in combinations(bins[target], 2):
            if size - free[target] <= lengths[pair[0]] + lengths[pair[1]] < size:
                return target, list(pair)
    return -1, []


def _packer(capacity: int, last: bool):
    def pack(items: pa.Table) -> pa.Table:
        """Places of the group's pieces; without a sequence where the next round should place them."""
        items = items.sort_by([("length", "ascending"), ("row", "ascending")])
        rows, lengths = np.asarray(items.column("row")), np.asarray(items.column("length"))
        bins = empty_bins(best_fit(lengths, capacity), lengths, capacity)
        free = np.array([capacity - int(lengths[b].sum()) for b in bins])
        again = np.zeros(len(bins), bool)
        if not last:
            emptiest = np.argsort(-free, kind="stable")
            again[emptiest[np.cumsum(free[emptiest]) - free[emptiest] < 0.9 * free.sum()]] = True
        sequence, offset = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
        for number, items_of in enumerate(bins):
            sizes = lengths[items_of]
            sequence[items_of] = -1 if again[number] else rows[items_of[0]]
            offset[items_of] = np.cumsum(sizes) - sizes
        return pa.table({"row": rows, "length": lengths, "sequence_id": sequence, "offset": offset})

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` of 1 to `capacity`.

    Every sequence holds at most `capacity` tokens and its offsets are gapless
    from 0. Rounds go on while they leave fewer than half of the pieces over.
    """
    numbered = materialize(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    rest = numbered.select("row", F.col("length").cast("long"))
    left, before, placed = rest.count(), math.inf, []
    while left:
        groups = math.ceil(left / GROUP)
        last = groups == 1 or left > before / 2
        round_ = materialize(rest.groupBy(F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group")).applyInArrow(
            _packer(capacity, last), "row long, length long, sequence_id long, offset long"), "packed")
        placed.append(round_.where("sequence_id >= 0"))
        rest = round_.where("sequence_id < 0").select("row", "length")
        left, before = rest.count(), left
    if not placed:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    places = placed[0]
    for more in placed[1:]:
        places = places.unionAll(more)
    return numbered.join(places.drop("length"), "row").drop("row")
