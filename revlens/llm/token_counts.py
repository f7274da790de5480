"""Token counts per section of a document.

A document is encoded once as a whole. The byte lengths of its tokens give
every token's span, and a merge of the sorted token starts with the sorted
section starts attributes each token. A token that crosses a boundary belongs
to the section in which it starts, so the counts of the sections add up to
the document's own.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the published byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Byte-level encoder that also knows how many bytes each token covers."""

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def starts(self, text: str) -> np.ndarray:
        """Byte offset at which every token of the text starts."""
        sizes = self.lengths[self.encoding.encode_to_numpy(text, disallowed_special=())]
        return np.cumsum(sizes) - sizes


def line_starts(data: np.ndarray) -> np.ndarray:
    """Byte offsets of a text's lines; a line includes its newline."""
    starts = np.append(0, np.flatnonzero(data == 10) + 1)
    return starts[starts < max(1, len(data))]


def section_tokens(text: str, tokenizer: ByteTokenizer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end (code points, end exclusive) and token count of every line."""
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    sections = line_starts(data)
    owner = np.searchsorted(sections, tokenizer.starts(text), side="right") - 1
    before = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    edges = before[np.append(sections, len(data))]
    return edges[:-1], edges[1:], np.bincount(owner, minlength=len(sections))


def count_section_tokens(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every line of every document.

    Returns `doc_id`, `section` (line number from 0), `start` and `end` in code
    points, and `tokens`. NULL and empty texts have one section without
    tokens; repeated rows are counted each. Other columns are ignored.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(path)
        for batch in batches:
            found = [section_tokens(t.as_py() or "", tokenizer) for t in batch.column("text")]
            lines = np.array([len(tokens) for _, _, tokens in found], np.int64)
            if not len(lines):
                continue
            rows = pa.array(np.repeat(np.arange(len(lines)), lines))
            start, end, tokens = (np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True))
            section = np.arange(lines.sum()) - np.repeat(np.cumsum(lines) - lines, lines)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(rows), "section": section,
                                              "start": start, "end": end, "tokens": tokens})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, section long, start long, end long, tokens long")
