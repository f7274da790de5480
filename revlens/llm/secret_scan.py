"""Find secrets in texts, also under layers of encoding.

A worklist starts with the text itself. Each layer is scanned, then unwrapped:
URL escapes and Unicode escapes give a changed copy of the layer, a base64 run
gives its content. Every character of a layer remembers the span of the
original text it came from. A layer seen before in the same place is not taken
again, so the list runs dry. Zlib and gzip data is unpacked and searched piece
by piece, whatever its size, and spans the run that encodes it.
"""

from __future__ import annotations

import binascii
import codecs
import hashlib
import itertools
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_WORDS = ("password", "passwd", "secret", "token", "api")
_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
# A run goes on in the next line if that line, up to a closing quote or bracket, holds nothing else.
_BASE64 = re.compile(r"""[A-Za-z0-9+/_-]{16,}+(?:\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++(?=["'`<)\]},;=]|[\x20\t]*+(?:[\r\n]|\Z)))*+={0,2}""")
_STANDARD = str.maketrans("-_", "+/")
_TEXT = re.compile(    # UTF-8 without control characters other than white space
    rb"(?:[\t-\r\x20-~]++|[\xc2-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]{2}|\xed[\x80-\x9f][\x80-\xbf]"
    rb"|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}|\xf4[\x80-\x8f][\x80-\xbf]{2})++")
_PACKED = re.compile(rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]")
SHORTEST = 14            # bytes of the shortest secret, token= and eight characters
PIECE = 1 << 20          # compressed data is unpacked and read in pieces of this size, so that a tiny text cannot fill a task's memory
OVERLAP = 1 << 16        # characters read again with the next piece


def scan(text: str) -> list[tuple[int, int, int]]:
    """Secrets of one layer as (start, kind number, end) in code points, sorted."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _is_packed(data: bytes) -> bool:
    """Whether zlib or gzip data starts here."""
    try:
        return bool(_PACKED.match(data) and zlib.decompressobj(47).decompress(data[:4096], 4096))
    except zlib.error:
        return False


def _unpack(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """Content of zlib or gzip data, one member after another, up to the end or the first flaw."""
    engine, fresh = zlib.decompressobj(47), True
    try:
        for piece in pieces:
            while piece := piece.lstrip(b"\0") if fresh else piece:      # members may be padded with zeros
                content = engine.decompress(piece, PIECE)
                if content:
                    yield content
                piece, fresh = engine.unconsumed_tail, engine.eof
                if fresh:
                    piece, engine = engine.unused_data, zlib.decompressobj(47)
        yield engine.flush()
    except zlib.error:
        return


def _levels(data: bytes) -> Iterator[Iterator[bytes]]:
    """Content of compressed data, then the content of that if it is compressed again, and so on."""
    def content() -> Iterator[bytes]:
        pieces = (data[at:at + OVERLAP] for at in range(0, len(data), OVERLAP))
        for _ in range(depth):
            pieces = _unpack(pieces)
        return pieces

    depth, seen = 1, set()
    while True:
        yield content()
        digest, size = hashlib.blake2b(), 0
        for piece in content():
            if not size and not _is_packed(piece):
                return
            digest.update(piece)
            size += len(piece)
        if not size or digest.digest() in seen:     # some data unpacks to itself
            return
        seen.add(digest.digest())
        if size <= PIECE:
            data, depth = b"".join(content()), 1
        else:
            depth += 1


def _read(pieces: Iterator[bytes]) -> Iterator[tuple[set[int], list[bytes]]]:
    """Kinds of secrets in a stream of bytes, and compressed data encoded in it, piece by piece."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    text, fresh, size = "", [], 0
    for piece in itertools.chain(pieces, [None]):
        fresh.append(decoder.decode(piece or b"", piece is None))
        size += len(fresh[-1])
        if piece is not None and size < max(PIECE, len(text)):
            continue
        text = "".join([text, *fresh])
        found, packed = _search(text)
        keep = max(0, len(text) - OVERLAP)
        keep = text.find("\n", keep, keep + OVERLAP // 2) + 1 or keep
        if piece is not None:                       # compressed data that may go on is taken whole with the next piece
            keep = min([keep, *(a for _, a, b in packed if b + 100 >= len(text))])
            packed = [p for p in packed if p[2] + 100 < len(text)]
        yield {kind for _, kind, _ in found}, [data for data, _, _ in packed]
        text, fresh, size = text[keep:], [], 0


def _packed_kinds(data: bytes) -> set[int]:
    """Kinds of secrets in compressed data and all layers within it."""
    kinds, seen = set(), {hashlib.blake2b(data).digest()}
    reading = [itertools.chain.from_iterable(map(_read, _levels(data)))]
    while reading and len(kinds) < len(KINDS):
        more, packed = next(reading[-1], (None, []))
        if more is None:
            reading.pop()
            continue
        kinds |= more
        for inner in packed:
            digest = hashlib.blake2b(inner).digest()
            if digest not in seen:
                seen.add(digest)
                reading.append(itertools.chain.from_iterable(map(_read, _levels(inner))))
    return kinds


def _as_text(data: bytes) -> str | None:
    """Decoded bytes if they are text: UTF-8 without control characters other than white space."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text if not re.search(r"[\x00-\x08\x0e-\x1f\x7f]", text) else None


def _blocks(layer: str) -> Iterator[tuple[list[tuple[int, int]], int]]:
    """Base64 runs as the spans of their lines, and the end with padding.

    Encoders wrap long output at a fixed width, so a line longer than the one
    before it starts a run of its own.
    """
    for m in _BASE64.finditer(layer):
        lines: list[tuple[int, int]] = []
        for line in _LINE.finditer(layer, m.start(), m.end()):
            if lines and line.end() - line.start() > lines[-1][1] - lines[-1][0]:
                yield lines, lines[-1][1]
                lines = []
            lines.append(line.span())
        yield lines, m.end()


def _alignments(body: str) -> Iterator[tuple[int, bytes]]:
    """What a run stands for when read from each of its first four characters.

    One of them is in step with the encoder, whatever letters or path precede
    its output; those give some stray bytes before the content.
    """
    for shift in range(min(4, len(body))):
        size = len(body) - shift
        size -= size % 4 == 1
        yield shift, binascii.a2b_base64(body[shift:shift + size] + "=" * (-size % 4))


def _from_base64(layer: str) -> Iterator[tuple[str, np.ndarray, np.ndarray] | tuple[bytes, int, int]]:
    """Texts encoded in a layer, with the span of the layer behind every character, and compressed data with its span.

    A character spans the line or lines that encode it, as far as they belong
    to the text. Compressed data spans its whole run.
    """
    for lines, stop in _blocks(layer):
        body = "".join([layer[a:b] for a, b in lines]).translate(_STANDARD)
        begin, finish = np.array(lines).T
        finish[-1] = stop
        offset = np.cumsum([0, *[b - a for a, b in lines[:-1]]])

        def line_of(place: np.ndarray | int) -> np.ndarray:
            return np.searchsorted(offset, place, "right") - 1

        def head(place: int) -> int:
            if place:                       # a path before the run ends with a slash, which no secret encodes
                place = body.find("/", place, place + 4) + 1 or place
            return int(begin[line_of(place)] + place - offset[line_of(place)])

        for shift, data in _alignments(body):
            for m in _TEXT.finditer(data):
                if m.end() - m.start() < SHORTEST:
                    continue
                at = m.start() + np.flatnonzero(np.frombuffer(m[0], np.uint8) & 0xC0 != 0x80)
                last = shift + (np.append(at[1:], m.end()) * 8 - 1) // 6
                end = finish[line_of(last)]
                if last[-1] < len(body) - 1:
                    end = np.minimum(end, begin[line_of(last[-1])] + last[-1] + 1 - offset[line_of(last[-1])])
                start = np.maximum(begin[line_of(shift + at * 4 // 3)], head(int(shift + m.start() * 4 // 3)))
                yield m[0].decode(), np.minimum(start, end - 1), end
            for m in _PACKED.finditer(data):
                if _is_packed(data[m.start():m.start() + 4096]):
                    yield data[m.start():], head(shift + m.start() * 4 // 3), stop
                    break


def _unescape(run: str) -> str | None:
    if run[0] == "%":
        return _as_text(bytes.fromhex(run.replace("%", "")))
    try:
        return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be")
    except UnicodeDecodeError:
        return None


def _substituted(text: str, start: np.ndarray, end: np.ndarray, pattern: re.Pattern):
    """A layer with every escape run replaced by what it stands for, or None without one."""
    parts, starts, ends, at = [], [], [], 0
    for m in pattern.finditer(text):
        inner = _unescape(m[0])
        if inner is None:
            continue
        parts += [text[at:m.start()], inner]
        starts += [start[at:m.start()], np.full(len(inner), start[m.start()])]
        ends += [end[at:m.start()], np.full(len(inner), end[m.end() - 1])]
        at = m.end()
    if not parts:
        return None
    return "".join([*parts, text[at:]]), np.concatenate([*starts, start[at:]]), np.concatenate([*ends, end[at:]])


def _search(text: str) -> tuple[set[tuple[int, int, int]], list[tuple[bytes, int, int]]]:
    """Secrets of a text and its inner layers, and the compressed data in them with its span."""
    found, packed, seen = set(), [], set()
    layers: list[tuple[str, np.ndarray | None, np.ndarray | None]] = [(text, None, None)]
    while layers:
        layer, start, end = layers.pop()
        found |= {(a, kind, b) if start is None else (int(start[a]), kind, int(end[b - 1])) for a, kind, b in scan(layer)}
        inner = []
        for content, a, b in _from_base64(layer):
            if start is not None:
                a, b = start[a], end[b - 1]
            if isinstance(content, bytes):
                packed.append((content, int(a), int(b)))
            else:
                inner.append((content, a, b))
        for pattern, sign in ((_URL, "%"), (_UNICODE, "\\u")):
            if sign in layer and pattern.search(layer):
                if start is None:
                    start, end = np.arange(len(layer)), np.arange(1, len(layer) + 1)
                inner.append(_substituted(layer, start, end, pattern))
        for one in inner:
            if one and (key := (one[0], one[1].tobytes(), one[2].tobytes())) not in seen:
                seen.add(key)
                layers.append(one)
    return found, packed


def find_secrets(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Secrets of the text itself, and all secrets with those of its inner layers.

    A secret found in an inner layer spans the part of the text that encodes it.
    """
    found, packed = _search(text)
    kinds: dict[bytes, set[int]] = {}
    for data, start, end in packed:
        if data not in kinds:
            kinds[data] = _packed_kinds(data)
        found |= {(start, kind, end) for kind in kinds[data]}
    return scan(text), sorted(found)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _spans(found: list[tuple[int, int, int]]) -> list[dict]:
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in found]


def scan_documents(documents: DataFrame) -> DataFrame:
    """Secrets of every document, one row per input row.

    Returns `doc_id`, `base` (spans in the text as it stands) and `spans`
    (those and the ones found under encodings), arrays of kind, start and end
    (exclusive) in code points, ordered by start, then kind. NULL and empty
    texts have none. Other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([_spans(b) for b, _ in found], _SPANS), pa.array([_spans(s) for _, s in found], _SPANS)],
                names=["doc_id", "base", "spans"])

    span = "array<struct<kind string, start long, end long>>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, base {span}, spans {span}")


def mask(text: str, mark: str = "[SECRET]") -> str:
    """The text with every secret, or the part that encodes it, replaced by a mark."""
    parts, at = [], 0
    for start, _, end in find_secrets(text)[1]:
        if end <= at:
            continue
        if start >= at:
            parts += [text[at:start], mark]
        at = end
    return "".join([*parts, text[at:]])


def mask_documents(documents: DataFrame) -> DataFrame:
    """Documents with their secrets masked; all rows and columns stay, NULL texts too."""
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([None if t.as_py() is None else mask(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    masked = documents.mapInArrow(rewrite, documents.schema)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else masked
