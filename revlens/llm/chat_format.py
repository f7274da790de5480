"""Token-level assembly of chats.

Every role and text is encoded on its own, and reserved ids that no text can
produce are spliced in between: one opens a turn, one ends its role, one ends
the turn. The loss mask covers the texts of assistant turns and comes from
prefix sums over the segments' ends. The readable form shows the reserved ids
as strings; where a text holds such a string itself, a backslash before it
keeps the two apart, and can be taken out again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, SAYS, CLOSE = "### ", ": ", "</turn>\n"    # a turn reads: ### role: text</turn>
TRAINED_ROLE = "assistant"
_IN_TEXT, _IN_ROLE = "###|</turn>", "###|</turn>|: "


def escape(text: str, controls: str = _IN_TEXT) -> str:
    """Mark control strings in a text, reversibly.

    Backslashes right before a control string or the end are doubled, and a
    control string gets one more, so a template string always follows an even
    number of backslashes and a quoted one an odd number.
    """
    return re.sub(rf"(\\*)({controls}|\Z)", lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescape(text: str, controls: str = _IN_TEXT) -> str:
    """The text that `escape` was given."""
    return re.sub(rf"(\\+)({controls}|\Z)", lambda m: m[1][:len(m[1]) // 2] + m[2], text)


class ChatCodec:
    """Byte-level tokenizer with three reserved ids above its vocabulary."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = True   # their strings in a text are ordinary text
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.reserved = {size: OPEN, size + 1: SAYS, size + 2: CLOSE}
        self.open, self.says, self.close = self.reserved

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False) if len(ids) else ""

    def assemble(self, turns: list[tuple[str, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and loss mask of a chat from (role, role ids, text ids) per turn."""
        parts, edges, at = [], [], 0
        for role, head, body in turns:
            parts += [[self.open], head, [self.says], body, [self.close]]
            start = at + len(head) + 2
            at = start + len(body) + 1
            if role == TRAINED_ROLE:
                edges.append((start, at - 1))
        steps = np.zeros(at + 1, np.int8)
        for start, end in edges:
            steps[start] += 1
            steps[end] -= 1
        ids = np.concatenate(parts).astype(np.int32) if parts else np.empty(0, np.int32)
        return ids, np.cumsum(steps[:at], dtype=np.int8)

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Role and text of every turn, read back from the ids."""
        opens, says, closes = (np.flatnonzero(ids == k) for k in self.reserved)
        return [(unescape(self.decode(ids[a + 1:b]), _IN_ROLE), unescape(self.decode(ids[b + 1:c])))
                for a, b, c in zip(opens, says, closes, strict=True)]

    def readable(self, ids: np.ndarray) -> str:
        """The formatted chat as text."""
        cuts = np.flatnonzero(ids >= self.open)
        out, at = [], 0
        for cut in cuts:
            out += [self.decode(ids[at:cut]), self.reserved[int(ids[cut])]]
            at = cut + 1
        return "".join([*out, self.decode(ids[at:])])

    def trained_texts(self, ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """Texts under the loss mask, one per run of masked ids."""
        edge = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]])))
        return [unescape(self.decode(ids[a:b])) for a, b in edge.reshape(-1, 2)]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def show(role: str, text: str) -> str:
    """One turn in readable form."""
    return f"{OPEN}{escape(role, _IN_ROLE)}{SAYS}{escape(text)}{CLOSE}"


def parse_readable(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted chat.

    A template string is one that follows an even number of backslashes.
    """
    turns, at, role = [], len(OPEN), None
    for m in re.finditer(rf"(\\*)({SAYS}|{CLOSE})", formatted):
        if len(m[1]) % 2 or (m[2] == SAYS) != (role is None) or m.start(2) < at:
            continue
        part, at = formatted[at:m.start(2)], m.end()
        if role is None:
            role = unescape(part, _IN_ROLE)
        else:
            turns.append((role, unescape(part)))
            role, at = None, at + len(OPEN)
    return turns


def format_chats(conversations: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """One token sequence per conversation.

    Returns `conv_id`, `n_turns`, `input_ids` array<int>, `loss_mask`
    array<tinyint> of the same length, and `formatted`, the readable form.

    Turns are ordered by `turn`, equal numbers by role and then by text, NULL
    first. NULL roles and texts count as empty; repeated rows are turns of
    their own; conversations without an id form one sequence. Texts are encoded
    before they are gathered, so only ids are held together per conversation.
    Other columns are ignored.
    """
    path = tokenizer_path or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChatCodec(path)
        for batch in batches:
            heads = [codec.encode(escape(r or "", _IN_ROLE)).tobytes() for r in batch.column("role").to_pylist()]
            bodies = [codec.encode(escape(t or "")).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), batch.column("role"), pa.array(heads, pa.binary()),
                 pa.array(bodies, pa.binary())], names=["conv_id", "turn", "role", "head", "body"])

    def splice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChatCodec(path)

        def ordered(turns: list[dict]) -> list[dict]:
            if len({t["turn"] for t in turns}) == len(turns):
                return turns
            return sorted(turns, key=lambda t: (t["turn"] is not None, t["turn"] or 0, t["role"] is not None, t["role"] or "",
                                                unescape(codec.decode(np.frombuffer(t["body"], np.int32)))))

        for batch in batches:
            rows = [codec.assemble([(t["role"], np.frombuffer(t["head"], np.int32), np.frombuffer(t["body"], np.int32))
                                    for t in ordered(turns)]) for turns in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([len(t) for t in batch.column("turns")], pa.int64()),
                 pa.array([ids for ids, _ in rows], pa.list_(pa.int32())),
                 pa.array([mask for _, mask in rows], pa.list_(pa.int8())),
                 pa.array([codec.readable(ids) for ids, _ in rows], pa.string())],
                names=["conv_id", "n_turns", "input_ids", "loss_mask", "formatted"])

    encoded = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").mapInArrow(
        encode, "conv_id long, turn long, role string, head binary, body binary")
    gathered = encoded.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "body", "head"))).alias("turns"))
    return gathered.mapInArrow(
        splice, "conv_id long, n_turns long, input_ids array<int>, loss_mask array<tinyint>, formatted string")


def chat_digests(chats: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Checksums of what can be read back from formatted chats.

    `turns_sha256` covers role, newline, text, newline of every turn;
    `loss_chars` and `loss_sha256` the texts under the loss mask, joined.
    """
    path = tokenizer_path or default_tokenizer()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        codec = ChatCodec(path)
        for batch in batches:
            out = {"n_turns": [], "turns_sha256": [], "loss_chars": [], "loss_sha256": []}
            for ids, mask in zip(batch.column("input_ids"), batch.column("loss_mask"), strict=True):
                ids, mask = np.asarray(ids.values, np.int32), np.asarray(mask.values, np.int8)
                turns, trained = codec.turns(ids), "".join(codec.trained_texts(ids, mask))
                out["n_turns"].append(len(turns))
                out["turns_sha256"].append(hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest())
                out["loss_chars"].append(len(trained))
                out["loss_sha256"].append(hashlib.sha256(trained.encode()).hexdigest())
            length = [len(t) for t in batch.column("formatted").to_pylist()]
            yield pa.RecordBatch.from_pydict({"conv_id": batch.column("conv_id"), **out, "formatted_chars": length})

    return chats.select("conv_id", "input_ids", "loss_mask", "formatted").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
