"""Conversations laid out as training text, with the trained parts marked.

A turn reads ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside roles and texts a
backslash goes between ``<`` and ``|`` (one more where some already stand), so
no content can pass for a control string, and taking one away restores it.

A batch of turns is laid out in one go: the lengths of all segments give their
offsets, and numpy copies headers and contents into one preallocated buffer that
becomes the Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED = "assistant"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def restored(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role(roles: pa.Array) -> pa.Array:
    """A role on one line: backslashes doubled, line breaks written as ``\\n``."""
    return escaped(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def _restored_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], restored(role))


def lay_out(segments: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Interleave string columns row by row into one buffer; also the offset of every segment."""
    columns = [pc.fill_null(s.cast(pa.large_binary()), b"") for s in segments]
    rows, width = len(columns[0]), len(columns)
    starts = [np.frombuffer(c.buffers()[1], np.int64)[c.offset:c.offset + rows + 1] for c in columns]
    lengths = np.stack([np.diff(s) for s in starts], 1) if rows else np.zeros((0, width), np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths.ravel())])
    out = np.empty(offsets[-1], np.uint8)
    for k, (column, start) in enumerate(zip(columns, starts)):
        if rows and start[-1] > start[0]:
            source = np.frombuffer(column.buffers()[2], np.uint8)[start[0]:start[-1]]
            shift = offsets[k:-1:width] - (start[:-1] - start[0])
            out[np.repeat(shift, lengths[:, k]) + np.arange(len(source))] = source
    return out, offsets


def _formatted(table: pa.Table) -> pa.RecordBatch:
    """Format whole conversations whose turns follow each other."""
    ids = table.column("conv_id").combine_chunks()
    role, text = (pc.fill_null(table.column(c).combine_chunks(), "") for c in ("role", "text"))
    n = len(ids)
    fixed = [pa.array([s] * n, pa.string()) for s in (START, "\n", f"{END}\n")]
    data, offsets = lay_out([fixed[0], _role(role), fixed[1], escaped(text), fixed[2]])
    keys = ids.to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    bounds = offsets[::5][np.append(first, n)]
    # the trained spans, in characters from the start of the conversation
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    base = np.repeat(characters[bounds[:-1]], np.diff(np.append(first, n)))
    spans = np.stack([characters[offsets[3::5]] - base, characters[offsets[4::5]] - base], 1)
    trained = pc.equal(role, TRAINED).to_numpy(zero_copy_only=False)
    counts = np.concatenate([[0], np.cumsum(trained)])[np.append(first, n)]
    pairs = pa.StructArray.from_arrays([pa.array(spans[trained, 0]), pa.array(spans[trained, 1])], ["start", "end"])
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(first)), formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), pairs)],
        ["conv_id", "formatted", "trained"])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format sorted turns; the last conversation of a batch waits for the next batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        ids = batch.column("conv_id").to_numpy(zero_copy_only=False)
        if not len(ids):
            continue
        last = int(np.searchsorted(ids, ids[-1]))
        if last or not held or held[0].column("conv_id")[0].as_py() != ids[0]:
            if held or last:
                yield _formatted(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield _formatted(pa.Table.from_batches(held))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, the ``formatted`` text and the ``trained`` spans.

    ``conversations`` needs ``conv_id`` (long), ``turn``, ``role`` and ``text``;
    other columns are ignored. Turns follow each other by ``turn``, nulls first,
    then by role and text, so that ties and repeated rows have a fixed place;
    all are kept. Null roles and texts count as empty. Rows without a
    ``conv_id`` belong to no conversation and are left out. ``trained`` lists
    the spans, in characters, of the assistant's texts.
    """
    turns = (conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text").where("conv_id is not null")
             .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return turns.select("conv_id", "role", "text").mapInArrow(
        _format, "conv_id long, formatted string, trained array<struct<start: long, end: long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(_restored_role(role), restored(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a formatted table says when read back: turns, and the text under the loss mask.

    Returns ``conv_id``; ``n_turns``; ``turns_sha256`` over role, line break,
    text and line break of each turn; ``loss_chars`` and ``loss_sha256`` of the
    restored text in the trained spans; ``formatted_chars``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = read_turns(row["formatted"])
                loss = "".join(restored(row["formatted"][s["start"]:s["end"]]) for s in row["trained"])
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((row["conv_id"], len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(row["formatted"])))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
