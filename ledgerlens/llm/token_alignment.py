"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes, so each token is known by the byte where it
ends. Merging the two sorted lists of ends gives every overlap: the bytes
between two neighbouring ends lie in one token of either side. A group closes
where both sides have an end.

The merge is cut by the merge-path rule: a binary search along evenly spaced
diagonals of the two lists finds, for every piece, how many ends it takes from
either side. So all pieces hold the same number of ends, however differently
the two sides cut the text, and each emits its overlaps on its own. Groups that
reach over the edge of a piece are stitched when the pieces are put together.

How often two tokens overlap in the whole corpus is counted with a distributed
aggregation, and looked up in tables of bounded size.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.session import run_folder

BYTE_PAIRS, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
MOST_IDS = 1 << 16  # ids of either side fit in 16 bits
PIECE_ENDS = 1 << 16
BLOCK_CHARACTERS = 1 << 20
ROWS_AT_ONCE = 2_000
PAIRS_AT_ONCE = 4_000_000  # pairs of tokens that the driver and the tasks hold at a time
LONG_SPACE = 100_000

# How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Side:
    """One tokenizer: the ids of a text with a space before it, and the bytes of every id."""

    encode: Callable[[str], np.ndarray]
    tokens: pa.Array

    def ends(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids and byte ends of the text's tokens, or None if their bytes are not those of the text."""
        ids = self.encode(text)
        joined = self.tokens.take(pa.array(ids))
        _, offsets, data = joined.buffers()
        offsets = np.frombuffer(offsets, np.int64)[:len(ids) + 1]
        if data is None or data.slice(0, int(offsets[-1])).to_pybytes() != b" " + text.encode():
            return None
        return ids.astype(np.uint32), offsets[1:]


def byte_pair_side(file: bytes) -> Side:
    """A byte-level vocabulary in JSON; special tokens inside a text are ordinary text."""
    import tiktoken
    from tokenizers import Tokenizer

    model = json.loads(file)["model"]
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves; others follow 255
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items()}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of the vocabulary do not follow the order of its merges")
    fast = tiktoken.Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    blank = re.compile(rf"\s{{{LONG_SPACE}}}")  # so much white space overflows the fast encoder's stack

    def encode(text: str) -> np.ndarray:
        if len(text) >= LONG_SPACE and blank.search(text):
            plain = Tokenizer.from_str(file.decode())
            plain.encode_special_tokens = True
            return np.array(plain.encode(" " + text, add_special_tokens=False).ids, np.uint32)
        return np.array(fast.encode_ordinary(" " + text), np.uint32)

    return Side(encode, _table({i: token for token, i in ranks.items()}))


def piece_side(file: bytes) -> Side:
    """A SentencePiece model, which puts the space before the text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    tokens = {i: bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
              for i in range(model.get_piece_size()) for p in [model.id_to_piece(i)]}
    return Side(lambda text: np.array(model.encode(text, num_threads=1), np.uint32), _table(tokens))


def _table(tokens: dict[int, bytes]) -> pa.Array:
    if max(tokens) >= MOST_IDS:
        raise ValueError("the vocabulary has more than 65,536 ids")
    return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary())


@lru_cache(maxsize=2)
def _sides(first: bytes, second: bytes) -> tuple[Side, Side]:
    return byte_pair_side(first), piece_side(second)


def split(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``diagonals`` values of ``a`` and ``b``, merged, are of ``a``; of equal ones ``a``'s is first."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (still := np.flatnonzero(low < high)).size:
        middle = (low[still] + high[still]) // 2
        more = a[middle] <= b[diagonals[still] - middle - 1]
        low[still[more]] = middle[more] + 1
        high[still[~more]] = middle[~more]
    return low


def overlaps(a: np.ndarray, b: np.ndarray, piece_ends: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """The positions of every overlapping pair of tokens, given the byte ends of both sides, which end alike."""
    total = len(a) + len(b)
    diagonals = np.append(np.arange(0, total, piece_ends), total)
    i = split(a, b, diagonals)
    j = diagonals - i
    inner = np.flatnonzero((i > 0) & (j < len(b)))
    j[inner] += a[i[inner] - 1] == b[j[inner]]  # equal ends stay together
    found = []
    for i0, i1, j0, j1 in zip(i, i[1:], j, j[1:]):
        ends = np.sort(np.concatenate([a[i0:i1], b[j0:j1]]), kind="stable")
        ends = ends[np.append(ends[1:] != ends[:-1], True)] if len(ends) else ends
        found.append((i0 + np.searchsorted(a[i0:i1], ends), j0 + np.searchsorted(b[j0:j1], ends)))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


_DIGITS = np.array([str(i).encode() for i in range(MOST_IDS)], "S5").view(np.uint8).reshape(-1, 5)


def written(a_ids: np.ndarray, b_ids: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups as the bytes ``a1,a2|b1;``, one after the other, and the place in them where each group ends.

    ``a_group`` and ``b_group`` number the group of every token from 0; each
    group has tokens of both sides.
    """
    groups = np.arange(a_group[-1] + 1)
    a_last, b_last = np.searchsorted(a_group, groups, "right"), np.searchsorted(b_group, groups, "right")
    cells = np.full((len(a_ids) + len(b_ids), 6), ord(","), np.uint8)
    cells[np.arange(len(a_ids)) + np.append(0, b_last)[a_group], :5] = _DIGITS[a_ids]
    cells[np.arange(len(b_ids)) + a_last[b_group], :5] = _DIGITS[b_ids]
    cells[a_last + np.append(0, b_last[:-1]) - 1, 5] = ord("|")
    cells[a_last + b_last - 1, 5] = ord(";")
    sizes = np.cumsum((cells != 0).sum(1))
    return cells[cells != 0], sizes[a_last + b_last - 1]


def _parts(text: str, characters: int) -> Iterator[str]:
    """Cut a long text at single spaces between letters, where neither side has a token that goes on."""
    start, space = 0, re.compile("(?<=[a-z]) (?=[a-z])")
    while len(text) - start > characters and (cut := space.search(text, start + characters)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def _blocks(texts: pa.Array, characters: int) -> Iterator[list[tuple[int, str]]]:
    """Parts of texts with their rows, about ``characters`` at a time."""
    block, size = [], 0
    for row, text in enumerate(texts):
        for part in _parts(text.as_py() or "", characters):
            block.append((row, part))
            size += len(part)
            if size >= characters:
                yield block
                block, size = [], 0
    yield block


def align(texts: pa.Array, sides: tuple[Side, Side], block_characters: int = BLOCK_CHARACTERS) -> dict[str, list]:
    """Per text: token, group and overlap counts, the digest of its groups, and its overlapping pairs of ids.

    A pair is held as ``a << 16 | b`` in four bytes.
    """
    counts, digests = np.zeros((4, len(texts)), np.int64), [hashlib.sha256() for _ in range(len(texts))]
    pairs, whole = [[] for _ in range(len(texts))], np.ones(len(texts), bool)
    for block in _blocks(texts, block_characters):
        rows, ids, ends, size = [], ([], []), ([], []), 0
        for row, text in block:
            tokens = [side.ends(text) for side in sides] if text and whole[row] else [None]
            if None in tokens:
                whole[row] = False
                continue
            for side, (own, at) in enumerate(tokens):
                ids[side].append(own)
                ends[side].append(at + size)
            size += int(tokens[0][1][-1])
            rows.append((row, size))
        if not rows:
            continue
        (a_ids, b_ids), (a, b) = ([np.concatenate(x) for x in y] for y in (ids, ends))
        i, j = overlaps(a, b)
        closed = a[i][a[i] == b[j]]
        text, stops = written(a_ids, b_ids, np.searchsorted(closed, a), np.searchsorted(closed, b))
        linked = a_ids[i] << np.uint32(16) | b_ids[j]
        edges = np.array([0, *(end for _, end in rows)])
        tokens_a, tokens_b, groups = (np.searchsorted(x, edges, "right") for x in (a, b, closed))
        links = np.searchsorted(np.minimum(a[i], b[j]), edges, "right")
        for k, (row, _) in enumerate(rows):
            if counts[0, row]:
                digests[row].update(b";")
            counts[:, row] += [x[k + 1] - x[k] for x in (tokens_a, tokens_b, groups, links)]
            digests[row].update(text[stops[groups[k] - 1] if groups[k] else 0:stops[groups[k + 1] - 1] - 1])
            pairs[row].append(linked[links[k]:links[k + 1]].tobytes())
    counts[:, ~whole] = 0
    return {"n_a": counts[0], "n_b": counts[1], "n_groups": counts[2], "n_links": counts[3],
            "groups_sha256": [d.hexdigest() if w else "" for d, w in zip(digests, whole)],
            "pairs": [b"".join(p) if w else b"" for p, w in zip(pairs, whole)]}


def _pair_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of all rows, and where each row's begin and end."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] // 4
    values = np.frombuffer(data, np.uint32, offsets[-1]) if data else np.zeros(0, np.uint32)
    return values[offsets[0]:], offsets - offsets[0]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, counts = np.unique(_pair_values(batch.column("pairs"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "count"])


def _add_counts(table):
    """Add what the pairs in ``table`` (sorted pairs, their counts, and whether each is the best) give to every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = table.value
        for batch in batches:
            pairs, edges = _pair_values(batch.column("pairs"))
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            here = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            for name, values in (("n_best", best), ("count_sum", counts)):
                total = np.zeros(len(pairs) + 1, np.int64)
                if len(known):
                    np.cumsum(values[at] * here, out=total[1:])
                column = batch.schema.get_field_index(name)
                batch = batch.set_column(column, name, pa.array(
                    batch.column(column).to_numpy() + total[edges[1:]] - total[edges[:-1]]))
            yield batch
    return run


def tokenizer_file(name: str) -> str:
    """A file of the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def align_tokens(documents: DataFrame, folder: str, byte_pairs: str | None = None, pieces: str | None = None,
                 pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Align a byte-level vocabulary (A) with a SentencePiece model (B) over every text.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row, in no order: ``doc_id``; ``n_a`` and ``n_b``
    tokens; ``n_groups``, the shortest runs that both sides end together;
    ``n_links``, the overlapping pairs of tokens; ``n_best``, those links whose
    pair of ids is the most frequent of its B id in all texts, ties included;
    ``count_sum``, how often the pairs of the links occur in all texts, added
    up; and ``groups_sha256``, the digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one that either side does not give back byte for
    byte, has no tokens: its counts are 0 and its digest is empty. Repeated rows
    each count. The files of both vocabularies (at most 65,536 ids each) are
    read by the driver. Intermediate tables are written below ``folder``, a
    fresh folder that all executors share.
    """
    spark = documents.sparkSession
    files = spark.sparkContext.broadcast(tuple(
        Path(p).read_bytes() for p in (byte_pairs or tokenizer_file(BYTE_PAIRS), pieces or tokenizer_file(PIECES))))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, b.num_rows, ROWS_AT_ONCE)):
            found = align(batch.column("text"), _sides(*files.value))
            none = np.zeros(batch.num_rows, np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **found, "n_best": none, "count_sum": none})

    columns = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
               "pairs binary, n_best long, count_sum long")
    texts = documents.select(F.col("doc_id").cast("long"), "text")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = stored(texts.mapInArrow(aligned, columns), "aligned")
    counted = stored(rows.select("pairs").mapInArrow(_count_pairs, "pair long, count long")
                     .groupBy("pair").agg(F.sum("count").alias("count")), "pairs")
    second = F.col("pair") % MOST_IDS
    highest = counted.groupBy(second.alias("b")).agg(F.max("count").alias("highest"))
    judged = counted.withColumn("b", second).join(highest, "b").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    parts = 1 + counted.count() // pairs_at_once
    for part in range(parts):
        table = judged.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toArrow().sort_by("pair")
        table = spark.sparkContext.broadcast((table["pair"].to_numpy().astype(np.uint32), table["count"].to_numpy(),
                                              table["best"].to_numpy().astype(np.int64)))
        rows = rows.mapInArrow(_add_counts(table), rows.schema)
        if part < parts - 1:
            rows = stored(rows, f"counted-{part}")
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The token alignment of every document in ``folder``."""
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "token-alignment"))
