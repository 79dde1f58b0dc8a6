"""SentencePiece encoding and decoding of whole text columns.

No piece continues past the end of a word, so a text is encoded word by word,
each distinct word of a block once. The distinct words, with the space before
them marked, are sorted and walked depth-first like a trie: the forward state of
every prefix that a word shares with the one before it is reused.

For a unigram model the forward state of a prefix is its best score (Viterbi).
For a byte-pair model it is the last piece of the prefix's encoding: byte-pair
merging leaves exactly one piece that may end the prefix, namely the one that
stays apart from the piece before it when both are merged on their own.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.llm import text_hashing as th

MODEL = "piece_bpe_32k.model"
MARK = "▁"
BLOCK_BYTES = 4 << 20  # the more words are sorted together, the more prefixes they share
UNKNOWN_PENALTY = 10.0
RECENT_WORDS = 100_000


@dataclass
class Vocabulary:
    """The pieces of a model, with their ids, scores and decoded bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]  # id of each byte, or of the unknown piece where the model has no byte pieces
    decoded: list[bytes]
    merges: bool = True
    name: str = ""

    def __post_init__(self) -> None:
        self.longest = max(3, *map(len, self.ids))
        if any(MARK in piece.lstrip(MARK) or "\n" in piece[1:] or "\n" in piece[:-1] for piece in self.ids):
            raise ValueError("the model has pieces that continue past the end of a word")
        sizes = defaultdict(set)  # lengths of the pieces that end with the same three characters
        for piece in self.ids:
            if len(piece) > 2:
                sizes[piece[-3:]].add(len(piece))
        self.sizes = {tail: (*sorted(found, reverse=True), 2, 1) for tail, found in sizes.items()}
        self.apart: dict[str, dict[str, bool]] = {piece: {} for piece in self.ids}
        self.recent: dict[bytes, bytes] = {}  # encoded words, with their packed ids

    def merged(self, text: str) -> list[str]:
        """Byte-pair merging as defined: join the best-scored neighbours, leftmost first, until none fit."""
        parts = list(text)
        while len(parts) > 1:
            score, i = max(((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))))
            if score == -np.inf:
                break
            parts[-i:2 - i] = [parts[-i] + parts[1 - i]]
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay as they are under merging."""
        known = self.apart[right][left] = self.merged(left + right) == ([left, right] if left else [right])
        return known


_in_use: dict[str, Vocabulary] = {}


def shared_vocabulary(vocabulary: Vocabulary) -> Vocabulary:
    """The copy of ``vocabulary`` that the tasks of this process share, with what it has learnt so far."""
    held = _in_use.get(vocabulary.name)
    if held is None or held.ids != vocabulary.ids or held.scores != vocabulary.scores:
        held = _in_use[vocabulary.name] = vocabulary
    return held


def load_vocabulary(path: str, merges: bool = True) -> Vocabulary:
    """Read a model file; ``merges`` is false for a unigram model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids, scores, decoded = {}, {}, []
    byte_ids = [model.unk_id()] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            decoded.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            decoded.append(b"" if model.is_control(i) else " ⁇ ".encode())
        else:
            ids[piece], scores[piece] = i, model.get_score(i)
            decoded.append(piece.replace(MARK, " ").encode())
    return Vocabulary(ids, scores, byte_ids, decoded, merges, name=path)


def encode_words(words: Iterable[str], vocabulary: Vocabulary) -> Iterator[list[int]]:
    """Piece ids of each word; ``words`` are sorted, so that neighbours share their prefixes."""
    ids, scores, sizes, apart = vocabulary.ids, vocabulary.scores, vocabulary.sizes, vocabulary.apart
    longest, unknown = vocabulary.longest, min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
    lead, before = "\0" * longest, ""  # no piece reaches into the lead
    last, best = [""] * (longest + 1), [0.0] * (longest + 1)  # per prefix: its last piece, and its score
    for word in words:
        word = lead + word
        shared, most = longest, min(len(word), len(before))
        while shared < most and word[shared] == before[shared]:
            shared += 1
        del last[shared + 1:], best[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            found = word[end - 1]
            fitting = sizes.get(word[end - 3:end], (2, 1))
            if vocabulary.merges:
                for size in fitting:
                    piece = word[end - size:end]
                    lefts = apart.get(piece)
                    if lefts is not None:
                        left = last[end - size]
                        known = lefts.get(left)
                        if vocabulary.stay_apart(left, piece) if known is None else known:
                            found = piece
                            break
            else:
                most_score = best[end - 1] + scores.get(found, unknown)
                for size in fitting:
                    piece = word[end - size:end]
                    if piece in ids and best[end - size] + scores[piece] > most_score:
                        most_score, found = best[end - size] + scores[piece], piece
                best.append(most_score)
            last.append(found)
        before, end, pieces = word, len(word), []
        while end > longest:
            piece = last[end]
            known = ids.get(piece)
            if known is None:
                pieces.extend(vocabulary.byte_ids[b] for b in reversed(piece.encode()))
            else:
                pieces.append(known)
            end -= len(piece)
        pieces.reverse()
        yield pieces


def _gather(values: np.ndarray, first: np.ndarray, picked: np.ndarray, step: int = 1 << 17) -> tuple[np.ndarray, np.ndarray]:
    """Lay the ranges ``values[first[i]:first[i + 1]]`` of all picked ``i`` end to end; also their ends."""
    sizes = np.diff(first).astype(np.int32)[picked]
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    out = np.empty(ends[-1], values.dtype)
    for k in range(0, len(picked), step):  # in steps, so that the places take little memory
        at = ends[k:k + step + 1]
        places = np.repeat(first[picked[k:k + step]] - at[:-1], sizes[k:k + step]) + np.arange(at[0], at[-1])
        out[at[0]:at[-1]] = values[places]
    return out, ends


def encode_block(block: th.Block, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts of a block, each text led by a space, and the range of them per text."""
    data, n = block.data, len(block.data)
    if not n:
        return np.zeros(0, np.int32), np.zeros(block.rows + 1, np.int64)
    space, line = data == 32, data == 10
    begins = np.zeros(n, bool)
    begins[1:] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    begins[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    segments = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(np.append(starts, n)), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
    distinct = segments.dictionary.to_pylist()
    known = vocabulary.recent
    new = sorted(w.decode().replace(" ", MARK) for w in distinct if w not in known)
    encoded = {w.replace(MARK, " ").encode(): array("i", ids).tobytes() for w, ids in zip(new, encode_words(new, vocabulary))}
    packed = [known.get(w) or encoded[w] for w in distinct]
    if len(known) < RECENT_WORDS:
        known.update(encoded)
    first = np.concatenate([[0], np.cumsum(np.fromiter(map(len, packed), np.int64, len(packed)) // 4)])
    pieces, ends = _gather(np.frombuffer(b"".join(packed), np.int32), first, segments.indices.to_numpy())
    return pieces, ends[np.searchsorted(starts, block.offsets)]


def decode_pieces(pieces: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, each still led by its space, and the range of them per text."""
    table = np.frombuffer(b"".join(vocabulary.decoded), np.uint8)
    data, ends = _gather(table, np.concatenate([[0], np.cumsum([len(x) for x in vocabulary.decoded])]), pieces)
    return data, ends[first]


def encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``texts`` (``doc_id`` long, ``text``; other columns are ignored).

    Returns ``doc_id``, ``pieces`` (array of int), ``n_pieces``, and
    ``restored``, whether decoding the pieces gives back the very same text.
    That fails only for texts with the character U+2581, which the model reads
    as a space. An empty text has no pieces; a null text has null in all three
    columns. Characters outside the vocabulary become byte pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared_vocabulary(vocabulary)
        for batch in batches:
            text = batch.column("text").cast(pa.large_string())
            led = pc.if_else(pc.equal(pc.binary_length(text), 0), text,
                             pc.binary_join_element_wise(pa.scalar("", pa.large_string()), text, pa.scalar(" ", pa.large_string())))
            read = pc.replace_substring(led, MARK, " ")
            for block, given in zip(th.blocks(read, BLOCK_BYTES), _same_rows(led, read)):
                pieces, first = encode_block(block, own)
                data, ends = decode_pieces(pieces, first, own)
                missing = given.is_null()
                back = pa.Array.from_buffers(pa.large_binary(), block.rows, [None, pa.py_buffer(ends), pa.py_buffer(data)])
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(pieces), mask=missing)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(block.first_row, block.rows), lists,
                    pc.cast(pc.list_value_length(lists), pa.int64()), pc.equal(back, given.cast(pa.large_binary())),
                ], ["doc_id", "pieces", "n_pieces", "restored"])

    def _same_rows(led: pa.Array, read: pa.Array) -> Iterator[pa.Array]:
        for block in th.blocks(read, BLOCK_BYTES):
            yield led.slice(block.first_row, block.rows)

    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, pieces array<int>, n_pieces long, restored boolean")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The texts of ``pieces`` as ``doc_id, text``; null stays null, and broken UTF-8 becomes U+FFFD."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pieces")
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            pieces = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            data, ends = decode_pieces(pieces, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), vocabulary)
            raw = data.tobytes()
            texts = [None if null else raw[a:b].decode(errors="replace").removeprefix(" ")
                     for null, a, b in zip(lists.is_null().to_pylist(), ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "pieces").mapInArrow(run, "doc_id long, text string")


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The pieces of every document in ``folder``; ``model`` defaults to ``default_model``."""
    return encode(spark.read.parquet(f"{folder}/documents.parquet"), load_vocabulary(model or default_model()))
