"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct five-word shingles. Each set gets a
SetSketch: register ``i`` holds ``floor(1 - log_b(min h_i(x)))`` over the
shingles ``x``, with ``h_i`` exponentially distributed hashes. Registers of a
union are the maxima of the registers, and the share of equal registers follows
the Jaccard similarity.

1. Equal sets collapse to one representative, so exact copies cost nothing more.
2. Register bands put similar sets into common buckets with near certainty.
3. Every set is compared with the smallest set of each of its buckets: first by
   the joint likelihood of the two sketches, then exactly on the full sets.
   Connected sets form components.
4. In buckets that still hold several components, the sets outside the bucket's
   largest component are compared with the bucket's other members, in blocks of
   bounded size that return only confirmed links. So a link is found even if
   neither end resembles the smallest set, and a large group of near copies
   never becomes a list of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.llm import text_hashing as th
from ledgerlens.llm.banding import bands_for, shared_buckets, with_hubs
from ledgerlens.operators.components import connected_components
from ledgerlens.session import materialize, run_folder

BASE = 1.02
ROWS = 5
SIMILARITY = 0.75
RECALL = 0.99998
BANDS = bands_for(RECALL, SIMILARITY, ROWS)
REGISTERS = BANDS * ROWS
BLOCK_SHINGLES = 1_000_000
_FACTORS = (th.seeds(REGISTERS, 3) | np.uint64(1)).astype(np.uint32)


def registers(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers (int16) of each set ``sets[first[i]:first[i + 1]]``; zeros for an empty set."""
    least = np.full((len(first) - 1, REGISTERS), 2**32 - 1, np.uint32)
    filled = np.flatnonzero(np.diff(first) > 0)
    if len(filled):
        x = (sets >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        hashed = np.empty_like(x)
        for i, factor in enumerate(_FACTORS):
            np.multiply(x, factor, out=hashed)
            least[filled, i] = np.minimum.reduceat(hashed, first[filled])
    exponential = -np.log1p(-(least + 0.5) / 2**32)
    values = np.floor(1 - np.log(exponential) / np.log(BASE)).astype(np.int16)
    values[np.diff(first) == 0] = 0
    return values


def _exceeds(x: np.ndarray) -> np.ndarray:
    """Probability that one register exceeds the other, from the excess share of its set."""
    return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray,
              similarity: float = SIMILARITY, odds: float = 25.0) -> np.ndarray:
    """Whether the sketches leave ``similarity`` possible, by their joint likelihood.

    Each row of ``a`` and ``b`` holds the registers of one pair. With the set
    sizes known, the counts of registers above, below and equal give a
    likelihood for every similarity. A pair is out if its best similarity is
    ``exp(odds)`` times likelier than any that reaches the threshold.
    """
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - above - below
    u = (size_a / (size_a + size_b))[:, None]
    most = np.minimum(u, 1 - u) / np.maximum(u, 1 - u)
    grid = np.linspace(0, 1, 51)[None, :]
    j = np.minimum(grid, most)
    up, down = _exceeds(u - (1 - u) * j), _exceeds(1 - u - u * j)
    likelihood = sum(n * np.log(np.maximum(p, 1e-12)) for n, p in
                     ((above, up), (below, down), (equal, 1 - up - down)))
    reaching = np.where(j >= similarity - 0.01, likelihood, -np.inf).max(1)
    return reaching >= likelihood.max(1) - odds


def alike(shared, size_a, size_b, percent: int = 75):
    """Whether ``shared`` common elements make the two sets similar enough, in whole numbers."""
    return 100 * shared >= percent * (size_a + size_b - shared)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in th.blocks(batch.column("text")):
            sets, first = th.distinct_per_text(*th.shingles(th.words(block)))
            total = np.zeros((2, len(sets) + 1), np.uint64)
            np.cumsum(sets, out=total[0, 1:])
            np.cumsum(th.mix(sets), out=total[1, 1:])
            sums = (total[:, first[1:]] - total[:, first[:-1]]).view(np.int64)
            rows = registers(sets, first).astype(">i2")
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(block.first_row, block.rows), pa.array(np.diff(first)),
                pa.array(sums[0]), pa.array(sums[1]), pa.array([r.tobytes() for r in rows], pa.binary()),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "registers"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in th.blocks(batch.column("text")):
            sets, first = th.distinct_per_text(*th.shingles(th.words(block)))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(block.first_row, block.rows),
                pa.array([r.tobytes() for r in registers(sets, first)], pa.binary()),
                pa.array([sets[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()),
            ], ["doc_id", "registers", "shingles"])


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.int16).reshape(-1, REGISTERS)


def _in_slices(work, rows: int = 500):
    """Run ``work`` on pandas frames of a few rows at a time, since each row may hold a large set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (batch.slice(k, rows).to_pandas() for batch in batches for k in range(0, batch.num_rows, rows))
        for found in work(frames):
            yield pa.RecordBatch.from_arrays([pa.array(found[c], pa.int64()) for c in "ab"], ["a", "b"])
    return run


def _confirm(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the pairs whose full sets are alike."""
    for pairs in frames:
        a = [np.frombuffer(x, np.uint64) for x in pairs["shingles_a"]]
        b = [np.frombuffer(x, np.uint64) for x in pairs["shingles_b"]]
        sizes = np.array([[len(x) for x in a], [len(x) for x in b]], np.int64).reshape(2, -1)
        linked = np.zeros(len(pairs), bool)
        if len(pairs):
            possible = may_reach(_matrix(pairs["registers_a"]), _matrix(pairs["registers_b"]), *sizes)
            for i in np.flatnonzero(possible):
                shared = len(np.intersect1d(a[i], b[i], assume_unique=True))
                linked[i] = alike(shared, *sizes[:, i])
        yield pairs.loc[linked, ["a", "b"]]


def _links_of_block(rows: pd.DataFrame) -> list[tuple[int, int]]:
    """One confirmed link from each outsider to each other component among the members."""
    outside = rows["outsider"].to_numpy(bool)
    sketches, nodes, parts = _matrix(rows["registers"]), rows["node"].to_numpy(), rows["component"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
    sizes = np.array([len(x) for x in sets])
    members, before, found = np.flatnonzero(~outside), ROWS * int(rows["band"].iat[0]), []
    for i in np.flatnonzero(outside):
        near = members[(parts[members] != parts[i]) & (4 * np.minimum(sizes[members], sizes[i])
                                                       >= 3 * np.maximum(sizes[members], sizes[i]))]
        if len(near):  # a pair is compared in the first band that it shares, nowhere else
            same = (sketches[near, :before] == sketches[i, :before]).reshape(len(near), -1, ROWS)
            near = near[~same.all(2).any(1)]
        if len(near):
            near = near[may_reach(np.broadcast_to(sketches[i], (len(near), REGISTERS)), sketches[near],
                                  np.full(len(near), sizes[i]), sizes[near])]
        if not len(near):
            continue
        values = np.concatenate([sets[k] for k in near])
        at = np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)
        starts = np.concatenate([[0], np.cumsum(sizes[near])[:-1]])
        shared = np.add.reduceat((sets[i][at] == values).astype(np.int64), starts)
        hits = near[alike(shared, sizes[i], sizes[near])]
        found += [(nodes[i], nodes[k]) for k in hits[np.unique(parts[hits], return_index=True)[1]]]
    return found


def _link_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link the blocks of a partition sorted by ``block``; a block may span several frames."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        edges = np.flatnonzero(np.diff(frame["block"].to_numpy())) + 1
        pieces = [frame.iloc[a:b] for a, b in zip([0, *edges], [*edges, len(frame)])]
        for piece in pieces:
            if held and held[0]["block"].iat[0] != piece["block"].iat[0]:
                yield pd.DataFrame(_links_of_block(pd.concat(held)), columns=["a", "b"], dtype="int64")
                held = []
            held.append(piece)
    if held:
        yield pd.DataFrame(_links_of_block(pd.concat(held)), columns=["a", "b"], dtype="int64")


def _unsettled(members: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components that still share a bucket, the hubs' own comparisons aside."""
    rest = (members.where("node != hub").join(components, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
    by_component = rest.groupBy("band", "bucket", "component").agg(
        F.count("*").alias("n"), F.sum("size").alias("size"),
        F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who"))
    open_buckets = (by_component.groupBy("band", "bucket").agg(
        F.count("*").alias("components"), F.max(F.struct("n", "component")).alias("main"),
        F.sum("size").alias("total"), F.sum("who").alias("who"), F.sum("n").alias("n"))
        .where("components > 1")
        # buckets of different bands often hold the same sets: the first of them is enough
        .groupBy("who", "n", "total").agg(F.min(F.struct("band", "bucket", "main.component")).alias("one"))
        .select("one.bucket", F.col("one.component").alias("main"),
                F.ceil(F.col("total") / BLOCK_SHINGLES).alias("parts")))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    sides = F.array(F.struct(F.lit(False).alias("outsider"), F.transform(every, lambda p: F.struct(
        part.alias("x"), p.alias("y"))).alias("cells")), F.struct(F.lit(True).alias("outsider"), F.transform(
            every, lambda p: F.struct(p.alias("x"), part.alias("y"))).alias("cells")))
    cells = (rest.join(open_buckets, "bucket").join(sets.withColumnRenamed("doc_id", "node"), "node")
             .withColumn("side", F.explode(sides)).where("not side.outsider or component != main")
             .withColumn("cell", F.explode("side.cells"))
             .select(F.xxhash64("bucket", "cell.x", "cell.y").alias("block"), "band", "side.outsider", "node",
                     "component", "registers", "shingles"))
    return (cells.repartition("block").sortWithinPartitions("block")
            .mapInArrow(_in_slices(_link_blocks), "a long, b long"))


def near_duplicates(documents: DataFrame, folder: str) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.75 or more.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored. Returns, per row, ``doc_id, n_shingles, component_id, kept``: the
    size of its set, the smallest ``doc_id`` it is linked to through any chain
    (itself included), and whether that is the document itself. A document
    with fewer than five words has its whole sequence as its only shingle; one
    without words, or with a null text, has none and is linked with nothing.
    Rows that share a ``doc_id`` count as one document. A row without a
    ``doc_id`` is kept and has no component. Intermediate tables are written
    below ``folder``, a fresh folder that all executors share.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(texts.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_a long, set_b long, registers binary"), f"{folder}/sketches")
    key = ["set_a", "set_b", "n_shingles"]
    sets_once = (sketches.where("doc_id is not null and n_shingles > 0").groupBy(*key)
                 .agg(F.min(F.struct("doc_id", "registers")).alias("one"))
                 .select(*key, F.col("one.doc_id").alias("node"), "one.registers"))
    sets_once = materialize(sets_once, f"{folder}/distinct")
    width = 2 * ROWS
    buckets = F.array(*[F.xxhash64(F.lit(k), F.substring("registers", 1 + k * width, width)) for k in range(BANDS)])
    members = with_hubs(shared_buckets(sets_once.select(
        F.posexplode(buckets).alias("band", "bucket"), "node", F.col("n_shingles").alias("size")), folder), "node")
    members = materialize(members, f"{folder}/hubs")
    candidates = materialize(members.select(F.col("node").alias("doc_id")).distinct(), f"{folder}/candidates")
    sets = materialize(texts.join(candidates, "doc_id", "left_semi").mapInArrow(
        _full_sets, "doc_id long, registers binary, shingles binary"), f"{folder}/sets")
    side = {s: sets.select(F.col("doc_id").alias(s), F.col("registers").alias(f"registers_{s}"),
                           F.col("shingles").alias(f"shingles_{s}")) for s in "ab"}
    pairs = members.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    links = materialize(pairs.join(side["a"], "a").join(side["b"], "b").mapInArrow(_in_slices(_confirm), "a long, b long"),
                        f"{folder}/links")
    components = connected_components(links, "a", "b", f"{folder}/components")
    more = materialize(_unsettled(members, components, sets), f"{folder}/more-links")
    if not more.isEmpty():
        components = connected_components(links.union(more), "a", "b", f"{folder}/all-components")
    found = sets_once.drop("registers").join(components, "node", "left").select(
        *key, F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return (sketches.drop("registers").join(found, key, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "near-duplicates"))
