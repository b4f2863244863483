"""The trie of conversation prefixes: which openings do conversations share?

A model that has read a prefix once can go on from there, so what
conversations share need not be computed again. A node of the trie is a
distinct sequence of first turns; its members are the conversations that start
with it.

Most prefixes belong to one conversation, and so does all that follows them. A
count-min sketch of prefix digests shows most of these: it never counts too
little, so a prefix that it has seen once occurs once. Such tails need no
grouping. Only the other prefixes are shuffled and counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.arrow import append_columns, prepare_session
from orderlens.llm.scratch import stored

#: Cells in each of the sketch's two rows, a byte each: eight for every prefix,
#: within these limits. Beyond the upper one the sketch clears fewer prefixes.
LEAST_CELLS, MOST_CELLS = 1 << 16, 1 << 24
SLICE = 1 << 16
#: A node with more than this part of all rows is hot; there are fewer than 1,000.
HOT_PART = 1000

NODE = ["a", "b", "depth"]


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row per conversation and depth, from 0 on.

    ``a, b`` is a digest of the prefix, ``parent_a, parent_b`` that of the prefix
    before; ``bytes_before`` and ``bytes`` are the lengths of their texts;
    ``last`` marks whole conversations.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.select(
        F.col("conv_id").cast("long").alias("conv"),
        F.lit(1).alias("is_turn"),
        "turn",
        F.xxhash64(F.lit(0), role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"),
        F.octet_length(text).cast("long").alias("length"),
    )
    ids = turns.select(F.col("conv_id").cast("long").alias("conv"))
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")))
    no_turn = {"is_turn": 0, "turn": None, "a": 0, "b": 0, "length": 0}
    starts = ids.distinct().select("conv", *[F.lit(v).cast(said.schema[c].dataType).alias(c) for c, v in no_turn.items()])

    order = Window.partitionBy("conv").orderBy("is_turn", F.col("turn").asc_nulls_first(), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    at_depth = said.union(starts).where("conv IS NOT NULL").withColumn("depth", F.row_number().over(order) - 1)
    own = {c: F.when(F.col("depth") > 0, F.xxhash64("depth", c)).otherwise(0) for c in ("a", "b")}
    return (
        at_depth.withColumns({f"own_{c}": value for c, value in own.items()})
        .withColumns(
            {
                "a": F.bit_xor("own_a").over(so_far),
                "b": F.bit_xor("own_b").over(so_far),
                "bytes": F.sum("length").over(so_far),
                "last": F.lead("conv").over(order).isNull(),
            }
        )
        .select(
            "conv",
            *NODE,
            F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"),
            F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b"),
            (F.col("bytes") - F.col("length")).alias("bytes_before"),
            "bytes",
            "last",
        )
    )


def _added(cells: np.ndarray, places: np.ndarray, counts: np.ndarray) -> None:
    """Add counts in place; 2 stands for two and more."""
    cells[places] = np.minimum(cells[places] + np.minimum(counts, 2), 2)


def _sketch(prefixes: DataFrame, cells: int) -> np.ndarray:
    """Two rows of ``cells`` counters over the digests, counted where the rows are and merged slice by slice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(2 * cells, np.uint8)
        for batch in batches:
            for row in range(2):
                places = batch.column(row).to_numpy() & (cells - 1)
                _added(counters[row * cells : (row + 1) * cells], *np.unique(places, return_counts=True))
        for at in range(0, 2 * cells, SLICE):
            part = counters[at : at + SLICE]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([part.tobytes()])], names=["at", "part"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, total = None, None

        def merged() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([here]), pa.array([total.tobytes()])], names=["at", "part"])

        for batch in batches:
            for at, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                counters = np.frombuffer(part.as_buffer(), np.uint8)
                if at == here:
                    total = np.minimum(total + counters, 2)
                else:
                    if here is not None:
                        yield merged()
                    here, total = at, counters
        if here is not None:
            yield merged()

    parts = prefixes.select("a", "b").mapInArrow(count, "at long, part binary")
    sketch = np.zeros(2 * cells, np.uint8)
    for row in parts.repartition("at").sortWithinPartitions("at").mapInArrow(merge, "at long, part binary").collect():
        sketch[row["at"] : row["at"] + SLICE] = np.frombuffer(row["part"], np.uint8)
    return sketch.reshape(2, cells)


def _screened(prefixes: DataFrame, n_prefixes: int) -> DataFrame:
    """Append ``single`` and ``parent_single``: whether the sketch proves that one conversation has the prefix."""
    cells = min(max(1 << (8 * n_prefixes).bit_length(), LEAST_CELLS), MOST_CELLS)
    sketch = prefixes.sparkSession.sparkContext.broadcast(_sketch(prefixes, cells))

    def compute(a: pa.Array, b: pa.Array, parent_a: pa.Array, parent_b: pa.Array) -> list:
        def once(one: pa.Array, two: pa.Array) -> pa.Array:
            first, second = sketch.value
            return pa.array((first[one.to_numpy() & (cells - 1)] == 1) | (second[two.to_numpy() & (cells - 1)] == 1))

        return [once(a, b), once(parent_a, parent_b)]

    screened = append_columns(prefixes, "single boolean, parent_single boolean", ["a", "b", "parent_a", "parent_b"], compute)
    return screened.withColumn("parent_single", F.col("parent_single") & (F.col("depth") > 0))


def _first_members(shared: DataFrame, n_prefixes: int) -> DataFrame:
    """Append ``first``, the smallest member of each row's node, and ``leaf``, whether the node has no children."""
    nodes = stored(
        shared.groupBy(*NODE).agg(F.count("*").alias("n"), F.min("conv").alias("first"), F.every("last").alias("leaf")), "prefix-nodes"
    )
    is_hot = F.col("n") > n_prefixes / HOT_PART
    hot = F.broadcast(nodes.where(is_hot).drop("n"))
    others = shared.join(hot, NODE, "left_anti").join(nodes.where(~is_hot).drop("n"), NODE)
    return shared.join(hot, NODE).unionByName(others)


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """``(a, b, depth, ends_sha256)``: the digest of each node's ``conv``, in order and joined by commas.

    A digest takes its input in order, so a node's numbers pass through one
    task; they are read as a stream and never held together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, digest, names = None, None, [*NODE, "ends_sha256"]
        for batch in batches:
            done = []
            for *node, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if node == here:
                    digest.update(b",%d" % conv)
                else:
                    if here is not None:
                        done.append([*here, digest.hexdigest()])
                    here, digest = node, hashlib.sha256(b"%d" % conv)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], types)
        if here is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, [*here, digest.hexdigest()]))], types)

    types = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("depth", pa.int32()), ("ends_sha256", pa.string())])
    rows = ends.select(*NODE, "conv").repartition(*NODE).sortWithinPartitions(*NODE, "conv")
    return rows.mapInArrow(run, "a long, b long, depth int, ends_sha256 string")


def _of_one(rows: DataFrame, parent: Column) -> DataFrame:
    """Nodes that have one member each."""
    own = F.when(F.col("last"), F.col("conv").cast("string")).otherwise("")
    one = F.lit(1).cast("long")
    return rows.select(
        F.col("conv").alias("conv_id"),
        F.col("depth").cast("long").alias("depth"),
        parent.alias("parent_conv_id"),
        one.alias("n_convs"),
        (~F.col("last")).cast("long").alias("n_children"),
        one.alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_bytes"),
        F.sha2(own, 256).alias("ends_sha256"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, null first, and then by a digest of their
    content; null roles and texts count as empty. ``conversations(conv_id)``
    names further conversations, which have no turns. Rows without ``conv_id``
    and other columns are ignored. Per node, from the root at depth 0 on:

    * ``conv_id``: the smallest member; with ``depth`` it names the node;
    * ``parent_conv_id``: that of the node above; null for the root;
    * ``n_convs``, ``n_children``: members, and nodes right below;
    * ``n_leaves``: nodes without children from here down, itself included;
    * ``saved_bytes``: bytes of text from here down that are read again if
      every member is read whole, rather than every node once;
    * ``ends_sha256``: SHA-256 of the members that end here, in ascending
      order and joined by commas.

    Without conversations the result is empty. Prefixes are compared by
    digests of 128 bits. The turns of one conversation are ordered in one task.
    """
    prepare_session(turns.sparkSession)
    prefixes = stored(_prefixes(turns, conversations), "prefixes")
    n_prefixes = prefixes.count()
    screened = stored(_screened(prefixes, n_prefixes), "screened-prefixes")
    upper = screened.where("NOT parent_single").drop("parent_a", "parent_b", "parent_single")
    alone = upper.where("single").withColumns({"first": F.col("conv"), "leaf": F.col("last")})
    known = alone.unionByName(_first_members(upper.where("NOT single"), n_prefixes))

    path, whole = Window.partitionBy("conv").orderBy("depth"), Window.partitionBy("conv")
    named_by_other = F.col("first") != F.col("conv")
    names_its_end = F.col("single") | (F.col("last") & F.col("leaf") & ~named_by_other)
    placed = stored(
        known.withColumns(
            {
                "parent": F.lag("first").over(path),
                "names_child": F.coalesce(F.lead("first").over(path) == F.col("conv"), F.lit(False)),
                "known_bytes": F.coalesce(F.max(F.when(named_by_other, F.col("bytes"))).over(whole), F.lit(0)),
                "names_leaf": F.max(names_its_end).over(whole),
            }
        ),
        "placed-prefixes",
    )
    shared = placed.where("NOT single")
    repeated = F.sum(F.col("known_bytes") - F.col("bytes_before")) - F.min(
        F.struct("conv", (F.col("known_bytes") - F.col("bytes_before")).alias("known"))
    ).getField("known")
    nodes = shared.groupBy(*NODE).agg(
        F.min("conv").alias("conv_id"),
        F.min("parent").alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if("names_child").alias("n_children"),
        F.count_if("names_leaf").alias("n_leaves"),
        repeated.alias("saved_bytes"),
    )
    nodes = nodes.join(_digests_of_ends(shared.where("last")), NODE, "left").select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        *["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"],
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
    tails = _of_one(screened.where("parent_single"), F.col("conv"))
    return nodes.unionByName(_of_one(placed.where("single"), F.col("parent"))).unionByName(tails)
