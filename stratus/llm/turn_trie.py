"""The trie of all beginnings that conversations share, with totals for every node.

A node is a sequence of first turns.  Its name is a running 128-bit hash, so
equal beginnings get equal names wherever they are computed, and a name can be
continued from any cut.

The trie is built by halving: conversations are cut at half depth; what lies
above the cuts is one trie, and what lies below is a forest with a root for each
cut.  Both are cut again, down to single turns.  Seen from the ends, blocks of
1, 2, 4, ... turns are joined in pairs: once the totals inside all blocks of a
level are known, the root of each lower tree adds its total to the nodes above it
in the upper block.  Every node is such a root just once, so a trie of depth d
takes log d steps, however long the longest conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.files import stored

#: What identifies a node.
NODE = ["depth", "name_1", "name_2"]


def placed_turns(turns: DataFrame, size: Column) -> DataFrame:
    """Depth of every turn in its conversation, from 1, with two hashes and the ``size`` of the turn.

    The sorted turns lie in parts, and a conversation is numbered in pieces, one
    for each part that it reaches into.  So a very long one is not one task's
    work.  ``length`` is that of the conversation, ``pieces`` the number of its pieces.
    """
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    filled = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    ranged = filled.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"), size.alias("size"),
        F.xxhash64("role", "text").alias("turn_1"), F.xxhash64("text", F.lit(1), "role").alias("turn_2"),
    )
    rows = stored(ranged, "turns")  # written once, as the numbers depend on how the turns were dealt
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("conv_id", "part").count().select(
        "conv_id", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"),
        F.sum("count").over(whole).alias("length"), F.count("*").over(whole).alias("pieces"),
    )
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("at"))
    return rows.withColumn("place", place).join(pieces, ["conv_id", "part"]).withColumn("depth", F.col("before") + F.col("place"))


def named_beginnings(turns: DataFrame, size: Column) -> DataFrame:
    """Name of the beginning that ends with each turn, and of the one above it."""
    # A turn's hash depends on its depth, so that names tell the order of turns.
    hashed = placed_turns(turns, size).withColumns({f"turn_{i}": F.xxhash64("depth", f"turn_{i}") for i in (1, 2)})
    within = Window.partitionBy("conv_id", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = hashed.withColumns({f"name_{i}": F.bit_xor(f"turn_{i}").over(within) for i in (1, 2)})
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = hashed.where("pieces > 1").groupBy("conv_id", "part").agg(*[F.bit_xor(f"turn_{i}").alias(f"all_{i}") for i in (1, 2)])
    carried = carried.select("conv_id", "part", *[F.bit_xor(f"all_{i}").over(earlier).alias(f"before_{i}") for i in (1, 2)])
    named = running.join(carried, ["conv_id", "part"], "left").withColumns(
        {f"name_{i}": F.col(f"name_{i}").bitwiseXOR(F.coalesce(f"before_{i}", F.lit(0))) for i in (1, 2)}
    )
    above = [F.col(f"name_{i}").bitwiseXOR(F.col(f"turn_{i}")).alias(f"above_{i}") for i in (1, 2)]
    return named.select("conv_id", "length", "size", *NODE, *above)


def joined_upward(nodes: DataFrame, path: DataFrame, deepest: int, totals: list[str]) -> DataFrame:
    """Sum ``totals`` of ``nodes`` over each node and all below it.

    ``path`` has the nodes that each conversation passes (conv_id, length and
    the node); the conv_id of a node is one that passes it.
    """
    own = nodes.select(*NODE, "conv_id", *totals)
    sums = [F.sum(c).alias(c) for c in totals]
    parts = [own]
    for level in range(deepest.bit_length()):
        block = 1 << level
        # Roots of the lower trees of this level, with all that has come up to them.
        lower = [part.where(F.col("depth") % (2 * block) == block) for part in parts]
        roots = _union(lower).groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), *sums)
        upper = path.where((F.col("depth") % (2 * block) < block) & (F.col("length") >= F.col("depth") - F.col("depth") % block + block))
        blocks = upper.select("conv_id", *NODE, F.floor(F.col("depth") / block).alias("block"))
        meeting = roots.select("conv_id", *totals, (F.floor(F.col("depth") / block) - 1).alias("block"))
        raised = blocks.join(meeting, ["conv_id", "block"]).groupBy(*NODE).agg(*sums)
        parts.append(stored(raised.withColumn("conv_id", F.lit(None).cast(own.schema["conv_id"].dataType)), "trie-totals"))
    return _union(parts).groupBy(*NODE).agg(*sums)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _join_ids(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of neighbouring rows of one node as one text."""
    for part in parts:
        if not part.num_rows:
            continue
        names = np.stack([part.column(c).to_numpy() for c in NODE])
        first = np.flatnonzero(np.append(True, (names[:, 1:] != names[:, :-1]).any(0)))
        ids = part.column("conv_id").cast(pa.string()).to_pylist()
        texts = [",".join(ids[a:b]) for a, b in zip(first, [*first[1:], len(ids)])]
        yield pa.RecordBatch.from_arrays([*part.take(pa.array(first)).columns, pa.array(texts, pa.string())], names=[*part.schema.names, "ids"])


def _digest_ids(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, joined by commas; a node's rows come one after another."""
    node, digest, done = None, None, []
    schema = pa.schema([(c, pa.int64()) for c in NODE] + [("ends_sha256", pa.string())])
    for part in parts:
        columns = [part.column(c).to_pylist() for c in [*NODE, "ids"]]
        for *row, ids in zip(*columns):
            if row != node:
                if node:
                    done.append([*node, digest.hexdigest()])
                node, digest = row, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done) if done else [[]] * 4, schema)], schema=schema)
        done = []
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([value], f.type) for value, f in zip([*node, digest.hexdigest()], schema)], schema=schema)


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in order.

    Ids of a crowded node are first joined by many tasks; one task then reads
    the joined texts as a stream.
    """
    order = [*NODE, "conv_id"]
    id_type = ends.schema["conv_id"].dataType.simpleString()
    names = ", ".join(f"{c} long" for c in NODE)
    ranged = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    joined = ranged.mapInArrow(_join_ids, f"{names}, conv_id {id_type}, ids string")
    return joined.repartition(*NODE).sortWithinPartitions(*order).mapInArrow(_digest_ids, f"{names}, ends_sha256 string")


def turn_trie(turns: DataFrame, conversations: DataFrame | None = None, size: Column | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text, ...).

    * conv_id: the smallest of its members, the conversations that begin so;
    * depth: its number of turns; parent_conv_id: conv_id of the beginning with one turn less, null at depth 0;
    * n_convs: its members; n_children: beginnings with one turn more;
    * n_leaves: beginnings at or below it that none continues;
    * saved_tokens: what storing shared beginnings once saves at or below it: members but one, times the
      ``size`` of the last turn (a column over role and text; by default the UTF-8 bytes of the text);
    * ends_sha256: digest of the members that end here, as decimal ids in order, joined by commas.

    Turns are taken in order of ``turn``, null first, then of role and text.  A
    null role or text is empty.  Repeated turns all count.  Turns without a
    conv_id belong to no conversation.  ``conversations`` may name further ones,
    which have no turns.  No conversation at all gives no rows; other columns are ignored.
    """
    size = F.octet_length("text").cast("long") if size is None else size
    path = stored(named_beginnings(turns, size), "turn-names")
    ids = path.select("conv_id").where("depth = 1")
    others = (conversations if conversations is not None else ids).select("conv_id").where("conv_id IS NOT NULL").distinct()
    silent = others.join(ids, "conv_id", "left_anti")

    grouped = path.groupBy(*NODE, "above_1", "above_2").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("size").alias("size")
    )
    top = ids.unionAll(silent).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = top.select(*[F.lit(0).cast("long").alias(c) for c in [*NODE, "above_1", "above_2"]], "*", F.lit(0).cast("long").alias("size"))
    nodes = stored(grouped.unionByName(root), "trie-nodes")

    up = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above_1").alias("name_1"), F.col("above_2").alias("name_2"))
    counted = stored(nodes.join(up.agg(F.count("*").alias("n_children")), NODE, "left").na.fill(0, ["n_children"]), "trie-children")
    own = counted.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("size")})
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    below = joined_upward(own.where("depth > 0"), path, deepest, ["n_leaves", "saved_tokens"])
    everything = own.agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    at_root = everything.select(*[F.lit(0).cast("long").alias(c) for c in NODE], "*").where("n_leaves IS NOT NULL")

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name_1").alias("above_1"), F.col("name_2").alias("above_2"), F.col("conv_id").alias("parent_conv_id"))
    ends = path.where("depth = length").select(*NODE, "conv_id").unionByName(silent.select(*[F.lit(0).cast("long").alias(c) for c in NODE], "conv_id"))
    return (
        counted.join(below.unionByName(at_root), NODE)
        .join(parents, ["depth", "above_1", "above_2"], "left")
        .join(end_digests(ends), NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
