"""The trie of shared conversation beginnings, aggregated by ROLLUP over positional turn columns.

A node is a distinct sequence of first turns, named by its depth and the smallest conversation that starts with
it. Turns become fixed-width ids, a conversation's next ``width`` turns become as many columns, and one ROLLUP over
these columns aggregates all its prefixes together; grouping_id tells how many turns each row stands for. Longer
conversations go on in a further block of columns, keyed by the node where the block before it ended. Equal
conversations are merged first, and one that has no company left needs no further block: what remains of it is a chain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.common import stage

WIDTH = 8  # turns a block of columns holds
DIGEST, SIZE = 16, 4  # bytes of a turn id: a digest of role and text, then the text's size
ID = DIGEST + SIZE
TURNS_A_TASK = 1 << 16  # span of turn numbers that are put in order together
IDS_A_PIECE = 4096  # span of conversation ids that are joined before they are hashed


def number_turns(turns: DataFrame) -> DataFrame:
    """conv_id, position (from 1, gapless) and turn_id of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; equal ones by role, then by the beginning of the text. A null role or
    text counts as empty. Rows without a conv_id belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    turn_id = F.concat(F.substring(F.unhex(F.sha2(content, 256)), 1, DIGEST),
                       F.unhex(F.lpad(F.hex(F.octet_length(text).cast("long")), 2 * SIZE, "0")))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.substring(text, 1, 64).alias("start"),
        turn_id.alias("turn_id"), F.coalesce(F.floor(F.col("turn") / TURNS_A_TASK), F.lit(-1 << 62)).alias("span"))
    rows = stage(rows, "turn-ids")
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("conv_id", "span").agg(F.count("*").alias("n")).select(
        "conv_id", "span", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("conv_id", "span").orderBy("turn", "role", "start", "turn_id")
    return rows.join(spans, ["conv_id", "span"]).select(
        "conv_id", (F.col("before") + F.row_number().over(within)).alias("position"), "turn_id")


def _text_bytes(turn_id: Column) -> Column:
    return F.conv(F.hex(F.substring(turn_id, DIGEST + 1, SIZE)), 16, 10).cast("long")


def _hash_members(sequences: DataFrame) -> DataFrame:
    """conv_id (the smallest) and ends_sha256 of the conversations that share a sequence.

    Ids are joined in pieces first. The pieces of one sequence then pass through one task in order, as SHA-256
    demands, without being held there.
    """
    key = ["length", "a", "b"]
    pieces = sequences.groupBy(*key, F.floor(F.col("conv_id") / IDS_A_PIECE).alias("piece")).agg(
        F.array_sort(F.collect_list("conv_id")).alias("ids"))
    pieces = pieces.select(*key, "piece", F.col("ids")[0].alias("conv_id"),
                           F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, first, running = None, None, None
        for batch in batches:
            found = []
            for *own, conv_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if own == current:
                    running.update(b"," + text.encode())
                    continue
                if current:
                    found.append((first, running.hexdigest()))
                current, first, running = own, conv_id, hashlib.sha256(text.encode())
            yield _columns(found)
        if current:
            yield _columns([(first, running.hexdigest())])

    def _columns(rows: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                           pa.array([r[1] for r in rows], pa.string())], ["end_id", "ends_sha256"])

    return pieces.repartition(*key).sortWithinPartitions(*key, "piece").select(*key, "conv_id", "text").mapInArrow(
        digest, "end_id long, ends_sha256 string")


def _rollup(rows: DataFrame, width: int, measures: str) -> DataFrame:
    """``measures`` of every prefix of the turn columns t1, t2, ... below each stem, with its depth and path."""
    names = [f"t{i}" for i in range(1, width + 1)]
    columns = ", ".join(names)
    found = rows.sparkSession.sql(
        f"SELECT stem, {columns}, {width} - bit_count(grouping_id()) AS d, {measures} "
        f"FROM {{rows}} GROUP BY stem, ROLLUP({columns})", rows=rows)
    path = F.concat(*(F.coalesce(F.col(name), F.lit(b"")) for name in names))
    return found.withColumn("path", path).drop(*names).where(F.octet_length("path") == F.col("d") * ID)


def _turn_columns(path: str, width: int) -> list[Column]:
    """A path's turn ids as columns, null after its end."""
    return [F.when(F.octet_length(path) >= i * ID, F.substring(path, (i - 1) * ID + 1, ID)).alias(f"t{i}")
            for i in range(1, width + 1)]


def _block(turns: DataFrame, open_ones: DataFrame, block: int, width: int) -> DataFrame:
    """The ``block``th ``width`` turns of each open sequence, as columns."""
    own = turns.where(F.col("position").between(block * width + 1, (block + 1) * width))
    slot = F.col("position") - block * width
    return open_ones.join(own, "conv_id", "left").groupBy("stem", "conv_id", "length", "copies").agg(
        *(F.max(F.when(slot == i, F.col("turn_id"))).alias(f"t{i}") for i in range(1, width + 1)))


def _chains(turns: DataFrame, lone: DataFrame) -> DataFrame:
    """Nodes of sequences without company: one for each turn after ``start``."""
    rest = Window.partitionBy("conv_id").orderBy(F.desc("position")).rowsBetween(Window.unboundedPreceding, 0)
    rows = turns.join(lone, "conv_id").where("position > start")
    last = F.col("position") == F.col("length")
    return rows.select(
        "conv_id", F.col("position").alias("depth"), F.col("conv_id").alias("parent_conv_id"), F.col("copies").alias("n_convs"),
        F.when(last, 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("copies") - 1) * F.sum(_text_bytes(F.col("turn_id"))).over(rest)).alias("saved_bytes"),
        F.when(last, F.col("conv_id")).alias("end_id"), "start")


def _with_totals(nodes: DataFrame, below: DataFrame | None, block: int, width: int) -> DataFrame:
    """Nodes of a block with children, leaves and saved bytes of their subtrees, and their parents."""
    depth = block * width + F.col("d")
    own = (F.col("n_convs") - 1) * F.when(F.col("d") > 0, _text_bytes(F.substring("path", (F.col("d") - 1) * ID + 1, F.lit(ID)))) \
        .otherwise(0)
    leaf = F.when(F.col("longest") == depth, 1).otherwise(0)
    if below is None:
        rows = nodes.withColumns({"deeper": F.lit(0).cast("long"), "leaves": leaf, "saved": own})
    else:  # what hangs on the last column comes from the next block
        found = below.select(F.col("conv_id").alias("_node"), "deeper", "leaves_below", "saved_below")
        rows = nodes.join(found, (nodes.conv_id == F.col("_node")) & (F.col("d") == width), "left").withColumns({
            "deeper": F.coalesce("deeper", F.lit(0)), "leaves": leaf + F.coalesce("leaves_below", F.lit(0)),
            "saved": own + F.coalesce("saved_below", F.lit(0))})
    rows = rows.select("stem", *_turn_columns("path", width), F.col("d").alias("at"), "conv_id", "n_convs", "shortest",
                       "deeper", "leaves", "saved")
    # A node has the smallest conversation, the most members and the shortest one of all nodes below it.
    by_depth = ", ".join(f"count_if(at = {i})" for i in range(1, width + 1))
    totals = _rollup(rows, width, f"min(conv_id) AS conv_id, max(n_convs) AS n_convs, min(shortest) AS shortest, "
                                  f"array({by_depth}, sum(deeper)) AS by_depth, sum(leaves) AS n_leaves, sum(saved) AS saved_bytes")
    totals = stage(totals.withColumn("n_children", F.col("by_depth")[F.col("d")]).drop("by_depth"), "trie-totals")
    parents = totals.select(F.col("stem").alias("_stem"), F.col("path").alias("_path"), F.col("conv_id").alias("parent_conv_id"))
    above = F.substring("path", F.lit(1), (F.col("d") - 1) * ID)
    return totals.join(parents, (totals.stem == F.col("_stem")) & (F.col("d") > 0) & (above == F.col("_path")), "left") \
        .select("stem", "d", "conv_id", (block * width + F.col("d")).cast("long").alias("depth"), "parent_conv_id", "n_convs",
                "n_children", "n_leaves", "saved_bytes",
                F.when(F.col("shortest.length") == depth, F.col("shortest.conv_id")).alias("end_id"))


def prefix_nodes(turns: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, position, turn_id).

    The input is as ``number_turns`` returns it; a conversation without turns has a row without a position, and
    belongs to the root only. Returns conv_id (the smallest that starts so), depth, parent_conv_id (null for the root),
    n_convs, n_children, n_leaves (childless nodes in the subtree), saved_bytes (text that storing the subtree once
    saves) and ends_sha256 (of the ids that end here, joined by commas). No conversations, no nodes.
    """
    turns = stage(turns.select("conv_id", "position", "turn_id"), "trie-turns")
    sequences = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("position"), F.lit(0)).alias("length"),
        F.bit_xor(F.xxhash64("position", "turn_id")).alias("a"), F.bit_xor(F.xxhash64("turn_id", "position")).alias("b"))
    sequences = stage(sequences, "trie-sequences")
    distinct = sequences.groupBy("length", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")) \
        .select("conv_id", "length", "copies")
    open_ones = stage(distinct.withColumn("stem", F.lit(-1).cast("long")), "trie-open")
    turns = stage(turns.where("position > 0").join(open_ones.select("conv_id"), "conv_id", "left_semi"), "trie-distinct-turns")

    blocks, chains = [], []
    while True:
        block = len(blocks)
        rows = stage(_block(turns, open_ones, block, width), "trie-block")
        nodes = stage(_rollup(rows, width, "min(conv_id) AS conv_id, sum(copies) AS n_convs, count(*) AS n_sequences, "
                                           "max(length) AS longest, min(struct(length, conv_id)) AS shortest"), "trie-nodes")
        if block:  # the stem has members that end there, too
            nodes = nodes.withColumn("conv_id", F.when(F.col("d") == 0, F.col("stem")).otherwise(F.col("conv_id")))
        blocks.append(nodes)
        ends = nodes.where(F.col("d") == width).select("stem", "path", F.col("conv_id").alias("node"), "n_sequences")
        path = F.concat(*(F.col(f"t{i}") for i in range(1, width + 1)))
        longer = stage(rows.where(F.col("length") > (block + 1) * width).withColumn("path", path).join(ends, ["stem", "path"])
                       .select("conv_id", "length", "copies", F.col("node").alias("stem"), "n_sequences"), "trie-longer")
        lone = longer.where("n_sequences = 1").select("conv_id", "length", "copies", F.lit((block + 1) * width).alias("start"))
        chains.append(stage(_chains(turns, lone), "trie-chains"))
        open_ones = longer.where("n_sequences > 1").drop("n_sequences")
        if open_ones.isEmpty():
            break

    found, below = [], None
    for block in reversed(range(len(blocks))):
        below_chains = chains[block].where("depth = start + 1").select(
            "conv_id", F.lit(1).cast("long").alias("deeper"), F.col("n_leaves").alias("leaves_below"), F.col("saved_bytes").alias("saved_below"))
        nodes = stage(_with_totals(blocks[block], below_chains if below is None else below.unionByName(below_chains), block, width),
                      "trie-block-nodes")
        below = nodes.where("d = 0").select(F.col("stem").alias("conv_id"), F.col("n_children").alias("deeper"),
                                            F.col("n_leaves").alias("leaves_below"), F.col("saved_bytes").alias("saved_below"))
        found += [nodes.where("d > 0" if block else "d >= 0").drop("stem", "d"), chains[block].drop("start")]
    nodes = reduce(DataFrame.unionByName, found)
    return nodes.join(_hash_members(sequences), "end_id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
