"""The trie of conversations: one node for every beginning that conversations share.

A conversation is a path from the root, one node per turn.  Totals over everything below
a node come from a centroid decomposition of the tree.  A centroid splits its part of the
tree so that no piece holds more than about half the weight.  The total of the part below
the centroid is added to every node on the path from the centroid to the top of the part;
then the pieces are split in turn.  Each pair of a node and one below it is counted
once, when a centroid first parts them, and a tree takes a logarithmic number of rounds
however deep it is.  Pieces of at most `SMALL` nodes are finished within one task.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.staging import Staging
from vitalflow.llm.uneven import join_uneven

# A beginning is named by its turns' digests, as digits of a number modulo a prime.
PRIME, BASE = (1 << 127) - 1, 0x5BD1E995_9E3779B9_7F4A7C15_C2B2AE35
ROOT = bytes(16)
SMALL = 1000
BLOCK_IDS = 20_000


def _named(state: int) -> bytes:
    return state.to_bytes(16, "big")


def _chain(batches):
    """Depth and name of each beginning, counted from the first turn that this task has of a conversation."""
    part, last, depth, state = TaskContext.get().partitionId(), None, 0, 0
    for batch in batches:
        depths, nodes, parents = [], [], []
        for conv, digest in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if conv != last:
                last, depth, state = conv, 0, 0
            parents.append(_named(state))
            depth, state = depth + 1, (state * BASE + int.from_bytes(digest, "big")) % PRIME
            depths.append(depth)
            nodes.append(_named(state))
        yield pa.RecordBatch.from_arrays(
            [pa.array([part] * len(batch), pa.int32()), batch.column(0), pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()),
             pa.array(parents, pa.binary()), batch.column(2)], ["task", "conv_id", "depth", "node", "parent", "n_bytes"])


def _after(depth: int, state: int, name: bytes, turns: int) -> bytes:
    return _named((state * pow(BASE, turns, PRIME) + int.from_bytes(name, "big")) % PRIME)


def beginnings(turns: DataFrame, staging: Staging) -> DataFrame:
    """(conv_id, depth, node, parent, n_bytes): the beginning that ends with each turn, its parent, and the turn's bytes.

    Turns are sorted over all tasks, so a conversation may span several of them; what
    came before is then added afterwards, from one row per task.
    """
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    order = ["conv_id", "turn", "role", "text"]
    chained = staging.write(turns.repartitionByRange(*order).sortWithinPartitions(*order)
                            .select("conv_id", digest.alias("digest"), F.octet_length("text").cast("long").alias("n_bytes"))
                            .mapInArrow(_chain, "task int, conv_id long, depth long, node binary, parent binary, n_bytes long"))
    ends = chained.groupBy("task").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "depth", "node")).alias("last"))
    before, carried = None, {}
    for row in sorted(ends.collect()):
        conv, depth, node = row.last
        if before and row.first == before[0]:
            carried[row.task] = before
            if conv == before[0]:
                depth, node = depth + before[1], _after(*before[1:], node, depth)
        before = conv, depth, int.from_bytes(node, "big")
    if not carried:
        return chained.drop("task")

    def carry_on(batches):
        for batch in batches:
            table = batch.to_pydict()
            for i, (task, conv) in enumerate(zip(table["task"], table["conv_id"])):
                first, *state = carried.get(task, (None,))
                if state and conv == first:
                    turns = table["depth"][i]
                    table["depth"][i] = turns + state[0]
                    table["node"][i] = _after(*state, table["node"][i], turns)
                    table["parent"][i] = _after(*state, table["parent"][i], turns - 1)
            yield pa.RecordBatch.from_pydict(table, batch.schema)

    return staging.write(chained.mapInArrow(carry_on, chained.schema)).drop("task")


def _add_up(nodes: list[dict]) -> None:
    """Adds to each node's totals all that lies below it in this piece, by splitting at centroids."""
    at = {n["node"]: i for i, n in enumerate(nodes)}
    up = [at.get(n["parent"], -1) for n in nodes]
    down: list[list[int]] = [[] for _ in nodes]
    for i, parent in enumerate(up):
        if parent >= 0:
            down[parent].append(i)
    piece, pieces, todo = [0] * len(nodes), 1, [list(range(len(nodes)))]
    while todo:
        members = todo.pop()
        centre = max(members, key=lambda i: (nodes[i]["weight"].bit_length(), nodes[i]["depth"]))
        own = piece[centre]
        leaves, saved, weight = nodes[centre]["leaves"], nodes[centre]["saved"], nodes[centre]["weight"]
        for child in down[centre]:
            if piece[child] != own:
                continue
            below = [child]
            for i in below:
                piece[i] = pieces
                leaves, saved = leaves + nodes[i]["leaves"], saved + nodes[i]["saved"]
                below += [j for j in down[i] if piece[j] == own]
            todo.append(below)
            pieces += 1
        i = centre
        while i >= 0 and piece[i] == own:
            nodes[i]["all_leaves"] += leaves
            nodes[i]["all_saved"] += saved
            nodes[i]["weight"] -= weight
            i = up[i]
        piece[centre] = -1
        rest = [i for i in members if piece[i] == own]
        if rest:
            todo.append(rest)


def _finish(batches):
    for batch in batches:
        for nodes in batch.column(0):
            nodes = nodes.as_py()
            _add_up(nodes)
            yield pa.RecordBatch.from_pydict({k: [n[k] for n in nodes] for k in ("node", "all_leaves", "all_saved")})


def totals_below(nodes: DataFrame, steps: DataFrame, staging: Staging) -> DataFrame:
    """(node, all_leaves, all_saved): sums of `leaves` and `saved` over each node and all nodes below it.

    nodes: node, parent, conv_id (one that passes the node), depth, weight (grows towards the
    root by more than what is below), leaves, saved.  steps: conv_id, depth, node, parent.
    """
    columns = ["node", "parent", "conv_id", "depth", "weight", "leaves", "saved", "all_leaves", "all_saved"]
    active = nodes.withColumns({"all_leaves": F.lit(0).cast("long"), "all_saved": F.lit(0).cast("long"), "piece": F.lit(ROOT)})
    step = steps.select(F.col("conv_id").alias("s_conv"), F.col("depth").alias("s_depth"), F.col("node").alias("s_node"), F.col("parent").alias("s_parent"))
    small, done = [], []
    while True:
        # The deepest node whose weight has as many binary digits as that of the whole piece.
        centres = staging.write(active.groupBy("piece").agg(
            F.count("*").alias("n"), F.max(F.struct(F.length(F.bin("weight")).alias("digits"), "depth", "node", "conv_id", "weight")).alias("c")))
        active = join_uneven(active, centres.withColumn("large", F.col("n") > SMALL), "piece", "n")
        small.append(active.where("not large").select("piece", *columns))
        if centres.where(F.col("n") > SMALL).isEmpty():
            break
        active = active.where("large").select("piece", "c", *columns)
        deeper = (active.where("depth > c.depth").join(step, (F.col("conv_id") == F.col("s_conv")) & (F.col("c.depth") + 1 == F.col("s_depth")))
                  .select("piece", "c", *columns, F.when(F.col("s_parent") == F.col("c.node"), F.col("s_node")).alias("next"), F.lit(False).alias("on_path")))
        higher = (active.where("depth <= c.depth").join(step, (F.col("c.conv_id") == F.col("s_conv")) & (F.col("node") == F.col("s_node")), "left")
                  .select("piece", "c", *columns, F.lit(None).cast("binary").alias("next"), F.expr("s_node is not null or depth = 0").alias("on_path")))
        split = staging.write(deeper.union(higher))
        below = F.col("next").isNotNull() | (F.col("node") == F.col("c.node"))
        sums = staging.write(split.groupBy("piece").agg(
            F.count_if("on_path").alias("n"), F.sum(F.when(below, F.col("leaves"))).alias("more_leaves"), F.sum(F.when(below, F.col("saved"))).alias("more_saved")))
        path = join_uneven(split.where("on_path"), sums, "piece", "n").withColumns({
            "all_leaves": F.expr("all_leaves + more_leaves"), "all_saved": F.expr("all_saved + more_saved"), "weight": F.expr("weight - c.weight")})
        path = staging.write(path.select("piece", "c", *columns))
        done.append(path.where("node = c.node").select("node", "all_leaves", "all_saved"))
        rest = split.where("not on_path").select(F.coalesce("next", "piece").alias("piece"), *columns)
        active = staging.write(rest.union(path.where("node != c.node").select("piece", *columns)))
    pieces = small[0]
    for more in small[1:]:
        pieces = pieces.union(more)
    found = (pieces.groupBy("piece").agg(F.collect_list(F.struct(*columns)).alias("nodes")).select("nodes")
             .mapInArrow(_finish, "node binary, all_leaves long, all_saved long"))
    for more in done:
        found = found.union(more)
    return staging.write(found)


def _pack(batches):
    """Runs of ids of one node as text, a bounded number in each row."""
    for batch in batches:
        nodes, firsts, texts = [], [], []
        pairs = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        for node, run in groupby(pairs, lambda p: p[0]):
            ids = [i for _, i in run]
            for at in range(0, len(ids), BLOCK_IDS):
                nodes.append(node)
                firsts.append(ids[at])
                texts.append(",".join(map(str, ids[at:at + BLOCK_IDS])))
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(firsts, pa.int64()), pa.array(texts, pa.string())], ["node", "first", "ids"])


def _digest(batches):
    """SHA-256 of each node's ids, read piece by piece."""
    last, digest = None, None

    def row():
        return pa.RecordBatch.from_pydict({"node": [last], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if node != last:
                if last is not None:
                    yield row()
                last, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if last is not None:
        yield row()


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    turns: conv_id, turn, role, text.  conversations: conv_id of every conversation, also of those
    without turns, repeated or not.  Turns are taken in order of `turn` (null first), equal
    ones in order of role and text; null roles and texts count as empty.  Rows without a
    conv_id belong to no conversation.  No conversation gives no row.

    Returns conv_id (the smallest that begins like this), depth (turns), parent_conv_id,
    n_convs (conversations that begin like this), n_children, n_leaves (nodes below without
    children, itself included), saved_tokens (bytes of last turns that storing each node
    once saves, over the node and all below) and ends_sha256 (digest of the ids of the
    conversations that end here, ascending, joined by commas).
    """
    staging = Staging(turns.sparkSession, "trie")
    filled = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    steps = beginnings(filled, staging)
    lengths = staging.write(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).union(steps.select("conv_id"))
                            .groupBy("conv_id").agg((F.count("*")).alias("n")).select("conv_id", "n")
                            .join(steps.groupBy("conv_id").agg(F.max("depth").alias("length")), "conv_id", "left").fillna(0, ["length"]))
    roots = lengths.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"),
                           F.lit(0).cast("long").alias("n_bytes"), "length")
    members = staging.write(join_uneven(steps, lengths, "conv_id", "n").select(*roots.columns).union(roots))

    nodes = members.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("n_bytes").alias("n_bytes"),
        F.count("*").alias("n_convs"), F.sum(F.expr("length - depth + 1")).alias("weight"))
    nodes = staging.write(nodes)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = staging.write(nodes.join(children, "node", "left").fillna(0, ["n_children"]))
    parents = join_uneven(nodes.select("node", "parent"), nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children"),
                          "parent", "n_children").select("node", "parent_conv_id")

    values = nodes.select("node", "parent", "conv_id", "depth", "weight", F.expr("cast(n_children = 0 as long)").alias("leaves"),
                          F.expr("(n_convs - 1) * n_bytes").alias("saved"))
    sums = totals_below(values, steps, staging)
    blocks = (members.where("depth = length").select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInArrow(_pack, "node binary, first long, ids string"))
    ends = blocks.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digest, "node binary, ends_sha256 string")
    return (nodes.join(parents, "node", "left").join(sums, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("all_leaves").alias("n_leaves"), F.col("all_saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
