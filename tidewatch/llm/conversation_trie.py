"""The trie of conversation prefixes, with what sharing them would save.

Conversations that begin with the same turns share the nodes of those turns.
Sums over subtrees come from an Euler tour: every node has an arc where the tour
enters it and one where it leaves.  The tour is a linked list, ranked by pointer
jumping; a subtree's sum is then the difference of two prefix sums.

A node belongs to its smallest conversation, so the nodes that one conversation
owns form a path, and the tour runs down a path without a break.  The list
therefore has two elements a path, which stand for many arcs each.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import running_totals, with_position
from .storage import stored
from .text import joined_hashes

ROOT = b""
#: Jumps between two tables written while ranking; each jump doubles the distance covered.
JUMPS = 3
#: Conversation ids joined into one piece of text before they are hashed.
PIECE = 4096


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, words) of each turn; equal beginnings have equal nodes.

    Texts are hashed before the shuffle.  The turns of a conversation then pass
    through one task in order, and only the last hash is remembered.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    given = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"),
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("said"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    ordered = given.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "said")

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, depth, node = None, 0, ROOT
        for batch in batches:
            depths, nodes, parents = [], [], []
            for conv, said in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if conv != current:
                    current, depth, node = conv, 0, ROOT
                parents.append(node)
                node, depth = hashlib.blake2b(node + said, digest_size=16).digest(), depth + 1
                depths.append(depth)
                nodes.append(node)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()),
                 pa.array(parents, pa.binary()), batch.column(2)], names=["conv_id", "depth", "node", "parent", "words"])

    return stored(ordered.select("conv_id", "said", "words").mapInArrow(
        chained, "conv_id long, depth long, node binary, parent binary, words long"), "prefixes")


def _ends_hashes(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): a hash of the ids of the conversations that end at a node, ascending, joined by commas.

    The ids are first joined in pieces, wherever they lie after a sort by
    range, so a node where very many conversations end costs its last task few rows.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, firsts, texts = [], [], []
            for node, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if not nodes or nodes[-1] != node or len(texts[-1]) == PIECE:
                    nodes.append(node)
                    firsts.append(conv)
                    texts.append([])
                texts[-1].append(str(conv))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(firsts, pa.int64()),
                                              pa.array([",".join(t) for t in texts])], names=["node", "first", "ids"])

    joined = (ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInArrow(pieces, "node binary, first long, ids string"))
    return joined_hashes(joined, "node", "first", "ids", ",", "ends_sha256")


def nodes_of(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row a node: conv_id (its smallest conversation), depth, parent_conv_id, n_convs, n_children, words, ends_sha256."""
    steps = prefixes(turns)
    everyone = (conversations.select(F.col("conv_id").cast("long")).union(turns.select(F.col("conv_id").cast("long")))
                .where("conv_id is not null").distinct())
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"), F.min("words").alias("words"))
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("parent"),
        "n_convs", F.lit(0).cast("long").alias("words"))
    nodes = stored(nodes.union(root), "trie-nodes")
    last = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = last.union(everyone.join(last, "conv_id", "left_anti").select("conv_id", F.lit(ROOT).alias("node")))
    children = nodes.where("parent is not null").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    # a node may be the parent of very many; adaptive execution splits such a join by rows
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = stored(nodes.join(above, "parent", "left"), "trie-parents")
    return stored(
        named.drop("parent").join(children.withColumnRenamed("parent", "node"), "node", "left")
        .join(_ends_hashes(ends), "node", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                "words", F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")),
        "trie")


def _paths(nodes: DataFrame) -> DataFrame:
    """One row a path: its number, conversation, first and last depth, and its links to other paths.

    The branches of a path are visited from the deepest up.  ``up_from`` is the
    depth where a path's branch leaves its parent path, ``until`` the one where
    the tour stops going up that parent because the next branch leaves there.
    """
    paths = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("first"), F.max("depth").alias("last"),
        F.min_by(F.col("parent_conv_id"), F.col("depth")).alias("above"))
    order = [F.col("above").asc_nulls_first(), F.col("first").desc(), F.col("conv_id")]
    numbered = stored(with_position(paths, order, "path"), "trie-paths")
    sibling = numbered.select((F.col("path") - 1).alias("path"), F.col("above").alias("_above"), F.col("path").alias("sibling"),
                              (F.col("first") - 1).alias("_until"))
    linked = numbered.join(sibling, "path", "left")
    same = F.col("_above") == F.col("above")
    linked = linked.withColumn("sibling", F.when(same, F.col("sibling"))).withColumn("until", F.when(same, F.col("_until")))
    branch = numbered.where("above is not null").groupBy(F.col("above").alias("conv_id")).agg(
        F.min("path").alias("branch"), F.max(F.col("first") - 1).alias("branch_at"))
    linked = stored(linked.drop("_above", "_until").join(branch, "conv_id", "left"), "trie-links")
    # only the last branch of a path goes back to the path itself, so each path is looked up once here
    parent = linked.select(F.col("conv_id").alias("above"), F.col("path").alias("back"), (F.col("first") - 1).alias("_top"))
    final = linked.where("sibling is null and above is not null").join(parent, "above").withColumn(
        "until", F.col("_top")).drop("_top")
    rest = linked.where("sibling is not null or above is null").withColumn("back", F.lit(None).cast("long"))
    return stored(rest.unionByName(final), "trie-tour")


def _tour(paths: DataFrame) -> DataFrame:
    """The tour as a list: (id, next, conv_id, down_from, down_to, up, up_from, until, size).

    Element 2p enters path p and comes back up to its first branch; element
    2p + 1 goes on up the parent path once p's subtree is done.
    """
    top = F.coalesce("branch_at", F.col("first") - 1)
    enter = paths.select(
        (F.col("path") * 2).alias("id"),
        F.coalesce(F.col("branch") * 2, F.when(F.col("above").isNotNull(), F.col("path") * 2 + 1)).alias("next"),
        F.col("first").alias("down_from"), F.col("last").alias("down_to"), F.col("conv_id").alias("conv"),
        F.col("conv_id").alias("up"), F.col("last").alias("up_from"), top.alias("until"))
    leave = paths.where("above is not null").select(
        (F.col("path") * 2 + 1).alias("id"),
        F.coalesce(F.col("sibling") * 2, F.when(F.col("back") > 1, F.col("back") * 2 + 1)).alias("next"),
        F.lit(None).cast("long").alias("down_from"), F.lit(None).cast("long").alias("down_to"), F.lit(None).cast("long").alias("conv"),
        F.col("above").alias("up"), (F.col("first") - 1).alias("up_from"), "until")
    size = F.coalesce(F.col("down_to") - F.col("down_from") + 1, F.lit(0)) + F.col("up_from") - F.col("until")
    return stored(enter.unionByName(leave).withColumn("size", size), "tour")


def ranked(elements: DataFrame) -> DataFrame:
    """(id, remaining): the sum of ``size`` from each element of the linked list (id, next, size) to its end."""
    state = elements.select("id", "next", F.col("size").alias("remaining"))
    rounds = math.ceil(math.log2(max(2, elements.count())))
    for start in range(0, rounds, JUMPS):
        for _ in range(min(JUMPS, rounds - start)):
            ahead = state.select(F.col("id").alias("next"), F.col("next").alias("_next"), F.col("remaining").alias("_remaining"))
            state = state.join(ahead, "next", "left").select(
                "id", F.col("_next").alias("next"), (F.col("remaining") + F.coalesce("_remaining", F.lit(0))).alias("remaining"))
        state = stored(state, "ranks")
    return state.select("id", "remaining")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, down to the empty one.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name
    further conv_ids that have no turns.  Returns conv_id (the smallest
    conversation that begins so), depth (its number of turns), parent_conv_id,
    n_convs, n_children, n_leaves (nodes without children at or below it),
    saved_tokens (words that are stored once instead of once a conversation, at
    or below it) and ends_sha256 (of the ids of the conversations that end here).

    Turns are taken by number, null first, then role, then a hash of the text.
    A null role or text is an empty one; rows without conv_id are left out;
    repeated rows are turns of their own.  Without conversations there is no
    row.  Other columns are ignored.
    """
    if conversations is None:
        conversations = turns.select("conv_id")
    nodes = nodes_of(turns, conversations)
    tour = _tour(_paths(nodes))
    arcs = tour.join(ranked(tour), "id")
    down = arcs.where("conv is not null").select(
        F.col("conv").alias("conv_id"), F.posexplode(F.sequence("down_from", "down_to")).alias("_i", "depth"), "remaining",
        F.lit(True).alias("enters"))
    up = arcs.where("up_from > until").select(
        F.col("up").alias("conv_id"), F.posexplode(F.sequence("up_from", F.col("until") + 1, F.lit(-1).cast("long"))).alias("_i", "depth"),
        (F.col("remaining") - F.coalesce(F.col("down_to") - F.col("down_from") + 1, F.lit(0))).alias("remaining"),
        F.lit(False).alias("enters"))
    # what an arc counts for: a node's own share where the tour enters it, nothing where it leaves
    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("words")
    own = nodes.select("conv_id", "depth", leaf.alias("leaf"), saved.alias("saved"))
    steps = down.unionByName(up).withColumn("left", F.col("remaining") - F.col("_i")).join(own, ["conv_id", "depth"]).select(
        "conv_id", "depth", "enters", "left", *[F.when(F.col("enters"), F.col(c)).otherwise(0).alias(c) for c in ("leaf", "saved")])
    summed = running_totals(steps, [F.col("left").desc()], ["leaf", "saved"])
    total = [F.sum(F.when(F.col("enters"), F.col(c) - F.col(f"cum_{c}")).otherwise(F.col(f"cum_{c}"))).alias(name)
             for c, name in (("leaf", "n_leaves"), ("saved", "saved_tokens"))]
    return nodes.join(summed.groupBy("conv_id", "depth").agg(*total), ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
