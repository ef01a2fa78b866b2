"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Conversations are grouped by blocks of several turns first: a prefix of whole
blocks has a fingerprint, made of its blocks' digests and places, and equal
fingerprints form a group. Turn by turn, prefixes are told apart only inside
blocks in which the conversations of one group diverge; everywhere else a block
stands for all its turns. A node of the trie is a distinct sequence of first
turns, named by its depth and the smallest conversation that begins with it.

Each fact about a subtree is a sum over the conversations below its top, so
groups of any size are combined before they are shuffled, and no step walks the
trie level by level. The turns of one conversation are put in order in one task,
as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.session import cut_lineage

BLOCK_TURNS = 4
HOT_KEYS = 1000


def _running_digest(by: Window, *parts: str) -> Column:
    """128-bit fingerprint of all rows up to this one: each row's place and content, hashed and combined."""
    return F.concat_ws(":", *[F.bit_xor(F.xxhash64(F.lit(seed), *parts)).over(by).cast("string") for seed in (1, 2)])


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Left join on ``key`` of rows and groups, which holds each key once with its ``n_convs``.

    Fewer than a thousand keys hold over a thousandth of all copies each; they
    are broadcast, and their rows stay where they are.
    """
    found = F.struct(*[c for c in groups.columns if c != "key"])
    limit = (groups.agg(F.sum("n_convs")).first()[0] or 0) / HOT_KEYS
    hot = groups.where(F.col("n_convs") > limit).select("key", found.alias("_hot"))
    rest = groups.where(F.col("n_convs") <= limit).select(F.col("key").alias("_at"), found.alias("_rest"))
    spread = rows.join(F.broadcast(hot), "key", "left").withColumn(
        "_at", F.when(F.col("_hot").isNull(), F.col("key")).otherwise(F.concat_ws(":", F.lit("hot"), "conv_id", "depth")))
    return spread.join(rest, "_at", "left").select(*rows.columns, F.coalesce("_hot", "_rest").alias("group"))


def turn_blocks(turns: DataFrame) -> DataFrame:
    """conv_id, depth, parent, key and turns of every block of up to four turns.

    depth counts the turns up to the block's end, key is the fingerprint of
    those turns and parent that of the turns before the block.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    ordered = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    # The role's length keeps role and text apart.
    digests = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id", (F.row_number().over(ordered) - 1).alias("at"), F.octet_length("text").cast("long").alias("size"),
        F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("digest"))
    blocks = digests.groupBy("conv_id", F.expr(f"at div {BLOCK_TURNS}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "digest", "size"))).alias("turns")).withColumn("content", F.col("turns.digest"))
    so_far = Window.partitionBy("conv_id").orderBy("block")
    keyed = blocks.withColumn("key", _running_digest(so_far, "block", "content"))
    return keyed.select("conv_id", (F.element_at("turns", -1).at + 1).alias("depth"),
                        F.coalesce(F.lag("key").over(so_far), F.lit("")).alias("parent"), "key", "turns")


def _segments(blocks: DataFrame) -> DataFrame:
    """conv_id, depth, key and sizes: runs of turns that no conversation leaves or joins within.

    A block is split into its turns where the group before it goes on in
    different ways, and stays whole elsewhere.
    """
    ways = (blocks.groupBy("parent", "key").agg(F.count("*").alias("n"))
            .groupBy("parent").agg(F.count("*").alias("ways"), F.sum("n").alias("n_convs"))
            .where("ways > 1").select(F.col("parent").alias("key"), "n_convs"))
    marked = _with_groups(blocks.select("conv_id", "depth", F.col("parent").alias("key"), F.col("key").alias("whole"), "turns"),
                          cut_lineage(ways))
    whole = marked.where("group is null").select("conv_id", "depth", F.col("whole").alias("key"), F.col("turns.size").alias("sizes"))
    prefix = F.transform("turns", lambda t, i: F.struct(
        (t.at + 1).alias("depth"), F.array(t.size).alias("sizes"),
        F.sha2(F.array_join(F.slice(F.col("turns.digest"), 1, i + 1), ","), 256).alias("way")))
    single = marked.where("group is not null").select("conv_id", F.col("key").alias("parent"), F.explode(prefix).alias("t")).select(
        "conv_id", "t.depth", F.concat_ws("/", "parent", "t.way").alias("key"), "t.sizes")
    return whole.unionByName(single)


def trie_members(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation's way through the trie, in segments of one or more nodes.

    conv_id, depth (of the segment's last node), sizes (bytes of each node's
    last text), key, top (smallest conversation of these nodes), parent_top
    (that of the node above), n_convs, last (whether the conversation ends
    here), leaf (whether nothing follows in any conversation).
    """
    everyone = turns.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    root = everyone.distinct().select("conv_id", F.lit(0).alias("depth"), F.lit("root").alias("key"),
                                      F.array(F.lit(0).cast("long")).alias("sizes"))
    by_conversation = Window.partitionBy("conv_id")
    rows = cut_lineage(root.unionByName(_segments(cut_lineage(turn_blocks(turns))))
                       .withColumn("deepest", F.max("depth").over(by_conversation)))
    groups = cut_lineage(rows.groupBy("key").agg(F.min("conv_id").alias("top"), F.count("*").alias("n_convs"),
                                                 F.max("deepest").alias("below")).where("n_convs > 1"))
    placed = _with_groups(rows, groups).select(
        "conv_id", "depth", "key", "sizes", F.coalesce("group.top", "conv_id").alias("top"),
        F.coalesce("group.n_convs", F.lit(1)).alias("n_convs"), (F.col("depth") == F.col("deepest")).alias("last"),
        (F.coalesce("group.below", "deepest") == F.col("depth")).alias("leaf"))
    return placed.withColumn("parent_top", F.lag("top").over(by_conversation.orderBy("depth")))


def trie_nodes(members: DataFrame) -> DataFrame:
    """One row per node of the trie, from :func:`trie_members`.

    conv_id, the smallest conversation that begins with the node's turns, and
    depth name a node; parent_conv_id names its parent, one turn above.
    n_convs counts the conversations that begin with it, n_children its
    children, and n_leaves the nodes without children from it on. saved_bytes
    is the text, from the node on, that needs no second reading once a prefix
    is read for one of its conversations.
    """
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, -1)
    own = F.col("top") == F.col("conv_id")
    shared = F.when(own, 0).otherwise(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))
    facts = members.select(
        "*", F.coalesce(F.sum(shared).over(below), F.lit(0)).alias("_saved"),
        F.coalesce(F.lag(own.cast("int")).over(Window.partitionBy("conv_id").orderBy(F.desc("depth"))), F.lit(0)).alias("_child"),
        F.max((own & F.col("last") & F.col("leaf")).cast("int")).over(Window.partitionBy("conv_id")).alias("_leaf"))
    # All rows of a key agree in these columns but the sums, so any one of them serves.
    segments = facts.groupBy("key").agg(
        *[F.min(c).alias(c) for c in ("top", "parent_top", "depth", "n_convs", "sizes")],
        F.sum("_saved").alias("saved"), F.sum("_child").alias("n_children"), F.sum("_leaf").alias("n_leaves"))
    # Inside a segment, each node but the last has one child, and all have the same conversations.
    at = segments.select("*", F.posexplode("sizes").alias("i", "size")).withColumn("after", F.size("sizes") - 1 - F.col("i"))
    rest = F.aggregate(F.slice("sizes", F.col("i") + 1, F.col("after") + 1), F.lit(0).cast("long"), lambda a, x: a + x)
    return at.select(
        F.col("top").alias("conv_id"), (F.col("depth") - F.col("after")).cast("long").alias("depth"),
        F.when(F.col("i") == 0, F.col("parent_top")).otherwise(F.col("top")).alias("parent_conv_id"), "n_convs",
        F.when(F.col("after") == 0, F.col("n_children")).otherwise(1).cast("long").alias("n_children"), "n_leaves",
        (F.col("saved") + (F.col("n_convs") - 1) * rest).alias("saved_bytes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node (top, depth) at which each conversation ends.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn (null
    first), then role and text; a null role or text counts as empty, and
    repeated rows are turns of their own. ``conversations`` may list further
    conv_ids, which have no turns and end at the root. Without any conversation
    both results are empty. Other columns are not read.
    """
    members = cut_lineage(trie_members(turns, conversations))
    return trie_nodes(members), members.where("last").select("conv_id", "top", "depth")
