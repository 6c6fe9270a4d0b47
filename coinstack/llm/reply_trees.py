"""Reply trees as chat training conversations.

Messages answer one another and form trees.  Every leaf ends a branch, and the
path from the root down to it reads as one conversation.  Paths are enumerated by
self-joins whose reach doubles each time, so a thread of a thousand replies takes
about twenty joins.  Branches are ranked by score within their tree, and each
chosen one is formatted with a mask over what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstack.llm.tables import staged

# A turn is "<|role|>\n", the escaped text and "<|end|>\n".
OPEN, CLOSE, TURN_END = "<|", "|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Break up control strings with a backslash; backslashes themselves are doubled."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit(OPEN), F.lit("<\\|"))
    return F.replace(text, F.lit(CLOSE), F.lit("|\\>"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def branch_paths(messages: DataFrame) -> DataFrame:
    """All messages on the way from each leaf up to its root.

    ``messages`` holds ``tree_id``, ``message_id`` and ``parent_id``, with ids that
    are unique in their tree and grow with time.  A message whose parent is null,
    missing or not older starts a thread of its own.  Messages with a null
    ``tree_id`` form one tree.  Returns
    (tree_id, leaf_id, message_id, depth); depth counts from the leaf.
    """
    # Within a struct, null ids are equal to each other, so that joins keep them.
    nodes = messages.select(F.struct("tree_id").alias("tree_id"), "message_id", "parent_id")
    parents = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    links = nodes.where("parent_id < message_id").join(parents, ["tree_id", "parent_id"], "left_semi")
    jumps = [staged(links.select("tree_id", "message_id", F.col("parent_id").alias("up")), "reply-links")]
    while jumps[-1].limit(1).count():
        further = jumps[-1].select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("beyond"))
        jumps.append(staged(jumps[-1].join(further, ["tree_id", "up"]).select("tree_id", "message_id", F.col("beyond").alias("up")), "reply-links"))
    answered = jumps[0].select("tree_id", F.col("up").alias("message_id"))
    leaves = nodes.join(answered, ["tree_id", "message_id"], "left_anti")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("depth"))
    # Longest jumps first: every distance is then reached exactly once.
    for power in range(len(jumps) - 2, -1, -1):
        higher = paths.join(jumps[power], ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("depth") + (1 << power)).alias("depth")
        )
        paths = staged(paths.union(higher), "reply-paths")
    return paths.withColumn("tree_id", F.col("tree_id.tree_id"))


def format_branches(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """Format the ``best`` branches of every tree (all, if None) as conversations.

    ``messages`` also holds ``role``, ``text`` and ``score``; a branch scores the
    mean of its messages, ties go to the older leaf.  Null roles and texts are
    empty.  Returns ``tree_id``, ``leaf_id``, ``rank``, ``formatted`` and
    ``learned``: ``start`` and ``length`` of each text of the assistant, and the
    start of its ``turn``, in code points.  Branches are ranked before texts are
    fetched, and the work grows in proportion to a branch's length.  An empty
    table gives no conversations.
    """
    # Within a struct, null ids are equal to each other, so that joins keep them.
    tree = F.struct("tree_id").alias("tree_id")
    paths = branch_paths(messages).withColumn("tree_id", tree)
    scores = messages.select(tree, "message_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
    ranked = (
        paths.join(scores, ["tree_id", "message_id"])
        .groupBy("tree_id", "leaf_id")
        .agg(F.avg("score").alias("score"))
        .select("tree_id", "leaf_id", F.row_number().over(order).alias("rank"))
    )
    if best is not None:
        ranked = ranked.where(F.col("rank") <= best)
    role = F.coalesce("role", F.lit(""))
    said = messages.select(
        tree,
        "message_id",
        F.concat(F.lit(OPEN), escaped(role), F.lit(CLOSE + "\n")).alias("head"),
        escaped(F.coalesce("text", F.lit(""))).alias("body"),
        (role == LEARNED_ROLE).alias("by_assistant"),
    )
    branch = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("depth"))
    before = branch.rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(TURN_END)
    turns = (
        paths.join(ranked, ["tree_id", "leaf_id"])
        .join(said, ["tree_id", "message_id"])
        .withColumn("turn", F.coalesce(F.sum(size).over(before), F.lit(0).cast("long")))
    )
    span = F.struct((F.col("turn") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length"), "turn")
    piece = F.struct("turn", F.concat("head", "body", F.lit(TURN_END)).alias("piece"))
    formatted = turns.groupBy("tree_id", "leaf_id", "rank").agg(
        F.array_join(F.array_sort(F.collect_list(piece))["piece"], "").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("by_assistant"), span))).alias("learned"),
    )
    return formatted.withColumn("tree_id", F.col("tree_id.tree_id"))


def _blocks(formatted: Column) -> Column:
    """A formatted conversation cut at the ends of its turns."""
    blocks = F.split(formatted, r"<\|end\|>\n")
    return F.slice(blocks, 1, F.size(blocks) - 1)


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation holds."""
    head_end = CLOSE + "\n"
    return F.transform(
        _blocks(formatted),
        lambda b: F.struct(
            unescaped(F.substring(F.substring_index(b, head_end, 1), F.lit(len(OPEN) + 1), F.length(b))).alias("role"),
            unescaped(F.substring(b, F.instr(b, head_end) + len(head_end), F.length(b))).alias("text"),
        ),
    )


def learned_text(formatted: Column, learned: Column) -> Column:
    """What the mask covers, unescaped and joined.

    Each span is read from its own turn, as finding a place in the whole text would
    take longer the further back it lies.
    """
    turns = F.filter(_blocks(formatted), lambda b: F.startswith(b, F.lit(OPEN + LEARNED_ROLE + CLOSE)))
    covered = F.zip_with(
        learned, turns, lambda s, b: F.substring(b, (s["start"] - s["turn"] + 1).cast("int"), s["length"].cast("int"))
    )
    return F.array_join(F.transform(covered, unescaped), "")


def threads(conversations: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) as reply trees: each turn answers the one before.

    Null turns come first; turns of equal number follow by role and text.  Turns
    without a conversation id form one conversation, whose id is null.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    return conversations.select("conv_id", "turn", "role", "text").select(
        F.col("conv_id").cast("long").alias("tree_id"),
        place.alias("message_id"),
        (place - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format each conversation of a turn table, and digest what can be read back from it."""
    chosen = format_branches(staged(threads(conversations), "threads"))
    read = chosen.withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "said", learned_text(F.col("formatted"), F.col("learned"))
    )
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(every, 256).alias("turns_sha256"),
        F.length("said").cast("long").alias("loss_chars"),
        F.sha2("said", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
