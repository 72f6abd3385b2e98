"""Flatten reply trees into linear conversations.

Messages have ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Trees are
traversed by pointer jumping: each self-join doubles the distance covered towards the root, so a
tree of depth d takes log d passes. The passes carry only ids and totals. Branches are ranked first,
then only the selected ones are expanded, and their text is attached last.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmill.llm.joins import join_lookup, null_safe_join
from statmill.storage.scratch import materialize, materialize_with_metric

MESSAGE_KEY = ["conv_id", "message_id"]
TURN_KEY = ["conv_id", "turn"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply chains.

    Null turns sort last, ties are broken by role and text, and duplicate rows are preserved.

    Message ids are consecutive from a conversation's first turn. They are derived from per-turn row
    counts without reading the text, and rows whose turn already equals their id skip the shuffle.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"))
    first_turn = F.coalesce(F.min("turn").over(turn_window), F.lit(0))
    first_id = first_turn + (F.sum("count").over(turn_window) - F.col("count"))
    turns = turns.select(*TURN_KEY, "role", "text")
    turns_to_renumber = (
        turns.groupBy(*TURN_KEY)
        .count()
        .withColumn("first_id", first_id)
        .filter("count > 1 OR first_id IS DISTINCT FROM turn")
    )
    joined = join_lookup(turns, turns_to_renumber.drop("count"), TURN_KEY, "left")
    tie_window = Window.partitionBy(*TURN_KEY).orderBy(
        *map(F.asc_nulls_last, ["role", "text"])
    )
    offset = F.row_number().over(tie_window) - 1
    unchanged = joined.filter("first_id IS NULL").withColumn(
        "message_id", F.col("turn")
    )
    renumbered = joined.filter("first_id IS NOT NULL").withColumn(
        "message_id", F.col("first_id") + offset
    )
    return unchanged.union(renumbered).selectExpr(
        *MESSAGE_KEY, "message_id - 1 AS parent_id", "role", "text", "0D AS score"
    )


def select_best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Select the turns of each conversation's top ``per_tree`` root-to-leaf paths.

    Returns ``conv_id``, ``branch`` (1-based rank), ``turn`` (0-based), ``role`` and ``text``.
    Paths are ranked by highest mean score, then greatest length, then lowest leaf id.

    A null score counts as 0, and a null ``conv_id`` is treated as a regular key. A message with a
    null or missing parent is a root. Messages without an id, or whose ancestry contains a cycle,
    are excluded. Duplicate ids are merged by taking the maximum of each of parent, score, role and
    text. Empty input produces empty output.
    """
    messages = messages.select(*MESSAGE_KEY, "parent_id", "role", "text", "score")
    messages = messages.dropna(subset="message_id")
    edges = messages.groupBy(*MESSAGE_KEY).agg(
        F.max("parent_id").alias("above"),
        F.lit(1).cast("bigint").alias("length"),
        F.coalesce(F.max("score").cast("double"), F.lit(0.0)).alias("total"),
    )
    jump_tables = _build_jump_tables(edges)
    parents = (
        jump_tables[0].select("conv_id", F.col("above").alias("message_id")).distinct()
    )
    leaves = null_safe_join(
        _union_rooted_paths(jump_tables), parents, MESSAGE_KEY, "left_anti"
    )

    order = [F.desc(F.col("total") / F.col("length")), F.desc("length"), "message_id"]
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    path = leaves.select(
        *MESSAGE_KEY, rank.alias("branch"), (F.col("length") - 1).alias("turn")
    )
    path = path.filter(F.col("branch") <= per_tree)
    for level, jump_table in reversed(list(enumerate(jump_tables[:-1]))):
        path = _with_ancestors(path, jump_table, 2**level)

    positions = materialize(
        path.select(*MESSAGE_KEY, F.struct("branch", "turn").alias("place"))
    )
    unselected_keys = null_safe_join(
        jump_tables[0].select(*MESSAGE_KEY), positions, MESSAGE_KEY, "left_anti"
    )
    selected_messages = join_lookup(messages, unselected_keys, MESSAGE_KEY, "left_anti")
    # Only the selected paths remain, however wide the tree, and formatting needs them co-located.
    # A single shuffle therefore covers deduplication, position assignment and formatting.
    return (
        positions.unionByName(selected_messages, allowMissingColumns=True)
        .repartition("conv_id")
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.collect_list("place").alias("places"),
            F.max("role").alias("role"),
            F.max("text").alias("text"),
        )
        .select("conv_id", F.inline("places"), "role", "text")
    )


def _build_jump_tables(edges: DataFrame) -> list[DataFrame]:
    """Build jump tables, where table k summarizes paths of up to 2**k messages towards the root.

    Each table covers messages that have not reached a root in an earlier one. Rows hold the path's
    ``length``, its ``total`` score and the next ancestor, ``above``, which is null at a root.
    """
    counts = F.struct(F.count("*"), F.count("above"))
    first_table, (_, n_unrooted) = materialize_with_metric(edges, counts)
    jump_tables = [first_table]
    while n_unrooted:
        unrooted = jump_tables[-1].filter("above IS NOT NULL")
        ancestors = unrooted.union(_union_rooted_paths(jump_tables)).toDF(
            "conv_id", "above", "next", "more", "extra"
        )
        doubled = null_safe_join(
            unrooted, ancestors, ["conv_id", "above"], "left"
        ).selectExpr(
            *MESSAGE_KEY,
            "next AS above",
            "length + coalesce(more, 0) AS length",
            "total + coalesce(extra, 0) AS total",
        )
        next_table, (prev_n_unrooted, n_unrooted) = materialize_with_metric(
            doubled, counts
        )
        jump_tables.append(next_table)
        # In a tree, some message reaches its root on every pass. If none does, only cycles remain.
        if n_unrooted == prev_n_unrooted:
            break
    return jump_tables


def _union_rooted_paths(jump_tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, jump_tables).filter("above IS NULL")


def _with_ancestors(path: DataFrame, jump_table: DataFrame, distance: int) -> DataFrame:
    """Extend the path with each message's ancestor ``distance`` turns earlier, if it has one."""
    turn = F.col("turn")
    current = F.struct("message_id", "turn")
    ancestor = F.struct(
        F.col("above").alias("message_id"), (turn - distance).alias("turn")
    )
    nodes = F.when(turn >= distance, F.array(current, ancestor)).otherwise(
        F.array(current)
    )
    jump_table = jump_table.filter("above IS NOT NULL").select(*MESSAGE_KEY, "above")
    return null_safe_join(path, jump_table, MESSAGE_KEY, "left").select(
        "conv_id", "branch", F.inline(nodes)
    )
