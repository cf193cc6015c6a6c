"""Convert reply trees into formatted conversations using only DataFrame functions.

Ancestors are found by pointer jumping: each self-join doubles the jump distance, so a tree of depth d takes log2(d)
joins of narrow rows. This gives every leaf its path length and score. The selected paths are then expanded with the
same jump tables, and only then joined to their texts. Other paths are never materialized, since their total length
can be quadratic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    inline,
    isnotnull,
    length,
    lit,
    nanvl,
    nullifzero,
    row_number,
    sort_array,
    struct,
    when,
)

from cdcmart.functions.columns import alias_columns, coalesce_zero
from cdcmart.llm.chat_template import TURN_END, escape, format_turn_header
from cdcmart.llm.frames import Materializer, steps
from cdcmart.operators.joins import aggregate_by_key
from cdcmart.operators.rows import union_all
from cdcmart.sinks.scratch import materialize

_MESSAGE_KEY = ["conv_id", "message_id"]
_BRANCH_KEY = ["conv_id", "leaf_id"]


def format_reply_trees(
    messages: DataFrame, branches: int = 1, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format the top `branches` root-to-leaf paths of each conversation, one row per path.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`; other columns are ignored.
    Paths are ranked by mean score and length, both descending, then by leaf id. The result has `conv_id`,
    `leaf_id`, `branch` (the 1-based rank), `score`, `n_turns`, `formatted` and `loss_mask`. The mask lists the
    0-based `start` and the `length`, in code points of `formatted`, of each text whose role is in `loss_roles`.

    A null role or text is treated as empty, and a null or NaN score as 0. A message whose parent is null or missing
    is a root. Rows with the same ids are deduplicated to the greatest by score, parent, role and text. Messages with
    a null id, and those that cannot reach a root because of a cycle, are dropped. Empty input gives an empty result.
    """
    with steps(messages.sparkSession) as materialize_step:
        deduplicated = materialize(_deduplicate_messages(messages), "messages")
        jump_tables = _build_jump_tables(deduplicated, materialize_step)
        turns = materialize(
            _expand_paths(_select_top_leaves(jump_tables, branches), jump_tables),
            "chosen-paths",
        )
    return _format_branches(
        turns.join(deduplicated.select(*_MESSAGE_KEY, "role", "text"), _MESSAGE_KEY),
        loss_roles,
    )


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into linear reply chains for `format_reply_trees`.

    Every row becomes a turn, including duplicates. Rows are ordered by turn, role and text, with nulls last.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(asc_nulls_last, ("turn", "role", "text"))
    )
    numbered = turns.select(
        "conv_id", row_number().over(turn_window).alias("message_id"), "role", "text"
    )
    return numbered.withColumns(
        {"parent_id": nullifzero(col("message_id") - 1), "score": lit(0.0)}
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    score = nanvl(coalesce_zero(col("score").cast("double")), lit(0.0))
    string_columns = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    content = struct(score.alias("score"), "parent_id", *string_columns)
    valid_messages = messages.filter("conv_id IS NOT NULL AND message_id IS NOT NULL")
    return (
        valid_messages.groupBy(_MESSAGE_KEY)
        .agg(F.max(content).alias("content"))
        .select(*_MESSAGE_KEY, "content.*")
    )


def _build_jump_tables(
    messages: DataFrame, materialize_step: Materializer
) -> list[DataFrame]:
    """Build the jump tables, where table k maps a message to its `ancestor` 2^k levels up, if any.

    `n_turns` and `total` are the path length and score sum up to, but excluding, that ancestor. A message that has
    reached its root is left out of later tables, so only deep trees take part in the later joins.
    """
    parents = messages.select(
        "conv_id", *alias_columns(parent_id="message_id", ancestor="message_id")
    )
    with_parents = messages.join(parents, ["conv_id", "parent_id"], "left")
    jump_tables = [
        materialize_step(
            with_parents.select(
                *_MESSAGE_KEY,
                "ancestor",
                *alias_columns(n_turns=lit(1).cast("long"), total="score"),
            ),
            "jumps",
        )
    ]
    prev_n_unresolved = None
    # If an iteration resolves no message to its root, all remaining messages are in or below a cycle.
    while (
        n_unresolved := jump_tables[-1].filter("ancestor IS NOT NULL").count()
    ) not in (0, prev_n_unresolved):
        jump_tables.append(materialize_step(_double_jumps(jump_tables), "jumps"))
        prev_n_unresolved = n_unresolved
    return jump_tables


def _double_jumps(jump_tables: list[DataFrame]) -> DataFrame:
    unresolved = jump_tables[-1].filter("ancestor IS NOT NULL")
    latest_jumps = unresolved.union(_filter_reached_root(jump_tables))
    ancestor_jumps = latest_jumps.select(
        "conv_id",
        *alias_columns(
            ancestor="message_id", above=struct("ancestor", "n_turns", "total")
        ),
    )
    sums = {name: col(name) + col(f"above.{name}") for name in ("n_turns", "total")}
    return unresolved.join(ancestor_jumps, ["conv_id", "ancestor"]).select(
        *_MESSAGE_KEY, "above.ancestor", *alias_columns(**sums)
    )


def _filter_reached_root(jump_tables: list[DataFrame]) -> DataFrame:
    """Return the messages that have reached their root, with the length and total score of their full path."""
    return union_all(jump_tables).filter("ancestor IS NULL")


def _select_top_leaves(jump_tables: list[DataFrame], branches: int) -> DataFrame:
    """Return the top `branches` leaves of each conversation.

    Spark applies the rank limit per task before the shuffle, so a huge tree's leaves do not all land in one partition.
    """
    parents = aggregate_by_key(
        jump_tables[0].select("conv_id", col("ancestor").alias("message_id")),
        _MESSAGE_KEY,
    )
    leaves = _filter_reached_root(jump_tables).join(parents, _MESSAGE_KEY, "left_anti")
    scored = leaves.select(
        *_MESSAGE_KEY,
        "n_turns",
        *alias_columns(leaf_id="message_id", score=col("total") / col("n_turns")),
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("score"), desc("n_turns"), "leaf_id"
    )
    return scored.withColumn("branch", row_number().over(rank_window)).filter(
        col("branch") <= branches
    )


def _expand_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into one row per message on its path, with its `turn`. Each join fills in the midpoints."""
    turns = leaves.withColumn("turn", col("n_turns"))
    for level, jump_table in reversed(list(enumerate(jump_tables[:-1]))):
        midpoint = struct(
            *alias_columns(message_id="ancestor", turn=col("turn") - 2**level)
        )
        expanded = array_compact(
            array(struct("message_id", "turn"), when(isnotnull("ancestor"), midpoint))
        )
        joined = turns.join(
            jump_table.select(*_MESSAGE_KEY, "ancestor").dropna(), _MESSAGE_KEY, "left"
        )
        turns = joined.select(
            *_BRANCH_KEY, "branch", "score", "n_turns", inline(expanded)
        )
    return turns


def _format_branches(turns: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    escaped_turns = turns.withColumns(
        {"header": format_turn_header("role"), "text": escape("text")}
    )
    turn_window = Window.partitionBy(_BRANCH_KEY).orderBy("turn")
    end_offset = F.sum(length("header") + length("text") + len(TURN_END)).over(
        turn_window
    )
    with_offsets = escaped_turns.withColumn(
        "start", end_offset - len(TURN_END) - length("text")
    )
    formatted_turn = struct(
        "turn", concat("header", "text", lit(TURN_END)).alias("written")
    )
    loss_span = when(
        col("role").isin(*loss_roles),
        struct("start", length("text").cast("long").alias("length")),
    )
    return with_offsets.groupBy(*_BRANCH_KEY, "branch", "score", "n_turns").agg(
        array_join(sort_array(collect_list(formatted_turn))["written"], "").alias(
            "formatted"
        ),
        sort_array(collect_list(loss_span)).alias("loss_mask"),
    )
