"""All chat turns are synthetic test data, including those that attempt to inject special tokens."""

import random

from pyspark.sql.functions import col

from cdcmart.llm.chat import to_reply_chains, format_reply_trees
from cdcmart.llm.chat_template import escape, extract_loss_text, parse_turns, unescape
from tests.llm.support import table, with_conflicting_columns

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def generate_edge_case_text(rng: random.Random) -> str:
    parts = [
        "<",
        "|",
        "\\",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "😀",
        "$1",
        "a ",
    ]
    return "".join(rng.choices(parts, k=rng.randrange(8)))


def parse_formatted_chats(formatted_df):
    return formatted_df.withColumns(
        {
            "turns": parse_turns("formatted"),
            "loss": extract_loss_text("formatted", "loss_mask"),
        }
    )


def test_top_branches_match_brute_force_and_round_trip(spark):
    rng, messages, expected = random.Random(0), [], []
    for conv_id, size in enumerate([1, 2, 3, 4, 5, 12, 30]):
        parents = [
            None,
            *(rng.randrange(max(0, node - 3), node) for node in range(1, size)),
        ]
        turns = [
            (
                rng.choice(["user", "assistant", "odd\nrole<|"]),
                generate_edge_case_text(rng),
            )
            for _ in parents
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        messages += [
            (conv_id, node, parent, *turns[node], scores[node])
            for node, parent in enumerate(parents)
        ]
        paths = {None: []}
        for node, parent in enumerate(parents):
            paths[node] = [*paths[parent], node]
        leaf_paths = [path for leaf, path in paths.items() if leaf not in parents]
        leaf_paths.sort(
            key=lambda path: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        for branch, path in enumerate(leaf_paths[:2], 1):
            branch_turns = [turns[node] for node in path]
            assistant_text = "".join(
                text for role, text in branch_turns if role == "assistant"
            )
            expected.append((conv_id, branch, path[-1], branch_turns, assistant_text))

    formatted_df = format_reply_trees(
        with_conflicting_columns(table(spark, MESSAGES_SCHEMA, messages)), branches=2
    )
    assert (
        sorted(
            parse_formatted_chats(formatted_df)
            .select("conv_id", "branch", "leaf_id", "turns", "loss")
            .collect()
        )
        == expected
    )


def test_handles_null_duplicate_orphaned_and_cyclic_messages(spark):
    messages = [
        *[(1, 1, None, None, None, None)] * 2,
        (1, 2, 1, "assistant", "worse", float("nan")),
        (1, 2, 1, "assistant", "better", 1.0),
        (2, 5, 99, "user", "x" * 200_000, 0.0),
        *[
            (3, 1, 2, "user", "cycle", 0.0),
            (3, 2, 1, "user", "cycle", 0.0),
            (3, 3, 2, "user", "below it", 0.0),
        ],
        *[
            (4, None, None, "user", "no id", 0.0),
            (None, 1, None, "user", "no conversation", 0.0),
        ],
    ]
    rows = sorted(format_reply_trees(table(spark, MESSAGES_SCHEMA, messages)).collect())
    assert [(row.conv_id, row.score, row.formatted, row.loss_mask) for row in rows] == [
        (
            1,
            0.5,
            "<|im_start|>\n<|im_end|>\n<|im_start|>assistant\nbetter<|im_end|>\n",
            [(46, 6)],
        ),
        (2, 0.0, f"<|im_start|>user\n{'x' * 200_000}<|im_end|>\n", []),
    ]


def test_flat_turns_form_single_chain_preserving_ties_and_duplicates(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 7, "user", "b"),
        (1, 7, "user", "a"),
        *[(1, 0, "assistant", "twice")] * 2,
    ]
    chains_df = to_reply_chains(
        table(spark, "conv_id long, turn long, role string, text string", turns)
    )
    (row,) = parse_formatted_chats(format_reply_trees(chains_df)).collect()
    assert ([turn.text for turn in row.turns], row.loss) == (
        ["twice", "twice", "a", "b", "last"],
        "twicetwice",
    )


def test_extracts_full_loss_text_from_long_conversation(spark):
    formatted = "".join(f"é😀{i}\r\n" for i in range(400_000))
    mask = [(start, start % 37) for start in range(0, len(formatted), 41)] + [
        (1000, 5000),
        (len(formatted), 0),
    ]
    chats_df = table(
        spark,
        "formatted string, loss_mask array<struct<start:long,length:long>>",
        [(formatted, mask)],
    )
    expected = "".join(formatted[start : start + length] for start, length in mask)
    assert chats_df.select(
        extract_loss_text("formatted", "loss_mask") == expected
    ).first()[0]


def test_escape_neutralizes_special_tokens_and_round_trips(spark):
    rng = random.Random(1)
    texts_df = table(
        spark, "text string", [(generate_edge_case_text(rng),) for _ in range(2000)]
    )
    is_invalid = escape("text").contains("<|") | (
        unescape(escape("text")) != col("text")
    )
    assert texts_df.filter(is_invalid).collect() == []


def test_empty_input_returns_no_conversations(spark):
    assert format_reply_trees(table(spark, MESSAGES_SCHEMA, [])).collect() == []
