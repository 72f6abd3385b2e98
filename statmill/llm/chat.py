"""Format conversations with a chat template and loss mask, and parse them back into turns.

A turn is ``<|turn|>role<|says|>text<|end|>`` followed by a newline. Control tokens in roles and
texts are escaped by inserting a backslash after their first character. This covers anything that
starts with ``<|``, as well as ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]`` from other templates.
Tokens that already look escaped get an extra backslash, so escaping is always reversible. All other
text is unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.llm.expressions import null_to_empty, prefix_scan, substrings

TURN = "<|turn|>"
SAYS = "<|says|>"
END = "<|end|>\n"
CONTROL_PREFIX_PATTERN = r"(<(?=\\*+(?:\||/?s>))|\[(?=\\*+/?INST]))"


def escape_control_tokens(text: Column) -> Column:
    """Escape all control tokens in the text."""
    return F.regexp_replace(text, CONTROL_PREFIX_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape_control_tokens``."""
    return F.regexp_replace(text, CONTROL_PREFIX_PATTERN + r"\\", "$1")


def format_branches(
    turns: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Return the formatted ``text`` and ``loss_mask`` for each ``conv_id`` and ``branch``.

    ``turns`` is the output of ``reply_trees.select_best_branches``. The mask lists the ``start``
    and ``end`` offsets, in code points, of messages from ``trained_roles``. A null role or text is
    treated as empty, ties on ``turn`` are broken by role and text, and empty input produces no
    rows. Each branch becomes one training example in a single value, which Spark limits to 2 GB.
    """
    turn_struct = F.struct(
        "turn",
        F.concat(
            F.lit(TURN), escape_control_tokens(null_to_empty("role")), F.lit(SAYS)
        ).alias("header"),
        escape_control_tokens(null_to_empty("text")).alias("body"),
        null_to_empty("role").isin(*trained_roles).alias("trained"),
    )
    branches = turns.groupBy("conv_id", "branch").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("parts")
    )

    def format_turn(turn: Column) -> Column:
        return F.concat(turn["header"], turn["body"], F.lit(END))

    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(END)
        span = F.struct((end - F.length(turn["body"])).alias("start"), end.alias("end"))
        return F.when(turn["trained"], span)

    turn_ends = prefix_scan(
        F.transform("parts", lambda turn: F.length(format_turn(turn))),
        lambda a, b: a + b,
    )
    return branches.select(
        "conv_id",
        "branch",
        F.concat_ws("", F.transform("parts", format_turn)).alias("text"),
        F.array_compact(F.zip_with("parts", turn_ends, get_loss_span)).alias(
            "loss_mask"
        ),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, SAYS, 1)
        body = F.substring_index(F.substring_index(turn, SAYS, -1), END, 1)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.filter(F.split(text, rf"\Q{TURN}\E"), lambda _, i: i > 0), parse_turn
    )


def masked_text(text: Column, loss_mask: Column) -> Column:
    """Unescape and concatenate the text spans listed in the loss mask."""
    return F.concat_ws("", F.transform(substrings(text, loss_mask), unescape))


def audit_formatted(formatted: DataFrame) -> DataFrame:
    """Compute counts and checksums for validating each formatted conversation against its source.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline.
    ``loss_sha256`` hashes the ``loss_chars`` code points covered by the loss mask.
    """
    parsed = formatted.select(
        "conv_id",
        "branch",
        parse_turns(F.col("text")).alias("turns"),
        masked_text(F.col("text"), F.col("loss_mask")).alias("loss"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "branch",
    )
