r"""Chat formatting by prefix-target expansion: one training example per assistant turn.

A turn is serialized as ``<|role|>user<|text|>Hello</s>``. Special tokens inside a role or text are escaped with a
backslash after the first character, as are sequences that already look escaped (``</s>`` becomes ``<\/s>``, which
becomes ``<\\/s>``). Escaping is reversible, leaves all other text unchanged, and prevents turn injection.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backhaul.llm.batches import sanitize_text
from backhaul.runtime import parallelism

ROLE_MARK = "<|role|>"
TEXT_MARK = "<|text|>"
END_MARK = "</s>"

# Matches after the opening bracket of the markers above, and of <s>, [INST] and [/INST], which many tokenizers reserve.
_CONTROL_TAIL = r"(?=\\*+(?:\||/?s>|/?INST\]))"
_EXAMPLES_PER_RUN = 16


def escape(text: Column) -> Column:
    """Escape all special tokens in the text."""
    return F.regexp_replace(text, rf"([<\[]){_CONTROL_TAIL}", r"$1\\")


def unescape(text: Column) -> Column:
    """Restore text escaped by ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_TAIL}", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into an array of turns, each with its unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, TEXT_MARK, 1), F.lit(len(ROLE_MARK) + 1)
        )
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, TEXT_MARK, -1)).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, END_MARK), ""), parse_turn)


def expand_replies(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per reply, with all earlier turns as context and a loss mask covering only the reply.

    Returns ``conv_id``, ``n_turns``, the formatted ``text``, the mask's code point offsets ``loss_start`` and
    ``loss_end`` (zero-based, end exclusive), and ``is_whole``, true if the example holds the entire conversation. With
    ``keep_unanswered``, a conversation that doesn't end in a reply also yields a full example with an empty mask.

    Turns are ordered by ``turn`` (nulls last), then role and text; duplicate rows are kept as separate turns. A null
    role or text is treated as empty, and an empty reply has an empty mask. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input yields empty output. Nothing is truncated: each
    conversation is aggregated into one row the size of its longest example, and long conversations are expanded
    across multiple tasks.
    """
    transcripts = _build_transcripts(turns, target_role, keep_unanswered)
    is_long = F.size("targets") > _EXAMPLES_PER_RUN
    chunks = transcripts.filter(~is_long).unionByName(
        _distribute_targets(transcripts.filter(is_long))
    )
    return chunks.select("conv_id", "transcript", F.inline("targets")).select(
        "conv_id",
        "n_turns",
        F.left("transcript", "end").alias("text"),
        "loss_start",
        "loss_end",
        "is_whole",
    )


def _build_transcripts(
    turns: DataFrame, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Format each conversation once and collect ``targets``, the end offset and loss mask of each example."""
    sanitized = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    formatted = F.concat(
        F.lit(ROLE_MARK),
        escape(F.col("role")),
        F.lit(TEXT_MARK),
        "body",
        F.lit(END_MARK),
    )
    turns_with_offsets = (
        sanitized.withColumn("n_turns", F.row_number().over(turn_window).cast("long"))
        .withColumn("is_whole", F.lead(F.lit(False), 1, True).over(turn_window))
        .withColumn("body", escape(F.col("text")))
        .withColumn("formatted", formatted)
        .withColumn(
            "end",
            F.sum(F.length("formatted")).over(
                turn_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    is_reply = F.col("role") == target_role
    loss_end = F.col("end") - len(END_MARK)
    loss_start = loss_end - F.when(is_reply, F.length("body")).otherwise(0)
    target = F.struct(
        "n_turns",
        "end",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_whole",
    )
    ends_example = is_reply | (F.col("is_whole") & F.lit(keep_unanswered))
    sorted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "formatted")))
    return turns_with_offsets.groupBy("conv_id").agg(
        F.array_join(sorted_turns["formatted"], "").alias("transcript"),
        F.sort_array(F.collect_list(F.when(ends_example, target))).alias("targets"),
    )


def _distribute_targets(transcripts: DataFrame) -> DataFrame:
    """Chunk and repartition the targets of long conversations to avoid skew: output size is quadratic in turn count."""
    chunk_starts = F.sequence(F.lit(1), F.size("targets"), F.lit(_EXAMPLES_PER_RUN))
    chunks = (
        transcripts.withColumn("first", F.explode(chunk_starts))
        .withColumn("targets", F.slice("targets", "first", _EXAMPLES_PER_RUN))
        .withColumn(
            "transcript", F.left("transcript", F.element_at("targets", -1)["end"])
        )
    )
    return chunks.repartition(
        parallelism(transcripts.sparkSession), "conv_id", "first"
    ).drop("first")
