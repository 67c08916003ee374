"""Convert multi-party conversations into chat training examples, one per participant.

In each example, one participant takes the assistant role and their turns are the training targets. The other
participants are rendered as named users. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    length,
    lit,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tabscore.functions.names import column
from tabscore.operators.joins import prepare_lookup, join_groups
from tabscore.operators.ordering import with_running_totals


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``opening``, a header, a newline, the text, ``closing`` and another newline.

    The header is ``assistant``, ``system`` for the ``system`` speaker, or ``user name=`` followed by the speaker.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    system: str = "system"
    unknown: str = "unknown"


# Prefix sums of the ``starts`` array. Each step doubles the number of elements that a sum covers.
_PREFIX_SUMS_SQL = """aggregate(sequence(0, int(log2(size(starts)))), starts, (sums, step) ->
    transform(sums, (own, place) -> own + coalesce(get(sums, place - shiftleft(1, step)), 0)))"""

# DuckDB reference query that builds the examples from the ``conversations`` table.
ROTATED_DIALOGUES_SQL = """
WITH participants AS (SELECT DISTINCT conv_id, role AS perspective FROM conversations WHERE role <> 'system'),
turns AS (
    SELECT conv_id, perspective, turn, role, coalesce(text, '') AS said,
        CASE WHEN role = perspective THEN 'assistant' WHEN role = 'system' THEN 'system'
            ELSE 'user name=' || coalesce(role, 'unknown') END AS header
    FROM conversations LEFT JOIN participants USING (conv_id)
)
SELECT conv_id, perspective,
    string_agg('<|im_start|>' || header || chr(10) || said || '<|im_end|>' || chr(10), ''
        ORDER BY turn NULLS LAST, role NULLS FIRST, said) AS text,
    sum(if(role = perspective, length(said || '<|im_end|>'), 0))::BIGINT AS trained_chars
FROM turns GROUP BY ALL
"""


def rotate_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    order: str = "turn",
    speaker: str = "role",
    text: str = "text",
    template: ChatTemplate = ChatTemplate(),
    part_characters: int | None = None,
) -> DataFrame:
    """Build one example per ``conv_id``, ``perspective`` (the speaker in the assistant role) and ``part``.

    ``text`` is the rendered dialogue. ``mask`` is the loss mask, with one entry per turn: ``turn``, ``speaker``,
    the assigned ``role``, the ``start`` and ``end`` code point offsets of its text and closing marker, and a
    ``train`` flag. ``trained_chars`` is the total length of the flagged spans. Offsets are computed from lengths,
    so markers inside a turn cannot misalign the mask.

    By default, each conversation is emitted as part 0 regardless of length, so it must fit in one task. Set
    ``part_characters`` to split longer conversations at turn boundaries into parts with ascending numbers, each
    of which repeats the first system turn.

    Null turn numbers sort last, and ties are broken by speaker and text. Duplicate rows become duplicate turns.
    Null text is treated as empty. System and null speakers are not participants; null speakers are rendered as the
    user ``unknown``. A conversation without participants produces one example with a null perspective and no
    training targets. Null conversation IDs form one conversation. Empty input produces no rows. Other columns
    are ignored.
    """
    normalized = turns.select(
        column(conversation).alias("conv_id"),
        column(order).isNull().alias("unnumbered"),
        column(order).alias("turn"),
        column(speaker).cast("string").alias("speaker"),
        coalesce(column(text).cast("string"), lit("")).alias("said"),
    )
    sort_cols = ["unnumbered", "turn", "speaker", "said"]
    sorted_turns = sort_array(collect_list(struct(*sort_cols))).alias("turns")

    def build_unsplit_examples(df: DataFrame) -> DataFrame:
        speakers = F.filter(
            array_distinct("turns.speaker"), lambda name: name != template.system
        )
        dialogues = df.groupBy("conv_id").agg(sorted_turns)
        return dialogues.select(
            "*", expr("0L AS part"), explode_outer(speakers).alias("perspective")
        )

    if part_characters is None:
        return _render(build_unsplit_examples(normalized), template)

    markup_chars = len(f"{template.opening}user name=\n{template.closing}\n")
    sized = normalized.withColumn(
        "size",
        length(concat("said", coalesce("speaker", lit(template.unknown))))
        + markup_chars,
    )
    conv_sizes = sized.groupBy("conv_id").agg(F.sum("size").alias("size"))
    long_conv_ids = prepare_lookup(
        conv_sizes.where(col("size") > part_characters).select("conv_id")
    )
    long_convs, short_convs = (
        join_groups(sized, long_conv_ids, ["conv_id"], how)
        for how in ("left_semi", "left_anti")
    )
    part = expr(f"(cum_size - size) div {part_characters} AS part")
    parts = (
        with_running_totals(long_convs, sort_cols, ["conv_id"], ["size"])
        .groupBy("conv_id", part)
        .agg(sorted_turns)
    )
    is_system = col("speaker") == template.system
    prompts = (
        long_convs.where(is_system)
        .groupBy("conv_id")
        .agg(F.min(struct(*sort_cols)).alias("prompt"))
    )
    for lookup in (
        prompts,
        long_convs.where(~is_system)
        .selectExpr("conv_id", "speaker AS perspective")
        .distinct(),
    ):
        parts = join_groups(parts, prepare_lookup(lookup), ["conv_id"], "left")
    with_prompt = parts.withColumn(
        "turns", expr("if(prompt < turns[0], array_prepend(turns, prompt), turns)")
    )
    return _render(
        build_unsplit_examples(short_convs).unionByName(with_prompt.drop("prompt")),
        template,
    )


def _render(examples: DataFrame, template: ChatTemplate) -> DataFrame:
    def build_message(turn: Column) -> Column:
        role = when(turn.speaker == col("perspective"), "assistant").when(
            turn.speaker == template.system, "system"
        )
        # A line break in a name would end the header early.
        name = translate(coalesce(turn.speaker, lit(template.unknown)), "\r\n", "  ")
        header = concat(
            lit(template.opening),
            coalesce(role, concat(lit("user name="), name)),
            lit("\n"),
        )
        body = concat(turn.said, lit(template.closing))
        source_fields = turn.turn.alias("turn"), turn.speaker.alias("speaker")
        return struct(
            *source_fields,
            role.otherwise("user").alias("role"),
            header.alias("header"),
            body.alias("body"),
        )

    def build_mask_entry(message: Column, index: Column) -> Column:
        return (
            message.dropFields("header", "body")
            .withField("start", col("starts")[index] + length(message.header))
            .withField("end", col("starts")[index + 1] - 1)
            .withField("train", message.role == "assistant")
        )

    def add_trained_chars(total: Column, entry: Column) -> Column:
        return total + when(entry.train, entry.end - entry.start).otherwise(0)

    lines = transform(
        "messages", lambda message: concat(message.header, message.body, lit("\n"))
    )
    return (
        examples.withColumn("messages", transform("turns", build_message))
        .withColumn("starts", transform(lines, lambda line: length(line).cast("long")))
        .withColumn("starts", array_prepend(expr(_PREFIX_SUMS_SQL), 0))
        .withColumns(
            {
                "text": array_join(lines, ""),
                "mask": transform("messages", build_mask_entry),
            }
        )
        .withColumn(
            "trained_chars", aggregate("mask", lit(0).cast("long"), add_trained_chars)
        )
        .select("conv_id", "perspective", "part", "text", "mask", "trained_chars")
    )
