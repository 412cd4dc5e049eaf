"""Format conversations as training windows with loss masks, in pure Spark SQL.

A turn is rendered as `### User: text</turn>` followed by a newline. Delimiters that occur in the
text are escaped with a backslash, which `unescape` reverses losslessly.

Prefix sums of token counts give each turn an offset in its conversation. Offsets are bucketed into
chunks at a fixed stride, and the turns that start in one chunk form a window. A long conversation
is therefore formatted by many tasks in parallel rather than sequentially.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    initcap,
    inline,
    least,
    lit,
    lower,
    regexp_replace,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from orderlake.llm.corpus import filled, word_count
from orderlake.operators.joins import union_by_name

TURN_START, TURN_END = "### ", "</turn>\n"
STANDARD_ROLES = ("system", "user", "assistant")

# Per-turn token overhead of the start marker, role and end marker.
MARKER_TOKENS = 3

# Prefix sums are computed within sections of 256 turn numbers, then across sections.
SECTION_BITS = 8

# Matches the escape position inside `</turn>` or `### `, even if it already has backslashes.
_ESCAPE_PATTERN = r"(?<=<){0}(?=\\*+/turn>)|(?<=##){0}(?=\\*+# )"


def escape(text: Column) -> Column:
    """Escape turn delimiters. Text without delimiter-like sequences is unchanged."""
    return regexp_replace(text, _ESCAPE_PATTERN.format(""), r"\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text."""
    return regexp_replace(text, _ESCAPE_PATTERN.format(r"\\"), "")


def format_chats(
    turns: DataFrame,
    max_tokens: int = 512,
    history_tokens: int = 128,
    count_tokens: Callable[[Column], Column] = word_count,
) -> DataFrame:
    """Split conversations (`conv_id`, `turn`, `role`, `text`) into windows of whole turns.

    A leading system turn is repeated at the start of every window. It is followed by the most
    recent turns that fit in `history_tokens`, then by the window's new turns. Each turn is new in
    exactly one window, and assistant text contributes to the loss only there. Turns are never
    truncated: a window exceeds `max_tokens` only if it has a single turn besides the system turn.

    Every row with a `conv_id` counts as a turn, including duplicates. A null role or text is
    treated as empty. Null turn numbers sort last, and ties are broken by role, then text.

    Returns `conv_id`, `first_turn` (zero-based position of the first new turn), `n_repeated`
    (number of context turns before it), `n_tokens`, `text`, `loss_spans` (zero-based `start` and
    `length`, in code points) and the conversation's `section`, or null if it spans several.
    """
    if max_tokens < 1 or history_tokens < 0:
        raise ValueError(
            "max_tokens must be positive, and history_tokens must not be negative"
        )
    valid_turns = turns.select(
        "conv_id", "turn", filled("role"), filled("text")
    ).dropna(subset="conv_id")
    turns_with_offsets = _with_prefix_sums(
        valid_turns.withColumn("tokens", count_tokens(col("text")) + MARKER_TOKENS)
    )
    return _render_windows(
        _build_windows(
            _group_turns_into_chunks(turns_with_offsets, max_tokens, history_tokens)
        )
    )


def aggregate_by_conversation(windows: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate windows by `conv_id`, without reshuffling single-section conversations."""
    single_section = windows.filter("section IS NOT NULL").groupBy("conv_id", "section")
    multi_section = windows.filter("section IS NULL").groupBy("conv_id")
    return union_by_name(
        [single_section.agg(*aggregates), multi_section.agg(*aggregates)]
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted window into an array of (`role`, `text`) structs."""

    def parse_turn(turn: Column) -> Column:
        parts = split(turn, ": ", 2)
        label = substr(parts[0], lit(len(TURN_START) + 1))
        custom_role = url_decode(substr(label, lit(2)))
        role = when(label.startswith("@"), custom_role).otherwise(lower(label))
        return struct(role.alias("role"), unescape(parts[1]).alias("text"))

    return transform(array_remove(split(text, TURN_END), ""), parse_turn)


def extract_targets(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span in a window."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(text, span["start"] + 1, span["length"])),
    )


def _format_turn_header(role: Column) -> Column:
    custom_label = concat(lit("@"), url_encode(role))
    label = when(role.isin(*STANDARD_ROLES), initcap(role)).otherwise(custom_label)
    return concat(lit(TURN_START), label, lit(": "))


def _with_prefix_sums(turns: DataFrame) -> DataFrame:
    """Add each turn's `position`, its token `offset` and the conversation's `system` turn."""
    turns = turns.withColumn("turn", coalesce(col("turn").cast("long"), lit(2**63 - 1)))
    turns = turns.withColumn("section", shiftright("turn", SECTION_BITS))
    system_text = when(col("role") == "system", col("text")).alias("text")
    section_totals = turns.groupBy("conv_id", "section").agg(
        count("*").alias("n_turns"),
        F.sum("tokens").alias("n_tokens"),
        F.min(struct("turn", "role", system_text, "tokens")).alias("opening"),
    )
    conv_window = Window.partitionBy("conv_id").orderBy("section")
    first_turn = F.first("opening").over(conv_window)
    sections = section_totals.select(
        "conv_id",
        "section",
        (F.sum("n_turns").over(conv_window) - col("n_turns")).alias("turns_before"),
        (F.sum("n_tokens").over(conv_window) - col("n_tokens")).alias("tokens_before"),
        when(first_turn["role"] == "system", first_turn).alias("system"),
        (count("*").over(Window.partitionBy("conv_id")) == 1).alias("is_only_section"),
    )
    section_window = Window.partitionBy("conv_id", "section").orderBy(
        "turn", "role", "text"
    )
    running_tokens = F.sum("tokens").over(
        section_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return turns.join(sections, ["conv_id", "section"]).withColumns(
        {
            "position": col("turns_before") + row_number().over(section_window) - 1,
            "offset": col("tokens_before") + running_tokens - col("tokens"),
        }
    )


def _group_turns_into_chunks(
    turns: DataFrame, max_tokens: int, history_tokens: int
) -> DataFrame:
    """Collect the `turns` of each chunk (`cell`), preceded by its candidate history turns.

    The first chunk needs no history and uses that budget for new turns, so a conversation within
    the token limit yields one window. The leading system turn is stored separately in `system`.
    Single-section conversations are already in one partition and are not reshuffled.
    """
    system_tokens = coalesce("system.tokens", lit(0))
    turns_with_budget = (
        turns.withColumn("offset", greatest(col("offset") - system_tokens, lit(0)))
        .withColumn("room", greatest(max_tokens - system_tokens, lit(1)))
        .withColumn("history", least(lit(history_tokens), expr("room div 2")))
        .withColumn("home", expr("greatest(offset - history, 0) div (room - history)"))
    )
    chunk_ids = explode(sequence("home", expr("offset div (room - history)")))
    is_new = (col("cell") == col("home")).alias("own")
    turn = struct("position", "offset", "tokens", is_new, "role", "text")
    is_dialogue_turn = col("system").isNull() | (col("position") > 0)
    exploded = turns_with_budget.withColumn("cell", chunk_ids)
    keys = ["conv_id", "cell", "system", "room", "history"]
    groups = [
        exploded.filter("is_only_section").groupBy(*keys, "section"),
        exploded.filter("NOT is_only_section").groupBy(*keys),
    ]
    sorted_turns = sort_array(collect_list(when(is_dialogue_turn, turn))).alias("turns")
    chunks = union_by_name(
        group.agg(sorted_turns, bool_or(is_new).alias("has_own")) for group in groups
    )
    return chunks.filter("has_own")


def _build_windows(chunks: DataFrame) -> DataFrame:
    """Select each window's `turns`. Turns at or after offset `begin` are new; the rest are history.

    Only a chunk's last turn can overflow it. If that exceeds the budget, it gets a separate window.
    """

    def make_span(begin: Column, end: Column) -> Column:
        return struct(begin.alias("begin"), end.alias("end"))

    first = get(F.filter("turns", lambda turn: turn["own"]), 0)
    last = try_element_at("turns", lit(-1))
    begin = coalesce(first["offset"], lit(0))
    end = coalesce(last["offset"] + last["tokens"], lit(0))
    spans = when(
        (end - begin > col("room")) & (last["offset"] > begin),
        array(make_span(begin, last["offset"]), make_span(last["offset"], end)),
    ).otherwise(array(make_span(begin, end)))
    remaining_tokens = col("room") - (col("end") - col("begin"))
    history_start = col("begin") - greatest(least("history", remaining_tokens), lit(0))
    window_turns = F.filter(
        "turns", lambda turn: turn["offset"].between(history_start, col("end") - 1)
    )
    return chunks.select("*", inline(spans)).withColumn("turns", window_turns)


def _render_windows(windows: DataFrame) -> DataFrame:
    def render_turn(turn: Column, is_new: Column) -> Column:
        return struct(
            _format_turn_header(turn["role"]).alias("header"),
            escape(turn["text"]).alias("body"),
            turn["tokens"].alias("tokens"),
            is_new.alias("own"),
            (is_new & (turn["role"] == "assistant")).alias("target"),
        )

    def accumulate_spans(acc: Column, part: Column) -> Column:
        start = acc["chars"] + F.length(part["header"])
        length = F.length(part["body"])
        appended_spans = array_append(
            acc["spans"], struct(start.alias("start"), length.alias("length"))
        )
        spans = when(part["target"], appended_spans).otherwise(acc["spans"])
        return struct(
            (start + length + len(TURN_END)).alias("chars"), spans.alias("spans")
        )

    begin, system = col("begin"), col("system")
    system_parts = array(when(system.isNotNull(), render_turn(system, begin == 0)))
    dialogue_parts = transform(
        "turns", lambda turn: render_turn(turn, turn["offset"] >= begin)
    )
    first_new_turn = get(F.filter("turns", lambda turn: turn["offset"] >= begin), 0)
    parts = windows.select(
        "conv_id",
        when(begin == 0, 0).otherwise(first_new_turn["position"]).alias("first_turn"),
        array_compact(concat(system_parts, dialogue_parts)).alias("parts"),
        "section",
    )
    turn_texts = transform(
        "parts", lambda part: concat(part["header"], part["body"], lit(TURN_END))
    )
    initial_acc = struct(lit(0), array()).cast(
        "struct<chars: int, spans: array<struct<start: int, length: int>>>"
    )
    return parts.select(
        "conv_id",
        "first_turn",
        size(array_remove("parts.own", True)).alias("n_repeated"),
        aggregate("parts.tokens", lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_tokens"
        ),
        array_join(turn_texts, "").alias("text"),
        aggregate("parts", initial_acc, accumulate_spans)["spans"].alias("loss_spans"),
        "section",
    )
