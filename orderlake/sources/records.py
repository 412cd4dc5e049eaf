"""Read CSV records as raw text in parallel, even when quoted fields span lines.

Spark's multi-line mode reads each file in a single task, because a reader that starts mid-file
cannot know whether it is inside a quoted field. This module evaluates every block for both initial
quote states, then resolves the actual state from a one-row summary per block.

Two flags describe the state transition of a line or block: whether it ends inside a quote when it
starts outside one (`opens`), and whether it does when it starts inside one (`stays_open`).
Files are identified by base name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    trim,
    when,
)

from orderlake.functions.csv_text import (
    field_at,
    keeps_quote_open,
    opens_quote,
    split_fields,
)
from orderlake.functions.measures import null_to_zero, total
from orderlake.operators.joins import require_condition
from orderlake.sources.landing import SOURCE_FILE, source_file
from orderlake.sources.schemas import Source
from orderlake.storage.files import base_name, escape_glob
from orderlake.storage.scratch import materialize

# Sort key for a file's records: the `block` offset and an increasing `position` within the block.
RECORD_POSITION = "_place"

# A longer record indicates an unclosed quote. Fail with a clear error rather than an OOM.
MAX_RECORD_BYTES = 64 * 2**20

_BLOCK_KEYS = [SOURCE_FILE, "block"]
_LINE_WINDOW = (_BLOCK_KEYS, "position")
_BLOCK_WINDOW = ([SOURCE_FILE], "block")

# A block starts either outside or inside a quoted field.
_INITIAL_QUOTE_STATES = ("from_outside", "from_inside")


def read_records(
    spark: SparkSession,
    files: Sequence[str],
    multi_line: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Return `_source_file`, `_place` and `record` for each record after a file's header.

    Only empty and space-only lines are skipped. With `multi_line`, quoted fields may contain line
    breaks, which are normalized to line feeds. An initial scan finds the files that Spark's reader
    would mishandle: those with multi-line fields, or with lines of control characters, which it
    drops. Only lines from those files are shuffled.
    """
    fallback_files = set()
    if files:
        is_control_line = col("line").rlike(r"\A *+[\x00-\x1F][\x00-\x20]*+\z")
        unsupported_lines = _scan(spark, files, multi_line).filter(
            col("opens") | is_control_line
        )
        fallback_files = {
            name
            for (name,) in unsupported_lines.select(SOURCE_FILE).distinct().collect()
        }
    records = _read_single_line_records(
        spark, [file for file in files if base_name(file) not in fallback_files]
    )
    if not fallback_files:
        return records
    lines = _scan(
        spark, [file for file in files if base_name(file) in fallback_files], multi_line
    )
    return records.unionByName(_assemble_multiline_records(lines, max_record_bytes))


def read_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read files like `read_records`, but treat each line as a record regardless of quoting."""
    return read_records(spark, files, multi_line=False)


def read_text_fields(
    spark: SparkSession, files: Sequence[str], source: Source
) -> DataFrame:
    """Split each line into the source's columns by position, as strings, with `_source_file`."""
    fields = [
        field_at("fields", i).alias(name) for i, name in enumerate(source.schema.names)
    ]
    split_lines = read_lines(spark, files).withColumn(
        "fields", split_fields(col("record"))
    )
    return split_lines.select(*fields, SOURCE_FILE)


def _read_single_line_records(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    # U+FFFF is a Unicode noncharacter, so using it as the delimiter keeps each line in one field.
    reader = spark.read.options(
        header=True, sep="\uffff", quote="", columnNameOfCorruptRecord="uncut"
    ).schema("line string, uncut string")
    lines = reader.csv([escape_glob(file) for file in files])
    return lines.select(
        source_file(), _place(), coalesce("uncut", "line").alias("record")
    )


def _assemble_multiline_records(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    numbered = _assign_record_numbers(lines, max_record_bytes)
    is_single_line = col("starts_record") & ~col("opens")
    sorted_lines = sort_array(collect_list(struct(RECORD_POSITION, "line")))
    multiline_records = (
        numbered.filter(~is_single_line)
        .groupBy(SOURCE_FILE, "record_no")
        .agg(
            F.min(RECORD_POSITION).alias(RECORD_POSITION),
            array_join(sorted_lines["line"], "\n").alias("record"),
        )
    )
    single_line_records = numbered.filter(is_single_line).select(
        SOURCE_FILE, RECORD_POSITION, col("line").alias("record")
    )
    return single_line_records.unionByName(multiline_records.drop("record_no"))


def count_records(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Count the `records` per `_source_file`, header included, and how many are `empty_lines`."""
    is_empty = col("line") == ""
    is_marker = col("opens") | ~col("stays_open") | is_empty
    # To reduce the shuffle, collapse a block's non-marker lines to one row at their first position.
    markers = (
        _scan(spark, files)
        .groupBy(
            *_BLOCK_KEYS,
            "opens",
            "stays_open",
            when(is_marker, col("position")).alias("mark"),
        )
        .agg(
            F.min("position").alias("position"),
            F.max("position").alias("last_position"),
            F.max(is_empty).alias("is_empty"),
        )
    )
    lines_since_marker = col("position") - lag("position").over(_window(*_LINE_WINDOW))
    markers = _with_quote_state(markers, _window(*_LINE_WINDOW)).withColumn(
        "lines", coalesce(lines_since_marker, lit(1))
    )

    def aggregate_counts(state_col: str) -> Column:
        is_outside_quote = ~col(state_col)
        trailing_lines = when(
            ~_ends_inside_quote(state_col), F.max("last_position") - F.max("position")
        )
        return struct(
            (
                total(when(is_outside_quote, col("lines")))
                + null_to_zero(trailing_lines)
            ).alias("records"),
            count_if(is_outside_quote & col("is_empty")).alias("empty_lines"),
        )

    return (
        _resolve_block_quote_states(
            markers, *map(aggregate_counts, _INITIAL_QUOTE_STATES)
        )
        .groupBy(SOURCE_FILE)
        .agg(
            *[F.sum(f"tally.{name}").alias(name) for name in ("records", "empty_lines")]
        )
    )


def _place() -> Column:
    return struct(
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
    ).alias(RECORD_POSITION)


def _scan(
    spark: SparkSession, files: Sequence[str], multi_line: bool = True
) -> DataFrame:
    """Read every line with its position in the file and its quote state transition flags."""
    lines = (
        spark.read.text([escape_glob(file) for file in files])
        .select(source_file(), _place(), col("value").alias("line"))
        .select("*", f"{RECORD_POSITION}.*")
    )
    if not multi_line:
        return lines.withColumns({"opens": lit(False), "stays_open": lit(False)})
    line = col("line")
    return lines.withColumns(
        {"opens": opens_quote(line), "stays_open": keeps_quote_open(line)}
    )


def _assign_record_numbers(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Assign each line a per-file `record_no`, dropping headers and blank lines between records."""
    window = _window(*_LINE_WINDOW)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    has_text = trim("line") != ""
    start_counts = {
        f"starts_{state_col}": count_if(~col(state_col) & has_text).over(running_window)
        for state_col in _INITIAL_QUOTE_STATES
    }
    # Materialize because two scans of a file may split it into different blocks.
    lines = materialize(
        _with_quote_state(lines, window).withColumns(start_counts), "lines"
    )

    preceding_blocks = _window(*_BLOCK_WINDOW).rowsBetween(
        Window.unboundedPreceding, -1
    )
    record_bytes = col("block") - F.min("block").over(
        Window.partitionBy(SOURCE_FILE, "earlier")
    )
    is_within_limit = col("record_so_far") <= max_record_bytes
    blocks = (
        _resolve_block_quote_states(lines, *map(F.max, start_counts))
        .withColumn("earlier", null_to_zero(F.sum("tally").over(preceding_blocks)))
        .withColumn("record_so_far", record_bytes)
        .filter(
            require_condition(is_within_limit, "A quote is left open in", [SOURCE_FILE])
        )
    )
    numbered = lines.join(blocks, _BLOCK_KEYS).withColumns(
        {
            "starts_record": ~_select_by_quote_state(*_INITIAL_QUOTE_STATES),
            "record_no": col("earlier") + _select_by_quote_state(*start_counts),
        }
    )
    return numbered.filter((col("record_no") > 1) & (has_text | ~col("starts_record")))


def _with_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add a flag per initial state for whether each row (a line or block) starts inside a quote.

    Each row preserves the state, toggles it, or sets it unconditionally. The current state is
    therefore the last one set (or the initial state), inverted once for each subsequent toggle.
    """
    opens = col("opens")
    stays_open = col("stays_open")
    flipped = col("flipped")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    transitions = transitions.withColumn(
        "flipped", count_if(opens & ~stays_open).over(preceding_rows) % 2 == 1
    )
    last_set = last(when(opens == stays_open, opens != flipped), ignorenulls=True).over(
        preceding_rows
    )
    states = {
        state_col: coalesce("last_set", lit(initial_state)) != flipped
        for state_col, initial_state in zip(
            _INITIAL_QUOTE_STATES, (False, True), strict=True
        )
    }
    return (
        transitions.withColumn("last_set", last_set)
        .withColumns(states)
        .drop("flipped", "last_set")
    )


def _resolve_block_quote_states(
    lines: DataFrame, if_outside: Column, if_inside: Column
) -> DataFrame:
    """Resolve whether each block `starts_inside` a quote and select its aggregate as `tally`."""
    blocks = lines.groupBy(*_BLOCK_KEYS).agg(
        _ends_inside_quote("from_outside").alias("opens"),
        _ends_inside_quote("from_inside").alias("stays_open"),
        if_outside.alias("if_outside"),
        if_inside.alias("if_inside"),
    )
    resolved = _with_quote_state(blocks, _window(*_BLOCK_WINDOW))
    return resolved.withColumnRenamed("from_outside", "starts_inside").select(
        *_BLOCK_KEYS,
        "starts_inside",
        _select_by_quote_state("if_outside", "if_inside").alias("tally"),
    )


def _ends_inside_quote(state_col: str) -> Column:
    """Return an aggregate expression for whether a block's last line ends inside a quote."""
    return max_by(
        when(col(state_col), col("stays_open")).otherwise(col("opens")), "position"
    )


def _select_by_quote_state(if_outside: str, if_inside: str) -> Column:
    return when(col("starts_inside"), col(if_inside)).otherwise(col(if_outside))


def _window(partition_cols: Sequence[str], order_col: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(order_col)
