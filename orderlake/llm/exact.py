"""Exact deduplication by deterministic naming (recursive dictionary encoding), in pure Spark SQL.

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer id, its
`name`. Adjacent ids are paired and encoded recursively until each text has a single root id. Ids
are based on content equality rather than hash equality, so only equal texts share a root id.

A block or pair that occurs only once proves that its text is unique. That text is identified by its
`doc_id` and pruned from the recursion, so only repeated content is processed further.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    length,
    lit,
    pmod,
    posexplode_outer,
    replace,
    row_number,
    sequence,
    sha2,
    shiftright,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from orderlake.llm.corpus import WHITE_SPACE, deduplicate_by_id, select_texts
from orderlake.llm.workspace import Workspace
from orderlake.operators.joins import lookup_join, union_by_name, prefilter_by_bitmap

# Symbols are sorted and numbered within this many hash buckets, regardless of cluster size.
NUM_BUCKETS = 2**20


def exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group texts that are identical after removing all ASCII whitespace.

    Each group keeps the text with the most code points, with ties broken by smallest id. Null,
    empty and blank texts form one group. Rows with a null id are dropped, and the rest are
    deduplicated by id. `block_bytes` affects `identity`, but not the groups.

    Returns one row per document with `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of
    the text without whitespace, for auditing) and `identity`: the `level` of the text's root, or
    -1 if it was pruned as unique, and its id (`name`) at that level.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be at least 1")
    normalized = reduce(
        lambda text, char: replace(text, lit(char)), WHITE_SPACE, col("text")
    )
    texts = select_texts(docs).select(
        "doc_id",
        length("text").alias("n_chars"),
        normalized.cast("binary").alias("bare"),
    )
    with Workspace("exact") as workspace:
        roots = _find_tree_roots(_split_into_blocks(texts, block_bytes), workspace)
        metadata = texts.select(
            "doc_id", "n_chars", sha2("bare", 256).alias("text_sha256")
        )
        encoded_docs = workspace.keep(metadata.join(roots, "doc_id", "left"))
    keep_id = F.min(struct(-col("n_chars"), "doc_id"))["doc_id"]
    duplicate_docs = encoded_docs.filter("name IS NOT NULL")
    groups = duplicate_docs.groupBy("level", "name").agg(
        keep_id.alias("keep_id"), count("*").alias("group_size")
    )
    doc_id = col("doc_id")
    unique_docs = encoded_docs.filter("name IS NULL").withColumns(
        {"level": lit(-1), "name": doc_id, "keep_id": doc_id, "group_size": lit(1)}
    )
    return union_by_name(
        [lookup_join(duplicate_docs, groups, ["level", "name"]), unique_docs]
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (doc_id == col("keep_id")).alias("kept"),
        "text_sha256",
        struct("level", "name").alias("identity"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document per group of exact duplicates, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = exact_duplicates(docs).filter("NOT kept")
    return docs.join(duplicates.select("doc_id"), "doc_id", "left_anti")


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block (`symbol`), with its `position` and its text's `last` position."""
    starts = sequence(lit(1), greatest(length("bare"), lit(1)), lit(block_bytes))
    blocks = transform(starts, lambda start: substring("bare", start, block_bytes))
    return texts.select("doc_id", blocks.alias("blocks")).select(
        "doc_id",
        (size("blocks") - 1).alias("last"),
        posexplode_outer("blocks").alias("position", "symbol"),
    )


def _find_tree_roots(blocks: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the root `level` and `name` of each text that has no unique symbol at any level."""
    symbol_ids = workspace.store(_names(blocks))
    level = workspace.store(
        _encode_symbols(prefilter_by_bitmap(blocks, symbol_ids, ["symbol"]), symbol_ids)
    )
    workspace.release(symbol_ids)
    levels = [level]
    for _ in range((level.select(F.max("last")).first()[0] or 0).bit_length()):
        pairs = _pair_adjacent_ids(levels[-1].filter("last > 0"))
        levels.append(workspace.store(_encode_symbols(pairs, _names(pairs))))
    return union_by_name(
        level.filter("last = 0").select("doc_id", lit(depth).alias("level"), "name")
        for depth, level in enumerate(levels)
    )


def _names(symbols: DataFrame) -> DataFrame:
    """Assign an id to each repeated symbol. Duplicates are combined map-side before the shuffle."""
    bucket = pmod(xxhash64("symbol"), lit(NUM_BUCKETS))
    rank = row_number().over(Window.partitionBy(bucket).orderBy("symbol")).cast("long")
    repeated = symbols.groupBy("symbol").count().filter("count > 1")
    return repeated.select("symbol", (rank * NUM_BUCKETS + bucket).alias("name"))


def _encode_symbols(symbols: DataFrame, names: DataFrame) -> DataFrame:
    return symbols.join(names, "symbol").drop("symbol")


def _pair_adjacent_ids(level: DataFrame) -> DataFrame:
    """Pair adjacent ids, dropping incomplete pairs. Odd-length sequences are padded with -1."""

    def halve(column: str) -> Column:
        return shiftright(column, 1).alias(column)

    is_left = col("position") % 2 == 0
    is_last = col("position") == col("last")
    pairs = level.groupBy("doc_id", halve("last"), halve("position")).agg(
        F.max(when(is_left, col("name"))).alias("left"),
        F.max(when(~is_left, col("name")).when(is_last, -1)).alias("right"),
    )
    symbol = struct("left", "right").alias("symbol")
    return pairs.dropna(subset=["left", "right"]).select(
        "doc_id", "last", "position", symbol
    )
