"""Deduplicate lines shared by many documents, such as menus, notices and signatures.

Only hashes are shuffled. They are range-partitioned and sorted by hash, document and position, so
a single pass sees the copy to keep first, and a hot key is spread across many tasks. The result is
a small bitmap per document, which can be stored and applied to the text later.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_prepend,
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    dense_rank,
    desc,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from orderlake.llm.arrays import map_texts, run_starts, explode_indices
from orderlake.llm.corpus import WHITE_SPACE, deduplicate_by_id, select_texts
from orderlake.llm.workspace import Workspace

_LINE_SCHEMA = "doc_id long, position long, high long, low long"


def keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, keep_largest: bool = True
) -> DataFrame:
    """Compute a bitmap of the lines to keep in each document.

    A line's key is the line with ASCII whitespace trimmed and A to Z lowercased; keys are compared
    by 128-bit hash. A key of at least `min_chars` code points that occurs in at least `min_docs`
    documents is kept only in the one with the largest `doc_id` (the smallest if `keep_largest` is
    false), which keeps every occurrence. A null or empty text counts as one empty line. Rows with a
    null id are dropped, and rows with the same id count as one document.

    Returns `doc_id`, `n_lines`, `n_dropped` and `keep_runs`, the run-length encoded bitmap: the
    lengths of alternating runs of kept and dropped lines, starting and ending with a kept run.
    """
    doc_order = desc("doc_id") if keep_largest else asc("doc_id")
    sort_cols = ["high", "low", doc_order, "position"]
    with Workspace("lines") as workspace:
        hash_batch = partial(_hash_lines, min_chars=min_chars)
        hashed = workspace.store(
            map_texts(select_texts(docs), hash_batch, _LINE_SCHEMA)
        )
        lines = hashed.filter("high IS NOT NULL").repartitionByRange(*sort_cols)
        candidates = workspace.store(
            lines.sortWithinPartitions(*sort_cols).mapInArrow(
                partial(_iter_drop_candidates, min_docs=max(min_docs, 1)),
                f"{_LINE_SCHEMA}, sure boolean",
            )
        )
        key_window = Window.partitionBy("high", "low")
        boundary_drops = (
            candidates.filter("NOT sure")
            .withColumn("rank", dense_rank().over(key_window.orderBy(doc_order)))
            .withColumn("n_docs", F.max("rank").over(key_window))
            .filter((col("rank") > 1) & (col("n_docs") >= min_docs))
        )
        drops = candidates.filter("sure").union(
            boundary_drops.select(*candidates.columns)
        )
        drops_by_doc = drops.groupBy("doc_id").agg(
            collect_list("position").alias("dropped")
        )
        counts = hashed.filter("high IS NULL").select(
            "doc_id", col("position").alias("n_lines")
        )
        positions = coalesce("dropped", array())
        return workspace.keep(
            counts.join(drops_by_doc, "doc_id", "left").select(
                "doc_id",
                "n_lines",
                size(positions).cast("long").alias("n_dropped"),
                _run_lengths(positions, col("n_lines")).alias("keep_runs"),
            )
        )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the dropped lines from each document's `text`, preserving all other columns.

    A text with no dropped lines is unchanged, even if null. Dropping every line leaves it empty.
    """

    @arrow_udf("string")
    def filter_lines_udf(texts: pa.Array, keep_runs: pa.Array) -> pa.Array:
        pairs = zip(texts, keep_runs.to_pylist(), strict=True)
        return pa.array(
            (_filter_lines(text.as_py(), runs) for text, runs in pairs), pa.string()
        )

    # The bitmaps grow with the corpus, so they are not broadcast. A shuffle hash join avoids a sort.
    changes = (
        bitmaps.filter("n_dropped > 0")
        .select("doc_id", "keep_runs")
        .hint("shuffle_hash")
    )
    rows = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    text = col("row.text")
    filtered_text = filter_lines_udf(
        when(col("keep_runs").isNotNull(), text), "keep_runs"
    )
    updated_row = (
        col("row").withField("text", coalesce(filtered_text, text)).alias("row")
    )
    return rows.join(changes, "doc_id", "left").select(updated_row).select("row.*")


def _hash_lines(batch: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    """Hash lines of at least `min_chars`, and add a null-hash row with each text's line count."""
    lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
    n_lines = lines.value_lengths().to_numpy().astype(np.int64)
    keys = pc.ascii_trim(lines.flatten(), WHITE_SPACE)
    is_long = pc.utf8_length(keys).to_numpy() >= min_chars
    digests = map(
        xxhash.xxh3_128_digest, keys.filter(is_long).cast(pa.binary()).to_pylist()
    )
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    rows, positions = explode_indices(n_lines)
    doc_ids = batch["doc_id"].to_numpy()
    null_hashes = pa.nulls(len(batch), pa.int64())
    return pa.record_batch(
        {
            "doc_id": np.concatenate([doc_ids[rows[is_long]], doc_ids]),
            "position": np.concatenate([positions[is_long], n_lines]),
            "high": pa.concat_arrays([pa.array(high), null_hashes]),
            "low": pa.concat_arrays([pa.array(low), null_hashes]),
        }
    )


def _iter_drop_candidates(
    batches: Iterable[pa.RecordBatch], min_docs: int
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's definite drops (`sure`) and its few undecided boundary lines.

    The first and last keys may continue in other partitions. For those keys, only lines in the
    first `min_docs` documents are deferred: later ones are dropped regardless of other partitions.
    """
    pending = []
    for batch in batches:
        lines = pa.concat_batches([*pending, batch])
        is_new_key = run_starts(lines["high"].to_numpy(), lines["low"].to_numpy())
        is_new_doc = is_new_key | run_starts(lines["doc_id"].to_numpy())
        key_idx = np.cumsum(is_new_key) - 1
        doc_idx = np.cumsum(is_new_doc)
        rank = doc_idx - doc_idx[is_new_key][key_idx]
        n_docs = np.bincount(key_idx[is_new_doc])[key_idx]
        is_deferred = ((key_idx == 0) | (key_idx == key_idx[-1])) & (rank < min_docs)
        pending = [lines.filter(is_deferred)]
        yield _marked(
            lines.filter(~is_deferred & (rank > 0) & (n_docs >= min_docs)), sure=True
        )
    for lines in pending:
        yield _marked(lines, sure=False)


def _marked(lines: pa.RecordBatch, sure: bool) -> pa.RecordBatch:
    return lines.append_column("sure", pa.repeat(sure, len(lines)))


def _run_lengths(dropped: Column, n_lines: Column) -> Column:
    shifted = transform(dropped, lambda position: position + 1)
    boundaries = concat(array_except(dropped, shifted), array_except(shifted, dropped))
    ends = array_append(sort_array(boundaries), n_lines)
    starts = array_prepend(sort_array(boundaries), lit(0).cast("long"))
    return zip_with(starts, ends, lambda start, end: (end - start).cast("int"))


def _filter_lines(text: str | None, keep_runs: list[int] | None) -> bytes | None:
    if text is None:
        return None
    lines = text.encode().split(b"\n")
    keep_ranges = np.cumsum([0, *keep_runs]).reshape(-1, 2)
    return b"\n".join(line for start, end in keep_ranges for line in lines[start:end])
