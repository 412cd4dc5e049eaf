"""Exact Jaccard similarity self-join of documents on their word shingles.

1. A document can only match another if most of its shingles occur elsewhere. One corpus-wide count
   prunes the rest, and identical shingle sets are deduplicated.
2. Similar sets are grouped, and each group is stored with the union of its shingles.
3. Prefix filtering: two matching sets share a shingle that is among the rarest of both, so
   candidate group pairs are generated from those shingles only.
4. Each set is queried against its group's candidate groups. Its overlap with a group's union is an
   upper bound on its overlap with any member, so members are compared only if a match is possible.

No step introduces false negatives. Shingles are compared by 64-bit hash, and sets by 128-bit hash.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    mode,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    map_texts,
    run_starts,
    splitmix64,
)
from orderlake.llm.corpus import deduplicate_by_id, select_texts
from orderlake.llm.occurrences import (
    DOC,
    partition_by_fingerprint,
    pack_occurrences,
    repeated,
)
from orderlake.llm.parcels import PACKED_RECORDS_SCHEMA, Parcels, bucket_count
from orderlake.llm.token_groups import (
    GROUP_SCHEMA,
    MAX_MEMBERS,
    TokenSetGroup,
    form_groups,
    summarize_links,
    find_similar_pairs,
)
from orderlake.llm.words import Shingles, Words
from orderlake.llm.workspace import Workspace
from orderlake.operators.components import connected_components
from orderlake.operators.joins import (
    lookup_join,
    semi_join,
    union_by_name,
    prefilter_by_bitmap,
)


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    max_members: int = MAX_MEMBERS,
) -> DataFrame:
    """Link documents whose `width`-word shingle sets have a similarity of at least `threshold`.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than `width`
    words is one shingle; a null or blank text has none and matches nothing. Rows with a null id are
    dropped, and rows with the same id count as one document. `max_members` controls the internal
    group size and does not affect the result.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    connected component) and `n_links` (the number of other documents it matches directly).
    Counting links compares all near-duplicates pairwise, which `jaccard_components` avoids.
    """
    return _run_similarity_join(docs, threshold, width, max_members, count_links=True)


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    max_members: int = MAX_MEMBERS,
) -> DataFrame:
    """Return the result of `jaccard_join` without `n_links`.

    Sets already known to be connected are not compared again, so the cost of a very large cluster
    of near-duplicates is linear in its size rather than quadratic.
    """
    return _run_similarity_join(
        docs, threshold, width, max_members, count_links=False
    ).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = jaccard_components(docs, threshold, width).where(
        "doc_id != component_id"
    )
    return docs.join(
        duplicates.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti"
    )


def _run_similarity_join(
    docs: DataFrame, threshold: float, width: int, max_members: int, count_links: bool
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    texts = select_texts(docs)
    with Workspace("jaccard") as workspace:
        schema = "doc_id long, n_shingles long, digest binary"
        profiles = workspace.store(
            map_texts(texts, partial(_compute_profiles, width=width), schema)
        )
        shared_counts = profiles.join(_count_shared_shingles(texts, width), "doc_id")
        has_min_overlap = col("n_shared") >= _min_overlap("n_shingles", min_jaccard)
        candidates = workspace.store(shared_counts.where(has_min_overlap))
        sets = workspace.store(
            candidates.groupBy("digest", "n_shingles").agg(
                F.min("doc_id").alias("set_id"), count("*").alias("copies")
            )
        )
        token_sets = _sort_tokens_by_frequency(
            texts, sets, width, min_jaccard, workspace
        )
        link_dfs = []
        large_families = (
            token_sets.groupBy("family").count().where(col("count") > max_members)
        )
        if not count_links and not large_families.isEmpty():
            family_groups = workspace.store(
                _build_token_groups(
                    semi_join(token_sets, large_families, ["family"]), max_members
                )
            )
            link_dfs.append(
                workspace.store(
                    _links(
                        family_groups,
                        _find_hub_group_pairs(family_groups, min_jaccard),
                        min_jaccard,
                    )
                )
            )
            token_sets = workspace.store(
                _assign_clusters(token_sets, link_dfs[0], max_members)
            )
        groups = workspace.store(_build_token_groups(token_sets, max_members))
        link_dfs.append(
            workspace.store(
                _links(
                    groups,
                    workspace.store(_find_candidate_group_pairs(groups, min_jaccard)),
                    min_jaccard,
                )
            )
        )
        return workspace.keep(
            _build_document_results(profiles, candidates, sets, union_by_name(link_dfs))
        )


def _build_shingle_sets(texts: pa.Array, width: int) -> Shingles:
    """Return the distinct shingles of each text, sorted by hash."""
    shingles = Words.as_written(pc.ascii_lower(texts)).shingles(width, keep_short=True)
    for doc_hashes in np.split(
        shingles.hashes, lengths_to_offsets(shingles.counts)[1:-1]
    ):
        doc_hashes.sort()
    is_first = run_starts(shingles.rows, shingles.hashes)
    rows = shingles.rows[is_first]
    counts = np.bincount(rows, minlength=len(texts))
    return Shingles(shingles.hashes[is_first], rows, np.zeros_like(rows), counts)


def _compute_profiles(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    sets = _build_shingle_sets(batch["text"], width)
    hashes_per_doc = np.split(sets.hashes, lengths_to_offsets(sets.counts)[1:-1])
    digests = [xxhash.xxh3_128_digest(doc_hashes) for doc_hashes in hashes_per_doc]
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "n_shingles": sets.counts, "digest": digests}
    )


def _count_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Count the shingles of each document that also occur in another document."""
    shingle_shuffle = partition_by_fingerprint(bucket_count(texts))
    count_shuffle = Parcels(
        shingle_shuffle.buckets,
        2,
        lambda records: (records, splitmix64(records[0])),
        rising=[0],
    )

    def count_shared(bucket: np.ndarray) -> pa.RecordBatch:
        return count_shuffle.pack(
            np.stack(np.unique(repeated(bucket)[DOC], return_counts=True))
        )

    def sum_counts(bucket: np.ndarray) -> pa.RecordBatch:
        doc_ids, doc_idx = np.unique(bucket[0], return_inverse=True)
        totals = np.bincount(doc_idx, bucket[1]).astype(np.int64)
        return pa.record_batch({"doc_id": doc_ids, "n_shared": totals})

    shingles = pack_occurrences(
        texts, partial(_build_shingle_sets, width=width), shingle_shuffle
    )
    partial_counts = shingle_shuffle.per_bucket(
        shingles, count_shared, PACKED_RECORDS_SCHEMA
    )
    return count_shuffle.per_bucket(
        partial_counts, sum_counts, "doc_id long, n_shared long"
    )


def _min_overlap(size_col: str, share: Fraction) -> Column:
    """Return the minimum overlap a set needs to reach similarity `share`: ceil(size * share)."""
    return expr(
        f"({size_col} * {share.numerator} + {share.denominator - 1}) div {share.denominator}"
    )


def _sort_tokens_by_frequency(
    texts: DataFrame, sets: DataFrame, width: int, share: Fraction, workspace: Workspace
) -> DataFrame:
    """Collect each set's `tokens`: its shingles that also occur in another set, rarest first.

    Matching sets share a token within the first `n_probes` of both (the prefix). Near-duplicates
    agree on the more frequent tokens, so their min and max hashes define the `family` grouping key.
    """

    def build_token_lists(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = _build_shingle_sets(batch["text"], width)
        tokens = to_list_array(shingles.hashes.view(np.int64), shingles.counts)
        return pa.record_batch({"set_id": batch["doc_id"], "tokens": tokens})

    ids = sets.select(col("set_id").alias("doc_id"))
    set_texts = prefilter_by_bitmap(texts, ids, ["doc_id"]).join(
        ids, "doc_id", "left_semi"
    )
    token_lists = map_texts(
        set_texts, build_token_lists, "set_id long, tokens array<long>"
    )
    postings = workspace.store(
        token_lists.select("set_id", explode("tokens").alias("token"))
    )
    frequencies = workspace.store(postings.groupBy("token").count().where("count > 1"))
    rarest_first = sort_array(collect_list(struct("count", "token")))["token"]
    shared_postings = postings.join(frequencies, "token").repartition("set_id")
    tokens = shared_postings.groupBy("set_id").agg(rarest_first.alias("tokens"))
    n_probes = (size("tokens") - _min_overlap("n_shingles", share) + 1).cast("int")
    common_tokens = F.slice("tokens", col("n_probes"), size("tokens"))
    token_sets = workspace.store(
        tokens.join(sets.drop("digest"), "set_id")
        .withColumn("n_probes", n_probes)
        .where("n_probes > 0")
        .withColumn(
            "family", xxhash64(array_min(common_tokens), array_max(common_tokens))
        )
        .withColumn("cluster", lit(None).cast("long"))
    )
    workspace.release(postings, frequencies)
    return token_sets


def _build_token_groups(token_sets: DataFrame, max_members: int) -> DataFrame:
    """Build the token-group matrix. Range partitioning spreads a large family across tasks."""
    sort_cols = ["family", "cluster", "set_id"]
    sorted_sets = token_sets.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    group_partition = partial(form_groups, max_members=max_members)
    return sorted_sets.mapInArrow(group_partition, from_arrow_schema(GROUP_SCHEMA))


def _find_candidate_group_pairs(groups: DataFrame, share: Fraction) -> DataFrame:
    """Pair each group with itself and with groups that share a probe and pass the length filter.

    Groups in the same cluster need no comparison. To avoid generating those pairs at all, a probe
    token is looked up only for groups outside the cluster where it is most frequent.
    """
    min_overlap = _min_overlap("smallest", share).alias("least")
    probes = groups.select(
        "group_id", "cluster", min_overlap, "largest", explode("probes").alias("token")
    )
    clustered = probes.where("cluster IS NOT NULL").groupBy("token")
    dominant_clusters = clustered.agg(
        mode("cluster", deterministic=True).alias("cluster")
    )
    query_probes = lookup_join(
        probes, dominant_clusters, ["token", "cluster"], "left_anti"
    )
    join_condition = expr(
        "q.token = g.token AND q.least <= g.largest AND g.least <= q.largest"
        " AND nvl(q.cluster != g.cluster, q.group_id < g.group_id OR g.cluster IS NOT NULL)"
    )
    id_cols = "q.group_id", "g.group_id"
    cross_pairs = query_probes.alias("q").join(probes.alias("g"), join_condition)
    self_pairs = groups.select("group_id", "group_id").toDF("query_id", "group_id")
    return self_pairs.union(
        cross_pairs.select(least(*id_cols), greatest(*id_cols)).distinct()
    )


def _find_hub_group_pairs(groups: DataFrame, share: Fraction) -> DataFrame:
    """Pair each group with its family's first group, to connect most near-duplicates cheaply."""
    hubs = groups.groupBy("family").agg(F.min("group_id").alias("query_id"))
    with_hub = lookup_join(groups, hubs, ["family"])
    spokes = with_hub.where("query_id != group_id").select("query_id", "group_id")
    return _find_candidate_group_pairs(
        with_hub.where("query_id = group_id"), share
    ).union(spokes)


def _assign_clusters(
    token_sets: DataFrame, links: DataFrame, max_members: int
) -> DataFrame:
    """Assign a `cluster` to the sets in connected components larger than `max_members`."""
    components = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "cluster"
    )
    large_clusters = (
        components.groupBy("cluster").count().where(col("count") > max_members)
    )
    return token_sets.drop("cluster").join(
        semi_join(components, large_clusters, ["cluster"]), "set_id", "left"
    )


def _links(groups: DataFrame, meetings: DataFrame, share: Fraction) -> DataFrame:
    def compare_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = []
            for pair in zip(batch["queries"], batch["content"], strict=True):
                queries, group = map(TokenSetGroup.read, pair)
                links = find_similar_pairs(queries, group, share)
                links |= queries.set_ids[:, None] == group.set_ids
                summaries.append(summarize_links(queries, group, links))
            yield pa.concat_batches(summaries)

    contents = groups.select("group_id", "content")
    pairs = meetings.join(contents.toDF("query_id", "queries"), "query_id").join(
        contents, "group_id"
    )
    schema = "set_id long, root long, n_links long"
    return pairs.select("queries", "content").mapInArrow(compare_groups, schema)


def _build_document_results(
    profiles: DataFrame, candidates: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    components = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "component"
    )
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("degree"))
    per_set = (
        sets.join(components, "set_id", "left")
        .join(degrees, "set_id", "left")
        .select(
            "digest",
            coalesce("component", "set_id").alias("component_id"),
            (coalesce("degree", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    per_doc = lookup_join(
        candidates.select("doc_id", "digest"), per_set, ["digest"]
    ).drop("digest")
    return profiles.join(per_doc, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
