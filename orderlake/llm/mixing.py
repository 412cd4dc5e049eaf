"""Mix sources to target weights with hierarchical token budgets, using only Spark SQL.

The corpus is modelled as a tree, by default domain > language > source. The token budget is
allocated top-down by weight. If a node cannot fill its share, the surplus is redistributed to its
siblings first, and to its ancestors' siblings only once those are at capacity. Each leaf then
samples its documents epoch by epoch, with a seeded shuffle per epoch, until its budget is met.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    map_from_arrays,
    sequence,
    sqrt,
    xxhash64,
)

from orderlake.llm.corpus import filled, deduplicate_by_id, word_count
from orderlake.llm.workspace import Workspace
from orderlake.operators.joins import lookup_join


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a training data mix.

    `levels` lists the columns that form the hierarchy. For each level, `weights` maps a node to its
    weight relative to its siblings, looked up by path ("web/en") and then by value ("en"). Weights
    default to 1, and a weight of 0 excludes the node. `budget` is the target token count and
    defaults to the corpus total. No leaf is sampled for more than `max_epochs` epochs.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    levels: Sequence[str] = ("domain", "lang", "source")
    budget: int | None = None
    max_epochs: float = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if unknown_levels := set(self.weights) - set(self.levels):
            raise ValueError(
                f"Weights are given for unknown levels: {sorted(unknown_levels)}"
            )
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if min([*weights, self.budget or 0, self.max_epochs]) < 0:
            raise ValueError("Weights, budget and max_epochs must not be negative")


def mix_sources(
    docs: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Sample documents for a training mix, returning one row per sampled document and epoch.

    `tokens` is each document's token count and defaults to the word count of `text`. Documents are
    never truncated, so a leaf may exceed its budget by less than one document. Documents with no
    tokens or a null id are dropped, rows are deduplicated by id, and null is a valid value at each
    level. A given seed produces the same mix on any cluster, and a larger budget only adds rows.

    Returns `doc_id`, `leaf` (the values of the level columns), `n_tokens`, `epoch` (zero-based) and
    `draw`, the random sort key for a leaf's documents within an epoch.
    """
    token_count = word_count(filled("text")) if tokens is None else tokens.cast("long")
    leaf = array(*[col(level).cast("string") for level in config.levels])
    with Workspace("mixing") as workspace:
        counts = workspace.keep(
            docs.select("doc_id", leaf.alias("leaf"), token_count.alias("n_tokens"))
        )
        valid_docs = deduplicate_by_id(counts).filter("n_tokens > 0")
        leaf_totals = valid_docs.groupBy("leaf").agg(
            F.sum("n_tokens").alias("supply"), count("*").alias("n_docs")
        )
        budgets = workspace.keep(
            compute_leaf_budgets(workspace.store(leaf_totals), config)
        )
    offsets = _add_token_offsets(
        lookup_join(valid_docs, budgets, ["leaf"], "inner"), config.seed
    )
    in_partial_epoch = col("offset") < col("budget") % col("supply")
    read_counts = offsets.withColumn(
        "reads", col("full_epochs") + in_partial_epoch.cast("long")
    )
    epochs = explode(sequence(lit(0), col("reads") - 1)).alias("epoch")
    mix = read_counts.filter("reads > 0").select("doc_id", "leaf", "n_tokens", epochs)
    return mix.withColumn("draw", _random_sort_key(config.seed, "epoch"))


def compute_leaf_budgets(leaves: DataFrame, config: MixConfig) -> DataFrame:
    """Add a token `budget` to each `leaf`, given its available tokens in `supply`.

    Excluded leaves are dropped. Operates on one row per tree node, never on document rows.
    """
    depths = range(1, len(config.levels) + 1)
    eligible = leaves.withColumn("capacity", floor(col("supply") * config.max_epochs))
    for depth in depths:
        eligible = eligible.filter(
            _lookup_weight(F.slice("leaf", 1, depth), depth, config) > 0
        )
    total_budget = F.sum("supply") if config.budget is None else lit(config.budget)
    budgets = leaves.groupBy(F.slice("leaf", 1, 0)).agg(total_budget.cast("double"))
    for depth in depths:
        nodes = (
            eligible.groupBy(F.slice("leaf", 1, depth).alias("node"))
            .agg(F.sum("capacity").alias("capacity"))
            .withColumn("weight", _lookup_weight(col("node"), depth, config))
            .withColumn("parent", F.slice("node", 1, depth - 1))
        )
        budgets = _allocate_budgets(
            nodes.join(budgets.toDF("parent", "budget"), "parent")
        )
    rounded = budgets.select(col("node").alias("leaf"), F.round("budget").cast("long"))
    return leaves.join(rounded.toDF("leaf", "budget"), "leaf")


def _lookup_weight(node: Column, depth: int, config: MixConfig) -> Column:
    weights = config.weights.get(config.levels[depth - 1])
    if not weights:
        return lit(1.0)
    lookup = map_from_arrays(
        lit(list(weights)), lit([float(w) for w in weights.values()])
    )
    path_key = array_join(node, "/", "")
    value_key = get(node, depth - 1)
    return coalesce(lookup[path_key], lookup[value_key], lit(1.0))


def _allocate_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weight, capping each at its capacity.

    Uses water-filling: sort siblings by capacity / weight and, for each one, compute the tokens per
    unit of weight assuming all preceding siblings are saturated. The actual rate is the maximum.
    """
    siblings = Window.partitionBy("parent")
    asc_window = siblings.orderBy(col("capacity") / col("weight"), "node")
    preceding_capacity = F.sum("capacity").over(asc_window) - col("capacity")
    desc_window = siblings.orderBy(
        (col("capacity") / col("weight")).desc(), desc("node")
    )
    remaining_weight = F.sum("weight").over(desc_window)
    rates = nodes.withColumn(
        "rate", (col("budget") - preceding_capacity) / remaining_weight
    )
    allocation = least(col("capacity"), F.max("rate").over(siblings) * col("weight"))
    return rates.select("node", allocation.alias("budget"))


def _random_sort_key(seed: int, epoch_col: str) -> Column:
    return xxhash64(lit(seed), epoch_col, "doc_id")


def _add_token_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Add each document's token offset within its leaf's final, partial epoch.

    Each leaf is split by sort key range into about sqrt(n_docs) buckets. Prefix sums run within and
    then across buckets, which keeps window partitions to about that size even for a huge leaf.
    """
    fraction = col("draw") / float(2**64)
    bucketed = (
        docs.withColumn("full_epochs", expr("budget div supply"))
        .withColumn("draw", _random_sort_key(seed, "full_epochs"))
        .withColumn("stretch", floor(fraction * ceil(sqrt("n_docs"))))
    )
    totals = bucketed.groupBy("leaf", "stretch").agg(F.sum("n_tokens").alias("total"))
    base = F.sum("total").over(Window.partitionBy("leaf").orderBy("stretch")) - col(
        "total"
    )
    bucket_offsets = totals.select("leaf", "stretch", base.alias("base"))
    cumsum = F.sum("n_tokens").over(
        Window.partitionBy("leaf", "stretch").orderBy("draw", "doc_id")
    )
    offset = col("base") + cumsum - col("n_tokens")
    return bucketed.join(bucket_offsets, ["leaf", "stretch"]).withColumn(
        "offset", offset
    )
