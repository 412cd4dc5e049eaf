"""Extract the main text of web pages by inferring each host's template.

The method is from Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003).
Tokens that a template emits together occur equally often on each of the host's pages, so they
share an occurrence vector and form an equivalence class. The classes that are consistently ordered
and properly nested make up the template. The gaps between their tokens are its slots, and the
article is in the slots whose text differs on every page.

All statistics are sums over all of a host's pages, so large hosts need no special skew handling.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from orderlake.llm.corpus import filled, deduplicate_by_id
from orderlake.llm.html_tokens import TEXT, Token, tokenize
from orderlake.llm.workspace import Workspace

# Minimum fraction of unique, non-link text needed to keep a slot next to the article body.
MIN_NOVELTY = 0.5

# To locate the article, a slot needs this fraction of the unique text in the host's top slot.
MIN_RICHNESS = 0.2


def extract_main_text(
    pages: DataFrame, min_pages: int = 5, min_share: float = 0.5
) -> DataFrame:
    """Extract the article of each page (`page_id`, `url`, `html`) as blank-line-separated blocks.

    A token can belong to a template if it appears on at least `min_pages` distinct pages of the
    host and on more than `min_share` of them. Elements marked up as navigation, ads or comments
    are also excluded. Pages without a host or template fall back to the container with the most
    text, and null or empty HTML yields empty text. Rows with a null id are dropped, and the rest
    are deduplicated by id.

    Returns `page_id`, `url`, `text`, and `templated`: whether the template located the article.
    """
    pages = deduplicate_by_id(
        pages.select(
            col("page_id").cast("long"), col("url").cast("string"), filled("html")
        ),
        "page_id",
    ).withColumn("host", _extract_host(col("url")))
    with Workspace("html") as workspace:
        outlines = workspace.store(_build_page_outlines(pages.where("host != ''")))
        classes = workspace.store(
            _find_equivalence_classes(outlines, min_pages, min_share)
        )
        invalid_classes = _map_pages(
            outlines,
            _group_classes_by_host(classes),
            _find_invalid_classes,
            "host string, class_id long",
        )
        valid_classes = classes.join(
            invalid_classes.distinct(), ["host", "class_id"], "left_anti"
        )
        host_classes = workspace.store(_group_classes_by_host(valid_classes))
        templates = workspace.keep(
            host_classes.join(_slots(outlines, host_classes), "host", "left")
        )
    schema = "page_id long, url string, text string, templated boolean"
    return _map_pages(pages, templates, _extract_article, schema)


@dataclass(frozen=True)
class _Template:
    """A host's template: each token's class and rank in it, and slots keyed by opening token."""

    places: dict[int, tuple[dict, int]]
    slots: dict[int, dict]

    @classmethod
    def of(
        cls, classes: list[dict] | None = None, slots: list[dict] | None = None
    ) -> Self:
        class_ranks = {
            key: (eq_class, rank)
            for eq_class in classes or []
            for rank, key in enumerate(eq_class["keys"])
        }
        return cls(class_ranks, {slot["slot"]: slot for slot in slots or []})

    def fillings(self, keys: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the position and slot of each token that is not part of the template."""
        slot = 0
        for position, key in enumerate(keys):
            if key in self.places:
                slot = key
            else:
                yield position, slot


def _extract_host(url: Column) -> Column:
    host_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return coalesce(regexp_extract(lower(url), host_pattern, 1), lit(""))


def _map_pages(
    pages: DataFrame,
    templates: DataFrame | None,
    func: Callable[[dict, _Template], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each page and its host's template, and flatten the resulting rows."""
    row_type = to_arrow_type(StructType.fromDDL(schema))
    page_columns = pages.columns

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts = batch["host"].to_pylist()
            sorted_indices = sorted(range(len(hosts)), key=hosts.__getitem__)
            for _, group in groupby(sorted_indices, hosts.__getitem__):
                rows = list(group)
                template = _Template.of(
                    **batch.drop_columns(page_columns).slice(rows[0], 1).to_pylist()[0]
                )
                for start in range(0, len(rows), 64):
                    chunk = (
                        batch.select(page_columns)
                        .take(rows[start : start + 64])
                        .to_pylist()
                    )
                    results = [row for page in chunk for row in func(page, template)]
                    yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    joined = pages if templates is None else pages.join(templates, "host", "left")
    return joined.mapInArrow(map_batches, schema)


def _build_page_outlines(pages: DataFrame) -> DataFrame:
    """Reduce each distinct page of a host to its tokens' `keys`, `chars` and `link_chars`.

    Pages are deduplicated on their non-boilerplate text. Otherwise an article that a host serves
    under many URLs would be mistaken for its template.
    """

    def build_outline(page: dict, _: _Template) -> Iterator[tuple]:
        if tokens := tokenize(page["html"]):
            keys, _, _, texts, link_chars = zip(*tokens, strict=True)
            content_hash = (
                sum(t.key for t in tokens if t.text and not t.element.is_furniture)
                % 2**63
            )
            yield page["host"], content_hash, page["page_id"], (
                keys,
                list(map(len, texts)),
                link_chars,
            )

    schema = (
        "host string, content long, page_id long,"
        " outline struct<keys: array<long>, chars: array<int>, link_chars: array<int>>"
    )
    content_groups = _map_pages(pages, None, build_outline, schema).groupBy(
        "host", "content"
    )
    distinct_pages = content_groups.agg(min_by("outline", "page_id").alias("outline"))
    return distinct_pages.select("host", "content", "outline.*")


def _find_equivalence_classes(
    outlines: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Group frequent tokens by occurrence vector, ordered by first appearance.

    Each vector is fingerprinted by its dot products with two random vectors, computed as plain
    sums. A class must contain a tag, since text alone is as likely to be a quote as template text.
    """
    distinct_keys = array_distinct("keys")
    occurrences = outlines.select(
        "host", "content", inline(arrays_zip("keys", "chars"))
    )
    dot_products = [F.sum(F.hash("content", lit(seed)) % 2**24) for seed in range(2)]
    vectors = occurrences.groupBy("host", col("keys").alias("key")).agg(
        xxhash64(*dot_products).alias("class_id"),
        count("*").alias("occurrences"),
        bool_and(col("chars") == 0).alias("is_tag"),
    )
    first_positions = outlines.select(
        "host", posexplode(distinct_keys).alias("position", "key")
    )
    support_counts = first_positions.groupBy("host", "key").agg(
        count("*").alias("support"), F.sum("position").alias("position")
    )
    frequent_tokens = (
        support_counts.where(col("support") >= min_pages)
        .join(vectors.where(col("occurrences") >= min_pages), ["host", "key"])
        .join(outlines.groupBy("host").count(), "host")
        .where(col("support") > col("count") * min_share)
    )
    classes = frequent_tokens.groupBy("host", "class_id").agg(
        sort_array(collect_list(struct("position", "key")))["key"].alias("keys"),
        F.max("support").alias("support"),
        F.max(col("occurrences") / col("support")).alias("repeats"),
        bool_or("is_tag").alias("has_tag"),
    )
    return classes.where("has_tag").drop("has_tag")


def _group_classes_by_host(classes: DataFrame) -> DataFrame:
    """Collect classes into one row per host, bounded by average tokens per page / `min_share`."""
    class_struct = struct("class_id", "keys", "support", "repeats")
    return classes.groupBy("host").agg(collect_list(class_struct).alias("classes"))


def _find_invalid_classes(page: dict, template: _Template) -> Iterator[tuple]:
    """Find classes that are out of order on this page or partially overlap a stronger class."""
    class_ranks = [
        template.places[key] for key in page["keys"] if key in template.places
    ]
    token_counts, invalid_ids = Counter(), set()
    for eq_class, rank in class_ranks:
        if token_counts[eq_class["class_id"]] % len(eq_class["keys"]) != rank:
            invalid_ids.add(eq_class["class_id"])
        token_counts[eq_class["class_id"]] += 1
    while violation := _find_nesting_violation(
        [p for p in class_ranks if p[0]["class_id"] not in invalid_ids]
    ):
        weaker_class = min(
            violation, key=lambda c: (c["support"], -c["repeats"], len(c["keys"]))
        )
        invalid_ids.add(weaker_class["class_id"])
    return ((page["host"], class_id) for class_id in invalid_ids)


def _find_nesting_violation(
    class_ranks: Sequence[tuple[dict, int]],
) -> tuple[dict, dict] | None:
    """Find the first class pair where the outer class continues before the inner one closes."""
    stack = []
    for eq_class, rank in class_ranks:
        if rank == 0:
            stack.append(eq_class)
        elif stack[-1] is not eq_class:
            return eq_class, stack[-1]
        if rank == len(eq_class["keys"]) - 1:
            stack.pop()
    return None


def _slots(outlines: DataFrame, host_classes: DataFrame) -> DataFrame:
    """Compute the amount and fraction of unique, non-link text in each host's slots."""

    def iter_slot_texts(page: dict, template: _Template) -> Iterator[tuple]:
        keys = page["keys"]
        chars = page["chars"]
        link_chars = page["link_chars"]
        for pos, slot in template.fillings(keys):
            if chars[pos]:
                yield page["host"], slot, keys[pos], chars[pos], chars[
                    pos
                ] - link_chars[pos]

    schema = "host string, slot long, key long, chars long, plain long"
    text_stats = (
        _map_pages(outlines, host_classes, iter_slot_texts, schema)
        .groupBy("host", "slot", "key")
        .agg(F.sum("chars").alias("chars"), F.max("plain").alias("plain"))
    )
    slot_stats = text_stats.groupBy("host", "slot").agg(
        F.sum("plain").alias("new_chars"),
        (F.sum("plain") / F.sum("chars")).alias("novelty"),
    )
    slot_struct = struct("slot", "new_chars", "novelty")
    return slot_stats.groupBy("host").agg(collect_list(slot_struct).alias("slots"))


def _extract_article(page: dict, template: _Template) -> Iterator[tuple]:
    tokens = tokenize(page["html"])
    blocks = {
        pos: template.slots.get(slot)
        for pos, slot in template.fillings(token.key for token in tokens)
        if tokens[pos].text and not tokens[pos].element.is_furniture
    }
    paragraphs, templated = [], False
    if blocks:
        main_element, templated = _find_main_content_element(tokens, blocks, template)
        container_path = main_element.article or main_element.region
        depth = int(container_path == 0)
        for pos, (_, kind, element, text, _) in enumerate(tokens):
            if kind != TEXT:
                depth += kind * (element.path == container_path)
            elif pos in blocks:
                is_body = (
                    element.region == main_element.region
                    or element.region not in template.places
                )
                is_novel = blocks[pos] is None or blocks[pos]["novelty"] >= MIN_NOVELTY
                is_headline = element.name == "h1" and not paragraphs and is_novel
                if is_headline or (depth and (is_body or is_novel)):
                    paragraphs.append(text)
    yield page["page_id"], page["url"], "\n\n".join(paragraphs), templated


def _find_main_content_element(
    tokens: list[Token], blocks: dict[int, dict | None], template: _Template
) -> tuple:
    """Return an element in the article's container, and whether the template located it.

    Picks the container whose slots have the most unique text per occurrence across the host,
    falling back to the one with the most non-link text on this page.
    """
    max_new_chars = max(
        (slot["new_chars"] for slot in template.slots.values()), default=0
    )
    host_scores = defaultdict(dict)
    page_scores = Counter()
    elements = {}
    for pos, slot in blocks.items():
        _, _, element, text, link_chars = tokens[pos]
        elements[element.region] = element
        page_scores[element.region] += len(text) - link_chars
        class_rank = template.places.get(element.region)
        if class_rank and slot and slot["new_chars"] >= MIN_RICHNESS * max_new_chars:
            host_scores[element.region][slot["slot"]] = (
                slot["new_chars"] / class_rank[0]["repeats"]
            )
    best_region = max(
        elements,
        key=lambda region: (sum(host_scores[region].values()), page_scores[region]),
    )
    return elements[best_region], bool(host_scores[best_region])
