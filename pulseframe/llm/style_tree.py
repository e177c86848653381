"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

Each layout box is keyed by the hash of its path, so a group-by merges a host's pages into one tree. Grouping by feature
rather than by host limits skew from large hosts. Template boilerplate has low entropy in both *presentation* (the
arrangement of a node's children) and *content* (its text blocks). Pages with the same boxes share a *layout*, and
subtrees are pruned once per layout.

Entropy can't distinguish a rotating ad or a comment from an article, and gives no signal for a single-page host. A
node's content importance is therefore weighted by its markup role and its link density.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pulseframe.llm.batches import Columns, map_batches, slice_by_bytes
from pulseframe.llm.documents import sanitize_text
from pulseframe.llm.page_outline import Outline, Role
from pulseframe.operators.joins import left_join_lookup
from pulseframe.operators.reshape import ensure_min_partitions
from pulseframe.session import materialize, write_scratch_table

MIN_IMPORTANCE = 0.25
# The more styles a node has, the more its importance depends on its presentation rather than its descendants.
ATTENUATION = 0.9

# Short text blocks that differ only in their numbers, such as dates and counters, map to the same feature.
_MAX_CAPTION_CHARACTERS = 200

_HOST = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_NODE_STAT_COLUMNS = (
    "parent",
    "role",
    "styles",
    "presentation",
    "content",
    "characters",
    "link_share",
)
_OUTLINE_SCHEMA = (
    "page_id bigint, url string, boxes array<struct<node: bigint, parent: int, role: int>>, "
    "looks array<struct<style: bigint, link_characters: int>>, owners array<int>, texts array<string>"
)


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and ``text``: the important blocks of its full ``html``, one per line.

    Null or empty HTML yields empty text. A page whose URL has no host is treated as its own site. Duplicate pages count
    once in the site's tree, but each gets an output row. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(sanitize_text("url"), _HOST, 1)).alias("host")
    url = F.col("url").cast("string")
    html_pages = ensure_min_partitions(
        pages.select(
            F.col("page_id").cast("bigint"),
            url,
            host,
            sanitize_text("html").alias("html"),
        )
    )
    outlines = map_batches(html_pages, _outline_pages, _OUTLINE_SCHEMA)
    outlines = write_scratch_table(
        outlines.withColumn("layout", F.xxhash64("boxes")), compression="zstd"
    )

    layout_boxes = (
        outlines.select("layout", F.posexplode("boxes").alias("place", "box"))
        .select("*", "box.*")
        .drop("box")
    )
    scored_boxes = left_join_lookup(
        layout_boxes.distinct(), materialize(build_style_nodes(outlines)), ["node"]
    )
    trees = scored_boxes.groupBy("layout").agg(
        F.sort_array(F.collect_list(F.struct("place", *_NODE_STAT_COLUMNS))).alias(
            "boxes"
        )
    )
    keep_masks = materialize(
        map_batches(
            trees,
            partial(_prune_layouts, min_importance),
            "layout bigint, kept array<boolean>",
        )
    )

    flagged_outlines = left_join_lookup(
        outlines,
        keep_masks,
        ["layout"],
        keep_masks.agg(F.expr("zeroifnull(sum(size(kept)))")).first()[0],
    )
    return flagged_outlines.selectExpr(
        "page_id",
        "url",
        r"array_join(filter(texts, (text, i) -> kept[owners[i]]), '\n') AS text",
    )


def build_style_nodes(outlines: DataFrame) -> DataFrame:
    """Build the style tree nodes for all sites, with their number of ``styles`` and mean ``characters`` per page.

    ``presentation`` is the entropy of a node's styles. ``content`` is 1 minus the length-weighted mean entropy of its
    blocks' distributions across pages. Both entropies are normalized by ``ln(pages + 1)``, so two matching pages are
    only weak evidence of a template.
    """

    def build_feature(
        node: Column,
        value: Column,
        characters: Column | int,
        link_characters: Column | int,
    ) -> Column:
        fields = {
            "node": node,
            "feature": value,
            "characters": characters,
            "links": link_characters,
        }
        return F.struct(*(F.lit(field).alias(name) for name, field in fields.items()))

    def build_block_feature(box_idx: Column, text: Column) -> Column:
        is_caption = (F.length(text) <= _MAX_CAPTION_CHARACTERS) & text.rlike(
            r"\p{L}{4}"
        )
        normalized_text = F.when(
            is_caption, F.regexp_replace(text, r"\b[0-9]+\b", "0")
        ).otherwise(text)
        return build_feature(
            F.col("boxes")[box_idx].node, F.xxhash64(normalized_text), F.length(text), 0
        )

    # A feature is either a node's style (characters = 0) or one of its text blocks.
    styles = F.zip_with(
        "boxes",
        "looks",
        lambda box, attrs: build_feature(
            box.node, attrs.style, 0, attrs.link_characters
        ),
    )
    page_hash = F.xxhash64("layout", "texts")
    features = outlines.select(
        page_hash,
        F.inline(F.concat(styles, F.zip_with("owners", "texts", build_block_feature))),
    )
    feature_groups = features.distinct().groupBy("node", "feature", "characters")
    node_groups = feature_groups.agg(
        F.count("*").alias("pages"), F.sum("links").alias("links")
    ).groupBy("node")
    node_totals = node_groups.agg(
        F.expr("count_if(characters = 0) AS styles"),
        F.expr("sum(pages) FILTER (WHERE characters = 0) AS pages"),
        F.expr("sum(pages * ln(pages)) FILTER (WHERE characters = 0) AS style_sum"),
        F.expr("sum(characters * pages * ln(pages)) AS block_sum"),
        F.expr("greatest(sum(characters * pages), 1) AS text_sum"),
        F.expr("sum(characters * pages) AS characters"),
        F.expr("sum(links) AS links"),
    )
    return node_totals.selectExpr(
        "node",
        "styles",
        "round((ln(pages) - style_sum / pages) / ln(pages + 1), 9) AS presentation",
        "round(1 - block_sum / text_sum / ln(pages + 1), 9) AS content",
        "characters / pages AS characters",
        "least(links / text_sum, 1) AS link_share",
    )


def flag_important_boxes(
    boxes: list[dict[str, Any]], min_importance: float
) -> list[bool]:
    """Return whether to keep the text of each scored box in a layout. Parents must precede their children.

    A subtree's composite importance combines its root's presentation with the size-weighted importance of its text and
    child subtrees. Subtrees and text below ``min_importance`` are pruned. Article boxes are always kept: those marked
    up as articles, and the one with the highest size-weighted text importance.
    """
    text_importance = [
        (box["role"] != Role.FURNITURE) * box["content"] * (1 - box["link_share"])
        for box in boxes
    ]
    sizes = [(box["role"] != Role.FURNITURE) * box["characters"] for box in boxes]
    weights = [importance * size for importance, size in zip(text_importance, sizes)]
    max_weight = max(weights)
    is_article = [
        box["role"] == Role.ARTICLE or 0 < weight == max_weight
        for box, weight in zip(boxes, weights)
    ]

    keep_subtree = [True] * len(boxes)
    contains_article = is_article.copy()
    for idx in range(len(boxes) - 1, 0, -1):
        box, attenuation = boxes[idx], ATTENUATION ** boxes[idx]["styles"]
        composite = (1 - attenuation) * box["presentation"] + attenuation * weights[
            idx
        ] / (sizes[idx] or 1)
        keep_subtree[idx] = contains_article[idx] or composite >= min_importance
        contains_article[box["parent"]] |= contains_article[idx]
        weights[box["parent"]] += composite * sizes[idx]
        sizes[box["parent"]] += sizes[idx]

    for idx in range(1, len(boxes)):
        keep_subtree[idx] &= keep_subtree[boxes[idx]["parent"]]
    return [
        article or (keep and importance >= min_importance)
        for article, keep, importance in zip(is_article, keep_subtree, text_importance)
    ]


def _prune_layouts(
    min_importance: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        yield batch["layout"], [
            flag_important_boxes(boxes.as_py(), min_importance)
            for boxes in batch["boxes"]
        ]


def _outline_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["html"]):
            page_id, url, hosts, html_pages = batch[row_slice].columns
            yield page_id, url, *zip(
                *map(_outline_page, hosts.to_pylist(), html_pages.to_pylist())
            )


def _outline_page(host: str, html: str) -> tuple[list, list, list[int], list[str]]:
    outline = Outline(html)
    # Siblings with the same label are matched by position across pages that have the same number of them.
    sibling_counts = Counter((box.parent, box.label) for box in outline.boxes)
    seen_counts = Counter()
    node_ids = [_hash(host or html)]
    for box in outline.boxes[1:]:
        seen_counts[sibling_key := (box.parent, box.label)] += 1
        node_ids.append(
            _hash(
                f"{node_ids[box.parent]} {box.label} {seen_counts[sibling_key]} of {sibling_counts[sibling_key]}"
            )
        )
    return (
        [
            (node_id, box.parent, role)
            for node_id, box, role in zip(node_ids, outline.boxes, outline.roles())
        ],
        [
            (
                _hash(",".join(label for label, _ in groupby(box.style))),
                box.link_characters,
            )
            for box in outline.boxes
        ],
        [box_idx for box_idx, _ in outline.blocks],
        [text for _, text in outline.blocks],
    )


def _hash(text: str) -> int:
    return xxh64_intdigest(text.encode()) - 2**63
