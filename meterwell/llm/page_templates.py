"""Extract the main text of web pages by inferring each host's template.

The method follows ExAlg (Arasu and Garcia-Molina, 2003). A token is an element or a text node,
identified by its path. Tokens that occur equally often on every page of a host form an equivalence
class. A class belongs to the template if it is frequent, contains markup, is consistently ordered
and nests within the other classes. All other text fills slots, and the main text is the slot text
of the innermost template element that contains most of the host's slot text.

Boilerplate marked by the page itself (menus, adverts, comments and so on) is also removed. Pages
that deviate from the template, or have no template or host, fall back to per-page heuristics. Null
HTML or HTML without text produces an empty string. Pages are deduplicated by content so that copies
are not mistaken for a template. Every row gets a result, and duplicate rows get the same one. Pages
are never truncated, other columns are passed through, and empty input produces no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from meterwell.llm.corpus import read_corpus
from meterwell.llm.markup import Text, tokenize
from meterwell.llm.scratch import ScratchDirectory, broadcast_if_small
from meterwell.llm.urls import extract_host
from meterwell.operators.joins import lookup_large

# The main region must contain more than this fraction of the slot text.
_MAJORITY_THRESHOLD = 0.5
# Don't descend into a child region if a container's own paragraphs reach this fraction of the page.
_OWN_PARAGRAPH_THRESHOLD = 0.1
_PAGE_BATCH_SIZE = 256
_OUTLINE_SCHEMA = (
    "array<struct<token long, parent long, is_text boolean, n int, n_texts int, share float, "
    "regions array<long>>>"
)


@dataclass(frozen=True)
class MinSupport:
    """The minimum number and fraction of a host's distinct pages on which a class must occur."""

    pages: int = 3
    share: float = 0.1


def _filter_content_texts(tokens: list) -> list[Text]:
    """Return the text nodes that are neither marked as boilerplate nor part of a link list."""
    texts = (
        token
        for token in tokens
        if isinstance(token, Text) and not token.parent.furniture
    )
    return [
        text
        for text in texts
        if not text.only_links
        or text.parent.in_article
        or text.parent.tag in ("p", "h1")
    ]


def _build_outline(html: str | None, host: str) -> list[tuple]:
    """Return the page's distinct tokens in order, with counts and fractions of its content text."""
    tokens = tokenize(html, host)
    counts = Counter(token.role for token in tokens)
    child_text_counts = Counter(
        token.parent.role for token in tokens if isinstance(token, Text)
    )
    sizes = {
        text.role: len(text.text) * counts[text.role]
        for text in _filter_content_texts(tokens)
    }
    total = sum(sizes.values()) or 1
    return [
        (
            role,
            token.parent.role,
            isinstance(token, Text),
            counts[role],
            child_text_counts.get(role, 0),
            sizes.get(role, 0) / total,
            token.parent.regions if role in sizes else (),
        )
        for role, token in {token.role: token for token in tokens}.items()
    ]


def _find_main_region(
    slots: list[Text], path: tuple[int, ...], template: set[int]
) -> int | None:
    """Return the page's main region: the last in the template `path`, unless its layout differs."""
    sizes = Counter()
    paragraph_sizes = Counter()
    dominant_child = {}
    for slot in slots:
        regions = (None, *slot.parent.regions)
        sizes.update(dict.fromkeys(regions, len(slot.text)))
        paragraph_sizes[regions[-1]] += len(slot.text) * (slot.parent.tag == "p")
    for regions in {(None, *slot.parent.regions) for slot in slots}:
        dominant_child.update(
            edge
            for edge in pairwise(regions)
            if sizes[edge[1]] > _MAJORITY_THRESHOLD * sizes[None]
        )

    region = path[-1] if path else None
    while (
        region in dominant_child
        and dominant_child[region] not in template
        and paragraph_sizes[region] < _OWN_PARAGRAPH_THRESHOLD * sizes[None]
    ):
        region = dominant_child[region]

    # Prefer the headline's container if it encloses the region and has its own paragraphs (e.g. an
    # article with a long quotation), or if it lies elsewhere and its paragraphs exceed half the
    # region's text (e.g. an article with long comments).
    region_path = next(
        (slot.parent.regions for slot in slots if region in slot.parent.regions), path
    )
    for headline_path in _find_headline_regions(slots):
        if region is not None and region not in headline_path:
            threshold = 0 if headline_path[-1] in region_path else sizes[region] / 2
            if paragraph_sizes[headline_path[-1]] > threshold:
                return headline_path[-1]
    return region


def _find_headline_regions(slots: list[Text]) -> list[tuple[int, ...]]:
    headlines = (slot.parent for slot in slots if slot.parent.tag == "h1")
    return [h1.regions for h1 in headlines if h1.regions and h1.parent.tag != "body"]


def _extract_page_text(
    html: str | None,
    host: str | None,
    template_tokens: Collection[int] | None,
    main_regions: Collection[int] | None,
) -> str:
    tokens = tokenize(html, host)
    template_roles = set(template_tokens or ())
    main_roles = set(main_regions or ())
    slots = [
        text
        for text in _filter_content_texts(tokens)
        if text.role not in template_roles
    ]
    path = max(
        (token.regions for token in tokens if token.role in main_roles),
        key=len,
        default=(),
    )
    region = _find_main_region(slots, path, template_roles)
    return " ".join(
        slot.text
        for slot in slots
        if region is None or region in slot.parent.regions or slot.parent.tag == "h1"
    )


def _make_page_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that converts only a small batch of pages to Python objects at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = []
        for start in range(0, len(columns[0]), _PAGE_BATCH_SIZE):
            values = (
                column.slice(start, _PAGE_BATCH_SIZE).to_pylist() for column in columns
            )
            chunks.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(chunks)

    return F.arrow_udf(process_batch, return_type)


def _build_distinct_outlines(pages: DataFrame) -> DataFrame:
    """Return page outlines (`tokens`), deduplicated by `host` and content hash (`page`)."""
    outline_udf = _make_page_udf(_build_outline, _OUTLINE_SCHEMA)
    return (
        pages.select(
            extract_host("url").alias("host"), F.make_valid_utf8("html").alias("html")
        )
        .where("host IS NOT NULL AND html != ''")
        .select("host", outline_udf("html", "host").alias("tokens"))
        .groupBy(
            "host", F.expr("xxhash64(filter(tokens, t -> t.share > 0).token) AS page")
        )
        .agg(F.min_by("tokens", F.xxhash64("tokens")).alias("tokens"))
    )


def _find_equivalence_classes(
    occurrences: DataFrame, hosts: DataFrame, min_support: MinSupport
) -> DataFrame:
    """Return the tokens of frequent equivalence classes that contain at least one element.

    An occurrence vector has one entry per page, so it is stored as a sum of hashes in `vector`.
    """
    entry_hash = F.shiftright(F.xxhash64("page", "n"), 16).cast("decimal(20)")
    frequent_tokens = (
        occurrences.groupBy("host", "token", "parent", "is_text")
        .agg(
            F.sum(entry_hash).alias("vector"),
            F.count("*").alias("n_pages"),
            *(F.sum(name).alias(name) for name in ("n", "n_texts")),
        )
        .where(F.col("n_pages") >= min_support.pages)
    )
    only_text = F.every("is_text").over(Window.partitionBy("host", "vector"))
    return (
        lookup_large(frequent_tokens, hosts, ["host"], "inner")
        .where(F.col("n_pages") >= min_support.share * F.col("host_pages"))
        .withColumn("only_text", only_text)
        .where("NOT only_text")
    )


def _filter_ordered_classes(classes: DataFrame, class_members: DataFrame) -> DataFrame:
    """Keep the tokens of classes whose token order is the same on every page they occur on."""
    order_hash = F.expr(
        "xxhash64(sort_array(collect_list(struct(position, token))).token)"
    )
    ordered_classes = (
        class_members.groupBy("host", "vector", "page")
        .agg(order_hash.alias("order"))
        .groupBy("host", "vector")
        .agg((F.min("order") == F.max("order")).alias("steady"))
        .where("steady")
    )
    return lookup_large(classes, ordered_classes, ["host", "vector"], "left_semi")


def _filter_nested_tokens(class_tokens: DataFrame) -> DataFrame:
    """Keep the tokens that nest properly in the class hierarchy.

    A text node is kept if its parent element is in the same class, or never contains other text.
    Otherwise it is inside a slot of another class, e.g. a sentence many articles happen to share.
    """
    elements = class_tokens.where("NOT is_text")
    parents = elements.selectExpr(
        "token AS parent", "vector AS outer_vector", "n_texts AS room"
    )
    texts = (
        lookup_large(class_tokens.where("is_text"), parents, ["parent"], "inner")
        .withColumn("filled", F.sum("n").over(Window.partitionBy("parent")))
        .where("vector = outer_vector OR filled = room")
    )
    return elements.unionByName(texts.select(*elements.columns))


def _find_template_main_regions(template: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the template elements that contain most of an average page's slot text."""
    # A null region represents the whole page.
    region_totals = (
        slots.selectExpr(
            "host", "share", "explode(array_append(regions, NULL)) AS token"
        )
        .groupBy("host", "token")
        .agg(F.sum("share").alias("filled"))
    )
    host_totals = region_totals.where("token IS NULL").selectExpr(
        "host", "filled AS host_filled"
    )
    regions = lookup_large(template, region_totals, ["host", "token"], "inner")
    return lookup_large(regions, host_totals, ["host"], "inner").where(
        f"filled / n_pages > {_MAJORITY_THRESHOLD} * host_filled / host_pages"
    )


def infer_templates(
    pages: DataFrame, min_support: MinSupport = MinSupport()
) -> DataFrame:
    """Infer the template `tokens` and `main_regions` of each `host` in `pages` (`url`, `html`).

    No step gathers a host's pages into one task, and a template is no larger than a few pages.
    """
    with ScratchDirectory(pages.sparkSession) as scratch:
        outlines = scratch.table(_build_distinct_outlines(pages))
        hosts = outlines.groupBy("host").agg(F.count("*").alias("host_pages"))
        occurrences = outlines.select(
            "host", "page", F.posexplode("tokens").alias("position", "it")
        ).select("host", "page", "position", "it.*")

        classes = scratch.table(
            _find_equivalence_classes(occurrences, hosts, min_support)
        )
        vectors = broadcast_if_small(classes.select("token", "vector"), row_bytes=48)
        template = _filter_nested_tokens(
            scratch.table(
                _filter_ordered_classes(classes, occurrences.join(vectors, "token"))
            )
        )
        slots = occurrences.where("share > 0").join(vectors, "token", "left_anti")

        regions = _find_template_main_regions(template.where("NOT is_text"), slots)
        return scratch.result(
            template.selectExpr("host", "token", "NULL AS region")
            .union(regions.selectExpr("host", "NULL", "token"))
            .groupBy("host")
            .agg(
                F.collect_list("token").alias("tokens"),
                F.collect_list("region").alias("main_regions"),
            )
        )


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return `pages` with `text`: the main content blocks in page order, joined by single spaces.

    The templates may come from an earlier crawl of the same hosts.
    """
    row_bytes = (
        8 * (F.size("tokens") + F.size("main_regions")) + F.octet_length("host") + 64
    )
    pages_with_host = pages.select(
        extract_host("url").alias("host"), F.struct("*").alias("row")
    )
    text = _make_page_udf(_extract_page_text, "string")(
        F.make_valid_utf8("row.html"), "host", "tokens", "main_regions"
    )
    return (
        pages_with_host.join(broadcast_if_small(templates, row_bytes), "host", "left")
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, without menus, adverts, comments or markup."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, infer_templates(pages)).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
