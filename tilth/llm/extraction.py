"""Main text extraction from web pages, using per-host wrapper induction.

All pages of a host are aligned into one wrapper (see ``wrappers``), or several if it has many
layouts. Each page is then matched against its wrapper, and host-level slot statistics decide
whether a slot belongs to the article: recurring text is treated as template text, and the article
is the region that contains most of the remaining text.
"""

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    from_json,
    inline,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tilth.llm import markup
from tilth.llm.batches import map_rows
from tilth.llm.columns import text_bytes
from tilth.llm.markup import CONTAINER_TAGS, BOILERPLATE_MARKER, TEXT, tag_from_label
from tilth.llm.staging import Workspace, join_narrow_lookup
from tilth.llm.wrappers import (
    Node,
    generalise,
    match_slots,
    build_page_wrapper,
    compute_path_ids,
    text_hash,
)
from tilth.operators.joins import join_skewed

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_OUTLINE_SCHEMA = "host string, shape long, outline string, page long, slots array<struct<size: long, texts: array<long>>>"
_PARTIAL_WRAPPER_SCHEMA = (
    "host string, part long, layout long, wrapper string, shapes array<long>"
)
_PARTS_PER_HOST = 256
# Safe as a sentinel: all other part and layout ids derive from shape hashes, which are never negative.
_COMMON_PART = _DEFAULT_LAYOUT = -1
# Minimum share and count of a slot's pages that must have the same text there for it to be template text.
_TEMPLATE_SHARE = 0.75
_TEMPLATE_PAGES = 3
# Start a new wrapper once the current one has this many nodes and twice as many as its largest input.
_WRAPPER_SIZE_LIMIT = 2_000


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer wrappers from ``pages (url, html)``, one ``(host, layout, wrapper, shapes, expression, slots)`` row each.

    ``wrapper`` and ``slots`` are JSON. ``slots`` holds each slot's average size and template texts,
    aggregated over all pages of the host regardless of wrapper. ``shapes`` is a JSON list of the
    page shapes a wrapper covers. It is empty for the host's default wrapper, which covers all others.
    """
    join_keys = ["host", "layout"]
    with Workspace(pages.sparkSession) as work:
        outlines = map_rows(
            pages.select(_host(), text_bytes(col("html"))),
            _outline_pages,
            _OUTLINE_SCHEMA,
        )
        outlines = work.stage(outlines, "outlines")
        shapes = work.stage(
            outlines.select("host", "shape", "outline").distinct(), "shapes"
        )
        wrappers = work.stage(_align_shapes(shapes), "aligned")

        assigned = join_skewed(
            shapes, work.stage(_layouts(wrappers), "layouts"), ["host", "shape"], "left"
        )
        matched = join_skewed(
            assigned.fillna(_DEFAULT_LAYOUT, "layout"),
            wrappers.select(*join_keys, "wrapper"),
            join_keys,
        )
        slot_ids = map_rows(
            matched,
            _name_slots,
            "host string, shape long, layout long, names array<long>",
        )
        slot_ids = work.stage(slot_ids, "names")
        stats = _compute_slot_stats(
            join_skewed(outlines.drop("outline"), slot_ids, ["host", "shape"]), work
        )

        used_slots = work.stage(
            slot_ids.select(*join_keys, explode("names").alias("slot")).distinct(),
            "used-slots",
        )
        slots_json = to_json(
            sort_array(collect_list(struct("slot", "size", "template")))
        )
        slots = (
            join_skewed(used_slots, stats, ["host", "slot"])
            .groupBy(*join_keys)
            .agg(slots_json.alias("slots"))
        )
        return work.result(wrappers.join(slots, join_keys, "left"), "wrappers")


def extract_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``(page_id, url, text)`` for every row of ``pages``, inferring ``wrappers`` if none are given.

    Blocks are joined in page order, separated by a blank line. Null or empty HTML yields an empty string,
    and malformed markup is repaired. Pages whose URL is null or has no host share one wrapper. Duplicate
    rows are all returned, but count once in template detection. Other columns are ignored.
    """
    if wrappers is None:
        wrappers = infer_wrappers(pages)
    rows = pages.select(
        col("page_id").cast("long"),
        "url",
        _host(),
        text_bytes(col("html")).alias("html"),
    )
    join_keys = ["host", "layout"]
    rows = join_skewed(
        _with_layout(rows, wrappers),
        wrappers.select(*join_keys, "wrapper", "slots"),
        join_keys,
        "left",
    )
    rows = rows.select("page_id", "url", "html", "wrapper", "slots")
    return map_rows(rows, _extract_rows, "page_id long, url string, text string")


def _host() -> Column:
    return lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1)).alias(
        "host"
    )


def _layouts(wrappers: DataFrame) -> DataFrame:
    return wrappers.select(
        "host", explode(from_json("shapes", "array<long>")).alias("shape"), "layout"
    )


def _with_layout(rows: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add the ``layout`` id of each page's wrapper. Pages are parsed only for hosts with multiple wrappers."""
    if _layouts(wrappers).isEmpty():
        return rows.withColumn("layout", lit(_DEFAULT_LAYOUT).cast("long"))
    rows = rows.withColumn("page", xxhash64("host", "html"))
    with Workspace(rows.sparkSession) as work:
        layouts = work.stage(_layouts(wrappers), "layouts")
        to_parse = join_skewed(
            rows, work.stage(layouts.select("host").distinct(), "hosts"), ["host"]
        )
        shapes = map_rows(
            to_parse.select("host", "page", "html"),
            _hash_page_shapes,
            "host string, page long, shape long",
        )
        page_layouts = join_skewed(
            work.stage(shapes, "shapes"), layouts, ["host", "shape"]
        )
        page_layouts = work.result(
            page_layouts.groupBy("page").agg(F.min("layout").alias("layout")),
            "page-layouts",
        )
    return join_narrow_lookup(rows, page_layouts, "page", "left").fillna(
        _DEFAULT_LAYOUT, "layout"
    )


def _hash_page_shapes(rows: Iterator[tuple]) -> Iterator[tuple]:
    for host, page, html in rows:
        yield host, page, text_hash(
            _to_json(build_page_wrapper(markup.tokens(html.decode())))
        )


def _outline_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
    for host, html in rows:
        page = build_page_wrapper(markup.tokens(html.decode()))
        outline, sizes = _to_json(page), {
            slot: slot.characters for slot in page.text_slots()
        }
        slots = [
            (size, list({text_hash(text) for _, text in slot.values}))
            for slot, size in sizes.items()
        ]
        yield host, text_hash(outline), outline, _Layout(
            page, sizes
        ).fingerprint(), slots


def _to_json(wrapper: Node) -> str:
    return json.dumps(wrapper.to_lists(), separators=(",", ":"))


def _from_json(wrapper: str) -> Node:
    return Node.from_lists(json.loads(wrapper))


def _align_shapes(shapes: DataFrame) -> DataFrame:
    """Align each host's shapes in up to 256 parts, then merge the parts, in an order independent of partitioning."""

    def merge(partials: DataFrame) -> DataFrame:
        grouped = partials.repartition("host", "part").sortWithinPartitions(
            "host", "part", "layout"
        )
        return map_rows(
            grouped, _merge_parts, f"{_PARTIAL_WRAPPER_SCHEMA}, expression string"
        )

    part = (col("shape") % _PARTS_PER_HOST).alias("part")
    layout = col("shape").alias("layout")
    partials = shapes.select(
        "host", part, layout, "outline", array("shape").alias("shapes")
    )
    return (
        merge(merge(partials).drop("expression"))
        .drop("part")
        .withColumn("shapes", to_json("shapes"))
    )


def _merge_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Merge the wrappers of each host and part, starting a new one whenever the size limit is reached.

    A full wrapper is emitted under its own part id, and the last one under the host's common part.
    """

    def build_row(part: int) -> tuple:
        layout, layout_shapes = (
            (_DEFAULT_LAYOUT, []) if is_default else (shapes[0], shapes)
        )
        return (
            host,
            part,
            layout,
            _to_json(wrapper),
            layout_shapes,
            wrapper.expression(),
        )

    for (host, part), partials in groupby(rows, lambda row: row[:2]):
        wrapper, shapes, max_input_nodes, is_default = None, [], 0, part == _COMMON_PART
        for *_, partial_json, partial_shapes in partials:
            if wrapper and len(wrapper.walk()) >= max(
                _WRAPPER_SIZE_LIMIT, 2 * max_input_nodes
            ):
                yield build_row(shapes[0])
                wrapper, shapes, max_input_nodes, is_default = None, [], 0, False
            partial_wrapper = _from_json(partial_json)
            max_input_nodes = max(max_input_nodes, len(partial_wrapper.walk()))
            shapes += partial_shapes.tolist()
            if wrapper:
                generalise(wrapper, partial_wrapper)
            else:
                wrapper = partial_wrapper
        yield build_row(_COMMON_PART)


def _name_slots(rows: Iterator[tuple]) -> Iterator[tuple]:
    get_site = lru_cache(maxsize=128)(Site)
    for host, shape, outline, layout, wrapper in rows:
        yield host, shape, layout, list(
            get_site(wrapper).slot_names(_from_json(outline)).values()
        )


def _compute_slot_stats(outlines: DataFrame, work: Workspace) -> DataFrame:
    """Compute ``(host, slot, size, template)`` from all page ``outlines`` and their slot ids in ``names``."""
    slot_key = ["host", "slot"]
    page_count = count_distinct("page")
    slots = outlines.select("host", "page", inline(arrays_zip("names", "slots")))
    slots = slots.select("host", col("names").alias("slot"), "page", "slots.*")
    totals = slots.groupBy(*slot_key).agg(
        page_count.alias("pages"), (F.sum("size") / count("*")).alias("size")
    )
    totals = work.stage(totals, "slot-totals")

    counts = (
        slots.select(*slot_key, "page", explode("texts").alias("text"))
        .groupBy(*slot_key, "text")
        .agg(page_count.alias("n"))
    )
    recurring = work.stage(counts.filter(col("n") >= _TEMPLATE_PAGES), "recurring")
    template_texts = join_skewed(
        recurring, totals, slot_key, where=col("n") >= _TEMPLATE_SHARE * col("pages")
    )
    templates = template_texts.groupBy(*slot_key).agg(
        sort_array(collect_list("text")).alias("template")
    )
    return work.stage(
        totals.drop("pages").join(templates, slot_key, "left"), "evidence"
    )


def _extract_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    get_site = lru_cache(maxsize=128)(Site)
    for page_id, url, html, wrapper, slots in rows:
        yield page_id, url, get_site(wrapper, slots).main_text(html.decode())


class Site:
    """A host's wrapper, with the average size and template texts of each slot."""

    def __init__(self, wrapper: str | None, slots: str | None = None):
        self._wrapper = _from_json(wrapper) if wrapper else Node("page")
        self._names = compute_path_ids(self._wrapper)
        self._slots = {
            row["slot"]: (row["size"], set(row.get("template", ())))
            for row in json.loads(slots or "[]")
        }

    def slot_names(self, page: Node) -> dict[Node, int]:
        """Map each text slot of ``page`` to the matching wrapper slot's path id, or to its own if unmatched."""
        matches = dict(match_slots(self._wrapper, page))
        slots = page.text_slots()
        fallback_ids = (
            {} if all(slot in matches for slot in slots) else compute_path_ids(page)
        )
        return {
            slot: self._names[matches[slot]] if slot in matches else fallback_ids[slot]
            for slot in slots
        }

    def main_text(self, html: str) -> str:
        page = build_page_wrapper(markup.tokens(html))
        slot_sizes, template_blocks = {}, set()
        for slot, slot_id in self.slot_names(page).items():
            size, template = self._slots.get(slot_id) or (slot.characters, ())
            template_values = [
                value
                for value in slot.values
                if template and text_hash(value[1]) in template
            ]
            slot_sizes[slot] = 1.0 if len(template_values) == len(slot.values) else size
            template_blocks.update(template_values)

        layout = _Layout(page, slot_sizes)
        blocks = layout.article()
        content = [
            block
            for block in blocks
            if block not in template_blocks or block in layout.titles
        ]
        # If most of an article recurs, the host has near-duplicates of it, so don't strip it as template text.
        blocks = (
            content
            if 3 * sum(len(text) for _, text in content)
            >= sum(len(text) for _, text in blocks)
            else blocks
        )
        return "\n\n".join(text for _, text in sorted(blocks))


class _Layout:
    """Finds the article in one page's wrapper, given the average size of each text slot."""

    def __init__(self, page: Node, slot_sizes: dict[Node, float]):
        self._page = page
        self._titled: set[Node] = set()
        self._furniture: set[Node] = set()
        self._prose: dict[Node, float] = {}
        total_size = sum(slot_sizes.values())
        nodes = page.walk()
        for node in reversed(nodes):
            if tag_from_label(node.label) == "h1" or not self._titled.isdisjoint(
                node.children
            ):
                self._titled.add(node)
            text_size = slot_sizes.get(node, 0.0) + sum(
                self._prose[child] for child in node.children
            )
            # Ignore boilerplate hints such as "with-sidebar" on an element with the title and most of the text.
            if node.label[0] == BOILERPLATE_MARKER and not (
                node in self._titled and 2 * text_size > total_size
            ):
                self._furniture.add(node)
                text_size = 0.0
            self._prose[node] = text_size
        self.titles = {
            value
            for node in nodes
            if tag_from_label(node.label) == "h1"
            for value in self._blocks(node)
        }

    def fingerprint(self) -> int:
        """Hash the page's text without its boilerplate, so that duplicate pages count once."""
        return text_hash(
            "\n".join(
                text for _, text in sorted(self.titles.union(self._blocks(self._page)))
            )
        )

    def article(self) -> list[tuple[int, str]]:
        content_nodes = self._visible(self._page)
        region = self._narrowed(self._declared(content_nodes))
        blocks = self._blocks(region)
        if blocks and self.titles.isdisjoint(blocks):
            # The title often appears just before the body, or in the article's own header.
            nodes = (
                content_nodes if region is self._page else content_nodes + region.walk()
            )
            titles = self.titles.intersection(
                value for node in nodes for value in node.values
            )
            first = min(blocks)
            blocks += sorted(title for title in titles if title < first)[-1:]
        return blocks

    def _visible(self, root: Node) -> list[Node]:
        nodes = [root]
        for node in nodes:
            nodes.extend(
                child for child in node.children if child not in self._furniture
            )
        return nodes

    def _blocks(self, root: Node) -> list[tuple[int, str]]:
        return [
            value
            for node in self._visible(root)
            if node.label == TEXT
            for value in node.values
        ]

    def _declared(self, content_nodes: list[Node]) -> Node:
        """Return the best ``<article>`` or ``<main>`` element, skipping teasers, or the page if none qualifies."""

        def has_enough_text(node: Node) -> bool:
            return self._prose[node] > (
                0
                if node in self._titled
                else 0.2 * node.occurrences * self._prose[self._page]
            )

        for tag in ("article", "main"):
            candidates = [
                node
                for node in content_nodes
                if tag_from_label(node.label) == tag and has_enough_text(node)
            ]
            if candidates:
                return max(
                    candidates,
                    key=lambda node: (node in self._titled, self._prose[node]),
                )
        return self._page

    def _narrowed(self, node: Node) -> Node:
        """Descend while one child container dominates and little text lies outside the child containers."""
        while tag_from_label(node.label) != "article":
            containers = [
                child
                for child in node.children
                if tag_from_label(child.label) in CONTAINER_TAGS
            ]
            weights = {
                child: self._prose[child] * (4 if child in self._titled else 1)
                for child in containers
            }
            best = max(containers, key=weights.get, default=None)
            non_container_size = self._prose[node] - sum(
                self._prose[child] for child in containers
            )
            if (
                best is None
                or tag_from_label(best.label) == "section"
                or 5 * non_container_size >= self._prose[best]
            ):
                break
            if 3 * weights[best] < 2 * sum(weights.values()):
                break
            node = best
        return node
