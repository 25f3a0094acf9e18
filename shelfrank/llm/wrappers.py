"""Main-text extraction by wrapper induction.

Each page is aligned with its host's representative layout, whose nodes are the template slots.
Text that is constant in a slot across the host's pages is boilerplate. Among the variable slots,
the subtree with most of the prose is the main content; the rest are rotating ads, teasers and
similar elements.

To avoid data skew, pages are never grouped by host. Each is aligned independently and Spark
aggregates the counts, so a host with a third of all pages costs no more per page than any other.
"""

import json
from collections import Counter
from collections.abc import Mapping
from functools import cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from shelfrank.llm.dom import (
    CONTAINER_TAGS,
    Layout,
    Page,
    align_layout,
    get_children,
    get_tag,
)
from shelfrank.llm.frames import (
    join_with_auto_broadcast,
    apply_batch_udf,
    apply_row_udf,
    temp_column_name,
    sanitize_text,
)
from shelfrank.llm.urls import url_host
from shelfrank.session import materialize

_OUTLINE_SCHEMA = (
    "layout string, blocks array<struct<node: int, digest: long, prose: long>>"
)


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _build_outline(page: Page) -> tuple[str, list[tuple[int, int, int]]]:
    blocks = {
        (block.node, _hash_text(block.text)): block.prose for block in page.blocks
    }
    return json.dumps(page.layout), [(*key, prose) for key, prose in blocks.items()]


def _align_layouts(layouts: pa.Array, templates: pa.Array) -> pa.Array:
    align_cached = cache(
        lambda layout, template: align_layout(json.loads(layout), json.loads(template))
    )
    slots = list(map(align_cached, layouts.to_pylist(), templates.to_pylist()))
    return pa.array(slots, pa.list_(pa.int32()))


def find_content_slot(layout: Layout, char_counts: Mapping[int, int]) -> int:
    """Return the innermost container holding most of the non-boilerplate text in `char_counts`.

    Traversal stops at an `article` or at a node that directly contains prose.
    """
    totals = [char_counts.get(node, 0) for node in range(len(layout))]
    for node in range(len(layout) - 1, 0, -1):
        totals[layout[node][0]] += totals[node]
    tags = [get_tag(label) for _, label in layout]
    children = get_children(layout)
    node = 0
    while tags[node] != "article":
        containers = [
            child for child in children[node] if tags[child] in CONTAINER_TAGS
        ]
        body_chars = totals[node] - sum(
            totals[n] for n in children[node] if tags[n] == "h1"
        )
        largest = max(containers, key=totals.__getitem__, default=None)
        has_own_text = (
            sum(totals[container] for container in containers) < 0.9 * body_chars
        )
        if largest is None or has_own_text or 2 * totals[largest] <= body_chars:
            break
        node = largest
    return node


class _Wrapper:
    """A host's deserialized template, used to extract text from its pages."""

    def __init__(self, wrapper_json: str | None) -> None:
        wrapper = json.loads(wrapper_json or "{}")
        slots = wrapper.get("slots", [])
        self.template = json.loads(wrapper.get("template", "[]"))
        self.constants = {
            (slot["slot"], digest) for slot in slots for digest in slot["constants"]
        }
        char_counts = {slot["slot"]: slot["varying"] for slot in slots}
        self.content = (
            find_content_slot(self.template, char_counts) if self.template else None
        )
        self._aligned = cache(
            lambda layout: align_layout(layout, self.template or layout)
        )

    def main_text(self, page: Page) -> str:
        """Return the non-boilerplate text in the content slot and in any `h1` on the page."""
        slots = self._aligned(tuple(page.layout))
        blocks = [
            b
            for b in page.blocks
            if (slots[b.node], _hash_text(b.text)) not in self.constants
        ]
        if self.content in slots:
            content_nodes = {slots.index(self.content)}
        else:
            char_counts: Counter[int] = Counter()
            for block in blocks:
                char_counts[block.node] += block.prose
            content_nodes = {find_content_slot(page.layout, char_counts)}
        for node, (parent, label) in enumerate(page.layout):
            if parent in content_nodes or get_tag(label) == "h1":
                content_nodes.add(node)
        return "\n".join(block.text for block in blocks if block.node in content_nodes)


def induce_wrappers(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    *,
    hints: bool = True,
    min_pages: int = 3,
    slot_share: float = 0.8,
    host_share: float = 0.2,
) -> DataFrame:
    """Learn one `wrapper` per `host` from all its pages. Pages with identical text count once.

    A text block is boilerplate if it appears in the same slot on at least `min_pages` pages,
    `slot_share` of the pages that fill the slot, and `host_share` of the host's pages. URLs without
    a host are grouped under the empty string. See `Page` for `hints`.
    """
    sanitized_html = sanitize_text(pages[html])
    outline = apply_row_udf(
        lambda markup: _build_outline(Page(markup, hints)),
        _OUTLINE_SCHEMA,
        sanitized_html,
    )
    outlines = (
        pages.select(url_host(pages[url]).alias("host"), outline.alias("outline"))
        .select("host", "outline.*")
        .filter(size("blocks") > 0)
    )
    outlines = materialize(outlines.distinct(), "outlines")

    scored_layout = struct(col("count") * length("layout"), "layout")
    hosts = (
        outlines.groupBy("host", "layout")
        .count()
        .groupBy("host")
        .agg(
            F.max(scored_layout)["layout"].alias("template"),
            F.sum("count").alias("host_pages"),
        )
    )
    hosts = materialize(hosts, "templates")
    slots = apply_batch_udf(
        _align_layouts, "array<int>", col("layout"), col("template")
    )
    aligned = join_with_auto_broadcast(outlines, hosts, ["host"]).withColumn(
        "slots", slots
    )

    filled_slots = array_distinct(
        transform("blocks", lambda block: get("slots", block["node"]))
    )
    slot_page_counts = (
        aligned.select("host", explode(filled_slots).alias("slot"))
        .groupBy("host", "slot")
        .agg(count("*").alias("slot_pages"))
    )
    text_stats = (
        aligned.select("host", "host_pages", "slots", inline("blocks"))
        .groupBy("host", "host_pages", get("slots", "node").alias("slot"), "digest")
        .agg(count("*").alias("pages"), F.sum("prose").alias("prose"))
    )
    is_boilerplate = col("pages") >= greatest(
        lit(min_pages), slot_share * col("slot_pages"), host_share * col("host_pages")
    )
    profiles = (
        join_with_auto_broadcast(
            text_stats, materialize(slot_page_counts, "slots"), ["host", "slot"]
        )
        .groupBy("host", "slot")
        .agg(
            F.sum(when(is_boilerplate, 0).otherwise(col("prose"))).alias("varying"),
            # Boilerplate repeats on most pages, so this list holds about one page's worth of blocks.
            array_sort(collect_list(when(is_boilerplate, col("digest")))).alias(
                "constants"
            ),
        )
        .groupBy("host")
        .agg(
            array_sort(collect_list(struct("slot", "varying", "constants"))).alias(
                "slots"
            )
        )
    )
    wrapper = to_json(struct("template", "slots")).alias("wrapper")
    return materialize(hosts.join(profiles, "host").select("host", wrapper), "wrappers")


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame,
    url: str = "url",
    html: str = "html",
    output: str = "text",
    *,
    hints: bool = True,
) -> DataFrame:
    """Add each page's main text as `output`, replacing any existing column of that name.

    Blocks are emitted in document order, one per line, with character references decoded and
    whitespace collapsed. If a page lacks its host's content slot, or the host has no wrapper,
    extraction falls back to the page's own layout. Null HTML and pages without content yield an
    empty string. Duplicate rows are preserved.
    """

    def extract_batch(html_batch: pa.Array, wrapper_batch: pa.Array) -> pa.Array:
        load_wrapper = cache(_Wrapper)
        pairs = zip(html_batch.to_pylist(), wrapper_batch.to_pylist(), strict=True)
        return pa.array(
            [load_wrapper(w).main_text(Page(h, hints)) for h, w in pairs], pa.string()
        )

    host_col = temp_column_name()
    wrapper_col = temp_column_name()
    wrapper_lookup = wrappers.select("host", "wrapper").toDF(host_col, wrapper_col)
    joined = join_with_auto_broadcast(
        pages.withColumn(host_col, url_host(pages[url])),
        wrapper_lookup,
        [host_col],
        "left",
    )
    text = apply_batch_udf(
        extract_batch, "string", sanitize_text(pages[html]), col(wrapper_col)
    )
    return joined.withColumn(output, text).drop(host_col, wrapper_col)
