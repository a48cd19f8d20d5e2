"""Extract the main text of web pages using per-host voting on content paths.

Scoring a single page is unreliable, since comments or a legal notice may be longer than the
article. Pages on the same host share a template, so each page votes for the path of its
highest-scoring container. Spark aggregates the votes by host, and a second pass extracts each
page's text using its host's top paths.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    lower,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from marketframe.llm.batches import map_slices, slices
from marketframe.llm.columns import sanitize_text
from marketframe.llm.html_blocks import CONTAINER_TAGS, Element, Page
from marketframe.llm.staging import scratch_tables, stage
from marketframe.operators.skew import salted_join
from marketframe.shipping import register_module_by_value

register_module_by_value(__name__)

# Minimum fraction of a host's votes needed to select a path. Allows several templates per host.
MIN_VOTE_RATIO = 0.1
PAGES_PER_TASK = 2000

# Fraction of a container's score propagated to its parent, so a wrapper scores highest only if
# the text is spread across its children.
PARENT_SCORE_WEIGHT = 0.5
# Link density above which a list or container is classified as a menu.
MENU_LINK_DENSITY = 0.75
MENU_TAGS = (CONTAINER_TAGS - {"article", "td"}) | {"ul", "ol"}
# Paths can collide for containers with no class or id, so require this fraction of the top score.
UNNAMED_RATIO = 0.5
# A container with a headline counts as an article if one child has this fraction of its text.
BODY_RATIO = 0.8

PATH_VOTE_TYPE = pa.struct(
    {"path": pa.string(), "text": pa.binary(), "chars": pa.int32()}
)


def extract_main_text(
    pages: DataFrame, winning_share: float = MIN_VOTE_RATIO
) -> DataFrame:
    """Add or replace a ``text`` column with each page's main content, given ``url`` and ``html``.

    The text contains the article's blocks in document order, one per line, with character
    references decoded and whitespace collapsed. It includes the headline and excludes menus, page
    headers and footers, sidebars, notices, ads, forms, scripts and comments.

    Null or empty HTML produces empty text. Pages are parsed in full regardless of length or nesting
    depth. A page with no host, or with none of its host's paths, falls back to its highest-scoring
    container, taking the first on ties. Duplicate rows and other columns are preserved, and empty
    input produces empty output.
    """
    rows = pages.select(_host("url").alias("host"), struct("*").alias("row"))
    content_paths = find_content_paths(pages, winning_share)
    salt_hash = xxhash64("row.url", "row.html")
    joined = salted_join(
        rows, content_paths, "host", "pages", salt_hash, PAGES_PER_TASK
    )
    text = arrow_udf(_extract_batches, "string")(sanitize_text("row.html"), "paths")
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def find_content_paths(
    pages: DataFrame, winning_share: float = MIN_VOTE_RATIO
) -> DataFrame:
    """Return each ``host`` with its ``pages`` count and content ``paths``, by descending votes.

    A path gets one vote per distinct text, so duplicate pages and site-wide notices cannot inflate
    its count. Ties are broken by longest text. Pages without a host are excluded from voting.
    """
    vote = map_slices(
        sanitize_text("html"),
        _compute_path_votes,
        "struct<path:string,text:binary,chars:int>",
    )
    votes = pages.select(_host("url").alias("host"), vote.alias("ballot"))
    counts = votes.groupBy("host", "ballot.path").agg(
        count("*").alias("pages"),
        count_distinct("ballot.text").alias("votes"),
        F.max("ballot.chars").alias("chars"),
    )
    with scratch_tables(pages.sparkSession) as save:
        return stage(_select_top_paths(save(counts), winning_share))


def _select_top_paths(counts: DataFrame, winning_share: float) -> DataFrame:
    host_window = Window.partitionBy("host")
    totals = counts.groupBy("host").agg(
        F.sum("pages").alias("pages"), F.sum("votes").alias("all")
    )
    rank = row_number().over(host_window.orderBy(desc("votes"), desc("chars"), "path"))
    top_paths = counts.withColumn("place", rank).filter(
        col("place") <= int(1 / winning_share)
    )
    candidates = sort_array(collect_list(struct("place", "votes", "path"))).alias(
        "leaders"
    )

    def is_eligible(candidate: Column) -> Column:
        meets_threshold = candidate.votes >= greatest(
            col("all") * winning_share, lit(1)
        )
        return meets_threshold & (col("host") != "")

    ranked = totals.join(top_paths.groupBy("host").agg(candidates), "host")
    return ranked.select(
        "host", "pages", F.filter("leaders", is_eligible)["path"].alias("paths")
    )


class ScoredPage:
    """A parsed page with each container scored by the amount of non-link text in its subtree."""

    def __init__(self, html: str):
        self._page = Page(html)
        self._dropped = _find_boilerplate(self._page)
        self._scores = {}
        chars, link_chars, score, max_child_chars = (defaultdict(int) for _ in range(4))
        h1_parents = {
            block.parent for block, _, _ in self._page.blocks if block.tag == "h1"
        }
        for block, text, block_link_chars in self._page.blocks:
            chars[block] += len(text)
            link_chars[block] += block_link_chars
            score[block] += max(1, len(text) - block_link_chars)
        for element in reversed(self._page.elements):
            parent = element.parent
            is_container = element.tag in CONTAINER_TAGS
            if (
                element.tag in MENU_TAGS
                and link_chars[element] > MENU_LINK_DENSITY * chars[element]
            ):
                self._dropped.add(element)
            if element in self._dropped:
                continue
            has_body = (
                is_container and max_child_chars[element] >= BODY_RATIO * chars[element]
            )
            if element.tag == "article" or (has_body and element in h1_parents):
                score[element] = max(
                    score[element], chars[element] - link_chars[element]
                )
            if is_container or parent is None:
                self._scores[element] = score[element]
            chars[parent] += chars[element]
            link_chars[parent] += link_chars[element]
            score[parent] += score[element] * (
                PARENT_SCORE_WEIGHT if is_container else 1
            )
            max_child_chars[parent] = max(max_child_chars[parent], chars[element])

    def best_path(self) -> str | None:
        """Return the path of the top-scoring container outside boilerplate and menus, or None."""
        content = self._below({self._page.elements[0]})
        candidates = [
            el for el in reversed(self._scores) if self._scores[el] and el in content
        ]
        return max(candidates, key=self._scores.get).path if candidates else None

    def text(self, paths: Sequence[str] = ()) -> str:
        """Extract the text under the first matching path, falling back to the page's best path."""
        by_path = defaultdict(list)
        for element in self._scores:
            by_path[element.path].append(element)
        path = next((path for path in paths if path in by_path), None)
        matches = by_path[self.best_path() if path is None else path]
        min_score = UNNAMED_RATIO * max(map(self._scores.get, matches), default=0)
        content = self._below(
            {el for el in matches if el.named or self._scores[el] >= min_score}
        )
        blocks = self._page.blocks
        return "\n".join(
            text for el, text, _ in blocks if el in content and not el.in_header
        )

    def _below(self, containers: set[Element]) -> set[Element]:
        """Return the containers and their descendants, skipping boilerplate and menu subtrees."""
        content = set(containers)
        for element in self._page.elements:
            if element.parent in content and element not in self._dropped:
                content.add(element)
        return content


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the boilerplate elements to exclude from the article.

    Some sites wrap the whole page in a form or in a container named after its sidebar. Such a
    wrapper is kept if it contains most of the text and an ``h1`` or ``main`` element.
    """
    chars = defaultdict(int)
    landmark_ancestors = set()
    for block, text, block_link_chars in page.blocks:
        chars[block] += 0 if block.tag == "h1" else len(text) - block_link_chars
    for element in reversed(page.elements):
        chars[element.parent] += chars[element]
        if element.tag in ("h1", "main") or element in landmark_ancestors:
            landmark_ancestors.add(element.parent)
    wrappers = {
        element
        for element in landmark_ancestors - {None}
        if (element.tag in CONTAINER_TAGS or element.tag == "form")
        and 2 * chars[element] > chars[None]
    }
    return {
        element for element in page.elements if element.furniture is element
    } - wrappers


def _host(url_col: str) -> Column:
    host_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
    return regexp_extract(lower(sanitize_text(url_col)), host_pattern, 1)


def _compute_path_votes(pages: pa.Array) -> pa.Array:
    votes = []
    for html in pages.to_pylist():
        page = ScoredPage(html)
        text = page.text([path := page.best_path()])
        votes.append(
            (path, xxh64_digest(text.encode()), len(text)) if text else (None, None, 0)
        )
    return pa.array(votes, PATH_VOTE_TYPE)


def _extract_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for pages, host_paths in batches:
        for chunk in slices(pages):
            pairs = zip(
                pages[chunk].to_pylist(), host_paths[chunk].to_pylist(), strict=True
            )
            yield pa.array(
                [ScoredPage(html).text(paths) for html, paths in pairs], pa.string()
            )
