"""Main text extraction for web pages, by diffing each page against its nearest neighbour.

Pages with similar URLs on the same host share a template. Each page is aligned with the page whose
path is closest to its own, and the lines in their longest common subsequence (LCS) are removed.
This does not require semantic markup.

The unshared text locates the main content, and markup only refines it. Markup rules remove
boilerplate that varies between pages, such as ads and comments, and narrow the page to an article
or main region that contains enough of the unshared text. A weak signal, such as a form or a partial
class name match, only excludes an element that contains at most half of that text. Paragraphs in
the main article are kept even if they also appear in the neighbouring article.

Neighbours come from one range-partitioned sort of all URLs, so a large host spans many tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape
from itertools import compress
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.llm.batches import Batches, rebatch_by_text_size
from poiscape.llm.columns import sanitize_text
from poiscape.operators.skew import skew_aware_join, with_next_row
from poiscape.workspace import discard, staged

# Captures the host and the path with its query, skipping the scheme, user info, "www." and port.
_URL_PATTERN = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*([^#]*)"

# Matches one markup token. Unclosed markup runs to the end of the page, as in a browser.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea)(?=[\s>])(?![^>]*/>).*?(?:</(?P=raw)[^>]*>?|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# A numeric character reference that is too long to be valid and that Python may refuse to convert.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,}")

# HTML tags grouped by their role in text extraction.
_INVISIBLE_TAGS = {"template", "noscript", "svg", "iframe", "object"}
_CONTROL_TAGS = {"button", "select", "datalist", "audio", "video", "canvas"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "menu", "dialog"}
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_HEADING_AND_SECTION_TAGS = _HEADING_TAGS | {"section"}
_PROSE_TAGS = _HEADING_TAGS | set(
    "p li dt dd td th pre blockquote caption figcaption".split()
)
_LAYOUT_TAGS = set(
    "address article body br details div dl figure hr main ol section summary".split()
)
_BLOCK_TAGS = (
    _BOILERPLATE_TAGS
    | _PROSE_TAGS
    | _LAYOUT_TAGS
    | {"center", "fieldset", "form", "table", "tr", "ul"}
)

# ARIA roles and class or id words that indicate boilerplate.
_BOILERPLATE_NAMES = set("""
    ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer masthead menu nav navbar navigation newsletter
    notice pagination popup promo related replies reply search share sidebar social sponsor
    sponsored subscribe widget
    """.split())
# Words that only describe position or container type, as in "top-ad" or "comments-area".
_GENERIC_NAMES = set("""
    area bar block bottom box buttons container global inner left link links list main outer page
    post posts primary reader right secondary section site slot top unit user wrap wrapper
    """.split())
# Minimum fraction of the unshared text for an article or main region to count as the main content.
_FAIR_SHARE = 0.2
# Class names that describe a wrapper or the topic of a post, as in "has-sidebar" or "tag-cookies".
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the number of lines removed as shared with its neighbour."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    extracted = extract_main_text(pages)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_shared")


def extract_main_text(pages: DataFrame, duplicate_threshold: float = 0.95) -> DataFrame:
    """Extract ``text`` and the ``n_shared`` line count from ``html``, with ``page_id`` and ``url``.

    The text is the remaining blocks joined by newlines. A neighbour that contains all of it, or
    more than ``duplicate_threshold`` of it and little else, is a duplicate and cannot identify the
    template, so the other neighbour is tried. A page with no usable neighbour, or no host in its
    URL, is cleaned using markup alone. Rows with the same host and path are not each other's
    neighbours, and each gets a result. Null HTML yields an empty string, pages are never truncated,
    other columns are ignored, and empty input returns no rows.
    """
    url = sanitize_text("url")
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.lower(host).alias("host"),
        path.alias("path"),
        sanitize_text("html").alias("html"),
    )

    def diff_pages(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, "html"):
            results = [
                _extract_page_text(
                    page["html"],
                    page["path"],
                    page["neighbours"] or [],
                    duplicate_threshold,
                )
                for page in batch.select(["html", "path", "neighbours"]).to_pylist()
            ]
            texts, n_shared = map(list, zip(*results))
            columns = [batch["page_id"], batch["url"], texts, n_shared]
            yield pa.record_batch(columns, ["page_id", "url", "text", "n_shared"])

    compressed = pages.withColumn("html", _compress_html(F.col("html")))
    with_neighbours = skew_aware_join(
        compressed, _find_neighbour_pages(pages), ["host", "path"], "left"
    )
    return with_neighbours.mapInArrow(
        diff_pages, "page_id long, url string, text string, n_shared long"
    )


def lcs_mask(items: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return a mask of the ``items`` in an LCS with ``other``, in linear space (Hirschberg)."""
    mask = np.zeros(len(items), bool)
    stack = [(np.flatnonzero(np.isin(items, other)), other[np.isin(other, items)])]
    while stack:
        indices, remaining = stack.pop()
        for _ in ("front", "back"):
            size = min(len(indices), len(remaining))
            prefix_len = np.append(
                items[indices[:size]] == remaining[:size], False
            ).argmin()
            mask[indices[:prefix_len]] = True
            indices = indices[prefix_len:][::-1]
            remaining = remaining[prefix_len:][::-1]
        if len(indices) == 1:
            mask[indices] = items[indices[0]] in remaining
        elif len(indices) and len(remaining):
            head, tail = np.array_split(indices, 2)
            suffix_lengths = _lcs_lengths(items[tail[::-1]], remaining[::-1])
            lengths = _lcs_lengths(items[head], remaining) + suffix_lengths[::-1]
            stack += zip((head, tail), np.split(remaining, [lengths.argmax()]))
    return mask


def _lcs_lengths(items: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``items`` with each prefix of ``other``."""
    lengths = np.zeros(len(other) + 1, np.int32)
    for item in items:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (other == item))
        )
    return lengths


def _find_neighbour_pages(pages: DataFrame) -> DataFrame:
    """Return the path and line hashes of each URL's previous and next page on the same host."""

    @F.arrow_udf("binary")
    def hash_page_lines(htmls: pa.Array) -> pa.Array:
        hashes = (
            _hash_lines(parse_text_lines(html.as_py())).tobytes() for html in htmls
        )
        return pa.array(hashes, pa.binary())

    page_hashes = pages.filter(F.col("host") != "").withColumn(
        "lines", hash_page_lines("html")
    )
    page_hashes = staged(
        page_hashes.groupBy("host", "path").agg(F.max("lines").alias("lines"))
    )
    adjacent_pairs = with_next_row(
        page_hashes.filter(F.length("lines") > 0), ["host"], ["path"]
    )
    forwards = F.struct("path", F.struct("next.path", "next.lines").alias("other"))
    backwards = F.struct("next.path", F.struct("path", "lines").alias("other"))
    pairs_by_url = adjacent_pairs.select(
        "host", F.inline(F.array(forwards, backwards))
    ).groupBy("host", "path")
    neighbours = staged(
        pairs_by_url.agg(F.sort_array(F.collect_list("other")).alias("neighbours"))
    )
    discard(page_hashes)
    return neighbours


def _compress_html(html: Column) -> Column:
    """Compress HTML with Zstandard, which shuffles a third less data than Spark's default codec."""

    @F.arrow_udf("binary")
    def compress_pages(pages: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor()
        return pa.array(
            (compressor.compress(page.as_buffer()) for page in pages), pa.binary()
        )

    return compress_pages(html)


def _hash_lines(lines: Sequence[Line]) -> np.ndarray:
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(line.text.encode()) for line in lines), "<u8"
    )


def _extract_page_text(
    html: bytes, path: str, neighbours: list[dict], duplicate_threshold: float
) -> tuple[str, int]:
    page = _read(zstandard.decompress(html).decode())
    if not page.lines:
        return "", 0
    texts, *features = zip(*page.lines)
    lines = Line(texts, *map(np.array, features))
    # Fall back to an article nested in boilerplate if the page has no other content.
    eligible = lines.furniture == 0
    if not eligible.any() and lines.depth.any():
        eligible = (lines.depth > 0) & (
            lines.furniture == lines.furniture[lines.depth > 0].min()
        )
    sizes = np.fromiter(map(len, texts), int) * eligible

    is_shared = _find_template_lines(
        _hash_lines(page.lines), sizes, path, neighbours, duplicate_threshold
    )
    unshared_sizes = sizes * (~is_shared & ~lines.is_link)
    eligible &= _find_content_elements(page.suspects, lines.suspect, unshared_sizes)[
        lines.suspect
    ]
    region_sizes = [
        unshared_sizes[eligible & (lines.depth >= depth)].sum() for depth in range(3)
    ]
    depth = max(
        d
        for d in {0, *lines.depth[eligible & ~is_shared]}
        if region_sizes[d] >= _FAIR_SHARE * region_sizes[0]
    )

    is_content = eligible & (lines.depth >= depth)
    is_removed = is_shared & ~(is_content & lines.is_prose & (depth == 2))
    return "\n".join(compress(texts, is_content & ~is_removed)), int(is_removed.sum())


def _find_template_lines(
    hashes: np.ndarray,
    sizes: np.ndarray,
    path: str,
    neighbours: list[dict],
    duplicate_threshold: float,
) -> np.ndarray:
    """Return a mask of the lines that align with the nearest non-duplicate neighbour."""
    for neighbour in sorted(
        neighbours, key=lambda page: -len(commonprefix([path, page["path"]]))
    ):
        neighbour_hashes = np.frombuffer(neighbour["lines"], "<u8")
        is_shared = lcs_mask(hashes, neighbour_hashes)
        is_duplicate = sizes[
            is_shared
        ].sum() > duplicate_threshold * sizes.sum() and 2 * is_shared.sum() > len(
            neighbour_hashes
        )
        if sizes[~is_shared].any() and not is_duplicate:
            return is_shared
    return np.zeros(len(hashes), bool)


def _find_content_elements(
    parents: list[int], suspect_ids: np.ndarray, unshared_sizes: np.ndarray
) -> np.ndarray:
    """Flag the page (index 0) and each suspected boilerplate element with most unshared text."""
    subtree_sizes = np.bincount(suspect_ids, unshared_sizes, len(parents))
    for suspect_id in range(len(parents) - 1, 0, -1):
        subtree_sizes[parents[suspect_id]] += subtree_sizes[suspect_id]
    return np.append(True, 2 * subtree_sizes[1:] > subtree_sizes[0])


class Line(NamedTuple):
    """The text of one block, with character references decoded and whitespace collapsed.

    ``depth`` is 2 inside an article, 1 inside the main region only, and otherwise 0. ``furniture``
    counts the enclosing boilerplate elements, such as menus, ads and comments.
    ``suspect`` is the index of the innermost suspected boilerplate element, or 0 if there is none.
    """

    text: str
    depth: int
    furniture: int
    suspect: int
    is_prose: bool
    is_link: bool


class _Element(NamedTuple):
    tag: str = ""
    depth: int = 0
    furniture: int = 0
    suspect: int = 0
    is_prose: bool = False
    is_link: bool = False
    is_hidden: bool = False


def parse_text_lines(html: str) -> list[Line]:
    """Return a page's non-empty text blocks in order. Parsing of malformed HTML is best-effort."""
    return _read(html).lines


def _read(html: str) -> _LineReader:
    reader, position = _LineReader(), 0
    for markup in _MARKUP.finditer(html):
        reader.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            reader.end_tag(markup["tag"].lower())
        elif markup["tag"]:
            reader.start_tag(markup["tag"].lower(), markup["attributes"])
    reader.add_text(html[position:])
    reader.end_line()
    return reader


class _LineReader:
    def __init__(self) -> None:
        self.lines: list[Line] = []
        # For each suspected boilerplate element, the index of its nearest suspected ancestor.
        self.suspects = [0]
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holders: list[_Element] = []

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        if tag in _VOID_TAGS or attributes.endswith("/"):
            return
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag == "a" or (tag in _PROSE_TAGS and tag == self._open[-1].tag):
            self._close(tag)
        parent = self._open[-1]
        self._open.append(
            _build_child_element(
                parent, tag, attributes, next_suspect=len(self.suspects)
            )
        )
        if self._open[-1].suspect == len(self.suspects):
            self.suspects.append(parent.suspect)
        self._open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def add_text(self, raw: str) -> None:
        if raw and not self._open[-1].is_hidden:
            self._pieces.append(unescape(_OVERLONG_CHAR_REF.sub("&#xFFFD", raw)))
            if self._pieces[-1].strip():
                self._holders.append(self._open[-1])

    def end_line(self) -> None:
        if self._holders:
            text = " ".join("".join(self._pieces).split())
            boilerplate_depth = min(element.furniture for element in self._holders)
            suspect_id = min(element.suspect for element in self._holders)
            is_prose = any(
                element.is_prose and not element.is_link for element in self._holders
            )
            is_link = all(element.is_link for element in self._holders)
            depth = self._holders[0].depth
            self.lines.append(
                Line(text, depth, boilerplate_depth, suspect_id, is_prose, is_link)
            )
        self._pieces, self._holders = [], []

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        if self._open_tags[tag]:
            while (closed := self._open.pop().tag) != tag:
                self._open_tags[closed] -= 1
            self._open_tags[tag] -= 1


def _match_boilerplate_names(attribute: str) -> tuple[bool, bool]:
    """Return whether an attribute has a strong boilerplate match, and whether it has any match."""
    names = _DESCRIPTIVE_CLASS.sub("", attribute).split()
    word_sets = (set(re.findall("[a-z]+", name)) for name in names)
    match_qualifiers = [
        words - _BOILERPLATE_NAMES for words in word_sets if words & _BOILERPLATE_NAMES
    ]
    return any(qualifiers <= _GENERIC_NAMES for qualifiers in match_qualifiers), bool(
        match_qualifiers
    )


def _build_child_element(
    parent: _Element, tag: str, raw_attributes: str, next_suspect: int
) -> _Element:
    pairs = _ATTRIBUTE.findall(raw_attributes.lower())
    attributes = {name: value.strip("\"'") for name, value in pairs}
    landmark = attributes.get("role") or tag
    is_article = landmark == "article" or attributes.get("itemprop") == "articlebody"
    depth = 2 if is_article else int(landmark == "main")
    is_page = tag in ("html", "body") or depth == 1

    is_boilerplate = tag in _BOILERPLATE_TAGS and not (
        tag == "header" and parent.depth > 0
    )
    is_suspect = tag == "form"
    for name in attributes.keys() & {"class", "id", "role"}:
        has_strong_match, has_match = _match_boilerplate_names(attributes[name])
        # Heading and section ids are generated from their titles, so they can match by accident.
        is_boilerplate |= has_strong_match and not (
            name == "id" and tag in _HEADING_TAGS
        )
        is_suspect |= has_match and not (
            name == "id" and (parent.depth > 0 or tag in _HEADING_AND_SECTION_TAGS)
        )
    return _Element(
        tag,
        max(parent.depth, depth),
        0 if is_page else parent.furniture + is_boilerplate,
        0 if is_page else next_suspect if is_suspect else parent.suspect,
        tag in _PROSE_TAGS
        or is_article
        or (parent.is_prose and tag not in _BLOCK_TAGS),
        parent.is_link or tag == "a",
        parent.is_hidden
        or tag in _INVISIBLE_TAGS
        or tag in _CONTROL_TAGS
        or "hidden" in attributes,
    )
