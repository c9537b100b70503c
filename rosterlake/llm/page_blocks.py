"""Split HTML into leaf text blocks and compute a feature bitmask for each."""

import html
import re
from bisect import bisect_right
from collections import Counter
from typing import NamedTuple

# Attribute that labels an element's text in training pages: "1" is main text and "0" is not.
LABEL_ATTRIBUTE = "data-main"

# Maps each page region to its semantic tags and the keywords that identify it in a class, id or
# role. If an element matches several regions, the first one listed takes precedence.
_PAGE_REGIONS = {
    "hidden": ("dialog", "hidden"),
    "comments": (
        "",
        "comment comments reply replies respond responses discussion reactions",
    ),
    "advert": (
        "",
        "ad ads advert adverts advertisement advertising sponsor sponsored promo banner",
    ),
    "notice": (
        "",
        "notice cookie cookies consent alert popup modal newsletter subscribe signup",
    ),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager skip",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget complementary related share social tags",
    ),
    "footer": ("footer", "footer foot contentinfo copyright legal colophon"),
    "control": ("button select label legend", "search login"),
    "header": ("header", "header masthead topbar"),
    "form": ("form", "form"),
    "article": ("article", "article post entry story"),
    "main": ("main", "main content"),
}
_CONTAINER_TAGS = "div section table center details fieldset figure"
_LEAF_TAGS = "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd tr td th caption blockquote pre figcaption address"
_LENGTH_THRESHOLDS = (12, 30, 80, 200, 500)

FEATURES = (
    "bias",
    *(f"within {region}" for region in _PAGE_REGIONS),
    *(f"nearest {region}" for region in _PAGE_REGIONS),
    *(f"under {tag}" for tag in _LEAF_TAGS.split()),
    *(f"length {bucket}" for bucket in range(len(_LENGTH_THRESHOLDS) + 1)),
    "some links",
    "mostly links",
    "ends a sentence",
    "copyright sign",
    "in the densest container",
    "below the densest container",
    "outside the page's article",
    "header of an article",
    "unmarked",
    "unmarked and mostly links",
    "unmarked and away from the densest container",
)

_FEATURE_BITS = {name: 1 << index for index, name in enumerate(FEATURES)}
_NEAREST_REGION_MASK = sum(
    _FEATURE_BITS[f"nearest {region}"] for region in _PAGE_REGIONS
)
_CONTENT_MASK = _FEATURE_BITS["nearest article"] | _FEATURE_BITS["nearest main"]
_BOILERPLATE_MASK = sum(
    _FEATURE_BITS[f"within {region}"]
    for region in list(_PAGE_REGIONS)[: list(_PAGE_REGIONS).index("header")]
)
_LENGTH_BITS = [
    _FEATURE_BITS[f"length {bucket}"] for bucket in range(len(_LENGTH_THRESHOLDS) + 1)
]
_LEAF_BITS = {tag: _FEATURE_BITS[f"under {tag}"] for tag in _LEAF_TAGS.split()}
_REGION_BY_TAG = {
    tag: region for region, (tags, _) in _PAGE_REGIONS.items() for tag in tags.split()
}
_REGION_BY_KEYWORD = {
    keyword: region
    for region, (_, keywords) in _PAGE_REGIONS.items()
    for keyword in keywords.split()
}
_BLOCK_TAGS = {*_CONTAINER_TAGS.split(), *_LEAF_BITS, *_REGION_BY_TAG}
_UNSTACKED_TAGS = set(
    "html head body meta link base img input hr source track wbr area col".split()
)
# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"button", "select", "label"},
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th", "tr"}),
}

_TAG_BODY = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe|svg(?![^>]*/>))(?=[\s/>])"
    r".*?(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_TAG_BODY})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER = re.compile(r"(?<!\S)(?:has|with|no)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A leaf text block. ``continues`` is true if the previous block has the same container."""

    text: str
    features: int
    continues: bool
    is_labelled_main: bool


class _Element(NamedTuple):
    tag: str
    features: int
    container: int
    is_labelled_main: bool


def extract_leaf_blocks(page_html: str) -> list[Block]:
    """Return text blocks in document order, with HTML entities decoded and whitespace collapsed.

    Scripts, styles, titles and HTML comments are skipped. Malformed markup never raises an error.
    """
    runs, parent_ids = _parse_text_runs(page_html)
    text_density = Counter()
    for text, link_chars, element in runs:
        if not element.features & _BOILERPLATE_MASK:
            text_density[element.container] += len(text) - link_chars
    densest_container = max(text_density, key=text_density.get, default=0)
    in_densest_subtree = [densest_container == 0]
    for container in range(1, len(parent_ids)):
        in_densest_subtree.append(
            container == densest_container or in_densest_subtree[parent_ids[container]]
        )
    article_bit = _FEATURE_BITS["within article"]
    has_article = any(
        run[2].features & (article_bit | _BOILERPLATE_MASK) == article_bit
        for run in runs
    )

    blocks, prev_container = [], None
    for text, link_chars, (_, features, container, is_labelled_main) in runs:
        is_mostly_links = 2 * link_chars > len(text)
        is_unmarked = not features & _CONTENT_MASK
        indicators = {
            "bias": True,
            "some links": link_chars,
            "mostly links": is_mostly_links,
            "ends a sentence": text[-1] in ".!?",
            "copyright sign": "©" in text,
            "in the densest container": container == densest_container,
            "below the densest container": in_densest_subtree[container],
            "outside the page's article": has_article and not features & article_bit,
            "header of an article": features & article_bit
            and features & _FEATURE_BITS["nearest header"],
            "unmarked": is_unmarked,
            "unmarked and mostly links": is_unmarked and is_mostly_links,
            "unmarked and away from the densest container": is_unmarked
            and not in_densest_subtree[container],
        }
        features |= _LENGTH_BITS[bisect_right(_LENGTH_THRESHOLDS, len(text))]
        features |= sum(
            [_FEATURE_BITS[name] for name, is_set in indicators.items() if is_set]
        )
        blocks.append(
            Block(text, features, container == prev_container, is_labelled_main)
        )
        prev_container = container
    return blocks


def _parse_text_runs(
    page_html: str,
) -> tuple[list[tuple[str, int, _Element]], list[int]]:
    """Return each block's ``(text, link_chars, element)`` and each container's parent id."""
    stack, open_tags, parent_ids = [_Element("", 0, 0, False)], Counter(), [0]
    runs, link_chars, in_link = [], 0, False
    tokens = _MARKUP.split(page_html)
    text_buffer = [tokens[0]]

    def flush_block() -> None:
        nonlocal link_chars
        if text_buffer and (
            text := " ".join(html.unescape("".join(text_buffer)).split())
        ):
            runs.append((text, min(link_chars, len(text)), stack[-1]))
        text_buffer.clear()
        link_chars = 0

    def pop_tag() -> str:
        open_tags[stack[-1].tag] -= 1
        return stack.pop().tag

    for raw_tag, attributes, text in zip(tokens[2::4], tokens[3::4], tokens[4::4]):
        tag = raw_tag and raw_tag.lower().lstrip("/")
        if tag == "br":
            text_buffer.append(" ")
        elif tag and raw_tag[0] == "/":
            if tag in _BLOCK_TAGS or open_tags.get(tag):
                flush_block()
                while open_tags.get(tag) and pop_tag() != tag:
                    pass
            in_link = in_link and tag != "a" and tag not in _BLOCK_TAGS
        elif tag in _UNSTACKED_TAGS:
            if tag == "hr":
                flush_block()
        elif tag:
            region, label = _get_region_and_label(tag, attributes)
            if tag in _BLOCK_TAGS or region or open_tags.get(tag):
                flush_block()
                while tag in _IMPLICITLY_CLOSED_BY.get(stack[-1].tag, ()):
                    pop_tag()
                stack.append(
                    _make_child_element(stack[-1], tag, region, label, parent_ids)
                )
                open_tags[tag] += 1
            in_link = in_link or tag == "a"
        if text:
            text_buffer.append(text)
            link_chars += in_link * len(text)
    flush_block()
    return runs, parent_ids


def _get_region_and_label(tag: str, attributes: str) -> tuple[str | None, str | None]:
    """Return the page region an element opens and its label value. Either may be ``None``."""
    if not attributes:
        return _REGION_BY_TAG.get(tag), None
    regions, label = {_REGION_BY_TAG.get(tag)}, None
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role"):
            words = _NAME_WORD.findall(_MODIFIER.sub("", value))
            regions.update(_REGION_BY_KEYWORD.get(word.lower()) for word in words)
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            regions.add("hidden")
        elif name == LABEL_ATTRIBUTE:
            label = value
    if tag not in _BLOCK_TAGS:
        regions -= {"article", "main"}
    return next(filter(regions.__contains__, _PAGE_REGIONS), None), label


def _make_child_element(
    parent: _Element,
    tag: str,
    region: str | None,
    label: str | None,
    parent_ids: list[int],
) -> _Element:
    features = parent.features | _LEAF_BITS.get(tag, 0)
    container = parent.container
    if region:
        features = (
            features & ~_NEAREST_REGION_MASK
            | _FEATURE_BITS[f"within {region}"]
            | _FEATURE_BITS[f"nearest {region}"]
        )
    if region or tag not in _LEAF_BITS:
        parent_ids.append(container)
        container = len(parent_ids) - 1
    return _Element(
        tag, features, container, label == "1" if label else parent.is_labelled_main
    )
