"""Parse an HTML page into text blocks, hash each subtree and classify elements by their markup."""

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Every branch also terminates at end of input, so malformed markup cannot make the scan quadratic.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|noembed|noframes|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|[!?/][^>]*(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | {"p"}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label
    mark nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var
    wbr""".split()
)
# Elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and words in classes, ids and roles, that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header menu nav object select svg template
    video""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply respond search share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# A header with one of these words in its class or role is an article header, not a site header.
ARTICLE_WORDS = frozenset("article entry post story".split())
# Boilerplate words that are also common in article headings, and therefore in their anchors.
AMBIGUOUS_WORDS = frozenset(
    """advertising alert complementary copyright dialog header menu modal navigation search side
    social""".split()
)
# Modifier classes such as has-sidebar or tag-social do not identify the element's own role.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# An element below this share of a page's remaining text is a teaser or heading, not an article.
MIN_ARTICLE_SHARE = 0.3
MAX_TEMPLATE_SHARE = 0.75
MAX_LINK_SHARE = 0.7

# Text up to this length counts as a short phrase, unless it has its own container element.
MAX_PHRASE_CHARS = 19
CONTAINER_TAGS = BOILERPLATE_TAGS | {"address", "center", "div", "section"}


@dataclass(slots=True, eq=False)
class Node:
    """An element, or a text block if ``tag`` is empty. ``chars`` is its subtree's text length."""

    tag: str
    parent: "Node | None"
    furniture: bool = False
    article: "Node | None" = None
    in_main: bool = False
    in_code: bool = False
    anchor: list[str] | None = None
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    has_title: bool = False
    has_main: bool = False
    digest: int = 0
    dropped: bool = False
    children: list[int] = field(default_factory=list)


def _tokenize_names(names: str) -> list[str]:
    return (
        [word.lower() for word in _WORDS.findall(_MODIFIER_CLASS.sub("", names))]
        if names
        else []
    )


def _classify_element(node: Node, attrs: dict[str, str]) -> None:
    """Set an element's boilerplate flag (``furniture``) from its attributes.

    Classes inside code are only syntax highlighting. An ambiguous id such as side-effects is
    stored as the ``anchor``, so the flag can be cleared if the element's heading matches it.
    """
    parent = node.parent
    id_tokens = _tokenize_names(attrs.get("id", ""))
    classes = {
        *_tokenize_names(attrs.get("class", "")),
        *_tokenize_names(attrs.get("role", "")),
    }
    markers = set() if parent.in_code else BOILERPLATE_WORDS & classes.union(id_tokens)
    is_hidden = "hidden" in attrs or bool(_HIDING_STYLE.search(attrs.get("style", "")))
    if not is_hidden and (parent.article or parent.in_main or classes & ARTICLE_WORDS):
        if node.tag == "header" or markers == {"header"}:
            node.furniture, markers = False, set()
        elif markers and markers <= AMBIGUOUS_WORDS - classes and not node.furniture:
            node.anchor = id_tokens if len(id_tokens) > len(markers) else None
    node.furniture |= bool(markers) or is_hidden


def _build_element(tag: str, attributes: str, parent: Node) -> Node:
    node = Node(tag, parent, tag in BOILERPLATE_TAGS, parent.article, parent.in_main)
    node.in_code, attrs = parent.in_code or tag in ("pre", "code"), {}
    if (attributes and tag not in ("html", "body")) or tag == "header":
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        _classify_element(node, attrs)
    if tag == "article" and not parent.article:
        node.article = node
    node.has_title, node.has_main = tag == "h1", "main" in (tag, attrs.get("role"))
    node.in_main |= node.has_main
    return node


def _parse(html: str) -> list[Node]:
    """Parse nodes in order. Unclosed tags end with their parent; unmatched end tags are ignored."""
    nodes = [Node("html", None)]
    stack = [nodes[0]]
    blocks = [nodes[0]]
    open_tags = Counter()
    text_parts, link_lengths = [], []

    def flush_block() -> None:
        if text := " ".join("".join(text_parts).split()):
            block = _build_element("", "", blocks[-1])
            block.text, block.chars, block.link_chars = (
                text,
                len(text),
                sum(link_lengths),
            )
            nodes.append(block)
            if block.parent.tag in HEADINGS:
                for ancestor in (block.parent, block.parent.parent):
                    if (
                        ancestor.anchor
                        and ancestor.anchor == _tokenize_names(text)
                        and ancestor in blocks[-2:]
                    ):
                        ancestor.furniture = False
        text_parts.clear()
        link_lengths.clear()

    def is_inline_in_prose(tag: str) -> bool:
        """Check for a custom, SVG or MathML element, which is inline in a paragraph or heading."""
        if tag in PROSE_TAGS or blocks[-1].tag not in PROSE_TAGS:
            return False
        return "-" in tag or any(
            tag == root or open_tags[root] for root in ("svg", "math")
        )

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            node = stack.pop()
            open_tags[node.tag] -= 1
            open_tags[None] -= node.furniture and node is not blocks[-1]
            if node is blocks[-1]:
                flush_block()
                blocks.pop()
            if node.tag == tag:
                return

    parts = _MARKUP.split(html.removeprefix("\ufeff")) + [None] * 4
    for text, _, closing, tag, attributes in zip(*[iter(parts)] * 5, strict=True):
        # The None key counts open inline boilerplate elements, such as a share button.
        if text and not open_tags[None]:
            text_parts.append(
                unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text
            )
            if open_tags["a"]:
                link_lengths.append(len(text_parts[-1].strip()))
        if not tag:
            continue
        tag = tag.lower()
        is_inline = tag in INLINE_TAGS or is_inline_in_prose(tag)
        if text_parts and not is_inline:
            flush_block()
        if closing or tag == "a":
            close_tag(tag)
        if not (
            closing
            or tag in VOID_TAGS
            or (tag == "a" and "href" not in attributes.lower())
        ):
            while not is_inline and blocks[-1].tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                close_tag(blocks[-1].tag)
            nodes.append(node := _build_element(tag, attributes, stack[-1]))
            stack.append(node)
            open_tags[tag] += 1
            if is_inline:
                open_tags[None] += node.furniture
            else:
                blocks.append(node)
            if tag == "svg" and attributes.endswith("/"):
                close_tag(tag)
    flush_block()
    return nodes


class Page:
    """A parsed page. Subtree hashes cover tags and text, but ignore attributes and spacing."""

    def __init__(self, html: str):
        self.root, *self.nodes = _parse(html)
        for node in reversed(self.nodes):
            if node.chars:
                content = node.text or f"<{node.tag}>{node.children}"
                node.digest = xxh3_64_intdigest(content.encode()) >> 1
                parent = node.parent
                parent.children.append(node.digest)
                parent.chars += node.chars
                parent.has_title |= node.has_title
                parent.has_main |= node.has_main
                if node.article:
                    node.digest = ~node.digest

    def outline(self) -> set[tuple[int, bool, bool]]:
        """Return ``(hash, is_short_phrase, is_boilerplate)`` for each subtree that contains text.

        Hashes inside an ``<article>`` are negative. Only boilerplate outside an article is
        flagged, since the extracted text is the same whether or not it is part of a template.
        """
        self._drop(())
        return {
            (
                node.digest,
                node.chars <= MAX_PHRASE_CHARS and node.tag not in CONTAINER_TAGS,
                node.dropped and not node.article,
            )
            for node in self.nodes
            if node.chars
        }

    def main_text(self, template: Container[int] = ()) -> str:
        """Return the article's blocks, one per line, without ``template`` subtrees or boilerplate.

        An element that looks like boilerplate is kept as a wrapper if it contains ``<main>``, or
        the title and most of the text, such as a form around the whole page.
        """
        self._drop(template)
        blocks = [
            n for n in self.nodes if n.text and not n.dropped and not _is_link_list(n)
        ]
        return "\n".join(block.text for block in self._article_among(blocks))

    def _drop(self, template: Container[int]) -> None:
        near_duplicates = self._reprints(template)
        for node in self.nodes:
            is_large = node.tag == "article" or 2 * node.chars > self.root.chars
            is_wrapper = node.has_main or (
                node.has_title and is_large and node.tag != "header"
            )
            is_template = (
                node.digest in template and node.article not in near_duplicates
            )
            node.dropped = (
                node.parent.dropped
                or is_template
                or (node.furniture and not is_wrapper)
            )

    def _reprints(self, template: Container[int]) -> set[Node]:
        """Find near-duplicate articles: those whose title or nearly all text is in ``template``."""
        overlap = Counter()
        for node in self.nodes:
            if (
                node.text
                and node.article
                and node.article.has_title
                and node.digest in template
            ):
                is_title = node.parent.tag == "h1"
                overlap[node.article] += (
                    1 if is_title else node.chars / node.article.chars
                )
        return {
            article for article, share in overlap.items() if share > MAX_TEMPLATE_SHARE
        }

    def _article_among(self, blocks: list[Node]) -> list[Node]:
        blocks = [block for block in blocks if block.in_main] or blocks
        article_blocks = [block for block in blocks if block.article]
        if titled_blocks := [
            block for block in article_blocks if block.article.has_title
        ]:
            return titled_blocks
        min_chars = MIN_ARTICLE_SHARE * sum(block.chars for block in blocks)
        if sum(block.chars for block in article_blocks) > min_chars:
            return [
                block for block in blocks if block.article or block.parent.tag == "h1"
            ]
        # Without article markup, fall back to the innermost container with a title and enough text.
        chars = Counter(
            {block: block.chars for block in blocks if block.parent.tag != "h1"}
        )
        for node in reversed(self.nodes):
            if node.tag in ("div", "td") and node.has_title and chars[node] > min_chars:
                subtree = {node}
                subtree.update(n for n in self.nodes if n.parent in subtree)
                return [block for block in blocks if block in subtree]
            chars[node.parent] += chars[node]
        return blocks


def _is_link_list(block: Node) -> bool:
    is_prose = block.parent.tag == "h1" or (
        block.article and block.parent.tag in PROSE_TAGS
    )
    return not is_prose and block.link_chars > MAX_LINK_SHARE * block.chars
