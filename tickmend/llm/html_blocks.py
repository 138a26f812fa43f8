"""Parse an HTML page into text blocks annotated with hints from the surrounding markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

# Matches comments, elements whose content is never page text, declarations, and tags with their name and attributes.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <[!?][^>]*>?
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# No valid code point has this many digits, and `html.unescape` raises on references with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_LABEL_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_HIDDEN_ATTRIBUTES = re.compile(
    r"""\shidden(?:\s*$|=|\s+[\w-]+=)|aria-hidden=["']?true|display:\s*none"""
)

# HTML tags grouped by how they affect text segmentation.
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_WRAPPER_TAGS = set(
    "article aside body dialog div footer form header html main menu nav section td".split()
)
_PARAGRAPH_TAGS = "address blockquote br caption center dd details dl dt fieldset figcaption figure hr li ol p pre summary"
_BLOCK_TAGS = (
    HEADING_TAGS | _WRAPPER_TAGS | set(f"{_PARAGRAPH_TAGS} table th tr ul".split())
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SIBLING_CLOSED_TAGS = set("a dd dt li option td th tr".split())
_CONTROL_TAGS = set("button select svg".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())

# Keywords in class, id and role labels: user comments, other boilerplate, and qualifiers that are neutral on their own.
_COMMENT_WORDS = "comments|comment|disqus|replies|reply|respond"
_BOILERPLATE_WORDS = (
    "ads|advertisement|advert|ad|banner|breadcrumbs|breadcrumb|complementary|consent|contentinfo|cookies|cookie|dialog|"
    "disclaimer|footer|header|masthead|menu|modal|navbar|navigation|nav|newsletter|notice|pagination|popup|promo|"
    "related|share|sidebar|social|sponsored|sponsor|subscribe|widget"
)
_QUALIFIER_WORDS = (
    "area|articles|bar|block|body|bottom|box|buttons|container|inline|item|left|links|list|main|page|posts|post|reader|"
    "right|section|site|slot|text|thread|top|unit|user|wrapper|wrap"
)
# An element with less text than this and no structure stays boilerplate, even if the page has no other content.
_MIN_CONTAINER_PROSE_CHARS = 200
_KNOWN_WORD = re.compile(f"{_COMMENT_WORDS}|{_BOILERPLATE_WORDS}|{_QUALIFIER_WORDS}")
_COMMENT_HINTS = set(_COMMENT_WORDS.split("|"))
_BOILERPLATE_HINTS = _COMMENT_HINTS | set(_BOILERPLATE_WORDS.split("|"))


@dataclass(eq=False)
class Box:
    """The page root, or an element whose tag or label suggests boilerplate. `prose` counts non-link characters."""

    is_comment: bool = False
    has_furniture_tag: bool = False
    is_furniture: bool = True
    has_headline: bool = False
    has_heading: bool = False
    prose: int = 0
    inner: list["Box"] = field(default_factory=list)


class Place(NamedTuple):
    """Parser state for an open element. Its `article` and `region` wrapper are identified by their page offsets."""

    box: Box
    name: str = ""
    tag: str = ""
    is_shown: bool = True
    in_code: bool = False
    in_main: bool = False
    link: int | None = None
    article: int | None = None
    wrapper: int = -1
    region: int = -1

    def child(self, name: str, attributes: str, offset: int) -> "Place":
        is_block = name in _BLOCK_TAGS
        in_content = self.in_main or self.article is not None
        attributes = (
            ""
            if self.in_code or name in ("html", "body", "main")
            else attributes.lower()
        )
        is_strict = (
            in_content or name == "article" or name in HEADING_TAGS or not is_block
        )
        hints = {name} & _BOILERPLATE_TAGS | _extract_boilerplate_hints(
            attributes, is_strict
        )
        hints -= {"header"} if in_content else set()
        box = self.box
        if hints and is_block:
            is_comment = box.is_comment or not _COMMENT_HINTS.isdisjoint(
                _extract_boilerplate_hints(attributes, is_strict=True)
            )
            box = Box(is_comment, name in _BOILERPLATE_TAGS)
            self.box.inner.append(box)
        box.has_headline |= name in ("article", "main")
        is_hidden = (
            name in _CONTROL_TAGS
            or hints
            and not is_block
            or _HIDDEN_ATTRIBUTES.search(attributes)
        )
        # Sections inside <main> or <article> share a region. Text directly in a wrapper is a paragraph of the outer one.
        is_wrapper = (
            name in _WRAPPER_TAGS
            and not (in_content and name in ("header", "section"))
            or box is not self.box
        )
        return Place(
            box,
            name,
            name if is_block else self.tag,
            self.is_shown and not is_hidden,
            self.in_code or name in ("code", "pre"),
            self.in_main or name == "main",
            offset if name == "a" else None if name == "main" else self.link,
            offset if name == "article" and self.article is None else self.article,
            offset if is_wrapper else self.wrapper,
            (
                offset
                if box is not self.box
                else self.wrapper if is_block else self.region
            ),
        )


class Block(NamedTuple):
    """A text block with its non-link character count, its link count and the element in which it starts."""

    text: str
    prose: int
    n_links: int
    place: Place


def parse_blocks(page: str) -> list[Block]:
    """Return a page's text blocks in document order. Malformed markup is parsed best-effort, in linear time."""
    root, blocks = Box(is_furniture=False), []
    for _, fragments in groupby(
        _iter_text_fragments(page, root), key=lambda fragment: fragment[0]
    ):
        _, texts, elements = zip(*fragments)
        if text := " ".join("".join(texts).split()):
            links = {element.link for element in elements} - {None}
            non_link_text = (
                "".join(
                    part
                    for part, element in zip(texts, elements)
                    if element.link is None
                )
                if links
                else text
            )
            # Separators between links, such as pipes and dots, do not count as prose.
            prose_chars = (
                len(text)
                if not links
                else len(" ".join(re.findall(r"\w\S*", non_link_text)))
            )
            blocks.append(Block(text, prose_chars, len(links), element := elements[0]))
            element.box.prose += prose_chars
            element.box.has_headline |= element.tag == "h1"
            element.box.has_heading |= element.tag in HEADING_TAGS
    _unmark_content_containers(root)
    return blocks


def _extract_boilerplate_hints(attributes: str, is_strict: bool) -> set[str]:
    """Return the boilerplate keywords in an element's labels. Strict mode ignores labels that contain unknown words."""
    hints = set()
    for label in attributes and re.findall(
        r"[\w-]+", " ".join(_LABEL_ATTRIBUTES.findall(attributes))
    ):
        if not _KNOWN_WORD.sub("", label).strip("-_0123456789"):
            hints.update(_KNOWN_WORD.findall(label))
        elif not is_strict and not label.startswith(
            ("has-", "with-", "no-", "category-", "tag-")
        ):
            hints.update(re.findall("[a-z]+", label))
    return hints & _BOILERPLATE_HINTS


def _unmark_content_containers(parent: Box) -> None:
    """Clear the boilerplate flag on elements that hold the main content when there is none outside them."""
    while not parent.has_headline:
        boxes = [box for box in parent.inner if not box.is_comment]
        prose_by_box = {
            box: box.prose + sum(child.prose for child in box.inner) for box in boxes
        }
        if not (candidate := max(boxes, key=prose_by_box.get, default=None)):
            return
        has_nested_prose = any(child.prose for child in candidate.inner)
        if not (
            has_nested_prose
            or candidate.has_headline
            or candidate.has_heading
            or candidate.prose >= _MIN_CONTAINER_PROSE_CHARS
        ):
            return
        has_all_prose = (
            parent.prose + sum(prose_by_box.values()) == prose_by_box[candidate]
        )
        if not (
            has_all_prose
            or 10 * parent.prose < prose_by_box[candidate]
            and (has_nested_prose or not candidate.has_furniture_tag)
        ):
            return
        candidate.is_furniture, parent = False, candidate


def _iter_text_fragments(page: str, root: Box) -> Iterator[tuple[int, str, Place]]:
    """Yield the block index, unescaped text and enclosing element of each visible text fragment between tags."""
    page = _OVERLONG_REFERENCE.sub("\ufffd", page)
    stack = [Place(root)]
    open_counts = Counter()
    block_index = 0
    position = 0

    def close_tag(name: str) -> None:
        while open_counts[name]:
            open_counts[closed_name := stack.pop().name] -= 1
            if closed_name == name:
                break

    for match in _MARKUP.finditer(page + "<p>"):
        if position < match.start() and stack[-1].is_shown:
            yield block_index, html.unescape(page[position : match.start()]), stack[-1]
        position = match.end()
        if not match[3]:
            continue
        is_end_tag, name, attributes = match[2], match[3].lower(), match[4]
        block_index += name in _BLOCK_TAGS
        if is_end_tag:
            close_tag(name)
        elif name not in _VOID_TAGS and (
            name in _BLOCK_TAGS or name == "a" or not attributes.endswith("/")
        ):
            if name in _BLOCK_TAGS:
                close_tag("p")
            if name in _SIBLING_CLOSED_TAGS and name in (stack[-1].name, stack[-1].tag):
                close_tag(name)
            # Attach <main> to the root box, since an unclosed menu may otherwise enclose it.
            parent = stack[-1]._replace(box=root) if name == "main" else stack[-1]
            stack.append(parent.child(name, attributes, match.start()))
            open_counts[name] += 1
