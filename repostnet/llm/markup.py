"""Parse a page's HTML into text blocks within scored containers, tolerating malformed markup.

A *container* is an element that can hold an article. Its *path* lists the tag and classes of each
container from the root down, omitting page-specific names, so it identifies the same location in
all pages that share a template. *Boilerplate* is the content around an article; it is always removed.
"""

import html
import re
from collections import Counter
from collections.abc import Sequence
from itertools import groupby

import xxhash


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# HTML element categories.
VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
NON_RENDERED_TAGS = _word_set(
    "iframe noembed noframes noscript script style textarea title"
)
CONTAINER_TAGS = _word_set(
    "article aside center div footer form header main nav section td"
)
HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | _word_set(
        "address blockquote br caption dd details dialog dl dt fieldset figcaption figure "
        "hgroup hr legend li menu ol p pre summary table tbody tfoot th thead tr ul"
    )
)
BOILERPLATE_TAGS = _word_set(
    "aside audio button canvas dialog footer menu nav object select svg template video"
)
# Open elements that each start tag implicitly closes. Block tags also close an open paragraph.
IMPLIED_END_TAGS = {
    "li": _word_set("li"),
    "dd": _word_set("dd dt"),
    "dt": _word_set("dd dt"),
    "td": _word_set("td th"),
    "th": _word_set("td th"),
    "tr": _word_set("td th tr"),
}
# Keywords in class, id and role attributes that indicate an element's purpose.
BOILERPLATE_WORDS = _word_set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog discussion disqus foot footer gdpr login masthead menu menubar modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply respond responses search share sharing side sidebar signup social sponsor sponsored "
    "subscribe tags toolbar topbar topnav widget widgets"
)
CONTENT_WORDS = _word_set("article body content entry main post story text")

# Fraction of a container's score that propagates to its parent container.
INHERITED_SHARE = 0.5
ARTICLE_BONUS, CONTENT_BONUS = 5.0, 1.5
# Score multiplier for text in the same container as the headline.
HEADLINE_BONUS = 4.0
# Link density above which a list or a div without nested blocks is treated as a menu.
MENU_LINK_SHARE = 0.8

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# IDs and classes that describe a specific page or state rather than a location in the template.
_PAGE_SPECIFIC_NAME = re.compile(
    r"\d{3}|^(?:article|entry|item|node|page|post|story)[-_]?\d"
    r"|^(?:author|category|has|is|lang|no|tag|with)[-_]|^(?:active|even|first|last|odd)$",
    re.IGNORECASE,
)
# Truncate numeric character references: Python refuses to parse integers with thousands of digits,
# and eight significant digits are already outside the Unicode range.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Match words with an optional numeric suffix, but not letters inside generated names like "f3ad9c".
_NAME_PART = re.compile(r"(?<![A-Za-z0-9])([A-Za-z]++)[0-9]*+(?![A-Za-z])")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _parse_attributes(source: str) -> dict[str, str]:
    return {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)}


def _template_names(attributes: dict[str, str]) -> tuple[str, set[str]]:
    """Return a selector of the template's ID and classes, and the words in those and the role."""
    names = [f"#{name}" for name in attributes.get("id", "").split()]
    names += sorted(f".{name}" for name in attributes.get("class", "").split())
    stable_selector = "".join(
        name for name in names if not _PAGE_SPECIFIC_NAME.search(name[1:])
    )
    # A numbered name like "comment-1207" is excluded from the path but still indicates purpose.
    semantic_names = "".join(
        name for name in names if not _PAGE_SPECIFIC_NAME.match(name[1:])
    )
    parts = _NAME_PART.findall(attributes.get("role", "") + semantic_names)
    return stable_selector, {
        word.lower() for part in parts for word in _NAME_WORD.findall(part)
    }


class _Element:
    """An HTML element built from its start tag. ``Page`` populates its statistics afterwards."""

    n_chars = n_linked = n_own_chars = n_bare_children = path = 0
    inherited = 0.0
    has_blocks = has_headline = has_own_headline = is_dropped = in_content = (
        in_header
    ) = False

    def __init__(self, tag: str, raw_attributes: str, parent: "_Element | None"):
        attributes = _parse_attributes(raw_attributes)
        selector, words = _template_names(attributes)
        self.tag, self.parent, self.step, self.container = (
            tag,
            parent,
            tag + selector,
            self,
        )
        self.block = self if tag in BLOCK_TAGS or parent is None else parent.block
        self.in_link = "href" in attributes or (parent is not None and parent.in_link)
        # IDs and classes in headings and highlighted code describe the text, not its purpose.
        if self.block.tag in HEADING_TAGS or self.block.tag == "pre":
            words = set()

        is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
            attributes.get("style", "")
        )
        self.is_furniture = tag in BOILERPLATE_TAGS or bool(is_hidden)
        self.is_suspect = tag == "form" or not words.isdisjoint(BOILERPLATE_WORDS)
        self.is_header = tag == "header" or (
            tag in CONTAINER_TAGS and "header" in words
        )
        if tag == "article" or attributes.get("itemprop") == "articleBody":
            self.bonus = ARTICLE_BONUS
        else:
            self.bonus = (
                CONTENT_BONUS if tag == "main" or words & CONTENT_WORDS else 1.0
            )

    @property
    def outer(self) -> "_Element | None":
        """The nearest ancestor container."""
        return self.parent and self.parent.container

    @property
    def link_share(self) -> float:
        return self.n_linked / max(1, self.n_linked + self.n_chars)

    @property
    def is_menu(self) -> bool:
        is_list = self.tag in ("ol", "ul") or (
            self.tag == "div" and not self.has_blocks
        )
        return is_list and self.link_share > MENU_LINK_SHARE


class Page:
    """A parsed page. ``scores`` maps each container path with text to its highest score."""

    def __init__(self, source: str):
        self.declared_language = ""
        self._elements = [_Element("body", "", None)]
        self._runs: list[tuple[int, _Element, str]] = []
        self._read(_OVERLONG_CHAR_REFERENCE.sub(r"&#\1", source))
        self._drop_furniture()
        self._containers = self._find_containers()
        self.scores = self._score_containers()

    def _read(self, source: str) -> None:
        """Parse the HTML into elements and (block index, element, text) runs."""
        current, open_tag_counts, block_index, position = (
            self._elements[0],
            Counter(),
            0,
            0,
        )

        def close_element(tag: str) -> _Element:
            element = current
            while element.tag != tag:
                open_tag_counts[element.tag] -= 1
                element = element.parent
            open_tag_counts[tag] -= 1
            return element.parent

        while position < len(source):
            markup = _MARKUP.search(source, position)
            if text := source[position : markup.start() if markup else None]:
                self._runs.append((block_index, current, html.unescape(text)))
            if not markup:
                break
            position, tag = markup.end(), (markup[2] or "").lower()
            block_index += tag in BLOCK_TAGS
            if markup[1] or not tag:
                current = close_element(tag) if open_tag_counts[tag] else current
            elif tag in ("html", "head", "body", "meta"):
                self._note_language(_parse_attributes(markup[3]))
            elif tag in NON_RENDERED_TAGS and not markup[3].endswith("/"):
                end_tag = re.compile(rf"</{tag}\b", re.IGNORECASE).search(
                    source, position
                )
                position = end_tag.start() if end_tag else len(source)
            else:
                if tag in BLOCK_TAGS:
                    tags_to_close = IMPLIED_END_TAGS.get(tag, ())
                    while current.block.tag in tags_to_close or (
                        current.block.tag == "p" and tag != "br"
                    ):
                        current = close_element(current.block.tag)
                    current.block.has_blocks = True
                if tag not in VOID_TAGS and not markup[3].endswith("/"):
                    self._elements.append(current := _Element(tag, markup[3], current))
                    open_tag_counts[tag] += 1

    def _note_language(self, attributes: dict[str, str]) -> None:
        meta_key = "".join(
            attributes.get(name, "") for name in ("http-equiv", "property", "name")
        )
        if meta_key.lower() in ("content-language", "language", "og:locale"):
            declared = attributes.get("content")
        else:
            declared = (
                None
                if meta_key
                else attributes.get("lang") or attributes.get("xml:lang")
            )
        language_code = re.match(r"\s*([A-Za-z]*)", declared or "")[1].lower()
        self.declared_language = self.declared_language or language_code

    def _drop_furniture(self) -> None:
        root, *descendants = self._elements
        for _, element, text in self._runs:
            element.n_chars += len(text.strip()) * (not element.in_link)
            element.n_linked += len(text.strip()) * element.in_link
        for element in reversed(descendants):
            element.parent.n_chars += element.n_chars
            element.parent.n_linked += element.n_linked
            element.parent.has_headline |= element.has_headline or element.tag in (
                "h1",
                "main",
            )

        for element in descendants:
            parent = element.parent
            # A form or a class such as "sidebar-layout" may wrap the whole page.
            wraps_page = element.has_headline and 2 * element.n_chars > root.n_chars
            is_likely_boilerplate = element.is_suspect and not wraps_page
            is_boilerplate = (
                element.is_furniture or is_likely_boilerplate or element.is_menu
            )
            element.is_dropped = parent.is_dropped or is_boilerplate
            # Keep only the headline from an article's own header.
            is_headline = element.tag == "h1" and parent.in_content
            element.in_header = (
                parent.in_header or element.is_header
            ) and not is_headline
            element.in_content = parent.in_content or (
                element.bonus > 1 and not element.in_header
            )
        self._runs = [
            run for run in self._runs if not (run[1].is_dropped or run[1].in_header)
        ]

    def _find_containers(self) -> list[_Element]:
        root, *descendants = self._elements
        containers = [root]
        for element in descendants:
            parent_container = element.outer
            is_anonymous = element.step in ("div", "td")
            element.container = parent_container
            # Treat a div or td with no stable ID or class and no nested blocks as a paragraph.
            if element.tag in CONTAINER_TAGS and (
                element.has_blocks or not is_anonymous
            ):
                if is_anonymous:
                    parent_container.n_bare_children += 1
                    element.step += f"[{parent_container.n_bare_children}]"
                element.path = (
                    xxhash.xxh64_intdigest(element.step.encode(), parent_container.path)
                    >> 1
                )
                element.container = element
                containers.append(element)
        return containers

    def _score_containers(self) -> dict[int, float]:
        """Score containers by non-link text length, discounted by nesting depth and link density."""
        for _, element, text in self._runs:
            element.container.n_own_chars += len(text.strip()) * (not element.in_link)
            element.container.has_own_headline |= element.block.tag == "h1"
        scores = {}
        for container in reversed(self._containers):
            if parent_container := container.outer:
                parent_container.inherited += INHERITED_SHARE * (
                    container.n_own_chars + container.inherited
                )
            direct_score = container.n_own_chars * (
                HEADLINE_BONUS if container.has_own_headline else 1
            )
            score = (
                (direct_score + container.inherited)
                * container.bonus
                * (1 - container.link_share)
            )
            if score > scores.get(container.path, 0):
                scores[container.path] = score
        return scores

    def choose(self, preferred_paths: Sequence[int] = ()) -> int | None:
        """Return the first preferred path with text, falling back to the highest-scoring path.

        Return None if no path has text, or instead of falling back if a preferred container exists
        but is empty, since that means the page has no article.
        """
        for path in preferred_paths:
            if path in self.scores:
                return path
        if not self.blank_paths().isdisjoint(preferred_paths):
            return None
        return max(self.scores, key=self.scores.get, default=None)

    def blank_paths(self) -> set[int]:
        """Return the paths of containers with no text, not even links or boilerplate."""
        return {c.path for c in self._containers if not c.n_chars + c.n_linked}

    def describe(self, path: int | None) -> str | None:
        """Format a path as a CSS-style selector."""
        container = next((c for c in self._containers if c.path == path), None)
        selectors = []
        while container:
            selectors.append(container.step)
            container = container.outer
        return " > ".join(reversed(selectors)) or None

    def text(self, path: int | None) -> str:
        """Extract the text of all containers with this path, plus a directly preceding headline."""
        selected_containers = set()
        for container in self._containers:
            if container.path == path or container.outer in selected_containers:
                selected_containers.add(container)
        lines, headline = [], []
        for _, group in groupby(self._runs, key=lambda run: run[0]):
            runs = list(group)
            if line := " ".join("".join(text for _, _, text in runs).split()):
                element = runs[0][1]
                if element.container in selected_containers:
                    lines.append(line)
                elif not lines:
                    headline = (
                        [line]
                        if element.block.tag == "h1" and not element.in_link
                        else []
                    )
        needs_headline = lines and not any(
            container.has_headline for container in selected_containers
        )
        return "\n".join(headline + lines if needs_headline else lines)
