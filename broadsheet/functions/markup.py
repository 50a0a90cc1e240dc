"""Extract values from HTML pages using simple CSS selectors."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Element categories from the HTML standard's parsing rules.
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = _HEADINGS | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_FORMATTING = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_SCOPES = frozenset("button caption object table td template th".split())
_ITEM_SCOPES = (_BLOCKS | _SCOPES) - {"address", "div", "p"}

_SELECTOR_STEP_PATTERN = re.compile(r"(\*|[a-zA-Z][\w-]*)?(\.[\w-]+|#[\w:-]+)*")

# Start tag -> (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPES),
    "li": ({"li"}, _ITEM_SCOPES),
    "dd": ({"dd", "dt"}, _ITEM_SCOPES),
    "dt": ({"dd", "dt"}, _ITEM_SCOPES),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "body": ({"head"}, set()),
}


def parse_selector(selector: str) -> list[list[list[str]]]:
    """Parse a selector into descendant chains, where each step is a tag followed by its class and ID qualifiers.

    Raises ValueError for other CSS syntax, which would otherwise silently match nothing.
    """
    chains = [chain.split() for chain in selector.split(",") if chain.strip()]
    if not all(
        _SELECTOR_STEP_PATTERN.fullmatch(step) for chain in chains for step in chain
    ):
        raise ValueError(
            f"The selector {selector!r} is not made of tag, tag.class and tag#id alone."
        )
    chains = [[re.split(r"(?=[.#])", step) for step in chain] for chain in chains]
    return [
        [[tag.lower(), *qualifiers] for tag, *qualifiers in chain] for chain in chains
    ]


@dataclass
class _Element:
    tag: str
    attributes: dict[str, str | None]
    parent: _Element | None
    text_start: int
    text_end: int | None = None

    def matches(self, step: list[str]) -> bool:
        tag, *qualifiers = step
        if tag not in ("", "*", self.tag):
            return False
        classes = [f".{name}" for name in (self.attributes.get("class") or "").split()]
        return all(
            q in classes or q == f"#{self.attributes.get('id') or ''}"
            for q in qualifiers
        )

    def descends_from(self, steps: list[list[str]]) -> bool:
        ancestor, remaining = self.parent, len(steps)
        while ancestor and remaining:
            remaining -= ancestor.matches(steps[remaining - 1])
            ancestor = ancestor.parent
        return remaining == 0


class Page(HTMLParser):
    """A parsed HTML page. As in a browser, missing end tags are inferred and misnested tags are repaired.

    Markup inside scripts, comments, templates and text areas produces no elements.
    """

    def __init__(self, html: str):
        super().__init__()
        self._elements: list[_Element] = []
        self._open: list[_Element] = []
        self._text: list[str] = []
        self._inert: list[str] = []
        self.feed(html)
        self.close()

    def select(self, selector: str, attribute: str | None = None) -> list[str | None]:
        """Return the text or the given attribute of each matching element, in document order.

        A selector is a comma-separated list of descendant chains, with each step written as ``tag``, ``tag.class``
        or ``tag#id``. A meta element's ``name`` or ``property`` is treated as its ID.
        """
        chains = parse_selector(selector)
        tags = {chain[-1][0] for chain in chains}
        return [
            element.attributes.get(attribute) if attribute else self._text_of(element)
            for element in self._elements
            if element.tag in tags or "" in tags or "*" in tags
            if any(
                element.matches(chain[-1]) and element.descends_from(chain[:-1])
                for chain in chains
            )
        ]

    def handle_starttag(self, tag, attrs):
        if self._inert:
            self._inert += [tag] if tag == self._inert[-1] == "template" else []
            return
        if tag in ("template", "textarea"):
            self._inert.append(tag)
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCKS:
            self._end({"p"}, _SCOPES)
        if tag in _HEADINGS and self._open and self._open[-1].tag in _HEADINGS:
            self._end(_HEADINGS, _SCOPES)
        attributes = dict(reversed(attrs))
        if tag == "meta":
            attributes["id"] = attributes.get("property") or attributes.get("name")
        element = _Element(
            tag, attributes, self._open[-1] if self._open else None, len(self._text)
        )
        self._elements.append(element)
        if tag in _VOID:
            element.text_end = element.text_start
            self._text.append(" " if tag == "br" else "")
        else:
            self._open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self._inert[-1:] == [tag]:
            self._inert.pop()
        if self._inert:
            return
        if tag == "br":
            self._text.append(" ")
        elif tag in ("table", "tbody", "tfoot", "thead", "tr"):
            self._end({tag}, {"table"})
        elif tag in _FORMATTING:
            self._end_formatting(tag)
        elif tag in _BLOCKS or tag in _SCOPES:
            self._end(_HEADINGS if tag in _HEADINGS else {tag}, _SCOPES)
        elif tag not in ("body", "html"):
            self._end({tag}, _BLOCKS | _SCOPES)

    def handle_data(self, data):
        if not self._open or self._open[-1].tag not in ("script", "style", "template"):
            self._text.append(data)

    def _end_formatting(self, tag: str) -> None:
        """Close an inline element. Unclosed block elements inside it stay open and are reparented."""
        previous_stack = list(self._open)
        self._end({tag}, _SCOPES)
        for block in (
            element
            for element in previous_stack[len(self._open) :]
            if element.tag in _BLOCKS
        ):
            block.parent, block.text_end = self._open[-1] if self._open else None, None
            self._open.append(block)

    def _end(self, tags, boundary_tags) -> None:
        """Close the innermost open element in ``tags`` and its descendants, unless a boundary tag is reached first."""
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth].tag in tags:
                for element in self._open[depth:]:
                    element.text_end = len(self._text)
                del self._open[depth:]
                return
            if self._open[depth].tag in boundary_tags:
                return

    def _text_of(self, element: _Element) -> str:
        return " ".join(
            "".join(self._text[element.text_start : element.text_end]).split()
        )


def _select_all(
    html: str | None, picks: list[list[str | None]]
) -> list[list[str | None]] | None:
    if html is None:
        return None
    try:
        page = Page(html)
    except (AssertionError, ValueError):
        return None
    return [_select_values(page, selector, attribute) for selector, attribute in picks]


def _select_values(
    page: Page, selector: str | None, attribute: str | None
) -> list[str | None]:
    """Return the matching values, or an empty list if the selector is missing or unsupported.

    An invalid rule only affects that field for its own site. Use ``is_supported_selector`` to detect such rules.
    """
    try:
        return page.select(selector, attribute) if selector else []
    except ValueError:
        return []


def is_supported_selector(selector: Column | str) -> Column:
    """Check whether ``parse_selector`` accepts a selector."""
    return F.forall(
        F.split(selector, r"[\s,]+"),
        lambda step: step.rlike(f"(?U)^{_SELECTOR_STEP_PATTERN.pattern}$"),
    )


@F.arrow_udf(ArrayType(ArrayType(StringType())))
def _select_batch(pages: pa.Array, picks: pa.Array) -> pa.Array:
    return pa.array(
        map(_select_all, pages.to_pylist(), picks.to_pylist()),
        pa.list_(pa.list_(pa.string())),
    )


def select_from_html(html: Column, picks: list[tuple[Column, Column | None]]) -> Column:
    """Parse a page once and return an array of values per (selector, attribute) pair, or null if parsing fails."""
    rules = [
        F.array(selector, F.lit(None) if attribute is None else attribute)
        for selector, attribute in picks
    ]
    # Marked non-deterministic only to stop the optimizer from duplicating the parse during predicate pushdown.
    return _select_batch.asNondeterministic()(html, F.array(*rules))


def absolute_url(href: Column, base_url: Column) -> Column:
    """Resolve a link to an absolute URL against the site root."""
    prefix = (
        F.when(href.startswith("http"), "")
        .when(href.startswith("//"), "https:")
        .when(href.startswith("/"), base_url)
        .otherwise(F.concat(base_url, F.lit("/")))
    )
    return F.concat(prefix, href)
