"""A small, tolerant HTML walker for the page-extraction jobs.

Stored pages are real-world HTML: unclosed ``<li>`` and ``<a>`` tags, void
elements, entities, multi-valued classes. The walker builds a light element
tree with the standard library's ``html.parser`` and closes tags the way a
browser's tree builder would in the cases these pages contain: a new ``<a>``
closes an open ``<a>``, a new ``<li>`` closes the open list item, block
elements close an open ``<p>``, an end tag closes everything opened inside
its element, and a link cut off by the end of its list is reopened around
the text that follows (the standard's active formatting elements).

Only structure is read here; field rules (trimming, number parsing, URL
rewriting) are Spark expressions in the jobs. The module depends on the
standard library and pyarrow only, so it can be shipped to Python workers
by value.
"""

from __future__ import annotations

from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
    "header hr menu nav ol p pre section table ul li".split()
)
LIST_SCOPE = frozenset(["ul", "ol"])
TABLE_CELLS = frozenset(["td", "th"])


class Element:
    # No link leads back to the parent: a page's tree is freed as soon as it has been read.
    __slots__ = ("tag", "attrs", "children", "order")

    def __init__(self, tag, attrs, order):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.order = order

    @property
    def classes(self):
        value = self.attrs.get("class")
        return value.split() if value else []

    def has_class(self, name):
        return name in self.classes

    def text(self, skip_tags=()):
        parts = []
        stack = [self]
        out = parts.append
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out(node)
                continue
            if node is not self and node.tag in skip_tags:
                continue
            stack.extend(reversed(node.children))
        return "".join(parts)

    def text_nodes(self):
        """Descendant text nodes in document order."""
        found = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                found.append(node)
            else:
                stack.extend(reversed(node.children))
        return found

    def iter(self):
        """This element and its descendant elements, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find(self, tag=None, cls=None, exact_class=None, id_=None):
        for node in self.iter():
            if node is self:
                continue
            if tag and node.tag != tag:
                continue
            if cls and not node.has_class(cls):
                continue
            if exact_class is not None and node.attrs.get("class") != exact_class:
                continue
            if id_ is not None and node.attrs.get("id") != id_:
                continue
            return node
        return None


FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
MARKER_TAGS = frozenset(["td", "th", "caption"])
# Start tags that insert without first reopening interrupted formatting.
NO_RECONSTRUCT = CLOSES_P | frozenset(["li", "dd", "dt", "table", "tr", "tbody", "thead", "tfoot"]) | MARKER_TAGS
_MARKER = object()


class _TreeBuilder(HTMLParser):
    """Tree construction after the HTML standard, for the cases stored pages hold.

    Besides implied end tags, it keeps the standard's list of active
    formatting elements: a formatting element (``a``, ``b``, ...) closed
    only implicitly, by the end of an enclosing element, is reopened as a
    copy around the text that follows, as browsers do. Table cells start a
    new scope for that list.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#root", {}, -1)
        self.stack = [self.root]
        self.elements = []
        self.formatting = []
        self.after_comment = False

    def _open(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                return i
        return None

    def _close_to(self, index):
        del self.stack[index:]

    def _close_in_scope(self, tag, boundary):
        for i in range(len(self.stack) - 1, 0, -1):
            node_tag = self.stack[i].tag
            if node_tag == tag:
                self._close_to(i)
                return
            if node_tag in boundary:
                return

    def _insert(self, tag, attributes):
        parent = self.stack[-1]
        node = Element(tag, attributes, len(self.elements))
        self.elements.append(node)
        parent.children.append(node)
        if tag not in VOID:
            self.stack.append(node)
        return node

    def _reconstruct(self):
        if not self.formatting:
            return
        last = len(self.formatting) - 1
        entry = self.formatting[last]
        if entry is _MARKER or entry in self.stack:
            return
        i = last
        while i > 0:
            previous = self.formatting[i - 1]
            if previous is _MARKER or previous in self.stack:
                break
            i -= 1
        for j in range(i, len(self.formatting)):
            old = self.formatting[j]
            self.formatting[j] = self._insert(old.tag, dict(old.attrs))

    def _last_formatting(self, tag):
        for i in range(len(self.formatting) - 1, -1, -1):
            entry = self.formatting[i]
            if entry is _MARKER:
                return None
            if entry.tag == tag:
                return i
        return None

    def _end_formatting(self, tag):
        i = self._last_formatting(tag)
        if i is None:
            return False
        node = self.formatting.pop(i)
        if node in self.stack:
            self._close_to(self.stack.index(node))
        return True

    def handle_starttag(self, tag, attrs):
        if tag == "a" and self._last_formatting("a") is not None:
            self._end_formatting("a")
        elif tag == "li":
            self._close_in_scope("li", LIST_SCOPE)
        elif tag in TABLE_CELLS:
            self._close_cell()
        elif tag == "tr":
            self._close_cell()
            self._close_in_scope("tr", frozenset(["table"]))
        if tag in CLOSES_P:
            self._close_in_scope("p", frozenset(["div", "li", "td", "th", "table", "button"]))
        if tag not in NO_RECONSTRUCT:
            self._reconstruct()
        attributes = {}
        for name, value in attrs:
            if name not in attributes:
                attributes[name] = "" if value is None else value
        node = self._insert(tag, attributes)
        if tag in FORMATTING:
            self.formatting.append(node)
        elif tag in MARKER_TAGS:
            self.formatting.append(_MARKER)

    def _close_cell(self):
        for cell in ("td", "th"):
            i = self._open(cell)
            if i is not None and all(n.tag not in ("table", "tr") for n in self.stack[i + 1:]):
                self._close_to(i)
                self._clear_to_marker()
                return

    def _clear_to_marker(self):
        while self.formatting:
            if self.formatting.pop() is _MARKER:
                return

    def handle_startendtag(self, tag, attrs):
        # A slash before the tag's end closes nothing in HTML.
        self.handle_starttag(tag, attrs)

    def handle_comment(self, data):
        # The text behind a comment is a node of its own.
        self.after_comment = True

    def handle_endtag(self, tag):
        if tag in FORMATTING and self._end_formatting(tag):
            return
        i = self._open(tag)
        if i is not None:
            self._close_to(i)
            if tag in MARKER_TAGS:
                self._clear_to_marker()

    def handle_data(self, data):
        if not data:
            return
        if data.strip():
            self._reconstruct()
        elif not any(n.tag in ("table", "tbody", "thead", "tfoot", "tr") for n in self.stack[-1:]):
            self._reconstruct()
        children = self.stack[-1].children
        if children and isinstance(children[-1], str) and not self.after_comment:
            children[-1] += data
        else:
            children.append(data)
        self.after_comment = False


def parse(html):
    """Parse a page into (root element, elements in document order)."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root, builder.elements


# --- page readers ----------------------------------------------------------


def page_links(html):
    """Every ``a`` with an ``href``: (href, text), in document order."""
    _, elements = parse(html)
    return [(el.attrs["href"], el.text()) for el in elements if el.tag == "a" and "href" in el.attrs]


def profile_fields(html):
    """Grade text, first title text node and (date text, score text) pairs of a profile page.

    The grade is the first ``div`` whose class attribute is exactly
    ``grade``; the title is the first text node of the first ``div`` with
    class ``result-title``. Each ``div.date`` pairs with the next element
    after it, in document order, with class ``score``; a date with no later
    score is left out but keeps its position.
    """
    root, elements = parse(html)
    grade = root.find("div", exact_class="grade")
    grade_text = grade.text() if grade is not None else None
    title = root.find("div", cls="result-title")
    title_text = None
    if title is not None:
        direct = [c for c in title.children if isinstance(c, str)]
        title_text = direct[0] if direct else None
    scores = [el for el in elements if el.has_class("score")]
    reviews = []
    pos = 0
    next_score = 0
    for el in elements:
        if el.tag != "div" or not el.has_class("date"):
            continue
        while next_score < len(scores) and scores[next_score].order <= el.order:
            next_score += 1
        if next_score < len(scores):
            reviews.append((pos, el.text(), scores[next_score].text()))
        pos += 1
    return grade_text, title_text, reviews


class ResultLayout(NamedTuple):
    """Where an article entry keeps its parts, as paths of ``tag.class`` steps; None if it has no such part."""

    heading: str
    links: str
    byline: str | None = None
    excerpt: str | None = None
    plain_titles: bool = False  # a heading without a link is a title too, less its spans


#: Layouts of stored result pages by name, the current one first.
RESULT_LAYOUTS = {
    "120726": ResultLayout(
        heading="div.gs_ri h3.gs_rt",
        links="div.gs_ri div.gs_fl",
        byline="div.gs_ri div.gs_a",
        excerpt="div.gs_ri div.gs_rs",
        plain_titles=True,
    ),
    "120201": ResultLayout(heading="h3.gs_rt", links="div.gs_fl", byline="div.gs_a"),
    "base": ResultLayout(heading="div.gs_rt h3", links="font span.gs_fl"),
}


def _part(entry, path):
    """The element that a path of ``tag.class`` steps leads to, or None."""
    node = entry if path else None
    for step in (path or "").split():
        tag, _, cls = step.partition(".")
        node = node.find(tag, cls=cls)
        if node is None:
            break
    return node


def _article(entry, layout):
    """Raw texts and links of one article entry; None for an entry without a heading."""
    heading, links, byline, excerpt = (
        _part(entry, path) for path in (layout.heading, layout.links, layout.byline, layout.excerpt)
    )
    if heading is None:
        return None
    anchor = heading.find("a")
    title = anchor.text() if anchor is not None else None
    if anchor is None and layout.plain_titles:
        title = heading.text(skip_tags=("span",))
    href = anchor.attrs.get("href") if anchor is not None else None
    return {
        "title": title,
        "href": href,
        "linked": href is not None,
        "byline": byline.text() if byline is not None else None,
        "excerpt": excerpt.text() if excerpt is not None else None,
        "links": [
            {"href": c.attrs["href"], "text": c.text()}
            for c in (links.children if links is not None else ())
            if isinstance(c, Element) and c.tag == "a" and "href" in c.attrs
        ],
    }


def result_fields(html, layout="120726"):
    """Total banner text and article entries of a stored article result page.

    Each ``div.gs_r`` counts a position, in document order, also when it has no
    heading and is left out. ``layout`` is a key of ``RESULT_LAYOUTS``.
    """
    root, elements = parse(html)
    banner = root.find("div", id_="gs_ab_md")
    texts = banner.text_nodes() if banner is not None else []
    found = [_article(el, RESULT_LAYOUTS[layout]) for el in elements if el.tag == "div" and el.has_class("gs_r")]
    return texts[0] if texts else None, [{"pos": pos, **e} for pos, e in enumerate(found) if e is not None]


# --- Arrow batch adapters (run inside mapInArrow) --------------------------

LINKS_ARROW = pa.schema(
    [("page_id", pa.int64()), ("pos", pa.int32()), ("href", pa.string()), ("text", pa.string())]
)

_REVIEW = pa.struct([("pos", pa.int32()), ("date_text", pa.string()), ("score_text", pa.string())])
PROFILE_ARROW = pa.schema(
    [
        ("page_id", pa.int64()),
        ("grade_text", pa.string()),
        ("title_text", pa.string()),
        ("reviews", pa.list_(_REVIEW)),
    ]
)

_LINK = pa.struct([("href", pa.string()), ("text", pa.string())])
_ENTRY = pa.struct(
    [
        ("pos", pa.int32()),
        ("title", pa.string()),
        ("href", pa.string()),
        ("linked", pa.bool_()),
        ("byline", pa.string()),
        ("excerpt", pa.string()),
        ("links", pa.list_(_LINK)),
    ]
)
RESULT_ARROW = pa.schema(
    [("query_id", pa.int64()), ("banner_text", pa.string()), ("entries", pa.list_(_ENTRY))]
)


#: What the walker makes of a page takes several times the page's own size.
PAGES_AT_ONCE = 100


def _few_pages(batches):
    """The batches in small parts, so that memory doesn't grow with the size of a batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def links_batches(batches):
    """(page_id, html) batches to one row per link."""
    for batch in _few_pages(batches):
        ids = batch.column("page_id").to_pylist()
        pages = batch.column("html").to_pylist()
        out_ids, out_pos, out_href, out_text = [], [], [], []
        for page_id, html in zip(ids, pages):
            for i, (href, text) in enumerate(page_links(html)):
                out_ids.append(page_id)
                out_pos.append(i)
                out_href.append(href)
                out_text.append(text)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(out_ids, pa.int64()),
                pa.array(out_pos, pa.int32()),
                pa.array(out_href, pa.string()),
                pa.array(out_text, pa.string()),
            ],
            schema=LINKS_ARROW,
        )


def profile_batches(batches):
    """(page_id, html) batches to one row per profile page."""
    for batch in _few_pages(batches):
        ids = batch.column("page_id").to_pylist()
        pages = batch.column("html").to_pylist()
        grades, titles, reviews = [], [], []
        for html in pages:
            grade, title, pairs = profile_fields(html)
            grades.append(grade)
            titles.append(title)
            reviews.append([{"pos": p, "date_text": d, "score_text": s} for p, d, s in pairs])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(grades, pa.string()),
                pa.array(titles, pa.string()),
                pa.array(reviews, pa.list_(_REVIEW)),
            ],
            schema=PROFILE_ARROW,
        )


def result_batches(batches, layout="120726"):
    """(query_id, html) batches to one row per result page."""
    for batch in _few_pages(batches):
        ids = batch.column("query_id").to_pylist()
        pages = batch.column("html").to_pylist()
        banners, entries = [], []
        for html in pages:
            banner, found = result_fields(html, layout)
            banners.append(banner)
            entries.append(found)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(banners, pa.string()),
                pa.array(entries, pa.list_(_ENTRY)),
            ],
            schema=RESULT_ARROW,
        )
