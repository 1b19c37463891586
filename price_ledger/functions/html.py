"""A small HTML5-style tree builder for landed pages.

The extraction jobs need elements of a page in document order with their
attributes, their text and some of their descendants.  ``bs4``/``lxml`` are
not available and Spark's ``xpath`` rejects unclosed tags, so this module
builds just enough of the HTML5 tree-construction rules on top of the
standard library's tokenizer:

* implied end tags for ``td``/``th``, ``tr``, ``tbody``, ``option``, ``p``,
  ``li`` and nested ``a``;
* void elements, comments, doctype;
* ``script``/``style`` content is raw text, never markup;
* entities are decoded in text and attribute values;
* text or elements misplaced inside a table (outside any cell) are
  "foster parented": they go before the table;
* rows and cells outside any table are ignored, and a cell without a row gets one;
* line breaks are normalised the way a browser's input stream does
  (CR LF and lone CR become LF).

The tokenizer is a single compiled regular expression scanned over the page
(comments, doctype, end and start tags with quoted attribute values); text
between tags is entity-decoded with :func:`html.unescape`, and the content of
raw-text elements runs to their end tag without being read as markup.

It is a per-row helper: :func:`parse_elements` turns one body into plain
tuples, and the Spark job in :mod:`price_ledger.operators.elements` runs it
over Arrow batches.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from html.entities import html5

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose end tag is ignored when it does not match (HTML5 "special").
SPECIAL = frozenset(
    """address applet area article aside base basefont bgsound blockquote body br button
    caption center col colgroup dd details dir div dl dt embed fieldset figcaption figure
    footer form frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img
    input keygen li link listing main marquee menu meta nav noembed noframes noscript
    object ol p param plaintext pre script section select source style summary table
    tbody td template textarea tfoot th thead title tr track ul wbr xmp""".split()
)
# Start tags that close an open <p>.
CLOSES_P = frozenset(
    """address article aside blockquote center details dialog dir div dl fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr listing main menu
    nav ol p pre section summary table ul""".split()
)
TABLE_SCOPE = frozenset(("html", "table", "template"))
TABLE_CONTEXT = frozenset(("table", "tbody", "thead", "tfoot", "tr"))
TABLE_CONTENT = frozenset(
    "caption colgroup col tbody thead tfoot tr td th script style template form".split()
)
# Start tags that mean nothing outside a table.
TABLE_PARTS = frozenset("caption col colgroup tbody thead tfoot tr td th".split())
DEFAULT_SCOPE = frozenset(
    "applet caption html table td th marquee object template".split()
)
HTML_SPACE = " \t\n\f\r"


@dataclass(frozen=True)
class Selector:
    """Which elements to emit.

    ``tag`` is matched exactly; ``token`` (optional) must be one of the
    space-separated tokens of the element's ``class``.  ``capture`` lists the
    descendant tags returned with each element, in document order.  With
    ``require`` set, only elements having a descendant of that tag count, and
    ``pos`` is numbered among those.
    """

    name: str
    tag: str
    token: str | None = None
    capture: tuple[str, ...] = ()
    require: str | None = None


_SELECT_BOUNDARY = frozenset(("table", "td", "th", "template", "html"))


class _Node:
    """An element of the tree; only watched elements collect text and kids."""

    __slots__ = ("tag", "attrs", "parent", "in_select", "collects", "chunks", "kids",
                 "matched", "has_required", "before", "number")

    def __init__(self, tag: str, attrs: dict, parent: "_Node | None", in_select: bool):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.in_select = in_select
        self.collects = False
        self.chunks: list[str] | None = None
        self.kids: list[_Node] | None = None
        self.matched: list[Selector] | None = None
        self.has_required: set | None = None
        self.before: tuple = ()
        self.number = 0

    def place(self) -> tuple:
        """Sorts the nodes of a page in document order.

        ``before`` is empty, or it holds the place of the table that the node was moved before.
        """
        return (*self.before, self.number)


_CLASS_TOKEN = re.compile(r"[^ \t\n\f\r]+")


def class_tokens(value: str | None) -> list[str]:
    """Split a class attribute on HTML white space (ASCII only)."""
    if not value:
        return []
    return _CLASS_TOKEN.findall(value)


_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"                                     # comment
    r"|<[!?][^>]*(?:>|\Z)"                                   # doctype, bogus comment
    r"|</([A-Za-z][^\t\n\f\r />]*)[^>]*(?:>|\Z)"             # end tag
    r"|</(?:[^A-Za-z>][^>]*)?(?:>|\Z)"                        # bogus end tag
    # Start tag.  Quotes hide a ">" only where they open an attribute's value.
    r"|<([A-Za-z][^\t\n\f\r />]*+)"
    r"((?:[^>=]++|=[\t\n\f\r ]*+(?:\"[^\"]*+\"|'[^']*+'|[^\t\n\f\r >\"'][^\t\n\f\r >]*+|(?=>)))*+)>",
    re.S,
)
_ATTR = re.compile(
    r"([^\t\n\f\r />][^\t\n\f\r />=]*)"
    r"(?:[\t\n\f\r ]*=[\t\n\f\r ]*(?:\"([^\"]*)\"|'([^']*)'|([^\t\n\f\r >]*)))?"
)
# Elements whose content is text up to their end tag: raw text, or
# escapable raw text (entities decoded).
RAW_TEXT = frozenset(("script", "style", "xmp", "iframe", "noembed", "noframes"))
ESCAPABLE_RAW_TEXT = frozenset(("textarea", "title"))


# In a value, a named reference without a semicolon is text if "=", a letter or a digit follows.
_REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|([A-Za-z][A-Za-z0-9]*+(?:;|(?!=))))")


def _attribute_value(value: str) -> str:
    return _REFERENCE.sub(lambda m: unescape(m[0]) if m[1] is None or m[1] in html5 else m[0], value)


def _attributes(raw: str) -> list[tuple[str, str]]:
    out = []
    if not raw:
        return out
    for m in _ATTR.finditer(raw):
        value = m.group(2)
        if value is None:
            value = m.group(3)
        if value is None:
            value = m.group(4) or ""
        out.append((m.group(1).lower(), _attribute_value(value) if "&" in value else value))
    return out


def tokenize(body: str, builder) -> None:
    """Scan ``body`` and call ``builder.start/end/data`` in document order."""
    pos = 0
    n = len(body)
    search = _TOKEN.search
    data, start, end = builder.data, builder.start, builder.end
    while pos < n:
        m = search(body, pos)
        if m is None:
            data(_text(body[pos:]))
            return
        first = m.start()
        if first > pos:
            chunk = body[pos:first]
            data(unescape(chunk) if "&" in chunk else chunk)
        pos = m.end()
        end_name, start_name, raw_attrs = m.groups()
        if start_name is not None:
            tag = start_name.lower()
            start(tag, _attributes(raw_attrs))
            if tag in RAW_TEXT or tag in ESCAPABLE_RAW_TEXT:
                close = re.compile(r"</" + re.escape(tag) + r"(?=[\t\n\f\r />])", re.I).search(body, pos)
                stop = close.start() if close else n
                content = body[pos:stop]
                if content:
                    data(_text(content) if tag in ESCAPABLE_RAW_TEXT else content)
                pos = stop
        elif end_name is not None:
            end(end_name.lower())


def _text(chunk: str) -> str:
    return unescape(chunk) if "&" in chunk else chunk


class _TreeBuilder:
    def __init__(self, selectors: tuple[Selector, ...]):
        self.selectors = selectors
        self.by_tag: dict[str, list[Selector]] = {}
        for s in selectors:
            self.by_tag.setdefault(s.tag, []).append(s)
        self.capture_tags = frozenset(t for s in selectors for t in s.capture)
        self.require_tags = frozenset(s.require for s in selectors if s.require)
        self.root = _Node("#document", {}, None, False)
        self.stack: list[_Node] = [self.root]
        self.matched: dict[str, list[_Node]] = {s.name: [] for s in selectors}
        self.nodes = 0
        self.moved = False

    # -- stack helpers -------------------------------------------------
    def _in_scope(self, tags, boundary) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in tags:
                return i
            if t in boundary:
                return -1
        return -1

    def _pop_to(self, index: int) -> None:
        del self.stack[index:]

    def _close_if_in_scope(self, tags, boundary=TABLE_SCOPE) -> None:
        i = self._in_scope(tags, boundary)
        if i > 0:
            self._pop_to(i)

    def _in_select(self) -> bool:
        return self.stack[-1].in_select

    def _insert(self, tag: str, values: dict, in_select: bool) -> _Node:
        """A new node at its place: misplaced table content goes before the table."""
        parent = self.stack[-1]
        before = parent.before
        hidden = tag == "input" and values.get("type", "").lower() == "hidden"
        if parent.tag in TABLE_CONTEXT and tag not in TABLE_CONTENT and not hidden:
            table = self._open_table()
            if table is not None:
                parent, before, self.moved = table.parent, (*table.before, table.number - 0.5), True
        node = _Node(tag, values, parent, in_select)
        self.nodes += 1
        node.before, node.number = before, self.nodes
        return node

    def _open_table(self) -> _Node | None:
        i = self._in_scope(("table",), ("template",))
        return self.stack[i] if i > 0 else None

    def _row_context(self, tags) -> None:
        """Close what is open inside the table down to one of ``tags``."""
        self._pop_to(self._in_scope(tags, ()) + 1)

    # -- tokenizer callbacks ----------------------------------------------
    def start(self, tag, attrs):
        """A start tag; a self-closing flag on a non-void tag is ignored, as in HTML5."""
        if self._in_select():
            if tag == "option":
                if self.stack[-1].tag == "option":
                    self.stack.pop()
            elif tag == "optgroup":
                if self.stack[-1].tag == "option":
                    self.stack.pop()
                if self.stack[-1].tag == "optgroup":
                    self.stack.pop()
            elif tag in ("select", "input", "keygen", "textarea"):
                i = self._in_scope(("select",), ())
                if i > 0:
                    self._pop_to(i)
                if tag == "select":
                    return
            elif tag not in ("script", "style", "template", "hr"):
                return
        else:
            if tag in TABLE_PARTS and self._open_table() is None:
                return
            if tag in ("td", "th"):
                self._close_if_in_scope(("td", "th"))
                self._row_context(TABLE_CONTEXT)
                if self.stack[-1].tag != "tr":
                    self.start("tr", [])
            elif tag == "tr":
                self._close_if_in_scope(("td", "th"))
                self._close_if_in_scope(("tr",))
                self._row_context(TABLE_CONTEXT)
            elif tag in ("tbody", "thead", "tfoot"):
                self._close_if_in_scope(("td", "th"))
                self._close_if_in_scope(("tr",))
                self._close_if_in_scope(("tbody", "thead", "tfoot"))
            elif tag == "option":
                if self.stack[-1].tag == "option":
                    self.stack.pop()
            elif tag == "li":
                self._close_if_in_scope(("li",), DEFAULT_SCOPE | {"ol", "ul"})
            elif tag in ("dd", "dt"):
                self._close_if_in_scope(("dd", "dt"), DEFAULT_SCOPE)
            elif tag == "a":
                self._close_if_in_scope(("a",), DEFAULT_SCOPE)
            if tag in CLOSES_P:
                self._close_if_in_scope(("p",), DEFAULT_SCOPE | {"button"})

        values: dict[str, str] = {}
        for name, value in attrs:
            if name not in values:
                values[name] = value
        if tag == "select":
            in_select = True
        elif tag in _SELECT_BOUNDARY:
            in_select = False
        else:
            in_select = self.stack[-1].in_select
        node = self._insert(tag, values, in_select)
        self._register(node)
        if tag not in VOID:
            self.stack.append(node)

    def _register(self, node: _Node) -> None:
        sels = self.by_tag.get(node.tag)
        if sels:
            tokens = None
            for sel in sels:
                if sel.token is not None:
                    if tokens is None:
                        tokens = class_tokens(node.attrs.get("class"))
                    if sel.token not in tokens:
                        continue
                if node.matched is None:
                    node.matched = []
                    node.chunks = []
                    node.kids = []
                    node.has_required = set()
                node.matched.append(sel)
                node.collects = True
                self.matched[sel.name].append(node)
        tag = node.tag
        if tag in self.capture_tags or tag in self.require_tags:
            anc = node.parent
            while anc is not None:
                if anc.matched:
                    if any(tag in sel.capture for sel in anc.matched):
                        anc.kids.append(node)
                        if not node.collects:
                            node.collects = True
                            node.chunks = []
                    for sel in anc.matched:
                        if sel.require == tag:
                            anc.has_required.add(sel.name)
                anc = anc.parent

    def end(self, tag):
        if tag in ("td", "th", "tr", "table", "tbody", "thead", "tfoot"):
            targets = ("td", "th") if tag in ("td", "th") else (tag,)
            self._close_if_in_scope(targets)
            return
        if tag == "select":
            i = self._in_scope(("select",), ())
            if i > 0:
                self._pop_to(i)
            return
        if tag in ("body", "html", "br"):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                self._pop_to(i)
                return
            if t in SPECIAL:
                return

    def data(self, data):
        if not data:
            return
        node = self.stack[-1]
        if node.tag in TABLE_CONTEXT and data.strip(HTML_SPACE):
            table = self._open_table()
            node = node if table is None else table.parent
        while node is not None:
            if node.collects:
                node.chunks.append(data)
            node = node.parent


def normalize_newlines(body: str) -> str:
    """Apply the HTML input-stream newline normalisation."""
    if "\r" not in body:
        return body
    return body.replace("\r\n", "\n").replace("\r", "\n")


def parse_elements(body: str, selectors: tuple[Selector, ...]):
    """Parse one page.

    Returns a list of ``(selector name, pos, attrs, text, children)`` where
    ``attrs`` is a list of ``(name, value)`` pairs, ``text`` the concatenated
    descendant text and ``children`` a list of ``(tag, attrs, text)`` for the
    captured descendants, in document order.
    """
    builder = _TreeBuilder(selectors)
    tokenize(normalize_newlines(body), builder)
    out = []
    for sel in selectors:
        nodes = builder.matched[sel.name]
        if builder.moved:
            nodes = sorted(nodes, key=_Node.place)
        if sel.require:
            nodes = [n for n in nodes if n.has_required and sel.name in n.has_required]
        for pos, node in enumerate(nodes):
            kids = [
                (k.tag, list(k.attrs.items()), "".join(k.chunks))
                for k in (sorted(node.kids, key=_Node.place) if builder.moved else node.kids)
                if k.tag in sel.capture
            ]
            out.append((sel.name, pos, list(node.attrs.items()), "".join(node.chunks), kids))
    return out
