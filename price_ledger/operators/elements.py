"""select_elements: HTML bodies to a table of elements in document order.

This is the only step that leaves the JVM.  Bodies are handed to Python in
Arrow batches (``mapInArrow``); each is parsed once by
:func:`price_ledger.functions.html.parse_elements` and only the requested
elements come back.  Callers filter and project *before* this step, because
neither filters nor column pruning pass through ``mapInArrow``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_ledger.functions.html import Selector, parse_elements
from price_ledger.sources.responses import scan_responses
from price_ledger.sources.staging import IN_PLAN, Stage

ELEMENT_TAGS = ("div", "td", "tr", "a", "option", "input")
HTML_PAGE_FEEDS = ("city_list", "category_tree", "price_list")

_ATTRS = pa.map_(pa.string(), pa.string())
_CHILD = pa.struct([("tag", pa.string()), ("attrs", _ATTRS), ("text", pa.string())])
_CHILDREN = pa.list_(_CHILD)
_ELEMENT_DDL = (
    "sel string, pos int, attrs map<string,string>, text string, "
    "children array<struct<tag:string,attrs:map<string,string>,text:string>>"
)


#: An output batch is closed after this many characters of text and attributes, or after this
#: many elements and children: each of them takes far more memory than a short text.
BATCH_CHARS = 4 << 20
BATCH_ELEMENTS = 20_000


#: Name of the row that stands for a page itself.
PAGE = "page"


def _parser(selectors: tuple[Selector, ...], keep: list[str], body: str, page_rows: bool = False,
            batch_chars: int = BATCH_CHARS, batch_elements: int = BATCH_ELEMENTS):
    def pack(batch, rows):
        index, *columns = zip(*rows) if rows else [()] * 6
        take = pa.array(index, type=pa.int64())
        kinds = (pa.string(), pa.int32(), _ATTRS, pa.string(), _CHILDREN)
        return pa.RecordBatch.from_arrays(
            [batch.column(c).take(take) for c in keep] + [pa.array(c, type=k) for c, k in zip(columns, kinds)],
            names=keep + ["sel", "pos", "attrs", "text", "children"],
        )

    def run(batches):
        for batch in batches:
            rows, chars, elements = [], 0, 0
            for i, page in enumerate(batch.column(body)):
                page = page.as_py()
                if page is None:
                    continue
                if page_rows:
                    rows.append((i, PAGE, None, (), "", ()))
                    elements += 1
                for name, pos, attrs, text, kids in parse_elements(page, selectors):
                    children = [{"tag": g, "attrs": ga, "text": gt} for g, ga, gt in kids]
                    rows.append((i, name, pos, attrs, text, children))
                    chars += len(text) + sum(len(gt) for _, _, gt in kids)
                    chars += sum(len(value or "") for _, value in attrs)
                    elements += 1 + len(kids)
                    if chars >= batch_chars or elements >= batch_elements:
                        yield pack(batch, rows)
                        rows, chars, elements = [], 0, 0
            yield pack(batch, rows)

    return run


#: Session setting: partitions to deal the pages to before they are parsed.  It is for
#: landed tables of few file splits; unset, pages are parsed where they are read.
PARTITIONS = "spark.price_ledger.parsePartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal the pages to as many partitions as the session asks for."""
    partitions = df.sparkSession.conf.get(PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def parse_pages(
    pages: DataFrame,
    selectors: tuple[Selector, ...] | list[Selector],
    keep: list[str] | None = None,
    body: str = "body",
    page_rows: bool = False,
) -> DataFrame:
    """Parse ``body`` of every row and emit one row per matched element.

    Output: the ``keep`` columns, then ``sel`` (selector name), ``pos`` (index
    among the page's elements matched by that selector), ``attrs``, ``text``
    and ``children`` (captured descendants).  With ``page_rows`` each page also
    gives a row named :data:`PAGE`, so that a page without elements is seen too.
    """
    selectors = tuple(selectors)
    keep = list(keep if keep is not None else ["response_id"])
    source = spread(pages.select(*keep, body))
    fields = {f.name: f for f in source.schema.fields}
    ddl = ", ".join(f"`{c}` {fields[c].dataType.simpleString()}" for c in keep)
    schema = f"{ddl}, {_ELEMENT_DDL}" if ddl else _ELEMENT_DDL
    return source.mapInArrow(_parser(selectors, keep, body, page_rows), schema)


def html_responses(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Responses of the price site and of rate feeds whose format is HTML."""
    html_feeds = feeds.where(F.col("format").startswith("html")).select("feed", F.lit(True).alias("_html")).distinct()
    is_html = F.col("feed").isin(list(HTML_PAGE_FEEDS)) | F.col("_html")
    return responses.join(html_feeds, "feed", "left").where(is_html)


def select_elements(responses: DataFrame, feeds: DataFrame, tags=ELEMENT_TAGS, stage: Stage = IN_PLAN) -> DataFrame:
    """One row per element of a listed tag in each counted HTML response.

    Key (response_id, tag, pos): copies of a response are left out before the parse.
    """
    selectors = tuple(Selector(t, t) for t in tags)
    parsed = parse_pages(html_responses(scan_responses(responses, stage), feeds), selectors)
    return parsed.select("response_id", F.col("sel").alias("tag"), "pos", "attrs", "text")
