"""The HTML tree builder on its own: document order, implied end tags, entities."""

from price_ledger.functions.html import Selector, class_tokens, parse_elements


def by_sel(rows, name):
    return [r for r in rows if r[0] == name]


def test_city_list_options_and_inputs():
    page = (
        '<input id="__VIEWSTATE" value="v1"><input id="__VIEWSTATEGENERATOR" value="g1">'
        '<input id="__EVENTVALIDATION" value="e1"><input id="__VIEWSTATE" value="ignored">'
        '<select><option value="0">Elige</option><option value="0901">Norte'
        "<option value=\"0902\">L'Este</select><div>after</div>"
    )
    rows = parse_elements(page, (Selector("option", "option"), Selector("input", "input")))
    options = by_sel(rows, "option")
    assert [(p, dict(a)["value"], t) for _, p, a, t, _ in options] == [
        (0, "0", "Elige"), (1, "0901", "Norte"), (2, "0902", "L'Este"),
    ]
    inputs = by_sel(rows, "input")
    assert [dict(a)["value"] for _, _, a, _, _ in inputs] == ["v1", "g1", "e1", "ignored"]


def test_category_cells_with_links_only():
    page = (
        '<table><tr><td class="textos_nodos">Sin enlace</td>'
        '<td class="textos_nodos"><a href="p.aspx?codigo=010">Arroz</a></td>'
        '<td class="textos_nodos extra"><a href="p.aspx?codigo=020&amp;x=1"> Frijol </a></td>'
        '<td class="otra"><a href="p.aspx?codigo=030">No</a></td></tr></table>'
    )
    sel = Selector("cell", "td", token="textos_nodos", capture=("a",), require="a")
    rows = parse_elements(page, (sel,))
    assert [(p, dict(k[0][1])["href"], k[0][2]) for _, p, _, _, k in rows] == [
        (0, "p.aspx?codigo=010", "Arroz"),
        (1, "p.aspx?codigo=020&x=1", " Frijol "),
    ]


def test_price_rows_unclosed_cells_and_entities():
    page = (
        "<table><tr><td>Producto</td><td>Precio</td></tr>"
        '<tr class="textos_tablas"><td>x</td><td> Bolsa 1 kg </td><td>$25.50</td></tr>'
        '<tr class="textos_tablas"><td><b>Saco</b> &amp; caja<td>$1,234.50'
        '<tr class="textos_tablas"><td>Bolsa&nbsp;1 kg</td><td>$26.00</td></tr></table>'
    )
    rows = parse_elements(page, (Selector("row", "tr", token="textos_tablas", capture=("td",)),))
    cells = [[k[2] for k in kids] for _, _, _, _, kids in rows]
    assert cells == [["x", " Bolsa 1 kg ", "$25.50"], ["Saco & caja", "$1,234.50"],
                     ["Bolsa 1 kg", "$26.00"]]


def test_script_and_comment_content_is_not_markup():
    page = (
        '<script>var x = "<td class=\\"textos_tablas\\">no</td>";</script>'
        "<!-- <div>hidden</div> --><div>shown</div>"
    )
    rows = parse_elements(page, (Selector("td", "td"), Selector("div", "div")))
    assert [r[3] for r in rows] == ["shown"]


def test_fifth_marked_cell_and_nested_div_text():
    page = (
        '<div class="renglonPar">\r\n 04/03/2024 </div><table><tr>'
        + "".join(f'<td class="renglonPar">{c}</td>' for c in "abc")
        + '<td class="renglonPar"><div>16.9</div></td>'
        '<td class="renglonPar"><div> 17.0125 </div></td></tr></table>'
    )
    rows = parse_elements(page, (Selector("div", "div"), Selector("td", "td", capture=("div",))))
    divs = by_sel(rows, "div")
    assert divs[0][3] == "\n 04/03/2024 "
    tds = by_sel(rows, "td")
    assert tds[4][4][0][2] == " 17.0125 "


def test_misplaced_table_text_is_foster_parented():
    rows = parse_elements(
        "<table><tr>junk<td>a<p>b<td>c</table><div>d", (Selector("tr", "tr"), Selector("td", "td"))
    )
    assert [r[3] for r in by_sel(rows, "td")] == ["ab", "c"]
    assert by_sel(rows, "tr")[0][3] == "abc"


def test_repeated_attribute_keeps_first_and_names_are_lower_case():
    rows = parse_elements('<DIV CLASS="a" class="b" Id=x>t</DIV>', (Selector("div", "div"),))
    assert dict(rows[0][2]) == {"class": "a", "id": "x"}


def test_class_tokens_split_on_html_white_space():
    assert class_tokens(" a\tb\nc  ") == ["a", "b", "c"]
    assert class_tokens("a b") == ["a b"]


def test_tokenizer_edge_cases():
    page = (
        "<DIV data-x='a>b' class=plain>1 &lt; 2 &amp; 3</DIV>"
        "<div title=\"&quot;q&quot;\">x</div>"
        "a < b <!-- <div>not</div> "
        "--><div>y<br/>z</div><div/>w</div>"
        "<style>div { color: red }</style><div>last"
    )
    rows = parse_elements(page, (Selector("div", "div"),))
    assert [(dict(a), t) for _, _, a, t, _ in rows] == [
        ({"data-x": "a>b", "class": "plain"}, "1 < 2 & 3"),
        ({"title": '"q"'}, "x"),
        ({}, "yz"),
        ({}, "w"),
        ({}, "last"),
    ]


def test_unterminated_comment_hides_the_rest():
    rows = parse_elements("<div>a</div><!-- <div>b</div>", (Selector("div", "div"),))
    assert [r[3] for r in rows] == ["a"]


def test_quotes_inside_unquoted_values_are_text():
    rows = parse_elements("<div title=L'Este>a</div><div title=L'Oeste>b</div>", (Selector("div", "div"),))
    assert [(dict(a)["title"], t) for _, _, a, t, _ in rows] == [("L'Este", "a"), ("L'Oeste", "b")]


def test_references_in_attribute_values():
    page = '<a href="?a=1&copy=2&amp;b=3&copy;&copyright&#65;&lt">&copy=</a>'
    ((_, _, attrs, text, _),) = parse_elements(page, (Selector("a", "a"),))
    assert dict(attrs)["href"] == "?a=1&copy=2&b=3©&copyrightA<" and text == "©="


def test_cells_need_a_table_and_get_a_row():
    rows = parse_elements("<td>out</td><table><td>in</table>", (Selector("td", "td"), Selector("tr", "tr")))
    assert [(r[0], r[3]) for r in rows] == [("td", "in"), ("tr", "in")]


def test_misplaced_elements_go_before_the_table():
    page = "<div>0</div><table><tr><td><div>3</div></td></tr><div>1</div><div>2</div></table><div>4</div>"
    rows = parse_elements(page, (Selector("div", "div"),))
    assert [(p, t) for _, p, _, t, _ in rows] == [(i, str(i)) for i in range(5)]


def test_output_batches_are_bounded():
    import pyarrow as pa

    from price_ledger.operators.elements import _parser

    pages = pa.RecordBatch.from_pydict({"id": [1, 2, 3], "body": ["<div>abc</div>" * 4, None, "<div>de</div>"]})
    selectors = (Selector("div", "div"),)
    small = list(_parser(selectors, ["id"], "body", batch_chars=5)([pages]))
    (whole,) = _parser(selectors, ["id"], "body")([pages])
    assert len(small) == 3 and pa.Table.from_batches(small).to_pylist() == whole.to_pylist()
    assert whole["id"].to_pylist() == [1, 1, 1, 1, 3]


def test_output_batches_hold_few_elements_however_short():
    import pyarrow as pa

    from price_ledger.operators.elements import BATCH_ELEMENTS, _parser

    n = BATCH_ELEMENTS // 100
    page = "<table>" + "<tr><td>a</td><td>1</td></tr>" * 100 + "</table>"
    pages = pa.RecordBatch.from_pydict({"id": list(range(n)), "body": [page] * n})
    selectors = (Selector("row", "tr", capture=("td",)),)
    batches = list(_parser(selectors, ["id"], "body")([pages]))
    assert max(b.num_rows for b in batches) <= BATCH_ELEMENTS // 3 + 1
    assert sum(b.num_rows for b in batches) == BATCH_ELEMENTS
