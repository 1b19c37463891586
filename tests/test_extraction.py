"""Extraction jobs on small landed responses built by the tests (all made up)."""

import datetime as dt

import pytest

from price_ledger.operators import prices as P
from price_ledger.operators import rates as R
from price_ledger.operators.elements import select_elements
from price_ledger.operators.rejects import scan_rejects
from price_ledger.sources.responses import latest_responses, scan_responses
from price_ledger.sources.versions import new_area
from tests.helpers import feeds, responses, sorted_rows, ts

CITY_PAGE = (
    '<input id="__VIEWSTATE" value="v1"><input id="__VIEWSTATEGENERATOR" value="g1">'
    '<input id="__EVENTVALIDATION" value="e1"><input id="__VIEWSTATE" value="ignored">'
    '<select><option value="0">Elige</option><option value="0901">Norte</option>'
    "<option value=\"0902\">L'Este</option><option value=\"0901\">Norte bis</select>"
)
TREE_PAGE = (
    '<table><tr><td class="textos_nodos">Sin enlace</td>'
    '<td class="textos_nodos"><a href="p.aspx?codigo=010">Arroz</a></td>'
    '<td class="textos_nodos extra"><a href="p.aspx?codigo=020&amp;x=1"> Frijol </a></td>'
    '<td class="textos_nodos"><a href="p.aspx?x=1">Sin codigo</a></td>'
    '<td class="textos_nodos"><a href="p.aspx?codigo=010">Arroz blanco</a></td></tr></table>'
)
PRICE_PAGE = (
    "<table><tr><td>Producto</td><td>Precio</td></tr>"
    '<tr class="textos_tablas"><td>x</td><td> Bolsa 1 kg </td><td>$25.50</td></tr>'
    '<tr class="textos_tablas"><td><b>Saco</b> &amp; caja</td><td>$1,234.50</td></tr>'
    '<tr class="textos_tablas"><td>solo una celda</td></tr>'
    '<tr class="textos_tablas"><td>Sin precio</td><td>N/D</td></tr>'
    '<tr class="textos_tablas"><td>Bolsa 1 kg</td><td>$26.00</td></tr></table>'
)
RUN = "2024-03-04T06:20:00"


@pytest.fixture(scope="module")
def site_rows(spark):
    rows = [
        (1, RUN, "city_list", None, None, 200, CITY_PAGE, ts(4, 6, 21)),
        (1, RUN, "city_list", None, None, 200, CITY_PAGE, ts(4, 6, 21)),  # landed twice
        (2, RUN, "category_tree", "0901", None, 200, TREE_PAGE, ts(4, 6, 30)),
        (3, RUN, "price_list", "0901", "010", 200, PRICE_PAGE, ts(4, 6, 31)),
        (4, RUN, "price_list", "0901", "020", 500, None, ts(4, 6, 32)),
        (5, RUN, "price_list", "0901", "020", 200, PRICE_PAGE.replace("26.00", "27.00"), ts(4, 7, 0)),
        (6, RUN, "city_list", None, None, 200, "<html>no form</html>", ts(4, 5, 0)),
    ]
    return responses(spark, rows)


@pytest.mark.parametrize("landed", [False, True])
def test_scan_and_latest(spark, site_rows, landed):
    """The same rows count whether they come from files or not."""
    if landed:
        folder = new_area(spark, "site_rows")
        site_rows.repartition(3).write.parquet(folder)
        site_rows = spark.read.schema(site_rows.schema).parquet(folder)
    assert sorted(r.response_id for r in scan_responses(site_rows).collect()) == [1, 2, 3, 5, 6]
    assert [(r.response_id, r.reason) for r in scan_rejects(site_rows).collect()] == [(4, "http status 500")]
    latest = latest_responses(site_rows)
    pages = {(r.feed, r.category_code): r.response_id for r in latest.collect()}
    assert latest.count() == 4
    assert pages[("price_list", "020")] == 5
    assert pages[("city_list", None)] == 1


def test_response_without_status_is_rejected(spark):
    rows = responses(spark, [(9, RUN, "city_list", None, None, None, CITY_PAGE, ts(4, 6, 21))])
    assert scan_responses(rows).count() == 0
    assert [(r.response_id, r.reason) for r in scan_rejects(rows).collect()] == [(9, "status missing")]


def test_form_state_first_input_wins_and_missing_ids_rejected(spark, site_rows):
    site = P.extract_site(site_rows)
    got = sorted_rows(site.forms, ["response_id", "input_id", "value"])
    assert got == [(1, "__EVENTVALIDATION", "e1"), (1, "__VIEWSTATE", "v1"),
                   (1, "__VIEWSTATEGENERATOR", "g1")]
    rejects = site.rejects.where("stage = 'form_state'").collect()
    assert [(r.response_id, r.n) for r in rejects] == [(6, 3)]


def test_city_options_last_name_first_position(spark, site_rows):
    site = P.extract_site(site_rows)
    got = sorted_rows(site.options.where("response_id = 1"), ["pos", "city_code", "city"])
    assert got == [(1, "0901", "Norte bis"), (2, "0902", "L'Este")]


def test_category_links(spark, site_rows):
    site = P.extract_site(site_rows)
    got = sorted_rows(site.links, ["pos", "category_code", "category"])
    assert got == [(0, "010", "Arroz blanco"), (1, "020", "Frijol")]
    rejects = P.dedupe_rejects(site.rejects).where("stage = 'category_links'").collect()
    assert [(r.response_id, r.pos) for r in rejects] == [(2, 2)]


def test_price_rows_last_price_first_position_and_rejects(spark, site_rows):
    site = P.extract_site(site_rows)
    got = sorted_rows(site.rows.where("response_id = 3"), ["pos", "name", "price"])
    assert got == [(0, "Bolsa 1 kg", 26.0), (1, "Saco & caja", 1234.5)]
    reasons = sorted(r.reason for r in site.rejects.where("stage = 'price_rows' AND response_id = 3").collect())
    assert reasons == ["price not a number: N/D", "row with under two cells"]


def test_tagging_completion_and_requests(spark, site_rows):
    site = P.extract_site(site_rows)
    tagged = sorted_rows(P.tag_city(site), ["city_code", "city", "category_code", "category", "name", "price"])
    assert ("0901", "Norte bis", "020", "Frijol", "Bolsa 1 kg", 27.0) in tagged
    assert ("0901", "Norte bis", "010", "Arroz blanco", "Saco & caja", 1234.5) in tagged
    completion = {r.city_code: r for r in P.city_completion(site).collect()}
    # The tree has a link without a code and its pages have rejected rows.
    assert completion["0901"].n_categories == 2 and completion["0901"].n_pages == 2
    assert completion["0901"].n_rejects == 1 + 2 + 2 and not completion["0901"].finished
    # No tree landed for 0902.
    assert completion["0902"].n_categories is None and not completion["0902"].finished
    missing = sorted_rows(P.missing_pages(site))
    assert missing == [(RUN, "0902", None)]
    requests = {r.category_code: r for r in P.price_requests(site).collect()}
    assert requests["010"].municipality == "09010" and requests["010"].landed
    assert requests["010"].url.endswith("listaProdArbol.aspx?codigo=010")


def test_select_elements_collapses_copies(spark, site_rows):
    el = select_elements(site_rows, feeds(spark))
    options = el.where("response_id = 1 AND tag = 'option'").count()
    assert options == 4


RATE_PAGES = [
    (10, "fx-2024-03-04", "COL", 200,
     '[{"valor": "3900.50", "vigenciadesde": "2024-03-04T00:00:00.000"},'
     ' {"valor": "3950.00", "vigenciadesde": "2024-03-05T00:00:00.000"}]'),
    (11, "fx-2024-03-04", "BRA", 200,
     '{"conteudo": [{"valorCompra": 4.95, "valorVenda": 4.96, "dataIndicador": "2024-03-04T23:30:00-03:00"}]}'),
    (12, "fx-2024-08-05", "PER", 200,
     '<div class="sc-ac62c6d1-0 GwlFu extra"><p>1 USD = 9,99 PEN</p></div>'
     '<div class="sc-ac62c6d1-0 GwlFu"><p>1 USD = 3,75 PEN</p></div>'
     '<div class="sc-1c293993-2 cYzQtJ">Actualizado: 5 ago 2024, 22:20 UTC</div>'),
    (13, "fx-2024-03-04", "MEX", 200,
     '<div class="renglonPar">\r\n 04/03/2024 </div><table><tr>'
     '<td class="renglonPar">a</td><td class="renglonPar">b</td><td class="renglonPar">c</td>'
     '<td class="renglonPar"><div>16.9</div></td><td class="renglonPar"><div>\r\n 17.0125 </div></td>'
     "</tr></table>"),
    (14, "fx-2024-03-04", "COL", 200, '[{"valor": "39'),
    (15, "fx-2024-03-04", "COL", 200, "[]"),
    (16, "fx-2024-03-04", "BRA", 200, '{"conteudo": [{"valorCompra": NaN, "dataIndicador": "2024-03-04"}]}'),
    (17, "fx-2024-03-04", "PER", 200,
     '<div class="sc-ac62c6d1-0 GwlFu">1 USD = 3.75 PEN</div>'
     '<div class="sc-1c293993-2 cYzQtJ">4 sept 2024</div>'),
    (18, "fx-2024-03-04", "MEX", 200,
     '<div class="renglonPar">31/02/2024</div><table><tr>'
     + '<td class="renglonPar"><div>1</div></td>' * 5 + "</tr></table>"),
    (19, "fx-2024-03-04", "MEX", 200,
     '<div class="renglonPar">04/03/2024</div><table><tr>'
     + '<td class="renglonPar"><div>1</div></td>' * 4 + "</tr></table>"),
    (20, "fx-2024-03-04", "LONG", 200, '[{"valor": "1.5", "vigenciadesde": "2024-03-04"}]'),
    (21, "fx-2024-03-04", "BRA", 200, '{"conteudo": [{"valorCompra": "4,95", "dataIndicador": "2024-03-04"}]}'),
    (22, "fx-2024-03-04", "BRA", 403, None),
]


@pytest.fixture(scope="module")
def rate_rows(spark):
    rows = [(rid, run, feed, None, None, st, body, ts(4, 22)) for rid, run, feed, st, body in RATE_PAGES]
    return responses(spark, rows)


def test_rate_formats(spark, rate_rows):
    obs, rejects = R.extract_rates(rate_rows, feeds(spark))
    got = {r.response_id: (r.source_date, r.value) for r in obs.collect()}
    assert got[10] == (dt.date(2024, 3, 4), 3900.5)
    assert got[11] == (dt.date(2024, 3, 4), 4.95)
    assert got[12] == (dt.date(2024, 8, 5), 3.75)
    assert got[13] == (dt.date(2024, 3, 4), 17.0125)
    assert got[20] == (dt.date(2024, 3, 4), 1.5)
    rejected = sorted(r.response_id for r in rejects.collect())
    assert rejected == [14, 15, 16, 17, 18, 19, 21]
    per = {r.response_id: r for r in obs.collect()}
    assert (per[13].unit, per[13].source, per[13].country) == ("MXN", "Banco MX", "MEX")


def test_rates_conform_rejects_wide_country(spark, rate_rows):
    obs, _ = R.extract_rates(rate_rows, feeds(spark))
    accepted, rejects = R.conform_rates(obs)
    assert 20 not in {r.response_id for r in accepted.collect()}
    assert [(r.response_id, r.reason) for r in rejects.collect()] == [(20, "country longer than 5")]


def test_custom_feed_only_spec_feeds(spark, rate_rows):
    obs, _ = R.extract_rates(rate_rows, R.custom_feeds(feeds(spark)))
    assert [r.response_id for r in obs.collect()] == [20]


def test_extraction_rejects_and_summary(spark, site_rows, rate_rows):
    from price_ledger.operators import rejects as RJ

    landed = site_rows.unionByName(rate_rows)
    problems = RJ.all_extraction_rejects(landed, feeds(spark))
    per_response = {r.response_id: r.n_problems for r in RJ.extraction_rejects(problems).collect()}
    assert per_response == {
        2: 1,            # a category link without a code
        3: 2, 5: 2,      # two unusable price rows on each price page
        4: 1, 22: 1,     # bad status
        6: 3,            # all three form-state ids missing
        14: 1, 15: 1, 16: 1, 17: 1, 18: 1, 19: 1, 21: 1,   # rate bodies without value or date
    }
    summary = {(r.run_id, r.feed): r for r in RJ.reject_summary(landed, problems).collect()}
    prices = summary[(RUN, "price_list")]
    assert (prices.n_landed, prices.n_usable, prices.n_rejected) == (3, 2, 3)
    cities = summary[(RUN, "city_list")]
    assert (cities.n_landed, cities.n_usable, cities.n_rejected) == (2, 2, 1)
