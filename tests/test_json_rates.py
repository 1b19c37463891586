"""What a JSON rate body may hold.  All bodies are made up for the tests."""

from helpers import feeds, responses, ts

from price_ledger.operators.rates import extract_rates

ARRAYS = {
    1: ('[{"valor":"3900.50","vigenciadesde":"2024-03-01T00:00"},7]', 3900.5),  # later elements do not matter
    2: ('[{"valor":"3900.50\\n","vigenciadesde":"2024-03-01"}]', None),
    3: ('[{"valor":3900.5,"vigenciadesde":"2024-03-01"}]', None),  # the value must be a string
    4: ('[{"valor":"1","vigenciadesde":"2024-03-01"}] x', None),
    5: ('[{"valor":"%s","vigenciadesde":"2024-03-01"}]' % ("9" * 400), None),
}
OBJECTS = {
    11: ('{"conteudo":[{"valorCompra":0.00025,"dataIndicador":"2024-03-01T00:00:00-03:00"}]}', 0.00025),
    12: ('{"conteudo":[{"valorCompra":12345678.9,"dataIndicador":"2024-03-01"},3]}', 12345678.9),
    14: ('{"conteudo":[{"valorCompra":1.5e7,"dataIndicador":"2024-03-01"}]}', 1.5e7),
    15: ('{"conteudo":[{"valorCompra":2e-4,"dataIndicador":"2024-03-01"}]}', 2e-4),
    16: ('{"conteudo":[{"valorCompra":5,"dataIndicador":"2024-03-01"}]}', 5.0),
    17: ('{"conteudo":[{"valorCompra":"1.5e7","dataIndicador":"2024-03-01"}]}', None),
    18: ('{"conteudo":[{"valorCompra":true,"dataIndicador":"2024-03-01"}]}', None),
    19: ('{"conteudo":[{"valorCompra":1e999,"dataIndicador":"2024-03-01"}]}', None),
    13: ('{"conteudo":[{"valorCompra":"5.1","dataIndicador":"2024-03-01"}]}{}', None),
}


def test_json_bodies(spark):
    rows = [
        (i, "fx-2024-03-01", feed, None, None, 200, body, ts(1))
        for feed, cases in (("COL", ARRAYS), ("BRA", OBJECTS))
        for i, (body, _) in cases.items()
    ]
    found, rejects = extract_rates(responses(spark, rows), feeds(spark), ["json_array", "json_object"])
    expected = {i: v for i, (_, v) in (ARRAYS | OBJECTS).items()}
    assert {r.response_id: r.value for r in found.collect()} == {i: v for i, v in expected.items() if v}
    assert {r.response_id for r in rejects.collect()} == {i for i, v in expected.items() if not v}
