"""The archive of landed responses: portions, copies, reruns and exact text."""

from helpers import responses, sorted_rows, ts

from price_ledger.sources.archive import archive_responses, read_archive


def test_archive_in_portions_equals_all_at_once(spark, tmp_path):
    rows = [
        (1, "fx-2024-03-01", "010", None, None, 200, "[]", ts(1)),
        (2, "fx-2024-03-01", "10", "", " 01", 200, "", ts(1, 23, 59)),
        (3, "fx-2024-03-02", "010", "01", None, 500, None, ts(2)),
        (4, "fx-2024-03-02", "a b/c=1", "01", None, 200, "línea\r\n", ts(2)),
    ]
    whole = archive_responses(spark, responses(spark, rows + rows[:2]), f"{tmp_path}/whole")
    assert whole.count() == 4 and whole.columns[-1] == "fetch_date"
    parts = f"{tmp_path}/parts"
    assert read_archive(spark, parts).count() == 0
    for portion in (rows[:2], rows[1:3], rows[:1], rows):
        archive_responses(spark, responses(spark, portion), parts)
    got = read_archive(spark, parts)
    assert sorted_rows(got) == sorted_rows(whole)
    assert sorted_rows(got.drop("fetch_date")) == sorted_rows(responses(spark, rows))
    assert {r.response_id for r in read_archive(spark, parts, feed="010").collect()} == {1, 3}
