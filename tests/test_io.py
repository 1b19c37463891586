"""Table versions and per-city CSV files (labels made up for the tests)."""

import os

from pyspark.sql import functions as F

from price_ledger import schemas
from price_ledger.sources import city_csv, versions
from tests.helpers import sorted_rows

TRICKY = [
    ("MEX", "0901", " Norte ", "010", 'Arroz "grano", largo', "a\nb", 1.5, "R"),
    ("MEX", "0901", "Norte", "020", "", "L'Este  ", 2.0, "R"),
    ("MEX", "00902", "Sur ", "030", "c", "n,1", 3.25, "R"),
]
ROWS_DDL = "country string, city_code string, city string, category_code string, category string, name string, price double, run_id string"


def test_publish_keeps_versions_and_reads_newest(spark):
    root = versions.new_area(spark, "test_publish") + "/t"
    df = spark.createDataFrame([(1.0, None, "USD", None, None, None, None, None, None)] * 2,
                               schemas.RATE_HISTORY)
    v1 = versions.publish(df, root)
    v2 = versions.publish(df.limit(1), root)
    assert (v1, v2) == (1, 2)
    assert versions.read_current(spark, root, schemas.RATE_HISTORY).count() == 1
    assert versions.read_version(spark, root, 1, schemas.RATE_HISTORY).count() == 2
    # A version given explicitly and already complete is not rewritten.
    assert versions.publish(df.limit(0), root, version=2) == 2
    assert versions.read_current(spark, root, schemas.RATE_HISTORY).count() == 1


def test_incomplete_version_is_not_current(spark):
    root = versions.new_area(spark, "test_incomplete") + "/t"
    df = spark.createDataFrame([(1.0, "U", "USD", "ZZ", None, None, "S", None, None)], schemas.RATE_HISTORY)
    versions.publish(df, root)
    os.makedirs(versions.version_dir(root, 2).replace("file:", ""), exist_ok=True)
    assert versions.complete_versions(spark, root) == [1]
    # Publishing that version writes a new attempt beside the incomplete one.
    assert versions.publish(df, root, version=2) == 2
    assert versions.read_current(spark, root, schemas.RATE_HISTORY).count() == 1
    assert len(versions.list_dir(spark, root)) == 3


def test_city_csv_round_trip_and_header_only_file(spark):
    base = versions.new_area(spark, "test_csv")
    rows = spark.createDataFrame(TRICKY, ROWS_DDL)
    cities = spark.createDataFrame([("R", "0901"), ("R", "00902"), ("R", "0999")], "run_id string, city_code string")
    manifest = city_csv.write_city_csv(rows, cities, base, "R")
    counts = {r.city_code: r.n_rows for r in manifest.collect()}
    assert counts == {"0901": 2, "00902": 1, "0999": 0}
    for r in manifest.collect():
        files = [f for f in os.listdir(r.path.replace("file:", "")) if f.endswith(".csv")]
        assert len(files) == 1
    back = city_csv.load_city_csv(spark, [r.path for r in manifest.collect()])
    assert sorted_rows(back) == sorted_rows(rows.drop("run_id"))
    assert city_csv.read_manifest(spark, base).count() == 3


def test_rewriting_a_city_supersedes_only_its_file(spark):
    base = versions.new_area(spark, "test_csv_rewrite")
    rows = spark.createDataFrame(TRICKY, ROWS_DDL)
    both = spark.createDataFrame([("R", "0901"), ("R", "00902")], "run_id string, city_code string")
    city_csv.write_city_csv(rows, both, base, "R")
    one = spark.createDataFrame([("R", "00902")], "run_id string, city_code string")
    changed = rows.withColumn("price", F.col("price") + 1)
    city_csv.write_city_csv(changed, one, base, "R")
    paths = city_csv.latest_files(city_csv.read_manifest(spark, base), "R")
    back = {(r.city_code, r.price) for r in city_csv.load_city_csv(spark, paths).collect()}
    assert back == {("0901", 1.5), ("0901", 2.0), ("00902", 4.25)}
    # The first attempt's files are still there: nothing is removed.
    assert city_csv.read_manifest(spark, base).count() == 3
