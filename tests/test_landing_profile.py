import os

from pyspark.sql import functions as F

from souk.plans.landing_profile import delivered_name


def test_names_of_delivered_files_are_found_without_asking_for_each(spark):
    # Made-up names with their forms in a URI.
    names = {"a b.csv": "a%20b.csv", "b+c%20.csv": "b+c%2520.csv", "preço#1.csv": "preço%231.csv", "x[1].csv": "x%5B1%5D.csv"}
    rows = spark.createDataFrame([(f"file:/landing/{uri}", name) for name, uri in names.items()], "uri string, name string")
    assert rows.where(delivered_name(F.col("uri")) == F.col("name")).count() == len(names)
