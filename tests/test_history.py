"""History cleaning, feedback merging and the CSV source."""

import pytest
from pyspark.sql import functions as F


def _blank_rows(spark, patients, columns, extra=None):
    df = spark.createDataFrame([(p,) for p in patients], "patient_nbr long")
    for c in columns[1:]:
        df = df.withColumn(c, F.lit(None).cast("int" if c == "readmitted" else "string"))
    for name, value in (extra or {}).items():
        df = df.withColumn(name, value)
    return df


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_csv_keeps_spaces_and_quotes(spark, tmp_path):
    from carelane.sources.csv_files import read_csv, write_csv
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType())])
    rows = [(" lead", 1), ("trail ", 2), ('say "hi", ok', 3), ("", 4), (None, None), ("NA", 6), ("?", 7),
            ("line\nbreak", 8), ("Zürich ünïcode", 9)]
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "t"))
    got = {r.b: r.a for r in read_csv(spark, str(tmp_path / "t"), schema).collect()}
    assert got == {1: " lead", 2: "trail ", 3: 'say "hi", ok', 4: None, None: None, 6: None, 7: "?",
                   8: "line\nbreak", 9: "Zürich ünïcode"}


def test_csv_file_is_split_unless_a_field_holds_a_line_break(spark, tmp_path):
    from carelane.sources.csv_files import read_csv, write_csv
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for name, text, is_split in (("plain", 'say ""hi"", ok', True), ("broken", "line\nbreak", False), ("returned", "line\rbreak", False)):
            rows = spark.range(0, 5000, 1, 1).select("id", F.when(F.col("id") % 5 > 0, F.lit(text)).alias("text"))
            write_csv(rows, str(tmp_path / name))
            back = read_csv(spark, str(tmp_path / name), rows.schema)
            assert (back.rdd.getNumPartitions() > 1) == is_split
            assert {(r.id, r.text) for r in back.collect()} == {(i, text if i % 5 else None) for i in range(5000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_store_versions_are_immutable(spark, tmp_path):
    from carelane.sources.store import VersionedTable
    store = VersionedTable(spark, str(tmp_path / "store"))
    assert store.read() is None and store.versions() == []
    v1 = store.write_new(spark.range(0, 5))
    v2 = store.write_new(store.read(v1).union(spark.range(5, 8)))
    assert (v1, v2) == (1, 2) and store.latest_version() == 2
    assert store.read(1).count() == 5 and store.read().count() == 8
    assert sorted(r.id for r in store.read().collect()) == list(range(8))
