"""Text files in, other storage formats out."""

from __future__ import annotations

from reelspark.plans import batch_sql, jobs
from reelspark.sources import lines
from reelspark.sources.textfiles import read_text_lines
from tests.conftest import assert_same_rows, duck


def test_lines_count_in_file_order_over_many_splits(spark, tmp_path):
    parts = [[f"{part}-{n} é" * (n % 7) for n in range(5000)] for part in range(3)]
    for part, texts in enumerate(parts):
        (tmp_path / f"part-{part}.txt").write_text("\n".join(texts) + "\n", encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = sorted(map(tuple, read_text_lines(spark, str(tmp_path)).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == list(enumerate([text for texts in parts for text in texts], 1))


def test_loaders_read_text_files(spark, tmp_path):
    (tmp_path / "ratings.csv").write_bytes(b"1,2,3.5,100\r\nbad\n4,5,1.0,200")
    loaded = lines.load_ratings(read_text_lines(spark, str(tmp_path / "ratings.csv")))
    assert sorted(map(tuple, loaded.rows.collect())) == [(1, 2, 3.5, 100), (4, 5, 1.0, 200)]


def test_export_replaces_the_earlier_copy(spark):
    store = jobs.new_store(spark, "export")
    for fmt in ("json", "orc"):
        for names in (["old"], ['a "b", c\\', "", "x\ny"]):
            rows = [(n, name) for n, name in enumerate(names)]
            store.export(fmt, spark.createDataFrame(rows, "mid INT, name STRING"), fmt)
        copy = spark.read.format(fmt).schema("mid INT, name STRING").load(store.paths(fmt))
        assert sorted(map(tuple, copy.collect())) == rows


def test_exported_catalog_reads_back_unchanged(spark, small):
    assert_same_rows(jobs.export_catalog_query(spark, small), duck(small), batch_sql.EXPORT_CATALOG_SQL)


def test_csv_copy_keeps_every_text(spark):
    texts = [None, "", " a ", 'a"b', "a,b", "\\", "x\ny", "x\r\ny", "#é中", "null", '""', "x" * 50_000]
    rows = list(enumerate(texts))
    copies = jobs.export_copies(spark.createDataFrame(rows, "n INT, t STRING"), jobs.EXPORT_FORMATS, jobs.new_store(spark))
    assert {(r.format, r.n): r.t for r in copies.collect()} == {(f, n): t for f in jobs.EXPORT_FORMATS for n, t in rows}


def test_text_files_become_tables(spark, tmp_path):
    texts = {"movies": "7^A^b^c^d^e^f^g^h^i^\nbad\n", "ratings": "1,7,4.5,9\n\n1,7,x,9\n", "tags": "1,7,fun,9\r\n"}
    for source, text in texts.items():
        (tmp_path / source).write_bytes(text.encode())
    store = jobs.new_store(spark)
    found = jobs.load_text_files(spark, {source: str(tmp_path / source) for source in texts}, store)
    assert sorted((r.source, r.line_no, r.accepted) for r in found.collect()) == [
        ("movies", 1, True), ("movies", 2, False),
        ("ratings", 1, True), ("ratings", 2, False), ("ratings", 3, False), ("tags", 1, True)]
    assert [tuple(r) for r in store.read("tags").collect()] == [(1, 7, "fun", 9)]
    assert sorted(r.reason for r in store.read("quarantine").collect()) == ["bad score", "blank line", "too few fields"]
