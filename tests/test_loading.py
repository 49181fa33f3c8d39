"""Loading keeps what fits its declared types and sets everything else apart, so that both add up to the input."""

import gzip
import json
import os

from fieldstone.operators.constraints import ColumnSpec, TableSpec, create_table
from fieldstone.plans import catalog
from fieldstone.sources.cells import cells_of
from fieldstone.sources.loaders import load_json


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_json_lines_of_wrong_shape_or_type_are_rejected(spark, scratch_dir):
    # Lines made up for the test, many of them deliberately faulty.
    good = ['{"ID": 1, "name": "a \\"ID\\": b", "Tags": [{"Key": "x", "n": 2}]}', '{"id": 2, "Name": null, "tags": []}',
            '{"id": 2, "Name": null, "tags": []}', "{}"]
    bad = ['[{"id": 1}, {"id": 2}]', '{"id": "1"}', '{"id": 1, "Name": 5}', '{"id": 1, "tags": [{"key": 7}]}', '{"id": 1.5}',
           '{"id": 1', '"id"', '{"at": "soon"}', '{"at": 5}', '{"id": 7} more', '{"id": 1}{"id": 2}', '{"id": 1} {"id": 2}',
           '{"id": 1}, {"id": 2}', '{"id": 4} x }', '{"id": 1}}', '{"id": 1}], [{"id": 2}', '{"id": 1}}, {"id": {"id": 2}', '{"id": 1}, "id": {"id": 2}']
    write(scratch_dir, "feed.json", "\n".join([*good, "", *bad]))
    result = load_json(spark, scratch_dir, "strict_feed", "id long, Name string, tags array<struct<key:string,n:long>>, at timestamp")
    rows = sorted((r.asDict(recursive=True) for r in result.rows.collect()), key=lambda r: r["id"] or 0)
    empty = {"id": 2, "Name": None, "tags": [], "at": None}
    assert rows == [{"id": None, "Name": None, "tags": None, "at": None},
                    {"id": 1, "Name": 'a "ID": b', "tags": [{"key": "x", "n": 2}], "at": None}, empty, empty]
    assert sorted(r.line for r in result.rejects.collect()) == sorted(bad)
    assert all(r.file.endswith("feed.json") for r in result.rejects.collect())
    assert (result.rows_read, result.rows_written, result.rows_rejected) == (22, 4, 18)


def test_a_feed_without_faults_has_no_rejects(spark, scratch_dir):
    write(scratch_dir, "feed.json", '{"id": 1}')
    assert load_json(spark, scratch_dir, "clean_feed", "id long").rejects.count() == 0
    write(scratch_dir + "/empty", "feed.json", "")
    assert load_json(spark, scratch_dir + "/empty", "empty_feed", "id long").rows_read == 0


def test_imports_reject_rows_with_other_fields_than_declared(spark, scratch_dir):
    # Rows made up for the test.
    write(scratch_dir, "a.csv", '1,"x, y"\n2,b,c\nthree,c\n4\n5,\n')
    spec = TableSpec("Parts", [ColumnSpec("Id", "bigint", False), ColumnSpec("Note", "string", False)], ("Id",), "test")
    create_table(spark, spec)
    manifest = {"tables": [{"table_name": "Parts", "file_patterns": [scratch_dir + "/*.csv"], "columns": [
        {"column_name": "Id", "type_name": "INT64 NOT NULL"}, {"column_name": "Note", "type_name": "STRING(MAX) NOT NULL"}]}]}
    for _ in range(2):
        loaded, rejected = catalog.import_manifest(spark, manifest, {"Parts": spec})["Parts"]
        assert [tuple(r) for r in loaded.collect()] == [(1, "x, y")]
        assert sorted(r.reason for r in rejected.collect()) == [
            "Id is not a bigint: three", "not_null:Note", "wrong number of fields: 2,b,c", "wrong number of fields: 4"]


def test_only_arrays_of_cells_are_cells(spark):
    cell = {"family": "Sales", "qualifier": "q", "ts": 5, "value": "eA=="}
    values = [[cell, cell], cell, [{**cell, "family": 3}], [{**cell, "ts": None}], [{**cell, "value": "*"}]]
    texts = [json.dumps(v) for v in values] + [json.dumps([cell]) * 2]
    records = spark.createDataFrame([(b"k", text.encode()) for text in texts], "key binary, value binary")
    cells, rejects = cells_of(records)
    assert [(r.row_key, r.family, r.qualifier, bytes(r.value)) for r in cells.collect()] == [("k", "Sales", "q", b"x")] * 2
    assert rejects.count() == 5
