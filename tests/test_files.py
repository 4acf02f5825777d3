"""Written prediction files, read back."""

from __future__ import annotations

from matchframe.operators.metrics import output_manifest
from matchframe.plans.pipeline import write_prediction_csv


def test_one_file_per_model_whatever_its_name(spark):
    # made-up model names with characters that folder names can't hold, or that look escaped
    models = ["a/b:1", "x+y z", "50%", "%2F", "01", "é"]
    rows = [(m, 1.23456 + i, "TypeA" if i else None, "Yes", 1) for m in models for i in range(3)]
    graded = spark.createDataFrame(rows, "model string, total double, note string, TypeA string, ou_correct int")
    files = write_prediction_csv(graded.select("model", "total", "note"), spark, "test_files")
    manifest = {r.model: r for r in output_manifest(graded, files).collect()}
    assert sorted(manifest) == sorted(models)
    for m in models:
        assert (manifest[m].rows, manifest[m].type_a_count, manifest[m].type_a_ou_accuracy) == (3, 3, 1.0)
        lines = open(manifest[m].file.removeprefix("file:"), encoding="utf-8").read().splitlines()
        assert lines[0] == "total,note"
        assert sorted(lines[1:]) == ["1.235,", "2.235,TypeA", "3.235,TypeA"]


def test_rows_become_lines_before_they_move_to_their_file(spark, monkeypatch):
    rows = [(f"m{i % 3}", i / 8, None if i % 5 else 'a "b",\nc') for i in range(3000)]
    given = spark.createDataFrame(rows, "model string, half double, note string").repartition(4)
    moved, repartition = [], type(given).repartition
    monkeypatch.setattr(type(given), "repartition", lambda df, *by: moved.append(df.columns) or repartition(df, *by))
    files = {r.model: r.file for r in write_prediction_csv(given, spark, "test_lines").collect()}
    assert moved == [["model", "place", "line"]] and len(files) == 3
    for m, file in files.items():
        read = spark.read.options(header=True, multiLine=True).csv(file).collect()
        assert len(read) == 1000 and {r.note for r in read} == {None, 'a "b",\nc'}
        assert open(file.removeprefix("file:"), encoding="utf-8").readline() == "half,note\n"
