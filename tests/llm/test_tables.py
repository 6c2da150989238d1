from __future__ import annotations

from py4j.protocol import Py4JError

from lotwatch.llm import tables
from lotwatch.session import get_shared_folder


def test_materialize_writes_to_shared_folder(spark):
    df = tables.materialize(spark.range(5))
    assert sorted(row.id for row in df.collect()) == [0, 1, 2, 3, 4]
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )


def test_jvm_trims_native_heap_on_request(spark):
    assert tables.trim_native_heap(spark).startswith("Trim native heap")


def test_materialize_succeeds_when_heap_trim_fails(spark, monkeypatch):
    def raise_py4j_error(_):
        raise Py4JError("made-up refusal")

    monkeypatch.setattr(tables, "trim_native_heap", raise_py4j_error)
    assert tables.materialize(spark.range(5)).count() == 5
