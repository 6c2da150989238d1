"""Tests for JDBC reads using Spark's bundled embedded Derby, which runs in the JVM and opens no port."""

from __future__ import annotations

import duckdb
import pytest

from lotwatch.__main__ import _build_database, _build_parser


def test_cli_forwards_table_names_and_timeouts():
    database = _build_database(
        _build_parser().parse_args(
            "jdbc:made-up out --table permits issued --statement-timeout 5".split()
        )
    )
    assert database.relations == {"permits": "issued"}
    assert (
        database.reader_options["loginTimeout"],
        database.reader_options["queryTimeout"],
    ) == ("30", "5")
