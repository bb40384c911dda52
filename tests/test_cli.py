"""The command line shows a named query over a landing area."""

from __future__ import annotations

from tallyhouse.__main__ import main

from landing_areas import landing_root


def test_query_command_prints_the_result(spark, capsys):
    assert main(["query", "feed_row_counts", "--landing", landing_root("sf0.001")]) == 0
    out = capsys.readouterr().out
    assert "sales_transaction" in out and "store_information" in out
