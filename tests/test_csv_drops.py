"""Landing CSV files whose quoted values cross the splits in which Spark reads a file."""

from __future__ import annotations

import csv
import io
import os
import random
import tempfile

from tallyhouse.__main__ import main
from tallyhouse.feeds import STORE
from tallyhouse.sources.csv_drops import land_csv, landed_lines


def _write(folder: str, path: str, content: str) -> None:
    os.makedirs(os.path.dirname(os.path.join(folder, path)), exist_ok=True)
    with open(os.path.join(folder, path), "w", newline="") as out:
        out.write(content)


def _made_up_file(rows: int) -> str:
    """Rows with made-up values: line breaks, commas, doubled and stray quotes, short and long records."""
    rng = random.Random(5)
    values = ["plain", "", '"a, b"', '"two\nlines"', '"\n\n"', '"said ""yes"""', 'a 5" pipe', "back\\slash",
              '"x"",""\ny"', '""', '"quote at end """']
    lines = [",".join(STORE.columns)]
    for _ in range(rows):
        lines.append(",".join(["S", *(rng.choice(values) for _ in range(rng.choice([10, 10, 10, 8, 12])))]))
        lines += [""] * (rng.random() < 0.1)
    return "\n".join(lines)


def test_records_across_splits(spark):
    drops, landing = tempfile.mkdtemp(prefix="drops-"), tempfile.mkdtemp(prefix="landing-")
    content = _made_up_file(400)
    path = "incoming/s 1+2/2024-01-01/store_information.csv"
    _write(drops, path, content)
    _write(drops, "incoming/s2/2024-01-02/store_information.csv", "")
    _write(drops, "incoming/s2/not-a-date/store_information.csv", content)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        land_csv(spark, drops, landing)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert main(["land", "--drops", drops, "--landing", landing]) == 0  # adds nothing
    rows = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    got = landed_lines(spark, landing).orderBy("line_no").collect()
    assert [r["line_no"] for r in got] == list(range(2, len(rows) + 1))
    assert {r["source_file"] for r in got} == {path}
    for record, row in zip(rows[1:], got):
        assert row["fields"] == [v or None for v in (record + [""] * 11)[:11]]
        assert (row["bad_line"] is None) == (len(record) == 11)
    listing = {r["file_path"]: r for r in spark.read.parquet(f"{landing}/feed_files.parquet").collect()}
    assert len(listing) == 3 and listing[path]["line_count"] == len(rows)
    assert listing["incoming/s2/2024-01-02/store_information.csv"]["header_line"] is None
