"""Reading delivered text files back into the line-table layout."""

import os
import tempfile

from carelake.sources import scan_text_lines


def test_text_scan_numbers_lines_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="text-scan-")
    files = {
        "a.csv": [f"{i},{i % 7},2024-01-{i % 28 + 1:02d},flu,{i}" for i in range(3000)],
        # Empty lines, a comma-only line and non-ASCII text, made up for the test.
        "b.csv": ["patientId,patientName,address,dateOfBirth", "", ",,,", "1,Zoë,Straße 1,1999-01-01", ""],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = scan_text_lines(spark, folder)
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {}
    for r in rows:
        got.setdefault(os.path.basename(r.file_name), {})[r.line_no] = r.line
    for name, lines in files.items():
        assert got[name] == {i + 1: text for i, text in enumerate(lines)}
    assert all(r.arrived_at is not None for r in rows)
