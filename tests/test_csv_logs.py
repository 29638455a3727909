"""Reading quoted CSV logs that Spark deals to several tasks in byte ranges."""

import csv
import io
import os

import pytest

from stmtvault.sources.csv_logs import log_file_path, read_csv_logs

# Made-up fields with everything that quoting has to protect.
ODD = [None, "", "plain", 'say ""', '"', '""', "a#b", "line one\nline two", "\n", '\n"\n#"', "é\r\nß", " x ", "\\", "'", ","]


def line(fields):
    return "#".join("" if f is None else '"' + f.replace('"', '""') + '"' if f == "" or set(f) & set('#"\r\n') else f for f in fields)


@pytest.fixture(scope="module")
def written():
    import tempfile

    records = [[ODD[(i * k + k) % len(ODD)] for k in range(1, 15)] for i in range(60)]
    records[7], records[20] = records[7][:13] + ["last", "one more"], ["five", "a#b", None, "", "fields"]
    path = log_file_path(tempfile.mkdtemp(prefix="run-"), "acme", "main", "server-main-1712570400")
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(["#".join("h" * 14), *map(line, records)]) + "\n")
    return path, records


@pytest.mark.parametrize("range_bytes", [10**8, 997, 100, 20])
def test_records_are_whole_in_ranges_of_any_size(spark, written, range_bytes):
    path, records = written
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(range_bytes))
    try:
        found = sorted(read_csv_logs(spark, [path]).collect(), key=lambda r: r.byte_offset)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.field_count for r in found] == [len(r) for r in records]
    for i, (r, fields) in enumerate(zip(found, records, strict=True)):
        assert i in (7, 20) or list(r)[5:] == fields
    data = open(path, "rb").read()
    assert all(data[r.byte_offset - 1 : r.byte_offset] == b"\n" for r in found)
    assert (found[0].tenant, found[0].instance_name, found[0].logfile_name) == ("acme", "main", "server-main-1712570400")


def test_other_tools_read_the_same_fields(written):
    path, records = written
    rows = list(csv.reader(io.StringIO(open(path, encoding="utf-8", newline="").read(), newline=""), delimiter="#"))
    assert rows[1:] == [[f or "" for f in r] for r in records]
