import collections
import datetime as dt
import json
from encore.session import work_dir
from encore.sources import files
from tests import brute


def _day(path):
    return path.rsplit("/", 1)[1][:10]


def _lines(spark, folder):
    return spark.read.parquet(f"{folder}/log_lines.parquet")


def _brute_stage(rows):
    by_file = collections.defaultdict(list)
    for r in rows:
        by_file[r["source_file"]].append(r)
    accepted, rejected = [], set()
    for f, lines in by_file.items():
        parsed = [(r["line_no"], brute.parse_line(r["line"])) for r in lines]
        if any(not blank and not good for _, (blank, good, _) in parsed):
            rejected.add(f)
            continue
        accepted += [(f, n, *vals) for n, (blank, good, vals) in parsed if not blank]
    return accepted, rejected


def _brute_catalog_status(body):
    obj = brute.one_object(body)
    if obj is None:
        return "bad_json"
    for k in ("duration", "artist_latitude", "artist_longitude"):
        if obj.get(k) is not None and (isinstance(obj[k], bool) or not isinstance(obj[k], (int, float))):
            return "bad_type"
    y = obj.get("year")
    if y is not None and (isinstance(y, bool) or not isinstance(y, int)):
        return "bad_type"
    if any(obj.get(k) is None for k in ("song_id", "title", "artist_id", "artist_name", "duration")):
        return "missing_key"
    return "ok"


def test_raw_files_round_trip(spark, sf0001):
    """Lines written as daily files read back unchanged, by day and by prefix."""
    root = work_dir(spark, "raw-files")
    lines = _lines(spark, sf0001).collect()
    by_file = collections.defaultdict(list)
    for r in lines:
        by_file[r["source_file"]].append((r["line_no"], r["line"]))
    local = root.removeprefix("file:")
    import os

    for name, rows in by_file.items():
        path = os.path.join(local, "log_data", name.split("log_data/")[1])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            for _, text in sorted(rows):
                fh.write(text + "\n")
    got = files.read_days(spark, f"{root}/log_data", dt.date(2018, 12, 1), dt.date(2018, 12, 7)).collect()
    # Line numbers are positions in the file; the table's may skip values, so compare the order.
    want = sorted((f.split("log_data/")[1], i, t) for f, rows in by_file.items() for i, (_, t) in enumerate(sorted(rows), 1))
    assert sorted((r["source_file"].split("log_data/")[1], r["line_no"], r["line"]) for r in got) == want
    catalog_rows = spark.read.parquet(f"{sf0001}/catalog_files.parquet").collect()
    for r in catalog_rows:
        path = os.path.join(local, r["file_path"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(r["body"])
    read = files.read_catalog_files(spark, f"{root}/song_data").collect()
    assert sorted((r["file_path"].split(local + "/")[1], r["body"]) for r in read) == sorted(
        (r["file_path"], r["body"]) for r in catalog_rows
    )
    assert files.read_catalog_files(spark, f"{root}/nothing-here").count() == 0
