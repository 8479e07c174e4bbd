"""Stored tables that change together, erasure, files read by path, and the traffic report command."""

import glob
import gzip
import json
import os

import pytest

from logweave import __main__ as command
from logweave.sources import tables
from records import dumps, golden_records, lines_df, record


def contents(store):
    return {t: sorted(map(str, (store.read(t).drop("part").collect()))) for t in ("events", "quarantine", "visitor_report")}


def made_up_log(spark):
    """Visitors with odd ids, on two days, and rejected lines that name some of them."""
    ids = ["7", "77", 'say "7"', "7 ", None, "8"]
    texts = [dumps(record(id=i, event_datetime=f"2024-12-{d}T08:00:00.0Z")) for i in ids for d in (10, 11)]
    texts += ['{"id": "7", cut', '{"id": "77", cut', "7", '{"other": "say "7""}', 'x "8" y']
    return lines_df(spark, texts)


def test_noticed_files_are_read_by_path_and_encoding(spark, scratch_dir):
    """Names with signs, plain files with a packed file's ending, packed ones without, and a file of two packed parts."""
    files = {
        "h/plain one+two%20.out": (b'a\rb\n\n"last"', "json-lines"),
        "h/plain.gz": (b"not packed\n", "json-lines"),
        "h/packed.out": (gzip.compress("é\n".encode() * 3) + gzip.compress(b"end\n"), "json-lines+gzip"),
        "k/[odd]{name}*.out": (b"x\n", "json-lines"),
        "k/empty.out": (b"", "json-lines"),
        "k/empty.gz": (gzip.compress(b""), "json-lines+gzip"),
    }
    for name, (data, _) in files.items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/{name}"), exist_ok=True)
        with open(f"{scratch_dir}/{name}", "wb") as f:
            f.write(data)
    notices = spark.createDataFrame([(n, e) for n, (_, e) in files.items()], "file_name string, encoding string")
    got = sorted(map(tuple, tables.noticed_lines(spark, scratch_dir, notices).collect()))
    assert got == sorted([
        ("h/plain one+two%20.out", "a\rb"), ("h/plain one+two%20.out", ""), ("h/plain one+two%20.out", '"last"'),
        ("h/plain.gz", "not packed"), *[("h/packed.out", "é")] * 3, ("h/packed.out", "end"), ("k/[odd]{name}*.out", "x")])
    with pytest.raises(Exception):
        tables.noticed_lines(spark, scratch_dir, spark.createDataFrame([("missing.out", "json-lines")], notices.schema)).count()


def landed(folder, *extra):
    os.makedirs(folder)
    for n, part in enumerate((golden_records()[:4], golden_records()[4:], extra)):
        with open(f"{folder}/access-{n}.out", "w") as f:
            f.writelines(dumps(r) + "\n" for r in part)
    with open(f"{folder}/notes.txt", "w") as f:
        f.write("no log\n")


def test_command_writes_both_reports(spark, scratch_dir):
    landed(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/schema.json", "w") as f:
        json.dump({"fields": [{"name": "page_views", "type": "INTEGER"}, {"name": "window_end", "type": "STRING"}]}, f)
    for _ in range(2):
        command.main(["--inputs", f"{scratch_dir}/in", "--outputs", f"{scratch_dir}/out", "--table", f"{scratch_dir}/table",
                      "--schema", f"file:{scratch_dir}/schema.json"])
    report = "".join(open(f).read() for f in glob.glob(f"{scratch_dir}/out/*/part-*"))
    assert len(os.listdir(f"{scratch_dir}/out")) == 2 and report.count("'page_views': 5") == 4
    assert sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/table").collect())) == sorted(
        2 * [(3, "2024-12-10T08:09:00"), (6, "2024-12-10T08:10:00"), (1, "2024-12-10T08:11:00")])


@pytest.mark.parametrize("fault, reports", [({"event_datetime": "yesterday"}, 1), ({"file_size_bytes": None}, 0)])
def test_each_report_fails_by_its_own_rules(spark, scratch_dir, fault, reports):
    landed(f"{scratch_dir}/in", record(**fault))
    with pytest.raises(Exception):
        command.main(["--inputs", f"{scratch_dir}/in", "--outputs", f"{scratch_dir}/out", "--table", f"{scratch_dir}/table"])
    assert len(glob.glob(f"{scratch_dir}/out/*")) == reports
    assert not os.path.exists(f"{scratch_dir}/table")
