"""Tests for raw file readers and fault-tolerant tables and logs. All file contents are synthetic."""

from __future__ import annotations

import hashlib
import random

import pandas as pd
import pytest
from pyspark.sql.functions import col

from sparkscore.plans import (
    end_to_end,
    ingestion,
    landing,
    preparation,
    registry,
    tracking,
    uploads,
)
from sparkscore.runtime import create_local_dataframe
from sparkscore.sources import files, folders, snapshots
from sparkscore.sources.logs import AppendLog
from sparkscore.sources.tables import EXPORT_HEADERS, read_applicant_csv
from tests import awkward_tables, brute_force
from tests.helpers import (
    assert_same_rows,
    defined,
    read_json,
    read_report,
    settings,
    check_columns_and_collect,
)


def test_cleaning_csv_exports_matches_typed_tables(spark, awkward, tmp_path):
    headers = {column: header for header, column in EXPORT_HEADERS.items()} | {
        "row_id": ""
    }
    for dataset, null_marker in (("train", "NA"), ("test", "")):
        applicants = pd.read_parquet(f"{awkward}/applicants_{dataset}.parquet").rename(
            columns=headers
        )
        applicants.to_csv(
            tmp_path / f"applicants_{dataset}.csv", index=False, na_rep=null_marker
        )
    assert_same_rows(
        preparation.clean_applicants(spark, str(tmp_path)),
        defined("clean_applicants", awkward),
    )


@pytest.mark.parametrize(
    ("text", "message"),
    [
        (",age\n1,forty", "age is not a number: forty"),
        (",target\n1,0.9", "target is not 0 or 1: 0.9"),
        (",target\n1,7", "target is not 0 or 1: 7"),
    ],
)
def test_csv_read_fails_on_invalid_field(spark, tmp_path, text, message):
    (tmp_path / "rows.csv").write_text(text)
    with pytest.raises(Exception, match=message):
        read_applicant_csv(spark, str(tmp_path / "rows.csv")).collect()


def test_generated_row_ids_are_sequential_across_files_and_partitions(
    spark, tmp_path, like_a_cluster
):
    file_ages = {
        "a b.csv": range(900),
        "a!.csv": [5, 5],
        "b.csv": [],
        "c.csv": range(50),
    }
    texts = {
        name: "".join(["age,a.`note`\n", *[f"{age},x\n" for age in ages]])
        for name, ages in file_ages.items()
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        df = read_applicant_csv(spark, write_texts(tmp_path, texts))
    assert df.columns == ["row_id", "age", "a.`note`"]
    assert sorted(df.collect()) == [
        (i, age, "x") for i, age in enumerate(sum(map(list, file_ages.values()), []), 1)
    ]


def test_csv_pipeline_writes_clean_tables_and_predictions(spark, awkward, tmp_path):
    headers = {column: header for header, column in EXPORT_HEADERS.items()} | {
        "row_id": ""
    }
    for dataset in ("train", "test"):
        applicants = pd.read_parquet(f"{awkward}/applicants_{dataset}.parquet").rename(
            columns=headers
        )
        applicants.assign(branch=" north, 2").to_csv(
            tmp_path / f"{dataset}.csv", index=False, na_rep="NA"
        )
    csv_paths = (str(tmp_path / "train.csv"), str(tmp_path / "test.csv"))
    out_dir = tmp_path / "out"
    predictions_df = end_to_end.csv_to_predictions(spark, *csv_paths, awkward, out_dir)
    assert_same_rows(
        check_columns_and_collect("csv_to_predictions", predictions_df),
        brute_force.export_predictions(awkward),
    )
    assert len(read_report(out_dir / "export_test_predictions.csv")) == 150
    assert set(read_report(out_dir / "train_clean.csv").branch) == {" north, 2"}

    applicants.drop(columns="SeriousDlqin2yrs").to_csv(csv_paths[0], index=False)
    with pytest.raises(ValueError, match="lacks the column.s. target"):
        end_to_end.csv_to_predictions(spark, *csv_paths, awkward, out_dir)


def test_export_headers_map_to_canonical_column_names(spark, tmp_path):
    texts = [
        "MonthlyIncome,NumberOfTimes90DaysLate,Sex\n5000,2,male",
        "income,late_90,sex\n5000,2,male",
    ]
    lines = ["\ufeff,SeriousDlqin2yrs,MonthlyIncome\r", "7,1,5000\r"]
    tables = {
        "upload_files": [
            (i, "a.csv", awkward_tables.MONTH_END, text) for i, text in enumerate(texts)
        ],
        "applicant_lines": [
            ("a.csv", line_no, "train", line) for line_no, line in enumerate(lines, 1)
        ],
    }
    data_dir = awkward_tables.write(tmp_path, tables)
    aliased, canonical = (
        uploads.parse_upload_files(spark, data_dir, export_headers=True)
        .drop("upload_id")
        .collect()
    )
    assert aliased == canonical and (
        canonical.income,
        canonical.late_90,
        canonical.sex_num,
    ) == (5000, 2, 1)
    (row,) = ingestion.ingest_applicant_csv(
        spark, data_dir, export_headers=True
    ).collect()
    assert (row.row_id, row.target, row.income) == (7, 1, 5000)


def test_csv_parsing_matches_reference_parser_on_random_input(spark, tmp_path):
    rng = random.Random(7)
    tokens = [
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        '"',
        '"',
        '""',
        " ",
        "1",
        "2.5",
        '"3"',
        "NA",
        "male",
        "age",
        "x",
    ]
    headers = [
        "",
        "age,sex\n",
        "notes,age,other,util,more\n",
        '"age",notes,notes,notes,notes\r\n',
    ]
    texts = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(14)))
        for _ in range(4000)
    ]
    rows = [
        (i, "random.csv", awkward_tables.MONTH_END, text)
        for i, text in enumerate(texts)
    ]
    data_dir = awkward_tables.write(tmp_path, {"upload_files": rows})
    assert_same_rows(
        uploads.check_upload_files(spark, data_dir),
        brute_force.check_upload_files(data_dir),
    )
    assert_same_rows(
        uploads.parse_upload_files(spark, data_dir),
        brute_force.parse_upload_files(data_dir),
    )


def test_large_fields_and_records_do_not_cause_stack_overflow(spark, tmp_path):
    texts = [
        'age,notes\n1,"' + 'a"",\n' * 100_000 + '"',
        "age\n" + '"1",' * 100_000,
        'age\n"' + "1\n" * 100_000,
    ]
    rows = [
        (i, "huge.csv", awkward_tables.MONTH_END, text) for i, text in enumerate(texts)
    ]
    validation_df = uploads.check_upload_files(
        spark, awkward_tables.write(tmp_path, {"upload_files": rows})
    )
    assert [row.verdict for row in sorted(validation_df.collect())] == [
        "accepted",
        "too_many_fields",
        "malformed",
    ]


def write_texts(base_dir, texts: dict[str, str]) -> str:
    for name, text in texts.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def test_read_lines_preserves_line_numbers_across_blocks(
    spark, tmp_path, like_a_cluster
):
    lines = [",target", "", "é" * 700, *[f"{i},{i % 2}\r" for i in range(3000)]]
    src_dir = write_texts(
        tmp_path, {"open.csv": "\n".join(lines), "closed.csv": "abc\n" * 128}
    )
    (tmp_path / "broken.csv").write_bytes(b"good\n" * 500 + b"\xff\n")
    result = folders.read_lines(spark, src_dir, block_bytes=256)
    expected = [("closed.csv", line_no, "abc", "\n") for line_no in range(1, 129)]
    expected += [
        ("open.csv", line_no, line, "\n" * (line_no < len(lines)))
        for line_no, line in enumerate(lines, 1)
    ]
    assert sorted(result.rows.collect()) == expected
    assert [row.path for row in result.unreadable.collect()] == ["broken.csv"]


def test_every_file_is_landed_losslessly_or_reported_unreadable(spark, tmp_path):
    datasets = {
        "test/train_latest.csv": "train",
        "x-test2_train": "test",
        "latest.csv": None,
        "étest.csv": None,
    }
    texts = dict.fromkeys(datasets, "\ufeff,age\r\n1,2\r\n")
    texts |= {"empty": "", "_hidden/.too": "\n\n", "a b+c/100% é [1]*.gz": "no end"}
    src_dir = write_texts(tmp_path / "raw files ü", texts)
    out_dir = tmp_path / "out"
    (tmp_path / "raw files ü/weights.bin").write_bytes(b"\x80\x00")
    manifest = check_columns_and_collect(
        "land_raw_folders",
        landing.land_raw_folders(spark, src_dir, src_dir, src_dir, out_dir),
    )
    assert manifest.num_rows == 3 * len(texts)
    assert {tuple(row.values()) for row in manifest.to_pylist()} == {
        (
            kind,
            path,
            datasets.get(path) if kind == "extracts" else None,
            len(raw),
            hashlib.md5(raw).hexdigest(),
        )
        for kind in ("extracts", "uploads", "tracking")
        for path, raw in zip(texts, map(str.encode, texts.values()))
    }
    for table in ("applicant_lines", "upload_files", "run_files"):
        ((path, error),) = pd.read_parquet(
            out_dir / f"unreadable_{table}.parquet"
        ).to_numpy()
        assert path == "weights.bin" and "decode" in error
    original_ids = sorted(pd.read_parquet(out_dir / "upload_files.parquet").upload_id)
    assert (
        sorted(
            row.upload_id
            for row in landing.land_uploads(spark, src_dir, out_dir).collect()
        )
        == original_ids
    )


def test_raw_tracking_folder_is_imported_into_registry(spark, tmp_path):
    texts = {
        "7/meta.yaml": "name: trials\nlifecycle_stage: active\n",
        "8/meta.yaml": "name: cut short",
        "7/abc/meta.yaml": "run_name: first\nstart_time: 5\nstatus: 3\nlifecycle_stage: active\n",
        "7/abc/metrics/val_loss": "6 0.5 1\n",
    }
    data_dir = str(tmp_path / "data")
    landing.land_tracking_folder(
        spark, write_texts(tmp_path / "tracking", texts), data_dir
    )
    assert tracking.import_experiments(spark, data_dir, data_dir).collect() == [
        (7, "trials", None, "active", "inserted")
    ]
    tracking.import_run_store(spark, data_dir, data_dir)
    assert registry.learning_curves(spark, data_dir).collect() == [
        ("abc", "loss", 1, "trials", "first", None, 0.5)
    ]


def test_json_round_trip_on_non_local_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shared.link./data", tmp_path.as_uri()
    )
    for version in (1, 2):
        files.write_json(
            spark, "viewfs://shared/data/new folder/settings.json", {"version": version}
        )
    assert files.read_json(spark, "viewfs://shared/data/new folder/settings.json") == {
        "version": 2
    }
    assert files.list_names(spark, "viewfs://shared/data/new folder") == [
        "settings.json"
    ]


def test_rename_overwrites_existing_file(spark, tmp_path):
    write_texts(tmp_path, {"new": "2", "current": "1"})
    files._rename_with_overwrite(
        spark, str(tmp_path / "new"), str(tmp_path / "current")
    )
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "current": "2"
    }


def test_failed_replace_leaves_snapshot_table_unchanged(spark, tmp_path):
    table = snapshots.SnapshotTable(spark, str(tmp_path))
    initial_df = spark.range(3)
    table.replace(table.read(initial_df).selectExpr("id + 1 AS id"))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read(initial_df).selectExpr(
                "IF(id = 3, raise_error('stopped'), id) AS id"
            )
        )
    assert sorted(row.id for row in table.read(initial_df).collect()) == [1, 2, 3]


def test_keyed_table_keeps_latest_rows_after_compaction_and_replay(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS", 3)
    schema = "key string, value int"
    table = snapshots.KeyedTable(spark, str(tmp_path), schema, ["key"])
    assert table.read().isEmpty()
    for batch_id in range(5):
        table.upsert(
            create_local_dataframe(
                spark, [("always", batch_id), (f"only {batch_id}", None)], schema
            ),
            batch_id,
        )
    table.upsert(create_local_dataframe(spark, [("always", -1)], schema), 4)
    assert dict(table.read().collect()) == {"always": 4} | {
        f"only {batch_id}": None for batch_id in range(5)
    }
    assert len(read_json(tmp_path / "_current.json")["folders"]) <= 3


def test_retry_completes_partial_append(spark, tmp_path, like_a_cluster):
    log = AppendLog(spark, str(tmp_path), "id bigint, at timestamp", ["id"], "at")
    df = spark.range(200).selectExpr(
        "id % 100 AS id", "timestamp_seconds(id % 100 - 50) AS at"
    )
    log.append(df)
    next(tmp_path.glob("*/*.parquet")).unlink()
    assert 0 < log.read().count() < 100
    log.append(df)
    assert_same_rows(log.read(), df.distinct().toArrow())
    with pytest.raises(ValueError, match="lacks"):
        log.append(df, lambda new_df: new_df.drop("id"))


def test_append_reads_only_affected_day_partitions(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), "id bigint, at timestamp", ["id"], "at")
    df = spark.range(102).selectExpr("id", "timestamp_seconds(43200 * id) AS at")
    days = sorted(log.append(df.where("id < 100")))
    assert len(days) == 50
    for path in (
        path for day in days[1:] for path in tmp_path.glob(f"day={day}/*.parquet")
    ):
        path.write_text("no longer Parquet")
    affected_days = log.append(df.where("id = 0 OR id >= 100"))
    assert sorted(row.id for row in log.read(affected_days).collect()) == [
        0,
        1,
        100,
        101,
    ]


def test_keyed_table_reads_and_compacts_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS", 2)
    table = snapshots.KeyedTable(
        spark, str(tmp_path), "id bigint, value bigint", ["id"], col("id") % 2
    )
    table.upsert(spark.range(4).selectExpr("id", "id AS value"), 0)
    next(tmp_path.glob("*/bucket=1/*.parquet")).write_text("no longer Parquet")
    table.upsert(spark.range(1).selectExpr("id", "9L AS value"), 1)
    assert dict(table.read([0]).collect()) == {0: 9, 2: 2}
