"""Small test tables covering edge cases. All data is synthetic, including the deliberately malformed text."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from sparkscore.runtime import to_arrow_table
from sparkscore.schema import FEATURES, MEASURES, RAW_APPLICANT_SCHEMA, TABLE_SCHEMAS

MONTH_END = datetime(2024, 10, 31, 22, 59, 59, 750_000, tzinfo=UTC)


def write_file(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write ``rows`` to a single Parquet file using the schema of ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(rows, TABLE_SCHEMAS.get(table_name, RAW_APPLICANT_SCHEMA)), path
    )


def write(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for table_name, rows in tables.items():
        write_file(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def applicants(n_rows: int, seed: int, unlabelled: float = 0.0) -> list[tuple]:
    """Generate dirty applicant rows with constant ``open_lines``, null ``real_estate`` and two equal late counts."""
    rng = np.random.default_rng(seed)

    def maybe_replace(value, replacement, probability):
        return replacement if rng.random() < probability else value

    rows = []
    for row_id in range(-3, n_rows - 3):
        util = float(rng.random())
        late = int(rng.poisson(0.4))
        target = maybe_replace(
            int(rng.random() < 0.02 + 0.3 * util**2 + 0.2 * late), None, unlabelled
        )
        income = maybe_replace(
            maybe_replace(float(rng.integers(0, 90)) * 100, 1e9, 0.005), None, 0.2
        )
        debt_ratio = (
            1e12 * rng.random()
            if income is None
            else maybe_replace(float(rng.random()), -1.0, 0.05)
        )
        util = maybe_replace(
            maybe_replace(
                maybe_replace(maybe_replace(util, -0.0, 0.03), 0.0, 0.03), 5000.0, 0.004
            ),
            None,
            0.03,
        )
        age = maybe_replace(int(rng.integers(0, 91)), None, 0.02)
        dependents = maybe_replace(float(rng.integers(0, 13)), None, 0.1)
        late_or_sentinel = maybe_replace(late, 99, 0.005)
        rows.append(
            (
                row_id,
                target,
                util,
                age,
                late_or_sentinel,
                debt_ratio,
                income,
                7,
                late,
                None,
                late,
                dependents,
            )
        )
    return rows


def _applicant_lines() -> list[tuple]:
    header = ",".join(["", "target", *MEASURES])
    measures = "0.5,40,0,0.3,5000,7,0,1,0,2"
    existing_row = next(row for row in applicants(600, 1) if row[0] == 20)
    extracts = {
        ("a.csv", "train"): [
            header + "\r",
            f"1,0,{measures}\r",
            f" +2 , 1.0 , {measures} ",
            "3,0e0,NA,N/A,NaN,nan,NULL,null,None,,.5,5.",
            "",
            " \r",
            "\t",
            header,
            f"4,,{measures}",
            f"5,2,{measures}",
            f"5,0.5,{measures}",
            f"5,1e30,{measures}",
            f"6.0,0,{measures}",
            f"99999999999999999999,0,{measures}",
            f"7,0,{measures},extra",
            "8,0,0.5",
            *[
                f"9,0,{field},{measures[4:]}"
                for field in ("1e999", "inf", "1d", "0x10", "none", "1 2", "\t1", "١")
            ],
            f"1,1,{measures}",
            f"9000,1,{measures}",
            ",".join("" if value is None else repr(value) for value in existing_row),
        ],
        ("b.csv", "train"): [
            "age,,age,target,branch,Age,code",
            "30,1,old,0,north,1.5,7",
            "31,9001,x,1,,NA,-8",
            "x,2,3,0,,,z",
        ],
        ("é.csv", "train"): [",target,util", "9000,0,1e-3"],
        ("no_header.csv", "train"): [f"10,0,{measures}", f"11,0,{measures}"],
        ("no_target.csv", "train"): [",age,unused", "12,50,1"],
        ("t.csv", "test"): [",age,branch,only_test", "1,50,7,1", "9002,NA,8,2"],
        ("u.csv", "test"): [
            header,
            f"2,NA,{measures}",
            f"3,maybe,{measures}",
            f"4,1,{measures}",
        ],
        ("v.csv", "other"): [",target,elsewhere", "1,1,1"],
    }
    rows = [
        (name, line_no, kind, line)
        for (name, kind), lines in extracts.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [*rows, ("first_line_lost.csv", 2, "train", f"13,0,{measures}")]


def _score_requests() -> list[tuple]:
    rng = np.random.default_rng(3)
    edge_values = [None, nan, inf, -inf, -1.0, 2.5, 1e6, -0.0]
    delays = [
        timedelta(0),
        timedelta(hours=1),
        timedelta(hours=1, microseconds=1),
        timedelta(days=70),
    ]
    rows = []
    for request_id in range(400):
        measures = [
            rng.random(),
            rng.integers(18, 86),
            0,
            rng.random() * 2.5,
            rng.integers(0, 9000),
            7,
            0,
            0,
            1,
            2,
        ]
        measures = [float(value) for value in measures]
        if request_id % 3 == 0:
            measures[request_id // 3 % 10] = edge_values[
                request_id // 30 % len(edge_values)
            ]
        sex = [
            "male",
            "female",
            "male",
            "female",
            "male",
            "female",
            "Male",
            " male",
            "",
            None,
            "male",
        ][request_id % 11]
        batch_id, channel = (
            (0, "bulk") if request_id % 4 == 0 else (request_id // 2 + 1, "form")
        )
        requested_at = MONTH_END + timedelta(
            minutes=20 * (batch_id % 9), microseconds=250_000 * (batch_id % 2)
        )
        delay = delays[request_id % 7 % 4]
        channel = "Form" if request_id == 5 else channel
        rows.append(
            (
                request_id,
                batch_id,
                channel,
                requested_at,
                requested_at + delay,
                *measures,
                sex,
            )
        )
    return rows + rows[:30] + [rows[3]] * 200


def _upload_files() -> list[tuple]:
    header = ",".join(FEATURES)
    record = "0.5,40,0,0.3,5000,7,0,1,0,2,1"
    invalid_numbers = (
        "x",
        "1e999",
        "+inf",
        "Infinity",
        '"4,200"',
        '"1\n"',
        "1\r\r\n",
        '"1"""',
    )
    file_contents = [
        f"{header}\n{record}\n{record}",
        f"{header}\n{record}\n{record}",
        f"\ufeff{header}\r\n\r\n{record}\r\n\n",
        "",
        "\ufeff",
        "\n\r\n",
        header,
        header.replace(",", ";") + "\n" + record.replace(",", ";"),
        'age,notes,sex\n30,"a, ""b""\nc",male\n"31","",Male\n 32 ,x"y,"male"\n33,, male\n34',
        "sex,sex_num,sex,age,age,Age, util\nmale,0,male,1,x,y,z",
        '"age","util"\n"NA"," inf "\n-inf,None\n""\n \n,',
        'age,notes\n1,"never closed\n2,x',
        'age,notes\n1,"ends in a doubled quote""',
        '"age',
        "age\n1,2\nx",
        "age\n1,",
        *[f"age,util\n1,2\n3,{field}" for field in invalid_numbers],
        "notes\nünïcödé\u2028still the same line\x0bhere",
        "util,age\n" + "\n".join(f"{i / 1500},{20 + i % 60}" for i in range(1500)),
        *[
            f"util,age,open_lines,income\n{i / 20},{20 + 3 * i},7,{400 * i}"
            for i in range(20)
        ],
    ]
    return [
        (100 - i, "upload.csv", MONTH_END + timedelta(hours=i % 5), text)
        for i, text in enumerate(file_contents)
    ]


def layers(
    widths: Sequence[int], activation: str, normalised: bool, seed: int
) -> list[dict]:
    """Generate a random neural network in the model bundle's ``layers`` format."""
    rng = np.random.default_rng(seed)
    layer_specs = []
    for n_inputs, n_units in pairwise([*widths, 1]):
        is_hidden = len(layer_specs) < len(widths) - 1
        norm = {
            f"norm_{name}": rng.uniform(0.2, 1.5, n_units).tolist()
            for name in ("mean", "var", "gain", "shift")
        }
        layer_specs.append(
            {
                "weights": rng.normal(0, n_inputs**-0.5, (n_units, n_inputs)).tolist(),
                "bias": rng.normal(0.2, 0.1, n_units).tolist(),
                **(norm if normalised and is_hidden else dict.fromkeys(norm)),
                "activation": activation if is_hidden else None,
            }
        )
    return layer_specs


def _model_bundles() -> list[tuple]:
    def meta(features, **extra):
        caps = {
            "util": {"p1": 0.05, "p99": 0.9},
            "income": {"p99": 8000, "p1": 100},
            "tenure": {"p1": 0, "p99": 1},
        }
        log_cols = ["debt_ratio", "income", "tenure"]
        return json.dumps(
            {
                "features": list(features),
                "log_cols": log_cols,
                "winsor_caps": caps,
                **extra,
            }
        )

    feature_subset = ["age", "sex_num", "util"]
    features_json = json.dumps({"features": FEATURES})
    both_keys_json = '{"columns": ["a"], "features": ["b", "c,d"]}'
    return [
        (
            "prod",
            " r0\r\n",
            "\t4.5e-1\n",
            features_json,
            meta(FEATURES),
            layers([11, 12, 6], "ReLU", False, 1),
        ),
        (
            "compact",
            "",
            "none",
            features_json[:17],
            meta(FEATURES, random_state=7),
            layers([11, 16, 8], "ReLU", False, 2),
        ),
        (
            "smooth",
            None,
            None,
            None,
            meta(reversed(FEATURES), test_size=0.25),
            layers([11, 5, 4], "GELU", True, 3),
        ),
        (
            "leaky",
            " ",
            "1e999",
            both_keys_json,
            meta(feature_subset),
            layers([3, 4], "LeakyReLU", True, 4),
        ),
        (
            "linear",
            "r5",
            ".6",
            '{"columns": ["a", "b", "c"]}',
            meta(feature_subset),
            layers([3], "ReLU", False, 5),
        ),
        (
            "too/narrow",
            "x",
            "0.5 0.6",
            '["a", 1]',
            meta(FEATURES),
            layers([10, 2], "ReLU", False, 6),
        ),
        (
            "unknown",
            "r3",
            "nan",
            '["a", null]',
            meta(["age", "Util"]),
            layers([2, 2], "ReLU", False, 7),
        ),
        (
            "trailing",
            "x",
            "+1",
            '["a"] and more',
            meta(feature_subset[:2]),
            layers([3], "ReLU", False, 8),
        ),
        (
            "bare_list",
            "x",
            "1.",
            ' ["a", "b"] ',
            meta([]),
            layers([2], "ReLU", False, 9),
        ),
        (
            "no_names",
            "x",
            "",
            '{"features": []}',
            meta(feature_subset[:1]),
            layers([3], "ReLU", False, 10),
        ),
    ]


def _holdout_scores() -> list[tuple]:
    rng = np.random.default_rng(5)
    edge_scores = [
        0.0,
        -0.0,
        0.2,
        0.29,
        0.33,
        0.4,
        0.5,
        0.57,
        0.58,
        0.6,
        0.66,
        0.7827,
        0.8,
        1.0,
        1.1,
        -0.1,
        nan,
        None,
    ]
    edge_scores += [
        float(np.nextafter(score, direction))
        for score in (0.2, 0.29, 0.5, 0.57)
        for direction in (0, 1)
    ]
    outcomes = {
        "r0": [(int(rng.random() < p), round(float(p), 3)) for p in rng.random(900)],
        "r1": [(label, score) for score in edge_scores for label in (0, 1, -1, None)],
        "r2": [(i % 2, 0.5) for i in range(20)],
        "r3": [(0, i / 10) for i in range(10)],
        "r4": [(1, i / 10) for i in range(10)],
        "r5": [(None, 0.3), (-1, 0.9), (1, nan)],
        "r6": [(1, 0.7)],
        "r7": [
            (int(rng.random() < 0.3), float(1 - 1e-13 * rng.random()))
            for _ in range(100)
        ],
    }
    return [
        (run_id, "test" if i % 3 == 2 else "valid", i, label, score)
        for run_id, pairs in outcomes.items()
        for i, (label, score) in enumerate(pairs)
    ]


def _runs() -> list[tuple]:
    names = [
        "phase2_a",
        "PHASE2_b",
        None,
        "phase2_a ",
        "búsqueda",
        "retry-phase2_a",
        "phase2",
    ]
    stages = ["prod", None, "Prod", "prod", "prod "]
    return [
        (
            f"r{i}",
            1 if i % 10 < 7 else [2, 3, 99][i % 10 - 7],
            f"own_{i}" if i < 4 else names[i % 7],
            1000 - 10 * (i // 14),
            [None, 500, 1000, 61_234][i % 4],
            4 if i % 9 == 8 else 3,
            "deleted" if i % 13 == 12 else "active",
            stages[i % 5],
        )
        for i in range(160)
    ]


def _run_params() -> list[tuple]:
    invalid_int_lists = [
        "64-32",
        "[1.0]",
        "[01]",
        "[99999999999]",
        '["1"]',
        "[1,]",
        "7",
        "[null]",
    ]
    params = {
        "hidden_layers": ["[64, 32]", " [ ] ", "[-3,4]", *invalid_int_lists],
        "activation": ["ReLU", " GELU ", ""],
        "optimizer": [" Adam", "sgd", " "],
        "batch_norm": ["True", "FALSE", "yes", "1", "t"],
        "dropout": ["0.5", ".25", "half"],
        "learning_rate": ["0.1", " 5e-8 ", "1e-3", "0.5", "auto", "0", "-1", "1e999"],
        "batch_size": ["64", "6.4e1", "", "+8"],
        "early_stopping_patience": ["3", " 2 ", "1", "0", "None", "2.0", "99999999999"],
        "remarks": ["word " * 500],
    }
    return [
        (f"r{i}", name, values[i % len(values)])
        for i in [*range(24), 999]
        for name, values in params.items()
    ]


def _run_metrics() -> list[tuple]:
    rng = np.random.default_rng(6)
    losses = {
        "r0": [
            *np.round(1 / np.arange(1, 60) + rng.normal(0, 0.002, 59), 4).tolist(),
            *[0.5] * 40,
        ],
        "r1": [
            1.0,
            0.99995,
            0.99985,
            0.9998,
            nan,
            inf,
            0.5,
            0.6,
            0.6,
            0.6,
            0.6,
            0.6,
            0.6,
            0.6,
            0.6,
            0.6,
            0.6,
        ],
        "r2": [nan, inf, nan, nan],
        "r3": [-1.0, -1.0, -0.99995, -0.5, -inf, -inf, 0.0, 0.0],
        "r4": [0.7],
        "r8": [0.3, 0.3, 0.4],
        "r999": [0.9, 0.8],
    }
    rows = []
    for run_id, values in losses.items():
        for i, loss in enumerate(values):
            step = i * 50_000 - 100_000 if run_id == "r1" else i + 1
            rows.append(
                (
                    run_id,
                    "val_loss",
                    5_000 + 1_500 * i - 4_000 * (i % 7 == 3),
                    loss,
                    step,
                )
            )
            for metric in ("train_loss", "train_roc_auc", "val_roc_auc", "Val_Loss"):
                if rng.random() < 0.7:
                    rows.append(
                        (
                            run_id,
                            metric,
                            5_000 + 1_500 * i,
                            nan if i == 2 else float(rng.random()),
                            step,
                        )
                    )
    rows += [("r0", "val_loss", 900_000, loss, 2) for loss in (0.2, 0.1)] + [
        ("r8", "val_loss", 8_000, nan, 3)
    ]
    final_values = [0.4, 0.4, nan, 0.7, inf, 0.7, -0.0, 0.0]
    for i in range(0, 150):
        if i % 11 != 10:
            rows.append((f"r{i}", "final_val_f1", 9_000, final_values[i % 8], 0))
        rows += [
            (f"r{i}", "final_val_roc_auc", ts_ms, final_values[(i + ts_ms) % 8], 0)
            for ts_ms in (9_001, 9_002)
        ]
    return rows + [rows[0]] * 300


def _run_files() -> list[tuple]:
    def to_yaml(**fields):
        return "".join(f"{name}: {value}\n" for name, value in fields.items())

    invalid_lines = [
        "1  2 3",
        "1 2 3 4",
        "1",
        "x 1 1",
        "1 NaN 1",
        "1 1e999 1",
        "1 1 1.0",
        "1 1 3000000000",
        "1\t1",
    ]
    defaults = {"start_time": 1000, "status": 3, "lifecycle_stage": "active"}
    return [
        (
            "1/r0/meta.yaml",
            to_yaml(run_name="own_0", end_time="null", **defaults).replace(
                "\n", "\r\n"
            ),
        ),
        ("1/r0/tags/stage", "prod"),
        (
            "1/r1/meta.yaml",
            to_yaml(run_name="'note: it''s new '", end_time="'17'", **defaults),
        ),
        (
            "1/r3/meta.yaml",
            to_yaml(old_run_name="x", run_name="''", end_time="1.5", **defaults),
        ),
        ("1/new/meta.yaml", to_yaml(run_name="'null'", **defaults)),
        ("2/new/meta.yaml", to_yaml(run_name="'", **defaults).rstrip()),
        ("2/new/tags/stage", " prod\n"),
        (
            "3/new/meta.yaml",
            to_yaml(start_time="soon", status=3, lifecycle_stage="active"),
        ),
        ("x/bad/meta.yaml", to_yaml(**defaults)),
        ("1/cut/meta.yaml", "start_time: 5\nstatus: 3\nlifecycle_st"),
        ("1/blank/meta.yaml", ""),
        ("1/meta.yaml", to_yaml(**defaults)),
        ("2/meta.yaml", to_yaml(name="Main", lifecycle_stage="active")),
        (
            "3/meta.yaml",
            to_yaml(name="'old'", artifact_location="c", lifecycle_stage="active"),
        ),
        ("5/meta.yaml", to_yaml(name="newer", lifecycle_stage="active")),
        ("1/r2/outputs/m/meta.yaml", to_yaml(**defaults)),
        ("1/r0/params/dropout", "0.9"),
        ("1/new/params/deep/name", ""),
        ("2/new/params/deep/name", " two\nlines é "),
        ("1/new/params/", "nameless"),
        ("1/new/Params/x", "wrong case"),
        (
            "1/r0/metrics/val_loss",
            "900000 0.2 2\r\n\n 1 nan 500 \n1 nan 500\n2 -inf\n3 1e-2 +7",
        ),
        ("1/r8/metrics/val_loss", "8000 nan 3\n"),
        ("1/new/metrics/system/memory", "\n".join([*invalid_lines, "4 inf 1"])),
        ("1/new/metrics/empty", ""),
        ("1/new/artifacts/metrics/summary", "1 1 1"),
    ]


ROWS = {
    "applicants_train": applicants(600, 1),
    "applicants_test": applicants(150, 2, unlabelled=0.5),
    "applicant_lines": _applicant_lines(),
    "score_requests": _score_requests(),
    "upload_files": _upload_files(),
    "model_bundles": _model_bundles(),
    "holdout_scores": _holdout_scores(),
    "experiments": [
        (1, "main", "a", "active"),
        (2, "Main", None, "active"),
        (3, "old", "c", "deleted"),
        (4, "new", "d", "active"),
    ],
    "runs": _runs(),
    "run_params": _run_params(),
    "run_metrics": _run_metrics(),
    "run_files": _run_files(),
}
