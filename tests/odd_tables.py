"""Generate a small test warehouse of edge-case rows. All data is synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickcast.layout import CLICK_LOG
from clickcast.sources.tables import SCHEMAS
from tests.brute_force import quadratic_vector

# "a1" in c1 produces the same token as "a" crossed with an empty value under feature id 113.
EDGE_CASE_LEVELS = [
    "",
    " ",
    "a",
    "A",
    "a1",
    "a ",
    '"q',
    "a,b",
    "b\\",
    "NA",
    "null",
    "#x",
    "0007",
    "1e5",
]
EDGE_CASE_LEVELS += ["zoné", "zoné", "ｚ", "\U0001f535", "x ", "long" * 700]
ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
# Daylight saving time starts on this date in some time zones, skipping an hour.
START_TIME = datetime(2025, 3, 9)


def to_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    fields = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(rows, schema)


def _generate_features(rng: random.Random, later: bool) -> dict:
    row = {name: int(rng.paretovariate(0.9)) - 3 for name in CLICK_LOG.numbers}
    row |= {name: f"v{int(rng.paretovariate(0.8))}" for name in CLICK_LOG.categories}
    row |= {
        "i5": rng.choice([1, 4_294_966_293 + rng.randrange(90)]),
        "i6": 7,
        "i7": None,
    }
    row |= {
        "c1": rng.choice(["hot", "a1", f"site{rng.randrange(30)}"]),
        "c3": "a",
        "c26": None,
    }
    row |= {
        "c2": rng.choice(EDGE_CASE_LEVELS),
        "c9": "fresh" if later else rng.choice("xyz"),
    }
    return {name: value if rng.random() > 0.15 else None for name, value in row.items()}


def _generate_rows(rng: random.Random, n_rows: int, later: bool) -> list[dict]:
    rows = [_generate_features(rng, later) for _ in range(n_rows)]
    rows[1:8] = [dict(rows[0]) for _ in range(7)]
    rows[8] = dict.fromkeys(CLICK_LOG.features)
    if later:
        rows[9] = dict.fromkeys(CLICK_LOG.numbers, 10**12)
        rows[9] |= dict.fromkeys(CLICK_LOG.categories, "?")
    for index, row in enumerate(rows):
        score = (
            2.0 * (row["c1"] == "hot")
            + 1.5 * ((row["i1"] or 0) > 0)
            - 2.0 * (row["c9"] == "x")
        )
        row["label"] = int(rng.random() < 1 / (1 + math.exp(1.2 - score)))
        row["row_id"] = 5_000_000_000 + 3 * index
        row["served_at"] = _generate_timestamp(rng)
    rng.shuffle(rows)
    return rows


def _generate_timestamp(rng: random.Random) -> datetime | None:
    return (
        START_TIME + timedelta(minutes=20 * rng.randrange(15))
        if rng.random() > 0.1
        else None
    )


def _generate_lines(rng: random.Random, n_rows: int, labelled: bool) -> list[dict]:
    columns = ["label"] * labelled + list(CLICK_LOG.features)
    rows = _generate_rows(rng, n_rows, later=not labelled)
    rows[10] |= {"i1": "007", "i2": "-1.50", "i3": "9" * 18}

    def to_tsv(row: dict) -> str:
        return "\t".join(
            "" if row[name] is None else str(row[name]) for name in columns
        )

    valid = to_tsv(rows[0])
    # Synthetic lines that are deliberately malformed.
    malformed = [
        "",
        valid + "\t",
        valid[:25],
        valid + valid,
        valid.replace("\t", ","),
        "\t".join(columns),
    ]
    malformed += [
        to_tsv(rows[0] | {"label": label})
        for label in ("", "2", "1.0", " 1", "1\u0085")
    ]
    invalid_numbers = ("1e3", " 1", "1.", "+1", "NaN", "9" * 19, "٣", "1 ")
    malformed += [
        to_tsv(rows[0] | {"i4": number, "i9": "x"}) for number in invalid_numbers
    ]
    lines = [to_tsv(row) for row in rows] + malformed
    rng.shuffle(lines)
    files = {"day_1.txt": lines[:1], "day_2.txt": lines[1::2], "day_3.txt": ["broken"]}
    files["day_4.txt"] = lines[2::2]
    records = [
        {
            "line_pos": (file_no << 40) + 7 * line_no,
            "file_name": name,
            "line_text": line,
        }
        for file_no, (name, content) in enumerate(files.items())
        for line_no, line in enumerate(content)
    ]
    rng.shuffle(records)
    return records


def _generate_prediction_log(rng: random.Random, impressions: list[dict]) -> list[dict]:
    ids = [row["row_id"] for row in impressions]
    edge_case_values = [0.0, 1.0, 1e-20, 0.3, 0.5, None, math.nan, -0.1, 1.5, math.inf]
    log = [
        {
            "row_id": rng.choice(
                [ids[0], rng.choice(ids), rng.choice([*ids, *range(30)])]
            ),
            "model_name": rng.choice(["main", "main", "trial"]),
            "scored_at": _generate_timestamp(rng),
            "probability": rng.choice([rng.random(), rng.choice(edge_case_values)]),
        }
        for _ in range(400)
    ]
    single_row = log[0] | {"row_id": ids[1], "model_name": "single", "probability": 0.2}
    return (
        log
        + log[:40]
        + [single_row, log[0] | {"model_name": "broken", "probability": None}]
    )


def _generate_score_matrices() -> list[dict]:
    cases = [
        ("pairs", [1, 0], [0.8, 0.2]),
        ("pairs", [0, 1], [0.4, 0.6]),
        ("pairs", [1], [0.5, 0.5]),
        ("clipped", [1, 0, 0], [0, 1.01, -0.01]),
        ("clipped", [1, None], [0.5, 0.5]),
        ("useless", None, [0.5]),
        ("useless", [], []),
        ("useless", [1], [math.nan]),
        ("useless", [math.inf], [0.5]),
    ]
    columns = ["entry_id", "matrix_name", "actual", "predicted"]
    return [
        dict(zip(columns, (entry_id, *case))) for entry_id, case in enumerate(cases)
    ]


def _generate_fold_logs(rng: random.Random) -> tuple[list[dict], list[dict]]:
    params = {
        "max_depth": 6,
        "gamma": 1.5,
        "min_child_weight": 1,
        "subsample": 1,
        "colsample": 1,
    }
    trials = [
        params | {"trial_id": k, "search_id": k // 4, "n_rounds": 100 * k, "n_folds": 2}
        for k in range(13)
    ]
    edge_case_losses = [
        0.5,
        0.5,
        0.5,
        0.4,
        0.6,
        0.6,
        0.45,
        0.3,
        None,
        math.nan,
        math.inf,
    ]
    losses = [
        {
            "trial_id": k,
            "fold_no": fold,
            "round_no": round_no,
            "loss": rng.choice(edge_case_losses),
        }
        for k in [*range(1, 12), 99]
        for round_no in range(1, min(3 * k, 30))
        for fold in (1, 2, 3)
    ]
    return trials, losses + losses[::5]


def _generate_linear_models(
    rng: random.Random, rows: list[dict]
) -> tuple[list[dict], list[dict]]:
    zeros = dict.fromkeys(CLICK_LOG.numbers, 0.0)
    slots = {*range(104), 131_175}.union(
        *(quadratic_vector(row | zeros) for row in rows[:4])
    )
    small_weights = {slot: round(rng.gauss(0, 0.02), 2) for slot in sorted(slots)}
    weights_by_model = {
        "wild": {0: 40.0, 104: -3.0},
        "twin": small_weights,
        "mild": small_weights,
        "bare": {},
    }
    models = [
        {
            "model_name": name,
            "try_no": i,
            "reg_param": 0.1,
            "corrections": 10,
            "intercept": -1.0,
        }
        for i, name in enumerate(weights_by_model, start=1)
    ]
    weights = [
        {"model_name": name, "slot": slot, "weight": weight}
        for name, model_weights in weights_by_model.items()
        for slot, weight in model_weights.items()
    ]
    return models, weights


def _generate_tree_nodes(rng: random.Random) -> list[dict]:
    def build_subtree(round_no: int, node_no: int) -> list[dict]:
        node = {"round_no": round_no, "node_no": node_no}
        if node_no >= 64 or rng.random() < 0.3:
            return [node | {"leaf_value": rng.uniform(-0.1, 0.1)}]
        split = rng.choice(
            [
                {
                    "feature": rng.choice(["i1", "i5", "i7"]),
                    "threshold": rng.randrange(-2, 3),
                },
                {"feature": "c2", "category": rng.choice(EDGE_CASE_LEVELS)},
                {"feature": "c9", "category": rng.choice(["x", "fresh"])},
            ]
        )
        node |= split | {"missing_left": rng.random() < 0.5}
        return [
            node,
            *build_subtree(round_no, 2 * node_no),
            *build_subtree(round_no, 2 * node_no + 1),
        ]

    return [
        node for round_no in range(5, 101, 5) for node in build_subtree(round_no, 1)
    ]


def write_edge_case_tables(folder: Path) -> None:
    """Write each table as a directory of three Parquet part files."""
    rng = random.Random(7)
    impressions = _generate_rows(rng, 300, later=False)
    tables = {
        "impressions": impressions,
        "new_impressions": _generate_rows(rng, 60, later=True),
        "train_lines": _generate_lines(rng, 240, labelled=True),
        "test_lines": _generate_lines(rng, 40, labelled=False),
        "prediction_log": _generate_prediction_log(rng, impressions),
        "score_matrices": _generate_score_matrices(),
        "tree_nodes": _generate_tree_nodes(rng),
    }
    tables["cv_trials"], tables["cv_losses"] = _generate_fold_logs(rng)
    tables["linear_models"], tables["linear_weights"] = _generate_linear_models(
        rng, impressions
    )
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            path = folder / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(to_arrow(name, rows[part::3]), path)
