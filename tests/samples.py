"""Small input tables with injected drift and data quality issues. All content is synthetic test data."""

import json
import math
import random
from datetime import UTC, datetime

from modelwarden.sources.schemas import (
    CANDIDATE_MODELS,
    EVENT_TIME_ORIGIN,
    IDENTITY_SCHEMA,
    TRANSACTION_SCHEMA,
)

NAN = math.nan
CATEGORIES = [
    "a",
    "B",
    "b",
    "",
    " ",
    "UNKNOWN",
    None,
    "\u00e9",
    "e\u0301",
    "\uff21",
    "\U0001d538",
    'x,"y"',
]


def make_logistic_model(version: int, intercept: float, **weights: float) -> dict:
    scales = {"transaction_dt": (6e6, 3e6)}
    terms = [
        (name, *scales.get(name, (1.0, 0.5)), weight)
        for name, weight in weights.items()
    ]
    return {
        "model_version": version,
        "model_name": "logistic_regression",
        "intercept": intercept,
        "terms": terms,
        "nodes": [],
    }


def _make_tree_model(version: int, name: str, intercept: float) -> dict:
    """Build an ensemble of three trees of different depths (one a single leaf) with non-contiguous IDs and unordered nodes."""
    splits = [
        (4, 9, "id_01", -5.0, 2, 30, 1.0),
        (4, 0, "v1", 1.5, 7, 9, 6.0),
        (1, 0, "transaction_dt", 8e6, 2, 1, 1.0),
    ]
    leaves = [
        (4, 30, 0.9),
        (1, 1, 0.3),
        (4, 7, 0.05),
        (8, 0, 0.1),
        (1, 2, 0.2),
        (4, 2, 0.6),
    ]
    nodes = [(*split, None) for split in splits] + [
        (tree, node, *[None] * 5, value) for tree, node, value in leaves
    ]
    return {
        "model_version": version,
        "model_name": name,
        "intercept": intercept,
        "terms": [],
        "nodes": nodes,
    }


MODELS = [
    _make_tree_model(4, "random_forest", 0.0),
    make_logistic_model(
        7, -3.0, v1=2.0, c1=0.1, id_01=-0.01, v24=1.0, transaction_dt=0.1
    ),
    make_logistic_model(
        1,
        -3.5,
        v1=2.5,
        c1=0.01,
        c2=-0.01,
        v2=0.01,
        d1=0.2,
        id_01=0.02,
        v23=0.3,
        transaction_dt=-0.4,
    ),
    _make_tree_model(2, "gradient_boosting", -2.0),
]


def _maybe_corrupt(rng: random.Random, value, replacements, rate: float):
    return rng.choice(replacements) if rng.random() < rate else value


def _probability(logit: float) -> float:
    return round(1 / (1 + math.exp(-logit)), 2)


def make_transactions(count: int, rng: random.Random) -> list[dict]:
    """Generate transactions with injected concept and feature drift.

    Fraud normally depends on `v1`. It depends on `v3` early in one stream, and during a late drift window
    in which `c1`, `c2` and `v2` also change scale.
    """
    rows = []
    for i in range(count):
        in_drift_window = 0.8 < i / count < 0.97
        drift_scale = 4.0 ** (i // 650 % 3) if in_drift_window else 1.0
        row = {
            name: round(rng.gauss(1, 0.5), 1)
            for name in ("v1", "v3", "v4", "d1", "d2", "c3")
        }
        row |= {
            name: round(drift_scale * rng.expovariate(1), 1)
            for name in ("c1", "c2", "v2")
        }
        [stream_id] = rng.choices(
            [1, 2, -3, 4, rng.randrange(5, 25)], [60, 22, 11, 5, 2]
        )
        signal_feature = (
            "v3" if in_drift_window or (stream_id == -3 and i < count / 4) else "v1"
        )
        is_fraud = rng.random() < _probability(7 * (row[signal_feature] - 1.7))
        row = {
            name: _maybe_corrupt(rng, value, [None, NAN], 0.03)
            for name, value in row.items()
        }
        time_offset = (i * 15_700_000 // count - 40_000) // 3_000 * 3_000
        rows.append(
            row
            | {
                "transaction_id": 1_000 + i,
                "stream_id": stream_id,
                "is_fraud": _maybe_corrupt(
                    rng, int(is_fraud and stream_id != 4), [None, -1, 2], 0.02
                ),
                "transaction_dt": time_offset
                - _maybe_corrupt(rng, 0, [600, 3_600, 3_601, 900_000], 0.04),
                "logged_at": datetime.fromtimestamp(
                    EVENT_TIME_ORIGIN + time_offset, UTC
                ),
                "transaction_amt": _maybe_corrupt(
                    rng,
                    round(rng.lognormvariate(4, 1), 2),
                    [None, NAN, -5.0, 0.0],
                    0.03,
                ),
                "product_code": (
                    "late" if i > 0.9 * count and i % 9 == 0 else rng.choice(CATEGORIES)
                ),
                "card_token": _maybe_corrupt(
                    rng, str(rng.randrange(900, 1_300)), ["shared"], 0.35
                ),
                "memo": _maybe_corrupt(rng, None, ["long " * 1_500], 0.01),
                "d2": None if 0.3 < i / count < 0.45 else row["d2"],
                "v22": 0.1,
                "v23": _maybe_corrupt(rng, None, [1.0, 3.0], 0.01),
            }
        )
    return rows


def _add_duplicates(rows: list[dict], rng: random.Random, flood: int = 0) -> list[dict]:
    with_duplicates = (
        rows + rng.sample(rows, len(rows) // 50) + [rows[len(rows) // 3]] * flood
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def make_export_lines(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def transaction_line(transaction_id, **fields: str) -> str:
    record = {
        "transaction_id": transaction_id,
        "stream_id": 1,
        "is_fraud": 0,
        "transaction_dt": 5,
    } | fields
    return ",".join(str(record.get(name, "")) for name in TRANSACTION_SCHEMA)


def _make_transaction_exports() -> list[dict]:
    # Many of these lines are intentionally malformed.
    header = ",".join(TRANSACTION_SCHEMA)
    line = transaction_line
    amounts = [
        "1.5",
        '"-2e3"',
        "1E+2",
        "1e999",
        "1.",
        ".5",
        "+1",
        " 1",
        "1d",
        "Infinity",
        "nan",
        "NaN",
        '"NA"',
        "٣",
    ]
    memos = [
        '"a,""b"""',
        '""',
        '""""',
        " pad ",
        'a"b',
        '"a"b',
        '"open',
        '"N/A"',
        "NULL",
        '"' + 'x"", ' * 2_000 + '"',
    ]
    first_file = [
        header,
        line(1_001, is_fraud=1),
        line(1_002, is_fraud=""),
        line(7),
        line(7),
        "",
        header,
        line(8) + ",",
    ]
    first_file += [
        line(20 + i, transaction_amt=amount) for i, amount in enumerate(amounts)
    ]
    first_file += [line(40 + i, memo=memo) for i, memo in enumerate(memos)]
    second_file = [
        header.upper(),
        line(7, card_token="new"),
        line(""),
        line(9, stream_id="NA"),
        line(2**63),
        line(1)[:-3],
    ]
    second_file += [
        line(10, is_fraud=2**31),
        line(-(2**63)),
        line("011", transaction_dt="1.0"),
        line("012"),
        line(1_003),
    ]
    return make_export_lines(
        {"B.csv": first_file, "a.csv": second_file, "c.csv": [header]}
    )


def _make_identity_exports() -> list[dict]:
    # Many of these lines are intentionally malformed.
    header = ",".join(IDENTITY_SCHEMA)
    first_file = [
        header,
        "1,mobile,,,,1,2,3,4,5",
        '2," x ","a,b",NA,null,,,,,',
        "",
        "3,,,,,one,,,,",
        ",,,,,,,,,",
        "4,,",
    ]
    second_file = [
        header,
        '"1","tablet","","","","-1.5","","","",""',
        header,
        "5,,,,,1e400,,,,",
        "2,é,,,,,,,,7",
    ]
    return make_export_lines(
        {"1.csv": first_file, "2.csv": second_file, "3.csv": ['"broken', "6,,,,,,,,,"]}
    )


def make_baseline_json(pr_auc, **fields) -> str:
    baseline = {
        "pr_auc": pr_auc,
        "roc_auc": 0.9,
        "log_loss": 0.1,
        "f1": 0.4,
        "confusion_matrix": [[9, 1], [2, 3]],
    }
    return json.dumps(baseline | fields, indent=4)


def _make_baseline_files() -> list[dict]:
    baselines = [
        (1, make_baseline_json(0.1)),
        (1, make_baseline_json(0.75, roc_auc=NAN, note={"by": "NaN"})),
        (1, make_baseline_json(0.2)[:-2]),
        (2, make_baseline_json(0.7, f1="high", confusion_matrix=[[1, 2], [3]])),
        (2, make_baseline_json(70.0)),
        (-3, make_baseline_json(0)),
        (4, None),
        (99, make_baseline_json(1, confusion_matrix=[[1.5, 2], [3, 4]])),
    ]
    return [
        {"baseline_id": i, "stream_id": stream_id, "json_text": text}
        for i, (stream_id, text) in enumerate(baselines)
    ]


def make_edge_case_tables(count: int = 16_000) -> dict[str, list[dict]]:
    rng = random.Random(5)
    rows = make_transactions(count, rng)
    rows[count // 3] |= {"is_fraud": 0, "stream_id": 1}

    def make_score(row: dict, feature: str) -> float | None:
        value = (
            1.0 if row[feature] is None or math.isnan(row[feature]) else row[feature]
        )
        return _maybe_corrupt(
            rng,
            _probability(5 * (value - 1.7)),
            [None, NAN, -1.0, 55.0, 0.0, 0.5, 1.0, 0.15],
            0.01,
        )

    served_scores = [row | {"score": make_score(row, "v1")} for row in rows]
    shadow_scores = [
        row
        | dict(
            zip(
                CANDIDATE_MODELS, (make_score(row, name) for name in ("v3", "v1", "v3"))
            )
        )
        for row in rows[50:]
    ]
    identities = [
        {
            "transaction_id": transaction_id,
            "device_type": rng.choice(CATEGORIES[:7]),
            "id_01": _maybe_corrupt(rng, -5.0 * rng.randrange(3), [None, NAN], 0.1),
        }
        for transaction_id in range(990, count, 4)
    ]
    fold_scores = [
        row
        | {
            "run_id": run_id,
            "model_name": name,
            "fold_no": i % 3,
            "score": make_score(row, feature),
        }
        for run_id, size in ((1, 900), (2, 14))
        for name, feature in (("tree", "v1"), ("Tree", "v1"), ("tree ", "v4"))
        for i, row in enumerate(rows[:size])
    ]
    return {
        "card_transactions": _add_duplicates(rows, rng, flood=700),
        "device_identities": _add_duplicates(identities, rng, flood=40),
        "served_scores": _add_duplicates(served_scores, rng, flood=700)[30:]
        + [served_scores[0] | {"transaction_id": 3}],
        "shadow_scores": _add_duplicates(shadow_scores, rng, flood=40),
        "fold_scores": _add_duplicates(fold_scores, rng),
        "transaction_lines": _make_transaction_exports(),
        "identity_lines": _make_identity_exports(),
        "baseline_files": _make_baseline_files(),
        "stored_models": MODELS,
    }
