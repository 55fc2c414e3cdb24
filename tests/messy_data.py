"""A small data folder, made up and deliberately corrupted, in which every rare fault is common."""

from datetime import UTC, datetime
from pathlib import Path
from random import Random

from tests.made_up import as_line, as_update, monthly_row, static_row, write_folder

BATCHES = [
    ("2010Q1", "/in/"),
    ("2010Q2", "/in/"),
    ("2010Q1", "/in/excl/"),
    ("2021Q3", "/prêts/"),
]
LOAN_IDS = [f"F10Q1{number * 7919:07d}" for number in range(45)] + [
    "",
    "  ",
    None,
    "a",
    "F10Qé€1",
]
FIRMS = [
    "Elm, Inc.",
    "ELM INC",
    "elm  inc",
    'Oak "|" Bank',
    "Crédit Ë",
    "CRÉDIT Ë",
    ".,",
    "",
    None,
]
DIRTY_VALUES = [
    None,
    "",
    "  ",
    "\t5",
    *"abc 12f NaN 1e400 -1 9999999999 03 201013 ٣".split(),
]
MALFORMED_LINES = [
    None,
    "",
    "   ",
    "\r",
    "a|b",
    'a"b|c',
    '"a"b',
    '"open',
    "|" * 40,
    "a,b,c",
]


def write_messy_folder(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    loans = [(*batch, ln_id) for batch in BATCHES for ln_id in rng.sample(LOAN_IDS, 30)]
    static = [
        _generate_static_row(rng, *loan)
        for loan in loans
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    monthly = [
        row
        for loan in loans
        if rng.random() < 0.9
        for row in _generate_history(rng, *loan)
    ]
    static += rng.sample(static, 8)
    monthly += rng.sample(monthly, 100) + [monthly[0]] * 600
    monthly += [{**row, "month": None, "zb": "03"} for row in rng.sample(monthly, 20)]
    rng.shuffle(monthly)

    hot_keys = loans[:12] + [("2010Q1", "/in/", "NEW")]
    restated = [_generate_static_row(rng, *rng.choice(hot_keys)) for _ in range(150)]
    corrected = [
        row
        for loan in rng.choices(loans, k=70)
        for row in _generate_history(rng, *loan)[:5]
    ]
    new_loans = [("2022Q1", "/in/", ln_id) for ln_id in LOAN_IDS[-8:]]
    reissued = [row for row in static + monthly if "2010Q2" in row["src_path"]]
    release = [row for row in reissued if rng.random() < 0.9]
    release += [
        _generate_static_row(rng, *loan)
        for loan in [*new_loans, ("2022Q2", "/in/", "A"), loans[31]]
    ]
    release += [row for loan in new_loans for row in _generate_history(rng, *loan)]
    release += _generate_history(rng, "2010Q2", "/in/", "NEW")
    lines = [
        (row["src_path"], as_line(row) + rng.choice(["", "", "\r"])) for row in release
    ]
    lines += [
        (path, text) for path, _ in rng.sample(lines, 3) for text in MALFORMED_LINES
    ]
    lines += [("/in/loans_time_2022Q2.txt", "cut|off")]

    edge_case_names = [
        ".txt",
        "a.txt",
        "2010Q1.txt",
        "time_2010Q1.txt",
        "x_2010Q1.TXT",
        "é2010Q3.txt.gz",
    ]
    files = {row["src_path"] for row in static + monthly + release} | {
        "no_folder_2010Q1.txt"
    }
    files |= {f"/in/{name}" for name in edge_case_names}
    modified_at = datetime(2024, 1, 1, 12, tzinfo=UTC)
    return write_folder(
        folder,
        static_raw=static,
        monthly_raw=monthly,
        static_updates=_generate_feed(
            rng, restated, seconds=[0, 1, 2, 30, 61, 62, 200, 90_000]
        ),
        monthly_updates=_generate_feed(
            rng, corrected, seconds=[0, 5, 86_399, 86_400, 200_000]
        ),
        release_lines=[
            {"line_id": line_id, "src_path": path, "line_text": text}
            for line_id, (path, text) in enumerate(lines)
        ],
        source_files=[
            {"src_path": path, "modified_at": modified_at} for path in sorted(files)
        ],
    )


def _generate_static_row(
    rng: Random, quarter: str, folder: str, ln_id: str | None
) -> dict:
    options = {
        "fico": ["301", "619", "620", "700", "740", "779", "850"],
        "fp_dt": [
            f"{int(quarter[:4]) + years}{month:02d}"
            for years in (0, 1)
            for month in (1, 5)
        ],
        "ltv": ["1", "60", "80", "81", "95"],
        "dti": ["20", "35", "50"],
        "opb": ["1000", "100000", "250000.5"],
        "rate": ["0", "3.5", "4.125", "6.1"],
        "term": ["6", "180", "360"],
        "occ": "PPI",
        "purpose": "PC",
        "state": ["CA", "CA", "NY"],
        "msa_d": ["10180", "10420", "99999", ""],
        "seller": FIRMS + [f"Lender {number}" for number in range(12)],
        "servicer": FIRMS[:3],
        "pre_harp_ln_id": LOAN_IDS + [""] * 8,
    }
    return static_row(quarter, folder, ln_id=ln_id, **_sample_cells(rng, options))


def _generate_history(
    rng: Random, quarter: str, folder: str, ln_id: str | None
) -> list[dict]:
    dq_statuses = rng.choice(
        [["0"], ["0", "0", "1", "2"], ["0", "0", "0", "1", "2", "3", "12", "RA"]]
    )
    amounts = [None] * 25 + ["5", "-5", "-1", "-30000.5"]
    options = {
        "upb": ["90000", "90000.5", "90002", "85000", "70000"] * 5 + ["0"],
        "int_upb": ["90000", "85000"],
        "dq_stat": dq_statuses,
        "cur_rate": ["3.25", "4.125", "6.1"],
        "zb": [None] * 90 + ["01", "01", "02", "03", "09", "15", "96", "16"],
        "zb_upb": [None, "80000"],
        "mod": [None] * 6 + ["Y", "P"],
        "step_mod": [None] * 20 + ["Y"],
        "bap": [None, None, None, "F", "F", "R", "T"],
        "dq_dis": [None, "Y"],
        "e_ltv": [None, "100", "101"],
        "defect_dt": [None] * 20 + ["201106"],
        **dict.fromkeys(
            "fcl_pro_net fcl_pro_mi fcl_exp fcl_loss mod_t_loss".split(), amounts
        ),
    }
    rows, age = [], 0
    for _ in range(rng.choice([1, 3, 12, 30])):
        age += rng.choice([1] * 7 + [0, 0, 3])
        month = f"{int(quarter[:4]) + age // 12}{age % 12 + 1:02d}"
        cells = _sample_cells(rng, {**options, "month": [month], "age": [str(age + 1)]})
        rows.append(monthly_row(quarter, folder, ln_id=ln_id, **cells))
    if rng.random() < 0.3:
        rows[-1].update(
            zb=rng.choice(["01", "03", "09"]), zb_upb="80000", fcl_loss="-20000"
        )
    return rows


def _sample_cells(rng: Random, options: dict) -> dict[str, str | None]:
    cells = {
        key: rng.choice(DIRTY_VALUES if rng.random() < 0.04 else options[key])
        for key in options
    }
    return {
        name: f" {c} " if c and rng.random() < 0.05 else c for name, c in cells.items()
    }


def _generate_feed(rng: Random, rows: list[dict], seconds: list[int]) -> list[dict]:
    ids = rng.sample(range(10_000), len(rows))
    updates = [
        as_update(row, update_id, rng.choice(seconds), rng.choice("UUUDd"))
        for row, update_id in zip(rows, ids)
    ]
    return rng.sample(updates + rng.sample(updates, 40), len(updates) + 40)
