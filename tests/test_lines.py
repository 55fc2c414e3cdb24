"""Tests for parsing delimited lines into fields."""

from random import Random

from loanfold.sources.release_store import ReleaseStore
from tests.made_up import LAYOUTS, as_line, make_dataframe

TRAILING_FIELDS = "|" * 30
LONG_NAME = 'x|"' * 50_000

# Synthetic lines for a static file, most of them deliberately malformed. Each case is
# (text, verdict, field count, first field).
LINES = [
    (f" a {TRAILING_FIELDS}", "ok", 31, " a "),
    (f'"a|""b"""{TRAILING_FIELDS}\r', "ok", 31, 'a|"b"'),
    (f'""{TRAILING_FIELDS}', "ok", 31, ""),
    (f'""""{TRAILING_FIELDS}"z"\r', "ok", 31, '"'),
    (f'"a\nb"{TRAILING_FIELDS}\r\r', "ok", 31, "a\nb"),
    ('"' + LONG_NAME.replace('"', '""') + f'"{TRAILING_FIELDS}', "ok", 31, LONG_NAME),
    (None, "empty", None, None),
    ("  \r", "empty", None, None),
    ("\t", "too_few", 1, None),
    ("a,b,c", "too_few", 1, None),
    (f'"a|b"{TRAILING_FIELDS[1:]}', "too_few", 30, None),
    (f"{TRAILING_FIELDS}|", "too_many", 32, None),
    (f'a"b{TRAILING_FIELDS}', "bad_quote", None, None),
    (f' "a"{TRAILING_FIELDS}', "bad_quote", None, None),
    (f'"a"b"{TRAILING_FIELDS}', "bad_quote", None, None),
    (f'{TRAILING_FIELDS}"a"\n', "bad_quote", None, None),
    (f'{TRAILING_FIELDS}"a"\r\r', "bad_quote", None, None),
    ('"a"' + "|" * 100_000, "too_many", 100_001, None),
    (f'{TRAILING_FIELDS}"', "bad_quote", None, None),
]


def store_and_read_verdicts(spark, folder, lines):
    rows = [
        {"line_id": line_id, "src_path": "/in/loans_2010Q1.txt", "line_text": text}
        for line_id, text in enumerate(lines)
    ]
    store = ReleaseStore(spark, str(folder), LAYOUTS)
    store.add(make_dataframe(spark, "release_lines", rows))
    return store.verdicts().orderBy("line_id")


def test_each_line_is_stored_once_with_expected_verdict(spark, tmp_path):
    verdicts_df = store_and_read_verdicts(spark, tmp_path, [line[0] for line in LINES])
    actual = verdicts_df.selectExpr("verdict", "n_fields", "fields[0]").collect()
    assert actual == [line[1:] for line in LINES]


def test_fields_with_special_characters_round_trip(spark, tmp_path):
    rng = Random(5)
    field_names = LAYOUTS.static.field_names
    expected = [
        ["".join(rng.choices('"|\\ é', k=rng.randrange(4))) for _ in field_names]
        for _ in range(200)
    ]
    verdicts_df = store_and_read_verdicts(
        spark, tmp_path, [as_line(dict(zip(field_names, row))) for row in expected]
    )
    assert [row.fields for row in verdicts_df.collect()] == expected
