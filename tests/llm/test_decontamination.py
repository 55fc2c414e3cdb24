"""Tests for benchmark decontamination on synthetic questions."""

import pytest

from loanfold.llm.decontamination import (
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from loanfold.llm.jobs import benchmark_contamination
from tests.llm.made_up import EDGE_CASE_ROWS, VERY_LONG_TEXT, ROWS_WITH_IDS, documents

TEMPLATE = (
    "{0} walks {2} {4} to school and {1} walks {3} {4} to the same school. "
    "How much farther does {5} walk than {1} on the way there?"
)
QUESTION = TEMPLATE.format("Alice", "Bob", 7, 3, "km", "Alice")
BENCHMARK = [
    (1, QUESTION),
    (2, "Die Straße führt über den großen Fluß."),
    (3, "12 + 34 * 56 - 78 / 90 = 11 + 22 * 33 - 44"),
    (4, "太郎は毎朝学校まで歩いて行きます"),
    (5, "Yes."),
    (6, None),
    (7, ""),
    (None, "the same short text"),
    (1, QUESTION),
]

# (document text, ID of the benchmark item it contains, whether the item is reparameterised)
CASES = [
    (f"Homework, part two {QUESTION} Good luck.", 1, False),
    (QUESTION.upper().replace(" ", "!!\n"), 1, False),
    (" ".join(QUESTION.split()[4:18]), 1, False),
    (QUESTION.replace("How much", "How very much"), 1, False),
    (f"{VERY_LONG_TEXT} {QUESTION}", 1, False),
    (TEMPLATE.format("Zoë", "Imran", "1,200.5", "twelve", "miles", "Zoë"), 1, True),
    (
        " ".join(
            TEMPLATE.format(name, "Bo", 9, 4, "m", name) for name in ("Ann", "Cy")
        ),
        1,
        True,
    ),
    ("DIE STRASSE FÜHRT ÜBER DEN GROSSEN FLUSS", 2, False),
    ("so 12+34*56-78/90 = 11+22*33-44", 3, False),
    ("問題。太郎は毎朝学校まで歩いて行きます。", 4, False),
    (TEMPLATE.format("Zoë", "Imran", 9, 4, "miles", "Nobody"), None, False),
    (TEMPLATE.format("Zoë", "Zoë", 9, 4, "miles", "Zoë"), None, False),
    (" ".join(QUESTION.split()[4:13]), None, False),
    (" ".join(QUESTION.split()[13:22]), None, False),
    (
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14 Ann Bo Cy Di Ed Flo Gus Hal Ivy. Yes.",
        None,
        False,
    ),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return documents(spark, BENCHMARK, "item_id")


@pytest.fixture(scope="module")
def report(spark, benchmark):
    docs_df = documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)])
    return {
        row.doc_id: row for row in contamination_report(docs_df, benchmark).collect()
    }


@pytest.mark.parametrize("number", range(len(CASES)))
def test_reports_expected_benchmark_match(report, number):
    _, item_id, reparameterised = CASES[number]
    actual = report[number]
    assert (actual.item_id, actual.reparameterised) == (item_id, reparameterised)
    assert actual.contaminated == (item_id is not None)


def test_drop_contaminated_preserves_edge_case_rows_and_columns(spark, benchmark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (8, QUESTION), (8, QUESTION)])
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == sorted(
        doc_id for doc_id, _ in ROWS_WITH_IDS
    )


def test_empty_corpus_or_benchmark_returns_no_matches(spark, benchmark):
    assert find_benchmark_matches(documents(spark, []), benchmark).isEmpty()
    assert find_benchmark_matches(
        documents(spark, [(1, QUESTION)]), benchmark.limit(0)
    ).isEmpty()


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample, sample_sql
):
    expected_ids = sample_sql(
        """SELECT DISTINCT doc_id FROM documents d JOIN benchmark b
        ON contains(replace(lower(d.text), 'ß', 'ss'), replace(lower(b.text), 'ß', 'ss'))"""
    )["doc_id"].to_pylist()
    flagged = benchmark_contamination(spark, sample).where("contaminated").collect()
    assert expected_ids and sorted(row.doc_id for row in flagged) == sorted(
        expected_ids
    )
