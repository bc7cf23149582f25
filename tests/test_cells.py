"""Test cell splitting and quoting against a character-by-character reference parser."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from studyloom.functions import cells, text
from studyloom.functions.kinds import get_file_kind


def reference_parse_line(line: str) -> list[str]:
    parsed_cells, start = [], 0
    while start <= len(line):
        end_offsets = [
            i for i in range(start, len(line) + 1) if line[i : i + 1] in ("\t", "")
        ]
        candidates = [line[start:end] for end in end_offsets]
        quoted = [
            candidate
            for candidate in candidates
            if len(candidate) > 1
            and candidate[0] == candidate[-1] == '"'
            and '"' not in candidate[1:-1].replace('""', "")
        ]
        parsed_cells.append(
            quoted[0][1:-1].replace('""', '"') if quoted else candidates[0]
        )
        start += len((quoted or candidates)[0]) + 1
    return parsed_cells


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def evaluate(spark, values, schema, *columns):
    return (
        spark.createDataFrame([(value,) for value in values], schema)
        .select(*columns)
        .collect()
    )


def test_parsers_match_reference_on_all_short_lines(spark):
    lines = generate_all_strings('"\ta', 7)
    line_col = "line"
    parse_exprs = [
        cells.split_cells(line_col),
        F.transform(cells.raw_cells(line_col), cells.unquote),
        cells.count_cells(line_col),
        cells.first_cell(line_col),
    ]
    for line, row in zip(
        lines, evaluate(spark, lines, "line string", *parse_exprs), strict=True
    ):
        expected = reference_parse_line(line)
        assert tuple(row) == (expected, expected, len(expected), expected[0]), repr(
            line
        )


def test_large_quoted_cell_does_not_overflow_stack(spark):
    line = 'a\t"' + 'x""\t' * 200_000 + '"\tb'
    [row] = evaluate(spark, [line], "line string", cells.split_cells("line"))
    assert row[0] == ["a", 'x"\t' * 200_000, "b"]


@pytest.mark.parametrize("quote", [cells.quote_clinical, cells.quote_genomic])
def test_quoted_cells_round_trip(spark, quote):
    rows = [list(pair) for pair in product(generate_all_strings('"\t#', 3), repeat=2)]
    df = spark.createDataFrame([(row,) for row in rows], "cells array<string>")
    lines_df = df.select(cells.join_cells(F.transform("cells", quote)).alias("line"))
    assert [
        row[0] for row in lines_df.select(cells.split_cells("line")).collect()
    ] == rows


def test_duplicate_column_names_resolve_to_first_occurrence(spark):
    headers = [
        list(names) for n in range(1, 5) for names in product(["b", "a", ""], repeat=n)
    ]
    actual = evaluate(
        spark, headers, "header array<string>", cells.first_slots("header")
    )
    assert [row[0] for row in actual] == [
        sorted({h.index(name) for name in h}) for h in headers
    ]


def test_numeric_parsing_is_strict(spark):
    expected = {
        "007": (7, 7.0),
        "999999999999": (999_999_999_999, 999_999_999_999.0),
        "-0.250": (None, -0.25),
        "1e-02": (None, 0.01),
    }
    invalid_values = [
        "",
        " 1",
        "1\n",
        "+1",
        ".5",
        "1.",
        "1e100",
        "1000000000000",
        "١",
        "NaN",
        "1d",
        None,
    ]
    expected |= dict.fromkeys(invalid_values, (None, None))
    actual = evaluate(
        spark, expected, "t string", text.whole_number("t"), text.number("t")
    )
    assert [tuple(row) for row in actual] == list(expected.values())


def test_file_kind_requires_full_name_match(spark):
    expected = {
        "data_CNA.txt": "cna",
        "data_cna.txt": None,
        "case_lists/cases_cnaseq.txt": "cases_cnaseq",
        "data_clinical_sample.txt.bak": None,
        "data.seg": "seg",
        "_run 1 data_x.seg": "seg",
        ".data.seg": None,
        "old/data.seg": None,
        "metaseg.txt": "seg_meta",
        "seg_meta.txt": None,
    }
    actual = evaluate(spark, expected, "name string", get_file_kind(F.col("name")))
    assert [row[0] for row in actual] == list(expected.values())
