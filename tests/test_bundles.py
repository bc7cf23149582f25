"""Tests for line bundling and block-based file reads. All text is synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from studyloom.functions.cells import join_cells, quote_genomic
from studyloom.runtime import settings
from studyloom.runtime.storage import read_whole_lines
from studyloom.sources.bundles import bundle_lines, render_bundles
from studyloom.sources.rows import IS_VALID_ROW, with_cells
from tests.support import session_settings

SMALL_BATCH_CONF = {
    settings.TASK_ROWS_CONF: "50",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.mark.parametrize("slots", [None, [2, None, 0]])
def test_bundles_match_per_line_rendering_with_unordered_and_duplicate_lines(
    spark, slots
):
    texts = ["".join(chars) for n in range(7) for chars in product('é"\t', repeat=n)]
    records = list(enumerate(texts))
    records = records[500:] + random.Random(1).choices(records, k=200) + records[:500]
    lines_df = spark.createDataFrame(records, "line_no long, line string")
    layout = {
        "name": F.lit("a"),
        "text": F.lit(None).cast("string"),
        "rows_after": F.lit(2),
        "n_columns": F.lit(3),
        "slots": F.lit(slots).cast("array<int>"),
    }
    valid_df = with_cells(lines_df.withColumns(layout)).where(
        f"line_no > rows_after AND {IS_VALID_ROW}"
    )
    expected_df = valid_df.orderBy("line_no").select(
        join_cells(F.transform("cells", quote_genomic))
    )
    with session_settings(spark, SMALL_BATCH_CONF):
        bundles_df = bundle_lines(lines_df).withColumns(layout).orderBy("line_no")
        text = "".join(
            row.text
            for row in render_bundles(bundles_df, ["name"], ["line_no"]).collect()
        )
    assert text == "".join(f"{line}\n" for (line,) in expected_df.collect())


@pytest.mark.parametrize("text", [b"a\n\nbcdefgh\ni\r\njk\n", b"\n\nab\nc", b"abc"])
def test_blocks_contain_each_line_once_and_first_block_includes_header(tmp_path, text):
    (tmp_path / "file").write_bytes(text)
    for block_size, n_header_lines in product(range(1, len(text) + 2), range(7)):
        blocks = [
            read_whole_lines(
                f"file:{tmp_path}/file",
                len(text),
                start,
                start + block_size,
                n_header_lines,
            )
            for start in range(0, len(text), block_size)
        ]
        lines = text.splitlines(keepends=True)
        assert [
            line for block in blocks for line in block.splitlines(keepends=True)
        ] == lines
        assert blocks[0].startswith(b"".join(lines[:n_header_lines]))
