"""Test resumable batch merges and jobs that rewrite a single file kind."""

import inspect

import pytest
from studyloom.catalog import get_jobs
from tests.support import build_project_tables, write_tables

FILES = {
    (1, "data_clinical_sample.txt"): "SAMPLE_ID\nS1\nS2\nS1",
    (1, "data_mutations_extended.txt"): "Hugo_Symbol|Chromosome\nGA|1\nGA|1\n#note\nGB",
    (2, "data_mutations_uncalled.txt"): "Hugo_Symbol|Chromosome",
    (2, "data_mutations_extended.txt"): "Hugo_Symbol\nGA",
    (3, "data.seg"): "ID|chrom\nS1|1\nS1|2|surplus",
    (4, "a_data.seg"): "ID|chrom",
    (4, "b_data.seg"): "ID|chrom",
}
STUDIES = {"a": [1], "b": [2, 1], "bare": [], "c": [2], "long": [1, 3], "twice": [4]}


@pytest.fixture
def data(tmp_path):
    return write_tables(tmp_path / "in", build_project_tables(STUDIES, FILES))


def test_rejects_filesystem_without_atomic_rename_before_reading_tables(
    spark, tmp_path
):
    writer_jobs = [
        job for job in get_jobs().values() if "out" in inspect.signature(job).parameters
    ]
    assert len(writer_jobs) > 20
    for job in writer_jobs:
        with pytest.raises(ValueError, match="cannot rename folders"):
            job(spark, f"{tmp_path}/no-tables", out="s3a://made-up-bucket/studies")
