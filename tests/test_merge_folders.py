"""Test merging folders of text files into a study through the library API and the CLI."""

import json

import pytest
from studyloom.catalog import get_jobs
from studyloom.cli import main
from studyloom.sources.tables import SCHEMAS
from tests.small_study import DICTIONARY, INPUT_FILES, TAXONOMY
from tests.support import write_files


@pytest.fixture
def root(tmp_path):
    write_files(tmp_path, INPUT_FILES | {"tree.json": json.dumps(TAXONOMY)})
    return tmp_path


@pytest.fixture
def vocabularies(spark, root):
    dictionary_df = spark.createDataFrame(DICTIONARY, SCHEMAS["attribute_dictionary"])
    return {"taxonomy": f"{root}/tree.json", "dictionary": dictionary_df}


def test_jobs_command_lists_every_job(capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(get_jobs())
