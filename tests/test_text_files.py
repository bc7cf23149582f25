"""Text round-trips exactly regardless of input splits, and failures leave no partial output."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from studyloom.plans.scans import ingest_folders
from studyloom.runtime import storage
from studyloom.runtime.lineage import get_shared_folder
from studyloom.sources.text_files import (
    read_first_lines,
    read_lines,
    scan_lines,
    skim_lines,
)
from tests.support import (
    LOW_LIMITS_CONF,
    to_multiset,
    get_physical_plan,
    read_files,
    session_settings,
    write_files,
)

LINES = {
    "big/a.txt": [f"{n}|é😀" + "x" * (n % 40) for n in range(400)],
    "big/sub/b.gz": ["", "#kept|", "", "ends\r"],
    "small/a.txt": ["only"],
}
TEXTS = {path: "".join(f"{line}\n" for line in lines) for path, lines in LINES.items()}


def test_failed_swap_restores_previous_folder(tmp_path, monkeypatch):
    write_files(tmp_path, {"new/a.txt": "new\n", "study/a.txt": "earlier\n"})
    original_move = storage.move

    def fail_on_new_folder(source, target):
        if source.endswith("/new"):
            raise OSError("made-up failure")
        original_move(source, target)

    monkeypatch.setattr(storage, "move", fail_on_new_folder)
    with pytest.raises(OSError, match="made-up failure"):
        storage.swap_into_place(
            *(
                f"file:{tmp_path}/{name}"
                for name in ("new", "study", "parked", "retired")
            )
        )
    assert read_files(tmp_path) == {"new/a.txt": "new\n", "study/a.txt": "earlier\n"}


def test_ingest_numbers_lines_across_splits_and_is_idempotent(spark, tmp_path):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    recognised = {
        (7, "data_CNA.txt", "cna"): LINES["big/a.txt"],
        (7, "_my data.seg", "seg"): ["x" * 1000, *LINES["big/sub/b.gz"]],
        (7, "data_fusions.txt", "fusions"): [f"{bom}kept", *LINES["big/a.txt"][:30]],
        (9, "100% data+.seg", "seg"): [f"{bom}kept"],
        (9, "a:b [data] é.seg", "seg"): ["awkward"],
        (-8, "case_lists/cases_all.txt", "cases_all"): ["", ""],
    }
    files = {
        f"{source_id}/{name}": "\n".join([*lines, ""])
        for (source_id, name, _), lines in recognised.items()
    }
    ignored = {
        "7/data_sv.txt": "",
        "7/old/data_CNA.txt": "x\n",
        "notes/data_CNA.txt": "x\n",
    }
    write_files(tmp_path / "in", files | ignored)
    expected = [
        (*file_key, line_no, line.replace("|", "\t"))
        for file_key, lines in recognised.items()
        for line_no, line in enumerate(lines, 1)
    ]
    for limits in ({}, LOW_LIMITS_CONF | {"spark.sql.files.maxPartitionBytes": "500"}):
        with session_settings(spark, limits):
            assert to_multiset(
                ingest_folders(spark, f"{tmp_path}/in", f"{tmp_path}/out")
            ) == to_multiset(expected)


def test_multi_scan_read_returns_each_line_once_per_listing_entry(spark, tmp_path):
    texts = {
        f"{n}.txt": "".join(f"{n}.{k}\n" for k in range(1, n + 1)) for n in range(6)
    }
    write_files(tmp_path, texts)
    listing_rows = [
        (name, f"file:{tmp_path}/{name}", len(text)) for name, text in texts.items()
    ]
    listing_rows.append(("again", *listing_rows[2][1:]))
    listing_df = spark.createDataFrame(
        listing_rows, "name string, path string, size_bytes long"
    )
    expected = [(f"{n}.txt", k, f"{n}.{k}") for n in range(6) for k in range(1, n + 1)]
    expected += [("again", 1, "2.1"), ("again", 2, "2.2")]
    assert to_multiset(read_lines(listing_df, files_per_scan=2)) == to_multiset(
        expected
    )


def test_ingest_accepts_missing_trailing_newline_and_replaces_invalid_utf8(
    spark, tmp_path
):
    (tmp_path / "1").mkdir()
    (tmp_path / "1" / "data_sv.txt").write_bytes(b"not \xff UTF-8\nend")
    lines_df = ingest_folders(spark, str(tmp_path)).select("line_no", "line")
    assert to_multiset(lines_df) == to_multiset(
        [(1, "not \N{REPLACEMENT CHARACTER} UTF-8"), (2, "end")]
    )


def test_ingest_writes_lines_only_to_output_table(spark, tmp_path):
    write_files(
        tmp_path, {"in/1/data_sv.txt": "".join(f"{n**7:x}\n" for n in range(50_000))}
    )
    size_before = storage.get_folder_size(get_shared_folder(spark))
    assert ingest_folders(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 50_000
    assert storage.get_folder_size(get_shared_folder(spark)) - size_before < 20_000


def test_scan_raises_if_file_changes_between_line_counting_and_numbering(
    spark, tmp_path
):
    write_files(tmp_path, {"a.txt": "one\n"})
    listing_df = spark.createDataFrame(
        [(f"file:{tmp_path}/a.txt", 4)], "path string, size_bytes long"
    )
    for lines_df in scan_lines(listing_df):
        write_files(tmp_path, {"a.txt": "1\n2\n"})
        with pytest.raises(PySparkException, match="has changed"):
            lines_df.collect()


def create_listing_df(spark, folder, texts):
    write_files(folder, texts)
    listing_rows = [
        (name, f"file:{folder}/{name}", len(text.encode()))
        for name, text in texts.items()
    ]
    return spark.createDataFrame(
        listing_rows, "name string, path string, size_bytes long"
    )


@pytest.mark.parametrize("limits", [{}, LOW_LIMITS_CONF])
def test_skim_lines_maps_lines_to_file_names_with_special_characters(
    spark, tmp_path, limits
):
    names = [
        "a b.txt",
        "a%20b.txt",
        "=a%2Fb/100% (x)+y,&@~.txt",
        "_hidden.txt",
        "a:b [é].txt",
    ]
    lines = {
        name: [name, "", *(f"{n}\té" * n for n in range(20)), name] for name in names
    }
    texts = {name: "\n".join(file_lines) for name, file_lines in lines.items()} | {
        "empty.txt": ""
    }
    with session_settings(spark, limits | {"spark.sql.files.maxPartitionBytes": "500"}):
        scans = skim_lines(create_listing_df(spark, tmp_path, texts), files_per_scan=3)
        actual = [tuple(row) for scan_df in scans for row in scan_df.collect()]
    assert to_multiset(actual) == to_multiset(
        [(name, None, line) for name in names for line in lines[name]]
    )


def test_read_first_lines_matches_start_of_full_scan(spark, tmp_path):
    texts = {
        "empty.txt": "",
        "blank.txt": "\n",
        "unended.txt": "\N{ZERO WIDTH NO-BREAK SPACE}one\r\ntwo",
        "blanks.txt": "\n\n\n\n",
        "wide.txt": "é" * 50_000 + "\n\n" + "😀" * 50_000 + "\nunread\n",
    }
    listing_df = create_listing_df(spark, tmp_path, texts)
    first_lines_df = read_first_lines(listing_df, F.lit(3)).drop("path", "size_bytes")
    assert to_multiset(first_lines_df) == to_multiset(
        read_lines(listing_df).where("line_no <= 3")
    )


@pytest.mark.parametrize("read", [scan_lines, skim_lines])
def test_small_files_use_single_scan_without_path_listing(spark, tmp_path, read):
    texts = {f"{n}.txt": f"{n}\n" for n in range(40)}
    [scan_df] = read(create_listing_df(spark, tmp_path, texts), files_per_scan=30)
    assert "Scan text" not in get_physical_plan(scan_df)
    assert to_multiset(scan_df.select("name", "line")) == to_multiset(
        (f"{n}.txt", str(n)) for n in range(40)
    )


@pytest.mark.parametrize("windows_text", [False, True])
def test_whole_file_and_split_reads_return_same_lines(spark, tmp_path, windows_text):
    # The invalid UTF-8 is synthetic test data.
    contents = [b"\xef\xbb\xbfa\r\n\r\nb\rc\r", b"\n\n\n", b"a\xe2\x82\n\xacb\xff\0\n"]
    for n, content in enumerate(contents):
        (tmp_path / f"{n}.txt").write_bytes(content)
    listing_rows = [
        (n, f"file:{tmp_path}/{n}.txt", len(file_bytes))
        for n, file_bytes in enumerate(contents)
    ]
    listing_df = spark.createDataFrame(
        listing_rows, "n int, path string, size_bytes long"
    )
    whole_file_lines = to_multiset(read_lines(listing_df, windows_text=windows_text))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2"}):
        assert (
            to_multiset(
                read_lines(listing_df, windows_text=windows_text, files_per_scan=2)
            )
            == whole_file_lines
        )
    assert whole_file_lines.total() == 8


def test_scan_raises_if_multi_split_file_changes_during_read(spark, tmp_path):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3"}):
        scans = scan_lines(create_listing_df(spark, tmp_path, {"a.txt": "one\n"}))
        assert next(scans).isEmpty()
        lines_df = next(scans)
        write_files(tmp_path, {"a.txt": "1\n2\n"})
        with pytest.raises(PySparkException, match="has changed"):
            lines_df.collect()
        scans.close()
