"""Large CSV files are split across tasks and yield the same records as a whole-file read. All data is synthetic."""

import io
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillwatch.session import setting
from tillwatch.sources import csv_records, csv_tree, schemas
from tillwatch.sources.csv_tree import CsvTree
from tillwatch.sources.file_tree import FileTree, extract_archive
from tillwatch.sources.tables import Tables, read_table

SIMPLE_CSV = "id,note\n" + "".join(f'{n},5" disk\n' for n in range(2_000))
EDGE_CASE_CSV = 'id,note\r\n1,"two\r\nlines, ""quoted"""\r\n\r\n2,"x\ny"\r\n,\r\n3, plain \r\n4\r\n5,a,surplus\r\n'


@pytest.fixture(autouse=True)
def small_splits(spark):
    with setting(spark, "spark.sql.files.maxPartitionBytes", 8_000):
        yield


def all_records(tree: CsvTree) -> list[tuple]:
    rows = tree.records().where("place IS NOT NULL").collect()
    return sorted(
        (path, position, header, (fields + [""] * 9)[: len(header)])
        for path, header, position, fields in rows
    )


def test_split_read_matches_whole_file_read(spark, tmp_path, monkeypatch):
    contents = {
        "big [1] 50%+é/a.csv": SIMPLE_CSV,
        "day=1/a.csv": '\ufeff\r\n\nnote,id,extra\r\n"a,b",1\r\n\r\n\n  \r\nlone\rreturn,2,,surplus',
        "_folder/{tangled}.csv": EDGE_CASE_CSV,
        "wide.csv": 'a,b,c\n1,"\n",3\n',
        "broken_header.csv": '"two\nlines",b\n1,2\n',
        "header_only.csv": "a,b\n",
        "_hidden.csv": "a\n1\n",
        "at 10:30.csv": "a\n2\n",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    tree = CsvTree(FileTree.walk(spark, str(tmp_path)))
    expected = all_records(tree)
    monkeypatch.setattr(csv_tree, "WHOLE_FILE_BYTES", 0)
    assert all_records(tree) == expected and len(expected) == 2_013
    assert tree.records().select("file_path", "header").distinct().count() == len(
        contents
    )
    lines_df = csv_records._read_lines(spark, str(tmp_path), ["big [1] 50%+é/a.csv"])
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 2


def split_csv_records(content: bytes) -> list[str]:
    text = content.decode().removeprefix("\ufeff")
    return list(
        filter(None, re.findall(csv_records.RECORD.replace(r"\z", r"\Z"), text))
    )


@settings(deadline=None, max_examples=1_000)
@given(st.text('aé,""\r\n\n\ufeff', max_size=40), st.integers(1, 12))
def test_chunking_preserves_all_records(text, chunk_bytes):
    expected = split_csv_records(text.encode())
    records = []
    for record_offset, chunk in csv_records.cut_between_records(
        chunk_bytes, io.BytesIO(text.encode())
    ):
        assert (
            record_offset == len(records)
            and split_csv_records(chunk)[:1] == expected[:1]
        )
        records += split_csv_records(chunk)[1:]
    assert records == expected[1:]


def test_chunk_size_is_bounded_and_unclosed_quote_raises(monkeypatch):
    assert (
        max(
            len(chunk)
            for _, chunk in csv_records.cut_between_records(
                500, io.BytesIO(SIMPLE_CSV.encode())
            )
        )
        < 550
    )
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 1_000)
    with pytest.raises(ValueError, match="never closed"):
        list(
            csv_records.cut_between_records(
                500, io.BytesIO(b'a,b\n1,"open\n' + b"2,x\n" * 1_000)
            )
        )


def test_large_files_with_special_names_are_parsed_in_parallel(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "at 10:30.csv").write_text(SIMPLE_CSV)
    (tmp_path / "_tangled.csv").write_bytes(f"\ufeff{EDGE_CASE_CSV * 100}".encode())
    tree = CsvTree(FileTree.walk(spark, str(tmp_path)))
    expected = all_records(tree)
    monkeypatch.setattr(csv_tree, "WHOLE_FILE_BYTES", 500)
    monkeypatch.setattr(csv_tree, "PIECE_BYTES", 500)
    assert all_records(tree) == expected and len(expected) == 2_699
    task_counts_df = (
        tree.records()
        .select("file_path", F.spark_partition_id())
        .distinct()
        .groupBy("file_path")
        .count()
    )
    assert [n_tasks > 1 for _, n_tasks in task_counts_df.collect()] == [True, True]


def test_landing_transactions_match_for_split_and_whole_file_reads(
    spark, small_dir, tmp_path, monkeypatch
):
    extract_archive(Tables(spark, small_dir).landing_files, str(tmp_path))
    tree = CsvTree(FileTree.walk(spark, str(tmp_path))).named("card_tx.csv")
    expected = tree.typed_records(
        schemas.LABELLED_TRANSACTIONS, keep=["place"]
    ).toArrow()
    monkeypatch.setattr(csv_tree, "WHOLE_FILE_BYTES", 0)
    assert_same_rows(
        tree.typed_records(schemas.LABELLED_TRANSACTIONS, keep=["place"]), expected
    )


def test_only_files_with_multiline_records_are_read_unsplit(spark, tmp_path):
    table_dir = tmp_path / "table.csv"
    table_dir.mkdir()
    (table_dir / "plain.csv").write_text(SIMPLE_CSV)
    assert read_table(spark, str(table_dir)).rdd.getNumPartitions() > 2

    (table_dir / "with break.csv").write_text('id,note\n-1,"two\nlines"\n')
    df = read_table(spark, str(table_dir))
    assert df.dtypes == [("id", "int"), ("note", "string")]
    assert dict(df.groupBy("note").count().collect()) == {
        '5" disk': 2_000,
        "two\nlines": 1,
    }
    assert df.where("id >= 0").select(F.spark_partition_id()).distinct().count() > 2
