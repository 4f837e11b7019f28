"""Reading and writing pipe-delimited files. All file contents are synthetic, and many are deliberately malformed."""

import gzip
from pathlib import Path
from urllib.parse import unquote

import pytest
from namebridge.functions.delimited import NULL_MARKERS
from namebridge.queries import files, profiling
from namebridge.sources.delimited import DelimitedFiles, read_delimited, write_delimited
from namebridge.sources.tables import read_table
from namebridge.sources.versions import Versions
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    frame,
    random_texts,
    read_rows,
    collect_rows,
    write_tables,
)

SOURCE_SCHEMA = {"test_index": "bigint", "name": "string"}
FILE_SCHEMA = "file_id bigint, file_text string"
LINK_SCHEMA = "test_index bigint, company_id bigint"


def write_text_file(path: Path, text: str) -> str:
    path.write_bytes(text.encode())
    return str(path)


def read_part_files(directory: str | Path) -> str:
    return "".join(path.read_text() for path in sorted(Path(directory).glob("part-*")))


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    path = write_text_file(
        tmp_path / "source.csv",
        '\ufeffname|town|test_index\r\n"A ""B"" | C"|x|1\r\nNA||2\r\n||3',
    )
    assert_rows_equal(
        read_delimited(spark, path, SOURCE_SCHEMA),
        [(1, 'A "B" | C'), (2, None), (3, None)],
    )
    assert_rows_equal(
        read_delimited(spark, path, SOURCE_SCHEMA, missing=("",)),
        [(1, 'A "B" | C'), (2, "NA"), (3, None)],
    )


@pytest.mark.parametrize(
    "text",
    ["test_index|title\n1|x\n", "test_index,name\n1,x\n", "TEST_INDEX|name\n1|x\n", ""],
)
def test_rejects_file_missing_required_column(spark, tmp_path, text):
    with pytest.raises(ValueError, match="lacks the column"):
        read_delimited(
            spark, write_text_file(tmp_path / "source.csv", text), SOURCE_SCHEMA
        )


def test_accepts_integer_ids_formatted_as_decimals(spark, tmp_path):
    path = write_text_file(
        tmp_path / "source.csv", "test_index|name\n9007199254740993.0|x\n-1.0|y\n"
    )
    assert_rows_equal(
        read_delimited(spark, path, SOURCE_SCHEMA), [(2**53 + 1, "x"), (-1, "y")]
    )


@pytest.mark.parametrize(
    "record, reason",
    [
        ("1.5|x", "record 2, or an id that is not an integer"),
        ("|x", "no key in record 2"),
        ("2|Alpha|Beta Holding", "more fields in record 2"),
        ('2|"Alpha', "quote in record 2 that is never closed"),
    ],
)
def test_rejects_file_with_malformed_record(spark, tmp_path, record, reason):
    with pytest.raises(ValueError, match=reason):
        read_delimited(
            spark,
            write_text_file(
                tmp_path / "source.csv", f"test_index|name\n1|a\n{record}\n3|b\n"
            ),
            SOURCE_SCHEMA,
        )


def test_files_load_atomically_regardless_of_split_boundaries(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "9")
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    fragments = [*'"|\n\ra', '""', '\n7|"', '"\r\n8|', '\n9|"b\n\nc"', "\r1|x"]
    headers = ["", "test_index|name\n", '\ufeff"test_index"|name|"x\ny"']
    texts = [
        header + body
        for header in headers
        for body in random_texts(fragments, 100, longest=5)
    ]
    (tmp_path / "in box").mkdir()
    for file_id, text in enumerate(texts):
        write_text_file(tmp_path / "in box" / str(file_id), text)
    report = files.load_source_files(session, f"{tmp_path}/in box", f"{tmp_path}/work")
    assert report.where("NOT byte_count <=> valid_bytes").isEmpty()
    report = collect_rows(report.drop("byte_count", "valid_bytes"))
    expected = [
        (file_id, *brute_force.load_file(text)) for file_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        [(int(Path(file).name), *rest) for file, *rest in report], expected
    )
    assert len({row[1] for row in expected}) == 6
    version = Versions(spark, f"{tmp_path}/work/source_files").current()
    assert version.table("quarantine").rows == sum(
        row[1] != "loaded" for row in expected
    )


@pytest.mark.parametrize("split_bytes", [5, 1000])
def test_every_file_in_directory_is_loaded_or_reported(spark, tmp_path, split_bytes):
    valid_csv = "test_index|name\n1|Müller 中国\n".encode()
    compressed = gzip.compress(valid_csv)
    cases = {
        "a.csv": (valid_csv, "loaded", len(valid_csv)),
        "_b.csv": (valid_csv, "loaded", len(valid_csv)),
        ".c %41?#*[é].gz": (valid_csv, "loaded", len(valid_csv)),
        "_deep/.er/.d.crc": (b"\xef\xbb\xbf" + valid_csv, "loaded", 3 + len(valid_csv)),
        "e.csv.gz": (compressed, "loaded", len(compressed)),
        "cut.csv.gz": (compressed[:12], "not_utf8", 0),
        "empty": (b"", "empty", 0),
        "latin": (
            "test_index|name\n1|Müller\n2|Bär\n".encode("latin-1"),
            "not_utf8",
            19,
        ),
        "wide": (valid_csv.decode().encode("utf-16"), "not_utf8", 0),
        "cut": (valid_csv[:-2], "not_utf8", len(valid_csv) - 4),
        "surrogate": (valid_csv + b'2|"\xed\xa0\x80', "not_utf8", len(valid_csv) + 3),
        "long line": (valid_csv + b"2|" + "é".encode() * 1000, "record_too_long", None),
        "long record": (
            valid_csv + b'2|"' + b"xx\n" * 30 + b'"',
            "record_too_long",
            len(valid_csv) + 94,
        ),
        "long and open": (
            valid_csv + b'2|"' + b"xx\n" * 30,
            "unclosed_quote",
            len(valid_csv) + 93,
        ),
        "_SUCCESS": (b"", "marker", 0),
        ".a.csv.crc": (b"crc\0\xff", "marker", 4),
        "_temporary/0/part-0": (valid_csv, "unfinished", None),
    }
    for name, (content, _, _) in cases.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    report = files.load_source_files(
        session, f"{tmp_path}/in", f"{tmp_path}/work", max_record_bytes=64
    ).collect()
    actual = {
        unquote(row.file).split("/in/")[1]: (
            row.byte_count,
            row.status,
            row.valid_bytes,
        )
        for row in report
    }
    assert actual == {
        name: (len(content), *expected) for name, (content, *expected) in cases.items()
    }
    version = Versions(spark, f"{tmp_path}/work/source_files").current()
    assert_rows_equal(
        version.table("records").frame.drop("file"), [(1, "Müller 中国")] * 5
    )
    assert version.table("quarantine").rows == 10


def test_rejects_missing_or_non_utf8_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_delimited(spark, f"{tmp_path}/source.csv", SOURCE_SCHEMA)
    (tmp_path / "source.csv").write_bytes(
        "test_index|name\n1|Müller\n".encode("latin-1")
    )
    with pytest.raises(ValueError, match="not UTF-8 after its first 19 bytes"):
        read_delimited(spark, f"{tmp_path}/source.csv", SOURCE_SCHEMA)


@pytest.mark.parametrize("line_ends", ["\r\n", "\r", ""])
def test_names_round_trip_through_write_and_read(spark, tmp_path, line_ends):
    names = [
        None,
        *NULL_MARKERS,
        *random_texts(
            [*line_ends, *"a\"|\\ \t#,'é\0", "\ufeff", "𐐨"], 20_000, longest=6
        ),
    ]
    write_delimited(
        frame(spark, enumerate(names, 2**62), "test_index bigint, name string"),
        f"{tmp_path}/out",
    )
    expected = enumerate(
        (None if name in NULL_MARKERS else name for name in names), 2**62
    )
    assert_rows_equal(read_delimited(spark, f"{tmp_path}/out", SOURCE_SCHEMA), expected)


@pytest.mark.parametrize("name", ['a|"b"', 'a\r\n"b"\n'])
def test_large_file_is_read_in_multiple_splits(spark, tmp_path, name):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    escaped = name.replace('"', '""')
    path = write_text_file(
        tmp_path / "source.csv",
        "test_index|name\n" + "".join(f'{n}|"{escaped}"\n' for n in range(500)),
    )
    result = DelimitedFiles.parse(session, path, SOURCE_SCHEMA)
    assert result.parsed.select("place.split").distinct().count() > 2
    assert_rows_equal(result.records().drop("file"), [(n, name) for n in range(500)])


def test_column_order_is_resolved_per_file(spark, tmp_path):
    write_text_file(tmp_path / "a.csv", "test_index|name\n1|2\n")
    write_text_file(tmp_path / "b.csv", "name|test_index\n3|4\n")
    assert_rows_equal(
        read_delimited(spark, str(tmp_path), SOURCE_SCHEMA), [(1, "2"), (4, "3")]
    )
    assert_rows_equal(
        read_delimited(spark, f"{tmp_path}/b*", SOURCE_SCHEMA), [(4, "3")]
    )


def test_profiles_register_from_delimited_file(spark, data_dir, tmp_path):
    rows = [
        row for row in read_rows(data_dir, "companies") if row[1] not in NULL_MARKERS
    ]
    tables_dir = write_tables(tmp_path, companies=rows)
    write_delimited(read_table(spark, tables_dir, "companies"), f"{tmp_path}/text")
    file_profile = profiling.profile_companies(
        spark, "", companies_file=f"{tmp_path}/text"
    )
    assert_rows_equal(
        file_profile, collect_rows(profiling.profile_companies(spark, tables_dir))
    )


def test_name_files_are_validated_stored_and_quarantined(spark, data_dir, tmp_path):
    name_files = read_rows(data_dir, "name_files")
    headers = [
        (file_id, *brute_force.check_header(text)) for file_id, _, text in name_files
    ]
    records = [
        (file_id, *record)
        for file_id, _, text in name_files
        for record in brute_force.parse_file(text)
    ]
    assert_rows_equal(files.check_file_headers(spark, data_dir), headers)
    assert_rows_equal(files.read_name_files(spark, data_dir, str(tmp_path)), records)

    version = Versions(spark, f"{tmp_path}/deliveries").current()
    assert_rows_equal(
        version.table("records").frame,
        [record[:4] for record in records if record[4] == "ok"],
    )
    rejected = [
        (file_id, record_number, status)
        for file_id, record_number, _, _, status in records
        if status != "ok"
    ]
    rejected += [
        (file_id, None, status)
        for file_id, status, *_ in headers
        if status != "accepted"
    ]
    quarantine = version.table("quarantine").frame
    assert_rows_equal(quarantine.drop("text"), rejected)
    assert {("bad_key", "1.0|x"), ("too_many_fields", "x|1|2|3")} <= set(
        collect_rows(quarantine.select("reason", "text"))
    )
