import random
import re

import pytest

from farelane.shooting.exports import load_seasons
from farelane.sources.csv_files import (
    MAX_WHOLE_FILE_BYTES,
    CsvField,
    rejected_records,
    file_name,
    read_csv_stream,
    valid_records,
    parse_csv,
    read_csv,
    rejected_lines,
)
from farelane.sources.stored_table import StoredTable
from tests.brute_force import parse_csv_records, find_csv_rejects
from tests.compare import assert_same_rows

FIELDS = [
    CsvField("Name", "name", "string"),
    CsvField("n", "n", "int"),
    CsvField("1-2.x", "share", "double"),
]
parametrize_readers = pytest.mark.parametrize(
    "limit", [MAX_WHOLE_FILE_BYTES, 0], ids=["whole files", "line by line"]
)


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@parametrize_readers
def test_parses_csv_dialect_and_rejects_malformed_records(spark, tmp_path, limit):
    # These files are synthetic and deliberately malformed.
    file_contents = {
        "plain.csv": (
            'Name,n,1-2.x\n a ,1,.25\n\n"b,""c""\r\n\r\nd","-2",NA\n'
            'Name,n,1-2.x\ne,2147483648,1\nf,1,31%\ng,1\n""'
        ),
        "odd name [1]+%20.CSV": '\ufeff\r\n"n",extra,Name\r\n007,x,"null"\r\n,,\r\n"1,204",,h\r\n',
        "unclosed.csv": 'Name,n\ni,1\nj,"2\nk,3\r\n\nl,4\n',
        "unclosed header.csv": '"Name,n\ni,1\n',
        "header only.csv": "Name,n",
        "empty.csv": "",
        "notes.txt": "Name\nignored",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())
    records_df = read_csv(spark, str(tmp_path), FIELDS, limit).withColumn(
        "file", file_name()
    )
    assert_same_rows(
        valid_records(records_df),
        [
            ("plain.csv", " a ", 1, 0.25),
            ("plain.csv", 'b,"c"\r\n\r\nd', -2, None),
            ("odd name [1]+%20.CSV", None, 7, None),
            ("odd name [1]+%20.CSV", None, None, None),
            ("unclosed.csv", "i", 1, None),
        ],
    )
    assert_same_rows(
        rejected_lines(records_df).drop("file"),
        [
            ("bad_n", 7, 7, "Name,n,1-2.x"),
            ("bad_n", 8, 8, "e,2147483648,1"),
            ("bad_share", 9, 9, "f,1,31%"),
            ("field_count", 10, 10, "g,1"),
            ("field_count", 11, 11, '""'),
            ("bad_n", 5, 5, '"1,204",,h'),
            *(
                ("unclosed_quote", 3, line_number, line)
                for line_number, line in enumerate(['j,"2', "k,3", "", "l,4"], 3)
            ),
        ],
    )
    assert rejected_records(records_df).count() == 7


@parametrize_readers
def test_read_csv_matches_stdlib_on_random_files(spark, tmp_path, tiny_splits, limit):
    rng = random.Random(4)
    expected_rows = []
    expected_rejects = []
    n_rejected = 0
    values = [
        "1",
        "-5",
        "12",
        '"7"',
        "",
        "NA",
        "0.5",
        "é",
        '"a,b"',
        '"x\ny"',
        '"\n\n""\n"',
        '""""',
        '"3\n"',
        " 1",
    ]
    for file_index in range(4):
        header = rng.sample(["Name", "n", "1-2.x", '"more\nnotes"'], rng.choice([3, 4]))
        field_counts = rng.choices([len(header), 0, 2, 5], [20, 1, 1, 1], k=400)
        records = [
            header,
            *(
                rng.choices(values, [9] * 6 + [2] * 8, k=n_fields)
                for n_fields in field_counts
            ),
        ]
        text = ["\n", "\r\n"][file_index % 2].join(map(",".join, records)) + [
            "",
            "\r\n",
            '\n"open\n1,2,3',
            "",
        ][file_index]
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
        valid, rejected = parse_csv_records(text, FIELDS)
        expected_rows = expected_rows + valid
        expected_rejects = expected_rejects + find_csv_rejects(text, FIELDS)
        n_rejected = n_rejected + rejected
    records = read_csv(spark, str(tmp_path), FIELDS, limit).collect()
    assert_same_rows(
        [row[1:4] for row in records if row.problem is None], expected_rows
    )
    rejected = [row for row in records if row.problem]
    assert_same_rows(
        [
            (*row[-3:-1], re.sub("bad_.*", "bad_value", row.problem), row.line_text)
            for row in rejected
        ],
        expected_rejects,
    )
    assert sum(row.first_line == row.line_number for row in rejected) == n_rejected


def test_rejects_all_lines_after_unclosed_quote_in_large_file(spark, tmp_path):
    lines = ['b,"2', *(f"{'x' * 90},{i}" for i in range(100_000))]
    assert (tmp_path / "large.csv").write_text(
        "\n".join(["Name,n", "a,1", *lines, ""])
    ) > MAX_WHOLE_FILE_BYTES
    records_df = read_csv(spark, str(tmp_path), FIELDS)
    assert_same_rows(valid_records(records_df).drop("file"), [("a", 1, None)])
    rejects = rejected_lines(records_df).toArrow().sort_by("line_number")
    assert rejects["line_text"].to_pylist() == lines and rejects[
        "first_line"
    ].unique().to_pylist() == [3]


def test_rejects_oversized_multiline_records_line_by_line(spark, tmp_path, tiny_splits):
    quoted_lines = [f"row,{i}" for i in range(500)]
    lines = [
        '"a',
        *quoted_lines,
        'z",1',
        '"short',
        'one",2',
        '"a',
        *quoted_lines,
        'z",3,extra',
    ]
    (tmp_path / "large.csv").write_text("\n".join(["Name,n", *lines]))
    records = read_csv(
        spark, str(tmp_path), FIELDS, whole_file_bytes=0, record_bytes=1000
    ).collect()
    assert [row.name for row in records if not row.problem] == ["short\none"]
    expected = [("too_long", 2, *line) for line in enumerate(lines[:502], 2)]
    expected += [("field_count", 506, *line) for line in enumerate(lines[504:], 506)]
    assert_same_rows([row[-4:] for row in records if row.problem], expected)


def test_stream_reads_small_and_large_files(spark, tmp_path):
    (tmp_path / "small.csv").write_text("n\n1\n")
    (tmp_path / "large.csv").write_text("Name,n\na,2\nb,3\n")
    rows = []
    writer = read_csv_stream(
        spark, str(tmp_path), files_per_batch=2, whole_file_bytes=10
    ).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: rows.extend(
            parse_csv(batch_df, FIELDS).select("name", "n").collect()
        )
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert_same_rows(rows, [(None, 1), ("a", 2), ("b", 3)])


def test_load_seasons_parses_season_from_file_name_and_writes_rejects(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for player_id, name in enumerate(
        ["1996-1997 a.csv", "2000-01 b.csv", "1999.csv", "league 2000.csv"]
    ):
        (tmp_path / "in" / name).write_text(
            f"3P_Pct_Shot,Player_ID\n.250,{player_id}\n31%,9\n"
        )
    players_df = load_seasons(spark, f"{tmp_path}/in", f"{tmp_path}/rejects")
    assert_same_rows(
        players_df.select("player_id", "season", "pct_3p", "pos"),
        [
            (0, "1996-97", 0.25, None),
            (1, "2000-2001", 0.25, None),
            (2, "1999-2000", 0.25, None),
            (3, None, 0.25, None),
        ],
    )
    rejects_df = StoredTable(spark, f"{tmp_path}/rejects").read()
    assert_same_rows(rejects_df.drop("file"), [("bad_pct_3p", 3, 3, "31%,9")] * 4)
