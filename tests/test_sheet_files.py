import random

import pyarrow as pa

from planledger.model import CELLS, DEFAULT_RUN_CONTEXT, REQUIRED_HEADERS
from planledger.plans.audits.configuration import export_live_sheet
from planledger.sources.sheet_files import read_sheet, write_sheet
from planledger.sources.store import Store
from planledger.workflows.intake import stage_sheet_files
from tests.support.tables import to_multiset, to_records


def make_edge_case_cells(count):
    """Generate synthetic cell values with characters that a CSV reader could mistake for syntax."""
    rng = random.Random(0)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "007",
        "é",
        "😀",
    ]
    values = (
        "".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(count - 3)
    )
    return [None, "", "NULL", *values]


def write_csv(path, rows, newline="\n", mark=""):
    def quote_cell(cell):
        return "" if cell is None else '"' + str(cell).replace('"', '""') + '"'

    path.parent.mkdir(parents=True, exist_ok=True)
    lines = (",".join(map(quote_cell, row)) + newline for row in rows)
    path.write_bytes((mark + "".join(lines)).encode())


def test_staging_is_lossless_and_idempotent_across_file_layouts(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store = Store(spark)
    header = ["sheet_id", "row_id", *REQUIRED_HEADERS]
    values = make_edge_case_cells(16 * 50)
    sheet1_rows = [
        (1, 1000 - index, *values[16 * index : 16 * index + 16]) for index in range(50)
    ]
    sheet2_rows = [(2, 5, *CELLS), (2, 7, *[None] * 16)]
    reordered = [["Région", *(name.upper() + " " for name in header[::-1])]]
    reordered += [["extra", *row[::-1]] for row in [*sheet2_rows, ("two", 9, *CELLS)]]
    write_csv(input_dir / "plain.csv", [header, *sheet1_rows])
    write_csv(input_dir / "copy of plain.csv", [header, *sheet1_rows])
    write_csv(
        input_dir / "more" / "reordered.csv", reordered, newline="\r\n", mark="\ufeff"
    )
    write_csv(input_dir / "short.csv", [header[:-1], (3, 1, *CELLS[:-1])])

    staged = stage_sheet_files(store, str(input_dir), DEFAULT_RUN_CONTEXT)
    columns = ["row_number", "sheet_id", "row_id", *CELLS]
    expected = [(50 - index, *row) for index, row in enumerate(sheet1_rows)]
    assert to_multiset(staged.read("import_rows"), *columns) == dict.fromkeys(
        [*expected, (1, *sheet2_rows[0]), (2, *sheet2_rows[1])], 1
    )
    (quarantined_file,) = to_records(staged.read("quarantined_files"))
    assert quarantined_file["file"].endswith("short.csv") and quarantined_file[
        "missing_columns"
    ] == ["Note"]
    (quarantined_record,) = to_records(staged.read("quarantined_records"))
    assert quarantined_record["problem"] == "no_ids" and quarantined_record["cells"][
        -2:
    ] == ["9", "two"]
    assert (
        stage_sheet_files(store, str(input_dir), DEFAULT_RUN_CONTEXT).version
        == staged.version
    )

    write_csv(input_dir / "late.csv", [header, sheet2_rows[0], (2, 6, *CELLS)])
    restaged = stage_sheet_files(store, str(input_dir), DEFAULT_RUN_CONTEXT)
    row_numbers = to_multiset(
        restaged.read("import_rows").where("sheet_id = 2"), "row_id", "row_number"
    )
    assert row_numbers == {(5, 1): 1, (6, 2): 1, (7, 3): 1}
    assert to_multiset(restaged.read("import_sheets"), "sheet_id") == {(1,): 1, (2,): 1}


def noted(sheet_id, row_id, note):
    return sheet_id, row_id, *[None] * 15, note


def test_every_record_is_staged_unchanged_or_quarantined(spark, tmp_path):
    input_dir = tmp_path / "in box"
    store = Store(spark)
    header = ["sheet_id", "row_id", *REQUIRED_HEADERS]
    write_csv(input_dir / "_under.csv", [header, noted(1, 1, "a"), noted(1, 2, "b")])
    write_csv(
        input_dir / "é 100% #[1].csv",
        [header, noted(2, 1, "x\r\ny"), noted(2, 2, "")],
        "\r\n",
    )
    other_rows = [
        noted(1, 1, "a"),
        noted(1, 2, "other"),
        (*noted(3, 1, "c"), "surplus"),
    ]
    write_csv(input_dir / "others.csv", [header, *other_rows])
    # Append two deliberately corrupt records followed by a valid one.
    with (input_dir / "others.csv").open("ab") as file:
        file.write(b'3,2,"closed"too early\n3,3,\xff\n3,4\n')

    staged = stage_sheet_files(store, str(input_dir), DEFAULT_RUN_CONTEXT)
    assert to_multiset(
        staged.read("import_rows"), "sheet_id", "row_id", "note"
    ) == dict.fromkeys(
        [(1, 1, "a"), (1, 2, "b"), (2, 1, "x\r\ny"), (2, 2, ""), (3, 4, None)], 1
    )
    assert to_multiset(
        staged.read("quarantined_records"), "record", "problem"
    ) == dict.fromkeys(
        [
            (2, "conflicting_row"),
            (3, "too_many_cells"),
            (4, "malformed"),
            (5, "encoding"),
        ],
        1,
    )

    write_csv(input_dir / "A later file.csv", [header, noted(2, 2, None)])
    restaged = stage_sheet_files(store, str(input_dir), DEFAULT_RUN_CONTEXT)
    assert to_multiset(restaged.read("import_rows")) == to_multiset(
        staged.read("import_rows")
    )
    assert (
        to_multiset(restaged.read("quarantined_records"), "problem")["conflicting_row",]
        == 2
    )


def test_staging_loads_many_files_and_quarantines_malformed_file(spark, tmp_path):
    header = ["sheet_id", "row_id", *REQUIRED_HEADERS]
    for sheet_id in range(1001):
        write_csv(tmp_path / f"{sheet_id}.csv", [header, noted(sheet_id, 1, "fine")])
    # Deliberately malformed file designed to stress the CSV parser.
    (tmp_path / "malformed.csv").write_bytes(
        b"a,b\n" + b"," * 50_000 + b'\n"' + bytes(range(256))
    )
    staged = stage_sheet_files(Store(spark), str(tmp_path), DEFAULT_RUN_CONTEXT)
    assert staged.read("import_rows").count() == 1001
    assert staged.read("quarantined_files").first().file.endswith("malformed.csv")


def test_sheet_round_trip_preserves_cell_values(spark, tmp_path):
    values = make_edge_case_cells(500)
    cells = pa.table({"hierarchy": values, "note": values[::-1]})
    write_sheet(spark.createDataFrame(cells), str(tmp_path / "sheet"))
    sheet_df = read_sheet(spark, str(tmp_path / "sheet"))
    assert sheet_df.columns == REQUIRED_HEADERS
    assert to_multiset(sheet_df, "Hierarchy", "Note") == to_multiset(cells)


def test_exported_sheet_matches_job_result(spark, odd_dir, tmp_path):
    result_df = export_live_sheet(spark, odd_dir, str(tmp_path / "export"))
    common_columns = [column for column in CELLS if column in result_df.columns]
    exported_df = read_sheet(spark, str(tmp_path / "export")).toDF(*CELLS)
    assert to_multiset(exported_df, *common_columns) == to_multiset(
        result_df, *common_columns
    )
