"""Late values are applied to annotated files without changing any other byte. All files are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from kerbside.cli import main
from kerbside.operators.checks import DataQualityError
from kerbside.plans.sheets import corrections
from kerbside.plans.sheets.corrections import correct_files
from kerbside.sources.named_files import publish_files
from tests.builders import collect_sorted_rows, table, write_tables
from tests.examples import ONE_SITE, at, to_numbered_rows, measured

CORRECTION_SCHEMA = (
    "site_id bigint, datetime timestamp_ntz, measure string, value double"
)

# File name -> (content template, original placeholder values, corrected placeholder values).
FILES = {
    "site_1 (Müller).csv": (
        b'\xef\xbb\xbf"note";"datetime";"CO";"NO2"\r\n'
        b'"a;""b""\r\n\n#2 gepr\xc3\xbcft ";"2025-10-20 00:00:00";"%b";"01,50"\r\n\r\n'
        b'"2025-10-20 00:00:00";" 2025-10-20T01:30 ";n/a;%b',
        (b"1", b""),
        (b"2,5", b"7,0"),
    ),
    "site_id=2/week.CSV": (
        b'datetime;pipe 5";NO2;CO;CO\n2025-10-20;Stra\xdfe \x00;;%b;9;surplus\n2025-10-20%b\njunk;;1;1\n',
        (b"", b""),
        (b"-3,0", b";;;-3,0"),
    ),
    "site_3.csv": (b"datetime;CO\n2025-10-20 00:00:00;%b\n", (b"4,0",), (b"4,0",)),
    "site_4.csv": (b"datetime;CO\n2025-10-20 00:00:00;%b\n", (b"1",), (b"1",)),
    "site_1.txt": (b"datetime;CO\n2025-10-20 00:00:00;%b\n", (b"1",), (b"1",)),
}
NEW_VALUES = [
    (1, at(0), "CO", 2.5),
    (1, at(1), "NO2", 7.0),
    (1, at(1), "TA", 8.0),
    (1, at(2), "CO", 9.0),
    (2, at(0), "CO", -3.0),
    (3, at(0), "CO", 4.0),
    (4, at(0), "CO", None),
    (5, at(0), "CO", 5.0),
]
ORIGINAL_CONTENTS = {name: template % old for name, (template, old, _) in FILES.items()}
CORRECTED_CONTENTS = {
    name: template % new for name, (template, _, new) in FILES.items()
}


@pytest.fixture
def folder(tmp_path):
    for name, content in ORIGINAL_CONTENTS.items():
        (tmp_path / "weeks" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "weeks" / name).write_bytes(content)
    return tmp_path / "weeks"


def snapshot_files(folder, snapshot_fn=Path.read_bytes):
    return {
        str(file.relative_to(folder)): snapshot_fn(file)
        for file in folder.rglob("*")
        if file.is_file()
    }


def run_corrections(spark, folder, values=NEW_VALUES):
    return correct_files(
        str(folder), table(spark, CORRECTION_SCHEMA, values), f"{folder.parent}/report"
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_updates_only_corrected_cells_and_rerun_is_noop(request, session, folder):
    spark = request.getfixturevalue(session)
    original_inodes = snapshot_files(folder, lambda file: file.stat().st_ino)
    report = run_corrections(spark, folder)
    inodes = snapshot_files(folder, lambda file: file.stat().st_ino)
    assert snapshot_files(folder) == CORRECTED_CONTENTS
    changed_files = [
        name for name in FILES if ORIGINAL_CONTENTS[name] != CORRECTED_CONTENTS[name]
    ]
    assert [
        name for name in FILES if inodes[name] != original_inodes[name]
    ] == changed_files
    assert collect_sorted_rows(report.rewritten) == [
        (f"file:{folder}/{name}",) for name in changed_files
    ]
    assert collect_sorted_rows(report.rows, "site_id", "corrected_cells") == [
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 1),
        (3, 1),
    ]
    assert collect_sorted_rows(report.unplaced, "value", "reason") == [
        (5, "no_row"),
        (8, "no_column"),
        (9, "no_row"),
    ]

    assert run_corrections(spark, folder).rewritten.isEmpty()
    assert snapshot_files(folder, lambda file: file.stat().st_ino) == inodes


def test_interrupted_correction_is_atomic_per_file_and_completes_on_rerun(
    spark, folder
):
    def publish_one_then_fail(files):
        publish_files(files.where(col("path").endswith(".CSV")))
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(corrections, "publish_files", publish_one_then_fail)
        run_corrections(spark, folder)
    assert snapshot_files(folder) == ORIGINAL_CONTENTS | {
        "site_id=2/week.CSV": CORRECTED_CONTENTS["site_id=2/week.CSV"]
    }
    assert (
        run_corrections(spark, folder).rewritten.count() == 1
        and snapshot_files(folder) == CORRECTED_CONTENTS
    )


def test_rejects_duplicate_correction_keys(spark, folder):
    with pytest.raises(DataQualityError, match="repeated keys in the new values"):
        run_corrections(spark, folder, [*NEW_VALUES, (1, at(0), "CO", 0.0)])
    assert snapshot_files(folder) == ORIGINAL_CONTENTS


def test_correct_command_uses_mean_of_file_means(spark, folder, tmp_path, capsys):
    late_readings = [
        measured(at(1), value, file=file)
        for value, file in [(1, "a"), (3, "a"), (8, "b")]
    ]
    input_dir = write_tables(
        tmp_path,
        sites=ONE_SITE,
        env_readings=to_numbered_rows(*late_readings, measured(at(9), 1)),
    )
    assert main(["correct", "--files", str(folder), "--data", input_dir]) == 0
    assert snapshot_files(folder)["site_1 (Müller).csv"].endswith(b";n/a;5,0")
    stdout = capsys.readouterr().out
    assert "1 rewritten files" in stdout and "1 values without a row" in stdout
