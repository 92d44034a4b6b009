"""Publishing delivered CSV files to written output. All companies are made up for the tests."""

from __future__ import annotations
from ownership_spark.sources.csv_files import read_exports


def drop(folder) -> str:
    """Two files that differ in encoding, delimiter and header order; one name holds a line break."""
    folder.mkdir()
    (folder / "companies-20230101-1.csv").write_text('company_number,jurisdiction_code,name\n0101,gb, Alder Mills \n ,gb,Unnumbered\n0303,gb,"Say ""Oak""",surplus\n')
    (folder / "companies-20230101 2.csv").write_bytes('name;jurisdiction_code;company_number\n"Zoë\nÅker";se;0202\nBirch;se;0404\n'.encode("latin-1"))
    return str(folder)


def test_each_file_is_read_by_its_own_format(spark, tmp_path):
    rows = read_exports(spark, drop(tmp_path / "drop")).select("file_name", "line_no", "company_number", "name").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == [
        ("companies-20230101 2.csv", 2, "0202", "Zoë\nÅker"),
        ("companies-20230101 2.csv", 3, "0404", "Birch"),
        ("companies-20230101-1.csv", 2, "0101", "Alder Mills"),
        ("companies-20230101-1.csv", 3, None, "Unnumbered"),
        ("companies-20230101-1.csv", 4, "0303", 'Say "Oak"'),
    ]
