"""Landing loses no line in silence, and exports read back as they were written."""

import uuid

import pytest

from salarium import jobs
from salarium.sources import land_raw_csv
from salarium.streaming import land_new_deliveries

HEADER = "Employer,Position,Gross"


def land(spark, folder, files, catalogued=None, **options):
    """Write made-up deliveries and land them."""
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_text(text)
    rows = [(i, name, files[name].split("\n")[0]) for i, name in enumerate(catalogued or files)]
    catalogue = spark.createDataFrame(rows, "file_id long, file_name string, header string")
    return land_raw_csv(spark, str(folder), catalogue, **options)


def test_an_uncatalogued_file_fails_by_name(spark, tmp_path):
    files = {"a.csv": f"{HEADER}\nX,TEACHER,$1\n", "late.csv": f"{HEADER}\nY,COACH,$2\n"}
    with pytest.raises(Exception, match="not in the catalogue: late.csv"):
        land(spark, tmp_path / "in", files, ["a.csv"]).collect()


@pytest.mark.parametrize("line", ["X,TEACHER,$1,000", 'X,"TEACHER\nCOACH",$1', "X,TEACHER"])
def test_a_line_that_does_not_fit_its_header_fails(spark, tmp_path, line):
    with pytest.raises(Exception, match="fit the header of a.csv"):
        land(spark, tmp_path / "in", {"a.csv": f"{HEADER}\nX,A,$5\n{line}\n"}).collect()


# Made-up deliveries in which another file is wider, or this one is narrower than usual.
UNEQUAL = [
    {"a.csv": "Position,Gross\nTEACHER,$1,000\n"},
    {"a.csv": f"{HEADER}\nY,COOK,$3,000\n", "wide.csv": f"{HEADER},Note\nX,AIDE,$5,late\n"},
    {"a.csv": f"{HEADER}\nY,COOK\n", "wide.csv": f"{HEADER},Note\nX,AIDE,$5,late\n"},
]


@pytest.mark.parametrize("files", UNEQUAL)
def test_unquoted_separators_fail_beside_files_of_other_widths(spark, tmp_path, files):
    with pytest.raises(Exception, match="fit the header of a.csv"):
        land(spark, tmp_path / "in", files).collect()


def test_files_of_other_widths_land_side_by_side(spark, tmp_path):
    files = {
        "a.csv": 'Position,Gross\nTEACHER,"$1,000"\n',
        "b.csv": f"{HEADER},Note\nX,AIDE,$5,late\n",
        "c.csv": f'{HEADER}\nY,COOK,"$3,000"\n',
    }
    rows = land(spark, tmp_path / "in", files).collect()
    assert sorted(map(tuple, rows)) == [(0, None, "TEACHER", "$1,000"), (1, "X", "AIDE", "$5"), (2, "Y", "COOK", "$3,000")]


@pytest.mark.parametrize("files", UNEQUAL)
def test_incremental_and_streaming_landing_fail_likewise(spark, tmp_path, files):
    inbox = tmp_path / "in"
    inbox.mkdir()
    for name, text in files.items():
        (inbox / name).write_text(text)
    rows = [(i, name, text.split("\n")[0]) for i, (name, text) in enumerate(files.items())]
    catalogue = spark.createDataFrame(rows, "file_id long, file_name string, header string")
    with pytest.raises(Exception, match="fit the header of a.csv"):
        jobs.land_new_files(spark, str(inbox), catalogue, into=f"landed_{uuid.uuid4().hex}").collect()
    query = land_new_deliveries(spark, str(inbox), catalogue, str(tmp_path / "bronze"), str(tmp_path / "marks"))
    with pytest.raises(Exception, match="fit the header of a.csv"):
        query.awaitTermination(120)


def test_quoted_line_breaks_when_asked_for(spark, tmp_path):
    text = f'{HEADER}\nX,"TEACHER\nCOACH","$1,000"\nX,,\n'
    rows = land(spark, tmp_path / "in", {"a.csv": text}, multi_line=True).collect()
    assert sorted(map(tuple, rows), key=str) == [(0, "X", "TEACHER\nCOACH", "$1,000"), (0, "X", None, None)]


def test_a_second_landing_replaces_the_first(spark, tmp_path):
    catalogue = spark.createDataFrame([(0, "a.csv", HEADER)], "file_id long, file_name string, header string")
    for n in (1, 2):
        folder = tmp_path / f"in{n}"
        folder.mkdir()
        (folder / "a.csv").write_text(f"{HEADER}\n" + "X,A,$5\n" * n)
        jobs.land_bronze(spark, str(folder), catalogue)
    assert spark.table("bronze").count() == 2


def test_damaged_rows_are_noticed(spark):
    good = spark.createDataFrame([(1, "A", None), (1, "A", None), (2, "", 5)], "employee_id long, role string, days int")
    same = spark.createDataFrame([(2, None, 5), (1, "A", None), (1, "A", None)], good.schema)
    jobs.check_same_rows(good, same, "roles")
    for rows in ([(2, None, 5), (1, "A", None)], [(2, None, 5), (1, "A", None), (1, None, None)]):
        with pytest.raises(ValueError, match="roles does not read back"):
            jobs.check_same_rows(good, spark.createDataFrame(rows, good.schema), "roles")


def test_an_empty_payroll(spark, tmp_path):
    raw = spark.createDataFrame([], "file_id long, Employer string, Position string, Gross string")
    raw.write.parquet(str(tmp_path / "payroll_raw.parquet"))
    row = jobs.payroll_summary_rounded(spark, str(tmp_path)).first()
    assert row["employees"] == 0


def test_layers_open_by_name(spark, data_root):
    columns = jobs.layers_by_name(spark, f"{data_root}/sf0.001").collect()
    assert len(columns) == 13
    session = spark.newSession()
    counts = {r["table_name"]: r["n_rows"] for r in columns}
    for name in jobs.LAYER_NAMES:
        assert session.sql(f"SELECT count(*) FROM {name}").first()[0] == counts[name]


def test_headers_are_looked_up_once_for_a_file(spark, tmp_path, capsys):
    land(spark, tmp_path / "in", {"a.csv": f"{HEADER}\nX,A,$5\n"}).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    for_lines, join, for_files = plan.partition("Join LeftOuter")
    assert join and "array_position" not in for_lines and "array_position" in for_files
