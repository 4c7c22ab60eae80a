"""Monthly CSV and Parquet deliveries: differing headers, strict values, damaged files."""

from __future__ import annotations

import datetime as dt

import pytest

from panelforge.sources.deliveries import DamagedDelivery, load_deliveries, loaded_panel
from panelforge.sources.ingest import NoMonthLoaded
from panelforge.sources.monthly_files import read_monthly_files
from panelforge.sources.tables import DEPOSIT_FEED, SCHEMAS, SchemaMismatch

LOADED = "2019-08-03 10:00:00.123456"
STAMP = dt.datetime(2019, 8, 3, 10, 0, 0, 123456)


def _deliver(folder, **files: str) -> str:
    for name, text in files.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return f"{folder}/dep_m*.csv"


def test_files_with_missing_and_reordered_columns_form_one_panel(spark, tmp_path):
    pattern = _deliver(
        tmp_path, dep_m7=f'cust_no,C1,C2,loaded_at\n a ,1.5,2,{LOADED}\n"b, ""x""\r\ny",NaN, ,{LOADED}\n,,3,{LOADED}\n',
        dep_m1=f"loaded_at,C1,cust_no\n{LOADED},7,a\n{LOADED},7,a\n", dep_m2_1=f"cust_no,loaded_at\nz,{LOADED}\n", dep_m2_2=f"cust_no,loaded_at\ny,{LOADED}\n", dep_m3="cust_no,loaded_at\n")
    panel = read_monthly_files(spark, pattern, DEPOSIT_FEED)
    assert panel.columns == ["cust_no", "month", "period", "C1", "C2", "loaded_at"]
    assert [f.dataType for f in panel.drop("period").schema] == [f.dataType for f in SCHEMAS["deposit_snapshots"]]
    assert sorted(map(tuple, panel.collect()), key=repr) == sorted([
        (" a ", 7, 7, 1.5, 2.0, STAMP), ('b, "x"\r\ny', 7, 7, None, None, STAMP), (None, 7, 7, None, 3.0, STAMP),
        ("a", 1, 13, 7.0, None, STAMP), ("a", 1, 13, 7.0, None, STAMP), ("z", 2, 14, None, None, STAMP), ("y", 2, 14, None, None, STAMP)], key=repr)


@pytest.mark.parametrize("row, named", [
    (f"a,many,1,{LOADED}", ["dep_m7.csv", "C1", "many"]), (f"a,1,1,{LOADED[:10]} 25:00", ["dep_m7.csv", "loaded_at", "25:00"]), ("a,1,1,2019/13/1", ["dep_m7.csv", "loaded_at"])])
def test_a_value_that_does_not_fit_is_an_error_that_names_its_place(spark, tmp_path, row, named):
    pattern = _deliver(tmp_path, dep_m7=f"cust_no,C1,C2,loaded_at\n{row}\n")
    with pytest.raises(Exception) as error:
        read_monthly_files(spark, pattern, DEPOSIT_FEED).collect()
    assert all(part in str(error.value) for part in named)


def test_unknown_headers_and_names_are_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_monthly_files(spark, f"{tmp_path}/dep_m*.csv", DEPOSIT_FEED)
    for i, files in enumerate([{"dep_m7": "cust_no,C9,loaded_at\n"}, {"dep_m7": "C1,loaded_at\n"}, {"dep_mx": "cust_no,loaded_at\n"}]):
        (tmp_path / str(i)).mkdir()
        with pytest.raises(SchemaMismatch):
            read_monthly_files(spark, _deliver(tmp_path / str(i), **files), DEPOSIT_FEED)


def test_damaged_files_are_reported_and_taken_in_later(spark, tmp_path):
    months = {m: spark.createDataFrame([(f"c{i}", m, float(i), None, STAMP) for i in range(100 * m)], SCHEMAS["deposit_snapshots"]) for m in (7, 8, 9)}
    whole = {}
    for m, rows in months.items():
        rows.coalesce(1).write.parquet(f"{tmp_path}/{m}")
        whole[m] = next((tmp_path / str(m)).glob("part-*")).read_bytes()
    place, store, pattern = (lambda m: tmp_path / f"dep_m{m}.parquet"), str(tmp_path / "store"), f"{tmp_path}/dep_m*.parquet"
    place(7).write_bytes(whole[7])
    place(8).write_bytes(whole[8][:len(whole[8]) // 2])
    place(9).write_bytes(b"")
    load = lambda months=(7, 8, 9, 10), **more: [tuple(r)[1:] for r in load_deliveries(spark, pattern, DEPOSIT_FEED, months, store, **more).collect()]
    with pytest.raises(DamagedDelivery, match="dep_m8"):
        load()
    with pytest.raises(NoMonthLoaded):
        load((8, 9), tolerate_damaged=True)
    assert load(tolerate_damaged=True) == [(7, "loaded", 700), (8, "damaged", 0), (9, "damaged", 0), (10, "missing", 0)]
    place(8).write_bytes(whole[8])
    place(9).write_bytes(whole[9])
    assert load() == [(7, "loaded", 700), (8, "loaded", 800), (9, "loaded", 900), (10, "missing", 0)]
    versions = {m: len(list((tmp_path / "store" / f"month-{m}").glob("version=*/_SUCCESS"))) for m in months}
    assert versions[8] == versions[9] == 1 and load() == load()
    assert len(list((tmp_path / "store" / "month-7").glob("version=*/_SUCCESS"))) == versions[7]
    panel = loaded_panel(spark, DEPOSIT_FEED, store)
    assert panel.count() == 2400 and panel.exceptAll(months[7].union(months[8]).union(months[9])).isEmpty()
