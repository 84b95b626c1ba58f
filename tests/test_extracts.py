import pytest

from hackney.plans.feeds import load_neighborhood_air_quality
from hackney.sources.extracts import scan_csv

COLUMNS = {"code": "string", "name": "string", "pm25_avg": "double"}


def test_headers_are_matched_by_name_and_texts_kept(spark, tmp_path):
    path = tmp_path / "extract.csv"
    path.write_text('Name,PM25 (avg),Code\n" a, ""b""\r\nc ",1.5,A1\n"",,\\N\n', newline="", encoding="utf-8")
    assert [tuple(r) for r in scan_csv(spark, str(path), COLUMNS).collect()] == [("A1", ' a, "b"\r\nc ', 1.5), ("\\N", None, None)]


@pytest.mark.parametrize("text", ["Name,Code\na,b\n", "Name,Code,PM25_avg,More\na,b,1,2\n"])
def test_other_columns_are_refused(spark, tmp_path, text):
    (tmp_path / "extract.csv").write_text(text)
    with pytest.raises(ValueError, match="columns"):
        scan_csv(spark, str(tmp_path / "extract.csv"), COLUMNS)


@pytest.mark.parametrize("record", ["a,b", "a,b,c", "a,b,1,2"])
def test_malformed_records_fail(spark, tmp_path, record):
    (tmp_path / "extract.csv").write_text(f"Name,Code,PM25_avg\nx,y,1\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        scan_csv(spark, str(tmp_path / "extract.csv"), COLUMNS).collect()


def test_neighborhood_air_quality_is_filled(spark, tmp_path):
    lines = ["NTACode,NTA_Name,PM25 (avg),NO2_avg,Traffic/Density,Building_Emissions,Industrial_Area_pct"]
    lines += [f'N{i},"Place, {i} ",{7 + i / 10},{10 + i},{i % 3},{"" if i == 4 else i * i},' for i in range(12)]
    (tmp_path / "extract.csv").write_text("\n".join([*lines, "N99,,,1,1,1,"]) + "\n")
    found = {r["ntacode"]: r for r in load_neighborhood_air_quality(spark, str(tmp_path / "extract.csv"), str(tmp_path / "out")).collect()}
    assert len(found) == 13 and found["N3"]["nta_name"] == "Place, 3 " and found["N99"]["nta_name"] == "UNKNOWN"
    assert found["N5"]["pm25_avg"] == 7.5 and found["N4"]["building_emissions"] is not None and found["N99"]["pm25_avg"] is not None
    assert all(r["industrial_area_pct"] is None for r in found.values())
