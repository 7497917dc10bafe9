"""CSV deliveries come back exactly, whatever their cells and column orders."""

from pyspark.sql import functions as F

from aerocast.sources import csv_files

# Made up for the test: cells that are hard to quote.
ODD = ["a,b", 'say "so"', "back\\slash", 'end\\"', "two\nlines", "\r\n", " outer ", "\t", "+007", "żółć", '"', "#", "''", ",", "\\", "a\rb"]


def test_weather_cells_come_back_exactly(spark, tmp_path):
    rows = [("007", "2020.csv", "2020-01-01T00:00:00", text, "x" if i else None) for i, text in enumerate(ODD)]
    rows += [("007", "2021.csv", "2021-01-01 05:00:00", text, None) for text in (None, "", "one", "two", "2021-01-01T25:00:00")]
    table = spark.createDataFrame(rows, "wx_station string, source_file string, DATE string, REM string, TMP string")
    table.withColumn("f", F.col("source_file")).repartition(1).write.partitionBy("f").options(**csv_files.FORMAT).csv(str(tmp_path / "w"))
    got = csv_files.read_weather_csv(spark, str(tmp_path / "w")).collect()
    assert sorted(r.REM for r in got if r.source_file == "2020.csv") == sorted(ODD)
    assert {r.wx_station for r in got} == {"007"} and all(r.report_time is not None for r in got)
    assert [r.TMP for r in got if r.source_file == "2020.csv"].count("x") == len(ODD) - 1
    # Two of five remarks are missing in the second file, and every temperature.
    assert sorted(str(r.REM) for r in got if r.source_file == "2021.csv") == ["2021-01-01T25:00:00", "None", "None", "one", "two"]


def test_a_group_missing_in_half_of_a_file_is_dropped_there(spark, tmp_path):
    (tmp_path / "a.csv").write_text("DATE,TMP,DEW,other\n2020-01-01T00:00:00,1,,x\nbad,,,x\n")
    (tmp_path / "b.csv").write_bytes(b'\xef\xbb\xbfTMP,"DATE"\r\n"1\r\n2",2020-01-01T00:00:00\r\n3,2020-13-01T00:00:00\r\n')
    got = csv_files.read_weather_csv(spark, str(tmp_path)).select("report_time", "TMP", "DEW").collect()
    assert sorted(map(str, ((str(r.report_time), r.TMP, r.DEW) for r in got))) == sorted(map(str, [
        ("2020-01-01 00:00:00", None, None), ("None", None, None), ("2020-01-01 00:00:00", "1\r\n2", None), ("None", "3", None)]))
    assert csv_files.read_weather_csv(spark, str(tmp_path / "a.csv")).count() == 2


def test_numbers_and_unreadable_cells(spark, tmp_path):
    (tmp_path / "a.csv").write_text("pm10,case_id,row_no,3_period_SMA,date\n0.1,c,1,NaN,\" d\"\n1e-7,c,2,1.5d,\nn/a,,3,,\n-5,\"\",x,+.5,\n")
    (tmp_path / "b.csv").write_text("row_no,pm10,case_id\n9007199254740993,0.30000000000000004,7\n")
    typed, unreadable = csv_files.read_feature_csv(spark, str(tmp_path))
    got = sorted(((r.row_no, r.case_id, r.pm10, r.sma_3, r.date) for r in typed.collect()), key=str)
    assert got == sorted([(1, "c", 0.1, None, " d"), (2, "c", 1e-7, None, None), (3, None, None, None, None), (None, None, -5.0, 0.5, None),
                          (9007199254740993, "7", 0.30000000000000004, None, None)], key=str)
    assert {c: n for c, n in unreadable.get.items() if n} == {"row_no": 1, "pm10": 1, "sma_3": 1}
    assert typed.columns == list(csv_files.EXPORT_COLUMNS)
