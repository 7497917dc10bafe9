"""Smog alerts follow the readings as they land. All readings here are made up for the test."""

from datetime import datetime, timedelta

from aerocast.streaming import smog_alerts
from aerocast.streaming.readings_ingest import READINGS_SCHEMA

BEGIN = datetime(2020, 12, 31, 20)


def test_alerts_are_raised_changed_and_withdrawn_once(spark, tmp_path):
    landing, state = f"{tmp_path}/landing", f"{tmp_path}/state"

    def land(number, hours, station="a"):
        rows = [(station, BEGIN + timedelta(hours=h, minutes=number), pm10, "feed", number * 100 + i, BEGIN + timedelta(hours=12, minutes=number))
                for i, (h, pm10) in enumerate(hours)]
        spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.parquet(f"{landing}/arrival_{number}")
        smog_alerts.start(spark, landing, state).awaitTermination()

    def standing():
        return sorted(((r.alert_start - BEGIN) // timedelta(hours=1), r.hours, r.peak_pm10) for r in smog_alerts.alerts(spark, state).collect())

    def changes():
        log = spark.read.schema(f"{smog_alerts.CHANGES}, batch_id long").parquet(f"{state}/alerts").orderBy("batch_id", "alert_start").collect()
        return [((r.alert_start - BEGIN) // timedelta(hours=1), r.change) for r in log]

    land(0, [(0, 120.0), (1, 150.0), (2, 101.0), (3, 100.0), (5, 130.0), (6, 130.0), (7, None)])
    assert standing() == [(0, 3, 150.0)]  # an hour at the limit, two high ones and one without a value raise nothing
    land(1, [(7, 140.0), (8, 110.0)])
    assert standing() == [(0, 3, 150.0), (5, 4, 140.0)]
    land(2, [(3, 200.0), (4, 160.0)])  # the missing hours join both spells into one, across the year's end
    assert standing() == [(0, 9, 160.0)]
    land(3, [(1, 10.0)])  # a low reading ends the first spell after one hour
    assert standing() == [(2, 7, 160.0)]
    land(4, [(20, 10.0)])
    assert changes() == [(0, "raised"), (5, "raised"), (0, "changed"), (5, "withdrawn"), (0, "withdrawn"), (2, "raised")]
