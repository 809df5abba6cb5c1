"""Messages and clocks that only look right. All values are made up for the tests."""

from pyspark.sql import functions as F

from aerowx.functions import is_json_object, parse_event_time
from aerowx.operators.messages import extract_json_fields, normalize_responses, parse_snapshot, parse_weather
from aerowx.operators.quality import snapshot_reasons
from aerowx.plans import live, reports


def test_only_one_whole_object_counts(spark):
    texts = {
        '{"a": 1}': True, ' {"a": {"b": [1]}} ': True, "{}": True, '{"a": 1} trailing': False, '{"a": 1}{"b": 2}': False,
        '{"a": 1}, {"b": 2}': False, '{"a": 1}]': False, '{"a": 1}] junk': False, '{"a": 1}, "b"] junk': False, "{'a': 1}": False, "[1]": False, '"{}"': False, "": False, '{"a": ': False, "word": False,
    }
    table = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    found = {r.text: r.ok for r in table.select("text", is_json_object(F.col("text")).alias("ok")).collect()}
    assert found == texts | {None: False}


def test_quoted_non_numbers_are_no_measures(spark):
    text = '{"ciudad": "A", "timestamp": "2026-03-02T00:00", "temperatura": "NaN", "velocidad_viento": "Infinity"}'
    rows = spark.createDataFrame([(0, 1, bytearray(text.encode()))], "partition int, offset long, value binary")
    found = parse_weather(rows).first()
    assert (found.city, found.temperature, found.wind_speed) == ("A", None, None)


def test_trailing_newline_is_no_clock(spark):
    table = spark.createDataFrame([("2026-03-02 00:00:00\n",), ("1772409600000\n",), ("2026-03-02T00:00\n",)], "text string")
    assert {r[0] for r in table.select(parse_event_time(F.col("text"))).collect()} == {None}


def test_clean_readings_keep_utc_in_a_zone_with_summer_time(spark, tmp_path, monkeypatch):
    reading = spark.sql("select 0 as partition, 1L as offset, 'A' as city, timestamp '2026-03-29 02:30:00 UTC' as weather_time, 1.5D as temperature, 2.5D as wind_speed")
    monkeypatch.setattr(live, "dedupe_readings", lambda *_: reading)
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        value = bytes(live.publish_clean_readings(spark, str(tmp_path)).first().value).decode()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert '"timestamp":"2026-03-29 02:30:00"' in value


def test_extracted_numbers_stay_as_written(spark):
    text = r'{"ciudad": "A 1.50 \" 2.0", "timestamp": 1e3, "temperatura": -1.50, "velocidad_viento": 0.12345678901234567890, "x": true}'
    nested = '{"ciudad": {"a": [1], "temperatura": 7.10}, "temperatura": 2.50}'
    rows = spark.createDataFrame([(0, i, bytearray(t.encode())) for i, t in enumerate([text, nested])], "partition int, offset long, value binary")
    first, second = extract_json_fields(rows).orderBy("offset").collect()
    assert tuple(first)[2:] == ('A 1.50 " 2.0', "1e3", "-1.50", "0.12345678901234567890")
    assert tuple(second)[2:] == ('{"a":[1],"temperatura":7.10}', None, "2.50", None)


def test_numbers_in_text_fields_stay_as_written(spark):
    text = r'{"ciudad": 1.50, "timestamp" : 1e3, "temperatura": 1.50, "velocidad_viento": "2.5", "note": "\"ciudad\": 7.0, ciudad: 7.0"}'
    rows = spark.createDataFrame([(0, 1, bytearray(text.encode()))], "partition int, offset long, value binary")
    assert tuple(parse_weather(rows).first())[2:] == ("1.50", "1e3", 1.5, None)
    lines = ['{"now": 1772409600000.0, "total": 2.0, "ac": [{"flight": 12.50, "lat": 1.50}, {"flight": "12.5", "lat": "1.5"}]}',
             '{"now": -0, "ac": [{"flight": 1e2}, 5]}']
    first, second = parse_snapshot(spark.createDataFrame(list(enumerate(lines)), "line_no long, value string")).orderBy("line_no").collect()
    assert (first.now, first.total, [(a.flight, a.lat) for a in first.ac]) == ("1772409600000.0", 2.0, [("12.50", 1.5), ("12.5", None)])
    assert (second.now, [a.flight for a in second.ac]) == ("-0", ["1e2"])
    body = '{"current_weather": {"temperature": 1.50, "time": 20.10}}'
    reply = spark.createDataFrame([(1, "A", 200, body)], "request_id long, city string, status_code int, body string")
    assert normalize_responses(reply).select("weather_time_raw", "temperature").first() == ("20.10", 1.5)


def test_odd_list_elements_do_not_hide_aircraft(spark):
    texts = ['{"now": "1", "ac": [1, {"flight": "AB1", "lat": 1.5, "alt_baro": "ground"}, "{}", null, {"flight": "AB2"}]}', '{"ac": {"flight": "AB1"}}', '{"ac": [1]}', "word", '{"ac": [null, {}]}']
    rows = parse_snapshot(spark.createDataFrame(list(enumerate(texts)), "line_no long, value string")).orderBy("line_no").collect()
    assert [(a.flight, a.lat, a.alt_baro) for a in rows[0].ac] == [("AB1", 1.5, None), ("AB2", None, None)]
    assert [r.ac for r in rows[1:4]] == [None, [], None] and len(rows[4].ac) == 1 and rows[0].now == "1"


def test_current_weather_must_be_an_object(spark):
    bodies = ['{"current_weather": {"temperature": 1.5, "windspeed": "2", "time": "t"}}', r'{"current_weather": "{\"temperature\": 1.5}"}', '{"current_weather": {}}', '{"current_weather": null}', "{}"]
    table = spark.createDataFrame([(i, "A", 200, b) for i, b in enumerate(bodies)], "request_id long, city string, status_code int, body string")
    found = normalize_responses(table).orderBy("request_id").collect()
    assert [(r.request_id, r.temperature, r.wind_speed, r.weather_time_raw) for r in found] == [(0, 1.5, None, "t"), (2, None, None, None)]


def test_lines_that_give_aircraft_are_not_set_aside(spark):
    texts = {'{"now": "2026-03-02 00:00:00", "ac": [{"flight": "A"}, 5]}': None, '{"ac": 5}': "no_aircraft_list", "{}]": "malformed", '{"ac": []}': "bad_time"}
    lines = spark.createDataFrame([(1, t) for t in texts], "line_no long, value string")
    assert {r.value: r.reason for r in snapshot_reasons(lines).collect()} == texts


def test_usable_replies_are_those_that_give_a_reading(spark, tmp_path):
    bodies = ['{"current_weather": "{}"}', '{"current_weather": {}}', '{"current_weather": {}}]']
    replies = spark.createDataFrame([(i, "A", 200, b) for i, b in enumerate(bodies)], "request_id long, city string, status_code int, body string")
    replies.write.parquet(f"{tmp_path}/api_responses.parquet")
    assert [tuple(r) for r in reports.response_status_summary(spark, str(tmp_path)).collect()] == [("A", 200, 3, 1)]
    assert normalize_responses(replies).count() == 1


def test_clean_lines_are_passed_on(spark, small_dir, monkeypatch, tmp_path):
    monkeypatch.setattr(reports, "new_run_dir", lambda *_: str(tmp_path))
    held = reports.quarantine_snapshot_lines(spark, small_dir).select("line_no", "value")
    clean = spark.read.parquet(f"{tmp_path}/clean")
    lines = spark.read.parquet(f"{small_dir}/snapshot_lines.parquet")
    assert clean.columns == lines.columns
    both = clean.select("line_no", "value").unionByName(held)
    assert both.exceptAll(lines.select("line_no", "value")).count() == 0 and both.count() == lines.count()


def test_a_message_is_parsed_once_however_many_fields_are_used(spark):
    lines = spark.createDataFrame([(1, "{}")], "line_no long, value string")
    plan = parse_snapshot(lines).filter("now is not null or total > 1")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(ac,") == 1
    assert plan.count("end of the checked text") == 2  # where it is put in and where it is looked for


def test_rows_are_judged_once_for_both_parts_of_a_quarantine(spark):
    judged_rows = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def reason(i):
        judged_rows.add(1)
        return "odd" if i % 2 else None

    judged = spark.range(100).withColumn("reason", reason("id"))
    assert reports._quarantine(judged, "quarantine_test", ["id", "reason"]).count() == 50
    assert judged_rows.value == 100


def test_checking_an_object_copies_none_of_it(spark, capsys):
    """The check reads no text out of the object, which took longer than parsing its fields."""
    spark.createDataFrame([("{}",)], "text string").select(is_json_object(F.col("text"))).explain()
    plan = capsys.readouterr().out
    assert "from_json" in plan and "ArrayType(StringType" not in plan
