"""Column expressions: double text, zip padding and county name normalization."""

from __future__ import annotations


from rawlayer.functions.columns import norm_county_name, pad_zip, shortest_double_text


def test_shortest_double_text_round_trips_without_exponent(spark):
    values = [313313.0, 0.1772, 12345678.0, 1.0e-4, 123456789.125, 0.0, -2.5e7, 1.5e30, 3.0e-8, None,
              1.2345678901234567e-20, -4.9e-324, 1.7976931348623157e308, 1.2345678912345e10]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(shortest_double_text("v").alias("t")).collect()]
    assert got[:4] == ["313313.0", "0.1772", "12345678.0", "0.0001"]
    for v, t in zip(values, got):
        if v is None:
            assert t is None
            continue
        assert float(t) == v
        assert "E" not in t and "." in t


def test_pad_zip_and_county_names(spark):
    df = spark.createDataFrame([("510", "  Fenrosol   Landing County "), ("00510", "ST. MARY PARISH"),
                                ("123456", "Countyville")], "z string, c string")
    rows = df.select(pad_zip("z").alias("z"), norm_county_name("c").alias("c")).collect()
    assert [(r.z, r.c) for r in rows] == [("00510", "fenrosol landing"), ("00510", "st. mary"),
                                           ("123456", "countyville")]
