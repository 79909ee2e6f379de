"""Price index, merged spellings and withdrawn re-uploads, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pricedrift.operators.levels import price_index, spelling_merge
from pricedrift.plans.refresh import withdraw_reuploads
from pricedrift.sources.summary_store import read_location, snapshot_append

UPLOADED = (
    "object_key string, landed_at timestamp, listing_ref string, make string, model string, "
    "year string, country string, price string, mileage_km string, notes string"
)
JAN, FEB, MAR = (dt.date(2026, m, 1) for m in (1, 2, 3))


def at(month, day, hour=12):
    return dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)


def uploaded(spark, *rows):
    """Rows of (object_key, landed_at, make, model, year, country, price)."""
    full = [(key, when, "r1", make, model, year, country, price, None, None) for key, when, make, model, year, country, price in rows]
    return spark.createDataFrame(full, UPLOADED)


def content(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=repr)


def test_index_ignores_the_mix(spark):
    car = lambda when, model, price, key="a.csv", year="2020": (key, when, "BMW", model, year, "DE", price)
    rows = [
        # Cheap cars in January, mostly dear ones in February, at unchanged prices.
        *[car(at(1, 31, 23), "i3", "100")] * 3, car(at(1, 5), "X7", " 900 "), car(at(2, 1, 0), "i3", "100.0"), *[car(at(2, 2), "X7", "900")] * 4,
        # Everything costs half as much again in March.
        car(at(3, 1), "i3", "150"), car(at(3, 1), "X7", "1350"),
        # Landed in one month only, or can't be compared.
        *[car(at(3, 2), "M5", "7")] * 9, car(at(3, 1), "i3", "0"), car(at(3, 1), "i3", "POA"), car(at(3, 1), "", "9"), car(at(3, 1), "i3", "9", year=None),
        car(at(3, 1), "i3", "9", key="a.txt"),
    ]
    found = price_index(uploaded(spark, *rows))
    assert content(found, "month", "make", "country", "compared_rows", "price_index") == [
        (JAN, "BMW", "DE", 4, 100.0), (FEB, "BMW", "DE", 5, 100.0), (MAR, "BMW", "DE", 2, 150.0),
    ]
    assert price_index(uploaded(spark, *rows).limit(0)).collect() == []


def test_median_of_an_even_number_is_the_mean_of_the_middle_two(spark):
    rows = [("a.csv", at(m, 1), "Kia", "Rio", "2019", "KR", p) for m, p in ((1, "100"), (1, "200"), (2, "200"), (2, "400"), (2, "100"), (2, "300"))]
    found = {r.month: r.price_index for r in price_index(uploaded(spark, *rows)).collect()}
    assert found == {JAN: 75.0, FEB: 125.0}  # the usual price is 200


def test_spellings_are_merged(spark):
    rows = [
        ("Citroën", "FR", 10.0), ("Citroën", "FR", 20.0), ("Citroe\u0308n", "fr ", None), ("CITROËN ", " FR", 60.0),
        ("kia", "KR", 1.0), ("Kia", "KR", 2.0), ("Kia ", "FR", None), (None, "KR", 5.0), ("  ", "KR", 7.0), (None, None, None),
    ]
    found = spelling_merge(spark.createDataFrame(rows, "make string, country string, price double"))
    want = [
        ("Citroën", "FR", 3, 4, 30.0), ("Kia", "KR", 2, 2, 1.5), ("Kia", "FR", 1, 1, None), (None, "KR", 2, 2, 6.0), (None, None, 1, 1, None),
    ]
    assert content(found, "make", "country", "spellings", "rows", "avg_price") == sorted(want, key=repr)


def test_reuploads_are_withdrawn(spark, tmp_path):
    line = lambda key, when, price, make="BMW": (key, when, make, "i3", "2020", "DE", price)
    rows = uploaded(
        spark,
        line("a.csv", at(1, 1), "10"), line("a.csv", at(1, 1), "20"), line("b.csv", at(1, 2), "60"),
        # The lines of a.csv again, in another order and under another key; then under its own key.
        line("c.CSV", at(1, 5), "20"), line("c.CSV", at(1, 5), "10"), line("a.csv", at(1, 9), "10"), line("a.csv", at(1, 9), "20"),
        # Not the same lines equally often, another make, or no CSV file.
        line("d.csv", at(1, 6), "60"), line("d.csv", at(1, 6), "60"), line("e.csv", at(1, 6), "60", None), line("b.txt", at(1, 6), "60"),
    )
    days = [dt.date(2026, 1, d) for d in (4, 5, 8)]
    where, listed = str(tmp_path / "summary"), str(tmp_path / "withdrawn")
    snapshot_append(spark.createDataFrame([("Old", "X", 1.0, d) for d in days], "make string, country string, avg_price double, ingest_date date"), where)
    withdrawn = withdraw_reuploads(rows, where, listed)
    assert content(withdrawn, "object_key", "original_key") == [("a.csv", "a.csv"), ("c.CSV", "a.csv")]
    want = [("Old", "X", 1.0, days[0]), ("BMW", "DE", 30.0, days[1]), ("BMW", "DE", 42.0, days[2]), (None, "DE", 60.0, days[2])]
    stored = lambda: content(read_location(spark, where), "make", "country", "avg_price", "ingest_date")
    assert stored() == sorted(want, key=repr)
    withdraw_reuploads(rows.where("object_key = 'b.csv'"), where, str(tmp_path / "none"))
    assert stored() == sorted(want, key=repr)
