"""The market's CSV export, with values made up to hold everything that CSV text can trip over."""

import os

import pytest

from fleet_spark.sources.tables import LISTING_SCHEMA, read_listing_export, read_listings

FLAGS = ["private_parking_available", "has_gps", "has_air_conditioning", "automatic_car", "has_getaround_connect", "has_speed_regulator", "winter_tires"]
HEADER = ["", "model_key", "mileage", "engine_power", "fuel", "paint_color", "car_type", *FLAGS, "rental_price_per_day"]
ODD = [" sedan", "a, b", 'the "big" one', "C:\\cars\\", "\\", 'ends with \\"', "two\nlines", "two\r\nlines", "É ü 漢", "#1", "null", "  "]


def written(folder, header, lines, name="rental_listings.csv"):
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"' if set(v) & set(',"\r\n') else v
    os.makedirs(folder)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
        f.writelines(",".join(map(quoted, line)) + "\n" for line in [header, *lines])
    return f"{folder}/{name}"


def listing(key, text):
    return [str(key), text, "140411.0", None, "diesel", "black", text, *["True", "False"] * 3, "True", "106"]


def test_text_survives_as_written(spark, workdir):
    path = written(f"{workdir}/export", HEADER, [listing(i, t) for i, t in enumerate(ODD)] + [listing(99, None)])
    df = read_listing_export(spark, path)
    assert df.schema.simpleString() == LISTING_SCHEMA.simpleString()
    got = {r.listing_id: r for r in df.collect()}
    assert {k: r.car_type for k, r in got.items()} == {**dict(enumerate(ODD)), 99: None}
    assert {(r.mileage, r.engine_power, r.has_gps, r.winter_tires, r.rental_price_per_day) for r in got.values()} == {(140411.0, None, False, True, 106.0)}


def test_columns_are_found_by_name(spark, workdir):
    turned = lambda line: [line[0], *line[:0:-1]]
    path = written(f"{workdir}/turned", turned(HEADER), [turned(listing(5, "van"))])
    row = read_listing_export(spark, path).first()
    assert (row.listing_id, row.car_type, row.mileage, row.rental_price_per_day) == (5, "van", 140411.0, 106.0)


def test_wrong_exports_are_errors(spark, workdir):
    with pytest.raises(FileNotFoundError):
        read_listing_export(spark, f"{workdir}/none.csv")
    with pytest.raises(ValueError):
        read_listing_export(spark, written(f"{workdir}/short", HEADER[:-1], [listing(5, "van")[:-1]]))
    broken = listing(5, "van")
    broken[2] = "many"
    with pytest.raises(Exception, match="(?i)malformed"):
        read_listing_export(spark, written(f"{workdir}/broken", HEADER, [broken])).collect()


def test_the_export_stands_in_for_a_missing_table(spark, workdir):
    written(f"{workdir}/raw", HEADER, [listing(5, "van")])
    assert read_listings(spark, f"{workdir}/raw").first().car_type == "van"
