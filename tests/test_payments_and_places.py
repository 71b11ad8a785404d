"""Payment mix and geolocation coverage against values worked out by hand; all rows are made up."""

import datetime as dt
from decimal import Decimal

from parcelmart.operators.payments import payment_mix
from parcelmart.operators.places import geolocation_coverage

PAYMENTS = "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(12,2)"
JANUARY, MARCH = dt.date(2018, 1, 1), dt.date(2018, 3, 1)


def test_payment_mix(spark):
    orders = spark.createDataFrame(
        [("a", dt.datetime(2018, 1, 31, 23)), ("a", dt.datetime(2018, 2, 1)), ("b", dt.datetime(2018, 1, 2)), ("z", dt.datetime(2018, 3, 5))],
        "order_id string, order_purchase_timestamp timestamp_ntz",
    )
    rows = [
        ("a", 1, "card", 2, Decimal(30)), ("a", 2, "card", 2, Decimal(30)), ("b", 1, "card", 2, Decimal(15)), ("b", 2, "voucher", 0, Decimal(25)),
        ("lost", 1, "card", 1, Decimal(7)), ("z", 1, "not_defined", 1, Decimal(0)),
    ]
    mix = {tuple(r)[:3]: tuple(r)[3:] for r in payment_mix(spark.createDataFrame(rows, PAYMENTS), orders).collect()}
    assert mix == {
        (JANUARY, "card", 2): (3, 2, Decimal(75), 0.75),
        (JANUARY, "voucher", 0): (1, 1, Decimal(25), 0.25),
        (None, "card", 1): (1, 1, Decimal(7), 1.0),
        (MARCH, "not_defined", 1): (1, 1, Decimal(0), None),
    }
    assert payment_mix(spark.createDataFrame([], PAYMENTS), orders).count() == 0


def test_geolocation_coverage(spark):
    customers = spark.createDataFrame([("SP", "01"), ("SP", "01"), ("RJ", "01"), ("SP", "1"), (None, "02")], "customer_state string, customer_zip_code_prefix string")
    sellers = spark.createDataFrame([], "seller_state string, seller_zip_code_prefix string")
    points = spark.createDataFrame([("01",), ("01",), ("09",)], "geolocation_zip_code_prefix string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in geolocation_coverage(customers, sellers, points).collect()}
    assert found == {
        ("customer", "all", None): (3, 1, 1 / 3),
        ("customer", "state", "SP"): (2, 1, 0.5),
        ("customer", "state", "RJ"): (1, 1, 1.0),
        ("customer", "state", None): (1, 0, 0.0),
        ("seller", "all", None): (0, 0, None),
    }
