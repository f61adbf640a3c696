"""Made-up payments for the unit tests, each customer showing one habit."""

from pyspark.sql import SparkSession

TX_SCHEMA = (
    "TransactionId string, CustomerId string, Amount long, Value long, "
    "TransactionStartTime string, ProductCategory string, ChannelId string"
)

# Customer: day and amount of every payment.  A refund is negative.
HABITS = {
    "regular": [("2024-05-06", 10), ("2024-05-13", 20), ("2024-05-20", 30), ("2024-05-27", 40), ("2024-06-03", 50)],
    "refunded": [("2024-05-20", 80), ("2024-05-21", -80)],
    "lapsed": [("2024-01-15", 25)],
    "newcomer": [("2024-06-08", 60), ("2024-06-09", 60)],
}

DIRTY_SCHEMA = (
    "TransactionId string, CustomerId string, Amount double, Value long, "
    "TransactionStartTime string, ChannelId string"
)

# Nulls, an offset time, junk time text and a row without a customer.
DIRTY_ROWS = [
    ("E1", "K1", 10.0, 10, "2024-01-01T01:00:00+03:00", "web"),
    (None, "K1", -30.0, 30, "2024-01-04T13:00:00+00:00", "android"),
    ("E3", "K2", None, None, "junk", None),
    ("E4", None, 5.0, 5, "2024-01-09T00:00:00+00:00", "ios"),
]


def payments(spark: SparkSession):
    """Payments at 08:30 UTC; ids are the customer with the payment's number."""
    rows = [
        (f"{customer}-{i}", customer, amount, abs(amount), f"{day}T08:30:00Z", "food", "web")
        for customer, paid in HABITS.items()
        for i, (day, amount) in enumerate(paid, 1)
    ]
    return spark.createDataFrame(rows, TX_SCHEMA)


def dirty(spark: SparkSession):
    return spark.createDataFrame(DIRTY_ROWS, DIRTY_SCHEMA)


def by_key(df, key="CustomerId"):
    return {r[key]: r.asDict() for r in df.collect()}
