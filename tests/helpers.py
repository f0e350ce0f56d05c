"""Small builders shared by the tests."""

from feedlens.operators.panel import MASTER_COLUMNS
from feedlens.sources.feeds import BIO, DEMO, ENROL, Feeds

FEED_SCHEMAS = {
    "bio": "date string, state string, district string, pincode bigint, bio_age_5_17 bigint, bio_age_17_ bigint, "
    "loaded_at timestamp",
    "demo": "date string, state string, district string, pincode bigint, demo_age_5_17 bigint, demo_age_17_ bigint, "
    "loaded_at timestamp",
    "enrol": "date string, state string, district string, pincode bigint, age_0_5 bigint, age_5_17 bigint, "
    "age_18_greater bigint, loaded_at timestamp",
}
MASTER_SCHEMA = ", ".join(f"{c} {'string' if c == 'month' else 'bigint'}" for c in MASTER_COLUMNS)


def feeds_from_rows(spark, bio=(), demo=(), enrol=()) -> Feeds:
    return Feeds(
        spark.createDataFrame(list(bio), FEED_SCHEMAS["bio"]),
        spark.createDataFrame(list(demo), FEED_SCHEMAS["demo"]),
        spark.createDataFrame(list(enrol), FEED_SCHEMAS["enrol"]),
    )


def master_row(pincode, month, bio_child, bio_adult, demo_child, demo_adult, enrol_infant=0, enrol_child=0,
               enrol_adult=0):
    return (
        pincode, month, bio_child, bio_adult, bio_child + bio_adult, demo_child, demo_adult, demo_child + demo_adult,
        enrol_infant, enrol_child, enrol_adult, enrol_infant + enrol_child + enrol_adult,
    )


# Edge-case panel: sixteen master rows for 2025 exercising every tier boundary.
EDGE_PANEL = [
    master_row(1, "2025-03", 100, 401, 0, 0),
    master_row(1, "2025-04", 0, 0, 50, 550),
    master_row(2, "2025-03", 100, 400, 0, 0),
    master_row(2, "2025-04", 50, 150, 0, 0),
    master_row(3, "2025-03", 49, 150, 0, 0),
    master_row(3, "2025-04", 0, 4, 0, 0, 600),
    master_row(4, "2025-03", 0, 5, 0, 0, 600),
    master_row(4, "2025-04", 0, 0, 0, 0, 700),
    master_row(5, "2025-03", 100, 300, 100, 300),
    master_row(5, "2025-04", 0, 100, 10, 1),
    master_row(6, "2025-03", 0, 501, 0, 0),
    master_row(6, "2025-04", 0, 501, 0, 0),
    master_row(6, "2025-05", 0, 1, 0, 0),
    master_row(6, "2025-06", 0, 1, 0, 0),
    master_row(6, "2025-07", 0, 1, 0, 0),
    master_row(6, "2025-08", 0, 1, 0, 0),
]

__all__ = ["BIO", "DEMO", "ENROL", "feeds_from_rows", "master_row", "EDGE_PANEL", "MASTER_SCHEMA"]
