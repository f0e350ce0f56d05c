"""Feed readers and the headered-text sinks and readers."""

from feedlens.sources.feeds import (
    BIO,
    COUNT_COLUMNS,
    DEMO,
    ENROL,
    FEEDS,
    KEY_COLUMNS,
    FeedSpec,
    Feeds,
    bad_date_rows,
    feed_parse,
    kept_rows,
    read_feed,
    read_feeds,
)

__all__ = [
    "BIO",
    "DEMO",
    "ENROL",
    "FEEDS",
    "COUNT_COLUMNS",
    "KEY_COLUMNS",
    "FeedSpec",
    "Feeds",
    "read_feed",
    "read_feeds",
    "feed_parse",
    "kept_rows",
    "bad_date_rows",
]
