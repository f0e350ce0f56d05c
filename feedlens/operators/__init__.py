"""DataFrame operators, grouped by theme: panel, quality, detection, profiles, segments,
distributions, and the distributed exact quantile they share."""
