"""DataFrame-in, DataFrame-out steps: ratings, item CF, features, boosted trees, hybrid, feed, quality, catalog, scores."""
