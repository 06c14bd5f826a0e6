"""Learning rows, splits, class balancing and MLlib classifiers."""
