"""Models fitted to results, game states and prices, used to benchmark the feed's prices."""
