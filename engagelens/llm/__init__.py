"""Training-data operators: tokenising, filtering, deduplicating and packing
documents at corpus scale.  Nothing else in the library imports this package."""
