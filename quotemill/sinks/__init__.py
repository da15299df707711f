"""Writers for results, reports and incrementally updated tables."""
