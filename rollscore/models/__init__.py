"""Statistical models of voting, each trained on counts pre-aggregated from the roll in Spark."""
