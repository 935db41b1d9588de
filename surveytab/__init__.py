"""Survey tabulation on Spark: banner crosstabs, total reports and rating summaries."""
