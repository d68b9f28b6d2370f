"""leadline: lead/lag analysis of monthly statistical series on Spark.

Does one indicator move ahead of another, by how many months, and does that
change between regimes such as calm years and shocks?  The package lands raw
statistical feeds (cube JSON responses, daily observation lists and deliveries,
partner monthly loads), cleans and validates them, joins them into per-pair
panels with lags and regime labels, and runs lagged Pearson and Spearman
rank tests, histograms, Q-Q diagnostics and LOESS trends -- all as DataFrame
operations that handle many series and pairs at once.

Layout:
  functions/   Column-level helpers (period codes, distribution functions).
  sources/     Readers for the landed tables, JSON bodies and CSV sinks.
  operators/   DataFrame -> DataFrame building blocks.
  plans/       Whole jobs taking (spark, data_dir) and returning a DataFrame.
  streaming/   Structured Streaming jobs that keep stored tables current.
"""
