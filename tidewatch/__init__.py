"""tidewatch: trend analytics over social-media posts, built on Spark DataFrames."""
