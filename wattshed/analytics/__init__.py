"""Analytics on the readings: time-series analysis, mergeable sketches and statistical models."""
