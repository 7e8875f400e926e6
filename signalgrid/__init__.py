"""signalgrid: hourly market signals and next-hour movement forecasts on Spark."""
