"""Models built on the star schema: customer clusters, discount effects, loss risk and forecasts."""
