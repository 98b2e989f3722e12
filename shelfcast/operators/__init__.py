"""DataFrame -> DataFrame operators over sales lines, daily demand and forecasts."""
