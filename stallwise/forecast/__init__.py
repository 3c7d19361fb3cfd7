"""Weekly sales forecasts for categories and merchants, with baselines and a backtest."""
