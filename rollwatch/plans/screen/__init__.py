"""The build-up screen and backtests of its picks."""
