"""Forecasts, risk scores, clusters and recommendations.

Predictive jobs train only on history up to a cutoff and return their predictions alongside the
actual outcomes after it, so every run is also a backtest.
"""
