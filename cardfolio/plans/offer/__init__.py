"""The business case for the cashback offer: baseline spend, cost, cannibalization and profitability."""
