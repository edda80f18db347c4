"""Statistical models of card spending and balance expiry.

Spark aggregates the ledgers into each model's sufficient statistics and applies the fitted model. Only those
statistics are collected to the driver, and their size depends on the card lifetime rather than the data volume.
"""
