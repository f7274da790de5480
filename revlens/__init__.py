"""revlens: revenue-operations analytics on Spark.

Turns raw CRM, billing, FX, product-usage and customer-health sources into
cleaned point-in-time tables and computes ARR and its movements, retention,
win rate, open pipeline, account hierarchies, an account risk view,
engagement diagnostics, data-quality audits, table contracts and a bookings
forecast. Every operator is a DataFrame -> DataFrame transformation, so
Catalyst plans and Spark executes all of the work.
"""

__version__ = "0.1.0"
