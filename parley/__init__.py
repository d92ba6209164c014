"""parley: delivery-chat analytics on Spark.

Turns raw chat message events and order records into one summary row per order
(who wrote first, how long the reply took, how many messages each side sent and
which stage the order had reached), checks inputs and results against declarative
quality rules, keeps the summaries correct as late data arrives in batches or on a
stream, and writes and reads the JSON drop files the data lands in.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
