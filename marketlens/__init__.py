"""marketlens: market quotes and social posts as Spark jobs.

The library ingests quote-service responses and tweets landed as topic
tables, filters them by a watchlist, scores tweet sentiment with a pluggable
model, computes per-symbol sliding averages of price and sentiment, and loads
every topic into a document index. Every operator is a DataFrame transform;
the streaming jobs reuse the batch operators inside Structured Streaming.
"""

__version__ = "0.1.0"
