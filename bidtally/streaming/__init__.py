"""Structured Streaming jobs that update tables incrementally as files arrive.

The jobs accept arbitrarily late data, so none uses a watermark. Unbounded state is kept in tables, and each
micro-batch reads only the hours or days it affects; Spark's state store holds only hourly counts.
Results do not depend on row order, micro-batch boundaries or restarts.
"""
