"""Streaming jobs that update tables as reports, requests and uploads arrive.

Reports can arrive arbitrarily late, so a watermark cannot be used to evict Spark's streaming state. Each stream keeps
its state in workspace tables instead, which also allows reducing a micro-batch before shuffling a skewed store's rows.
"""
