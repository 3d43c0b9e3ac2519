"""Structured Streaming jobs that keep warehouse tables current as pages, deliveries and runs arrive.

Deliveries can be weeks late and none may be dropped, so no job uses a watermark. The jobs also avoid Spark's state
store, which would grow unbounded without one. Each job persists its state in its own tables, where a micro-batch
looks up only the application numbers or days it contains.
"""
