"""Structured Streaming jobs that process folders of incoming Parquet files.

Each job processes the available data and stops. Rerunning it with the same ``output`` resumes from
its checkpoint. Late rows are never dropped, so there are no watermarks and state is retained
indefinitely. ``session.create_session`` therefore configures the RocksDB state store.
"""
