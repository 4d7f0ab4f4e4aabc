"""Structured Streaming: ingest as files land, and live counters.

Every query here drains what has landed and stops
(``trigger(availableNow=True)``); its checkpoint folder is the progress
record, so starting it again with the same folder neither repeats nor
loses input, and files landed later are picked up by the next drain.
"""
