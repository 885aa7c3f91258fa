"""Streaming jobs.

Sensor data can arrive days late and sensor clocks can run ahead, so a watermark would drop
readings. Most jobs keep their state in their output tables instead. Each micro-batch is aggregated
into a change set, and change sets are compacted periodically. Every ``start_*`` function returns
the running query, and resumes from its checkpoint in the store when it is called again.
"""
